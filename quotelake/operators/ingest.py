"""Producer and consumer steps as DataFrame operators.

Producer: landed API responses for watchlist symbols become normalized, time-stamped
quote messages. Consumer: topic messages are decoded, split into accepted and rejected,
keyed per ticker and second, and reduced so that the last write of each key wins.
All steps are row-local except the watchlist semi-join and the last-write reduction, which
aggregates with a struct max so each map task forwards one candidate per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.json_fields import (
    QUOTE_FIELDS,
    RESPONSE_KEYS,
    RESPONSE_TEXT_SCHEMA,
    decimal_text_to_double,
    encode_quote,
    is_json_object,
    parse_document,
    value_as_written,
)
from quotelake.functions.timefns import epoch_seconds_floor

DEFAULT_TOPIC = "stock-quotes"

# Message columns of a topic, in the order a topic source returns them.
TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

MESSAGE_ID = ("topic", "partition", "offset")

LAKE_COLUMNS = ("object_key", "payload", "received_at", "partition", "offset", "symbol")

REJECT_NOT_JSON = "not_json"
REJECT_NO_TICKER = "no_ticker"


# ---------------------------------------------------------------- producer


def watchlist_filter(polls: DataFrame, watchlist: DataFrame, ticker_col: str = "ticker") -> DataFrame:
    """Keep polls whose ticker equals a watchlist symbol exactly (no trimming or folding)."""
    symbols = watchlist.select(F.col("symbol").alias("_symbol")).where(F.col("_symbol").isNotNull())
    # A semi-join needs no distinct: a symbol listed twice still keeps each poll once.
    return polls.join(symbols, polls[ticker_col] == F.col("_symbol"), "left_semi")


def non_empty_object(text: Column) -> Column:
    """True when text parses as a JSON object with at least one key."""
    schema = F.schema_of_variant(parse_document(text))
    return schema.startswith("OBJECT<") & (schema != F.lit("OBJECT<>"))


def drop_empty_responses(polls: DataFrame) -> DataFrame:
    """Skip SQL NULL, the text null, {} and unparseable responses; keep all-zero quotes."""
    return polls.where(F.coalesce(non_empty_object(F.col("response")), F.lit(False)))


def stamp_poll_time(polls: DataFrame) -> DataFrame:
    """poll_id and the poll time in whole epoch seconds, fraction cut off."""
    return polls.select("poll_id", epoch_seconds_floor("polled_at").alias("timestamp"))


def normalize_response(polls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename c, h, l, o, pc to the quote fields, add ticker and poll time, drop other keys.

    ``keep`` names poll columns (such as ``polled_at``) to carry after the quote fields.
    """
    carried = [c for c in keep if c not in ("poll_id", "ticker", "polled_at")]
    parsed = polls.select(
        "poll_id", "ticker", "polled_at", *carried, F.from_json("response", RESPONSE_TEXT_SCHEMA).alias("_r")
    )
    prices = [decimal_text_to_double(F.col("_r")[k]).alias(name) for k, name in RESPONSE_KEYS.items()]
    return parsed.select(
        "poll_id", "ticker", *prices, epoch_seconds_floor("polled_at").alias("timestamp"), *keep
    )


def polled_quotes(polls: DataFrame, watchlist: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The producer's quotes: listed symbols, non-empty responses, normalized and stamped."""
    return normalize_response(drop_empty_responses(watchlist_filter(polls, watchlist)), keep)


def json_encode(quotes: DataFrame) -> DataFrame:
    """poll_id and the quote as a JSON message value that keeps NULL fields."""
    return quotes.select("poll_id", encode_quote(*QUOTE_FIELDS).alias("value"))


# ---------------------------------------------------------------- consumer


def message_text(value: Column) -> Column:
    """Message bytes as text, invalid UTF-8 replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated rows are the same message."""
    return messages.dropDuplicates(list(MESSAGE_ID))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (text), ``doc`` (parsed JSON or NULL) and ``ticker``.

    A value parses only when it is valid UTF-8 holding one JSON value without bare NaN or
    repeated object keys.
    """
    raw_text = F.col("value").cast("string")
    text = message_text(F.col("value"))
    doc = F.when(F.is_valid_utf8(raw_text), parse_document(raw_text))
    return messages.select("*", text.alias("payload"), doc.alias("doc")).withColumn(
        "ticker", value_as_written(F.col("payload"), F.col("doc"), "ticker")
    )


def json_decode(messages: DataFrame) -> DataFrame:
    """partition, offset, parsed flag and the parsed document as JSON text."""
    decoded = decode_messages(distinct_messages(messages))
    return decoded.select(
        "partition",
        "offset",
        F.col("doc").isNotNull().alias("parsed"),
        F.to_json(F.col("doc")).alias("document"),
    )


def _reject_reason() -> Column:
    is_object = F.coalesce(is_json_object(F.col("doc")), F.lit(False))
    return (
        F.when(~is_object, F.lit(REJECT_NOT_JSON))
        .when(F.col("ticker").isNull(), F.lit(REJECT_NO_TICKER))
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``reason``: NULL when accepted, else not_json or no_ticker."""
    return decode_messages(messages).withColumn("reason", _reject_reason())


def message_rejects(classified: DataFrame) -> DataFrame:
    """partition, offset, reason and payload of every rejected message."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "payload")


def require_ticker(classified: DataFrame) -> DataFrame:
    """Accepted messages: JSON objects with a non-null ticker."""
    return classified.where(F.col("reason").isNull())


def key_time(accepted: DataFrame) -> Column:
    """The document's timestamp as written, else the receive time in whole epoch seconds."""
    written = value_as_written(F.col("payload"), F.col("doc"), "timestamp")
    return F.coalesce(written, epoch_seconds_floor(F.col("timestamp")).cast("string"))


def object_key(ticker: Column, when: Column) -> Column:
    """``{ticker}/{ticker}_{key_time}.json``, the ticker used exactly as written."""
    return F.concat(ticker, F.lit("/"), ticker, F.lit("_"), when, F.lit(".json"))


def lake_records(accepted: DataFrame) -> DataFrame:
    """Accepted messages as lake records carrying their object key and whole document."""
    return accepted.select(
        object_key(F.col("ticker"), key_time(accepted)).alias("object_key"),
        F.col("payload"),
        F.col("timestamp").alias("received_at"),
        "partition",
        "offset",
        F.col("ticker").alias("symbol"),
    )


def last_write_wins(records: DataFrame) -> DataFrame:
    """One record per object_key: greatest received_at, then partition, then offset."""
    latest = records.groupBy("object_key").agg(
        F.max(F.struct("received_at", "partition", "offset", "payload", "symbol")).alias("w")
    )
    return latest.select(
        "object_key",
        F.col("w.symbol").alias("symbol"),
        F.col("w.payload").alias("payload"),
        F.col("w.received_at").alias("received_at"),
        F.col("w.partition").alias("partition"),
        F.col("w.offset").alias("offset"),
    )


# ---------------------------------------------------------------- lake and raw


def lake_scan(objects: DataFrame) -> DataFrame:
    """Lake objects whose key ends in .json, with symbol = key text before the first slash."""
    return objects.where(F.col("object_key").endswith(".json")).select(
        "object_key",
        F.substring_index("object_key", "/", 1).alias("symbol"),
        "body",
        *[c for c in ("last_modified",) if c in objects.columns],
    )


def parse_lake_bodies(objects: DataFrame) -> DataFrame:
    """Scanned lake objects with ``doc`` (parsed) and a flag for JSON-object bodies."""
    doc = parse_document(F.col("body"))
    return lake_scan(objects).withColumn("doc", doc).withColumn(
        "loadable", F.coalesce(is_json_object(F.col("doc")), F.lit(False))
    )


def dedup_raw_loads(raw: DataFrame) -> DataFrame:
    """Keep the latest load of each lake object; rows without a source_key are all kept."""
    keyed = (
        raw.where(F.col("source_key").isNotNull())
        .groupBy("source_key")
        .agg(F.max(F.struct("loaded_at", "data")).alias("w"))
        .select(F.col("w.data").alias("data"), "source_key", F.col("w.loaded_at").alias("loaded_at"))
    )
    manual = raw.where(F.col("source_key").isNull()).select("data", "source_key", "loaded_at")
    return keyed.unionByName(manual)
