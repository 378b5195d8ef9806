"""The raw, bronze and silver layers.

bronze types each raw JSON document into ten columns, one row out per row in; silver
drops rows without a price, renames ``ticker`` to ``symbol`` and rounds the day prices.
Neither deduplicates. Both are narrow, row-local projections, so they pipeline into the
scan of the raw table inside one whole-stage-codegen span and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.json_fields import (
    decimal_text_to_double,
    epoch_text_to_ntz,
    quote_fields_as_text,
)
from quotelake.functions.mathfns import round_half_up

BRONZE_COLUMNS = (
    "current_price",
    "change_amount",
    "change_percent",
    "day_high",
    "day_low",
    "day_open",
    "prev_close",
    "market_timestamp",
    "ticker",
    "fetched_at",
)

SILVER_COLUMNS = (
    "symbol",
    "current_price",
    "day_high",
    "day_low",
    "day_open",
    "prev_close",
    "change_amount",
    "change_percent",
    "market_timestamp",
    "fetched_at",
)

# Message field -> bronze column, for the five prices.
PRICE_COLUMNS = {
    "current_price": "current_price",
    "high_price": "day_high",
    "low_price": "day_low",
    "open_price": "day_open",
    "previous_close_price": "prev_close",
}

PLACEHOLDERS = {
    "change_amount": "double",
    "change_percent": "double",
    "fetched_at": "timestamp_ntz",
}


def null_placeholders(df: DataFrame) -> DataFrame:
    """Add the always-NULL typed columns change_amount, change_percent and fetched_at."""
    return df.select("*", *[F.lit(None).cast(t).alias(name) for name, t in PLACEHOLDERS.items()])


def price_fields(doc: Column | str) -> list[Column]:
    """The five price fields of a JSON document as doubles, named as in the message."""
    fields = quote_fields_as_text(doc)
    return [decimal_text_to_double(fields[name]).alias(name) for name in PRICE_COLUMNS]


def ticker_field(doc: Column | str) -> Column:
    """The top-level ticker as unquoted text; NULL when missing or JSON null."""
    return quote_fields_as_text(doc)["ticker"].alias("ticker")


def market_timestamp_field(doc: Column | str) -> Column:
    """The top-level epoch-second timestamp as a zone-less timestamp."""
    return epoch_text_to_ntz(quote_fields_as_text(doc)["timestamp"]).alias("market_timestamp")


def bronze_quotes(raw: DataFrame, doc_col: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every raw document into the ten bronze columns.

    ``keep`` names raw columns (such as ``loaded_at``) to carry along after the bronze
    columns. The document is parsed once; all fields are read from that one struct.
    The parse sits inside a generator (``inline`` of a one-element array), which the
    optimizer cannot push filters through: a later filter on a bronze or silver column
    reads the parsed struct instead of parsing the document again for each predicate.
    """
    one_row = F.struct(quote_fields_as_text(doc_col).alias("_q"), *[F.col(c) for c in keep])
    parsed = raw.select(F.inline(F.array(one_row)))
    q = F.col("_q")
    return parsed.select(
        decimal_text_to_double(q["current_price"]).alias("current_price"),
        F.lit(None).cast("double").alias("change_amount"),
        F.lit(None).cast("double").alias("change_percent"),
        decimal_text_to_double(q["high_price"]).alias("day_high"),
        decimal_text_to_double(q["low_price"]).alias("day_low"),
        decimal_text_to_double(q["open_price"]).alias("day_open"),
        decimal_text_to_double(q["previous_close_price"]).alias("prev_close"),
        epoch_text_to_ntz(q["timestamp"]).alias("market_timestamp"),
        q["ticker"].alias("ticker"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        *keep,
    )


def drop_null_price(bronze: DataFrame) -> DataFrame:
    """Silver's only filter: drop rows whose current price is NULL."""
    return bronze.where(F.col("current_price").isNotNull())


def silver_projection(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename ticker to symbol and put the columns in silver's order; no rounding."""
    cols = [F.col("ticker").alias("symbol")] + [F.col(c) for c in SILVER_COLUMNS[1:]]
    return bronze.select(*cols, *keep)


def round_prices(df: DataFrame) -> DataFrame:
    """Round the four day prices to 2 decimals and change_percent to 4, as silver does."""
    return df.withColumns(
        {
            "day_high": round_half_up(F.col("day_high"), 2),
            "day_low": round_half_up(F.col("day_low"), 2),
            "day_open": round_half_up(F.col("day_open"), 2),
            "prev_close": round_half_up(F.col("prev_close"), 2),
            "change_percent": round_half_up(F.col("change_percent"), 4),
        }
    )


def silver_quotes(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean bronze quotes: drop NULL prices, rename, round; repeats stay repeated."""
    return round_prices(silver_projection(drop_null_price(bronze), keep))


def silver_from_raw(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """raw -> bronze -> silver in one lazy plan."""
    return silver_quotes(bronze_quotes(raw, keep=keep), keep)
