"""JSON helpers shared by the ingest and bronze steps.

Quote documents are parsed once per row with a fixed all-string schema: Spark's JSON
reader returns a string field's content as is and any other JSON value (numbers,
booleans, objects) as its JSON text, so one parse yields every field in a form that the
typed casts below can read. Field names are matched case-sensitively, so a misnamed key
such as ``Current_Price`` never fills ``current_price``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The seven fields of a normalized quote message, in message order.
QUOTE_FIELDS = (
    "ticker",
    "current_price",
    "high_price",
    "low_price",
    "open_price",
    "previous_close_price",
    "timestamp",
)

PRICE_FIELDS = QUOTE_FIELDS[1:6]

QUOTE_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in QUOTE_FIELDS])

# Short keys of a quote API response and the message field each one becomes.
RESPONSE_KEYS = {
    "c": "current_price",
    "h": "high_price",
    "l": "low_price",
    "o": "open_price",
    "pc": "previous_close_price",
}

RESPONSE_TEXT_SCHEMA = StructType([StructField(key, StringType()) for key in RESPONSE_KEYS])

DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# From the end of the last match: everything but numbers, strings as a whole, then a number.
UP_TO_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'

# Epoch seconds of the first and the last second that a timestamp can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_ntz() -> Column:
    """The Unix epoch as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def quote_fields_as_text(doc: Column | str) -> Column:
    """Parse a JSON quote document into a struct of the quote fields as text."""
    return F.from_json(doc, QUOTE_TEXT_SCHEMA)


def decimal_text_to_double(text: Column) -> Column:
    """A number's text (or a string holding a decimal number) as a double.

    Any other text gives NULL, and so does a number too large for a double.
    """
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def epoch_text_to_seconds(text: Column) -> Column:
    """Epoch-second text rounded to the nearest second, halves up, as a long.

    NULL when not numeric or outside the years 1 to 9999.
    """
    seconds = F.floor(text.try_cast("decimal(38,18)") + F.lit(0.5).cast("decimal(2,1)")).try_cast("bigint")
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock timestamp, whatever the session zone."""
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def epoch_text_to_ntz(text: Column) -> Column:
    """Epoch-second text (number or numeric string) as TIMESTAMP_NTZ; NULL when not numeric."""
    return seconds_to_ntz(epoch_text_to_seconds(text))


def encode_quote(*cols: Column | str) -> Column:
    """Serialize quote columns to one JSON object, keeping NULL fields as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def parse_document(text: Column | str) -> Column:
    """Parse text as one JSON value without a schema; NULL when it does not parse.

    Bare NaN, repeated object keys, truncated text and text after the value do not parse.
    The parser alone would stop at the end of the first value. Only a single value parses
    both as an element of an array and as a field of an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')))
    return F.when(element.isNotNull(), F.try_variant_get(field, "$.value", "variant"))


def value_as_written(text: Column, doc: Column, key: str) -> Column:
    """A top-level value of a parsed document: a string's content, a number as it is spelled.

    ``doc`` is ``text`` parsed. Parsers respell numbers (1.0 becomes 1), so a number is read
    from the text after all its numbers have been put in quotes. Objects, arrays and
    booleans give their JSON text; a missing value or JSON null gives NULL.
    """
    parsed = F.try_variant_get(doc, f"$.{key}", "string")
    kind = F.schema_of_variant(F.try_variant_get(doc, f"$.{key}", "variant"))
    quoted = F.regexp_replace(text, UP_TO_NUMBER, '$1"$2"')
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(number, F.get_json_object(quoted, f"$.{key}")).otherwise(parsed)


def is_json_object(variant: Column) -> Column:
    """True when a parsed document is a JSON object."""
    return F.schema_of_variant(variant).startswith("OBJECT<")


def is_valid_utf8(binary: Column | str) -> Column:
    """True when the bytes are valid UTF-8; NULL for NULL bytes."""
    return F.is_valid_utf8(F.col(binary) if isinstance(binary, str) else binary)
