"""Strict numeric parsing. Spark's casts alone would accept values such as '1.5d' and 'nan'."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, regexp_extract, regexp_replace, when

NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DECIMAL = rf"\A{NUMBER}\z"
# CSV fields with optional padding and quotes. Attributes are pass-through values, so they accept any
# serialized double, including NaN, infinity and an empty field.
FIELD = r'[ \r]*+(?:{0}|"(?:{0})")[ \r]*+'
NUMBER_FIELD = FIELD.format(NUMBER)
ATTRIBUTE_FIELD = FIELD.format(f"{NUMBER}|NaN|-?Infinity|")
DIGITS = r"\A[0-9]++\z"
BLANK = r"\A[ \r]*+\z"

JSON_SPACE = r"[ \t\r\n]*+"
JSON_NUMBER = rf"{JSON_SPACE}(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?){JSON_SPACE}"
JSON_PAIR = rf"\A{JSON_SPACE}\[{JSON_NUMBER},{JSON_NUMBER}\]{JSON_SPACE}\z"


def _to_finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def unquote_field(field: Column) -> Column:
    """Strip spaces and carriage returns, then one pair of enclosing double quotes."""
    return regexp_replace(btrim(field, lit(" \r")), r'(?s)\A"(.*)"\z', "$1")


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, decimal point and exponent; return null if invalid."""
    return when(text.rlike(DECIMAL), _to_finite_double(text))


def parse_unsigned_int(text: Column, data_type: str) -> Column:
    """Parse ASCII digits as the given integer type; return null on invalid input or overflow."""
    return when(text.rlike(DIGITS), text.try_cast(data_type))


def parse_json_pair(text: Column | str) -> tuple[Column, Column]:
    """Parse a JSON array of exactly two numbers into two columns, null on invalid input or overflow."""
    first, second = (
        _to_finite_double(regexp_extract(text, JSON_PAIR, group)) for group in (1, 2)
    )
    return first, second
