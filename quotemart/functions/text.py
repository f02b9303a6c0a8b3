"""Strict string parsers.

Spark's casts accept surrounding whitespace, ``NaN``, ``1d`` and ``2024-04``. These parsers return null instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def fold_label(text: Column | str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
