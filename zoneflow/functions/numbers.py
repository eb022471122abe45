"""Reading numbers out of free text without ever failing a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent numbers, NaN and Infinity, with optional sign and
# surrounding white space.  Spark's own cast also takes Java suffixes such as
# 80d or 80f; those are not numbers here.
NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$"
)

# Whole numbers with optional sign and surrounding white space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(col: Column | str) -> Column:
    """Text read as a double; null for empty, null or non-numeric text."""
    c = _col(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_integer(col: Column | str) -> Column:
    """Text read as a bigint; null unless the text is a whole number in range."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def is_finite(col: Column | str) -> Column:
    """True for a double that is neither NaN nor infinite; null for null."""
    c = _col(col)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


HOUR_MICROS = 3600 * 1_000_000


def utc_hour(ts: Column | str) -> Column:
    """The start of the whole UTC hour holding a timestamp, whatever the session time zone."""
    c = _col(ts)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / HOUR_MICROS) * HOUR_MICROS)
