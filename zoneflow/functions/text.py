"""Text cleaning used between the bronze and silver zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that survive cleaning: ASCII letters, digits and , . \ " '
# (as a Java regex character class, negated to match what is removed).
CLEAN_REMOVE_PATTERN = "[^a-zA-Z0-9,.\\\\\"']"

# Text a null value becomes when cleaned, unless null is preserved.
NULL_TOKEN = "None"


def clean_text(col: Column | str, null_token: str | None = NULL_TOKEN) -> Column:
    """Strip every character except ASCII letters, digits and , . \\ " '.

    A null value becomes ``null_token`` (the text ``None`` by default) before
    cleaning; with ``null_token=None`` null stays null and a value that cleans
    to the empty text becomes null as well.
    """
    c = F.col(col) if isinstance(col, str) else col
    if null_token is None:
        cleaned = F.regexp_replace(c, CLEAN_REMOVE_PATTERN, "")
        return F.when(cleaned != "", cleaned)
    return F.regexp_replace(F.coalesce(c, F.lit(null_token)), CLEAN_REMOVE_PATTERN, "")


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string-typed columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def clean_columns(
    df: DataFrame,
    columns: list[str] | None = None,
    null_token: str | None = NULL_TOKEN,
) -> DataFrame:
    """Clean the given columns (default: every string column) in one projection."""
    targets = set(text_columns(df) if columns is None else columns)
    return df.select(
        [clean_text(F.col(n), null_token).alias(n) if n in targets else F.col(n) for n in df.columns]
    )


def normalize_code(col: Column | str) -> Column:
    """Country code with edge spaces removed and upper-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def normalize_name(col: Column | str) -> Column:
    """Name trimmed, lower-cased and with runs of white space made one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
