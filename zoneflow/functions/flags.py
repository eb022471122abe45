"""Parsing of boolean flags stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_flag(col: Column | str) -> Column:
    """``true``/``false`` after trimming spaces and lower-casing; anything else null.

    Only spaces are trimmed, so a value framed by tabs stays unreadable.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(F.trim(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )
