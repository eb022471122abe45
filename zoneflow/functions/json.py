"""JSON message values: packing rows and decoding them back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def encode_row(columns: list[str] | None = None) -> Column:
    """One JSON object per row; null fields are left out, an all-null row is ``{}``.

    NaN and infinite doubles are written as the JSON texts NaN and Infinity.
    """
    cols = [F.col(c) for c in columns] if columns else [F.col("*")]
    return F.to_json(F.struct(*cols))


def value_text(col: Column | str = "value") -> Column:
    """A binary message value as text; invalid UTF-8 bytes become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_value(text: Column, schema: T.StructType) -> Column:
    """Decode JSON text into ``schema``.

    Field names match exactly; a field of the wrong JSON type is null while the
    other fields stay, but a text field takes a number or object as its JSON text.
    Text that is not exactly one JSON object (also one with anything after it, or
    with single quotes) gives null.
    """
    # As the one element of a list and a field of an object, anything after the value breaks the JSON.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    outer = F.from_json(
        F.concat(F.lit('{"_":'), text, F.lit("}")), T.StructType([T.StructField("_", schema)]), {"allowSingleQuotes": "false"}
    )
    return F.when(alone, outer.getField("_"))


def decode_status(text: Column, schema: T.StructType) -> tuple[Column, Column]:
    """``(ok, reason)`` of a message text against ``schema``.

    reason is ``empty`` for empty or blank text, ``not_json`` for text that is
    not one JSON object, ``no_fields`` for an object without any known field
    of usable type, else null; ok is true exactly when reason is null.
    """
    decoded = decode_value(text, schema)
    present = F.greatest(*[decoded.getField(f.name).isNotNull() for f in schema.fields])
    reason = (
        F.when(text.isNull() | (F.regexp_replace(text, r"\s", "") == ""), F.lit("empty"))
        .when(decoded.isNull(), F.lit("not_json"))
        .when(~F.coalesce(present, F.lit(False)), F.lit("no_fields"))
    )
    return reason.isNull(), reason
