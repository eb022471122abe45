"""Column expressions: cleaning, number and flag parsing, JSON packing."""

from zoneflow.functions.flags import parse_flag
from zoneflow.functions.json import decode_status, decode_value, encode_row, value_text
from zoneflow.functions.numbers import is_finite, to_integer, to_number
from zoneflow.functions.text import clean_columns, clean_text, normalize_code, normalize_name, text_columns

__all__ = [
    "clean_columns",
    "clean_text",
    "decode_status",
    "decode_value",
    "encode_row",
    "is_finite",
    "normalize_code",
    "normalize_name",
    "parse_flag",
    "text_columns",
    "to_integer",
    "to_number",
    "value_text",
]
