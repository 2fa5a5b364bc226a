"""Column expressions shared by the analyses."""

from marquee.functions.values import (
    MISSING,
    decade_label,
    decade_start,
    int_of,
    known,
    list_of,
    nullify,
    present,
    rating_decimal,
    rating_number,
    rating_of,
    rating_text_of,
    split_list,
    text_int,
)

__all__ = [
    "MISSING",
    "decade_label",
    "decade_start",
    "int_of",
    "known",
    "list_of",
    "nullify",
    "present",
    "rating_decimal",
    "rating_number",
    "rating_of",
    "rating_text_of",
    "split_list",
    "text_int",
]
