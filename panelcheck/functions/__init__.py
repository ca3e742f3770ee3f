"""Column-expression helpers: IEEE division, Python-style number text, quarter labels, number parsing."""

from panelcheck.functions.numeric import clean, fixed, ieee_div, is_missing, percent
from panelcheck.functions.text import (
    is_bad_number,
    parse_number,
    quarter_index,
    quarter_label,
    quarter_of_index,
    strip_blanks,
    well_formed_quarter,
)

__all__ = [
    "clean",
    "fixed",
    "ieee_div",
    "is_bad_number",
    "is_missing",
    "parse_number",
    "percent",
    "quarter_index",
    "quarter_label",
    "quarter_of_index",
    "strip_blanks",
    "well_formed_quarter",
]
