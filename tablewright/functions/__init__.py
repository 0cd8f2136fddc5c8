"""Column expressions used by the cleaning and reporting jobs."""

from tablewright.functions.dates import column_date_format, parse_date, parse_date_first_match
from tablewright.functions.numeric import (
    correlation,
    correlation_direction,
    correlation_strength,
    format_amount,
    percent_of,
    round_half_even,
)
from tablewright.functions.text import WHITESPACE, capitalize_text, strip_text, title_text

__all__ = [
    "WHITESPACE",
    "capitalize_text",
    "column_date_format",
    "correlation",
    "correlation_direction",
    "correlation_strength",
    "format_amount",
    "parse_date",
    "parse_date_first_match",
    "percent_of",
    "round_half_even",
    "strip_text",
    "title_text",
]
