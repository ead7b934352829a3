"""Column expressions used by the study operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from eventpanel.functions.columns import (
    DAY_MONTH_YEAR,
    compact_date,
    episode_key,
    high_intensity_flag,
    international_flag,
    nan_to_null,
    parse_day_month_year,
    parse_decimal_text,
    parse_integer_text,
    split_parts,
)

__all__ = [
    "DAY_MONTH_YEAR",
    "compact_date",
    "episode_key",
    "high_intensity_flag",
    "international_flag",
    "nan_to_null",
    "parse_day_month_year",
    "parse_decimal_text",
    "parse_integer_text",
    "split_parts",
]
