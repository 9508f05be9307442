"""Column-level building blocks: text cleaning, parsing, dates and numbers.

Every function maps Columns to a Column and stays inside Spark's built-in
expressions, so it runs in the JVM and mostly inside whole-stage codegen.
"""

from lastmile.functions.text import fold_accents, squeeze_spaces, strip_text, title_case
from lastmile.functions.parsing import (
    is_decimal_text,
    parse_boolean,
    parse_number,
    parse_quoted_number,
    parse_timestamp,
)
from lastmile.functions.dates import (
    calendar_attributes,
    date_key,
    elapsed_days,
    timestamp_text,
)
from lastmile.functions.numbers import percent, round_half_even, round_decimal_half_even
from lastmile.functions.flags import on_time_flag, undelivered_flag

__all__ = [
    "calendar_attributes",
    "date_key",
    "elapsed_days",
    "fold_accents",
    "is_decimal_text",
    "on_time_flag",
    "parse_boolean",
    "parse_number",
    "parse_quoted_number",
    "parse_timestamp",
    "percent",
    "round_decimal_half_even",
    "round_half_even",
    "squeeze_spaces",
    "strip_text",
    "timestamp_text",
    "title_case",
    "undelivered_flag",
]
