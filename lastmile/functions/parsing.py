"""Text-to-value parsing with the sheets' rules.

Spark 4 runs with ANSI mode on by default, where a plain ``cast`` of bad text
raises.  These parsers use ``try_cast`` behind an explicit shape check, so the
result does not depend on the session's ANSI or time-zone settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.functions._col import ColumnOrName, as_col
from lastmile.functions.text import strip_text

# ISO date or ISO date-time to the second, as the sheets write them.
ISO_DATE_OR_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_timestamp(c: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse text into ``timestamp_ntz``; anything unparsable becomes null.

    The text is stripped first.  ``YYYY-MM-DD`` and ``YYYY-MM-DD HH:MM:SS``
    are accepted when they name a real instant (``2025-02-30`` is null).
    Extra ``formats`` (Spark datetime patterns) are tried in order after that.
    """
    col = as_col(c)
    text = strip_text(col)
    # Most cells are already clean, so the strip only runs when the raw
    # text does not have the shape.
    parsed = F.when(col.rlike(ISO_DATE_OR_DATETIME), col.try_cast("timestamp_ntz")).when(
        text.rlike(ISO_DATE_OR_DATETIME), text.try_cast("timestamp_ntz")
    )
    candidates = [parsed] + [
        F.try_to_timestamp(text, F.lit(fmt)).try_cast("timestamp_ntz") for fmt in formats
    ]
    return F.coalesce(*candidates) if len(candidates) > 1 else parsed


def is_decimal_text(c: ColumnOrName) -> Column:
    """True when the text, after removing every '"' and stripping, is a decimal."""
    return strip_text(F.replace(as_col(c), F.lit('"'), F.lit(""))).rlike(DECIMAL_TEXT)


def parse_quoted_number(c: ColumnOrName, strict: bool = True) -> Column:
    """Parse a possibly quoted decimal such as ``' "0.25" '`` into a double.

    Null stays null.  Text that is not a decimal raises an error when
    ``strict`` (the whole job fails, as a wrong volume must not be summed
    silently), or becomes null otherwise.
    """
    col = as_col(c)
    cleaned = strip_text(F.replace(col, F.lit('"'), F.lit("")))
    value = cleaned.try_cast("double")
    bad = col.isNotNull() & ~cleaned.rlike(DECIMAL_TEXT)
    if strict:
        message = F.concat(F.lit("unparsable number: '"), col, F.lit("'"))
        return F.when(bad, F.raise_error(message)).otherwise(value)
    return F.when(~bad, value)


def parse_number(c: ColumnOrName) -> Column:
    """Text to double; unparsable text and NaN become null."""
    value = as_col(c).try_cast("double")
    return F.when(~F.isnan(value), value)


def parse_boolean(c: ColumnOrName) -> Column:
    """Exactly ``True`` or ``False``; any other text (``true``, ``1``) is null."""
    col = as_col(c)
    return F.when(col == "True", F.lit(True)).when(col == "False", F.lit(False))
