"""Text normalisation.

Spark's ``trim`` only removes ASCII spaces and ``initcap`` only splits on
spaces, while the sheets carry tabs, no-break spaces and names such as
``sin-moradores``.  These helpers give the cleaning rules the sheets need.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.functions._col import ColumnOrName, as_col

# Every character Python's str.isspace() accepts (tab, line breaks, the
# separators U+001C..U+001F, no-break space and the Unicode space
# separators), built by rule so stripping matches str.strip().
WHITESPACE = "".join(chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace())
# The same set as a regular-expression character class, for Java and RE2.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in WHITESPACE) + "]"
_INNER_WHITESPACE = WHITESPACE_CLASS + "+"
# Any single character that is neither a letter nor a space.
_NON_LETTER_NON_SPACE = r"([^\p{L} ])"
# Combining marks left behind once accented letters are decomposed (NFD).
_COMBINING_MARKS = r"\p{M}+"


def strip_text(c: ColumnOrName) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def squeeze_spaces(c: ColumnOrName) -> Column:
    """Strip both ends and collapse inner white-space runs to one space."""
    return F.regexp_replace(strip_text(c), _INNER_WHITESPACE, " ")


def title_case(c: ColumnOrName) -> Column:
    """Capitalise the first letter of every run of letters, lower the rest.

    ``sin-moradores`` becomes ``Sin-Moradores`` and ``ab12cd`` becomes
    ``Ab12Cd``: a run restarts after any character that is not a letter.

    ``initcap`` only starts words after a space, so a space is inserted after
    every other non-letter, ``initcap`` runs, and exactly those spaces are
    removed again.  All three steps are built-in expressions, so the
    projection stays inside whole-stage code generation.
    """
    spaced = F.regexp_replace(as_col(c), _NON_LETTER_NON_SPACE, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _NON_LETTER_NON_SPACE + " ", "$1")


def _accent_table() -> tuple[str, str]:
    """Composed letters with diacritics and their base letters.

    Built by rule from all of Unicode: a letter whose canonical decomposition
    is a letter followed only by combining marks maps to that letter.
    """
    src, dst = [], []
    for ch in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if len(parts) > 1 and base.isalpha() and all(
            unicodedata.combining(m) for m in marks
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE_LETTERS = _accent_table()


def fold_accents(c: ColumnOrName) -> Column:
    """Replace letters carrying diacritics by their base letter, keeping case.

    Composed letters are translated (``á`` to ``a``, ``Ñ`` to ``N``) and
    combining marks of decomposed spellings are dropped, so both spellings
    of a name fold to the same text.
    """
    return F.regexp_replace(F.translate(as_col(c), _ACCENTED, _BASE_LETTERS), _COMBINING_MARKS, "")
