"""Document fingerprints that allow containment between unequal texts.

A fingerprint keeps every hash of the text's word shingles that lies below a
fixed fraction of the hash range, so its size follows the text's.  Because the
bound is the same everywhere, the fingerprint of a union is the union of the
fingerprints, and a short document can be found inside a long one.  A short
text may have no hash below the bound; it therefore keeps its ``LEAST``
smallest hashes in any case, and two fingerprints are compared below the
smaller of the bounds that each covers completely.

Words are runs of characters other than ASCII white space.  A text of fewer
words than a shingle is one shingle; null, empty and blank texts have an empty
fingerprint.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
FRACTION = 16
LEAST = 16
HIGHEST = (1 << 63) - 1
# Hashes are signed: the kept fraction is counted from the lowest one.
BOUND = -(1 << 63) + (1 << 64) // FRACTION
SEPARATOR = "."


def sketch(text: Column) -> Column:
    """Sorted distinct hashes kept of each text, an array of bigint."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - WORDS + 1))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k - 1) for k in range(WORDS))))

    def kept(hashes: Column) -> Column:
        below = F.filter(hashes, lambda h: h < BOUND)
        return F.when(F.size(F.array_distinct(below)) >= LEAST, F.array_sort(F.array_distinct(below))).otherwise(
            F.slice(F.array_sort(F.array_distinct(hashes)), 1, LEAST)
        )

    # An array of one element carries a value on to the next step, so that
    # each step is computed once.
    hashes = F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, shingles(w)).otherwise(F.array().cast("array<bigint>")))
    return F.element_at(F.transform(hashes, kept), 1)


def printable(sketch: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, F.hex), SEPARATOR)


def covered(sketch: Column) -> Column:
    """Bound below which a fingerprint holds every hash of its text."""
    return F.when(F.size(sketch) < LEAST, F.lit(HIGHEST)).otherwise(F.greatest(F.lit(BOUND - 1), F.array_max(sketch)))


def containment(a: Column, b: Column) -> Column:
    """Share, from 0 to 1, of the smaller text's shingles that the other has.

    Two empty fingerprints are alike; an empty one is unlike any other.
    """
    bound = F.least(covered(a), covered(b))
    smaller = F.least(*(F.size(F.filter(x, lambda h: h <= bound)) for x in (a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(smaller <= 0, 0.0).otherwise(
        F.size(F.array_intersect(a, b)) / smaller
    )
