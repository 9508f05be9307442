"""Near-duplicate documents by SimHash and ball hashing.

A fingerprint has one bit per bit position of the shingle hashes: 1 if more
than half of the document's shingles have it set.  Two documents are linked
if their fingerprints differ in at most ``distance`` bits.

To find the links, every distinct fingerprint emits all variants within half
that distance.  Two balls of half the distance meet if it is even; for an odd
distance the bits are cut into three groups and each group is left out in
turn, since leaving out the group with a differing bit makes the distance
even.  Variants are shuffled on their value, so linked fingerprints meet at
some variant, where their distance is verified.  Fingerprints that meet at
one variant are joined by a spanning forest of true links, not by all pairs.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text of fewer words than a shingle is one shingle; null, empty and
blank texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.operators.components import connected_components
from lastmile.operators.checkpoints import kept

BITS = 64
HASH_SEED = 42
# Hashes whose bits are counted at once, to bound memory on long texts.
HASHES_AT_ONCE = 65_536


def text_fingerprint(text: bytes, words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), ends[min(words, len(found)) - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        some = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of each text as a bigint."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in texts), pa.int64())

    return simhash(text.cast("binary"))


def balls(distance: int) -> list[tuple[int, int]]:
    """What a fingerprint emits: pairs of a mask to keep and bits to flip,
    as signed 64-bit integers."""
    cuts = [0, 21, 42, BITS] if distance % 2 else [0, 0]
    out = []
    for low, high in zip(cuts, cuts[1:]):
        free = [b for b in range(BITS) if not low <= b < high]
        keep = sum(1 << b for b in free)
        for changed in range(distance // 2 + 1):
            out += [(keep, sum(1 << b for b in flips)) for flips in combinations(free, changed)]
    return [tuple(int(np.uint64(x).astype(np.int64)) for x in pair) for pair in out]


def _forest(met: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among fingerprints that met."""
    waiting = np.ones(len(met), dtype=bool)
    while waiting.any():
        reached = [int(waiting.argmax())]
        waiting[reached[0]] = False
        while reached:
            one = met[reached.pop()]
            near = np.flatnonzero(waiting & (np.bitwise_count(met ^ one) <= distance))
            waiting[near] = False
            reached += near.tolist()
            yield from ((int(one), int(other)) for other in met[near])


def _links(variant: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    """Verified links among rows sorted by variant."""
    starts = np.flatnonzero(np.concatenate(([True], variant[1:] != variant[:-1])))
    sizes = np.diff(np.append(starts, len(variant)))
    twos = starts[sizes == 2]
    a, b = prints[twos], prints[twos + 1]
    near = np.bitwise_count(a ^ b) <= distance
    pairs = {*zip(a[near].tolist(), b[near].tolist())}
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        pairs.update(_forest(prints[start : start + size], distance))
    ends = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect the near fingerprints of a table with
    one bigint column of distinct fingerprints."""
    one = F.col(f"`{prints.columns[0]}`")
    emitted = F.explode(F.array(*(F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in balls(distance))))
    variants = prints.select(one.alias("print"), emitted.alias("ball")).select(
        F.col("ball.keep").bitwiseAND(F.col("print")).bitwiseXOR(F.col("ball.flip")).alias("variant"), "print"
    )

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                held = np.hstack([held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]])
                # The last variant may go on in the next batch.
                whole = int(np.searchsorted(held[0], held[0, -1]))
                yield _links(held[0, :whole], held[1, :whole], distance)
                held = held[:, whole:]
        yield _links(held[0], held[1], distance)

    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(verified, "a bigint, b bigint")


def _grouped(docs: DataFrame, doc_id: str, text: str, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``fingerprint`` of every row; ``first_id`` and the group's
    ``root`` of every distinct fingerprint."""
    marked = kept(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    return marked, distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """Group of near-duplicate documents for every row.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``: the
    smallest id that can be reached over links, null only if no document of
    the group has an id.  Repeated rows stay repeated.
    """
    marked, grouped = _grouped(docs, doc_id, text, words, distance)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """One row of ``docs`` for every group of near-duplicates.

    It is the one with the smallest id, or one without id if the group has no
    other.  Rows are told apart by fingerprint and id, so different texts that
    have no id or share one all stay.
    """
    _, grouped = _grouped(docs, doc_id, text, words, distance)
    order = F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")
    first = grouped.groupBy("root").agg(F.min(order).alias("first"))
    # The id's hash is never null, so one shuffle serves the join and what follows.
    keys = ["__fingerprint", "__id"]
    first = first.select(F.col("first.fingerprint").alias(keys[0]), F.xxhash64("first.first_id").alias(keys[1]))
    marked = docs.withColumn(keys[0], fingerprint(F.col(text), words)).withColumn(keys[1], F.xxhash64(doc_id))
    return marked.join(first, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
