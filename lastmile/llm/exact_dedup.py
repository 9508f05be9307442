"""Exact deduplication against an index of live texts.

The index knows every live text by its digest.  Digests are dealt into buckets
of bounded size, and each bucket keeps a cuckoo filter beside its contents: the
full digest of every live text with its largest document id and the number of
documents that have it.  A digest the filter has never seen is new and needs no
look at the contents; a hit is verified there, since the filter may be wrong.
Deleting a text removes it from both.  A filter that overflows is replaced by
one of twice the size, filled from the stored digests.

Texts are equal if they are identical; null counts as the empty text.  The
SHA-256 of a text stands for it everywhere, so whole texts never move.  Every
task first reduces its documents to one row per digest, hence a text that a
third of all documents share costs a row per batch, not per document.  An empty
table adds nothing.  Documents without id count in a group, but never lead it
unless it has no others; then all of them stay, since nothing tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.operators.checkpoints import kept

SLOTS = 4
# Moves after which a filter counts as full.
MOST_MOVES = 200
DIGESTS_PER_BUCKET = 100_000
# A group with more than this share of all documents is joined by broadcast;
# there can be no more than 1,000 of them.
LARGE_GROUP = 1_000
CONTENTS = "bucket bigint, digest binary, keep_id bigint, group_size bigint, cells binary"


class CuckooFilter:
    """Which digests may be present, with deletion.

    A digest has a mark of 16 bits in one of two cells of four slots.  Either
    cell is found from the other and the mark, so marks can be moved without
    the digests.  Digests come as two 64-bit numbers each (rows of an array).
    """

    def __init__(self, size: int = 0, cells: np.ndarray | None = None):
        if cells is None:
            cells = np.zeros((1 << max(4, int(size * 1.2 / SLOTS).bit_length()), SLOTS), dtype=np.uint16)
        self.cells = cells

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys[:, 1] % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
        first = (keys[:, 0] & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, cell: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return cell ^ (marks.astype(np.int64) * 0x5BD1E995 & len(self.cells) - 1)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.cells[first] == marks[:, None]) | (self.cells[second] == marks[:, None])).any(axis=1)

    def _fill(self, cell: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Puts marks into free slots of their cells; returns which fitted."""
        order = np.argsort(cell, kind="stable")
        sorted_cells = cell[order]
        starts = np.flatnonzero(np.diff(sorted_cells, prepend=-1))
        turn = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
        free = self.cells[sorted_cells] == 0
        fits = turn < free.sum(axis=1)
        slot = (np.cumsum(free, axis=1) > turn[:, None]).argmax(axis=1)
        self.cells[sorted_cells[fits], slot[fits]] = marks[order][fits]
        done = np.zeros(len(cell), dtype=bool)
        done[order[fits]] = True
        return done

    def add(self, keys: np.ndarray) -> bool:
        """Adds digests; False if the filter overflowed and is of no more use."""
        marks, first, second = self._places(keys)
        left = ~self._fill(first, marks)
        marks, cell = marks[left], second[left]
        for move in range(MOST_MOVES):
            left = ~self._fill(cell, marks)
            if not left.any():
                return True
            marks, cell = marks[left], cell[left]
            # One mark per full cell takes the place of another, which moves on.
            at, chosen = np.unique(cell, return_index=True)
            moved = self.cells[at, move % SLOTS].copy()
            self.cells[at, move % SLOTS] = marks[chosen]
            marks[chosen], cell[chosen] = moved, self._other(at, moved)
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Removes digests that are known to be present."""
        for mark, *both in zip(*self._places(keys)):
            for cell in both:
                found = np.flatnonzero(self.cells[cell] == mark)
                if len(found):
                    self.cells[cell, found[0]] = 0
                    break


def _numbers(digests: list[bytes]) -> np.ndarray:
    """Two 64-bit numbers of each digest that its bucket doesn't depend on."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)[:, 1:3]


class Bucket:
    """Live texts of one bucket: the filter and the contents behind it."""

    def __init__(self, contents: dict[bytes, tuple[int | None, int]] | None = None, cells: bytes | None = None):
        self.contents = contents or {}
        if cells is None:
            self.resize(len(self.contents))
        else:
            self.filter = CuckooFilter(cells=np.frombuffer(cells, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def resize(self, size: int) -> None:
        """A new filter with room for ``size`` digests, or more if they don't fit."""
        self.filter = CuckooFilter(size)
        while self.contents and not self.filter.add(_numbers(list(self.contents))):
            size = 2 * size + 1
            self.filter = CuckooFilter(size)

    def add(self, digests: list[bytes], ids: list[int | None], sizes: list[int]) -> None:
        """Adds documents by digest; each digest occurs once in a call."""
        if not digests:
            return
        numbers = _numbers(digests)
        hits, new = self.filter.may_have(numbers), np.ones(len(digests), dtype=bool)
        for at in np.flatnonzero(hits).tolist():
            known = self.contents.get(digests[at])
            if known is not None:
                new[at] = False
                ids[at] = max((i for i in (known[0], ids[at]) if i is not None), default=None)
                sizes[at] += known[1]
        self.contents.update(zip(digests, zip(ids, sizes)))
        if new.any() and not self.filter.add(numbers[new]):
            self.resize(2 * len(self.contents))

    def remove(self, digests: list[bytes]) -> None:
        """Forgets texts, whatever number of documents has them."""
        live = [d for d in digests if self.contents.pop(d, None) is not None]
        if live:
            self.filter.remove(_numbers(live))


def text_digest(text: str = "text") -> F.Column:
    """SHA-256 of a text in UTF-8 as lower-case hexadecimal digits."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of a batch: the largest id and the number of rows."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "max"), ([], "count_all")])
        yield from table.rename_columns(["digest", "keep_id", "group_size"]).to_batches()


class TextIndex:
    """An index of live texts; adding or removing gives a new index.

    ``stored`` has one row per live text (``bucket``, ``digest``, ``keep_id``,
    ``group_size``) and one per bucket with its filter in ``cells``.  It is kept
    in the shared checkpoint folder.
    """

    def __init__(self, stored: DataFrame, buckets: int):
        self.stored, self.buckets = stored, buckets

    @classmethod
    def empty(cls, docs: DataFrame, expected: int) -> TextIndex:
        """An index for about ``expected`` different texts."""
        return cls(docs.sparkSession.createDataFrame([], CONTENTS), -(-max(1, expected) // DIGESTS_PER_BUCKET))

    def texts(self) -> DataFrame:
        """``text_sha256``, ``keep_id`` and ``group_size`` of every live text."""
        live = self.stored.where("digest is not null")
        return live.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")

    def _changed(self, rows: DataFrame, change) -> TextIndex:
        def run(key: tuple, old: pa.Table, new: pa.Table) -> pa.Table:
            bucket = _opened(old)
            for batch in new.to_batches(max_chunksize=10_000):
                change(bucket, batch)
            n = len(bucket.contents)
            ids, sizes = zip(*bucket.contents.values()) if n else ((), ())
            columns = [[key[0].as_py()] * (n + 1), [*bucket.contents, None], [*ids, None], [*sizes, None]]
            columns.append([None] * n + [bucket.filter.cells.tobytes()])
            types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary())
            return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=old.column_names)

        dealt = rows.withColumn("bucket", F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint"), F.lit(self.buckets)))
        changed = self.stored.groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInArrow(run, CONTENTS)
        return TextIndex(kept(changed), self.buckets)

    def add(self, docs: DataFrame) -> TextIndex:
        """The index with the documents (``doc_id``, ``text_sha256``) added."""
        digests = docs.select(F.unhex("text_sha256").alias("digest"), F.col("doc_id").cast("bigint").alias("doc_id"))

        def change(bucket: Bucket, batch: pa.RecordBatch) -> None:
            # Rows of different tasks can share a digest.
            merged = pa.Table.from_batches([batch]).group_by("digest").aggregate([("keep_id", "max"), ("group_size", "sum")])
            bucket.add(*(merged[c].to_pylist() for c in ("digest", "keep_id_max", "group_size_sum")))

        return self._changed(digests.mapInArrow(_reduced, "digest binary, keep_id bigint, group_size bigint"), change)

    def remove(self, texts: DataFrame) -> TextIndex:
        """The index without the given texts (``text_sha256``)."""
        digests = texts.select(F.unhex("text_sha256").alias("digest")).distinct()
        return self._changed(digests, lambda bucket, batch: bucket.remove(batch["digest"].to_pylist()))


def _opened(stored: pa.Table) -> Bucket:
    contents, cells = {}, None
    for digest, keep_id, size, filter_cells in zip(*(stored[c].to_pylist() for c in stored.column_names[1:])):
        if digest is None:
            cells = filter_cells
        else:
            contents[digest] = (keep_id, size)
    return Bucket(contents, cells)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of equal texts of every row.

    Returns ``doc_id``, ``keep_id`` (the largest id with the same text, whose
    row stays), ``group_size``, ``kept`` and ``text_sha256``.
    """
    marked = kept(docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256")))
    total = marked.count()
    groups = TextIndex.empty(docs, total).add(marked).texts()
    large = F.col("group_size") * LARGE_GROUP > total
    names = [F.col("text_sha256").alias("digest"), "keep_id", "group_size"]
    common = F.broadcast(groups.where(large).select(*names))
    found = marked.join(common, F.col("text_sha256") == F.col("digest"), "left").drop("digest")
    rest = found.where("group_size is null").select("doc_id", "text_sha256")
    others = rest.join(groups.where(~large), "text_sha256")
    return (
        found.where("group_size is not null")
        .unionByName(others)
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
