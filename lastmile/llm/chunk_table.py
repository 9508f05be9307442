"""Token ids of texts, looked up chunk by chunk.

When no token can reach across a chunk border, a text's ids are the ids of
its chunks one after the other.  Most words of a corpus repeat, so each task
keeps a table from chunk to ids, segments a chunk only when it is new and
joins the ids back in the order of the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts looked up together; their new chunks are segmented in one call.
TEXTS_AT_ONCE = 64

# Bytes of text worked on together.
BYTES_AT_ONCE = 8 << 20


class ChunkTable:
    """Ids by distinct chunk, in bounded memory.

    ``limit`` chunks are held as recent ones.  When they are full they become
    the older half and a new half begins, so frequent chunks stay while rare
    ones go.  Chunks above ``longest`` characters are segmented but not held.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        segment: Callable[[list[str]], list[list[int]]],
        limit: int = 50_000,
        longest: int = 60,
    ):
        self.split, self.segment, self.limit, self.longest = split, segment, limit, longest
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        if len(self.recent) > self.limit:
            self.older, self.recent = self.recent, {}
        table, passing, new = self.recent, [], []
        chunks = [self.split(t) for t in texts]
        for chunk in set().union(*chunks).difference(table):
            if (known := self.older.get(chunk)) is not None:
                table[chunk] = known
            else:
                new.append(chunk)
        for chunk, ids in zip(new, self.segment(new) if new else []):
            table[chunk] = array("i", ids).tobytes()
            if len(chunk) > self.longest:
                passing.append(chunk)
        found = [b"".join([table[c] for c in row]) for row in chunks]
        for chunk in passing:
            del table[chunk]
        return found


def groups(column: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow column in small groups; null reads as empty."""
    for start in range(0, len(column), TEXTS_AT_ONCE):
        yield [t or "" for t in column.slice(start, TEXTS_AT_ONCE).to_pylist()]


def byte_groups(column: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """Consecutive parts of an Arrow column of texts, about equal in bytes;
    null reads as empty."""
    texts = pc.fill_null(column, "")
    group = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // size
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def ids_by_word(texts: pa.Array, segment: Callable[[pa.Array], pa.ListArray], end_id: int) -> pa.ListArray:
    """The ids of each text, then ``end_id``, for a tokenizer that drops white
    space: the distinct words are segmented together, each once, and their ids
    are taken to all their places."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    borders = words.offsets.to_numpy()
    del words
    taken = segment(coded.dictionary).take(coded.indices)
    ends = taken.offsets.to_numpy()[borders - borders[0]]
    ids = np.insert(taken.values.to_numpy(), ends[1:], end_id)
    return pa.ListArray.from_arrays(ends + np.arange(len(ends), dtype=np.int32), ids)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as an Arrow column of integer lists."""
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), dtype="<i4"))


def packed_ids(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of an Arrow column as a 32-bit array; null reads as empty."""
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
    for start, end, valid in zip(ends[:-1], ends[1:], column.is_valid().to_numpy(zero_copy_only=False)):
        yield values[start:end] if valid else values[:0]
