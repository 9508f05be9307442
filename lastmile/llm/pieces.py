"""SentencePiece encoding and decoding of whole texts.

In most models no piece holds the white-space marker after another
character, so segmentation never crosses from one marked word into the next.
Each distinct marked word is then segmented once per task and its ids are
joined back by position (``chunk_table``); a model without that property is
applied to the whole text.  Either way the ids are the library's own.

Null text encodes as empty text.  An input column named like the result is
replaced.  Equal texts always give equal ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lastmile.llm.chunk_table import ChunkTable, byte_groups, groups, id_lists, packed_ids

MARK = "▁"
# Markers (written as spaces) with the characters that follow them.
MARKED_WORD = re.compile(" *[^ ]+| +")


@lru_cache(maxsize=4)
def processor(model: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


def words_stand_alone(model: str) -> bool:
    """Whether the model keeps text as it is and never joins two words."""
    sp = processor(model)
    kept = sp.normalize(" a  ﬁ ") == f"{MARK * 2}a{MARK * 2}ﬁ{MARK}"
    return kept and not any(MARK in sp.id_to_piece(i).lstrip(MARK) for i in range(sp.vocab_size()))


def marked_words(text: str) -> list[str]:
    """Words of a text with their markers, less the one that the library puts
    before every text."""
    text = text.replace(MARK, " ")
    if "  " in text or not text.strip(" ") == text or not text:
        return [word[1:] for word in MARKED_WORD.findall(" " + text)] if text else []
    return text.split(" ")


def word_table(model: str) -> ChunkTable:
    sp = processor(model)
    if not words_stand_alone(model):
        return ChunkTable(lambda text: [text] if text else [], lambda texts: sp.encode(texts, num_threads=1), longest=0)
    # A marker alone at the end of a text is an empty word, for which the
    # library returns nothing.
    alone = sp.encode("a ")[len(sp.encode("a")) :]
    return ChunkTable(marked_words, lambda words: [ids or alone for ids in sp.encode(words, num_threads=1)])


def _encoded(batches: Iterator[pa.Array], model: str, ends: bool) -> Iterator[pa.ListArray]:
    sp, table = processor(model), word_table(model)
    first, last = (id_.to_bytes(4, "little") if ends else b"" for id_ in (sp.bos_id(), sp.eos_id()))
    for texts in batches:
        for part in byte_groups(texts):
            yield id_lists([first + ids + last for group in groups(part) for ids in table.ids(group)])


def _decoded(lists: pa.Array, model: str) -> pa.Array:
    sp = processor(model)
    return pa.array([sp.decode(ids.tolist()) for ids in packed_ids(lists)], pa.string())


def encode(text: Column, model: str, ends: bool = True) -> Column:
    """Piece ids of each text, between begin and end ids if ``ends``."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoded(batches, model, ends)

    # Spark copies a deterministic function into every use of its result, and
    # would encode each text once for its ids, once for their digest and so on.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, model: str) -> Column:
    """The text that each list of ids stands for; begin and end ids vanish."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return _decoded(lists, model)

    return decoded(ids)


def encode_and_decode(text: Column, model: str) -> Column:
    """``ids`` of each text between begin and end ids, and the ``text`` they stand
    for, made in one go: a second function would need workers of its own."""

    @F.arrow_udf("ids array<int>, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoded(batches, model, True):
            yield pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["ids", "text"])

    return both.asNondeterministic()(text)
