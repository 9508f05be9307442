"""Token ids of a corpus as Parquet files for selective reads.

Documents are written in ascending id order, one range of ids per file, with
their ids as a list column.  A file's token ids take few distinct values and
fit a dictionary, so they are stored as packed dictionary indexes; positions
and lengths rise slowly and are delta-encoded.  Small pages with a page index
inside bounded row groups let a reader fetch the tokens of a few documents,
or only the lengths, without reading the rest.

Token ids are those of a ``tokenizers`` file without special tokens around the
text, followed by ``end_id``.  Null text is written as empty text: only the
end id.  Rows without id come first; rows that share one keep the order of
their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from lastmile.llm.chunk_table import byte_groups, ids_by_word

# A full stop or comma between a letter and white space.  The tokenizer always
# parts it from the word, which then need not be segmented with and without it.
STOP = r"(\pL)([.,])(\s)"

# Texts whose distinct words are segmented together, in bytes.
BYTES_TOGETHER = 16 << 20

# Words handed to the tokenizer as one text, with a character between them that
# becomes a token of its own, and texts in a call, whose results take much room.
WORDS_TOGETHER = 100
TEXTS_TOGETHER = 200
BETWEEN = "\x01"

FILE_OPTIONS = {
    "parquet.block.size": 64 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 5000,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}


@lru_cache(maxsize=4)
def library(tokenizer: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer)


def word_ids(words: pa.Array, tokenizer: str) -> pa.ListArray:
    """The ids of each word of an Arrow column."""
    if pc.any(pc.match_substring(words, BETWEEN)).as_py():
        found = library(tokenizer).encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        return pa.array([f.ids for f in found], pa.list_(pa.int32()))
    (between,) = library(tokenizer).encode(BETWEEN, add_special_tokens=False).ids
    groups = pa.ListArray.from_arrays(np.append(np.arange(0, len(words), WORDS_TOGETHER), len(words)).astype(np.int32), words)
    texts = pc.binary_join(groups, f" {BETWEEN} ")
    parts = [np.empty(0, np.int32)]
    for at in range(0, len(texts), TEXTS_TOGETHER):
        some = texts.slice(at, TEXTS_TOGETHER).to_pylist()
        found = library(tokenizer).encode_batch_fast(some, add_special_tokens=False)
        parts += [np.array([*f.ids, between], dtype=np.int32) for f in found]
    ids = np.concatenate(parts)
    ends = np.flatnonzero(ids == between)
    starts = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
    return pa.ListArray.from_arrays(starts, np.delete(ids, ends))


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encodes every document and writes the files to a new folder."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            at = 0
            for texts in byte_groups(batch.column(2), BYTES_TOGETHER):
                parted = pc.replace_substring_regex(texts, STOP, r"\1 \2\3")
                ids = ids_by_word(parted, partial(word_ids, tokenizer=tokenizer), end_id)
                lengths = ids.value_lengths().to_numpy().astype(np.int64)
                ends = start + np.cumsum(lengths)
                part, id_ = (batch.column(i).slice(at, len(texts)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [part, id_, pa.array(ends - lengths), pa.array(lengths), ids],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids"],
                )
                start = int(ends[-1])
                at += len(texts)

    (
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(encoded, "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids array<int>")
        .write.options(**FILE_OPTIONS)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` of every document.

    The position of a file's first id comes from the lengths alone; there is
    one such row per file, so that side of the join stays small.
    """
    files = spark.read.parquet(path)
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        files.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    )
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )
