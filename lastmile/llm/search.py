"""Exact top-k search by BM25 with block-max pruning.

An index is stored in shards of neighbouring documents, one row for each.  It
lists every document's distinct terms and how often they occur.  When a shard
is searched, its documents form blocks.  The most common terms, which would have
the longest postings, have the largest contribution to every block instead; all
other terms are looked up in their postings.  Together they give a bound for each
query and block.  The blocks with the highest bounds are scored first; of all
others, only those whose bound reaches the k-th best score found so far, so
skipping never changes the result.  Many queries are taken at a time: bounds and
scores from common terms are then products of small tables.  These are rough, and
whatever may be among the best is scored exactly afterwards.
Document frequencies and the mean length come from all documents, hence the
scores of different shards are comparable and their best lists merge into the
exact answer.

Queries may be as many as the documents themselves.  They are taken in blocks
of about ``QUERY_BYTES`` of text, and each block is sent to every shard, so
neither documents nor queries are ever shuffled in copies.  A pass over the index
has one task for each core, which searches its shards one after the other and
returns only the k best of them all, so what is stored grows with the input alone,
not with the number of shards.  There are as many passes as query blocks; larger
blocks need fewer passes and more memory.

Terms are runs of characters other than ASCII white space, with A-Z in lower
case.  Ties go to the smaller id.  Queries without terms, or whose terms occur
nowhere, find nothing; null and empty documents are never found.  Rows without
an id neither ask nor count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from lastmile.llm.chunk_table import byte_groups
from lastmile.llm.stored import scratch_folder

K1, B = 1.2, 0.75
SHARD_BYTES = 16 << 20
QUERY_BYTES = 32 << 20
# Documents of a block; shards of very many documents have larger blocks.
BLOCK_DOCS, MOST_BLOCKS = 64, 256
# Blocks that are scored before the others of a shard.
FIRST_BLOCKS = 8
# Terms of a shard that have a column instead of postings.
COMMON_TERMS = 512
# Numbers in a table of documents by common terms, and in one of queries by documents.
CELLS = 1 << 22
ASKED_CELLS = 1 << 19
# Documents whose exact scores are computed at a time.
EXACT_ROWS = 4096
# Rough scores are sums of single-precision numbers and differ by less than this share.
SLACK = 1e-4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACES = "[ \t-\r]+"
# ``words`` and ``counts`` list the distinct terms of one document after the
# other, ``distinct`` of them for each; ``found`` counts the documents by term.
SHARD = (
    "ids array<bigint>, lengths array<int>, distinct array<int>, words array<int>, counts array<int>,"
    " terms array<string>, found array<int>"
)
FOUND = "query_id bigint, doc_id bigint, score double"


def _shard(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    owner = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    coded = split.flatten().dictionary_encode()
    del split
    codes = coded.indices.to_numpy().astype(np.int64)
    # White space at the ends of a text leaves an empty word.
    blank = pc.index(coded.dictionary, "").as_py()
    owner, codes = owner[codes != blank], codes[codes != blank]
    size = max(1, len(coded.dictionary))
    places, counts = np.unique(owner * size + codes, return_counts=True)
    words = places % size
    columns = {
        "ids": ids.to_numpy(),
        "lengths": np.bincount(owner, minlength=len(texts)).astype(np.int32),
        "distinct": np.bincount(places // size, minlength=len(texts)).astype(np.int32),
        "words": words.astype(np.int32),
        "counts": counts.astype(np.int32),
        "terms": coded.dictionary,
        "found": np.bincount(words, minlength=len(coded.dictionary)).astype(np.int32),
    }
    return pa.RecordBatch.from_pydict({n: pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for n, c in columns.items()})


def _shards(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in byte_groups(batch.column(1), size):
            yield _shard(batch.column(0).slice(at, len(texts)), texts)
            at += len(texts)


class Shard:
    """One shard as an inverted index.

    The most common terms have a column each, with the weight in every document
    and the largest one in every block; all other terms have a list of postings."""

    def __init__(self, row: dict[str, pa.Array], mean_length: float):
        self.ids, self.terms = row["ids"].to_numpy(), row["terms"]
        distinct, tf, found = row["distinct"].to_numpy(), row["counts"].to_numpy().astype(np.float64), row["found"].to_numpy()
        norm = K1 * (1 - B + B * row["lengths"].to_numpy() / mean_length)
        weights = tf * (K1 + 1) / (tf + np.repeat(norm, distinct))
        owner, words = np.repeat(np.arange(len(self.ids)), distinct), row["words"].to_numpy()

        size = max(BLOCK_DOCS, -(-len(self.ids) // MOST_BLOCKS))
        self.blocks = -(-len(self.ids) // size)
        self.places = self.blocks * size
        common = np.argsort(-found, kind="stable")[: min(COMMON_TERMS, CELLS // self.places)]
        self.column = np.full(len(found), -1)
        self.column[common] = np.arange(len(common))
        column = self.column[words]
        listed = column < 0
        self.common = np.zeros((self.places, len(common)))
        self.common[owner[~listed], column[~listed]] = weights[~listed]
        self.rough = self.common.astype(np.float32).reshape(self.blocks, size, len(common))
        self.largest = self.rough.max(axis=1)

        order = np.argsort(words[listed], kind="stable")
        self.owner, self.weights = owner[listed][order], weights[listed][order]
        self.first = np.append(0, np.cumsum(np.where(self.column < 0, found, 0)))

    def find(
        self, query: np.ndarray, at: np.ndarray, weight: np.ndarray, least: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of all documents that may be among the k best.

        The queries are numbered from 0, each with the score that it asks for in
        ``least``; their terms are given by their places in the shard."""
        column = self.column[at]
        listed = column < 0
        asked = np.zeros((len(least), self.common.shape[1]))
        asked[query[~listed], column[~listed]] = weight[~listed]
        start, end = self.first[at[listed]], self.first[at[listed] + 1]
        postings = ranges(start, end)
        cells = np.repeat(query[listed] * self.places, end - start) + self.owner[postings]
        parts = rounded(np.repeat(weight[listed], end - start), self.weights[postings])
        # Without any posting the sums would be whole numbers.
        sums = np.bincount(cells, parts, len(least) * self.places).astype(np.float64, copy=False)
        rest = sums.reshape(len(least), self.blocks, -1)

        rough = asked.astype(np.float32)
        least = least.copy()
        bounds = rough @ self.largest.T + rest.max(axis=2)
        # The most promising blocks set the score that all others must reach.
        first = np.argsort(-bounds, axis=1)[:, :FIRST_BLOCKS]
        promising = np.zeros(bounds.shape, dtype=bool)
        np.put_along_axis(promising, first, True, axis=1)
        scores = np.zeros(rest.shape, dtype=np.float32)
        for some in (promising, ~promising):
            reached = some & (bounds * (1 + SLACK) >= least[:, None])
            for block in np.flatnonzero(reached.any(axis=0)):
                those = np.flatnonzero(reached[:, block])
                scores[those, block] = rough[those] @ self.rough[block].T + rest[those, block]
            if some is promising:
                best = np.take_along_axis(scores, first[:, :, None], axis=1).reshape(len(least), -1)
                if k <= best.shape[1]:
                    least = np.maximum(least, np.partition(best, -k, axis=1)[:, -k])

        scores, rest = scores.reshape(len(least), -1), rest.reshape(len(least), -1)
        query, place = np.nonzero((scores > 0) & (scores * (1 + SLACK) >= least[:, None]))
        found = scores[query, place]
        order, rank = ranked(query, -found)
        last = order[rank == k - 1]
        least[query[last]] = np.maximum(least[query[last]], found[last])
        near = found * (1 + SLACK) >= least[query]
        query, place = query[near], place[near]
        exact = rest[query, place]
        for i in range(0, len(query), EXACT_ROWS):
            part = slice(i, i + EXACT_ROWS)
            exact[part] += rounded(asked[query[part]], self.common[place[part]]).sum(axis=1)
        return query, self.ids[place], exact


def rounded(weights: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Products as multiples of a small power of two, in place of ``weights``: their
    sum is the same in any order, so equal texts have equal scores in all shards."""
    weights *= others
    weights *= 2.0**32
    np.rint(weights, out=weights)
    weights *= 2.0**-32
    return weights


def ranked(query: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by query and keys, and every row's place within its query, from 0."""
    order = np.lexsort((*reversed(keys), query))
    return order, np.arange(len(order)) - np.searchsorted(query[order], query[order])


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one range after the other."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


@dataclass
class QueryBlock:
    """Queries with their weighted terms, each given by its place in ``terms``."""

    ids: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    terms: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> QueryBlock:
        asked = rows["terms"].combine_chunks()
        coded = asked.flatten().dictionary_encode()
        ends = np.append(0, np.cumsum(asked.value_lengths().to_numpy()))
        weights = rows["weights"].combine_chunks().flatten().to_numpy()
        return cls(rows["query_id"].to_numpy(), ends, coded.indices.to_numpy(), weights, coded.dictionary)

    def search(self, shards: Iterator[Shard], k: int) -> pa.RecordBatch:
        """The k best documents of all the shards for each query."""
        asks = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        query, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        least = np.zeros(len(self.ids))
        for shard in shards:
            at = pc.fill_null(pc.index_in(self.terms, shard.terms), -1).to_numpy()[self.words]
            step = max(1, ASKED_CELLS // shard.places)
            for first in range(0, len(self.ids), step):
                part = slice(self.ends[first], self.ends[min(first + step, len(self.ids))])
                known = at[part] >= 0
                found = shard.find(asks[part][known] - first, at[part][known], self.weights[part][known], least[first : first + step], k)
                query, ids, scores = (np.append(*both) for both in zip((query, ids, scores), (found[0] + first, *found[1:])))
            order, rank = ranked(query, -scores, ids)
            best = order[rank < k]
            query, ids, scores = query[best], ids[best], scores[best]
            last = rank[rank < k] == k - 1
            least[query[last]] = scores[last]
            # Its memory is free before the next one is built.
            del shard
        columns = [pa.array(self.ids[query], pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "doc_id", "score"])


def _weighted(queries: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """``query_id``, its ``terms`` and their ``weights``: rarity times frequency."""
    term = F.explode(F.split(F.translate("text", UPPER, LOWER), SPACES)).alias("term")
    times = queries.select("query_id", term).where("term != ''").groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("times"))
    listed = index.select(F.inline(F.arrays_zip("terms", "found"))).groupBy("terms").agg(F.sum("found").alias("n"))
    rarity = F.log(1 + (documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = F.sort_array(F.collect_list(F.struct("term", (rarity * F.col("times")).alias("weight"))))
    found = times.join(listed, F.col("term") == F.col("terms")).groupBy("query_id").agg(asked.alias("asked"))
    return found.select("query_id", F.col("asked.term").alias("terms"), F.col("asked.weight").alias("weights"))


@contextmanager
def _single_rows(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python one at a time: a shard is as large as many usual rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 1)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def top_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the k best
    documents for every query.  Both tables have ``doc_id`` and ``text``."""
    spark = docs.sparkSession
    path = scratch_folder(spark, "search")
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).where("doc_id is not null")
    queries = queries.select(F.col(doc_id).cast("bigint").alias("query_id"), F.coalesce(text, F.lit("")).alias("text"))
    queries = queries.where("query_id is not null")

    # One shard a file, so that tasks can share them out evenly.
    docs.mapInArrow(partial(_shards, shard_bytes), SHARD).write.option("maxRecordsPerFile", 1).parquet(f"{path}/index")
    index = spark.read.schema(SHARD).parquet(f"{path}/index")
    lengths = index.select(F.size("ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("terms"))
    documents, terms = lengths.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    mean_length = max(1, terms) / max(1, documents)

    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // query_bytes))
    asked = _weighted(queries, index, documents).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    asked.repartition("block").write.partitionBy("block").parquet(f"{path}/queries")
    stored = spark.read.schema("query_id bigint, terms array<string>, weights array<double>, block bigint").parquet(f"{path}/queries")

    tasks = spark.sparkContext.defaultParallelism
    for block in range(blocks):
        sent = spark.sparkContext.broadcast(QueryBlock.of(stored.where(F.col("block") == block).drop("block").toArrow()))

        def searched(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            rows = (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows))
            shards = (Shard({n: c.flatten() for n, c in zip(r.schema.names, r.columns)}, mean_length) for r in rows)
            yield sent.value.search(shards, k)

        with _single_rows(spark):
            index.coalesce(tasks).mapInArrow(searched, FOUND).write.parquet(f"{path}/found/part={block}")
        sent.destroy()

    best = W.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (
        spark.read.schema(FOUND).parquet(f"{path}/found")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "doc_id", "score")
    )
