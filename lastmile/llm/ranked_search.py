"""Exact ranked search for a set of queries, with bounds on pairs of terms.

The index is stored in shards of neighbouring documents: for every term its
documents and how often it occurs in each.  For each pair of a shard's most
frequent terms, the blocks of documents that hold both are listed with the
largest score the two reach together there.  Frequent terms seldom peak in the
same document, so this is much less than the sum of their separate maxima.

A query takes its terms one by one, the most valuable first.  What the terms
still to come can add to a document of a block is bounded by single maxima and
by pairs of neighbouring terms, whichever combination is least.  Documents that cannot reach the k-th
best score even so are skipped, so the long lists of frequent terms are only
looked up for the few that are left.  The result is exact, and ties go to the
smaller id.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z in lower case.  Scores are integers, so they are equal on every machine.
Null and empty texts have no terms: they are never found and find nothing.
Queries are a set of bounded size, such as the items of a benchmark; every shard
sees those of their terms that it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from lastmile.llm.chunk_table import byte_groups

SHARD_BYTES = 32 << 20
BLOCK_DOCS = 128
# Terms of a shard whose pairs are listed; all others have bounds of their own.
PAIRED_TERMS = 48

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every byte of a text as it counts for terms: separators become spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

POSTINGS = "shard bigint, term string, docs array<int>, counts array<int>, ids array<bigint>, paired boolean"
PAIRS = "shard bigint, term string, other string, docs array<int>, most array<bigint>"
FOUND = "query_id bigint, doc_id bigint, score bigint"


def _shard(number: int, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """The postings of one shard; the row without term lists the documents'
    ids and their numbers of terms."""
    words = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
    coded = words.flatten().dictionary_encode()
    del words
    terms = coded.dictionary
    codes = coded.indices.to_numpy().astype(np.int64)
    # White space at the ends of a text leaves an empty word.
    real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.empty(0, dtype=bool)
    lengths = np.bincount(owner[real], minlength=len(texts))
    places, counts = np.unique(codes[real] * len(texts) + owner[real], return_counts=True)
    found, starts = np.unique(places // max(1, len(texts)), return_index=True)
    sizes = np.diff(np.append(starts, len(places)))
    paired = np.zeros(len(found) + 1, dtype=bool)
    paired[np.argsort(-sizes, kind="stable")[:PAIRED_TERMS]] = True
    ends = np.concatenate((np.append(starts, len(places)), [len(places) + len(texts)])).astype(np.int32)
    docs = np.concatenate((places % max(1, len(texts)), np.arange(len(texts)))).astype(np.int32)
    columns = [
        pa.array(np.full(len(found) + 1, number)),
        pa.concat_arrays([terms.take(pa.array(found)), pa.nulls(1, pa.string())]),
        pa.ListArray.from_arrays(ends, docs),
        pa.ListArray.from_arrays(ends, np.concatenate((counts, lengths)).astype(np.int32)),
        pa.concat_arrays([pa.nulls(len(found), pa.list_(pa.int64())), pa.array([ids.to_pylist()], pa.list_(pa.int64()))]),
        pa.array(paired),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "docs", "counts", "ids", "paired"])


def _postings(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        at = 0
        for texts in byte_groups(batch.column(1), size):
            _, ends, letters = texts.buffers()
            plain = pa.py_buffer(letters.to_pybytes().translate(TERM_BYTES) if letters else b"")
            words = pa.StringArray.from_buffers(len(texts), ends, plain, offset=texts.offset)
            yield _shard(number, batch.column(0).slice(at, len(texts)), words)
            number, at = number + 1, at + len(texts)


def _scores(docs: np.ndarray, counts: np.ndarray, weight: int, norms: np.ndarray) -> np.ndarray:
    counts = counts.astype(np.int64)
    return weight * (1_000_000_000 * counts // (1000 * counts + norms[docs]))


def _block_maxima(docs: np.ndarray, scores: np.ndarray, blocks: int) -> np.ndarray:
    most = np.zeros(blocks, dtype=np.int64)
    np.maximum.at(most, docs // BLOCK_DOCS, scores)
    return most


class Shard:
    """Documents and scored postings of one shard, read from the index."""

    def __init__(self, rows: pa.Table, documents: int, terms: int):
        self.ids, self.scores, self.asked, self.pairs = np.empty(0, np.int64), {}, {}, {}
        listed = rows.filter(pc.is_null(rows["term"]))
        lengths = listed["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        self.ids = listed["ids"].combine_chunks().flatten().to_numpy()
        self.norms = 12 * (75 + 25 * lengths * documents // max(1, terms))
        self.blocks = -(-len(self.ids) // BLOCK_DOCS)
        for row in range(rows.num_rows):
            term = rows["term"][row].as_py()
            if term is None:
                continue
            docs = rows["docs"][row].values.to_numpy()
            if (other := rows["other"][row].as_py()) is not None:
                most = np.zeros(self.blocks, dtype=np.int64)
                most[docs] = rows["most"][row].values.to_numpy()
                self.pairs[term, other] = self.pairs[other, term] = most
                continue
            scores = _scores(docs, rows["counts"][row].values.to_numpy(), rows["weight"][row].as_py(), self.norms)
            self.scores[term] = docs, scores, _block_maxima(docs, scores, self.blocks)
            for query in rows["asked"][row].as_py() or ():
                self.asked.setdefault(query["query_id"], []).append((term, query["times"]))

    def bounds(self, terms: list[tuple[str, int]]) -> list[np.ndarray]:
        """What each term and all after it can add to a document, by block."""
        rest = [np.zeros(self.blocks, dtype=np.int64)] * 2
        for at in range(len(terms) - 1, -1, -1):
            (term, times), (other, other_times) = terms[at], terms[at + 1] if at + 1 < len(terms) else (None, 0)
            most = self.scores[term][2]
            bound = times * most + rest[0]
            if (joint := self.pairs.get((term, other))) is not None:
                other_most, shared = self.scores[other][2], min(times, other_times)
                # A document has both terms, or only one of them.
                both = shared * joint + (times - shared) * most + (other_times - shared) * other_most
                either = np.maximum(times * most, other_times * other_most)
                bound = np.minimum(bound, np.maximum(both, either) + rest[1])
            rest = [bound, *rest]
        return rest[:-1]

    def best(self, terms: list[tuple[str, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for terms and how often they
        are asked for."""
        terms = sorted(terms, key=lambda t: (-t[1] * int(self.scores[t[0]][2].max()), t[0]))
        total, least = np.zeros(len(self.ids), dtype=np.int64), 1
        left = np.arange(len(self.ids))
        block = left // BLOCK_DOCS
        for (term, times), bound in zip(terms, self.bounds(terms)):
            docs, scores, _ = self.scores[term]
            left = left[total[left] + bound[block[left]] >= least]
            if len(left) < len(docs):
                places = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                hit = docs[places] == left
                total[left[hit]] += times * scores[places[hit]]
            else:
                total[docs] += times * scores
            if len(left) > k:
                least = max(least, int(np.partition(total[left], len(left) - k)[len(left) - k]))
        left = left[total[left] >= least]
        order = np.lexsort((self.ids[left], -total[left]))[:k]
        return self.ids[left[order]], total[left[order]]


def _terms(text: Column) -> Column:
    return F.explode(F.split(F.translate(text, UPPER, LOWER), SEPARATORS))


class RankedIndex:
    """A stored index.  ``documents`` and ``terms`` count the documents with any
    term and all their terms, repeats included."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings, self.pairs = spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/pairs")
        self.weights = spark.read.parquet(f"{path}/weights")
        self.documents, self.terms = _totals(self.postings)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES
    ) -> RankedIndex:
        """Writes the index of all documents to a new folder, in shards of about
        ``shard_bytes`` of text."""
        spark = docs.sparkSession
        texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
        texts.mapInArrow(partial(_postings, shard_bytes), POSTINGS).write.parquet(f"{path}/postings")
        postings = spark.read.parquet(f"{path}/postings")
        documents, terms = _totals(postings)
        found = postings.where("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("found"))
        weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("found") + 1))).cast("bigint")
        found.select("term", weight.alias("weight")).write.parquet(f"{path}/weights")

        def paired(key: tuple, rows: pa.Table) -> pa.Table:
            shard = Shard(rows, documents, terms)
            names = sorted(shard.scores)
            by_term = np.zeros((len(names), shard.blocks * BLOCK_DOCS), dtype=np.int64)
            for row, name in zip(by_term, names):
                row[shard.scores[name][0]] = shard.scores[name][1]
            out: list[list] = [[], [], [], []]
            for at, name in enumerate(names):
                others = by_term[at + 1 :]
                joint = np.where((others > 0) & (by_term[at] > 0), others + by_term[at], 0)
                most = joint.reshape(len(others), shard.blocks, BLOCK_DOCS).max(axis=2)
                for other, row in zip(names[at + 1 :], most):
                    blocks = np.flatnonzero(row)
                    for column, value in zip(out, (name, other, blocks, row[blocks])):
                        column.append(value)
            types = (pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            columns = [pa.array([key[0].as_py()] * len(out[0]), pa.int64()), *map(pa.array, out, types)]
            return pa.table(columns, names=["shard", "term", "other", "docs", "most"])

        frequent = postings.where("paired").join(spark.read.parquet(f"{path}/weights"), "term")
        listed = postings.where("term is null")
        rows = frequent.unionByName(listed, allowMissingColumns=True).drop("paired")
        for name, kind in (("other", "string"), ("asked", "array<struct<query_id: bigint, times: bigint>>"), ("most", "array<bigint>")):
            rows = rows.withColumn(name, F.lit(None).cast(kind))
        rows.groupBy("shard").applyInArrow(paired, PAIRS).write.parquet(f"{path}/pairs")
        return cls(spark, path)

    def search(self, queries: DataFrame, k: int = 20, query_id: str = "item_id", text: str = "text") -> DataFrame:
        """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the k best
        documents with a score above 0 for every query."""
        terms = queries.select(F.col(query_id).cast("bigint").alias("query_id"), _terms(F.col(text)).alias("term"))
        times = terms.where("term != ''").groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("times"))
        asked = times.groupBy("term").agg(F.collect_list(F.struct("query_id", "times")).alias("asked"))
        asked = asked.join(self.weights, "term")
        scored = self.postings.drop("paired").join(asked, "term")
        pairs = self.pairs.join(asked.select("term"), "term", "left_semi").join(
            asked.select(F.col("term").alias("other")), "other", "left_semi"
        )
        listed = self.postings.where("term is null").drop("paired")
        rows = scored.unionByName(pairs, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)
        documents, all_terms = self.documents, self.terms

        def searched(rows: pa.Table) -> pa.Table:
            shard = Shard(rows, documents, all_terms)
            found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
            for query, wanted in shard.asked.items():
                ids, scores = shard.best(wanted, k)
                for column, values in zip(found, (np.full(len(ids), query), ids, scores)):
                    column.append(values)
            return pa.table([np.concatenate(c) for c in found], names=["query_id", "doc_id", "score"])

        best = W.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
        return (
            rows.groupBy("shard")
            .applyInArrow(searched, FOUND)
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score")
        )


def _totals(postings: DataFrame) -> tuple[int, int]:
    lengths = postings.where("term is null").select(F.explode("counts").alias("n"))
    found = lengths.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    return found["documents"], found["terms"]
