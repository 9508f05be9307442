"""Mixing the sources of a corpus to target weights.

The words of each source form one stream, with its documents in pseudorandom
order, cut into blocks of fixed length.  The output consists of shards with
equally many slots.  Each shard draws its number of slots per source from a
multinomial law over what every source still has to give, so shards vary but
the mixture meets its targets.  The slots of a source, numbered over all
shards, take its blocks through a pseudorandom permutation of their indexes,
a new one for every pass over the source, and are joined with the blocks'
pieces of documents by index.

A source's target is its weight's share of all words, but at most ``most``
times its own words; what exceeds that is shared again by weight.  Since no
block is taken more often than that, no document is either.  Words are runs
of characters other than ASCII white space.  Null, empty and blank texts have
no words and never get into a mixture; documents without source form a source
of their own.  The same documents and seed give the same mixture.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.running_total import with_running_total
from lastmile.operators.checkpoints import kept

BLOCK_WORDS = 64
# Slots of one source in one shard are generated in runs of this length.
RUN_SLOTS = 65_536
# Texts that are Python objects at a time.
ROWS_AT_ONCE = 500
# A word with the white space after it.
WORD = re.compile(r"(?:^[ \t-\r]*)?[^ \t-\r]+[ \t-\r]*")


@F.arrow_udf(T.LongType())
def word_count(text: pa.Array) -> pa.Array:
    return pa.array((len(t.as_buffer().to_pybytes().split()) if t.is_valid else 0 for t in text), pa.int64())


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Target of each source: all words shared by weight, none above ``most``
    times its own size."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def draw_slots(slots: Sequence[int], shards: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """Yields shard, source, first slot and number of slots."""
    rng, left = np.random.default_rng(seed), np.array(slots, dtype=np.int64)
    given = np.zeros_like(left)
    for shard in range(shards):
        size, counts = -(-int(left.sum()) // (shards - shard)), np.zeros_like(left)
        while (missing := size - int(counts.sum())) > 0:
            free = left - counts
            counts += np.minimum(rng.multinomial(missing, free / free.sum()), free)
        yield from ((shard, i, int(given[i]), int(n)) for i, n in enumerate(counts) if n)
        left, given = left - counts, given + counts


def permuted(slot: Column, blocks: Column, key: Column, seed: int) -> Column:
    """Block that a slot takes: a pseudorandom permutation of the indexes 0 to
    ``blocks`` - 1 for every pass, by a Feistel network that walks on until it
    falls inside the range."""

    @F.arrow_udf("bigint")
    def walk(slot: pa.Array, blocks: pa.Array, key: pa.Array) -> pa.Array:
        at, n, k = (np.asarray(x.to_numpy(zero_copy_only=False), dtype=np.uint64) for x in (slot, blocks, key))
        turn, index = at // n, at % n
        half = np.uint64(1)
        bits = np.array([max(1, (int(x) - 1).bit_length() + 1 >> 1) for x in np.unique(n)], dtype=np.uint64)
        bits = bits[np.searchsorted(np.unique(n), n)]
        low = (half << bits) - half
        out, walking = index.copy(), np.ones(len(n), dtype=bool)
        while walking.any():
            b, m = bits[walking], low[walking]
            left, right = out[walking] >> b, out[walking] & m
            salt = k[walking] * np.uint64(0x9E3779B97F4A7C15) + turn[walking] * np.uint64(0xC2B2AE3D27D4EB4F)
            for step in range(4):
                mixed = (right + salt + np.uint64(seed * 4 + step)) * np.uint64(0xBF58476D1CE4E5B9)
                mixed ^= mixed >> np.uint64(29)
                mixed *= np.uint64(0x94D049BB133111EB)
                left, right = right, left ^ (mixed >> np.uint64(32)) & m
            out[walking] = left << b | right
            walking = out >= n
        return pa.array(out.astype(np.int64))

    return walk(slot, blocks, key)


class Mixture:
    """The mixture of one corpus.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``place`` (the document's first word in the corpus, null
    without words) for every row.  ``pieces`` has the words taken: ``shard``,
    ``slot``, ``turn`` (the pass over the source), ``place``, ``first_word``
    and ``n_words``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = (1, 2, 3),
        most: float = 3,
        shards: int = 256,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
        doc_id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        spark = docs.sparkSession
        sized = kept(
            docs.select(
                F.col(doc_id).alias("doc_id"),
                F.col(source).alias("source"),
                word_count(F.col(text).cast("binary")).alias("size"),
                F.xxhash64(F.lit(seed), F.col(doc_id)).alias("draw"),
            )
        )
        # One row per source: the list of sources is part of the mixture's
        # definition, not data that grows.
        totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
        names = sorted(totals, key=lambda s: (s is None, s or ""))
        sizes = [totals[s] for s in names]
        targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(names))], most)
        blocks = [-(-n // block_words) for n in sizes]
        slots = [round(t * b / n) if n else 0 for t, b, n in zip(targets, blocks, sizes)]
        starts = np.cumsum([0, *sizes]).tolist()

        known = spark.createDataFrame(
            [(n, i, *x) for i, (n, *x) in enumerate(zip(names, sizes, targets, blocks, starts))],
            "source string, number int, source_size bigint, target double, blocks bigint, source_start bigint",
        )
        ordered = with_running_total(
            sized.join(F.broadcast(known), sized["source"].eqNullSafe(known["source"])).drop(known["source"]),
            ["number", "draw", "doc_id", "size"],
            "size",
            "place",
        ).withColumn("place", F.when(F.col("size") > 0, F.col("place")))
        self.documents = ordered.select("doc_id", "source", "size", "source_size", "target", "place")

        start = F.col("place") - F.col("source_start")
        cut = (
            ordered.where("size > 0")
            .select("number", "size", "place", start.alias("start"))
            .withColumn(
                "block",
                F.explode(
                    F.sequence(
                        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
                    )
                ),
            )
            .withColumn("first_word", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")))
            .withColumn("end", F.least("size", (F.col("block") + 1) * block_words - F.col("start")))
            .select("number", "block", "place", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"))
        )
        drawn = [(*x, blocks[x[1]]) for x in draw_slots(slots, shards, seed)]
        runs = (
            spark.createDataFrame(drawn, "shard int, number int, first bigint, n bigint, blocks bigint")
            .withColumn("run", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(RUN_SLOTS))))
            .repartition("shard", "number", "run")
        )
        taken = runs.select(
            "shard",
            "number",
            "blocks",
            F.explode(
                F.sequence(
                    F.col("first") + F.col("run"), F.col("first") + F.least("n", F.col("run") + RUN_SLOTS) - 1
                )
            ).alias("slot"),
        ).select(
            "shard",
            "number",
            "slot",
            F.floor(F.col("slot") / F.col("blocks")).alias("turn"),
            permuted(F.col("slot"), F.col("blocks"), F.col("number"), seed).alias("block"),
        )
        # Each run of slots is one small row before it is expanded, and Spark
        # would judge the slots by that size and broadcast them.
        self.pieces = taken.join(cut.hint("merge"), ["number", "block"]).select(
            "shard", "slot", "turn", "place", "first_word", "n_words"
        )

    def taken(self) -> DataFrame:
        """``documents`` with ``taken``: the words the mixture takes from each,
        repeats counted."""
        counts = self.pieces.groupBy("place").agg(F.sum("n_words").alias("taken"))
        return (
            self.documents.join(counts, "place", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0).cast("bigint")))
            .drop("place")
        )

    def texts(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """The mixture as documents: ``docs`` with its own columns, one row for
        every run of adjacent words that a pass takes from a document.

        Words with a gap between them never share a row, so each text reads as
        it was written.  A document taken whole keeps its text as it is.  Ids are meant to be
        unique; rows that share one get the words taken from all of them.
        """
        spans = self.pieces.groupBy("place", "turn").agg(
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("__spans")
        )
        passes = self.documents.where("place is not null").join(spans, "place")
        passes = passes.select(F.col("doc_id").alias("__id"), "__spans")
        mixed = docs.join(passes, F.col(doc_id).eqNullSafe(F.col("__id")))
        return mixed.withColumn(text, F.explode(cut_words(F.col(text), F.col("__spans")))).select(*docs.columns)


@F.arrow_udf(T.ArrayType(T.StringType()))
def cut_words(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The given spans of words of each text, adjacent ones as one piece, with
    the white space after each word; the first word brings the white space
    before it."""

    def cut(value: str, wanted: list[dict]) -> list[str]:
        words = WORD.findall(value)
        if sum(s["n_words"] for s in wanted) >= len(words):
            return [value]
        runs: list[list[int]] = []
        for s in wanted:
            first, end = s["first_word"], s["first_word"] + s["n_words"]
            if runs and runs[-1][1] == first:
                runs[-1][1] = end
            else:
                runs.append([first, end])
        return ["".join(words[first:end]) for first, end in runs if first < len(words)]

    kind, done = pa.list_(pa.string()), []
    for at in range(0, len(text), ROWS_AT_ONCE):
        some = zip(*(c.slice(at, ROWS_AT_ONCE).to_pylist() for c in (text, spans)))
        done.append(pa.array([cut(t or "", s) for t, s in some], kind))
    return pa.concat_arrays(done) if done else pa.array([], kind)
