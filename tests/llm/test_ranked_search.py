"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastmile.llm import ranked_search
from lastmile.llm.ranked_search import RankedIndex

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, queries, k):
    """(query, rank, document, score) by the plain formula."""
    counted = {i: Counter(terms(t)) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in counted.items() if c}
    n, total, found = len(lengths), sum(lengths.values()), Counter(t for c in counted.values() for t in c)
    out = []
    for query, text in queries:
        scores = []
        for i, length in lengths.items():
            m, score = 75 + 25 * length * n // total, 0
            for t in terms(text):
                if tf := counted[i][t]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * found[t] + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, i))
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("shard_bytes", [10_000, 32 << 20])
def test_ranking_equals_scoring_everything(spark, scratch, shard_bytes):
    rng, words = random.Random(5), ["the", "of", "and", "Río", "naïve", "X9", "ÄÖ", *map(str, range(40))]
    weights = [30, 25, 20, *[2] * 44]
    texts = [rng.choice(" .\n-_").join(rng.choices(words, weights, k=rng.randrange(1, 60))) for _ in range(900)]
    texts += [None, "", " ...", "the of the of", *["Same text twice"] * 30, "of and " * 20_000, "q" * 100_000]
    docs = [(i * 37 % 4001, t) for i, t in enumerate(texts)]
    queries = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 12)))) for i in range(40)]
    queries += [(100, None), (101, "never seen"), (102, "SAME text"), (103, "The of AND the the")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, term string").repartition(3)
    index = RankedIndex.build(table, f"{scratch}/index", shard_bytes=shard_bytes)
    got = index.search(spark.createDataFrame(queries, "item_id bigint, text string"), 7)
    assert sorted(map(tuple, got.collect())) == ranking(docs, queries, 7)


def test_pairs_bound_what_single_terms_overstate():
    """Bounds hold for every document and are tighter than single maxima."""
    import pyarrow as pa

    rng = np.random.default_rng(0)
    texts = [" ".join(["a"] * int(x) + ["b"] * int(9 - x) + ["c"]) for x in rng.integers(0, 10, 600)]
    batch = ranked_search._shard(0, pa.array(range(600)), pa.array(texts))
    rows = pa.Table.from_batches([batch]).append_column("weight", pa.array([100] * 3 + [None], pa.int64()))
    for name in ("other", "asked", "most"):
        rows = rows.append_column(name, pa.nulls(4))
    shard = ranked_search.Shard(rows, 600, 6000)
    queries = [("a", 1), ("b", 1)], [("a", 1), ("b", 3)]
    loose = [shard.bounds(q)[0] for q in queries]
    dense = np.zeros((2, shard.blocks * ranked_search.BLOCK_DOCS), dtype=np.int64)
    for row, name in zip(dense, "ab"):
        row[shard.scores[name][0]] = shard.scores[name][1]
    joint = np.where((dense > 0).all(axis=0), dense.sum(axis=0), 0).reshape(shard.blocks, -1).max(axis=1)
    shard.pairs["a", "b"] = joint
    for query, single in zip(queries, loose):
        tight = shard.bounds(query)[0]
        real = (dense[0] + query[1][1] * dense[1]).reshape(shard.blocks, -1).max(axis=1)
        assert (real <= tight).all() and (tight < single).all()


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    index = RankedIndex.build(docs, f"{scratch}/some")
    assert index.search(queries).count() == 1 and index.search(queries.where(F.lit(False))).count() == 0
    assert RankedIndex.build(docs.where(F.lit(False)), f"{scratch}/none").search(queries).count() == 0
