"""Groups of equal texts, and the index behind them, against plain dictionaries."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from lastmile.llm import exact_dedup
from lastmile.llm.exact_dedup import Bucket, CuckooFilter, TextIndex


def digest(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_groups_equal_a_dictionary(spark):
    # Made-up texts; the last two columns clash with names of the result.
    texts = [None, "", " ", "a", "A", "é", "é", "a", *["the same"] * 60, "z" * 200_000, "z" * 200_000, "z" * 199_999]
    rows = [(i * 7 % 1009, t, 5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, group_size int, digest string").repartition(5)
    members: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        members.setdefault(text or "", []).append(doc_id)
    want = {
        (i, max(members[t or ""]), len(members[t or ""]), i == max(members[t or ""]), digest(t)) for i, t, *_ in rows
    }
    got = exact_dedup.duplicate_groups(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert exact_dedup.duplicate_groups(docs.where(F.lit(False))).count() == 0


def test_rows_without_id_lead_only_groups_of_their_own(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (3, "b")], "doc_id bigint, text string")
    got = {(r["doc_id"], r["text_sha256"]): (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert got == {(None, digest("a")): (None, 1, True), (None, digest("b")): (3, 2, False), (3, digest("b")): (3, 2, True)}


def test_texts_are_added_removed_and_added_again(spark):
    def some(*rows):
        return spark.createDataFrame([(i, digest(t)) for i, t in rows], "doc_id bigint, text_sha256 string")

    def live(index):
        return {tuple(r) for r in index.texts().collect()}

    index = TextIndex.empty(some((0, "")), 10).add(some((1, "a"), (2, "b"), (5, "a"))).add(some((3, "a"), (4, "c")))
    assert live(index) == {(digest("a"), 5, 3), (digest("b"), 2, 1), (digest("c"), 4, 1)}
    index = index.remove(some((0, "a"), (0, "never seen")))
    assert live(index) == {(digest("b"), 2, 1), (digest("c"), 4, 1)}
    assert live(index.add(some((3, "a")))) == {(digest("a"), 3, 1), (digest("b"), 2, 1), (digest("c"), 4, 1)}


def test_filter_never_misses_and_resizes_from_stored_digests():
    rng = random.Random(1)
    digests = [rng.randbytes(32) for _ in range(30_000)]
    bucket = Bucket()
    first_size = len(bucket.filter.cells)
    for at in range(0, len(digests), 1000):
        bucket.add(digests[at : at + 1000], list(range(1000)), [1] * 1000)
    assert len(bucket.filter.cells) > first_size
    numbers = exact_dedup._numbers(digests)
    assert bucket.filter.may_have(numbers).all()
    bucket.remove(digests[:15_000])
    assert bucket.filter.may_have(numbers[15_000:]).all()
    assert bucket.filter.may_have(numbers[:15_000]).mean() < 0.01
    full = CuckooFilter(10)
    assert not full.add(np.array(numbers[:5_000]))
