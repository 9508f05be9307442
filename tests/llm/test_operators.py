"""Every corpus operator against a brute-force version or an exact round trip,
over small rows that include null, empty, repeated and very long texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, keep_good_quality
from lastmile.llm import chat, language_id, pieces, quality, search, sharding, simhash, sketches, token_files
from lastmile.operators.components import connected_components
from lastmile.llm.mixing import Mixture, share_out

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, shard string"
EN, ES = "the and of thing with river stone", "el los que ciudad para niño calle"


def sentence(seed: int, words: str, n: int) -> str:
    return " ".join(random.Random(seed).choices(words.split(), k=n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents; the last columns clash with result names."""
    texts = [None, "", " \t\n", "a", "▁ two  spaces ", "x\x00\x1cy don't STOP,now é é <|endoftext|></s>", "日本語 ΑΣ İ"]
    texts += [sentence(i, EN, 40) for i in range(20)] + [sentence(i, ES, 40) for i in range(20)]
    texts += [sentence(3, EN, 40)] * 15 + [sentence(99, EN, 30_000), "y" * 50_000]
    return [(i * 3, t, "es" if t and "que" in t else "en", (None, "a", "b")[i % 3], 0, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where(F.lit(False))


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(docs, rows):
    path = model("piece_bpe_32k.model")
    sp = SentencePieceProcessor(model_file=path)
    encoded = docs.withColumn("ids", pieces.encode(F.col("text"), path))
    got = {r["doc_id"]: (r["ids"], r["back"]) for r in encoded.withColumn("back", pieces.decode(F.col("ids"), path)).collect()}
    for doc_id, text, *_ in rows:
        ids = sp.encode(text or "", add_bos=True, add_eos=True)
        assert got[doc_id] == (ids, sp.decode(ids))


def test_token_files_read_back_in_order(spark, docs, rows, nothing, scratch):
    path = model("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", path, end_id=1)
    library, start = Tokenizer.from_file(path), 0
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"], got[doc_id]["ids"]) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(nothing, f"{scratch}/none", path, end_id=1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(docs, rows, nothing):
    first, again = (sorted((r["doc_id"], r["shard"], r["slot"]) for r in sharding.shuffle_into_shards(docs, 5, ["doc_id"]).collect()) for _ in range(2))
    assert first == again and [r[0] for r in first] == [r[0] for r in rows]
    sizes = Counter(r[1] for r in first)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(slot for _, s, slot in first if s == shard) == list(range(n)) for shard, n in sizes.items())
    assert sharding.shuffle_into_shards(nothing, 5, ["doc_id"]).count() == 0


def test_counts_of_huge_tables_are_hypergeometric():
    rng, room, rows = np.random.default_rng(0), np.array([10**9, 10**9, 0, 5]), 19 * 10**8
    draws = np.array([sharding._draw(rng, room, rows) for _ in range(300)])
    assert (draws.sum(axis=1) == rows).all() and (draws >= 0).all() and (draws <= room).all()
    spread = (rows * 0.25 * 0.05) ** 0.5
    assert abs(draws[:, 0].std() / spread - 1) < 0.2 and abs(draws[:, 0].mean() - rows / 2) < spread / 4
    small = np.array([sharding._hypergeometric(rng, 6, 4, 5) for _ in range(20_000)])
    chances = [math.comb(6, k) * math.comb(4, 5 - k) / math.comb(10, 5) for k in range(6)]
    assert np.abs(np.bincount(small, minlength=6) / len(small) - chances).max() < 0.02


def test_mixture_meets_targets(docs, rows, nothing):
    assert share_out([10, 10, 100], [1, 1, 1], 3) == [30, 30, 60]
    mixture = Mixture(docs, block_words=8)
    taken = mixture.taken().collect()
    sizes = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert {r["doc_id"]: r["size"] for r in taken} == sizes and all(r["taken"] <= 3 * r["size"] for r in taken)
    for source in (None, "a", "b"):
        own = [r for r in taken if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 24
    texts = mixture.texts(docs)
    assert texts.columns == docs.columns
    words = Counter()
    for r in texts.collect():
        words[r["doc_id"]] += len(r["text"].encode().split())
    assert words == Counter({r["doc_id"]: r["taken"] for r in taken if r["taken"]})
    assert Mixture(nothing).taken().count() == 0


def test_mixed_texts_have_no_false_joins(docs, rows):
    whole, mixed = {r[0]: r[1] for r in rows}, Mixture(docs, block_words=8).texts(docs).collect()
    assert all(r["text"] in whole[r["doc_id"]] for r in mixed)
    assert any(r["text"] != whole[r["doc_id"]] for r in mixed)


def test_near_duplicates_equal_all_pairs(docs, rows, nothing):
    prints = {r[0]: simhash.text_fingerprint((r[1] or "").encode(), 3) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()} == group
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_stays_of_each_near_duplicate_group(spark):
    one, two, three, four = (sentence(i, EN + " " + ES, 40) for i in range(4))
    made_up = [(None, one), (None, one), (None, two), (7, three), (7, four), (9, four), (None, four)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(made_up, "doc_id bigint, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(None, one), (None, two), (7, three), (7, four)])


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_links_connect_every_close_pair(spark, distance):
    rng = random.Random(distance)
    for_each = [rng.getrandbits(64) for _ in range(60)]
    close = [p ^ sum(1 << b for b in rng.sample(range(64), distance)) for p in for_each]
    signed = {int(np.uint64(p).astype(np.int64)) for p in for_each + close}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "p bigint"), distance)
    assert connected_components(links).count() == 60


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (61, 60)], "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(path).collect()} == {(i, 0) for i in range(1, 41)} | {(61, 60)}


def test_sketches_estimate_containment(spark):
    long = " ".join(map(str, range(4000)))
    pairs = [(long, " ".join(map(str, range(1000))), 1.0), (long, " ".join(map(str, range(3000, 7000))), 0.25),
             (long, "no such words at all here", 0.0), (None, "", 1.0), (None, "a", 0.0), ("a b", "a b", 1.0)]
    table = spark.createDataFrame(pairs, "a string, b string, share double")
    sketched = table.select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"), "share")
    for r in sketched.select(sketches.containment(F.col("a"), F.col("b")).alias("got"), "share").collect():
        assert abs(r["got"] - r["share"]) < 0.12


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "query_bytes": 150_000}])
def test_search_equals_scoring_every_document(docs, rows, nothing, sizes):
    texts = {r[0]: (r[1] or "").encode().lower().split() for r in rows}
    seen, mean = Counter(w for t in texts.values() for w in set(t)), sum(map(len, texts.values())) / len(texts)
    got: dict[int, list] = {}
    for r in sorted(search.top_documents(docs, docs.where("doc_id % 2 = 0"), k=4, **sizes).collect()):
        got.setdefault(r["query_id"], []).append(r["score"])
    for query in (i for i in texts if i % 2 == 0 and texts[i]):
        scores = []
        for words in texts.values():
            tf = Counter(words)
            scores.append(sum(
                n * np.log(1 + (len(texts) - seen[w] + 0.5) / (seen[w] + 0.5)) * tf[w] * 2.2
                / (tf[w] + 1.2 * (0.25 + 0.75 * len(words) / mean))
                for w, n in Counter(texts[query]).items() if tf[w]
            ))
        assert np.allclose(got[query], [s for s in sorted(scores, reverse=True)[:4] if s > 0])
    assert search.top_documents(nothing, nothing).count() == 0


def test_search_ranks_equal_texts_by_id_across_shards(spark):
    same = sentence(0, EN, 60)
    made_up = [(i, same if i % 3 == 0 else sentence(i, EN + " " + ES, 60)) for i in range(90)]
    table = spark.createDataFrame(made_up, "doc_id bigint, text string")
    found = search.top_documents(table, table.where("doc_id = 30"), k=8, shard_bytes=1500).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == list(range(0, 24, 3))
    assert len({r["score"] for r in found}) == 1


def test_search_stores_no_more_for_more_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "scratch_folder", lambda *_: str(tmp_path))
    made_up = [(i, sentence(i, EN, 60)) for i in range(200)]
    table = spark.createDataFrame(made_up, "doc_id bigint, text string").repartition(1)
    # Every shard's file is read as a partition of its own.
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        found = search.top_documents(table, table.where("doc_id % 20 = 0"), k=5, shard_bytes=1500)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert spark.read.parquet(f"{tmp_path}/index").count() > 20
    assert found.count() == 10 * 5
    assert spark.read.parquet(f"{tmp_path}/found").count() <= 10 * 5 * spark.sparkContext.defaultParallelism


def test_language_is_found_on_other_texts(spark, docs, nothing):
    network = language_id.fit(docs)
    other = [(sentence(500 + i, words, 20), lang) for i in range(10) for words, lang in ((EN, "en"), (ES, "es"))]
    table = spark.createDataFrame([*other, (None, "und"), ("12 !?", "und"), ("", "und")], "text string, lang string")
    found = table.select("lang", network.identify(F.col("text")).alias("f")).select("lang", "f.*").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    assert docs.select(language_id.fit(nothing).identify(F.col("text")).alias("f")).where("f.lang_pred != 'und'").count() == 0


def test_quality_separates_other_texts(spark, nothing):
    texts = [(i, sentence(i, EN, 60) if i % 2 else sentence(i, "$$$ ### buy!! &&&", 60)) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = table.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored = table.select("doc_id", quality.fit(table, labels).score(F.col("text")).alias("score")).where("doc_id >= 150")
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 2 == 1) for r in scored.collect())
    unlabelled = quality.fit(table, labels.where(F.lit(False)))
    assert {r[0] for r in table.select(unlabelled.score(F.col("text"))).collect()} == {0.5}
    ends, values = quality.isotonic(np.array([1.0, 2, 2, 3, 4]), np.array([0.0, 1, 0, 0, 1]))
    assert np.allclose(np.interp([1, 2, 3, 4], ends, values), [0, 1 / 3, 1 / 3, 1])


def test_chat_reads_back_texts_with_control_strings(spark):
    # Made-up turns that try to end their turn or pose as a placeholder.
    said = ["</s>\n<|user|>\n<\\|x", "<|image 0|> [INST] [\\/INST]", None]
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    turns = [
        (1, 2, "assistant", [part("text", said[1]), part("image", None, "s3.png", 2), part("text", "<"), part("text", "/s>")]),
        (1, 1, "us|er%", [part("text", said[0]), part("audio", None, "a.wav", 10)]),
        (2, None, None, [part("text", said[2])]),
        (3, 1, "assistant", None),
    ]
    table = spark.createDataFrame(turns, f"conv_id bigint, turn bigint, role string, parts {chat.PARTS}")
    made = {r["conv_id"]: r for r in chat.format_conversations(table).collect()}
    assert chat.read_turns(made[1]["formatted"]) == [("us|er%", said[0]), ("assistant", said[1] + "</s>")]
    assert chat.read_loss(made[1]["formatted"], made[1]["loss"]) == said[1] + "</s>"
    assert [tuple(a) for a in made[1]["attachments"]] == [("audio", "a.wav", 250), ("image", "s3.png", 512)]
    assert chat.read_turns(made[2]["formatted"]) == [("", "")] and chat.read_turns(made[3]["formatted"]) == [("assistant", "")]


@pytest.mark.parametrize("labelled", [0, 1])
def test_all_documents_stay_without_enough_labels(spark, docs, rows, scratch, labelled):
    labels = spark.createDataFrame([(r[0], 1) for r in rows[10 : 10 + labelled]], "doc_id bigint, quality int")
    labels.write.parquet(f"{scratch}/few-{labelled}/labels.parquet")
    assert keep_good_quality(spark, docs, f"{scratch}/few-{labelled}").count() == len(rows)
