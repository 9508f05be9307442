"""The operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm import exact_dedup, language_id, pieces, quality, ranked_search, search, sharding, simhash, token_files
from lastmile.llm.digests import ids_crc32, ids_sha256
from lastmile.llm.mixing import Mixture
from lastmile.llm.samples import fold
from lastmile.llm.stored import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = table(spark, folder, "documents").select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture of all sources takes from every document."""
    return Mixture(table(spark, folder, "documents")).taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from
    the token files of all documents."""
    path = f"{scratch_folder(spark, 'token_files')}/ids"
    docs = table(spark, folder, "documents")
    token_files.write_token_files(docs, path, tokenizer_file(WORD_TOKENIZER), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into 24 shards
    of equally many rows."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(docs, 24, ["doc_id"]).select(
        "doc_id",
        (F.length(raw) + 8).cast("bigint").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=3, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    network = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), network.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 50."""
    docs = table(spark, folder, "documents")
    return search.top_documents(docs, docs.where(F.col("doc_id") % 50 == 0), k=10)


def group_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item, best first."""
    index = ranked_search.RankedIndex.build(table(spark, folder, "documents"), f"{scratch_folder(spark, 'ranked')}/index")
    found = index.search(table(spark, folder, "benchmark"), 20)
    return found.select(F.col("query_id").alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")
