"""From raw documents to token ids of a deduplicated, weighted corpus.

Every stage takes the documents that the one before it kept, writes its
result as Parquet and hands it on.  Run ``run(spark, folder)`` for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm import language_id, pieces, quality, simhash
from lastmile.llm.mixing import Mixture
from lastmile.llm.queries import GOOD, PIECE_MODEL, table, tokenizer_file
from lastmile.llm.samples import fold
from lastmile.llm.stored import scratch_folder

# Chance below which the best language does not count as found.
SURE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those of no language for sure."""
    network = language_id.fit(docs.where(fold(F.col("doc_id"), 5) != 0))
    found = docs.withColumn("__found", network.identify(F.col("text")))
    sure = (F.col("__found.lang_pred") != language_id.UNKNOWN) & (F.col("__found.score") >= SURE)
    return found.where(sure).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are unlikely to be good.

    Keeps all of them if the labels taught the model nothing, since its scores
    then say nothing about any document.
    """
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 4) != 2)
    model = quality.fit(docs, labels)
    if not model.learned:
        return docs
    return docs.withColumn("__score", model.score(F.col("text"))).where(F.col("__score") >= GOOD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    A row without id stays only in a group without any.
    """
    return simhash.without_near_duplicates(docs, words=3, distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes words of each source by its weight, some documents repeatedly."""
    mixed = Mixture(docs).texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text, and the text they decode to."""
    both = pieces.encode_and_decode(F.col("text"), tokenizer_file(PIECE_MODEL))
    encoded = docs.select("doc_id", "lang", "source", both.alias("encoded"))
    return encoded.select("doc_id", "lang", "source", F.size("encoded.ids").alias("n_tokens"), "encoded.*")


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("keep_good_quality", keep_good_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_to_weights", mix_to_weights),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the encoded corpus.

    The stages' files go when the application ends; write the result to keep it.
    """
    docs = table(spark, folder, "documents")
    path = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
