"""Summaries that read an operator's output back."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm import chat, sketches
from lastmile.operators.checkpoints import kept


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, as read back from its
    training text.  ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``."""

    @F.arrow_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string")
    def read_back(formatted: pa.Array, loss: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(formatted.to_pylist(), loss.to_pylist()):
            found, learned = chat.read_turns(text), chat.read_loss(text, spans)
            shown = "".join(f"{role}\n{said}\n" for role, said in found)
            digests = (hashlib.sha256(t.encode()).hexdigest() for t in (shown, learned))
            rows.append((len(found), next(digests), len(learned), next(digests)))
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.int64(), pa.string(), pa.int64(), pa.string())
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    made = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    return made.select(
        "conv_id", read_back("formatted", "loss").alias("read"), F.length("formatted").cast("bigint").alias("formatted_chars")
    ).select("conv_id", "read.*", "formatted_chars")


def fingerprint_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and their edited texts, and how alike they are.

    ``docs`` has ``doc_id``, ``text``, ``edited`` and ``next_id``, the document
    to compare with besides the edited text.
    """
    made = kept(
        docs.select(
            "doc_id",
            "next_id",
            F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            sketches.sketch(F.col("text")).alias("own"),
            sketches.sketch(F.col("edited")).alias("other"),
        )
    )
    following = made.select(F.col("doc_id").alias("following_id"), F.col("own").alias("following"))
    return made.join(following, F.col("next_id") == F.col("following_id"), "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        sketches.printable(F.col("own")).alias("fingerprint"),
        sketches.printable(F.col("other")).alias("edited_fingerprint"),
        sketches.containment(F.col("own"), F.col("other")).alias("near_edited"),
        sketches.containment(F.col("own"), F.col("following")).alias("near_next"),
    )
