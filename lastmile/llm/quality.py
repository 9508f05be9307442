"""Quality scores learned from labelled documents.

Statistics of the whole text (its length, character classes, words, lines and
repetition) are standardised and mapped to random Fourier features, whose
inner products approximate a Gaussian kernel.  Ridge regression on them needs
only the normal equations: every partition sums its own part and the parts
are added.  Isotonic regression on documents kept apart from that fit turns
the raw score into the share of good documents, which never falls as the raw
score rises.

At most about ``per_label`` documents of each label are used to learn.  Null
and empty texts have all-zero statistics and are scored like any other text.
Without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.samples import about
from lastmile.operators.checkpoints import kept

# Byte classes whose shares describe a text.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".,;:'\"-()?",
    b"!",
    b"#$%&*+=@^~",
    b"|<>[]{}\\/_",
    bytes(range(128, 256)),
)
CLASS_OF = np.zeros((256, len(CLASSES)))
for _number, _members in enumerate(CLASSES):
    CLASS_OF[list(_members), _number] = 1
STATISTICS = len(CLASSES) + 7


def text_statistics(text: bytes) -> np.ndarray:
    """Statistics of one UTF-8 text."""
    out = np.zeros(STATISTICS)
    words = text.split()
    if not words:
        return out
    out[: len(CLASSES)] = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASS_OF / len(text)
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    n = len(words)
    out[len(CLASSES) :] = (
        np.log1p(n),
        min(len(text) / n, 40) / 10,
        len(counts) / n,
        max(counts.values()) / n,
        # Distinct words fall with length by themselves; this does not.
        np.log1p(len(counts)) / np.log1p(n),
        len(set(lines)) / len(lines),
        sum(a == b for a, b in zip(words, words[1:])) / n,
    )
    return out


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(text: pa.Array) -> pa.Array:
    rows = [text_statistics(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in text]
    ends = np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS
    return pa.ListArray.from_arrays(ends, np.concatenate([*rows, np.empty(0)]))


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing fit of 0/1 labels: scores and values to interpolate.

    Neighbouring scores whose means would fall are pooled; equal scores share
    their mean from the start.
    """
    levels, where = np.unique(score, return_inverse=True)
    pools: list[tuple[float, int, float, float]] = []
    for level, total, n in zip(levels, np.bincount(where, label), np.bincount(where)):
        pools.append((total, n, level, level))
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            (total, n, low, _), (more, m, _, high) = pools[-2:]
            pools[-2:] = [(total + more, n + m, low, high)]
    ends = np.array([end for pool in pools for end in pool[2:]])
    return ends, np.repeat([total / n for total, n, *_ in pools], 2)


@dataclass
class QualityModel:
    """A fitted scorer; ``score`` applies it to a text column."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    ends: np.ndarray
    values: np.ndarray

    @property
    def learned(self) -> bool:
        """False if every text gets the same score: without labels, with too few
        to calibrate, or if they tell no documents apart."""
        return bool(np.ptp(self.values) > 0)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        plain = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(plain @ self.waves + self.phases), np.ones((len(plain), 1))])

    def calibrated(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.ends, self.values)

    def score(self, text: Column) -> Column:
        """Chance, from 0 to 1, that each whole text is a good document."""

        @F.arrow_udf("double")
        def scored(lists: pa.Array) -> pa.Array:
            return pa.array(self.calibrated(lists.flatten().to_numpy().reshape(-1, STATISTICS)))

        return scored(statistics(text.cast("binary")))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_label: int = 4000,
    waves: int = 256,
    width: float = 6.0,
    ridge: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Learns from ``labels`` (``doc_id`` and 0/1 in ``label``).

    ``width`` is that of the Gaussian kernel in standard deviations.
    """
    # At most about twice per_label rows, so this side is small.
    chosen = about(labels.select(F.col(doc_id).alias("__id"), F.col(label).cast("double").alias("label")), "label", "__id", per_label)
    rows = kept(
        docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("__id")).select(
            statistics(F.col(text).cast("binary")).alias("statistics"),
            "label",
            (F.pmod(F.xxhash64(F.lit("calibrate"), "__id"), F.lit(3)) == 0).alias("apart"),
        )
    )
    each = [F.element_at("statistics", i + 1) for i in range(STATISTICS)]
    spread = rows.agg(*(F.avg(c) for c in each), *(F.stddev_pop(c) for c in each)).first()
    mean, scale = np.array([x or 0.0 for x in spread]).reshape(2, -1)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean=mean,
        scale=np.where(scale > 1e-9, scale, 1.0),
        waves=rng.normal(0, 1 / width, (STATISTICS, waves)),
        phases=rng.uniform(0, 2 * np.pi, waves),
        weights=np.zeros(waves + 1),
        ends=np.zeros(1),
        values=np.array([0.5]),
    )

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column(0).flatten().to_numpy().reshape(-1, STATISTICS), batch.column(1).to_numpy()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            found, label = read(batch)
            x = model.features(found)
            total += x.T @ np.column_stack([x, label])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, label = read(batch)
            yield pa.RecordBatch.from_arrays([pa.array(model.features(found) @ model.weights), pa.array(label)], ["raw", "label"])

    # Ridge sums have a fixed size, and so many parts at most.
    parts = rows.where("not apart").select("statistics", "label").coalesce(16).mapInArrow(summed, "total binary")
    equations = sum(np.frombuffer(r["total"]).reshape(waves + 1, waves + 2) for r in parts.collect())
    n = equations[-1, -2] if np.ndim(equations) else 0
    if n:
        model.weights = np.linalg.solve(equations[:, :-1] + ridge * n * np.eye(waves + 1), equations[:, -1])
    apart = rows.where("apart").select("statistics", "label").mapInArrow(raw, "raw double, label double").collect()
    if n and apart:
        model.ends, model.values = isotonic(*np.array(apart).T)
    return model
