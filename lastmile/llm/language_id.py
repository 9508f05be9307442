"""Language of whole texts by a convolutional network over their bytes.

A text's UTF-8 bytes are cut into windows of fixed length.  Filters of several
widths slide over each window, every filter keeps its largest response, and a
softmax layer turns these into a chance per language.  A text's prediction is
the mean over all its windows, weighted by their bytes, so the whole text
counts.  The first layer acts on one-hot bytes and is therefore a table
lookup, both when the network is trained (in numpy, on the driver, on a
bounded sample) and when it is applied to batches of windows.

Null texts and texts without any letter are ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.samples import about

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Windows that go through the network together; their responses fit the cache.
WINDOWS_AT_ONCE = 16
TEXTS_AT_ONCE = 64


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, with A-Z in lower case and padded with zero
    bytes, and the text of each window."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    joined = b"".join(t.lower().ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


@dataclass
class ByteNetwork:
    """Languages, one table per byte of each filter width, and the last layer."""

    languages: list[str]
    tables: list[list[np.ndarray]]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        tables = [[rng.normal(0, 0.3, (256, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS]
        size = (len(WIDTHS) * FILTERS, len(languages))
        return cls(languages, tables, rng.normal(0, 0.1, size).astype(np.float32), np.zeros(size[1], np.float32))

    def responses(self, x: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, and its place."""
        # Positions come first, so that sums and maxima run over long rows.
        x, largest, places = x.T.astype(np.intp), [], []
        for width, tables in zip(WIDTHS, self.tables):
            end = WINDOW - width + 1
            total = tables[0].take(x[:end], axis=0, mode="clip")
            for shift in range(1, width):
                total += tables[shift].take(x[shift : end + shift], axis=0, mode="clip")
            if where:
                places.append(total.argmax(axis=0))
            largest.append(total.max(axis=0))
        return np.hstack(largest), places

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        z = np.tanh(pooled) @ self.weights + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def step(self, x: np.ndarray, y: np.ndarray, cost: np.ndarray, rate: float) -> None:
        """One gradient step; ``cost`` weighs each window."""
        pooled, places = self.responses(x, where=True)
        hidden = np.tanh(pooled)
        error = self.chances(pooled)
        error[np.arange(len(y)), y] -= 1
        error *= cost[:, None] / cost.sum()
        back = (error @ self.weights.T) * (1 - hidden**2)
        self.weights -= rate * hidden.T @ error
        self.bias -= rate * error.sum(axis=0)
        row, filters = np.arange(len(x))[:, None], np.arange(FILTERS)[None, :]
        for k, (tables, place) in enumerate(zip(self.tables, places)):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            for shift, table in enumerate(tables):
                np.subtract.at(table, (x[row, place + shift], filters), rate * part)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Chance of each language for each text; all zero for an empty one."""
        x, owner = windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        if len(x):
            parts = [self.responses(x[at : at + WINDOWS_AT_ONCE])[0] for at in range(0, len(x), WINDOWS_AT_ONCE)]
            np.add.at(total, owner, self.chances(np.vstack(parts)) * np.count_nonzero(x, axis=1)[:, None])
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)

    def identify(self, text: Column) -> Column:
        """``lang_pred`` and ``score`` of each whole text as a struct."""

        @F.arrow_udf("lang_pred string, score double")
        def best(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                some = texts.slice(at, TEXTS_AT_ONCE)
                found = self.predict([t.as_buffer().to_pybytes() if t.is_valid else b"" for t in some])
                names += [self.languages[i] for i in found.argmax(axis=1)]
                scores += found.max(axis=1).tolist()
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

        unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(text.cast("binary"))).otherwise(unknown)


def fit(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = 150,
    epochs: int = 8,
    seed: int = 0,
) -> ByteNetwork:
    """Trains on about ``per_language`` labelled documents of each language, with
    their whole texts.

    Rows without text or language teach nothing; without any others the
    network knows no language and answers ``und``.
    """
    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = about(known.where("text is not null"), "lang", "id", per_language)
    rows = sorted(sample.select("id", "lang", "text").collect())
    languages, rng = sorted({r["lang"] for r in rows}), np.random.default_rng(seed)
    network = ByteNetwork.new(languages, rng)
    if not languages:
        return network
    x, owner = windows([r["text"].encode() for r in rows])
    y = np.array([languages.index(r["lang"]) for r in rows])[owner]
    # Texts of a few words occur too: every window is also learned cut short.
    short = np.where(np.arange(WINDOW) < rng.integers(6, WINDOW, (len(x), 1)) ** 2 // WINDOW + 4, x, 0)
    x, y = np.vstack([x, short.astype(np.uint8)]), np.tile(y, 2)
    cost = (1 / np.bincount(y, minlength=len(languages)).clip(1))[y]
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 128):
            some = order[at : at + 128]
            network.step(x[some], y[some], cost[some], 0.5 * (1 - epoch / epochs) + 0.02)
    return network
