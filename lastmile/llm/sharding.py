"""Uniform shuffle into shards of exact size.

Rows are first dealt into parts by a hash of their key.  How many rows each
part sends to each slice of the output is drawn once, as a matrix whose row
sums are the parts' row counts and whose column sums are the slices' sizes;
given those sums the counts follow the multivariate hypergeometric law, just
as if all rows had been shuffled in one place.  Each part orders its rows at
random and cuts them by its row of the matrix; after the exchange every slice
orders its rows at random again.  Shard sizes differ by one row at most and a
row's slot is known from the slice it went to, without counting again.

The same rows, key, shard count and seed give the same result.  Null keys
count as a value of their own; rows that are equal in the key may swap places.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# Numpy draws hypergeometric counts only below this many rows.
NUMPY_DRAW = 10**9


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, rows: int) -> int:
    """How many of ``rows`` rows drawn from ``good`` + ``bad`` are good.

    Inverts the distribution around its mode, built from the ratios of
    neighbouring chances, which stay precise at any size.  What lies further
    out has a chance far below the precision of a double.
    """
    total = good + bad
    mode = (rows + 1) * (good + 1) // (total + 2)
    reach = 60 + 12 * math.isqrt(rows * good * bad * (total - rows) // total**3)
    low, high = max(0, rows - bad, mode - reach), min(good, rows, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    ratios = (good - k) * (rows - k) / ((k + 1) * (bad - rows + k + 1))
    logs = np.cumsum(np.log(np.concatenate(([1.0], ratios))))
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1]))


def _draw(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows go to each slice, given the room left."""
    if room.sum() < NUMPY_DRAW:
        return rng.multivariate_hypergeometric(room, rows, method="marginals")
    drawn, left, others = np.zeros_like(room), int(rows), int(room.sum())
    for i, size in enumerate(room.tolist()):
        others -= size
        drawn[i] = _hypergeometric(rng, size, others, left) if left else 0
        left -= int(drawn[i])
    return drawn


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    key: list[str],
    seed: int = 0,
    rows_per_part: int = 20_000,
    least_parts: int = 96,
    most_parts: int = 1_000,
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in
    each shard) to every row; input columns of these names are replaced.

    The matrix is drawn on the driver, so its side is bounded by
    ``most_parts``; beyond that the parts grow with the rows and sort on disk.
    """
    rows = rows.drop("shard", "slot")
    keys = [F.col(f"`{c}`") for c in key]

    def hashed(salt: int):
        return F.xxhash64(F.lit(f"{seed}/{salt}"), *keys)

    total = rows.count()
    parts = min(max(least_parts, -(-total // rows_per_part)), max(most_parts, shards))
    slices = -(-parts // shards)
    part = F.pmod(hashed(0), F.lit(parts))
    counts = {r["part"]: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}

    sizes = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    room = np.array([size // slices + (i < size % slices) for size in sizes for i in range(slices)], dtype=np.int64)
    first_slots = [int(s) for of_shard in room.reshape(shards, slices) for s in np.cumsum(of_shard) - of_shard]
    rng, plan = np.random.default_rng(seed), []
    for number in sorted(counts):
        drawn = _draw(rng, room, counts[number])
        room = room - drawn
        plan.append({"part": number, "ends": np.cumsum(drawn).tolist()})

    cuts = rows.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(plan)), "array<struct<part: bigint, ends: array<bigint>>>"))
    ).toDF("__part", "__ends")
    local = F.row_number().over(W.partitionBy("__part").orderBy(hashed(1), *keys))
    again = F.row_number().over(W.partitionBy("__slice").orderBy(hashed(2), *keys))
    return (
        rows.withColumn("__part", part)
        .withColumn("__at", local)
        # One row per part, so this side is small.
        .join(F.broadcast(cuts), "__part")
        .withColumn("__slice", F.size(F.filter("__ends", lambda end: end < F.col("__at"))))
        .drop("__part", "__at", "__ends")
        .withColumn("slot", F.element_at(F.lit(first_slots), F.col("__slice") + 1) + again - 1)
        .withColumn("shard", F.floor(F.col("__slice") / slices).cast("int"))
        .drop("__slice")
    )
