"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.operators.checkpoints import kept


def _low(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("low"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one type that can be ordered, in any direction,
    repeats and loops allowed.  Returns ``node`` and ``root``, one row per node that is not its
    own root; no links give no rows.  Each round ties a node's neighbours to
    the smallest one (first the larger, then the smaller neighbours), which
    ends in stars after a number of rounds that grows with the logarithm of
    the node count.  Rounds are joins and minima, so a node with very many
    links is split like any skewed join key.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = kept(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    )
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("root", "node"))
        larger = (
            both.join(_low(both), "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        pairs = larger.join(_low(larger), "node")
        edges = kept(
            pairs.select("node", "low")
            .union(pairs.select("root", "low").where("root != low"))
            .toDF("node", "root")
            .distinct()
        )
        before, now = now, _state(edges)
    return edges
