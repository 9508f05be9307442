"""Delivery addresses that are spelled differently but mean one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions import fold_accents
from lastmile.operators.checkpoints import kept
from lastmile.operators.components import connected_components
from lastmile.operators.measures import count_rows, total
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE


def folded(text: Column) -> Column:
    """Lower-case base letters and digits, with one space for anything between."""
    return F.trim(F.regexp_replace(F.lower(fold_accents(text)), r"[^\p{L}\p{Nd}]+", " "))


def spelling_links(streets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between streets (``localidad``, ``calle``, ``node``) of one
    locality that one changed, missing or extra character turns into each other.

    Every street is written down once per character, with that character left
    out.  Two streets that differ in one character agree in what is left and in
    its position.  One that lacks a character is what is left of the other.  So
    all streets that meet in the first way are close to each other, and tying
    each to the first of them is enough; no pairs are tried.  Numbers must be
    the same: 12 and 13 are different doors.
    """
    numbers = F.array_join(F.regexp_extract_all("calle", F.lit(r"(\p{Nd}+)"), 1), " ")
    known = streets.withColumn("numbers", numbers).withColumn("at", F.explode(F.sequence(F.lit(0), F.length("calle"))))
    # Position 0 stands for the whole street.
    left = F.when(F.col("at") == 0, F.col("calle")).otherwise(
        F.concat(F.expr("left(calle, at - 1)"), F.expr("substring(calle, at + 1)"))
    )
    # 96 bits of hashes stand for the texts, which would take several times the
    # room of the table itself.
    spelled = known.withColumn("rest", left).select(
        F.xxhash64("localidad", "numbers", "rest").alias("key"), F.hash("localidad", "numbers", "rest").alias("check"), "at", "node"
    )
    # Both windows find their rows together after this one shuffle.
    together = spelled.repartition("key", "check")
    changed = F.when(F.col("at") > 0, F.min("node").over(Window.partitionBy("key", "check", "at")))
    whole = F.min(F.when(F.col("at") == 0, F.col("node"))).over(Window.partitionBy("key", "check"))
    met = together.withColumn("changed", changed).withColumn("whole", whole)
    return met.select(F.col("node").alias("a"), F.explode(F.array("changed", "whole")).alias("b")).where("a != b").distinct()


def same_place_addresses(trips: DataFrame) -> DataFrame:
    """Every spelling of a street with its place: the first spelling, how many
    there are, and the trips and failed deliveries of them all.

    What follows the first comma of an address is a note to the driver.
    """
    addresses = trips.select(
        folded(F.col("localidad")).alias("localidad"),
        folded(F.substring_index("direccion", ",", 1)).alias("calle"),
        "flag_no_entregado",
    ).where("localidad != '' and calle != ''")
    streets = addresses.groupBy("localidad", "calle").agg(
        count_rows().alias("viajes"), total("flag_no_entregado").alias("no_entregados")
    )
    # Stored, so that every street keeps its number.
    streets = kept(streets.withColumn("node", F.monotonically_increasing_id()))
    places = connected_components(spelling_links(streets)).toDF("node", "root")
    rooted = streets.join(places, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # A place has few spellings, so these groups are small.
    place = Window.partitionBy("root")
    return rooted.select(
        "localidad",
        "calle",
        F.min("calle").over(place).alias("lugar"),
        F.count(F.lit(1)).over(place).alias("grafias"),
        F.sum("viajes").over(place).alias("viajes"),
        F.sum("no_entregados").over(place).alias("no_entregados"),
    )


# The same result stated in plain SQL over the landed tables, for the tests.

SAME_PLACE_ADDRESSES_SQL = rf"""
WITH RECURSIVE {SILVER_TRIPS_CTE},
folded AS (
  SELECT trim(regexp_replace(lower(strip_accents(localidad)), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')) AS localidad,
    trim(regexp_replace(lower(strip_accents(split_part(direccion, ',', 1))), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')) AS calle, flag_no_entregado
  FROM silver
),
streets AS (
  SELECT localidad, calle, count(*) AS viajes, sum(flag_no_entregado) AS bad, regexp_extract_all(calle, '\d+') AS numbers
  FROM folded WHERE localidad <> '' AND calle <> '' GROUP BY ALL
),
links AS (
  SELECT a.localidad, a.calle AS a, b.calle AS b FROM streets a JOIN streets b
  ON a.localidad = b.localidad AND a.numbers = b.numbers AND abs(length(a.calle) - length(b.calle)) < 2 AND levenshtein(a.calle, b.calle) < 2
),
reached AS (
  SELECT localidad, a, b FROM links UNION SELECT r.localidad, r.a, l.b FROM reached r JOIN links l ON r.localidad = l.localidad AND r.b = l.a
)
SELECT r.localidad, r.a AS calle, min(r.b) AS lugar, count(*) AS grafias, CAST(sum(s.viajes) AS BIGINT) AS viajes,
  CAST(sum(s.bad) AS BIGINT) AS no_entregados
FROM reached r JOIN streets s ON s.localidad = r.localidad AND s.calle = r.b GROUP BY r.localidad, r.a
"""
