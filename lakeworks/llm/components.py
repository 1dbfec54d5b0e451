"""Connected components of a link table, in rounds of joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.frames import saved


def _with_least(pairs: DataFrame) -> DataFrame:
    """Every pair (a, b) with the least value among a and all its partners."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return pairs.join(least, "a")


def component_roots(links: DataFrame, job: str) -> DataFrame:
    """The smallest id reachable from every linked id: ``id``, ``root``.

    ``links`` has two comparable, non-null columns ``a`` and ``b``; direction and
    repeats don't matter. Each round points every id at the least id of its
    neighbourhood, first for the larger neighbours, then for the smaller ones,
    until the links form stars. The number of rounds grows with the logarithm
    of the longest chain. Each round is written to shared storage.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), job)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        near = _with_least(larger)
        smaller = (near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(near.select("a", F.col("least").alias("b"))).distinct())
        rounds = saved(smaller, job)
        # Disjoint stars: each id points once, and at an id that doesn't point itself.
        twice = rounds.groupBy("a").count().where("count > 1").select("a")
        chained = rounds.join(rounds.select(F.col("b").alias("centre")), F.col("a") == F.col("centre"), "left_semi")
        if twice.union(chained.select("a")).isEmpty():
            return rounds.select(F.col("a").alias("id"), F.col("b").alias("root"))
        links = rounds
