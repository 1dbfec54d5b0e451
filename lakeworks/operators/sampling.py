"""Repeatable random sampling and splitting, independent of partitioning.

Spark's ``sample`` and ``randomSplit`` draw per partition, so the chosen
rows change when the input is partitioned differently. Here every row draws
its own uniform number from a hash of a seed, its content and its copy
number among identical rows, so draws are the same on every rerun over the
same rows.

Copy numbers need identical rows side by side, but only rows that occur
more than once need them. A first pass counts 64-bit row fingerprints (a
narrow, map-side combined aggregate); rows whose fingerprint is unique take
copy number 1 where they stand, and only the repeated ones are shuffled and
numbered. The repeated fingerprints are usually few, so Spark's
size-checked broadcast keeps the rows in place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _copies(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows with a copy number ``_copy`` (1, 2, ... among identical rows)."""
    cols = df.columns
    keyed = df.withColumn("_fp", F.xxhash64(*[F.col(c) for c in cols]))
    repeated = (keyed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_m"))
                .filter(F.col("_m") > 1).select("_fp", F.lit(True).alias("_rep")))
    marked = keyed.join(repeated, "_fp", "left")
    singles = marked.filter(F.col("_rep").isNull()).withColumn("_copy", F.lit(1))
    # Repeated rows are counted before they move, and the counts written out as rows again.
    repeats = (marked.filter(F.col("_rep").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("_m"))
               .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_copy")))
    out = singles.select(*cols, "_copy").unionByName(repeats)
    return out, cols


def uniform(seed: int, cols: list[str], stream: str, salt: str | Column = "_copy") -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the seed, the stream, the columns and a salt.

    ``stream`` names the kind of draw, so that sampling and then splitting
    with the same seed make independent choices.
    """
    s = F.col(salt) if isinstance(salt, str) else salt
    h = F.xxhash64(F.lit(seed), F.lit(stream), *[F.col(c) for c in cols], s)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row on its own with probability ``fraction``; no row gains copies."""
    rows, cols = _copies(df)
    return rows.filter(uniform(seed, cols, "bernoulli") < fraction).select(*cols)


def split(df: DataFrame, weights: tuple[float, float], seed: int, labels=("train", "test"),
          side: str = "side") -> DataFrame:
    """Every row exactly once with a ``side`` label drawn with the given weights."""
    rows, cols = _copies(df)
    cut = weights[0] / (weights[0] + weights[1])
    return rows.select(*cols, F.when(uniform(seed, cols, "split") < cut, labels[0]).otherwise(labels[1]).alias(side))


def sample_and_split(df: DataFrame, fraction: float, weights: tuple[float, float], seed: int,
                     labels=("train", "test"), side: str = "side") -> DataFrame:
    """A Bernoulli sample of the rows, each with a ``side`` label; copies are numbered once for both draws."""
    rows, cols = _copies(df)
    cut = weights[0] / (weights[0] + weights[1])
    return (rows.filter(uniform(seed, cols, "bernoulli") < fraction)
            .select(*cols, F.when(uniform(seed, cols, "split") < cut, labels[0]).otherwise(labels[1]).alias(side)))


def poisson_copies(u: Column, mean: float, max_k: int | None = None) -> Column:
    """Inverse Poisson CDF at ``u``: the number of copies, drawn with the given mean."""
    if max_k is None:
        max_k = int(mean + 12 * math.sqrt(mean) + 12)
    # Cumulative probabilities P(K <= k) for k = 0..max_k, accumulated on the driver once.
    cdf, p, total = [], math.exp(-mean), 0.0
    for k in range(max_k + 1):
        total += p
        cdf.append(total)
        p *= mean / (k + 1)
    expr = F.lit(max_k)
    for k in range(max_k - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def sample_with_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row appears k times, k drawn independently with mean ``fraction`` (Poisson)."""
    rows, cols = _copies(df)
    k = poisson_copies(uniform(seed, cols, "poisson"), fraction)
    return (rows.withColumn("_k", k).filter(F.col("_k") > 0)
            .withColumn("_r", F.explode(F.sequence(F.lit(1), F.col("_k")))).select(*cols))
