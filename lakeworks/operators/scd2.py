"""Type 2 dimensions built and merged from dated observations.

An observation is one business key's attributes on one day. A version
starts at the first observation and wherever the attributes differ from the
previous observation (nulls compare equal); equal consecutive observations
merge. Versions are half-open: ``ValidFrom`` is the start day, ``ValidTo``
the next version's start, null for the current one.

Raw rows are first reduced to one observation per key and day, so the
windows that compare neighbours run over at most one row per key and load
day, however many rows a busy customer has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.ids import consecutive_ids


def observations(rows: DataFrame, key: str, attrs: Sequence[str], day: Column, pick: Column) -> DataFrame:
    """One observation per key and day: the attributes of the row with the largest ``pick``."""
    chosen = F.max_by(F.struct(*[F.col(a) for a in attrs]), pick)
    return (rows.groupBy(F.col(key).alias(key), day.alias("_day"))
            .agg(chosen.alias("_a"))
            .select(key, "_day", *[F.col(f"_a.{a}").alias(a) for a in attrs]))


def _same(attrs: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for a in attrs:
        cond = cond & F.col(a).eqNullSafe(F.col(f"{prefix}{a}"))
    return cond


def version_starts(obs: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Observations that start a version: the first per key, and each change of attributes."""
    w = Window.partitionBy(key).orderBy("_day")
    prev = obs.select("*", *[F.lag(a).over(w).alias(f"_p_{a}") for a in attrs],
                      F.lag("_day").over(w).alias("_p_day"))
    starts = prev.filter(F.col("_p_day").isNull() | ~_same(attrs, "_p_"))
    return starts.select(key, "_day", *attrs)


def close_versions(starts: DataFrame, key: str) -> DataFrame:
    """ValidFrom, ValidTo and IsCurrent of version starts."""
    w = Window.partitionBy(key).orderBy("ValidFrom")
    return (starts.withColumn("ValidFrom", F.col("_day").cast("timestamp_ntz")).drop("_day")
            .withColumn("ValidTo", F.lead("ValidFrom").over(w))
            .withColumn("IsCurrent", F.when(F.col("ValidTo").isNull(), 1).otherwise(0).cast("long")))


def build(obs: DataFrame, key: str, attrs: Sequence[str], surrogate: str, start: int = 1) -> DataFrame:
    """A type 2 dimension from observations; surrogate keys numbered by key, then ValidFrom."""
    versions = close_versions(version_starts(obs, key, attrs), key)
    numbered = consecutive_ids(versions, [F.col(key), F.col("ValidFrom")], surrogate, start=start)
    return numbered.select(surrogate, key, *attrs, "ValidFrom", "ValidTo", "IsCurrent")


def merge(existing: DataFrame, obs: DataFrame, key: str, attrs: Sequence[str], surrogate: str) -> DataFrame:
    """Merge new observations into a type 2 dimension.

    Each key's current version is compared with the key's observations dated
    after its ValidFrom: an equal observation extends it, a different one
    closes it and opens a new version. Keys never seen before get their
    versions as in :func:`build`. Existing rows keep their surrogate keys;
    new rows are numbered after the largest one. Observations dated on or
    before a key's current ValidFrom are already part of the dimension, so
    merging the same batch twice changes nothing.
    """
    current = existing.filter(F.col("IsCurrent") == 1).select(
        key, F.col("ValidFrom").alias("_cur_from"), *[F.col(a).alias(f"_cur_{a}") for a in attrs],
        F.col(surrogate).alias("_cur_key"))
    fresh = obs.join(current, key, "left").filter(
        F.col("_cur_from").isNull() | (F.col("_day").cast("timestamp_ntz") > F.col("_cur_from")))
    # The current version acts as the observation just before the batch.
    anchor = current.select(key, F.col("_cur_from").cast("date").alias("_day"),
                            *[F.col(f"_cur_{a}").alias(a) for a in attrs], F.lit(True).alias("_anchor"))
    seq = anchor.unionByName(fresh.select(key, "_day", *attrs, F.lit(False).alias("_anchor")))
    w = Window.partitionBy(key).orderBy("_day", F.col("_anchor").desc())
    prev = seq.select("*", *[F.lag(a).over(w).alias(f"_p_{a}") for a in attrs],
                      F.lag("_day").over(w).alias("_p_day"))
    starts = prev.filter(~F.col("_anchor") & (F.col("_p_day").isNull() | ~_same(attrs, "_p_")))
    new_versions = close_versions(starts.select(key, "_day", *attrs), key)
    first_new = new_versions.groupBy(key).agg(F.min("ValidFrom").alias("_close_at"))
    max_key = existing.agg(F.max(surrogate)).first()[0] or 0
    numbered = consecutive_ids(new_versions, [F.col(key), F.col("ValidFrom")], surrogate, start=int(max_key) + 1)
    closed = (existing.join(first_new, key, "left")
              .withColumn("_closes", (F.col("IsCurrent") == 1) & F.col("_close_at").isNotNull())
              .withColumn("ValidTo", F.when(F.col("_closes"), F.col("_close_at")).otherwise(F.col("ValidTo")))
              .withColumn("IsCurrent", F.when(F.col("_closes"), F.lit(0)).otherwise(F.col("IsCurrent")).cast("long")))
    cols = [surrogate, key, *attrs, "ValidFrom", "ValidTo", "IsCurrent"]
    return closed.select(*cols).unionByName(numbered.select(*cols))


def keys_as_of(rows: DataFrame, dim: DataFrame, key: str, day: str, dim_key: str, surrogate: str) -> DataFrame:
    """Add the surrogate key of the version of ``key`` that was valid at midnight of ``day``.

    A null day, or one before all versions, takes the first version. The key is
    null only if the dimension lacks the business key. Versions are looked up once
    per distinct pair of key and day: both lists are merged in date order, so a key
    costs as many rows as it has versions and days. The pairs then go back to the
    rows, which spreads even a very busy key over its days.
    """
    pairs = rows.select(F.col(key).alias("_k"), F.col(day).alias("_d")).distinct()
    versions = dim.select(F.col(dim_key).alias("_k"), F.col("ValidFrom").cast("date").alias("_d"),
                          F.col(surrogate).alias("_v"))
    sequence = Window.partitionBy("_k").orderBy(F.col("_d").asc_nulls_first(), F.col("_v").asc_nulls_last())
    until_now = sequence.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = sequence.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = (versions.unionByName(pairs.withColumn("_v", F.lit(None).cast(dim.schema[surrogate].dataType)))
             .withColumn("_found", F.coalesce(F.last("_v", ignorenulls=True).over(until_now),
                                              F.first("_v", ignorenulls=True).over(onward)))
             .where("_v is null").select("_k", "_d", F.col("_found").alias(surrogate)))
    return (rows.join(found, rows[key].eqNullSafe(found["_k"]) & rows[day].eqNullSafe(found["_d"]), "left")
            .drop("_k", "_d"))
