"""Consecutive numbering spread over tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeworks.operators.ids import consecutive_ids
from lakeworks.operators.writeback import assign_ids


def test_ids_are_consecutive_and_follow_the_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["b", "a", "c", None]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, score int, k long").repartition(9)
    out = consecutive_ids(df, [F.col("name").asc_nulls_last(), F.col("score").desc(), F.col("k")], "id", start=101)
    got = sorted((r.id, r.name, r.score, r.k) for r in out.collect())
    assert [g[0] for g in got] == list(range(101, 101 + len(rows)))
    key = lambda t: (t[0] is None, t[0] or "", -t[1], t[2])
    assert [g[1:] for g in got] == sorted(rows, key=key)


def test_ids_of_an_empty_batch(spark):
    df = spark.createDataFrame([], "k long")
    assert consecutive_ids(df, [F.col("k")], "id").count() == 0


def test_new_ids_follow_the_largest_existing_one(spark):
    existing = spark.createDataFrame([(5,), (42,), (7,)], "ProductDescriptionID long")
    batch = spark.createDataFrame([("y", 2), ("x", 1), (None, 3)], "Description string, ProductKey long")
    out = assign_ids(batch, existing, "ProductDescriptionID",
                     [F.col("Description").asc_nulls_last(), F.col("ProductKey")])
    assert sorted((r.ProductDescriptionID, r.Description) for r in out.collect()
                  if r.Description) == [(43, "x"), (44, "y")]
    assert [r.ProductDescriptionID for r in out.collect() if r.Description is None] == [45]
