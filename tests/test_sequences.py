"""Lasting order numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeworks.plans import daily_sales as ds


def _numbers(df):
    return {r["order_id"]: (r["SalesOrderID"], r["load_date"]) for r in df.collect()}


def test_numbers_last_without_gap_or_clash(spark, odd_dir, tmp_path):
    raw, path = ds.raw_rows(spark, odd_dir), str(tmp_path / "numbers")
    month = F.col("month").cast("int")
    first = _numbers(ds.number_orders(raw.where(month < 10), path))
    assert _numbers(ds.number_orders(raw.where(month < 10), path)) == first
    (tmp_path / "numbers" / "block-1").mkdir()  # as a run leaves it that failed while it wrote
    (tmp_path / "numbers" / "block-1" / "part-0.parquet").write_bytes(b"half a file")
    second = _numbers(ds.number_orders(raw.where(month < 12), path))
    found = _numbers(ds.number_orders(raw, path))
    assert first.items() <= second.items() <= found.items() and len(first) < len(second) < len(found)
    days = {r[0]: r[1] for r in raw.groupBy("order_id").agg(
        F.min(F.make_date(*(F.col(c).cast("int") for c in ds.LOAD_KEYS)))).collect()}
    assert {order: day for order, (_, day) in found.items()} == days
    assert sorted(n for n, _ in found.values()) == list(range(1, len(days) + 1))
    in_order = [day for _, day in sorted(found.values())]
    assert in_order == sorted(in_order)


def test_no_orders_use_no_number(spark, odd_dir, tmp_path):
    assert ds.number_orders(ds.raw_rows(spark, odd_dir).where("false"), str(tmp_path / "n")).count() == 0
