"""Daily sales typing, table history and type 2 customer dimension against SQL on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import history as hs
from lakeworks.plans import daily_sales as ds
from duck import assert_same_rows

CASES = [
    (ds.normalize_daily_sales, ds.NORMALIZE_DAILY_SALES_SQL),
    (ds.typing_losses, ds.TYPING_LOSSES_SQL),
    (ds.segment_totals, ds.SEGMENT_TOTALS_SQL),
    (ds.sales_by_order_year, ds.SALES_BY_ORDER_YEAR_SQL),
    (ds.filter_by_customer, ds.FILTER_BY_CUSTOMER_SQL),
    (ds.preview_sales, ds.PREVIEW_SALES_SQL),
    (ds.describe_table, ds.DESCRIBE_TABLE_SQL),
    (ds.append_version, ds.APPEND_VERSION_SQL),
    (ds.delete_customer_rows, ds.DELETE_CUSTOMER_ROWS_SQL),
    (ds.read_as_of_version, ds.READ_AS_OF_VERSION_SQL),
    (ds.purge_history, ds.PURGE_HISTORY_SQL),
    (ds.pseudonymize_names, ds.PSEUDONYMIZE_NAMES_SQL),
    (ds.change_history, ds.CHANGE_HISTORY_SQL),
    (ds.sales_table_lifecycle, ds.SALES_TABLE_LIFECYCLE_SQL),
    (ds.build_customer_scd2, ds.BUILD_CUSTOMER_SCD2_SQL),
    (ds.build_product_scd2, ds.BUILD_PRODUCT_SCD2_SQL),
    (ds.grow_daily_sales_table, ds.GROW_DAILY_SALES_TABLE_SQL),
    (ds.date_dimension, ds.DATE_DIMENSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_daily_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), base, sql)


def test_merge_equals_full_build_apart_from_keys(spark, sf_dir):
    cols = [c for c in ds.build_customer_scd2(spark, sf_dir).columns if c != "CustomerKey"]
    key = lambda r: tuple((v is None, str(v)) for v in r)
    full = sorted((tuple(r) for r in ds.build_customer_scd2(spark, sf_dir).select(*cols).collect()), key=key)
    merged_df = ds.merge_customer_scd2_increment(spark, sf_dir)
    merged = sorted((tuple(r) for r in merged_df.select(*cols).collect()), key=key)
    assert merged == full
    keys = [r[0] for r in merged_df.select("CustomerKey").collect()]
    assert len(keys) == len(set(keys))


def test_merge_twice_changes_nothing(spark, sf_dir):
    from lakeworks.operators import scd2
    raw = ds.raw_rows(spark, sf_dir)
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    after = raw.filter(day >= F.lit(ds.MERGE_SPLIT_DAY).cast("date"))
    once = ds.merge_customer_scd2_increment(spark, sf_dir).checkpoint(eager=True)
    twice = scd2.merge(once, ds.customer_observations(after), "CustomerID",
                       list(ds.CUSTOMER_ATTRIBUTES.values()), "CustomerKey")
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_merge_closes_changed_versions_and_keeps_keys(spark):
    from lakeworks.operators import scd2
    attrs = ["City"]
    # Made-up customers: A moves on day 3, B stays, C is new in the batch.
    first = spark.createDataFrame([("A", "2020-01-01", "X"), ("B", "2020-01-01", "Y")], "CustomerID string, d string, City string")
    obs0 = first.select("CustomerID", F.col("d").cast("date").alias("_day"), "City")
    dim = scd2.build(obs0, "CustomerID", attrs, "CustomerKey")
    batch = spark.createDataFrame([("A", "2020-01-02", "X"), ("A", "2020-01-03", "Z"), ("B", "2020-01-03", "Y"),
                                   ("C", "2020-01-02", "W")], "CustomerID string, d string, City string")
    obs1 = batch.select("CustomerID", F.col("d").cast("date").alias("_day"), "City")
    merged = {(r.CustomerID, r.City): r for r in scd2.merge(dim, obs1, "CustomerID", attrs, "CustomerKey").collect()}
    assert merged[("A", "X")].CustomerKey == 1 and merged[("A", "X")].IsCurrent == 0
    assert str(merged[("A", "X")].ValidTo) == "2020-01-03 00:00:00"
    assert merged[("A", "Z")].IsCurrent == 1 and merged[("A", "Z")].CustomerKey == 3
    assert merged[("B", "Y")].CustomerKey == 2 and merged[("B", "Y")].IsCurrent == 1
    assert merged[("C", "W")].CustomerKey == 4


def test_scd2_intervals_do_not_overlap(spark, sf_dir):
    from pyspark.sql import Window
    dim = ds.build_customer_scd2(spark, sf_dir)
    w = Window.partitionBy("CustomerID").orderBy("ValidFrom")
    bad = dim.withColumn("nxt", F.lead("ValidFrom").over(w)).filter(
        F.col("nxt").isNotNull() & (F.col("ValidTo") != F.col("nxt")))
    assert bad.count() == 0
    assert dim.groupBy("CustomerID").agg(F.sum("IsCurrent").alias("c")).filter("c != 1").count() == 0


def test_reading_a_purged_version_fails(spark, sf_dir):
    hist = ds.purge_history(spark, sf_dir)
    k = hs.latest_version(hist)
    with pytest.raises(hs.VersionError):
        hs.read_as_of(hist, 0, floor=k, latest=k)
    with pytest.raises(hs.VersionError):
        hs.read_as_of(hist, k + 5, floor=0, latest=k)


def _raw_loads(spark, rows):
    """Made-up raw sales rows: (load day, row id, customer, name, row_add)."""
    from lakeworks.operators import sales_rows as sr
    given = [(f"2020-09-{day:02d}", str(i), c, n, add) for day, i, c, n, add in rows]
    df = spark.createDataFrame(given, "d string, row_id string, customer_id string, customer_name string, row_add string")
    df = df.select("*", F.lit("2020").alias("year"), F.lit("09").alias("month"), F.substring("d", 9, 2).alias("day"))
    return df.select(*(c if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in [*sr.RAW_COLUMNS, "year", "month", "day"]))


def test_table_grows_by_loads_and_gains_a_column(spark):
    from lakeworks.sources.tables import ensure_database
    database = ensure_database(spark, "grow_test")
    raw = _raw_loads(spark, [(3, 1, "a", "A", None), (3, 1, "a", "A", None), (4, 2, "b", "B", None), (5, 3, "c", "C", "x"),
                             (6, 4, "d", "D", None)])
    figures = ds.grow_table(spark, raw, f"`{database}`.`sales`")
    assert [f[1:] for f in figures] == [(2, 2, 23), (1, 3, 23), (1, 4, 24), (1, 5, 24)]
    table = spark.table(f"`{database}`.`sales`")
    assert {(r.RowID, r.ExtraField, r[hs.FROM]) for r in table.collect()} == {
        ("1", None, 0), ("2", None, 1), ("3", "x", 2), ("4", None, 3)}
    with pytest.raises(ValueError):
        ds.grow_table(spark, raw, f"`{database}`.`sales`")
    assert table.count() == 5


def test_lifecycle_saves_every_step(spark, tmp_path):
    raw = _raw_loads(spark, [(3, 1, "a", "A", None), (4, 2, "b", "B", None), (4, 3, "b", "B2", None), (5, 4, "c", "C", "x")])
    raw.write.parquet(str(tmp_path / "daily_sales_rows.parquet"))
    before = {d.name for d in spark.catalog.listDatabases()}
    final = ds.sales_table_lifecycle(spark, str(tmp_path))
    database = next(d.name for d in spark.catalog.listDatabases() if d.name not in before)
    assert final.count() == 2 and all(len(r.CustomerName) == 64 for r in final.collect())
    changes = [tuple(r) for r in spark.table(f"{database}.daily_sales_changes").orderBy("version").collect()]
    assert changes == [(0, "CREATE", 1, 0), (1, "WRITE", 2, 0), (2, "WRITE", 1, 0), (3, "DELETE", 0, 2),
                       (4, "UPDATE", 2, 2)]
    assert spark.table(f"{database}.daily_sales_columns").count() == 24
    kept = spark.table(f"{database}.daily_sales")
    assert {r.CustomerName for r in hs.read_as_of(kept, 3, floor=3, latest=4).collect()} == {"A", "C"}
