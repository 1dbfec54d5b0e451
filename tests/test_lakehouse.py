"""Loading jobs: raw trips by filing month, external tables, star appends, CSV typing, streams."""

from __future__ import annotations

import os

from duck import assert_same_rows
from pyspark.sql import functions as F

from lakeworks.operators import sales_rows as sr
from lakeworks.operators import trips as tr
from lakeworks.plans import daily_sales as ds
from lakeworks.plans import lakehouse as lh
from lakeworks.sources import files
from lakeworks.sources.tables import scan_table
from lakeworks.streaming import loads


def test_ingest_keeps_filed_months_and_sizes_files(spark, sf_dir):
    df = lh.ingest_taxi_trips(spark, sf_dir)
    assert_same_rows(df, sf_dir, lh.INGEST_TAXI_TRIPS_SQL)
    assert len(df.inputFiles()) <= 2


def test_external_tables_read_in_place(spark, odd_dir):
    assert_same_rows(lh.register_external_tables(spark, odd_dir), odd_dir, lh.REGISTER_EXTERNAL_TABLES_SQL)
    again = lh.register_external_tables(spark, odd_dir)
    assert_same_rows(again, odd_dir, lh.REGISTER_EXTERNAL_TABLES_SQL)


def test_star_append_starts_empty_and_doubles_on_rerun(spark, sf_dir):
    assert_same_rows(lh.load_sales_star(spark, sf_dir), sf_dir, lh.LOAD_SALES_STAR_SQL)
    db = "star_twice"
    pairs = [(os.path.join(sf_dir, f"{t}.parquet"), t) for t in lh.STAR_TABLES]
    lh.copy_append(spark, pairs, db)
    lh.copy_append(spark, pairs, db)
    n = spark.table(f"{db}.dim_product").count()
    assert n == 2 * spark.read.parquet(os.path.join(sf_dir, "dim_product.parquet")).count()


def test_manifest_load_replaces_tables(spark, sf_dir, tmp_path):
    manifest = str(tmp_path / "manifest.csv")
    with open(manifest, "w") as fh:
        fh.write("\n".join(lh.STAR_TABLES) + "\n")
    for _ in range(2):
        out = lh.load_manifest(spark, sf_dir, manifest, str(tmp_path / "tables"))
        assert_same_rows(out, sf_dir, lh.LOAD_MANIFEST_TABLES_SQL)


def _write_daily_csv(spark, base, root, cond=None):
    raw = ds.raw_rows(spark, base)
    if cond is not None:
        raw = raw.filter(cond)
    (raw.select(*sr.RAW_COLUMNS, *sr.FOLDER_COLUMNS).write.mode("append")
        .option("header", True).option("sep", ";")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*sr.FOLDER_COLUMNS).csv(root))


def test_saved_tables_answer_sql_under_a_view(spark, odd_dir, tmp_path):
    root = str(tmp_path / "landing")
    _write_daily_csv(spark, odd_dir, root)
    saved = lh.transform_sales_csv(spark, root, "silver_viewed", str(tmp_path / "silver"), view="sales")
    assert spark.sql("select count(*) from sales").first()[0] == saved.count() == ds.raw_rows(spark, odd_dir).count()
    by_path = scan_table(spark, str(tmp_path / "silver"), "sales")
    assert spark.sql("select * from sales").exceptAll(saved).count() == 0 and by_path.columns == saved.columns


def test_csv_typing_keeps_spaces_and_zeros(spark, odd_dir, tmp_path):
    root = str(tmp_path / "landing")
    _write_daily_csv(spark, odd_dir, root)
    raw = files.scan_csv(spark, root, sr.RAW_COLUMNS + sr.FOLDER_COLUMNS)
    assert raw.filter(F.col("month") == "09").count() > 0
    out = lh.transform_sales_csv(spark, root, "silver_sales_test", str(tmp_path / "silver"))
    assert_same_rows(out, odd_dir, ds.SILVER_ROWS_SQL)


def test_daily_stream_loads_each_row_once_across_restarts(spark, odd_dir, tmp_path):
    root, target, ck = str(tmp_path / "landing"), str(tmp_path / "silver"), str(tmp_path / "ck")
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    _write_daily_csv(spark, odd_dir, root, day < F.lit("2020-10-15").cast("date"))
    loads.load_daily_sales(spark, root, target, ck)
    _write_daily_csv(spark, odd_dir, root, day >= F.lit("2020-10-15").cast("date"))
    loads.load_daily_sales(spark, root, target, ck)
    out = loads.load_daily_sales(spark, root, target, ck)
    sql = ds.SILVER_ROWS_SQL.replace("FROM daily_sales_rows",
                                     ", year AS Year, month AS Month, day AS Day FROM daily_sales_rows")
    assert_same_rows(out, odd_dir, sql)


def test_days_are_appended_one_by_one_in_date_order(spark, tmp_path):
    schema = "day string, n long"
    landing, target, ck = (str(tmp_path / name) for name in ("landing", "target", "ck"))

    def arrive(days):
        rows = spark.createDataFrame([(day, n) for day in days for n in range(6)], schema)
        rows.repartition(3, "n").write.mode("append").partitionBy("day").json(landing)  # several files a day

    def load():
        return loads.append_by_folder(spark.readStream.schema(schema).json(landing), target, ck, ["day"])

    arrive(["d3", "d1", "d2"])
    assert load().count() == 18
    arrive(["d5", "d4"])
    load()
    table = load()
    assert table.count() == 30
    assert _days_in_folder_order(table) == ["d1", "d2", "d3", "d4", "d5"]


def _days_in_folder_order(table):
    written = (table.select("day", "_metadata.file_path").distinct()
               .selectExpr("day", "regexp_extract(file_path, '(.*)/', 1) as folder").distinct().orderBy("folder").collect())
    return [r["day"] for r in written]


def test_a_batch_is_read_once_however_many_folders_it_has(spark, tmp_path):
    rows, read = 40, spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        read.add(1)
        return n

    spark.range(rows).selectExpr("id as n", "id % 10 as day").write.partitionBy("day").json(str(tmp_path / "landing"))
    stream = spark.readStream.schema("n long, day long").json(str(tmp_path / "landing")).withColumn("n", counted("n"))
    table = loads.append_by_folder(stream, str(tmp_path / "target"), str(tmp_path / "ck"), ["day"])
    assert table.count() == rows and _days_in_folder_order(table) == list(range(10))
    assert read.value == rows


def test_a_batch_without_rows_adds_nothing(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "target", "ck"))
    for day, n in (("d1", 1), ("d2", 0)):
        spark.createDataFrame([(n, day)], "n long, day string").write.mode("append").partitionBy("day").json(landing)
        stream = spark.readStream.schema("n long, day string").json(landing).where("n > 0 and day != 'd2'")
        table = loads.append_by_folder(stream, target, checkpoint, ["day"])
        assert [tuple(r) for r in table.collect()] == [(1, "d1")]


def test_a_batch_that_runs_again_replaces_its_folders(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    rows = spark.createDataFrame([(1, "it's 2"), (2, None), (2, None), (None, "1%/")], "n long, day string")
    rows.write.partitionBy("day").json(landing)
    setting = "spark.sql.sources.partitionOverwriteMode"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        for checkpoint in ("first", "again"):  # a new checkpoint starts from the first batch
            stream = spark.readStream.schema(rows.schema).json(landing)
            table = loads.append_by_folder(stream, target, str(tmp_path / checkpoint), ["day"])
            assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
            assert _days_in_folder_order(table) == [None, "1%/", "it's 2"]
    finally:
        spark.conf.set(setting, earlier)


def test_files_of_the_wanted_size(spark, tmp_path):
    from lakeworks.sources import sinks
    path = str(tmp_path / "sized")
    sinks.write_sized(spark.range(400_000).selectExpr("xxhash64(id) as x"), path, file_bytes=800_000)
    sizes = [p.stat().st_size for p in (tmp_path / "sized").glob("*.parquet")]
    assert len(sizes) > 2 and all(600_000 < size < 1_000_000 for size in sizes)
    sinks.write_sized(spark.range(0), path)
    assert spark.read.parquet(path).count() == 0


def test_trip_stream_takes_only_selected_months(spark, odd_dir, tmp_path):
    from pyspark.sql.types import StructType
    root, target, ck = str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "ck")
    trips = spark.read.parquet(os.path.join(odd_dir, "taxi_trips.parquet"))
    trips.write.partitionBy("puYear", "puMonth").parquet(root)
    out = loads.load_trips(spark, root, target, ck, StructType.fromDDL(tr.TRIP_SCHEMA_DDL), 2016, (1, 2, 3, 4))
    assert_same_rows(out, odd_dir, lh.INGEST_TAXI_TRIPS_SQL)


def test_partitioned_folder_is_read_through_its_name(spark, tmp_path):
    from lakeworks.sources import files
    path = str(tmp_path / "trips")
    spark.range(100).selectExpr("id", "2016 AS puYear", "id % 4 AS puMonth").write.partitionBy("puYear", "puMonth").parquet(path)
    assert spark.table(files.register_external(spark, "trips", path, database="parts_test")).count() == 100


def test_published_table_is_replaced(spark):
    from lakeworks.sources import sinks
    old = sinks.publish(spark.range(5), "published_test")
    assert old.count() == 5
    assert sinks.publish(spark.range(3), "published_test").count() == 3
    assert spark.table("lakeworks.published_test").count() == 3

