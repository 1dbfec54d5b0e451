"""Erasing rows from saved tables: what goes, what stays, and what is written anew."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import daily_sales as ds
from lakeworks.plans import erasure
from lakeworks.plans.star_load import receipt_lines
from lakeworks.sources.erasure import erase_rows, save_in_folders
from lakeworks.sources.history_tables import HistoryTable
from lakeworks.sources.tables import ensure_database

ROWS = [("a", 1, "x"), ("a", 2, "x"), ("b", 3, "x"), ("b", 4, "it's"), ("b", 4, "it's"), ("c", 5, "z"), (None, 6, "z")]


@pytest.fixture
def table(spark):
    name = f"{ensure_database(spark, 'e' + uuid.uuid4().hex)}.sales"
    save_in_folders(spark.createDataFrame(ROWS, "who string, n int, place string"), name, ["place"])
    return name


def _keys(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "who string")


def _rows(spark, name):
    return sorted(map(tuple, spark.table(name).collect()), key=str)


def test_only_folders_with_the_keys_change(spark, table):
    before = set(spark.table(table).inputFiles())
    done = erase_rows(spark, table, _keys(spark, "b", "b", None, "unknown"))
    assert (done.before, done.erased, done.after) == (7, 3, 4)
    assert _rows(spark, table) == sorted((r for r in ROWS if r[0] != "b"), key=str)
    after = set(spark.table(table).inputFiles())
    assert before & after == {f for f in before if "place=z" in f} and not any("it" in f.rsplit("/", 2)[1] for f in after)
    assert erase_rows(spark, table, _keys(spark, "b")).erased == 0 and set(spark.table(table).inputFiles()) == after


def test_keys_read_from_the_table_itself_and_an_empty_rest(spark, table):
    everyone = spark.table(table).select("who")
    assert erase_rows(spark, table, everyone).after == 1
    assert _rows(spark, table) == [(None, 6, "z")]
    assert erase_rows(spark, table, _keys(spark)).before == 1


def test_tables_without_folders_are_refused(spark, table):
    spark.range(3).write.saveAsTable(f"{table}_flat")
    with pytest.raises(ValueError):
        erase_rows(spark, f"{table}_flat", spark.range(1))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_no_file_holds_an_erased_customer(spark, folder, request):
    base_dir, day = request.getfixturevalue(folder), "2020-12-01"
    database = ensure_database(spark, "e" + uuid.uuid4().hex)
    raw = save_in_folders(ds.raw_rows(spark, base_dir), f"{database}.raw_loads", ds.LOAD_KEYS)
    history = HistoryTable.create(ds.delete_customer_rows(spark, base_dir), f"{database}.sales_history")
    dim = save_in_folders(ds.customer_dimension(raw), f"{database}.dim_customer", ["IsCurrent"])
    save_in_folders(receipt_lines(raw, dim, ds.product_dimension(raw)).withColumn("Part", F.col("ReceiptLineId") % 3),
                    f"{database}.fact_receiptline", ["Part"])
    gone = {r[0] for r in erasure.customers_gone_since(raw, day).collect()}
    gone_keys = {r["CustomerKey"] for r in dim.collect() if r["CustomerID"] in gone}
    holder = {"raw_loads": "customer_id", "sales_history": "CustomerID", "dim_customer": "CustomerID",
              "fact_receiptline": "CustomerKey"}
    kept = {name: sorted((tuple(r) for r in spark.table(f"{database}.{name}").collect()
                          if r[column] not in gone | gone_keys), key=str) for name, column in holder.items()}
    latest = history.latest

    done = {r["table_name"]: r for r in erasure.erase_customers(spark, database, day).collect()}
    assert gone and set(done) == set(holder)
    place = spark.sql(f"DESCRIBE DATABASE {database}").where("info_name = 'Location'").first()["info_value"]
    for name, column in holder.items():
        assert done[name]["n_before"] == done[name]["n_erased"] + done[name]["n_after"] and done[name]["n_erased"] > 0
        assert _rows(spark, f"{database}.{name}") == kept[name]
        files = spark.read.option("recursiveFileLookup", True).parquet(f"{place}/{name}")
        assert not {r[0] for r in files.select(column).distinct().collect()} & (gone | gone_keys)
    assert history.latest == latest and history.read(0).where(F.col("CustomerID").isin(list(gone))).count() == 0
    assert {r["n_erased"] for r in erasure.erase_customers(spark, database, day).collect()} == {0}


def test_the_list_of_customers_is_computed_once(spark, monkeypatch):
    database, computed = ensure_database(spark, "e" + uuid.uuid4().hex), spark.sparkContext.accumulator(0)
    raw = [("a", "2020", "01", "01"), ("a", "2020", "01", "02"), ("b", "2020", "01", "02"), ("b", "2021", "01", "01"),
           (None, "2020", "01", "01"), ("c", "2020", "01", "01"), ("c", "2020", "01", "01")]
    tables = {"raw_loads": (raw, "customer_id string, year string, month string, day string", ds.LOAD_KEYS),
              "sales_history": ([(r[0], 0) for r in raw], "CustomerID string, version int", ["version"]),
              "dim_customer": ([(1, "a", 0), (2, "a", 1), (3, "b", 1), (4, "c", 1)],
                               "CustomerKey long, CustomerID string, IsCurrent long", ["IsCurrent"]),
              "fact_receiptline": ([(1, 1), (2, 1), (3, 1), (3, 2), (4, 2), (None, 2)],
                                   "CustomerKey long, part int", ["part"])}
    for name, (rows, schema, folders) in tables.items():
        save_in_folders(spark.createDataFrame(rows, schema), f"{database}.{name}", folders)

    @F.udf("string")
    def counted(customer):
        computed.add(1)
        return customer

    listed = erasure.customers_gone_since
    monkeypatch.setattr(erasure, "customers_gone_since", lambda *given: listed(*given).select(counted("customer_id").alias("customer_id")))
    done = {tuple(r) for r in erasure.erase_customers(spark, database, "2020-12-01").collect()}
    assert done == {("fact_receiptline", 6, 3, 3), ("dim_customer", 4, 3, 1), ("sales_history", 7, 4, 3), ("raw_loads", 7, 4, 3)}
    assert computed.value == 2
