"""Orders loaded under the declared rules."""

from __future__ import annotations

import json

import pytest
from duck import assert_same_rows

from lakeworks.operators.integrity import first_failure
from lakeworks.plans import order_load
from lakeworks.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_verdicts_match_their_sql(spark, folder, request):
    base_dir = request.getfixturevalue(folder)
    assert_same_rows(order_load.load_valid_orders(spark, base_dir), base_dir, order_load.LOAD_VALID_ORDERS_SQL)


def test_tables_hold_every_row_once(spark, odd_dir, tmp_path):
    tables = {name: read_table(spark, odd_dir, name) for name in
              ("order_header", "order_detail", "customers", "address", "catalog_product")}
    load = order_load.load_orders(*tables.values(), str(tmp_path))
    assert load.lines.join(load.headers, "SalesOrderID", "left_anti").count() == 0
    assert load.lines.columns == tables["order_detail"].columns
    for name, rows, key in (("order_header", load.headers, "SalesOrderID"),
                            ("order_detail", load.lines, "SalesOrderDetailID")):
        rejected = load.quarantine.where(f"table_name = '{name}'")
        keys = [r[0] for r in rows.select(key).collect()] + [r[0] for r in rejected.select("row_key").collect()]
        assert sorted(keys) == sorted(r[0] for r in tables[name].select(key).distinct().collect())
        row = rejected.first()
        assert json.loads(row["row_json"])[key] == row["row_key"]
        assert set(json.loads(row["row_json"])) == set(tables[name].columns)


def test_reasons_go_by_kind_of_check(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(1, None, -1, 9), (2, 1, -1, 9), (3, 1, 1, 9), (4, 1, 1, 5), (5, 1, None, None)],
                                 "id int, a int, b int, ref int")
    parent = spark.createDataFrame([(5,), (5,), (None,)], "k int")
    found = first_failure(rows, ["a"], {"positive": F.col("b") > 0}, [("ref", parent, "k"), ("ref", parent, "k")])
    assert found.columns == [*rows.columns, "reason"]
    assert {r["id"]: r["reason"] for r in found.collect()} == {1: "null", 2: "rule", 3: "reference", 4: None, 5: None}
