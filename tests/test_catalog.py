"""Catalog views and integrity checks against the same questions in SQL on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import catalog as cj
from lakeworks.operators import integrity as ig
from duck import assert_same_rows

CASES = [
    (cj.product_descriptions, cj.PRODUCT_DESCRIPTIONS_SQL),
    (cj.category_tree, cj.CATEGORY_TREE_SQL),
    (cj.check_product_description_key, cj.CHECK_PRODUCT_DESCRIPTION_KEY_SQL),
    (cj.customer_information, cj.CUSTOMER_INFORMATION_SQL),
    (cj.described_models, cj.DESCRIBED_MODELS_SQL),
    (cj.model_description_list, cj.MODEL_DESCRIPTION_LIST_SQL),
    (cj.order_status_text, cj.ORDER_STATUS_TEXT_SQL),
    (cj.check_columns, cj.CHECK_COLUMNS_SQL),
    (cj.check_unique_keys, cj.CHECK_UNIQUE_KEYS_SQL),
    (cj.check_rules, cj.CHECK_RULES_SQL),
    (cj.check_foreign_keys, cj.CHECK_FOREIGN_KEYS_SQL),
    (cj.delete_orders_cascade, cj.DELETE_ORDERS_CASCADE_SQL),
    (cj.copy_mapped_columns, cj.COPY_MAPPED_COLUMNS_SQL),
    (cj.log_rejects, cj.LOG_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_catalog_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), base, sql)


def test_category_tree_excludes_cycles_and_orphans(spark):
    # Made-up categories: a root, two children, a grandchild, an orphan and a two-node cycle.
    rows = [(1, None, "Root"), (2, 1, "A"), (3, 1, "B "), (4, 2, "A1"), (5, 99, "Orphan"),
            (6, 7, "Loop1"), (7, 6, "Loop2")]
    df = spark.createDataFrame(rows, "ProductCategoryID long, ParentProductCategoryID long, Name string")
    from lakeworks.operators.catalog import category_tree
    got = sorted(tuple(r) for r in category_tree(df).collect())
    assert got == [(2, "A", "Root"), (3, "B ", "Root"), (4, "A1", "A")]


def test_null_rule_passes_and_false_fails(spark):
    df = spark.createDataFrame([(1, None), (2, -1), (3, 5)], "k long, v int")
    out = ig.check_rules(df, "t", "k", {"v_nonnegative": F.col("v") >= 0}).collect()
    assert [(r.row_key, r.rule_name) for r in out] == [(2, "v_nonnegative")]


def test_unique_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Ab",), ("ab  ",), (None,), (None,), ("c",)], "Name string")
    got = sorted((r.key_value, r.n) for r in ig.check_unique(df, "t", ["Name"]).collect()
                 if r.key_value is not None)
    nulls = [r.n for r in ig.check_unique(df, "t", ["Name"]).collect() if r.key_value is None]
    assert got == [("ab", 2)] and nulls == [2]


def test_cascade_keeps_lines_of_unknown_orders(spark):
    headers = spark.createDataFrame([(1, 6), (2, 1), (3, None)], "SalesOrderID long, Status int")
    lines = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40)], "SalesOrderID long, D long")
    kept_h, kept_l = ig.delete_cascade(headers, lines, "SalesOrderID", F.col("Status") == 6)
    assert sorted(r.D for r in kept_l.collect()) == [20, 30, 40]
    assert sorted(r.SalesOrderID for r in kept_h.collect()) == [2, 3]


def test_error_log_ids_are_consecutive(spark, sf_dir):
    df = cj.log_rejects(spark, sf_dir)
    ids = sorted(r.ErrorLogID for r in df.select("ErrorLogID").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_category_tree_has_no_depth_limit(spark):
    from lakeworks.operators.catalog import category_tree
    chain = [(i, i - 1 if i > 1 else None, f"c{i}") for i in range(1, 301)] + [(900, 901, "x"), (901, 900, "y"), (902, 902, "z")]
    found = category_tree(spark.createDataFrame(chain, "ProductCategoryID long, ParentProductCategoryID long, Name string"))
    assert sorted(tuple(r) for r in found.collect()) == [(i, f"c{i}", f"c{i - 1}") for i in range(2, 301)]


def test_repeated_bridge_row_breaks_the_description_key(spark):
    from lakeworks.operators.catalog import description_key_breaks
    rows = spark.createDataFrame([(1, "en    "), (1, "EN"), (1, "fr"), (2, "en")], "ProductID long, Culture string")
    assert [tuple(r) for r in description_key_breaks(rows).collect()] == [("en", 1, 2)]


def test_write_back_appends_accepted_requests_to_both_tables(spark, tmp_path):
    from lakeworks.operators.writeback import write_back_descriptions
    old = "TIMESTAMP '2020-01-01 00:00:00'"
    texts, bridge = str(tmp_path / "texts"), str(tmp_path / "bridge")
    spark.sql(f"SELECT 7L ProductDescriptionID, 'old' Description, 'g' rowguid, {old} ModifiedDate").write.parquet(texts)
    spark.sql(f"SELECT 1L ProductModelID, 7L ProductDescriptionID, 'en    ' Culture, 'g' rowguid, {old} ModifiedDate"
              ).write.parquet(bridge)
    models = spark.sql("SELECT 1L ProductModelID")
    requests = spark.createDataFrame([(1, "new text", 1), (2, "x" * 201, 1), (3, "no model", 2), (4, "second", 1)],
                                     "request_id long, text string, model_id long")
    review = write_back_descriptions(requests, texts, bridge, models, "2024-01-01 00:00:00")
    assert {r.request_id: r.accepted for r in review.collect()} == {1: True, 2: False, 3: False, 4: True}
    assert sorted((r.ProductDescriptionID, r.Description) for r in spark.read.parquet(texts).collect()) == [
        (7, "old"), (8, "new text"), (9, "second")]
    assert sorted((r.ProductModelID, r.ProductDescriptionID, len(r.Culture)) for r in spark.read.parquet(bridge).collect()
                  ) == [(1, 7, 6), (1, 8, 6), (1, 9, 6)]
