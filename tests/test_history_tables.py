"""Saved tables with their history: what a change rewrites, and what may be read."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.history import VersionError
from lakeworks.sources.history_tables import HistoryTable
from lakeworks.sources.tables import ensure_database


@pytest.fixture
def table(spark):
    rows = [(c, v, load) for load in range(4) for c, v in (("a", 1), ("b", 2), ("b", 2)) if c != "a" or load in (1, 3)]
    rows += [("a", 5, 4), (None, 6, 0)]
    history = spark.createDataFrame(rows, "customer string, amount int, _from_version int").selectExpr(
        "*", "cast(null as int) as _to_version")
    return HistoryTable.create(history, f"{ensure_database(spark, 'h' + uuid.uuid4().hex)}.sales")


def _files(table):
    return set(table.spark.table(table.name).inputFiles())


def _read(table, version=None):
    return sorted(map(tuple, table.read(version).collect()), key=str)


def test_a_delete_rewrites_only_loads_with_the_customer(table):
    before, rows = _files(table), [_read(table, v) for v in range(5)]
    assert table.delete_where(F.col("customer") == "a") == table.latest == 5
    changed = before ^ _files(table)
    assert changed and all(any(f"_from_version={load}/" in f for load in (1, 3, 4)) for f in changed)
    assert _read(table) == sorted([("b", 2)] * 8 + [(None, 6)], key=str)
    assert [_read(table, v) for v in range(5)] == rows
    assert table.delete_where(F.col("customer") == "a") == 6 and _read(table, 6) == _read(table, 5)


def test_another_session_obeys_the_purge(table):
    table.delete_where(F.col("customer") == "a")
    kept = _read(table)
    table.purge(5)
    other = HistoryTable(table.spark.newSession(), table.name)
    assert _read(other) == _read(other, 5) == kept
    assert other.rows().where("customer = 'a'").count() == 0
    for version in (0, 4, 6):
        with pytest.raises(VersionError):
            other.read(version)
    with pytest.raises(VersionError):
        other.purge(7)
    table.purge(0)
    assert other.keep_from == 5


def test_an_update_keeps_earlier_versions(table):
    before = _read(table)
    assert table.update_set({"amount": F.col("amount") * 10}, F.col("customer") == "a") == 5
    assert _read(table, 4) == before
    assert _read(table) == sorted(((c, v * 10 if c == "a" else v) for c, v in before), key=str)
    table.update_set({"customer": F.lit("x")})
    assert {r[0] for r in _read(table)} == {"x"} and len(_read(table)) == len(before) and _read(table, 4) == before
