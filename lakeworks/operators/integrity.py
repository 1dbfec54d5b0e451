"""Integrity rules of the relational catalog, checked over whole tables.

A database checks these row by row as data arrives. Here each check is one
set-based pass that returns the offending rows, so a batch can be validated
before it is written. Checks that look at one row at a time build an array
of the failed rules per row and explode it: one scan, whatever the number of
rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    """Declared columns of one table: required columns and maximum string lengths."""

    table: str
    key: str
    required: Sequence[str]
    max_lengths: Mapping[str, int]


def _explode_failures(df: DataFrame, key: str, failures: Sequence[Column], extra: Sequence[str]) -> DataFrame:
    found = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return (df.select(F.col(key).cast("long").alias("row_key"), F.explode(found).alias("_f"))
            .select("row_key", *[F.col(f"_f.{c}").alias(c) for c in extra]))


def check_columns(df: DataFrame, spec: ColumnSpec) -> DataFrame:
    """One row per input row and failed rule: null in a required column, string too long.

    Lengths count characters, spaces included.
    """
    failures = []
    for c in spec.required:
        failures.append(F.when(F.col(c).isNull(),
                               F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
    for c, n in spec.max_lengths.items():
        failures.append(F.when(F.length(F.col(c)) > n,
                               F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"))))
    out = _explode_failures(df, spec.key, failures, ["column_name", "rule"])
    return out.select(F.lit(spec.table).alias("table_name"), "row_key", "column_name", "rule")


def check_rules(df: DataFrame, table: str, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row per input row and rule that evaluates to false; an unknown (null) rule passes."""
    failures = [F.when(rule == F.lit(False), F.lit(name)) for name, rule in rules.items()]
    found = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return (df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                      F.explode(found).alias("rule_name")))


def normalized_text(col: Column) -> Column:
    """Text compared the way the catalog's keys compare: lower case, trailing spaces ignored."""
    return F.rtrim(F.lower(col.cast("string")))


def check_unique(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, comparing text without case or trailing spaces.

    Nulls compare equal. The key's parts are joined by '|' in ``key_value``.
    """
    return check_unique_keys(df, table, [key])


def check_unique_keys(df: DataFrame, table: str, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Duplicates under several keys of one table in one scan and one shuffle.

    Each row emits one (key name, normalized parts) entry per key; counting
    the entries groups every key at once, with map-side partial counts.
    """
    entries = F.array(*[
        F.struct(F.lit("+".join(key)).alias("key_name"),
                 F.array(*[normalized_text(F.col(c)) for c in key]).alias("parts"))
        for key in keys])
    counted = (df.select(F.explode(entries).alias("e")).select("e.*")
               .groupBy("key_name", "parts").agg(F.count(F.lit(1)).alias("n")))
    value = F.when(F.size("parts") == 1, F.col("parts")[0]).otherwise(F.concat_ws("|", "parts"))
    return counted.filter(F.col("n") > 1).select(
        F.lit(table).alias("table_name"), "key_name", value.alias("key_value"), F.col("n").cast("long").alias("n"))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                      fk_name: str, child_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` is absent from the parent's ``parent_column``."""
    refs = child.filter(F.col(column).isNotNull()).select(
        F.col(child_key).cast("long").alias("child_key"), F.col(column).cast("long").alias("missing_value"))
    keys = parent.select(F.col(parent_column).cast("long").alias("missing_value"))
    return refs.join(keys, "missing_value", "left_anti").select(
        F.lit(fk_name).alias("fk_name"), "child_key", "missing_value")


#: Column with the first kind of check that a row fails, null if it passes all.
REASON = "reason"


def first_failure(df: DataFrame, required: Sequence[str], rules: Mapping[str, Column],
                  references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add ``reason``: 'null' for a missing value, 'rule' for a false rule, or else 'reference', or null.

    ``references`` lists (column, parent, parent column); a null reference passes,
    and so does a rule that is unknown because of a null. Only the distinct values
    of a reference are looked up in its parent. What is missing there, mostly few
    values, goes back to the rows, so a busy value costs no more than a rare one.
    """
    unknown = []
    for n, (column, parent, parent_column) in enumerate(references):
        flag = f"_missing_{n}"
        missing = (df.select(F.col(column).alias(flag)).where(F.col(flag).isNotNull()).distinct()
                   .join(parent.select(F.col(parent_column).alias(flag)), flag, "left_anti"))
        df = df.join(missing, df[column] == missing[flag], "left")
        unknown.append(flag)

    def any_of(tests: Sequence[Column]) -> Column:
        return F.exists(F.array(F.lit(False), *tests), lambda x: x)

    reason = (F.when(any_of([F.col(c).isNull() for c in required]), "null")
              .when(any_of([F.coalesce(~rule, F.lit(False)) for rule in rules.values()]), "rule")
              .when(any_of([F.col(c).isNotNull() for c in unknown]), "reference"))
    return df.withColumn(REASON, reason).drop(*unknown)


def delete_cascade(parent: DataFrame, child: DataFrame, key: str, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Delete parents where ``predicate`` is true and every child row of a deleted parent.

    Returns (remaining parents, remaining children). Children of parents
    that do not exist stay. A null predicate deletes nothing.
    """
    deleted = parent.filter(F.coalesce(predicate, F.lit(False))).select(key).distinct()
    remaining_parents = parent.filter(~F.coalesce(predicate, F.lit(False)))
    remaining_children = child.join(deleted, key, "left_anti")
    return remaining_parents, remaining_children


def apply_defaults(batch: DataFrame, columns: Sequence[tuple[str, str]],
                   defaults: Mapping[str, Column]) -> DataFrame:
    """Complete a batch to the table's columns: omitted columns take their default, else null.

    ``columns`` lists (name, type) of the table in order. A column present
    in the batch keeps its values, explicit nulls included.
    """
    present = set(batch.columns)
    out = []
    for name, dtype in columns:
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        elif name in defaults:
            out.append(defaults[name].cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return batch.select(*out)


def error_log_rows(failures: DataFrame, load_time: str, user: str, error_number: int = 547,
                   severity: int = 16, state: int = 0) -> DataFrame:
    """Error-log rows, numbered 1, 2, ... by row key then rule, for rule failures.

    ``failures`` has ``row_key`` and ``rule_name`` (see :func:`check_rules`).
    Numbering is spread over tasks (:func:`lakeworks.operators.ids.consecutive_ids`).
    """
    from lakeworks.operators.ids import consecutive_ids

    numbered = consecutive_ids(failures, [F.col("row_key"), F.col("rule_name")], "ErrorLogID")
    return numbered.select(
        F.col("ErrorLogID").cast("long"),
        F.lit(load_time).cast("timestamp_ntz").alias("ErrorTime"),
        F.lit(user).alias("UserName"),
        F.lit(error_number).cast("int").alias("ErrorNumber"),
        F.lit(severity).cast("int").alias("ErrorSeverity"),
        F.lit(state).cast("int").alias("ErrorState"),
        F.col("rule_name").alias("ErrorProcedure"),
        F.lit(None).cast("int").alias("ErrorLine"),
        F.format_string("Rule %s failed for %s %d", F.col("rule_name"), F.col("table_name"),
                        F.col("row_key")).alias("ErrorMessage"))
