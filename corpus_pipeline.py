"""Prepare a document table for language-model training, stage by stage.

Every stage takes the documents that the one before it kept. Its result is
written as Parquet on shared storage and read again, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import decontamination, line_dedup, packing, quality_rules, simhash
from lakeworks.llm.frames import saved
from lakeworks.llm.tokens import tokenizer_file
from lakeworks.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.kept_documents(docs, quality_rules.trusted_documents(spark, base_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines found earlier in the corpus; those with no text left go."""
    cut = line_dedup.drop_repeated_lines(docs).where("n_dropped = 0 or trim(text) <> ''")
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast("long")
    return cut.select(*((new[c] if c in new else F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row, that with the smallest id, of every group of near duplicates; one without an id if none has any."""
    # Row numbers tell repeated rows apart. They are written, as they may change when computed again.
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "near_duplicates")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    members = (groups.select(F.col("doc_id").alias("row"), "component_id")
               .join(rows.select("row", F.col("doc.doc_id").alias("id")), "row"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    copies = members.select("row").join(kept, "row", "left_anti")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
