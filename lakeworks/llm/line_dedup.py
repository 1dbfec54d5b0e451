"""Line deduplication: of equal or nearly equal lines, the earliest in the corpus stays.

Two lines are nearly equal if one edit (a character replaced, missing or
added) turns one into the other. Lines that are equal after the same deletion
meet under one hashed key. A line has as many such variants as characters, so
they are narrowed down in steps: first half a line is deleted, then a short
block, and only where two lines agree outside the same block, single
characters of that block. Each step keeps the lines that share a key.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.frames import saved
from lakeworks.sources.tables import read_table

BLOCK = 32
BROADCAST_ROWS = 1_000_000
FREQUENT = 10_000
LINE = ["line_hash", "line_check"]


def _around(line: Column, size: Column, start: Column, stop: Column) -> Column:
    """Key of what is left when characters ``start`` to ``stop`` are deleted, in a line counted as ``size`` long."""
    return F.xxhash64(size, start, F.left(line, start), F.right(line, size - stop))


def _halves(line: Column) -> Column:
    """Keys of a line without its first and without its second half, as it is and as if one character shorter."""
    keys = []
    for shorter in (0, 1):
        size = F.length(line) - shorter
        half = F.floor(size / 2).cast("int")
        keys += [_around(line, size, F.lit(0), half), _around(line, size, half, size)]
    return F.array(*keys)


def line_occurrences(docs: DataFrame, chars_per_edit: int) -> DataFrame:
    """Every line with a character other than white space: its hashes, its place, and keys if it may match nearly."""
    line = F.btrim("line", F.lit(" \t\r"))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n"))
                        .alias("line_no", "line"))
            .select(F.struct("doc_id", "text_hash", "line_no").alias("place"), line.alias("line"))
            .where("line <> ''")
            .select(F.xxhash64("line").alias("line_hash"), F.xxhash64(F.lit(1), "line").alias("line_check"), "place",
                    "line", F.when(F.length("line") >= chars_per_edit, _halves(F.col("line"))).alias("halves")))


def _shared(keyed: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once."""
    return keyed.join(keyed.groupBy(key).count().where("count > 1").select(key), key, "left_semi")


def near_repeats(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Distinct lines within one edit of a line that occurs earlier.

    ``lines`` has all lines with their texts, ``firsts`` every distinct line with
    its first ``place`` and its ``halves``.
    """
    halves = firsts.where("halves is not null").select(*LINE, F.explode("halves").alias("key"))
    wanted = saved(_shared(halves, "key").select(*LINE).distinct(), "line_dedup")
    small = wanted.count() <= BROADCAST_ROWS
    texts = (lines.select(*LINE, "line").join(F.broadcast(wanted) if small else wanted, LINE, "left_semi")
             .groupBy(*LINE).agg(F.first("line").alias("line")).join(firsts.select(*LINE, "place"), LINE))

    size, start, stop = F.col("size"), F.col("start"), F.col("stop")
    sized = texts.select("*", F.explode(F.array(F.length("line"), F.length("line") - 1)).alias("size"))
    width = F.greatest(F.lit(BLOCK), F.ceil(F.sqrt(size)).cast("int"))
    blocks = (sized.select("*", width.alias("width"))
              .select("*", F.explode(F.sequence(F.lit(0), size - 1, F.col("width"))).alias("start"))
              .withColumn("stop", F.least(start + F.col("width"), size))
              .select(*LINE, "place", _around(F.col("line"), size, start, stop).alias("around"),
                      F.substring("line", start + 1, F.length("line") - size + stop - start).alias("block")))
    blocks = saved(blocks, "line_dedup")

    block = F.col("block")
    deleted = F.transform(F.sequence(F.lit(1), F.length(block)), lambda i: F.struct(
        i.alias("at"), F.concat(F.left(block, i - 1), F.substring(block, i + 1, F.length(block))).alias("rest")))
    whole = F.array(F.struct(F.lit(0).alias("at"), block.alias("rest")))
    variants = (_shared(blocks, "around").where("block <> ''")
                .select("*", F.explode(F.concat(whole, deleted)).alias("variant"))
                .select(*LINE, "place", "block", "variant.at", F.xxhash64("around", "variant.rest").alias("key")))
    # One character is deleted at most, so few distinct lines can share a key.
    found = F.struct("place", "block")
    same_key, same_place = Window.partitionBy("key"), Window.partitionBy("key", "at")
    other = F.when(F.col("at") == 0, F.min(F.when(F.col("at") > 0, found)).over(same_key)).otherwise(
        F.least(F.min(F.when(F.col("at") == 0, found)).over(same_key), F.min(found).over(same_place)))
    return (variants.select(*LINE, "place", "block", other.alias("other"))
            .where((F.col("other.place") < F.col("place")) & (F.levenshtein("block", "other.block", 1) >= 0))
            .select(*LINE).distinct())


def repeated_lines(docs: DataFrame, chars_per_edit: int = 20) -> DataFrame:
    """Lines to drop, per document that has any: ``doc_id``, ``text_hash`` and ``gone`` (line numbers from 0)."""
    lines = line_occurrences(docs.select("doc_id", "text"), chars_per_edit)
    places = saved(lines.drop("line"), "line_dedup")
    firsts = saved(places.groupBy(*LINE).agg(F.min("place").alias("place"), F.first("halves").alias("halves"),
                                             F.count("*").alias("times")), "line_dedup")
    near = near_repeats(lines, firsts).withColumn("near", F.lit(True))
    dropped = saved(firsts.join(near, LINE, "left").where("near or times > 1")
                    .select(*LINE, F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near"), "times"),
                    "line_dedup")
    # At most FREQUENT lines can each hold more than this share of all; they go to the places instead of the reverse.
    often = F.col("times") > (firsts.agg(F.sum("times")).first()[0] or 0) / FREQUENT
    frequent, places = F.broadcast(dropped.where(often)), places.select(*LINE, "place")
    found = places.join(frequent, LINE).unionByName(
        places.join(frequent.select(*LINE), LINE, "left_anti").join(dropped.where(~often), LINE))
    return (found.where("near or place > first")
            .groupBy("place.doc_id", "place.text_hash").agg(F.collect_set("place.line_no").alias("gone")))


def drop_repeated_lines(docs: DataFrame, chars_per_edit: int = 20) -> DataFrame:
    """The documents without lines that repeat an earlier line.

    Returns ``doc`` (the other columns), ``text``, ``n_lines`` and ``n_dropped``.

    ``docs`` has ``doc_id`` and ``text``, and any other columns. Lines are
    compared without white space at their ends; blank lines always stay. A
    line goes if an equal one comes earlier, by ascending ``doc_id`` and then
    within the text, or if one comes earlier that differs by one edit, where both
    have at least ``chars_per_edit`` characters. Equal rows are one document and lose the
    same lines. A null text stays null; a text may end up empty.
    """
    gone = repeated_lines(docs, chars_per_edit).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                                                       "gone")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("doc"),
                       F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    joined = rows.join(gone, (F.col("text_hash") == F.col("_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("_id")),
                       "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    rest = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i)))
    return joined.select("doc", F.array_join(rest, "\n").alias("text"),
                         F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of every document without repeated lines, with the numbers of lines before and dropped."""
    return (drop_repeated_lines(read_table(spark, base_dir, "documents"))
            .select("doc.doc_id", "text", "n_lines", "n_dropped"))
