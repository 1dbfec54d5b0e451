"""Long passages that an earlier document already has, found by parsing texts into phrases.

A rolling hash sets triggers in every text, so that equal text is cut into
equal phrases wherever it stands. A phrase belongs to its trigger: all
stretches of the match length that hold the same trigger as their least. The
dictionary of different phrases is small where text repeats a lot. A phrase
that an earlier document has is repeated as a whole. Only phrases that share a
trigger but differ need a closer look, stretch by stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.frames import saved
from lakeworks.sources.tables import read_table

TRIGGER = 20
BUCKET_BYTES = 8 << 20
#: So many buckets, one after the other, where there are more than shuffle partitions.
BUCKETS_PER_TASK = 64
RECORDS_AT_ONCE = 1 << 19
#: Different phrases of one trigger, in a sample of one text in as many as there are buckets, from which it is crowded.
CROWD = 8
#: Bytes of a record: key and print (hashes), document id, hash of the text if ids repeat, place in the document.
WIDTHS = {"key": 4, "print": 6, "doc": 8, "text": 8, "place": 4}
KEY_BITS, PRINT_BITS = (np.uint64((1 << 8 * WIDTHS[name]) - 1) for name in ("key", "print"))
NO_KEYS = np.zeros(0, np.uint64)


class RollingHash:
    """64-bit polynomial hashes of all stretches of a text, from one pass over it."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.letters = rng.integers(1 << 63, dtype=np.uint64, size=256)
        base = int(rng.integers(1 << 62)) * 4 + 3
        self.bases = base, pow(base, -1, 1 << 64)
        self.powers = [np.ones(1, np.uint64)] * 2

    def sums(self, text: np.ndarray) -> np.ndarray:
        """Weighted sums of the letters before every place."""
        if len(text) >= len(self.powers[0]):
            size = 1 << len(text).bit_length()
            self.powers = [np.multiply.accumulate(np.array([1] + [base] * size, np.uint64)) for base in self.bases]
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.letters[text] * self.powers[0][:len(text)], out=total[1:])
        return total

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``start`` to ``end``."""
        found = (sums[end] - sums[start]) * self.powers[1][start]
        found = (found ^ found >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(29)


FIRST, SECOND = RollingHash(1), RollingHash(2)


def parse(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into phrases: trigger hash, first stretch, and number of stretches of each.

    The phrase of a stretch of ``length`` bytes is set by the least hash of the
    short strings in it, which depends on its own bytes alone.
    """
    if len(text) < length:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    sums = FIRST.sums(np.frombuffer(text, np.uint8))
    starts = np.arange(len(text) - TRIGGER + 1)
    least, span, wanted = FIRST.between(sums, starts, starts + TRIGGER), 1, length - TRIGGER + 1
    while span < wanted:
        step = min(span, wanted - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.diff(np.append(first, len(least)))


def phrase_records(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key (trigger), print (content) and place (number) of every phrase."""
    triggers, first, count = parse(text, length)
    if not len(first):
        return triggers, triggers, first
    prints = FIRST.between(FIRST.sums(np.frombuffer(text, np.uint8)), first, first + count + length - 1)
    return triggers, prints, np.arange(len(first))


def stretch_records(text: bytes, length: int, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key and print (two hashes of the content) and place of every stretch in the given phrases."""
    _, first, count = parse(text, length)
    places = _stretches(first[phrases], count[phrases])
    letters = np.frombuffer(text, np.uint8)
    keys, prints = (kind.between(kind.sums(letters), places, places + length) for kind in (SECOND, FIRST))
    return keys, prints, places


def _stretches(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places from each ``first``, ``count`` of them."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(count.sum())


def _pack(columns: dict[str, np.ndarray]) -> bytes:
    """Columns of records byte by byte, so that the many equal bytes lie together and compress well."""
    return b"".join(np.ascontiguousarray(columns[name].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()
                    for name, width in WIDTHS.items())


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(sum(WIDTHS.values()), -1)
    columns, at = {}, 0
    for name, width in WIDTHS.items():
        whole = np.zeros((planes.shape[1], 8), np.uint8)
        whole[:, :width] = planes[at:at + width].T
        columns[name], at = whole.view("<u8").ravel(), at + width
    return columns


def _compare(records: dict[str, np.ndarray], crowded: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Sort records; tell which have an earlier document with the same content, and which others only share a key.

    ``crowded`` keys are known to have several contents, whether or not these are among the records.
    """
    docs = records["doc"].view(np.int64)
    order = np.lexsort((docs, records["print"], records["key"]))
    records, docs = {name: column[order] for name, column in records.items()}, docs[order]
    new_key = np.concatenate([[True], records["key"][1:] != records["key"][:-1]])
    new_print = new_key | np.concatenate([[True], records["print"][1:] != records["print"][:-1]])
    repeated = docs > docs[new_print][np.cumsum(new_print) - 1]
    key = np.cumsum(new_key) - 1
    similar = ~repeated & ((np.bincount(key, new_print)[key] > 1) | np.isin(records["key"], crowded))
    return records, repeated, similar


def crowded_triggers(texts: DataFrame, buckets: int, length: int) -> np.ndarray:
    """Keys of triggers with very many different phrases, such as those at the edge of a frequent line.

    Their phrases are dealt out by content, since one task could not hold them
    all. A sample of the texts is enough to find them: a trigger that is missed
    only makes its bucket larger, and the result stays the same.
    """
    if buckets == 1:
        return NO_KEYS

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column("body"):
                keys, prints, _ = phrase_records(body.as_py(), length)
                yield pa.RecordBatch.from_arrays([pa.array((keys & KEY_BITS).view(np.int64)),
                                                  pa.array((prints & PRINT_BITS).view(np.int64))], ["key", "print"])

    sample = texts.where(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(buckets)) == 0).select("body")
    found = (sample.mapInArrow(contents, "key long, print long").distinct().groupBy("key").count()
             .where(F.col("count") >= CROWD).select("key"))
    return np.array([row["key"] for row in found.collect()], np.uint64)


def _repeats(records: DataFrame, buckets: int, crowded: np.ndarray = NO_KEYS) -> DataFrame:
    """Compare all records with equal keys: ``doc_id``, ``text_hash``, ``place`` and ``similar``.

    ``similar`` is false for content that an earlier document has, and true for
    all places of other content in its first document, if the key has more than
    one content. ``records`` come from ``_record_rows``; each bucket of keys is
    compared by itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None

        def rows(found: dict[str, np.ndarray], similar: np.ndarray, kept: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found["doc"][kept].view(np.int64)), pa.array(found["text"][kept].view(np.int64)),
                 pa.array(found["place"][kept].astype(np.int32)), pa.array(similar[kept])],
                ["doc_id", "text_hash", "place", "similar"])

        def results() -> Iterator[pa.RecordBatch]:
            if held:
                found, repeated, similar = _compare(
                    {name: np.concatenate([x[name] for x in held]) for name in WIDTHS}, crowded)
                yield rows(found, similar, repeated | similar)

        for batch in batches:
            for number, known, data in zip(*(batch.column(c) for c in ("bucket", "known", "data"))):
                found = _unpack(data.as_py())
                if known.as_py():
                    every = np.ones(len(found["doc"]), bool)
                    yield rows(found, ~every, every)
                    continue
                if number.as_py() != bucket:
                    yield from results()
                    held, bucket = [], number.as_py()
                held.append(found)
        yield from results()

    at_least = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(min(buckets, at_least), buckets // BUCKETS_PER_TASK)
    return (records.repartitionById(tasks, (F.col("bucket") % tasks).cast("int")).sortWithinPartitions("bucket")
            .mapInArrow(compare, "doc_id long, text_hash long, place int, similar boolean"))


def _record_rows(texts: DataFrame, buckets: int, records_of: Callable, crowded: np.ndarray = NO_KEYS) -> DataFrame:
    """Records of all texts, packed by bucket of keys: ``bucket``, ``known`` and ``data``.

    ``records_of`` takes a row of ``texts`` (which has ``doc_id`` and
    ``text_hash``) as a dict. Of equal content, a run of texts sends on its
    earliest document alone; the others are ``known`` to be repeated and are only
    passed through. So a passage in very many documents makes one record per run.
    Records with ``crowded`` keys are put into buckets by content.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            found, repeated, _ = _compare({name: np.concatenate([x[name] for x in held]) for name in WIDTHS}, NO_KEYS)
            spread = np.where(np.isin(found["key"], crowded), found["print"], found["key"])
            for known in (False, True):
                some = {name: column[repeated == known] for name, column in found.items()}
                bucket = ((some["doc"] if known else spread[~repeated]) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((some["place"], some["doc"], bucket))
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                for part in np.split(order, cuts):
                    if len(part):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(bucket[part[0]])]), pa.array([known]),
                             pa.array([_pack({name: column[part] for name, column in some.items()})])],
                            ["bucket", "known", "data"])

        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: batch.column(name)[row] for name in batch.schema.names}
                keys, prints, places = records_of(values)
                if len(keys):
                    held.append({"key": keys & KEY_BITS, "print": prints & PRINT_BITS,
                                 **{name: np.full(len(keys), values[column].as_py(), np.int64).view(np.uint64)
                                    for name, column in (("doc", "doc_id"), ("text", "text_hash"))},
                                 "place": places.astype(np.uint64)})
                    size += len(keys)
                if size >= RECORDS_AT_ONCE:
                    yield from rows()
                    held, size = [], 0
        if held:
            yield from rows()

    return texts.mapInArrow(write, "bucket long, known boolean, data binary")


def _digest(text: bytes, length: int, phrases: np.ndarray, places: np.ndarray) -> tuple[int, int, int, str, bytes]:
    """Size, bytes and runs removed, hash of the rest and the rest, for repeated phrases and stretches."""
    _, first, count = parse(text, length)
    starts = np.concatenate([_stretches(first[phrases], count[phrases]), places])
    change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(starts + length, minlength=len(text) + 1)
    gone = np.cumsum(change[:len(text)]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    rest = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return len(text), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest(), rest


def remove_repeats(docs: DataFrame, length: int = 50, with_rest: bool = True) -> DataFrame:
    """Remove every byte in a stretch of ``length`` bytes that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Texts are compared as UTF-8 bytes, as they came in. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` and, if ``with_rest``, ``rest`` (the bytes left). Null texts
    are empty. Rows with the same id don't take text from each other. Rows
    without an id neither lose text nor take it from others.
    """
    if dict(docs.dtypes)["doc_id"] != "bigint":
        docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Both joins below shuffle these rows in the same way, so Spark does it once.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    named = texts.where("doc_id is not null")
    size, rows = (named.groupBy("doc_id").agg(F.sum(F.octet_length("body")).alias("size"), F.count("*").alias("rows"))
                  .agg(F.sum("size"), F.max("rows")).first())
    buckets = (size or 0) // BUCKET_BYTES + 1
    # Hashes are only needed, and only take up space, where an id alone doesn't name a text.
    repeated_ids = (rows or 0) > 1
    named = named.withColumn("text_hash", F.xxhash64("body") if repeated_ids else F.lit(0).cast("long"))
    row = ["doc_id", "text_hash"] if repeated_ids else ["doc_id"]

    crowded = crowded_triggers(named, buckets, length)
    phrases = _record_rows(named, buckets, lambda values: phrase_records(values["body"].as_py(), length), crowded)
    found = saved(_repeats(phrases, buckets, crowded), "repeated_text")
    similar = found.where("similar").groupBy(*row).agg(F.collect_set("place").alias("phrases"))
    stretches = _record_rows(named.join(similar, row), buckets, lambda values: stretch_records(
        values["body"].as_py(), length, np.sort(values["phrases"].values.to_numpy())))
    repeats = (found.where("not similar").select(*row, "place", F.lit(True).alias("whole"))
               .union(_repeats(stretches, buckets).where("not similar")
                      .select(*row, "place", F.lit(False).alias("whole")))
               .groupBy(*row).agg(F.collect_set(F.when(F.col("whole"), F.col("place"))).alias("phrases"),
                                  F.collect_set(F.when(~F.col("whole"), F.col("place"))).alias("places")))
    nothing = F.lit(None).cast("array<int>")
    marked = (named.join(repeats, row, "left").select("doc_id", "body", "phrases", "places")
              .union(texts.where("doc_id is null").select("doc_id", "body", nothing, nothing)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_digest(body.as_py(), length, *(
                x.values.to_numpy().astype(np.int64) if x.is_valid else np.zeros(0, np.int64) for x in lists))
                for body, *lists in zip(*(batch.column(c) for c in ("body", "phrases", "places")))]
            columns = list(zip(*rows)) if rows else [()] * 5
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)][:5 if with_rest else 4]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["rest"] * with_rest]
    return marked.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", rest binary" * with_rest)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document repeats from earlier ones, and a hash of the rest."""
    return remove_repeats(read_table(spark, base_dir, "documents"), with_rest=False)
