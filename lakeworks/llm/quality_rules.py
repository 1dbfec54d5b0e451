"""Quality rules: fixed limits on a text's shape, then a likelihood ratio between trusted and raw text.

Every text is scored by how much likelier its words and word pairs are in
trusted documents than in the corpus as a whole. Both sides are multinomials
over hashed n-grams, so they have a fixed size whatever the corpus. The
score is the mean log ratio per n-gram, which makes short and long texts
comparable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakeworks.llm.frames import saved, text_bytes
from lakeworks.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
GRAMS_AT_ONCE = 1_000_000
#: Bitmaps sent to every task, of 4 KB for 32,768 neighbouring ids each.
MOST_BITMAPS = 1 << 14


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def gram_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Buckets (0 to 2**bits - 1) of a text's words and neighbouring word pairs."""
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    mixed = np.concatenate([hashes, pairs]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(hashes) < 4:
        return 0
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    windows = (hashes[:-2] * a + hashes[1:-1]) * b + hashes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(hashes), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        twice[starts + shift] = True
    return int(twice.sum())


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def gram_counts(texts: DataFrame, bits: int = 16) -> DataFrame:
    """N-gram counts per bucket: ``bucket``, ``raw`` over all rows and ``trusted`` over those marked so.

    ``texts`` has ``body`` (binary) and ``trusted`` (boolean). Each task adds up
    its own rows first and sends at most one row per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)

        def add(into: np.ndarray, grams: list[np.ndarray]) -> None:
            if grams:
                into += np.bincount(np.concatenate(grams), minlength=1 << bits)

        for batch in batches:
            held: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
            size = 0
            for body, is_trusted in zip(batch.column("body"), batch.column("trusted").to_pylist()):
                grams = gram_buckets(word_hashes(body.as_py().split()), bits)
                held[bool(is_trusted)].append(grams)
                size += len(grams)
                if size > GRAMS_AT_ONCE:
                    add(raw, held[0] + held[1])
                    add(trusted, held[1])
                    held, size = ([], []), 0
            add(raw, held[0] + held[1])
            add(trusted, held[1])
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(raw[used]), pa.array(trusted[used])], ["bucket", "raw", "trusted"])

    return (texts.mapInArrow(count, "bucket long, raw long, trusted long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")))


class GramRatios:
    """How much likelier hashed n-grams are in trusted text than in all text."""

    def __init__(self, counts: DataFrame, bits: int = 16, prior: float = 3.0):
        """Brings at most 2**bits rows to the driver. ``prior`` is added to the found and the expected count."""
        self.bits, self.prior = bits, prior
        self.raw, self.trusted = np.zeros(1 << bits), np.zeros(1 << bits)
        for row in counts.collect():
            self.raw[row["bucket"]], self.trusted[row["bucket"]] = row["raw"], row["trusted"]
        self.all_raw, self.all_trusted = self.raw.sum(), self.trusted.sum()

    def score(self, hashes: np.ndarray, trusted: bool) -> float:
        """Mean log ratio per n-gram of a text with these word hashes.

        The text's own n-grams are taken off both sides first, so that a trusted
        text gains nothing from having been counted. Zero without words or
        without other text to compare with.
        """
        buckets, own = np.unique(gram_buckets(hashes, self.bits), return_counts=True)
        n = own.sum()
        if not n or self.all_raw <= n or not self.all_trusted:
            return 0.0
        rate = (self.all_trusted - n * trusted) / (self.all_raw - n)
        found = self.trusted[buckets] - own * trusted + self.prior
        expected = (self.raw[buckets] - own) * rate + self.prior
        return float((own * np.log(found / expected)).sum() / n)


def judge(body: bytes, trusted: bool, ratios: GramRatios, min_score: float) -> tuple:
    """The figures of one text, in the order of ``FIGURES``."""
    words = body.split()
    hashes = word_hashes(words)
    n, repeats = len(words), repeated_words(hashes)
    spaces, symbols = (len(body) - len(body.translate(None, chars)) for chars in (WHITE_SPACE, SYMBOLS))
    failed = n < 50 or 100 * repeats > 50 * n
    score = ratios.score(hashes, trusted)
    return (n, len(body.decode("utf-8", "replace")) - spaces, symbols, repeated_lines(body), repeats, failed,
            not failed and score >= min_score, score)


FIGURES = pa.schema([(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                     "n_repeat_words")]
                    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("score", pa.float64())])


def _marked(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents as rows ``doc``, with ``body`` (their text as bytes) and ``trusted``.

    Trusted whole-number ids are sent to the texts as bitmaps, so no text moves. Only
    ids that would fill more than ``MOST_BITMAPS`` of them are joined with the texts.
    """
    ids = trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    rows = docs.select(F.struct("*").alias("doc"), text_bytes("text").alias("body"))
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        bitmaps = saved(ids.groupBy(F.bitmap_bucket_number("trusted_id").alias("bucket"))
                        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("trusted_id")).alias("bits")), "trusted_ids")
        if bitmaps.count() <= MOST_BITMAPS:
            bit = F.bitmap_bit_position("doc.doc_id")
            byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            is_set = F.expr("shiftright(byte, cast(bit % 8 as int)) & 1") == 1
            return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number("doc.doc_id") == F.col("bucket"), "left")
                    .select("doc", "body", bit.alias("bit"), byte.alias("byte"))
                    .select("doc", "body", F.coalesce(is_set, F.lit(False)).alias("trusted")))
    return (rows.join(ids, F.col("doc.doc_id") == F.col("trusted_id"), "left")
            .select("doc", "body", F.col("trusted_id").isNotNull().alias("trusted")))


def judge_texts(docs: DataFrame, trusted_ids: DataFrame, min_score: float = -0.15, bits: int = 16) -> DataFrame:
    """Shape figures, log-likelihood-ratio score and verdict of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The trusted
    side counts every document named in ``trusted_ids`` (``doc_id``), the raw side
    all documents.
    A text fails the base rules with under 50 words, or if over half its words
    lie in repeated three-word windows. Any other text is kept if its mean log
    ratio per n-gram is at least ``min_score``. With no trusted document at all
    there is nothing to compare with, and the base rules decide alone.

    A null text has no words. Repeated rows are judged each by itself.
    """
    texts = _marked(docs.select("doc_id", "text"), trusted_ids)
    ratios = GramRatios(gram_counts(texts.select("body", "trusted"), bits), bits)

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(body.as_py(), trusted.as_py(), ratios, min_score)
                    for body, trusted in zip(batch.column("body"), batch.column("trusted"))]
            columns = zip(*rows) if rows else [()] * len(FIGURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, FIGURES))],
                ["doc_id", *FIGURES.names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (texts.select("doc.doc_id", "body", "trusted")
            .mapInArrow(figures, f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, base_failed boolean, kept boolean, score double"))


def kept_documents(docs: DataFrame, trusted_ids: DataFrame, min_score: float = -0.15, bits: int = 16) -> DataFrame:
    """The documents that ``judge_texts`` keeps, with all their columns."""
    texts = _marked(docs, trusted_ids)
    ratios = GramRatios(gram_counts(texts.select("body", "trusted"), bits), bits)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = FIGURES.get_field_index("kept")
        for batch in batches:
            yield batch.filter(pa.array([judge(body.as_py(), trusted.as_py(), ratios, min_score)[kept] for body, trusted
                                         in zip(batch.column("body"), batch.column("trusted"))], pa.bool_()))

    return texts.mapInArrow(good, texts.schema).select("doc.*")


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return read_table(spark, base_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_texts(read_table(spark, base_dir, "documents"), trusted_documents(spark, base_dir))
