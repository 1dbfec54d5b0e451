"""Packing documents into fixed-length training sequences by patterns of document lengths.

All possible patterns of few document lengths that fill a sequence exactly
are enumerated. Non-negative least squares finds how often to repeat each
pattern so that together they use up the histogram of lengths. The repeats
are rounded down and what is left is packed by best fit. All of this works on
counts per length, so its size depends on the sequence length alone; Spark
then gives every document its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.frames import saved
from lakeworks.llm.tokens import chunks, encoder, tokenizer_file
from lakeworks.sources.tables import read_table

ROWS_PER_BUCKET = 100_000


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int) -> DataFrame:
    """Tokenised documents, cut where they are longer than ``max_length``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` per
    piece. A document's ids end with ``end_id``. Of a longer one, every piece
    but the first has ``max_length`` ids.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, done = [], 0
            for texts in chunks(batch.column("text")):
                ids, ends = encoder(tokenizer_path).encode(texts)
                data = np.insert(ids, ends[1:], end_id).astype("<u4", copy=False)
                ends = ends + np.arange(len(ends))
                for i, (begin, end) in enumerate(zip(ends.tolist(), ends[1:].tolist()), done):
                    first = (end - begin - 1) % max_length + 1
                    bounds = [0, *range(first, end - begin + 1, max_length)]
                    rows += ((i, k, a, b - a, zlib.crc32(data[begin + a:begin + b]))
                             for k, (a, b) in enumerate(zip(bounds, bounds[1:])))
                done += len(texts)
            at, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"))


def length_patterns(present: np.ndarray, size: int) -> np.ndarray:
    """All patterns of one to three of the ``present`` lengths that add up to ``size``; zeros fill up short ones."""
    there = np.zeros(size + 1, bool)
    there[present] = there[0] = True
    longest, middle = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    shortest = size - longest - middle
    fits = (longest >= middle) & (middle >= shortest) & (shortest >= 0) & (longest > 0)
    fits[fits] = there[shortest[fits]]
    return np.column_stack([longest[fits], middle[fits], shortest[fits]])


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 1500) -> np.ndarray:
    """Repeats per pattern that use up ``counts`` (by length) best, by non-negative least squares.

    Minimises the squared difference with accelerated projected gradient steps,
    since every pattern touches three lengths at most.
    """
    used = (patterns > 0).astype(float)

    def lengths_of(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (used * repeats[:, None]).ravel(), len(counts))

    def slope(left: np.ndarray) -> np.ndarray:
        return (left[patterns] * used).sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = slope(lengths_of(probe))
        norm = np.linalg.norm(probe)
        probe /= norm
    step, repeats, ahead, pace = 1 / (1.05 * norm), np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    for _ in range(rounds):
        after = np.maximum(ahead - step * slope(lengths_of(ahead) - counts), 0)
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = after + (pace - 1) / next_pace * (after - repeats)
        repeats, pace = after, next_pace
    return repeats


def pack_lengths(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Pack pieces, given as a count per length from 0 to the sequence length; returns (repeats, lengths) pairs."""
    size, left, plan = len(counts) - 1, counts.astype(np.int64), []

    def use(lengths: list[int], most: int) -> None:
        kinds, times = np.unique(lengths, return_counts=True)
        repeats = min(most, int((left[kinds] // times).min()))
        if repeats:
            left[kinds] -= repeats * times
            plan.append((repeats, lengths))

    patterns = length_patterns(np.flatnonzero(left), size)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, counts.astype(float)) + 1e-6).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if not repeats[k]:
                break
            use([int(x) for x in patterns[k] if x], int(repeats[k]))
    while left.any():
        room, free, lengths = size, left.copy(), []
        while (fitting := np.flatnonzero(free[:room + 1])).size:
            best = int(fitting[-1])
            times = min(int(free[best]), room // best)
            lengths += [best] * times
            free[best] -= times
            room -= best * times
        use(lengths, int(left.max()))
    return plan


def place_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there; ``pieces`` has ``length`` from 1 to ``max_length``.

    Pieces of one length are numbered in buckets of bounded size, so a very
    common length is no single task. The n-th piece of a length takes the n-th
    place that the packing has for it. One count per length and one place per
    pattern member go through the driver.
    """
    counts = np.zeros(max_length + 1, np.int64)
    numbered = saved(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing")
    for row in numbered.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places, first_sequence = [], 0
    ranks = np.zeros(max_length + 1, np.int64)
    for repeats, lengths in pack_lengths(counts):
        offset = 0
        for length in lengths:
            places.append((length, ranks[length], first_sequence, offset))
            ranks[length] += repeats
            offset += length
        first_sequence += repeats
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    by_length = {int(k): places[places[:, 0] == k, 1:] for k in np.unique(places[:, 0])}

    buckets = int(counts.sum()) // ROWS_PER_BUCKET + 1
    rows = numbered.withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("length", "_bucket").count()
              .select("length", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_bucket").orderBy("_row")
    ranked = (rows.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_bucket"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            found = np.zeros((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                mine, slots = lengths == length, by_length[int(length)]
                k = np.searchsorted(slots[:, 0], ranks[mine], side="right") - 1
                found[:, mine] = slots[k, 1] + ranks[mine] - slots[k, 0], slots[k, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found[0]), pa.array(found[1])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return ranked.mapInArrow(place, f"{schema}, sequence_id: long, offset: long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, max_length: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``max_length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty and still has its end token. Repeated rows are packed each
    by itself. Returns one row per piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    return place_pieces(token_pieces(docs, tokenizer_path, end_id, max_length), max_length)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
