"""Near-duplicate documents by SimHash fingerprints, found through a Gray-ordered hierarchical index.

A fingerprint is the bitwise majority of the hashes of a text's word
shingles. Similar texts differ in few bits. The index factors bits that many
fingerprints share into upper nodes. Inside a node, fingerprints are sorted
by Gray rank, so that neighbours share most bits; runs of neighbours form
groups, and a pair of groups is left out as a whole as soon as the bits that
each group shares differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.components import component_roots
from lakeworks.llm.frames import saved, text_bytes
from lakeworks.sources.tables import read_table

BITS = 64
FAN_OUT = 32
SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's lower-cased word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) > shingle_words else [[w] for w in words]
    shingles = list(map(b" ".join, zip(*parts)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit fingerprint as a signed long, of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(body.as_py(), shingle_words) for body in batch.column("body")),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "bits"])

    return (docs.select("doc_id", text_bytes().alias("body"))
            .mapInArrow(mark, f"doc_id {id_type}, bits long"))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray code, where neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _groups(both: np.ndarray, either: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of the index from single fingerprints up: bits that all have, and bits that any has."""
    levels = [(both, either)]
    while len(both) > FAN_OUT:
        starts = np.arange(0, len(both), FAN_OUT)
        both, either = np.bitwise_and.reduceat(both, starts), np.bitwise_or.reduceat(either, starts)
        levels.append((both, either))
    return levels


def close_pairs(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs that differ in at most ``max_bits`` bits, with the smaller position first.

    ``bits`` should be sorted by Gray rank. Starts with pairs of the highest
    groups. A pair goes on to its members only if the bits that are the same
    throughout each group differ at most ``max_bits`` times.
    """
    levels = _groups(bits, bits)
    top = len(levels[-1][0])
    left, right = np.triu_indices(top)
    for level in range(len(levels) - 1, -1, -1):
        both, either = levels[level]
        kept = ([], [])
        for start in range(0, len(left), 1 << 20):
            a, b = left[start:start + (1 << 20)], right[start:start + (1 << 20)]
            fixed = ~(both[a] ^ either[a]) & ~(both[b] ^ either[b])
            near = np.bitwise_count((both[a] ^ both[b]) & fixed) <= max_bits
            kept[0].append(a[near])
            kept[1].append(b[near])
        left, right = np.concatenate(kept[0]), np.concatenate(kept[1])
        if level:
            left, right = _members(left, right, len(levels[level - 1][0]), levels[level - 1], max_bits)
    apart = left < right
    return left[apart], right[apart]


def _members(left: np.ndarray, right: np.ndarray, size: int, below: tuple[np.ndarray, np.ndarray],
             max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members of the paired groups that are near enough themselves, a bounded number at a time."""
    both, either = below
    steps = np.arange(FAN_OUT)
    kept = ([], [])
    for start in range(0, len(left), 1 << 10):
        a = left[start:start + (1 << 10), None, None] * FAN_OUT + steps[None, :, None]
        b = right[start:start + (1 << 10), None, None] * FAN_OUT + steps[None, None, :]
        a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
        there = (a <= b) & (a < size) & (b < size)
        a, b = a[there], b[there]
        fixed = ~(both[a] ^ either[a]) & ~(both[b] ^ either[b])
        near = np.bitwise_count((both[a] ^ both[b]) & fixed) <= max_bits
        kept[0].append(a[near])
        kept[1].append(b[near])
    if not kept[0]:
        return left, right
    return np.concatenate(kept[0]), np.concatenate(kept[1])


def _least_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position hangs together with, directly or through others."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def split_masks(free: int, parts: int) -> list[int]:
    """The set bits of ``free``, dealt into ``parts`` masks of nearly equal size."""
    places = [i for i in range(BITS) if free >> i & 1]
    return [sum(1 << i for i in places[k * len(places) // parts:(k + 1) * len(places) // parts])
            for k in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def upper_nodes(prints: DataFrame, max_bits: int, node_size: int, job: str) -> DataFrame:
    """Put every fingerprint under the upper nodes it belongs to: ``mask``, ``pattern``, ``bits``, ``id``.

    A node holds the fingerprints with the same ``pattern`` in the bits of
    ``mask``. The bits are dealt into one mask more than may differ, so two near
    fingerprints agree in all bits of some mask and meet under a node. A node
    with more than ``node_size`` fingerprints is split again by its free bits,
    in the same way, until every node is small enough for one task.
    """
    spark = prints.sparkSession
    masks = split_masks((1 << BITS) - 1, max_bits + 1)
    level = prints.select(F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"), "bits", "id")
    ready = None
    while True:
        level = level.withColumn("pattern", F.col("bits").bitwiseAND(F.col("mask")))
        large = saved(level.groupBy("mask", "pattern").count().where(F.col("count") > node_size)
                      .select("mask", "pattern"), job)
        small = level if large.isEmpty() else level.join(large, ["mask", "pattern"], "left_anti")
        small = small.select("mask", "pattern", "bits", "id")
        ready = small if ready is None else ready.union(small)
        if small is level or large.isEmpty():
            return ready
        finer = {m: [m | part for part in split_masks(~m & ((1 << BITS) - 1), max_bits + 1)] for m in masks}
        masks = sorted({x for parts in finer.values() for x in parts})
        deal = spark.createDataFrame([(_signed(m), _signed(x)) for m, parts in finer.items() for x in parts],
                                     "mask long, finer long")
        level = saved(level.join(large, ["mask", "pattern"], "left_semi").join(F.broadcast(deal), "mask")
                      .select(F.col("finer").alias("mask"), "bits", "id"), job)


def near_links(prints: DataFrame, max_bits: int, node_size: int = 20_000, job: str = "simhash") -> DataFrame:
    """Links (``a``, ``b``) that join all ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: ``bits`` and ``id``. Within
    a node all ids that hang together are linked to one of them, so a group of
    near copies gives as many links as members, not all its pairs.
    """
    nodes = upper_nodes(prints, max_bits, node_size, job)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            rows = rows[np.lexsort((gray_rank(rows[:, 2].view(np.uint64)), rows[:, 1], rows[:, 0]))]
            bits, ids = np.ascontiguousarray(rows[:, 2]).view(np.uint64), rows[:, 3]
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            node = np.searchsorted(cuts, np.arange(len(rows)), side="right")
            sizes = np.bincount(node)
            pairs = ([], [])
            short = sizes[node] <= FAN_OUT
            for step in range(1, min(FAN_OUT, sizes.max())):
                near = short[step:] & (node[step:] == node[:-step])
                near &= np.bitwise_count(bits[step:] ^ bits[:-step]) <= max_bits
                pairs[0].append(np.flatnonzero(near))
                pairs[1].append(np.flatnonzero(near) + step)
            starts = np.concatenate([[0], cuts])
            for k in np.flatnonzero(sizes > FAN_OUT):
                a, b = close_pairs(bits[starts[k]:starts[k] + sizes[k]], max_bits)
                pairs[0].append(a + starts[k])
                pairs[1].append(b + starts[k])
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in pairs)
            least = _least_linked(len(rows), a, b)
            linked = least != np.arange(len(rows))
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[least[linked]])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([batch.column(c).to_numpy() for c in ("mask", "pattern", "bits", "id")])
            last = (rows[:, :2] == rows[-1, :2]).all(axis=1)
            first = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
            if first:
                yield links(np.concatenate([*held, rows[:first]]))
                held = []
            elif held and (held[-1][-1, :2] != rows[0, :2]).any():
                yield links(np.concatenate(held))
                held = []
            held.append(rows[first:])
        if held:
            yield links(np.concatenate(held))

    return (nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
            .mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over fingerprints that differ in at most ``max_bits``
    bits. Texts without words, null ones included, have fingerprint zero and
    link like any other. Rows without an id get a group but never name one.
    """
    marked = saved(fingerprints(docs, shingle_words), "simhash")
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("id"))
    prints = saved(prints, "simhash")
    roots = component_roots(near_links(prints.where("id is not null"), max_bits), "simhash")
    grouped = (prints.join(roots, "id", "left")
               .select("bits", F.coalesce("root", "id").alias("component_id")))
    return (marked.join(grouped, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
