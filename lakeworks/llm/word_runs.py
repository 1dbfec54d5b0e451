"""Periodic runs: stretches of text in which the same few words come again and again.

Two places of a text that are followed by the same words form a maximal pair if
the common words can be extended neither to the right nor to the left. If the
places are close enough for the common words to overlap three times or more, the
pair is exactly a run: it starts at the first place, has the distance as its
period, and needs no further extension. The pairs are read off the tree of
intervals of the suffix array, from the longest common prefixes up.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.tokens import chunks

MIN_REPEATS = 4
MIN_LENGTH = 6
BYTES_AT_ONCE = 1 << 22
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of a list of numbers, and how many numbers each suffix shares with the one before it.

    Suffixes are sorted by 1, 2, 4, ... leading numbers; those that are told apart
    already take no further part.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.full(n + 1, -1, np.int64)
    new = np.append(True, words[order][1:] != words[order][:-1])[:n]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    size, levels = 1, [(1, rank.copy())]
    at = np.arange(n)  # places in the order that are still tied
    while True:
        start = rank[order[at]]
        tied = np.append(start[1:] == start[:-1], False)
        at = at[tied | np.append(False, tied[:-1])]
        if not len(at):
            break
        places = order[at]
        start, then = rank[places], rank[np.minimum(places + size, n)]
        by = np.lexsort((then, start))
        places, start, then = places[by], start[by], then[by]
        order[at] = places
        new = np.append(True, (start[1:] != start[:-1]) | (then[1:] != then[:-1]))
        rank[places] = np.maximum.accumulate(np.where(new, at, 0))
        size *= 2
        levels.append((size, rank.copy()))
    shared = np.zeros(n, np.int64)
    a, b = order[:-1], order[1:]
    for size, ranks in reversed(levels):
        shared[1:] += size * (ranks[np.minimum(a + shared[1:], n)] == ranks[np.minimum(b + shared[1:], n)])
    return order, shared


def maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of every run among these suffixes.

    ``order`` and ``shared`` are a stretch of a suffix array with its common
    prefixes; ``left`` has the word before every place. Each interval keeps the
    places of its suffixes in order. When two intervals meet, the places of the
    smaller one are looked up in the larger: a run's first two periods begin at
    neighbours there, and with different words on their left.
    """

    def look_at(first: int, second: int, common: int) -> None:
        period = second - first
        if ((MIN_REPEATS - 1) * period <= common and period + common >= MIN_LENGTH and left[first] != left[second]):
            found.append((first, period + common, period))

    def joined(a: list[int], b: list[int], common: int) -> list[int]:
        small, large = (a, b) if len(a) < len(b) else (b, a)
        for place in small:
            insort(large, place)
        own = set(small)
        for place in small:
            k = bisect_left(large, place)
            if k and large[k - 1] not in own:
                look_at(large[k - 1], place, common)
            if k + 1 < len(large) and large[k + 1] not in own:
                look_at(place, large[k + 1], common)
        return large

    found: list[tuple[int, int, int]] = []
    waiting: list[tuple[int, list[int]]] = []
    for place, common in zip(order, [*shared[1:], 0]):
        interval = [place]
        while waiting and waiting[-1][0] >= common:
            depth, before = waiting.pop()
            interval = joined(before, interval, depth)
        waiting.append((common, interval))
    return iter(found)


def runs_of(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs in texts that lie one after the other; ``words`` and ``text`` number each place's word and text."""
    if not len(words):
        return []
    keys = text * (int(words.max()) + 1) + words  # equal words of different texts differ
    order, shared = suffix_order(keys)
    left = np.append(-1, keys[:-1])
    left[np.flatnonzero(np.diff(text, prepend=-1))] = -1
    # The common words of a run's first two periods: one period less than the run.
    least = min(max(MIN_LENGTH - q, (MIN_REPEATS - 1) * q) for q in range(1, MIN_LENGTH))
    deep = np.append(shared >= least, False)
    starts, stops = np.flatnonzero(deep[1:] & ~deep[:-1]), np.flatnonzero(deep[:-1] & ~deep[1:]) + 1
    left_of = left.tolist()
    return [run for a, b in zip(starts.tolist(), stops.tolist())
            for run in maximal_pairs(order[a:b].tolist(), shared[a:b].tolist(), left_of)]


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document, and its text without the repeats.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are what
    blanks, tabs and line ends separate. A run is a stretch of at least six words
    that repeats its first words four times or more, as far as it goes, with its
    smallest period. Returns ``doc_id``, ``n_words``, ``runs`` (array of ``start``,
    ``length`` and ``period`` in words, in this order) and ``collapsed``: the words
    joined by single blanks, each run cut to its first period.

    A null text has no words. Repeated rows each give a row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(batch.column("text"), BYTES_AT_ONCE):
                parts = pc.ascii_split_whitespace(texts)
                words, owner = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
                real = pc.not_equal(words, "")
                words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                runs = np.array(runs_of(words.dictionary_encode().indices.to_numpy().astype(np.int64), owner),
                                np.int64).reshape(-1, 3)
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                start, length, period = runs.T
                covers = np.zeros(len(owner) + 1, np.int64)
                np.add.at(covers, start + period, 1)
                np.add.at(covers, start + length, -1)
                kept = np.cumsum(covers[:-1]) == 0
                kept_bounds = np.append(0, np.cumsum(kept))[bounds]
                collapsed = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(kept_bounds.astype(np.int32)), words.filter(pa.array(kept))), " ")
                run_bounds = np.searchsorted(start, bounds)
                start = start - bounds[owner[start]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(run_bounds.astype(np.int32)), pa.StructArray.from_arrays(
                         [pa.array(x) for x in (start, length, period)], fields=list(RUN))), collapsed],
                    ["doc_id", "n_words", "runs", "collapsed"])
                done += len(texts)

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(find, f"doc_id {id_type}, n_words long, "
                              "runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def run_figures(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and checksums per document.

    Returns ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (a thousand times length by period) of the longest run, of
    equals the first, null without a run; ``runs_sha256`` of all runs as lines
    ``start,length,period``; and ``collapsed_sha256`` of the text without repeats.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (find_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
