"""Benchmark decontamination: documents that hold a test item, allowing for edited words.

An item of m words counts as leaked where some passage differs from it in at
most a fifth of m words: replaced, missing or added. If k words may differ, at
least one of k + 1 pieces of the item must occur unchanged. So pieces are
looked up exactly in every text, and only the passage around a hit is
compared word by word, with Myers' bit-parallel edit distance. In scripts without
spaces, every letter counts as a word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.tokens import chunks
from lakeworks.sources.tables import read_table

#: Letters of scripts that put no spaces between words (Thai to Khmer, kana, Han); each counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
ITEMS_AT_ONCE = 50_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """A text's words in lower case, without punctuation."""
    return [word.lower() for word in WORD.findall(text)]


def distances(pattern: list[str], text: list[str], anchored: bool = False) -> Iterator[int]:
    """Edit distance in words of the pattern to the nearest passage that ends at each word of ``text``.

    Myers' algorithm: one column of the distance table is held as two bit
    vectors of differences and updated by a few integer operations per word.
    ``anchored`` passages start with the text.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    top, every = 1 << len(pattern) - 1, (1 << len(pattern)) - 1
    up, down, distance = every, 0, len(pattern)
    for word in text:
        same = places.get(word, 0)
        zero = ((same & up) + up ^ up) | same | down
        plus, minus = down | ~(zero | up) & every, up & zero
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 | anchored, minus << 1
        up, down = (minus | ~(zero | plus)) & every, plus & zero & every
        yield distance


def best_passage(pattern: list[str], text: list[str], budget: int) -> tuple[int, int, int] | None:
    """Distance, first word and end of the nearest passage within ``budget``; the earliest of equals."""
    best = min(((d, end) for end, d in enumerate(distances(pattern, text), 1)), default=(budget + 1, 0))
    if best[0] > budget:
        return None
    back = distances(pattern[::-1], text[:best[1]][::-1], anchored=True)
    length = next(n for n, d in enumerate(back, 1) if d == best[0])
    return best[0], best[1] - length, best[1]


class ItemPieces:
    """Exact look-up of item pieces in texts, and comparison around the hits."""

    def __init__(self, items: Iterable[tuple[int, str | None]], differing: float = 0.2):
        self.items = [(name, words) for name, text in items if (words := words_of(text or ""))]
        self.budgets = [int(differing * len(words)) for _, words in self.items]
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for i, ((_, words), budget) in enumerate(zip(self.items, self.budgets)):
            cuts = [k * len(words) // (budget + 1) for k in range(budget + 2)]
            hashes = self._hashes(words)
            for a, b in zip(cuts, cuts[1:]):
                pieces[b - a][int(self._windows(hashes[a:b], b - a)[0])].append((i, a))
        self.pieces = {size: dict(found) for size, found in pieces.items()}
        self.known = {}
        for size, found in self.pieces.items():
            marks = np.zeros(1 << 20, bool)
            marks[np.fromiter(found, np.uint64, len(found)) >> np.uint64(44)] = True
            self.known[size] = marks

    @staticmethod
    def _hashes(words: list[str]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))

    @staticmethod
    def _windows(hashes: np.ndarray, size: int) -> np.ndarray:
        """A hash for every run of ``size`` words."""
        n = len(hashes) - size + 1
        total = hashes[:n].copy()
        for i in range(1, size):
            total = (total ^ total >> np.uint64(29)) * STEP + hashes[i:i + n]
        return total * STEP

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item number, distance, first word and end of the best passage per text and item."""
        words = [words_of(text) for text in texts]
        starts = np.cumsum([0, *map(len, words)])
        hashes = self._hashes([word for some in words for word in some])
        near = defaultdict(set)
        for size, found in self.pieces.items():
            if len(hashes) < size:
                continue
            windows = self._windows(hashes, size)
            for at in np.flatnonzero(self.known[size][windows >> np.uint64(44)]).tolist():
                for item, offset in found.get(int(windows[at]), ()):
                    text = int(np.searchsorted(starts, at, side="right")) - 1
                    if at + size <= starts[text + 1]:
                        near[text, item].add(at - int(starts[text]) - offset)
        for (text, item), places in sorted(near.items()):
            pattern, budget = self.items[item][1], self.budgets[item]
            stretches: list[list[int]] = []
            for place in sorted(places):
                first, end = max(0, place - budget), place + len(pattern) + budget
                if stretches and first <= stretches[-1][1]:
                    stretches[-1][1] = end
                else:
                    stretches.append([first, end])
            passages = ((first, best_passage(pattern, words[text][first:end], budget)) for first, end in stretches)
            best = min(((p[0], first + p[1], first + p[2]) for first, p in passages if p), default=None)
            if best:
                yield text, item, *best


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in lists of bounded size; every list is held against all documents."""
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = items.count() // ITEMS_AT_ONCE + 1
    for block in range(blocks):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
               .collect()]


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``n_edits`` (words
    that differ), ``start`` and ``end`` (characters of the best passage, the
    earliest of equals). Null and empty texts hold nothing, and items without a
    word match nothing. Items of under five words must occur unchanged. Repeated
    documents are reported each.
    """
    doc_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id")))
    item_arrow = pa.string() if item_type == "string" else pa.int64()
    if item_arrow == pa.int64():
        items, item_type = items.withColumn("item_id", F.col("item_id").cast("long")), "long"
    found = None
    for block in _blocks(items):
        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            known = ItemPieces(block)
            for batch in batches:
                done, rows = 0, []
                for part in chunks(batch.column("text")):
                    texts = part.to_pylist()
                    for text, item, edits, first, end in known.find(texts):
                        spans = [m.span() for m in WORD.finditer(texts[text])]
                        rows.append((done + text, known.items[item][0], edits, spans[first][0], spans[end - 1][1]))
                    done += len(texts)
                at, *columns = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(columns[0], item_arrow),
                     *(pa.array(c, pa.int64()) for c in columns[1:])], ["doc_id", "item_id", "n_edits", "start", "end"])

        leaks = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                 .mapInArrow(search, f"doc_id {doc_type}, item_id {item_type}, n_edits long, start long, end long"))
        found = leaks if found is None else found.union(leaks)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for block in _blocks(items):
        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            known = ItemPieces(block)
            for batch in batches:
                done, clean = 0, np.ones(batch.num_rows, bool)
                for texts in chunks(batch.column("text").fill_null("")):
                    clean[[done + found[0] for found in known.find(texts.to_pylist())]] = False
                    done += len(texts)
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the passage."""
    return leaked_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
