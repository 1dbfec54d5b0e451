"""Aligning the tokens that two vocabularies cut the same texts into.

The ends of both sides' tokens are two sorted lists of byte offsets. Merging
them shows where both end together; those places cut the text into groups of
tokens that cover the same bytes. The merge follows the merge path: binary
searches along evenly spaced diagonals split it into pieces of equal work, which
then advance side by side, whatever the lengths of the texts. A group that lies
across a boundary is put together from what its pieces found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeworks.llm.frames import saved
from lakeworks.llm.pieces import joined, piece_encoder, with_space
from lakeworks.llm.tokens import byte_letters, chunks, encoder, tokenizer_file
from lakeworks.sources.tables import read_table

PIECE_ENDS = 256
BYTES_ALIGNED_AT_ONCE = 1 << 20
ROWS_WEIGHED_AT_ONCE = 1_000


def diagonal_cuts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of each diagonal's first entries of the merged list come from ``a``, which goes first in ties."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        more = open_.copy()
        more[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b``, both strictly ascending, of the values that they share."""
    starts = np.arange(0, len(a) + len(b), piece)
    at_a = diagonal_cuts(a, b, starts)
    at_b = starts - at_a
    last = np.iinfo(np.int64).max
    a, b = np.append(a, last), np.append(b, last)
    partner = np.full(len(b), -1)
    for _ in range(piece):
        now_a, now_b = a[at_a], b[at_b]
        from_a = now_a <= now_b
        # In ties the value of a goes first, perhaps as the last one of the piece before.
        shared = ~from_a & (at_a > 0) & (a[at_a - 1] == now_b)
        partner[at_b[shared]] = at_a[shared] - 1
        at_a = np.minimum(at_a + from_a, len(a) - 1)
        at_b = np.minimum(at_b + ~from_a, len(b) - 1)
    found = np.flatnonzero(partner >= 0)
    return partner[found], found


class Side:
    """One vocabulary: how its tokens encode texts and which bytes each stands for."""

    def __init__(self, encode, contents: list[bytes]):
        self.encode, self.size = encode, len(contents)
        self.contents = pa.array(contents, pa.large_binary())
        self.lengths = np.array([len(x) for x in contents], np.int64)


@lru_cache(maxsize=1)
def sides(byte_path: str, piece_path: str) -> tuple[Side, Side, pa.Array]:
    """Both vocabularies, and all their ids as text behind each sign that may stand before them."""
    tokenizer, byte_of = Tokenizer.from_file(byte_path), {c: byte for byte, c in enumerate(byte_letters())}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    contents = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]
    vocabulary, pieces = piece_encoder(piece_path)
    a, b = Side(encoder(byte_path, plain=True).encode, contents), Side(pieces.encode, vocabulary.bytes_of)
    labels = [b"%b%d" % (sign, i) for side, first in ((a, b";"), (b, b"|")) for sign in (first, b",")
              for i in range(side.size)]
    return a, b, pa.array(labels, pa.large_binary())


def _tokens(side: Side, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, their bounds per text, and whether each text equals its tokens' bytes."""
    ids, bounds = side.encode(texts)
    found, at = joined(side.contents, ids)
    given, given_at = memoryview(texts.buffers()[2] or b""), np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    ends = at[bounds]
    if found[:ends[-1]] == given[:given_at[-1]]:
        return ids, bounds, np.ones(len(texts), bool)
    return ids, bounds, np.array([found[a:b] == given[c:d] for a, b, c, d in zip(
        ends, ends[1:], given_at, given_at[1:])])


def _align(texts: pa.Array, a: Side, b: Side, labels: pa.Array) -> Iterator[tuple]:
    """Per text: numbers of tokens on both sides, number of groups, the groups as text and their linked pairs."""
    texts = with_space(texts)
    (ids_a, bounds_a, same_a), (ids_b, bounds_b, same_b) = _tokens(a, texts), _tokens(b, texts)
    if not (same := same_a & same_b).all():
        ids_a, ids_b = (ids[np.repeat(same, np.diff(bounds))] for ids, bounds in ((ids_a, bounds_a), (ids_b, bounds_b)))
        bounds_a, bounds_b = (np.append(0, np.cumsum(np.diff(bounds) * same)) for bounds in (bounds_a, bounds_b))
    ids_a, ids_b = ids_a.astype(np.int64), ids_b.astype(np.int64)
    last_a, last_b = common_ends(np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b]))
    pairs = ids_a[last_a] * b.size + ids_b[last_b]

    # Tokens in the order of their groups, those of the first side before those of the second.
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    follows_a, follows_b = np.ones(len(ids_a), np.int64), np.ones(len(ids_b), np.int64)
    follows_a[last_a - size_a + 1] = follows_b[last_b - size_b + 1] = 0
    order[np.arange(len(ids_a)) + np.repeat(last_b - size_b + 1, size_a)] = ids_a + follows_a * a.size
    order[np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)] = ids_b + follows_b * b.size + 2 * a.size
    written, at = joined(labels, order)
    groups = np.searchsorted(last_a, bounds_a)
    for (a0, a1), (b0, b1), (g0, g1) in zip(*(zip(x.tolist(), x[1:].tolist()) for x in (bounds_a, bounds_b, groups))):
        yield a1 - a0, b1 - b0, g1 - g0, bytes(written[at[a0 + b0] + 1:at[a1 + b1]]), pairs[g0:g1]


def token_groups(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Groups of tokens of two vocabularies that cover the same bytes, per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each text is
    encoded with a space before it by the byte-level vocabulary at ``byte_path`` and
    by the SentencePiece vocabulary at ``piece_path``. The last tokens of a group end
    together: they are linked. Returns ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b`` and of groups ``n_groups``, the ``groups`` in order, written like
    ``a1,a2|b1;a3|b2,b3``, and ``pairs``: for each link, the first id times the size of
    the second vocabulary plus the second id.

    A text that is null, empty or not the same once its tokens are joined has no
    tokens: zeros and an empty string. Repeated rows each give a row and count.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, labels = sides(byte_path, piece_path)
        for batch in batches:
            done = 0
            for texts in chunks(batch.column("text"), BYTES_ALIGNED_AT_ONCE):
                n_a, n_b, n_groups, groups, pairs = zip(*_align(texts, a, b, labels))
                offsets = np.append(0, np.cumsum(n_groups)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)),
                     pa.array(groups, pa.binary()).cast(pa.string()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pairs)))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs"])
                done += len(texts)

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(align, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, pairs array<long>"))


def link_figures(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Numbers and checksum of every document's token groups, and how usual its links are in the corpus.

    Besides what ``token_groups`` counts, returns ``n_links``; ``n_best``, the links
    whose pair of ids is linked most often of all pairs with that second id;
    ``count_sum``, how often the pair of each link is linked in the corpus, added
    up; and ``groups_sha256``, empty for a text without tokens.

    In a link, one token's bytes end with the other's. So there are no more
    different pairs than characters in both vocabularies, and their counts fit in
    the driver whatever the corpus.
    """
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = saved(token_groups(docs, byte_path, piece_path).withColumn("groups", checksum), "alignment", "zstd")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count().orderBy("pair").toArrow()
    pair, count = counts.column("pair").to_numpy(), counts.column("count").to_numpy()
    second = pair % sides(byte_path, piece_path)[1].size
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, count)
    best = count == highest[second]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept in (sides, piece_encoder, encoder):
            kept.cache_clear()  # this worker may still hold the words of the step before
        for batch in (batch.slice(at, ROWS_WEIGHED_AT_ONCE) for batch in batches
                      for at in range(0, batch.num_rows, ROWS_WEIGHED_AT_ONCE)):
            links = batch.column("pairs")
            at = np.searchsorted(pair, links.flatten().to_numpy())
            ends = links.offsets.to_numpy() - links.offsets[0].as_py()
            figures = (pa.array(np.diff(np.append(0, np.cumsum(x[at]))[ends])) for x in (best, count))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *figures],
                                             [*batch.schema.names[:-1], "n_best", "count_sum"])

    schema = aligned.drop("pairs").schema.add("n_best", "long").add("count_sum", "long")
    return aligned.mapInArrow(weigh, schema).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document match."""
    return link_figures(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                           tokenizer_file("piece_bpe_32k.model"))
