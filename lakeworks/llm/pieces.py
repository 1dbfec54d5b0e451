"""Encoding and decoding with a SentencePiece vocabulary, by a table of prefixes.

Pair merging gives every prefix of a text exactly one last token. So a text is
read once from left to right: an automaton finds all tokens that end at a
character, and the last token of the prefix is the one that can follow the last
token of the prefix before it. Two tokens can follow each other if pair merging
would leave the boundary between them. The ids are then read off backwards, in
time proportional to the text's length, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.tokens import TextEncoder, chunks, tokenizer_file
from lakeworks.sources.tables import read_table

#: How pieces write a space.
SPACE = "▁"
PAIRS_KEPT = 250_000
BYTES_AT_ONCE, ROWS_AT_ONCE = 1 << 21, 1_000


class PieceVocabulary:
    """Pieces of a pair-merging SentencePiece model that leaves texts as they are but for their spaces.

    Characters without a piece of their own are written as the pieces of their
    bytes. A text counts as preceded by one space.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.end_id = model.eos_id()
        #: The bytes that each id stands for.
        self.bytes_of = [b""] * len(names)
        for byte, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([byte])
        self.names, self.sizes = names, [0] * len(names)
        self.ids: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()
        for i in normal:
            self.bytes_of[i] = names[i].replace(SPACE, " ").encode()
            self.sizes[i] = len(names[i])
            self.ids[names[i]] = i
            self.automaton.add_word(names[i], i)
        self.automaton.make_automaton()
        # Low turns merge first. Single characters are there from the start.
        self.turns = [-1.0] * len(names)
        for i in normal:
            if self.sizes[i] > 1:
                self.turns[i] = -model.get_score(i)
        self.following: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for i in sorted(normal, key=lambda i: (self.turns[i], self.sizes[i])):
            if self.sizes[i] > 1:
                self.halves[i] = self._last_merge(i)

    def _last_merge(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one; those of earlier turns are known already."""
        name = self.names[token]
        pairs = ((self.ids.get(name[:k]), self.ids.get(name[k:])) for k in range(len(name) - 1, 0, -1))
        return next((a, b) for a, b in pairs if a and b and (a in self.halves or self.sizes[a] == 1)
                    and (b in self.halves or self.sizes[b] == 1) and self._stays_apart(a, b, self.turns[token]))

    def _stays_apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether no merge across the boundary of two tokens has its turn before they are made.

        Their merges are undone, latest first. What then meets at the boundary met
        there until the merge just undone, so merging across would have needed an
        earlier turn. Of equal turns, the leftmost comes first.
        """
        turns = self.turns
        while True:
            across = self.ids.get(self.names[left] + self.names[right])
            if across is not None and turns[across] < limit:
                return False
            if turns[left] > turns[right]:
                limit = turns[left]
                left = self.halves[left][1]
            elif turns[right] >= 0:
                limit = np.nextafter(turns[right], np.inf)
                right = self.halves[right][0]
            else:
                return True

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which ``SPACE`` stands for spaces, the one before the text included."""
        last, sizes, following = [0] * (len(text) + 1), self.sizes, self.following
        for end, token in self.automaton.iter(text):
            end += 1
            if last[end]:
                continue
            before = last[end - sizes[token]]
            if before:
                pair = before << 32 | token
                fits = following.get(pair)
                if fits is None:
                    fits = following[pair] = self._stays_apart(before, token)
                if not fits:
                    continue
            last[end] = token
        if len(following) > PAIRS_KEPT:
            following.clear()
        found, end = [], len(text)
        while end:
            if token := last[end]:
                found.append(token)
                end -= sizes[token]
            else:  # no piece has this character
                end -= 1
                found += [self.byte_ids[byte] for byte in reversed(text[end].encode())]
        return found[::-1]

    def encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        """Ids of each of a list of segments."""
        return (self.encode(segment.replace(" ", SPACE)) for segment in segments)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> tuple[PieceVocabulary, TextEncoder]:
    """A vocabulary and its encoder of whole texts, kept for the life of the Python worker."""
    vocabulary = PieceVocabulary(path)
    after_letters = {b for name in vocabulary.ids for a, b in zip(name, name[1:]) if a.isalpha()}
    return vocabulary, TextEncoder(vocabulary.encode_segments, "".join(set(punctuation) - after_letters))


def with_space(texts: pa.Array) -> pa.Array:
    """Texts with the space that counts as standing before them; empty ones stay empty."""
    return pa.compute.if_else(pa.compute.equal(texts, ""), "", pa.compute.binary_join_element_wise(" ", texts, ""))


def joined(table: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The entries of ``table`` (binary) for all ids in one buffer, and where each begins, with the end of the last."""
    found = table.take(pa.array(ids))
    offsets = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) if len(found) else np.zeros(1, np.int64)
    return memoryview(found.buffers()[2] or b""), offsets


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every text, with the end id last: ``doc_id`` and ``ids``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text has the end id alone. Repeated rows and rows without an id each give a row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = piece_encoder(model_path)
        for batch in batches:
            done = 0
            for texts in chunks(batch.column("text"), BYTES_AT_ONCE):
                ids, ends = encoder.encode(with_space(texts))
                ids = np.insert(ids, ends[1:], vocabulary.end_id).astype(np.int32)
                ends = (ends + np.arange(len(ends))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                    ["doc_id", "ids"])
                done += len(texts)

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(encode, f"doc_id {id_type}, ids array<int>"))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text``, what ``ids`` (array of int) stand for, to rows of ``doc_id`` and ``ids``.

    The space that counts as standing before a text isn't part of it. Bytes that
    form no character become replacement characters.
    """
    schema = encoded.select("doc_id", "ids").schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = pa.array(piece_encoder(model_path)[0].bytes_of, pa.large_binary())
        for batch in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
            lists = batch.column("ids")
            data, at = joined(contents, lists.flatten().to_numpy())
            ends = at[lists.offsets.to_numpy() - lists.offsets[0].as_py()].tolist()
            yield batch.append_column("text", pa.array(
                [bytes(data[a:b]).decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]))

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema.add("text", "string"))


def encoding_figures(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return checksums of both.

    Returns ``doc_id``, ``n_tokens`` (end id included), ``ids_sha256`` of the decimal
    ids joined by spaces, and ``decoded_sha256`` of the decoded text.
    """
    return (decode_documents(encode_documents(docs, model_path), model_path)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("text", 256).alias("decoded_sha256")))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksums of every document's pieces, and the checksum of what they decode to."""
    return encoding_figures(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
