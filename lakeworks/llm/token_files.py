"""Token ids of a corpus in compact files that give any document by its number.

A file row is a block: the ids of consecutive documents one after the other,
with the document boundaries in Elias-Fano form. That takes about two bits
and the logarithm of the mean document length per document, and a boundary is
found by a short look-up instead of a table of 64-bit offsets. Blocks lie in
Parquet files, which Spark writes and commits on any storage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.tokens import chunks, encoder, tokenizer_file
from lakeworks.sources.tables import read_table, run_dir

BLOCK_IDS = 1 << 20
SAMPLE = 256


class EliasFano:
    """A sorted list of non-negative integers in near-minimal space, with direct access to each.

    The low bits of every value are stored as they are. The high parts are
    stored as one bit vector, in which value i with high part h sets bit h + i.
    The place of every 256th set bit is kept, so that finding the i-th one
    reads a short stretch only.
    """

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.samples = size, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode sorted values."""
        values = np.asarray(values, np.int64)
        size = len(values)
        low_bits = max(0, int((int(values[-1]) + 1) // size).bit_length() - 1) if size else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(size)
        high = np.zeros(int(places[-1]) + 1 if size else 0, np.uint8)
        high[places] = 1
        return cls(size, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), places[::SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        """Header (size, low bits, length of the low part, number of samples), samples, low part, high part."""
        head = np.array([self.size, self.low_bits, len(self.low), len(self.samples)], "<u4")
        return head.tobytes() + self.samples.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Read back what ``to_bytes`` wrote."""
        size, low_bits, n_low, n_samples = (int(x) for x in np.frombuffer(data, "<u4", 4))
        low_at = 16 + 4 * n_samples
        return cls(size, low_bits, np.frombuffer(data, np.uint8, n_low, low_at),
                   np.frombuffer(data, np.uint8, -1, low_at + n_low), np.frombuffer(data, "<u4", n_samples, 16))

    def _lows(self, first: int, last: int) -> np.ndarray:
        """Low parts of values first to last - 1."""
        start, stop = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start]
        return bits.reshape(last - first, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value number ``i``, from 0."""
        start, missing = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, at = start // 8, start - start % 8
        missing += int(np.bitwise_count(self.high[byte] & np.uint8((1 << start % 8) - 1)))
        while True:
            ones = np.cumsum(np.bitwise_count(self.high[byte:byte + SAMPLE]), dtype=np.int64)
            if ones[-1] > missing:
                break
            missing -= int(ones[-1])
            byte, at = byte + SAMPLE, at + 8 * SAMPLE
        k = int(np.searchsorted(ones, missing, side="right"))
        missing -= int(ones[k - 1]) if k else 0
        place = at + 8 * k + int(np.flatnonzero(np.unpackbits(self.high[byte + k:byte + k + 1],
                                                              bitorder="little"))[missing])
        return (place - i << self.low_bits) + int(self._lows(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.size]
        return (places - np.arange(self.size) << self.low_bits) + self._lows(0, self.size)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the ids of all documents, in ascending order of ``doc_id``, below ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty: its only id is ``end_id``, which ends every document. Rows
    with a null id come first, and repeated rows are kept. ``blocks`` holds ids
    and boundaries; ``index`` has the position of each block's first id among all.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        part, number = TaskContext.get().partitionId(), 0
        names: list = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ends, ids = np.cumsum([0, *map(len, held)]), np.concatenate(held)
            width = "<u2" if ids.max() < 1 << 16 else "<u4"
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([int(ends[-1])]), pa.array([width[1:]]),
                 pa.array([names], pa.list_(id_arrow)), pa.array([EliasFano.of(ends).to_bytes()]),
                 pa.array([ids.astype(width).tobytes()])],
                ["part", "number", "n_tokens", "id_type", "doc_ids", "boundaries", "ids"])

        for batch in batches:
            id_arrow, ids_of = batch.column("doc_id").type, iter(batch.column("doc_id").to_pylist())
            for texts in chunks(batch.column("text")):
                ids, ends = encode(texts)
                names += islice(ids_of, len(texts))
                held += np.split(np.insert(ids, ends[1:], end_id), (ends + np.arange(len(ends)))[1:-1])
                if sum(map(len, held)) >= BLOCK_IDS:
                    yield block()
                    names, held, number = [], [], number + 1
        if held:
            yield block()

    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, f"part long, number long, n_tokens long, id_type string, doc_ids array<{id_type}>, "
                              "boundaries binary, ids binary").write.parquet(f"{path}/blocks")

    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").select("part", "number", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("all"))
             .select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before")))
    (sizes.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(parts, "part")
     .select("part", "number", (F.col("before") + F.col("inside")).alias("start"))
     .write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` among all ids, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/index"), ["part", "number"])
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, width, names, boundaries, data = (
                    batch.column(c)[k] for c in ("start", "id_type", "doc_ids", "boundaries", "ids"))
                ids = np.frombuffer(data.as_buffer(), f"<{width.as_py()}").astype("<u4")
                ends = EliasFano.from_bytes(boundaries.as_py()).values()
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(ends[:-1] + start.as_py()), pa.array(np.diff(ends)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.select("start", "id_type", "doc_ids", "boundaries", "ids")
            .mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"))


def token_document(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The stored ids of one document, end id included; an empty list if there is none."""
    found = (spark.read.parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id)))
             .select(F.array_position("doc_ids", F.lit(doc_id)).alias("at"), "id_type", "boundaries", "ids").take(1))
    if not found:
        return []
    boundaries, at = EliasFano.from_bytes(bytes(found[0]["boundaries"])), found[0]["at"] - 1
    ids = np.frombuffer(found[0]["ids"], f"<{found[0]['id_type']}")
    return ids[boundaries.select(at):boundaries.select(at + 1)].tolist()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of all documents and read back where each one lies."""
    path = run_dir(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path)
