"""Token-id files: concatenated ids in document order, with Elias-Fano coded document boundaries.

A token dataset is a Parquet folder that Spark commits as a whole. Each row is a block of consecutive documents: their
ids one after the other as little-endian integers of 16 bits (32 for vocabularies above
65,536 ids), and the end of each document as an Elias-Fano sequence. That takes
about 2 + log2(mean length) bits a document instead of a 64-bit offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.llm.encoding import ENCODING_BLOCK, PieceEncoder, encoder
from amity.llm.tables import small_side
from amity.llm.textblocks import blocks
from amity.session import checkpointed

SAMPLE = 256
"""Values between two stored positions of the select structure."""


@dataclass
class EliasFano:
    """A non-decreasing sequence: low bits packed, high bits in unary, some unary positions for fast access."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(len(values), low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low parts of the values from ``first`` to before ``last``."""
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[begin // 8:(end + 7) // 8], bitorder="little")
        bits = bits[begin % 8:begin % 8 + end - begin].reshape(last - first, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.size)) << self.low_bits) | self._low(0, self.size)

    def select(self, i: int) -> int:
        """Value ``i``, from the bits that follow the nearest stored position."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        data, left, byte = np.frombuffer(self.high, np.uint8), i % SAMPLE, at // 8
        skipped = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(data[byte:byte + SAMPLE // 4], bitorder="little")[skipped:])
            if left < len(ones):
                one = byte * 8 + skipped + int(ones[left])
                return ((one - i) << self.low_bits) | int(self._low(i, i + 1)[0])
            left, byte, skipped = left - len(ones), byte + SAMPLE // 4, 0


BLOCK_SCHEMA = ("block int, doc_ids array<long>, n_ids long, width int, ids binary, "
                "low_bits int, low binary, high binary, samples binary")


def write_token_files(documents: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Encode every text of ``documents``, add ``end_id`` to each, and write them to ``path`` by ascending doc_id.

    An existing ``path`` is refused. A null or empty text has only its end id. Rows without a doc_id come first;
    rows that repeat one stand next to each other, each with its own ids. An empty table gives an
    empty dataset. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = encoder(PieceEncoder, vocabulary), 0
        width = 2 if own.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        for batch in batches:
            for block in blocks(batch.column("text"), ENCODING_BLOCK):
                ids, offsets = own.encode(block)
                ids = np.insert(ids, offsets[1:], end_id)
                ends = EliasFano.of(offsets[1:] + np.arange(1, len(block) + 1))
                doc_ids = batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64())
                row = {"block": number, "doc_ids": doc_ids.to_pylist(), "n_ids": len(ids), "width": width,
                       "ids": ids.astype(f"<u{width}").tobytes(), "low_bits": ends.low_bits, "low": ends.low,
                       "high": ends.high, "samples": ends.samples}
                number += 1
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                    ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                    ("width", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()),
                    ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())]))

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCK_SCHEMA).withColumn("part", F.spark_partition_id())
     .write.mode("errorifexists").parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"])
            offsets = np.concatenate(([0], ends.values()))
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(offsets[:-1] + row["base"]),
                 pa.array(np.diff(offsets)),
                 pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                       [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)])],
                ["doc_id", "start", "n_ids", "ids"])


def read_documents(spark: SparkSession, path: str, doc_ids: DataFrame) -> DataFrame:
    """``doc_id, ids`` of the documents that ``doc_ids`` names, once for each of their rows in the dataset.

    Only their blocks are opened, and of a block's boundaries only those of its wanted documents.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                ends = EliasFano(row["size"], row["low_bits"], row["low"], row["high"], row["samples"])
                for doc_id, at in ((w["doc_id"], w["at"]) for w in row["wanted"]):
                    first = ends.select(at - 1) if at else 0
                    ids = np.frombuffer(row["ids"], f"<u{row['width']}", ends.select(at) - first, first * row["width"])
                    found.append({"doc_id": doc_id, "ids": ids.tolist()})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    stored = spark.read.parquet(path)
    places = stored.select("part", "block", F.posexplode("doc_ids").alias("at", "doc_id"))
    wanted = (places.join(small_side(checkpointed(doc_ids.select("doc_id").distinct())), "doc_id", "left_semi")
              .groupBy("part", "block").agg(F.collect_list(F.struct("doc_id", "at")).alias("wanted")))
    return (stored.withColumn("size", F.size("doc_ids")).drop("doc_ids").join(wanted, ["part", "block"])
            .mapInArrow(fetch, "doc_id long, ids array<long>"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_ids, ids`` of each document of a token dataset.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them.
    """
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("earlier"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    bases = checkpointed(sizes.withColumn("in_part", in_part).join(earlier, "part")
                         .select("part", "block", (F.col("in_part") + F.col("earlier")).alias("base")))
    return (stored.join(small_side(bases), ["part", "block"]).drop("part", "block", "n_ids")
            .mapInArrow(_decode, "doc_id long, start long, n_ids long, ids binary"))
