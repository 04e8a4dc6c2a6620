"""Token sequences written in training order, as binary shards of fixed-stride records.

Every sequence gets a global slot by a keyed permutation of all sequence numbers: a Feistel network
permutes the next power of four, and numbers that fall outside are permuted again until they fall inside
(cycle-walking). Slots are cut into ranges, and each range is one shard file written in slot order, so a
training run reads sequentially and resumes anywhere by seeking: slot ``s`` lies in file
``part-<s // shard_sequences>`` at ``(s % shard_sequences) * stride``.

A record is slot and document id (8 bytes each), piece and number of tokens (4 each), the token ids,
filled up with the closing id, and 8 bytes that mark its end. All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.tokens import byte_level_encoder, byte_level_memory, flattened, slices, spaced_words, texts_of
from ratinglab.session import shared_dir

END_MARK = "SEQ-END\n"
ROUNDS = 4
READ_BYTES = 16 << 20


@dataclass(frozen=True)
class ShardLayout:
    """How shards are cut. ``closing_id`` ends every document and fills up records."""

    sequence_tokens: int = 512
    shard_sequences: int = 32_768
    closing_id: int = 50_256

    @property
    def tokens(self) -> np.dtype:
        return np.dtype("<u2" if self.closing_id < 1 << 16 else "<u4")

    @property
    def record(self) -> np.dtype:
        return np.dtype([("slot", "<i8"), ("doc_id", "<i8"), ("piece", "<i4"), ("n_tokens", "<i4"),
                         ("ids", self.tokens, self.sequence_tokens), ("end", "S8")])


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of ``range(count)`` applied to ``numbers``; another for each ``key``."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    round_keys = np.random.default_rng(key).integers(1 << 63, size=ROUNDS, dtype=np.uint64)

    def feistel(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for round_key in round_keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        return left << half | right

    out = feistel(numbers.astype(np.uint64))
    while (outside := out >= count).any():
        out[outside] = feistel(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks: bytes, layout: ShardLayout, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, piece, ids as bytes): each text's token ids and the closing id, cut to the sequence length."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    if byte_level_encoder(ranks).n_vocab > layout.closing_id:
        raise ValueError("closing_id must lie above the vocabulary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = byte_level_memory(shared.value, layout.tokens.str)
        closing = np.array([layout.closing_id], layout.tokens).tobytes()
        step = layout.sequence_tokens * layout.tokens.itemsize
        for batch in slices(batches):
            flat, bounds = memory.ids(spaced_words(texts_of(batch.column(1))))
            docs_of, pieces, ids = [], [], []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:], strict=True):
                whole = flat[a:b].tobytes() + closing
                for piece, at in enumerate(range(0, len(whole), step)):
                    docs_of.append(doc)
                    pieces.append(piece)
                    ids.append(whole[at:at + step])
            yield pa.record_batch([pa.array(docs_of, pa.int64()), pa.array(pieces, pa.int32()),
                                   pa.array(ids, pa.binary())], ["doc_id", "piece", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, "doc_id long, piece int, ids binary")


def write_shards(docs: DataFrame, path: str, ranks: bytes, key: int, layout: ShardLayout = ShardLayout(),
                 id_col: str = "doc_id", text_col: str = "text") -> int:
    """Write the sequences of all ``docs`` below ``path`` in permuted order; returns their number.

    Null and empty texts give one sequence with the closing id. Repeated rows are written as often as they
    occur. Sequences are numbered by their place in the table, so the same stored table and key give the same
    files. They are kept in memory, and on disk beyond that, between numbering and writing; what is lost
    with an executor is made again. An existing ``path`` is an error.
    """
    spark = docs.sparkSession
    made = token_sequences(docs, ranks, layout, id_col, text_col).withColumn("at", F.monotonically_increasing_id()).persist()
    try:
        task = F.shiftright("at", 33)
        sizes = sorted(made.groupBy(task.alias("task")).count().collect())
        total = sum(n for _, n in sizes)
        starts = np.zeros(sizes[-1][0] + 1 if sizes else 0, np.int64)
        starts[[t for t, _ in sizes]] = np.cumsum([0, *(n for _, n in sizes)])[:-1]
        shared = spark.sparkContext.broadcast(starts)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("at").to_numpy()
                slots = permuted(shared.value[at >> 33] + (at & (1 << 33) - 1), total, key)
                yield pa.record_batch([pa.array(slots), *batch.columns[:3]], ["slot", "doc_id", "piece", "ids"])

        def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.zeros(batch.num_rows, layout.record)
                for name in ("slot", "doc_id", "piece"):
                    rows[name] = batch.column(name).to_numpy()
                flat, at = flattened(batch.column("ids").cast(pa.large_binary()), layout.tokens)
                rows["n_tokens"] = np.diff(at)
                filled = np.full((len(rows), layout.sequence_tokens), layout.closing_id, layout.tokens)
                filled[np.arange(layout.sequence_tokens) < np.diff(at)[:, None]] = flat
                rows["ids"] = filled
                width = layout.record.itemsize
                octets = rows.tobytes()
                yield pa.record_batch([pa.array([octets[i:i + width - 8] for i in range(0, len(octets), width)],
                                                pa.binary())], ["record"])

        shards = max(1, -(-total // layout.shard_sequences))
        shard = F.expr(f"slot div {layout.shard_sequences}").cast("int")
        (made.mapInArrow(place, "slot long, doc_id long, piece int, ids binary")
         .repartitionById(shards, shard).sortWithinPartitions("slot").mapInArrow(records, "record binary")
         .select(F.col("record").cast("string").alias("value"))
         .write.mode("errorifexists").option("lineSep", END_MARK).option("compression", "none").text(path))
        return total
    finally:
        made.unpersist()


def read_shards(spark: SparkSession, path: str, layout: ShardLayout = ShardLayout()) -> DataFrame:
    """(slot, doc_id, piece, n_tokens, ids) of every record below ``path``."""
    def parsed(records: Iterator[bytes]) -> Iterator[tuple]:
        width = layout.tokens.itemsize
        while some := list(islice(records, 4096)):
            rows = np.frombuffer(b"".join(some), layout.record)
            if (rows["end"] != END_MARK.encode()).any():
                raise ValueError(f"a record of {path} is torn, or was written with another layout")
            head = [rows[name].tolist() for name in ("slot", "doc_id", "piece", "n_tokens")]
            begin = layout.record.fields["ids"][1]
            for record, *numbers in zip(some, *head, strict=True):
                yield *numbers, bytearray(record[begin:begin + numbers[-1] * width])

    rows = spark.sparkContext.binaryRecords(path, layout.record.itemsize).mapPartitions(parsed)
    return spark.createDataFrame(rows, "slot long, doc_id long, piece int, n_tokens int, ids binary", verifySchema=False)


def resume(shard: BinaryIO, slot: int, layout: ShardLayout = ShardLayout()) -> Iterator[np.ndarray]:
    """The records of an open shard file from ``slot`` on, as a training loop reads them, some MB at a time."""
    width = layout.record.itemsize
    shard.seek(slot % layout.shard_sequences * width)
    while octets := shard.read(READ_BYTES // width * width):
        yield np.frombuffer(octets, layout.record)


def materialise(docs: DataFrame, path: str, ranks: bytes, key: int, layout: ShardLayout = ShardLayout()) -> DataFrame:
    """Write shards below ``path`` and return what they hold: (slot, shard, doc_id, piece, n_tokens, ids_crc32)."""
    shared_dir(docs.sparkSession)
    write_shards(docs, path, ranks, key, layout)
    return read_shards(docs.sparkSession, path, layout).select(
        "slot", F.expr(f"slot div {layout.shard_sequences}").cast("int").alias("shard"), "doc_id", "piece",
        "n_tokens", F.crc32("ids").alias("ids_crc32"))
