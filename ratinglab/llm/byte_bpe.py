"""Byte-level BPE encoding and decoding with one encoding of each distinct word.

1. Texts are exploded into words. A block of texts keeps the numbers of its words in order, which are
   their positions, and sends each distinct word away once, in parcels by the word's hash.
2. Parcels of the same hash range meet in one global shuffle, where equal words are encoded once.
3. The ids return to the blocks and are put together by position.

Decoding looks every id up in the table of token bytes, which is as small as the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.tokens import byte_level_encoder, byte_level_memory, flattened, slices, spaced_words, texts_of

BLOCK_BYTES = 16 << 20
PARCEL = "block long, parcel int, sizes binary, octets binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """(block number, ids, texts) of about ``BLOCK_BYTES`` each, alike in every run of a task."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in slices(batches):
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield number, *_columns(held)
            number, held, size = number + 1, [], 0
    if held:
        yield number, *_columns(held)


def _columns(batches: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    table = pa.Table.from_batches(batches)
    return table.column(0).combine_chunks(), texts_of(table.column(1))


def _numbered(words: pa.Array, parcels: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A block's distinct words, the most frequent first; the parcel of each; and the numbers of all words."""
    coded = words.flatten().dictionary_encode()
    indices = coded.indices.to_numpy()
    order = np.argsort(-np.bincount(indices, minlength=len(coded.dictionary)), kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    distinct = coded.dictionary.take(pa.array(order))
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
    return distinct, (hashes % np.uint64(parcels)).astype("<u4"), rank[indices]


def _squeezed(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, their first bytes together, then their second bytes, and so on."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _restored(squeezed: bytes) -> np.ndarray:
    octets = np.frombuffer(zstandard.decompress(squeezed), np.uint8)
    return np.ascontiguousarray(octets.reshape(4, -1).T).view("<u4").ravel()


def _packed(items: pa.Array) -> tuple[bytes, bytes]:
    """The sizes and the joined content of binary items, compressed."""
    octets, at = flattened(items.cast(pa.large_binary()), np.dtype(np.uint8))
    return _squeezed(np.diff(at)), zstandard.compress(octets.tobytes())


def _unpacked(sizes: bytes, octets: bytes) -> pa.LargeBinaryArray:
    at = np.concatenate(([0], np.cumsum(_restored(sizes), dtype=np.int64)))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [
        None, pa.py_buffer(at), pa.py_buffer(zstandard.decompress(octets))])


def _parcel_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    kinds = [("block", pa.int64()), ("parcel", pa.int32()), ("sizes", pa.binary()), ("octets", pa.binary())]
    return pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=True)], [n for n, _ in kinds])


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) with the token ids of every whole text, as the tiktoken library makes them.

    ``ranks`` is the content of a rank file. Null and empty texts have no ids; repeated rows each give a
    row; other columns are not read. ``docs`` is read twice and must return its rows in the same order,
    as stored tables and checkpoints do; a block that gets other words than it sent fails.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    parcels = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    width = np.dtype("<u2" if byte_level_encoder(ranks).n_vocab <= 1 << 16 else "<u4")

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts in _blocks(batches):
            distinct, parcel, _ = _numbered(spaced_words(texts), parcels)
            order = np.argsort(parcel, kind="stable")
            ends = np.cumsum(np.bincount(parcel, minlength=parcels))
            sorted_words = distinct.take(pa.array(order))
            yield _parcel_rows([(block, n, *_packed(sorted_words.slice(a, b - a)))
                                for n, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if b > a])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = byte_level_memory(shared.value, width.str)
        for batch in batches:
            for block, parcel, sizes, octets in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = _unpacked(sizes, octets).cast(pa.large_string())
                yield _parcel_rows([(block, parcel, *_packed(memory.encoded(words)))])
        memory.known.clear()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts in _blocks(batches):
            words = spaced_words(texts)
            _, parcel, numbers = _numbered(words, parcels)
            yield pa.record_batch([
                pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([_squeezed(np.diff(words.offsets.to_numpy()))]), pa.array([_squeezed(parcel)]),
                pa.array([_squeezed(numbers)])], ["block", "docs", "counts", "parcels", "numbers"])

    def reassembled(words: pa.Table, block: pa.Table) -> pa.Table:
        counts, parcel, numbers = (_restored(block[c][0].as_py()) for c in ("counts", "parcels", "numbers"))
        words = words.sort_by("parcel")
        back = [_unpacked(s, o) for s, o in zip(words["sizes"].to_pylist(), words["octets"].to_pylist(), strict=True)]
        if list(map(len, back)) != [n for n in np.bincount(parcel).tolist() if n]:
            raise RuntimeError("the documents were read in another order; checkpoint them first")
        place = np.empty(len(parcel), np.int64)
        place[np.argsort(parcel, kind="stable")] = np.arange(len(parcel))
        flat, at = flattened(pa.concat_arrays(back).take(pa.array(place[numbers])), width)
        begins = at[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
        return pa.table({"id": block["docs"].combine_chunks().flatten(),
                         "ids": pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(flat.astype(np.int32)))})

    back = (texts.mapInArrow(sent, PARCEL).repartitionById(parcels, "parcel").mapInArrow(encoded, PARCEL))
    kept = texts.mapInArrow(placed, f"block long, docs array<{kind}>, counts binary, parcels binary, numbers binary")
    return (back.groupBy("block").cogroup(kept.groupBy("block"))
            .applyInArrow(reassembled, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (id, ids) with ``decoded``, the bytes its ids stand for. An unknown id is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(shared.value)
        table = pa.array([encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)], pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            yield batch.append_column("decoded", pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, table.take(ids.values)), b""))

    kind = dict(encoded.dtypes)[id_col]
    return encoded.select(id_col, "ids").mapInArrow(joined, f"{id_col} {kind}, ids array<int>, decoded binary")
