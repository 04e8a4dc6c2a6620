"""Exact ranked search by terms, as a pipeline of stages that each own a part of the terms.

Documents are indexed in blocks of bounded size: for each block and term, the documents that hold the term.
Items to search for travel in bundles. A bundle visits a block in stages. Each stage owns the terms within a
range of document frequencies, rare ones first, and joins its postings to the bundle by cogroup. It adds the
terms' integer contributions to the bundle's sparse accumulators (item, document, score) and passes these on.

After each stage, documents leave the accumulators that can't reach the item's ``k`` best of the block even
if they held all terms still to come, so few travel on to the frequent terms. The best of all blocks are
ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.terms import term_lists, terms
from ratinglab.llm.tokens import slices, texts_of
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.operators.ranking import position_within
from ratinglab.session import new_output_path, shared_dir

BLOCK_DOCUMENTS = 4096
BUNDLE_ITEMS = 256
MOST_BROADCAST_BUNDLES = 1000
#: A stage owns the terms that are in at most this share of the documents and belong to no earlier stage.
STAGE_SHARES = (0.001, 0.01, 0.1, 1.0)
#: Only words whose hash some item's term has are indexed. The table of hashes has a fixed size.
HASHES = 1 << 20
#: No term adds this much for each unit of its weight.
MOST_IMPACT = 1_000_000
LENGTH_SHARE = 75


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, term, times, hash) of every term of every item."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, t) for i, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for t in terms(text)]
            ids, found = zip(*rows, strict=True) if rows else ((), ())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([t.decode() for t in found], pa.string()),
                                   pa.array([crc32(t) % HASHES for t in found], pa.int32())], ["item_id", "term", "hash"])

    rows = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).where("item_id is not null")
    return (rows.distinct().mapInArrow(count, "item_id long, term string, hash int")
            .groupBy("item_id", "term", "hash").agg(F.count(F.lit(1)).alias("times")))


def index_documents(docs: DataFrame, wanted: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Postings of the terms with a ``wanted`` hash: (block, term, documents, docs, counts).

    ``docs`` has places in the block and ``counts`` the term's occurrences there. A row without a term has
    the block's document ids and how many terms each document has; ``documents`` counts those with any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted).tobytes())

    def binary(values: np.ndarray, begins: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(begins) - 1, [
            None, pa.py_buffer((begins * values.itemsize).astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(np.frombuffer(shared.value, np.uint8)).astype(bool)
        block = TaskContext.get().partitionId() << 32
        for piece in slices(batches):
            for at in range(0, piece.num_rows, BLOCK_DOCUMENTS):
                batch = piece.slice(at, BLOCK_DOCUMENTS)
                lists = term_lists(texts_of(batch.column(1)))
                words = lists.flatten().dictionary_encode()
                distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
                codes = words.indices.to_numpy()
                place = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
                filled = np.fromiter(map(bool, distinct), bool, len(distinct))[codes]
                sizes = np.bincount(place[filled], minlength=batch.num_rows)
                known = np.fromiter((w != b"" and asked[crc32(w) % HASHES] for w in distinct), bool, len(distinct))
                held = known[codes]
                pairs, counts = np.unique(codes[held].astype(np.int64) * batch.num_rows + place[held], return_counts=True)
                first = np.flatnonzero(np.diff(pairs // batch.num_rows, prepend=-1))
                begins = np.append(first, len(pairs))
                found = words.dictionary.take(pa.array(pairs[first] // batch.num_rows)).cast(pa.string())
                columns = ["block", "term", "documents", "docs", "counts"]
                yield pa.record_batch([pa.array(np.full(len(first), block)), found, pa.array(np.diff(begins)),
                                       binary((pairs % batch.num_rows).astype("<u2"), begins),
                                       binary(counts.astype("<u4"), begins)], columns)
                ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.record_batch([pa.array([block]), pa.array([None], pa.string()), pa.array([int((sizes > 0).sum())]),
                                       pa.array([ids.tobytes()]), pa.array([sizes.astype("<i8").tobytes()])], columns)
                block += 1

    return docs.select(F.col(id_col).cast("long"), text_col).where(F.col(id_col).isNotNull()).mapInArrow(
        index, "block long, term string, documents long, docs binary, counts binary")


BUNDLE = ("bundle int, block long, ids binary, sizes binary, ahead array<binary>, item binary, doc binary, "
          "score binary")


def stage(number: int, documents: int, words: int, k: int):
    """A cogroup function: a bundle's accumulators at one block after the terms of stage ``number``."""
    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        row = bundle.to_pylist()[0]  # every block and bundle has one row; postings exist for known ones only
        ahead = np.frombuffer(row["ahead"][number], "<i8")
        sizes = np.frombuffer(row["sizes"], "<i8")
        scores = np.zeros((len(ahead), len(sizes)), np.int64)
        scores[np.frombuffer(row["item"], "<u2"), np.frombuffer(row["doc"], "<u2")] = np.frombuffer(row["score"], "<i8")
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // max(words, 1)
        for docs, counts, weight, asking in zip(*(postings[c].to_pylist() for c in ("docs", "counts", "weight", "asking")),
                                                strict=True):
            at, often = np.frombuffer(docs, "<u2"), np.frombuffer(counts, "<u4").astype(np.int64)
            gain = weight * (1_000_000_000 * often // (1000 * often + 8 * length[at]))
            for item in asking:
                scores[item["place"], at] += item["times"] * gain
        if len(sizes) > k:
            least = np.partition(scores, len(sizes) - k, axis=1)[:, len(sizes) - k]
            scores[scores + ahead[:, None] * MOST_IMPACT < least[:, None]] = 0
        item, doc = np.nonzero(scores)
        row |= {"item": item.astype("<u2").tobytes(), "doc": doc.astype("<u2").tobytes(),
                "score": scores[item, doc].astype("<i8").tobytes()}
        return pa.Table.from_pylist([row], schema=bundle.schema)
    return run


def _accumulated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            item, doc = np.frombuffer(row["item"], "<u2"), np.frombuffer(row["doc"], "<u2")
            yield pa.record_batch([pa.array(np.full(len(item), row["bundle"], np.int32)), pa.array(item.astype(np.int32)),
                                   pa.array(np.frombuffer(row["ids"], "<i8")[doc]),
                                   pa.array(np.frombuffer(row["score"], "<i8"))], ["bundle", "place", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item.

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` with N documents of which df hold it, and adds
    ``weight * (10^9 tf div (1000 tf + 8 m))`` each time the item has it, where tf is how often the document has
    it and m grows with the document's length. Documents without a common term are not returned; equal scores
    are ordered by id. Null texts have no terms. Rows without an id are left out, equal rows of ``items`` count
    once, and different texts with one item id are one item. Rows repeating a document id are documents of
    their own.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    asked = item_terms(items, item_id_col, item_text_col).checkpoint()
    wanted = np.zeros(HASHES, bool)
    wanted[[r["hash"] for r in asked.select("hash").distinct().collect()]] = True
    path = new_output_path(spark, "postings")
    index_documents(docs, wanted, id_col, text_col).write.parquet(path)
    index = spark.read.parquet(path)
    blocks = spark.read.parquet(path).where("term is null")
    total = blocks.agg(F.sum("documents")).first()[0] or 0
    words = _total_terms(blocks)

    frequency = index.where("term is not null").groupBy("term").agg(F.sum("documents").alias("df"))
    owner = F.array_position(F.transform(F.array(*map(F.lit, STAGE_SHARES)), lambda s: F.col("df") <= s * total), True) - 1
    weight = F.floor(1000 * F.log((2.0 * total + 2) / (2.0 * F.col("df") + 1)))
    numbered = position_within(asked.select("item_id").distinct(), [], [F.col("item_id")], "number").select(
        "item_id", F.floor((F.col("number") - 1) / BUNDLE_ITEMS).cast("int").alias("bundle"),
        ((F.col("number") - 1) % BUNDLE_ITEMS).cast("int").alias("place")).checkpoint()
    weighed = (asked.join(frequency, "term").join(numbered, "item_id")
               .select("term", "bundle", "place", "times", weight.alias("weight"), owner.cast("int").alias("owner"))
               .checkpoint())
    asking = weighed.groupBy("term", "bundle", "weight", "owner").agg(
        F.collect_list(F.struct("place", "times")).alias("asking")).checkpoint()

    empty = F.lit(b"")
    last = weighed.agg(F.max("bundle")).first()[0]
    every = F.sequence(F.lit(0), F.lit(last)) if last is not None else F.array().cast("array<int>")
    bundles = (blocks.withColumn("bundle", F.explode(every))
               .join(broadcast_if_small(_weight_ahead(weighed), MOST_BROADCAST_BUNDLES), "bundle")
               .select("bundle", "block", F.col("docs").alias("ids"), F.col("counts").alias("sizes"), "ahead",
                       empty.alias("item"), empty.alias("doc"), empty.alias("score")))
    for number in range(len(STAGE_SHARES)):
        owned = index.join(broadcast_if_small(asking.where(F.col("owner") == number), materialize=False), "term")
        bundles = (bundles.groupBy("bundle", "block").cogroup(
            owned.select("bundle", "block", "docs", "counts", "weight", "asking").groupBy("bundle", "block"))
            .applyInArrow(stage(number, total, words, k), BUNDLE))
    found = bundles.mapInArrow(_accumulated, "bundle int, place int, doc_id long, score long")
    order = Window.partitionBy("bundle", "place").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(broadcast_if_small(numbered, materialize=False), ["bundle", "place"])
            .select("item_id", "rank", "doc_id", "score"))


def _total_terms(blocks: DataFrame) -> int:
    """How many terms all documents have together."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([int(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8").sum())])], ["n"])
    return blocks.select("counts").mapInArrow(add, "n long").agg(F.sum("n")).first()[0] or 0


def _weight_ahead(weighed: DataFrame) -> DataFrame:
    """(bundle, ahead): for each stage, the weight of each item's terms that later stages own."""
    def arrange(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.zeros((len(STAGE_SHARES) + 1, max(rows["place"].to_pylist()) + 1), np.int64)
        np.add.at(total, (rows["owner"].to_numpy(), rows["place"].to_numpy()), rows["sum"].to_numpy())
        later = np.cumsum(total[::-1], axis=0)[::-1][1:]
        return pa.table({"bundle": [key[0].as_py()], "ahead": [[row.astype("<i8").tobytes() for row in later]]},
                        schema=pa.schema([("bundle", pa.int32()), ("ahead", pa.list_(pa.binary()))]))

    sums = weighed.groupBy("bundle", "place", "owner").agg(F.sum(F.col("weight") * F.col("times")).alias("sum"))
    return sums.groupBy("bundle").applyInArrow(arrange, "bundle int, ahead array<binary>")
