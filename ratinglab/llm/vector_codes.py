"""Compressing vectors to short codes by product quantization.

Components become integers, vectors are cut into parts, and each part is replaced by the index of the
nearest entry in a codebook of its position. Codebooks are refined in rounds: every part is assigned to its
nearest entry, then every entry moves to the mean of its parts.

Rounds after the first seldom look at all entries (Drake and Hamerly's adaptive bounds). With each part its
closest entries are stored, nearest first, with ordered lower bounds of their distances, and one outer bound
for all other entries. When entries move, the bounds shrink by as much. Only entries whose bound is not
above the distance to the part's own entry are measured again, in integers; all of them, if the outer bound
is not. How many entries are stored with a part follows from how many the last round had to measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.joins import broadcast_if_small
from ratinglab.session import new_output_path

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Scaled components beyond this count as this, so that all sums of squares fit in 64 bits.
FURTHEST = 1 << 23
FEWEST_BOUNDS, FIRST_BOUNDS = 4, 8
BATCH_ROWS = 4096
#: Bounds are rounded by more than single precision loses.
DOWN, UP = 1 - 1e-6, 1 + 1e-6


def whole_numbers(vectors: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """(rows x parts x components) of floor(SCALE * x); zeros fill up widths that ``parts`` does not divide."""
    scaled = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -FURTHEST, FURTHEST).astype(np.int64)
    return np.pad(scaled, ((0, 0), (0, -scaled.shape[1] % parts))).reshape(len(scaled), parts, -1)


def squares(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``part`` to its row of ``entries`` (rows or 1 x entries x components)."""
    apart = part[:, None, :] - entries
    return np.einsum("ijk,ijk->ij", apart, apart)


class Near:
    """The closest entries of the parts at one position, nearest first, and bounds of their distances."""

    def __init__(self, entries: np.ndarray, bounds: np.ndarray, outer: np.ndarray) -> None:
        self.entries, self.bounds, self.outer = entries, bounds, outer

    @classmethod
    def searched(cls, part: np.ndarray, book: np.ndarray, stored: int) -> tuple[Near, np.ndarray]:
        """By measuring all entries of ``book``; also the squared distances to the nearest."""
        stored = min(stored, len(book))
        found = squares(part, book[None])
        rank = found * len(book) + np.arange(len(book))  # equal distances: the lower index is nearer
        if stored < len(book):
            some = np.argpartition(rank, stored, axis=1)[:, :stored + 1]
            order = np.take_along_axis(some, np.argsort(np.take_along_axis(rank, some, 1), axis=1), 1)
        else:
            order = np.argsort(rank, axis=1)
        away = np.sqrt(np.take_along_axis(found, order, 1)) * DOWN
        outer = away[:, stored] if stored < len(book) else np.full(len(part), np.inf)
        return cls(order[:, :stored], away[:, :stored], outer), np.take_along_axis(found, order[:, :1], 1)[:, 0]

    def updated(self, part: np.ndarray, book: np.ndarray, moved: np.ndarray,
                stored: int) -> tuple[Near, np.ndarray, np.ndarray]:
        """After each entry moved by ``moved``: also the squared distances to the nearest entry, and how many
        others had to be measured for each part."""
        own = squares(part, book[self.entries[:, :1]])[:, 0]
        reach = np.sqrt(own) * UP
        bounds = np.concatenate([self.bounds[:, 1:] - moved[self.entries[:, 1:]],
                                 (self.outer - moved.max())[:, None]], axis=1)
        bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
        measured = (bounds <= reach[:, None]).sum(axis=1)
        entries, outer = self.entries.copy(), bounds[:, -1].copy()
        bounds = np.concatenate([(np.sqrt(own) * DOWN)[:, None], bounds[:, :-1]], axis=1)
        some = np.flatnonzero((measured > 0) & (measured < entries.shape[1]))
        if len(some):
            most = int(measured[some].max()) + 1
            near = entries[some, :most]
            found = squares(part[some], book[near])
            order = np.argsort(found * len(book) + near, axis=1)
            entries[some, :most] = np.take_along_axis(near, order, 1)
            found = np.take_along_axis(found, order, 1)
            own[some], bounds[some, :most] = found[:, 0], np.sqrt(found) * DOWN
        wide = max(stored, entries.shape[1])
        grow = ((0, 0), (0, wide - entries.shape[1]))
        entries, bounds = np.pad(entries, grow, mode="edge"), np.pad(bounds, grow, constant_values=np.inf)
        every = np.flatnonzero(measured == self.entries.shape[1])
        if len(every):
            fresh, own[every] = Near.searched(part[every], book, wide)
            measured[every] = len(book)
            width = fresh.entries.shape[1]
            entries[every, :width], bounds[every, :width], outer[every] = fresh.entries, fresh.bounds, fresh.outer
        if wide > stored:
            outer = np.minimum(outer, bounds[:, stored:].min(axis=1))
        return Near(entries[:, :stored], bounds[:, :stored], outer), own, measured


STATE = pa.schema([("id", pa.int64()), ("label", pa.string()), ("parts", pa.binary()), ("entries", pa.binary()),
                   ("bounds", pa.binary()), ("outer", pa.binary()), ("code", pa.binary()), ("error", pa.int64()),
                   ("measured", pa.int32())])
STATE_DDL = ("id long, label string, parts binary, entries binary, bounds binary, outer binary, code binary, "
             "error long, measured int")


def _packed(rows: np.ndarray, dtype: str) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(rows.astype(dtype))], pa.binary())


def _unpacked(column: pa.Array, dtype: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def assigned(books: np.ndarray, moved: np.ndarray | None, held: int, stored: int):
    """A mapInArrow function that assigns all parts to ``books`` and stores ``stored`` entries with each.

    Without ``moved`` it takes (id, label, vector) rows and measures everything; else it takes its own
    earlier output, with ``held`` entries a part, and how far the entries have moved since.
    """
    positions = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                rows = batch.num_rows
                if moved is None:
                    parts = whole_numbers(batch.column("vector").flatten().to_numpy().reshape(rows, -1), positions)
                else:
                    parts = _unpacked(batch.column("parts"), "<i4", positions, -1).astype(np.int64)
                    entries = _unpacked(batch.column("entries"), "u1", positions, held).astype(np.int64)
                    bounds = _unpacked(batch.column("bounds"), "<f4", positions, held).astype(np.float64)
                    outer = _unpacked(batch.column("outer"), "<f4", positions).astype(np.float64)
                near, error, measured = [], np.zeros(rows, np.int64), np.zeros(rows, np.int64)
                for p, book in enumerate(books):
                    if moved is None:
                        found, away = Near.searched(parts[:, p], book, stored)
                    else:
                        known = Near(entries[:, p], bounds[:, p], outer[:, p])
                        found, away, looked = known.updated(parts[:, p], book, moved[p], stored)
                        measured = np.maximum(measured, looked)
                    near.append(found)
                    error += away
                stacked = np.stack([n.entries for n in near], 1)
                yield pa.record_batch([
                    batch.column("id"), batch.column("label"), _packed(parts, "<i4"), _packed(stacked, "u1"),
                    _packed(np.stack([n.bounds for n in near], 1) * DOWN, "<f4"),
                    _packed(np.stack([n.outer for n in near], 1) * DOWN, "<f4"),
                    _packed(stacked[:, :, 0], "u1"), pa.array(error), pa.array(measured, pa.int32())], schema=STATE)
    return run


def summed(shape: tuple[int, int, int]):
    """A mapInArrow function that adds up a task's parts by position, entry and component."""
    positions, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(positions * entries * width, np.int64), np.zeros(positions * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = _unpacked(batch.column("parts"), "<i4", positions, width).astype(np.int64)
                place = _unpacked(batch.column("code"), "u1", positions) + np.arange(positions) * entries
                count += np.bincount(place.ravel(), minlength=len(count))
                np.add.at(total, place[:, :, None] * width + np.arange(width), parts)
        used = np.flatnonzero(np.repeat(count, width))
        yield pa.record_batch([pa.array(used), pa.array(total[used]), pa.array(count[used // width])],
                              ["place", "total", "n"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(id, label, code, error) of every usable vector, and the codebooks (parts x entries x components).

    ``code`` has a byte for each part, the index of its entry; ``error`` is the squared distance between the
    scaled vector and what its code stands for. The first codebooks are the parts of the vectors with the
    ``entries`` (at most 256) smallest ids. Vectors that are null, empty or hold null or non-finite numbers are
    dropped; so are those of another width than the vector with the smallest id, which no codebook fits. Rows
    that repeat an id are vectors of their own. Without usable vectors there are no rows and no codebooks.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
              .where((F.size("vector") > 0) & F.forall("vector", finite)))
    first = [r["vector"] for r in usable.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    if not first:
        return usable.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((0, 0, 0))
    usable = usable.where(F.size("vector") == len(first[0]))
    books = whole_numbers(np.array([v for v in first if len(v) == len(first[0])]), parts).transpose(1, 0, 2)
    moved, held, stored = None, 0, FIRST_BOUNDS
    state = usable
    for number in range(rounds + 1):
        path = new_output_path(spark, f"vector-codes-{number}")
        state.mapInArrow(assigned(books, moved, held, stored), STATE_DDL).write.parquet(path)
        state = spark.read.parquet(path)
        if number == rounds:
            break
        sums = (state.select("parts", "code").mapInArrow(summed(books.shape), "place long, total long, n long")
                .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
        means = books.ravel().copy()
        means[sums["place"]] = sums["total"].to_numpy() // sums["n"].to_numpy()
        means = means.reshape(books.shape)
        moved = np.sqrt(((means - books) ** 2).sum(axis=2)) * UP
        held = min(stored, books.shape[1])
        if number:
            looked = state.agg(F.max(F.when(F.col("measured") < books.shape[1], F.col("measured"))).alias("most"),
                               F.avg((F.col("measured") == books.shape[1]).cast("int")).alias("all")).first()
            stored = 2 * held if looked["all"] > 0.1 else max(FEWEST_BOUNDS, (looked["most"] or 0) + 1)
        stored = min(stored, books.shape[1])
        books = means
    return state.select("id", "label", "code", "error"), books


def digest_of(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimals joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_totals(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error summed over all rows with the same label; nulls are one label."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
