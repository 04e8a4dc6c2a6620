"""Sorting feature rows into kinds by k-means, with the same result on any cluster.

Features are rounded to multiples of 2^-20 and added up as integers, so means don't depend on the order of
addition. First centres are chosen from a bounded sample, drawn by a hash of the ids, each far from those
before. Every round assigns all rows to the nearest centre and moves the centres to the means of their rows,
until nearly no row would change sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.hashing import seeded_hash

KINDS = 10
STEP = 1 << 20
SAMPLE_ROWS = 2000
#: Rounds end when at most this share of the rows is nearer to another centre than their own.
UNSETTLED = 0.001
MOST_ROUNDS = 200


def _numbers(features: pa.Array) -> np.ndarray:
    """(rows x slots) of whole numbers of steps."""
    return np.rint(features.flatten().to_numpy().reshape(len(features), -1) * STEP).astype(np.int64)


def nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, the first of equally near ones, and the squared distance to it."""
    away = np.stack([((rows / STEP - centre) ** 2).sum(axis=1) for centre in centres], 1)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(rows)), best]


def first_centres(sample: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """``k`` rows of the sample, each drawn with odds that grow with its distance to those before; fewer if
    the sample has fewer different rows."""
    rng = np.random.default_rng(seed)
    rows = np.unique(sample, axis=0)
    chosen = [rows[rng.integers(len(rows))] / STEP]
    while len(chosen) < min(k, len(rows)):
        away = nearest(rows, np.array(chosen))[1]
        chosen.append(rows[rng.choice(len(rows), p=away / away.sum())] / STEP)
    return np.array(chosen)


def one_round(rows: DataFrame, before: np.ndarray | None, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Sums and counts of the rows nearest to each of ``centres``, how many of them were nearest to another
    one of ``before``, and the row farthest from all centres."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
        changed, farthest, distance = 0, np.zeros(centres.shape[1], np.int64), -1.0
        for batch in batches:
            if batch.num_rows:
                table = _numbers(batch.column("features"))
                own, away = nearest(table, centres)
                np.add.at(sums, own, table)
                counts += np.bincount(own, minlength=len(centres))
                changed += len(own) if before is None else int((nearest(table, before)[0] != own).sum())
                if away.max() > distance:
                    distance, farthest = float(away.max()), max(table[away == away.max()].tolist())
        yield pa.record_batch([pa.array([sums.ravel().tolist()]), pa.array([counts.tolist()]), pa.array([changed]),
                               pa.array([distance]), pa.array([list(map(int, farthest))])],
                              ["sums", "counts", "changed", "distance", "farthest"])

    parts = rows.select("features").mapInArrow(
        add, "sums array<long>, counts array<long>, changed long, distance double, farthest array<long>").collect()
    far = max(parts, key=lambda r: (r["distance"], r["farthest"]))["farthest"]
    return (sum(np.array(r["sums"], np.int64) for r in parts).reshape(centres.shape),
            sum(np.array(r["counts"], np.int64) for r in parts), sum(r["changed"] for r in parts), np.array(far) / STEP)


def fit_kinds(rows: DataFrame, k: int = KINDS, id_col: str = "business_id", unsettled: float = UNSETTLED) -> np.ndarray:
    """Centres (kinds x slots) of ``rows``, which have ``features`` of one length and are read in every round.

    A centre that no row is nearest to moves to the row farthest from all centres. No rows give no centres.
    """
    drawn = rows.select("features", seeded_hash(id_col).alias("_h"), id_col).orderBy("_h", id_col).limit(SAMPLE_ROWS)
    sample = [r["features"] for r in drawn.select("features").collect()]
    if not sample:
        return np.zeros((0, 0))
    before, centres = None, first_centres(np.rint(np.array(sample) * STEP).astype(np.int64), k)
    for _ in range(MOST_ROUNDS):
        sums, counts, changed, farthest = one_round(rows, before, centres)
        if before is not None and counts.all() and changed <= unsettled * counts.sum():
            return before
        means = sums / np.maximum(counts, 1)[:, None] / STEP
        if not counts.all():
            means[int(np.flatnonzero(counts == 0)[0])] = farthest
        before, centres = centres, means
    return before


def kind_column(centres: np.ndarray, features: str = "features") -> Column:
    """The index of the nearest centre."""
    @F.arrow_udf("int")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(nearest(_numbers(column), centres)[0] if len(column) else [], pa.int32())
    return of(F.col(features))
