"""Labelled feature rows and feature-slot statistics.

A labelled row is ``(business_id, label, features)`` with ``features`` an ``array<double>``: the
category vector first, then one value per attribute slot, then optionally the tip vector.
Arrays are the storage format; ``pyspark.ml`` stages get a vector through ``array_to_vector``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.vectors import zeros
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.session import shared_dir

CATEGORY_DIM = 20
TIP_DIM = 30
DEFAULT_MAX_CATEGORIES = 40


def as_doubles(values: Column | str) -> Column:
    v = F.col(values) if isinstance(values, str) else values
    return F.transform(v, lambda x: x.cast("double"))


def assemble(*parts: Column) -> Column:
    """Concatenate array<double> parts into one feature array."""
    return F.concat(*parts)


def extend_features(rows: DataFrame, extra: DataFrame, extra_col: str, dim: int) -> DataFrame:
    """Append ``extra[extra_col]`` (dim doubles) to each row's features; zeros when it has none.

    Both sides are keyed by ``business_id``; extras of businesses without a row are not used.
    """
    e = extra.select("business_id", F.col(extra_col).alias("_extra"))
    joined = rows.join(e, "business_id", "left")
    return joined.select("business_id", "label",
                         F.concat("features", F.coalesce(F.col("_extra"), zeros(dim))).alias("features"))


def few_values(max_categories: int):
    """mapInArrow function: the different values a task sees in each slot, at most ``max_categories + 1`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                table = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) + 0.0
                for slot, values in enumerate(table.T):
                    known = seen.get(slot, values[:0])
                    if len(known) <= max_categories:
                        seen[slot] = np.unique(np.concatenate([known, values]))[:max_categories + 1]
        slots = [np.full(len(values), slot, np.int32) for slot, values in seen.items()]
        yield pa.record_batch([pa.array(np.concatenate(slots or [np.zeros(0, np.int32)])),
                               pa.array(np.concatenate([*seen.values()] or [np.zeros(0)]))], ["slot", "value"])

    return run


def categorical_slots(rows: DataFrame, features_col: str = "features",
                      max_categories: int = DEFAULT_MAX_CATEGORIES) -> DataFrame:
    """(slot, value, index) for every feature slot with at most ``max_categories`` distinct values.

    Value 0.0 gets index 0 when present, the others follow in ascending order - the recoding
    a tree learner uses for categorical slots. A task gives up on a slot after ``max_categories + 1`` values, so
    values of continuous slots are not shuffled, and each rank window holds at most ``max_categories`` rows.
    All rows have equally many features.
    """
    shared_dir(rows.sparkSession)
    # stored once: the count per slot and the semi-join both read it, instead of recomputing the
    # feature rows for each branch
    pairs = (rows.select(features_col).where(F.col(features_col).isNotNull())
             .mapInArrow(few_values(max_categories), "slot int, value double").distinct().checkpoint(eager=True))
    small = pairs.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_categories)
    chosen = pairs.join(broadcast_if_small(small.select("slot")), "slot", "left_semi")
    order = Window.partitionBy("slot").orderBy(F.when(F.col("value") == 0.0, 0).otherwise(1), "value")
    return chosen.select(F.col("slot").cast("int").alias("slot"), "value",
                         (F.row_number().over(order) - 1).cast("int").alias("index"))
