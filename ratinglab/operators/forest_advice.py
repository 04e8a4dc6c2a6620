"""Which change of one feature raises a forest's prediction most.

A prediction depends on a value only through the thresholds it passes. So of all values that a slot takes, one
in each interval between the forest's thresholds for that slot stands for the rest, and only trees that split on
the slot can answer differently. Trees have a fixed size, so the forest and the values reach every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Trees:
    """A forest with thresholds only, as arrays (trees x nodes). A leaf is its own child on both sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: DataFrame) -> Trees:
        """From ``forest.node_table``."""
        rows = nodes.select("tree", "node", "feature", "threshold", "left_child", "right_child", "prediction").collect()
        shape = (max(r["tree"] for r in rows) + 1, max(r["node"] for r in rows) + 1)
        left = np.tile(np.arange(shape[1]), (shape[0], 1))
        feature, right, threshold, value = np.zeros(shape, np.int64), left.copy(), np.zeros(shape), np.zeros(shape)
        for tree, node, slot, limit, low, high, prediction in rows:
            value[tree, node] = prediction
            if slot is not None:
                feature[tree, node], threshold[tree, node], left[tree, node], right[tree, node] = slot, limit, low, high
        level, depth = {(t, 0) for t in range(shape[0])}, 0
        while level := {(t, c) for t, n in level if left[t, n] != n for c in (left[t, n], right[t, n])}:
            depth += 1
        return cls(feature, threshold, left, right, value, depth)

    def thresholds(self, slot: int) -> np.ndarray:
        splits = (self.left != np.arange(self.left.shape[1])) & (self.feature == slot)
        return np.unique(self.threshold[splits])

    def using(self, slot: int) -> np.ndarray:
        splits = (self.left != np.arange(self.left.shape[1])) & (self.feature == slot)
        return np.flatnonzero(splits.any(axis=1))

    def answers(self, rows: np.ndarray, tree: int) -> np.ndarray:
        """One tree's prediction for each row."""
        node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(self.depth):
            low = rows[every, self.feature[tree, node]] <= self.threshold[tree, node]
            node = np.where(low, self.left[tree, node], self.right[tree, node])
        return self.value[tree, node]


def forest_mean(answers: list[np.ndarray]) -> np.ndarray:
    """The mean over trees, added up in their order as the forest itself does."""
    total = np.zeros(len(answers[0]))
    for answer in answers:
        total = total + answer
    return total / len(answers)


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def standing_values(rows: DataFrame, trees: Trees, slots: range) -> dict[int, list[float]]:
    """For each slot, the lowest value that ``rows`` have in each interval between the forest's thresholds."""
    limits = {slot: trees.thresholds(slot) for slot in slots}

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {slot: np.full(len(limits[slot]) + 1, np.inf) for slot in slots}
        for batch in batches:
            if batch.num_rows:
                table = _features(batch)
                for slot in slots:
                    np.minimum.at(found[slot], np.searchsorted(limits[slot], table[:, slot]), table[:, slot])
        seen = [(slot, i, v) for slot in slots for i, v in enumerate(found[slot].tolist()) if v < np.inf]
        columns = list(zip(*seen, strict=True)) or [(), (), ()]
        yield pa.record_batch([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
                               pa.array(columns[2], pa.float64())], ["slot", "interval", "value"])

    values = (rows.select("features").mapInArrow(lowest, "slot int, interval int, value double")
              .groupBy("slot", "interval").agg(F.min("value").alias("value")).collect())
    return {slot: sorted(r["value"] for r in values if r["slot"] == slot) for slot in slots}


def best_change(rows: DataFrame, trees: Trees, slots: range) -> DataFrame:
    """(business_id, current, slot, old_value, new_value, predicted) for each row of business_id and features.

    A change gives one of ``slots`` another value that some row has there. Of equally good changes the one of
    the lowest slot, then the lowest value, is taken. ``slot`` and the values are null if no change raises
    the prediction; ``predicted`` is then ``current``.
    """
    values = standing_values(rows, trees, slots)
    count = len(trees.feature)

    def advise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = _features(batch).copy()
            now = [trees.answers(table, tree) for tree in range(count)]
            current = forest_mean(now)
            best, slot_of, new = current.copy(), np.full(len(table), -1), np.zeros(len(table))
            for slot in slots:
                own = table[:, slot].copy()
                for value in values[slot]:
                    table[:, slot] = value
                    then = list(now)
                    for tree in trees.using(slot):
                        then[tree] = trees.answers(table, tree)
                    reached = forest_mean(then)
                    better = (reached > best) & (own != value)
                    best[better], slot_of[better], new[better] = reached[better], slot, value
                table[:, slot] = own
            none = slot_of < 0
            old = table[np.arange(len(table)), np.maximum(slot_of, 0)]
            yield pa.record_batch([batch.column("business_id"), pa.array(current), pa.array(slot_of, pa.int32(), mask=none),
                                   pa.array(old, mask=none), pa.array(new, mask=none), pa.array(best)],
                                  ["business_id", "current", "slot", "old_value", "new_value", "predicted"])

    return rows.select("business_id", "features").mapInArrow(
        advise, "business_id string, current double, slot int, old_value double, new_value double, predicted double")
