"""A one-hidden-layer tanh network regressor on Spark (59 -> 10 -> 1 by default).

* **Scoring** is a matrix product per Arrow batch.
* **Training** is local SGD with model averaging. Rows are placed in ``SHARDS`` shards by a hash of their
  id. In each epoch every shard visits its minibatches in order, with ``iterations`` updates per batch, and
  then weights and velocities are averaged, weighted by row count. The shard count is part of the model
  and is the same for every amount of data; set it higher to use more tasks at once.
* The **full-batch gradient** is summed per shard, so the driver receives one row per shard.

Loss is ``mean((prediction - label)^2)``; the update is Nesterov momentum written as
``v <- mu v - lr g`` then ``w <- w + mu v - lr g``. Weights start from a seeded normal with
variance ``2 / (fan_in + fan_out)``, biases from 0. No scaling, regularisation or early stop.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratinglab.operators.sampling import hash_of

N_INPUTS = 59
N_HIDDEN = 10
LEARNING_RATE = 0.01
MOMENTUM = 0.9
ITERATIONS = 10
EPOCHS = 200
BATCH_SIZE = 100
SEED = 12345
SHARDS = 16

PARAM_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
])


@dataclass
class NetworkState:
    """Weights, their velocities and training progress."""

    w1: np.ndarray          # (n_in, n_hidden), input i -> hidden j
    b1: np.ndarray          # (n_hidden,)
    w2: np.ndarray          # (n_hidden,), hidden j -> output
    b2: float
    velocity: np.ndarray    # flat, same layout as flat()
    epoch: int = 0
    losses: list = field(default_factory=list)

    @property
    def n_in(self) -> int:
        return self.w1.shape[0]

    @property
    def n_hidden(self) -> int:
        return self.w1.shape[1]

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.b1, self.w2, [self.b2]])

    @classmethod
    def from_flat(cls, flat: np.ndarray, velocity: np.ndarray, n_in: int, n_hidden: int,
                  epoch: int = 0, losses=None) -> "NetworkState":
        flat = np.asarray(flat, dtype=np.float64)
        k = n_in * n_hidden
        return cls(flat[:k].reshape(n_in, n_hidden).copy(), flat[k:k + n_hidden].copy(),
                   flat[k + n_hidden:k + 2 * n_hidden].copy(), float(flat[-1]),
                   np.asarray(velocity, dtype=np.float64).copy(), epoch, list(losses or []))

    @classmethod
    def initial(cls, n_in: int = N_INPUTS, n_hidden: int = N_HIDDEN, seed: int = SEED) -> "NetworkState":
        rng = np.random.default_rng(seed)
        w1 = rng.normal(0.0, math.sqrt(2.0 / (n_in + n_hidden)), (n_in, n_hidden))
        w2 = rng.normal(0.0, math.sqrt(2.0 / (n_hidden + 1)), n_hidden)
        size = n_in * n_hidden + 2 * n_hidden + 1
        return cls(w1, np.zeros(n_hidden), w2, 0.0, np.zeros(size))

    def param_rows(self) -> list[tuple]:
        """(layer, i, j, weight, velocity); i = -1 marks a bias."""
        v = self.velocity
        n_in, n_h = self.n_in, self.n_hidden
        rows = [("hidden", i, j, float(self.w1[i, j]), float(v[i * n_h + j]))
                for i in range(n_in) for j in range(n_h)]
        rows += [("hidden", -1, j, float(self.b1[j]), float(v[n_in * n_h + j])) for j in range(n_h)]
        rows += [("output", j, 0, float(self.w2[j]), float(v[n_in * n_h + n_h + j])) for j in range(n_h)]
        rows.append(("output", -1, 0, float(self.b2), float(v[-1])))
        return rows

    @classmethod
    def from_param_rows(cls, rows, n_in: int, n_hidden: int, epoch: int = 0, losses=None) -> "NetworkState":
        size = n_in * n_hidden + 2 * n_hidden + 1
        w, v = np.zeros(size), np.zeros(size)
        for layer, i, j, weight, velocity in rows:
            if layer == "hidden":
                k = n_in * n_hidden + j if i == -1 else i * n_hidden + j
            else:
                k = size - 1 if i == -1 else n_in * n_hidden + n_hidden + i
            w[k], v[k] = weight, velocity
        return cls.from_flat(w, v, n_in, n_hidden, epoch, losses)

    def params_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.param_rows(), PARAM_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Parameters with velocities as Parquet, progress as a one-line JSON text."""
        self.params_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path}/params")
        meta = json.dumps({"n_in": self.n_in, "n_hidden": self.n_hidden, "epoch": self.epoch,
                           "losses": self.losses})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NetworkState":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        rows = [tuple(r) for r in spark.read.parquet(f"{path}/params").collect()]
        return cls.from_param_rows(rows, meta["n_in"], meta["n_hidden"], meta["epoch"], meta["losses"])


# ---------------------------------------------------------------- rows as matrices

def _matrix(features: pa.Array) -> np.ndarray:
    """A list column without nulls as (rows, inputs)."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def in_shards(rows: DataFrame, shards: int = SHARDS, id_col: str = "example_id") -> DataFrame:
    """features and label, one partition per shard, in a fixed shuffled order.

    A row's shard is ``h(id) mod shards`` and its place follows (h(id), id), as in
    ``sampling.minibatches``, so the layout depends on the rows alone. Shards stream through their tasks
    and may be larger than memory.
    """
    keyed = rows.select(id_col, "features", "label", hash_of(id_col).alias("_h"))
    placed = keyed.repartitionById(shards, (F.col("_h") % shards).cast("int"))
    return placed.sortWithinPartitions("_h", id_col).select("features", "label")


# ---------------------------------------------------------------- scoring

def prediction_column(state: NetworkState, features: str = "features") -> Column:
    """The network's output, null where the features are."""
    w1, b1, w2, b2 = state.w1, state.b1, state.w2, state.b2

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        known = x.is_valid().to_numpy(zero_copy_only=False)
        out = np.zeros(len(x))
        if known.any():
            out[known] = np.tanh(_matrix(x.drop_null()) @ w1 + b1) @ w2 + b2
        return pa.array(out, mask=~known)

    return score(F.col(features))


def predict(state: NetworkState, df: DataFrame, features: str = "features",
            output: str = "prediction") -> DataFrame:
    return df.withColumn(output, prediction_column(state, features))


# ---------------------------------------------------------------- full-batch gradient

def _gradient_sums(state: NetworkState):
    """mapInArrow function: a partition's summed gradient terms, summed squared error and rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, loss, n = np.zeros(len(state.velocity)), 0.0, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y = _matrix(batch.column("features")), batch.column("label").to_numpy()
            a = np.tanh(x @ state.w1 + state.b1)
            e = a @ state.w2 + state.b2 - y
            d = np.outer(e, state.w2) * (1.0 - a * a)
            total += np.concatenate([(x.T @ d).ravel(), d.sum(axis=0), a.T @ e, [e.sum()]])
            loss += float(e @ e)
            n += len(y)
        yield pa.RecordBatch.from_pydict({"grad": [total], "loss": [loss], "n": [n]})

    return sums


def full_batch_gradient(state: NetworkState, rows: DataFrame, shards: int = SHARDS) -> tuple[np.ndarray, float, int]:
    """(gradient in flat layout, mean loss, rows) of the mean squared error over all rows.

    Every shard adds up its own rows in order and the driver adds one row per shard, also in order, so
    a rerun gives the same bits.
    """
    parts = in_shards(rows, shards).mapInArrow(_gradient_sums(state), "grad array<double>, loss double, n long").collect()
    n = sum(r["n"] for r in parts)
    total = sum(np.asarray(r["grad"]) for r in parts)
    return 2.0 * total / n, sum(r["loss"] for r in parts) / n, n


def momentum_step(state: NetworkState, grad: np.ndarray, lr: float = LEARNING_RATE,
                  momentum: float = MOMENTUM) -> NetworkState:
    v = momentum * state.velocity - lr * grad
    w = state.flat() + momentum * v - lr * grad
    return NetworkState.from_flat(w, v, state.n_in, state.n_hidden, state.epoch, state.losses)


# ---------------------------------------------------------------- minibatch training

def _minibatches(size: int):
    """mapInArrow function: inputs and labels of every ``size`` consecutive rows as bytes; the last may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(x: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"inputs": [x.astype("<f8").tobytes()], "labels": [y.astype("<f8").tobytes()]})

        x, y = None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            more_x, more_y = _matrix(batch.column("features")), batch.column("label").to_numpy()
            x, y = (more_x, more_y) if x is None else (np.concatenate([x, more_x]), np.concatenate([y, more_y]))
            whole = len(y) // size * size
            for start in range(0, whole, size):
                yield packed(x[start:start + size], y[start:start + size])
            x, y = x[whole:], y[whole:]
        if y is not None and len(y):
            yield packed(x, y)

    return cut


def _epoch(start: NetworkState, lr: float, momentum: float, iterations: int):
    """mapPartitions function: an epoch from ``start`` over the minibatches of each shard of a task. Gives the
    shard, its rows, the loss that ``start`` had on them, weights and velocities."""

    def run(minibatches: Iterator[tuple[int, bytes, bytes]]) -> Iterator[tuple[int, int, float, np.ndarray, np.ndarray]]:
        for shard, own in groupby(minibatches, lambda batch: batch[0]):
            yield shard, *one_shard(own)

    def one_shard(minibatches: Iterator[tuple[int, bytes, bytes]]) -> tuple[int, float, np.ndarray, np.ndarray]:
        state, loss, n = start, 0.0, 0
        k = start.n_in * start.n_hidden + start.n_hidden
        w, v = start.flat(), start.velocity.copy()
        g = np.zeros_like(w)
        # a trailing input of 1 makes hidden weights and biases, which lie side by side, one matrix
        w1, w2 = w[:k].reshape(start.n_in + 1, -1), w[k:-1]
        g1, g2 = g[:k].reshape(start.n_in + 1, -1), g[k:-1]
        for _, inputs, labels in minibatches:
            y = np.frombuffer(labels, "<f8")
            x = np.frombuffer(inputs, "<f8").reshape(len(y), -1)
            error = np.tanh(x @ state.w1 + state.b1) @ state.w2 + state.b2 - y
            loss += float(error @ error)
            n += len(y)
            x = np.hstack([x, np.ones((len(y), 1))])
            for _ in range(iterations):
                a = np.tanh(x @ w1)
                e = (a @ w2 + w[-1] - y) * (2.0 / len(y))
                g1[:] = x.T @ ((1.0 - a * a) * e[:, None] * w2)
                g2[:] = a.T @ e
                g[-1] = e.sum()
                v *= momentum
                v -= lr * g
                w += momentum * v - lr * g
        return n, loss, w, v

    return run


def train(rows: DataFrame, state: NetworkState, epochs: int, lr: float = LEARNING_RATE, momentum: float = MOMENTUM,
          iterations: int = ITERATIONS, batch_size: int = BATCH_SIZE, shards: int = SHARDS,
          on_epoch: Callable[[NetworkState], None] | None = None) -> NetworkState:
    """Train from ``state`` for ``epochs`` more epochs over rows of example_id, features and label.

    Each epoch is one Spark job over minibatches that are cut once and kept. It runs on their RDD, as planning a
    query would take longer than an epoch. ``on_epoch(state)`` is called
    after each (for checkpoints). An epoch's loss is that of the averaged weights over all rows; the next
    pass over the rows measures it, so a state handed to ``on_epoch`` still lacks its own.
    """
    cut = in_shards(rows, shards).mapInArrow(_minibatches(batch_size), "inputs binary, labels binary")
    data = cut.rdd.mapPartitionsWithIndex(lambda shard, batches: ((shard, bytes(x), bytes(y)) for x, y in batches))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    # one task for each core; how shards are dealt to tasks changes nothing
    dealt = data.coalesce(min(shards, data.context.defaultParallelism))

    def one_pass(updates: int) -> list[tuple[int, int, float, np.ndarray, np.ndarray]]:
        return sorted(dealt.mapPartitions(_epoch(state, lr, momentum, updates)).collect(), key=lambda r: r[0])

    def losses_with(results: list[tuple]) -> list[float]:
        if len(state.losses) == state.epoch:
            return state.losses
        return state.losses + [sum(r[2] for r in results) / sum(r[1] for r in results)]

    try:
        for _ in range(epochs):
            results = one_pass(iterations)
            if not results:
                raise ValueError("no rows to train on")
            _, rows_in, _, weights, velocities = zip(*results, strict=True)
            share = np.array(rows_in) / sum(rows_in)
            state = NetworkState.from_flat(share @ np.array(weights), share @ np.array(velocities),
                                           state.n_in, state.n_hidden, state.epoch + 1, losses_with(results))
            if on_epoch is not None:
                on_epoch(state)
        if len(state.losses) < state.epoch:
            state.losses = losses_with(one_pass(0))
    finally:
        data.unpersist()
    return state
