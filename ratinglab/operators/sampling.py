"""Reproducible splits and minibatches from the seeded hash of an id.

Every decision depends on ``h(id)`` only, so results do not change with partitioning, row order
or the number of executors, and no row has to meet another in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.hashing import HASH_RANGE, seeded_hash
from ratinglab.operators.ranking import position_within

DEFAULT_TRAIN_WEIGHT = 0.7
DEFAULT_N_TEST = 680
DEFAULT_BATCH_SIZE = 100


def hash_of(id_col: str) -> F.Column:
    return seeded_hash(F.col(id_col).cast("string"))


def train_test_split(rows: DataFrame, id_col: str | None = "business_id",
                     train_weight: float = DEFAULT_TRAIN_WEIGHT, seed: int = 12345) -> DataFrame:
    """Add ``part``: 'train' when h(id) < train_weight * 2^32, else 'test'.

    Rows without an id column (``id_col=None``) fall back to Spark's seeded ``randomSplit``,
    which is reproducible only for the same partitioning.
    """
    if id_col is None:
        train, test = rows.randomSplit([train_weight, 1.0 - train_weight], seed)
        return train.withColumn("part", F.lit("train")).unionByName(test.withColumn("part", F.lit("test")))
    threshold = train_weight * HASH_RANGE
    return rows.withColumn("part", F.when(hash_of(id_col) < F.lit(threshold), "train").otherwise("test"))


def holdout_split(rows: DataFrame, id_col: str = "business_id", n_test: int = DEFAULT_N_TEST) -> DataFrame:
    """Add ``part``: the ``n_test`` rows first by (h(id), id) are 'test', the rest 'train'.

    The test ids come from a top-``n_test`` (each task keeps its best ``n_test`` rows), so the
    broadcast side is bounded by the parameter.
    """
    keyed = rows.select(id_col, hash_of(id_col).alias("_h"))
    test_ids = keyed.orderBy("_h", id_col).limit(n_test).select(id_col, F.lit(True).alias("_test"))
    joined = rows.join(F.broadcast(test_ids), id_col, "left")
    return joined.withColumn("part", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def minibatches(rows: DataFrame, id_col: str = "example_id", shards: int = 1,
                batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Add shard, batch and batch_pos: a fixed shuffle by h(id), cut into batches per shard.

    shard = h(id) mod shards; inside a shard rows are ordered by (h(id), id) and the r-th row
    (0-based) lands in batch r div batch_size at position r mod batch_size. Positions come from
    a range-partitioned sort, never from one task holding a whole shard.
    """
    keyed = rows.withColumn("_h", hash_of(id_col)).withColumn("shard", (F.col("_h") % shards).cast("int"))
    ranked = position_within(keyed, ["shard"], [F.col("_h"), F.col(id_col)], "_r")
    r = F.col("_r") - 1
    return ranked.select(*rows.columns, "shard",
                         F.floor(r / batch_size).cast("int").alias("batch"),
                         (r % batch_size).cast("int").alias("batch_pos"))
