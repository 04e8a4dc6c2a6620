"""Positions in a total order without moving all rows into one task.

A window with no partition key, or one key holding most rows, sorts everything in a single task.
Here the rows are range-partitioned and sorted by the order instead, each row gets its index inside
its partition, and a small table of per-partition counts turns local indices into global ones:

1. ``orderBy`` the rows (range partitioning, every task sorts one key range);
2. tag each row with ``monotonically_increasing_id`` (partition index in the high bits, local
   index in the low 33 bits) and checkpoint, so both passes below see identical partitions;
3. count rows per (partition, group) - at most partitions + groups rows - and add up the counts of
   earlier partitions on the driver;
4. broadcast-join those offsets back: position = offset + local index - first local index + 1.

The order must be total (break ties with a unique column) so reruns give the same positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratinglab.session import shared_dir

_LOCAL_BITS = 33
_MID = "_pos_mid"
_PID = "_pos_pid"
_LOCAL = "_pos_local"


def _tagged(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*sort_cols).withColumn(_MID, F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    return (tagged.withColumn(_PID, F.shiftrightunsigned(F.col(_MID), _LOCAL_BITS).cast("int"))
            .withColumn(_LOCAL, F.col(_MID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))


def position_within(df: DataFrame, group_cols: list[str], order_cols: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group in the given order.

    ``group_cols`` may be empty for one global order. Groups are few (files, shards): the
    offset table holds one row per partition and one more per group.
    """
    spark = df.sparkSession
    groups = [F.col(g) for g in group_cols]
    tagged = _tagged(df, groups + list(order_cols))
    stats = (tagged.groupBy(_PID, *group_cols)
             .agg(F.min(_LOCAL).alias("_first"), F.count(F.lit(1)).alias("_n"))
             .collect())
    running: dict[tuple, int] = {}
    rows = []
    for r in sorted(stats, key=lambda r: r[_PID]):
        key = tuple(r[g] for g in group_cols)
        before = running.get(key, 0)
        rows.append((r[_PID], *key, int(r["_first"]), before))
        running[key] = before + int(r["_n"])
    key_fields = [f for f in tagged.schema.fields if f.name in group_cols]
    schema = T.StructType([T.StructField(_PID, T.IntegerType())] + key_fields + [
        T.StructField("_first", T.LongType()), T.StructField("_offset", T.LongType())])
    offsets = spark.createDataFrame(rows, schema)
    cond = [tagged[_PID] == offsets[_PID]] + [tagged[g].eqNullSafe(offsets[g]) for g in group_cols]
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    out_cols = [tagged[c] for c in df.columns]
    return joined.select(*out_cols, (offsets["_offset"] + tagged[_LOCAL] - offsets["_first"] + 1)
                         .alias(name))


def global_rank(df: DataFrame, order_cols: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in one total order, as an int."""
    ranked = position_within(df, [], order_cols, name)
    return ranked.withColumn(name, F.col(name).cast("int"))


def top_ranked(df: DataFrame, order_cols: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order with their rank; only ``k`` rows reach one task."""
    from pyspark.sql import Window
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


def frequent_items(df: DataFrame, item_col: str, k: int, max_error: float = 0.001) -> DataFrame:
    """(item, n_est): the ``k`` items with the largest estimated counts.

    Estimates are off by at most ``max_error`` times the number of rows. The sketch has a fixed size,
    however long the tail of rare items.
    """
    tracked = max(k, int(4 / max_error))
    top = df.agg(F.expr(f"approx_top_k(`{item_col}`, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("item", "n_est")
