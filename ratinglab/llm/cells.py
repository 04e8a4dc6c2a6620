"""Comparing rows that share a key, without ever gathering a large key in one task.

Rows of a key are dealt into parts of bounded size, and every two parts (and every part with itself)
meet in a cell of their own. A cell holds at most about ``2 * part_rows`` rows, whatever the key's
share of the table, and two rows of a key meet in exactly one cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.joins import broadcast_if_small

CELL = ["cell_a", "cell_b"]


def pair_cells(rows: DataFrame, key: list[str], row_id: str, part_rows: int = 1024) -> DataFrame:
    """``rows`` with ``part``, ``cell_a`` and ``cell_b``; group by ``key + CELL`` to compare them.

    Rows alone in their key are left out, as are rows with a null in it. In a cell with
    ``cell_a < cell_b`` only rows of different ``part`` are to be compared. ``rows`` is read twice.
    """
    shared = (rows.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts"),
                                     F.count(F.lit(1)).alias("members"))
              .where("members > 1").drop("members"))
    dealt = rows.join(broadcast_if_small(shared), key).withColumn(
        "part", F.pmod(F.xxhash64(row_id), "parts").cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("cell_a"), F.greatest("part", other).alias("cell_b")))
    return dealt.withColumn("cell", F.explode(meets)).select("*", "cell.*").drop("cell", "parts")
