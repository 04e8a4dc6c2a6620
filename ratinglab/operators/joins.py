"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.session import shared_dir

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       materialize: bool = True) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else a side for a shuffled join.

    A derived side (a vocabulary, an id set) is computed once and checkpointed to the shared
    folder (``materialize=True``), so counting it and joining it do not compute it twice; the
    stored copy also cuts the lineage. A stored table that is cheap to scan can skip that step.
    The count stops after ``max_rows + 1`` rows.
    """
    if materialize:
        shared_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
