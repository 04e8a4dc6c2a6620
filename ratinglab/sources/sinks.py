"""Writers. Every writer fails when its target exists, so a rerun never mixes two outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_IF_EXISTS = "errorifexists"


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet; an existing target is an error."""
    writer = df.write.mode(ERROR_IF_EXISTS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> str:
    """Write ``df`` as CSV. ``single_file`` funnels the rows through one task: use it only for
    outputs of bounded size, such as a test set's predictions."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(ERROR_IF_EXISTS).option("header", header).csv(path)
    return path


def sink_lines(df: DataFrame, line_col: str, path: str) -> str:
    """Write one text line per row from a string column; no header, written in parallel."""
    df.select(F.col(line_col).alias("value")).write.mode(ERROR_IF_EXISTS).text(path)
    return path


def number_text(x) -> F.Column:
    """A double as text that reads back to exactly the same double (JVM shortest form)."""
    col = F.col(x) if isinstance(x, str) else x
    return col.cast("string")


def csv_line(id_col: str, values) -> F.Column:
    """``id,v1,v2,...`` with no spaces: the id followed by each value as exact text."""
    v = F.col(values) if isinstance(values, str) else values
    return F.concat_ws(",", F.col(id_col), F.array_join(F.transform(v, number_text), ","))


def export_column(df, id_col: str, value_col: str, path: str) -> str:
    """One ``id,value`` line per row for a single numeric column (labels or predictions),
    written in parallel; the id keeps every line attributable without relying on order."""
    lines = df.select(F.concat_ws(",", F.col(id_col).cast("string"), number_text(value_col)).alias("line"))
    return sink_lines(lines, "line", path)
