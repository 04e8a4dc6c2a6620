"""Newline-delimited JSON in and out, always with an explicit schema.

Reading fails fast on a malformed line instead of nulling it or marking it corrupt, so a
listing is never silently lost. Strings keep line breaks (escaped in JSON), non-ASCII text and
empty values; null fields may be written as null or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratinglab.schemas import BUSINESS_SCHEMA


def scan_json(spark: SparkSession, path: str, schema: T.StructType = BUSINESS_SCHEMA) -> DataFrame:
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .option("multiLine", False)
            .option("encoding", "UTF-8")
            .json(path))


def sink_json(df: DataFrame, path: str) -> str:
    """One JSON object per line; an existing target is an error."""
    df.write.mode("errorifexists").option("encoding", "UTF-8").json(path)
    return path
