"""Readers for the input tables, one Parquet dataset per table below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratinglab.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def businesses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "businesses")


def tips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tips")


def matrix_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrix_lines")


def pos_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pos_lexicon")


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read any Parquet dataset, such as a saved feature table; the files describe the schema
    unless one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
