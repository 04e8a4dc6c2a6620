"""Ingestion of raw listing lines into one clean business table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.businesses import distinct_businesses
from ratinglab.plans.common import JobResult, report
from ratinglab.schemas import BUSINESS_COLUMNS
from ratinglab.session import new_output_path
from ratinglab.sources import sinks
from ratinglab.sources.tables import businesses as read_businesses


def missing_id() -> F.Column:
    return F.col("business_id").isNull() | F.col("business_id").rlike(r"^\s*\z")


def clean_businesses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per business_id, every column copied unchanged; rows with a
    null or blank id go to quarantine. Nothing else is filtered."""
    clean = distinct_businesses(raw.where(~missing_id())).select(*BUSINESS_COLUMNS)
    quarantine = raw.where(missing_id()).select(*BUSINESS_COLUMNS)
    return clean, quarantine


def ingest_businesses_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> JobResult:
    """Read listings with the explicit schema, collapse repeated lines, write the clean table
    and the quarantine; the targets must not exist."""
    path = out_path or new_output_path(spark, "businesses_clean")
    clean, quarantine = clean_businesses(read_businesses(spark, tables_dir))
    sinks.sink_parquet(clean, f"{path}/businesses")
    sinks.sink_parquet(quarantine, f"{path}/quarantine")
    written = spark.read.parquet(f"{path}/businesses")
    return JobResult(written, path, report("ingest_businesses", path=path))


def ingest_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_businesses_job(spark, tables_dir).rows


INGEST_BUSINESSES_SQL = """
SELECT DISTINCT ON (business_id) business_id, name, address, city, state, postal_code, latitude, longitude,
       stars, review_count, is_open, categories, attributes
FROM businesses WHERE business_id IS NOT NULL AND NOT regexp_full_match(business_id, '\\s*')
"""
