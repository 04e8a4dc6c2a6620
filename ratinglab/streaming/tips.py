"""Continuous tip ingestion and running noun counts with Structured Streaming.

Tips arrive as Parquet files in a landing folder, in arrival order. Both jobs keep their
progress and state in a checkpoint folder, so they can be stopped after any micro-batch and
restarted without losing or repeating a tip:

* ``start_tip_ingest`` appends each new tip once to a Parquet table. Re-deliveries are exact
  copies, possibly much later, so de-duplication keeps the seen ``tip_id`` values in the state
  store (RocksDB by default, which spills to local disk and checkpoints to the shared folder).
  The file sink commits each micro-batch atomically through its metadata log.
* ``start_noun_counts`` keeps per-noun counts of one region's tips. The region filter is a
  stream-static semi-join, tips are de-duplicated the same way, and the counts are a streaming
  aggregation whose full result is written per micro-batch to ``batch=<id>`` (a retried batch
  rewrites its own folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratinglab.operators.businesses import region_business_ids
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.operators.tips import MAX_ID_SET_ROWS, tip_nouns
from ratinglab.schemas import TIP_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def tip_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def deduplicated(stream: DataFrame, arrival_delay: str | None = None) -> DataFrame:
    """One row per tip_id. By default every seen id stays in state, which is exact however late
    a copy arrives. ``arrival_delay`` (for example ``"2 days"``) bounds the state instead, using
    ``ingested_at`` as event time; it is exact only when a tip's copies arrive within that delay
    of each other and no new tip arrives later than the delay behind the newest one."""
    if arrival_delay is None:
        return stream.dropDuplicates(["tip_id"])
    return stream.withWatermark("ingested_at", arrival_delay).dropDuplicatesWithinWatermark(["tip_id"])


def start_tip_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     arrival_delay: str | None = None) -> StreamingQuery:
    """Append every new tip once to the Parquet table at ``table_path``."""
    use_rocksdb_state(spark)
    deduped = deduplicated(tip_stream(spark, source_dir, max_files_per_trigger), arrival_delay)
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshot_writer(counts_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id:012d}")
    return write


def start_noun_counts(spark: SparkSession, source_dir: str, businesses: DataFrame, lexicon: DataFrame,
                      counts_path: str, checkpoint_path: str, state: str = "PA",
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      arrival_delay: str | None = None) -> StreamingQuery:
    """Running (term, n) counts of the nouns of ``state``'s tips."""
    use_rocksdb_state(spark)
    ids = broadcast_if_small(region_business_ids(businesses, state), MAX_ID_SET_ROWS)
    region = tip_stream(spark, source_dir, max_files_per_trigger).join(ids, "business_id", "left_semi")
    deduped = deduplicated(region, arrival_delay)
    nouns = tip_nouns(deduped.select("tip_id", "text"), lexicon)
    counts = nouns.groupBy(F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(counts_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts written by the most recent micro-batch."""
    snapshots = spark.read.parquet(counts_path)
    last = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == last).select("term", F.col("n").cast("long").alias("n"))
