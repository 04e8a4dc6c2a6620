"""Record sharding over a fixed number of virtual slots.

A record's id hashes to one of a few thousand slots for good. Bytes are added up per slot, and a small
versioned map says which shard holds each slot. Rebalancing edits the map: records move only with the
slots that change shard. The map has one row per slot whatever the size of the corpus.

Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.session import new_output_path, shared_dir
from ratinglab.sources.sinks import sink_parquet

SLOTS = 4096


def slot_of(key: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot_col: str, size_col: str, slots: int = SLOTS) -> DataFrame:
    """(virtual_slot, bytes, records) of every slot, empty ones included."""
    found = records.groupBy(F.col(slot_col).alias("virtual_slot")).agg(
        F.sum(size_col).alias("bytes"), F.count(F.lit(1)).alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(found, "virtual_slot", "left").fillna(0, ["bytes", "records"])


def _deal(slots: Column, held: Column) -> Column:
    """Give each of ``slots`` (bytes, virtual_slot) in turn to the shard with the fewest bytes.

    ``held`` has the bytes each shard holds already. The fold runs over one row that has all slots.
    """
    start = F.struct(held.alias("held"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("dealt"))

    def give(state: Column, slot: Column) -> Column:
        least = (F.array_position(state["held"], F.array_min(state["held"])) - 1).cast("int")
        return F.struct(
            F.transform(state["held"], lambda b, i: F.when(i == least, b + slot["bytes"]).otherwise(b)).alias("held"),
            F.concat(state["dealt"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                      least.alias("shard")))).alias("dealt"))

    return F.aggregate(slots, start, give, lambda state: state["dealt"])


def first_map(loads: DataFrame, shards: int) -> DataFrame:
    """(virtual_slot, shard, version 1): slots dealt by falling bytes, each to the lightest shard."""
    slots = F.reverse(F.array_sort(F.collect_list(F.struct("bytes", "virtual_slot"))))
    none = F.array_repeat(F.lit(0).cast("long"), shards)
    return (loads.agg(slots.alias("slots")).select(F.inline(_deal(F.col("slots"), none)))
            .withColumn("version", F.lit(1)))


def rebalanced_map(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of a map for new loads or another number of shards.

    Each shard keeps its smallest slots as long as they fit into an equal share of all bytes; only the
    others, and those of shards that no longer exist, are dealt anew to the lightest shards.
    """
    held = slot_map.join(loads, "virtual_slot")
    by_size = Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    judged = held.withColumn("stays", (F.sum("bytes").over(by_size) <= share) & (F.col("shard") < shards))
    slot = F.struct("bytes", "virtual_slot")
    kept = F.collect_list(F.when(F.col("stays"), F.struct("virtual_slot", "shard")))
    weights = F.collect_list(F.when(F.col("stays"), F.struct("shard", "bytes")))
    row = judged.agg(F.reverse(F.array_sort(F.collect_list(F.when(~F.col("stays"), slot)))).alias("moving"),
                     kept.alias("kept"), weights.alias("weights"), F.max("version").alias("version"))
    loaded = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("weights", lambda w: w["shard"] == s), F.lit(0).cast("long"), lambda total, w: total + w["bytes"]))
    return (row.select(F.explode(F.concat("kept", _deal(F.col("moving"), loaded))).alias("entry"),
                       (F.col("version") + 1).alias("version"))
            .select("entry.virtual_slot", "entry.shard", "version"))


def save_map(slot_map: DataFrame, path: str) -> str:
    """Write one version of a map below ``path``; a version that exists is an error."""
    version = slot_map.agg(F.max("version")).first()[0]
    return sink_parquet(slot_map.coalesce(1), f"{path.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``records`` (with ``virtual_slot``) with ``shard`` and ``place``, their gapless position in it.

    Records are numbered within their virtual slot, which holds a small share of the table, and start
    where the earlier slots of the shard end.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("records"))
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("records")
    starts = slot_map.join(counts, "virtual_slot").select("virtual_slot", "shard", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (records.withColumn("within", within).join(F.broadcast(starts), "virtual_slot")
            .withColumn("place", F.col("start") + F.col("within") - 1).drop("start", "within"))


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = SLOTS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, virtual_slot, shard, place) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty. Shards hold nearly equal
    bytes unless one slot holds more than a shard's share. Rows repeating an id lie in the same slot.
    Version 1 of the slot map is saved below the shared folder, and the records are placed by what was saved.
    Other columns are not read; no rows give no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"),
                          slot_of(id_col, slots).alias("virtual_slot")).checkpoint()
    path = new_output_path(spark, "slot-map")
    save_map(first_map(slot_loads(records, "virtual_slot", "size", slots), shards).checkpoint(), path)
    return place_records(records, load_map(spark, path, 1), [id_col, "text_crc32", "size"]).select(
        id_col, "size", "text_crc32", "virtual_slot", "shard", "place")
