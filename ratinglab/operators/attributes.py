"""Attribute entries to fixed-width feature arrays.

An eligible business's ``attributes`` array is exploded into entries ``(business_id, pos, entry)``
with their dictionary key, row key and encoded value (see ``ratinglab.functions.attributes``).
The dictionary holds the distinct dictionary keys; an entry is *matched* when its row key is a
dictionary key. The feature layout numbers the distinct matched keys in code-point order, and a
business's attribute features are, per slot, the sum of its matched entries' values (null counts
0, absent keys give 0).

The dictionary is numbered by a distributed sort. The layout is as long as every feature array, so it is
kept on the driver and sent out with the plan. Per-business sums are two hash aggregations, by slot and
then by business, that reuse the ``business_id`` partitioning of the de-duplication.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratinglab.functions.attributes import dict_key, encode_value, row_key
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.operators.ranking import global_rank


def attribute_entries(eligible: DataFrame, keep: tuple[str, ...] = ("business_id",)) -> DataFrame:
    """One row per non-null attribute entry: keep columns, pos, entry, dict_key, row_key, value."""
    exploded = eligible.select(*keep, F.posexplode("attributes").alias("pos", "entry"))
    return (exploded.where(F.col("entry").isNotNull())
            .withColumn("dict_key", dict_key("entry"))
            .withColumn("row_key", row_key("entry"))
            .withColumn("value", encode_value("entry")))


def keys_frame(spark: SparkSession, keys: list[str], index_name: str) -> DataFrame:
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField(index_name, T.IntegerType())])
    return spark.createDataFrame([(k, i) for i, k in enumerate(keys)], schema)


def attribute_dictionary(entries: DataFrame) -> DataFrame:
    """(key, idx): each distinct dictionary key and its 0-based position in code-point order."""
    keys = entries.select(F.col("dict_key").alias("key")).distinct()
    return global_rank(keys, [F.col("key")]).select("key", (F.col("rank") - 1).alias("idx"))


def indexed_entries(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Entries whose row key equals a dictionary key, with that key's index."""
    d = broadcast_if_small(dictionary)
    joined = entries.join(d, entries["row_key"] == d["key"], "inner")
    return joined.select(entries["business_id"], entries["pos"], entries["row_key"].alias("key"),
                         d["idx"], entries["value"])


@dataclass(frozen=True)
class FeatureLayout:
    """Slot order of the attribute features: ``keys[slot]`` is the attribute key of a slot."""

    keys: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.keys)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return keys_frame(spark, list(self.keys), "slot").select("slot", "key")

    def key_array(self):
        return F.array(*[F.lit(k) for k in self.keys]) if self.keys else F.array().cast("array<string>")

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the layout as a small JSON dataset next to the data it describes."""
        payload = json.dumps({"keys": list(self.keys)})
        spark.createDataFrame([(payload,)], "layout string").coalesce(1).write.mode("errorifexists").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureLayout":
        payload = spark.read.text(path).first()[0]
        return cls(tuple(json.loads(payload)["keys"]))


def feature_layout(entries: DataFrame) -> FeatureLayout:
    """Distinct row keys that are also dictionary keys, in code-point order.

    One job: the distinct row keys are semi-joined with the distinct dictionary keys.
    """
    dict_keys = entries.select(F.col("dict_key").alias("key")).distinct()
    row_keys = entries.select(F.col("row_key").alias("key")).distinct()
    matched = row_keys.join(dict_keys, "key", "left_semi")
    return FeatureLayout(tuple(r["key"] for r in matched.orderBy("key").collect()))


def with_slots(entries: DataFrame, layout: FeatureLayout, how: str = "inner") -> DataFrame:
    """Attach ``slot`` to entries whose row key is a layout key (``how='left'`` keeps the rest)."""
    lay = F.broadcast(layout.to_frame(entries.sparkSession).withColumnRenamed("key", "_layout_key"))
    joined = entries.join(lay, entries["row_key"] == lay["_layout_key"], how)
    return joined.drop("_layout_key")


def slot_arrays(slotted: DataFrame, layout: FeatureLayout, group_cols: list[str],
                name: str = "attr_values") -> DataFrame:
    """Per group, array<bigint> of per-slot sums of ``value`` (null values and absent slots are 0).

    Entries with a null slot (unmatched, kept by a left join) still give their group a row.
    """
    zero = F.lit(0).cast("long")
    sums = slotted.groupBy(*group_cols, "slot").agg(F.sum(F.coalesce(F.col("value"), F.lit(0)).cast("long")).alias("_sum"))
    by_slot = F.map_from_entries(F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "_sum"))))
    slots = F.sequence(F.lit(0), F.lit(layout.size - 1)) if layout.size else F.array().cast("array<int>")
    return sums.groupBy(*group_cols).agg(by_slot.alias("_sums")).select(
        *group_cols, F.transform(slots, lambda slot: F.coalesce(F.col("_sums")[slot], zero)).alias(name))


def long_slot_values(arrays: DataFrame, layout: FeatureLayout, keep: list[str],
                     name: str = "attr_values") -> DataFrame:
    """Unpivot slot arrays into one row per (group, key) with the slot's value."""
    exploded = arrays.select(*keep, F.posexplode(name).alias("_slot", "value"))
    return exploded.select(*keep, F.element_at(layout.key_array(), F.col("_slot") + 1).alias("key"), "value")


def key_profile(businesses: DataFrame) -> DataFrame:
    """Per dictionary key over all listings: businesses, entries, value sum and null values.

    Two-level aggregation: first per (key, business), then per key, so a key present in almost
    every listing is summed map-side instead of meeting in one task.
    """
    distinct = businesses.where(F.col("attributes").isNotNull()).dropDuplicates(["business_id"])
    entries = attribute_entries(distinct)
    per_business = entries.groupBy("dict_key", "business_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("s"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("nulls"),
    )
    return per_business.groupBy(F.col("dict_key").alias("key")).agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("n").cast("long").alias("n_entries"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("value_sum"),
        F.sum("nulls").cast("long").alias("n_null"),
    )
