"""Business listing jobs: region selection, attribute encoding and labelled feature rows.

Each public job takes ``(spark, tables_dir)`` plus parameters and returns a DataFrame. The SQL
constants state the same results for DuckDB over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.vectors import mean_hashed_vector
from ratinglab.operators import attributes as attrs
from ratinglab.operators import businesses as biz
from ratinglab.operators import features as feats
from ratinglab.operators import sampling
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.plans.common import JobResult, report
from ratinglab.session import new_output_path
from ratinglab.sources import sinks
from ratinglab.sources.tables import businesses as read_businesses

DEFAULT_STATE = biz.DEFAULT_STATE
TARGET_STATE = "AZ"
BUSINESS_GROUP = ["business_id", "stars", "categories"]


# ---------------------------------------------------------------- building blocks

def region_attribute_arrays(businesses: DataFrame, state: str | None = DEFAULT_STATE,
                            layout: attrs.FeatureLayout | None = None, eligible: DataFrame | None = None):
    """Per eligible business with at least one matched entry: id, stars, categories and
    ``attr_values`` (array<bigint>, one sum per layout slot). Returns (rows, layout).
    ``eligible`` may pass the region's eligible businesses when they are already computed."""
    eligible = eligible if eligible is not None else biz.eligible_businesses(businesses, state)
    entries = attrs.attribute_entries(eligible, keep=tuple(BUSINESS_GROUP))
    layout = layout if layout is not None else attrs.feature_layout(entries)
    arrays = attrs.slot_arrays(attrs.with_slots(entries, layout), layout, BUSINESS_GROUP)
    return arrays, layout


def fixed_feature_rows(arrays: DataFrame, keep_state: bool = False) -> DataFrame:
    """Labelled rows with fixed hashed category vectors: (business_id, [state,] label, features)."""
    cols = ["business_id"] + (["state"] if keep_state else [])
    return arrays.where(F.col("stars").isNotNull()).select(
        *cols,
        F.col("stars").alias("label"),
        feats.assemble(mean_hashed_vector("categories", feats.CATEGORY_DIM),
                       feats.as_doubles("attr_values")).alias("features"),
    )


def labelled_fixed_rows(businesses: DataFrame, state: str | None = DEFAULT_STATE):
    arrays, layout = region_attribute_arrays(businesses, state)
    return fixed_feature_rows(arrays), layout


# ---------------------------------------------------------------- jobs

def filter_region(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Businesses of one region by exact state code: (business_id, stars)."""
    return biz.filter_region(read_businesses(spark, tables_dir), state)


def filter_complete(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Region businesses with both lists present, and the lists' lengths."""
    return biz.filter_complete(read_businesses(spark, tables_dir), state)


def top_states(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The states with the most businesses."""
    return biz.top_states(read_businesses(spark, tables_dir), k)


def encoded_attributes(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Every attribute entry of the region's eligible businesses with its keys and encoded value."""
    eligible = biz.eligible_businesses(read_businesses(spark, tables_dir), state)
    return attrs.attribute_entries(eligible).select(
        "business_id", F.col("pos").cast("int").alias("pos"), "entry", "dict_key", "row_key", "value")


def attribute_dictionary(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Distinct dictionary keys of the region and their code-point-order index."""
    eligible = biz.eligible_businesses(read_businesses(spark, tables_dir), state)
    return attrs.attribute_dictionary(attrs.attribute_entries(eligible))


def attribute_entries_indexed(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Entries whose row key is a dictionary key, with the key's index."""
    eligible = biz.eligible_businesses(read_businesses(spark, tables_dir), state)
    entries = attrs.attribute_entries(eligible)
    dictionary = attrs.attribute_dictionary(entries)
    return attrs.indexed_entries(entries, dictionary).select(
        "business_id", F.col("pos").cast("int").alias("pos"), "key", "idx", "value")


def feature_layout(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """(slot, key): the attribute slot order fixed on the region."""
    eligible = biz.eligible_businesses(read_businesses(spark, tables_dir), state)
    return attrs.feature_layout(attrs.attribute_entries(eligible)).to_frame(spark)


def attribute_counts_long(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One row per region business and slot: stars and the slot's summed value (0 if absent)."""
    arrays, layout = region_attribute_arrays(read_businesses(spark, tables_dir), state)
    long = attrs.long_slot_values(arrays, layout, ["business_id", "stars"])
    return long.select("business_id", "key", "stars", F.col("value").cast("long").alias("value"))


def attribute_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribute key over all listings: businesses, entries, value sum and null values."""
    return attrs.key_profile(read_businesses(spark, tables_dir))


def apply_feature_layout(spark: SparkSession, tables_dir: str, layout_state: str = DEFAULT_STATE,
                         target_state: str = TARGET_STATE) -> DataFrame:
    """Encode another region's businesses with the slot layout fixed on the training region."""
    businesses = read_businesses(spark, tables_dir)
    layout_entries = attrs.attribute_entries(biz.eligible_businesses(businesses, layout_state))
    layout = attrs.feature_layout(layout_entries)
    return encode_with_layout(businesses, layout, target_state).select(
        "business_id", F.col("attr_values").alias("values"))


def encode_with_layout(businesses: DataFrame, layout: attrs.FeatureLayout, state: str | None,
                       group_cols: list[str] | None = None) -> DataFrame:
    """Every eligible business of ``state`` with its slot sums under a given layout; keys the
    layout lacks are ignored and businesses without matching entries get zeros."""
    group_cols = group_cols or ["business_id"]
    target = biz.eligible_businesses(businesses, state)
    exploded = target.select(*group_cols, F.posexplode_outer("attributes").alias("pos", "entry"))
    entries = exploded.select(*group_cols, "entry",
                              F.when(F.col("entry").isNotNull(), attrs.row_key("entry")).alias("row_key"),
                              attrs.encode_value("entry").alias("value"))
    slotted = attrs.with_slots(entries, layout, how="left")
    return attrs.slot_arrays(slotted, layout, group_cols)


def category_vectors_fixed(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Mean fixed hashed 20-slot vector of each eligible business's category list."""
    eligible = biz.eligible_businesses(read_businesses(spark, tables_dir), state)
    return eligible.select("business_id",
                           mean_hashed_vector("categories", feats.CATEGORY_DIM).alias("vector"))


def business_features_fixed(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Labelled rows: fixed hashed category vector, then the attribute slot sums."""
    rows, _ = labelled_fixed_rows(read_businesses(spark, tables_dir), state)
    return rows


def count_labelled_rows(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Number of labelled rows the region yields: eligible businesses with stars and at least
    one matched entry. Entries are not shuffled by their skewed keys while the key list is small."""
    eligible = biz.eligible_businesses(read_businesses(spark, tables_dir), state)
    entries = attrs.attribute_entries(eligible, keep=("business_id", "stars"))
    dict_keys = broadcast_if_small(entries.select(F.col("dict_key").alias("_key")).distinct())
    matched = entries.where(F.col("stars").isNotNull()).join(
        dict_keys, F.col("row_key") == F.col("_key"), "left_semi")
    return matched.select("business_id").distinct().agg(F.count(F.lit(1)).alias("n"))


FILES_PER_STATE = 16


def all_states_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> JobResult:
    """Fixed-vector labelled rows for every state with one shared layout, written partitioned
    by state. The exact state text is kept as a column, because partition folder names cannot
    tell null from empty text."""
    businesses = read_businesses(spark, tables_dir)
    eligible = biz.eligible_businesses(businesses, None)
    entries = attrs.attribute_entries(eligible, keep=("business_id", "stars", "categories", "state"))
    layout = attrs.feature_layout(entries)
    arrays = attrs.slot_arrays(attrs.with_slots(entries, layout), layout, BUSINESS_GROUP + ["state"])
    rows = fixed_feature_rows(arrays, keep_state=True)
    path = out_path or new_output_path(spark, "all_states_features")
    bucket = F.pmod(F.xxhash64("business_id"), F.lit(FILES_PER_STATE))
    dealt = rows.withColumn("state_dir", F.col("state")).repartition("state_dir", bucket)
    sinks.sink_parquet(dealt, f"{path}/rows", partition_by=["state_dir"])
    layout.save(spark, f"{path}/layout")
    written = spark.read.parquet(f"{path}/rows").select("business_id", "state", "label", "features")
    return JobResult(written, path, report("all_states_features", slots=layout.size))


def all_states_features_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_states_features(spark, tables_dir).rows


def index_categorical(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                      max_categories: int = feats.DEFAULT_MAX_CATEGORIES) -> DataFrame:
    """Category indices of the low-cardinality feature slots of the labelled rows."""
    rows, _ = labelled_fixed_rows(read_businesses(spark, tables_dir), state)
    return feats.categorical_slots(rows, "features", max_categories)


def train_test_split(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                     train_weight: float = sampling.DEFAULT_TRAIN_WEIGHT) -> DataFrame:
    rows, _ = labelled_fixed_rows(read_businesses(spark, tables_dir), state)
    return sampling.train_test_split(rows, "business_id", train_weight).select("business_id", "part")


def holdout_split(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                  n_test: int = sampling.DEFAULT_N_TEST) -> DataFrame:
    rows, _ = labelled_fixed_rows(read_businesses(spark, tables_dir), state)
    return sampling.holdout_split(rows, "business_id", n_test).select("business_id", "part")


def export_features(rows: DataFrame, path: str) -> DataFrame:
    """Write labelled rows as a headerless feature file and a matching label file.

    Each line starts with the business id, so the two files pair by id and never by position.
    """
    lines = rows.select(
        "business_id",
        sinks.csv_line("business_id", "features").alias("features_line"),
        F.concat_ws(",", F.col("business_id"), sinks.number_text("label")).alias("label_line"),
    )
    sinks.sink_lines(lines, "features_line", f"{path}/features")
    sinks.sink_lines(lines, "label_line", f"{path}/labels")
    return lines


def feature_export(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    rows, _ = labelled_fixed_rows(read_businesses(spark, tables_dir), state)
    path = new_output_path(spark, "feature_export")
    export_features(rows, path)
    features = spark.read.text(f"{path}/features").select(F.col("value").alias("features_line"))
    labels = spark.read.text(f"{path}/labels").select(F.col("value").alias("label_line"))
    f_id = features.withColumn("business_id", F.substring_index("features_line", ",", 1))
    l_id = labels.withColumn("business_id", F.substring_index("label_line", ",", 1))
    return f_id.join(l_id, "business_id").select("business_id", "features_line", "label_line")


def attribute_rating_lift(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Per attribute key and encoded value in the region: how many rated listings have it, their
    mean stars, the mean stars of the rated listings without it, and the difference (lift).

    A listing counts once per (key, value) however often the entry repeats. The two region
    totals reach the driver; everything else is one distributed aggregation.
    """
    eligible = biz.eligible_businesses(read_businesses(spark, tables_dir), state).where(F.col("stars").isNotNull())
    totals = eligible.agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")).first()
    n_all, s_all = int(totals["n"]), float(totals["s"] or 0.0)
    entries = attrs.attribute_entries(eligible, keep=("business_id", "stars"))
    per_listing = entries.where(F.col("value").isNotNull()).select(
        "business_id", "stars", F.col("row_key").alias("key"), "value").distinct()
    grouped = per_listing.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("stars").alias("_s"))
    n_without = F.lit(n_all) - F.col("n_with")
    mean_with = F.col("_s") / F.col("n_with")
    mean_without = F.when(n_without > 0, (F.lit(s_all) - F.col("_s")) / n_without)
    return grouped.select("key", "value", F.col("n_with").cast("long").alias("n_with"),
                          mean_with.alias("mean_with"), mean_without.alias("mean_without"),
                          (mean_with - mean_without).alias("lift"))


def state_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state as written (null is its own group): listings, rated listings, their mean stars,
    and the share of listings with both a category and an attribute list - the figures for
    choosing a training region and target regions. One aggregation, summed map-side."""
    distinct = biz.distinct_businesses(read_businesses(spark, tables_dir).select(
        "business_id", "state", "stars", "categories", "attributes"))
    complete = F.when(biz.complete_filter(), F.lit(1.0)).otherwise(F.lit(0.0))
    return distinct.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count("stars").alias("n_rated"),
        F.avg("stars").alias("mean_stars"),
        F.avg(complete).alias("share_complete"),
    )


# ---------------------------------------------------------------- DuckDB statements of the results

ELIGIBLE_PA_SQL = """
eligible AS (
  SELECT DISTINCT ON (business_id) business_id, state, stars, categories, attributes
  FROM businesses
  WHERE state = 'PA' AND categories IS NOT NULL AND attributes IS NOT NULL),
"""

ENTRIES_SQL = """
raw_entries AS (
  SELECT business_id, stars, unnest(range(len(attributes))) AS pos, unnest(attributes) AS entry
  FROM eligible),
entries AS (
  SELECT business_id, stars, CAST(pos AS INTEGER) AS pos, entry,
         split_part(entry, ':', 1) AS dict_key,
         split_part(entry, ': ', 1) AS row_key,
         CASE WHEN contains(entry, 'True') THEN 1
              WHEN contains(entry, 'False') OR contains(entry, 'none') THEN 0
              WHEN contains(entry, 'RestaurantsPriceRange') THEN
                   CASE WHEN regexp_matches(right(entry, 1), '^[0-9]$') THEN CAST(right(entry, 1) AS INTEGER) END
              ELSE 1 END AS value
  FROM raw_entries WHERE entry IS NOT NULL),
dictionary AS (
  SELECT dict_key AS key, CAST(row_number() OVER (ORDER BY dict_key) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT dict_key FROM entries)),
matched AS (
  SELECT e.*, d.idx FROM entries e JOIN dictionary d ON e.row_key = d.key),
layout AS (
  SELECT key, CAST(row_number() OVER (ORDER BY key) - 1 AS INTEGER) AS slot
  FROM (SELECT DISTINCT row_key AS key FROM matched)),
counts_long AS (
  SELECT b.business_id, l.key, b.stars, CAST(coalesce(s.value, 0) AS BIGINT) AS value
  FROM (SELECT DISTINCT business_id, stars FROM matched) b
  CROSS JOIN layout l
  LEFT JOIN (SELECT business_id, row_key AS key, sum(coalesce(value, 0)) AS value
             FROM matched GROUP BY 1, 2) s
         ON s.business_id = b.business_id AND s.key = l.key),
"""

HASHED_CATEGORY_VECTORS_SQL = """
slots20 AS (SELECT range AS j FROM range(20)),
category_words AS (SELECT business_id, unnest(categories) AS w FROM eligible),
word_slot_means AS (
  SELECT business_id, j,
         avg((CAST(('0x' || substr(md5('12345:' || w || ':' || CAST(j AS VARCHAR)), 1, 8)) AS BIGINT)
              % 2049 - 1024) / 1024.0) AS v
  FROM category_words, slots20 GROUP BY 1, 2),
category_vectors AS (
  SELECT e.business_id, list(coalesce(m.v, 0.0) ORDER BY s.j) AS vector
  FROM eligible e CROSS JOIN slots20 s
  LEFT JOIN word_slot_means m ON m.business_id = e.business_id AND m.j = s.j
  GROUP BY 1),
fixed_rows AS (
  SELECT a.business_id, a.stars AS label, list_concat(c.vector, a.vals) AS features
  FROM (SELECT business_id, stars, list(CAST(value AS DOUBLE) ORDER BY key) AS vals
        FROM counts_long GROUP BY 1, 2) a
  JOIN category_vectors c USING (business_id)
  WHERE a.stars IS NOT NULL),
"""

FIXED_ROWS_PREFIX_SQL = "WITH " + ELIGIBLE_PA_SQL + ENTRIES_SQL + HASHED_CATEGORY_VECTORS_SQL + \
    "done AS (SELECT 1)\n"

REGION_BUSINESSES_SQL = "SELECT DISTINCT business_id, stars FROM businesses WHERE state = 'PA'"

COMPLETE_REGION_BUSINESSES_SQL = """
SELECT DISTINCT business_id, CAST(len(categories) AS INTEGER) AS n_categories,
       CAST(len(attributes) AS INTEGER) AS n_attributes
FROM businesses WHERE state = 'PA' AND categories IS NOT NULL AND attributes IS NOT NULL
"""

TOP_STATE_SQL = """
SELECT state, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT state, count(DISTINCT business_id) AS n,
         row_number() OVER (ORDER BY count(DISTINCT business_id) DESC, state) AS rnk
  FROM businesses WHERE state IS NOT NULL GROUP BY state)
WHERE rnk <= 1
"""

ENCODED_ATTRIBUTES_SQL = "WITH " + ELIGIBLE_PA_SQL + ENTRIES_SQL + """done AS (SELECT 1)
SELECT business_id, pos, entry, dict_key, row_key, value FROM entries"""

ATTRIBUTE_DICTIONARY_SQL = "WITH " + ELIGIBLE_PA_SQL + ENTRIES_SQL + """done AS (SELECT 1)
SELECT key, idx FROM dictionary"""

INDEXED_ENTRIES_SQL = "WITH " + ELIGIBLE_PA_SQL + ENTRIES_SQL + """done AS (SELECT 1)
SELECT business_id, pos, row_key AS key, idx, value FROM matched"""

FEATURE_LAYOUT_SQL = "WITH " + ELIGIBLE_PA_SQL + ENTRIES_SQL + """done AS (SELECT 1)
SELECT slot, key FROM layout"""

ATTRIBUTE_COUNTS_LONG_SQL = "WITH " + ELIGIBLE_PA_SQL + ENTRIES_SQL + """done AS (SELECT 1)
SELECT business_id, key, stars, value FROM counts_long"""

ATTRIBUTE_KEY_PROFILE_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) business_id, attributes FROM businesses
           WHERE attributes IS NOT NULL),
raw AS (SELECT business_id, unnest(attributes) AS entry FROM b),
e AS (SELECT business_id, split_part(entry, ':', 1) AS key,
             CASE WHEN contains(entry, 'True') THEN 1
                  WHEN contains(entry, 'False') OR contains(entry, 'none') THEN 0
                  WHEN contains(entry, 'RestaurantsPriceRange') THEN
                       CASE WHEN regexp_matches(right(entry, 1), '^[0-9]$') THEN CAST(right(entry, 1) AS INTEGER) END
                  ELSE 1 END AS value
      FROM raw WHERE entry IS NOT NULL)
SELECT key, count(DISTINCT business_id) AS n_businesses, count(*) AS n_entries,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS value_sum,
       CAST(count(*) - count(value) AS BIGINT) AS n_null
FROM e GROUP BY key
"""

APPLY_LAYOUT_SQL = "WITH " + ELIGIBLE_PA_SQL + ENTRIES_SQL + """
target AS (
  SELECT DISTINCT ON (business_id) business_id, attributes FROM businesses
  WHERE state = 'AZ' AND categories IS NOT NULL AND attributes IS NOT NULL),
target_entries AS (
  SELECT business_id, split_part(entry, ': ', 1) AS key,
         CASE WHEN contains(entry, 'True') THEN 1
              WHEN contains(entry, 'False') OR contains(entry, 'none') THEN 0
              WHEN contains(entry, 'RestaurantsPriceRange') THEN
                   CASE WHEN regexp_matches(right(entry, 1), '^[0-9]$') THEN CAST(right(entry, 1) AS INTEGER) END
              ELSE 1 END AS value
  FROM (SELECT business_id, unnest(attributes) AS entry FROM target) WHERE entry IS NOT NULL),
sums AS (SELECT business_id, key, sum(coalesce(value, 0)) AS v FROM target_entries GROUP BY 1, 2)
SELECT t.business_id, list(CAST(coalesce(s.v, 0) AS BIGINT) ORDER BY l.slot) AS values
FROM target t CROSS JOIN layout l
LEFT JOIN sums s ON s.business_id = t.business_id AND s.key = l.key
GROUP BY t.business_id
"""

CATEGORY_VECTORS_FIXED_SQL = FIXED_ROWS_PREFIX_SQL + "SELECT business_id, vector FROM category_vectors"

BUSINESS_FEATURES_FIXED_SQL = FIXED_ROWS_PREFIX_SQL + "SELECT business_id, label, features FROM fixed_rows"

COUNT_LABELLED_ROWS_SQL = FIXED_ROWS_PREFIX_SQL + "SELECT count(*) AS n FROM fixed_rows"

TRAIN_TEST_SPLIT_SQL = FIXED_ROWS_PREFIX_SQL + """
SELECT business_id,
       CASE WHEN CAST(('0x' || substr(md5('12345:' || business_id), 1, 8)) AS BIGINT) < 0.7 * 4294967296
            THEN 'train' ELSE 'test' END AS part
FROM fixed_rows"""

HOLDOUT_SPLIT_SQL = FIXED_ROWS_PREFIX_SQL + """
SELECT business_id, CASE WHEN rn <= 680 THEN 'test' ELSE 'train' END AS part FROM (
  SELECT business_id, row_number() OVER (
           ORDER BY CAST(('0x' || substr(md5('12345:' || business_id), 1, 8)) AS BIGINT), business_id) AS rn
  FROM fixed_rows)"""

INDEX_CATEGORICAL_SQL = FIXED_ROWS_PREFIX_SQL + """,
pairs AS (SELECT DISTINCT CAST(slot AS INTEGER) AS slot, value FROM (
  SELECT unnest(range(len(features))) AS slot, unnest(features) AS value FROM fixed_rows)),
small AS (SELECT slot FROM pairs GROUP BY slot HAVING count(*) <= 40)
SELECT slot, value,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY CASE WHEN value = 0.0 THEN 0 ELSE 1 END, value) - 1
            AS INTEGER) AS index
FROM pairs WHERE slot IN (SELECT slot FROM small)"""

ELIGIBLE_ALL_SQL = ELIGIBLE_PA_SQL.replace("state = 'PA' AND ", "")

ALL_STATES_FEATURES_FIXED_SQL = "WITH " + ELIGIBLE_ALL_SQL + ENTRIES_SQL + HASHED_CATEGORY_VECTORS_SQL + """done AS (SELECT 1)
SELECT f.business_id, e.state, f.label, f.features FROM fixed_rows f JOIN eligible e USING (business_id)"""

ATTRIBUTE_RATING_LIFT_SQL = "WITH " + ELIGIBLE_PA_SQL + """
rated AS (SELECT * FROM eligible WHERE stars IS NOT NULL),
totals AS (SELECT count(*) AS n, sum(stars) AS s FROM rated),
listing_values AS (
  SELECT DISTINCT business_id, stars, split_part(entry, ': ', 1) AS key,
         CASE WHEN contains(entry, 'True') THEN 1
              WHEN contains(entry, 'False') OR contains(entry, 'none') THEN 0
              WHEN contains(entry, 'RestaurantsPriceRange') THEN
                   CASE WHEN regexp_matches(right(entry, 1), '^[0-9]$') THEN CAST(right(entry, 1) AS INTEGER) END
              ELSE 1 END AS value
  FROM (SELECT business_id, stars, unnest(attributes) AS entry FROM rated) WHERE entry IS NOT NULL),
grouped AS (SELECT key, value, count(*) AS n_with, sum(stars) AS s FROM listing_values
            WHERE value IS NOT NULL GROUP BY key, value)
SELECT g.key, g.value, g.n_with, g.s / g.n_with AS mean_with,
       CASE WHEN t.n - g.n_with > 0 THEN (t.s - g.s) / (t.n - g.n_with) END AS mean_without,
       g.s / g.n_with - CASE WHEN t.n - g.n_with > 0 THEN (t.s - g.s) / (t.n - g.n_with) END AS lift
FROM grouped g, totals t"""

STATE_RATING_SUMMARY_SQL = """
SELECT state, count(*) AS n_listings, count(stars) AS n_rated, avg(stars) AS mean_stars,
       avg(CASE WHEN categories IS NOT NULL AND attributes IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_complete
FROM (SELECT DISTINCT ON (business_id) * FROM businesses)
GROUP BY state"""
