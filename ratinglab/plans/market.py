"""Jobs that judge where and with what to open a business: rivals near by, markets, and what customers mention.

Each takes ``(spark, tables_dir)``. The SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.operators import attributes as attrs
from ratinglab.operators import features as feats
from ratinglab.operators import kinds, places
from ratinglab.operators import tips as tp
from ratinglab.operators.businesses import distinct_businesses
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.plans.business import all_states_features
from ratinglab.plans.common import JobResult, report
from ratinglab.plans.tips import ALL_NOUNS_SQL
from ratinglab.session import new_output_path
from ratinglab.sources import sinks
from ratinglab.sources.tables import businesses as read_businesses
from ratinglab.sources.tables import pos_lexicon, tips


def nearest_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest open listings within 10 km that share a category with a listing."""
    return places.nearest_rivals(read_businesses(spark, tables_dir))


def city_category_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, city and category as written: listings, open ones, mean stars, reviews and tips.

    Tips are counted per listing before categories multiply the rows, so a much-tipped listing is one row.
    A listing's reviews and tips count in full in each of its categories.
    """
    listings = distinct_businesses(read_businesses(spark, tables_dir).where(
        "state is not null and city is not null and categories is not null"))
    counts = tp.distinct_tips(tips(spark, tables_dir).select("tip_id", "business_id")).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"))
    each = (listings.select("business_id", "state", "city", "stars", "is_open", "review_count",
                            F.array_distinct("categories").alias("categories"))
            .join(counts, "business_id", "left")
            .withColumn("category", F.explode("categories")).where("category is not null"))
    return each.groupBy("state", "city", "category").agg(
        F.count(F.lit(1)).alias("n_listings"), F.sum((F.col("is_open") == 1).cast("long")).alias("n_open"),
        F.avg("stars").alias("mean_stars"), F.sum(F.col("review_count").cast("long")).alias("n_reviews"),
        F.coalesce(F.sum("tips"), F.lit(0)).cast("long").alias("n_tips"))


def noun_rating_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per noun of the tips: mean stars of the businesses whose tips mention it and of those whose don't.

    Judged are rated listings with at least one tip with text. A business counts once for each noun, however
    often its tips mention it. Only the number of judged businesses and their stars' sum reach the driver.
    """
    rated = distinct_businesses(read_businesses(spark, tables_dir)).where("stars is not null").select("business_id", "stars")
    written = tp.distinct_tips(tips(spark, tables_dir).where("text is not null").select("tip_id", "business_id", "text"))
    judged = rated.join(written.select("business_id").distinct(), "business_id", "left_semi")
    total = judged.agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")).first()
    mentioned = tp.tip_nouns(written, pos_lexicon(spark, tables_dir), keep=("business_id",)).select(
        "business_id", F.col("word").alias("term")).distinct()
    with_term = mentioned.join(broadcast_if_small(rated), "business_id").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("stars").alias("_stars"))
    without = F.lit(total["n"]) - F.col("n_with")
    mean_with = F.col("_stars") / F.col("n_with")
    mean_without = F.when(without > 0, (F.lit(total["stars"]) - F.col("_stars")) / without)
    return with_term.select("term", "n_with", mean_with.alias("mean_with"), without.cast("long").alias("n_without"),
                            mean_without.alias("mean_without"), (mean_with - mean_without).alias("lift"))


def listing_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(business_id, is_open, categories) of each listing; an empty list if it has none."""
    kept = F.filter("categories", lambda c: c.isNotNull())
    return distinct_businesses(read_businesses(spark, tables_dir)).select(
        "business_id", "is_open", F.coalesce(F.array_distinct(kept), F.array().cast("array<string>")).alias("categories"))


#: So many visits (a customer's to a listing in a month) are counted by category in one task.
VISITS_PER_TASK = 100_000


def category_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and month: tips, customers, the share of all tips, and that share against a year before.

    Tips are added up per listing, month and customer before categories multiply them, so a much-tipped
    listing is reduced before the shuffle. Customers are then dealt to tasks by month, so that a task sees all
    visits of its customers and holds a bounded number of them, however many a single listing has. Months are
    those of UTC, whatever the session's time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    written = tp.distinct_tips(tips(spark, tables_dir).select("tip_id", "business_id", "user_id", "created_at"))
    visits = (written.groupBy("business_id", "user_id", F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
              .join(broadcast_if_small(listing_categories(spark, tables_dir)), "business_id")
              .select("month", "user_id", "n", "categories").checkpoint())
    totals = visits.groupBy("month").agg(F.sum("n").alias("all_tips"), F.count(F.lit(1)).alias("visits")).checkpoint()
    first, last, size = totals.agg(F.min("month"), F.max("month"), F.sum("visits")).first()
    tasks = max(spark.sparkContext.defaultParallelism, (size or 0) // VISITS_PER_TASK + 1)
    counted = (visits.repartition(tasks, "month", "user_id").withColumn("category", F.explode("categories"))
               .groupBy("category", "month", "user_id").agg(F.sum("n").alias("n"))
               .groupBy("category", "month").agg(F.sum("n").alias("n_tips"), F.count(F.lit(1)).alias("n_customers")).checkpoint())
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    each = (counted.select("category").distinct().select("category", months.alias("month"))
            .join(counted, ["category", "month"], "left").join(F.broadcast(totals), "month", "left"))
    share = F.coalesce("n_tips", F.lit(0)) / F.col("all_tips")
    earlier = F.lag("share", 12).over(Window.partitionBy("category").orderBy("month"))
    return (each.withColumn("share", share).withColumn("earlier", earlier)
            .select("category", "month", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_tips", "n_customers")],
                    "share", F.when(F.col("earlier") > 0, F.col("share") / F.col("earlier")).alias("growth")))


SURVIVAL_YEARS = 4


def category_survival(spark: SparkSession, tables_dir: str, years: int = SURVIVAL_YEARS) -> DataFrame:
    """Per category and number of years, the share of its listings that stay open that long (Kaplan-Meier).

    A listing lives from its first tip to its last if it is closed, else to the latest tip of all. Listings are
    counted by category and age in days first, so later steps see at most one row for each day of age.
    """
    seen = tips(spark, tables_dir).groupBy("business_id").agg(
        F.min(F.unix_micros("created_at")).alias("born"), F.max(F.unix_micros("created_at")).alias("last")).checkpoint()
    now = seen.agg(F.max("last")).first()[0]
    closed = F.col("is_open") == 0
    age = F.floor((F.when(closed, F.col("last")).otherwise(F.lit(now)) - F.col("born")) / 86_400_000_000)
    ages = (seen.join(listing_categories(spark, tables_dir), "business_id")
            .select(F.explode("categories").alias("category"), age.alias("age"), closed.cast("long").alias("closed"))
            .groupBy("category", "age").agg(F.count(F.lit(1)).alias("n"), F.sum("closed").alias("closed")))
    as_old = Window.partitionBy("category").orderBy(F.desc("age"))
    each = ages.withColumn("stays", 1 - F.col("closed") / F.sum("n").over(as_old)).withColumn(
        "years", F.explode(F.sequence(F.lit(1), F.lit(years))))
    young = F.col("age") < 365 * F.col("years")
    watched = F.sum(F.when(young, 0).otherwise(F.col("n")))
    return each.groupBy("category", "years").agg(
        F.sum("n").alias("n_listings"), F.sum(F.when(young, F.col("closed")).otherwise(0)).alias("n_closed"),
        watched.alias("n_watched"),
        F.when(watched > 0, F.product(F.when(young, F.col("stays")).otherwise(1.0))).alias("share_open"))


TOP_CATEGORIES = 5


def kind_profile(sorted_rows: DataFrame, listings: DataFrame, layout: attrs.FeatureLayout) -> DataFrame:
    """Per kind: size, mean stars, the most common categories and the mean of each attribute slot."""
    slots = F.posexplode(F.slice("features", feats.CATEGORY_DIM + 1, max(1, layout.size)))
    means = (sorted_rows.select("kind", slots.alias("slot", "value")).groupBy("kind", "slot").agg(F.avg("value").alias("mean"))
             .groupBy("kind").agg(F.map_from_entries(F.transform(F.array_sort(F.collect_list(F.struct("slot", "mean"))), lambda s: F.struct(
                 F.get(layout.key_array(), s["slot"]), s["mean"]))).alias("attribute_means")))
    common = (sorted_rows.select("business_id", "kind").join(listings.select("business_id", F.explode(
        F.array_distinct("categories")).alias("category")), "business_id").where("category is not null")
              .groupBy("kind", "category").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("nth", F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("n"), "category")))
              .where(F.col("nth") <= TOP_CATEGORIES).groupBy("kind")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "category"))), lambda c: c["category"]).alias("categories")))
    sizes = sorted_rows.groupBy("kind").agg(F.count(F.lit(1)).alias("n_listings"), F.avg("label").alias("mean_stars"))
    return sizes.join(common, "kind", "left").join(means, "kind", "left")


def listing_kinds_job(spark: SparkSession, tables_dir: str, k: int = kinds.KINDS, out_path: str | None = None) -> JobResult:
    """Sort all states' labelled rows into ``k`` kinds by their features, the best rated first, and write the
    rows and a profile of each kind."""
    path = out_path or new_output_path(spark, "listing_kinds")
    features = all_states_features(spark, tables_dir, f"{path}/features")
    layout = attrs.FeatureLayout.load(spark, f"{path}/features/layout")
    centres = kinds.fit_kinds(features.rows, k)
    found = features.rows.withColumn("found", kinds.kind_column(centres))
    best_first = found.groupBy("found").agg(F.avg("label").alias("mean")).orderBy(F.desc("mean"), "found").collect()
    numbers = spark.createDataFrame([(r["found"], i + 1) for i, r in enumerate(best_first)], "found int, kind int")
    sinks.sink_parquet(found.join(F.broadcast(numbers), "found").select("business_id", "label", "kind", "features"), f"{path}/rows")
    written = spark.read.parquet(f"{path}/rows")
    sinks.sink_parquet(kind_profile(written, distinct_businesses(read_businesses(spark, tables_dir)), layout), f"{path}/profile")
    return JobResult(written.select("business_id", "label", "kind"), path, report("listing_kinds", kinds=len(best_first)))


def listing_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_kinds_job(spark, tables_dir).rows


# ---------------------------------------------------------------- DuckDB statements of the results

NEAREST_RIVALS_SQL = r"""
WITH places AS (
  SELECT DISTINCT ON (business_id) business_id, latitude AS lat, longitude AS lon, stars, is_open,
         list_filter(categories, lambda c: regexp_matches(c, '\S')) AS kinds
  FROM businesses WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.business_id, b.business_id AS rival_id, b.stars AS rival_stars,
         2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM places a JOIN places b ON a.business_id <> b.business_id AND b.is_open = 1 AND list_has_any(a.kinds, b.kinds)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY distance_km, rival_id) AS INTEGER) AS rank
  FROM pairs WHERE distance_km <= 10)
SELECT business_id, rank, rival_id, distance_km, rival_stars FROM ranked WHERE rank <= 5
"""

CITY_CATEGORY_MARKET_SQL = """
WITH listings AS (
  SELECT DISTINCT ON (business_id) * FROM businesses),
counted AS (
  SELECT business_id, count(DISTINCT tip_id) AS tips FROM tips GROUP BY 1),
markets AS (
  SELECT l.state, l.city, unnest(list_distinct(l.categories)) AS category, l.is_open, l.stars, l.review_count,
         coalesce(c.tips, 0) AS tips
  FROM listings l LEFT JOIN counted c USING (business_id)
  WHERE l.state IS NOT NULL AND l.city IS NOT NULL AND l.categories IS NOT NULL)
SELECT state, city, category, count(*) AS n_listings, count(*) FILTER (is_open = 1) AS n_open,
       avg(stars) AS mean_stars, CAST(sum(review_count) AS BIGINT) AS n_reviews, CAST(sum(tips) AS BIGINT) AS n_tips
FROM markets WHERE category IS NOT NULL GROUP BY 1, 2, 3
"""

NOUN_RATING_LIFT_SQL = ALL_NOUNS_SQL + """
judged AS (
  SELECT DISTINCT b.business_id, b.stars FROM businesses b JOIN tips t USING (business_id)
  WHERE b.stars IS NOT NULL AND t.text IS NOT NULL),
mentioned AS (
  SELECT DISTINCT n.word AS term, j.business_id, j.stars
  FROM nouns n JOIN (SELECT DISTINCT tip_id, business_id AS tipped FROM tips) t USING (tip_id)
  JOIN judged j ON j.business_id = t.tipped),
totals AS (SELECT count(*) AS n, sum(stars) AS s FROM judged),
terms AS (SELECT term, count(*) AS n_with, sum(stars) AS s FROM mentioned GROUP BY term)
SELECT term, n_with, terms.s / n_with AS mean_with, n - n_with AS n_without,
       (totals.s - terms.s) / nullif(n - n_with, 0) AS mean_without,
       terms.s / n_with - (totals.s - terms.s) / nullif(n - n_with, 0) AS lift
FROM terms, totals
"""

TIPPED_LISTINGS_SQL = """
WITH listings AS (
  SELECT DISTINCT ON (business_id) business_id, is_open,
         coalesce(list_distinct(list_filter(categories, lambda c: c IS NOT NULL)), []) AS categories
  FROM businesses),
written AS (SELECT DISTINCT tip_id, business_id, user_id, created_at FROM tips),
"""

CATEGORY_DEMAND_TREND_SQL = TIPPED_LISTINGS_SQL + """
counted AS (
  SELECT CAST(date_trunc('month', w.created_at AT TIME ZONE 'UTC') AS DATE) AS month, w.user_id, l.categories
  FROM written w JOIN listings l USING (business_id)),
totals AS (SELECT month, count(*) AS n FROM counted GROUP BY 1),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM totals),
each AS (SELECT month, user_id, unnest(categories) AS category FROM counted),
sums AS (SELECT category, month, count(*) AS n_tips, count(DISTINCT user_id) AS n_customers FROM each GROUP BY 1, 2),
filled AS (
  SELECT c.category, m.month, coalesce(s.n_tips, 0) AS n_tips, coalesce(s.n_customers, 0) AS n_customers,
         coalesce(s.n_tips, 0) / t.n AS share
  FROM (SELECT DISTINCT category FROM each) c CROSS JOIN months m
  LEFT JOIN sums s ON s.category = c.category AND s.month = m.month LEFT JOIN totals t ON t.month = m.month)
SELECT a.category, a.month, a.n_tips, a.n_customers, a.share, a.share / nullif(b.share, 0) AS growth
FROM filled a LEFT JOIN filled b ON b.category = a.category AND b.month = a.month - INTERVAL 12 MONTH
"""

CATEGORY_SURVIVAL_SQL = TIPPED_LISTINGS_SQL + """
spans AS (SELECT business_id, epoch_us(min(created_at)) AS born, epoch_us(max(created_at)) AS last FROM written GROUP BY 1),
lives AS (
  SELECT l.is_open = 0 AS closed, l.categories,
         (CASE WHEN l.is_open = 0 THEN s.last ELSE (SELECT max(last) FROM spans) END - s.born) // 86400000000 AS age
  FROM listings l JOIN spans s USING (business_id)),
each AS (SELECT unnest(categories) AS category, closed, age FROM lives),
steps AS (
  SELECT a.category, a.age, 1 - (SELECT count(*) FROM each b WHERE b.category = a.category AND b.age = a.age AND b.closed)
         / (SELECT count(*) FROM each b WHERE b.category = a.category AND b.age >= a.age) AS stays
  FROM (SELECT DISTINCT category, age FROM each WHERE closed) a),
counts AS (
  SELECT category, years, count(*) AS n_listings, count(*) FILTER (closed AND age < 365 * years) AS n_closed,
         count(*) FILTER (age >= 365 * years) AS n_watched
  FROM each, (SELECT unnest([1, 2, 3, 4]) AS years) GROUP BY 1, 2),
shares AS (
  SELECT c.category, c.years, product(s.stays) AS share
  FROM counts c JOIN steps s ON s.category = c.category AND s.age < 365 * c.years GROUP BY 1, 2)
SELECT category, CAST(years AS INTEGER) AS years, n_listings, n_closed, n_watched,
       CASE WHEN n_watched > 0 THEN coalesce(share, 1) END AS share_open
FROM counts LEFT JOIN shares USING (category, years)
"""
