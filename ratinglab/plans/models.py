"""Learned features and forest jobs.

* ``business_features``: learned category embedding (20 slots) + attribute slot sums, saved with
  the slot layout and the embedding so new data is encoded the same way.
* ``tip_features``: vectors learned from the region's vocabulary tokens (30 slots), one mean vector per
  business.
* ``forest_regression`` and friends: a random forest on those rows, scored on a hash split, its
  nodes as a table, an indexed variant, scoring another region, and ranking combinations of
  category and attribute.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.attributes import encode_value, row_key
from ratinglab.operators import attributes as attrs
from ratinglab.operators import businesses as biz
from ratinglab.operators import features as feats
from ratinglab.operators import forest as rf
from ratinglab.operators import forest_advice as advice
from ratinglab.operators import sampling
from ratinglab.operators import tips as tp
from ratinglab.operators.context_vectors import embed_lists, fit_context_vectors
from ratinglab.operators.ranking import global_rank
from ratinglab.plans import business as bplans
from ratinglab.plans import tips as tplans
from ratinglab.plans.common import JobResult, report
from ratinglab.session import new_output_path, shared_dir
from ratinglab.sources import sinks
from ratinglab.sources.tables import businesses as read_businesses

SEED = 12345
DEFAULT_STATE = biz.DEFAULT_STATE
TARGET_STATE = "AZ"
PRIOR_LISTINGS = 10.0


# ---------------------------------------------------------------- business features

def learned_feature_rows(businesses: DataFrame, state: str | None = DEFAULT_STATE):
    """(rows, category vectors, layout): labelled rows with a learned category embedding.

    The embedding is trained on the category lists of every eligible business, including those
    later dropped for missing stars or attributes, so all of the region's vocabulary is known.
    """
    shared_dir(businesses.sparkSession)
    eligible = biz.eligible_businesses(businesses, state).checkpoint(eager=True)
    vectors = fit_context_vectors(eligible, "categories", feats.CATEGORY_DIM)
    arrays, layout = bplans.region_attribute_arrays(businesses, state, eligible=eligible)
    labelled = embed_lists(arrays.where(F.col("stars").isNotNull()), "categories", vectors, feats.CATEGORY_DIM,
                           "_category_vector")
    rows = labelled.select("business_id", F.col("stars").alias("label"),
                           feats.assemble(F.col("_category_vector"), feats.as_doubles("attr_values")).alias("features"))
    return rows, vectors, layout


@dataclass
class FeatureSet:
    """A saved feature table with what is needed to encode new rows the same way."""

    path: str
    rows: DataFrame
    layout: attrs.FeatureLayout
    embedding: DataFrame


def business_features_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                          out_path: str | None = None) -> JobResult:
    """Write the region's labelled rows as Parquet (failing if the target exists), with the slot
    layout and the embedding beside them; report the row count."""
    path = out_path or new_output_path(spark, "business_features")
    rows, vectors, layout = learned_feature_rows(read_businesses(spark, tables_dir), state)
    sinks.sink_parquet(rows, f"{path}/rows")
    layout.save(spark, f"{path}/layout")
    sinks.sink_parquet(vectors, f"{path}/embedding")
    written = spark.read.parquet(f"{path}/rows")
    return JobResult(written, path, report("business_features", rows=written.count(), slots=layout.size))


def load_feature_set(spark: SparkSession, path: str) -> FeatureSet:
    return FeatureSet(path, spark.read.parquet(f"{path}/rows"),
                      attrs.FeatureLayout.load(spark, f"{path}/layout"),
                      spark.read.parquet(f"{path}/embedding"))


def business_features(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return business_features_job(spark, tables_dir, state).rows


def category_embeddings(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """A 20-slot vector for every category string of the region's eligible businesses."""
    eligible = biz.eligible_businesses(read_businesses(spark, tables_dir), state)
    return fit_context_vectors(eligible, "categories", feats.CATEGORY_DIM)


# ---------------------------------------------------------------- tip features

def tip_features_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                     out_path: str | None = None) -> JobResult:
    """Learn 30-slot noun vectors from the region's tips and write each business's mean vector. A
    business's tokens are one sentence, cut every 1000 tokens."""
    path = out_path or new_output_path(spark, "tip_features")
    tokens = tplans.region_vocabulary_tokens(spark, tables_dir, state).persist()
    try:
        words = fit_context_vectors(tp.token_pieces(tokens), "tokens", feats.TIP_DIM)
        vectors = tp.mean_token_vectors(tp.token_counts(tokens), words.withColumnRenamed("word", "token"), feats.TIP_DIM)
        sinks.sink_parquet(vectors.select("business_id", "vector"), f"{path}/vectors")
        sinks.sink_parquet(words, f"{path}/embedding")
    finally:
        tokens.unpersist()
    written = spark.read.parquet(f"{path}/vectors")
    return JobResult(written, path, report("tip_features", rows=written.count()))


def tip_features(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return tip_features_job(spark, tables_dir, state).rows


def combined_features(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Learned business rows extended with the learned tip vector (zeros when none)."""
    rows = business_features_job(spark, tables_dir, state).rows
    vectors = tip_features_job(spark, tables_dir, state).rows
    return feats.extend_features(rows, vectors, "vector", feats.TIP_DIM)


# ---------------------------------------------------------------- forests

def split_rows(rows: DataFrame):
    parted = sampling.train_test_split(rows, "business_id")
    return parted.where(F.col("part") == "train").drop("part"), parted.where(F.col("part") == "test").drop("part")


def rmse_of(predictions: DataFrame) -> float:
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]


def forest_regression_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE, seed: int = SEED,
                          out_path: str | None = None) -> JobResult:
    """Fit the forest on the train share, predict the test share; write the predictions as one
    CSV with header ``prediction,label``, the model and its printed trees; report test RMSE."""
    path = out_path or new_output_path(spark, "forest_regression")
    features = business_features_job(spark, tables_dir, state, f"{path}/features")
    train, test = split_rows(features.rows)
    model = rf.fit_forest(train, seed)
    model.save(f"{path}/model")
    predictions = rf.predict_forest(model, test)
    sinks.sink_parquet(predictions, f"{path}/predictions")
    written = spark.read.parquet(f"{path}/predictions")
    sinks.sink_csv(written.select("prediction", "label"), f"{path}/predictions_csv", header=True, single_file=True)
    trees = model.toDebugString
    spark.createDataFrame([(trees,)], "trees string").coalesce(1).write.text(f"{path}/trees")
    return JobResult(written, path, report("forest_regression", rmse=rmse_of(written), trees=model.getNumTrees))


def forest_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_regression_job(spark, tables_dir).rows


def forest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the forest fitted by ``forest_regression``, as rows."""
    result = forest_regression_job(spark, tables_dir)
    return rf.node_table(f"{result.path}/model", spark)


def forest_feature_importance(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                              seed: int = SEED) -> DataFrame:
    """Importance of every feature slot in the forest of ``forest_regression``, named by what the
    slot encodes (a category-embedding dimension or an attribute key), ranked."""
    result = forest_regression_job(spark, tables_dir, state, seed)
    model = RandomForestRegressionModel.load(f"{result.path}/model")
    layout = attrs.FeatureLayout.load(spark, f"{result.path}/features/layout")
    names = [f"category_{j}" for j in range(feats.CATEGORY_DIM)] + [f"attribute:{k}" for k in layout.keys]
    weights = model.featureImportances.toArray().tolist()
    order = sorted(range(len(weights)), key=lambda i: (-weights[i], i))
    rows = [(i, names[i], float(weights[i]), rank + 1) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "slot int, feature string, importance double, rank int")


def forest_cross_validation(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                            seed: int = SEED, folds: int = 5) -> DataFrame:
    """Test RMSE of the forest over ``folds`` folds cut by the seeded id hash (fold = h(id) mod
    folds): its mean and spread, a steadier error figure than one 30% split. Each fold's forest
    is an ordinary distributed fit (MLlib ``CrossValidator`` with a fold column)."""
    rows = business_features_job(spark, tables_dir, state).rows
    staged = rf.with_vector(rf.canonical_order(rows)).withColumn(
        "fold", (sampling.hash_of("business_id") % folds).cast("int"))
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    cv = CrossValidator(estimator=rf.regressor(seed=seed), estimatorParamMaps=ParamGridBuilder().build(),
                        evaluator=evaluator, numFolds=folds, foldCol="fold", seed=seed)
    model = cv.fit(staged)
    return spark.createDataFrame([(folds, float(model.avgMetrics[0]), float(model.stdMetrics[0]))],
                                 "folds int, rmse_mean double, rmse_std double")


def forest_indexed_regression(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                              seed: int = SEED, max_categories: int = 40) -> DataFrame:
    """The forest on features whose low-cardinality slots are indexed as categories; the
    indexer sees train rows only and gives unseen test values an extra index."""
    path = new_output_path(spark, "forest_indexed_regression")
    features = business_features_job(spark, tables_dir, state, f"{path}/features")
    train, test = split_rows(features.rows)
    model = rf.fit_indexed_forest(train, max_categories, seed)
    predictions = model.transform(rf.with_vector(test)).select("business_id", "label", "prediction")
    sinks.sink_parquet(predictions, f"{path}/predictions")
    written = spark.read.parquet(f"{path}/predictions")
    report("forest_indexed_regression", rmse=rmse_of(written))
    return written


def encode_region(businesses: DataFrame, feature_set: FeatureSet, state: str | None,
                  extra: list[str] | None = None) -> DataFrame:
    """Features of every eligible business of ``state`` under a saved layout and embedding."""
    group = ["business_id", "categories"] + (extra or [])
    arrays = bplans.encode_with_layout(businesses, feature_set.layout, state, group)
    embedded = embed_lists(arrays, "categories", feature_set.embedding, feats.CATEGORY_DIM, "_category_vector")
    return embedded.withColumn("features", feats.assemble(F.col("_category_vector"),
                                                          feats.as_doubles("attr_values")))


def forest_score_region_job(spark: SparkSession, tables_dir: str, train_state: str = DEFAULT_STATE,
                            target_state: str = TARGET_STATE, seed: int = SEED,
                            out_path: str | None = None) -> JobResult:
    """Fit on every row of the training region, save model, embedding and layout, load them
    back, and score the target region's businesses."""
    path = out_path or new_output_path(spark, "forest_score_region")
    business_features_job(spark, tables_dir, train_state, f"{path}/features")
    features = load_feature_set(spark, f"{path}/features")
    rf.fit_forest(features.rows, seed).save(f"{path}/model")
    model = RandomForestRegressionModel.load(f"{path}/model")
    target = encode_region(read_businesses(spark, tables_dir), features, target_state)
    scored = rf.predict_forest(model, target, keep=("business_id",))
    sinks.sink_parquet(scored, f"{path}/predictions")
    written = spark.read.parquet(f"{path}/predictions")
    return JobResult(written, path, report("forest_score_region", path=path))


def forest_score_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_score_region_job(spark, tables_dir).rows


def unseen_predictions(rows: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """business_id, label and prediction of every row, by a forest that was fitted without the row's fold."""
    fold = sampling.hash_of("business_id") % folds
    parts = [rf.predict_forest(rf.fit_forest(rows.where(fold != k), seed), rows.where(fold == k)) for k in range(folds)]
    return reduce(DataFrame.unionByName, parts)


def rank_combinations(listings: DataFrame, predictions: DataFrame, prior: float = PRIOR_LISTINGS) -> DataFrame:
    """Rank every (category, attribute key, value) found together in a listing by expected stars.

    Expected stars are the mean prediction for the listings that have the combination, as if ``prior``
    more listings had the overall mean, so a few lucky listings don't lead the ranking. ``listings`` has
    business_id, categories and attributes; ``predictions`` is that of ``unseen_predictions``. A listing
    counts once for each of its combinations.
    """
    entries = F.array_distinct(F.transform(F.filter("attributes", lambda e: e.isNotNull()),
                                           lambda e: F.struct(row_key(e).alias("key"), encode_value(e).alias("value"))))
    categories = F.array_distinct(F.filter("categories", lambda c: F.trim(c) != ""))
    rated = listings.join(predictions, "business_id").select("label", "prediction", categories.alias("_categories"),
                                                             entries.alias("_entries"))
    mean = predictions.agg(F.avg("prediction")).first()[0]
    combined = (rated.select("label", "prediction", "_entries", F.explode("_categories").alias("category"))
                .select("label", "prediction", "category", F.inline("_entries"))
                .where(F.col("value").isNotNull())
                .groupBy("category", "key", "value")
                .agg(F.count(F.lit(1)).alias("n_businesses"), F.avg("label").alias("mean_stars"),
                     F.sum("prediction").alias("_sum")))
    # rounded, as sums of doubles depend on the order of addition and would break ties at random
    expected = F.round((F.col("_sum") + F.lit(mean) * prior) / (F.col("n_businesses") + prior), 9)
    return global_rank(combined.withColumn("expected_stars", expected).drop("_sum"),
                       [F.desc("expected_stars"), F.desc("n_businesses"), F.col("category"), F.col("key"), F.col("value")]
                       ).select("rank", "category", "key", "value", "n_businesses", "mean_stars", "expected_stars")


def strategy_ranking(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE, seed: int = SEED) -> DataFrame:
    """Which category, opened with which attribute, would likely be rated best in the region."""
    rows = business_features_job(spark, tables_dir, state).rows
    path = new_output_path(spark, "unseen_predictions")
    sinks.sink_parquet(unseen_predictions(rows, seed=seed), path)
    return rank_combinations(biz.eligible_businesses(read_businesses(spark, tables_dir), state), spark.read.parquet(path))


def best_attribute_change(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE, seed: int = SEED) -> DataFrame:
    """For each listing of the region, the one attribute value whose change would raise its predicted stars most."""
    result = forest_regression_job(spark, tables_dir, state, seed)
    features = load_feature_set(spark, f"{result.path}/features")
    trees = advice.Trees.of(rf.node_table(f"{result.path}/model", spark))
    slots = range(feats.CATEGORY_DIM, feats.CATEGORY_DIM + features.layout.size)
    changes = advice.best_change(features.rows, trees, slots)
    return changes.select("business_id", "current", F.get(features.layout.key_array(), F.col("slot") - slots.start).alias("key"),
                          F.col("old_value").cast("long").alias("old_value"), F.col("new_value").cast("long").alias("new_value"),
                          "predicted", (F.col("predicted") - F.col("current")).alias("gain"))
