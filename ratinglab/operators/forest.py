"""Random-forest regression on labelled feature rows (MLlib), and its node table.

The forest settings follow MLlib's defaults made explicit: 20 trees, depth at most 5, 32 bins,
bootstrap samples, one third of the features per split, variance impurity, fixed seed. Rows keep
``features`` as ``array<double>``; the vector MLlib needs is made on the fly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.ranking import position_within

SEED = 12345
NUM_TREES = 20
MAX_DEPTH = 5
MAX_BINS = 32
VECTOR_COL = "_features_vector"
INDEXED_COL = "_indexed_features"


def with_vector(rows: DataFrame, features: str = "features") -> DataFrame:
    return rows.withColumn(VECTOR_COL, array_to_vector(F.col(features)))


def regressor(features_col: str = VECTOR_COL, seed: int = SEED, max_bins: int = MAX_BINS) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=features_col, labelCol="label", predictionCol="prediction",
        numTrees=NUM_TREES, maxDepth=MAX_DEPTH, maxBins=max_bins, subsamplingRate=1.0, bootstrap=True,
        featureSubsetStrategy="onethird", impurity="variance", seed=seed)


ROWS_PER_TRAIN_PARTITION = 50_000


def canonical_order(train: DataFrame, key: str = "business_id") -> DataFrame:
    """Training rows in a fixed layout: each run of ``ROWS_PER_TRAIN_PARTITION`` rows in key order is a
    partition.

    Bootstrap samples depend on partition index and row order, so this makes the forest a function of
    the data and the seed alone, not of upstream plans or session settings. Rows are placed by their
    exact rank; range partitioning would draw its boundaries from a new sample in every run."""
    ranked = position_within(train, [], [F.col(key)], "_rank")
    place = F.floor((F.col("_rank") - 1) / ROWS_PER_TRAIN_PARTITION).cast("int")
    partitions = -(-ranked.count() // ROWS_PER_TRAIN_PARTITION) or 1
    return ranked.repartitionById(partitions, place).sortWithinPartitions("_rank").drop("_rank")


def fit_forest(train: DataFrame, seed: int = SEED) -> RandomForestRegressionModel:
    return regressor(seed=seed).fit(with_vector(canonical_order(train)))


def predict_forest(model, rows: DataFrame, keep: tuple[str, ...] = ("business_id", "label")) -> DataFrame:
    return model.transform(with_vector(rows)).select(*keep, "prediction")


def fit_indexed_forest(train: DataFrame, max_categories: int = 40, seed: int = SEED) -> PipelineModel:
    """Indexer fitted on the train rows (unseen values get one extra index) chained with the
    forest; bins are raised so every categorical slot fits."""
    staged = with_vector(canonical_order(train))
    indexer = VectorIndexer(inputCol=VECTOR_COL, outputCol=INDEXED_COL, maxCategories=max_categories,
                            handleInvalid="keep").fit(staged)
    widest = max((len(m) for m in indexer.categoryMaps.values()), default=0)
    forest = regressor(INDEXED_COL, seed, max(MAX_BINS, widest + 1))
    return Pipeline(stages=[indexer, forest]).fit(staged)


def node_table(model_path: str, spark) -> DataFrame:
    """One row per node of a saved forest: tree, node, split feature and threshold, or leaf value.

    A saved MLlib forest stores its nodes as Parquet rows (``data/``); reading them back keeps
    the description distributed instead of parsing the printed trees.
    """
    nodes = spark.read.parquet(f"{model_path}/data")
    d = F.col("nodeData")
    is_leaf = d["leftChild"] < 0
    continuous = d["split"]["numCategories"] < 0
    return nodes.select(
        F.col("treeID").cast("int").alias("tree"),
        d["id"].cast("int").alias("node"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, d["split"]["featureIndex"]).cast("int").alias("feature"),
        F.when(~is_leaf & continuous, d["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
        F.when(~is_leaf & ~continuous, d["split"]["leftCategoriesOrThreshold"]).alias("left_categories"),
        F.when(~is_leaf, d["leftChild"]).cast("int").alias("left_child"),
        F.when(~is_leaf, d["rightChild"]).cast("int").alias("right_child"),
        d["prediction"].alias("prediction"),
        d["impurity"].alias("impurity"),
        d["gain"].alias("gain"),
        d["rawCount"].alias("n_rows"),
    )
