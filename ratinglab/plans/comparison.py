"""Forest and network, with and without tip text, on one split: which model rates best, and do tips help?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators import features as feats
from ratinglab.operators import forest as rf
from ratinglab.operators import network as net
from ratinglab.operators import sampling
from ratinglab.operators.businesses import DEFAULT_STATE
from ratinglab.plans.common import JobResult, report
from ratinglab.plans.models import SEED, business_features_job, tip_features_job
from ratinglab.session import new_output_path
from ratinglab.sources import sinks

#: which features each model reads
FEATURE_SETS = ("listing", "combined")
MODELS = tuple(f"{kind}_{features}" for kind in ("forest", "network") for features in FEATURE_SETS)


def split_features(rows: DataFrame, tip_vectors: DataFrame) -> DataFrame:
    """business_id, part, label and both feature sets (``listing``, ``combined``) of each labelled row."""
    combined = feats.extend_features(rows, tip_vectors, "vector", feats.TIP_DIM)
    both = rows.withColumnRenamed("features", "listing").join(
        combined.select("business_id", F.col("features").alias("combined")), "business_id")
    return sampling.train_test_split(both)


def compare_models(rows: DataFrame, seed: int = SEED, epochs: int = net.EPOCHS) -> DataFrame:
    """``rows`` of ``split_features`` with ``mean_label`` and the prediction of each of ``MODELS``.

    All are fitted on the train rows only. A network has one input for each feature.
    """
    train = rows.where(F.col("part") == "train")
    scored = rows.withColumn("mean_label", F.lit(train.agg(F.avg("label")).first()[0]))
    for features in FEATURE_SETS:
        known = train.select("business_id", "label", F.col(features).alias("features"))
        forest = rf.fit_forest(known, seed).setPredictionCol(f"forest_{features}")
        scored = forest.transform(rf.with_vector(scored, features)).drop(rf.VECTOR_COL)
        width = len(known.first()["features"])
        network = net.train(known.withColumnRenamed("business_id", "example_id"),
                            net.NetworkState.initial(width, seed=seed), epochs)
        scored = net.predict(network, scored, features, f"network_{features}")
    return scored


def rating_model_comparison_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE, seed: int = SEED,
                                epochs: int = net.EPOCHS, out_path: str | None = None) -> JobResult:
    """Write every labelled listing's prediction by each model; report test RMSE of each and of the mean label."""
    path = out_path or new_output_path(spark, "rating_model_comparison")
    listing = business_features_job(spark, tables_dir, state, f"{path}/listing").rows
    tip_vectors = tip_features_job(spark, tables_dir, state, f"{path}/tips").rows
    sinks.sink_parquet(split_features(listing, tip_vectors), f"{path}/features")
    scored = compare_models(spark.read.parquet(f"{path}/features"), seed, epochs)
    sinks.sink_parquet(scored.select("business_id", "part", "label", "mean_label", *MODELS), f"{path}/predictions")
    written = spark.read.parquet(f"{path}/predictions")
    errors = written.where(F.col("part") == "test").agg(*[
        F.sqrt(F.avg(F.pow(F.col(name) - F.col("label"), 2))).alias(name) for name in ("mean_label", *MODELS)]).first()
    return JobResult(written, path, report("rating_model_comparison", **errors.asDict()))


def rating_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_model_comparison_job(spark, tables_dir).rows
