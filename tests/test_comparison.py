"""Four rating models on one split."""

import numpy as np

from ratinglab.plans import business, comparison


def test_every_listing_is_rated_by_models_that_learnt_something(spark, sf_dir):
    result = comparison.rating_model_comparison_job(spark, sf_dir)
    rows = result.rows.collect()
    parts = {r["business_id"]: r["part"] for r in business.train_test_split(spark, sf_dir).collect()}
    assert {r["business_id"]: r["part"] for r in rows} == parts and len(rows) == len(parts)
    train = [r for r in rows if r["part"] == "train"]
    labels = np.array([r["label"] for r in train])
    assert {round(r["mean_label"], 9) for r in rows} == {round(labels.mean(), 9)}
    for model in comparison.MODELS:
        every = np.array([r[model] for r in rows])
        assert np.isfinite(every).all()
        if model.startswith("forest"):
            assert labels.min() <= every.min() and every.max() <= labels.max()
        assert np.sqrt(np.mean((np.array([r[model] for r in train]) - labels) ** 2)) < labels.std()
        test = [(r[model] - r["label"]) ** 2 for r in rows if r["part"] == "test"]
        assert abs(result.report[model] - np.sqrt(np.mean(test))) < 1e-9
    print(result.report)


def test_tips_of_other_businesses_change_nothing(spark):
    rows = spark.createDataFrame([("a", 3.0, [1.0]), ("b", 4.0, [2.0])], "business_id string, label double, features array<double>")
    vectors = spark.createDataFrame([("a", [0.5] * 30), ("x", [9.0] * 30)], "business_id string, vector array<double>")
    found = {r["business_id"]: r for r in comparison.split_features(rows, vectors).collect()}
    assert found["a"]["combined"] == [1.0] + [0.5] * 30 and found["b"]["combined"] == [2.0] + [0.0] * 30
    assert found["a"]["listing"] == [1.0] and len(found) == 2
