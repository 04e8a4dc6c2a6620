"""Learned features and forests: laws they must satisfy (values depend on training)."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from ratinglab.operators import forest as rf
from ratinglab.operators import forest_advice as advice
from ratinglab.operators.context_vectors import fit_context_vectors
from ratinglab.plans import business as B
from ratinglab.plans import models as M
from ratinglab.plans import tips as T
from ratinglab.schemas import BUSINESS_SCHEMA
from tests.conftest import data_root
from tests.oracle_check import duck


def test_category_embeddings_cover_vocabulary(spark, sf_dir):
    rows = M.category_embeddings(spark, sf_dir).collect()
    words = [r["word"] for r in rows]
    con = duck(sf_dir)
    expected = {w for (w,) in con.execute(
        "SELECT DISTINCT unnest(categories) FROM businesses WHERE state = 'PA' "
        "AND categories IS NOT NULL AND attributes IS NOT NULL").fetchall()}
    assert len(words) == len(set(words)) and set(words) == expected
    vectors = np.array([r["vector"] for r in rows])
    assert vectors.shape[1] == 20 and np.isfinite(vectors).all()
    assert not np.allclose(vectors, vectors[0])
    again = {r["word"]: r["vector"] for r in M.category_embeddings(spark, sf_dir).collect()}
    assert all(np.allclose(again[r["word"]], r["vector"]) for r in rows)


def test_business_features_layout_and_attribute_part(spark, sf_dir):
    result = M.business_features_job(spark, sf_dir)
    learned = {r["business_id"]: r for r in result.rows.collect()}
    fixed = {r["business_id"]: r for r in B.business_features_fixed(spark, sf_dir).collect()}
    assert set(learned) == set(fixed)
    assert result.report["rows"] == len(learned)
    for bid, row in learned.items():
        assert len(row["features"]) == 20 + result.report["slots"]
        assert row["features"][20:] == fixed[bid]["features"][20:]
        assert row["label"] == fixed[bid]["label"]
        assert all(math.isfinite(x) for x in row["features"])


def test_tip_features_one_finite_vector_per_token_list(spark, sf_dir):
    vectors = {r["business_id"]: r["vector"] for r in M.tip_features(spark, sf_dir).collect()}
    lists = {r["business_id"] for r in T.business_token_lists(spark, sf_dir).collect()}
    assert set(vectors) == lists
    assert all(len(v) == 30 and all(math.isfinite(x) for x in v) for v in vectors.values())


def test_combined_features_extend_by_thirty(spark, sf_dir):
    base = {r["business_id"]: r for r in M.business_features(spark, sf_dir).collect()}
    combined = M.combined_features(spark, sf_dir).collect()
    assert {r["business_id"] for r in combined} == set(base)
    for r in combined:
        assert len(r["features"]) == len(base[r["business_id"]]["features"]) + 30


def test_forest_beats_the_mean_on_enough_listings(spark):
    """A few dozen test rows are too few to promise it."""
    result = M.forest_regression_job(spark, f"{data_root()}/sf0.1")
    labels = np.array([r["label"] for r in result.rows.collect()])
    assert len(labels) > 300 and result.report["rmse"] < labels.std()


def test_forest_regression_laws(spark, sf_dir):
    result = M.forest_regression_job(spark, sf_dir)
    rows = result.rows.collect()
    features = spark.read.parquet(f"{result.path}/features/rows")
    train, test = M.split_rows(features)
    labels = [r["label"] for r in train.collect()]
    test_labels = [r["label"] for r in test.collect()]
    assert len(rows) == len(test_labels)
    preds = np.array([r["prediction"] for r in rows])
    assert np.isfinite(preds).all() and preds.min() >= min(labels) and preds.max() <= max(labels)
    csv = spark.read.option("header", True).csv(f"{result.path}/predictions_csv")
    assert csv.columns == ["prediction", "label"] and csv.count() == len(rows)


def test_forest_nodes_describe_twenty_trees(spark, sf_dir):
    nodes = M.forest_nodes(spark, sf_dir).collect()
    assert {r["tree"] for r in nodes} == set(range(20))
    for r in nodes:
        assert r["is_leaf"] == (r["feature"] is None)


def test_forest_indexed_regression_keeps_every_test_row(spark, sf_dir):
    rows = M.forest_indexed_regression(spark, sf_dir).collect()
    fixed = B.train_test_split(spark, sf_dir).where("part = 'test'").count()
    assert len(rows) == fixed
    assert all(math.isfinite(r["prediction"]) for r in rows)


def test_forest_score_region_covers_target(spark, sf_dir):
    rows = M.forest_score_region(spark, sf_dir).collect()
    con = duck(sf_dir)
    (n,), = con.execute("SELECT count(DISTINCT business_id) FROM businesses WHERE state = 'AZ' "
                        "AND categories IS NOT NULL AND attributes IS NOT NULL").fetchall()
    (lo, hi), = con.execute("SELECT min(stars), max(stars) FROM businesses WHERE state = 'PA'").fetchall()
    assert len(rows) == n
    assert all(lo <= r["prediction"] <= hi for r in rows)


def test_combinations_are_shared_and_ranked(spark, sf_dir):
    rows = M.strategy_ranking(spark, sf_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    expected = [r["expected_stars"] for r in rows]
    assert expected == sorted(expected, reverse=True)
    assert max(r["n_businesses"] for r in rows) > 20


def test_the_better_combination_ranks_first(spark, scratch):
    # made-up listings: only bakeries with a terrace do well
    kinds = ["Bakery", "Bar", "Gym"]
    rows = [(f"b{i}", "PA", 5.0 if i % 3 == 0 and i % 2 == 0 else 3.0 + i % 5 / 10, [kinds[i % 3]],
             [f"Terrace: {i % 2 == 0}", f"Wifi: {i % 7 < 3}"]) for i in range(600)]
    listings = spark.createDataFrame(rows, "business_id string, state string, stars double, "
                                           "categories array<string>, attributes array<string>")
    listings.select([F.col(f.name) if f.name in listings.columns else F.lit(None).cast(f.dataType).alias(f.name)
                     for f in BUSINESS_SCHEMA]).write.parquet(f"{scratch}/businesses.parquet")
    best = M.strategy_ranking(spark, scratch).orderBy("rank").first()
    assert (best.category, best.key, best.value, best.n_businesses) == ("Bakery", "Terrace", 1, 100)


def test_tip_vectors_are_means_of_the_saved_word_vectors(spark, sf_dir):
    result = M.tip_features_job(spark, sf_dir)
    words = {r["word"]: np.array(r["vector"]) for r in
             spark.read.parquet(f"{result.path}/embedding").collect()}
    lists = {r["business_id"]: r["tokens"] for r in T.business_token_lists(spark, sf_dir).collect()}
    vectors = {r["business_id"]: r["vector"] for r in result.rows.collect()}
    for business, tokens in lists.items():
        assert np.allclose(vectors[business], np.mean([words[t] for t in tokens], axis=0))
    again = {r["business_id"]: r["vector"] for r in M.tip_features(spark, sf_dir).collect()}
    assert again == vectors


def test_words_in_like_company_get_like_vectors(spark):
    # made-up lists: tea and coffee share their neighbours, nails has others
    lists = [["tea", "cup", "cake"], ["coffee", "cup", "cake"], ["nails", "hammer", "wood"], ["saw", "hammer", "wood"]]
    rows = spark.createDataFrame([(words,) for words in lists * 20] + [([None, "alone"],), ([],), (None,)], "w array<string>")
    vectors = {r.word: np.array(r.vector) for r in fit_context_vectors(rows, "w", 200).collect()}
    assert set(vectors) == {w for words in lists for w in words} | {"alone"}

    def cosine(a, b):
        return vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])

    assert cosine("tea", "coffee") > cosine("tea", "nails") + 0.2
    assert fit_context_vectors(rows.limit(0), "w", 5).count() == 0


def test_forest_feature_importance_names_every_slot(spark, sf_dir):
    rows = M.forest_feature_importance(spark, sf_dir).orderBy("rank").collect()
    slots = M.business_features_job(spark, sf_dir).report["slots"]
    assert len(rows) == 20 + slots
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert rows[0]["importance"] >= rows[-1]["importance"]
    assert {r["feature"] for r in rows if r["slot"] < 20} == {f"category_{j}" for j in range(20)}


def test_forest_node_table_reproduces_predictions(spark, sf_dir):
    from ratinglab.operators import forest as rf
    result = M.forest_regression_job(spark, sf_dir)
    nodes = rf.node_table(f"{result.path}/model", spark).collect()
    trees = {}
    for n in nodes:
        trees.setdefault(n["tree"], {})[n["node"]] = n
    features = {r["business_id"]: r["features"] for r in
                spark.read.parquet(f"{result.path}/features/rows").collect()}

    def walk(tree, x):
        node = tree[0]
        while not node["is_leaf"]:
            go_left = x[node["feature"]] <= node["threshold"]
            node = tree[node["left_child"] if go_left else node["right_child"]]
        return node["prediction"]

    for row in result.rows.collect():
        x = features[row["business_id"]]
        assert np.mean([walk(t, x) for t in trees.values()]) == pytest.approx(row["prediction"], rel=1e-9)


def test_forest_indexed_regression_beats_the_mean(spark):
    rows = M.forest_indexed_regression(spark, f"{data_root()}/sf0.1").collect()
    labels = np.array([r["label"] for r in rows])
    preds = np.array([r["prediction"] for r in rows])
    assert np.sqrt(np.mean((preds - labels) ** 2)) < np.std(labels)


def test_network_regression_held_out(spark):
    # at sf0.01 (about 370 train and 8 test rows) the fixed 200-epoch schedule overfits; the
    # held-out law is checked where the data supports it
    from ratinglab.plans import network as N
    from tests.conftest import data_root
    sf_dir = f"{data_root()}/sf0.1"
    result = N.mlp_regression_job(spark, sf_dir)
    rows = result.rows.collect()
    test = N.split_rows(N.examples(spark, sf_dir), "test").collect()
    assert sorted(r["example_id"] for r in rows) == sorted(r["example_id"] for r in test)
    labels = np.array([r["label"] for r in rows])
    preds = np.array([r["prediction"] for r in rows])
    assert np.isfinite(preds).all()
    assert result.report["rmse"] < np.std(labels)
    assert result.report["last_loss"] < result.report["first_loss"]


def test_feature_export_parses_back_to_the_rows(spark, sf_dir):
    lines = B.feature_export(spark, sf_dir).collect()
    rows = {r["business_id"]: r for r in B.business_features_fixed(spark, sf_dir).collect()}
    assert len(lines) == len(rows)
    for line in lines:
        fields = line["features_line"].split(",")
        label_id, label = line["label_line"].split(",")
        assert fields[0] == label_id == line["business_id"]
        assert [float(v) for v in fields[1:]] == rows[fields[0]]["features"]
        assert float(label) == rows[fields[0]]["label"]


def test_forest_regression_is_reproducible(spark, sf_dir):
    first = {r["business_id"]: r["prediction"] for r in M.forest_regression(spark, sf_dir).collect()}
    second = {r["business_id"]: r["prediction"] for r in M.forest_regression(spark, sf_dir).collect()}
    assert first == second


def test_forest_cross_validation_beats_the_mean_predictor(spark):
    # checked at sf0.1: with ~170 rated listings at sf0.01 the fold errors scatter around the
    # labels' deviation
    from tests.conftest import data_root
    sf_dir = f"{data_root()}/sf0.1"
    row = M.forest_cross_validation(spark, sf_dir).first()
    labels = [r["label"] for r in M.business_features(spark, sf_dir).collect()]
    assert row["folds"] == 5 and row["rmse_std"] >= 0
    assert row["rmse_mean"] < np.std(labels)


def test_category_part_is_the_mean_of_saved_word_vectors(spark, sf_dir):
    result = M.business_features_job(spark, sf_dir)
    vectors = {r["word"]: np.array(r["vector"]) for r in spark.read.parquet(f"{result.path}/embedding").collect()}
    con = duck(sf_dir)
    lists = dict(con.execute("SELECT DISTINCT ON (business_id) business_id, categories FROM businesses "
                             "WHERE state = 'PA' AND categories IS NOT NULL AND attributes IS NOT NULL").fetchall())
    for row in result.rows.collect():
        words = lists[row["business_id"]]
        expected = np.mean([vectors[w] for w in words], axis=0) if words else np.zeros(20)
        assert np.allclose(row["features"][:20], expected, atol=1e-6)


def test_forests_agree_whatever_the_upstream_layout(spark):
    rows = spark.range(60_000).selectExpr(
        "concat('b', id) as business_id", "cast(id % 9 as double) / 2 + 1 as label",
        "array(cast(id % 7 as double), cast(id % 11 as double), cast(id % 9 as double)) as features")
    fits = [rf.fit_forest(rows.repartition(n)) for n in (3, 11)]
    one, other = ({r.business_id: r.prediction for r in rf.predict_forest(f, rows.limit(2000)).collect()} for f in fits)
    assert one == other


def test_best_change_equals_trying_every_value(spark, sf_dir):
    result = M.forest_regression_job(spark, sf_dir)
    features = M.load_feature_set(spark, f"{result.path}/features")
    model = RandomForestRegressionModel.load(f"{result.path}/model")
    rows = {r["business_id"]: r["features"] for r in features.rows.collect()}
    slots = range(20, 20 + features.layout.size)
    values = {s: sorted({f[s] for f in rows.values()}) for s in slots}
    tried = {i: (model.predict(Vectors.dense(f)), None, None) for i, f in list(rows.items())[:12]}
    for i, (current, _, _) in tried.items():
        best = (current, None, None)
        for s in slots:
            for v in values[s]:
                if v != rows[i][s] and (p := model.predict(Vectors.dense(rows[i][:s] + [v] + rows[i][s + 1:]))) > best[0]:
                    best = (p, features.layout.keys[s - 20], int(v))
        tried[i] = (current, *best)
    advised = {r["business_id"]: r for r in M.best_attribute_change(spark, sf_dir).collect()}
    assert set(advised) == set(rows)
    for i, (current, predicted, key, new) in tried.items():
        r = advised[i]
        assert (r["current"], r["predicted"], r["key"], r["new_value"]) == (current, predicted, key, new)
        assert r["gain"] == r["predicted"] - r["current"] >= 0 and r["new_value"] != r["old_value"] or r["key"] is None


def test_ties_go_to_the_lowest_slot_and_value(spark):
    nodes = spark.createDataFrame(
        [(t, *n) for t, slot in enumerate([0, 1]) for n in
         [(0, slot, 1.5, 1, 2, 0.0), (1, None, None, -1, -1, 1.0), (2, None, None, -1, -1, 3.0)]],
        "tree int, node int, feature int, threshold double, left_child int, right_child int, prediction double")
    rows = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [3.0, 2.0]), ("c", [2.0, 0.0])],
                                 "business_id string, features array<double>")
    found = {r[0]: tuple(r)[1:] for r in advice.best_change(rows, advice.Trees.of(nodes), range(2)).collect()}
    assert found == {"a": (1.0, 0, 0.0, 2.0, 2.0), "b": (3.0, None, None, None, 3.0), "c": (2.0, 1, 0.0, 2.0, 3.0)}
