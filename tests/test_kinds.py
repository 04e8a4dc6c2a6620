"""Kinds of listings: settled, shared by equal features, none empty, and profiled."""

import numpy as np

from ratinglab.operators import kinds
from ratinglab.plans import market


def test_listing_kinds_are_settled_and_ranked(spark, sf_dir):
    result = market.listing_kinds_job(spark, sf_dir)
    rows = spark.read.parquet(f"{result.path}/rows").collect()
    features, kind = np.array([r["features"] for r in rows]), np.array([r["kind"] for r in rows])
    label = np.array([r["label"] for r in rows])
    assert len({r["business_id"] for r in rows}) == len(rows) and set(kind) == set(range(1, 11))
    centres = np.array([features[kind == k].mean(axis=0) for k in range(1, 11)])
    away = ((features[:, None] - centres) ** 2).sum(axis=2)
    own = away[np.arange(len(rows)), kind - 1]
    assert (away.min(axis=1) < own - 1e-9).mean() <= 0.01
    stars = [label[kind == k].mean() for k in range(1, 11)]
    assert stars == sorted(stars, reverse=True)
    same = {}
    assert all(same.setdefault(tuple(f), k) == k for f, k in zip(features.tolist(), kind, strict=True))
    profile = {r["kind"]: r for r in spark.read.parquet(f"{result.path}/profile").collect()}
    for k in range(1, 11):
        assert profile[k]["n_listings"] == (kind == k).sum() and abs(profile[k]["mean_stars"] - stars[k - 1]) < 1e-9
        assert np.allclose(sorted(profile[k]["attribute_means"].values()), sorted(centres[k - 1, 20:]))


def test_fewer_different_rows_than_kinds_and_order_of_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "business_id string, features array<double>")
    assert len(kinds.fit_kinds(table([(str(i), [float(i % 3), 0.0]) for i in range(30)]), k=10)) == 3
    assert kinds.fit_kinds(table([])).size == 0
    rng = np.random.default_rng(2)
    rows = [(str(i), rng.normal(i % 4 * 3, 0.3, 3).tolist()) for i in range(400)]
    one, other = kinds.fit_kinds(table(rows), k=4), kinds.fit_kinds(table(rows[::-1]).repartition(7), k=4)
    assert (one == other).all()
    found = [r[0] for r in table(rows).select(kinds.kind_column(one)).collect()]
    assert len(set(zip(found, [i % 4 for i in range(400)], strict=True))) == 4
