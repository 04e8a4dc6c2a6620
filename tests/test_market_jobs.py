"""Rivals, markets and the nouns of well-rated businesses: against DuckDB, and on made-up listings."""

import math
import random
import re
from datetime import UTC, date, datetime

import pytest

from ratinglab.operators import places
from ratinglab.plans import market
from ratinglab.schemas import BUSINESS_SCHEMA, TIP_SCHEMA
from tests.oracle_check import assert_same

SQL = {
    market.nearest_rivals: market.NEAREST_RIVALS_SQL,
    market.city_category_market: market.CITY_CATEGORY_MARKET_SQL,
    market.noun_rating_lift: market.NOUN_RATING_LIFT_SQL,
    market.category_demand_trend: market.CATEGORY_DEMAND_TREND_SQL,
    market.category_survival: market.CATEGORY_SURVIVAL_SQL,
}


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_equal_their_sql(spark, request, job, folder):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), SQL[job], tables)


def listings(spark, rows):
    """A listings table of (business_id, latitude, longitude, is_open, categories, stars)."""
    named = ("business_id", "latitude", "longitude", "is_open", "categories", "stars")
    blank = dict.fromkeys(BUSINESS_SCHEMA.names)
    filled = [blank | dict(zip(named, row, strict=True)) for row in rows]
    return spark.createDataFrame([tuple(r[n] for n in BUSINESS_SCHEMA.names) for r in filled], BUSINESS_SCHEMA)


def plain_rivals(rows, k, radius):
    def apart(a, b):
        (la, lo), (lb, lp) = ((math.radians(x), math.radians(y)) for _, x, y, *_ in (a, b))
        chord = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * places.EARTH_KM * math.asin(math.sqrt(min(1, chord)))
    found = []
    for a in rows:
        near = sorted((round(apart(a, b), 9), b[0]) for b in rows
                      if a[0] != b[0] and b[3] == 1 and set(a[4]) & set(b[4]) and apart(a, b) <= radius)
        found += [(a[0], rank + 1, rival, distance) for rank, (distance, rival) in enumerate(near[:k])]
    return sorted(found)


def test_rivals_across_the_date_line_near_the_poles_and_at_crowded_spots(spark):
    rng = random.Random(5)
    middles = [(0.0, 180.0), (89.97, 10.0), (-89.99, 0.0), (60.0, -179.99), (40.0, -80.0), (52.0, 13.4)]
    kinds = ["Bar", "Gym", "Spa", "Bank"]
    rows = []
    for lat, lon in middles:
        for _ in range(45):
            north = max(-89.9999, min(89.9999, lat + rng.gauss(0, 0.04))) + rng.random() / 1e5
            east = (lon + rng.gauss(0, 0.04) / max(0.001, math.cos(math.radians(north))) + 180) % 360 - 180
            rows.append((f"b{len(rows):04}", north, east, int(rng.random() < 0.8), rng.sample(kinds, rng.randint(1, 2)), 3.0))
    rows += [(f"s{i:04}", 40.0, -80.0, 1, ["Bar", "Gym"], 4.0) for i in range(300)]
    rows += [("pole", 90.0, 77.0, 1, ["Bar"], 1.0), ("east", 0.001, 180.0, 1, ["Spa"], 1.0), ("west", 0.001, -180.0, 1, ["Spa"], 2.0)]
    found = places.nearest_rivals(listings(spark, rows + rows[:9])).collect()
    assert sorted((r["business_id"], r["rank"], r["rival_id"], round(r["distance_km"], 9)) for r in found) == plain_rivals(rows, 5, 10)


def test_rivals_need_coordinates_and_a_common_category(spark):
    rows = [("a", 1.0, 1.0, 0, ["Bar", "Gym", "Gym"], None), ("b", 1.0, 1.0, 1, ["Gym", "Bar"], None),
            ("c", None, 1.0, 1, ["Bar"], 1.0), ("d", 91.0, 1.0, 1, ["Bar"], 1.0), ("e", 1.0, 1.0, 1, ["bar", " ", None], 1.0),
            ("f", 1.0, 1.0, 1, [" ", None], 1.0), ("g", 1.0, 1.0, 1, None, 1.0), ("h", math.nan, 1.0, 1, ["Bar"], 1.0)]
    found = places.nearest_rivals(listings(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("a", 1, "b", 0.0, None)]


@pytest.fixture
def stored_plans(monkeypatch, spark):
    """The plans of all tables that are checkpointed during the test."""
    plans, table = [], type(spark.range(1))
    checkpoint = table.checkpoint

    def noted(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(table, "checkpoint", noted)
    return plans


def test_no_search_for_rivals_broadcasts_its_cells(spark, scratch, stored_plans):
    # a stored table, since only its size is estimated
    listings(spark, [("a", 1.0, 1.0, 1, ["Bar"], 1.0), ("b", 1.0, 1.0, 1, ["Bar"], 1.0)]).write.parquet(f"{scratch}/businesses.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        market.nearest_rivals(spark, scratch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for plan in stored_plans for line in plan.splitlines() if "Join [cell" in line]
    assert len(joins) == places.SEARCHES and all("SortMergeJoin" in join for join in joins)


def test_visits_to_one_listing_are_counted_in_many_tasks(spark, scratch, stored_plans, monkeypatch):
    monkeypatch.setattr(market, "VISITS_PER_TASK", 10, raising=False)
    listings(spark, [("a", 0.0, 0.0, 1, ["Bar", "Gym"], 5.0)]).write.parquet(f"{scratch}/businesses.parquet")
    blank = dict.fromkeys(TIP_SCHEMA.names) | {"business_id": "a", "created_at": datetime(2020, 1, 15, tzinfo=UTC)}
    rows = [blank | {"tip_id": i, "user_id": f"u{i % 300}"} for i in range(400)]
    spark.createDataFrame([tuple(r[n] for n in TIP_SCHEMA.names) for r in rows], TIP_SCHEMA).write.parquet(f"{scratch}/tips.parquet")
    found = sorted(tuple(r) for r in market.category_demand_trend(spark, scratch).collect())
    assert found == [(kind, date(2020, 1, 1), 400, 300, 1.0, None) for kind in ("Bar", "Gym")]
    shuffles = re.findall(r"hashpartitioning\(([^()]*user_id#\d+), (\d+)\)", stored_plans[-1])
    assert [(re.sub(r"#\d+", "", keys), int(tasks)) for keys, tasks in shuffles] == [("month, user_id", 31)]


def test_nouns_count_once_for_each_business(spark, scratch):
    # made-up tips
    listings(spark, [("a", 0.0, 0.0, 1, [], 5.0), ("b", 0.0, 0.0, 1, [], 2.0), ("c", 0.0, 0.0, 1, [], None),
                     ("d", 0.0, 0.0, 1, [], 1.0)]).write.parquet(f"{scratch}/businesses.parquet")
    written = [(1, "a", "pizza pizza"), (2, "a", "the pizza"), (2, "a", "the pizza"), (3, "b", "pasta"), (4, "c", "pizza"),
               (5, "x", "pizza"), (6, "d", None)]
    blank = dict.fromkeys(TIP_SCHEMA.names)
    rows = [blank | {"tip_id": i, "business_id": b, "text": t} for i, b, t in written]
    spark.createDataFrame([tuple(r[n] for n in TIP_SCHEMA.names) for r in rows], TIP_SCHEMA).write.parquet(f"{scratch}/tips.parquet")
    spark.createDataFrame([("the", "DT")], "word string, tag string").write.parquet(f"{scratch}/pos_lexicon.parquet")
    found = {r["term"]: tuple(r)[1:] for r in market.noun_rating_lift(spark, scratch).collect()}
    assert found == {"pizza": (1, 5.0, 1, 2.0, 3.0), "pasta": (1, 2.0, 1, 5.0, -3.0)}
