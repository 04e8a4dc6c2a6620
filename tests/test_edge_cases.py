"""Edge cases on small made-up rows: encoding, tokens, CSV lines, round trips, ranks, streams."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ratinglab.functions.attributes import dict_key, encode_value, row_key
from ratinglab.operators import tips as tp
from ratinglab.operators.ranking import global_rank, position_within
from ratinglab.operators.sampling import minibatches, train_test_split
from ratinglab.plans.business import export_features
from ratinglab.schemas import BUSINESS_SCHEMA, TIP_COLUMNS, TIP_SCHEMA
from ratinglab.sources.json_lines import scan_json, sink_json
from ratinglab.sources.matrix import MalformedLinesError, pair_features_labels, scan_matrix
from ratinglab.streaming.tips import start_tip_ingest

# made-up attribute entries covering each encoding rule
ENCODINGS = [
    ("BikeParking: True", 1), ("BikeParking: False", 0), ("Alcohol: none", 0), ("Alcohol: full_bar", 1),
    ("WiFi: no", 1), ("Caters: false", 1), ("Ambience: {casual: True, romantic: False}", 1),
    ("Ambience: {casual: False, romantic: False}", 0), ("RestaurantsPriceRange2: 3", 3),
    ("RestaurantsPriceRange2: 12", 2), ("RestaurantsPriceRange2: None", None), ("Flag", 1), ("", 1),
]


def test_attribute_encoding_table(spark):
    df = spark.createDataFrame([(e,) for e, _ in ENCODINGS], "entry string")
    got = {r["entry"]: r["v"] for r in df.select("entry", encode_value("entry").alias("v")).collect()}
    assert got == dict(ENCODINGS)


def test_keys_of_odd_entries(spark):
    df = spark.createDataFrame([("Odd:NoSpace",), ("Flag",), ("A: b: c",)], "entry string")
    rows = {r[0]: (r[1], r[2]) for r in df.select("entry", dict_key("entry"), row_key("entry")).collect()}
    assert rows == {"Odd:NoSpace": ("Odd", "Odd:NoSpace"), "Flag": ("Flag", "Flag"), "A: b: c": ("A", "A")}


def test_vocabulary_tokens_match_exactly(spark):
    # made-up tip texts
    tips = spark.createDataFrame([
        (1, "b1", "great pizza and crust and pizza"), (2, "b1", "Pizza pizza, crust"),
        (3, "b2", "pizza\ncrust"), (4, "b2", None), (5, "b2", ""), (6, "b3", " pizza  crust ")],
        "tip_id long, business_id string, text string")
    vocab = spark.createDataFrame([("pizza", 1), ("crust", 1)], "term string, n long")
    kept = tp.vocabulary_tokens(tp.tip_tokens(tips, keep=("tip_id", "business_id")), vocab)
    lists = {r["business_id"]: r["tokens"] for r in tp.token_lists(kept).collect()}
    assert lists == {"b1": ["pizza", "crust", "pizza", "crust"], "b3": ["pizza", "crust"]}
    empty = tp.tip_tokens(tips).where("tip_id = 5").collect()
    assert [(r["pos"], r["token"]) for r in empty] == [(0, "")]


def test_tagging_rules(spark):
    lexicon = spark.createDataFrame([("wait", "NN"), ("the", "DT"), ("pizza", "VB")], "word string, tag string")
    # made-up text exercising every rule
    tips = spark.createDataFrame([(1, "Wait the Pizza pizzas glass quickly fried edible crust, crust café x1 ")],
                                 "tip_id long, text string")
    nouns = [r["word"] for r in tp.tip_nouns(tips, lexicon).orderBy("pos").collect()]
    assert nouns == ["Wait", "glass", "crust"]


def _lines(spark, rows):
    return spark.createDataFrame([(i, f, n, line) for i, (f, n, line) in enumerate(rows)],
                                 "line_id long, file string, line_no long, line string")


def test_scan_matrix_rules(spark):
    widths = {"features_train": 3, "labels_train": 1}
    # made-up CSV lines, some deliberately malformed
    rows = [("features_train", 10, "1,2,3"), ("features_train", 20, "1,2"), ("features_train", 25, " \t\r"),
            ("features_train", 30, "1,2,3,4"), ("features_train", 40, "1,x,3"), ("features_train", 50, "1, 2, 3"),
            ("features_train", 60, "1.0E-4,-0.5,+2"), ("features_train", 70, "1..0,2,3"), ("features_train", 80, ",2,3"),
            ("labels_train", 5, "4.5"), ("labels_train", 6, ""), ("labels_train", 7, "3"), ("labels_train", 8, "1,2")]
    parsed = {(r["file"], r["ordinal"]): (r["values"], r["error"]) for r in
              scan_matrix(_lines(spark, rows), widths).collect()}
    f = "features_train"
    assert parsed[(f, 1)] == ([1.0, 2.0, 3.0], None)
    assert parsed[(f, 2)] == ([1.0, 2.0, 0.0], None)
    assert parsed[(f, 3)] == (None, "too_many_fields")
    assert parsed[(f, 4)] == (None, "bad_number")
    assert parsed[(f, 5)] == ([1.0, 2.0, 3.0], None)
    assert parsed[(f, 6)] == ([1e-4, -0.5, 2.0], None)
    assert parsed[(f, 7)] == (None, "bad_number") and parsed[(f, 8)] == (None, "bad_number")
    assert parsed[("labels_train", 2)] == ([3.0], None)
    assert parsed[("labels_train", 3)] == (None, "too_many_fields")
    pairs = {r["example_id"]: (r["features"], r["label"]) for r in
             pair_features_labels(scan_matrix(_lines(spark, rows), widths)).collect()}
    assert pairs == {1: ([1.0, 2.0, 3.0], 4.5), 2: ([1.0, 2.0, 0.0], 3.0)}
    with pytest.raises(MalformedLinesError):
        scan_matrix(_lines(spark, rows), widths, strict=True)


def test_feature_export_round_trip(spark, scratch):
    # made-up feature values chosen to stress exact number text
    values = [0.1, -0.0123, 1.0e-4, 3.5, 1 / 3, 2.0 ** -40, 123456789.123]
    rows = spark.createDataFrame([("b1", 4.5, values), ("b2", 1.0, [0.0] * 7)],
                                 "business_id string, label double, features array<double>")
    export_features(rows, f"{scratch}/out")
    lines = [r[0] for r in spark.read.text(f"{scratch}/out/features").collect()]
    back = {ln.split(",")[0]: [float(x) for x in ln.split(",")[1:]] for ln in lines}
    assert back == {"b1": values, "b2": [0.0] * 7}
    labels = sorted(r[0] for r in spark.read.text(f"{scratch}/out/labels").collect())
    assert labels == ["b1,4.5", "b2,1.0"]


def test_json_round_trip_keeps_odd_rows(spark, scratch):
    # made-up listings with nulls, empty arrays, repeats, line breaks and non-ASCII text
    rows = [
        ("id1", "Café \"Ü\"\nline", None, None, " PA", "00123", 1.5, -2.25, 4.0, 3, 1, [], ["a: b", "a: b", ""]),
        ("id1", "Café \"Ü\"\nline", None, None, " PA", "00123", 1.5, -2.25, 4.0, 3, 1, [], ["a: b", "a: b", ""]),
        ("id2", "漢字 😀", "x" * 5000, "c", None, None, None, None, None, 0, 0, None, None),
        ("id3", "", "", "", "", "", 0.1, 1e-7, 2.5, 10, 1, ["", "Food", "Food"], []),
    ]
    df = spark.createDataFrame(rows, BUSINESS_SCHEMA)
    sink_json(df, f"{scratch}/json")
    back = scan_json(spark, f"{scratch}/json")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_global_rank_equals_brute_force(spark):
    random.seed(7)
    data = [(f"t{i:04d}", random.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(data, "term string, n long").repartition(5)
    got = {r["term"]: r["rank"] for r in global_rank(df, [F.col("n").desc(), F.col("term")]).collect()}
    expected = {t: i + 1 for i, (t, _) in enumerate(sorted(data, key=lambda x: (-x[1], x[0])))}
    assert got == expected


def test_position_within_groups(spark):
    data = [(g, i * 3 + g) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(data, "g int, k long").repartition(4)
    got = {(r["g"], r["k"]): r["p"] for r in position_within(df, ["g"], [F.col("k")], "p").collect()}
    assert all(got[(g, i * 3 + g)] == i + 1 for g in range(3) for i in range(200))


def test_splits_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, f"e{i}") for i in range(1, 400)], "example_id long, name string")
    a = {r["example_id"]: (r["shard"], r["batch"], r["batch_pos"]) for r in minibatches(df, shards=2).collect()}
    b = {r["example_id"]: (r["shard"], r["batch"], r["batch_pos"]) for r in
         minibatches(df.repartition(7), shards=2).collect()}
    assert a == b and len(a) == 399
    parts = train_test_split(df.withColumnRenamed("name", "business_id")).groupBy("part").count().collect()
    assert sum(r["count"] for r in parts) == 399


def test_stream_ingest_survives_restart_and_drops_redeliveries(spark, scratch):
    # made-up tips; some arrive again later as exact copies
    base = [(i, f"b{i % 3}", "u1", f"text {i}" if i % 4 else None, None, None, 0) for i in range(1, 31)]
    arrivals = base[:10] + [base[2]] + base[10:20] + [base[2], base[15]] + base[20:] + [base[29]]
    chunks = [arrivals[0:9], arrivals[9:17], arrivals[17:25], arrivals[25:]]
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    for k, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, TIP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if k in (1, 3):
            start_tip_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.schema(TIP_SCHEMA).parquet(table).select(*TIP_COLUMNS).collect()
    assert sorted(r["tip_id"] for r in got) == list(range(1, 31))
    assert sorted(map(tuple, got)) == sorted(base)
    assert os.path.isdir(ckpt)


def test_export_column_and_densify(spark, scratch):
    from pyspark.ml.linalg import SparseVector

    from ratinglab.functions.vectors import densify
    from ratinglab.sources.sinks import export_column
    from ratinglab.sources.tables import scan_parquet
    df = spark.createDataFrame([(1, 0.1), (2, 1e-4)], "example_id long, prediction double")
    export_column(df, "example_id", "prediction", f"{scratch}/pred")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/pred").collect()) == ["1,0.1", "2,1.0E-4"]
    df.write.parquet(f"{scratch}/pq")
    assert scan_parquet(spark, f"{scratch}/pq").count() == 2
    v = spark.createDataFrame([(SparseVector(3, {1: 2.0}),)], ["v"]).select(densify("v").alias("d")).first()["d"]
    assert list(v.toArray()) == [0.0, 2.0, 0.0]


def test_ranked_counts_top_k_matches_full_rank(spark):
    counts = spark.createDataFrame([(f"w{i}", i % 7) for i in range(1, 60)], "term string, n long")
    full = {r["term"]: r["rank"] for r in tp.ranked_counts(counts).collect()}
    top = {r["term"]: r["rank"] for r in tp.ranked_counts(counts, k=5).collect()}
    assert top == {t: r for t, r in full.items() if r <= 5}


def test_rmse_agrees_with_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    from ratinglab.plans.network import rmse
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.5, 4.0), (5.0, 4.25)], "label double, prediction double")
    ours = rmse(df).first()["rmse"]
    theirs = RegressionEvaluator(metricName="rmse", labelCol="label", predictionCol="prediction").evaluate(df)
    assert ours == pytest.approx(theirs, rel=1e-12)


def test_split_without_id_is_disjoint_and_complete(spark):
    df = spark.createDataFrame([(float(i),) for i in range(300)], "x double")
    parts = train_test_split(df, id_col=None).collect()
    assert sorted(r["x"] for r in parts) == [float(i) for i in range(300)]
    assert {r["part"] for r in parts} == {"train", "test"}


def test_command_line_runner_writes_job_rows(spark, sf_dir, scratch):
    from ratinglab.__main__ import main
    from ratinglab.plans.tips import noun_counts_all
    main(["tips.noun_counts_all", sf_dir, f"{scratch}/nouns", "--cores", "8"])
    written = spark.read.parquet(f"{scratch}/nouns")
    assert written.columns == ["term", "n", "rank"]
    assert written.count() == noun_counts_all(spark, sf_dir).count()


def test_hash_split_and_holdout_ignore_partitioning(spark):
    from ratinglab.operators.sampling import holdout_split
    # made-up business ids
    df = spark.createDataFrame([(f"id{i:05d}", float(i % 5)) for i in range(2000)], "business_id string, label double")
    for split in (lambda d: train_test_split(d), lambda d: holdout_split(d, n_test=137)):
        a = {r["business_id"]: r["part"] for r in split(df).collect()}
        b = {r["business_id"]: r["part"] for r in split(df.repartition(9)).collect()}
        assert a == b and len(a) == 2000
    assert sum(1 for p in a.values() if p == "test") == 137


def test_token_pieces_join_to_the_token_list(spark):
    from ratinglab.operators.tips import token_lists, token_pieces
    # made-up tokens; one business needs three pieces
    rows = [("hot", t, p, f"w{(7 * t + p) % 50}") for t in range(230) for p in range(10)] + [("small", 900, 0, "crust")]
    tokens = spark.createDataFrame(rows, "business_id string, tip_id long, pos int, token string").repartition(5)
    pieces = token_pieces(tokens).orderBy("business_id", "piece").collect()
    assert [(p.business_id, p.piece, len(p.tokens)) for p in pieces] == [
        ("hot", 0, 1000), ("hot", 1, 1000), ("hot", 2, 300), ("small", 0, 1)]
    lists = {r.business_id: r.tokens for r in token_lists(tokens).collect()}
    assert lists["hot"] == sum((p.tokens for p in pieces if p.business_id == "hot"), [])


def test_seeded_hash_of_a_known_id(spark):
    from ratinglab.functions.hashing import seeded_hash
    row = spark.createDataFrame([("b000004",)], "id string").select(seeded_hash("id").alias("h")).first()
    assert row.h == 291270982


def test_noun_tokens_of_made_up_tips(spark):
    from ratinglab.operators.tips import noun_tokens, tip_tokens
    # made-up tips: punctuation and inner line breaks keep a token from being a noun
    tips = spark.createDataFrame([(1, "the wait wait, was"), (2, "crust\nwait Wait")], "tip_id long, text string")
    lexicon = spark.createDataFrame([("wait", "NN"), ("the", "DT"), ("was", "VBD")], "word string, tag string")
    found = noun_tokens(tip_tokens(tips), lexicon).orderBy("tip_id", "pos").collect()
    assert [(r.tip_id, r.pos, r.token) for r in found][0] == (1, 1, "wait")
    assert all("\n" not in r.token and "," not in r.token for r in found)


def test_sinks_refuse_an_existing_target(spark, scratch):
    from pyspark.errors import AnalysisException

    from ratinglab.sources.sinks import sink_parquet
    sink_parquet(spark.range(3), f"{scratch}/rows")
    with pytest.raises(AnalysisException):
        sink_parquet(spark.range(5), f"{scratch}/rows")
    assert spark.read.parquet(f"{scratch}/rows").count() == 3
