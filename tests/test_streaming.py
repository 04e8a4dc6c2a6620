"""Running noun counts over a stream that is stopped and restarted, against the batch counts."""

from ratinglab.operators import tips as tp
from ratinglab.schemas import BUSINESS_SCHEMA, TIP_SCHEMA
from ratinglab.streaming.tips import latest_counts, start_noun_counts


def test_noun_counts_stream_equals_batch_counts(spark, scratch):
    # made-up listings and tips; tip 3 is re-delivered after the restart
    businesses = spark.createDataFrame([
        ("b1", "n", None, None, "PA", None, None, None, 4.0, 1, 1, [], []),
        ("b2", "n", None, None, "pa", None, None, None, 3.0, 1, 1, [], []),
        ("b3", "n", None, None, "PA", None, None, None, 2.0, 1, 1, [], []),
    ], BUSINESS_SCHEMA)
    lexicon = spark.createDataFrame([("the", "DT"), ("wait", "NN")], "word string, tag string")
    tips = [(1, "b1", "u", "the pizza and crust", None, None, 0), (2, "b2", "u", "pizza pizza", None, None, 0),
            (3, "b3", "u", "Wait  crust\tsauce", None, None, 0), (4, "b1", "u", None, None, None, 0),
            (5, "b9", "u", "pizza", None, None, 0), (6, "b3", "u", "crust crust", None, None, 0)]
    landing, counts, ckpt = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ckpt"
    for part in (tips[:3], tips[3:] + [tips[2]]):
        spark.createDataFrame(part, TIP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_noun_counts(spark, landing, businesses, lexicon, counts, ckpt).awaitTermination()
    got = {r["term"]: r["n"] for r in latest_counts(spark, counts).collect()}
    batch = tp.noun_counts(tp.tip_nouns(
        tp.region_tips(spark.createDataFrame(tips, TIP_SCHEMA), businesses, "PA"), lexicon))
    expected = {r["term"]: r["n"] for r in batch.collect()}
    assert got == expected == {"pizza": 1, "and": 1, "crust": 4, "Wait": 1, "sauce": 1}


def test_bounded_state_dedup_drops_late_copies(spark, scratch):
    import datetime as dt

    from ratinglab.streaming.tips import start_tip_ingest
    t0 = dt.datetime(2019, 1, 1)
    # made-up tips arriving an hour apart; copies of tips 2 and 5 arrive again later
    tips = [(i, "b1", "u", f"tip {i}", t0, t0 + dt.timedelta(hours=i), 0) for i in range(1, 9)]
    table, ckpt, landing = f"{scratch}/table", f"{scratch}/ckpt", f"{scratch}/landing"
    for part in (tips[:4], tips[4:] + [tips[1]], [tips[4]]):
        spark.createDataFrame(part, TIP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_tip_ingest(spark, landing, table, ckpt, arrival_delay="1 hour").awaitTermination()
    ids = sorted(r["tip_id"] for r in spark.read.schema(TIP_SCHEMA).parquet(table).collect())
    assert ids == list(range(1, 9))
