"""What ingestion sets aside: listings without an id, tips of unknown businesses, malformed matrix lines."""

from ratinglab.plans import ingest, network, tips
from ratinglab.schemas import BUSINESS_SCHEMA


def test_listings_without_an_id_are_set_aside(spark, scratch):
    rows = [(i, f"name {n}") + (None,) * (len(BUSINESS_SCHEMA) - 2) for n, i in enumerate(["a", "a ", None, "", " \t"])]
    spark.createDataFrame(rows, BUSINESS_SCHEMA).write.parquet(f"{scratch}/businesses.parquet")
    result = ingest.ingest_businesses_job(spark, scratch, f"{scratch}/out")
    assert {r["business_id"] for r in result.rows.collect()} == {"a", "a "}
    aside = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(r["name"] for r in aside) == ["name 2", "name 3", "name 4"]


def test_tips_of_unknown_businesses_are_set_aside(spark, sf_dir, scratch):
    rows = tips.ingest_tips(spark, sf_dir, f"{scratch}/out").rows
    aside = {r["tip_id"] for r in spark.read.parquet(f"{scratch}/out/quarantine").select("tip_id").collect()}
    assert aside == {r["tip_id"] for r in tips.orphan_tips(spark, sf_dir).collect()} and aside
    assert aside == {r["tip_id"] for r in rows.where("not known").collect()}


def test_malformed_lines_are_set_aside(spark, sf_dir, scratch):
    parsed = network.scan_matrix(spark, sf_dir, quarantine_path=f"{scratch}/out")
    aside = {r["line_id"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert aside == {r["line_id"] for r in parsed.where("error is not null").collect()} and aside
