"""Tip jobs against their DuckDB statements, and the error bounds of the top-noun sketch."""

import pytest

from ratinglab.plans import tips as P
from tests.oracle_check import assert_same, duck

CASES = [
    (P.region_tips, P.REGION_TIPS_SQL),
    (P.orphan_tips, P.ORPHAN_TIPS_SQL),
    (P.preview_tips, P.PREVIEW_TIPS_SQL),
    (P.tip_tokens, P.TIP_TOKENS_SQL),
    (P.tip_nouns, P.TIP_NOUNS_SQL),
    (P.noun_vocabulary, P.NOUN_VOCABULARY_SQL),
    (P.noun_counts_all, P.NOUN_COUNTS_ALL_SQL),
    (P.sink_nouns_text, P.SINK_NOUNS_TEXT_SQL),
    (P.vocabulary_tokens, P.VOCABULARY_TOKENS_SQL),
    (P.business_token_lists, P.BUSINESS_TOKEN_LISTS_SQL),
    (P.business_token_pieces, P.BUSINESS_TOKEN_PIECES_SQL),
    (P.business_tip_text, P.BUSINESS_TIP_TEXT_SQL),
    (P.business_text_pieces, P.BUSINESS_TEXT_PIECES_SQL),
    (P.tip_vectors_fixed, P.TIP_VECTORS_FIXED_SQL),
    (P.tip_vectors_all_fixed, P.TIP_VECTORS_ALL_FIXED_SQL),
    (P.combined_features_fixed, P.COMBINED_FEATURES_FIXED_SQL),
    (P.ingest_tips_job, P.INGEST_TIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tip_job_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    tables = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, tables), sql, tables)


def test_approx_top_nouns_error_bounds(spark, sf_dir):
    k = 100
    con = duck(sf_dir)
    exact = dict(con.execute(P.NOUN_COUNTS_ALL_SQL.replace(
        "CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank", "1 AS r")
        .replace("SELECT term, n, 1 AS r", "SELECT term, n")).fetchall())
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = {r["term"]: r["n_est"] for r in P.approx_top_nouns(spark, sf_dir, k=k).collect()}
    assert len(got) <= k
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * total
    for term, n in exact.items():
        if n >= kth + 0.002 * total:
            assert term in got
        if n < kth - 0.002 * total:
            assert term not in got


def test_sketch_under_counts_by_at_most_bound(spark):
    from ratinglab.operators.ranking import frequent_items
    # made-up items: one hot value and a long tail of singletons spread over partitions
    items = [("hot",)] * 3000 + [(f"w{i}",) for i in range(5000)] + [("warm",)] * 800
    df = spark.createDataFrame(items, "item string").repartition(7)
    top = {r["item"]: r["n_est"] for r in frequent_items(df, "item", 2, max_error=0.01).collect()}
    n = len(items)
    assert set(top) == {"hot", "warm"}
    assert 3000 - 0.01 * n <= top["hot"] <= 3000
    assert 800 - 0.01 * n <= top["warm"] <= 800
