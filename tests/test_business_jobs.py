"""Business listing jobs against their DuckDB statements, on the sf0.01 and odd tables."""

import pytest

from ratinglab.plans import business as B
from tests.oracle_check import assert_same

CASES = [
    (B.filter_region, B.REGION_BUSINESSES_SQL),
    (B.filter_complete, B.COMPLETE_REGION_BUSINESSES_SQL),
    (B.top_states, B.TOP_STATE_SQL),
    (B.encoded_attributes, B.ENCODED_ATTRIBUTES_SQL),
    (B.attribute_dictionary, B.ATTRIBUTE_DICTIONARY_SQL),
    (B.attribute_entries_indexed, B.INDEXED_ENTRIES_SQL),
    (B.feature_layout, B.FEATURE_LAYOUT_SQL),
    (B.attribute_counts_long, B.ATTRIBUTE_COUNTS_LONG_SQL),
    (B.attribute_key_profile, B.ATTRIBUTE_KEY_PROFILE_SQL),
    (B.apply_feature_layout, B.APPLY_LAYOUT_SQL),
    (B.category_vectors_fixed, B.CATEGORY_VECTORS_FIXED_SQL),
    (B.business_features_fixed, B.BUSINESS_FEATURES_FIXED_SQL),
    (B.count_labelled_rows, B.COUNT_LABELLED_ROWS_SQL),
    (B.index_categorical, B.INDEX_CATEGORICAL_SQL),
    (B.train_test_split, B.TRAIN_TEST_SPLIT_SQL),
    (B.holdout_split, B.HOLDOUT_SPLIT_SQL),
    (B.attribute_rating_lift, B.ATTRIBUTE_RATING_LIFT_SQL),
    (B.state_rating_summary, B.STATE_RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_business_job_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    tables = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, tables), sql, tables)


def test_any_number_of_attribute_keys_is_numbered(spark):
    from ratinglab.operators.attributes import attribute_dictionary, attribute_entries, feature_layout, slot_arrays, with_slots
    # made-up listings with one attribute key each
    listings = spark.range(10_001).selectExpr("concat('b', id) as business_id", "array(concat('K', id, ': True')) as attributes")
    entries = attribute_entries(listings)
    rows = attribute_dictionary(entries).collect()
    assert len(rows) == 10_001 and {r.idx for r in rows} == set(range(10_001))
    assert [r.key for r in sorted(rows, key=lambda r: r.idx)] == sorted(r.key for r in rows)
    some = entries.where("business_id in ('b3', 'b77')")
    layout = feature_layout(entries)
    for r in slot_arrays(with_slots(some, layout), layout, ["business_id"]).collect():
        assert sum(r.attr_values) == 1 and layout.keys[r.attr_values.index(1)] == "K" + r.business_id[1:]
