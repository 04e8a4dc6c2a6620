"""Physical plans of the relational jobs: pushed filters, no pair-producing joins, no Python rows."""

import contextlib
import io

import pytest

from ratinglab.plans import business as B
from ratinglab.plans import tips as T

RELATIONAL = [
    B.filter_region, B.filter_complete, B.encoded_attributes, B.attribute_counts_long, B.attribute_key_profile,
    B.apply_feature_layout, B.category_vectors_fixed, B.business_features_fixed, B.count_labelled_rows,
    B.train_test_split, B.holdout_split, T.region_tips, T.orphan_tips, T.tip_tokens, T.tip_nouns,
    T.vocabulary_tokens, T.business_tip_text, T.tip_vectors_fixed, T.tip_vectors_all_fixed,
    T.combined_features_fixed, T.noun_counts_all,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_pairs_and_no_python_rows(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


@pytest.mark.parametrize("job", [B.filter_region, B.business_features_fixed, B.encoded_attributes])
def test_region_filter_reaches_the_scan(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,PA)" in plan


def test_projection_is_pruned(spark, sf_dir):
    plan = plan_of(B.filter_region(spark, sf_dir))
    assert "ReadSchema: struct<business_id:string,state:string,stars:double>" in plan


def test_pivot_reuses_the_deduplication_shuffle(spark, sf_dir):
    plan = plan_of(B.business_features_fixed(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_files_per_state_are_bounded(spark, sf_dir):
    from pathlib import Path

    from ratinglab.plans.business import FILES_PER_STATE, all_states_features
    path = all_states_features(spark, sf_dir).path.removeprefix("file:")
    counts = [len(list(state.glob("part-*"))) for state in Path(f"{path}/rows").glob("state_dir=*")]
    assert counts and max(counts) <= FILES_PER_STATE


def test_entries_are_not_shuffled_by_key_to_be_counted(spark, sf_dir):
    from ratinglab.plans.business import count_labelled_rows
    plan = count_labelled_rows(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(row_key" not in plan and "BroadcastHashJoin" in plan
