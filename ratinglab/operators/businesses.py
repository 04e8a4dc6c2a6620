"""Relational operators over business listings.

Listings arrive with exact repeats of a line; rows with the same ``business_id`` are copies, so
one row per id is kept. Region filters compare the state code exactly: ``'pa'``, ``'PA '`` and
null never match ``'PA'``. Filters run before de-duplication so they reach the Parquet scan and
the shuffle only carries the region's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.ranking import top_ranked

DEFAULT_STATE = "PA"


def distinct_businesses(businesses: DataFrame) -> DataFrame:
    """One row per business_id (repeated lines are copies)."""
    return businesses.dropDuplicates(["business_id"])


def region_filter(state: str | None) -> Column:
    """Exact, case- and space-sensitive state match; ``None`` keeps every state, null included."""
    return F.lit(True) if state is None else (F.col("state") == F.lit(state))


def complete_filter() -> Column:
    """Both category and attribute lists present; empty lists pass."""
    return F.col("categories").isNotNull() & F.col("attributes").isNotNull()


def region_businesses(businesses: DataFrame, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Distinct businesses of one region."""
    return distinct_businesses(businesses.where(region_filter(state)))


def eligible_businesses(businesses: DataFrame, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Distinct businesses of the region with both lists non-null: the feature population."""
    return distinct_businesses(businesses.where(region_filter(state) & complete_filter()))


def region_business_ids(businesses: DataFrame, state: str | None = DEFAULT_STATE) -> DataFrame:
    return businesses.where(region_filter(state)).select("business_id").distinct()


def filter_region(businesses: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """(business_id, stars) of the region's businesses."""
    return region_businesses(businesses.select("business_id", "state", "stars"), state) \
        .select("business_id", "stars")


def filter_complete(businesses: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Eligible businesses with the lengths of their two lists (repeats and empty texts count)."""
    return eligible_businesses(businesses, state).select(
        "business_id",
        F.size("categories").alias("n_categories"),
        F.size("attributes").alias("n_attributes"),
    )


def top_states(businesses: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` states with the most distinct businesses, ranked by count then code.

    A null state forms no group; empty text does. The count is a distributed aggregation and
    only the top ``k`` groups meet in one task.
    """
    per_state = (businesses.where(F.col("state").isNotNull())
                 .select("state", "business_id").distinct()
                 .groupBy("state").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_ranked(per_state, [F.col("n").desc(), F.col("state").asc()], k)
    return ranked.select("state", "n", F.col("rank").cast("int").alias("rank"))
