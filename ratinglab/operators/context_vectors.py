"""Word embeddings learned from which words stand near each other, by counting.

A word's vector sums a fixed hashed vector of each of its contexts, weighted by positive pointwise mutual
information. Words that share contexts so get similar vectors (a random projection of the word-context
matrix). A word counts among its own contexts, which tells words
apart that always occur together.

Learning is counting, so it spreads over all tasks. Weights and hashed vectors are binary fractions, so
sums are exact in any order and equal data give equal vectors on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.vectors import array_from_slots, hashed_word_vector, slot_sums, zeros
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.session import shared_dir

WINDOW = 5
WEIGHT_STEPS = 1 << 10
MAX_VECTOR_ROWS = 500_000


def _words(col: str) -> Column:
    return F.filter(F.col(col), lambda w: w.isNotNull())


def context_counts(sentences: DataFrame, words_col: str, window: int = WINDOW) -> DataFrame:
    """(word, context, n): how often ``context`` stands at most ``window`` places from ``word``, itself included."""
    def around(word: Column, i: Column) -> Column:
        first = F.greatest(i - window, F.lit(0))
        return F.transform(F.slice(F.col("_words"), first + 1, i + window + 1 - first),
                           lambda context: F.struct(word.alias("word"), context.alias("context")))

    pairs = sentences.select(_words(words_col).alias("_words")).select(
        F.explode(F.flatten(F.transform("_words", around))).alias("pair"))
    return pairs.groupBy("pair.word", "pair.context").agg(F.count(F.lit(1)).alias("n"))


def fit_context_vectors(sentences: DataFrame, words_col: str, size: int, window: int = WINDOW) -> DataFrame:
    """(word, vector) for every non-null word of ``sentences[words_col]`` (array<string>); stored once."""
    shared_dir(sentences.sparkSession)
    counts = context_counts(sentences, words_col, window).checkpoint(eager=True)
    # contexts are symmetric, so a word's total is also its total as a context
    totals = counts.groupBy("word").agg(F.sum("n").alias("total")).checkpoint(eager=True)
    everything = totals.agg(F.sum("total")).first()[0] or 0
    contexts = totals.select(F.col("word").alias("context"), F.col("total").alias("context_total"),
                             hashed_word_vector("word", size).alias("vector"))
    information = F.log(F.col("n") / F.col("total") * F.lit(float(everything)) / F.col("context_total"))
    weighted = (counts.join(broadcast_if_small(totals, MAX_VECTOR_ROWS, materialize=False), "word")
                .join(broadcast_if_small(contexts, MAX_VECTOR_ROWS), "context")
                .withColumn("weight", F.rint(F.greatest(information, F.lit(0.0)) * WEIGHT_STEPS) / WEIGHT_STEPS))
    summed = weighted.groupBy("word").agg(*slot_sums("vector", size, F.col("weight")))
    return summed.select("word", array_from_slots(size).alias("vector")).checkpoint(eager=True)


def embed_lists(rows: DataFrame, words_col: str, vectors: DataFrame, size: int, out_col: str,
                key: str = "business_id") -> DataFrame:
    """``rows`` with ``out_col``: the mean vector of the list's words, repeats counted.

    Words without a vector count as zeros but stay in the divisor; nulls don't count. Lists without a word,
    and null lists, give zeros. ``key`` is unique in ``rows``.
    """
    words = rows.select(key, F.explode(words_col).alias("word")).where("word is not null")
    known = words.join(broadcast_if_small(vectors, MAX_VECTOR_ROWS, materialize=False), "word", "left")
    means = known.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *slot_sums("vector", size)).select(
        key, F.transform(array_from_slots(size), lambda s: F.coalesce(s, F.lit(0.0)) / F.col("_n")).alias(out_col))
    return rows.join(means, key, "left").withColumn(out_col, F.coalesce(out_col, zeros(size)))
