"""Relational operators over customer tips: region selection, tokens, nouns and vocabularies.

Tips are re-delivered as exact copies, so one row per ``tip_id`` is kept. Filters that only
depend on a tip's business (region, known/unknown) run *before* the de-duplication, so the
de-duplication shuffles only the rows that survive and the region filter can be a semi-join.

One business may hold a large share of all tips. Per-business results are therefore built from
partial aggregates - counts per (business, token) first, then sums per business - so the hot
business is reduced map-side instead of collecting its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.text import NOUN_TAG, WORD_SEPARATOR_CLASS, space_tokens, word_tag, words
from ratinglab.functions.vectors import array_from_slots, hashed_word_vector, slot_sums
from ratinglab.operators.businesses import region_business_ids
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.operators.ranking import global_rank, position_within, top_ranked

MAX_LEXICON_ROWS = 1_000_000
MAX_ID_SET_ROWS = 2_000_000
MAX_VECTOR_ROWS = 500_000
#: bounds the rows of token pieces, however many tips a business has
PIECE_TOKENS = 1000
PIECE_TIPS = 100


def distinct_tips(tips: DataFrame) -> DataFrame:
    """One row per tip_id (re-deliveries are identical copies)."""
    return tips.dropDuplicates(["tip_id"])


def region_tips(tips: DataFrame, businesses: DataFrame, state: str | None = "PA") -> DataFrame:
    """Distinct tips whose business_id is exactly a business of the region."""
    ids = broadcast_if_small(region_business_ids(businesses, state), MAX_ID_SET_ROWS)
    return distinct_tips(tips.join(ids, "business_id", "left_semi"))


def business_ids(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id").distinct()


def with_known(tips: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``known``: the tip's business_id equals some listing's id, byte for byte."""
    ids = broadcast_if_small(business_ids(businesses).withColumn("_known", F.lit(True)), MAX_ID_SET_ROWS)
    return tips.join(ids, "business_id", "left").withColumn(
        "known", F.coalesce(F.col("_known"), F.lit(False))).drop("_known")


def orphan_tips(tips: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct tips whose business is not listed: (tip_id, business_id)."""
    ids = broadcast_if_small(business_ids(businesses), MAX_ID_SET_ROWS)
    orphans = tips.select("tip_id", "business_id").join(ids, "business_id", "left_anti")
    return distinct_tips(orphans).select("tip_id", "business_id")


def tip_tokens(tips: DataFrame, keep: tuple[str, ...] = ("tip_id",)) -> DataFrame:
    """One row per single-space token: keep columns, pos (0-based), token. Null text gives none."""
    return tips.where(F.col("text").isNotNull()).select(
        *keep, F.posexplode(space_tokens("text")).alias("pos", "token"))


def tagged_words(tips: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ("tip_id",)) -> DataFrame:
    """One row per whitespace-run word with its tag: keep columns, pos, word, tag.

    The lexicon is joined on the lower-cased word; it is broadcast after a size check.
    """
    ws = tips.where(F.col("text").isNotNull()).select(
        *keep, F.posexplode(words("text")).alias("pos", "word"))
    lex = _lexicon_side(lexicon)
    joined = ws.join(lex, F.lower(ws["word"]) == lex["_lex_word"], "left")
    return joined.select(*keep, "pos", "word", word_tag("word", "_lex_tag").alias("tag"))


def _lexicon_side(lexicon: DataFrame) -> DataFrame:
    return broadcast_if_small(lexicon.select(F.col("word").alias("_lex_word"), F.col("tag").alias("_lex_tag")),
                              MAX_LEXICON_ROWS, materialize=False)


def noun_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens that equal a noun of their own corpus, found without building the vocabulary.

    Tagging looks at one word at a time, so a single-space token equals some word tagged NN in
    the same tips exactly when the token holds no whitespace (it is then itself one of those
    words) and is tagged NN. The vocabulary filter is therefore a per-token predicate: one pass
    over the tips, no vocabulary join and no second de-duplication.
    """
    lex = _lexicon_side(lexicon)
    joined = tokens.join(lex, F.lower(tokens["token"]) == lex["_lex_word"], "left")
    is_noun = ~F.col("token").rlike(WORD_SEPARATOR_CLASS) & (word_tag("token", "_lex_tag") == NOUN_TAG)
    return joined.where(is_noun).drop("_lex_word", "_lex_tag")


def tip_nouns(tips: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ("tip_id",)) -> DataFrame:
    """Words tagged exactly NN: keep columns, pos, word."""
    tagged = tagged_words(tips, lexicon, keep)
    return tagged.where(F.col("tag") == NOUN_TAG).select(*keep, "pos", "word")


def filter_terms(df: DataFrame, col: str = "term") -> DataFrame:
    """Drop null and blank vocabulary terms."""
    return df.where(F.col(col).isNotNull() & (F.trim(F.col(col)) != ""))


def noun_counts(nouns: DataFrame) -> DataFrame:
    """(term, n): occurrences of each noun, repeats within a tip counted; never a blank term."""
    counts = nouns.groupBy(F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    return filter_terms(counts)


def ranked_counts(counts: DataFrame, k: int | None = None) -> DataFrame:
    """Add rank by n descending, then term by code point, without a single-task window.
    With ``k``, only the top ``k`` terms are kept (a top-k, so only k rows meet in one task)."""
    order = [F.col("n").desc(), F.col("term").asc()]
    if k is not None:
        return top_ranked(counts, order, k).select("term", "n", F.col("rank").cast("int").alias("rank"))
    return global_rank(counts, order).select("term", "n", "rank")


def vocabulary_tokens(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Tokens that exactly equal a vocabulary term (semi-join on the token)."""
    terms = broadcast_if_small(vocabulary.select(F.col("term").alias("token")).distinct(), MAX_ID_SET_ROWS)
    return tokens.join(terms, "token", "left_semi")


def token_lists(tokens: DataFrame) -> DataFrame:
    """Per business, its tokens ordered by (tip_id, pos), repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("tip_id", "pos", "token")))
    return tokens.groupBy("business_id").agg(F.transform(ordered, lambda s: s["token"]).alias("tokens"))


def token_pieces(tokens: DataFrame, size: int = PIECE_TOKENS) -> DataFrame:
    """(business_id, piece, tokens): the lists of ``token_lists`` cut into pieces of ``size`` tokens.

    Tokens get their place in one distributed sort, so no task holds all tokens of a much-tipped business.
    """
    placed = position_within(tokens.select("business_id", "tip_id", "pos", "token"), [],
                             [F.col("business_id"), F.col("tip_id"), F.col("pos")], "_place")
    first = placed.groupBy("business_id").agg(F.min("_place").alias("_first"))
    piece = F.floor((F.col("_place") - F.col("_first")) / size).cast("int")
    in_order = F.array_sort(F.collect_list(F.struct("_place", "token")))
    return (placed.join(broadcast_if_small(first), "business_id").groupBy("business_id", piece.alias("piece"))
            .agg(F.transform(in_order, lambda t: t["token"]).alias("tokens")))


def tip_texts(tips: DataFrame) -> DataFrame:
    """Per business, its non-null tip texts ordered by tip_id and joined by a space."""
    kept = tips.where(F.col("text").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("tip_id", "text")))
    return kept.groupBy("business_id").agg(
        F.array_join(F.transform(ordered, lambda s: s["text"]), " ").alias("text"),
        F.count(F.lit(1)).alias("n_tips"))


def text_pieces(tips: DataFrame, size: int = PIECE_TIPS) -> DataFrame:
    """(business_id, piece, text, n_tips): the texts of ``tip_texts`` in pieces of ``size`` tips.

    Tips get their place in one distributed sort, so no row or task holds all texts of a much-tipped business.
    """
    placed = position_within(tips.where("text is not null").select("business_id", "tip_id", "text"), [],
                             [F.col("business_id"), F.col("tip_id")], "_place")
    first = placed.groupBy("business_id").agg(F.min("_place").alias("_first"))
    piece = F.floor((F.col("_place") - F.col("_first")) / size).cast("int")
    in_order = F.array_sort(F.collect_list(F.struct("_place", "text")))
    return (placed.join(broadcast_if_small(first), "business_id").groupBy("business_id", piece.alias("piece"))
            .agg(F.array_join(F.transform(in_order, lambda t: t["text"]), " ").alias("text"), F.count(F.lit(1)).alias("n_tips")))


def token_counts(tokens: DataFrame) -> DataFrame:
    """(business_id, token, n): the partial aggregate every per-business vector starts from."""
    return tokens.groupBy("business_id", "token").agg(F.count(F.lit(1)).alias("n"))


def hashed_vectors(terms: DataFrame, dim: int) -> DataFrame:
    """(token, vector): the fixed hashed vector of every distinct term."""
    return terms.select(F.col("term").alias("token")).distinct().select(
        "token", hashed_word_vector("token", dim).alias("vector"))


def mean_token_vectors(counts: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Per business, the mean vector of its tokens (repeats counted) and the token count.

    ``counts`` is (business_id, token, n); tokens without a vector are dropped by the inner join,
    which doubles as the vocabulary filter. The sum per slot is a plain aggregate, so Spark adds
    the partial sums map-side.
    """
    joined = counts.join(broadcast_if_small(vectors, MAX_VECTOR_ROWS), "token", "inner")
    agg = joined.groupBy("business_id").agg(
        F.sum("n").alias("n_tokens"), *slot_sums("vector", dim, weight=F.col("n")))
    return agg.select("business_id", F.col("n_tokens").cast("long").alias("n_tokens"),
                      array_from_slots(dim, divisor=F.col("n_tokens")).alias("vector"))
