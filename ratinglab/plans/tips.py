"""Tip jobs: region tips, tokens, nouns, vocabularies and per-business tip vectors.

Each public job takes ``(spark, tables_dir)`` plus parameters and returns a DataFrame. The SQL
constants state the same results for DuckDB over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators import features as feats
from ratinglab.operators import tips as tp
from ratinglab.operators.businesses import DEFAULT_STATE
from ratinglab.operators.ranking import frequent_items
from ratinglab.plans import business as bplans
from ratinglab.plans.common import JobResult, report
from ratinglab.session import new_output_path, shared_dir
from ratinglab.sources import sinks
from ratinglab.sources.tables import businesses as read_businesses
from ratinglab.sources.tables import pos_lexicon as read_lexicon
from ratinglab.sources.tables import tips as read_tips

PREVIEW_ROWS = 10
DEFAULT_TOP_K = 100


# ---------------------------------------------------------------- building blocks

def region_tip_rows(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return tp.region_tips(read_tips(spark, tables_dir), read_businesses(spark, tables_dir), state)


def region_nouns(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    tips = region_tip_rows(spark, tables_dir, state).select("tip_id", "business_id", "text")
    return tp.tip_nouns(tips, read_lexicon(spark, tables_dir), keep=("tip_id", "business_id"))


def region_vocabulary_tokens(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Region tip tokens equal to a noun of the region's tips (one pass, see ``noun_tokens``)."""
    tips = region_tip_rows(spark, tables_dir, state).select("tip_id", "business_id", "text")
    tokens = tp.tip_tokens(tips, keep=("tip_id", "business_id"))
    return tp.noun_tokens(tokens, read_lexicon(spark, tables_dir))


def vectors_of_counts(counts: DataFrame, dim: int) -> DataFrame:
    """Mean fixed hashed vectors from stored (business_id, token, n) counts: the vectors are
    computed once per distinct token and joined back."""
    terms = counts.select(F.col("token").alias("term")).distinct()
    return tp.mean_token_vectors(counts, tp.hashed_vectors(terms, dim), dim)


def stored_counts(tokens: DataFrame) -> DataFrame:
    """(business_id, token, n) computed once and checkpointed, since two branches read it."""
    shared_dir(tokens.sparkSession)
    return tp.token_counts(tokens).checkpoint(eager=True)


def all_nouns(spark: SparkSession, tables_dir: str) -> DataFrame:
    tips = tp.distinct_tips(read_tips(spark, tables_dir).select("tip_id", "business_id", "text"))
    return tp.tip_nouns(tips, read_lexicon(spark, tables_dir), keep=("tip_id", "business_id"))


def region_tip_vectors_fixed(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Per region business with a vocabulary token: mean fixed hashed 30-slot vector."""
    counts = stored_counts(region_vocabulary_tokens(spark, tables_dir, state))
    return vectors_of_counts(counts, feats.TIP_DIM)


# ---------------------------------------------------------------- jobs

def region_tips(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Distinct tips about businesses of the region: (tip_id, business_id)."""
    return region_tip_rows(spark, tables_dir, state).select("tip_id", "business_id")


def orphan_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tips whose business is not listed."""
    return tp.orphan_tips(read_tips(spark, tables_dir), read_businesses(spark, tables_dir))


def preview_tips(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                 n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` region tips with the smallest ids, for a quick look."""
    return region_tip_rows(spark, tables_dir, state).select("tip_id", "business_id", "text") \
        .orderBy("tip_id").limit(n)


def tip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space tokens of every distinct tip: (tip_id, pos, token)."""
    tips = tp.distinct_tips(read_tips(spark, tables_dir).select("tip_id", "text"))
    return tp.tip_tokens(tips).select("tip_id", F.col("pos").cast("int").alias("pos"), "token")


def tip_nouns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain nouns of every distinct tip: (tip_id, pos, word)."""
    tips = tp.distinct_tips(read_tips(spark, tables_dir).select("tip_id", "text"))
    nouns = tp.tip_nouns(tips, read_lexicon(spark, tables_dir))
    return nouns.select("tip_id", F.col("pos").cast("int").alias("pos"), "word")


def noun_vocabulary(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                    nouns_path: str | None = None, k: int | None = None) -> DataFrame:
    """Ranked noun counts of the region's tips; also writes the region's noun lines as text.

    The lines are written first; the counts are then read back from them (nouns hold no spaces,
    so splitting a line gives its nouns), so the tips are de-duplicated and tagged only once.
    """
    path = nouns_path or new_output_path(spark, "region_nouns")
    sinks.sink_lines(noun_lines(region_nouns(spark, tables_dir, state)), "line", path)
    words = spark.read.text(path).select(F.explode(F.split("value", " ", -1)).alias("word"))
    return tp.ranked_counts(tp.noun_counts(words), k)


def noun_lines(nouns: DataFrame) -> DataFrame:
    """Per tip with a noun: its nouns in position order joined by single spaces."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "word")))
    return nouns.groupBy("tip_id").agg(F.array_join(F.transform(ordered, lambda s: s["word"]), " ").alias("line"))


def sink_nouns_text(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Write each region tip's nouns as one text line; returns (tip_id, line)."""
    lines = noun_lines(region_nouns(spark, tables_dir, state))
    path = new_output_path(spark, "tip_noun_lines")
    sinks.sink_parquet(lines, path)
    sinks.sink_lines(spark.read.parquet(path), "line", f"{path}-text")
    return spark.read.parquet(path)


def noun_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked noun counts over every distinct tip of every business."""
    return tp.ranked_counts(tp.noun_counts(all_nouns(spark, tables_dir)))


def approx_top_nouns(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K,
                     max_error: float = 0.001) -> DataFrame:
    """The ``k`` most frequent nouns over all tips, counted with bounded error."""
    top = frequent_items(all_nouns(spark, tables_dir), "word", k, max_error)
    return top.select(F.col("item").alias("term"), F.col("n_est").cast("long").alias("n_est"))


def vocabulary_tokens(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Region tip tokens equal to a vocabulary noun: (tip_id, pos, business_id, token)."""
    return region_vocabulary_tokens(spark, tables_dir, state).select(
        "tip_id", F.col("pos").cast("int").alias("pos"), "business_id", "token")


def business_token_lists(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Per region business, its vocabulary tokens ordered by (tip_id, pos)."""
    return tp.token_lists(region_vocabulary_tokens(spark, tables_dir, state))


def business_token_pieces(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """The lists of ``business_token_lists`` in pieces of bounded length, whatever a business's share of tips."""
    return tp.token_pieces(region_vocabulary_tokens(spark, tables_dir, state))


def business_tip_text(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Per region business, its tip texts ordered by tip_id in one document."""
    tips = region_tip_rows(spark, tables_dir, state).select("tip_id", "business_id", "text")
    return tp.tip_texts(tips).select("business_id", "text", F.col("n_tips").cast("long").alias("n_tips"))


def business_text_pieces(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """The texts of ``business_tip_text`` in pieces of at most 100 tips, whatever a business's share of tips."""
    return tp.text_pieces(region_tip_rows(spark, tables_dir, state).select("tip_id", "business_id", "text"))


def tip_vectors_fixed(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Mean fixed hashed 30-slot vector of each region business's vocabulary tokens."""
    return region_tip_vectors_fixed(spark, tables_dir, state).select("business_id", "vector")


def tip_vectors_all_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business with a corpus-noun token: token count and mean fixed hashed vector."""
    tips = tp.distinct_tips(read_tips(spark, tables_dir).select("tip_id", "business_id", "text"))
    tokens = tp.noun_tokens(tp.tip_tokens(tips, keep=("tip_id", "business_id")), read_lexicon(spark, tables_dir))
    return vectors_of_counts(stored_counts(tokens), feats.TIP_DIM)


def combined_features_fixed(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Fixed business feature rows extended with the fixed tip vector (zeros when none)."""
    rows, _ = bplans.labelled_fixed_rows(read_businesses(spark, tables_dir), state)
    vectors = region_tip_vectors_fixed(spark, tables_dir, state)
    return feats.extend_features(rows, vectors, "vector", feats.TIP_DIM)


def ingest_tips(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> JobResult:
    """Clean tip table: one row per tip_id, flagged ``known`` when its business is listed.

    Tips of unknown businesses are also written to a quarantine output; nothing is dropped.
    """
    tips = tp.distinct_tips(read_tips(spark, tables_dir))
    flagged = tp.with_known(tips, read_businesses(spark, tables_dir)).select(
        "tip_id", "business_id", "user_id", "text", "created_at", "ingested_at", "compliment_count", "known")
    path = out_path or new_output_path(spark, "tips_clean")
    sinks.sink_parquet(flagged, f"{path}/tips")
    clean = spark.read.parquet(f"{path}/tips")
    sinks.sink_parquet(clean.where(~F.col("known")), f"{path}/quarantine")
    return JobResult(clean, path, report("ingest_tips", path=path))


def ingest_tips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_tips(spark, tables_dir).rows


# ---------------------------------------------------------------- DuckDB statements of the results

DISTINCT_TIPS_SQL = """
dtips AS (SELECT DISTINCT ON (tip_id) * FROM tips),
pa_ids AS (SELECT DISTINCT business_id FROM businesses WHERE state = 'PA'),
rtips AS (SELECT * FROM dtips WHERE business_id IN (SELECT business_id FROM pa_ids)),
"""

WORDS_SQL = """
raw_words AS (
  SELECT tip_id, business_id, unnest(range(len(ws))) AS pos, unnest(ws) AS word
  FROM (SELECT tip_id, business_id, regexp_split_to_array(text, '[ \\t\\r\\n]+') AS ws
        FROM {source} WHERE text IS NOT NULL)),
{name} AS (
  SELECT w.tip_id, w.business_id, CAST(w.pos AS INTEGER) AS pos, w.word
  FROM raw_words w LEFT JOIN pos_lexicon l ON lower(w.word) = l.word
  WHERE coalesce(l.tag,
        CASE WHEN w.word = '' OR regexp_matches(w.word, '[^A-Za-z]') THEN 'X'
             WHEN regexp_matches(w.word, '^[A-Z]') THEN 'NNP'
             WHEN suffix(w.word, 'ly') THEN 'RB'
             WHEN suffix(w.word, 'ing') THEN 'VBG'
             WHEN suffix(w.word, 'ed') THEN 'VBD'
             WHEN suffix(w.word, 'ble') THEN 'JJ'
             WHEN suffix(w.word, 's') AND NOT suffix(w.word, 'ss') THEN 'NNS'
             ELSE 'NN' END) = 'NN'),
"""

REGION_NOUNS_SQL = "WITH " + DISTINCT_TIPS_SQL + WORDS_SQL.format(source="rtips", name="nouns")
ALL_NOUNS_SQL = "WITH " + DISTINCT_TIPS_SQL + WORDS_SQL.format(source="dtips", name="nouns")

TOKENS_SQL = """
{name} AS (
  SELECT tip_id, business_id, CAST(pos AS INTEGER) AS pos, token FROM (
    SELECT tip_id, business_id, unnest(range(len(ts))) AS pos, unnest(ts) AS token
    FROM (SELECT tip_id, business_id, string_split(text, ' ') AS ts FROM {source} WHERE text IS NOT NULL))),
"""

REGION_TIPS_SQL = "WITH " + DISTINCT_TIPS_SQL + "done AS (SELECT 1)\nSELECT tip_id, business_id FROM rtips"

ORPHAN_TIPS_SQL = """
SELECT DISTINCT tip_id, business_id FROM tips
WHERE business_id NOT IN (SELECT business_id FROM businesses)
"""

PREVIEW_TIPS_SQL = "WITH " + DISTINCT_TIPS_SQL + \
    "done AS (SELECT 1)\nSELECT tip_id, business_id, text FROM rtips ORDER BY tip_id LIMIT 10"

TIP_TOKENS_SQL = "WITH " + DISTINCT_TIPS_SQL + TOKENS_SQL.format(source="dtips", name="toks") + \
    "done AS (SELECT 1)\nSELECT tip_id, pos, token FROM toks"

TIP_NOUNS_SQL = ALL_NOUNS_SQL + "done AS (SELECT 1)\nSELECT tip_id, pos, word FROM nouns"

RANKED_COUNTS_SQL = """
SELECT term, n, CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank
FROM (SELECT word AS term, count(*) AS n FROM nouns GROUP BY word)"""

NOUN_VOCABULARY_SQL = REGION_NOUNS_SQL + "done AS (SELECT 1)\n" + RANKED_COUNTS_SQL
NOUN_COUNTS_ALL_SQL = ALL_NOUNS_SQL + "done AS (SELECT 1)\n" + RANKED_COUNTS_SQL

SINK_NOUNS_TEXT_SQL = REGION_NOUNS_SQL + \
    "done AS (SELECT 1)\nSELECT tip_id, string_agg(word, ' ' ORDER BY pos) AS line FROM nouns GROUP BY tip_id"

VOCABULARY_TOKENS_BODY_SQL = REGION_NOUNS_SQL + TOKENS_SQL.format(source="rtips", name="toks") + """
vtoks AS (SELECT tip_id, pos, business_id, token FROM toks WHERE token IN (SELECT word FROM nouns)),
"""

VOCABULARY_TOKENS_SQL = VOCABULARY_TOKENS_BODY_SQL + "done AS (SELECT 1)\nSELECT * FROM vtoks"

BUSINESS_TOKEN_LISTS_SQL = VOCABULARY_TOKENS_BODY_SQL + """done AS (SELECT 1)
SELECT business_id, list(token ORDER BY tip_id, pos) AS tokens FROM vtoks GROUP BY business_id"""

BUSINESS_TOKEN_PIECES_SQL = VOCABULARY_TOKENS_BODY_SQL + """placed AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY business_id ORDER BY tip_id, pos) - 1) // 1000 AS INTEGER) AS piece
  FROM vtoks)
SELECT business_id, piece, list(token ORDER BY tip_id, pos) AS tokens FROM placed GROUP BY business_id, piece"""

BUSINESS_TIP_TEXT_SQL = "WITH " + DISTINCT_TIPS_SQL + """done AS (SELECT 1)
SELECT business_id, string_agg(text, ' ' ORDER BY tip_id) AS text, count(*) AS n_tips
FROM rtips WHERE text IS NOT NULL GROUP BY business_id"""

BUSINESS_TEXT_PIECES_SQL = "WITH " + DISTINCT_TIPS_SQL + """placed AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY business_id ORDER BY tip_id) - 1) // 100 AS INTEGER) AS piece
  FROM rtips WHERE text IS NOT NULL)
SELECT business_id, piece, string_agg(text, ' ' ORDER BY tip_id) AS text, count(*) AS n_tips
FROM placed GROUP BY business_id, piece"""

HASHED_TOKEN_VECTORS_SQL = """
slots30 AS (SELECT range AS j FROM range(30)),
tv AS (
  SELECT business_id, j,
         avg((CAST(('0x' || substr(md5('12345:' || token || ':' || CAST(j AS VARCHAR)), 1, 8)) AS BIGINT)
              % 2049 - 1024) / 1024.0) AS v, count(*) AS n
  FROM vtoks, slots30 GROUP BY 1, 2),
tip_vectors AS (SELECT business_id, max(n) AS n_tokens, list(v ORDER BY j) AS vector FROM tv GROUP BY 1),
"""

TIP_VECTORS_FIXED_SQL = VOCABULARY_TOKENS_BODY_SQL + HASHED_TOKEN_VECTORS_SQL + \
    "done AS (SELECT 1)\nSELECT business_id, vector FROM tip_vectors"

TIP_VECTORS_ALL_FIXED_SQL = ALL_NOUNS_SQL + TOKENS_SQL.format(source="dtips", name="toks") + """
vtoks AS (SELECT tip_id, pos, business_id, token FROM toks WHERE token IN (SELECT word FROM nouns)),
""" + HASHED_TOKEN_VECTORS_SQL + "done AS (SELECT 1)\nSELECT business_id, n_tokens, vector FROM tip_vectors"

COMBINED_FEATURES_FIXED_SQL = bplans.FIXED_ROWS_PREFIX_SQL + "," + \
    DISTINCT_TIPS_SQL + WORDS_SQL.format(source="rtips", name="nouns") + \
    TOKENS_SQL.format(source="rtips", name="toks") + """
vtoks AS (SELECT tip_id, pos, business_id, token FROM toks WHERE token IN (SELECT word FROM nouns)),
""" + HASHED_TOKEN_VECTORS_SQL + """done2 AS (SELECT 1)
SELECT f.business_id, f.label,
       list_concat(f.features, coalesce(t.vector, list_transform(range(30), lambda x: 0.0))) AS features
FROM fixed_rows f LEFT JOIN tip_vectors t USING (business_id)"""

INGEST_TIPS_SQL = """
SELECT DISTINCT ON (tip_id) tip_id, business_id, user_id, text, created_at, ingested_at, compliment_count,
       business_id IN (SELECT business_id FROM businesses) AS known
FROM tips"""
