"""The operators applied to whole tables, each a function of ``(spark, tables_dir)``.

Tables are Parquet datasets ``documents``, ``labels``, ``pages`` and ``embeddings`` below one folder.
Tokenizer files lie in the folder that environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import (byte_bpe, code_search, language, lexical_search, packing, quality, sharding, simhash,
                           token_shards, toxicity, url_policy, vector_codes, vector_dedup)
from ratinglab.llm.tokens import read_file, tokenizer_file
from ratinglab.session import new_output_path
from ratinglab.sources.tables import table_path

BYTE_LEVEL_RANKS = "byte_bpe_50k.tiktoken"
FOLDING_TOKENIZER = "word_bpe_49k.json"
SHUFFLE_KEY = 20240611
NEIGHBOURS = 10
#: (host, path prefix, verdict)
URL_RULES = [
    ("com", "/", url_policy.ALLOW),
    ("example.com", "/en/", url_policy.BLOCK),
    ("www.example.com", "/en/", url_policy.ALLOW),
    ("net", "/es/", url_policy.BLOCK),
    ("net", "/fr/", url_policy.BLOCK),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(folds: int) -> F.Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token sequences in shuffled order; one row per sequence as read back."""
    return token_shards.materialise(read(spark, tables_dir, "documents"), new_output_path(spark, "token-shards"),
                                    read_file(tokenizer_file(BYTE_LEVEL_RANKS)), SHUFFLE_KEY)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out of fitting."""
    docs = read(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read(spark, tables_dir, "labels").where(fold(5) != 0))
    score = quality.quality_score("text", model)
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.CUT).cast("int"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the url rules and the pages it redirects to or calls canonical."""
    return url_policy.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), read_file(tokenizer_file(FOLDING_TOKENIZER)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows, by the signs of their components, to every hundredth embedding."""
    codes = read(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), code_search.sign_code("embedding").alias("code"))
    return code_search.nearest_codes(codes, codes.where("id % 100 = 0"), NEIGHBOURS).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of fitting."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit_language(docs.where(fold(4) != 2))
    found = language.language_of(docs, "text", model)
    return docs.select("doc_id", (fold(4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    ranks = read_file(tokenizer_file(BYTE_LEVEL_RANKS))
    decoded = byte_bpe.decode(byte_bpe.encode(read(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and group of near copies of each embedding."""
    return vector_dedup.near_vectors(read(spark, tables_dir, "embeddings"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with their place in the shard."""
    return sharding.shard_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its error and that of all embeddings with its label."""
    coded, books = vector_codes.compress_vectors(read(spark, tables_dir, "embeddings"))
    return vector_codes.with_label_totals(coded).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.digest_of(books)).alias("codebooks_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of fitting."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, tables_dir, "labels").where(fold(5) != 0))
    score = toxicity.toxicity_score(docs, "text", model)
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.CUT).cast("int"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return lexical_search.best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
