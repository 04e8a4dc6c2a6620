"""From raw documents to packed training sequences.

Low-quality documents go first, then those without a recognised language; of near copies one stays; the
rest is packed. Each stage is a function of ``(spark, docs, tables_dir)``. ``run`` writes each stage's
result to the shared folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import jobs, language, packing, quality, simhash
from ratinglab.llm.tokens import read_file, tokenizer_file
from ratinglab.session import new_output_path

LEAST_CERTAINTY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a model of the folder's ``labels`` accepts.

    Null and empty texts are scored like others. Repeated rows are judged alike; no rows give no rows.
    """
    model = quality.fit_quality(docs, jobs.read(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= quality.CUT)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose text is in one of the languages that ``docs`` are marked with.

    Null texts and texts without a letter go. Without any marked document, all go.
    """
    found = max(docs.columns, key=len) + "_found"  # clashes with no column
    return (docs.withColumn(found, language.language_of(docs, "text", language.fit_language(docs)))
            .where((F.col(found)["lang_pred"] != language.UNKNOWN) & (F.col(found)["score"] >= LEAST_CERTAINTY))
            .drop(found))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every document lies in the training sequences."""
    return packing.pack_documents(docs, read_file(tokenizer_file(jobs.FOLDING_TOKENIZER)))


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's rows for all documents below ``tables_dir``."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
