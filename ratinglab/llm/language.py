"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training adds up n-gram counts per language; the matrix of log probabilities (languages x buckets) has a
fixed size and is broadcast. Scoring adds up the matrix rows of the n-grams that occur, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
GRAMS = (1, 2, 3)
BATCH_CHARS = 1 << 20
BATCH_GRAMS = 1 << 18


def gram_buckets(codes: np.ndarray, grams: int) -> np.ndarray:
    """The bucket of every run of ``grams`` characters, by a multiplicative hash."""
    mixed = np.full(max(0, len(codes) - grams + 1), grams, np.uint32)
    for i in range(grams):
        mixed = (mixed ^ codes[i:len(codes) - grams + 1 + i]) * np.uint32(2654435761)
        mixed ^= mixed >> np.uint32(15)
    return mixed & np.uint32(BUCKETS - 1)


def text_buckets(text: str | None, chars: int = BATCH_CHARS) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a whole text, lower-cased, in arrays of at most ``chars``; none for null."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    for at in range(0, len(codes), chars):
        for grams in GRAMS:
            yield gram_buckets(codes[at:at + chars + grams - 1], grams)


def gram_counts(text: str | None) -> np.ndarray:
    """How often each bucket occurs in a whole text."""
    return sum((np.bincount(buckets, minlength=BUCKETS) for buckets in text_buckets(text)), np.zeros(BUCKETS))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # (buckets x languages)

    def log_likelihoods(self, texts: list[str | None]) -> np.ndarray:
        """(texts x languages), from the n-grams that occur only."""
        likely = np.zeros((len(texts), len(self.languages)))
        rows, held, size = [], [], 0

        def add_up() -> None:
            if held:
                begins = np.cumsum([0, *map(len, held[:-1])])
                np.add.at(likely, rows, np.add.reduceat(self.log_probabilities[np.concatenate(held)], begins))

        for row, text in enumerate(texts):
            for buckets in text_buckets(text, BATCH_GRAMS):
                if len(buckets):
                    rows.append(row)
                    held.append(buckets)
                    size += len(buckets)
                if size > BATCH_GRAMS:
                    add_up()
                    rows, held, size = [], [], 0
        add_up()
        return likely

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability.

        Languages are equally likely beforehand. Null texts, texts without a letter, and all texts of a
        model that saw no language are ``und`` with score 0.
        """
        found, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for at in range(0, len(texts) if self.languages else 0, 64):
            likely = self.log_likelihoods(texts[at:at + 64])
            best = likely.argmax(axis=1)
            odds = np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
            for i, text in enumerate(texts[at:at + 64]):
                if text and any(map(str.isalpha, text)):
                    found[at + i], sure[at + i] = self.languages[best[i]], 1 / odds[i]
        return found, sure


def fit_language(docs: DataFrame, max_documents: int = 20_000, tasks: int = 32, id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of about ``max_documents`` documents with text and language, drawn by a hash of ids.

    The sample is spread over ``tasks`` tasks, each of which returns one row of counts per language.
    """
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    share = min(1.0, max_documents / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                totals[lang] = totals.get(lang, 0) + gram_counts(text)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen].astype(np.int64)})

    rows = (drawn.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).repartition(tasks)
            .mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.ones((BUCKETS, len(languages)))
    counts[rows["bucket"], [languages.index(x) for x in rows["lang"]]] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)) if languages else counts)


def language_of(docs: DataFrame, text: Column | str, model: LanguageModel) -> Column:
    """A struct (lang_pred, score) for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found, sure = shared.value.predict(list(texts))
        return pd.DataFrame({"lang_pred": pd.Series(found, dtype=object), "score": sure})
    return of(text)
