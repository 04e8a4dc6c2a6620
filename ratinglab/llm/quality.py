"""Document quality scores learned from preference pairs.

Bradley-Terry: the odds that one document is preferred to another are ``exp(s(a) - s(b))``. With a score
linear in a document's features, that is logistic loss on feature differences of (good, bad) pairs. The
score below which a document is rejected is a quantile of the labelled documents' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUT = 0.3
PAIRS_PER_DOCUMENT = 8
SENTENCE_MARKS = " \n\t\r.,;:'\"-()?"
CHUNK = 1 << 20


def text_features(text: str | None) -> list[float]:
    """Shares that describe how a whole text is written; all of a null or blank text are 0.

    Capital letters, digits, exclamation marks and unusual marks among its characters; words equal to the
    word before, words seen before and words without a letter among its words; lines seen before among
    its lines; the mean word length, and 1 if there is any word.
    """
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * 10
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(128, np.int64)
    for at in range(0, len(codes), CHUNK):
        part = codes[at:at + CHUNK]
        counts += np.bincount(part[part < 128], minlength=128)
    chars = len(codes)
    letters = counts[65:91].sum() + counts[97:123].sum()
    digits, usual = counts[48:58].sum(), counts[[ord(c) for c in SENTENCE_MARKS]].sum()
    lines = [line for line in text.split("\n") if line]
    plain = sum(map(str.isalpha, set(words)))
    different = len(set(words))
    return [counts[65:91].sum() / chars, digits / chars, counts[33] / chars,
            (counts.sum() - letters - digits - usual - counts[33]) / chars,
            sum(map(str.__eq__, words, words[1:])) / len(words), 1 - different / len(words),
            1 - plain / different, 1 - len(set(lines)) / len(lines), min(chars / len(words), 50) / 50, 1.0]


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardised features, and the raw score that maps to ``CUT``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1, rising with the raw score; ``CUT`` at the threshold."""
        raw = (features - self.mean) / self.spread @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)) * (1 - CUT) / CUT)


def fit_pairs(good: np.ndarray, bad: np.ndarray, seed: int = 0, penalty: float = 1e-3) -> QualityModel:
    """A model that prefers rows of ``good`` to rows of ``bad``, by Newton steps on random pairs.

    Without rows on either side nothing can be preferred: all weights are 0 and every score is ``CUT``.
    """
    both = np.concatenate([good, bad])
    width = both.shape[1]
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, spread = both.mean(axis=0), both.std(axis=0) + 1e-6
    rng = np.random.default_rng(seed)
    n = PAIRS_PER_DOCUMENT * max(len(good), len(bad))
    differences = (good[rng.integers(len(good), size=n)] - bad[rng.integers(len(bad), size=n)]) / spread
    weights = np.zeros(width)
    for _ in range(25):
        wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        slope = penalty * weights - (differences * wrong[:, None]).mean(axis=0)
        curve = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / n + penalty * np.eye(width)
        weights = weights - np.linalg.solve(curve, slope)
    raw = (both - mean) / spread @ weights
    return QualityModel(mean, spread, weights, float(np.quantile(raw, len(bad) / len(both))))


def features(text: Column | str) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])
    return of(text)


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most about ``max_documents`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ids with 1 (good) or 0 (bad); other values and ids without a document are left out.
    Only the sample's features reach the driver.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    share = min(1.0, max_documents / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(id_col, text_col).join(F.broadcast(drawn), id_col).select(
        "label", features(text_col).alias("features")).toPandas()
    table = np.array(rows["features"].tolist(), float).reshape(len(rows), len(text_features(None)))
    good = rows["label"].to_numpy() == 1
    return fit_pairs(table[good], table[~good])


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The model's score of each whole text, 0 to 1; null and blank texts are scored too."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.array([text_features(t) for t in texts])))
    return of(text)
