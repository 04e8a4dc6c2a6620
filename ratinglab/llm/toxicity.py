"""Toxicity scores by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. A text is cut into windows, one
for each word, and every window is compressed with both. Insults shrink with the toxic dictionary only, so
the two lengths tell how much more often such a window stands in toxic text. How much is calibrated on
labelled texts that the dictionaries have not seen, and so are the weights and the threshold by which a
text's most telling windows decide.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.terms import terms

CUT = 0.5
WINDOW_BYTES = 48
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 256
#: Ends every window and both dictionaries. zstandard matches nothing in the last bytes of its input and
#: stores it as it is unless that saves a few bytes; with this tail every match in the window counts.
TAIL = bytes(range(128, 176))
LONGEST = WINDOW_BYTES + len(TAIL) + 24
REMEMBERED = 500_000


def windows(text: str | None) -> set[bytes]:
    """The different words of the whole text, lower-cased, with a space around; long ones in pieces."""
    words = set(terms(text))
    for word in [w for w in words if len(w) > WINDOW_BYTES - 2]:
        words.discard(word)
        words.update(word[at:at + WINDOW_BYTES - 2] for at in range(0, len(word), WINDOW_BYTES - 2))
    return words


def train_dictionary(texts: Iterable[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary of ``texts``; of the texts themselves if they are too few to choose from."""
    folded = [b" " + b" ".join(terms(t)) + b" " for t in texts]
    samples = [t[at:at + SAMPLE_BYTES] for t in folded for at in range(0, len(t), SAMPLE_BYTES)]
    try:
        content = zstandard.train_dictionary(size, [s for s in samples if len(s) > 8], k=10, d=6).as_bytes()
    except zstandard.ZstdError:
        content = b"".join(samples)[-size:]
    return content + TAIL


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=17, hash_log=17, search_log=3, min_match=5, target_length=1,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


class Lengths:
    """Both compressed lengths of windows, as one number; windows seen before are not compressed again."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary, self.known = compressor(toxic), compressor(ordinary), {}

    def of(self, words: set[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, found = self.known, np.empty(len(words), np.int64)
        for i, word in enumerate(words):
            number = known.get(word)
            if number is None:
                window = b" " + word + b" " + TAIL
                number = known[word] = (min(len(self.toxic.compress(window)), LONGEST) * (LONGEST + 1)
                                        + min(len(self.ordinary.compress(window)), LONGEST))
            found[i] = number
        return found


@lru_cache(maxsize=2)
def lengths(toxic: bytes, ordinary: bytes) -> Lengths:
    return Lengths(toxic, ordinary)


def telling(odds: np.ndarray) -> list[float]:
    """The largest log odds among a text's windows, the means of the 2 and 4 largest, how many windows are
    over twice likelier in a toxic text, and how many windows there are, both as logarithms."""
    if not len(odds):
        return [-5.0, -5.0, -5.0, 0.0, 0.0]
    top = np.sort(odds)[::-1]
    return [top[0], top[:2].mean(), top[:4].mean(), np.log1p((top > np.log(2)).sum()), np.log1p(len(top))]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    odds: np.ndarray     # log odds of a toxic text by both compressed lengths
    weights: np.ndarray  # of ``telling``, and the threshold

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Between 0 and 1 for each whole text; ``CUT`` at the threshold. Null counts as empty."""
        if not len(self.weights):
            return np.zeros(len(list(texts)))
        both = lengths(self.toxic, self.ordinary)
        rows = np.array([telling(self.odds[both.of(windows(t))]) for t in texts]).reshape(-1, 5)
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[:-1] + self.weights[-1], -500, 500)))


NOTHING_LEARNT = ToxicityModel(b"", b"", np.zeros(0), np.zeros(0))


def fit_texts(toxic: list[str], ordinary: list[str], seed: int = 0, penalty: float = 1e-3) -> ToxicityModel:
    """Two thirds of the texts train the dictionaries; the rest calibrates. Both classes weigh the same.

    With fewer than three texts on either side nothing is learnt, and every score is 0.
    """
    if min(len(toxic), len(ordinary)) < 3:
        return NOTHING_LEARNT
    rng = np.random.default_rng(seed)
    trained, held = [], []
    for texts in (toxic, ordinary):
        order = rng.permutation(len(texts))
        trained.append(train_dictionary(texts[i] for i in order[len(texts) // 3:]))
        held.append([windows(texts[i]) for i in order[:len(texts) // 3]])
    both = lengths(*trained)
    found = [[both.of(words) for words in texts] for texts in held]
    shares = []
    for texts in found:
        seen = np.full((LONGEST + 1) ** 2, 0.2)
        for numbers in texts:
            seen[np.unique(numbers)] += 1
        shares.append(seen / (len(texts) + 1))
    odds = np.log(shares[0] / shares[1])
    rows = np.array([[*telling(odds[numbers]), 1.0] for texts in found for numbers in texts])
    label = np.repeat([1.0, 0.0], [len(found[0]), len(found[1])])
    weigh = np.where(label == 1, 0.5 / len(found[0]), 0.5 / len(found[1]))
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (weigh * (likely - label)) + penalty * weights
        curve = (rows * (weigh * likely * (1 - likely))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return ToxicityModel(*trained, odds, weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 8_000, max_chars: int = 100_000,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on about ``max_documents`` labelled documents of each class, drawn by a hash of their ids.

    ``labels`` has ids with 1 (toxic) or 0; other values and ids without a document are left out. Texts of
    more than ``max_chars`` characters are not learnt from, which bounds what reaches the driver.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    counts = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = lambda label: int(min(1.0, max_documents / max(1, counts.get(label, 0))) * (1 << 20))
    drawn = usable.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 20))
                         < F.when(F.col("label") == 1, share(1)).otherwise(share(0)))
    rows = (docs.select(id_col, F.col(text_col).alias("text")).where(F.length("text") <= max_chars)
            .join(F.broadcast(drawn), id_col).select("label", "text").toPandas())
    toxic = rows["label"] == 1
    return fit_texts(sorted(rows["text"][toxic]), sorted(rows["text"][~toxic]))


def toxicity_score(docs: DataFrame, text: Column | str, model: ToxicityModel) -> Column:
    """The model's score of each whole text, 0 to 1; null and blank texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts), dtype=float)
    return of(text)
