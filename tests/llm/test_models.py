import random

import numpy as np

from ratinglab.llm.language import UNKNOWN, fit_language, language_of
from ratinglab.llm.quality import CUT, fit_pairs, fit_quality, quality_score, text_features

ODD = [None, "", " \n ", "123 !?", "x" * 2_000_000]


def made_up_documents(spark, n=600):
    """Invented prose of two languages; every fifth text is junk of repeated words."""
    rng = random.Random(1)
    syllables = {"aa": ["ba", "ra", "sta", "na"], "bb": ["ki", "lim", "ti", "pri"]}
    rows = []
    for i in range(n):
        lang = "aa" if i % 3 else "bb"
        words = ["".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(60)]
        good = i % 5 != 0
        text = " ".join(words) if good else " ".join([words[0]] * 40 + [words[1].upper() + "!!"] * 20)
        rows.append((i, text, lang, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_quality_of_held_out_documents(spark):
    docs = made_up_documents(spark)
    model = fit_quality(docs.drop("quality"), docs.where("doc_id < 400").select("doc_id", "quality"), max_documents=300)
    rows = docs.where("doc_id >= 400").withColumn("score", quality_score("text", model)).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= CUT) == r.quality for r in rows]) > 0.97


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, None), (77, 1), (1, 5)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = [r[0] for r in docs.select(quality_score("text", model)).collect()]
    assert np.allclose(scores, CUT)
    assert docs.limit(0).select(quality_score("text", model)).count() == 0
    assert len(text_features(None)) == len(text_features("A b\nb")) == 10


def test_preferred_rows_score_higher():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 1, (500, 3)), rng.normal(-1, 1, (100, 3))
    model = fit_pairs(good, bad)
    assert (model.score(good)[:100] > model.score(bad)).mean() > 0.97
    assert abs((model.score(np.concatenate([good, bad])) < CUT).mean() - 1 / 6) < 0.01


def test_language_of_held_out_documents(spark):
    docs = made_up_documents(spark)
    model = fit_language(docs.where("doc_id < 400"))
    rows = docs.where("doc_id >= 400").withColumn("found", language_of(docs, "text", model)).collect()
    assert np.mean([r.found.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_language_of_odd_texts_and_without_training(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    model = fit_language(made_up_documents(spark, 60))
    found = [r[0].lang_pred for r in docs.select(language_of(docs, "text", model)).collect()]
    assert found[:4] == [UNKNOWN] * 4 and found[4] in ("aa", "bb")
    nothing = fit_language(docs)
    assert {r[0].lang_pred for r in docs.select(language_of(docs, "text", nothing)).collect()} == {UNKNOWN}
