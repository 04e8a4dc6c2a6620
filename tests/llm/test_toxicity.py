"""Toxicity scores: held-out accuracy on made-up texts, odd texts and tables."""

import random

import numpy as np

from ratinglab.llm import jobs, toxicity

#: made-up words that stand for insults
INSULTS = ["grobnik", "flumpert", "zwackel"]


def made_up(rng, n, insults=0):
    words = ["".join(rng.choices(["ta", "re", "mi", "lo", "ne", "su", "ka"], k=rng.randint(1, 4))) for _ in range(n)]
    for _ in range(insults):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def classes(rng, n):
    return [made_up(rng, rng.randint(30, 200), 3) for _ in range(n)], [made_up(rng, rng.randint(30, 200)) for _ in range(n)]


def test_insults_are_told_from_ordinary_words_in_unseen_texts():
    rng = random.Random(1)
    model = toxicity.fit_texts(*classes(rng, 300))
    toxic, ordinary = classes(rng, 100)
    assert (model.score(toxic) >= toxicity.CUT).mean() > 0.95
    assert (model.score(ordinary) < toxicity.CUT).mean() > 0.95
    late = made_up(rng, 20_000) + " " + " ".join(INSULTS)
    assert model.score([late])[0] > model.score([late[:-30]])[0]


def test_odd_texts_and_classes():
    rng = random.Random(2)
    model = toxicity.fit_texts(*classes(rng, 30))
    odd = model.score([None, "", " \n", "?!", "x" * 100_000, "\ud800", "日本語の文章"])
    assert ((odd >= 0) & (odd <= 1)).all() and (odd[:4] < toxicity.CUT).all()
    assert toxicity.fit_texts([], ["a"] * 9).score(["a", None]).tolist() == [0, 0]
    assert len(toxicity.fit_texts(["a"] * 3, ["b"] * 3).score(["a"])) == 1


def test_only_labels_outside_the_held_out_fold_are_learnt_from(spark, monkeypatch, scratch):
    rng = random.Random(3)
    toxic, ordinary = classes(rng, 60)
    docs = [(i, text, i) for i, text in enumerate(toxic + ordinary)] + [(500, None, 0), (501, "", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, label int").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(120)] + [(500, 1), (501, None), (999, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    learnt = []
    fit = toxicity.fit_texts
    monkeypatch.setattr(toxicity, "fit_texts", lambda a, b: learnt.extend([a, b]) or fit(a, b))
    rows = {r["doc_id"]: r for r in jobs.document_toxicity(spark, scratch).collect()}
    held = {i for i, r in rows.items() if r["held_out"]}
    assert len(rows) == len(docs) and 10 < len(held) < 50
    assert sorted(learnt[0]) == sorted(t for i, t in enumerate(toxic) if i not in held)
    assert sorted(learnt[1]) == sorted(t for i, t in enumerate(ordinary, 60) if i not in held)
    assert np.mean([r["predicted"] == (i < 60) for i, r in rows.items()]) > 0.9
