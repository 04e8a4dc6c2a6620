"""Ranked search against a plain computation, item by item and document by document."""

import math
import random
import re
from collections import Counter

from ratinglab.llm import lexical_search
from ratinglab.llm.terms import terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    expected = set()
    for item, text in set(items):
        scores = []
        for doc, counts in held:
            m = 100 - 75 + 75 * counts.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in plain_terms(text) if counts[t])
            if score > 0:
                scores.append((-score, doc))
        expected |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])}
    return expected


def test_terms_are_runs_of_letters_and_digits():
    for text in ["Ünï-code's 3x  ÀB c\x85d", None, "", " .. ", "日本語 text_with_lines", "A" * 100_000]:
        assert [t.decode() for t in terms(text)] == plain_terms(text)


def test_ranking_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 40)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 7)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(700)]
    docs += [(700 + i, docs[5][1]) for i in range(90)] + [(900, None), (901, ""), (902, "?! ."), (903, text(30_000).upper())]
    items = [(i, text(rng.randint(1, 12))) for i in range(20)]
    items += [items[3], (30, None), (31, "unheard of"), (32, "w0 w0 w0"), (33, docs[5][1]), (34, "W299, w298")]
    found = lexical_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(6),
        spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert {tuple(r) for r in found.collect()} == plain_ranking(docs, items, 5)


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.best_documents(docs, items).collect()] == [(1, 1, 1)]
    assert lexical_search.best_documents(docs.where("false"), items).count() == 0
    assert lexical_search.best_documents(docs, items.where("false")).count() == 0
