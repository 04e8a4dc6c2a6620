"""Vector codes against a plain computation with Python integers."""

import math

import numpy as np
import pytest

from ratinglab.llm import vector_codes as vc


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by measuring every entry in every round."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(kept[i])[p] for i in sorted(kept)[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for round_ in range(rounds + 1):
        chosen = {i: [min((away(part, e), k) for k, e in enumerate(books[p])) for p, part in enumerate(cut(v))]
                  for i, v in kept.items()}
        if round_ < rounds:
            for p in range(parts):
                for k in range(len(books[p])):
                    own = [cut(kept[i])[p] for i in kept if chosen[i][p][1] == k]
                    if own:
                        books[p][k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    return ({i: (bytes(k for _, k in c), sum(d for d, _ in c)) for i, c in chosen.items()}, books)


@pytest.mark.parametrize("count", [5, 64, 900])
def test_codes_equal_a_plain_search(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.normal(0, 0.3, (12, 32))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(0, 0.05, 32)], i % 3) for i in range(count)]
    rows += [(count, rows[0][1], None), (count + 1, None, 1), (count + 2, [None] + rows[0][1][1:], 1),
             (count + 3, [math.inf] + rows[0][1][1:], 1), (count + 4, [math.nan] + rows[0][1][1:], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = vc.compress_vectors(table)
    expected, expected_books = plain_codes(rows)
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == expected
    assert books.tolist() == expected_books
    totals = {}
    for i, (_, error) in expected.items():
        totals[rows[i][2]] = totals.get(rows[i][2], 0) + error
    for r in vc.with_label_totals(coded).collect():
        assert r["label_error"] == totals[None if r["label"] is None else int(r["label"])]


def test_bounds_spare_most_measurements():
    rng = np.random.default_rng(1)
    book = rng.integers(-100, 100, (64, 4))
    part = rng.integers(-100, 100, (5000, 4))
    near, _ = vc.Near.searched(part, book, 8)
    after = book + rng.integers(-2, 3, book.shape)
    moved = np.sqrt(((after - book) ** 2).sum(axis=1)) * vc.UP
    for stored in (4, 8, 16):
        updated, own, measured = near.updated(part, after, moved, stored)
        exact, away = vc.Near.searched(part, after, 1)
        assert (updated.entries[:, 0] == exact.entries[:, 0]).all() and (own == away).all()
        assert measured.mean() < 8
        assert updated.entries.shape[1] == stored
        every = np.sqrt(vc.squares(part, after[None]))
        assert (updated.bounds <= np.where(np.isinf(updated.bounds), np.inf,
                                           np.take_along_axis(every, updated.entries, 1))).all()


def test_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 1), (2, [], 2)], "vec_id long, embedding array<float>, label int")
    coded, books = vc.compress_vectors(table)
    assert coded.count() == 0 and books.size == 0
    assert vc.with_label_totals(coded).count() == 0
