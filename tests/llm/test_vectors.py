import random

import numpy as np

from ratinglab.llm.code_search import nearest_codes, sign_code
from ratinglab.llm.vector_dedup import buckets, near_vectors, unit_rows
from tests.llm.test_components import reachable


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.03).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(30)]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 8]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None), (601, [1e300] * 16, 1), (602, [1e-300] * 16, 1)]
    usable = [(i, np.array(v) / np.max(np.abs(v)), lab) for i, v, lab in rows
              if lab is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = [(a, b) for a, x, la in usable for b, y, lb in usable
             if a != b and la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98]
    expected = reachable(links)
    counts = {i: sum(a == i for a, _ in links) for i, _, _ in rows}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as kept", "2 as id")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df).collect()}
    assert got == {i: (counts[i], expected.get(i, i), expected.get(i, i) == i) for i, _, _ in rows}
    assert near_vectors(df.limit(0)).count() == 0


def test_nearest_codes_equal_a_full_search(spark):
    rng = random.Random(4)
    codes = {i: rng.getrandbits(64) for i in range(300)}
    codes |= {300 + i: codes[i % 7] ^ (1 << i % 64) for i in range(100)} | {400 + i: codes[3] for i in range(40)}
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()] + [(900, None), (5, codes[5] - (1 << 64) if codes[5] >> 63 else codes[5])]
    df = spark.createDataFrame(signed, "id long, code long")
    got = {}
    for r in sorted(nearest_codes(df, df.where("id % 20 = 0"), 10).collect()):
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    assert got == {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:10]
                   for q in codes if q % 20 == 0}
    assert nearest_codes(df.limit(0), df, 3).count() == 0
    assert nearest_codes(df.where("id < 3"), df.where("id = 0"), 10).count() == 2


def test_sign_codes(spark):
    rows = [([1.0, -1.0, 0.0, 2.0],), ([-1.0] * 63 + [1.0],), (None,), ([],), ([1.0] * 65,)]
    df = spark.createDataFrame(rows, "v array<double>").select(sign_code("v"))
    assert [r[0] for r in df.collect()] == [9, -(1 << 63), None, None, None]


def test_vectors_at_the_least_cosine_share_a_bucket():
    rng = np.random.default_rng(6)
    one, other = (unit_rows(rng.normal(size=(20_000, 64)).tolist()) for _ in range(2))
    across = unit_rows((other - (one * other).sum(axis=1, keepdims=True) * one).tolist())
    near = 0.98 * one + np.sqrt(1 - 0.98 ** 2) * across
    shared = (buckets(one)[:, :, :, None] == buckets(near)[:, :, None, :]).any(axis=(1, 2, 3))
    assert shared.mean() > 0.999
