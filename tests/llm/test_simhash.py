import random

import pytest
import xxhash

from ratinglab.llm.simhash import fingerprint_links, fingerprint_text, keep_one_of_each, near_duplicates
from tests.llm.test_components import reachable


def plain_fingerprint(text):
    """Bit by bit, from the definition."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def made_up_texts():
    """Invented texts: random words, copies, copies with one word changed, and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(30):
        text = rng.choices(words, k=150)
        texts.append(" ".join(text))
        for _ in range(rng.randrange(5)):
            text[rng.randrange(150)] = "changed"
            texts.append("  ".join(text))
    return texts + [None, "", " \n\t", "One two", "one TWO", "É\u00a0é x y z", "a b c d " * 40_000, texts[0], texts[0].upper()]


def test_fingerprints_equal_the_definition():
    for text in made_up_texts():
        assert fingerprint_text(text) == plain_fingerprint(text)


def test_components_equal_those_of_all_pairs(spark):
    rows = list(enumerate(made_up_texts()))
    marks = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in marks for b in marks if a != b and (marks[a] ^ marks[b]).bit_count() <= 4]
    expected = reachable(links)
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{marks[i]:016x}", expected.get(i, i)) for i in marks}
    kept = keep_one_of_each(docs.unionByName(docs.where("doc_id < 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({expected.get(i, i) for i in marks})
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [0, 3, 4, 6])
def test_no_link_is_lost_in_a_dense_group(spark, bits):
    rng = random.Random(bits)
    centre = rng.getrandbits(64)
    marks = {rng.getrandbits(64) for _ in range(100)}
    for _ in range(400):
        marks.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))))
    marks = dict(enumerate(marks))
    rows = [(i, m - (1 << 64) if m >> 63 else m) for i, m in marks.items()]
    links = [(a, b) for a in marks for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= bits]
    got = [tuple(r) for r in fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long"), bits).collect()]
    assert all((marks[a] ^ marks[b]).bit_count() <= bits for a, b in got)
    assert reachable(got) == reachable(links)


def test_distances_without_a_guaranteed_byte_are_refused(spark):
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame([], "id long, fingerprint long"), 8)
