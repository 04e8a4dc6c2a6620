import random

from ratinglab.llm.cells import CELL, pair_cells
from ratinglab.llm.components import connected_components, spanning_links


def reachable(links):
    """Smallest node reachable from each node, by repeated search."""
    around = {}
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(around):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack.extend(around[node])
    return found


def test_random_graphs_chains_and_a_hub(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    links += [(n, n + 1) for n in range(1000, 1060)] + [(5000, n) for n in range(5001, 5400)]
    links = [x for x in links if x[0] != x[1]]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert dict(map(tuple, got)) == reachable(links)
    assert len(got) == len({r.node for r in got})


def test_nulls_loops_and_no_links(spark):
    links = spark.createDataFrame([("x", None), ("y", "y"), ("b", "a"), ("b", "a")], "a string, b string")
    assert sorted(map(tuple, connected_components(links, "a", "b").collect())) == [("a", "a"), ("b", "a")]
    assert connected_components(links.limit(0), "a", "b").count() == 0


def test_spanning_links_keep_components():
    links = [(a, b) for a in range(20) for b in range(a)] + [(30, 31)]
    kept = spanning_links(links)
    assert len(kept) == 20 and reachable(kept) == reachable(links)


def test_two_rows_of_a_key_meet_in_exactly_one_cell(spark):
    rows = spark.createDataFrame([(i, "hot") for i in range(40)] + [(99, "alone"), (100, None), (101, None)],
                                 "id long, key string")
    cells = {}
    for r in pair_cells(rows, ["key"], "id", part_rows=6).collect():
        cells.setdefault((r.key, *(r[c] for c in CELL)), []).append((r.id, r.part))
    met = [frozenset((a, b)) for (_, x, y), members in cells.items() for a, p in members for b, q in members
           if a < b and (x == y or p != q)]
    assert len(met) == len(set(met)) == 40 * 39 // 2
    assert max(map(len, cells.values())) < 30
