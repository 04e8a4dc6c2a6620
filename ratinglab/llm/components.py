"""Connected components of a link table, by alternating star contraction.

Each round re-links every node to the smallest node around it: first the larger neighbours of each
node (large star), then the smaller ones (small star). Rounds grow with the logarithm of the longest
chain. Only minima are aggregated, never lists of neighbours, so a node that a third of all rows link
to is summed up before the shuffle, and the joins that follow may be split when a key is hot. Every
round is checkpointed to the shared folder, which cuts lineage and survives a lost executor.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.session import shared_dir


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _downward(links: DataFrame) -> DataFrame:
    """Links as (larger node, smaller node), each once, without loops."""
    return links.where("hi <> lo").select(
        F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    smallest = both.groupBy("hi").agg(F.min("lo").alias("around"))
    return both.join(smallest, "hi").where("lo > hi").select(
        F.col("lo").alias("hi"), F.least("around", "hi").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("hi").agg(F.min("lo").alias("around"))
    moved = links.join(smallest, "hi").where("lo <> around").select(
        F.col("lo").alias("hi"), F.col("around").alias("lo"))
    return moved.unionByName(smallest.select("hi", F.col("around").alias("lo"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every node named in ``links`` with the smallest node reachable from it.

    Links with a null end are ignored, loops only name their node nowhere else linked, and an empty
    table gives no rows. Nodes may be of any ordered type.
    """
    shared_dir(links.sparkSession)
    links = _downward(links.select(F.col(left).alias("hi"), F.col(right).alias("lo"))).checkpoint()
    before, now = None, _digest(links)
    while now != before:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _digest(links)
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def spanning_links(links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The links that join two so far separate sets: same components, fewer links than nodes."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    kept = []
    for a, b in links:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[ra] = rb
            kept.append((a, b))
    return kept
