"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are filed by each of a few segments. A search looks up the segments' values within a growing radius
and verifies what it finds. Once all segments up to number ``s`` were searched within radius ``r``, and the
others within ``r - 1``, every code within ``segments * r + s`` bits has been found; the search ends when
the k-th best found lies within that distance. Queries meet the codes in blocks of bounded size.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.session import shared_dir

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS
BLOCK_CODES, BLOCK_QUERIES = 16_384, 128


def sign_code(vector: str) -> Column:
    """A bit for each of up to 64 components: 1 if it is positive. Null for null, empty and longer vectors."""
    bits = F.expr(f"aggregate(transform({vector}, (x, i) -> if(x > 0, shiftleft(1L, i), 0L)), 0L, (a, b) -> a | b)")
    return F.when(F.size(vector).between(1, BITS), bits)


@lru_cache(maxsize=None)
def flips(radius: int) -> np.ndarray:
    """All segment masks with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.int64)


class SegmentIndex:
    """Codes filed by the value of each segment."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order, self.begins = [], []
        for segment in range(SEGMENTS):
            values = self._value(codes, segment)
            self.order.append(np.argsort(values, kind="stable"))
            self.begins.append(np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << WIDTH)))))

    @staticmethod
    def _value(codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> np.uint64(segment * WIDTH) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, k: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to the distance at which ``k`` rows are reached.

        ``rows`` has how many rows each code stands for.
        """
        distance = np.full(len(self.codes), BITS + 1, np.int64)
        reached = np.zeros(BITS + 2, np.int64)
        for radius in range(WIDTH + 1):
            for segment in range(SEGMENTS):
                values = self._value(np.array([query]), segment)[0] ^ flips(radius)
                begin, end = self.begins[segment][values], self.begins[segment][values + 1]
                sizes = end - begin
                steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                met = self.order[segment][np.repeat(begin, sizes) + steps]
                met = met[distance[met] > BITS]
                distance[met] = np.bitwise_count(self.codes[met] ^ query)
                reached += np.bincount(distance[met], rows[met], BITS + 2).astype(np.int64)
                covered = min(SEGMENTS * radius + segment, BITS)
                if reached[:covered + 1].sum() >= k:
                    last = int(np.searchsorted(np.cumsum(reached), k))
                    near = np.flatnonzero(distance <= last)
                    return near, distance[near]
        near = np.flatnonzero(distance <= BITS)
        return near, distance[near]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` rows of ``codes`` nearest to each query, the query's own id
    left out. Equal distances are ordered by id.

    Both tables have (id, code), code being a bigint; rows without a code neither search nor are found.
    Rows repeating an id and code count once. Queries get fewer rows if ``codes`` has fewer.
    """
    spark = codes.sparkSession
    shared_dir(spark)
    wanted = k + 1
    codes = codes.select("id", "code").where("code is not null").distinct()
    asked = queries.select(F.col("id").alias("query_id"), "code").where("code is not null").distinct().checkpoint()
    first = Window.partitionBy("code").orderBy("id")
    filed = (codes.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= wanted)
             .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")).checkpoint())
    sought = asked.select("code").distinct()
    blocks = -(-filed.count() // BLOCK_CODES) or 1
    shares = -(-sought.count() // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = filed.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int").alias("block"),
                         every(shares).alias("share"), "code", "ids")
    probes = sought.select(every(blocks).alias("block"),
                           F.pmod(F.xxhash64("code"), F.lit(shares)).cast("int").alias("share"), "code")

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        found: dict[str, list] = {"code": [], "id": [], "distance": []}
        if len(held) and len(asking):
            ids = held["ids"].to_pylist()
            index = SegmentIndex(held["code"].to_numpy().view(np.uint64))
            rows = np.fromiter(map(len, ids), np.int64, len(ids))
            for code in asking["code"].to_pylist():
                near, distance = index.nearest(np.int64(code).view(np.uint64), wanted, rows)
                best = sorted((d, i) for n, d in zip(near.tolist(), distance.tolist(), strict=True) for i in ids[n])
                for d, i in best[:wanted]:
                    found["code"].append(code)
                    found["id"].append(i)
                    found["distance"].append(d)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    near = (index.groupBy("block", "share").cogroup(probes.groupBy("block", "share"))
            .applyInArrow(search, "code long, id long, distance long"))
    by_code = Window.partitionBy("code").orderBy("distance", "id")
    best = near.withColumn("nth", F.row_number().over(by_code)).where(F.col("nth") <= wanted)
    by_query = Window.partitionBy("query_id").orderBy("distance", "id")
    return (asked.join(best, "code").where("id <> query_id").withColumn("rank", F.row_number().over(by_query))
            .where(F.col("rank") <= k).select("query_id", "rank", "id", F.col("distance").cast("int").alias("distance")))
