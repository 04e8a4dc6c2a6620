"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by three sign flips and fast Hadamard transforms, and hashed to the closest of the
axes' ends. A bucket joins several such hashes. Each of a few tables files a vector in its own bucket and
in the one it nearly fell into (multiprobe), and vectors that share a bucket are verified by their cosine
in double precision. A pair that meets in several buckets counts in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.cells import CELL, pair_cells
from ratinglab.llm.components import connected_components, spanning_links
from ratinglab.session import shared_dir

TABLES, HASHES, PROBES, TURNS = 4, 3, 3, 3
SEED = 20240611


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    count, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
        step *= 2
    return rows


def buckets(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> np.ndarray:
    """(rows x tables x probes) bucket numbers, each vector's own first.

    A further bucket replaces one hash by its runner-up, starting where the two were closest.
    """
    rng = np.random.default_rng(SEED)
    count, size = vectors.shape
    width = max(2, 1 << (size - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - size)))
    found = np.empty((count, tables, probes), np.int64)
    for table in range(tables):
        own, second, gap = [], [], []
        for _ in range(hashes):
            turned = padded
            for _ in range(TURNS):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width)) / np.sqrt(width)
            top = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            value = np.take_along_axis(turned, top, axis=1)
            swap = np.abs(value[:, 1]) > np.abs(value[:, 0])
            top[swap], value[swap] = top[swap][:, ::-1], value[swap][:, ::-1]
            ends = top * 2 + (value < 0)
            own.append(ends[:, 0])
            second.append(ends[:, 1])
            gap.append(np.abs(value[:, 0]) - np.abs(value[:, 1]))
        weight = (2 * width) ** np.arange(hashes)
        own, second = np.stack(own, 1), np.stack(second, 1)
        found[:, table, 0] = own @ weight
        closest = np.argsort(np.stack(gap, 1), axis=1, kind="stable")
        for probe in range(1, probes):
            changed = closest[:, probe - 1, None] == np.arange(hashes)
            found[:, table, probe] = np.where(changed, second, own) @ weight
    return found


def _with_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        filed: list = [None] * len(vectors)
        for size in set(map(len, vectors)):
            rows = [i for i, v in enumerate(vectors) if len(v) == size]
            for i, numbers in zip(rows, buckets(unit_rows([vectors[i] for i in rows])), strict=True):
                filed[i] = numbers.ravel()
        yield batch.append_column("buckets", pa.array(filed, pa.list_(pa.int64())))


def unit_rows(vectors: list) -> np.ndarray:
    """Rows of length 1 in double precision; scaled first, so that no square overflows or vanishes."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row: how many other rows with the same label have a
    cosine of at least ``least``, the smallest id reachable over such links, and whether it is the row's own.

    Vectors that are null, empty or zero, hold null or non-finite numbers, or have no label link with
    nothing; nor do vectors of different lengths. Equal vectors are compared once and counted as often as
    they occur. Ids are taken as unique: rows that repeat an id share the links of all of them.
    """
    shared_dir(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    digest = [F.xxhash64("vector").alias("digest_a"), F.xxhash64(F.lit(1), F.col("vector"), F.lit(1)).alias("digest_b")]
    key = ["label", "digest_a", "digest_b"]
    keyed = rows.where(usable).select("*", *digest)
    classes = (keyed.groupBy(*key).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                       F.any_value("vector").alias("vector")))
    filed = classes.mapInArrow(_with_buckets, f"{_ddl(classes)}, buckets array<bigint>").checkpoint()
    postings = filed.select("id", "label", "copies", "vector", "buckets", F.posexplode("buckets").alias("slot", "bucket"))
    postings = postings.select("*", F.size("vector").alias("width"), F.expr(f"slot div {PROBES}").cast("int").alias("table")).drop("slot")

    def linked(cell: pa.Table) -> pa.Table:
        unit, ids = unit_rows(cell["vector"].to_pylist()), cell["id"].to_numpy()
        close = np.triu(unit @ unit.T >= least, 1)
        if cell["cell_a"][0] != cell["cell_b"][0]:
            part = cell["part"].to_numpy()
            close &= part[:, None] != part[None, :]
        a, b = np.nonzero(close)
        numbers = np.array(cell["buckets"].to_pylist()).reshape(len(ids), TABLES, PROBES)
        here = np.zeros(len(a), bool)
        for at in range(0, len(a), 1 << 16):
            left, right = numbers[a[at:at + (1 << 16)]], numbers[b[at:at + (1 << 16)]]
            common = (left[:, :, :, None] == right[:, :, None, :]).any(axis=3)
            first = common.reshape(len(left), -1).argmax(axis=1)
            table = first // PROBES
            smallest = np.where(common, left, np.iinfo(np.int64).max)[np.arange(len(left)), table].min(axis=1)
            here[at:at + (1 << 16)] = (table == cell["table"][0].as_py()) & (smallest == cell["bucket"][0].as_py())
        a, b, copies = a[here], b[here], cell["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = np.flatnonzero(links)
        tree = spanning_links(zip(ids[a].tolist(), ids[b].tolist(), strict=True))
        return pa.table({"id": pa.array(np.concatenate([ids[some], [x for x, _ in tree]]).astype(np.int64)),
                         "links": pa.array(np.concatenate([links[some], np.zeros(len(tree))]).astype(np.int64)),
                         "other": pa.array([None] * len(some) + [y for _, y in tree], pa.int64())})

    bucket = ["label", "width", "table", "bucket"]
    # cells are small but costly, so they are dealt to a set number of tasks, not merged by size
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (pair_cells(postings, bucket, "id").repartition(tasks, *bucket, *CELL).groupBy(*bucket, *CELL)
             .applyInArrow(linked, "id long, links long, other long").checkpoint())
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null"), "id", "other")
    judged = (filed.select(*key, "id", "copies").join(counts, "id", "left")
              .join(groups, F.col("id") == F.col("node"), "left")
              .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked_rows = keyed.select("id", *key).join(judged, key).select("id", "n_links", "component_id")
    return linked_rows.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
