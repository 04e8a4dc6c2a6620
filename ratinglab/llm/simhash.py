"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is eight positional bytes. Two fingerprints that differ in at most ``b`` bits
differ in at most ``b`` bytes, so they are guaranteed to share ``8 - b`` bytes at equal positions.
The inverted index therefore files each distinct fingerprint under every choice of that many
positional bytes (one byte alone would file 1/256 of the corpus together), tallies the bytes each
pair in a posting list shares, retains those reaching the guaranteed minimum and verifies the bit
distance. A pair shares several lists; only the list of its first shared positions reports it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.cells import CELL, pair_cells
from ratinglab.llm.components import connected_components, spanning_links
from ratinglab.session import shared_dir

HASH_SEED = 42
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CHUNK = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit number.

    Words are what ASCII white space separates, A-Z lower-cased. A bit is set if it is set in over
    half the shingle hashes. Shorter texts are one shingle; null and blank texts give 0.
    """
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """``fingerprint_text`` of a text column, as a signed bigint with the same 64 bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_text(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))
    return of(text)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(left, right) links that connect what lies within ``max_bits``, from distinct (id, fingerprint).

    In each posting cell links that close a circle are left out, so the links of a group of near copies
    stay fewer than its postings while its connected components are those of all its links.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7: eight bytes guarantee a shared one only then")
    matches = 8 - max_bits
    chosen = list(combinations(range(8), matches))
    masks = [sum(0xFF << 8 * p for p in positions) for positions in chosen]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a row makes many postings
    postings = fingerprints.repartition(tasks).select("id", "fingerprint", F.posexplode(
        F.transform(signed, lambda m: F.col("fingerprint").bitwiseAND(m))).alias("positions", "octets"))

    def linked(cell: pa.Table) -> pa.Table:
        bits = cell["fingerprint"].to_numpy().view(np.uint64)
        ids, part = cell["id"].to_numpy(), cell["part"].to_numpy()
        differing = bits[:, None] ^ bits[None, :]
        near = np.triu(np.bitwise_count(differing) <= max_bits, 1)
        if cell["cell_a"][0] != cell["cell_b"][0]:
            near &= part[:, None] != part[None, :]
        a, b = np.nonzero(near)
        shared = differing[a, b].view(np.uint8).reshape(-1, 8) == 0
        tally = np.cumsum(shared, axis=1)
        first = shared & (tally <= matches)
        here = np.isin(np.arange(8), chosen[cell["positions"][0].as_py()])
        reported = (tally[:, -1] >= matches) & (first == here).all(axis=1)
        kept = spanning_links(zip(ids[a[reported]].tolist(), ids[b[reported]].tolist(), strict=True))
        return pa.table({"left": pa.array([x for x, _ in kept], pa.int64()),
                         "right": pa.array([y for _, y in kept], pa.int64())})

    return (pair_cells(postings, ["positions", "octets"], "fingerprint")
            .groupBy("positions", "octets", *CELL).applyInArrow(linked, "left long, right long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing bits.
    Null, empty and blank texts have fingerprint zero and are linked like any other. Rows repeating an
    id each give a row, and their groups are one. Other columns are not read; no rows give no rows.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).cast("long").alias("id"),
                         fingerprint(text_col, shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    reached = connected_components(fingerprint_links(distinct, max_bits), "left", "right")
    groups = distinct.join(reached, distinct["id"] == reached["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs``, all columns, with the document of smallest ``doc_id`` of every group of near copies."""
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    once = docs.join(kept.where("rows = 1"), "doc_id", "leftsemi")
    repeated = docs.join(kept.where("rows > 1"), "doc_id", "leftsemi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).select(docs.columns)
