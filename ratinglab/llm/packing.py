"""Packing documents into as few fixed-capacity training sequences as possible.

A grouping genetic algorithm. A solution groups pieces into bins. Crossover injects whole well-filled
bins of one solution into another, removes the bins that then hold a piece twice, and puts the displaced
pieces back where they fit best. Pieces are dealt into blocks of bounded size; several islands evolve
each block in tasks of their own, and their best solutions migrate to the next island between epochs.
A block whose solution needs no more bins than its tokens do is finished.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.tokens import folded_words, folding_memory, slices, texts_of
from ratinglab.session import shared_dir

CAPACITY = 4096
END_OF_TEXT = 1
BLOCK_PIECES = 16_384
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 4, 4, 4
MOST_TASKS = 4096
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's ids and a closing id, cut at ``capacity``.

    ``tokenizer`` is the JSON of a tokenizer that drops white space. Null texts have the closing id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = folding_memory(shared.value)
        for batch in slices(batches):
            flat, bounds = memory.ids(folded_words(texts_of(batch.column(1))))
            rows = []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                for piece, start in enumerate(range(0, b - a + 1, capacity)):
                    ids = flat[a + start:min(a + start + capacity, b)]
                    closing = len(ids) < capacity and start + len(ids) == b - a
                    check = crc32(END_OF_TEXT.to_bytes(4, "little"), crc32(ids)) if closing else crc32(ids)
                    rows.append((doc, piece, start, len(ids) + closing, check))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, pieces: np.ndarray, room: dict[int, int], capacity: int) -> dict[int, int]:
    """Put ``pieces``, in their order, each into the bin it leaves least room in, else into a new bin.

    ``room`` has the free tokens of the open bins and is updated. Bins with equal room are kept together,
    and one integer with a bit for every room that occurs finds the tightest.
    """
    by_room: dict[int, list[int]] = {}
    open_rooms, placed, next_bin = 0, {}, max(room, default=-1) + 1
    for number, free in room.items():
        by_room.setdefault(free, []).append(number)
        open_rooms |= 1 << free
    for piece in pieces.tolist():
        length = int(lengths[piece])
        fitting = open_rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            free, number, next_bin = capacity, next_bin, next_bin + 1
        placed[piece], room[number] = number, free - length
        by_room.setdefault(free - length, []).append(number)
        open_rooms |= 1 << free - length
    return placed


def longest_first(lengths: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    return pieces[np.argsort(-lengths[pieces], kind="stable")]


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, uneven filling, which leaves room together."""
    fill = np.bincount(bins, lengths)
    return -int((fill > 0).sum()), float(((fill / capacity) ** 2).sum())


def crossover(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """``one`` with a random share of the well-filled bins of ``other`` in it, and some of its own emptied."""
    fill = np.bincount(other, lengths)
    used = fill[fill > 0]
    injected = (fill >= np.median(used)) & (rng.random(len(fill)) < rng.random())
    arriving = injected[other]
    broken = rng.random(one.max() + 1) < 0.5 * rng.random()
    broken[one[arriving]] = True
    displaced = np.flatnonzero(broken[one] & ~arriving)
    child = np.where(arriving, one.max() + 1 + other, one)
    settled = np.setdiff1d(np.arange(len(one)), displaced)
    taken = np.bincount(child[settled], lengths[settled])
    room = {int(b): int(capacity - taken[b]) for b in np.unique(child[settled])}
    for piece, number in best_fit(lengths, longest_first(lengths, displaced), room, capacity).items():
        child[piece] = number
    return np.unique(child, return_inverse=True)[1]


def first_solution(lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """All pieces in random order, each put where it fits best."""
    bins = np.zeros(len(lengths), np.int64)
    for piece, number in best_fit(lengths, rng.permutation(len(lengths)), {}, capacity).items():
        bins[piece] = number
    return bins


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, seed: int,
           generations: int = GENERATIONS) -> list[np.ndarray]:
    """The population after some generations, best first. It starts with random solutions if it is empty, and
    ends early once no solution could be better."""
    rng = np.random.default_rng(seed)
    fewest = -(-int(lengths.sum()) // capacity)
    rank = lambda solutions: sorted(solutions, key=lambda s: fitness(lengths, s, capacity), reverse=True)
    population = rank(population or [first_solution(lengths, capacity, rng) for _ in range(POPULATION)])
    for _ in range(generations):
        if -fitness(lengths, population[0], capacity)[0] <= fewest:
            break
        a, b = rng.permutation(len(population))[:2]
        population = rank([*population, crossover(lengths, population[a], population[b], capacity, rng),
                           crossover(lengths, population[0], population[b or a], capacity, rng)])[:POPULATION]
    return population


def pack(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES, seed: int = 0) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each lies without gaps from 0.

    ``pieces`` has ``length`` between 1 and ``capacity``. Repeated rows are pieces of their own. ``pieces``
    is read twice. No rows give no rows.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    blocks = -(-pieces.count() // block_pieces) or 1
    columns = pieces.columns
    grouped = (pieces.withColumn("block", F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(blocks)))
               .groupBy("block").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("pieces")).checkpoint())
    lengths_of = lambda row: np.array(row, np.int64)
    state = grouped.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.col("pieces.length").alias("lengths"), F.array().cast("array<binary>").alias("solutions"))

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = lengths_of(row["lengths"])
                    before = [np.frombuffer(s, "<i4").astype(np.int64) for s in row["solutions"]]
                    after = evolve(lengths, before, capacity, hash((seed, number, row["block"], row["island"])) % 2**32)
                    bins, filled = fitness(lengths, after[0], capacity)
                    yield pa.RecordBatch.from_pylist([{
                        "block": row["block"], "island": row["island"], "lengths": row["lengths"],
                        "solutions": [s.astype("<i4").tobytes() for s in after], "bins": -bins, "filled": filled}],
                        schema=pa.schema([("block", pa.int64()), ("island", pa.int32()),
                                          ("lengths", pa.list_(pa.int64())), ("solutions", pa.list_(pa.binary())),
                                          ("bins", pa.int64()), ("filled", pa.float64())]))
        return run

    evolved = "block long, island int, lengths array<long>, solutions array<binary>, bins long, filled double"
    tasks = min(blocks * ISLANDS, MOST_TASKS)
    for number in range(EPOCHS):
        state = state.repartition(tasks, "block", "island").mapInArrow(epoch(number), evolved).checkpoint()
        if number < EPOCHS - 1:
            elite = state.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int").alias("island"),
                                 F.slice("solutions", 1, 1).alias("elite"))
            state = state.join(elite, ["block", "island"]).select(
                "block", "island", "lengths", F.concat("solutions", "elite").alias("solutions"))
    best = state.groupBy("block").agg(F.min_by(F.get("solutions", F.lit(0)), F.struct("bins", "island")).alias("bins"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, solution in zip(*batch.columns, strict=True):
                table = pa.Table.from_struct_array(rows.values)
                lengths, bins = table["length"].to_numpy(), np.frombuffer(solution.as_py(), "<i4")
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(lengths[order])
                begins = np.concatenate(([0], ends[:-1]))
                first = np.concatenate(([True], bins[order][1:] != bins[order][:-1]))
                offset = np.empty(len(bins), np.int64)
                offset[order] = begins - np.maximum.accumulate(np.where(first, begins, 0))
                table = table.append_column("sequence_id", pa.array((block.as_py() << 32) + bins.astype(np.int64)))
                yield from table.append_column("offset", pa.array(offset)).to_batches()

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return (grouped.join(best, "block").select("block", "pieces", "bins")
            .mapInArrow(places, f"{kinds}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``docs``.

    Only documents of over ``capacity`` ids are cut. Rows repeating an id are packed each on its own.
    Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer, capacity, id_col, text_col).checkpoint(), capacity)
