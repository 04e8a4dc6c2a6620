"""Fixed hashed word vectors and array arithmetic as column expressions.

Slot ``j`` of the fixed vector of word ``w`` is ``(h(w + ':' + j) mod 2049 - 1024) / 1024``,
with ``h`` the seeded hash. The values are multiples of 1/1024 in [-1, 1], so sums of them are
exact in floating point and a mean does not depend on summation order. They stand in for a
learned embedding wherever every value must be checkable.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.functions.hashing import seeded_hash

HASH_BUCKETS = 2049
HASH_OFFSET = 1024
HASH_SCALE = 1024.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hashed_word_vector(word: Column | str, dim: int) -> Column:
    """array<double> of ``dim`` slots for one word."""
    w = _c(word)
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda j: (seeded_hash(F.concat(w, F.lit(":"), j.cast("string"))) % HASH_BUCKETS - HASH_OFFSET)
        / HASH_SCALE,
    )


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def mean_hashed_vector(word_list: Column | str, dim: int) -> Column:
    """Per-slot mean of the fixed vectors of an array's words; repeats count, empty gives zeros."""
    ws = _c(word_list)
    summed = F.aggregate(
        ws, zeros(dim),
        lambda acc, w: F.zip_with(acc, hashed_word_vector(w, dim), lambda a, b: a + b),
    )
    n = F.size(ws)
    return F.when(n > 0, F.transform(summed, lambda s: s / n)).otherwise(zeros(dim))


def slot_sums(vector: Column | str, dim: int, weight: Column | None = None, prefix: str = "_s"):
    """Aggregate expressions summing each slot of an array column, optionally weighted.

    A fixed number of ``sum`` aggregates keeps the aggregation hash-based with map-side
    partial sums, so a group holding a large share of rows is reduced before the shuffle.
    """
    v = _c(vector)
    return [F.sum(v[j] * weight if weight is not None else v[j]).alias(f"{prefix}{j}") for j in range(dim)]


def array_from_slots(dim: int, divisor: Column | None = None, prefix: str = "_s") -> Column:
    cols = [F.col(f"{prefix}{j}") for j in range(dim)]
    if divisor is not None:
        cols = [c / divisor for c in cols]
    return F.array(*cols)


def densify(vector: Column | str) -> Column:
    """A dense ML vector with the same values as a sparse or dense one."""
    return array_to_vector(vector_to_array(_c(vector)))
