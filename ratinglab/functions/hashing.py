"""A portable seeded hash, so splits and shuffles are reproducible in any engine.

``h(x)`` is the first 8 hex digits of the MD5 of the UTF-8 text ``'12345:' + x``, read as an
unsigned 32-bit integer. It depends only on the value, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text put before every hashed value; 12345 is the seed of the reproducible splits and shuffles.
HASH_PREFIX = "12345:"
HASH_RANGE = 2 ** 32


def seeded_hash(value: Column | str) -> Column:
    """``h(value)`` as a bigint in ``[0, 2^32)``; value is a string column."""
    col = F.col(value) if isinstance(value, str) else value
    digest = F.md5(F.concat(F.lit(HASH_PREFIX), col))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
