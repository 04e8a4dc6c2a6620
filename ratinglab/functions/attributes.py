"""Column expressions over one attribute entry, a ``Key: Value`` text.

Listings carry attributes as an array of texts. Two keys are read from an entry: the dictionary
key (text before the first ``:``) and the row key (text before the first ``": "``). They differ
for entries without a space after the colon, such as ``Odd:NoSpace``, which therefore never find
their dictionary key and get no feature column.

The value is encoded by the first matching rule, each a case-sensitive substring test on the
whole entry, key included:

1. contains ``True`` -> 1
2. contains ``False`` or ``none`` -> 0
3. contains ``RestaurantsPriceRange`` -> the entry's last character as a digit, null if it is not 0-9
4. otherwise -> 1

So ``WiFi: no`` and ``Caters: false`` encode as 1, and a nested value is 1 when any part is True.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of the value encoding, tested in this order on the whole entry.
TRUE_MARKERS = ("True",)
FALSE_MARKERS = ("False", "none")
PRICE_MARKER = "RestaurantsPriceRange"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dict_key(entry: Column | str) -> Column:
    """Text before the first ':' (the whole entry if it has none)."""
    return F.substring_index(_c(entry), ":", 1)


def row_key(entry: Column | str) -> Column:
    """Text before the first ': ' (the whole entry if it has none)."""
    return F.substring_index(_c(entry), ": ", 1)


def _contains_any(entry: Column, markers) -> Column:
    cond = F.lit(False)
    for marker in markers:
        cond = cond | entry.contains(marker)
    return cond


def encode_value(entry: Column | str, true_markers=TRUE_MARKERS, false_markers=FALSE_MARKERS,
                 price_marker: str = PRICE_MARKER) -> Column:
    """Integer value of an entry by the four rules in the module docstring."""
    e = _c(entry)
    last = F.substring(e, -1, 1)
    price = F.when(last.rlike("^[0-9]$"), last.cast("int"))
    return (
        F.when(_contains_any(e, true_markers), F.lit(1))
        .when(_contains_any(e, false_markers), F.lit(0))
        .when(e.contains(price_marker), price)
        .otherwise(F.lit(1))
    )
