"""Column expressions that pair up the elements of an array."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def consecutive_pairs(items: Column | str) -> Column:
    """Return an ``(a, b)`` struct for each pair of adjacent array elements."""
    count = F.greatest(F.size(items) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(items, 1, count).alias("a"), F.slice(items, 2, count).alias("b")
    )


def combinations(items: Column | str) -> Column:
    """Return all ``(a, b)`` element pairs where ``a`` precedes ``b``. Meant for short arrays."""

    def pair_with_subsequent(a: Column, index: Column) -> Column:
        subsequent = F.slice(items, index + 2, F.size(items))
        return F.transform(subsequent, lambda b: F.struct(a.alias("a"), b.alias("b")))

    return F.flatten(F.transform(items, pair_with_subsequent))
