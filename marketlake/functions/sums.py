"""Null-aware sum across columns."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if_exists(*cols: Column) -> Column:
    """Add columns treating null as 0, but give null when every input is null.

    (null, null) -> null, (1, null) -> 1, (5, -5) -> 0, no inputs -> null.
    NaN is not null, so it propagates.
    """
    if not cols:
        return F.lit(None)
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])
    return F.when(F.coalesce(*cols).isNotNull(), total)
