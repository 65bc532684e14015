"""Array helpers for small per-group value lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_order(a: Column, b: Column) -> Column:
    """Comparator for ``array_sort``: ascending, NULL last."""
    return (F.when(a.isNull() & b.isNull(), 0)
             .when(a.isNull(), 1)
             .when(b.isNull(), -1)
             .when(a < b, -1)
             .when(a > b, 1)
             .otherwise(0))


def distinct_sorted_nulls_last(values: Column) -> Column:
    """Distinct values of ``values`` (a column to aggregate), ascending with NULL last.

    NULL is kept as a value by wrapping each value in a struct before ``collect_set``.
    Meant for low-cardinality columns: the set is held in one aggregation buffer per group.
    """
    wrapped = F.collect_set(F.struct(values.alias("v")))
    return F.transform(F.array_sort(wrapped, lambda a, b: nulls_last_order(a["v"], b["v"])), lambda s: s["v"])
