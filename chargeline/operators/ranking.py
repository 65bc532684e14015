"""Ranking operators: top-k, top-n per group, shares and group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """First ``k`` rows by ``order``; ties are broken by ``tie_break`` ascending, NULL last.

    An ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    partition keeps its own k best rows, so nothing is fully sorted.
    """
    return df.orderBy(*order, *[F.asc_nulls_last(F.col(f"`{c}`")) for c in tie_break]).limit(k)


def rank_in_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                  name: str = "rank") -> DataFrame:
    """Rank within each group; equal values share a rank and the next rank skips (1, 1, 3)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def top_n_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked ``<= n`` within their group, ties at the cut included.

    Comparing the rank with a literal lets Spark insert a ``WindowGroupLimit`` before the
    shuffle, so only the best ``n`` rows per group and partition travel.
    """
    return rank_in_group(df, partition, order, name).where(F.col(name) <= F.lit(n))


def share_of_total(df: DataFrame, value: str, name: str = "share_pct") -> DataFrame:
    """Each row's percentage of the column total over all rows of ``df``.

    Meant for already-limited frames (a top-k result): the total is a one-partition window.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.lit(100.0) * F.col(value), total))


def group_totals(df: DataFrame, partition: Sequence[str], value: str, name: str) -> DataFrame:
    """Each row with the sum of ``value`` over the rows of its group."""
    return df.withColumn(name, F.sum(F.col(value)).over(Window.partitionBy(*partition)))
