"""Connected components of links between ids, as joins and aggregates over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.session import cut_lineage


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 with links a[i] - b[i]: the smallest node each can reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the smallest of u and everything linked to it.

    The join is keyed by the complement of u: that makes Spark exchange both sides anew, and such
    exchanges it can split where one node has very many links.
    """
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select(F.bitwise_not("u").alias("k"), F.least("u", "m").alias("m"))
    return links.withColumn("k", F.bitwise_not("u")).join(smallest, "k").drop("k")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node that
    can reach a smaller one.

    ``links`` has two long columns; null ends, loops and repeated links change nothing.  Each round
    moves links towards the smallest neighbour, first for larger and then for smaller neighbours
    (Kiveris et al. 2014), until only stars around the smallest nodes are left.  Rounds grow with the
    logarithm of the longest path.  Every round is written to the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    mark = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        small = _with_smallest(large)
        moved = small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                               F.struct(F.col("u"), F.col("m").alias("v")))).alias("l")).select("l.*")
        stars = cut_lineage(moved.where("u != v").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now
