"""History keeping over keyed snapshots: latest row per key, changes between consecutive
snapshots and validity periods (type 2 history).

Snapshots are identified by a dense ordinal ``snap_idx`` (0 = oldest); frames carry one row per
(key, snapshot).  Every operator shuffles by the key only, and a key holds at most one row per
snapshot, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def rows_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """NULL-safe equality of all ``columns`` between two aliased sides."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`"))
    return cond


def fingerprint(columns: Sequence[str]) -> Column:
    """64-bit hash of all ``columns``, to compare rows without moving their values; NULL differs from every value."""
    return F.xxhash64(*[part for c in columns for part in (_q(c).isNull(), _q(c))])


def latest_per_key(df: DataFrame, key: str, order: Column, columns: Sequence[str],
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``key``: the ``columns`` of the row with the smallest ``order`` value, plus
    any ``extra`` aggregates over the key's rows.

    A single aggregate (``min_by``) with map-side partial aggregation, one shuffle by key.
    """
    extra = extra or {}
    best = F.min_by(F.struct(*[_q(c) for c in columns]), order).alias("_best")
    return df.groupBy(key).agg(best, *[agg.alias(n) for n, agg in extra.items()]).select(
        key, *[F.col(f"_best.`{c}`").alias(c) for c in columns], *[_q(n) for n in extra])


def with_neighbours(df: DataFrame, key: str, columns: Sequence[str], last_idx: int) -> DataFrame:
    """Compare each (key, snapshot) row with the snapshots before and after it.

    Adds ``prev``, the key's ``columns`` in the preceding snapshot (NULL when it is not listed
    there), and ``leaves``, TRUE when the following snapshot, up to ``last_idx``, does not list it.
    One shuffle by key, in which every row travels once.
    """
    w = Window.partitionBy(key).orderBy("snap_idx")
    i = F.col("snap_idx")
    return df.withColumns({
        "prev": F.when(F.lag("snap_idx").over(w) == i - 1, F.lag(F.struct(*[_q(c) for c in columns])).over(w)),
        "leaves": (i < F.lit(last_idx)) & ~F.lead("snap_idx").over(w).eqNullSafe(i + 1)})


def same_as_previous(columns: Sequence[str]) -> Column:
    """TRUE when all ``columns`` equal those of ``prev`` (NULL equals NULL)."""
    same = F.col("prev").isNotNull()
    for c in columns:
        same = same & _q(c).eqNullSafe(F.col(f"prev.`{c}`"))
    return same


def validity_periods(df: DataFrame, key: str, tracked: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of consecutive snapshots with equal ``tracked`` values, per key.

    Returns ``key``, ``first_idx``, ``last_idx``, the tracked values of each run and the
    smallest value of each ``carry`` column over the run's rows.  A window
    per key (at most one row per snapshot) marks where a run starts; a running sum numbers the
    runs.
    """
    w = Window.partitionBy(key).orderBy("snap_idx")
    starts = F.lag("snap_idx").over(w).isNull() | (F.lag("snap_idx").over(w) != F.col("snap_idx") - 1)
    for c in tracked:
        starts = starts | ~F.lag(_q(c)).over(w).eqNullSafe(_q(c))
    runs = (df.withColumn("_start", starts.cast("int"))
              .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy(key, "_run")
                .agg(F.min("snap_idx").alias("first_idx"), F.max("snap_idx").alias("last_idx"),
                     *[F.first(_q(c)).alias(c) for c in tracked],
                     *[F.min(_q(c)).alias(c) for c in carry])
                .drop("_run"))
