"""Checks of a snapshot against the one in force before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.plans.vehicles import (ALL_SILVER_ROWS_SQL, EFFECTIVE_SNAPSHOTS_SQL, SILVER_COLUMNS, VEHICLE_FIELDS, all_silver_rows,
                                       effective_snapshot_rows)
from chargeline.session import cut_lineage
from chargeline.sources.exports import read_export_snapshots


def value_text(name: str, data_type: str) -> Column:
    """A value as text that is the same for equal values: -0.0 as 0.0, NULL as NULL."""
    c = F.col(f"`{name}`")
    return (c + F.lit(0.0) if data_type == "double" else c).cast("string")


def value_counts(rows: DataFrame, by: str) -> DataFrame:
    """``by``, ``column_no``, ``value`` and ``n`` for every value of every silver column, from one scan."""
    cells = F.array(*(F.struct(F.lit(i).alias("column_no"), value_text(f.name, f.data_type).alias("value")) for i, f in enumerate(VEHICLE_FIELDS)))
    return rows.select(by, F.inline(cells)).groupBy(by, "column_no", "value").agg(F.count("*").alias("n"))


def snapshot_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered snapshot and silver column, how far its values are from those of the snapshot in force before it.

    ``distance`` is the total variation distance: 0 for equal shares of all values, 1 for no common value, NULL
    if one of the two has no rows.  ``new_values`` and ``lost_values`` count distinct values that only one has.
    """
    snapshots = read_export_snapshots(spark, tables_dir)
    in_force = effective_snapshot_rows(snapshots).select(F.col("as_of_date").alias("before"), F.col("snapshot_id").alias("baseline_id"))
    pairs = (snapshots.select("snapshot_id", "as_of_date").join(in_force, F.col("before") < F.col("as_of_date"))
             .groupBy("snapshot_id").agg(F.max_by("baseline_id", "before").alias("baseline_id")))
    counts = cut_lineage(value_counts(all_silver_rows(spark, tables_dir), "snapshot_id"))
    rows = counts.where("column_no = 0").groupBy("snapshot_id").agg(F.sum("n").alias("rows"))
    pairs = (pairs.join(rows, "snapshot_id", "left").join(rows.select(F.col("snapshot_id").alias("baseline_id"), F.col("rows").alias("baseline_rows")), "baseline_id", "left"))
    pairs = cut_lineage(pairs)  # a row per publication

    here = counts.join(pairs.select("snapshot_id"), "snapshot_id").withColumn("m", F.lit(0).cast("long"))
    before = (counts.withColumnRenamed("snapshot_id", "baseline_id").join(pairs.select("snapshot_id", "baseline_id"), "baseline_id")
              .select("snapshot_id", "column_no", "value", F.lit(0).cast("long").alias("n"), F.col("n").alias("m")))
    both = here.unionByName(before).groupBy("snapshot_id", "column_no", "value").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    share = lambda n, total: F.coalesce(F.try_divide(F.col(n), F.col(total)), F.lit(0.0))
    apart = both.join(pairs, "snapshot_id").groupBy("snapshot_id", "column_no").agg(
        (F.sum(F.abs(share("n", "rows") - share("m", "baseline_rows"))) / 2).alias("distance"), F.count_if(F.col("m") == 0).alias("new_values"), F.count_if(F.col("n") == 0).alias("lost_values"))
    names = F.array(*(F.struct(F.lit(i).alias("column_no"), F.lit(c).alias("column_name")) for i, c in enumerate(SILVER_COLUMNS)))
    return pairs.select("*", F.inline(names)).join(apart, ["snapshot_id", "column_no"], "left").select(
        "snapshot_id", "column_name", "baseline_id", F.when(F.col("rows").isNotNull() & F.col("baseline_rows").isNotNull(), F.col("distance")).alias("distance"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("new_values", "lost_values")))


# ------------------------------------------------------------------------- reference SQL

_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT snapshot_id, '{f.name}' AS column_name, CAST({f'"{f.name}" + 0.0' if f.data_type == 'double' else f'"{f.name}"'} AS VARCHAR) AS value, count(*) AS n FROM s GROUP BY ALL"
    for f in VEHICLE_FIELDS)

SNAPSHOT_DRIFT_CHECK_SQL = f"""
WITH s AS ({ALL_SILVER_ROWS_SQL}), v AS ({_VALUES_SQL}), e AS ({EFFECTIVE_SNAPSHOTS_SQL}),
p AS (SELECT x.snapshot_id, arg_max(e.snapshot_id, e.as_of_date) AS baseline_id
      FROM export_snapshots x JOIN e ON e.as_of_date < x.as_of_date GROUP BY 1),
t AS (SELECT snapshot_id, count(*) AS total FROM s GROUP BY 1),
c AS (SELECT unnest({list(SILVER_COLUMNS)}) AS column_name),
u AS (SELECT p.snapshot_id, column_name, value, n, 0 AS m FROM v JOIN p USING (snapshot_id)
      UNION ALL SELECT p.snapshot_id, column_name, value, 0, n FROM v JOIN p ON v.snapshot_id = p.baseline_id),
g AS (SELECT snapshot_id, column_name, value, sum(n) AS n, sum(m) AS m FROM u GROUP BY ALL)
SELECT p.snapshot_id, c.column_name, p.baseline_id,
  CASE WHEN any_value(a.total) IS NOT NULL AND any_value(b.total) IS NOT NULL THEN sum(abs(g.n / a.total - g.m / b.total)) / 2 END AS distance,
  count(*) FILTER (WHERE g.m = 0)::BIGINT AS new_values, count(*) FILTER (WHERE g.n = 0)::BIGINT AS lost_values
FROM p CROSS JOIN c LEFT JOIN g ON g.snapshot_id = p.snapshot_id AND g.column_name = c.column_name
LEFT JOIN t a ON a.snapshot_id = p.snapshot_id LEFT JOIN t b ON b.snapshot_id = p.baseline_id
GROUP BY p.snapshot_id, c.column_name, p.baseline_id
"""
