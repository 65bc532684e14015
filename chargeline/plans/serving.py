"""The external table behind the dashboard: its panels, reconciliation with gold and the
keyed merge of current vehicles."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.operators.reshape import columns_normalize
from chargeline.plans import dashboard
from chargeline.plans.history import CURRENT_VEHICLES_SQL, current_vehicles
from chargeline.plans.pipeline import DEFAULT_TABLE, external_table_options, published_and_exported, warehouse_export
from chargeline.plans.vehicles import GOLD_ROWS_SQL, SILVER_COLUMNS, VEHICLE_ATTRIBUTES
from chargeline.session import cut_lineage, lake_path
from chargeline.sources.layers import layer_scan, rows_now, stored_schema
from chargeline.sources.warehouse import warehouse_merge, warehouse_table

log = logging.getLogger(__name__)

CURRENT_TABLE = "ev_current_vehicles"

# The dashboard's panels, each an answer over the rows of the exported table.
PANELS = {
    "top_makes_by_range": dashboard.top_makes_by_range_of,
    "top_plugin_hybrid_models": dashboard.top_plugin_hybrid_models_of,
    "recommended_models": dashboard.recommended_models_of,
    "top_makes_in_top_cities": dashboard.top_makes_in_top_cities_of,
}

PANEL_RESULT = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("result", T.StringType()),
])


def run_panels(spark: SparkSession, ev: DataFrame, panels: dict[str, Callable[[DataFrame], DataFrame]] = PANELS) -> DataFrame:
    """Run each panel over ``ev``; a failing panel is reported and the others still run.

    Panels are top-k answers, so their few rows are gathered and returned as JSON text, one
    output row per panel row (a failed panel gives one row with its error).
    """
    out = []
    for name, panel in panels.items():
        try:
            rows = panel(ev).collect()
        except Exception as exc:  # each panel fails on its own
            log.error("panel %s failed: %s", name, exc)
            out.append((name, "failed", str(exc), None, None))
            continue
        for i, r in enumerate(rows, start=1):
            out.append((name, "ok", None, i, json.dumps(r.asDict(), default=str, sort_keys=True)))
    return spark.createDataFrame(out, PANEL_RESULT)


def dashboard_panels(spark: SparkSession, tables_dir: str, table: str = DEFAULT_TABLE, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """Refresh the external table from gold and run the four dashboard panels against it."""
    ev = warehouse_export(spark, tables_dir, table, fmt, options)
    return run_panels(spark, columns_normalize(ev))


def bag_difference(left: DataFrame, right: DataFrame, columns) -> DataFrame:
    """Rows of ``left`` missing from ``right`` and vice versa, as bags (NULL equals NULL).

    Both sides are tagged and grouped together on all columns, one shuffle and no join; the
    result is one row with the two surplus counts.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    tagged = (left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
                  .unionByName(right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("long").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("long").alias("only_right"))


def row_differences(left: DataFrame, right: DataFrame, columns, sides: tuple[str, str] = ("gold", "export"), branches: int = 65_536) -> DataFrame:
    """Every distinct row that occurs more often on one side, with that ``side`` and how many more ``copies`` it has there.

    Rows are dealt to branches by a hash.  Number and sum of the hashes in a branch do not depend on the order of
    rows; only branches in which these differ are compared row by row, so equal parts of the tables are never shuffled.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    marks = F.concat(*(c.isNull().cast("int").cast("string") for c in cols))  # hashes pass over NULLs
    hashed = [side.select(*cols, F.xxhash64(marks, *cols).alias("_hash")) for side in (left, right)]
    branch = F.pmod("_hash", F.lit(branches))
    sums = [h.groupBy(branch.alias("_branch")).agg(F.count("*").alias(f"n{i}"), F.sum(F.col("_hash").cast("decimal(20,0)")).alias(f"s{i}")) for i, h in enumerate(hashed)]
    differing = (sums[0].join(sums[1], "_branch", "full_outer").where(~(F.col("n0").eqNullSafe(F.col("n1")) & F.col("s0").eqNullSafe(F.col("s1"))))
                 .select("_branch"))
    differing = F.broadcast(cut_lineage(differing))  # at most one row per branch
    some = [h.withColumn("_branch", branch).join(differing, "_branch", "left_semi").select(*cols, F.lit(sign).alias("_n")) for h, sign in zip(hashed, (1, -1), strict=True)]
    surplus = some[0].unionByName(some[1]).groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return surplus.select(F.when(F.col("_n") > 0, sides[0]).otherwise(sides[1]).alias("side"), F.abs("_n").alias("copies"), *cols)


def gold_export_reconcile(spark: SparkSession, tables_dir: str, table: str = DEFAULT_TABLE, fmt: str = "parquet",
                          options: dict | None = None) -> DataFrame:
    """Export gold, then compare the external table with gold as bags of the 17 columns.

    Gold is what this run published, whatever other runs do to the stored layer meanwhile.  If it published
    nothing, it is the layer of an earlier run."""
    gold, exported = published_and_exported(spark, tables_dir, table, fmt, options)
    exported = columns_normalize(exported).select(*[F.col(f"`{c}`") for c in SILVER_COLUMNS])
    if gold is None:
        path = lake_path(spark, tables_dir, "gold", "vehicles")
        # Gold is not stored before the first run that has a valid row.
        gold = rows_now(lambda: layer_scan(spark, path)) if stored_schema(spark, path) is not None else exported.limit(0)
    d = bag_difference(gold, exported, SILVER_COLUMNS)
    return cut_lineage(d.select(F.col("left_rows").alias("gold_rows"), F.col("right_rows").alias("exported_rows"),
                    F.col("only_left").alias("only_in_gold"), F.col("only_right").alias("only_in_export"),
                    ((F.col("only_left") == 0) & (F.col("only_right") == 0)).alias("matched")))


def warehouse_merge_export(spark: SparkSession, tables_dir: str, table: str = CURRENT_TABLE, fmt: str = "parquet",
                           options: dict | None = None) -> DataFrame:
    """Merge the current vehicles into the external table by vehicle id (insert new, update
    changed, delete no longer active) and return the table read back."""
    incoming = current_vehicles(spark, tables_dir).select("dol_vehicle_id", *[F.col(f"`{c}`") for c in VEHICLE_ATTRIBUTES])
    counts = warehouse_merge(spark, incoming, table, ["dol_vehicle_id"], fmt,
                             external_table_options(spark, tables_dir, table, fmt, options))
    log.info("merged into %s: %s", table, counts)
    return warehouse_table(spark, table, fmt, options)


# ------------------------------------------------------------------------- reference SQL

GOLD_EXPORT_RECONCILE_SQL = f"""
SELECT count(*)::BIGINT AS gold_rows, count(*)::BIGINT AS exported_rows, 0::BIGINT AS only_in_gold,
       0::BIGINT AS only_in_export, true AS matched FROM ({GOLD_ROWS_SQL})
"""

WAREHOUSE_MERGE_EXPORT_SQL = f"""
SELECT dol_vehicle_id, {', '.join('"' + c + '"' for c in VEHICLE_ATTRIBUTES)} FROM ({CURRENT_VEHICLES_SQL})
"""
