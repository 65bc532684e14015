"""Erasing vehicles from the stored layers of a refresh, as a deletion request demands."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.functions.cells import cell
from chargeline.plans.pipeline import DEFAULT_TABLE, external_table_options
from chargeline.plans.vehicles import VEHICLE_FIELDS, vehicle_key
from chargeline.session import bounded_broadcast, cut_lineage, lake_path
from chargeline.sources.layers import is_whole, layer_overwrite, layer_scan, stored_schema
from chargeline.sources.warehouse import table_exists, warehouse_export, warehouse_table

ID_POSITION = next(f.position for f in VEHICLE_FIELDS if f.name == "dol_vehicle_id")
# Files with erased records that may be sent to every executor, with at most some hundred positions each.
FILES_AT_ONCE = 100_000
# What is left beside a layer once its replacement is complete.
SPENT = T.StructType([T.StructField("spent", T.BooleanType())])


def without_records(files: DataFrame, ids: DataFrame) -> DataFrame:
    """``files``, a stored layer, without the records in ``data`` whose trimmed vehicle id is in ``ids`` (column ``id``).

    A file keeps its row, and its other records keep their order.  Only ids and positions of records are matched, so
    the records themselves stay in their file's row.  A stored row is known by its place in storage.
    """
    row = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    places = files.select(*(c.alias(n) for n, c in row.items()), F.posexplode(F.transform("data", lambda r: vehicle_key(cell(r, ID_POSITION)))).alias("_at", "id"))
    found = places.join(ids, "id", "left_semi").groupBy(*row).agg(F.collect_set("_at").alias("_erased"))
    found = bounded_broadcast(cut_lineage(found), FILES_AT_ONCE)  # few requests do not move the files
    left = F.filter("data", lambda _, at: ~F.array_contains("_erased", at))
    return (files.withColumns(row).join(found, list(row), "left").withColumn("data", F.when(F.col("_erased").isNull(), F.col("data")).otherwise(left))
            .select(*files.columns))


def without_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose trimmed ``dol_vehicle_id`` is not in ``ids``; rows without an id stay."""
    return rows.withColumn("_id", vehicle_key("dol_vehicle_id")).join(ids.withColumnRenamed("id", "_id"), "_id", "left_anti").drop("_id")


def record_count(files: DataFrame) -> int:
    return files.agg(F.coalesce(F.sum(F.when(F.col("data").isNotNull(), F.size("data"))), F.lit(0))).first()[0]


def erase_vehicles(spark: SparkSession, tables_dir: str, requested: DataFrame, table: str = DEFAULT_TABLE, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Remove the vehicles in ``requested`` (column ``dol_vehicle_id``) from what a refresh of ``tables_dir`` has stored.

    These are the raw and payload files, silver, gold and the external ``table``.  Ids are compared trimmed, every
    listing of a vehicle goes, and nothing else changes; a layer not stored yet counts 0.  The landed files belong
    to who delivers them: a new refresh brings back vehicles that these still list.

    What stays of a layer is written beside it before the layer is replaced, and emptied afterwards.  If a run stops
    in between, the next one first puts the layer back from there.  A JDBC table has no such mark: after a stop while
    it is written, export gold again.  Returns the records or rows ``removed`` by this run and ``remaining``, per layer.
    """
    ids = bounded_broadcast(cut_lineage(requested.select(vehicle_key("dol_vehicle_id").alias("id")).where("id IS NOT NULL").distinct()))

    def erase(path: str | None, side: str, exists: Callable[[], bool], read: Callable[[], DataFrame], write: Callable[[DataFrame], None], keep, count):
        left = lambda: layer_scan(spark, side)
        stopped = stored_schema(spark, side) not in (None, SPENT) and is_whole(spark, side)
        if stopped and path and not (is_whole(spark, path) and exists()):
            write(left())
        if not exists():
            return 0, 0
        before = count(read())
        layer_overwrite(keep(read(), ids), side)
        remaining = count(left())
        if remaining < before:
            write(left())
        layer_overwrite(spark.createDataFrame([], SPENT), side)
        return before - remaining, remaining

    out = []
    for layer, folder, keep, count in (("raw", "bronze/raw", without_records, record_count), ("payload", "bronze/payload", without_records, record_count),
                                       ("vehicles", "silver/vehicles", without_rows, DataFrame.count), ("vehicles_clean", "gold/vehicles", without_rows, DataFrame.count)):
        path = lake_path(spark, tables_dir, folder)
        out.append((layer, *erase(path, f"{path}._left", lambda: stored_schema(spark, path) is not None, lambda: layer_scan(spark, path),
                                  lambda df: layer_overwrite(df, path), keep, count)))
    to = external_table_options(spark, tables_dir, table, fmt, options)
    out.append(("export", *erase(to.get("path"), lake_path(spark, tables_dir, "warehouse", f"{table}._left"), lambda: table_exists(spark, table, fmt, options),
                                 lambda: warehouse_table(spark, table, fmt, options), lambda df: warehouse_export(df, table, fmt, to), without_rows, DataFrame.count)))
    return spark.createDataFrame(out, "layer STRING, removed LONG, remaining LONG")
