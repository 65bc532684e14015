"""Gold of every month, kept up to date by rebuilding only the months that new or late files touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.operators.quality import valid_records
from chargeline.plans.vehicles import (VEHICLE_FIELDS, effective_snapshot_rows, first_deliveries, silver_from_records, silver_select,
                                       vehicle_records, vehicle_rules)
from chargeline.sources.layers import layer_rows, overwrite_partitions

TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}
GOLD_MONTHS = T.StructType([*(T.StructField(f.name, TYPES[f.data_type]) for f in VEHICLE_FIELDS), T.StructField("as_of_date", T.DateType())])
INCLUDED_FILES = T.StructType([T.StructField("snapshot_id", T.LongType()), T.StructField("source_path", T.StringType()),
                               T.StructField("as_of_date", T.DateType())])
MONTH = ["as_of_date"]


def stored_months(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows at ``root`` of all months that have ever been in force, partitioned by ``as_of_date``."""
    return layer_rows(spark, f"{root}/rows", GOLD_MONTHS)


def files_in_force(documents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The distinct files of each month's snapshot in force, and one row without a path that names the snapshot."""
    months = effective_snapshot_rows(snapshots).select("as_of_date", "snapshot_id")
    files = documents.select("snapshot_id", "source_path").distinct().join(months, "snapshot_id")
    return files.unionByName(months.withColumn("source_path", F.lit(None).cast("string"))).select(*INCLUDED_FILES.names)


def refresh_gold_months(spark: SparkSession, root: str, documents: DataFrame, snapshots: DataFrame, as_of=None) -> DataFrame:
    """Bring the gold months at ``root`` in step with all delivered files and say which were rebuilt.

    A month is rebuilt when another snapshot came into force or its snapshot has other files than those
    remembered; a redelivered copy of a known file changes nothing.  Only files of these months are read.  A rebuilt
    month without a valid row keeps the rows it had.

    Rows are replaced first, and the files that they come from are remembered last.  A run that stops in between
    leaves its months to be rebuilt by the next one.  Returns one row per month in force: ``rows_before`` and
    ``rows_after`` this run, and ``rebuilt``.
    """
    now, known = files_in_force(documents, snapshots), layer_rows(spark, f"{root}/files", INCLUDED_FILES)
    months = effective_snapshot_rows(snapshots).select("as_of_date", "snapshot_id")
    marked = now.withColumn("n", F.lit(1)).unionByName(known.withColumn("n", F.lit(-1)))
    differing = marked.groupBy(*INCLUDED_FILES.names).agg(F.sum("n").alias("n")).where("n != 0").select("as_of_date").distinct()
    # One row per month.
    touched = {r.as_of_date: r.snapshot_id for r in months.join(differing, "as_of_date", "left_semi").collect()}
    before = _rows_by_month(spark, root)
    if touched:
        of_touched = documents.where(F.col("snapshot_id").isin(list(touched.values())))
        rows = silver_from_records(vehicle_records(first_deliveries(of_touched), keep=("snapshot_id",)).join(months, "snapshot_id"), keep=MONTH)
        overwrite_partitions(valid_records(rows, vehicle_rules(as_of)).select(*silver_select(), "as_of_date"), f"{root}/rows", MONTH)
        overwrite_partitions(now.where(F.col("as_of_date").isin(list(touched))), f"{root}/files", MONTH)
    after = _rows_by_month(spark, root)
    result = [(r.as_of_date, r.snapshot_id, before.get(r.as_of_date, 0), after.get(r.as_of_date, 0), r.as_of_date in touched) for r in months.collect()]
    return spark.createDataFrame(result, "as_of_date DATE, snapshot_id LONG, rows_before LONG, rows_after LONG, rebuilt BOOLEAN")


def _rows_by_month(spark: SparkSession, root: str) -> dict:
    return {r.as_of_date: r["count"] for r in stored_months(spark, root).groupBy("as_of_date").count().collect()}
