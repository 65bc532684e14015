"""Distinct vehicles over any span of months, from one small summary per month and make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.functions.text import canonical_name
from chargeline.plans.vehicles import all_silver_rows, effective_snapshot_rows, vehicle_key
from chargeline.session import lake_path
from chargeline.sources.exports import read_export_documents, read_export_snapshots
from chargeline.sources.layers import layer_rows, overwrite_partitions

SKETCH_SIZE = 12  # binary logarithm of a sketch's buckets: a standard error of 1.6 %
SKETCHES = T.StructType([T.StructField("make", T.StringType()), T.StructField("vehicles", T.BinaryType()), T.StructField("files", T.LongType()),
                         T.StructField("snapshot_id", T.LongType())])


def store_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of all effective snapshots, of which only those with new files are worked out.

    A summary is a HyperLogLog sketch of the vehicles of one make in one snapshot.
    """
    path = lake_path(spark, tables_dir, "gold", "vehicle_sketches")
    in_force = effective_snapshot_rows(read_export_snapshots(spark, tables_dir)).select("snapshot_id")
    files = read_export_documents(spark, tables_dir).join(in_force, "snapshot_id", "left_semi").groupBy("snapshot_id").agg(F.count_distinct("source_path").alias("files"))
    stored = layer_rows(spark, path, SKETCHES)
    new = [r[0] for r in files.join(stored.select("snapshot_id", "files").distinct(), ["snapshot_id", "files"], "left_anti").select("snapshot_id").collect()]  # months
    if new:
        rows = all_silver_rows(spark, tables_dir, new).select("snapshot_id", canonical_name("make").alias("make"), vehicle_key().alias("vehicle")).where("vehicle is not null")
        sketches = rows.groupBy("snapshot_id", "make").agg(F.hll_sketch_agg("vehicle", F.lit(SKETCH_SIZE)).alias("vehicles"))
        overwrite_partitions(sketches.join(files, "snapshot_id").select(*SKETCHES.names), path, ["snapshot_id"])
    return layer_rows(spark, path, SKETCHES)


def distinct_vehicles_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many different vehicles of each make were registered from one month to another, for all pairs of months.

    Every answer merges stored summaries; records are read only once, when their month is new.
    """
    sketches = store_sketches(spark, tables_dir)
    months = effective_snapshot_rows(read_export_snapshots(spark, tables_dir)).select("snapshot_id", "as_of_date")
    start, end = (months.select(F.col("as_of_date").alias(c)) for c in ("from_month", "to_month"))
    spans = start.join(end, F.col("from_month") <= F.col("to_month"))
    return (sketches.join(months, "snapshot_id").join(spans, F.col("as_of_date").between(F.col("from_month"), F.col("to_month")))
            .groupBy("from_month", "to_month", "make").agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_estimate")))
