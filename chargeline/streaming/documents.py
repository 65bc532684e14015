"""Streaming jobs over the export-file feed: flattening each newly landed file exactly once,
and monitoring how the files of each snapshot arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.plans.archive import ALL_SILVER_COLUMNS, ALL_SILVER_ROWS_SQL
from chargeline.plans.vehicles import VEHICLE_FIELDS, first_deliveries, silver_from_records, vehicle_records
from chargeline.session import cut_lineage, lake_path
from chargeline.sources.batches import folded_batches, read_batches, read_values, write_batch
from chargeline.sources.exports import read_export_snapshots
from chargeline.streaming.feeds import document_stream, run_available

CELL_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}
INGESTED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("record_no", T.IntegerType()),
    *[T.StructField(f.name, CELL_TYPES[f.data_type]) for f in VEHICLE_FIELDS],
    T.StructField("snapshot_id", T.LongType()),
])
SEEN_PATHS = T.StructType([T.StructField("source_path", T.StringType()), T.StructField("snapshot_id", T.LongType())])
ARRIVALS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("copies", T.LongType()),
    T.StructField("first_received_at", T.TimestampType()),
    T.StructField("last_received_at", T.TimestampType()),
])


def document_stream_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten export files into the snapshot-partitioned vehicle table as they land.

    Per micro-batch: keep the earliest copy of each (snapshot_id, source_path) in the batch, drop
    paths that earlier batches have (looked up in the batch's own snapshots only) and flatten the
    rest.  Dates come from the snapshot list when the table is read, so a snapshot that is listed
    or dated later shows its date on all its rows.

    Spark reads all columns of a micro-batch each time it is used.  The few columns that tell which files are new
    are therefore stored first, and the batch itself is read just once more, to flatten it.
    """
    out = lake_path(spark, tables_dir, "silver", "vehicles_by_batch")
    paths = lake_path(spark, tables_dir, "silver", "vehicles_by_batch_paths")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        deliveries = cut_lineage(batch.select("doc_id", "snapshot_id", "source_path", "received_at"))
        snapshots = [r[0] for r in deliveries.select("snapshot_id").distinct().collect()]
        seen = read_values(batch.sparkSession, paths, SEEN_PATHS, "snapshot_id", snapshots).where(F.col("batch") < batch_id)
        new = first_deliveries(batch, deliveries).join(seen, ["snapshot_id", "source_path"], "left_anti")
        new_paths = first_deliveries(deliveries).join(seen, ["snapshot_id", "source_path"], "left_anti")
        rows = silver_from_records(vehicle_records(new, keep=("snapshot_id", "doc_id")), keep=("snapshot_id", "doc_id", "record_no"))
        write_batch(rows, out, batch_id, ("snapshot_id",))
        write_batch(new_paths.select("snapshot_id", "source_path"), paths, batch_id, ("snapshot_id",))

    stream = document_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(ingest), spark, tables_dir, "document_batches")
    dates = read_export_snapshots(spark, tables_dir).select("snapshot_id", "as_of_date")
    return read_batches(spark, out, INGESTED).join(dates, "snapshot_id", "left").select(
        *[F.col(f"`{c}`") for c in ALL_SILVER_COLUMNS])


def fold_arrivals(stats: DataFrame) -> DataFrame:
    """Per-path arrival statistics of several batches folded into one row per path."""
    return stats.groupBy("snapshot_id", "source_path").agg(
        F.sum("copies").cast("long").alias("copies"), F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"))


def snapshot_arrival_monitor(spark: SparkSession, tables_dir: str, late_after: dt.timedelta = dt.timedelta(hours=24),
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per snapshot: files, copies, first and last arrival and late files, kept current as
    files land.

    Each micro-batch stores its per-path arrival statistics (copies, first and last arrival);
    they fold by sum, min and max, so late files simply update their snapshot.  After each run the new
    batches are folded into the stored statistics.
    """
    root = lake_path(spark, tables_dir, "gold", "arrivals_by_batch")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(fold_arrivals(batch.select(
            "snapshot_id", "source_path", F.lit(1).alias("copies"), F.col("received_at").alias("first_received_at"),
            F.col("received_at").alias("last_received_at"))), root, batch_id)

    stream = document_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).select(
        "snapshot_id", "source_path", "received_at")
    run_available(stream.writeStream.foreachBatch(store), spark, tables_dir, "arrival_batches")
    stored = folded_batches(spark, root, ARRIVALS, fold_arrivals)
    published = (read_export_snapshots(spark, tables_dir).groupBy("snapshot_id")
                 .agg(F.max("published_at").alias("published_at")))
    deadline = F.col("published_at") + F.make_dt_interval(secs=F.lit(late_after.total_seconds()))
    late = F.col("published_at").isNotNull() & (F.col("first_received_at") > deadline)
    return (stored.join(published, "snapshot_id", "left").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("copies").cast("long").alias("copies"),
        F.min("first_received_at").alias("first_received_at"), F.max("last_received_at").alias("last_received_at"),
        F.count_if(late).alias("late_files")))


# ------------------------------------------------------------------------- reference SQL

DOCUMENT_STREAM_INGEST_SQL = ALL_SILVER_ROWS_SQL

SNAPSHOT_ARRIVAL_MONITOR_SQL = """
WITH p AS (SELECT snapshot_id, source_path, count(*) AS c, min(received_at) AS f, max(received_at) AS l
           FROM export_documents GROUP BY 1, 2),
s AS (SELECT snapshot_id, max(published_at) AS published_at FROM export_snapshots GROUP BY 1)
SELECT snapshot_id, count(*)::BIGINT AS files, sum(c)::BIGINT AS copies, min(f) AS first_received_at,
  max(l) AS last_received_at,
  count(*) FILTER (WHERE s.published_at IS NOT NULL AND f > s.published_at + INTERVAL 24 HOUR)::BIGINT AS late_files
FROM p LEFT JOIN s USING (snapshot_id) GROUP BY snapshot_id
"""
