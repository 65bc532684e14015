"""Streaming jobs over the correction feed: exactly-once landing, applying corrections to a
current-vehicle table, and per-day counts that absorb late notices.

No job has a lateness limit: notices may land in any order, and none is dropped for its age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.functions.cells import utc_date
from chargeline.plans.notices import (CURRENT_FROM_NOTICES_SQL, LANDED_NOTICES_SQL, NOTICE_COLUMNS, bursts_of, normalised_op,
                                      notice_rows, winning_notices)
from chargeline.session import lake_path
from chargeline.sources.batches import folded_batches, read_batches, read_values, write_batch
from chargeline.sources.exports import CHANGE_NOTICES
from chargeline.streaming.feeds import notice_stream, run_available

LANDED = T.StructType([*CHANGE_NOTICES.fields, T.StructField("emitted_date", T.DateType())])


def normalised_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = notice_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    return stream.withColumn("op", normalised_op("op")).select(*NOTICE_COLUMNS)


def landed_stream(spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the correction feed exactly once in ``table`` and return the landed notices.

    Copies of a notice are exact, so they share the date of emission.  The landed table is
    partitioned by that date, and a batch is compared only with the landed ids of its own dates,
    however old they are.  Each ``table`` has a stream of its own, so several can run at once.
    """
    root = lake_path(spark, tables_dir, "bronze", table)

    def land(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["notice_id"]).withColumn("emitted_date", utc_date(F.col("emitted_at")))
        dates = [r[0] for r in new.select("emitted_date").distinct().collect()]
        landed = read_values(batch.sparkSession, root, LANDED, "emitted_date", dates).where(F.col("batch") < batch_id)
        write_batch(new.join(landed.select("notice_id"), "notice_id", "left_anti"), root, batch_id, ("emitted_date",))

    run_available(normalised_stream(spark, tables_dir, max_files_per_trigger).writeStream.foreachBatch(land),
                  spark, tables_dir, table)
    return read_batches(spark, root, LANDED).select(*NOTICE_COLUMNS)


def notice_stream_dedup(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The correction feed without repeated deliveries, landed exactly once."""
    return landed_stream(spark, tables_dir, "notices_landed", max_files_per_trigger)


def notice_stream_apply(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the correction feed to a current-vehicle table keyed by vehicle.

    Each micro-batch stores only its own winner per vehicle.  After each run the new winners are
    merged into the stored table by vehicle.  Neither the order of notices nor repeated copies can change it.
    """
    root = lake_path(spark, tables_dir, "silver", "notice_winners")
    run_available(normalised_stream(spark, tables_dir, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(winning_notices(batch), root, batch_id)), spark, tables_dir, "notice_winners")
    return notice_rows(folded_batches(spark, root, CHANGE_NOTICES, winning_notices))


def notice_daily_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct notices per UTC day of effect and operation; a late notice counts in the day it belongs to."""
    landed = landed_stream(spark, tables_dir, "notices_counted", max_files_per_trigger)
    return (landed.groupBy(utc_date(F.col("effective_at")).alias("effective_date"), "op")
                  .agg(F.count(F.lit(1)).alias("notices")))


def notice_bursts(spark: SparkSession, tables_dir: str, pause: dt.timedelta = dt.timedelta(hours=6), max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs of notices of one source without a pause of ``pause`` or more, over everything landed so far.

    A late notice joins the run in which it took effect, and may close the pause between two."""
    return bursts_of(landed_stream(spark, tables_dir, "notices_in_bursts", max_files_per_trigger), pause)


# ------------------------------------------------------------------------- reference SQL

NOTICE_STREAM_DEDUP_SQL = LANDED_NOTICES_SQL
NOTICE_STREAM_APPLY_SQL = CURRENT_FROM_NOTICES_SQL

NOTICE_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', effective_at) AS DATE) AS effective_date,
  upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op, count(DISTINCT notice_id)::BIGINT AS notices
FROM change_notices GROUP BY 1, 2
"""

NOTICE_BURSTS_SQL = """
WITH n AS (SELECT DISTINCT ON (notice_id) notice_id, source, dol_vehicle_id, effective_at FROM change_notices),
g AS (SELECT *, coalesce(effective_at - lag(effective_at) OVER w >= INTERVAL 6 HOUR, true) AS starts FROM n
      WINDOW w AS (PARTITION BY source ORDER BY effective_at, notice_id)),
b AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY source ORDER BY effective_at, notice_id) AS burst FROM g)
SELECT source, min(effective_at) AS first_at, max(effective_at) AS last_at, count(*)::BIGINT AS notices, count(DISTINCT dol_vehicle_id)::BIGINT AS vehicles
FROM b GROUP BY source, burst
"""
