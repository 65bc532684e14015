"""Planning ahead from the registry: where to put public chargers, and how fleets will grow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeline.functions.cells import trim_space
from chargeline.operators.spatial import choose_sites
from chargeline.plans.current import vehicle_location_parse
from chargeline.plans.history import keyed_effective_rows
from chargeline.plans.vehicles import effective_snapshot_rows
from chargeline.session import cut_lineage
from chargeline.sources.exports import read_export_snapshots

# Trends that the forecast chooses from: how many snapshots the change is averaged over, and the share of it that goes on.
TRENDS = [(1, 0.0), *((months, share) for months in (1, 3, 6, 12) for share in (0.25, 0.5, 0.75, 1.0))]


def charging_site_selection(spark: SparkSession, tables_dir: str, sites: int = 20, radius_km: float = 20.0) -> DataFrame:
    """Sites for chargers among the registered locations, so that as many current vehicles as possible have one near.

    One row per site in the order of choice, with the vehicles that it adds and those covered so far.
    """
    located = vehicle_location_parse(spark, tables_dir).where("valid_location").select("lon", "lat")
    return spark.createDataFrame(choose_sites(located, sites, radius_km), "site_no int, lon double, lat double, newly_covered long, covered long")


def county_counts(spark: SparkSession, tables_dir: str, until: dt.date) -> DataFrame:
    """``county``, ``snap_idx`` and ``vehicles`` for every county and effective snapshot up to ``until``, 0 where it has none."""
    rows = keyed_effective_rows(spark, tables_dir, until)
    listed = rows.groupBy("dol_vehicle_id", "snap_idx").agg(F.min_by("county", F.struct("source_path", "record_no")).alias("county"))
    counts = cut_lineage(listed.groupBy(trim_space("county").alias("county"), "snap_idx").agg(F.count("*").alias("vehicles")))
    months = counts.agg(F.collect_set("snap_idx").alias("m")).select(F.explode("m").alias("snap_idx"))  # one per month
    every = counts.select("county").distinct().crossJoin(F.broadcast(months)).select("*", F.lit(0).cast("long").alias("vehicles"))
    return counts.unionByName(every).groupBy("county", "snap_idx").agg(F.sum("vehicles").alias("vehicles"))


def trend_forecast(trend: tuple[int, float], ahead: int, order: Window) -> F.Column:
    """The count ``ahead`` months on, if a share of the mean monthly change goes on; never negative."""
    months, share = trend
    change = (F.col("vehicles") - F.coalesce(F.lag("vehicles", months).over(order), F.first("vehicles").over(order))) / months
    return F.greatest(F.lit(0.0), F.col("vehicles") + F.lit(share * ahead) * change)


def county_fleet_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date | None = None, months: int = 3) -> DataFrame:
    """Vehicles per county at each of the ``months`` month ends after ``cutoff`` (default: the fourth-latest snapshot's date).

    The trend is the one that would have forecast the counts before the cutoff best, over all counties, every
    month and up to ``months`` ahead.  Later snapshots are not read.
    """
    dates = [r[0] for r in effective_snapshot_rows(read_export_snapshots(spark, tables_dir)).select("as_of_date").orderBy(F.desc("as_of_date")).limit(4).collect()]
    if cutoff is None:
        if not dates:
            return spark.createDataFrame([], "county string, as_of_date date, vehicles double")
        cutoff = dates[-1]
    counts = cut_lineage(county_counts(spark, tables_dir, cutoff))
    order = Window.partitionBy("county").orderBy("snap_idx")  # a row per month
    errors = [F.abs(trend_forecast(t, h, order) - F.lead("vehicles", h).over(order)) for t in TRENDS for h in range(1, months + 1)]
    past = counts.select(*(e.alias(f"e{i}") for i, e in enumerate(errors)))
    totals = past.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in past.columns)).first()
    best = min(range(len(TRENDS)), key=lambda i: (sum(totals[i * months : (i + 1) * months]), i))
    dated = [F.struct(F.last_day(F.add_months(F.last_day(F.date_add(F.lit(cutoff), 1)), h - 1)).alias("as_of_date"), trend_forecast(TRENDS[best], h, order).alias("vehicles"))
             for h in range(1, months + 1)]
    ahead = counts.select("county", F.lead("snap_idx").over(order).isNull().alias("newest"), F.array(*dated).alias("dated"))
    return ahead.where("newest").select("county", F.inline("dated"))
