"""Vehicle history across the effective snapshots: the publication in force per month, the
current state of every vehicle, changes between months and validity periods.

A vehicle is keyed by its trimmed ``dol_vehicle_id``; rows without a key are ignored here.
When a snapshot lists a vehicle more than once, the copy in the file with the smallest
``source_path``, then the smallest record position, represents it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeline.operators.history import fingerprint, latest_per_key, same_as_previous, validity_periods, with_neighbours
from chargeline.plans.vehicles import (EFFECTIVE_SILVER_ROWS_SQL, EFFECTIVE_SNAPSHOTS_SQL,
                                       FIRST_DELIVERIES_SQL, VEHICLE_ATTRIBUTES,
                                       effective_silver_rows, effective_snapshot_rows,
                                       first_deliveries, silver_from_records, vehicle_key,
                                       vehicle_records)
from chargeline.session import bounded_broadcast, lake_path
from chargeline.sources.exports import read_export_documents, read_export_snapshots
from chargeline.sources.versioned import VersionedTable

# Attributes whose changes open a new validity period.
TRACKED = ("city", "postal_code", "electric_utility", "electric_range", "cafv_eligibility",
           "legislative_district")

CURRENT_COLUMNS = ("dol_vehicle_id", *VEHICLE_ATTRIBUTES, "first_as_of", "last_as_of", "active")


def effective_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective snapshots with ``snap_idx``, their 0-based position by as_of_date.

    One row per month, so the frame is bounded by time, not by the data; the ordinal is a
    window over that small frame.
    """
    eff = effective_snapshot_rows(read_export_snapshots(spark, tables_dir))
    return eff.withColumn("snap_idx", (F.row_number().over(Window.orderBy("as_of_date")) - 1).cast("int"))


def keyed_effective_rows(spark: SparkSession, tables_dir: str, until=None, since=None) -> DataFrame:
    """Effective-snapshot silver rows with a vehicle key, file and record position, and snap_idx
    (only snapshots dated after ``since`` and up to ``until``, when given)."""
    idx = effective_index(spark, tables_dir).select("as_of_date", "snap_idx")
    rows = effective_silver_rows(spark, tables_dir, keep_source=True, until=until, since=since)
    return (rows.withColumn("dol_vehicle_id", vehicle_key("dol_vehicle_id"))
                .where(F.col("dol_vehicle_id").isNotNull())
                .join(idx, "as_of_date"))


def snapshot_vehicles(spark: SparkSession, tables_dir: str, only: DataFrame | None = None,
                      columns: dict[str, Column] | None = None) -> DataFrame:
    """One row per (effective snapshot, vehicle): ``as_of_date``, ``snap_idx``, the key and the
    16 attributes of the representing copy.  ``only`` limits it to the ``dol_vehicle_id`` of that frame.
    ``columns`` are taken instead of the attributes, by name; only their values are then shuffled.

    The copy is chosen by an aggregate with map-side partial aggregation, so even an id
    repeated on a large share of the records reaches the shuffle as one row per partition;
    afterwards a key has at most one row per snapshot, which bounds every later per-vehicle
    step (pairing consecutive snapshots, validity runs).
    """
    rows = keyed_effective_rows(spark, tables_dir)
    if only is not None:
        rows = rows.join(bounded_broadcast(only.select("dol_vehicle_id").distinct()), "dol_vehicle_id", "left_semi")
    columns = columns or {c: F.col(f"`{c}`") for c in VEHICLE_ATTRIBUTES}
    rows = rows.select("dol_vehicle_id", "snap_idx", "as_of_date", "source_path", "record_no", *[v.alias(c) for c, v in columns.items()])
    best = F.min_by(F.struct(*[F.col(f"`{c}`") for c in columns]), F.struct("source_path", "record_no"))
    return (rows.groupBy("dol_vehicle_id", "snap_idx", "as_of_date").agg(best.alias("_b"))
                .select("as_of_date", "snap_idx", "dol_vehicle_id", *[F.col(f"_b.`{c}`").alias(c) for c in columns]))


def latest_effective_as_of(spark: SparkSession, tables_dir: str, until=None):
    eff = effective_snapshot_rows(read_export_snapshots(spark, tables_dir))
    if until is not None:
        eff = eff.where(F.col("as_of_date") <= F.lit(until).cast("date"))
    return eff.agg(F.max("as_of_date")).first()[0]


def effective_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publication in force per month with its file and record counts.

    files counts distinct source paths over all deliveries; records counts the elements of
    the chosen copy of each file, NULL elements included.
    """
    eff = effective_snapshot_rows(read_export_snapshots(spark, tables_dir))
    ids = eff.select("snapshot_id")
    docs = read_export_documents(spark, tables_dir).join(ids, "snapshot_id", "left_semi")
    files = docs.groupBy("snapshot_id").agg(F.count_distinct("source_path").alias("files"))
    size = F.when(F.col("data").isNotNull(), F.size("data")).otherwise(0)
    records = first_deliveries(docs).groupBy("snapshot_id").agg(F.sum(size).cast("long").alias("records"))
    return (eff.join(files, "snapshot_id", "left").join(records, "snapshot_id", "left")
               .select("as_of_date", "snapshot_id", "published_at",
                       F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                       F.coalesce("records", F.lit(0)).cast("long").alias("records")))


def latest_vehicle_state(spark: SparkSession, tables_dir: str, until=None) -> DataFrame:
    """One current row per vehicle from the latest effective snapshot listing it, with its
    first and last appearance and whether it is listed in the latest snapshot.

    One aggregate by key: the representing row is the ``min_by`` of (-snap_idx, source_path,
    record_no), so the latest snapshot wins and repeated listings resolve in the same pass.
    """
    last = latest_effective_as_of(spark, tables_dir, until)
    return state_of_rows(keyed_effective_rows(spark, tables_dir, until), last)


def state_of_rows(rows: DataFrame, last_as_of) -> DataFrame:
    """Current-vehicle rows of keyed snapshot rows: the latest listing's attributes, first and
    last listing date, and whether the last listing is ``last_as_of``."""
    order = F.struct((-F.col("snap_idx")).alias("n"), "source_path", "record_no")
    state = latest_per_key(rows, "dol_vehicle_id", order, VEHICLE_ATTRIBUTES,
                           extra={"first_as_of": F.min("as_of_date"), "last_as_of": F.max("as_of_date")})
    return (state.withColumn("active", F.col("last_as_of") == F.lit(last_as_of).cast("date"))
                 .select(*[F.col(f"`{c}`") for c in CURRENT_COLUMNS]))


def current_vehicles(spark: SparkSession, tables_dir: str, until=None) -> DataFrame:
    """Vehicles listed in the latest effective snapshot (dated up to ``until``, when given): the active
    rows of :func:`latest_vehicle_state` without ``first_as_of``, read from that snapshot alone."""
    eff = effective_snapshot_rows(read_export_snapshots(spark, tables_dir))
    if until is not None:
        eff = eff.where(F.col("as_of_date") <= F.lit(until).cast("date"))
    last = eff.orderBy(F.desc("as_of_date")).select("snapshot_id", "as_of_date").first()
    snapshot, as_of = last or (None, None)
    docs = read_export_documents(spark, tables_dir).where(F.col("snapshot_id") == F.lit(snapshot).cast("long"))
    rows = (silver_from_records(vehicle_records(first_deliveries(docs)), keep=("source_path", "record_no"))
            .withColumn("dol_vehicle_id", vehicle_key("dol_vehicle_id")).where(F.col("dol_vehicle_id").isNotNull())
            .withColumns({"as_of_date": F.lit(as_of).cast("date"), "snap_idx": F.lit(0)}))
    return state_of_rows(rows, as_of).drop("first_as_of")


def _last_idx(spark: SparkSession, tables_dir: str) -> int:
    return int(effective_index(spark, tables_dir).agg(F.max("snap_idx")).first()[0])


def _neighbours(spark: SparkSession, tables_dir: str, columns: dict[str, Column]) -> DataFrame:
    rows = snapshot_vehicles(spark, tables_dir, columns=columns).drop("as_of_date")
    return with_neighbours(rows, "dol_vehicle_id", list(columns), _last_idx(spark, tables_dir))


def _with_dates(df: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    return df.join(effective_index(spark, tables_dir).select("snap_idx", "as_of_date"), "snap_idx")


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per effective snapshot after the first: vehicles added, removed, changed, unchanged.

    A vehicle that leaves is counted in its last snapshot; the small table of months then moves
    that count to the following one.  A vehicle's attributes are compared by a 64-bit hash of all of them.
    """
    same, known = same_as_previous(["attributes"]), F.col("prev").isNotNull()
    counts = _neighbours(spark, tables_dir, {"attributes": fingerprint(VEHICLE_ATTRIBUTES)}).groupBy("snap_idx").agg(
        F.count_if(~known).alias("added"), F.count_if("leaves").alias("leaving"),
        F.count_if(known & ~same).alias("changed"), F.count_if(same).alias("unchanged"))
    by_month = Window.orderBy("snap_idx")
    months = effective_index(spark, tables_dir).join(counts, "snap_idx", "left").withColumns({
        "previous_as_of": F.lag("as_of_date").over(by_month), "removed": F.lag("leaving").over(by_month)})
    return months.where(F.col("snap_idx") >= 1).select(
        "as_of_date", "previous_as_of",
        *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in ("added", "removed", "changed", "unchanged")])


def new_registrations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and make, vehicles first listed in that effective snapshot (the first
    snapshot excluded)."""
    firsts = (snapshot_vehicles(spark, tables_dir).groupBy("dol_vehicle_id")
              .agg(F.min_by(F.struct("snap_idx", "make"), F.col("snap_idx")).alias("f"))
              .select("f.snap_idx", "f.make").where(F.col("snap_idx") >= 1))
    counts = firsts.groupBy("snap_idx", "make").agg(F.count(F.lit(1)).alias("new_vehicles"))
    return _with_dates(counts, spark, tables_dir).select("as_of_date", "make", "new_vehicles")


def registration_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the vehicles first listed in each month, how many are listed in every month from then on.

    A vehicle is reduced to the set of snapshots that list it (at most one entry per month), so the
    shuffle carries keys and months only.  Months without any of a cohort's vehicles count 0.
    """
    seen = keyed_effective_rows(spark, tables_dir).groupBy("dol_vehicle_id").agg(F.collect_set("snap_idx").alias("seen"))
    counts = (seen.select(F.array_min("seen").alias("cohort_idx"), F.explode("seen").alias("snap_idx"))
                  .groupBy("cohort_idx", "snap_idx").agg(F.count(F.lit(1)).alias("registered")))
    months = counts.groupBy("cohort_idx").agg(F.map_from_entries(F.collect_list(F.struct("snap_idx", "registered"))).alias("by_month"))
    rows = months.select("cohort_idx", "by_month", F.explode(F.sequence("cohort_idx", F.lit(_last_idx(spark, tables_dir)).cast(
        months.schema["cohort_idx"].dataType))).alias("snap_idx"))
    dates = effective_index(spark, tables_dir).select("snap_idx", "as_of_date")
    cohorts = dates.select(F.col("snap_idx").alias("cohort_idx"), F.col("as_of_date").alias("cohort"))
    size, registered = F.col("by_month")[F.col("cohort_idx")], F.coalesce(F.col("by_month")[F.col("snap_idx")], F.lit(0))
    return (rows.join(dates, "snap_idx").join(cohorts, "cohort_idx")
                .select("cohort", "as_of_date", size.alias("cohort_vehicles"), registered.alias("registered"),
                        (registered / size).alias("retained_share")))


def deregistrations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and vehicle type (from the previous listing), vehicles no longer listed."""
    gone = _neighbours(spark, tables_dir, {"electric_vehicle_type": F.col("electric_vehicle_type")}).where("leaves")
    counts = (gone.groupBy((F.col("snap_idx") + 1).alias("snap_idx"), "electric_vehicle_type")
                  .agg(F.count(F.lit(1)).alias("removed_vehicles")))
    return _with_dates(counts, spark, tables_dir).select("as_of_date", "electric_vehicle_type", "removed_vehicles")


def vehicle_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, flows of vehicles between cities from the previous effective snapshot."""
    moved = _neighbours(spark, tables_dir, {"city": F.col("city")}).where(F.col("prev").isNotNull() & ~same_as_previous(["city"]))
    counts = (moved.groupBy("snap_idx", F.col("prev.city").alias("from_city"), F.col("city").alias("to_city"))
                   .agg(F.count(F.lit(1)).alias("vehicles")))
    return _with_dates(counts, spark, tables_dir).select("as_of_date", "from_city", "to_city", "vehicles")


def history_periods_of_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of each vehicle's tracked attributes, computed over all effective
    snapshots at once (the batch form of :func:`vehicle_history_periods`)."""
    rows = snapshot_vehicles(spark, tables_dir).select("dol_vehicle_id", "snap_idx", *TRACKED)
    return _periods_from_rows(spark, tables_dir, rows, _last_idx(spark, tables_dir))


def _periods_from_rows(spark: SparkSession, tables_dir: str, rows: DataFrame, newest_idx: int) -> DataFrame:
    """Periods of per-snapshot vehicle rows up to snapshot ``newest_idx``; periods reaching it
    stay open.  A row may carry ``carry_from``, the start date of a stored open period it
    continues."""
    if "carry_from" not in rows.columns:
        rows = rows.withColumn("carry_from", F.lit(None).cast("date"))
    periods = validity_periods(rows, "dol_vehicle_id", TRACKED, carry=["carry_from"])
    idx = effective_index(spark, tables_dir).select("snap_idx", "as_of_date")
    start = idx.select(F.col("snap_idx").alias("first_idx"), F.col("as_of_date").alias("_start"))
    end = idx.select((F.col("snap_idx") - 1).alias("last_idx"), F.col("as_of_date").alias("valid_to"))
    valid_to = F.when(F.col("last_idx") < F.lit(newest_idx), F.col("valid_to"))
    return (periods.join(start, "first_idx").join(end, "last_idx", "left")
                   .select("dol_vehicle_id", F.coalesce("carry_from", "_start").alias("valid_from"),
                           valid_to.alias("valid_to"), *TRACKED))


def snapshot_population_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and vehicle type: distinct keyed vehicles and all records."""
    rows = effective_silver_rows(spark, tables_dir)
    return rows.groupBy("as_of_date", "electric_vehicle_type").agg(
        F.count_distinct(vehicle_key("dol_vehicle_id")).alias("vehicles"),
        F.count(F.lit(1)).alias("records"))


def range_research_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and model year, the share of records whose range is still zero."""
    rows = effective_silver_rows(spark, tables_dir)
    return (rows.groupBy("as_of_date", "model_year")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count_if(F.col("electric_range") == 0).alias("zero_range"))
                .withColumn("unresearched_share", F.col("zero_range") / F.col("records")))


def make_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per effective month and make: vehicles listed and their share of the month's vehicles.

    Counted over one row per (snapshot, vehicle); the share's denominator is a window over the
    small per-month result (months times makes), not over the vehicles.
    """
    per_make = (snapshot_vehicles(spark, tables_dir).groupBy("as_of_date", "make")
                .agg(F.count(F.lit(1)).alias("vehicles")))
    total = F.sum("vehicles").over(Window.partitionBy("as_of_date"))
    return per_make.withColumn("share", F.col("vehicles") / total)


def range_research_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make: how long vehicles listed with an unresearched range (0) wait for a researched
    one.

    Per vehicle (at most one row per effective snapshot): the first month listed with range 0,
    and the first later month listed with a positive range.  Per make (as listed in that first
    range-0 month): vehicles that waited, how many got a researched range, the mean wait in
    months, and how many are still waiting.
    """
    v = snapshot_vehicles(spark, tables_dir).select("dol_vehicle_id", "as_of_date", "make", "electric_range")
    w = Window.partitionBy("dol_vehicle_id")
    first_zero = F.min(F.when(F.col("electric_range") == 0, F.col("as_of_date"))).over(w)
    marked = v.withColumn("first_zero", first_zero).where(F.col("first_zero").isNotNull())
    per_vehicle = marked.groupBy("dol_vehicle_id").agg(
        F.min("first_zero").alias("first_zero"),
        F.min_by("make", F.when(F.col("as_of_date") == F.col("first_zero"), F.lit(0)).otherwise(F.lit(1))).alias("make"),
        F.min(F.when((F.col("electric_range") > 0) & (F.col("as_of_date") > F.col("first_zero")),
                     F.col("as_of_date"))).alias("researched_on"))
    months = F.round(F.months_between("researched_on", "first_zero")).cast("int")
    return per_vehicle.groupBy("make").agg(
        F.count(F.lit(1)).alias("waited"),
        F.count("researched_on").alias("researched"),
        F.avg(months).alias("mean_months_to_research"),
        F.count_if(F.col("researched_on").isNull()).alias("still_waiting"))


# --------------------------------------------------------------------- incremental merges


def pending_snapshots(spark: SparkSession, tables_dir: str, table: VersionedTable,
                      limit: int | None = None) -> list:
    """Effective snapshots newer than the last one merged into ``table``, oldest first, as
    (snapshot_id, as_of_date, snap_idx); at most ``limit`` of them.  Bounded by the number of
    months."""
    head = table.head()
    pending = effective_index(spark, tables_dir)
    if head is not None:
        pending = pending.where(F.col("as_of_date") > F.lit(head[1]).cast("date"))
    todo = [(r.snapshot_id, r.as_of_date, r.snap_idx)
            for r in pending.orderBy("as_of_date").select("snapshot_id", "as_of_date", "snap_idx").collect()]
    return todo if limit is None else todo[:limit]


def merge_current(stored: DataFrame | None, pending_rows: DataFrame, last_as_of) -> DataFrame:
    """Merge the keyed rows of one or more newer snapshots into the current-vehicle table.

    Listed vehicles take their latest listing and last date, keep their first date, and are
    active when listed in the newest merged snapshot; stored vehicles not listed become inactive.  The
    result equals merging the snapshots one at a time, at the cost of one join.
    """
    incoming = state_of_rows(pending_rows, last_as_of)
    if stored is None:
        return incoming
    s, i = stored.alias("s"), incoming.alias("i")
    listed = F.col("i.active").isNotNull()
    pick = [F.when(listed, F.col(f"i.`{c}`")).otherwise(F.col(f"s.`{c}`")).alias(c)
            for c in (*VEHICLE_ATTRIBUTES, "last_as_of")]
    return s.join(i, "dol_vehicle_id", "full_outer").select(
        "dol_vehicle_id", *pick[:-1], F.coalesce("s.first_as_of", "i.first_as_of").alias("first_as_of"),
        pick[-1], F.coalesce(F.col("i.active"), F.lit(False)).alias("active")).select(*CURRENT_COLUMNS)


def stored_periods(table: VersionedTable) -> DataFrame | None:
    """All periods: those that any merge closed, and those that the last merge left open."""
    merges = table.read_all()
    return None if merges is None else merges.where(F.col("valid_to").isNotNull() | (F.col("v") == table.head()[0])).drop("v")


def merge_periods(spark: SparkSession, tables_dir: str, open_periods: DataFrame | None, pending_rows: DataFrame,
                  last_merged_idx: int | None, newest_idx: int) -> DataFrame:
    """Periods that the per-snapshot vehicle rows of newer snapshots close or leave open.

    Each open period (its vehicle was listed in the last merged snapshot) re-enters the run
    computation as a row at that snapshot carrying its start date, so it continues while the
    vehicle stays listed with equal values and is closed at the first snapshot where it is absent
    or changed; new periods open as values change.
    """
    if open_periods is None:
        return _periods_from_rows(spark, tables_dir, pending_rows, newest_idx)
    carried = open_periods.select("dol_vehicle_id", F.lit(last_merged_idx).cast("int").alias("snap_idx"), *TRACKED,
                                  F.col("valid_from").alias("carry_from"))
    rows = pending_rows.withColumn("carry_from", F.lit(None).cast("date")).unionByName(carried)
    return _periods_from_rows(spark, tables_dir, rows, newest_idx)


def _snapshot_rows(spark: SparkSession, tables_dir: str, pending: list) -> DataFrame:
    since = None
    if pending[0][2] > 0:
        since = effective_index(spark, tables_dir).where(F.col("snap_idx") == pending[0][2] - 1).first().as_of_date
    return keyed_effective_rows(spark, tables_dir, until=pending[-1][1], since=since)


def vehicle_current_merge(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Maintain the current-vehicle table by merging new effective snapshots into it.

    All pending snapshots (at most ``limit``) are merged in one pass and recorded in the
    table's commit log, so a rerun or a restart after a stop applies no snapshot twice; the
    result equals :func:`latest_vehicle_state` whatever the batching.
    """
    table = VersionedTable(spark, lake_path(spark, tables_dir, "silver", "vehicles_current"))
    pending = pending_snapshots(spark, tables_dir, table, limit)
    if pending:
        merged = merge_current(table.read(), _snapshot_rows(spark, tables_dir, pending), pending[-1][1])
        table.commit(merged, pending[-1][1].isoformat())
    return table.read().select(*[F.col(f"`{c}`") for c in CURRENT_COLUMNS])


def vehicle_history_periods(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Type 2 history: validity periods of each vehicle's tracked attributes, maintained by
    closing open periods and opening new ones as newer effective snapshots are merged.

    A merge writes the periods it closes and those still open; closed ones are never rewritten.
    """
    table = VersionedTable(spark, lake_path(spark, tables_dir, "silver", "vehicle_periods_by_merge"))
    pending = pending_snapshots(spark, tables_dir, table, limit)
    if pending:
        rows = _snapshot_rows(spark, tables_dir, pending)
        best = F.min_by(F.struct(*[F.col(f"`{c}`") for c in TRACKED]), F.struct("source_path", "record_no"))
        per_snapshot = (rows.groupBy("dol_vehicle_id", "snap_idx").agg(best.alias("_b"))
                            .select("dol_vehicle_id", "snap_idx", *[F.col(f"_b.`{c}`").alias(c) for c in TRACKED]))
        last_idx = pending[0][2] - 1 if table.head() is not None else None
        open_periods = None if table.head() is None else table.read().where(F.col("valid_to").isNull())
        merged = merge_periods(spark, tables_dir, open_periods, per_snapshot, last_idx, pending[-1][2])
        table.commit(merged, pending[-1][1].isoformat())
    return stored_periods(table).select("dol_vehicle_id", "valid_from", "valid_to", *TRACKED)


# ------------------------------------------------------------------------- reference SQL

_ATTRS_SQL = ", ".join(f'"{c}"' for c in VEHICLE_ATTRIBUTES)

EFFECTIVE_INDEX_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY as_of_date) - 1 AS INTEGER) AS snap_idx FROM ({EFFECTIVE_SNAPSHOTS_SQL})
"""

KEYED_EFFECTIVE_ROWS_SQL = f"""
SELECT * REPLACE (nullif(regexp_replace(dol_vehicle_id, '^\\s+|\\s+$', '', 'g'), '') AS dol_vehicle_id)
FROM ({EFFECTIVE_SILVER_ROWS_SQL})
"""

SNAPSHOT_VEHICLES_SQL = f"""
SELECT i.as_of_date, i.snap_idx, r.dol_vehicle_id, {', '.join('r."' + c + '"' for c in VEHICLE_ATTRIBUTES)}
FROM (SELECT *, row_number() OVER (PARTITION BY as_of_date, dol_vehicle_id ORDER BY source_path, record_no) AS rn
      FROM ({KEYED_EFFECTIVE_ROWS_SQL}) WHERE dol_vehicle_id IS NOT NULL) r
JOIN ({EFFECTIVE_INDEX_SQL}) i USING (as_of_date) WHERE rn = 1
"""

EFFECTIVE_SNAPSHOTS_COUNTS_SQL = f"""
WITH e AS ({EFFECTIVE_SNAPSHOTS_SQL}),
f AS (SELECT snapshot_id, count(DISTINCT source_path) AS files FROM export_documents GROUP BY snapshot_id),
r AS (SELECT snapshot_id, sum(coalesce(len(data), 0)) AS records FROM ({FIRST_DELIVERIES_SQL}) GROUP BY snapshot_id)
SELECT e.as_of_date, e.snapshot_id, e.published_at, coalesce(f.files, 0)::BIGINT AS files,
       coalesce(r.records, 0)::BIGINT AS records
FROM e LEFT JOIN f USING (snapshot_id) LEFT JOIN r USING (snapshot_id)
"""

LATEST_VEHICLE_STATE_SQL = f"""
WITH v AS ({SNAPSHOT_VEHICLES_SQL}),
s AS (SELECT dol_vehicle_id, min(as_of_date) AS first_as_of, max(as_of_date) AS last_as_of FROM v GROUP BY dol_vehicle_id),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY snap_idx DESC) AS rn FROM v) WHERE rn = 1)
SELECT l.dol_vehicle_id, {', '.join('l."' + c + '"' for c in VEHICLE_ATTRIBUTES)}, s.first_as_of, s.last_as_of,
       s.last_as_of = (SELECT max(as_of_date) FROM ({EFFECTIVE_SNAPSHOTS_SQL})) AS active
FROM l JOIN s USING (dol_vehicle_id)
"""

CURRENT_VEHICLES_SQL = f"SELECT * FROM ({LATEST_VEHICLE_STATE_SQL}) WHERE active"

_PAIRS_SQL = f"""
WITH v AS ({SNAPSHOT_VEHICLES_SQL}), i AS ({EFFECTIVE_INDEX_SQL}),
p AS (SELECT coalesce(c.dol_vehicle_id, b.dol_vehicle_id) AS dol_vehicle_id,
             coalesce(c.snap_idx, b.snap_idx + 1) AS snap_idx,
             c.dol_vehicle_id IS NOT NULL AS in_cur, b.dol_vehicle_id IS NOT NULL AS in_prev,
             {' AND '.join(f'c."{x}" IS NOT DISTINCT FROM b."{x}"' for x in VEHICLE_ATTRIBUTES)} AS same,
             b.electric_vehicle_type AS prev_type, b.city AS prev_city, c.city AS cur_city
      FROM v c FULL OUTER JOIN v b ON c.dol_vehicle_id = b.dol_vehicle_id AND c.snap_idx = b.snap_idx + 1)
"""

SNAPSHOT_DIFF_SQL = _PAIRS_SQL + """
SELECT i.as_of_date, ip.as_of_date AS previous_as_of,
  count(p.snap_idx) FILTER (WHERE in_cur AND NOT in_prev)::BIGINT AS added,
  count(p.snap_idx) FILTER (WHERE in_prev AND NOT in_cur)::BIGINT AS removed,
  count(p.snap_idx) FILTER (WHERE in_cur AND in_prev AND NOT same)::BIGINT AS changed,
  count(p.snap_idx) FILTER (WHERE in_cur AND in_prev AND same)::BIGINT AS unchanged
FROM i JOIN i ip ON ip.snap_idx = i.snap_idx - 1 LEFT JOIN p ON p.snap_idx = i.snap_idx
GROUP BY i.as_of_date, ip.as_of_date
"""

DEREGISTRATIONS_BY_MONTH_SQL = _PAIRS_SQL + """
SELECT i.as_of_date, p.prev_type AS electric_vehicle_type, count(*)::BIGINT AS removed_vehicles
FROM p JOIN i USING (snap_idx) WHERE in_prev AND NOT in_cur GROUP BY 1, 2
"""

VEHICLE_MOVES_SQL = _PAIRS_SQL + """
SELECT i.as_of_date, p.prev_city AS from_city, p.cur_city AS to_city, count(*)::BIGINT AS vehicles
FROM p JOIN i USING (snap_idx) WHERE in_prev AND in_cur AND prev_city IS DISTINCT FROM cur_city GROUP BY 1, 2, 3
"""

NEW_REGISTRATIONS_BY_MONTH_SQL = f"""
WITH v AS ({SNAPSHOT_VEHICLES_SQL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY snap_idx) AS rn FROM v) WHERE rn = 1)
SELECT as_of_date, make, count(*)::BIGINT AS new_vehicles FROM f WHERE snap_idx >= 1 GROUP BY 1, 2
"""

REGISTRATION_COHORT_RETENTION_SQL = f"""
WITH v AS ({SNAPSHOT_VEHICLES_SQL}), i AS ({EFFECTIVE_INDEX_SQL}),
c AS (SELECT *, min(snap_idx) OVER (PARTITION BY dol_vehicle_id) AS first_idx FROM v),
s AS (SELECT first_idx, count(DISTINCT dol_vehicle_id) AS size FROM c GROUP BY 1),
n AS (SELECT first_idx, snap_idx, count(*) AS registered FROM c GROUP BY 1, 2)
SELECT a.as_of_date AS cohort, b.as_of_date, s.size::BIGINT AS cohort_vehicles, coalesce(n.registered, 0)::BIGINT AS registered,
       coalesce(n.registered, 0)::DOUBLE / s.size AS retained_share
FROM s JOIN i a ON a.snap_idx = s.first_idx JOIN i b ON b.snap_idx >= s.first_idx
LEFT JOIN n ON n.first_idx = s.first_idx AND n.snap_idx = b.snap_idx
"""

VEHICLE_HISTORY_PERIODS_SQL = f"""
WITH v AS ({SNAPSHOT_VEHICLES_SQL}), i AS ({EFFECTIVE_INDEX_SQL}),
m AS (SELECT *, CASE WHEN lag(snap_idx) OVER w IS NULL OR lag(snap_idx) OVER w <> snap_idx - 1
                  {' '.join(f'OR lag("{c}") OVER w IS DISTINCT FROM "{c}"' for c in TRACKED)} THEN 1 ELSE 0 END AS st
      FROM v WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY snap_idx)),
r AS (SELECT *, sum(st) OVER (PARTITION BY dol_vehicle_id ORDER BY snap_idx ROWS UNBOUNDED PRECEDING) AS run FROM m),
g AS (SELECT dol_vehicle_id, run, min(snap_idx) AS fi, max(snap_idx) AS li,
             {', '.join(f'first("{c}") AS "{c}"' for c in TRACKED)} FROM r GROUP BY dol_vehicle_id, run)
SELECT g.dol_vehicle_id, a.as_of_date AS valid_from, b.as_of_date AS valid_to, {', '.join('g."' + c + '"' for c in TRACKED)}
FROM g JOIN i a ON a.snap_idx = g.fi LEFT JOIN i b ON b.snap_idx = g.li + 1
"""

SNAPSHOT_POPULATION_TREND_SQL = f"""
SELECT as_of_date, electric_vehicle_type,
  count(DISTINCT nullif(regexp_replace(dol_vehicle_id, '^\\s+|\\s+$', '', 'g'), ''))::BIGINT AS vehicles,
  count(*)::BIGINT AS records
FROM ({EFFECTIVE_SILVER_ROWS_SQL}) GROUP BY 1, 2
"""

RANGE_RESEARCH_PROGRESS_SQL = f"""
SELECT as_of_date, model_year, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE electric_range = 0)::BIGINT AS zero_range,
  (count(*) FILTER (WHERE electric_range = 0))::DOUBLE / count(*) AS unresearched_share
FROM ({EFFECTIVE_SILVER_ROWS_SQL}) GROUP BY 1, 2
"""

VEHICLE_CURRENT_MERGE_SQL = LATEST_VEHICLE_STATE_SQL

MAKE_SHARE_TREND_SQL = f"""
SELECT as_of_date, make, count(*)::BIGINT AS vehicles,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY as_of_date) AS share
FROM ({SNAPSHOT_VEHICLES_SQL}) GROUP BY as_of_date, make
"""

RANGE_RESEARCH_LAG_SQL = f"""
WITH v AS (SELECT dol_vehicle_id, as_of_date, make, electric_range FROM ({SNAPSHOT_VEHICLES_SQL})),
z AS (SELECT dol_vehicle_id, min(as_of_date) AS first_zero FROM v WHERE electric_range = 0 GROUP BY 1),
p AS (SELECT z.dol_vehicle_id, z.first_zero,
             (SELECT make FROM v WHERE v.dol_vehicle_id = z.dol_vehicle_id AND v.as_of_date = z.first_zero) AS make,
             (SELECT min(as_of_date) FROM v WHERE v.dol_vehicle_id = z.dol_vehicle_id
                AND v.electric_range > 0 AND v.as_of_date > z.first_zero) AS researched_on
      FROM z)
SELECT make, count(*)::BIGINT AS waited, count(researched_on)::BIGINT AS researched,
  avg(date_diff('month', first_zero, researched_on))::DOUBLE AS mean_months_to_research,
  count(*) FILTER (WHERE researched_on IS NULL)::BIGINT AS still_waiting
FROM p GROUP BY make
"""
