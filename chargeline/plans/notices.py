"""The correction feed: notices that change or delete a vehicle between snapshots.

A notice is identified by ``notice_id`` (repeated deliveries are exact copies).  Per vehicle the
winning notice has the latest ``effective_at``, then the highest ``notice_id``, whatever the
order of emission, so a late notice never overwrites a newer change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeline.functions.cells import trim_space, utc_date
from chargeline.operators.reshape import positional_columns
from chargeline.plans.history import (current_vehicles, EFFECTIVE_INDEX_SQL, SNAPSHOT_VEHICLES_SQL, TRACKED, effective_index,
                                      keyed_effective_rows, latest_effective_as_of, snapshot_vehicles)
from chargeline.plans.vehicles import EFFECTIVE_SNAPSHOTS_SQL, VEHICLE_ATTRIBUTES, VEHICLE_FIELDS, cell_sql
from chargeline.session import bounded_broadcast
from chargeline.sources.exports import read_change_notices

NOTICE_COLUMNS = ("notice_id", "dol_vehicle_id", "op", "effective_at", "emitted_at", "source", "record")
ATTRIBUTE_FIELDS = tuple(f for f in VEHICLE_FIELDS if f.name != "dol_vehicle_id")


def normalised_op(c="op") -> Column:
    """The operation trimmed and upper-cased ('UPSERT', 'DELETE', or as normalised)."""
    return F.upper(trim_space(F.col(c) if isinstance(c, str) else c))


def landed_notices_of(notices: DataFrame) -> DataFrame:
    """One row per notice id with the operation normalised (copies are exact, so any copy)."""
    return notices.dropDuplicates(["notice_id"]).withColumn("op", normalised_op("op")).select(*NOTICE_COLUMNS)


def winning_notices(notices: DataFrame) -> DataFrame:
    """Per vehicle, the notice with the latest effective_at, then the highest notice_id."""
    best = F.max_by(F.struct(*NOTICE_COLUMNS), F.struct("effective_at", "notice_id"))
    return notices.groupBy("dol_vehicle_id").agg(best.alias("w")).select("w.*")


def notice_rows(winners: DataFrame) -> DataFrame:
    """Winning UPSERTs as vehicle rows: key, effective_at, notice_id and the 16 attributes
    read from the record like a silver record."""
    return (winners.where(F.col("op") == "UPSERT")
                   .select("dol_vehicle_id", "effective_at", "notice_id",
                           *positional_columns(ATTRIBUTE_FIELDS, "record")))


def current_from_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicles table the correction feed describes: one row per vehicle whose winning
    notice is an UPSERT (batch form of the streaming apply job)."""
    return notice_rows(winning_notices(landed_notices_of(read_change_notices(spark, tables_dir))))


def notice_lag_profile(spark: SparkSession, tables_dir: str, late_after_seconds: float = 7 * 86400) -> DataFrame:
    """Per notice source: count, mean and max lag from effect to emission, late and negative
    lags (one row per distinct notice)."""
    notices = landed_notices_of(read_change_notices(spark, tables_dir))
    lag = (F.unix_micros("emitted_at") - F.unix_micros("effective_at")) / F.lit(1_000_000.0)
    return (notices.withColumn("lag", lag).groupBy("source").agg(
        F.count(F.lit(1)).alias("notices"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > F.lit(late_after_seconds)).alias("late_notices"),
        F.count_if(F.col("lag") < 0).alias("negative_lag")))


def _day_start_micros(day: dt.date) -> int:
    """Microseconds since the epoch at 00:00 UTC of ``day``."""
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000


def vehicle_state_at_date(spark: SparkSession, tables_dir: str, day: dt.date | str = "2024-06-15") -> DataFrame:
    """Vehicles on ``day``: the latest effective snapshot on or before it, corrected by the
    notices that took effect after that snapshot's date and no later than the end of ``day``.

    A winning UPSERT replaces or adds the vehicle's row, a winning DELETE removes it; other
    vehicles keep their snapshot row.  Times are UTC.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    base = current_vehicles(spark, tables_dir, until=day)
    snap_day = latest_effective_as_of(spark, tables_dir, until=day)
    micros = F.unix_micros("effective_at")
    notices = landed_notices_of(read_change_notices(spark, tables_dir))
    window = micros < F.lit(_day_start_micros(day + dt.timedelta(days=1)))
    if snap_day is not None:
        window = window & (micros >= F.lit(_day_start_micros(snap_day + dt.timedelta(days=1))))
    winners = (winning_notices(notices.where(window))
               .withColumn("dol_vehicle_id", trim_space(F.col("dol_vehicle_id").cast("string"))))
    attrs = [F.col(f"`{c}`") for c in VEHICLE_ATTRIBUTES]
    upserts = notice_rows(winners).select("dol_vehicle_id", F.lit("notice").alias("origin"), *attrs)
    touched = winners.where(F.col("op").isin("UPSERT", "DELETE")).select("dol_vehicle_id")
    kept = (base.join(touched, "dol_vehicle_id", "left_anti")
                .select("dol_vehicle_id", F.lit("snapshot").alias("origin"), *attrs))
    return kept.unionByName(upserts)


def bursts_of(notices: DataFrame, pause: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Longest runs of one source's notices in which each takes effect less than ``pause`` after the one before.

    Pauses within a day are found among the notices of that source and day.  Whether a day goes on with the last
    run of an earlier one follows from a row per source and day, so no task gets all notices of a source.
    """
    gap, t = int(pause.total_seconds() * 1_000_000), F.unix_micros("effective_at")
    rows = notices.select("source", "dol_vehicle_id", "effective_at", t.alias("t"), F.floor(t / F.lit(86_400_000_000)).alias("day"))
    order = Window.partitionBy("source", "day").orderBy("t")
    rows = rows.withColumn("pause", F.coalesce((F.col("t") - F.lag("t").over(order) >= gap).cast("int"), F.lit(0)))
    rows = rows.withColumn("run", F.sum("pause").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    by_day = Window.partitionBy("source").orderBy("day")
    days = rows.groupBy("source", "day").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.max("run").alias("pauses"))
    starts = F.coalesce((F.col("first") - F.lag("last").over(by_day) >= gap).cast("int"), F.lit(1))
    days = days.withColumn("starts", starts).withColumn(
        "before", F.sum(F.col("starts") + F.col("pauses")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)) - F.col("pauses"))
    days = days.select(F.col("source").alias("of"), F.col("day").alias("on"), "before")
    return (rows.join(days, F.col("source").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")))
            .groupBy("source", (F.col("before") + F.col("run")).alias("burst")).agg(
                F.min("effective_at").alias("first_at"), F.max("effective_at").alias("last_at"), F.count("*").alias("notices"),
                F.count_distinct("dol_vehicle_id").alias("vehicles")).drop("burst"))


def snapshot_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per effective snapshot, the last day on which it is the latest one (``last_day``); the newest lasts one day."""
    eff = effective_index(spark, tables_dir).select("as_of_date", "snap_idx")
    following = eff.select((F.col("snap_idx") - 1).alias("snap_idx"), F.date_sub("as_of_date", 1).alias("last_day"))
    return eff.join(following, "snap_idx", "left").select("as_of_date", F.coalesce("last_day", "as_of_date").alias("last_day"))


def daily_fleet_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per type on every day from the first effective snapshot to the last, and how many of them a notice put there.

    Each day has the vehicles that :func:`vehicle_state_at_date` gives for it.  No day is computed by itself: a
    vehicle's listing and the last notice of each of its days are turned into arrivals and departures, and running
    sums of these over the days give the series.  So every record and notice is read once, however many days there are.
    """
    spans = snapshot_spans(spark, tables_dir)
    listed = (keyed_effective_rows(spark, tables_dir).groupBy("as_of_date", "dol_vehicle_id")
              .agg(F.min_by("electric_vehicle_type", F.struct("source_path", "record_no")).alias("type"))
              .select("as_of_date", "dol_vehicle_id", F.col("as_of_date").alias("day"), F.lit("LISTED").alias("op"), "type"))
    notices = (read_change_notices(spark, tables_dir)
               .groupBy(trim_space(F.col("dol_vehicle_id").cast("string")).alias("dol_vehicle_id"), utc_date(F.col("effective_at")).alias("day"))
               .agg(F.max_by(F.struct(normalised_op("op").alias("op"), "record"), F.struct("effective_at", "notice_id")).alias("w"))
               .select("dol_vehicle_id", "day", "w.op", *positional_columns([f for f in ATTRIBUTE_FIELDS if f.name == "electric_vehicle_type"], "w.record")))
    # Notices of a snapshot's own day are part of that snapshot.
    days = spans.select("as_of_date", F.explode(F.sequence("as_of_date", "last_day")).alias("day")).where("day > as_of_date")
    changes = notices.join(days, "day").select("as_of_date", "dol_vehicle_id", "day", "op", F.col("electric_vehicle_type").alias("type"))

    vehicle = Window.partitionBy("as_of_date", "dol_vehicle_id").orderBy("day")
    state = F.struct((F.col("op") == "UPSERT").cast("int").alias("from_notice"), "type")
    first = F.first(F.when(F.col("op") == "LISTED", state)).over(vehicle)
    # An operation other than these two leaves the vehicle as the snapshot lists it.
    states = listed.unionByName(changes).withColumn("now", F.when(F.col("op") == "UPSERT", state).when(F.col("op") != "DELETE", first))
    moves = states.select("as_of_date", "day", "now", F.lag("now").over(vehicle).alias("before"))
    moves = moves.select("as_of_date", "day", F.inline(F.array(F.struct(F.lit(1).alias("n"), F.col("now").alias("s")),
                                                               F.struct(F.lit(-1).alias("n"), F.col("before").alias("s"))))).where("s IS NOT NULL")
    steps = moves.groupBy("as_of_date", "day", F.col("s.type").alias("electric_vehicle_type")).agg(
        F.sum("n").alias("vehicles"), F.sum(F.col("n") * F.col("s.from_notice")).alias("from_notices"))

    by_day = Window.partitionBy("as_of_date", "electric_vehicle_type").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("last_day"))
    series = steps.join(spans, "as_of_date").select(
        F.sum("vehicles").over(by_day).alias("vehicles"), F.sum("from_notices").over(by_day).alias("from_notices"),
        "electric_vehicle_type", F.sequence("day", until).alias("days"))
    return series.where("vehicles > 0").select(F.explode("days").alias("day"), "electric_vehicle_type", "vehicles", "from_notices")


def next_snapshot_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every calendar day after the first effective snapshot and up to the latest one:
    the first effective snapshot dated on or after it (``day``, ``as_of_date``).  One row per
    day, so its size grows with the calendar, not with the data."""
    eff = effective_index(spark, tables_dir).select("as_of_date", "snap_idx")
    prev = eff.select((F.col("snap_idx") + 1).alias("snap_idx"), F.col("as_of_date").alias("prev_as_of"))
    spans = eff.join(prev, "snap_idx").select("as_of_date", F.date_add("prev_as_of", 1).alias("start"))
    return spans.select(F.explode(F.sequence("start", "as_of_date")).alias("day"), "as_of_date")


def notice_snapshot_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do UPSERT notices agree with the next effective snapshot?

    For each distinct UPSERT notice, the vehicle's listing in the first effective snapshot
    dated on or after the notice's UTC day of effect is compared on the tracked attributes:
    'confirmed' when all are equal, 'differs' otherwise, 'not_listed' when that snapshot does
    not list the vehicle, 'no_later_snapshot' when no such snapshot exists.
    One row per (source, outcome).
    """
    days = bounded_broadcast(next_snapshot_by_day(spark, tables_dir), max_rows=200_000)
    first = effective_index(spark, tables_dir).agg(F.min("as_of_date")).first()[0]
    notices = landed_notices_of(read_change_notices(spark, tables_dir)).where(F.col("op") == "UPSERT")
    typed = notices.select("source", trim_space(F.col("dol_vehicle_id").cast("string")).alias("dol_vehicle_id"),
                           utc_date(F.col("effective_at")).alias("day"),
                           *positional_columns([f for f in ATTRIBUTE_FIELDS if f.name in TRACKED], "record"))
    located = typed.join(days, "day", "left").withColumn(
        "as_of_date", F.when(F.col("day") <= F.lit(first), F.lit(first)).otherwise(F.col("as_of_date")))
    listed = snapshot_vehicles(spark, tables_dir, only=located).select(
        "dol_vehicle_id", "as_of_date", *[F.col(c).alias(f"s_{c}") for c in TRACKED], F.lit(True).alias("_listed"))
    joined = located.join(listed, ["dol_vehicle_id", "as_of_date"], "left")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    outcome = (F.when(F.col("as_of_date").isNull(), "no_later_snapshot")
                .when(F.col("_listed").isNull(), "not_listed")
                .when(same, "confirmed").otherwise("differs"))
    return joined.groupBy("source", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("notices"))


# ------------------------------------------------------------------------- reference SQL

_TRIM_OP = "upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g'))"

# One row per notice id, operation normalised.
LANDED_NOTICES_SQL = f"""
SELECT notice_id, dol_vehicle_id, {_TRIM_OP} AS op, effective_at, emitted_at, source, record
FROM (SELECT *, row_number() OVER (PARTITION BY notice_id ORDER BY emitted_at) AS rn FROM change_notices) WHERE rn = 1
"""

_ATTRS_FROM_RECORD_SQL = ",\n  ".join(f'{cell_sql("record", f)} AS "{f.name}"' for f in ATTRIBUTE_FIELDS)


def _winners_sql(where: str = "TRUE") -> str:
    return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id
                 ORDER BY effective_at DESC, notice_id DESC) AS wn FROM ({LANDED_NOTICES_SQL}) WHERE {where}) WHERE wn = 1"""


CURRENT_FROM_NOTICES_SQL = f"""
SELECT dol_vehicle_id, effective_at, notice_id,
  {_ATTRS_FROM_RECORD_SQL}
FROM ({_winners_sql()}) WHERE op = 'UPSERT'
"""

NOTICE_LAG_PROFILE_SQL = f"""
WITH n AS (SELECT *, (epoch_us(emitted_at) - epoch_us(effective_at)) / 1000000.0 AS lag FROM ({LANDED_NOTICES_SQL}))
SELECT source, count(*)::BIGINT AS notices, avg(lag)::DOUBLE AS mean_lag_seconds, max(lag)::DOUBLE AS max_lag_seconds,
  count(*) FILTER (WHERE lag > 7 * 86400)::BIGINT AS late_notices, count(*) FILTER (WHERE lag < 0)::BIGINT AS negative_lag
FROM n GROUP BY source
"""


def vehicle_state_at_date_sql(day: str = "2024-06-15") -> str:
    """Reference SQL of :func:`vehicle_state_at_date` for ``day``."""
    attrs = ", ".join(f'"{c}"' for c in VEHICLE_ATTRIBUTES)
    return f"""
WITH v AS (SELECT * FROM ({SNAPSHOT_VEHICLES_SQL}) WHERE as_of_date <= DATE '{day}'),
m AS (SELECT max(as_of_date) AS d FROM ({EFFECTIVE_SNAPSHOTS_SQL}) WHERE as_of_date <= DATE '{day}'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY snap_idx DESC) AS rn FROM v) WHERE rn = 1),
base AS (SELECT * FROM l WHERE as_of_date = (SELECT d FROM m)),
w AS ({_winners_sql(f"epoch_us(effective_at) < (date_diff('day', DATE '1970-01-01', DATE '{day}') + 1) * 86400000000::BIGINT"
                    f" AND epoch_us(effective_at) >= coalesce((SELECT date_diff('day', DATE '1970-01-01', d) + 1 FROM m), -1000000) * 86400000000::BIGINT")}),
wk AS (SELECT regexp_replace(CAST(dol_vehicle_id AS VARCHAR), '^\\s+|\\s+$', '', 'g') AS k, * EXCLUDE (dol_vehicle_id) FROM w)
SELECT dol_vehicle_id, 'snapshot' AS origin, {attrs} FROM base
WHERE dol_vehicle_id NOT IN (SELECT k FROM wk WHERE op IN ('UPSERT', 'DELETE'))
UNION ALL
SELECT k AS dol_vehicle_id, 'notice' AS origin, {_ATTRS_FROM_RECORD_SQL} FROM wk WHERE op = 'UPSERT'
"""


VEHICLE_STATE_AT_DATE_SQL = vehicle_state_at_date_sql()

NOTICE_SNAPSHOT_AGREEMENT_SQL = f"""
WITH n AS (SELECT source, regexp_replace(CAST(dol_vehicle_id AS VARCHAR), '^\\s+|\\s+$', '', 'g') AS dol_vehicle_id,
                  CAST(timezone('UTC', effective_at) AS DATE) AS day,
                  {", ".join(cell_sql("record", f) + ' AS "' + f.name + '"' for f in ATTRIBUTE_FIELDS if f.name in TRACKED)}
           FROM ({LANDED_NOTICES_SQL}) WHERE op = 'UPSERT'),
i AS ({EFFECTIVE_INDEX_SQL}),
l AS (SELECT n.*, (SELECT min(as_of_date) FROM i WHERE i.as_of_date >= n.day) AS as_of_date FROM n),
v AS (SELECT * FROM ({SNAPSHOT_VEHICLES_SQL}))
SELECT l.source, CASE WHEN l.as_of_date IS NULL THEN 'no_later_snapshot'
                      WHEN v.dol_vehicle_id IS NULL THEN 'not_listed'
                      WHEN {" AND ".join(f'l."{c}" IS NOT DISTINCT FROM v."{c}"' for c in TRACKED)} THEN 'confirmed'
                      ELSE 'differs' END AS outcome,
       count(*)::BIGINT AS notices
FROM l LEFT JOIN v ON v.dol_vehicle_id = l.dol_vehicle_id AND v.as_of_date = l.as_of_date
GROUP BY 1, 2
"""

DAILY_FLEET_SERIES_SQL = f"""
WITH i AS ({EFFECTIVE_INDEX_SQL}),
d AS (SELECT day, (SELECT max(as_of_date) FROM i WHERE as_of_date <= day) AS as_of_date
      FROM (SELECT CAST(unnest(generate_series((SELECT min(as_of_date) FROM i), (SELECT max(as_of_date) FROM i), INTERVAL 1 DAY)) AS DATE) AS day)),
v AS (SELECT as_of_date, dol_vehicle_id, electric_vehicle_type FROM ({SNAPSHOT_VEHICLES_SQL})),
n AS (SELECT CAST(dol_vehicle_id AS VARCHAR) AS dol_vehicle_id, op, effective_at, notice_id, CAST(timezone('UTC', effective_at) AS DATE) AS on_day,
             {next(cell_sql("record", f) for f in ATTRIBUTE_FIELDS if f.name == "electric_vehicle_type")} AS electric_vehicle_type FROM ({LANDED_NOTICES_SQL})),
w AS (SELECT * FROM (SELECT d.day, n.*, row_number() OVER (PARTITION BY d.day, n.dol_vehicle_id ORDER BY effective_at DESC, notice_id DESC) AS wn
                     FROM d JOIN n ON n.on_day > d.as_of_date AND n.on_day <= d.day) WHERE wn = 1),
s AS (SELECT d.day, v.electric_vehicle_type, 0 AS from_notice FROM d JOIN v USING (as_of_date)
      LEFT JOIN w ON w.day = d.day AND w.dol_vehicle_id = v.dol_vehicle_id AND w.op IN ('UPSERT', 'DELETE') WHERE w.day IS NULL
      UNION ALL SELECT day, electric_vehicle_type, 1 FROM w WHERE op = 'UPSERT')
SELECT day, electric_vehicle_type, count(*)::BIGINT AS vehicles, sum(from_notice)::BIGINT AS from_notices FROM s GROUP BY 1, 2
"""
