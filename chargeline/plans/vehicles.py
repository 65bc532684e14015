"""The vehicle dataset: positional layout, quality rules, snapshot choice and the silver and
gold rows derived from the landed export files.

Layering:

* a *snapshot* is one publication in ``export_snapshots``; its files are the
  ``export_documents`` rows carrying its id, one per ``source_path`` (redelivered copies of a
  path are dropped, the earliest delivery wins);
* *silver* is one typed row per positional record of those files;
* *gold* is the silver rows that pass the five quality rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.functions.cells import trim_space, year_ceiling
from chargeline.operators.quality import Between, NotNull, valid_records
from chargeline.operators.reshape import Field, positional_columns, records_explode
from chargeline.session import bounded_broadcast
from chargeline.sources.exports import read_export_documents, read_export_snapshots

# Record positions 8 to 24 of an export record and the typed silver column each becomes.
VEHICLE_FIELDS = (
    Field(8, "vin_1_10"),
    Field(9, "county"),
    Field(10, "city"),
    Field(11, "state"),
    Field(12, "postal_code", "int"),
    Field(13, "model_year", "int"),
    Field(14, "make"),
    Field(15, "model"),
    Field(16, "electric_vehicle_type"),
    Field(17, "cafv_eligibility"),
    Field(18, "electric_range", "int"),
    Field(19, "base_msrp", "double"),
    Field(20, "legislative_district", "int"),
    Field(21, "dol_vehicle_id"),
    Field(22, "vehicle_location"),
    Field(23, "electric_utility"),
    Field(24, "2020_census_tract"),
)
SILVER_COLUMNS = tuple(f.name for f in VEHICLE_FIELDS)
NUMERIC_FIELDS = tuple(f for f in VEHICLE_FIELDS if f.data_type != "string")
# Non-key silver columns, in silver order.
VEHICLE_ATTRIBUTES = tuple(c for c in SILVER_COLUMNS if c != "dol_vehicle_id")
# Number of cells a complete record has: eight row-metadata cells and the 17 vehicle fields.
RECORD_LENGTH = 25

BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"

# Documented names of positions 0 to 24 of a record, as declared in meta.view.columns.
EXPECTED_LAYOUT = (
    ":sid", ":id", ":position", ":created_at", ":created_meta", ":updated_at",
    ":updated_meta", ":meta", *SILVER_COLUMNS,
)


def silver_select() -> list[Column]:
    """Silver columns quoted for selection (one name starts with a digit)."""
    return [F.col(f"`{c}`") for c in SILVER_COLUMNS]


def vehicle_rules(as_of: dt.date | str | None = None) -> list:
    """The five rules a publishable vehicle row satisfies.

    Range is researched and plausible (0, 1000); price is [0, 1000000); model year lies in
    [1886, year(as_of) + 1], ``as_of`` defaulting to the run date.
    """
    return [
        NotNull("vin_1_10"),
        NotNull("model"),
        Between("electric_range", 0, 1000, low_inclusive=False, high_inclusive=False),
        Between("base_msrp", 0, 1_000_000, low_inclusive=True, high_inclusive=False),
        Between("model_year", 1886, year_ceiling(as_of)),
    ]


def is_published(status: Column) -> Column:
    """A publication is in force only when its status, trimmed and case-folded, is published."""
    return F.lower(trim_space(status)) == F.lit("published")


def vehicle_key(c: Column | str = "dol_vehicle_id") -> Column:
    """Vehicle key: the id text trimmed; empty keys become NULL."""
    k = trim_space(c)
    return F.when(k != F.lit(""), k)


# --------------------------------------------------------------------------- snapshots


def effective_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """One row per month with a publication in force: the latest published one.

    Columns ``as_of_date``, ``snapshot_id``, ``published_at``.  The snapshots table grows by
    one row per publication, not with the data.  Joins against frames derived from it are
    left to the planner: their size statistics (a file of a few kilobytes) stay under Spark's
    broadcast threshold, so they are broadcast, and a shuffle join takes over beyond it.
    """
    best = F.max_by(F.struct("snapshot_id", "published_at"), F.struct("published_at", "snapshot_id"))
    return (snapshots.where(is_published(F.col("status")))
                     .groupBy("as_of_date").agg(best.alias("s"))
                     .select("as_of_date", "s.snapshot_id", "s.published_at"))


def default_snapshot_id(spark: SparkSession, tables_dir: str) -> int:
    """The latest published snapshot: latest as_of_date, then latest publication."""
    row = (read_export_snapshots(spark, tables_dir)
           .where(is_published(F.col("status")))
           .orderBy(F.desc("as_of_date"), F.desc("published_at"), F.desc("snapshot_id"))
           .select("snapshot_id").first())
    if row is None:
        raise ValueError("no published snapshot in export_snapshots")
    return int(row.snapshot_id)


def first_deliveries(documents: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """One document per (snapshot_id, source_path): earliest received_at, then lowest doc_id.

    The choice is an aggregate over the four small metadata columns, with map-side partial
    aggregation, so a path delivered very many times still costs one row per partition in the
    shuffle.  Redelivered copies are then removed with a broadcast anti-join when their number
    is proven small; otherwise the documents are semi-joined with the chosen ids (``doc_id``
    is unique, so that join has no hot key).  ``deliveries`` are these columns of the same documents,
    where reading them from ``documents`` would read the records too.
    """
    meta = (documents if deliveries is None else deliveries).select("doc_id", "snapshot_id", "source_path", "received_at")
    chosen = (meta.groupBy("snapshot_id", "source_path")
                  .agg(F.min(F.struct("received_at", "doc_id")).alias("_first"))
                  .select(F.col("_first.doc_id").alias("doc_id")))
    copies = meta.select("doc_id").join(chosen, "doc_id", "left_anti")
    checked = bounded_broadcast(copies)
    if checked is not copies:
        return documents.join(checked, "doc_id", "left_anti")
    return documents.join(chosen, "doc_id", "left_semi")


def snapshot_documents(spark: SparkSession, tables_dir: str, snapshot: int | None = None) -> DataFrame:
    """The chosen files of one snapshot (default: the latest published one)."""
    sid = default_snapshot_id(spark, tables_dir) if snapshot is None else int(snapshot)
    docs = read_export_documents(spark, tables_dir).where(F.col("snapshot_id") == F.lit(sid))
    return first_deliveries(docs)


def vehicle_records(documents: DataFrame, keep: Sequence[str] = ("doc_id", "snapshot_id", "source_path")) -> DataFrame:
    """One row per positional record of the documents: ``keep`` columns, ``record_no`` and ``record``."""
    return records_explode(documents, "data", keep=keep, record="record", position="record_no")


def silver_from_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 17 typed silver columns of each record, after the ``keep`` columns."""
    return records.select(*keep, *positional_columns(VEHICLE_FIELDS, "record"))


def silver_rows(spark: SparkSession, tables_dir: str, snapshot: int | None = None) -> DataFrame:
    """Silver vehicle rows of one snapshot: repeated and all-NULL rows are kept."""
    return silver_from_records(vehicle_records(snapshot_documents(spark, tables_dir, snapshot)))


def gold_rows(spark: SparkSession, tables_dir: str, snapshot: int | None = None,
              as_of: dt.date | str | None = None) -> DataFrame:
    """Gold vehicle rows of one snapshot: the silver rows passing all five rules."""
    return valid_records(silver_rows(spark, tables_dir, snapshot), vehicle_rules(as_of))


def all_silver_rows(spark: SparkSession, tables_dir: str, snapshot_ids=None) -> DataFrame:
    """Silver rows of every delivered snapshot file (or of ``snapshot_ids`` only), whatever the
    snapshot's status.

    Columns: ``snapshot_id``, ``as_of_date`` (NULL for an unlisted snapshot), ``doc_id``,
    ``record_no``, then the 17 silver columns.
    """
    docs = read_export_documents(spark, tables_dir)
    if snapshot_ids is not None:
        docs = docs.where(F.col("snapshot_id").isin([int(i) for i in snapshot_ids]))
    docs = first_deliveries(docs)
    snaps = read_export_snapshots(spark, tables_dir).select("snapshot_id", "as_of_date")
    records = vehicle_records(docs).join(snaps, "snapshot_id", "left")
    return silver_from_records(records, keep=("snapshot_id", "as_of_date", "doc_id", "record_no"))


def effective_silver_rows(spark: SparkSession, tables_dir: str, keep_source: bool = False, until=None,
                          since=None) -> DataFrame:
    """Silver rows of every effective snapshot (dated after ``since`` and up to ``until``, when
    given), with ``as_of_date`` (and the file and record position when ``keep_source``)."""
    eff = effective_snapshot_rows(read_export_snapshots(spark, tables_dir)).select("snapshot_id", "as_of_date")
    if until is not None:
        eff = eff.where(F.col("as_of_date") <= F.lit(until).cast("date"))
    if since is not None:
        eff = eff.where(F.col("as_of_date") > F.lit(since).cast("date"))
    docs = read_export_documents(spark, tables_dir).join(eff, "snapshot_id", "left_semi")
    records = vehicle_records(first_deliveries(docs)).join(eff, "snapshot_id")
    keep = ["as_of_date", "source_path", "record_no"] if keep_source else ["as_of_date"]
    return silver_from_records(records, keep=keep)


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the landed tables (registered as views under their table names) stating the
# same rows as the jobs above.  The tests run both and compare them.


def _sql_trim(x: str) -> str:
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _sql_int(x: str) -> str:
    t = _sql_trim(x)
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]*)$') "
            f"THEN TRY_CAST(regexp_replace({t}, '^([+-]?)([0-9]*)\\.[0-9]*$', '\\10\\2') AS INTEGER) END")


def _sql_double(x: str) -> str:
    t = _sql_trim(x)
    return (f"CASE WHEN regexp_matches({t}, "
            f"'^([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def cell_sql(record: str, f: Field) -> str:
    x = f"{record}[{f.position + 1}]"
    if f.data_type == "int":
        return _sql_int(x)
    if f.data_type == "double":
        return _sql_double(x)
    return x


# Silver columns read from a record named ``rec``.
SILVER_COLUMNS_SQL = ",\n  ".join(f'{cell_sql("rec", f)} AS "{f.name}"' for f in VEHICLE_FIELDS)

# Publications in force, one per month.
EFFECTIVE_SNAPSHOTS_SQL = """
SELECT as_of_date, snapshot_id, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY as_of_date ORDER BY published_at DESC, snapshot_id DESC) AS rn
  FROM export_snapshots
  WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'published') WHERE rn = 1
"""

# One document per (snapshot_id, source_path), the earliest delivery.
FIRST_DELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, source_path ORDER BY received_at, doc_id) AS rn
  FROM export_documents) WHERE rn = 1
"""

# The default snapshot: latest published as_of_date, then latest publication.
DEFAULT_SNAPSHOT_SQL = """
SELECT snapshot_id FROM export_snapshots
WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'published'
ORDER BY as_of_date DESC, published_at DESC, snapshot_id DESC LIMIT 1
"""

# Records of the chosen files of the default snapshot.
SNAPSHOT_RECORDS_SQL = f"""
SELECT doc_id, snapshot_id, source_path, unnest(data) AS rec, generate_subscripts(data, 1) AS record_no
FROM ({FIRST_DELIVERIES_SQL}) WHERE snapshot_id = ({DEFAULT_SNAPSHOT_SQL})
"""

# Silver rows of the default snapshot.
SILVER_ROWS_SQL = f"SELECT\n  {SILVER_COLUMNS_SQL}\nFROM ({SNAPSHOT_RECORDS_SQL})"

# Predicate of a valid silver row, the run date as as_of.
VALID_ROW_SQL = """(vin_1_10 IS NOT NULL AND model IS NOT NULL
  AND electric_range > 0 AND electric_range < 1000
  AND base_msrp >= 0 AND base_msrp < 1000000
  AND model_year >= 1886 AND model_year <= year(current_date) + 1)"""

# Gold rows of the default snapshot.
GOLD_ROWS_SQL = f"SELECT * FROM ({SILVER_ROWS_SQL}) WHERE {VALID_ROW_SQL}"

# Silver rows of all first deliveries with snapshot date and record position.
ALL_SILVER_ROWS_SQL = f"""
SELECT r.snapshot_id, s.as_of_date, r.doc_id, CAST(r.record_no AS INTEGER) AS record_no,
  {SILVER_COLUMNS_SQL}
FROM (SELECT doc_id, snapshot_id, unnest(data) AS rec, generate_subscripts(data, 1) AS record_no
      FROM ({FIRST_DELIVERIES_SQL})) r
LEFT JOIN export_snapshots s USING (snapshot_id)
"""

# Silver rows of the effective snapshots with as_of_date, file and record position.
EFFECTIVE_SILVER_ROWS_SQL = f"""
SELECT e.as_of_date, r.source_path, r.record_no,
  {SILVER_COLUMNS_SQL}
FROM (SELECT doc_id, snapshot_id, source_path, unnest(data) AS rec, generate_subscripts(data, 1) AS record_no
      FROM ({FIRST_DELIVERIES_SQL})) r
JOIN ({EFFECTIVE_SNAPSHOTS_SQL}) e USING (snapshot_id)
"""
