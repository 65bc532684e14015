"""The layered refresh of one snapshot: export files -> bronze -> silver -> quality report ->
gold -> external table, plus the profiles and quarantines built along the way.

Every stored layer lives under :func:`chargeline.session.lake_path` and is replaced as a whole;
a rerun rebuilds each layer from the landed files.  Silver, gold and export jobs return rows that are
kept apart from the layer, so they stay the same when a later run replaces it.
"""

from __future__ import annotations

import contextlib
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.functions.cells import cast_failed, cell
from chargeline.operators.quality import null_profile, quality_profile, rule_violations, valid_records
from chargeline.operators.reshape import (array_of_structs_flatten, metadata_expand, payload_select,
                                          positional_columns, positional_project_by_names)
from chargeline.plans.vehicles import (FIRST_DELIVERIES_SQL, GOLD_ROWS_SQL, SILVER_COLUMNS_SQL, cell_sql,
                                       NUMERIC_FIELDS, RECORD_LENGTH, VEHICLE_FIELDS, SILVER_COLUMNS, SILVER_ROWS_SQL,
                                       SNAPSHOT_RECORDS_SQL, VALID_ROW_SQL, default_snapshot_id,
                                       effective_snapshot_rows, gold_rows, silver_from_records, silver_rows,
                                       silver_select, snapshot_documents, vehicle_records, vehicle_rules)
from chargeline.session import cut_lineage, lake_path
from chargeline.sources.exports import json_document_scan, read_export_snapshots
from chargeline.sources.layers import (layer_overwrite, layer_overwrite_merge_schema, layer_scan,
                                       publish_if_nonempty, rows_now, stored_schema)
from chargeline.sources.warehouse import table_exists, warehouse_export as export_table, warehouse_table

log = logging.getLogger(__name__)

# Approval fields pulled out of each element of meta.view.approvals.
APPROVAL_PATHS = {
    "reviewed_at": "reviewedAt",
    "state": "state",
    "submitter_id": "submitter.id",
    "submitter_name": "submitter.displayName",
}

# Names of record positions 0 to 24 used by the configurable projection.
RECORD_NAMES = (
    "sid", "row_id", "position", "created_at", "created_meta", "updated_at", "updated_meta", "meta",
    "vin_1_10", "county", "city", "state", "postal_code", "model_year", "make", "model",
    "electric_vehicle_type", "cafv_eligibility", "electric_range", "base_msrp",
    "legislative_district", "dol_vehicle_id", "vehicle_location", "electric_utility",
    "census_tract_2020",
)

DEFAULT_TABLE = "ev_population"

LAYER_RESULT = T.StructType([T.StructField("layer", T.StringType()), T.StructField("rows", T.LongType())])


@contextlib.contextmanager
def stage(name: str, snapshot: int | None):
    """Log the start, duration and failure of one refresh stage."""
    start = time.monotonic()
    log.info("snapshot %s: stage %s started", snapshot, name)
    try:
        yield
    except Exception:
        log.error("snapshot %s: stage %s failed after %.1f s; later stages do not run",
                  snapshot, name, time.monotonic() - start)
        raise
    log.info("snapshot %s: stage %s done in %.1f s", snapshot, name, time.monotonic() - start)


def _layer_rows(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, LAYER_RESULT)


# ------------------------------------------------------------------------------- bronze


def bronze_ingest(spark: SparkSession, tables_dir: str, snapshot: int | None = None, fmt: str = "parquet",
                  documents: DataFrame | None = None) -> DataFrame:
    """Land one snapshot's chosen files as the raw, metadata and payload bronze tables.

    The documents are read once: raw is written from them, and metadata and payload are
    derived from the stored raw table.  ``documents`` takes the place of the landed files, for
    example JSON exports read by ``json_document_scan``.  Returns one row per table with its row count.
    """
    raw_path = lake_path(spark, tables_dir, "bronze", "raw")
    layer_overwrite(snapshot_documents(spark, tables_dir, snapshot) if documents is None else documents, raw_path, fmt)
    raw = layer_scan(spark, raw_path, fmt)
    out = [("raw", raw.count())]
    for name, frame in (("metadata", metadata_expand(raw, "meta.view")), ("payload", payload_select(raw, "data"))):
        path = lake_path(spark, tables_dir, "bronze", name)
        layer_overwrite(frame, path, fmt)
        out.append((name, layer_scan(spark, path, fmt).count()))
    return _layer_rows(spark, out)


# ------------------------------------------------------------------------------- silver


def vehicle_silver_build(spark: SparkSession, tables_dir: str, snapshot: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Flatten a snapshot's records into the typed 17-column silver table and store it.

    The stored table keeps columns the new rows lack (schema merge); nothing is dropped or
    deduplicated.  Returns the silver rows of this run.
    """
    rows = cut_lineage(silver_rows(spark, tables_dir, snapshot))
    layer_overwrite_merge_schema(rows, lake_path(spark, tables_dir, "silver", "vehicles"), fmt)
    return rows


def approvals_of(documents: DataFrame) -> DataFrame:
    """One row per approval entry of the files' meta.view.approvals (four columns)."""
    return array_of_structs_flatten(documents, "meta.view.approvals", APPROVAL_PATHS)


def approvals_silver_build(spark: SparkSession, tables_dir: str, snapshot: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Flatten the approval entries of a snapshot's files into the silver approvals table.

    As for vehicles, stored columns that the new rows lack stay (schema merge)."""
    path = lake_path(spark, tables_dir, "silver", "approvals")
    approvals = cut_lineage(approvals_of(snapshot_documents(spark, tables_dir, snapshot)))
    layer_overwrite_merge_schema(approvals, path, fmt)
    return approvals


def strict_vehicle_silver_build(spark: SparkSession, tables_dir: str, snapshot: int | None = None,
                                fmt: str = "parquet") -> DataFrame:
    """Flatten a snapshot in strict mode: refuse it when any non-NULL record is shorter than the
    layout or any present numeric cell is unreadable.  The check is one aggregate over the
    records and runs before anything is written, so a refused snapshot leaves silver as it was.
    """
    records = vehicle_records(snapshot_documents(spark, tables_dir, snapshot), keep=("doc_id",))
    short = F.col("record").isNotNull() & (F.size("record") < RECORD_LENGTH)
    unreadable = [cast_failed(cell("record", f.position), f.data_type) for f in NUMERIC_FIELDS]
    bad = short
    for c in unreadable:
        bad = bad | c
    first_bad = (records.where(bad).select("doc_id", "record_no", short.alias("short"))
                 .orderBy("doc_id", "record_no").first())
    if first_bad is not None:
        problem = "is too short" if first_bad["short"] else "has an unreadable numeric cell"
        raise ValueError(f"snapshot refused: record {first_bad['record_no']} of document "
                         f"{first_bad['doc_id']} {problem}; silver was not changed")
    return vehicle_silver_build(spark, tables_dir, snapshot, fmt)


def vehicles_project_by_names(spark: SparkSession, tables_dir: str, names=RECORD_NAMES,
                              snapshot: int | None = None) -> DataFrame:
    """Name record positions 0..n-1 from ``names``, cells kept as text."""
    records = vehicle_records(snapshot_documents(spark, tables_dir, snapshot), keep=())
    return positional_project_by_names(records, names, "record")


# ------------------------------------------------------------------------------ quality


def quality_report_of(silver: DataFrame, as_of=None, by=(), with_values: bool = True) -> DataFrame:
    """The quality report of silver rows, lazily (one row per ``by`` group)."""
    return quality_profile(silver, vehicle_rules(as_of), key="vin_1_10", distinct_column="state",
                           by=by, with_values=with_values)


def log_report(row) -> None:
    log.info("quality report: total_records=%s valid_records=%s distinct_state_count=%s",
             row["total_records"], row["valid_records"], row["distinct_state_count"])


def quality_report(spark: SparkSession, tables_dir: str, snapshot: int | None = None, as_of=None) -> DataFrame:
    """Profile a snapshot's silver rows against the five rules in one Spark job, log the
    totals and return the one-row report."""
    report = quality_report_of(silver_rows(spark, tables_dir, snapshot), as_of)
    row = report.first()
    log_report(row)
    return spark.createDataFrame([row], report.schema)


def rule_violation_rows(spark: SparkSession, tables_dir: str, snapshot: int | None = None, as_of=None,
                        fmt: str = "parquet") -> DataFrame:
    """Quarantine one row per silver row and broken rule, then return the quarantine table."""
    path = lake_path(spark, tables_dir, "quarantine", "rule_violations")
    layer_overwrite(rule_violations(silver_rows(spark, tables_dir, snapshot), vehicle_rules(as_of)), path, fmt)
    return layer_scan(spark, path, fmt)


def duplicate_vin_groups(spark: SparkSession, tables_dir: str, snapshot: int | None = None) -> DataFrame:
    """vin_1_10 values (NULL included) occurring in more than one silver row, with their row
    and distinct vehicle counts."""
    silver = silver_rows(spark, tables_dir, snapshot)
    return (silver.groupBy("vin_1_10")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("dol_vehicle_id").alias("vehicles"))
                  .where(F.col("rows") > 1))


def column_null_profile(spark: SparkSession, tables_dir: str, snapshot: int | None = None) -> DataFrame:
    """NULL and non-NULL counts of every silver column, from one scan."""
    return null_profile(silver_rows(spark, tables_dir, snapshot), SILVER_COLUMNS)


def _numeric_cells(records: DataFrame, keep=()) -> DataFrame:
    """One row per record and numeric column: its raw cell text and whether the cast failed."""
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               cell("record", f.position).alias("raw_text"),
                               cast_failed(cell("record", f.position), f.data_type).alias("failed"))
                      for f in NUMERIC_FIELDS])
    return records.select(*keep, F.inline(cells))


def cast_failure_profile(spark: SparkSession, tables_dir: str, snapshot: int | None = None) -> DataFrame:
    """Per numeric column: present cells, cells that did not parse, distinct failing texts (0 without records)."""
    records = vehicle_records(snapshot_documents(spark, tables_dir, snapshot), keep=())
    profile = _numeric_cells(records).groupBy("column_name").agg(
        F.count("raw_text").alias("present"),
        F.count_if("failed").alias("failed"),
        F.count_distinct(F.when(F.col("failed"), F.col("raw_text"))).alias("distinct_failed_texts"))
    columns = spark.createDataFrame([(f.name,) for f in NUMERIC_FIELDS], "column_name STRING")
    return columns.join(profile, "column_name", "left").fillna(0)


def cast_reject_rows(spark: SparkSession, tables_dir: str, snapshot: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Quarantine every present numeric cell that did not parse, with its file and record."""
    records = vehicle_records(snapshot_documents(spark, tables_dir, snapshot), keep=("doc_id",))
    rejects = (_numeric_cells(records.withColumn("dol_vehicle_id", cell("record", 21)),
                              keep=("doc_id", "record_no", "dol_vehicle_id"))
               .where("failed")
               .select("doc_id", "record_no", "column_name", "dol_vehicle_id", "raw_text"))
    path = lake_path(spark, tables_dir, "quarantine", "cast_rejects")
    layer_overwrite(rejects, path, fmt)
    return layer_scan(spark, path, fmt)


def layer_schema_merge(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store the earliest effective snapshot's silver rows, then replace them with the latest
    effective snapshot's rows plus ``battery_capacity_kwh`` (record position 25, text) while
    merging schemas.  Returns the table after the write."""
    eff = effective_snapshot_rows(read_export_snapshots(spark, tables_dir)).orderBy("as_of_date")
    ids = [r.snapshot_id for r in eff.select("snapshot_id").collect()]
    path = lake_path(spark, tables_dir, "silver", "vehicles_layout_merge")
    layer_overwrite(silver_rows(spark, tables_dir, ids[0]), path, fmt)
    records = vehicle_records(snapshot_documents(spark, tables_dir, ids[-1]), keep=())
    incoming = records.select(*positional_columns(VEHICLE_FIELDS, "record"),
                              cell("record", 25).alias("battery_capacity_kwh"))
    layer_overwrite_merge_schema(incoming, path, fmt)
    return layer_scan(spark, path, fmt)



# --------------------------------------------------------------------------------- gold


def publish_gold(silver: DataFrame, path: str, as_of=None, fmt: str = "parquet") -> bool:
    """Replace gold at ``path`` with the valid silver rows, unless none is valid."""
    published = publish_if_nonempty(valid_records(silver, vehicle_rules(as_of)), path, fmt)
    if not published:
        log.warning("no valid vehicle row: gold at %s was left unchanged", path)
    return published


def gold_publish(spark: SparkSession, tables_dir: str, snapshot: int | None = None, as_of=None,
                 fmt: str = "parquet") -> DataFrame:
    """Publish a snapshot's valid silver rows as gold; returns the rows published this run
    (empty, with gold left as it was, when no row is valid)."""
    gold = cut_lineage(gold_rows(spark, tables_dir, snapshot, as_of))
    publish_gold(gold, lake_path(spark, tables_dir, "gold", "vehicles"), as_of, fmt)
    return gold


def warehouse_export(spark: SparkSession, tables_dir: str, table: str = DEFAULT_TABLE, fmt: str = "parquet",
                     options: dict | None = None, snapshot: int | None = None, as_of=None) -> DataFrame:
    """Publish gold and copy it into the external table ``table``, replacing its contents.

    When gold was not refreshed (no valid row) the export is skipped and the external table
    keeps its contents.  Returns the external table as read back after the export.
    """
    return published_and_exported(spark, tables_dir, table, fmt, options, snapshot, as_of)[1]


def published_and_exported(spark: SparkSession, tables_dir: str, table: str = DEFAULT_TABLE, fmt: str = "parquet", options: dict | None = None,
                           snapshot: int | None = None, as_of=None) -> tuple[DataFrame | None, DataFrame]:
    """As :func:`warehouse_export`; returns the gold rows of this run (None if gold was not refreshed) and the external table."""
    gold = cut_lineage(gold_rows(spark, tables_dir, snapshot, as_of))
    published = publish_gold(gold, lake_path(spark, tables_dir, "gold", "vehicles"), as_of)
    if published:
        export_table(gold, table, fmt, external_table_options(spark, tables_dir, table, fmt, options))
    elif not table_exists(spark, table, fmt, options):
        return None, gold

    def exported() -> DataFrame:
        if fmt != "jdbc":
            spark.catalog.refreshTable(table)
        return warehouse_table(spark, table, fmt, options)

    return gold if published else None, rows_now(exported)


def external_table_options(spark: SparkSession, tables_dir: str, table: str, fmt: str, options: dict | None) -> dict:
    """Catalog tables are stored under the lake unless the caller names a location."""
    opts = dict(options or {})
    if fmt != "jdbc" and "path" not in opts:
        opts["path"] = lake_path(spark, tables_dir, "warehouse", table)
    return opts


def layered_refresh(spark: SparkSession, tables_dir: str, snapshot: int | None = None, as_of=None,
                    table: str = DEFAULT_TABLE, fmt: str = "parquet", options: dict | None = None,
                    documents: DataFrame | None = None) -> DataFrame:
    """The whole refresh of one snapshot, stage after stage; a failing stage raises and stops.

    bronze (raw, metadata, payload) -> silver vehicles and approvals (from the stored bronze
    payload and metadata) -> quality report (logged) -> gold -> external table.  Gold and the
    export are skipped when no row is valid.  With ``documents`` (see :func:`bronze_ingest`)
    ``tables_dir`` only names where the layers are kept.  Returns the rows written per layer.
    """
    sid = default_snapshot_id(spark, tables_dir) if snapshot is None and documents is None else snapshot
    out: dict[str, int] = {}

    with stage("bronze", sid):
        out.update({r["layer"]: r["rows"] for r in bronze_ingest(spark, tables_dir, sid, documents=documents).collect()})
    raw = layer_scan(spark, lake_path(spark, tables_dir, "bronze", "raw"))

    with stage("silver vehicles", sid):
        silver_path = lake_path(spark, tables_dir, "silver", "vehicles")
        layer_overwrite_merge_schema(silver_from_records(vehicle_records(raw, keep=())), silver_path)
        stored_silver = layer_scan(spark, silver_path).select(silver_select())

    with stage("silver approvals", sid):
        approvals_path = lake_path(spark, tables_dir, "silver", "approvals")
        layer_overwrite_merge_schema(approvals_of(raw), approvals_path)
        out["approvals"] = layer_scan(spark, approvals_path).count()

    with stage("quality report", sid):
        report = quality_report_of(stored_silver, as_of).first()
        log_report(report)
        out["vehicles"] = report["total_records"]

    out["vehicles_clean"] = out["export"] = 0
    gold_path = lake_path(spark, tables_dir, "gold", "vehicles")
    with stage("gold", sid):
        published = publish_gold(stored_silver, gold_path, as_of)
    if published:
        gold = layer_scan(spark, gold_path)
        out["vehicles_clean"] = gold.count()
        with stage("export", sid):
            export_table(gold, table, fmt, external_table_options(spark, tables_dir, table, fmt, options))
            out["export"] = warehouse_table(spark, table, fmt, options).count()
    order = ["raw", "metadata", "payload", "vehicles", "approvals", "vehicles_clean", "export"]
    return _layer_rows(spark, [(k, int(out[k])) for k in order])


def json_export_refresh(spark: SparkSession, paths, root: str, as_of=None, table: str = "ev_population_json") -> DataFrame:
    """The whole refresh from JSON export documents: files, folders or patterns of them, one object with meta and data each.

    Layers are kept under the name ``root``, apart from those of other sources, and gold is copied to ``table``.  An
    unreadable document fails the run before anything is written.  Returns the gold table after the run.
    """
    documents = json_document_scan(spark, paths)
    with stage("reading documents", None):
        documents.write.format("noop").mode("overwrite").save()
    layered_refresh(spark, root, as_of=as_of, table=table, documents=documents)
    path = lake_path(spark, root, "gold", "vehicles")
    if stored_schema(spark, path) is None:  # no run has had a valid row yet
        return silver_from_records(vehicle_records(documents, keep=())).limit(0)
    return cut_lineage(layer_scan(spark, path).select(silver_select()))


# ------------------------------------------------------------------------- reference SQL

# Chosen files of the default snapshot.
DEFAULT_SNAPSHOT_FILES_SQL = f"""
SELECT * FROM ({FIRST_DELIVERIES_SQL})
WHERE snapshot_id = (SELECT snapshot_id FROM export_snapshots
                     WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'published'
                     ORDER BY as_of_date DESC, published_at DESC, snapshot_id DESC LIMIT 1)
"""

BRONZE_INGEST_SQL = f"""
WITH f AS ({DEFAULT_SNAPSHOT_FILES_SQL})
SELECT 'raw' AS layer, count(*)::BIGINT AS rows FROM f
UNION ALL SELECT 'metadata', count(*)::BIGINT FROM f
UNION ALL SELECT 'payload', count(*)::BIGINT FROM f
"""

VEHICLE_SILVER_BUILD_SQL = SILVER_ROWS_SQL

APPROVALS_SILVER_BUILD_SQL = f"""
SELECT a.reviewedAt AS reviewed_at, a.state AS state, a.submitter.id AS submitter_id,
       a.submitter.displayName AS submitter_name
FROM (SELECT unnest(meta.view.approvals) AS a FROM ({DEFAULT_SNAPSHOT_FILES_SQL}))
"""

VEHICLES_PROJECT_BY_NAMES_SQL = "SELECT " + ", ".join(
    f"rec[{i + 1}] AS {n}" for i, n in enumerate(RECORD_NAMES)) + f" FROM ({SNAPSHOT_RECORDS_SQL})"

_RULE_VIOLATED_SQL = {
    "vin_1_10_not_null": "vin_1_10 IS NULL",
    "model_not_null": "model IS NULL",
    "electric_range": "NOT (electric_range > 0 AND electric_range < 1000)",
    "base_msrp": "NOT (base_msrp >= 0 AND base_msrp < 1000000)",
    "model_year": "NOT (model_year >= 1886 AND model_year <= year(current_date) + 1)",
}

QUALITY_REPORT_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}), v AS (SELECT *, {VALID_ROW_SQL} AS ok FROM s)
SELECT
  count(*) FILTER (WHERE {_RULE_VIOLATED_SQL['vin_1_10_not_null']})::BIGINT AS null_count_vin_1_10,
  count(*) FILTER (WHERE {_RULE_VIOLATED_SQL['model_not_null']})::BIGINT AS null_count_model,
  (SELECT count(*) FROM (SELECT vin_1_10 FROM s GROUP BY vin_1_10 HAVING count(*) > 1))::BIGINT AS duplicate_count_vin_1_10,
  count(*) FILTER (WHERE {_RULE_VIOLATED_SQL['electric_range']})::BIGINT AS invalid_electric_range,
  count(*) FILTER (WHERE {_RULE_VIOLATED_SQL['base_msrp']})::BIGINT AS invalid_base_msrp,
  count(*) FILTER (WHERE {_RULE_VIOLATED_SQL['model_year']})::BIGINT AS invalid_model_year,
  count(*)::BIGINT AS total_records,
  count(*) FILTER (WHERE ok)::BIGINT AS valid_records,
  (SELECT count(*) FROM (SELECT DISTINCT state FROM v WHERE ok))::BIGINT AS distinct_state_count,
  (SELECT list(state ORDER BY state NULLS LAST) FROM (SELECT DISTINCT state FROM v WHERE ok)) AS distinct_states
FROM v
"""

GOLD_PUBLISH_SQL = GOLD_ROWS_SQL
WAREHOUSE_EXPORT_SQL = GOLD_ROWS_SQL

RULE_VIOLATION_ROWS_SQL = f"WITH s AS ({SILVER_ROWS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, * FROM s WHERE {cond}" for name, cond in _RULE_VIOLATED_SQL.items())

DUPLICATE_VIN_GROUPS_SQL = f"""
SELECT vin_1_10, count(*)::BIGINT AS rows, count(DISTINCT dol_vehicle_id)::BIGINT AS vehicles
FROM ({SILVER_ROWS_SQL}) GROUP BY vin_1_10 HAVING count(*) > 1
"""

COLUMN_NULL_PROFILE_SQL = f"WITH s AS ({SILVER_ROWS_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS null_count,
       count("{c}")::BIGINT AS non_null_count FROM s""" for c in SILVER_COLUMNS)


def _numeric_cells_sql(keep: str) -> str:
    parts = []
    for f in NUMERIC_FIELDS:
        raw = f"rec[{f.position + 1}]"
        parts.append(f"SELECT {keep}'{f.name}' AS column_name, {raw} AS raw_text, "
                     f"({raw} IS NOT NULL AND ({cell_sql('rec', f)}) IS NULL) AS failed FROM r")
    return "\nUNION ALL\n".join(parts)


CAST_FAILURE_PROFILE_SQL = f"""
WITH r AS ({SNAPSHOT_RECORDS_SQL}), c AS ({_numeric_cells_sql('')})
SELECT column_name, count(raw_text)::BIGINT AS present, count(*) FILTER (WHERE failed)::BIGINT AS failed,
       count(DISTINCT raw_text) FILTER (WHERE failed)::BIGINT AS distinct_failed_texts
FROM c GROUP BY column_name
"""

CAST_REJECT_ROWS_SQL = f"""
WITH r AS ({SNAPSHOT_RECORDS_SQL}), c AS ({_numeric_cells_sql("doc_id, CAST(record_no AS INTEGER) AS record_no, rec[22] AS dol_vehicle_id, ")})
SELECT doc_id, record_no, column_name, dol_vehicle_id, raw_text FROM c WHERE failed
"""

LAYER_SCHEMA_MERGE_SQL = f"""
SELECT {SILVER_COLUMNS_SQL}, rec[26] AS battery_capacity_kwh FROM ({SNAPSHOT_RECORDS_SQL})
"""

LAYERED_REFRESH_SQL = f"""
WITH f AS ({DEFAULT_SNAPSHOT_FILES_SQL}),
s AS ({SILVER_ROWS_SQL}),
g AS (SELECT * FROM s WHERE {VALID_ROW_SQL}),
a AS ({APPROVALS_SILVER_BUILD_SQL})
SELECT 'raw' AS layer, count(*)::BIGINT AS rows FROM f
UNION ALL SELECT 'metadata', count(*)::BIGINT FROM f
UNION ALL SELECT 'payload', count(*)::BIGINT FROM f
UNION ALL SELECT 'vehicles', count(*)::BIGINT FROM s
UNION ALL SELECT 'approvals', count(*)::BIGINT FROM a
UNION ALL SELECT 'vehicles_clean', count(*)::BIGINT FROM g
UNION ALL SELECT 'export', count(*)::BIGINT FROM g
"""

STRICT_VEHICLE_SILVER_BUILD_SQL = SILVER_ROWS_SQL
