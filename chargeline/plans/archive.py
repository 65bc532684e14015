"""Jobs over every delivered export file, whatever the snapshot's status: the partitioned
all-snapshot silver and gold tables, per-snapshot quality and file-level delivery profiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.functions.cells import cell
from chargeline.functions.text import canonical_name, postal5
from chargeline.operators.quality import valid_records
from chargeline.plans.pipeline import quality_report_of
from chargeline.plans.vehicles import (ALL_SILVER_ROWS_SQL, EFFECTIVE_SNAPSHOTS_SQL, EXPECTED_LAYOUT,
                                       FIRST_DELIVERIES_SQL, RECORD_LENGTH, SILVER_COLUMNS,
                                       VALID_ROW_SQL, all_silver_rows,
                                       effective_snapshot_rows, first_deliveries, silver_from_records,
                                       vehicle_records, vehicle_rules)
from chargeline.session import bounded_broadcast, lake_path
from chargeline.sources.exports import read_export_documents, read_export_snapshots
from chargeline.sources.layers import layer_rows, overwrite_partitions

ALL_SILVER_COLUMNS = ("snapshot_id", "as_of_date", "doc_id", "record_no", *SILVER_COLUMNS)


def silver_all_snapshots(spark: SparkSession, tables_dir: str, snapshot_ids=None) -> DataFrame:
    """Flatten every delivered snapshot file (one copy per path) into one silver table
    partitioned by snapshot date (and snapshot, as a month can have several publications).

    ``snapshot_ids`` limits the run to those snapshots: only their partitions are replaced
    and the other snapshots' files are not touched.

    A reprocessed snapshot may have moved to another date or lost all its records.  Each of its
    stored partitions therefore gets a row without ``record_no``, which replaces what was there
    and is skipped when the table is read.
    """
    path, partitions = lake_path(spark, tables_dir, "silver", "vehicles_by_snapshot"), ["as_of_date", "snapshot_id"]
    rows = all_silver_rows(spark, tables_dir, snapshot_ids)
    stored = layer_rows(spark, path, rows.schema).select(*partitions).distinct()
    if snapshot_ids is not None:
        stored = stored.where(F.col("snapshot_id").isin([int(i) for i in snapshot_ids]))
    replaced = spark.createDataFrame(stored.collect(), stored.schema)  # one row per snapshot
    overwrite_partitions(rows.unionByName(replaced, allowMissingColumns=True), path, partitions)
    return layer_rows(spark, path, rows.schema).where(F.col("record_no").isNotNull())


def gold_by_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Valid rows of every effective snapshot as one gold table partitioned by snapshot date.

    Dynamic partition overwrite replaces exactly the dates present in the new rows, so a
    snapshot without a valid row leaves its stored partition as it was.  ``published_by`` names
    the run that wrote a row; the rows of this run are returned.
    """
    eff = effective_snapshot_rows(read_export_snapshots(spark, tables_dir)).select("snapshot_id")
    rows = all_silver_rows(spark, tables_dir).join(eff, "snapshot_id", "left_semi")
    run = uuid.uuid4().hex
    gold = valid_records(rows, vehicle_rules(as_of)).select(
        "as_of_date", *[F.col(f"`{c}`") for c in SILVER_COLUMNS], F.lit(run).alias("published_by"))
    path = lake_path(spark, tables_dir, "gold", "vehicles_by_snapshot")
    overwrite_partitions(gold, path, ["as_of_date"])
    return layer_rows(spark, path, gold.schema).where(F.col("published_by") == run).drop("published_by")


def quality_report_by_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The quality counters per listed snapshot (any status) with at least one file, in one job."""
    docs = first_deliveries(read_export_documents(spark, tables_dir))
    silver = silver_from_records(vehicle_records(docs, keep=("snapshot_id",)), keep=("snapshot_id",))
    report = quality_report_of(silver, as_of, by=["snapshot_id"], with_values=False)
    files = docs.select("snapshot_id").distinct()
    snaps = read_export_snapshots(spark, tables_dir).select("snapshot_id", "as_of_date")
    zero = [c for c in report.columns if c != "snapshot_id"]
    return (files.join(report, "snapshot_id", "left").join(snaps, "snapshot_id")
                 .select("snapshot_id", "as_of_date",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero]))


def _count_where(arr, pred) -> F.Column:
    """Number of elements of ``arr`` satisfying ``pred``; 0 for a NULL array."""
    return F.when(arr.isNotNull(), F.size(F.filter(arr, pred))).otherwise(F.lit(0))


def record_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, over all deliveries: files, records, and NULL, short and long records.

    Each document is measured in place with higher-order functions (no explode); only one
    small row per document reaches the aggregate.
    """
    docs = read_export_documents(spark, tables_dir)
    data = F.col("data")
    per_doc = docs.select(
        "snapshot_id",
        _count_where(data, lambda r: F.lit(True)).alias("records"),
        _count_where(data, lambda r: r.isNull()).alias("null_records"),
        _count_where(data, lambda r: r.isNotNull() & (F.size(r) < RECORD_LENGTH)).alias("short_records"),
        _count_where(data, lambda r: r.isNotNull() & (F.size(r) > RECORD_LENGTH)).alias("long_records"),
        F.array_max(F.transform(F.filter(data, lambda r: r.isNotNull()), lambda r: F.size(r))).alias("max_cells"))
    return per_doc.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.sum(c).cast("long").alias(c) for c in ("records", "null_records", "short_records", "long_records")],
        F.max("max_cells").cast("int").alias("max_cells"))


def _in_layout(position) -> F.Column:
    return position.isNotNull() & (position >= 0) & (position < len(EXPECTED_LAYOUT))


def column_layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between each file's declared column layout and the expected 25 positions.

    Each file's ``meta.view.columns`` is compared with the expected layout inside the row by
    higher-order functions; only the differences are exploded and counted per snapshot.
    """
    expected_names = F.array(*[F.lit(n) for n in EXPECTED_LAYOUT])
    expected_pos = F.sequence(F.lit(0), F.lit(len(EXPECTED_LAYOUT) - 1))
    cols = F.col("meta.view.columns")
    added = F.transform(F.filter(cols, lambda c: ~_in_layout(c["position"])),
                        lambda c: F.struct(c["position"].alias("position"), F.lit("added").alias("change"),
                                           c["field_name"].alias("declared_name")))
    renamed = F.transform(
        F.filter(cols, lambda c: _in_layout(c["position"])
                 & ~c["field_name"].eqNullSafe(F.element_at(expected_names, c["position"] + 1))),
        lambda c: F.struct(c["position"].alias("position"), F.lit("renamed").alias("change"),
                           c["field_name"].alias("declared_name")))
    missing = F.transform(
        F.filter(expected_pos, lambda p: ~F.exists(cols, lambda c: c["position"] == p)),
        lambda p: F.struct(p.alias("position"), F.lit("missing").alias("change"),
                           F.lit(None).cast("string").alias("declared_name")))
    docs = read_export_documents(spark, tables_dir).where(cols.isNotNull())
    diffs = docs.select("snapshot_id", "doc_id", F.inline(F.concat(added, renamed, missing)))
    return (diffs.groupBy("snapshot_id", "position", "change", "declared_name")
                 .agg(F.count_distinct("doc_id").alias("files")))


def document_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, with their copies, arrival span and whether all copies
    carry the same content.

    The repeated paths are found from the small metadata columns; only those documents are
    then fingerprinted (SHA-256 of their JSON form, NULLs written out), so the content of
    files delivered once is never shuffled.
    """
    docs = read_export_documents(spark, tables_dir)
    repeated = (docs.groupBy("snapshot_id", "source_path").agg(F.count(F.lit(1)).alias("copies"))
                    .where(F.col("copies") > 1).select("snapshot_id", "source_path"))
    body = F.to_json(F.struct("meta", "data"), {"ignoreNullFields": "false"})
    prints = (docs.join(bounded_broadcast(repeated), ["snapshot_id", "source_path"], "left_semi")
                  .select("snapshot_id", "source_path", "doc_id", "received_at", F.sha2(body, 256).alias("fp")))
    return prints.groupBy("snapshot_id", "source_path").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        (F.count_distinct("fp") == 1).alias("identical"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))


def snapshot_approval_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot with a file: approval entries of its files and their review states."""
    docs = first_deliveries(read_export_documents(spark, tables_dir))
    entries = docs.select("snapshot_id", F.posexplode_outer("meta.view.approvals").alias("pos", "a"))
    present = F.col("pos").isNotNull()
    state = F.col("a.state")
    return entries.groupBy("snapshot_id").agg(
        F.count("pos").alias("entries"),
        *[F.count_if(present & (state == F.lit(s))).alias(s) for s in ("approved", "pending", "rejected")],
        F.count_if(present & state.isNull()).alias("null_state"),
        F.max("a.reviewedAt").alias("last_reviewed_at"),
        F.count_distinct("a.submitter.id").alias("submitters"))


def postal_code_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw postal-code text (NULL included) with its five-digit form and rows."""
    records = vehicle_records(first_deliveries(read_export_documents(spark, tables_dir)), keep=())
    raw = records.select(cell("record", 12).alias("raw_text"))
    return raw.groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_text", postal5("raw_text").alias("postal5"), "rows")


def make_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw make spelling over all snapshot records with the canonical name it folds to."""
    rows = all_silver_rows(spark, tables_dir).where(F.col("make").isNotNull())
    return (rows.groupBy(F.col("make").alias("raw_make")).agg(F.count(F.lit(1)).alias("rows"))
                .select("raw_make", canonical_name("raw_make").alias("canonical_make"), "rows"))


def approx_distinct_vehicles_by_make(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct vehicles per make over all snapshot records (HyperLogLog++), with the
    exact row count.  The sketch keeps a fixed-size buffer per make, so a make holding a large
    share of the records costs no more memory than a small one."""
    rows = all_silver_rows(spark, tables_dir)
    return rows.groupBy("make").agg(
        F.approx_count_distinct("dol_vehicle_id", rsd).alias("vehicles_estimate"),
        F.count(F.lit(1)).alias("rows"))


def heavy_vin_prefixes(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """vin_1_10 values holding at least ``share`` of all non-NULL snapshot records.

    Counts are exact and come from one scan: the grouped count (map-side partial aggregation,
    one shuffle of one row per value and partition) feeds both the per-value rows and, summed,
    the one-row total, which is broadcast to filter them.  Both branches reuse the same
    shuffle output.
    """
    rows = all_silver_rows(spark, tables_dir).where(F.col("vin_1_10").isNotNull()).select("vin_1_10")
    counts = rows.groupBy("vin_1_10").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = counts.agg(F.sum("rows_estimate").alias("_total"))
    return (counts.join(F.broadcast(total), F.col("rows_estimate") >= F.lit(share) * F.col("_total"))
                  .select("vin_1_10", "rows_estimate"))


# ------------------------------------------------------------------------- reference SQL

SILVER_ALL_SNAPSHOTS_SQL = ALL_SILVER_ROWS_SQL

GOLD_BY_SNAPSHOT_SQL = f"""
SELECT as_of_date, {', '.join('"' + c + '"' for c in SILVER_COLUMNS)} FROM ({ALL_SILVER_ROWS_SQL})
WHERE snapshot_id IN (SELECT snapshot_id FROM ({EFFECTIVE_SNAPSHOTS_SQL})) AND {VALID_ROW_SQL}
"""

QUALITY_REPORT_BY_SNAPSHOT_SQL = f"""
WITH s AS ({ALL_SILVER_ROWS_SQL}), v AS (SELECT *, {VALID_ROW_SQL} AS ok FROM s),
d AS (SELECT snapshot_id, count(*) FILTER (WHERE n > 1) AS dup FROM
        (SELECT snapshot_id, vin_1_10, count(*) AS n FROM s GROUP BY 1, 2) GROUP BY 1),
st AS (SELECT snapshot_id, count(DISTINCT coalesce(state, chr(0))) AS n FROM v WHERE ok GROUP BY 1),
c AS (SELECT snapshot_id,
  count(*) FILTER (WHERE vin_1_10 IS NULL) AS null_count_vin_1_10,
  count(*) FILTER (WHERE model IS NULL) AS null_count_model,
  count(*) FILTER (WHERE NOT (electric_range > 0 AND electric_range < 1000)) AS invalid_electric_range,
  count(*) FILTER (WHERE NOT (base_msrp >= 0 AND base_msrp < 1000000)) AS invalid_base_msrp,
  count(*) FILTER (WHERE NOT (model_year >= 1886 AND model_year <= year(current_date) + 1)) AS invalid_model_year,
  count(*) AS total_records, count(*) FILTER (WHERE ok) AS valid_records FROM v GROUP BY 1),
f AS (SELECT DISTINCT snapshot_id FROM export_documents)
SELECT f.snapshot_id, es.as_of_date,
  coalesce(c.null_count_vin_1_10, 0)::BIGINT AS null_count_vin_1_10,
  coalesce(c.null_count_model, 0)::BIGINT AS null_count_model,
  coalesce(d.dup, 0)::BIGINT AS duplicate_count_vin_1_10,
  coalesce(c.invalid_electric_range, 0)::BIGINT AS invalid_electric_range,
  coalesce(c.invalid_base_msrp, 0)::BIGINT AS invalid_base_msrp,
  coalesce(c.invalid_model_year, 0)::BIGINT AS invalid_model_year,
  coalesce(c.total_records, 0)::BIGINT AS total_records,
  coalesce(c.valid_records, 0)::BIGINT AS valid_records,
  coalesce(st.n, 0)::BIGINT AS distinct_state_count
FROM f LEFT JOIN c USING (snapshot_id) LEFT JOIN d USING (snapshot_id) LEFT JOIN st USING (snapshot_id)
LEFT JOIN export_snapshots es USING (snapshot_id)
"""

RECORD_SHAPE_PROFILE_SQL = f"""
SELECT snapshot_id, count(*)::BIGINT AS files,
  sum(coalesce(len(data), 0))::BIGINT AS records,
  sum(coalesce(len(list_filter(data, lambda r: r IS NULL)), 0))::BIGINT AS null_records,
  sum(coalesce(len(list_filter(data, lambda r: r IS NOT NULL AND len(r) < {RECORD_LENGTH})), 0))::BIGINT AS short_records,
  sum(coalesce(len(list_filter(data, lambda r: r IS NOT NULL AND len(r) > {RECORD_LENGTH})), 0))::BIGINT AS long_records,
  max(list_max(list_transform(list_filter(data, lambda r: r IS NOT NULL), lambda r: len(r))))::INTEGER AS max_cells
FROM export_documents GROUP BY snapshot_id
"""

_EXPECTED_SQL = "[" + ", ".join("'" + n + "'" for n in EXPECTED_LAYOUT) + "]"

COLUMN_LAYOUT_DRIFT_SQL = f"""
WITH d AS (SELECT snapshot_id, doc_id, meta.view.columns AS cols FROM export_documents WHERE meta.view.columns IS NOT NULL),
c AS (SELECT snapshot_id, doc_id, unnest(cols) AS c FROM d),
diffs AS (
  SELECT snapshot_id, doc_id, c.position AS position, 'added' AS change, c.field_name AS declared_name FROM c
  WHERE c.position IS NULL OR c.position < 0 OR c.position >= {len(EXPECTED_LAYOUT)}
  UNION ALL
  SELECT snapshot_id, doc_id, c.position, 'renamed', c.field_name FROM c
  WHERE c.position >= 0 AND c.position < {len(EXPECTED_LAYOUT)} AND c.field_name IS DISTINCT FROM {_EXPECTED_SQL}[c.position + 1]
  UNION ALL
  SELECT d.snapshot_id, d.doc_id, p.pos, 'missing', NULL FROM d, (SELECT unnest(range({len(EXPECTED_LAYOUT)})) AS pos) p
  WHERE NOT list_contains(list_transform(d.cols, lambda x: x.position), p.pos))
SELECT snapshot_id, CAST(position AS INTEGER) AS position, change, declared_name, count(DISTINCT doc_id)::BIGINT AS files
FROM diffs GROUP BY 1, 2, 3, 4
"""

DOCUMENT_REDELIVERY_REPORT_SQL = """
SELECT snapshot_id, source_path, count(*)::BIGINT AS copies, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at, count(DISTINCT (meta, data)) = 1 AS identical,
  list(doc_id ORDER BY doc_id) AS doc_ids
FROM export_documents GROUP BY 1, 2 HAVING count(*) > 1
"""

SNAPSHOT_APPROVAL_SUMMARY_SQL = f"""
WITH f AS ({FIRST_DELIVERIES_SQL}),
a AS (SELECT snapshot_id, unnest(meta.view.approvals) AS a FROM f),
s AS (SELECT DISTINCT snapshot_id FROM f)
SELECT s.snapshot_id, count(a.snapshot_id)::BIGINT AS entries,
  count(*) FILTER (WHERE a.a.state = 'approved')::BIGINT AS approved,
  count(*) FILTER (WHERE a.a.state = 'pending')::BIGINT AS pending,
  count(*) FILTER (WHERE a.a.state = 'rejected')::BIGINT AS rejected,
  count(a.snapshot_id) FILTER (WHERE a.a IS NULL OR a.a.state IS NULL)::BIGINT AS null_state,
  max(a.a.reviewedAt) AS last_reviewed_at,
  count(DISTINCT a.a.submitter.id)::BIGINT AS submitters
FROM s LEFT JOIN a USING (snapshot_id) GROUP BY s.snapshot_id
"""

POSTAL_CODE_NORMALIZE_SQL = f"""
WITH r AS (SELECT unnest(data) AS rec FROM ({FIRST_DELIVERIES_SQL})),
t AS (SELECT rec[13] AS raw_text, regexp_replace(rec[13], '^\\s+|\\s+$', '', 'g') AS t FROM r)
SELECT raw_text,
  CASE WHEN regexp_matches(t, '^[0-9]{{5}}-[0-9]{{4}}$') THEN substr(t, 1, 5)
       WHEN regexp_matches(t, '^0+[0-9]{{5}}$') THEN right(t, 5)
       WHEN regexp_matches(t, '^[0-9]{{1,5}}$') THEN lpad(t, 5, '0') END AS postal5,
  count(*)::BIGINT AS rows
FROM t GROUP BY raw_text, t
"""

MAKE_NAME_VARIANTS_SQL = f"""
SELECT make AS raw_make, upper(regexp_replace(make, '^\\s+|\\s+$', '', 'g')) AS canonical_make, count(*)::BIGINT AS rows
FROM ({ALL_SILVER_ROWS_SQL}) WHERE make IS NOT NULL GROUP BY make
"""

HEAVY_VIN_PREFIXES_SQL = f"""
WITH r AS (SELECT vin_1_10 FROM ({ALL_SILVER_ROWS_SQL}) WHERE vin_1_10 IS NOT NULL)
SELECT vin_1_10, count(*)::BIGINT AS rows_estimate FROM r GROUP BY vin_1_10
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)
"""
