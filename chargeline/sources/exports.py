"""Declared schemas and readers of the landed export tables.

Every reader applies a declared schema instead of inferring one, so column types never depend on
the files: a column that a file lacks reads as NULL, an unknown one is ignored, and a column of
another type fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBMITTER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("displayName", T.StringType()),
])

APPROVAL = T.StructType([
    T.StructField("reviewedAt", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("submitter", SUBMITTER),
])

DECLARED_COLUMN = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])

VIEW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("attribution", T.StringType()),
    T.StructField("rows_updated_at", T.LongType()),
    T.StructField("columns", T.ArrayType(DECLARED_COLUMN)),
    T.StructField("approvals", T.ArrayType(APPROVAL)),
])

RECORD = T.ArrayType(T.StringType())

# One row per delivered export file: the envelope's meta.view and its positional records.
EXPORT_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("meta", T.StructType([T.StructField("view", VIEW)])),
    T.StructField("data", T.ArrayType(RECORD)),
])

# One row per publication of a monthly snapshot.
EXPORT_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("view_id", T.StringType()),
    T.StructField("as_of_date", T.DateType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("notes", T.StringType()),
])

# One row per delivered correction notice.
CHANGE_NOTICES = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("dol_vehicle_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("effective_at", T.TimestampType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("record", RECORD),
])

# Envelope of one JSON export document, as delivered before landing.
JSON_ENVELOPE = T.StructType([
    T.StructField("meta", T.StructType([T.StructField("view", VIEW)])),
    T.StructField("data", T.ArrayType(RECORD)),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_nested_rows_singly(spark: SparkSession) -> None:
    """Have this session read Parquet rows with nested columns one at a time.

    An export document holds hundreds of records.  In batches, Spark would keep thousands of documents in
    memory at once, more than an executor has.  Tables with flat columns only are still read in batches.
    """
    spark.conf.set("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")


def read_export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_nested_rows_singly(spark)
    return spark.read.schema(EXPORT_DOCUMENTS).parquet(table_path(tables_dir, "export_documents"))


def read_export_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_SNAPSHOTS).parquet(table_path(tables_dir, "export_snapshots"))


def read_change_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CHANGE_NOTICES).parquet(table_path(tables_dir, "change_notices"))


def json_document_scan(spark: SparkSession, paths, schema: T.StructType | None = JSON_ENVELOPE) -> DataFrame:
    """Read multi-line JSON export documents (one document per file).

    ``FAILFAST`` turns a truncated or corrupt file into a failed read instead of a NULL row.
    Files, folders and globs are accepted, so many documents are read in parallel.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)
