"""File-stream sources of the landed feeds and the common run loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chargeline.session import lake_path
from chargeline.sources.exports import CHANGE_NOTICES, EXPORT_DOCUMENTS, read_nested_rows_singly


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_pattern: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def feed_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a landed feed: ``<name>.parquet`` is either a landing folder
    of part files, or a single file among the other tables of ``tables_dir``."""
    landing = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, landing):
        return landing, "*.parquet"
    return tables_dir, f"{name}*.parquet"


def document_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    read_nested_rows_singly(spark)
    folder, pattern = feed_location(spark, tables_dir, "export_documents")
    return file_stream(spark, folder, EXPORT_DOCUMENTS, pattern, max_files_per_trigger)


def notice_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder, pattern = feed_location(spark, tables_dir, "change_notices")
    return file_stream(spark, folder, CHANGE_NOTICES, pattern, max_files_per_trigger)


def checkpoint_location(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Streaming progress of ``job`` lives next to the tables it maintains."""
    return lake_path(spark, tables_dir, "_streams", job)


def run_available(writer, spark: SparkSession, tables_dir: str, job: str) -> None:
    """Start ``writer`` on everything landed so far and wait until it has been processed."""
    query = (writer.option("checkpointLocation", checkpoint_location(spark, tables_dir, job))
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
