"""Writing and reading stored layers (bronze, silver, gold) by path.

Parquet is the default format.  A Parquet overwrite is not atomic: a reader running during the
write can see a partial table.  Jobs therefore rebuild every layer from the landed files, so a
rerun after a failure repairs whatever a stopped write left behind.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from chargeline.session import cut_lineage

log = logging.getLogger(__name__)


def layer_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Replace the table at ``path`` with ``df``; nested columns and names are kept."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def layer_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a stored layer."""
    return spark.read.format(fmt).load(path)


def rows_now(read: Callable[[], DataFrame], tries: int = 5) -> DataFrame:
    """The rows of the stored table that ``read`` opens, kept apart from it.

    If another run replaces the table meanwhile, files that were listed are gone; then it is opened again."""
    for left in reversed(range(tries)):
        try:
            return cut_lineage(read())
        except Exception as error:
            if not left or "FILE_NOT_EXIST" not in str(error):
                raise


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()] if fs.exists(folder) else []


def is_whole(spark: SparkSession, path: str) -> bool:
    """Whether the last write to ``path`` came to its end, which Spark marks with a ``_SUCCESS`` file."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def layer_rows(spark: SparkSession, path: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
    """Rows of the Parquet layer at ``path`` with ``schema`` (partition columns included); none before the first write.

    With ``folders``, only those of its folders are listed and read."""
    try:
        paths = [path] if folders is None else [f"{path}/{f}" for f in folders]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", path).parquet(*paths).select(*[F.col(f"`{c}`") for c in schema.names])
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of the table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def merged_schema_frame(df: DataFrame, stored: T.StructType | None) -> DataFrame:
    """``df`` aligned to the stored schema: stored columns first in stored order (NULL where
    ``df`` lacks them), then the new columns of ``df`` in its order.

    Raises ``TypeError`` when a column exists on both sides with different types; string and
    integer are never silently widened.
    """
    if stored is None:
        return df
    incoming = {f.name: f for f in df.schema.fields}
    conflicts = [f"{f.name}: {f.dataType.simpleString()} vs {incoming[f.name].dataType.simpleString()}"
                 for f in stored.fields if f.name in incoming and incoming[f.name].dataType != f.dataType]
    if conflicts:
        raise TypeError("column type conflict with the stored table: " + "; ".join(conflicts))
    stored_names = [f.name for f in stored.fields]
    cols = [F.col(f"`{f.name}`") if f.name in incoming else F.lit(None).cast(f.dataType).alias(f.name)
            for f in stored.fields]
    cols += [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in stored_names]
    return df.select(*cols)


def layer_overwrite_merge_schema(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the rows at ``path`` while merging schemas (stored columns stay, new ones are
    appended, a type conflict fails before anything is written).  Returns the frame written."""
    spark = df.sparkSession
    aligned = merged_schema_frame(df, stored_schema(spark, path, fmt))
    if reads_path(df, path):
        # The stored table is an input of ``df``: write to a side folder first, then replace
        # the target from it, so the source is never overwritten while being read.
        staging = path.rstrip("/") + "._staging"
        layer_overwrite(aligned, staging, fmt)
        aligned = spark.read.format(fmt).load(staging)
    layer_overwrite(aligned, path, fmt)
    return aligned


def reads_path(df: DataFrame, path: str) -> bool:
    """TRUE when one of the files ``df`` scans lies under ``path``."""
    target = path.split(":", 1)[-1].strip("/") + "/"
    return any(f.split(":", 1)[-1].lstrip("/").startswith(target) for f in df.inputFiles())


def publish_if_nonempty(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` over ``path`` only when it has a row; otherwise leave the target alone.

    Returns True when the table was replaced.
    """
    if df.isEmpty():
        log.warning("no row to publish; %s keeps its previous contents", path)
        return False
    layer_overwrite(df, path, fmt)
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other stored partitions stay."""
    (df.write.mode("overwrite").format(fmt)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))
