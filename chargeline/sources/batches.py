"""Rows that a stream adds, one folder per micro-batch.

A batch that runs again after a restart overwrites its own folder, so its rows are stored once.
Which batches are finished is in the stream's own checkpoint.  Folders of ``partition_by`` columns lie above those of
the batches, so a lookup lists and reads only the values that it asks for, however many batches there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.sources.layers import layer_rows, sub_folders
from chargeline.sources.versioned import VersionedTable

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # Spark's name for the folder of a NULL


def write_batch(rows: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch").parquet(root))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType())])


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of all batches with ``schema`` (partition columns included) and ``batch``; none before the first."""
    return layer_rows(spark, root, _with_batch(schema))


def read_values(spark: SparkSession, root: str, schema: T.StructType, column: str, values: list) -> DataFrame:
    """As :func:`read_batches`, but from the folders of some ``values`` of the first partition column alone."""
    wanted = {f"{column}={NULL_FOLDER if v is None else v}" for v in values}
    return layer_rows(spark, root, _with_batch(schema), sorted(wanted & set(sub_folders(spark, root))))


def folded_batches(spark: SparkSession, root: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All batches at ``root`` folded into one table, which is stored, so that no batch is read twice.

    ``fold`` must give the same rows for a table of rows already folded and new ones as for all of them at once.
    Call it when the stream has stopped: batches must be finished.
    """
    table = VersionedTable(spark, f"{root}_folded")
    stored, head = table.read(), table.head()
    done = -1 if head is None else int(head[1])
    batches = {int(name.removeprefix("batch=")) for name in sub_folders(spark, root) if name.startswith("batch=")}
    new = sorted(b for b in batches if b > done)
    if not new:
        return fold(spark.createDataFrame([], schema)) if stored is None else stored
    rows = layer_rows(spark, root, schema, [f"batch={b}" for b in new])
    return table.commit(fold(rows if stored is None else stored.unionByName(rows)), str(new[-1]))
