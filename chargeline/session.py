"""Session-level helpers: where jobs write, where lineage is cut, and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_ROOT_CONF = "chargeline.lake.root"

# Largest row count a side may have to be broadcast to every executor.  Sides that are
# not proven smaller than this fall back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000


_arrives: dict[tuple[str, str], bool] = {}  # by application and folder


def task_files_arrive(spark: SparkSession, folder: str) -> bool:
    """Whether the driver sees all files that tasks write under ``folder``; tried once per application."""
    context = spark.sparkContext
    key = (context.applicationId, folder)
    if key not in _arrives:
        trial, tasks = f"{folder}/_trial-{uuid.uuid4().hex}", context.defaultParallelism
        spark.range(0, tasks, 1, tasks).write.parquet(trial)
        _arrives[key] = len(spark.read.schema("id long").parquet(trial).inputFiles()) == tasks
        made = context._jvm.org.apache.hadoop.fs.Path(trial)
        made.getFileSystem(context._jsc.hadoopConfiguration()).delete(made, True)
    return _arrives[key]


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold layers.

    ``chargeline.lake.root`` wins; otherwise the layers live under the session's warehouse
    folder, which on a cluster must be shared storage.  Its default, a folder in the driver's working
    directory, may be shared or not, so there a few small files are written first: if some do not
    arrive, the folder is refused, as rows would be lost.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not spark.sparkContext.master.startswith("local") and re.sub("^file:/+", "/", warehouse) == os.path.abspath("spark-warehouse") \
                and not task_files_arrive(spark, warehouse):
            raise ValueError(f"set {LAKE_ROOT_CONF} or spark.sql.warehouse.dir to storage that all executors share")
        root = f"{warehouse}/chargeline"
    return root.rstrip("/")


def lake_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Path of one stored table derived from the export tables in ``tables_dir``.

    Each source folder gets its own namespace, so two datasets never share stored state.
    """
    # A location with a scheme is complete as it is; only plain paths depend on the working directory.
    source = tables_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", tables_dir) else os.path.abspath(tables_dir)
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return "/".join([lake_root(spark), f"src-{digest}", *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When the session names none, checkpoints go to ``_checkpoints`` under the lake root, which
    is shared storage as well.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None) or f"{lake_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the cluster's checkpoint folder and return the reloaded frame.

    Used where one derived frame feeds several later stages, so its lineage is computed once
    and a lost executor does not recompute it from the source tables.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and the join shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
