"""Files that tasks write and range-read themselves, in the storage that all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from chargeline.session import lake_path


def new_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder of its own for one run, beside the other tables derived from ``tables_dir``."""
    return lake_path(spark, tables_dir, name, uuid.uuid4().hex)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark writes it (``/x``, ``file:/x``, ``s3://...``, ``hdfs://...``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in ``tables_dir``: a Parquet file or a folder of them."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
