"""Running this package's Python functions in Spark tasks."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import chargeline

CODE = "chargeline.zip"
PART_BYTES = 8_000_000  # about the most that a function gets at once, unless a row is larger


def ship_code(spark: SparkSession) -> None:
    """Send this package to the Python workers, which need not have it installed; once per application."""
    context = spark.sparkContext
    if any(f.endswith(f"/{CODE}") for f in context.listFiles):
        return
    top = Path(chargeline.__file__).parent
    path = os.path.join(tempfile.mkdtemp(prefix="chargeline-"), CODE)
    with zipfile.ZipFile(path, "w") as out:
        for source in sorted(top.rglob("*.py")):
            out.write(source, source.relative_to(top.parent))
    context.addPyFile(path)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, -(-len(batch) // (batch.nbytes // PART_BYTES + 1)))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def map_batches(rows: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package at hand in the workers, and large batches handed over in parts."""
    ship_code(rows.sparkSession)
    return rows.mapInArrow(lambda batches: function(_parts(batches)), schema)
