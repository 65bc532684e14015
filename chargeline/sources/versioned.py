"""A table rewritten in whole versions with a commit log, for incremental jobs on plain
Parquet storage.

Each commit writes the new contents to ``<root>/v=<n>`` and only then appends ``n`` (with a
marker of what it applied, such as a snapshot date) to ``<root>/_log``.  Readers
follow the log, so a job stopped between the two steps leaves an unreferenced folder that the
rerun overwrites: nothing is applied twice and nothing is lost.  Every version is a written
table, which also cuts the lineage of iterative merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version LONG, applied STRING"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._loaded = False
        self._head = None

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def head(self):
        """The last committed (version, marker) pair, or None before the first commit.

        Read once from the log, then tracked through this writer's own commits."""
        if not self._loaded:
            last = self.log().orderBy(F.desc("version")).first()
            self._head = None if last is None else (int(last["version"]), last["applied"])
            self._loaded = True
        return self._head

    def read(self) -> DataFrame | None:
        head = self.head()
        if head is None:
            return None
        return self.spark.read.format(self.fmt).load(f"{self.root}/v={head[0]}")

    def read_all(self) -> DataFrame | None:
        """Rows of every committed version, with the version in ``v``."""
        head = self.head()
        return None if head is None else self.spark.read.format(self.fmt).load(self.root).where(F.col("v") <= head[0])

    def commit(self, df: DataFrame, marker: str) -> DataFrame:
        """Write ``df`` as the next version, record ``marker`` and return the stored rows."""
        head = self.head()
        version = 0 if head is None else head[0] + 1
        path = f"{self.root}/v={version}"
        df.write.mode("overwrite").format(self.fmt).save(path)
        (self.spark.createDataFrame([(version, marker)], LOG_SCHEMA)
             .write.mode("append").parquet(f"{self.root}/_log"))
        self._head = (version, marker)
        return self.spark.read.format(self.fmt).load(path)
