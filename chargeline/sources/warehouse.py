"""The external SQL table the dashboard reads: overwrite, keyed merge and queries.

The target is either a JDBC table (``fmt='jdbc'`` with ``url`` and driver options) or a table
of the session catalog in any file format.  The caller supplies format and options, so no
credentials live in the code.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.session import cut_lineage
from chargeline.sources.layers import overwrite_partitions

# A merged catalog table is partitioned by a hash of its key, so that a merge rewrites only what changed.
MERGE_PART, MERGE_PARTS = "merge_part", 64


def warehouse_export(df: DataFrame, table: str, fmt: str = "parquet", options: dict | None = None, partition_by: Sequence[str] = ()) -> None:
    """Replace the contents of the external table ``table`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        writer.option("dbtable", table).option("truncate", "false").save()
    else:
        writer.partitionBy(*partition_by).saveAsTable(table)


def warehouse_table(spark: SparkSession, table: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read the external table back (JDBC tables without predicate pushdown: strings may be CLOBs).

    A large JDBC table is read in parallel when ``options`` name its ``partitionColumn`` and bounds."""
    if fmt == "jdbc":
        return (spark.read.format("jdbc").options(**(options or {}))
                .option("dbtable", table).option("pushDownPredicate", "false").load())
    return spark.table(table).drop(MERGE_PART)


def warehouse_query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders refer to the given frames."""
    return spark.sql(sql, **tables)


def table_exists(spark: SparkSession, table: str, fmt: str = "parquet", options: dict | None = None) -> bool:
    if fmt != "jdbc":
        return spark.catalog.tableExists(table)
    try:
        warehouse_table(spark, table, fmt, options).schema
        return True
    except Py4JJavaError as error:
        cause, gateway = error.java_exception, spark.sparkContext._gateway
        while cause is not None:
            if is_instance_of(gateway, cause, "java.sql.SQLException") and str(cause.getSQLState()).startswith("42"):
                return False  # the database answered, and does not know the table
            cause = cause.getCause()
        raise


def warehouse_merge(spark: SparkSession, incoming: DataFrame, table: str, key: Sequence[str],
                    fmt: str = "parquet", options: dict | None = None) -> dict[str, int]:
    """Bring the external table in step with ``incoming`` by key; returns how many rows changed in which way.

    Keys absent from ``incoming`` are deleted, rows whose values changed are updated and new keys are
    inserted.  A full outer join on the key finds the changes.  Of a catalog table stored at
    ``options["path"]``, only partitions with a change are written, unless one would become empty.
    Other tables, JDBC ones included, are replaced when anything changed.
    """
    key, incoming = list(key), cut_lineage(incoming)
    part = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(MERGE_PARTS)).cast("int")
    counts, touched, left = dict.fromkeys(("insert", "update", "delete", "keep"), 0), set(), set()
    exists = table_exists(spark, table, fmt, options)
    if exists:
        stored = warehouse_table(spark, table, fmt, options)
        by_lower = {c.lower(): c for c in stored.columns}
        s = stored.select(*[F.col(f"`{by_lower[c.lower()]}`").cast(incoming.schema[c].dataType).alias(c)
                            for c in incoming.columns], F.lit(True).alias("_s"))
        i = incoming.select("*", F.lit(True).alias("_i"))
        same = F.lit(True)
        for c in incoming.columns:
            same = same & s[f"`{c}`"].eqNullSafe(i[f"`{c}`"])
        change = (F.when(i["_i"].isNull(), "delete").when(s["_s"].isNull(), "insert")
                   .when(same, "keep").otherwise("update"))
        joined = s.join(i, [s[f"`{k}`"].eqNullSafe(i[f"`{k}`"]) for k in key], "full_outer")
        place = part(*[F.coalesce(s[f"`{k}`"], i[f"`{k}`"]) for k in key])
        for row in joined.groupBy(change.alias("change"), place.alias("part")).count().collect():
            counts[row["change"]] += row["count"]
            if row["change"] != "keep":
                touched.add(row["part"])
            if row["change"] != "delete":
                left.add(row["part"])
        if not touched:
            return counts
    else:
        counts["insert"] = incoming.count()
    if fmt == "jdbc":
        warehouse_export(incoming, table, fmt, options)
        return counts
    rows = incoming.withColumn(MERGE_PART, part(*[F.col(f"`{k}`") for k in key])).repartition(MERGE_PART)
    path = (options or {}).get("path")
    if exists and path and touched <= left and MERGE_PART in spark.table(table).columns:
        overwrite_partitions(rows.where(F.col(MERGE_PART).isin(sorted(touched))), path, [MERGE_PART], fmt)
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    else:
        warehouse_export(rows, table, fmt, options, [MERGE_PART])
    return counts
