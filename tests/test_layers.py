"""Layer writes, schema merge, the publish guard and the external-table sink."""

import json
import os

import pytest
from pyspark.sql import functions as F

from chargeline.sources.exports import json_document_scan
from chargeline.sources.layers import layer_overwrite, layer_overwrite_merge_schema, layer_scan, publish_if_nonempty
from chargeline.sources.warehouse import table_exists, warehouse_export, warehouse_merge, warehouse_table


def test_schema_merge_keeps_stored_columns(spark, scratch):
    path = f"{scratch}/t"
    layer_overwrite(spark.createDataFrame([(1, "x")], "a INT, b STRING"), path)
    layer_overwrite_merge_schema(spark.createDataFrame([(2, 2.5)], "a INT, c DOUBLE"), path)
    got = layer_scan(spark, path)
    assert got.columns == ["a", "b", "c"]
    assert [tuple(r) for r in got.collect()] == [(2, None, 2.5)]


def test_schema_merge_type_conflict_leaves_table(spark, scratch):
    path = f"{scratch}/t"
    layer_overwrite(spark.createDataFrame([(1, "x")], "a INT, b STRING"), path)
    with pytest.raises(TypeError):
        layer_overwrite_merge_schema(spark.createDataFrame([("2", "y")], "a STRING, b STRING"), path)
    assert [tuple(r) for r in layer_scan(spark, path).collect()] == [(1, "x")]


def test_schema_merge_from_own_rows(spark, scratch):
    path = f"{scratch}/t"
    layer_overwrite(spark.createDataFrame([(1, "x")], "a INT, b STRING"), path)
    again = layer_scan(spark, path).withColumn("c", F.lit(1))
    layer_overwrite_merge_schema(again, path)
    layer_overwrite_merge_schema(layer_scan(spark, path), path)
    assert [tuple(r) for r in layer_scan(spark, path).collect()] == [(1, "x", 1)]


def test_publish_guard(spark, scratch):
    path = f"{scratch}/gold"
    assert publish_if_nonempty(spark.createDataFrame([(1,)], "a INT"), path)
    assert not publish_if_nonempty(spark.createDataFrame([], "a INT"), path)
    assert [r.a for r in layer_scan(spark, path).collect()] == [1]


def test_catalog_export_twice_keeps_one_copy(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id INT, `2020_x` STRING")
    opts = {"path": f"{scratch}/ev"}
    warehouse_export(df, "ev_twice", "parquet", opts)
    warehouse_export(df, "ev_twice", "parquet", opts)
    assert sorted(warehouse_table(spark, "ev_twice").collect()) == sorted(df.collect())


def test_jdbc_export_round_trip(spark):
    # An embedded in-memory Derby database: it lives in this JVM only, no server or port.
    opts = {"url": "jdbc:derby:memory:chargeline_test;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "id INT, `2020_tract` STRING, price DOUBLE")
    warehouse_export(df, "EV_POP", "jdbc", opts)
    warehouse_export(df, "EV_POP", "jdbc", opts)
    back = warehouse_table(spark, "EV_POP", "jdbc", opts)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_a_lost_database_is_no_missing_table(spark):
    opts = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    assert not table_exists(spark, "NOPE", "jdbc", opts | {"url": "jdbc:derby:memory:chargeline_empty;create=true"})
    with pytest.raises(Exception, match="chargeline_gone"):
        table_exists(spark, "NOPE", "jdbc", opts | {"url": "jdbc:derby:memory:chargeline_gone"})


def test_keyed_merge_counts(spark, scratch):
    opts = {"path": f"{scratch}/cur"}
    first = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "k STRING, v STRING")
    warehouse_merge(spark, first, "cur_merge", ["k"], "parquet", opts)
    second = spark.createDataFrame([("1", "a"), ("2", "B"), ("4", "d")], "k STRING, v STRING")
    counts = warehouse_merge(spark, second, "cur_merge", ["k"], "parquet", opts)
    assert counts == {"insert": 1, "update": 1, "delete": 1, "keep": 1}
    assert sorted(warehouse_table(spark, "cur_merge").collect()) == sorted(second.collect())


def test_merge_writes_only_changed_partitions(spark, scratch):
    opts = {"path": f"{scratch}/parts"}

    def merge(rows):
        return warehouse_merge(spark, spark.createDataFrame(rows, "k STRING, v INT"), "parts_merge", ["k"], "parquet", opts)

    def files():
        return {os.path.join(d, f) for d, _, fs in os.walk(opts["path"]) for f in fs if f.endswith(".parquet")}

    rows = [(str(i), i) for i in range(2000)]
    assert merge(rows)["insert"] == 2000
    before = files()
    assert merge(rows)["keep"] == 2000 and files() == before
    rows[7] = ("7", -7)
    assert merge(rows)["update"] == 1 and len(before - files()) == 1
    assert sorted(map(tuple, warehouse_table(spark, "parts_merge").collect())) == sorted(rows)
    assert merge(rows[:1])["delete"] == 1999  # most partitions become empty
    assert list(map(tuple, warehouse_table(spark, "parts_merge").collect())) == rows[:1]


def test_json_documents_round_trip(spark, scratch):
    # Two invented export documents, one per file; the second file is truncated.
    doc = {"meta": {"view": {"name": "sample", "approvals": [
        {"reviewedAt": 1700000000, "state": "approved", "submitter": {"id": "u-1", "displayName": "Data Office"}},
        {"state": "pending"}]}},
        "data": [["r1"] * 8 + ["V1", "C", "CITY", "WA", "02134", "2020", "MK", "MD", "T", "E", "250", "0", "43",
                               "1001", "POINT (1 2)", "U", "5300"], ["r2"] * 8 + ["V2"], None]}
    os.makedirs(f"{scratch}/good")
    with open(f"{scratch}/good/a.json", "w") as f:
        json.dump(doc, f, indent=2)
    df = json_document_scan(spark, f"{scratch}/good")
    assert df.count() == 1 and len(df.first().data) == 3
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/b.json", "w") as f:
        f.write(json.dumps(doc)[:40])
    with pytest.raises(Exception):
        json_document_scan(spark, f"{scratch}/bad").collect()


def test_versioned_table_commit_log(spark, scratch):
    from chargeline.sources.versioned import VersionedTable
    t = VersionedTable(spark, f"{scratch}/state")
    assert t.head() is None and t.read() is None
    t.commit(spark.createDataFrame([(1,)], "a INT"), "0")
    t.commit(spark.createDataFrame([(2,)], "a INT"), "1")
    again = VersionedTable(spark, f"{scratch}/state")  # a restarted writer reads the log
    assert again.head() == (1, "1")
    assert [r.a for r in again.read().collect()] == [2]
    # a version folder written without its log entry (a stop between the two steps) is ignored
    spark.createDataFrame([(3,)], "a INT").write.parquet(f"{scratch}/state/v=2")
    assert [r.a for r in VersionedTable(spark, f"{scratch}/state").read().collect()] == [2]


def test_approvals_keep_stored_columns(spark, small):
    from pyspark.sql import functions as F

    from chargeline.plans.pipeline import approvals_silver_build
    from chargeline.session import lake_path
    from chargeline.sources.layers import layer_overwrite, layer_scan

    path = lake_path(spark, small, "silver", "approvals")
    first = approvals_silver_build(spark, small)
    rows = spark.createDataFrame(first.collect(), first.schema)
    layer_overwrite(rows.withColumn("note", F.lit("kept")), path)
    again = approvals_silver_build(spark, small)
    assert again.columns == first.columns and again.count() == rows.count()
    assert layer_scan(spark, path).columns == [*first.columns, "note"]
