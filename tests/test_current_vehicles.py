"""Current vehicles come from one snapshot, and stored state has one place per source."""

import os

from chargeline.plans.archive import quality_report_by_snapshot
from chargeline.plans.history import current_vehicles, latest_vehicle_state
from chargeline.plans.pipeline import cast_failure_profile
from chargeline.session import lake_path
from oracle import rows_of


def test_current_vehicles_are_the_active_ones(spark, odd):
    expected = latest_vehicle_state(spark, odd).where("active").drop("first_as_of")
    got = current_vehicles(spark, odd)
    assert got.columns == expected.columns
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_current_vehicles_read_one_snapshot(spark, small):
    plan = current_vehicles(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(snapshot_id," in plan


def test_profile_without_records_has_all_columns(spark, small):
    rows = cast_failure_profile(spark, small, snapshot=-1).collect()
    assert len(rows) == 5 and all(r.present == r.failed == r.distinct_failed_texts == 0 for r in rows)


def test_quality_report_has_listed_snapshots_only(spark, odd):
    listed = {r.snapshot_id for r in spark.read.parquet(f"{odd}/export_snapshots.parquet").collect()}
    assert {r.snapshot_id for r in quality_report_by_snapshot(spark, odd).collect()} <= listed


def test_stored_state_of_a_location_with_scheme_ignores_the_working_directory(spark, monkeypatch, tmp_path):
    before = lake_path(spark, "s3a://bucket/tables", "x")
    monkeypatch.chdir(tmp_path)
    assert lake_path(spark, "s3a://bucket/tables/", "x") == before
    assert lake_path(spark, os.path.join(str(tmp_path), "t"), "x") == lake_path(spark, "t", "x")


def test_a_cluster_needs_shared_storage(spark, tmp_path, monkeypatch):
    from types import SimpleNamespace

    import pytest

    from chargeline.session import lake_root

    def session(master, app="a", write=spark.range, **conf):
        conf = {"spark.sql.warehouse.dir": f"file:{tmp_path}/spark-warehouse"} | conf
        own = spark.sparkContext
        context = SimpleNamespace(master=master, applicationId=app, defaultParallelism=4, _jvm=own._jvm, _jsc=own._jsc)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda k, d=None: conf.get(k, d)), sparkContext=context, range=write, read=spark.read)

    monkeypatch.chdir(tmp_path)
    assert lake_root(session("local[2]")).endswith("/spark-warehouse/chargeline")
    # The default folder is good if the files of all tasks arrive in it, and refused if those of some machines do not.
    assert lake_root(session("spark://host:7077")).endswith("/spark-warehouse/chargeline")
    with pytest.raises(ValueError, match="share"):
        lake_root(session("spark://host:7077", app="b", write=lambda *_: spark.range(0, 3, 1, 3)))
    assert not [f for f in os.listdir(tmp_path / "spark-warehouse") if "trial" in f]
    assert lake_root(session("spark://host:7077", **{"spark.sql.warehouse.dir": "/shared/warehouse"})) == "/shared/warehouse/chargeline"
