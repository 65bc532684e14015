"""Months rebuilt after late files, vehicles erased from stored layers and the daily series, on a small registry made up for these tests."""

import datetime as dt
import os

import pytest

from chargeline.plans import erasure, gold_history, notices, pipeline
from chargeline.session import lake_path
from chargeline.sources.exports import CHANGE_NOTICES, EXPORT_DOCUMENTS, EXPORT_SNAPSHOTS
from chargeline.sources.layers import layer_scan, stored_schema
from oracle import assert_same
from test_small_registry import FEB, JAN, MAR, document, land, record, snapshot


def rebuilt(spark, root, documents, snapshots):
    report = gold_history.refresh_gold_months(spark, root, spark.createDataFrame(documents, EXPORT_DOCUMENTS), spark.createDataFrame(snapshots, EXPORT_SNAPSHOTS))
    return {r.as_of_date: tuple(r)[1:] for r in report.collect()}


def listed(spark, root):
    return sorted((r.as_of_date, r.dol_vehicle_id) for r in gold_history.stored_months(spark, root).collect())


def test_only_touched_months_are_rebuilt(spark, scratch):
    snapshots = [snapshot(1, JAN), snapshot(2, FEB)]
    files = [document(1, 1, [record("A"), record("B", range="0")]), document(2, 2, [record("A"), record("B")])]
    assert rebuilt(spark, scratch, files, snapshots) == {JAN: (1, 0, 1, True), FEB: (2, 0, 2, True)}
    # A copy of a known file arrives, a new file for February, and March without files.
    files += [document(3, 1, [record("Z")], path="f1"), document(4, 2, [record("C")])]
    snapshots += [snapshot(3, MAR)]
    assert rebuilt(spark, scratch, files, snapshots) == {JAN: (1, 1, 1, False), FEB: (2, 2, 3, True), MAR: (3, 0, 0, True)}
    assert listed(spark, scratch) == [(JAN, "A"), (FEB, "A"), (FEB, "B"), (FEB, "C")]
    # A newer publication of January has no valid row.
    again = rebuilt(spark, scratch, files + [document(5, 9, [record("D", model=None)])], snapshots + [snapshot(9, JAN)])
    assert again == {JAN: (9, 1, 1, True), FEB: (2, 3, 3, False), MAR: (3, 0, 0, False)}


def test_a_stopped_month_refresh_is_completed(spark, scratch, monkeypatch):
    snapshots, files = [snapshot(1, JAN)], [document(1, 1, [record("A")])]
    write = gold_history.overwrite_partitions

    def stopping(df, path, by):
        if path.endswith("/files"):
            raise OSError("stopped")
        write(df, path, by)

    monkeypatch.setattr(gold_history, "overwrite_partitions", stopping)
    with pytest.raises(OSError):
        rebuilt(spark, scratch, files, snapshots)
    monkeypatch.undo()
    assert rebuilt(spark, scratch, files, snapshots) == {JAN: (1, 1, 1, True)}
    assert rebuilt(spark, scratch, files, snapshots) == {JAN: (1, 1, 1, False)}
    assert listed(spark, scratch) == [(JAN, "A")]


RECORDS = [record("B"), record(" A "), None, record(None), record("C", range="0"), ["x"] * 9, record("A"), record("D")]
EMPTY = {"raw": (0, 0), "payload": (0, 0), "vehicles": (0, 0), "vehicles_clean": (0, 0), "export": (0, 0)}


def refreshed(spark, folder, table):
    land(spark, folder, [snapshot(1, JAN)], [document(1, 1, RECORDS), document(2, 1, [record("A")]), document(3, 1, None)])
    pipeline.layered_refresh(spark, folder, table=table)


def erased(spark, folder, table, *ids):
    requested = spark.createDataFrame([(i,) for i in ids], "dol_vehicle_id STRING")
    return {r.layer: (r.removed, r.remaining) for r in erasure.erase_vehicles(spark, folder, requested, table=table).collect()}


def test_vehicles_are_erased_from_every_layer(spark, scratch):
    assert erased(spark, scratch, "erased_small", "A") == EMPTY
    refreshed(spark, scratch, "erased_small")
    expected = {"raw": (3, 6), "payload": (3, 6), "vehicles": (3, 6), "vehicles_clean": (3, 3), "export": (3, 3)}
    assert erased(spark, scratch, "erased_small", "A", "A ", "unknown", "", None) == expected
    left = [RECORDS[i] for i in (0, 2, 3, 4, 5, 7)]
    for layer in ("raw", "payload"):
        files = layer_scan(spark, lake_path(spark, scratch, "bronze", layer))
        assert sorted([r["data"] for r in files.select("data").collect()], key=repr) == sorted([left, [], None], key=repr)
    assert sorted(r.dol_vehicle_id or "" for r in spark.table("erased_small").collect()) == ["", "B", "D"]
    assert erased(spark, scratch, "erased_small", "A") == {layer: (0, left) for layer, (_, left) in expected.items()}
    for folder in ("bronze/raw", "bronze/payload", "silver/vehicles", "gold/vehicles"):
        assert stored_schema(spark, lake_path(spark, scratch, folder) + "._left") == erasure.SPENT


def test_a_stopped_erasure_is_completed(spark, scratch, monkeypatch):
    refreshed(spark, scratch, "erased_stopped")
    write, silver = erasure.layer_overwrite, lake_path(spark, scratch, "silver", "vehicles")

    def stopping(df, path):
        write(df, path)
        if path == silver:  # as if only a part had been written
            write(df.limit(1), path)
            os.remove(path.removeprefix("file:") + "/_SUCCESS")
            raise OSError("stopped")

    monkeypatch.setattr(erasure, "layer_overwrite", stopping)
    with pytest.raises(OSError):
        erased(spark, scratch, "erased_stopped", "A")
    monkeypatch.undo()
    assert erased(spark, scratch, "erased_stopped", "A") == {"raw": (0, 6), "payload": (0, 6), "vehicles": (0, 6), "vehicles_clean": (3, 3), "export": (3, 3)}


def test_results_outlast_the_next_run(spark, scratch):
    land(spark, scratch, [snapshot(1, JAN), snapshot(2, FEB)], [document(1, 1, [record("A")]), document(2, 2, [record("B")])])
    jobs = (pipeline.vehicle_silver_build, pipeline.gold_publish, lambda *at, snapshot: pipeline.warehouse_export(*at, "outlasting", snapshot=snapshot))
    first = [job(spark, scratch, snapshot=1) for job in jobs]
    second = [job(spark, scratch, snapshot=2) for job in jobs]
    assert [[r.dol_vehicle_id for r in rows.collect()] for rows in first + second] == [["A"]] * 3 + [["B"]] * 3


def test_daily_series(spark, scratch, odd):
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour)
    feed = [(1, 5, "upsert ", at(3), at(9), "s", record("5", type="T")), (1, 5, "upsert ", at(3), at(9), "s", record("5", type="T")),
            (2, 7, "DELETE", at(4, 8), at(4), "s", None), (3, 7, "UPSERT", at(4, 9), at(4), "s", record("7", type="T")),
            (4, 7, "DELETE", at(5), at(5), "s", None), (5, 7, "HOLD", at(6), at(6), "s", None), (6, 9, "UPSERT", at(1), at(1), "s", record("9"))]
    spark.createDataFrame(feed, CHANGE_NOTICES).write.parquet(f"{scratch}/change_notices.parquet")
    land(spark, scratch, [snapshot(1, JAN), snapshot(2, JAN + dt.timedelta(7))], [document(1, 1, [record("7", type=None)]), document(2, 2, [record("7", type="T")])])
    got = sorted((r.day.day, r.electric_vehicle_type or "", r.vehicles, r.from_notices) for r in notices.daily_fleet_series(spark, scratch).collect())
    assert got == [(1, "", 1, 0), (2, "", 1, 0), (3, "", 1, 0), (3, "T", 1, 1), (4, "T", 2, 2), (5, "T", 1, 1), (6, "", 1, 0), (6, "T", 1, 1), (7, "", 1, 0), (7, "T", 1, 1), (8, "T", 1, 0)]
    assert_same(notices.daily_fleet_series(spark, odd), notices.DAILY_FLEET_SERIES_SQL, odd)
