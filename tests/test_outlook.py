"""Charger sites against a plain greedy choice, forecasts against what came later, drift against DuckDB and hand-made shares."""

import json
import math

import pytest
from pyspark.sql import functions as F

from chargeline.operators.spatial import choose_sites
from chargeline.plans import drift, outlook, pipeline, repair
from chargeline.plans.history import effective_index
from oracle import assert_same


def km(a, b):
    lon, lat, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def greedy(points, sites, radius):
    places, left, out = sorted(set(points)), list(points), []
    while left and len(out) < sites:
        best = max(places, key=lambda p: (sum(km(p, q) <= radius for q in left), -p[0], -p[1]))
        rest = [q for q in left if km(best, q) > radius]
        out.append((len(out) + 1, *best, len(left) - len(rest), len(points) - len(rest)))
        left = rest
    return out


def test_sites_at_the_date_line_and_the_pole(spark):
    points = [(179.95, 10.0), (-179.95, 10.0), (-179.95, 10.0), (0.0, 89.95), (180.0, 89.95), (90.0, 89.95), (30.0, 0.0)]
    frame = spark.createDataFrame(points, "lon double, lat double")
    assert choose_sites(frame, 9, 20) == greedy(points, 9, 20)
    assert choose_sites(frame.limit(0), 9, 20) == []


def test_forecast_is_close_and_ignores_later_snapshots(spark, data_root):
    tables = f"{data_root}/sf0.01"
    dates = [r.as_of_date for r in effective_index(spark, tables).orderBy("snap_idx").collect()]
    got = {(r.county, r.as_of_date): r.vehicles for r in outlook.county_fleet_forecast(spark, tables).collect()}
    actual = {(r.county, dates[r.snap_idx]): r.vehicles for r in outlook.county_counts(spark, tables, dates[-1]).collect()}
    assert {d for _, d in got} == set(dates[-3:]) and min(got.values()) >= 0
    error = sum(abs(v - actual.get(k, 0)) for k, v in got.items())
    repeated = sum(abs(actual.get((c, dates[-4]), 0) - actual.get((c, d), 0)) for c, d in got)
    assert error <= 1.2 * repeated
    assert {c for c, _ in got} == {r.county for r in outlook.county_counts(spark, tables, dates[-4]).collect()}


def test_drift_equals_reference_sql(spark, odd):
    assert_same(drift.snapshot_drift_check(spark, odd), drift.SNAPSHOT_DRIFT_CHECK_SQL, odd)


@pytest.mark.parametrize(("a", "b"), [(-0.0, 0.0), (float("nan"), float("nan")), (None, None)])
def test_equal_values_have_equal_text(spark, a, b):
    rows = spark.createDataFrame([(a, b)], "base_msrp double, other double")
    same = drift.value_text("base_msrp", "double").eqNullSafe(drift.value_text("other", "double"))
    assert rows.select(same).first()[0]
    assert not rows.select(same.eqNullSafe(F.lit(None))).first()[0]


def test_repair_equals_reference_sql(spark, odd, data_root):
    for tables in (odd, f"{data_root}/sf0.01"):
        assert_same(repair.vehicle_record_repair(spark, tables), repair.VEHICLE_RECORD_REPAIR_SQL, tables)
    assert repair.vehicle_record_repair(spark, odd).where("size(repaired) > 0").count() > 0


def test_refresh_from_json_documents(spark, scratch):
    # Exports made up for the test: differing layout and key order, a missing key, a null record.
    record = ["x"] * 8 + ["VIN", "King", "Bothell", "WA", "98011", "2020", "TESLA", "Y", "BEV", "yes", "200", "0", "1", "7", None, None, None]
    for name, text in {"a": json.dumps({"data": [record, None], "meta": {"view": {"id": "v"}}}, indent=3), "b": json.dumps({"data": [record]}), "c": "{}"}.items():
        with open(f"{scratch}/{name}.json", "w") as f:
            f.write(text)
    refresh = lambda: pipeline.json_export_refresh(spark, f"{scratch}/*.json", scratch, table="json_test").select("dol_vehicle_id", "electric_range").collect()
    assert refresh() == refresh() == [("7", 200)] * 2
    with open(f"{scratch}/d.json", "w") as f:
        f.write(json.dumps({"data": [record]})[:-9])
    with pytest.raises(Exception, match="(?i)malformed|corrupt|parse"):
        refresh()
    assert spark.table("json_test").count() == 2
