"""Jobs over a small registry made up for these tests: four monthly publications, of which one is retracted."""

import datetime as dt
import os

import pytest

from chargeline.plans import archive, dashboard, history, pipeline, serving
from chargeline.plans.vehicles import BEV, PHEV
from chargeline.session import lake_path
from chargeline.sources.exports import EXPORT_DOCUMENTS, EXPORT_SNAPSHOTS
from chargeline.sources.warehouse import warehouse_query
from chargeline.streaming import documents
from chargeline.streaming.documents import document_stream_ingest
from oracle import rows_of

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))
CELLS = {"vin": "VIN0000001", "county": "King", "city": "Seattle", "state": "WA", "postal": "98101", "year": "2020",
         "make": "TESLA", "model": "MODEL 3", "type": BEV, "cafv": "yes", "range": "200", "price": "0", "district": "43",
         "id": None, "place": "POINT (-122.3 47.6)", "utility": "CITY", "tract": "53033"}


def record(id, **cells):
    return ["x"] * 8 + list((CELLS | {"id": id} | cells).values())


def snapshot(id, date, status="published"):
    return (id, "v", date, dt.datetime(2024, 1, 2) + dt.timedelta(days=31 * id), status, None, None)


def document(id, snapshot_id, records, approvals=None, path=None):
    view = ("v", "n", None, None, None, approvals)
    return (id, snapshot_id, path or f"f{id}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=id), (view,), records)


def land(spark, folder, snapshots=None, documents=None):
    for name, rows, schema in (("export_snapshots", snapshots, EXPORT_SNAPSHOTS), ("export_documents", documents, EXPORT_DOCUMENTS)):
        if rows is not None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


SNAPSHOTS = [snapshot(1, JAN), snapshot(2, FEB), snapshot(3, MAR), snapshot(4, APR, "retracted")]
DOCUMENTS = [
    document(1, 1, [record("A"), record("B"), record("C", type=None, range="0")],
             approvals=[(5, "approved", ("u1", "n")), (7, "pending", ("u1", "n")), None]),
    document(2, 2, [record("A", city="Bothell"), record("B"), record("D", make=" tesla", range="0"), None]),
    # C returns; a repeated record, a lower-case copy of a key, an unreadable price and a short record
    document(3, 3, [record("A", city="Bothell", county="King "), record(" A ", city="Bothell"), record("C", type=PHEV, state=None),
                    record("D", make=" tesla", vin="vin0000001"), record("E", price="n/a", city="Bothell", tract=None, model="MODEL Y"),
                    ["x"] * 9]),
    document(4, 4, [record("Z")]),
]


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("registry"))
    land(spark, folder, SNAPSHOTS, DOCUMENTS)
    return folder


EXPECTED = {
    history.new_registrations_by_month: [(FEB, " tesla", 1), (MAR, "TESLA", 1)],
    history.deregistrations_by_month: [(FEB, None, 1), (MAR, BEV, 1)],
    history.vehicle_moves: [(FEB, "Seattle", "Bothell", 1)],
    history.snapshot_diff: [(FEB, JAN, 1, 1, 1, 1), (MAR, FEB, 2, 1, 2, 0)],
    history.snapshot_population_trend: [(JAN, BEV, 2, 2), (JAN, None, 1, 1), (FEB, BEV, 3, 3), (FEB, None, 0, 1),
                                        (MAR, BEV, 3, 4), (MAR, PHEV, 1, 1), (MAR, None, 0, 1)],
    history.range_research_progress: [(JAN, 2020, 3, 1, 1 / 3), (FEB, 2020, 3, 1, 1 / 3), (FEB, None, 1, 0, 0.0),
                                      (MAR, 2020, 5, 0, 0.0), (MAR, None, 1, 0, 0.0)],
    archive.make_name_variants: [("TESLA", "TESLA", 10), (" tesla", "TESLA", 2)],
    archive.record_shape_profile: [(1, 1, 3, 0, 0, 0, 25), (2, 1, 4, 1, 0, 0, 25), (3, 1, 6, 0, 1, 0, 25), (4, 1, 1, 0, 0, 0, 25)],
    archive.snapshot_approval_summary: [(1, 3, 1, 1, 0, 1, 7, 1), (2, 0, 0, 0, 0, 0, None, 0), (3, 0, 0, 0, 0, 0, None, 0),
                                        (4, 0, 0, 0, 0, 0, None, 0)],
    pipeline.duplicate_vin_groups: [("VIN0000001", 4, 4)],
    pipeline.cast_failure_profile: [("postal_code", 5, 0, 0), ("model_year", 5, 0, 0), ("electric_range", 5, 0, 0),
                                    ("base_msrp", 5, 1, 1), ("legislative_district", 5, 0, 0)],
    # E's unreadable price and the short record keep them out of gold
    dashboard.district_type_counts: [(43, 3, 1, 0, 4)],
    dashboard.state_value_counts: [("WA", 3), (None, 1)],
    dashboard.make_range_profile: [("TESLA", 3, 3, 200, 200, 200.0), (" tesla", 1, 1, 200, 200, 200.0)],
    dashboard.city_make_ranking_all: [("Bothell", "TESLA", 2, 1, 2), ("Seattle", "TESLA", 1, 1, 2), ("Seattle", " tesla", 1, 1, 2)],
    dashboard.top_city_make_totals: [("Bothell", "TESLA", 2, 2), ("Seattle", "TESLA", 1, 2), ("Seattle", " tesla", 1, 2)],
    serving.gold_export_reconcile: [(4, 4, 0, 0, True)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=[j.__name__ for j in EXPECTED])
def test_answers_on_a_small_registry(spark, registry, job):
    assert rows_of(job(spark, registry).collect()) == rows_of(EXPECTED[job])


def test_one_failing_panel_leaves_the_others(spark):
    rows = spark.createDataFrame([("TESLA", 200)], "make STRING, electric_range INT")
    got = {r.panel: r for r in serving.run_panels(spark, rows).collect()}
    assert got["top_makes_by_range"].result == '{"avg_range": 200.0, "make": "TESLA"}'
    assert got["top_plugin_hybrid_models"].status == "failed" and "electric_vehicle_type" in got["top_plugin_hybrid_models"].error


def test_panels_of_the_registry(spark, registry):
    got = serving.dashboard_panels(spark, registry).collect()
    assert {r.panel: r.status for r in got} == {
        "top_makes_by_range": "ok", "top_plugin_hybrid_models": "ok", "top_makes_in_top_cities": "ok"}  # no pair has over 10 rows


def test_sql_over_a_frame(spark):
    assert warehouse_query(spark, "SELECT sum(id) AS s FROM {t}", t=spark.range(4)).first().s == 6


def test_snapshot_tables_follow_the_snapshot_list(spark, scratch):
    """A snapshot is first unlisted, then listed, then dated anew, then retracted, then without records."""
    def rows(job):
        return job(spark, scratch).collect()

    def vehicles(job):
        return sorted((r.snapshot_id, r.as_of_date, r.dol_vehicle_id) for r in rows(job))

    docs = [document(1, 1, [record("A")]), document(2, 2, [record("B")])]
    for listed, date in ((False, None), (True, FEB), (True, MAR)):
        land(spark, scratch, [snapshot(1, JAN)] + ([snapshot(2, date)] if listed else []), docs)
        expected = [(1, JAN, "A"), (2, date, "B")]
        assert vehicles(archive.silver_all_snapshots) == vehicles(document_stream_ingest) == expected
        assert {r.as_of_date for r in rows(archive.gold_by_snapshot)} == ({JAN, date} if listed else {JAN})
    land(spark, scratch, [snapshot(1, JAN), snapshot(2, MAR, "retracted")])
    assert [r.as_of_date for r in rows(archive.gold_by_snapshot)] == [JAN]
    land(spark, scratch, documents=[docs[0], document(2, 2, [])])
    assert vehicles(archive.silver_all_snapshots) == [(1, JAN, "A")]


def test_a_merge_leaves_closed_periods_alone(spark, registry):
    root = lake_path(spark, registry, "silver", "vehicle_periods_by_merge").removeprefix("file:")

    def files():
        return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(root) if "/v=" in d for f in fs}

    history.vehicle_history_periods(spark, registry, limit=2)
    before = files()
    got = history.vehicle_history_periods(spark, registry)
    assert before and before.items() <= files().items()
    assert rows_of(got.collect()) == rows_of(history.history_periods_of_all(spark, registry).collect())


def test_refresh_from_given_documents(spark, registry, scratch):
    docs = spark.read.parquet(f"{registry}/export_documents.parquet").where("doc_id = 1").select("meta", "data")
    assert dict(map(tuple, pipeline.layered_refresh(spark, scratch, table="ev_given", documents=docs).collect())) == {
        "raw": 1, "metadata": 1, "payload": 1, "vehicles": 3, "approvals": 3, "vehicles_clean": 2, "export": 2}


def test_streamed_files_are_read_twice_whatever_their_ids(spark, tmp_path, monkeypatch):
    again = document(2, 1, [record("B"), record("C")], path="a")
    files = [document(1, 1, [record("A"), None], path="a"), again, again, document(3, None, [record("D")]), document(3, None, [record("D")]),
             document(3, 2, [record("E")], path=None), document(4, 2, None), (None, 1, "b", None, None, [record("F")]), (None, None, None, None, None, [record("G")])]
    land(spark, tmp_path, SNAPSHOTS, files)
    reads, write = [], documents.write_batch

    def counted(rows, *args):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        reads.append(sum("data#" in line and "RDD" in line for line in plan.splitlines()))
        write(rows, *args)

    monkeypatch.setattr(documents, "write_batch", counted)
    got = document_stream_ingest(spark, str(tmp_path))
    assert rows_of(got.collect()) == rows_of(archive.all_silver_rows(spark, str(tmp_path)).collect())
    assert reads == [1, 0]  # records are read to flatten them, but not to list the files; once before, to store the list
