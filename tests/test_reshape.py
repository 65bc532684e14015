"""Flattening positional records and approvals on documents built here."""

from chargeline.operators.reshape import positional_project_by_names
from chargeline.plans.pipeline import approvals_of
from chargeline.plans.vehicles import SILVER_COLUMNS, first_deliveries, silver_from_records, vehicle_records
from chargeline.sources.exports import EXPORT_DOCUMENTS

# Records and approvals below are made up for the test.
FULL = ["r1", "x", "0", "1", None, "1", None, "{}", "V000000001", "COUNTY_1", "CITY_1", "WA", " 02134 ", "2020.0",
        "MAKE_1", "MODEL_1", "Battery Electric Vehicle (BEV)", "Eligible", "250", "0", "43", "1001",
        "POINT (-120.5 47.5)", "UTILITY_1", "53000000001", "ignored"]
SHORT = ["r2", "x", "0", "1", None, "1", None, "{}", "V000000002"]
APPROVALS = [(1700000000, "approved", ("u-1", "Data Office")), None, (None, "pending", None)]


def _docs(spark, rows):
    return spark.createDataFrame(rows, EXPORT_DOCUMENTS)


def _doc(doc_id, path, received, data, approvals=None, snapshot=1):
    import datetime as dt
    meta = ({"view": {"id": "v", "name": "n", "attribution": None, "rows_updated_at": None, "columns": None,
                      "approvals": approvals}},)
    return (doc_id, snapshot, path, dt.datetime(2024, 1, received), meta[0], data)


def test_silver_rows_from_full_short_and_null_records(spark):
    docs = _docs(spark, [_doc(1, "a", 1, [FULL, SHORT, None]), _doc(2, "b", 1, None), _doc(3, "c", 1, [])])
    rows = silver_from_records(vehicle_records(docs)).collect()
    assert len(rows) == 3
    full = [r for r in rows if r.vin_1_10 == "V000000001"][0]
    assert (full.postal_code, full.model_year, full.electric_range, full.base_msrp) == (2134, 2020, 250, 0.0)
    assert full["2020_census_tract"] == "53000000001"
    short = [r for r in rows if r.vin_1_10 == "V000000002"][0]
    assert all(short[c] is None for c in SILVER_COLUMNS[1:])
    assert sum(1 for r in rows if all(r[c] is None for c in SILVER_COLUMNS)) == 1


def test_redelivered_copies_are_dropped(spark):
    docs = _docs(spark, [_doc(1, "a", 5, [FULL]), _doc(2, "a", 3, [SHORT]), _doc(3, "a", 3, [FULL]),
                         _doc(4, "b", 9, [FULL])])
    kept = sorted(r.doc_id for r in first_deliveries(docs).collect())
    assert kept == [2, 4]


def test_approvals_flatten(spark):
    docs = _docs(spark, [_doc(1, "a", 1, [FULL], APPROVALS), _doc(2, "b", 1, [FULL], []), _doc(3, "c", 1, [FULL], None)])
    got = [tuple(r) for r in approvals_of(docs).collect()]
    assert sorted(got, key=repr) == sorted([(1700000000, "approved", "u-1", "Data Office"),
                                            (None, None, None, None), (None, "pending", None, None)], key=repr)


def test_project_by_names(spark):
    docs = _docs(spark, [_doc(1, "a", 1, [FULL, SHORT])])
    names = ["sid", "row_id", "position"] + [f"c{i}" for i in range(3, 25)]
    got = positional_project_by_names(vehicle_records(docs, keep=()), names).collect()
    assert got[0].sid == "r1" and got[0].c12 == " 02134 " and got[1].c9 is None
    reordered = positional_project_by_names(vehicle_records(docs, keep=()), list(reversed(names)))
    assert reordered.columns == list(reversed(names))


def test_hot_path_with_many_copies(spark):
    # One path delivered 400 times (made-up arrival days), plus two ordinary files.
    rows = [_doc(i, "hot", 1 + (i * 7) % 27, [FULL]) for i in range(10, 410)]
    rows += [_doc(1, "a", 2, [SHORT]), _doc(2, "b", 3, [SHORT])]
    kept = sorted(r.doc_id for r in first_deliveries(_docs(spark, rows)).collect())
    earliest = min((1 + (i * 7) % 27, i) for i in range(10, 410))[1]
    assert kept == sorted([1, 2, earliest])
