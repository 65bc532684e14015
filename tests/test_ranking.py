"""Ranking cases: ties at a rank cut, gaps, a NULL city, limit ties, support and shares."""

from chargeline.plans.dashboard import (plugin_hybrid_model_shares_of, recommended_models_of,
                                        top_makes_by_range_of, top_makes_in_top_cities_of,
                                        top_plugin_hybrid_models_of)
from chargeline.plans.vehicles import PHEV

CITY_SCHEMA = "city STRING, make STRING"


def _rows(spec):
    return [(city, make) for city, make, n in spec for _ in range(n)]


def test_rank_tie_at_cut_keeps_six(spark):
    counts = [9, 8, 7, 6, 5, 5, 4]
    gold = spark.createDataFrame(_rows([("C1", f"M{i}", n) for i, n in enumerate(counts)]), CITY_SCHEMA)
    got = top_makes_in_top_cities_of(gold).collect()
    assert len(got) == 6 and {r.make for r in got} == {f"M{i}" for i in range(6)}


def test_rank_gap(spark):
    counts = [9, 9, 9, 9, 9, 8]
    gold = spark.createDataFrame(_rows([("C1", f"M{i}", n) for i, n in enumerate(counts)]), CITY_SCHEMA)
    assert len(top_makes_in_top_cities_of(gold).collect()) == 5


def test_null_city_slot_is_lost(spark):
    spec = [(None, "M", 50), ("A", "M", 40), ("B", "M", 30), ("C", "M", 20), ("D", "M", 10), ("E", "M", 5)]
    got = top_makes_in_top_cities_of(spark.createDataFrame(_rows(spec), CITY_SCHEMA)).collect()
    assert [r.city for r in got] == ["A", "B", "C", "D"]


def test_limit_tie_broken_by_name(spark):
    rows = [(m, 100) for m in ["F", "E", "D", "C", "B", "A"]] + [(None, 100)]
    gold = spark.createDataFrame(rows, "make STRING, electric_range INT")
    assert [r.make for r in top_makes_by_range_of(gold).collect()] == ["A", "B", "C", "D", "E"]


def test_support_and_second_key(spark):
    rows = ([("X", "TEN", 300)] * 10 + [("X", "ELEVEN", 300)] * 11 + [("X", "TWELVE", 300)] * 12
            + [("Y", "LOW", 100)] * 20 + [("Y", "ZERO", 0)] * 30)
    gold = spark.createDataFrame(rows, "make STRING, model STRING, electric_range INT")
    got = recommended_models_of(gold).collect()
    assert [r.model for r in got] == ["TWELVE", "ELEVEN", "LOW"]
    assert [r.popularity for r in got] == [12, 11, 20]


def test_shared_model_name_merges_and_shares(spark):
    spec = [("A", "M1", 20), ("B", "M1", 20), ("A", "M2", 25), ("A", "M3", 20), ("A", "M4", 10),
            ("A", "M5", 5), ("A", "M6", 4)]
    rows = [(mk, md, PHEV) for mk, md, n in spec for _ in range(n)]
    rows += [("A", "BEV", "Battery Electric Vehicle (BEV)")] * 100
    gold = spark.createDataFrame(rows, "make STRING, model STRING, electric_vehicle_type STRING")
    top = top_plugin_hybrid_models_of(gold).collect()
    assert [(r.model, r["count"]) for r in top] == [("M1", 40), ("M2", 25), ("M3", 20), ("M4", 10), ("M5", 5)]
    shares = {r.model: r.share_pct for r in plugin_hybrid_model_shares_of(gold).collect()}
    assert shares == {"M1": 40.0, "M2": 25.0, "M3": 20.0, "M4": 10.0, "M5": 5.0}
