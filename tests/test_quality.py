"""Quality rules, the one-job report and the violation quarantine on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from chargeline.operators.quality import null_profile, rule_violations, valid_records
from chargeline.plans.pipeline import quality_report_of
from chargeline.plans.vehicles import vehicle_rules

AS_OF = dt.date(2025, 6, 30)  # highest valid model year is 2026

SCHEMA = "vin_1_10 STRING, model STRING, electric_range INT, base_msrp DOUBLE, model_year INT, state STRING"
# Rows made up for the test, one per rule boundary.
BOUNDARY_ROWS = [
    ("A", "M", 1, 0.0, 1886, "WA"),            # valid: lowest bounds
    ("A", "M", 999, 999999.99, 2026, "CA"),    # valid: highest bounds
    ("A", "", 100, 0.0, 2020, None),           # valid: empty model, NULL state
    (None, "M", 100, 0.0, 2020, "OR"),
    (None, None, 100, 0.0, 2020, "OR"),
    ("B", "M", 0, 0.0, 2020, "OR"),
    ("C", "M", 1000, 0.0, 2020, "OR"),
    ("D", "M", 100, -0.01, 2020, "OR"),
    ("E", "M", 100, 1000000.0, 2020, "OR"),
    ("F", "M", 100, 0.0, 1885, "OR"),
    ("G", "M", 100, 0.0, 2027, "OR"),
    ("H", "M", None, 0.0, 2020, "OR"),         # NULL operands: invalid, counted nowhere
    ("I", "M", 100, None, 2020, "OR"),
    ("J", "M", 100, 0.0, None, "OR"),
]


def test_report_on_boundaries(spark):
    df = spark.createDataFrame(BOUNDARY_ROWS, SCHEMA)
    r = quality_report_of(df, AS_OF).first().asDict()
    assert r == {
        "null_count_vin_1_10": 2, "null_count_model": 1, "duplicate_count_vin_1_10": 2,
        "invalid_electric_range": 2, "invalid_base_msrp": 2, "invalid_model_year": 2,
        "total_records": 14, "valid_records": 3, "distinct_state_count": 3,
        "distinct_states": ["CA", "WA", None],
    }


def test_nan_price_breaks_the_rule(spark):
    df = spark.createDataFrame([("A", "M", 100, float("nan"), 2020, "WA")], SCHEMA)
    r = quality_report_of(df, AS_OF).first()
    assert (r.valid_records, r.invalid_base_msrp) == (0, 1)


def test_report_of_empty_input(spark):
    r = quality_report_of(spark.createDataFrame([], SCHEMA), AS_OF).first().asDict()
    assert r["total_records"] == 0 and r["valid_records"] == 0 and r["distinct_states"] == []


def test_valid_records_is_idempotent_and_matches_report(spark):
    df = spark.createDataFrame(BOUNDARY_ROWS * 2, SCHEMA)
    rules = vehicle_rules(AS_OF)
    once = valid_records(df, rules)
    twice = valid_records(once, rules)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == quality_report_of(df, AS_OF).first().valid_records == 6


def test_violation_rows_match_counters(spark):
    df = spark.createDataFrame(BOUNDARY_ROWS, SCHEMA)
    v = rule_violations(df, vehicle_rules(AS_OF))
    counts = {r.rule: r["count"] for r in v.groupBy("rule").count().collect()}
    assert counts == {"vin_1_10_not_null": 2, "model_not_null": 1, "electric_range": 2, "base_msrp": 2,
                      "model_year": 2}
    assert v.columns == ["rule"] + df.columns
    # rows with a NULL range operand break no range rule
    assert v.where(F.col("vin_1_10").isin("H", "I", "J")).count() == 0


def test_null_profile_counts_every_column(spark):
    df = spark.createDataFrame(BOUNDARY_ROWS, SCHEMA)
    got = {r.column_name: (r.null_count, r.non_null_count) for r in null_profile(df).collect()}
    assert got["vin_1_10"] == (2, 12) and got["state"] == (1, 13) and len(got) == 6
