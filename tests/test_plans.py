"""Physical plans: filters reach the scan, top-k avoids a full sort, the city cut is
broadcast, and no Python runs per row."""

from chargeline.operators.history import fingerprint
from chargeline.plans import dashboard, history, pipeline
from chargeline.plans.vehicles import snapshot_documents
from chargeline.sources.exports import read_export_documents


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str):
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_snapshot_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(snapshot_documents(spark, small))
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in plan


def test_documents_are_not_read_in_batches(spark, small):
    """A batch of thousands of documents, with hundreds of records each, does not fit into an executor's memory."""
    spark.conf.unset("spark.sql.parquet.enableNestedColumnVectorizedReader")
    plan = _plan(read_export_documents(spark, small).select("data"))
    assert "Batched: false" in plan


def test_top_k_plans_take_ordered(spark, small):
    plan = _plan(dashboard.top_makes_by_range(spark, small))
    assert "TakeOrderedAndProject" in plan
    _no_python(plan)


def test_city_cut_is_broadcast_and_rank_is_limited(spark, small):
    df = dashboard.top_makes_in_top_cities(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    _no_python(plan)


def test_quality_report_is_one_aggregate_job(spark, small):
    from chargeline.plans.vehicles import silver_rows
    report = pipeline.quality_report_of(silver_rows(spark, small))
    plan = _plan(report)
    assert "Expand" in plan
    _no_python(plan)


def test_history_has_no_python(spark, small):
    _no_python(_plan(history.latest_vehicle_state(spark, small)))
    _no_python(_plan(history.snapshot_diff(spark, small)))


def test_comparing_snapshots_shuffles_no_attributes(spark, small):
    chosen = lambda df: [line for line in _plan(df).splitlines() if "min_by" in line]
    assert all("city" in line for line in chosen(history.snapshot_vehicles(spark, small)))
    assert chosen(history.snapshot_diff(spark, small)) and not [line for line in chosen(history.snapshot_diff(spark, small)) if "city" in line]


def test_fingerprint_is_as_strict_as_comparing_values(spark):
    rows = spark.createDataFrame([("x", None, 0.0), (None, "x", 0.0), ("x", "", 0.0), ("", "x", 0.0), ("x ", None, 0.0), (None, None, None),
                                  ("x", None, None), ("x", None, float("nan"))], "a string, b string, c double")
    assert rows.select(fingerprint(rows.columns)).distinct().count() == rows.count()
    equal = spark.createDataFrame([(None, 0.0), (None, -0.0)], "a string, c double")
    assert equal.select(fingerprint(equal.columns)).distinct().count() == 1


def test_copy_choice_is_an_aggregate_not_a_window(spark, small):
    from chargeline.plans.vehicles import first_deliveries
    from chargeline.sources.exports import read_export_documents
    df = first_deliveries(read_export_documents(spark, small))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "Aggregate" in plan
