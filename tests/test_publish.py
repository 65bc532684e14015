"""Publishing guards on the real tables: a run without valid rows leaves gold and the external
table as they were, and a rerun writes the same tables."""

from chargeline.plans import pipeline, serving
from chargeline.session import lake_path
from chargeline.sources.layers import layer_overwrite, layer_scan, rows_now
from chargeline.sources.warehouse import warehouse_table
from oracle import rows_of

NO_VALID_ROW = "1900-01-01"  # every model year is then above the allowed ceiling


def test_empty_publish_keeps_gold_and_export(spark, small):
    first = pipeline.warehouse_export(spark, small, table="ev_guard")
    before = sorted(map(tuple, first.collect()), key=repr)
    assert before
    assert pipeline.gold_publish(spark, small, as_of=NO_VALID_ROW).count() == 0
    gold = layer_scan(spark, lake_path(spark, small, "gold", "vehicles"))
    assert sorted(map(tuple, gold.collect()), key=repr) == before
    after = pipeline.warehouse_export(spark, small, table="ev_guard", as_of=NO_VALID_ROW)
    assert sorted(map(tuple, after.collect()), key=repr) == before
    assert sorted(map(tuple, warehouse_table(spark, "ev_guard").collect()), key=repr) == before


def test_layered_refresh_reports_layers_and_is_repeatable(spark, small):
    a = [tuple(r) for r in pipeline.layered_refresh(spark, small, table="ev_refresh").collect()]
    b = [tuple(r) for r in pipeline.layered_refresh(spark, small, table="ev_refresh").collect()]
    assert a == b
    layers = dict(a)
    assert list(layers) == ["raw", "metadata", "payload", "vehicles", "approvals", "vehicles_clean", "export"]
    assert layers["raw"] == layers["metadata"] == layers["payload"] > 0
    assert layers["vehicles_clean"] == layers["export"] <= layers["vehicles"]
    empty = dict(tuple(r) for r in pipeline.layered_refresh(spark, small, as_of=NO_VALID_ROW, table="ev_refresh").collect())
    assert empty["vehicles_clean"] == 0 and empty["export"] == 0
    assert warehouse_table(spark, "ev_refresh").count() == layers["export"]


def test_strict_build_refusal_leaves_silver_unchanged(spark, data_root):
    import pytest
    tables = f"{data_root}/sf0.01"
    before = rows_of(pipeline.vehicle_silver_build(spark, tables).collect())
    with pytest.raises(ValueError, match="refused"):
        pipeline.strict_vehicle_silver_build(spark, tables)
    stored = layer_scan(spark, lake_path(spark, tables, "silver", "vehicles"))
    assert rows_of(stored.collect()) == before


def test_strict_build_accepts_a_clean_snapshot(spark, small):
    strict = rows_of(pipeline.strict_vehicle_silver_build(spark, small).collect())
    lenient = rows_of(pipeline.vehicle_silver_build(spark, small).collect())
    assert strict == lenient and strict


def test_gold_is_reconciled_while_another_run_replaces_it(spark, small, monkeypatch):
    compare = serving.bag_difference

    def after_another_run(left, right, columns):
        pipeline.gold_publish(spark, small)
        return compare(left, right, columns)

    monkeypatch.setattr(serving, "bag_difference", after_another_run)
    assert serving.gold_export_reconcile(spark, small, table="ev_replaced").first()["matched"]


def test_a_table_replaced_while_it_is_read_is_opened_again(spark, scratch):
    path, opened = f"{scratch}/t", []
    layer_overwrite(spark.range(3), path)

    def read():
        opened.append(layer_scan(spark, path))
        if len(opened) == 1:
            layer_overwrite(spark.range(5), path)
        return opened[-1]

    assert rows_now(read).count() == 5 and len(opened) == 2
