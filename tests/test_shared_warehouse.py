"""Jobs that store layers run on a cluster with Spark's default warehouse folder, if its machines share it."""

import pytest

from chargeline.plans import archive, history, periods, pipeline, release, serving
from chargeline.streaming import documents, notices
from clusters import assert_runs_on_cluster

JOBS = [
    (release.anonymous_vehicle_release, None),
    (pipeline.bronze_ingest, pipeline.BRONZE_INGEST_SQL),
    (pipeline.approvals_silver_build, pipeline.APPROVALS_SILVER_BUILD_SQL),
    (periods.distinct_vehicles_any_period, None),
    (pipeline.cast_reject_rows, pipeline.CAST_REJECT_ROWS_SQL),
    (serving.dashboard_panels, None),
    (documents.document_stream_ingest, documents.DOCUMENT_STREAM_INGEST_SQL),
    (archive.gold_by_snapshot, archive.GOLD_BY_SNAPSHOT_SQL),
    (serving.gold_export_reconcile, serving.GOLD_EXPORT_RECONCILE_SQL),
    (pipeline.layer_schema_merge, pipeline.LAYER_SCHEMA_MERGE_SQL),
    (pipeline.gold_publish, pipeline.GOLD_PUBLISH_SQL),
    (notices.notice_bursts, notices.NOTICE_BURSTS_SQL),
    (notices.notice_daily_counts, notices.NOTICE_DAILY_COUNTS_SQL),
    (pipeline.layered_refresh, pipeline.LAYERED_REFRESH_SQL),
    (notices.notice_stream_apply, notices.NOTICE_STREAM_APPLY_SQL),
    (notices.notice_stream_dedup, notices.NOTICE_STREAM_DEDUP_SQL),
    (pipeline.rule_violation_rows, pipeline.RULE_VIOLATION_ROWS_SQL),
    (archive.silver_all_snapshots, archive.SILVER_ALL_SNAPSHOTS_SQL),
    (documents.snapshot_arrival_monitor, documents.SNAPSHOT_ARRIVAL_MONITOR_SQL),
    (history.vehicle_current_merge, history.VEHICLE_CURRENT_MERGE_SQL),
    (history.vehicle_history_periods, history.VEHICLE_HISTORY_PERIODS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_runs_with_the_default_warehouse(spark, small, monkeypatch, tmp_path, job, sql):
    assert_runs_on_cluster(spark, monkeypatch, tmp_path, job, small, sql)
