"""Incremental and streaming jobs equal their batch forms, whatever the batching, and a rerun
or restart changes nothing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.plans.history import (history_periods_of_all, latest_vehicle_state, vehicle_current_merge,
                                      vehicle_history_periods)
from chargeline.plans.notices import current_from_notices, landed_notices_of
from chargeline.plans.vehicles import all_silver_rows
from chargeline.sources.exports import read_change_notices
from chargeline.streaming.documents import SNAPSHOT_ARRIVAL_MONITOR_SQL, document_stream_ingest, snapshot_arrival_monitor
from chargeline.functions.cells import utc_date
from chargeline.streaming.notices import notice_daily_counts, notice_stream_apply, notice_stream_dedup
from oracle import assert_same, rows_of


def _bag(df):
    return rows_of(df.collect())


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """The sf0.01 tables rewritten by Spark as landing folders of several files each, ordered
    by arrival, so the streams see several micro-batches."""
    import tempfile
    src = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{src}/export_snapshots.parquet").write.parquet(f"{out}/export_snapshots.parquet")
    _land_in_order(spark.read.parquet(f"{src}/export_documents.parquet"), "received_at", 4,
                   f"{out}/export_documents.parquet")
    _land_in_order(spark.read.parquet(f"{src}/change_notices.parquet"), "emitted_at", 3,
                   f"{out}/change_notices.parquet")
    return out


def _land_in_order(df, ts, slices, path):
    """Append ``df`` in ``slices`` consecutive ranges of ``ts``, one write after the other, so
    the files land (and are streamed) in arrival order."""
    edges = [r[0] for r in df.select(F.percentile_approx(F.unix_micros(ts), [i / slices for i in range(1, slices)], 10000)
                                     ).collect()][0]
    lo = None
    for hi in [*edges, None]:
        part = df
        if lo is not None:
            part = part.where(F.unix_micros(ts) > lo)
        if hi is not None:
            part = part.where(F.unix_micros(ts) <= hi)
        part.coalesce(1).write.mode("append").parquet(path)
        lo = hi


def test_current_merge_in_batches_equals_latest_state(spark, small):
    first = vehicle_current_merge(spark, small, limit=5)
    assert first.count() > 0
    merged = vehicle_current_merge(spark, small)
    assert _bag(merged) == _bag(latest_vehicle_state(spark, small))
    assert _bag(vehicle_current_merge(spark, small)) == _bag(merged)


def test_periods_incremental_equals_batch(spark, small):
    vehicle_history_periods(spark, small, limit=3)
    inc = vehicle_history_periods(spark, small)
    assert _bag(inc) == _bag(history_periods_of_all(spark, small))


def test_document_stream_equals_batch_and_survives_rerun(spark, landing):
    streamed = document_stream_ingest(spark, landing, max_files_per_trigger=1)
    expected = _bag(all_silver_rows(spark, landing))
    assert _bag(streamed) == expected
    assert _bag(document_stream_ingest(spark, landing, max_files_per_trigger=1)) == expected


def test_notice_streams_equal_batch(spark, landing):
    landed = notice_stream_dedup(spark, landing, max_files_per_trigger=1)
    assert _bag(landed) == _bag(landed_notices_of(read_change_notices(spark, landing)))
    applied = notice_stream_apply(spark, landing, max_files_per_trigger=1)
    assert _bag(applied) == _bag(current_from_notices(spark, landing))
    counts = notice_daily_counts(spark, landing, max_files_per_trigger=1)
    expected = (landed_notices_of(read_change_notices(spark, landing))
                .groupBy(utc_date(F.col("effective_at")).alias("effective_date"), "op")
                .agg(F.count(F.lit(1)).alias("notices")))
    assert _bag(counts) == _bag(expected)
    assert _bag(notice_stream_apply(spark, landing, max_files_per_trigger=1)) == _bag(applied)


def test_arrival_monitor_matches_reference(spark, landing, data_root):
    got = snapshot_arrival_monitor(spark, landing, max_files_per_trigger=1)
    assert_same(got, SNAPSHOT_ARRIVAL_MONITOR_SQL, f"{data_root}/sf0.01")


def test_reprocessing_a_snapshot_replaces_only_its_partition(spark, small):
    import glob
    import os
    from chargeline.plans.archive import silver_all_snapshots
    from chargeline.session import lake_path
    full = silver_all_snapshots(spark, small)
    expected = _bag(full)
    root = lake_path(spark, small, "silver", "vehicles_by_snapshot")
    some = full.select("snapshot_id").where("snapshot_id IS NOT NULL").first().snapshot_id
    others_before = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/*/*/*.parquet")
                     if f"snapshot_id={some}/" not in f}
    again = silver_all_snapshots(spark, small, snapshot_ids=[some])
    assert _bag(again) == expected
    others_after = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/*/*/*.parquet")
                    if f"snapshot_id={some}/" not in f}
    assert others_after == others_before


def _failing_once(monkeypatch, target, name, after_calls):
    """Make ``target.name`` raise once, on call number ``after_calls`` + 1 (a simulated stop)."""
    original = getattr(target, name)
    calls = {"n": 0}

    def wrapper(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == after_calls + 1:
            raise RuntimeError("simulated stop")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def test_document_stream_restart_after_stop(spark, landing, monkeypatch, data_root):
    import shutil
    import tempfile

    # A fresh copy of the landing folder, so this stream starts from nothing.
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("export_snapshots", "export_documents"):
        shutil.copytree(f"{landing}/{t}.parquet", f"{src}/{t}.parquet")
    import chargeline.streaming.documents as docs_mod
    # Stop after the second batch has written its rows but before it has written its paths.
    _failing_once(monkeypatch, docs_mod, "write_batch", after_calls=3)
    with pytest.raises(Exception):
        docs_mod.document_stream_ingest(spark, src, max_files_per_trigger=1)
    monkeypatch.undo()
    restarted = docs_mod.document_stream_ingest(spark, src, max_files_per_trigger=1)
    assert _bag(restarted) == _bag(all_silver_rows(spark, src))


def test_notice_apply_restart_after_stop(spark, landing, monkeypatch):
    import shutil
    import tempfile

    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copytree(f"{landing}/change_notices.parquet", f"{src}/change_notices.parquet")
    import chargeline.streaming.notices as notices_mod
    _failing_once(monkeypatch, notices_mod, "write_batch", after_calls=1)
    with pytest.raises(Exception):
        notices_mod.notice_stream_apply(spark, src, max_files_per_trigger=1)
    monkeypatch.undo()
    restarted = notices_mod.notice_stream_apply(spark, src, max_files_per_trigger=1)
    assert _bag(restarted) == _bag(current_from_notices(spark, src))


def test_notices_landing_out_of_order_are_all_kept(spark, odd):
    """The feed lands in the order of its rows, not of emission, one file per batch."""
    import tempfile

    import pyarrow.parquet as pq

    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{odd}/export_snapshots.parquet").write.parquet(f"{src}/export_snapshots.parquet")
    table = pq.read_table(f"{odd}/change_notices.parquet")
    import os
    os.mkdir(f"{src}/change_notices.parquet")
    step = -(-len(table) // 4)
    for i, start in enumerate(reversed(range(0, len(table), step))):
        path = f"{src}/change_notices.parquet/part-{i}.parquet"
        pq.write_table(table.slice(start, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    expected = _bag(landed_notices_of(read_change_notices(spark, src)))
    for _ in range(2):  # the second run starts from the stored progress
        assert _bag(notice_stream_dedup(spark, src, max_files_per_trigger=1)) == expected
        assert _bag(notice_stream_apply(spark, src, max_files_per_trigger=1)) == _bag(current_from_notices(spark, src))
        assert sum(r.notices for r in notice_daily_counts(spark, src).collect()) == len(expected)


def test_streams_of_one_feed_run_side_by_side(spark, odd, scratch):
    """All five streams start at once on a feed that none has read, and give what they give in turn."""
    from concurrent.futures import ThreadPoolExecutor

    for name in ("export_snapshots", "export_documents", "change_notices"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    jobs = [notice_stream_dedup, notice_daily_counts, notice_stream_apply, document_stream_ingest, snapshot_arrival_monitor]
    with ThreadPoolExecutor(len(jobs)) as pool:
        together = list(pool.map(lambda job: _bag(job(spark, scratch)), jobs))
    assert together[0] == _bag(landed_notices_of(read_change_notices(spark, scratch)))
    assert together == [_bag(job(spark, scratch)) for job in jobs]


def test_lookup_reads_only_the_folders_it_asks_for(spark, scratch):
    from chargeline.sources.batches import read_values, write_batch

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.StringType())])
    for batch in range(3):
        write_batch(spark.createDataFrame([(batch, "a"), (batch, f"only-{batch}"), (batch, None)], schema), scratch, batch, ("day",))
    found = read_values(spark, scratch, schema, "day", ["only-1", None, "absent"])
    assert _bag(found.select("id", "batch")) == _bag(spark.createDataFrame([(1, 1), (0, 0), (1, 1), (2, 2)], "id long, batch long"))
    assert all("day=only-1" in f or "__HIVE" in f for f in found.inputFiles())


def test_batches_are_folded_once(spark, scratch):
    from chargeline.sources.batches import folded_batches, write_batch

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    read = []

    def fold(rows):
        read.append(rows.inputFiles())
        return rows.groupBy("k").agg(F.sum("n").cast("long").alias("n"))

    root = f"{scratch}/sums"
    assert folded_batches(spark, root, schema, fold).count() == 0
    write_batch(spark.createDataFrame([("a", 1), ("b", 2)], schema), root, 0)
    write_batch(spark.createDataFrame([("a", 3)], schema), root, 1)
    assert {tuple(r) for r in folded_batches(spark, root, schema, fold).collect()} == {("a", 4), ("b", 2)}
    write_batch(spark.createDataFrame([("b", 5)], schema), root, 2)
    assert {tuple(r) for r in folded_batches(spark, root, schema, fold).collect()} == {("a", 4), ("b", 7)}
    assert not any("batch=0" in f or "batch=1" in f for f in read[-1])
