"""Streaming jobs stopped after two landing batches and restarted on the same checkpoint."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tests.test_state import _land
from tramline.operators.reports import report_sessions
from tramline.plans import state, streams
from tramline.sinks.schemas import ROUTE_ACTIVITY_SCHEMA, mirror_schema
from tramline.sinks.table import read_table_at, table_location
from tramline.streaming import jobs
from tramline.streaming.source import landed_topic_stream


def _two_then_three(spark, data_dir, scratch, start):
    """Run ``start(stream)`` over two batches, land the third, run again; return nothing."""
    landing = f"{scratch}/landing"
    paths = _land(data_dir, landing, 3)
    held = f"{scratch}/held-back.parquet"
    os.rename(paths[2], held)
    start(landed_topic_stream(spark, landing, 1)).awaitTermination()
    os.rename(held, paths[2])
    start(landed_topic_stream(spark, landing, 1)).awaitTermination()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_mirror_resumes(spark, data_dir, scratch):
    run = f"{scratch}/mirror"
    _two_then_three(spark, data_dir, scratch, lambda s: jobs.start_mirror(s, f"{run}/table", f"{run}/ck"))
    got = read_table_at(spark, f"{run}/table", mirror_schema()).where(F.col("op") != "d")
    want = state.report_table_mirror_batch(spark, data_dir)
    cols = want.columns
    assert _rows(got, cols) == _rows(want, cols)


def test_count_monitor_resumes(spark, data_dir, scratch):
    run = f"{scratch}/count"
    _two_then_three(spark, data_dir, scratch, lambda s: jobs.start_count_monitor(s, f"{run}/out", f"{run}/ck", trigger=jobs.AVAILABLE_NOW))
    counts = spark.read.parquet(f"{run}/out/counts")
    last = counts.agg(F.max("batch_id")).collect()[0][0]
    got = counts.where(F.col("batch_id") == last).collect()[0].reports
    assert got == streams.report_count_monitor(spark, data_dir).collect()[0].reports


def test_route_activity_resumes(spark, data_dir, scratch):
    run = f"{scratch}/activity"
    _two_then_three(spark, data_dir, scratch, lambda s: jobs.start_route_activity(s, f"{run}/table", f"{run}/ck"))
    got = jobs.route_activity_rollup(read_table_at(spark, f"{run}/table", ROUTE_ACTIVITY_SCHEMA))
    want = streams.route_activity_windows(spark, data_dir)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_report_store_resumes(spark, data_dir, scratch):
    run = f"{scratch}/store"
    _two_then_three(spark, data_dir, scratch, lambda s: jobs.start_report_store(s, f"{run}/reports", f"{run}/ck"))
    got = report_sessions(spark.read.parquet(f"{run}/reports").dropDuplicates(["record_id"]))
    want = streams.vehicle_report_sessions(spark, data_dir)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_jdbc_append_is_at_least_once(spark, data_dir, scratch):
    run = f"{scratch}/jdbc"
    url = "jdbc:derby:memory:restart_" + os.path.basename(scratch).replace("-", "_") + ";create=true"
    _two_then_three(spark, data_dir, scratch, lambda s: jobs.start_jdbc_append(s, url, "CHANGES", f"{run}/ck"))
    got = {(r[0], r[1]) for r in spark.read.jdbc(url, "CHANGES").select("partition", "offset").collect()}
    want = {(r.partition, r.offset) for r in streams.jdbc_mirror_stream(spark, data_dir).collect()}
    assert got == want


def test_replay_positions_are_recorded_once(spark, data_dir, scratch):
    run = f"{scratch}/replay"
    first = streams.topic_replay_from_position(spark, data_dir, run=run).count()
    positions = sorted(tuple(r) for r in spark.read.parquet(f"{run}/start_positions").collect())
    again = streams.topic_replay_from_position(spark, data_dir, run=run).count()
    assert again == first
    assert sorted(tuple(r) for r in spark.read.parquet(f"{run}/start_positions").collect()) == positions


def test_upserts_go_on_from_a_rebuilt_table(spark, data_dir, scratch):
    landing, table = f"{scratch}/landing", "tramline.rebuilt_state"
    paths = _land(data_dir, landing, 2)
    held = f"{scratch}/held-back.parquet"
    os.rename(paths[1], held)

    def run():
        stream = landed_topic_stream(spark, landing, 1)
        jobs.start_state_upsert(spark, stream, f"{scratch}/table", f"{scratch}/ck", f"{scratch}/bad", table=table).awaitTermination()

    run()
    want = _rows(streams.bus_state_backfill(spark, data_dir, table), ["record_id", "id", "routeId"])
    rebuilt = table_location(spark, table)
    os.rename(held, paths[1])
    run()
    assert table_location(spark, table) == rebuilt
    assert _rows(spark.table(table), ["record_id", "id", "routeId"]) == want


def test_count_is_emitted_at_its_interval(spark, sf001, scratch):
    """Files that land while the monitor runs are counted at the next interval, not at once."""
    landing = f"{scratch}/landing"
    paths = _land(sf001, landing, 4)
    held = [f"{scratch}/{i}.parquet" for i in range(4)]
    for path, away in zip(paths, held, strict=True):
        os.rename(path, away)
    query = jobs.start_count_monitor(landed_topic_stream(spark, landing, 1), f"{scratch}/out", f"{scratch}/ck", interval="3 seconds")
    try:
        for path, away in zip(paths, held, strict=True):
            os.rename(away, path)
        deadline = time.time() + 120
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 4):
            time.sleep(0.5)
        started = [dt.datetime.fromisoformat(p["timestamp"]) for p in query.recentProgress if p["numInputRows"]]
    finally:
        query.stop()
    assert len(started) == 4
    # The first batch starts at once, and the others an interval apart at least.
    assert all((b - a).total_seconds() > 2.5 for a, b in zip(started[1:], started[2:], strict=False))
    counts = spark.read.parquet(f"{scratch}/out/counts").orderBy("batch_id").collect()
    assert [r["batch_id"] for r in counts] == [0, 1, 2, 3]
    assert counts[-1]["reports"] == streams.report_count_monitor(spark, sf001).collect()[0].reports
    assert all(a["emitted_at"] < b["emitted_at"] for a, b in zip(counts, counts[1:], strict=False))
