"""Plan properties: JVM-side expressions only, pushed-down filters, partition pruning."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from tramline.operators.envelope import ok_changes
from tramline.operators.state import state_columns
from tramline.plans import reports, source, state, topic
from tramline.sinks.table import read_state, upsert_batch
from tramline.sources.tables import read_topic

BATCH_JOBS = [
    (name, fn)
    for mod in (topic, reports, state, source)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
    and name not in ("convoy_chains", "envelope_schema_infer", "log_change_capture", "feed_ingest_to_log")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", BATCH_JOBS, ids=[n for n, _ in BATCH_JOBS])
def test_no_python_evaluation(spark, sf001, name, fn):
    plan = _plan(fn(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = _plan(state.current_state_table(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,fleetcdc.transit.bus_status)]" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(topic.partition_offset_bounds(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_upsert_reads_and_rewrites_only_touched_partitions(spark, sf001, scratch):
    rows = ok_changes(read_topic(spark, sf001)).select(*state_columns())
    path = f"{scratch}/table"
    upsert_batch(spark, rows, 0, path)
    routes = sorted(r[0] for r in read_state(spark, path).select("routeId").distinct().collect())
    one = routes[0]
    before = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("routeId=")}
    touched = upsert_batch(spark, rows.where(F.col("routeId") == one), 1, path)
    assert touched == [one]
    after = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("routeId=")}
    assert {d for d in after if after[d] != before[d]} == {f"routeId={one}"}
    pruned = _plan(read_state(spark, path).where(F.col("routeId").isin([one])))
    assert "PartitionFilters: [isnotnull(routeId" in pruned


SINGLE_PARSE = [
    "route_live_positions", "stale_vehicle_report", "stale_route_rows", "leader_follower_distance",
    "keyed_state_merge", "live_position_dashboard", "late_report_detection", "state_history_versions",
]


@pytest.mark.parametrize("name", SINGLE_PARSE)
def test_topic_parsed_once_per_job(spark, sf001, name):
    df = getattr(state, name)(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df).split("+- == Initial Plan ==")[0]
    assert plan.count("from_json(StructField(payload") <= 1
