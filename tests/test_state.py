"""Current state, merges and the streaming upsert against the plain-Python model."""

import glob
import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import model
from tramline.operators.envelope import ok_changes
from tramline.operators.merge import keyed_merge, precombine_latest
from tramline.operators.state import state_columns
from tramline.plans import state, streams
from tramline.sinks.table import read_state, upsert_batch
from tramline.sources.tables import read_topic


def _state_rows(df):
    return sorted(tuple(r) for r in df.select(*model.FIELDS).collect())


def _model_rows(records):
    return sorted(model.report_tuple(r) for r in records)


def test_current_state_matches_model(spark, data_dir):
    got = _state_rows(state.current_state_table(spark, data_dir))
    assert got == _model_rows(model.current_state(data_dir).values())


def test_backfill_equals_batch_state_and_registers_table(spark, data_dir):
    got = streams.bus_state_backfill(spark, data_dir, table="tests.bus_state")
    assert _state_rows(got) == _model_rows(model.current_state(data_dir).values())
    parts = {r[0] for r in spark.sql("SHOW PARTITIONS tests.bus_state").collect()}
    routes = {f"routeId={k[0]}" for k in model.current_state(data_dir)}
    assert parts == routes


def test_live_dashboard_matches_model(spark, data_dir):
    rows = state.live_position_dashboard(spark, data_dir).collect()
    latest = model.latest_positions(model.current_state(data_dir))
    want = sorted(latest.values(), key=lambda r: (-r["event_time"].timestamp(), r["id"]))[:5000]
    assert [r.id for r in rows] == [r["id"] for r in want]
    assert rows[0].asDict().keys() == {"directionid", "event_time", "heading", "id", "kph", "Latitude", "leadingvehicleid", "Longitude", "predictable", "record_id"}


def _land(src_dir, folder, parts):
    """Split the topic rows into landing files, one per batch, in arrival order."""
    table = pq.read_table(f"{src_dir}/change_topic.parquet").sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/batch-{i}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
        paths.append(path)
    return paths


def test_stream_upsert_is_batch_invariant_across_restart(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    paths = _land(data_dir, landing, 3)
    hidden = f"{scratch}/held-back.parquet"
    os.rename(paths[2], hidden)
    run = f"{scratch}/run"
    streams.run_state_stream(spark, landing, run, "event_time", None, max_files=1)
    os.rename(hidden, paths[2])
    got = streams.run_state_stream(spark, landing, run, "event_time", None, max_files=1)
    assert _state_rows(got) == _model_rows(model.current_state(data_dir).values())
    assert len(glob.glob(f"{run}/table/_staging/query=*/batch=*")) == 3


def _arrival_model(data_dir, batches):
    """Each batch reduced by event order, then replacing stored rows of its keys."""
    state_rows = {}
    for batch in batches:
        best = {}
        for rec in batch:
            k = (rec["routeId"], rec["id"])
            if k not in best or model._order_key(rec) > model._order_key(best[k]):
                best[k] = rec
        state_rows.update(best)
    return state_rows


def test_arrival_upsert_matches_model(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    paths = _land(data_dir, landing, 3)
    got = streams.run_state_stream(spark, landing, f"{scratch}/run", "arrival", None, max_files=1)
    batches = []
    for p in paths:
        sub = f"{scratch}/one-{len(batches)}"
        os.makedirs(sub)
        os.link(p, f"{sub}/change_topic.parquet")
        batches.append(model.ok_images(sub))
    assert _state_rows(got) == _model_rows(_arrival_model(data_dir, batches).values())


def test_replaying_a_batch_leaves_table_unchanged(spark, data_dir, scratch):
    rows = ok_changes(read_topic(spark, data_dir)).select(*state_columns())
    path = f"{scratch}/table"
    upsert_batch(spark, rows.where(F.col("record_id") % 2 == 0), 0, path)
    upsert_batch(spark, rows.where(F.col("record_id") % 2 == 1), 1, path)
    before = _state_rows(read_state(spark, path))
    upsert_batch(spark, rows.where(F.col("record_id") % 2 == 1), 1, path)
    assert _state_rows(read_state(spark, path)) == before
    assert before == _model_rows(model.current_state(data_dir).values())


def test_keyed_merge_rules(spark):
    cols = "routeId int, id int, event_time timestamp, record_id bigint, server_id bigint, file string, pos bigint, row int, kph int"
    st = spark.createDataFrame([(1, 1, None, 5, 1, "f", 5, 0, 10), (1, 2, None, 6, 1, "f", 6, 0, 20)], cols)
    st = st.withColumn("event_time", F.lit("2026-03-10 10:00:00").cast("timestamp"))
    older = spark.createDataFrame([(1, 1, None, 3, 1, "f", 3, 0, 99), (2, 9, None, 4, 1, "f", 4, 0, 7)], cols)
    older = older.withColumn("event_time", F.lit("2026-03-10 09:00:00").cast("timestamp"))
    from tramline.spec import BUS_STATUS
    from dataclasses import replace

    spec = replace(BUS_STATUS, columns=tuple(c for c in BUS_STATUS.columns if c.name in ("routeId", "id", "event_time", "record_id", "kph")))
    arrival = {(r.routeId, r.id): r.kph for r in keyed_merge(st, older, spec, "arrival").collect()}
    assert arrival == {(1, 1): 99, (1, 2): 20, (2, 9): 7}
    newest = {(r.routeId, r.id): r.kph for r in keyed_merge(st, older, spec, "event_time").collect()}
    assert newest == {(1, 1): 10, (1, 2): 20, (2, 9): 7}
    assert precombine_latest(older.unionByName(older), spec).count() == 2


def test_keyed_state_merge_matches_model(spark, data_dir):
    import datetime as dt

    split = dt.datetime(2026, 3, 21, 11, 0, tzinfo=dt.timezone.utc)
    images = model.ok_images(data_dir)
    first = [r for r in images if r["_arrival"][0] < split]
    second = [r for r in images if r["_arrival"][0] >= split]
    want = _arrival_model(data_dir, [first, second])
    assert _state_rows(state.keyed_state_merge(spark, data_dir)) == _model_rows(want.values())


def test_state_as_of_matches_model(spark, data_dir, scratch):
    import datetime as dt

    cut = dt.datetime(2026, 3, 15, 12, 0, tzinfo=dt.timezone.utc)
    table = pq.read_table(f"{data_dir}/change_topic.parquet").to_pylist()
    kept = [r for r in table if r["timestamp"] <= cut]
    os.makedirs(f"{scratch}/cut")
    import pyarrow as pa

    pq.write_table(pa.Table.from_pylist(kept, schema=pq.read_schema(f"{data_dir}/change_topic.parquet")), f"{scratch}/cut/change_topic.parquet")
    want = model.current_state(f"{scratch}/cut")
    assert _state_rows(state.state_as_of_time(spark, data_dir)) == _model_rows(want.values())


@pytest.mark.parametrize("name", ["route_live_positions", "stale_route_rows", "route_direction_counts", "leader_follower_distance", "convoy_chains"])
def test_state_readers_run(spark, data_dir, name):
    df = getattr(state, name)(spark, data_dir)
    assert df.count() >= 0


def test_readers_on_the_stored_table_match_the_derived_state(spark, data_dir, scratch):
    run = f"{scratch}/run"
    streams.run_state_stream(spark, f"{data_dir}/change_topic.parquet", run, "event_time", None)
    for name in ("live_position_dashboard", "stale_route_rows", "route_direction_counts", "leader_follower_distance"):
        fn = getattr(state, name)
        stored = Counter(tuple(r) for r in fn(spark, data_dir, state_path=f"{run}/table").collect())
        derived = Counter(tuple(r) for r in fn(spark, data_dir).collect())
        assert stored == derived, name


def test_stream_registers_table_and_partitions(spark, data_dir):
    got = streams.bus_state_stream_upsert(spark, data_dir)
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {streams.STATE_TABLE}").collect()}
    assert parts == {f"routeId={k[0]}" for k in model.current_state(data_dir)}
    by_name = sorted(tuple(r) for r in spark.table(streams.STATE_TABLE).select(*model.FIELDS).collect())
    assert by_name == _state_rows(got)
