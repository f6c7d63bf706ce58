"""The chain from feed polls to the live map, against reports picked one by one, whole and stopped between any two of its sinks."""

import os
import time

import pyarrow.parquet as pq
import pytest

from tramline.plans import source, streams
from tramline.sinks.table import read_state
from tramline.spec import FEED_SCHEMA
from tramline.streaming import live_map
from tramline.streaming.source import landed_stream

REQUIRED = ("id", "routeId", "secsSinceReport", "kph", "lat", "lon")


def accepted(spark, data_dir):
    for r in source.feed_response_parse(spark, data_dir).collect():
        if all(r[c] is not None for c in REQUIRED) and len(r["directionId"] or "") <= 40 and abs(r["lat"]) < 100 and abs(r["lon"]) < 100:
            yield r


def expected(spark, data_dir):
    best = {}
    for r in accepted(spark, data_dir):
        at = r["polled_at"].replace(microsecond=0)
        order = (at, r["response_id"], r["position"])
        if r["id"] not in best or order > best[r["id"]][0]:
            best[r["id"]] = (order, (r["directionId"], at, r["heading"], r["id"], r["kph"], r["lat"], r["leadingVehicleId"], r["lon"], r["predictable"]))
    return {row for _, row in best.values()}


def rows(df):
    got = df.collect()
    assert len({r["record_id"] for r in got}) == len({r["id"] for r in got}) == len(got)
    return {tuple(r)[:9] for r in got}


def test_live_map_shows_the_newest_accepted_reports(spark, data_dir):
    df = streams.feed_to_live_map(spark, data_dir, "tramline.live_of_all")
    assert df.columns == ["directionid", "event_time", "heading", "id", "kph", "Latitude", "leadingvehicleid", "Longitude", "predictable", "record_id"]
    assert rows(df) == expected(spark, data_dir)
    state = spark.table("tramline.live_of_all")
    assert spark.sql("SHOW PARTITIONS tramline.live_of_all").count() == state.select("routeId").distinct().count() > 0


@pytest.mark.parametrize("sink", [1, 2, 3, "upsert_batch", "partitioned_write"])
def test_a_stop_between_sinks_gives_the_uninterrupted_result(spark, sf001, scratch, monkeypatch, sink):
    polls = pq.read_table(f"{sf001}/feed_responses.parquet")
    os.makedirs(f"{scratch}/landing")
    # The later polls come first, and some polls come in both files.
    for i, part in enumerate((polls.slice(250), polls.slice(0, 300))):
        pq.write_table(part, f"{scratch}/landing/{i}.parquet")
        os.utime(f"{scratch}/landing/{i}.parquet", (time.time() - 100 + i, time.time() - 100 + i))

    def run():
        stream = landed_stream(spark, f"{scratch}/landing", FEED_SCHEMA, 1)
        live_map.start_live_map(spark, stream, f"{scratch}/chain", f"{scratch}/checkpoint").awaitTermination()

    name, nth = (sink, 2) if isinstance(sink, str) else ("_store", 3 + sink)
    real, calls = getattr(live_map, name), []

    def failing(*args, **options):
        calls.append(name)
        if len(calls) == nth:
            raise InterruptedError
        return real(*args, **options)

    monkeypatch.setattr(live_map, name, failing)
    with pytest.raises(Exception, match="InterruptedError"):
        run()
    run()
    assert rows(live_map.live_map(spark, f"{scratch}/chain")) == expected(spark, sf001)
    stored = spark.read.parquet(f"{scratch}/chain/reports")
    assert stored.count() == stored.select("record_id").distinct().count() == len(list(accepted(spark, sf001)))
    assert spark.read.parquet(f"{scratch}/chain/changes").count() == stored.count()
    refused = spark.read.parquet(f"{scratch}/chain/refused")
    assert refused.count() == refused.select("response_id", "position").distinct().count() > 0
    assert read_state(spark, f"{scratch}/chain/state").count() == stored.select("id", "routeId").distinct().count()
