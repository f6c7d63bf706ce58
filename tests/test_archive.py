"""The topic archive: every place once with exact bytes, whatever stops or comes again."""

import datetime as dt
import os

import pytest

from tests import model
from tests.test_state import _land
from tramline.plans import streams
from tramline.spec import TOPIC_SCHEMA
from tramline.streaming import archive
from tramline.streaming.source import landed_topic_stream


def expected(data_dir):
    rows = {}
    for r in model.rows(data_dir, "change_topic"):
        sent = r["timestamp"].replace(tzinfo=None)
        rows[r["topic"], r["partition"], r["offset"]] = (r["key"], r["value"], r["topic"], r["partition"], r["offset"], sent, r["timestampType"], sent.date())
    return sorted(rows.values(), key=lambda r: r[2:5])


def found(df):
    rows = [(*[None if b is None else bytes(b) for b in r[:2]], *r[2:]) for r in df.select(*archive.ARCHIVE_SCHEMA.names).collect()]
    return sorted(rows, key=lambda r: r[2:5])


def test_archive_has_every_place_once(spark, data_dir):
    table = "tramline.archive_of_all"
    df = streams.topic_lake_archive(spark, data_dir, table)
    assert {f.name: f.dataType.simpleString() for f in df.schema}["day"] == "date" and df.schema["topic"].dataType.simpleString() == "string"
    want = expected(data_dir)
    assert found(df) == want
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == len({(r[2], r[7]) for r in want})


@pytest.mark.parametrize("stop", ["messages", "offset_ranges"])
def test_stops_and_a_second_query_archive_nothing_twice(spark, data_dir, scratch, monkeypatch, stop):
    landing = f"{scratch}/landing"
    _land(data_dir, landing, 3)

    def run(checkpoint):
        archive.start_archive(spark, landed_topic_stream(spark, landing, 1), f"{scratch}/archive", f"{scratch}/{checkpoint}").awaitTermination()

    # Stopped once the messages of a batch are in the archive, or once their ranges are, too.
    name = {"messages": "partitioned_write", "offset_ranges": "_mark"}[stop]
    real, calls = getattr(archive, name), []

    def failing(*args):
        calls.append(args)
        if len(calls) == {"messages": 2, "offset_ranges": 4}[stop]:
            raise InterruptedError
        real(*args)

    monkeypatch.setattr(archive, name, failing)
    with pytest.raises(Exception, match="InterruptedError"):
        run("checkpoint")
    run("checkpoint")
    table = spark.read.schema(archive.ARCHIVE_SCHEMA).parquet(f"{scratch}/archive/messages")
    assert found(table) == expected(data_dir)
    # A query with a new checkpoint starts over from the earliest message.
    run("other_checkpoint")
    assert found(spark.read.schema(archive.ARCHIVE_SCHEMA).parquet(f"{scratch}/archive/messages")) == expected(data_dir)


def test_topics_that_differ_in_case_stay_apart(spark, scratch):
    # Made-up messages in topics with names that are alike, or look like numbers; bytes that are no text; and a repeated row.
    sent = dt.datetime(2026, 3, 5, 23, 59, 59)
    rows = [(b"\xff", None, t, 0, o, sent, 0) for t in ("s.d.Stops", "s.d.stops", "007") for o in (1, 2, 40000)] + [(b"\xff", None, "007", 0, 1, sent, 0)]
    os.makedirs(f"{scratch}/landing")
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/a")
    stream = landed_topic_stream(spark, f"{scratch}/landing/a")
    archive.start_archive(spark, stream, f"{scratch}/archive", f"{scratch}/checkpoint", "tramline.archive_by_case").awaitTermination()
    got = found(spark.table("tramline.archive_by_case"))
    assert [(r[2], r[4]) for r in got] == [(t, o) for t in ("007", "s.d.Stops", "s.d.stops") for o in (1, 2, 40000)]
    assert {(r[0], r[1], r[5], r[7]) for r in got} == {(b"\xff", None, sent, sent.date())}


def test_offset_ranges(spark):
    places = spark.createDataFrame([("t", 0, o, None) for o in (5, 1, 2, 2, 3, 9, 32767, 32768, -1)], "topic string, partition int, offset bigint, day date")
    got = sorted((r["block"], r["first"], r["last"]) for r in archive.offset_ranges(places).collect())
    assert got == [(-1, -1, -1), (0, 1, 3), (0, 5, 5), (0, 9, 9), (0, 32767, 32767), (1, 32768, 32768)]
