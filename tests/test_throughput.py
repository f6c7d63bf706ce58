"""The throughput monitor emits each window after its allowance has passed and corrects it by later rows."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tramline.sinks.schemas import THROUGHPUT_SCHEMA
from tramline.sinks.table import read_table_at
from tramline.streaming import jobs
from tramline.streaming.source import landed_topic_stream

SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def _land(folder, name, minutes, start_offset, age):
    base = dt.datetime(2026, 3, 10, 10, 0, tzinfo=dt.timezone.utc)
    rows = [
        {"key": b"k", "value": None if i % 4 == 3 else b"xyz", "topic": "t", "partition": 0, "offset": start_offset + i,
         "timestamp": base + dt.timedelta(minutes=m), "timestampType": 0}
        for i, m in enumerate(minutes)
    ]
    path = f"{folder}/{name}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), path)
    os.utime(path, (time.time() - age, time.time() - age))


def _minutes(df):
    return sorted((r.window_start.minute, r.messages) for r in df.collect())


def test_windows_close_after_their_allowance_and_late_rows_correct_them(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(landing, "a", [0, 0.5, 1, 2, 20], 0, 100)
    out, ck = f"{scratch}/throughput", f"{scratch}/ck"
    jobs.start_throughput(landed_topic_stream(spark, landing, 1), out, ck).awaitTermination()
    # The newest row is of minute 20: windows that end by minute 10 are closed.
    assert _minutes(spark.read.parquet(f"{out}/windows")) == [(0, 2), (1, 1), (2, 1)]
    # Minutes 1 and 5 come after their allowance, minute 15 within it.
    _land(landing, "b", [1, 5, 15, 31], 5, 50)
    jobs.start_throughput(landed_topic_stream(spark, landing, 1), out, ck).awaitTermination()
    emitted = spark.read.parquet(f"{out}/windows")
    assert _minutes(emitted) == [(0, 2), (1, 1), (1, 1), (2, 1), (5, 1), (15, 1), (20, 1)]
    closed = [(0, 2), (1, 2), (2, 1), (5, 1), (15, 1), (20, 1)]
    assert _minutes(jobs.throughput_totals(emitted)) == closed
    every = read_table_at(spark, f"{out}/counts", THROUGHPUT_SCHEMA)
    assert _minutes(jobs.throughput_totals(every)) == [*closed, (31, 1)]
