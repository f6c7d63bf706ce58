"""Tables that grow with the input reach no join by way of a broadcast, however small Spark expects them to be."""

import datetime as dt

from pyspark.sql import functions as F

from tramline.operators.delivery import trace_deliveries
from tramline.operators.ordered import running_count, with_previous

AT = dt.datetime(2026, 3, 1, 12)
SAME = "id int, routeId int, secsSinceReport int, lat decimal(10,8), lon decimal(10,8)"


def joins(df):
    return [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]


def test_summaries_of_buckets_are_merged(spark):
    rows = spark.createDataFrame([(1, n) for n in range(20)], "k int, n int")
    bucket = F.floor(F.col("n") / 5)
    for df in (with_previous(rows, ["k"], ["n"], [], bucket), running_count(rows, ["k"], ["n"], F.lit(True), bucket, "c")):
        assert joins(df) and all("SortMergeJoin" in line for line in joins(df))
        assert df.count() == 20


def test_records_are_merged_with_polled_reports(spark):
    polled = spark.createDataFrame([(1, 1, AT, 7, 8, 9, None, None)], f"response_id long, position int, polled_at timestamp, {SAME}")
    records = spark.createDataFrame([], f"record_id long, timestamp timestamp, op string, event_time timestamp, {SAME}")
    df = trace_deliveries(polled, records)
    assert joins(df) and all("SortMergeJoin" in line for line in joins(df))
    assert [r["record_id"] for r in df.collect()] == [None]
