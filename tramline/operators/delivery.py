"""What became of polled reports: their change messages, and why a route went silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.operators.envelope import ok_changes
from tramline.operators.feed import feed_bodies
from tramline.operators.merge import top_per_key
from tramline.operators.ordered import with_previous
from tramline.spec import BUS_STATUS, TableSpec

SAME = ["id", "routeId", "secsSinceReport", "lat", "lon"]


def delivered_records(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Inserted records with the message that delivered each first."""
    rows = ok_changes(messages, spec, ("c", "r")).select(spec.record_key, "timestamp", "partition", "offset", "op", "event_time", *SAME)
    return top_per_key(rows, [spec.record_key], ["timestamp", "partition", "offset"], smallest=True)


def trace_deliveries(polled: DataFrame, records: DataFrame, within_s: int = 60) -> DataFrame:
    """Each polled report with the first record that it became within ``within_s`` seconds, if any.

    Both sides meet by time as well as by content, so a bus that reports the same position all day is no large group.
    """
    poll_s, event_s = F.unix_seconds(F.date_trunc("second", "polled_at")), F.unix_seconds("event_time")
    spans = F.explode(F.array(F.floor(poll_s / within_s), F.floor(poll_s / within_s) + 1)).alias("_span")
    asked = polled.select("response_id", "position", "polled_at", *SAME, spans)
    found = records.select(
        *[F.col(c).alias(f"_{c}") for c in SAME], F.floor(event_s / within_s).alias("_event_span"), "event_time", "record_id", "op", F.col("timestamp").alias("delivered_at")
    )
    same = F.col("_span") == F.col("_event_span")
    for c in SAME:
        same = same & (F.col(c) == F.col(f"_{c}"))
    near = F.col("event_time").between(F.date_trunc("second", "polled_at"), F.date_trunc("second", "polled_at") + F.make_dt_interval(secs=F.lit(within_s)))
    # Spark expects fewer bytes of parsed records than there are, and would broadcast them through the driver.
    pairs = asked.join(found.hint("merge"), same & near, "left")
    record = F.when(F.col("event_time").isNotNull(), F.struct("event_time", "record_id", "op", "delivered_at"))
    # The other columns of a polled report are equal in all its pairs.
    best = pairs.groupBy("response_id", "position", "polled_at", "id", "routeId").agg(F.min(record).alias("_r"))
    delay = F.floor((F.unix_micros("_r.delivered_at") - F.unix_micros("polled_at")) / 1000).cast("bigint")
    return best.select("response_id", "position", "polled_at", "id", "routeId", "_r.record_id", "_r.op", "_r.delivered_at", delay.alias("delay_ms"))


def route_silences(records: DataFrame, longer_than_s: int = 1800) -> DataFrame:
    """Times between two successive arrivals of a route that are more than ``longer_than_s`` seconds apart."""
    arrivals = records.select("routeId", "timestamp", "partition", "offset")
    d = with_previous(arrivals, ["routeId"], ["timestamp", "partition", "offset"], [], F.date_trunc("hour", "timestamp"))
    apart = F.unix_micros("timestamp") - F.unix_micros("prev.timestamp") > longer_than_s * 1_000_000
    return d.where(apart).select("routeId", F.col("prev.timestamp").alias("silence_start"), F.col("timestamp").alias("silence_end"))


def silence_causes(silences: DataFrame, responses: DataFrame, settle_s: int = 300) -> DataFrame:
    """Each silence with its polls and the stage of the chain that caused it.

    Polls up to ``settle_s`` seconds before a silence's end do not count, as they may have brought the report that ended it.  Silences and polls meet
    by route and hour.
    """
    df = feed_bodies(responses)
    ok = (F.col("http_status") == 200) & F.col("elements").isNotNull()
    polls = df.select("response_id", "route_id", "polled_at", ok.alias("ok"), F.when(ok, F.size("elements")).otherwise(0).alias("n")).dropDuplicates(["response_id"])
    polls = polls.select(F.col("route_id").alias("_route"), F.date_trunc("hour", "polled_at").alias("_at"), "polled_at", "ok", "n")
    hours = F.sequence(F.date_trunc("hour", "silence_start"), F.date_trunc("hour", "silence_end"), F.expr("INTERVAL 1 HOUR"))
    spans = silences.withColumn("_hour", F.explode(hours))
    inside = (F.col("polled_at") > F.col("silence_start")) & (F.col("polled_at") < F.col("silence_end") - F.make_dt_interval(secs=F.lit(settle_s)))
    met = spans.join(polls, (F.col("routeId") == F.col("_route")) & (F.col("_hour") == F.col("_at")) & inside, "left")
    found = met.groupBy("routeId", "silence_start", "silence_end").agg(
        F.count("polled_at").alias("polls"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("vehicles"), F.count(F.when(F.col("ok"), 1)).alias("_ok")
    )
    cause = F.when(F.col("polls") == 0, "not_polled").when(F.col("vehicles") > 0, "delivery").when(F.col("_ok") > 0, "no_buses").otherwise("feed_failure")
    return found.select("routeId", "silence_start", "silence_end", "polls", "vehicles", cause.alias("cause"))
