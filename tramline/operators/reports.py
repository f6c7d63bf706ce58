"""Analytics over inserted vehicle reports: fleet size, speeds, quality, movement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramline.functions.geo import haversine_m
from tramline.operators.merge import top_per_key
from tramline.operators.ordered import running_count, with_previous
from tramline.session import checkpoint_root


def hour_of(c: str | Column) -> Column:
    return F.date_trunc("hour", F.col(c) if isinstance(c, str) else c)


def fleet_size_hourly(reports: DataFrame) -> DataFrame:
    return reports.groupBy(hour_of("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("id").alias("buses"),
        F.count_distinct("routeId").alias("routes"),
    )


def distinct_buses_route_hour(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buses per route and hour (mergeable sketch)."""
    return reports.groupBy("routeId", hour_of("event_time").alias("hour")).agg(
        F.approx_count_distinct("id", rsd).alias("approx_buses")
    )


def speed_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    moving = reports.where(F.col("kph") > 0)
    out = moving.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("moving_reports"),
        F.percentile_approx("kph", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("routeId", "moving_reports", F.col("_q")[0].cast("int").alias("p50_kph"), F.col("_q")[1].cast("int").alias("p90_kph"))


def position_jumps(reports: DataFrame, max_kph: float = 150.0) -> DataFrame:
    """Reports whose distance from the bus's previous report implies more than ``max_kph``."""
    # Only fixes at exactly (0, 0) are left out; undecodable ones stay in the order.
    fixes = reports.where(~F.coalesce((F.col("lat") == 0) & (F.col("lon") == 0), F.lit(False)))
    d = with_previous(fixes, ["id"], ["event_time", "record_id"], ["lat", "lon"], hour_of("event_time"))
    d = d.where(F.col("prev").isNotNull())
    seconds = F.col("event_time").cast("long") - F.col("prev.event_time").cast("long")
    dist = haversine_m(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon"))
    d = d.select(
        "id",
        "record_id",
        F.col("prev.record_id").alias("prev_record_id"),
        "event_time",
        dist.alias("distance_m"),
        seconds.alias("seconds"),
    )
    d = d.withColumn("implied_kph", F.col("distance_m") / F.col("seconds") * 3.6)
    return d.where((F.col("seconds") > 0) & (F.col("implied_kph") > max_kph))


def position_quality(reports: DataFrame, lat_range=(41.0, 43.0), lon_range=(-89.0, -87.0)) -> DataFrame:
    lat, lon = F.col("lat"), F.col("lon")
    inside = lat.between(lat_range[0], lat_range[1]) & lon.between(lon_range[0], lon_range[1])
    reason = (
        F.when(lat.isNull() | lon.isNull(), F.lit("undecodable"))
        .when((lat == 0) & (lon == 0), F.lit("zero_fix"))
        .when(~inside, F.lit("outside_area"))
    )
    out = reports.select("record_id", "id", "routeId", "lat", "lon", "event_time", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def route_changes(reports: DataFrame) -> DataFrame:
    """Each report on a different route than the bus's previous report."""
    d = with_previous(reports, ["id"], ["event_time", "record_id"], ["routeId"], hour_of("event_time"))
    d = d.where(F.col("prev").isNotNull() & ~F.col("prev.routeId").eqNullSafe(F.col("routeId")))
    return d.select(
        "id", "record_id", F.col("event_time").alias("changed_at"), F.col("prev.routeId").alias("from_routeId"), F.col("routeId").alias("to_routeId")
    )


def report_sessions(reports: DataFrame, gap_seconds: int = 20 * 60) -> DataFrame:
    """Activity sessions per bus: maximal runs with at most ``gap_seconds`` between reports."""
    d = with_previous(reports.select("id", "routeId", "event_time", "record_id"), ["id"], ["event_time", "record_id"], [], hour_of("event_time"))
    gap = F.col("event_time").cast("long") - F.col("prev.event_time").cast("long")
    starts = F.col("prev").isNull() | (gap > gap_seconds)
    d = running_count(d, ["id"], ["event_time", "record_id"], starts, hour_of("event_time"), "session_no")
    return d.groupBy("id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("routeId").alias("routes"),
    ).drop("session_no")


def occupancy_share(reports: DataFrame) -> DataFrame:
    """Occupancy status shares per route among reports that carry the status."""
    carried = reports.where(F.col("occupancyStatus").isNotNull())
    checkpoint_root(reports.sparkSession)
    counts = carried.groupBy("routeId", "occupancyStatus").agg(F.count(F.lit(1)).alias("reports")).checkpoint()
    totals = counts.groupBy("routeId").agg(F.sum("reports").alias("_total"))
    return counts.join(totals, "routeId").select(
        "routeId", "occupancyStatus", "reports", (F.col("reports") / F.col("_total")).cast("double").alias("share")
    )


def busiest(reports: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` buses by reports; a top-k report, so the limit is the feature."""
    # One row per bus, checkpointed so the total and the top list share it.
    checkpoint_root(reports.sparkSession)
    counts = reports.groupBy("id").agg(F.count(F.lit(1)).alias("reports")).checkpoint()
    total = counts.agg(F.sum("reports")).scalar()
    top = counts.orderBy(F.col("reports").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("reports").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "reports", (F.col("reports") / total).cast("double").alias("share")
    )



def _seconds_between(earlier: str, later: str) -> Column:
    return (F.unix_millis(later) - F.unix_millis(earlier)) / 1000


def headways(reports: DataFrame, pause_s: int = 20 * 60, break_s: int = 2 * 3600) -> DataFrame:
    """Service regularity per route, direction and day: headways between successive departures, and the mean wait of passengers who arrive evenly.

    A bus departs with its first report, and with each one on another route or direction or after more than ``pause_s`` seconds.  Headways above
    ``break_s`` seconds are breaks in service.
    """
    order = ["event_time", "record_id"]
    rows = reports.where("directionId is not null").select("id", "routeId", "directionId", *order)
    d = with_previous(rows, ["id"], order, ["routeId", "directionId"], hour_of("event_time"))
    moved = ~F.struct("routeId", "directionId").eqNullSafe(F.struct("prev.routeId", "prev.directionId"))
    departures = d.where(F.col("prev").isNull() | moved | (_seconds_between("prev.event_time", "event_time") > pause_s)).drop("prev")
    d = with_previous(departures, ["routeId", "directionId"], order, [], hour_of("event_time"))
    each = d.select("routeId", "directionId", F.to_date("event_time").alias("day"), _seconds_between("prev.event_time", "event_time").alias("_h")).where(F.col("_h") <= break_s)
    return each.groupBy("routeId", "directionId", "day").agg(
        F.count("*").alias("headways"),
        F.avg("_h").alias("avg_headway_s"),
        F.max("_h").alias("longest_headway_s"),
        (F.sum(F.col("_h") * F.col("_h")) / (2 * F.nullif(F.sum("_h"), F.lit(0.0)))).alias("avg_wait_s"),
    )


def playback_frames(reports: DataFrame, apart_s: int = 600) -> DataFrame:
    """Where each bus was at every full minute, in a straight line between fixes at most ``apart_s`` seconds apart."""
    fixed = F.timestamp_millis(F.unix_millis("event_time") - F.coalesce("secsSinceReport", F.lit(0)).cast("long") * 1000)
    located = reports.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    degrees = [F.col(c).cast("double").alias(c) for c in ("lat", "lon")]
    fixes = top_per_key(located.select("id", fixed.alias("fix"), "record_id", "routeId", *degrees), ["id", "fix"], ["record_id"])
    d = with_previous(fixes, ["id"], ["fix"], ["lat", "lon"], hour_of("fix"), name="next", following=True)
    start, stop = F.unix_millis("fix"), F.unix_millis("next.fix")
    # From the fix on, if it lies on a minute, and up to the next one, if that is near; the next fix's own minute is its own.
    first = F.ceil(start / 60_000)
    last = F.when(stop - start <= apart_s * 1000, F.ceil(stop / 60_000) - 1).otherwise(F.floor(start / 60_000))
    minutes = d.withColumn("_m", F.explode(F.when(first <= last, F.sequence(first * 60_000, last * 60_000, F.lit(60_000).cast("bigint")))))
    share = F.when(F.col("_m") > start, (F.col("_m") - start) / (stop - start)).otherwise(0.0)

    def between(c: str) -> Column:
        return F.when(F.col("_m") > start, F.col(c) + (F.col(f"next.{c}") - F.col(c)) * share).otherwise(F.col(c)).alias(c)

    return minutes.select(F.timestamp_millis("_m").alias("frame_time"), "id", "routeId", between("lat"), between("lon"))
