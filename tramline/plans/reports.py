"""Jobs over inserted vehicle reports (creates and snapshot reads, each record once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.operators import delivery
from tramline.operators import reports as ops
from tramline.operators.feed import parse_responses
from tramline.operators.state import inserted_reports
from tramline.operators.tiles import tile_pyramid
from tramline.sources.tables import read_table, read_topic


def _reports(spark: SparkSession, data_dir: str, *columns: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return inserted_reports(read_topic(spark, data_dir), extra=extra, columns=columns)


def fleet_size_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buses and routes in service and reports received per hour."""
    return ops.fleet_size_hourly(_reports(spark, data_dir, "event_time", "id", "routeId"))


def distinct_vehicles_route_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buses per route and hour."""
    return ops.distinct_buses_route_hour(_reports(spark, data_dir, "routeId", "event_time", "id"))


def route_speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile speed of moving buses per route."""
    return ops.speed_quantiles(_reports(spark, data_dir, "routeId", "kph"))


def position_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose position implies an impossible speed since the previous one."""
    return ops.position_jumps(_reports(spark, data_dir, "id", "event_time", "lat", "lon"))


def position_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with zero, out-of-area or undecodable positions."""
    return ops.position_quality(_reports(spark, data_dir, "id", "routeId", "lat", "lon", "event_time"))


def vehicle_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each moment a bus starts reporting on a different route."""
    return ops.route_changes(_reports(spark, data_dir, "id", "routeId", "event_time"))


def occupancy_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy status shares per route, from reports that carry the later column."""
    return ops.occupancy_share(_reports(spark, data_dir, "routeId", extra=("occupancyStatus",)))


def vehicle_report_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per bus over all inserted reports, in one batch."""
    return ops.report_sessions(_reports(spark, data_dir, "id", "routeId", "event_time"))


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic density and speed per map tile at every zoom level."""
    return tile_pyramid(_reports(spark, data_dir, "id", "kph", "lat", "lon"))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headways between departures per route, direction and day, and the wait that they mean."""
    return ops.headways(_reports(spark, data_dir, "id", "routeId", "directionId", "event_time"))


def map_playback_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each bus was at every full minute."""
    return ops.playback_frames(_reports(spark, data_dir, "id", "routeId", "event_time", "secsSinceReport", "lat", "lon"))


def report_delivery_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled report with the change message that it became, and how long that took."""
    polled = parse_responses(read_table(spark, data_dir, "feed_responses"))
    return delivery.trace_deliveries(polled, delivery.delivered_records(read_topic(spark, data_dir)))


def route_silence_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long silences of each route on the live map, with the stage of the chain that caused them."""
    silences = delivery.route_silences(delivery.delivered_records(read_topic(spark, data_dir)))
    return delivery.silence_causes(silences, read_table(spark, data_dir, "feed_responses"))
