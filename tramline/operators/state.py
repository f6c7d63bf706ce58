"""Current state of the fleet derived from change messages.

``current_state`` is the table the streaming upsert keeps: one row per
(routeId, id) with the newest ok image.  It keeps the binlog position next to
the report columns, since later merges need it to break ties.  Readers that
want one row per bus rank across routes first (``latest_positions``), because
a bus that changed route leaves a stale row on its earlier route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.geo import haversine_m
from tramline.functions.text import squeeze_spaces
from tramline.operators.envelope import ok_changes
from tramline.operators.merge import first_per, latest_per, precombine_latest
from tramline.spec import BUS_STATUS, LOG_POSITION, TableSpec


def state_columns(spec: TableSpec = BUS_STATUS) -> list[str]:
    return [*spec.names, *LOG_POSITION]


def change_images(messages: DataFrame, spec: TableSpec = BUS_STATUS, ops: tuple[str, ...] = ("c", "r", "u")) -> DataFrame:
    """Ok images of the table's topic as state rows (report columns + position)."""
    return ok_changes(messages, spec, ops).select(*state_columns(spec))


def current_state(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """One row per state key: the newest ok image of creates, reads and updates."""
    return precombine_latest(change_images(messages, spec), spec)


def report_columns(df: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    return df.select(*spec.names)


def latest_positions(state: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """One row per bus id: its newest state row across routes."""
    return latest_per(state, "id", spec)


def inserted_reports(
    messages: DataFrame, spec: TableSpec = BUS_STATUS, extra: tuple[str, ...] = (), columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Inserted reports: ok creates and snapshot reads, each record once, with all columns or the given ones.

    Redeliveries and landed copies of a record are the same report; the copy
    at the smallest binlog position is kept, so the choice is deterministic.
    """
    rows = ok_changes(messages, spec, ("c", "r"), extra=extra)
    # What is not selected here would be shuffled, since the planner cannot take columns out of the row that is kept.
    rows = rows.select(*dict.fromkeys([spec.record_key, *(columns or spec.names), *LOG_POSITION, *extra]))
    return first_per(rows, [spec.record_key], list(LOG_POSITION))


DASHBOARD_COLUMNS = (
    ("directionId", "directionid"),
    ("event_time", "event_time"),
    ("heading", "heading"),
    ("id", "id"),
    ("kph", "kph"),
    ("lat", "Latitude"),
    ("leadingVehicleId", "leadingvehicleid"),
    ("lon", "Longitude"),
    ("predictable", "predictable"),
    ("record_id", "record_id"),
)


def position_projection(latest: DataFrame) -> DataFrame:
    """The dashboard's columns, spelled as the dashboard query spells them."""
    return latest.select(*[F.col(src).alias(dst) for src, dst in DASHBOARD_COLUMNS])


def row_limit(df: DataFrame, n: int, order: list) -> DataFrame:
    """Cap a dashboard result at ``n`` rows in a repeatable order (a top-n sort)."""
    return df.orderBy(*order).limit(n)


def live_dashboard(state: DataFrame, cap: int = 5000) -> DataFrame:
    latest = latest_positions(state)
    return row_limit(position_projection(latest), cap, [F.col("event_time").desc(), F.col("id").asc()])


def busiest_route(state: DataFrame) -> DataFrame:
    """One-row frame: the routeId with the most state rows, ties to the smallest."""
    counts = state.groupBy("routeId").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("routeId").asc()).limit(1).select("routeId")


def route_positions(state: DataFrame, route: DataFrame | int, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Buses now on one route: rank across routes first, then filter by route.

    ``route`` is a route id or a one-row frame holding it (broadcast: one row).
    """
    latest = latest_positions(state, spec)
    if isinstance(route, DataFrame):
        return latest.join(F.broadcast(route.select("routeId").limit(1)), "routeId").select(*spec.names)
    return latest.where(F.col("routeId") == F.lit(route)).select(*spec.names)


def direction_counts(latest: DataFrame) -> DataFrame:
    return latest.groupBy("routeId", "directionId").agg(
        F.count(F.lit(1)).alias("buses"),
        F.count(F.when(F.col("kph") > 0, 1)).alias("moving"),
        F.avg("kph").alias("avg_kph"),
    )


def catalog_positions(latest: DataFrame, routes: DataFrame) -> DataFrame:
    """Latest positions with their route's display title and kind.

    The route registry is a small dimension; the planner broadcasts it when
    its size statistics are below the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    r = routes.select(F.col("route_id").cast("int").alias("_rid"), squeeze_spaces("title").alias("route_title"), F.col("kind").alias("route_kind"))
    r = r.dropDuplicates(["_rid"])
    j = latest.join(r, latest["routeId"] == r["_rid"], "left")
    return j.select("id", "routeId", "route_title", "route_kind", "lat", "lon", "event_time")


def stale_vehicles(latest: DataFrame, max_age_s: int = 900) -> DataFrame:
    """Buses whose last fix is older than ``max_age_s`` at the end of the data."""
    now = latest.agg(F.max("event_time")).scalar()
    fix = F.col("event_time").cast("long") - F.coalesce(F.col("secsSinceReport"), F.lit(0)).cast("long")
    age = now.cast("long") - fix
    out = latest.select("id", "routeId", "event_time", "secsSinceReport", age.alias("age_s"))
    return out.where(F.col("age_s") > max_age_s)


def stale_route_rows(state: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """State rows of a bus older than its newest row on another route."""
    latest = latest_positions(state, spec).select(
        F.col("id").alias("_id"),
        F.col("routeId").alias("current_routeId"),
        F.col("event_time").alias("current_event_time"),
        F.col("record_id").alias("_crid"),
    )
    j = state.join(latest, state["id"] == latest["_id"])
    older = F.struct("event_time", "record_id") < F.struct(F.col("current_event_time").alias("event_time"), F.col("_crid").alias("record_id"))
    return j.where(older).select("routeId", "id", "record_id", "event_time", "current_routeId", "current_event_time")


def partition_inventory(state: DataFrame, column: str = "routeId") -> DataFrame:
    out = state.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return out.select(column, F.concat(F.lit(f"{column}="), F.col(column).cast("string")).alias("partition"), "rows")


def leader_distance(latest: DataFrame) -> DataFrame:
    """Distance and time gap from each following bus to its leader's latest position."""
    leaders = latest.select(
        F.col("id").alias("leader_id"),
        F.col("routeId").alias("leader_routeId"),
        F.col("lat").alias("_llat"),
        F.col("lon").alias("_llon"),
        F.col("event_time").alias("_lt"),
    )
    f = latest.where(F.col("leadingVehicleId").isNotNull() & (F.col("leadingVehicleId") != F.col("id")))
    j = f.join(leaders, f["leadingVehicleId"] == leaders["leader_id"])
    return j.select(
        "id",
        "routeId",
        "leader_id",
        "leader_routeId",
        haversine_m(F.col("lat"), F.col("lon"), F.col("_llat"), F.col("_llon")).alias("distance_m"),
        F.abs(F.col("event_time").cast("long") - F.col("_lt").cast("long")).alias("time_gap_s"),
    )


def log_state_reconcile(log: DataFrame, state: DataFrame) -> DataFrame:
    """Per route: buses in the report log against rows of the current state."""
    lp = log.where(F.col("routeId").isNotNull() & F.col("id").isNotNull()).select("routeId", "id").distinct().withColumn("_in_log", F.lit(True))
    sp = state.select("routeId", "id").distinct().withColumn("_in_state", F.lit(True))
    j = lp.join(sp, ["routeId", "id"], "full_outer")
    in_log, in_state = F.coalesce(F.col("_in_log"), F.lit(False)), F.coalesce(F.col("_in_state"), F.lit(False))
    return j.groupBy("routeId").agg(
        F.count(F.when(in_log, 1)).alias("log_buses"),
        F.count(F.when(in_state, 1)).alias("state_buses"),
        F.count(F.when(in_log & ~in_state, 1)).alias("missing_in_state"),
        F.count(F.when(in_state & ~in_log, 1)).alias("extra_in_state"),
    )
