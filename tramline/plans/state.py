"""Jobs over the current-state table derived from the change topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators import state as st
from tramline.operators.graph import connected_components
from tramline.operators.history import late_reports, mirror_table, state_versions
from tramline.operators.merge import state_order, top_per_key
from tramline.operators.state import change_images, current_state, latest_positions, report_columns
from tramline.operators.envelope import ok_changes
from tramline.session import checkpoint_root
from tramline.sinks.table import read_state
from tramline.sources.tables import read_table, read_topic
from tramline.spec import BUS_STATUS


def _state(spark: SparkSession, data_dir: str, state_path: str | None = None, shared: bool = False) -> DataFrame:
    """The current state: read from the stored table when its path is given,
    else derived in one batch from the whole topic (the same rows).

    ``shared``: the caller uses the state in two branches (a self-join or a
    scalar subquery).  The state has one row per bus and route, so it is then
    checkpointed and the topic is parsed once rather than once per branch.
    """
    if state_path:
        return read_state(spark, state_path)
    state = current_state(read_topic(spark, data_dir))
    if shared:
        checkpoint_root(spark)
        state = state.checkpoint()
    return state


def _latest(spark: SparkSession, data_dir: str, state_path: str | None = None, shared: bool = False) -> DataFrame:
    return latest_positions(_state(spark, data_dir, state_path, shared))


def current_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state rows in one batch: newest ok image per (routeId, id)."""
    return report_columns(_state(spark, data_dir))


def live_position_dashboard(spark: SparkSession, data_dir: str, cap: int = 5000, state_path: str | None = None) -> DataFrame:
    """Data behind the live map: one current position per bus, dashboard columns, capped."""
    return st.live_dashboard(_state(spark, data_dir, state_path), cap)


def route_live_positions(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Live map of the route with the most state rows."""
    state = _state(spark, data_dir, state_path, shared=True)
    return st.route_positions(state, st.busiest_route(state))


def route_direction_counts(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Buses now on each route and direction, moving and average speed."""
    return st.direction_counts(_latest(spark, data_dir, state_path))


def route_catalog_positions(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Current positions with their route's display title and kind."""
    return st.catalog_positions(_latest(spark, data_dir, state_path), read_table(spark, data_dir, "routes"))


def stale_vehicle_report(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Buses whose last fix is older than 15 minutes at the end of the data."""
    return st.stale_vehicles(_latest(spark, data_dir, state_path, shared=True))


def stale_route_rows(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """State rows left on a bus's earlier route."""
    return st.stale_route_rows(_state(spark, data_dir, state_path, shared=True))


def leader_follower_distance(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Distance and time gap from each bus to its leading vehicle's latest position."""
    return st.leader_distance(_latest(spark, data_dir, state_path, shared=True))


def convoy_chains(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Convoy chains: connected components of leading-vehicle links between latest positions."""
    checkpoint_root(spark)
    latest = _latest(spark, data_dir, state_path).select("id", "leadingVehicleId").checkpoint()
    nodes = latest.select("id")
    edges = latest.join(nodes.select(F.col("id").alias("dst")), latest["leadingVehicleId"] == F.col("dst")).select(
        F.col("id").alias("src"), "dst"
    )
    labels = connected_components(nodes, edges.where(F.col("src") != F.col("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))
    out = labels.join(sizes, "component").where(F.col("chain_size") >= 2)
    return out.select("id", F.col("component").alias("chain_id"), "chain_size")


def log_state_reconcile(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Per route: buses in the report log against rows of the current state."""
    return st.log_state_reconcile(read_table(spark, data_dir, "report_log"), _state(spark, data_dir, state_path))


MERGE_SPLIT = dt.datetime(2026, 3, 21, 11, 0, tzinfo=dt.timezone.utc)


def keyed_state_merge(spark: SparkSession, data_dir: str, split: dt.datetime = MERGE_SPLIT) -> DataFrame:
    """Upsert the second batch into the state of the first with the arrival rule."""
    changes = ok_changes(read_topic(spark, data_dir))
    cols = st.state_columns()
    tagged = changes.select(*cols, (F.col("timestamp") >= F.lit(split)).alias("_second"))
    # Each batch reduced per key by event order, in one pass over the topic...
    reduced = top_per_key(tagged, ["_second", *BUS_STATUS.state_key], state_order())
    # ...then per key the second batch's row replaces the first batch's.
    merged = top_per_key(reduced, list(BUS_STATUS.state_key), ["_second"])
    return report_columns(merged)


AS_OF = dt.datetime(2026, 3, 15, 12, 0, tzinfo=dt.timezone.utc)


def state_as_of_time(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The current-state table as it stood at a moment of arrival."""
    topic = read_topic(spark, data_dir).where(F.col("timestamp") <= F.lit(as_of))
    return report_columns(current_state(topic))


def state_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each bus-and-route state with its validity interval."""
    return state_versions(change_images(read_topic(spark, data_dir)))


def late_report_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages arriving after a newer report of the same bus and route."""
    return late_reports(ok_changes(read_topic(spark, data_dir)))


def report_table_mirror_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source report table rebuilt from its change stream in one batch."""
    return mirror_table(read_topic(spark, data_dir), BUS_STATUS)
