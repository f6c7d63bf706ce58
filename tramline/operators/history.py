"""Order-aware views over change images: versions, late arrivals and the mirror."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.codec import decode_wire
from tramline.operators.envelope import classify, log_position
from tramline.operators.merge import state_order, top_per_key
from tramline.operators.ordered import running_count, running_max_before, with_previous
from tramline.spec import BUS_STATUS, LOG_POSITION, TableSpec


def _hour(c: str):
    return F.date_trunc("hour", F.col(c))


def state_versions(images: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Every version of each state key with its validity interval (type-2 history).

    Images equal in the state order are one; consecutive images equal in all
    report columns merge into the earlier one.
    """
    keys = list(spec.state_key)
    order = state_order(spec)
    d = images.dropDuplicates([*keys, *order])
    values = [c for c in spec.names if c not in keys]
    d = d.withColumn("_vals", F.struct(*values))
    d = with_previous(d, keys, order, ["_vals"], _hour("event_time"))
    d = d.where(F.col("prev").isNull() | ~F.col("prev._vals").eqNullSafe(F.col("_vals"))).drop("prev")
    d = running_count(d, keys, order, F.lit(True), _hour("event_time"), "version")
    d = with_previous(d, keys, order, [], _hour("event_time"), name="next", following=True)
    return d.select(
        *spec.names,
        F.col("version").cast("int").alias("version"),
        F.col("event_time").alias("valid_from"),
        F.col("next.event_time").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def late_reports(changes: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Messages that arrive after a newer report of the same key has arrived.

    Arrival order is (timestamp, partition, offset).
    """
    keys = list(spec.state_key)
    d = changes.dropDuplicates(["topic", "partition", "offset"])
    arrival = ["timestamp", "partition", "offset"]
    newest = F.struct(F.col("event_time").alias("t"), F.col("record_id").alias("r"))
    d = running_max_before(d, keys, arrival, newest, _hour("timestamp"), "_prior")
    late = F.col("_prior") > F.struct(F.col("event_time").alias("t"), F.col("record_id").alias("r"))
    d = d.where(late)
    return d.select(
        "partition",
        "offset",
        "routeId",
        "id",
        "record_id",
        "event_time",
        F.col("_prior.t").alias("newest_event_time"),
        (F.col("_prior.t").cast("long") - F.col("event_time").cast("long")).alias("lateness_seconds"),
    )


def _millis(moment: dt.datetime) -> int:
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)


def mirror_changes(
    messages: DataFrame, spec: TableSpec = BUS_STATUS, since: dt.datetime | None = None, before: dt.datetime | None = None
) -> DataFrame:
    """Valid change messages of the table's topic keyed by record id, with their position.

    Malformed messages are ignored; deletes take the key from the before
    image.  Images missing required fields are kept: a mirror copies rows.
    ``since`` and ``before`` limit the changes by when the source made them.
    """
    df = classify(messages.where(F.col("topic") == spec.topic), spec)
    df = df.where(F.col("class").isin("ok", "delete", "missing_required") & F.col("op").isin("c", "r", "u", "d"))
    made = F.col("source.ts_ms")
    if since is not None:
        df = df.where(made >= _millis(since))
    if before is not None:
        df = df.where(made < _millis(before))
    rid = F.when(F.col("op") == "d", F.col("before")[spec.record_key]).otherwise(F.col("after")[spec.record_key])
    return df.select(
        rid.alias("_rid"),
        *log_position(),
        "op",
        *[decode_wire(c, F.col("after")[c.name]).alias(c.name) for c in spec.columns],
    )


def mirror_apply(changes: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Last change per record id by binlog position; records whose last change is a delete are gone."""
    last = top_per_key(changes, ["_rid"], list(LOG_POSITION))
    return last.where(F.col("op") != "d")


def mirror_table(messages: DataFrame, spec: TableSpec = BUS_STATUS, before: dt.datetime | None = None) -> DataFrame:
    """The source table from its changes, all of them or those made before a moment."""
    return mirror_apply(mirror_changes(messages, spec, before=before), spec).select(*spec.names)
