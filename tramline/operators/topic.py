"""Operators over landed topic rows: audits, profiles, compaction and routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.functions.codec import decode_wire, millis_to_timestamp
from tramline.functions.text import utf8_text
from tramline.operators.envelope import classify, flatten_image, log_position, parse_envelopes
from tramline.operators.merge import first_per, top_per_key
from tramline.operators.sequence import consecutive_gaps
from tramline.spec import BUS_STATUS, LOG_POSITION, TableSpec


def quarantine(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Every message with its class: tombstone, malformed, delete, missing_required or ok."""
    return classify(messages, spec).select("topic", "partition", "offset", "class")


def after_image_flatten(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Every message's after image as wire-typed columns, one row per message."""
    df = parse_envelopes(messages, spec)
    return df.select("partition", "offset", *flatten_image(df, "after", spec))


def after_image_struct(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Every message's after image kept as one struct column."""
    return parse_envelopes(messages, spec).select("topic", "partition", "offset", "after")


def after_image_decode(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """After images of valid messages converted to table types."""
    df = parse_envelopes(messages, spec)
    df = df.where(F.col("utf8_ok") & F.col("has_payload") & F.col("after_json").isNotNull())
    return df.select("partition", "offset", *flatten_image(df, "after", spec, decoded=True))


def change_metadata(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Operation, origin, binlog position and capture delay of each valid change."""
    df = parse_envelopes(messages, spec).where(F.col("utf8_ok") & F.col("has_payload"))
    src = F.col("source")
    return df.select(
        "topic",
        "partition",
        "offset",
        "op",
        src["snapshot"].alias("snapshot"),
        src["db"].alias("db"),
        src["table"].alias("table_name"),
        src["server_id"].alias("server_id"),
        src["file"].alias("file"),
        src["pos"].alias("pos"),
        src["row"].alias("source_row"),
        F.when(F.col("after_json").isNull(), F.col("before.record_id")).otherwise(F.col("after.record_id")).alias("record_id"),
        F.col("before_json").isNotNull().alias("has_before"),
        F.col("after_json").isNotNull().alias("has_after"),
        millis_to_timestamp(src["ts_ms"]).alias("source_ts"),
        millis_to_timestamp(F.col("capture_ts_ms")).alias("capture_ts"),
        (F.col("capture_ts_ms") - src["ts_ms"]).alias("capture_delay_ms"),
    )


def compacted_view(messages: DataFrame) -> DataFrame:
    """What log compaction keeps: the last message per (topic, partition, key), tombstoned keys removed."""
    keyed = messages.where(F.col("key").isNotNull())
    last = top_per_key(keyed, ["topic", "partition", "key"], ["offset"])
    return last.where(F.col("value").isNotNull()).select(*messages.columns)


def route_changes(messages: DataFrame, databases: list[str], spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Changes of the included databases counted per derived topic ``server.db.table`` and op."""
    df = parse_envelopes(messages, spec).where(F.col("utf8_ok") & F.col("source").isNotNull())
    df = df.where(F.col("source.db").isin(*databases))
    derived = F.concat_ws(".", F.col("source.name"), F.col("source.db"), F.col("source.table"))
    return df.groupBy(derived.alias("derived_topic"), "op").agg(F.count(F.lit(1)).alias("messages"))


def source_changes(messages: DataFrame, spec: TableSpec = BUS_STATUS, ops: tuple[str, ...] = ("c", "u")) -> DataFrame:
    """Valid changes of the table's topic, each binlog position once, with capture delay."""
    df = parse_envelopes(messages.where(F.col("topic") == spec.topic), spec)
    df = df.where(F.col("utf8_ok") & F.col("has_payload") & F.col("op").isin(*ops))
    df = df.select(*log_position(), F.col("source.ts_ms").alias("source_ts_ms"), "capture_ts_ms")
    df = first_per(df, list(LOG_POSITION), ["source_ts_ms", "capture_ts_ms"])
    return df.withColumn("delay_ms", F.col("capture_ts_ms") - F.col("source_ts_ms"))


def capture_delay_hourly(changes: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", millis_to_timestamp(F.col("source_ts_ms")))
    return changes.where(F.col("source_ts_ms").isNotNull()).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.avg("delay_ms").alias("avg_delay_ms"),
    )


def capture_delay_daily_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50/p95/p99 of capture delay with a mergeable quantile sketch."""
    day = F.to_date(millis_to_timestamp(F.col("source_ts_ms")))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    out = changes.where(F.col("source_ts_ms").isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), q.alias("_q")
    )
    return out.select("day", "changes", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Groups of rows equal in (topic, key, value) bytes that have more than one row.

    Values are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per message instead of the whole envelope.
    """
    df = messages.where(F.col("value").isNotNull()).select(
        "topic", "key", F.sha2(F.col("value"), 256).alias("_digest"), "partition", "offset", "timestamp"
    )
    groups = df.groupBy("topic", "key", "_digest").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("partition", "offset").alias("distinct_offsets"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    record_id = F.get_json_object(utf8_text("key"), "$.payload.record_id").try_cast("bigint")
    return groups.where(F.col("deliveries") > 1).select(
        "topic", record_id.alias("record_id"), "deliveries", "distinct_offsets", "first_timestamp", "last_timestamp"
    )


def offset_gaps(messages: DataFrame, bucket_width: int | None = None) -> DataFrame:
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    return consecutive_gaps(messages, ["topic", "partition"], "offset", **kw)


def offset_bounds(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def size_profile(messages: DataFrame) -> DataFrame:
    """Messages, tombstones and byte volumes per topic and day, each offset once."""
    sizes = messages.select(
        "topic",
        "partition",
        "offset",
        F.to_date("timestamp").alias("day"),
        F.coalesce(F.length("key"), F.lit(0)).cast("bigint").alias("kb"),
        F.coalesce(F.length("value"), F.lit(0)).cast("bigint").alias("vb"),
        F.col("value").isNull().alias("tomb"),
    )
    once = top_per_key(sizes, ["topic", "partition", "offset"], ["day", "kb", "vb", "tomb"])
    return once.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("tomb"), 1)).alias("tombstones"),
        F.sum("kb").alias("key_bytes"),
        F.sum("vb").alias("value_bytes"),
        F.max("vb").alias("max_value_bytes"),
    )


def quarantine_daily(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    df = classify(messages, spec)
    return df.groupBy("topic", F.to_date("timestamp").alias("day"), "class").agg(F.count(F.lit(1)).alias("messages"))


def snapshot_completeness(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Per topic and source server: records read by the snapshot and its last marker."""
    df = parse_envelopes(messages, spec).where(
        F.col("utf8_ok") & F.col("has_payload") & (F.col("op") == "r") & F.col("after_json").isNotNull()
    )
    rid = F.col("after.record_id")
    is_last = F.col("source.snapshot") == "last"
    out = df.groupBy("topic", F.col("source.server_id").alias("server_id")).agg(
        F.count_distinct(rid).alias("snapshot_records"),
        F.min(rid).alias("min_record_id"),
        F.max(rid).alias("max_record_id"),
        F.count_distinct(F.when(is_last, rid)).alias("last_markers"),
        F.min(F.when(is_last, rid)).alias("last_record_id"),
    )
    complete = (F.col("last_markers") == 1) & F.coalesce(F.col("last_record_id") == F.col("max_record_id"), F.lit(False))
    return out.withColumn("complete", complete)


def field_changes(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """One row per update and report column whose wire value changed."""
    df = classify(messages.where(F.col("topic") == spec.topic), spec)
    df = df.where((F.col("class") == "ok") & (F.col("op") == "u"))
    df = df.select(*log_position(), "before", "after")
    df = first_per(df, list(LOG_POSITION), ["before", "after"])
    pairs = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col("before")[c.name].cast("string").alias("old_value"),
                F.col("after")[c.name].cast("string").alias("new_value"),
                F.col("before")[c.name].eqNullSafe(F.col("after")[c.name]).alias("same"),
            )
            for c in spec.columns
        ]
    )
    event_time = decode_wire(spec.column("event_time"), F.col("after")["event_time"])
    out = df.select(
        F.col("after.record_id").alias("record_id"), "file", "pos", event_time.alias("event_time"), F.inline(pairs)
    )
    return out.where(~F.col("same")).drop("same")


def deleted_reports(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Reports deleted at the source: last image and delete times, one row per record."""
    df = classify(messages.where(F.col("topic") == spec.topic), spec).where(F.col("class") == "delete")
    df = df.select(
        F.col("before.record_id").alias("_rid"),
        *log_position(),
        F.col("source.ts_ms").alias("source_ts_ms"),
        "capture_ts_ms",
        "before",
    )
    first = first_per(df, ["_rid"], list(LOG_POSITION))
    return first.select(
        *flatten_image(first, "before", spec, decoded=True),
        millis_to_timestamp(F.col("source_ts_ms")).alias("deleted_at"),
        millis_to_timestamp(F.col("capture_ts_ms")).alias("captured_at"),
    )


def replay_after_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows after recorded per-partition start offsets; partitions without one start at the beginning.

    ``positions`` has one row per topic partition, so it is broadcast.
    """
    joined = messages.join(F.broadcast(positions), ["topic", "partition"], "left")
    keep = F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))
    return joined.where(keep).select(*messages.columns)


def start_positions(messages: DataFrame, before: Column) -> DataFrame:
    """Greatest offset per topic partition among rows sent before a moment."""
    return messages.where(F.col("timestamp") < before).groupBy("topic", "partition").agg(F.max("offset").alias("start_offset"))
