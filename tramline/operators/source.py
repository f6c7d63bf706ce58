"""The source side: report log rules, dumps, change capture and envelope encoding."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.functions.codec import encode_wire
from tramline.operators.ordered import sequence_numbers
from tramline.operators.sequence import consecutive_gaps
from tramline.spec import BUS_STATUS, SOURCE_SCHEMA, TableSpec


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("reports"))


def record_id_gaps(log: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    gaps = consecutive_gaps(log, [], spec.record_key)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def constraint_rules(spec: TableSpec = BUS_STATUS) -> list[tuple[str, Column]]:
    """(name, broken-when) for the source table's rules, in reporting order."""
    rules = [(f"not_null_{c.name}", F.col(c.name).isNull()) for c in spec.columns if not c.nullable and c.name != spec.record_key]
    for c in spec.columns:
        if c.max_length is not None:
            rules.append((f"{c.name}_length", F.char_length(c.name) > c.max_length))
    for c in spec.columns:
        if hasattr(c.table_type, "precision") and hasattr(c.table_type, "scale"):
            limit = 10 ** (c.table_type.precision - c.table_type.scale)
            rules.append((f"{c.name}_range", F.abs(F.col(c.name)) >= limit))
    return rules


def constraint_check(log: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Rows that break the table's rules, with the names of every rule broken.

    Primary-key uniqueness counts the rows per record id with a partial
    aggregation and joins the counts back; a record id copied very many
    times is then a skewed join key, which AQE splits, rather than a window
    partition that one task must hold.
    """
    key = spec.record_key
    rules = constraint_rules(spec)
    copies = log.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_copies"))
    rows = log.join(copies, F.col(key).eqNullSafe(F.col("_key")), "left").select(*spec.names, "_copies")
    rules.append((f"{key}_unique", F.col("_copies") > 1))
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    out = rows.select(*spec.names, names.alias("violations"))
    return out.where(F.size("violations") > 0)


def direction_status(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Direction tags checked against the route registry and the route they are reported on."""
    rows = log.where(F.col("routeId").isNotNull() & F.col("directionId").isNotNull()).distinct()
    reg = routes.select(F.col("route_id").alias("_rid"), F.col("directions.tag").alias("_tags")).dropDuplicates(["_rid"])
    j = rows.join(reg, rows["routeId"] == reg["_rid"], "left")
    prefix = F.substring_index(F.col("directionId"), "_", 1)
    status = (
        F.when(F.col("_rid").isNull(), F.lit("unknown_route"))
        .when(prefix != F.col("routeId").cast("string"), F.lit("route_mismatch"))
        .when(~F.coalesce(F.array_contains("_tags", F.col("directionId")), F.lit(False)), F.lit("unlisted"))
        .otherwise(F.lit("ok"))
    )
    return j.groupBy("routeId", status.alias("status")).agg(F.count(F.lit(1)).alias("reports"))


def image_struct(prefix: str | None, spec: TableSpec = BUS_STATUS) -> Column:
    cols = [F.col(f"{prefix}{c.name}" if prefix else c.name).cast(c.table_type).alias(c.name) for c in spec.columns]
    return F.struct(*cols)


def snapshot_diff(old: DataFrame, new: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Net changes from ``old`` to ``new`` on the record key: c, u and d with both images."""
    key = spec.record_key
    o = old.select(F.col(key).alias("_k"), image_struct(None, spec).alias("before"))
    n = new.select(F.col(key).alias("_k"), image_struct(None, spec).alias("after"))
    j = o.join(n, "_k", "full_outer")
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u"))
    )
    out = j.select(F.col("_k").alias(key), op.alias("op"), "before", "after")
    return out.where(F.col("op").isNotNull())


def snapshot_reads(dumps: DataFrame, dump_col: str = "export_id", spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Each dump read as snapshot changes; the row with the greatest key is marked ``last``.

    The per-dump maximum has one row per dump and is broadcast.
    """
    key = spec.record_key
    last = dumps.groupBy(dump_col).agg(F.max(key).alias("_last"))
    j = dumps.join(F.broadcast(last), dump_col)
    snap = F.when(F.col(key) == F.col("_last"), F.lit("last")).otherwise(F.lit("true"))
    return j.select(dump_col, F.lit("r").alias("op"), snap.alias("snapshot"), *[F.col(c.name).cast(c.table_type).alias(c.name) for c in spec.columns])


def connector_schema(spec: TableSpec = BUS_STATUS) -> dict:
    """The schema a capture connector embeds in each envelope of this table.

    The logical type names (the decimal and timestamp names, the source
    block's name) are the connector's own wire-format constants.
    """

    def field(c):
        f = {"type": c.connector_type, "optional": c.nullable, "field": c.name}
        if c.wire == "decimal":
            f.update({"name": "org.apache.kafka.connect.data.Decimal", "version": 1,
                      "parameters": {"scale": str(c.table_type.scale), "connect.decimal.precision": str(c.table_type.precision)}})
        if c.wire == "timestamp":
            f.update({"name": "io.debezium.time.Timestamp", "version": 1})
        return f

    row = [field(c) for c in spec.columns]
    value_name = f"{spec.topic}.Value"
    src_types = {"LongType": "int64", "IntegerType": "int32", "StringType": "string"}
    source = [{"type": src_types[type(f.dataType).__name__], "optional": True, "field": f.name} for f in SOURCE_SCHEMA.fields]
    return {
        "type": "struct",
        "fields": [
            {"type": "struct", "fields": row, "optional": True, "name": value_name, "field": "before"},
            {"type": "struct", "fields": row, "optional": True, "name": value_name, "field": "after"},
            {"type": "struct", "fields": source, "optional": False, "name": "io.debezium.connector.mysql.Source", "field": "source"},
            {"type": "string", "optional": False, "field": "op"},
            {"type": "int64", "optional": True, "field": "ts_ms"},
        ],
        "optional": False,
        "name": f"{spec.topic}.Envelope",
    }


def key_schema(spec: TableSpec = BUS_STATUS) -> dict:
    c = spec.column(spec.record_key)
    return {"type": "struct", "fields": [{"type": c.connector_type, "optional": False, "field": c.name}], "optional": False, "name": f"{spec.topic}.Key"}


def wire_image(image: Column, spec: TableSpec = BUS_STATUS) -> Column:
    """Table-typed image struct -> wire-typed struct (null stays null)."""
    return F.when(image.isNotNull(), F.struct(*[encode_wire(c, image[c.name]).alias(c.name) for c in spec.columns]))


def envelope_text(before: Column, after: Column, op: Column, source: Column, ts_ms: Column, spec: TableSpec = BUS_STATUS) -> Column:
    """JSON change envelope with the embedded schema; nulls are written as JSON null."""
    payload = F.struct(wire_image(before, spec).alias("before"), wire_image(after, spec).alias("after"), source.alias("source"), op.alias("op"), ts_ms.alias("ts_ms"))
    payload_json = F.to_json(payload, {"ignoreNullFields": "false"})
    schema_json = json.dumps(connector_schema(spec), separators=(",", ":"))
    return F.concat(F.lit('{"schema":' + schema_json + ',"payload":'), payload_json, F.lit("}"))


def key_text(record_key: Column, spec: TableSpec = BUS_STATUS) -> Column:
    schema_json = json.dumps(key_schema(spec), separators=(",", ":"))
    payload = F.to_json(F.struct(record_key.alias(spec.record_key)))
    return F.concat(F.lit('{"schema":' + schema_json + ',"payload":'), payload, F.lit("}"))


def source_struct(spec: TableSpec, ts_ms: Column, snapshot: Column) -> Column:
    """Origin block of an envelope; binlog coordinates are unknown for rebuilt changes."""
    values = {
        "version": F.lit(None), "connector": F.lit("mysql"), "name": F.lit(spec.server), "ts_ms": ts_ms,
        "snapshot": snapshot, "db": F.lit(spec.database), "table": F.lit(spec.name),
    }
    return F.struct(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields])


def encode_creates(rows: DataFrame, spec: TableSpec = BUS_STATUS, captured_at: str = "exported_at") -> DataFrame:
    """Each row published as a create envelope with its key text."""
    after = image_struct(None, spec)
    ts = F.unix_millis(F.col(captured_at))
    src = source_struct(spec, F.unix_millis(F.col("event_time")), F.lit("false"))
    value = envelope_text(F.lit(None).cast(spec.table_schema()), after, F.lit("c"), src, ts, spec)
    return rows.select(
        F.lit(spec.topic).alias("topic"), "export_id", F.col(spec.record_key).cast("bigint").alias(spec.record_key),
        key_text(F.col(spec.record_key), spec).alias("key"), value.alias("value"),
    )


def capture_two_dumps(dumps: DataFrame, spec: TableSpec = BUS_STATUS, first: int = 1, second: int = 2) -> DataFrame:
    """Changes a capture connector would publish: a snapshot of the first dump, then the net changes.

    Returns the record id, op, both images, what the origin block needs, and
    ``_seq`` (phase, record id, tombstone-after-delete), the order in which
    the messages are published.  A tombstone has only a record id.
    """
    key = spec.record_key
    d1 = dumps.where(F.col("export_id") == first)
    d2 = dumps.where(F.col("export_id") == second)
    snap = snapshot_reads(d1, spec=spec).drop("export_id")
    reads = snap.select(
        F.col(key), F.lit("r").alias("op"), F.lit(None).cast(spec.table_schema()).alias("before"), image_struct(None, spec).alias("after"),
        F.col("snapshot"), F.lit(0).alias("_phase"), F.lit(0).alias("_sub"),
        F.unix_millis(F.col("event_time")).alias("_ts"),
    )
    diff = snapshot_diff(d1, d2, spec)
    changes = diff.select(
        F.col(key), "op", "before", "after", F.lit("false").alias("snapshot"), F.lit(1).alias("_phase"), F.lit(0).alias("_sub"),
        F.unix_millis(F.coalesce(F.col("after.event_time"), F.col("before.event_time"))).alias("_ts"),
    )
    none = F.lit(None)
    image = none.cast(spec.table_schema())
    tombstones = diff.where(F.col("op") == "d").select(
        F.col(key), none.cast("string").alias("op"), image.alias("before"), image.alias("after"), none.cast("string").alias("snapshot"),
        F.lit(1).alias("_phase"), F.lit(1).alias("_sub"), none.cast("bigint").alias("_ts"),
    )
    out = reads.unionByName(changes).unionByName(tombstones)
    return out.select(F.col(key).cast("bigint").alias(key), "op", "before", "after", "snapshot", "_ts", F.struct("_phase", F.col(key).alias("_k"), "_sub").alias("_seq"))


def to_topic_rows(changes: DataFrame, partitions: int, sent_at: Column, bucket_width: int = 1 << 14, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Lay captured changes out as topic rows: partition by key hash, consecutive offsets in publish order.

    Envelopes repeat their schema and are far longer than the images, so they
    are written only after the rows have been shuffled and numbered.  The rows
    have the topic source's columns plus ``record_id`` and ``op``.
    """
    key = key_text(F.col(spec.record_key), spec)
    d = changes.withColumns({"topic": F.lit(spec.topic), "partition": F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")})
    bucket = F.struct(F.col("_seq._phase"), F.floor(F.col("_seq._k") / bucket_width))
    d = sequence_numbers(d, ["topic", "partition"], ["_seq"], bucket, F.lit(0), "offset")
    src = source_struct(spec, F.col("_ts"), F.col("snapshot"))
    value = F.when(F.col("op").isNotNull(), envelope_text(F.col("before"), F.col("after"), F.col("op"), src, F.col("_ts"), spec))
    return d.select(
        F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"), "topic", "partition", "offset",
        sent_at.alias("timestamp"), F.lit(0).alias("timestampType"), F.col(spec.record_key), "op",
    )
