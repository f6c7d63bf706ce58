"""The whole chain as one job: polls of the vehicle feed become reports, change messages, the current state and the live map.

Each batch passes its results on through what it stored, in this order:

    reports/       the report table: accepted reports with their record ids
    refused/       responses and reports that were refused, with the reasons
    changes/       each inserted report as a keyed change envelope
    state/         the newest report per bus and route, merged from those envelopes, by route
    polls/         which responses are applied, by day

All but the state have a folder for each batch, which a repeated batch writes again, and the state takes the newest report however often it
comes.  So a stop between any two of them, or anywhere else, leaves nothing out and nothing twice.  A record id is made of the response's number and
the report's place in it, so it stays the same when a batch is repeated, and rises with both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tramline.operators import feed
from tramline.operators.envelope import ok_changes
from tramline.operators.source import constraint_rules, envelope_text, image_struct, key_text, source_struct
from tramline.operators.state import latest_positions, position_projection, state_columns
from tramline.sinks.table import partitioned_write, query_id, read_state, upsert_batch
from tramline.sources.tables import read_parquet_folder
from tramline.spec import BUS_STATUS, TOPIC_SCHEMA, TableSpec
from tramline.streaming.jobs import foreach_batch_sink

# A record id has so many bits for the report's place in its response.
PLACE_BITS = 20


def record_id(response_id: Column, position: Column) -> Column:
    """Unique and rising with (response_id, position); null for numbers that a record id has no room for."""
    room = response_id.between(-(1 << (63 - PLACE_BITS)), (1 << (63 - PLACE_BITS)) - 1) & (position < 1 << PLACE_BITS)
    return F.when(room, response_id * (1 << PLACE_BITS) + position)


def checked_reports(responses: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Reports of new responses as rows of the report table, with the names of the rules that each one breaks."""
    rows = feed.parse_responses(responses)
    rows = rows.withColumn(spec.record_key, record_id(F.col("response_id"), F.col("position"))).withColumn("event_time", F.date_trunc("second", "polled_at"))
    rules = [(f"not_null_{spec.record_key}", F.col(spec.record_key).isNull()), *constraint_rules(spec)]
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return rows.select(*spec.names, "response_id", "position", "polled_at", reasons.alias("reasons"))


def refusals(responses: DataFrame, checked: DataFrame) -> DataFrame:
    """Refused responses whole, and refused reports as JSON, with their reasons."""
    whole = feed.rejected_responses(responses).select(
        "response_id", F.lit(None).cast("int").alias("position"), "polled_at", F.array("reason").alias("reasons"), F.col("body").alias("content")
    )
    report = F.to_json(F.struct(*[c for c in checked.columns if c not in ("response_id", "position", "polled_at", "reasons")]))
    return whole.unionByName(checked.where("size(reasons) > 0").select("response_id", "position", "polled_at", "reasons", report.alias("content")))


def insert_messages(reports: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Inserted reports as change messages: topic, key and value."""
    at = F.unix_millis("event_time")
    value = envelope_text(F.lit(None).cast(spec.table_schema()), image_struct(None, spec), F.lit("c"), source_struct(spec, at, F.lit("false")), at, spec)
    return reports.select(F.lit(spec.topic).alias("topic"), F.encode(key_text(F.col(spec.record_key), spec), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    """Write a batch's rows and read them back, so that what follows works on what was stored."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def start_live_map(
    spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, table: str | None = None, trigger: dict | None = None, spec: TableSpec = BUS_STATUS
) -> StreamingQuery:
    """Run the chain over a stream of feed responses; ``table`` is the state's name in the catalog."""
    polls = f"{path}/polls"

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = f"{query_id(spark)}-{batch_id}"
        seen = batch.select("response_id", F.to_date("polled_at").alias("day")).distinct().persist()
        days = [r["day"] for r in seen.select("day").distinct().collect()]
        # A response that comes again has the day that it had before.
        applied = read_parquet_folder(spark, polls, "response_id bigint, day date, batch string").where(F.col("day").isin(days) & (F.col("batch") != own))
        fresh = batch.join(applied.select("response_id"), "response_id", "left_anti").select(*batch.columns)
        checked = checked_reports(fresh, spec).persist()
        try:
            reports = _store(checked.where("size(reasons) = 0").select(*spec.names, "response_id"), f"{path}/reports/batch={own}")
            _store(refusals(fresh, checked), f"{path}/refused/batch={own}")
            changes = f"{path}/changes/batch={own}"
            _store(insert_messages(reports, spec), changes)
            # Messages as a topic source has them; where they lie in the topic is not known here.
            messages = spark.read.schema(TOPIC_SCHEMA).parquet(changes)
            upsert_batch(spark, ok_changes(messages, spec).select(*state_columns(spec)), batch_id, f"{path}/state", spec, table=table)
            partitioned_write(seen.withColumn("batch", F.lit(own)), polls, ["day", "batch"])
        finally:
            checked.unpersist()
            seen.unpersist()

    return foreach_batch_sink(stream, apply, "feed_to_live_map", checkpoint, trigger)


def live_map(spark: SparkSession, path: str, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """The newest report of each bus over all its routes, in the map's columns."""
    return position_projection(latest_positions(read_state(spark, f"{path}/state", spec), spec))
