"""Checkpointed streaming jobs over a change topic.

Every job takes a streaming DataFrame with the topic source's columns (from
Kafka or landed files), a checkpoint folder and its output locations.  Jobs
that merge state run their writes inside ``foreachBatch`` and make each
batch idempotent, so a restart that replays the last batch changes nothing.
``trigger`` is a dict for ``DataStreamWriter.trigger``; without one a job
drains what is available and stops (``{"availableNow": True}``), while a
deployment passes a processing-time trigger and runs until stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tramline.functions.text import utf8_text
from tramline.operators.envelope import classify, flatten_image, log_position, ok_changes
from tramline.operators.history import mirror_changes
from tramline.operators.state import state_columns
from tramline.operators.topic import replay_after_positions
from tramline.sinks.schemas import ID_BITMAP_SCHEMA, ROUTE_ACTIVITY_SCHEMA, THROUGHPUT_SCHEMA, mirror_schema
from tramline.sinks.table import catalog_sync, merge_batch, partitioned_write, read_table_at, table_location, upsert_batch
from tramline.spec import BUS_STATUS, LOG_POSITION, SOURCE_SCHEMA, TableSpec
from tramline.streaming.fs import exists

AVAILABLE_NOW = {"availableNow": True}


def foreach_batch_sink(stream: DataFrame, fn: Callable[[DataFrame, int], None], name: str, checkpoint: str, trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start a named query that hands each micro-batch and its id to ``fn``."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(fn)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows under ``batch_id=<id>``; a replay rewrites only that folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def state_upsert_batch_fn(
    spark: SparkSession, path: str, quarantine: str, spec: TableSpec = BUS_STATUS, ordering: str = "event_time", table: str | None = None
) -> Callable[[DataFrame, int], None]:
    """foreachBatch body of the state job: quarantine, decode, merge, publish, register."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Parse once: a slim classified copy of the batch feeds both outputs.
        slim = classified_rows(batch, spec).persist()
        try:
            bad = slim.where(F.col("class") != "ok").select("topic", "partition", "offset", "timestamp", "class", "value")
            write_batch_folder(bad, quarantine, batch_id)
            rows = slim.where((F.col("class") == "ok") & F.col("op").isin("c", "r", "u")).select(*state_columns(spec))
            # A rebuild may have moved the table since the last batch; the catalog knows where it is.
            stored = (table_location(spark, table) if table else None) or path
            upsert_batch(spark, rows, batch_id, stored, spec, ordering, table)
        finally:
            slim.unpersist()

    return apply


def classified_rows(messages: DataFrame, spec: TableSpec = BUS_STATUS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Class, arrival columns, the value of non-ok messages, the decoded state columns, and columns of ``messages`` to keep."""
    df = classify(messages, spec)
    return df.select(
        "topic", "partition", "offset", "timestamp", "class", "op",
        F.when(F.col("class") != "ok", F.col("value")).alias("value"),
        *flatten_image(df, "after", spec, decoded=True),
        *log_position(),
        *keep,
    )


def start_state_upsert(
    spark: SparkSession,
    stream: DataFrame,
    path: str,
    checkpoint: str,
    quarantine: str,
    spec: TableSpec = BUS_STATUS,
    ordering: str = "event_time",
    table: str | None = None,
    trigger: dict | None = None,
    name: str = "bus_state_upsert",
) -> StreamingQuery:
    """The main job: keep one current row per state key in a partitioned table.

    A new ``path`` takes over the catalog entry ``table``; from then on the
    job writes wherever the entry points, so it goes on from a rebuilt table.
    """
    if table and not exists(spark, path):
        catalog_sync(spark, table, path, spec)
    msgs = stream.where(F.col("topic") == spec.topic)
    fn = state_upsert_batch_fn(spark, path, quarantine, spec, ordering, table)
    return foreach_batch_sink(msgs, fn, name, checkpoint, trigger)


def print_rows(stream: DataFrame, prefix: str = "This is a string: ") -> DataFrame:
    """Every message as text with a fixed prefix; a null message gives a null line."""
    return stream.select("topic", "partition", "offset", F.concat(F.lit(prefix), utf8_text("value")).alias("line"))


def _print_lines(rows: Iterable[Row]) -> None:
    for row in rows:
        print(row["line"], flush=True)


def start_console_print(stream: DataFrame, checkpoint: str, trigger: dict | None = None, copy_to: str | None = None) -> StreamingQuery:
    """Print job: every message as a prefixed line, on the console of the executor that holds it.

    With ``copy_to`` each batch is also kept as Parquet under its batch id,
    which is how the delivered rows can be checked afterwards.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.select("line").foreachPartition(_print_lines)
        if copy_to is not None:
            write_batch_folder(batch, copy_to, batch_id)

    return foreach_batch_sink(print_rows(stream), deliver, "topic_print", checkpoint, trigger)


def jdbc_rows(stream: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Flattened, decoded change rows for a relational table; tombstones and malformed skipped."""
    msgs = classify(stream.where(F.col("topic") == spec.topic), spec)
    msgs = msgs.where(~F.col("class").isin("tombstone", "malformed"))
    return msgs.select("partition", "offset", "op", *flatten_image(msgs, "after", spec, decoded=True))


def start_jdbc_append(
    stream: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    properties: dict | None = None,
    trigger: dict | None = None,
    spec: TableSpec = BUS_STATUS,
    max_connections: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch to a relational table (at least once across restarts).

    ``max_connections`` caps the writing tasks, and so the database
    connections, without a shuffle.
    """
    props = properties or {}

    def append(batch: DataFrame, batch_id: int) -> None:
        if max_connections:
            batch = batch.coalesce(max_connections)
        batch.write.jdbc(url, table, mode="append", properties=props)

    return foreach_batch_sink(jdbc_rows(stream, spec), append, "jdbc_mirror", checkpoint, trigger)


def record_id_bitmaps(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Record ids of messages as bitmaps: those seen, and those gone with a tombstone, for each range of 32,768 ids.

    The record id comes from the message key, so malformed values still count.
    """
    rid = F.get_json_object(utf8_text("key"), f"$.payload.{spec.record_key}").try_cast("bigint")
    rows = messages.where(F.col("topic") == spec.topic).select(rid.alias("_rid"), F.col("value").isNull().alias("_gone")).where("_rid is not null")
    ids = rows.withColumn("bucket", F.bitmap_bucket_number("_rid"))
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("_rid"))
    each = ids.groupBy("bucket", "_gone").agg(bits.alias("_bits"))
    gone = F.when(F.col("_gone"), F.col("_bits"))
    return each.groupBy("bucket").agg(F.bitmap_or_agg("_bits").alias("seen"), F.bitmap_or_agg(gone).alias("gone"))


def start_count_monitor(
    stream: DataFrame, out: str, checkpoint: str, interval: str = "4 seconds", trigger: dict | None = None, spec: TableSpec = BUS_STATUS
) -> StreamingQuery:
    """Emit the running row count of the source table at every interval that brings messages, each under its batch id.

    A record adds one when it is first seen, and takes one away when its tombstone is first seen.  Which ids were seen is kept in
    ``out/ids`` as bitmaps, a bit or two for each id, and a batch changes only those of its own ids.  Setting a bit
    again changes nothing, so redeliveries and repeated batches count once.
    """
    spark = stream.sparkSession
    ids = f"{out}/ids"

    def emit(batch: DataFrame, batch_id: int) -> None:
        # Files of 64 ranges, so about two million ids, are written anew when one of them changes.
        part = F.floor(F.col("bucket") / 64).cast("bigint")
        new = record_id_bitmaps(batch, spec).withColumn("part", part).persist()
        touched = [r["part"] for r in new.select("part").distinct().collect()]
        known = read_table_at(spark, ids, ID_BITMAP_SCHEMA).where(F.col("part").isin(touched)).select("bucket", "seen", "gone", "part")
        both = known.unionByName(new).groupBy("bucket", "part").agg(F.bitmap_or_agg("seen").alias("seen"), F.bitmap_or_agg("gone").alias("gone"))
        counted = both.withColumn("reports", F.bitmap_count("seen") - F.bitmap_count("gone"))
        merge_batch(spark, counted, batch_id, ids, ID_BITMAP_SCHEMA, ["bucket"], ["reports"], ["part"], rule="replace")
        new.unpersist()
        # Only the counts are read, not the bitmaps.
        total = read_table_at(spark, ids, ID_BITMAP_SCHEMA).agg(F.coalesce(F.sum("reports"), F.lit(0)).cast("bigint").alias("reports"))
        write_batch_folder(total.withColumn("emitted_at", F.current_timestamp()), f"{out}/counts", batch_id)

    return foreach_batch_sink(stream, emit, "report_count_monitor", checkpoint, trigger or {"processingTime": interval})


def inserted_report_stream(stream: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Inserted reports of a stream, each record id once (deduplication state, no watermark)."""
    rows = ok_changes(stream, spec, ("c", "r")).select(*state_columns(spec))
    return rows.dropDuplicates([spec.record_key])


def start_route_activity(stream: DataFrame, path: str, checkpoint: str, window: str = "5 minutes", trigger: dict | None = None, spec: TableSpec = BUS_STATUS) -> StreamingQuery:
    """Per route, window and bus: report count and speed sums, kept current in a keyed table.

    No watermark: a report counts however late it arrives.  Rows per bus let
    readers count distinct buses exactly (``route_activity_rollup``).
    """
    spark = stream.sparkSession
    reports = inserted_report_stream(stream, spec)
    agg = reports.groupBy("routeId", F.window("event_time", window).alias("w"), "id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("kph").cast("bigint").alias("kph_sum"),
        F.count("kph").alias("kph_n"),
        F.max("kph").alias("max_kph"),
    )
    agg = agg.select("routeId", F.col("w.start").alias("window_start"), "id", "reports", "kph_sum", "kph_n", "max_kph", F.to_date(F.col("w.start")).alias("day"))
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, path, ROUTE_ACTIVITY_SCHEMA, ["routeId", "window_start", "id"], ["reports"], ["day"], rule="replace")

    return foreach_batch_sink(agg, apply, "route_activity", checkpoint, trigger, output_mode="update")


def route_activity_rollup(table: DataFrame) -> DataFrame:
    return table.groupBy("routeId", "window_start").agg(
        F.sum("reports").cast("bigint").alias("reports"),
        F.count(F.lit(1)).alias("buses"),
        (F.sum("kph_sum") / F.sum("kph_n")).cast("double").alias("avg_kph"),
        F.max("max_kph").alias("max_kph"),
    )


def start_report_store(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, spec: TableSpec = BUS_STATUS) -> StreamingQuery:
    """Keep the inserted reports as they arrive; readers count each record id once, so the job holds no state."""
    reports = ok_changes(stream, spec, ("c", "r")).select(*state_columns(spec))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, path, batch_id)

    return foreach_batch_sink(reports, append, "report_store", checkpoint, trigger)


def seed_mirror(dump: DataFrame, path: str, bucket_size: int = 1_000_000, spec: TableSpec = BUS_STATUS) -> None:
    """Start a mirror from a dump of the source table, once; a mirror that has been seeded stays as it is.

    Dumped rows have no log position, so any change takes their place.
    """
    spark = dump.sparkSession
    if exists(spark, f"{path}/_seeded"):
        return
    rows = dump.select(
        F.col(spec.record_key).alias("_rid"), *[F.lit(None).cast(SOURCE_SCHEMA[p].dataType).alias(p) for p in LOG_POSITION], F.lit("r").alias("op"),
        *[F.col(c.name).cast(c.table_type).alias(c.name) for c in spec.columns], F.floor(F.col(spec.record_key) / bucket_size).cast("bigint").alias("bucket"),
    )
    partitioned_write(rows, path, ["bucket"])
    spark.range(1).coalesce(1).write.parquet(f"{path}/_seeded")


def start_mirror(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    bucket_size: int = 1_000_000,
    trigger: dict | None = None,
    spec: TableSpec = BUS_STATUS,
    since: dt.datetime | None = None,
) -> StreamingQuery:
    """Mirror the source table: the last change per record id by binlog position.

    Deletes stay in the stored table as markers so that an older message
    arriving later cannot bring a deleted row back; readers drop them.  The
    table is partitioned by ranges of record ids, so a batch of new records
    rewrites only the newest range.  A seeded mirror takes the changes made
    ``since`` its dump.
    """
    spark = stream.sparkSession
    schema = mirror_schema(spec)
    changes = mirror_changes(stream, spec, since=since).where(F.col("_rid").isNotNull())
    changes = changes.withColumn("bucket", F.floor(F.col("_rid") / bucket_size).cast("bigint"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, path, schema, ["_rid"], list(LOG_POSITION), ["bucket"], rule="newest")

    return foreach_batch_sink(changes, apply, "report_mirror", checkpoint, trigger)


def throughput_windows(messages: DataFrame, window: str = "1 minute") -> DataFrame:
    """Messages, tombstones and value bytes per topic and window of send time, with the last send time."""
    out = messages.groupBy("topic", F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.max("timestamp").alias("last_sent"),
    )
    return out.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "tombstones", "value_bytes", "last_sent")


def throughput_totals(counts: DataFrame) -> DataFrame:
    """Add up partial counts of the same topic and window."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("messages", "tombstones", "value_bytes")]
    return counts.groupBy("topic", "window_start").agg(*sums)


def start_throughput(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, window: str = "1 minute", allowance: str = "10 minutes") -> StreamingQuery:
    """Emit each window once its allowance has passed; rows that arrive later follow as corrections.

    ``path/counts`` keeps the partial counts of every batch, so their sum
    (``throughput_totals``) covers every row, those of open windows included.
    ``path/windows`` gets a window's total in the batch that closes it, and
    the counts of later rows in the batches that bring them: a reader adds up
    what it finds per window.  A window closes when the newest send time is
    ``allowance`` past its end.
    """
    spark = stream.sparkSession

    def newest(batch_id: int) -> int | None:
        if not exists(spark, f"{path}/newest/batch_id={batch_id}"):
            return None
        return spark.read.schema("micros bigint").parquet(f"{path}/newest/batch_id={batch_id}").first()["micros"]

    def closed(micros: int | None) -> Column:
        if micros is None:
            return F.lit(False)
        return F.col("window_end") <= F.timestamp_micros(F.lit(micros)) - F.expr(f"INTERVAL {allowance}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(throughput_windows(batch, window), f"{path}/counts", batch_id)
        counts = read_table_at(spark, f"{path}/counts", THROUGHPUT_SCHEMA).where(F.col("batch_id") <= batch_id)
        own = counts.where(F.col("batch_id") == batch_id)
        before = newest(batch_id - 1)
        now = own.agg(F.greatest(F.max(F.unix_micros("last_sent")), F.lit(before).cast("bigint")).alias("micros"))
        write_batch_folder(now, f"{path}/newest", batch_id)
        closing = counts.where(closed(newest(batch_id)) & ~closed(before))
        late = own.where(closed(before))
        write_batch_folder(throughput_totals(closing.unionByName(late)), f"{path}/windows", batch_id)

    return foreach_batch_sink(stream, apply, "topic_throughput", checkpoint, trigger)


def start_replay(stream: DataFrame, positions: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Only rows after the recorded per-partition start positions, to an exactly-once file sink."""
    rows = replay_after_positions(stream, positions)
    q = rows.writeStream.format("parquet").outputMode("append")
    return q.option("checkpointLocation", checkpoint).option("path", path).trigger(**(trigger or AVAILABLE_NOW)).start()
