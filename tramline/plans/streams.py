"""Streaming jobs run over a landed topic until it is drained.

Each function starts the job on a new folder of the shared checkpoint root
(``spark.checkpoint.dir``), waits until every landed message is processed,
and returns the job's output read back from where the job stored it.  The
same ``start_*`` functions of :mod:`tramline.streaming.jobs` run forever
against a broker with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators.audit import audit_mirror
from tramline.operators.envelope import ok_changes
from tramline.operators.history import mirror_table
from tramline.operators.merge import precombine_latest
from tramline.operators.reports import report_sessions
from tramline.operators.state import partition_inventory, state_columns
from tramline.operators.topic import start_positions
from tramline.session import checkpoint_root, new_run_dir
from tramline.sinks.schemas import ROUTE_ACTIVITY_SCHEMA, THROUGHPUT_SCHEMA, mirror_schema
from tramline.sinks.table import partition_sync, read_state, read_table_at, replace_table
from tramline.sinks.versions import StateVersions
from tramline.sources.tables import read_table, read_topic, table_path
from tramline.spec import BUS_STATUS, FEED_SCHEMA, TOPIC_SCHEMA
from tramline.streaming import jobs, quarantine
from tramline.streaming.archive import start_archive
from tramline.streaming.fs import exists
from tramline.streaming.live_map import live_map, start_live_map
from tramline.streaming.mirror import read_all_mirrors, start_all_tables_mirror
from tramline.streaming.source import landed_stream, landed_topic_stream
from tramline.streaming.statistics import route_statistics, start_route_statistics

STATE_TABLE = "tramline.bus_state"
LIVE_TABLE = "tramline.live_state"
ARCHIVE_TABLE = "tramline.topic_archive"


def _stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return landed_topic_stream(spark, table_path(data_dir, "change_topic"), max_files)


def run_state_stream(spark: SparkSession, topic_path: str, run: str, ordering: str, table: str | None, max_files: int | None = None) -> DataFrame:
    """Run the state job over ``topic_path`` with its checkpoint under ``run``; return the table."""
    stream = landed_topic_stream(spark, topic_path, max_files)
    q = jobs.start_state_upsert(
        spark, stream, f"{run}/table", f"{run}/checkpoint", f"{run}/quarantine", ordering=ordering, table=table
    )
    q.awaitTermination()
    return read_state(spark, f"{run}/table").select(*BUS_STATUS.names)


def bus_state_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main streaming job: one current row per bus and route, newest by event time."""
    run = new_run_dir(spark, "bus_state")
    return run_state_stream(spark, table_path(data_dir, "change_topic"), run, "event_time", STATE_TABLE)


def bus_state_arrival_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain-upsert variant: each batch's newest rows replace stored rows, even older ones."""
    run = new_run_dir(spark, "bus_state_arrival")
    return run_state_stream(spark, table_path(data_dir, "change_topic"), run, "arrival", None)


def bus_state_backfill(spark: SparkSession, data_dir: str, table: str = STATE_TABLE) -> DataFrame:
    """Batch rebuild of the whole state table from the full topic.

    Non-ok messages go to a quarantine output with their class; the state is
    written to a new location, partitioned by routeId, and the catalog entry
    is pointed at it with its partitions registered.
    """
    run = new_run_dir(spark, "bus_state_backfill")
    topic = read_topic(spark, data_dir).where(F.col("topic") == BUS_STATUS.topic)
    # Parse once: a slim classified copy feeds both the quarantine and the state.
    jobs.classified_rows(topic).write.parquet(f"{run}/classified")
    slim = spark.read.parquet(f"{run}/classified")
    slim.where(F.col("class") != "ok").select("topic", "partition", "offset", "timestamp", "class", "value").write.parquet(f"{run}/quarantine")
    images = slim.where((F.col("class") == "ok") & F.col("op").isin("c", "r", "u")).select(*state_columns())
    replace_table(spark, precombine_latest(images), f"{run}/table", table)
    return spark.table(table).select(*BUS_STATUS.names)



def state_partition_inventory(spark: SparkSession, data_dir: str, table: str = STATE_TABLE) -> DataFrame:
    """Rebuild the state table, repair its partitions, and list them with their row counts."""
    state = bus_state_backfill(spark, data_dir, table)
    partition_sync(spark, table, BUS_STATUS.partition_by[0])
    return partition_inventory(state)


def topic_print_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print job over all topics from the earliest message; returns the delivered lines."""
    run = new_run_dir(spark, "topic_print")
    q = jobs.start_console_print(_stream(spark, data_dir), f"{run}/checkpoint", copy_to=f"{run}/delivered")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/delivered").select("topic", "partition", "offset", "line")


def jdbc_mirror_stream(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "BUS_CHANGES") -> DataFrame:
    """Append flattened change rows to a relational table; returns the table's rows.

    Without ``url`` the rows go to an in-process, in-memory Derby database
    that only this Spark application can see.
    """
    run = new_run_dir(spark, "jdbc_mirror")
    url = url or f"jdbc:derby:memory:{run.rsplit('/', 1)[-1]};create=true"
    q = jobs.start_jdbc_append(_stream(spark, data_dir), url, table, f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.jdbc(url, table).select(*[F.col(c.upper()).alias(c) for c in jdbc_columns()])


def jdbc_columns() -> list[str]:
    return ["partition", "offset", "op", *BUS_STATUS.names]


def report_count_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of the source table's rows; returns the last emitted count."""
    run = new_run_dir(spark, "report_count")
    q = jobs.start_count_monitor(_stream(spark, data_dir), f"{run}/monitor", f"{run}/checkpoint", trigger=jobs.AVAILABLE_NOW)
    q.awaitTermination()
    counts = spark.read.parquet(f"{run}/monitor/counts")
    last = counts.agg(F.max("batch_id")).scalar()
    return counts.where(F.col("batch_id") == last).select("reports")


def report_table_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source report table mirrored from its change stream, keyed by record id."""
    run = new_run_dir(spark, "report_mirror")
    q = jobs.start_mirror(_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    rows = read_table_at(spark, f"{run}/table", mirror_schema())
    return rows.where(F.col("op") != "d").select(*BUS_STATUS.names)


def all_tables_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured source table mirrored by one job that knows none of them beforehand."""
    run = new_run_dir(spark, "all_tables_mirror")
    start_all_tables_mirror(spark, _stream(spark, data_dir), f"{run}/tables", f"{run}/checkpoint").awaitTermination()
    return read_all_mirrors(spark, f"{run}/tables")


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the state job, bring repaired messages back, and show the state with what they changed.

    The stored table is compared with a rebuild from a topic that held the repaired values from the start.
    """
    run = new_run_dir(spark, "quarantine_reprocess")
    run_state_stream(spark, table_path(data_dir, "change_topic"), run, "event_time", None)
    repairs = read_table(spark, data_dir, "message_repairs")
    quarantine.reprocess(spark, f"{run}/table", f"{run}/quarantine", repairs)
    return reprocessed_state(spark, read_topic(spark, data_dir), repairs, run)


def reprocessed_state(spark: SparkSession, messages: DataFrame, repairs: DataFrame, run: str) -> DataFrame:
    """The checked state table of ``run`` with ``reapplied`` and ``changed`` for each row."""
    moved = quarantine.released(spark, f"{run}/quarantine")
    values = moved.select(*quarantine.MESSAGE, "repair_id").join(repairs.select("repair_id", "value"), "repair_id")
    rows = quarantine.compare_with_rebuild(read_state(spark, f"{run}/table"), quarantine.rebuilt_states(messages, values))
    counts = moved.groupBy(*BUS_STATUS.state_key).agg(F.count("*").alias("reapplied"))
    joined = rows.join(counts, list(BUS_STATUS.state_key), "left")
    return joined.select(*BUS_STATUS.names, F.coalesce("reapplied", F.lit(0)).alias("reapplied"), "changed")


def topic_lake_archive(spark: SparkSession, data_dir: str, table: str = ARCHIVE_TABLE) -> DataFrame:
    """Every raw message of all topics, archived once by topic and day, read through the catalog."""
    run = new_run_dir(spark, "topic_archive")
    start_archive(spark, _stream(spark, data_dir), f"{run}/archive", f"{run}/checkpoint", table).awaitTermination()
    return spark.table(table)


def daily_versions(spark: SparkSession, data_dir: str, path: str) -> StateVersions:
    """The state table filled in one batch a day, with its versions kept below ``path``."""
    day = F.to_date("timestamp").alias("batch")
    topic = read_topic(spark, data_dir).where(F.col("topic") == BUS_STATUS.topic)
    versions = StateVersions(spark, path)
    versions.add(ok_changes(topic).select(*state_columns(), day), topic.select(day))
    return versions


def state_by_batch(spark: SparkSession, data_dir: str, batch: dt.date = dt.date(2026, 3, 21)) -> DataFrame:
    """The state table as it stood after the batch of one day, with the batch that brought each row."""
    versions = daily_versions(spark, data_dir, new_run_dir(spark, "state_versions"))
    return versions.state_at(batch).select(*BUS_STATUS.names, "written_batch")


def state_version_retention(spark: SparkSession, data_dir: str, keep: int = 10) -> DataFrame:
    """Expire all but the latest batches of the state table, and list what can still be read back."""
    versions = daily_versions(spark, data_dir, new_run_dir(spark, "state_versions"))
    versions.expire(keep)
    return versions.history()


def feed_to_live_map(spark: SparkSession, data_dir: str, table: str = LIVE_TABLE) -> DataFrame:
    """From the polls of the vehicle feed to the live map's rows, in one job."""
    run = new_run_dir(spark, "feed_to_live_map")
    stream = landed_stream(spark, table_path(data_dir, "feed_responses"), FEED_SCHEMA)
    start_live_map(spark, stream, f"{run}/chain", f"{run}/checkpoint", table).awaitTermination()
    return live_map(spark, f"{run}/chain")


# When the second dump of the report table was taken.
DUMPED_AT = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_exports").where("export_id = 2")


def mirror_seed_and_catch_up(spark: SparkSession, data_dir: str, since: dt.datetime = DUMPED_AT) -> DataFrame:
    """The report table's mirror started from a dump, and brought up to date with the changes made since."""
    run = new_run_dir(spark, "seeded_mirror")
    jobs.seed_mirror(_dump(spark, data_dir), f"{run}/table")
    jobs.start_mirror(_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint", since=since).awaitTermination()
    return read_table_at(spark, f"{run}/table", mirror_schema()).where(F.col("op") != "d").select(*BUS_STATUS.names)


def mirror_source_audit(spark: SparkSession, data_dir: str, at: dt.datetime = DUMPED_AT) -> DataFrame:
    """Reports on which the mirror from all changes before a moment and the dump of that moment disagree."""
    checkpoint_root(spark)
    mirror = mirror_table(read_topic(spark, data_dir), before=at).checkpoint()
    return audit_mirror(_dump(spark, data_dir), mirror)


def route_day_statistics_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per route over the reports that the source table has now."""
    run = new_run_dir(spark, "route_statistics")
    start_route_statistics(spark, _stream(spark, data_dir), f"{run}/tables", f"{run}/checkpoint").awaitTermination()
    return route_statistics(spark, f"{run}/tables")


def route_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute activity per route from the change stream."""
    run = new_run_dir(spark, "route_activity")
    q = jobs.start_route_activity(_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return jobs.route_activity_rollup(read_table_at(spark, f"{run}/table", ROUTE_ACTIVITY_SCHEMA))


def vehicle_report_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per bus: the stream keeps each inserted report once, sessions are cut on read."""
    run = new_run_dir(spark, "report_store")
    q = jobs.start_report_store(_stream(spark, data_dir), f"{run}/reports", f"{run}/checkpoint")
    q.awaitTermination()
    reports = spark.read.parquet(f"{run}/reports")
    return report_sessions(reports.dropDuplicates([BUS_STATUS.record_key]))


def topic_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute throughput per topic over every row, however late, with the windows still open when the topic is drained."""
    run = new_run_dir(spark, "throughput")
    q = jobs.start_throughput(_stream(spark, data_dir), f"{run}/throughput", f"{run}/checkpoint")
    q.awaitTermination()
    return jobs.throughput_totals(read_table_at(spark, f"{run}/throughput/counts", THROUGHPUT_SCHEMA))


REPLAY_START = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def topic_replay_from_position(spark: SparkSession, data_dir: str, start: dt.datetime = REPLAY_START, run: str | None = None) -> DataFrame:
    """Stream only messages after the positions recorded when the query first started.

    The positions are written once, next to the checkpoint; a restart reads
    them back and resumes from the checkpoint.
    """
    run = run or new_run_dir(spark, "topic_replay")
    pos_path = f"{run}/start_positions"
    if not exists(spark, f"{pos_path}/_SUCCESS"):
        start_positions(read_topic(spark, data_dir), F.lit(start)).write.mode("overwrite").parquet(pos_path)
    positions = spark.read.parquet(pos_path)
    q = jobs.start_replay(_stream(spark, data_dir), positions, f"{run}/rows", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/rows")
