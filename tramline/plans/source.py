"""Jobs over the source side: report log, table dumps and feed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators import feed, source
from tramline.session import new_run_dir
from tramline.sources.tables import read_table
from tramline.spec import BUS_STATUS
from tramline.streaming.fs import exists


def report_log_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the report log, as the monitoring query counts them."""
    return source.row_count(read_table(spark, data_dir, "report_log"))


def record_id_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the auto-increment record ids of the report log."""
    return source.record_id_gaps(read_table(spark, data_dir, "report_log"))


def report_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows breaking the table's rules, with every rule each one breaks."""
    return source.constraint_check(read_table(spark, data_dir, "report_log"))


def direction_tag_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction tags checked against the route registry."""
    return source.direction_status(read_table(spark, data_dir, "report_log"), read_table(spark, data_dir, "routes"))


def _dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_exports")


def snapshot_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changes between the two dumps of the report table."""
    d = _dumps(spark, data_dir)
    return source.snapshot_diff(d.where(F.col("export_id") == 1), d.where(F.col("export_id") == 2))


def source_snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dump read as snapshot changes, the last row of each marked."""
    return source.snapshot_reads(_dumps(spark, data_dir))


def change_envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump rows published as keyed JSON create envelopes in wire types."""
    return source.encode_creates(_dumps(spark, data_dir))


def log_change_capture(spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int = 6) -> DataFrame:
    """Changes across the two dumps as keyed envelopes, written to a topic store.

    The store (``out_dir``, by default a new folder of the checkpoint root)
    has the columns of a topic source; the result is read back from it.
    """
    out_dir = out_dir or new_run_dir(spark, "log_change_capture")
    msgs = source.capture_two_dumps(_dumps(spark, data_dir))
    sent = F.current_timestamp()
    rows = source.to_topic_rows(msgs, partitions, sent)
    rows.write.mode("overwrite").parquet(out_dir)
    stored = spark.read.parquet(out_dir)
    return stored.select(
        "topic", "record_id", "op", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def feed_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle rows parsed from landed feed responses."""
    return feed.parse_responses(_responses(spark, data_dir))


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polling health per route and day."""
    return feed.poll_health(_responses(spark, data_dir))


def feed_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle reports seen in polls against rows in the report log, per route and day."""
    return feed.feed_log_reconcile(feed.parse_responses(_responses(spark, data_dir)), read_table(spark, data_dir, "report_log"))


def _not_stored(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Responses that left no row in the table at ``path``."""
    if not exists(spark, path):
        return responses
    stored = spark.read.parquet(path).select(F.col("response_id").alias("_stored")).distinct()
    return responses.join(stored, F.col("response_id").eqNullSafe(F.col("_stored")), "left_anti")


def feed_ingest_to_log(spark: SparkSession, data_dir: str, log_dir: str | None = None, rejects_dir: str | None = None) -> DataFrame:
    """Feed polls turned into report rows and appended to a report table.

    Record ids continue from the greatest one in the report log and the
    table.  Rows are appended to ``log_dir`` and rejected responses, with a
    reason, to ``rejects_dir`` (new folders of the checkpoint root by
    default).  Responses stored by an earlier run are left out, so a repeated
    run adds nothing.  The rows of this run are returned, read back from the
    table.
    """
    run = new_run_dir(spark, "feed_ingest") if (log_dir is None or rejects_dir is None) else None
    log_dir = log_dir or f"{run}/report_log"
    rejects_dir = rejects_dir or f"{run}/rejected"
    responses = _responses(spark, data_dir)
    key = BUS_STATUS.record_key
    ids = read_table(spark, data_dir, "report_log").select(key)
    if exists(spark, log_dir):
        ids = ids.unionByName(spark.read.parquet(log_dir).select(key))
    next_id = (ids.agg(F.max(key)).first()[0] or 0) + 1
    fresh = _not_stored(spark, responses, log_dir)
    rows = feed.to_report_rows(feed.parse_responses(fresh), F.lit(next_id).cast("bigint"))
    rows.write.mode("append").parquet(log_dir)
    feed.rejected_responses(_not_stored(spark, responses, rejects_dir)).write.mode("append").parquet(rejects_dir)
    return spark.read.parquet(log_dir).where(F.col(key) >= next_id).drop("response_id")
