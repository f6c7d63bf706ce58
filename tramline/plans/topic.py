"""Jobs over the change topic: classification, images, audits and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.functions.text import utf8_text
from tramline.operators import topic as ops
from tramline.operators.schema import infer_schema_merged, schema_rows, schema_versions
from tramline.operators.state import inserted_reports
from tramline.operators.reports import busiest
from tramline.sources.tables import read_topic
from tramline.spec import BUS_STATUS

MAIN_TOPIC = BUS_STATUS.topic


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every change message; only ``ok`` messages may reach the merge."""
    return ops.quarantine(read_topic(spark, data_dir))


def after_image_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's after image in wire types, one row per message, no filter."""
    return ops.after_image_flatten(read_topic(spark, data_dir))


def after_image_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's after image as one nested column."""
    return ops.after_image_struct(read_topic(spark, data_dir))


def after_image_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """After images in table types: decimal coordinates, timestamps and booleans."""
    return ops.after_image_decode(read_topic(spark, data_dir))


def change_metadata_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation, origin, binlog position and capture delay of each change."""
    return ops.change_metadata(read_topic(spark, data_dir))


def tombstone_compacted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a log-compacted topic keeps."""
    return ops.compacted_view(read_topic(spark, data_dir))


def change_topic_route(spark: SparkSession, data_dir: str, databases: tuple[str, ...] = ("transit",)) -> DataFrame:
    """Changes of the included databases per derived topic and operation."""
    return ops.route_changes(read_topic(spark, data_dir), list(databases))


def capture_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly capture-delay statistics of source changes."""
    return ops.capture_delay_hourly(ops.source_changes(read_topic(spark, data_dir)))


def capture_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily capture-delay percentiles."""
    return ops.capture_delay_daily_quantiles(ops.source_changes(read_topic(spark, data_dir)))


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return ops.duplicate_deliveries(read_topic(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offsets per topic partition."""
    return ops.offset_gaps(read_topic(spark, data_dir))


def partition_offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last offsets and times per topic partition."""
    return ops.offset_bounds(read_topic(spark, data_dir))


def message_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message volume and sizes per topic and day."""
    return ops.size_profile(read_topic(spark, data_dir))


def quarantine_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily message counts per topic and class."""
    return ops.quarantine_daily(read_topic(spark, data_dir))


def busiest_vehicles_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top buses by inserted reports, to watch key skew."""
    return busiest(inserted_reports(read_topic(spark, data_dir)), k)


def snapshot_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial snapshot per source server: records read and its last marker."""
    return ops.snapshot_completeness(read_topic(spark, data_dir))


def update_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed column of every source update."""
    return ops.field_changes(read_topic(spark, data_dir))


def deleted_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports deleted at the source, with their last image and delete times."""
    return ops.deleted_reports(read_topic(spark, data_dir))


def schema_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedded schema versions per topic with the first message of each."""
    return schema_versions(read_topic(spark, data_dir))


def envelope_schema_infer(spark: SparkSession, data_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Schema inferred from every JSON value of a topic, one row per leaf path."""
    msgs = read_topic(spark, data_dir).where(F.col("topic") == topic)
    return schema_rows(spark, infer_schema_merged(msgs.select(utf8_text("value").alias("value"))))
