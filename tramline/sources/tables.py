"""Batch readers for the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.session import apply_conf
from tramline.spec import TOPIC_SCHEMA
from tramline.streaming.fs import exists

TABLES = ("routes", "report_log", "log_exports", "feed_responses", "change_topic", "message_repairs")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table.  Parquet scans prune columns and push filters down.

    Every job cuts hours and days in UTC, so reading sets the session time
    zone to UTC.
    """
    apply_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str = "change_topic") -> DataFrame:
    """A landed topic with the fixed columns of a topic source (session set to UTC)."""
    apply_conf(spark)
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(data_dir, name))


def read_parquet_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a folder that a job may not have written yet: with the given columns, and none without the folder."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
