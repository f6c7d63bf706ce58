"""Streaming sources with the fixed columns of a topic.

Production jobs read the broker through Spark's Kafka source; the same
transformations run on landed topic files, which this module also reads as a
stream (one file or folder per landing batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramline.session import apply_conf
from tramline.spec import TOPIC_SCHEMA
from tramline.streaming.fs import is_dir


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Subscribe to change topics; ``starting_offsets`` is ``earliest``, ``latest`` or per-partition JSON.

    A checkpoint always overrides the start position.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files read as a stream.

    ``path`` is a folder of landing files or one Parquet file; a single file
    is streamed from its folder with a file-name filter.
    """
    apply_conf(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def landed_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic files read as a stream with the topic source's columns."""
    return landed_stream(spark, path, TOPIC_SCHEMA, max_files_per_trigger)


def topic_text(stream: DataFrame) -> DataFrame:
    """Messages as text with no schema: the value cast to a string."""
    return stream.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))
