"""Archive raw topic messages in the lake, by topic and day, so that jobs can replay what the topic has expired.

Nothing is parsed or left out, and bytes stay as they are.  A message is its place in the topic: rows that repeat a place are one message.
Which places the archive has is kept beside it as ranges of consecutive offsets, by day, so that a batch needs no state and reads
only the ranges of its own days; batches that bring nothing old pay for no join.  A range lies within a block of offsets, which makes the
look-up a join on equal blocks.

Each batch is added to the archive, then to the ranges, and then marked as done.  A batch that was stopped in between finds in the table
itself what it had already added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tramline.sinks.table import partition_sync, partitioned_write, query_id, register_table
from tramline.sources.tables import read_parquet_folder
from tramline.spec import TOPIC_SCHEMA
from tramline.streaming.fs import exists
from tramline.streaming.jobs import foreach_batch_sink

ARCHIVE_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("day", T.DateType())])
PARTITIONS = ["topic", "day"]
PLACE = ["topic", "partition", "offset"]
BLOCK = 1 << 15
# Whole messages are shuffled by pieces of consecutive offsets, to tasks of about so many bytes.
PIECE, TASK_BYTES = 1 << 12, 64 << 20
_RANGES = "topic string, partition int, block bigint, first bigint, last bigint, day date, batch string"


def offset_ranges(places: DataFrame) -> DataFrame:
    """Ranges of consecutive offsets (``first`` to ``last``) per topic, partition, day and block of offsets."""
    blocks = places.select(*PLACE, "day", F.floor(F.col("offset") / BLOCK).alias("block")).distinct()
    sorted_offsets = F.sort_array(F.collect_list("offset"))
    held = blocks.groupBy("topic", "partition", "day", "block").agg(sorted_offsets.alias("_o"))
    before, after = F.get("_o", F.lit(0)), F.get("_o", F.size("_o") - 1)
    held = held.withColumn("_first", F.filter("_o", lambda o, i: (o == before) | (o - F.get("_o", i - 1) > 1)))
    held = held.withColumn("_last", F.filter("_o", lambda o, i: (o == after) | (F.get("_o", i + 1) - o > 1)))
    each = held.select("topic", "partition", "block", "day", F.explode(F.arrays_zip("_first", "_last")).alias("_r"))
    return each.select("topic", "partition", "block", F.col("_r._first").alias("first"), F.col("_r._last").alias("last"), "day")


def without_archived(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose place lies in none of the ranges."""
    known = ranges.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("block").alias("_b"), "first", "last")
    inside = (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")) & (F.col("block") == F.col("_b")) & F.col("offset").between(F.col("first"), F.col("last"))
    return rows.join(known, inside, "left_anti")


def overlapping(ranges: DataFrame, bounds: DataFrame) -> DataFrame:
    """Ranges that reach into a batch; ``bounds`` has its lowest and highest offset per topic and partition."""
    return ranges.join(F.broadcast(bounds), ["topic", "partition"]).where("last >= low and first <= high").drop("low", "high")


def start_archive(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, table: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Archive every message once in ``path/messages``, and keep the catalog's ``table`` and its partitions up to date."""
    messages, ledger = f"{path}/messages", f"{path}/offset_ranges"

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = f"{query_id(spark)}-{batch_id}"
        if exists(spark, f"{path}/done/{own}"):
            return
        rows = batch.select(*TOPIC_SCHEMA.names, F.to_date("timestamp").alias("day"), F.floor(F.col("offset") / BLOCK).alias("block"))
        places = rows.select(*PLACE, "day", F.length("value").alias("bytes")).persist()
        # One row for each topic partition and day of the batch; partitions of a topic are a bounded number.
        found = places.groupBy(*PARTITIONS, "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.sum("bytes").alias("bytes")).collect()
        days = sorted({r["day"] for r in found})
        bounds = spark.createDataFrame(found, "topic string, day date, partition int, low bigint, high bigint, bytes bigint")
        bounds = bounds.groupBy("topic", "partition").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        known = read_parquet_folder(spark, ledger, _RANGES).where(F.col("day").isin(days) & (F.col("batch") != own))
        known = overlapping(known, bounds)
        if not known.isEmpty():
            rows = without_archived(rows, known)
        if exists(spark, f"{path}/begun/{own}"):
            there = read_parquet_folder(spark, messages, kinds).where(F.col("day").isin(days)).select(*PLACE)
            rows = rows.join(there, PLACE, "left_anti")
        _mark(spark, f"{path}/begun/{own}")
        # Copies of a message meet in a task with their piece; the shuffle is the only one of whole messages.  They shrink a lot when
        # shuffled, so the number of tasks follows from their own bytes, or a few tasks would get far more than they can hold.
        tasks = sum(r["bytes"] or 0 for r in found) // TASK_BYTES + 1
        pieces = rows.withColumn("piece", F.floor(F.col("offset") / PIECE)).repartition(tasks, "topic", "partition", "piece")
        once = pieces.dropDuplicates([*PLACE, "piece"])
        once.select(*ARCHIVE_SCHEMA.names).write.mode("append").partitionBy(*PARTITIONS).parquet(messages)
        partitioned_write(offset_ranges(places).withColumn("batch", F.lit(own)), ledger, ["day", "batch"])
        places.unpersist()
        if table:
            register_table(spark, table, messages, ARCHIVE_SCHEMA, PARTITIONS)
            partition_sync(spark, table, PARTITIONS, sorted({(r["topic"], r["day"]) for r in found}))
        _mark(spark, f"{path}/done/{own}")

    return foreach_batch_sink(stream, apply, "topic_archive", checkpoint, trigger)


def _mark(spark: SparkSession, path: str) -> None:
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(path)
