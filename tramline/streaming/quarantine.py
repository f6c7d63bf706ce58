"""Bring repaired messages back: from the quarantine of the state job into its state table.

A repair is a corrected value for a message that the state job had to put aside.  Reprocessing moves every message whose latest repair is
good into the state table, and releases it from the quarantine; the others stay there with their class.

The move survives a stop at any point, and repeating it changes nothing.  What is to be released is first stored as a numbered release,
then merged into the state by event time, which may happen any number of times, and only then listed as released.  A release that was
stored but not listed is finished by the next call.  The quarantine's own files are never changed, so the state job may go on writing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators.merge import state_order, top_per_key
from tramline.operators.state import state_columns
from tramline.sinks.table import state_schema, upsert_batch
from tramline.sources.tables import read_parquet_folder
from tramline.spec import BUS_STATUS, TableSpec
from tramline.streaming.fs import exists
from tramline.streaming.jobs import classified_rows

MESSAGE = ["topic", "partition", "offset"]
REPAIRABLE = ("malformed", "missing_required")
_STORED = "topic string, partition int, offset bigint, timestamp timestamp, class string, value binary, batch_id bigint"


def released(spark: SparkSession, quarantine: str, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Messages that left the quarantine: where they were, the repair that was taken, and the row that it gave."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state_schema(spec))
    return read_parquet_folder(spark, f"{quarantine}/_released", f"topic string, partition int, offset bigint, repair_id bigint, {schema}")


def quarantined(spark: SparkSession, quarantine: str, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Messages that are still in quarantine, each once."""
    rows = read_parquet_folder(spark, quarantine, _STORED).drop("batch_id").dropDuplicates(MESSAGE)
    return rows.join(released(spark, quarantine, spec).select(*MESSAGE), MESSAGE, "left_anti")


def latest_repairs(repairs: DataFrame) -> DataFrame:
    """The last repair of each message, even if it is empty or faulty."""
    rows = repairs.select("topic", F.col("partition").cast("int").alias("partition"), "offset", "repair_id", "value")
    return top_per_key(rows, MESSAGE, ["repair_id"])


def repaired_rows(waiting: DataFrame, repairs: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """State rows of the messages in ``waiting`` whose last repair is a good message."""
    own = waiting.where(F.col("class").isin(*REPAIRABLE) & (F.col("topic") == spec.topic)).select(*MESSAGE, "timestamp")
    repaired = own.join(latest_repairs(repairs), MESSAGE)
    # The number of the repair travels along in a column that messages have and classification does not need.
    rows = classified_rows(repaired, spec, keep=("repair_id",)).where("class = 'ok'")
    return rows.select(*MESSAGE, "repair_id", *state_columns(spec))


def reprocess(spark: SparkSession, state: str, quarantine: str, repairs: DataFrame, spec: TableSpec = BUS_STATUS, table: str | None = None) -> int:
    """Move repaired messages into the state table at ``state``; returns how many."""
    number = 0
    while exists(spark, f"{quarantine}/_released/release={number}/_SUCCESS"):
        number += 1
    stored = f"{quarantine}/_releases/release={number}"
    if not exists(spark, f"{stored}/_SUCCESS") or spark.read.parquet(stored).isEmpty():
        repaired_rows(quarantined(spark, quarantine, spec), repairs, spec).write.mode("overwrite").parquet(stored)
    release = spark.read.parquet(stored)
    moved = release.count()
    if moved:
        upsert_batch(spark, release.select(*state_columns(spec)), number, state, spec, table=table, job="quarantine-release")
        release.write.mode("overwrite").parquet(f"{quarantine}/_released/release={number}")
    return moved


def rebuilt_states(messages: DataFrame, moved: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """The state with and without the repaired messages, from the whole topic in one pass: structs ``clean`` and ``before`` for each key.

    ``moved`` has the repaired messages with their corrected ``value``; it takes the place of the one in the topic.
    """

    def images(rows: DataFrame) -> DataFrame:
        return classified_rows(rows, spec).where("class = 'ok'").select(*MESSAGE, *state_columns(spec))

    corrected = images(moved.where(F.col("topic") == spec.topic).select(*MESSAGE, F.lit(None).cast("timestamp").alias("timestamp"), "value"))
    replaced = moved.select(*MESSAGE, F.lit(True).alias("_replaced"))
    # Joined after parsing, so that only the short images are shuffled.  An anti join would be pushed down to the whole values.
    own = images(messages.where(F.col("topic") == spec.topic)).join(replaced, MESSAGE, "left").where("_replaced is null").drop("_replaced")
    ok = own.withColumn("_repaired", F.lit(False)).unionByName(corrected.withColumn("_repaired", F.lit(True)))
    order = state_order(spec)
    image = F.struct(*order, *[c for c in state_columns(spec) if c not in order])
    return ok.groupBy(*spec.state_key).agg(F.max(image).alias("clean"), F.max(F.when(~F.col("_repaired"), image)).alias("before"))


def compare_with_rebuild(stored: DataFrame, rebuilt: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Stored rows with ``changed``: whether repaired messages changed them.  Fails if the stored table differs from the clean rebuild."""
    keys, names = list(spec.state_key), [n for n in spec.names if n not in spec.state_key]
    rows = stored.select(*keys, F.struct(*names).alias("_row"))
    both = rows.join(rebuilt, keys, "full").checkpoint()

    def values(image: str):
        return F.when(F.col(image).isNotNull(), F.struct(*[F.col(image)[n].alias(n) for n in names]))

    differing = both.where(~F.col("_row").eqNullSafe(values("clean"))).count()
    if differing:
        raise RuntimeError(f"{differing} rows of the state table differ from a rebuild with the repaired messages")
    return both.select(*keys, "_row.*", (~F.col("_row").eqNullSafe(values("before"))).alias("changed")).select(*spec.names, "changed")
