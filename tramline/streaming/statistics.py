"""Daily statistics per route that follow the source table, also when reports are edited or deleted days later.

The mirror keeps the source's rows by ranges of record ids.  A batch changes a few ranges; for these the partial statistics per route, day and bus are made
anew from the merged rows.  Statistics are sums of partial ones, so only the days that a range has, or had before, are added up again.
Nothing is subtracted, so a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tramline.operators.history import mirror_changes
from tramline.sinks.schemas import columns, mirror_schema
from tramline.sinks.table import merge_batch, partitioned_write, query_id, read_table_at
from tramline.spec import BUS_STATUS, LOG_POSITION, TableSpec
from tramline.streaming.fs import exists
from tramline.streaming.jobs import foreach_batch_sink

PARTIAL = columns(
    routeId=T.IntegerType(), day=T.DateType(), id=T.IntegerType(), reports=T.LongType(), moving=T.LongType(), kph_sum=T.LongType(),
    kph_n=T.LongType(), latest=T.TimestampType(), bucket=T.LongType(),
)
STATISTICS = columns(
    routeId=T.IntegerType(), day=T.DateType(), reports=T.LongType(), buses=T.LongType(), moving=T.LongType(), avg_kph=T.DoubleType(),
    latest_event_time=T.TimestampType(),
)


def partial_statistics(rows: DataFrame) -> DataFrame:
    """Sums per range of records, route, day and bus over the rows that the source has now."""
    own = rows.where((F.col("op") != "d") & F.col("routeId").isNotNull() & F.col("event_time").isNotNull())
    return own.groupBy("routeId", F.to_date("event_time").alias("day"), "id", "bucket").agg(
        F.count("*").alias("reports"), F.count(F.when(F.col("kph") > 0, 1)).alias("moving"), F.coalesce(F.sum("kph"), F.lit(0)).alias("kph_sum"),
        F.count("kph").alias("kph_n"), F.max("event_time").alias("latest"),
    ).select(*PARTIAL.names)


def day_statistics(partial: DataFrame) -> DataFrame:
    """Partial statistics added up per route and day."""
    sums = [F.sum(c).alias(c) for c in ("reports", "moving", "kph_sum", "kph_n")]
    buses = partial.groupBy("routeId", "day", "id").agg(*sums, F.max("latest").alias("latest"))
    return buses.groupBy("routeId", "day").agg(
        F.sum("reports").alias("reports"), F.count(F.when(F.col("reports") > 0, F.col("id"))).alias("buses"), F.sum("moving").alias("moving"),
        (F.sum("kph_sum") / F.nullif(F.sum("kph_n"), F.lit(0))).alias("avg_kph"), F.max("latest").alias("latest_event_time"),
    )


def start_route_statistics(
    spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, bucket_size: int = 100_000, trigger: dict | None = None, spec: TableSpec = BUS_STATUS
) -> StreamingQuery:
    """Keep ``path/statistics`` true to the source table after every batch; read it with ``route_statistics``."""
    changes = mirror_changes(stream, spec).where("_rid is not null").withColumn("bucket", F.floor(F.col("_rid") / bucket_size).cast("bigint"))
    mirror, partials, statistics = f"{path}/mirror", f"{path}/partial", f"{path}/statistics"

    def apply(batch: DataFrame, batch_id: int) -> None:
        schema = mirror_schema(spec)
        touched = merge_batch(spark, batch, batch_id, mirror, schema, ["_rid"], list(LOG_POSITION), ["bucket"])
        if not touched:
            return
        fresh = f"{path}/changed/{query_id(spark)}-{batch_id}"
        if not exists(spark, f"{fresh}/_SUCCESS"):
            # With empty sums for what a range had before: should it have lost all its reports of a day, these take their place.
            before = read_table_at(spark, partials, PARTIAL).where(F.col("bucket").isin(touched))
            gone = before.select("routeId", "day", "id", *[F.lit(0).cast("bigint").alias(c) for c in ("reports", "moving", "kph_sum", "kph_n")], F.lit(None).cast("timestamp").alias("latest"), "bucket")
            now = partial_statistics(read_table_at(spark, mirror, schema).where(F.col("bucket").isin(touched)))
            kept = gone.join(now.select("routeId", "day", "id", "bucket"), ["routeId", "day", "id", "bucket"], "left_anti").select(*PARTIAL.names)
            now.unionByName(kept).write.mode("overwrite").parquet(fresh)
        changed = spark.read.schema(PARTIAL).parquet(fresh)
        partitioned_write(changed, partials, ["bucket"])
        days = [r["day"] for r in changed.select("day").distinct().collect()]
        if days:
            partitioned_write(day_statistics(read_table_at(spark, partials, PARTIAL).where(F.col("day").isin(days))), statistics, ["day"])

    return foreach_batch_sink(changes, apply, "route_day_statistics", checkpoint, trigger)


def route_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Statistics of each route and day that has reports."""
    return read_table_at(spark, f"{path}/statistics", STATISTICS).where("reports > 0")
