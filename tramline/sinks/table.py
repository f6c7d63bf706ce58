"""Partitioned current-state tables on plain Parquet, kept by keyed upserts.

Each batch touches only the partitions (routes) it has rows for.  Those
partitions are read with partition pruning, merged with the batch, written
complete to a staging folder named for the batch, and then published into
the table with dynamic partition overwrite.  A replay of the same batch of the
same streaming query finds the complete staging folder and publishes it
again, so a crash while partitions are being swapped cannot lose rows, and
replaying a batch leaves the table unchanged.  There is one writer per table; readers get no snapshot
isolation across partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramline.operators.merge import state_order, top_per_key
from tramline.spec import BUS_STATUS, LOG_POSITION, SOURCE_SCHEMA, TableSpec
from tramline.streaming.fs import exists, list_dirs


def state_schema(spec: TableSpec = BUS_STATUS) -> T.StructType:
    """Stored row: report columns plus the binlog position used to break ties."""
    pos = [T.StructField(p, SOURCE_SCHEMA[p].dataType) for p in LOG_POSITION]
    return T.StructType(list(spec.table_schema().fields) + pos)


def read_state(spark: SparkSession, path: str, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """The stored table by path, with its declared schema (partition types included)."""
    return read_table_at(spark, path, state_schema(spec))


def partitioned_write(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` as ``col=value`` folders.

    The rebalance hint lets AQE size the write tasks: it splits a hot
    partition value over several tasks and merges small ones, instead of one
    task per value.
    """
    writer = df.hint("rebalance", *partition_by).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def _complete_staging(spark: SparkSession, batch_dir: str) -> str | None:
    for attempt in list_dirs(spark, batch_dir):
        if exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
    return None


def query_id(spark: SparkSession) -> str:
    """The streaming query whose batch is being handled; batch ids start again at 0 with each new query."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    path: str,
    schema: T.StructType,
    keys: list[str],
    order: list[str],
    partition_by: list[str],
    rule: str = "newest",
    job: str | None = None,
) -> list:
    """Merge one batch into the keyed table at ``path``; returns the partition values touched.

    ``rule="newest"``: per key the row greatest by ``order`` over table and
    batch wins.  ``rule="replace"``: the batch's greatest row per key replaces
    the stored one whatever its order.  Only partitions that receive rows are
    read (partition pruning) and rewritten.  ``batch_id`` counts within
    ``job``, by default the streaming query that brings the batch.
    """
    part = partition_by[0]
    batch_dir = f"{path}/_staging/query={job or query_id(spark)}/batch={batch_id}"
    staged = _complete_staging(spark, batch_dir)
    if staged is None:
        latest = top_per_key(batch.select(*schema.names), keys, order).persist()
        touched = [r[0] for r in latest.select(part).distinct().collect()]
        if not touched:
            latest.unpersist()
            return []
        current = read_table_at(spark, path, schema).where(F.col(part).isin(touched))
        if rule == "replace":
            merged = current.join(latest.select(*keys), keys, "left_anti").unionByName(latest)
        else:
            merged = top_per_key(current.unionByName(latest), keys, order)
        staged = f"{batch_dir}/attempt={uuid.uuid4().hex}"
        # Only a write to a new folder leaves the _SUCCESS file by which a replay knows that staging was complete.
        partitioned_write(merged, staged, partition_by, mode="errorifexists")
        latest.unpersist()
    staged_rows = spark.read.schema(schema).parquet(staged)
    values = [r[0] for r in staged_rows.select(part).distinct().collect()]
    partitioned_write(staged_rows, path, partition_by, mode="overwrite")
    return values


def read_table_at(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    path: str,
    spec: TableSpec = BUS_STATUS,
    ordering: str = "event_time",
    table: str | None = None,
    job: str | None = None,
) -> list:
    """Apply one batch of state rows (report columns + position) to the state table.

    ``ordering="event_time"`` keeps the newest image per key whatever the
    batch boundaries; ``"arrival"`` lets each batch's newest image replace the
    stored row.  ``table`` (``db.name``) is created in the catalog on first
    use and gets every new partition registered.
    """
    rule = {"event_time": "newest", "arrival": "replace"}[ordering]
    values = merge_batch(
        spark, batch, batch_id, path, state_schema(spec), list(spec.state_key), state_order(spec), list(spec.partition_by), rule, job
    )
    if table and values:
        catalog_sync(spark, table, path, spec)
        # A batch tells the values of the first level; with more levels, the folders tell the rest.
        partition_sync(spark, table, list(spec.partition_by), values if len(spec.partition_by) == 1 else None)
    return values


def table_location(spark: SparkSession, table: str) -> str | None:
    """Folder of a catalog table; null without such a table."""
    if not spark.catalog.tableExists(table):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def register_table(spark: SparkSession, table: str, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Register a partitioned table by name over ``path``.

    An entry pointing elsewhere is replaced; the table is external, so
    dropping the entry leaves its files alone.
    """
    db = table.split(".")[0] if "." in table else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    loc = table_location(spark, table)
    if loc is not None:
        if loc.rstrip("/").replace("file:", "") == path.rstrip("/").replace("file:", ""):
            return
        spark.sql(f"DROP TABLE {table}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'")


def catalog_sync(spark: SparkSession, table: str, path: str, spec: TableSpec = BUS_STATUS, schema: T.StructType | None = None) -> None:
    """Register the state table of ``spec`` by name over ``path``."""
    register_table(spark, table, path, schema or state_schema(spec), list(spec.partition_by))


def partition_sync(spark: SparkSession, table: str, columns: str | list[str], values: list | None = None) -> None:
    """Register partitions: the given values, or all folders found, dropping entries without one (a full repair).

    With several partition levels, ``columns`` lists them and each value is a tuple.
    """
    columns = [columns] if isinstance(columns, str) else columns
    if values is None:
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    else:
        rows = [v if isinstance(v, tuple) else (v,) for v in values]
        known = [row for row in rows if None not in row]
        names = {f"v{i}_{j}": v for i, row in enumerate(known) for j, v in enumerate(row)}
        specs = " ".join("PARTITION (" + ", ".join(f"`{c}` = :v{i}_{j}" for j, c in enumerate(columns)) + ")" for i in range(len(known)))
        if specs:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}", names)
    spark.catalog.refreshTable(table)


def replace_table(spark: SparkSession, state: DataFrame, path: str, table: str | None, spec: TableSpec = BUS_STATUS) -> None:
    """Write a whole state table to a new ``path`` and point the catalog entry at it."""
    partitioned_write(state.select(*state_schema(spec).names), path, list(spec.partition_by))
    if table:
        catalog_sync(spark, table, path, spec)
        partition_sync(spark, table, spec.partition_by[0])
