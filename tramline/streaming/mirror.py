"""Mirror every captured table of a change stream, without declaring any.

Each topic is one source table and gets one stored table.  Columns, their types and the key come from the schemas and keys that the
messages carry, and are remembered beside the tables.  A new topic, or a column that a table gains later, appears with the batch that
first brings it: files written before simply lack the column, so it reads as null there.

A stored row is the last change of its key by log position, deletes included, so that an older message arriving later cannot bring
a deleted row back.  The columns that this takes start with two underscores.  Messages without key belong to tables without primary key,
which cannot be mirrored; they are left out, as are malformed messages and tombstones.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tramline.functions.codec import decode_wire
from tramline.functions.text import utf8_text
from tramline.operators.embedded import merge_columns, table_columns
from tramline.operators.envelope import OPS, open_envelopes, type_images
from tramline.sinks.table import merge_batch, read_table_at
from tramline.spec import LOG_POSITION, SOURCE_SCHEMA, TableSpec, WireColumn
from tramline.streaming.jobs import foreach_batch_sink

OP, BUCKET = "__op", "__bucket"
POSITION = [f"__{p}" for p in LOG_POSITION]
# Rows of a table with a single whole-number key are stored by ranges of so many keys, others in so many parts by hash.
RANGE, PARTS = 1_000_000, 64

_KNOWN = "topic string, keys array<string>, columns array<struct<name: string, wire: string, type: string>>"


def table_path(path: str, topic: str) -> str:
    return f"{path}/{quote(topic, safe='')}"


def known_tables(spark: SparkSession, path: str) -> dict[str, TableSpec]:
    """The mirrored tables by topic, with the columns known so far."""
    found: dict[str, TableSpec] = {}
    # Each version has the columns of the one before, maybe wider ones, and maybe more behind them.
    for row in sorted(read_table_at(spark, f"{path}/_columns", T.StructType.fromDDL(_KNOWN)).collect(), key=lambda r: len(r["columns"])):
        columns = [WireColumn(c["name"], c["wire"], T.DataType.fromDDL(c["type"])) for c in row["columns"]]
        before = list(found[row["topic"]].columns) if row["topic"] in found else []
        found[row["topic"]] = _spec(row["topic"], row["keys"], merge_columns(before, columns))
    return found


def _spec(topic: str, keys: list[str], columns: list[WireColumn]) -> TableSpec:
    return TableSpec(topic, "", "", tuple(columns), keys[0], tuple(keys), (), (BUCKET,), ())


def _remember(spark: SparkSession, path: str, spec: TableSpec) -> None:
    columns = [(c.name, c.wire, c.table_type.simpleString()) for c in spec.columns]
    spark.createDataFrame([(spec.name, list(spec.state_key), columns)], _KNOWN).coalesce(1).write.mode("append").parquet(f"{path}/_columns")


def stored_schema(spec: TableSpec) -> T.StructType:
    position = [T.StructField(f"__{p}", SOURCE_SCHEMA[p].dataType) for p in LOG_POSITION]
    return T.StructType([*spec.table_schema().fields, *position, T.StructField(OP, T.StringType()), T.StructField(BUCKET, T.LongType())])


def opened_changes(messages: DataFrame) -> DataFrame:
    """Whole envelopes with a known operation, with the names of their key's columns."""
    key = F.json_object_keys(F.get_json_object(utf8_text("key"), "$.payload"))
    df = open_envelopes(messages.where(F.col("value").isNotNull()), embedded=True)
    df = df.where(F.col("utf8_ok") & F.col("has_payload") & F.col("op").isin(*OPS))
    return df.select("topic", key.alias("keys"), "schema_json", "op", "source", "before_json", "after_json")


def table_changes(opened: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes of one table as stored rows; a delete keeps the row's last image."""
    df = type_images(opened.where(F.col("topic") == spec.name).drop("keys", "schema_json"), spec).where("images_typed")
    df = df.withColumn("_row", F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")))
    rows = df.select(
        *[decode_wire(c, F.col("_row")[c.name]).alias(c.name) for c in spec.columns],
        *[F.col("source")[p].alias(f"__{p}") for p in LOG_POSITION],
        F.col("op").alias(OP),
    )
    keys = [F.col(k) for k in spec.state_key]
    for key in keys:
        rows = rows.where(key.isNotNull())
    whole = len(keys) == 1 and isinstance(spec.column(spec.record_key).table_type, T.IntegralType)
    # As text, a key hashes alike before and after its column has widened.
    bucket = F.floor(keys[0] / RANGE) if whole else F.pmod(F.xxhash64(*[k.cast("string") for k in keys]), F.lit(PARTS))
    return rows.withColumn(BUCKET, bucket.cast("bigint"))


def learn_tables(spark: SparkSession, path: str, opened: DataFrame, known: dict[str, TableSpec]) -> list[str]:
    """Add to ``known`` what the batch's embedded schemas say, store what is new, and return the batch's topics.

    One row for each topic and schema version reaches the driver.
    """
    found = defaultdict(list)
    for row in opened.groupBy("topic", "schema_json", "keys").count().collect():
        if row["keys"]:
            found[row["topic"]].append(row)
    for topic, rows in found.items():
        before = known.get(topic)
        keys = list(before.state_key) if before else max(rows, key=lambda r: (r["count"], r["keys"]))["keys"]
        columns = list(before.columns) if before else []
        # Fewer columns first, so that those gained later come last.
        for schema in sorted({r["schema_json"] for r in rows if r["schema_json"]}, key=lambda s: (len(s), s)):
            columns = merge_columns(columns, table_columns(schema))
        if columns and (before is None or columns != list(before.columns)):
            known[topic] = _spec(topic, keys, columns)
            _remember(spark, path, known[topic])
    return [topic for topic in found if topic in known]


def start_all_tables_mirror(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a mirror of every source table in a folder of its own under ``path``."""
    known = known_tables(spark, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The cache stores a repeated schema text once for many rows.
        opened = opened_changes(batch).persist()
        try:
            for topic in learn_tables(spark, path, opened, known):
                spec = known[topic]
                merge_batch(spark, table_changes(opened, spec), batch_id, table_path(path, topic), stored_schema(spec), list(spec.state_key), POSITION, [BUCKET])
        finally:
            opened.unpersist()

    return foreach_batch_sink(stream, apply, "all_tables_mirror", checkpoint, trigger)


def read_mirror(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """One mirrored table as its source has it now."""
    return read_table_at(spark, table_path(path, spec.name), stored_schema(spec)).where(F.col(OP) != "d").select(*spec.names)


def read_all_mirrors(spark: SparkSession, path: str) -> DataFrame:
    """All mirrored tables in one, with their topic; columns that a table lacks are null."""
    tables = [read_mirror(spark, path, spec).select(F.lit(topic).alias("topic"), "*") for topic, spec in sorted(known_tables(spark, path).items())]
    found = tables[0] if tables else spark.createDataFrame([], "topic string")
    for table in tables[1:]:
        found = found.unionByName(table, allowMissingColumns=True)
    return found
