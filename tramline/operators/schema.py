"""Message schemas: inference over a whole topic and embedded schema versions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramline.functions.text import utf8_text
from tramline.operators.envelope import once

# Embedded connector schema, down to the columns of the row images.
_FIELD = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("optional", T.BooleanType()),
    ]
)
_EMBEDDED = T.StructType(
    [
        T.StructField(
            "fields",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("field", T.StringType()),
                        T.StructField("fields", T.ArrayType(_FIELD)),
                    ]
                )
            ),
        )
    ]
)


_END_MARK = "end of value"


def json_object_texts(messages: DataFrame) -> DataFrame:
    """Values that parse as JSON objects, decoded as UTF-8, one line each.

    Raw line breaks can only sit between tokens of valid JSON, so they are
    replaced by spaces to keep one document per line.
    """
    text = utf8_text("value")
    df = messages.select(text.alias("value"))
    # Text behind the object, or a second object, moves the end mark to another place of the list, or out of it.
    parsed = F.try_parse_json(F.concat(F.lit("["), "value", F.lit(f',"{_END_MARK}"]')))
    alone = F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _END_MARK, F.lit(False))
    valid = alone & F.col("value").rlike(r"^\s*\{")
    return df.where(valid).select(F.regexp_replace("value", r"[\r\n]", " ").alias("value"))


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.LongType | T.IntegerType | T.ShortType | T.ByteType):
        return "bigint"
    if isinstance(dt, T.DecimalType):
        return "bigint" if dt.scale == 0 else "double"
    if isinstance(dt, T.DoubleType | T.FloatType):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "string"


def leaf_paths(dt: T.DataType, prefix: tuple[str, ...] = ()) -> list[tuple[list[str], str]]:
    """Leaf field paths of a schema; array elements add no name."""
    if isinstance(dt, T.StructType):
        out = []
        for f in dt.fields:
            out.extend(leaf_paths(f.dataType, (*prefix, f.name)))
        return out
    if isinstance(dt, T.ArrayType):
        return leaf_paths(dt.elementType, prefix)
    return [(list(prefix), _type_name(dt))]


def seed_schema(spark: SparkSession, path: str, multiline: bool | None = None) -> T.StructType:
    """Schema of a sample message file, one document per line or pretty-printed.

    With ``multiline=None`` the file is read one document per line first; a
    result that is only the corrupt-record column means the file is
    pretty-printed, and it is read again as whole-file documents.
    """
    if multiline is not None:
        return spark.read.option("multiLine", str(multiline).lower()).json(path).schema
    schema = spark.read.json(path).schema
    if [f.name for f in schema.fields] == ["_corrupt_record"]:
        schema = spark.read.option("multiLine", "true").json(path).schema
    return schema


_QUOTED = re.compile(r"(`(?:[^`]|``)*`)")


def _struct_ddl(variant_type: str) -> str:
    """A merged variant type as a Spark DDL type (outside quoted field names).

    Objects become structs; a field seen with clashing kinds (``VARIANT``)
    or only as null (``VOID``) becomes text.
    """
    parts = _QUOTED.split(variant_type)
    for i in range(0, len(parts), 2):
        t = parts[i].replace("OBJECT<", "STRUCT<")
        t = re.sub(r"\b(VARIANT|VOID)\b(?!\s*:)", "STRING", t)
        parts[i] = t
    return "".join(parts)


# Digits put behind an empty fraction (5.0), which would otherwise count as an integer.
_FRACTION_MARK = "0271828"


def infer_schema_merged(texts: DataFrame) -> T.StructType:
    """Schema of every JSON object in ``texts.value``, merged in one aggregation; other values are ignored.

    Each value is parsed once, to a variant, and ``schema_of_variant_agg`` merges the
    types with partial aggregation, so nothing is written: integers stay
    bigint, integers mixed with other numbers widen, any other mix (including
    object against leaf) is variant and reads as text.  A number written with
    a fraction is no integer, also when the fraction is zero.
    """
    marked = F.regexp_replace("value", r"([:\[,]\s*-?[0-9]+\.0+)(?=\s*[,\]}])", f"$1{_FRACTION_MARK}")
    # As in json_object_texts, the end mark tells whether the object is all that the value holds.
    both = F.try_parse_json(F.concat(F.lit("["), marked, F.lit(f',"{_END_MARK}"]')))
    parsed = once(texts.where(F.col("value").rlike(r"^\s*\{")), both, "_all")
    alone = parsed.where(F.try_variant_get("_all", "$[1]", "string") == _END_MARK)
    type_text = alone.agg(F.schema_of_variant_agg(F.try_variant_get("_all", "$[0]", "variant"))).collect()[0][0]
    if not type_text:
        return T.StructType([])
    # Member names may hold such a number too.
    return T.DataType.fromDDL(_struct_ddl(type_text.replace(_FRACTION_MARK, "")))


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    rows = [(path, kind) for path, kind in leaf_paths(schema)]
    return spark.createDataFrame(rows, "path array<string>, type string")


def schema_versions(messages: DataFrame) -> DataFrame:
    """Embedded schema versions of the ``after`` image per topic, with first carrier.

    The embedded schema is extracted as text and grouped before its fields
    are parsed, so that parse runs once per distinct schema rather than once
    per message.
    """
    # One parse per message checks the whole value, up to the end mark behind it, and copies the schema member out as text.
    probe = T.ArrayType(T.StructType([T.StructField("schema", T.StringType())]))
    valid_utf8 = F.is_valid_utf8(F.col("value").cast("string"))
    df = messages.where(F.col("value").isNotNull() & valid_utf8).select(
        "topic",
        F.from_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f',{{"schema":"{_END_MARK}"}}]')), probe).alias("_p"),
        F.struct("timestamp", "partition", "offset").alias("_first"),
    )
    alone = (F.size("_p") == 2) & (F.get("_p", F.lit(1))["schema"] == _END_MARK)
    df = df.where(alone).select("topic", F.get("_p", F.lit(0))["schema"].alias("_schema"), "_first").where("_schema is not null")
    texts = df.groupBy("topic", "_schema").agg(F.min("_first").alias("_first"))
    parsed = texts.select("topic", "_first", F.from_json("_schema", _EMBEDDED).alias("_s"))
    after = F.filter(F.col("_s.fields"), lambda f: f["field"] == "after")
    cols = F.transform(F.get(after, 0)["fields"], lambda f: F.struct(f["field"].alias("column_name"), f["type"].alias("wire_type"), f["optional"].alias("optional")))
    versions = parsed.select("topic", "_first", cols.alias("_cols")).where(F.col("_cols").isNotNull())
    versions = versions.groupBy("topic", "_cols").agg(F.min("_first").alias("_first"))
    w = Window.partitionBy("topic").orderBy("_first")
    versions = versions.withColumn("version", F.row_number().over(w))
    out = versions.select("topic", "version", "_first", F.posexplode("_cols").alias("_pos", "_c"))
    return out.select(
        "topic",
        F.col("version").cast("int").alias("version"),
        F.col("_first.timestamp").alias("first_timestamp"),
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.wire_type").alias("wire_type"),
        F.col("_c.optional").alias("optional"),
    )
