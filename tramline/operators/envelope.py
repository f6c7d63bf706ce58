"""Change envelopes: parse, classify, flatten and decode.

A message value is a JSON change envelope ``{schema, payload{before, after,
source, op, ts_ms}}``.  The big embedded ``schema`` member is skipped by the
parser; ``before`` and ``after`` are first kept as their compact JSON text so
that each image can be type-checked against the spec and parsed on its own.
Each parse runs once per message: parsed values are produced by a generator
(``explode`` of a one-element array), which Catalyst does not inline into
later filters.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramline.functions.codec import decode_wire
from tramline.functions.text import is_utf8, utf8_text
from tramline.spec import BUS_STATUS, LOG_POSITION, SOURCE_SCHEMA, WIRE_BOOLEAN, WIRE_NUMBER, TableSpec, WireColumn

OPS = ("c", "u", "d", "r")
TOMBSTONE, MALFORMED, DELETE, MISSING_REQUIRED, OK = "tombstone", "malformed", "delete", "missing_required", "ok"
CLASSES = (TOMBSTONE, MALFORMED, DELETE, MISSING_REQUIRED, OK)


# Put behind a value to see whether it ends where its object ends: whatever else the value holds makes another list of the two.
_END_MARK = "end of value"
_END = f',{{"payload":{{"op":"{_END_MARK}"}}}}]'


def envelope_schema(embedded: bool = False) -> T.StructType:
    """Declared envelope schema: images as raw JSON text, the rest typed; ``embedded`` adds the embedded schema as text."""
    payload = T.StructType(
        [
            T.StructField("before", T.StringType()),
            T.StructField("after", T.StringType()),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    own = [T.StructField("schema", T.StringType())] if embedded else []
    return T.StructType([*own, T.StructField("payload", payload)])


def once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name`` so that it is evaluated once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _json_kind(column: WireColumn) -> str:
    """JSON type of a column's values: integer, boolean, number or text (which base64 decimals are, too)."""
    if column.wire_is_integer:
        return "integer"
    return column.wire if column.wire in (WIRE_BOOLEAN, WIRE_NUMBER) else "text"


# What a value of another type than the given one, and other than null, starts with.
_OTHER_START = {"integer": "(?:[^-0-9n]|-?[0-9]+[.eE])", "text": '[^"n]', WIRE_BOOLEAN: "[^tfn]", WIRE_NUMBER: "[^-0-9n]"}
_VARIANT_KINDS = {"integer": "VOID|BIGINT", "text": "VOID|STRING", WIRE_BOOLEAN: "VOID|BOOLEAN", WIRE_NUMBER: r"VOID|BIGINT|DOUBLE|DECIMAL\(.*"}


def _wrong_type_pattern(spec: TableSpec) -> str:
    """Regex over a compact image text that matches a field of the wrong JSON type.

    Keys are anchored to an object delimiter, so text inside string values cannot match.
    """
    parts = []
    for kind, start in _OTHER_START.items():
        names = "|".join(re.escape(c.name) for c in spec.columns if _json_kind(c) == kind)
        if names:
            parts.append(f'[{{,]"(?:{names})":{start}')
    return "|".join(parts)


def _suspect_members(image_json: Column, spec: TableSpec) -> Column:
    """An image's own members in their JSON types, for the few images that the pattern finds; else null.

    The pattern also matches members of nested objects, which do not matter.
    """
    members = T.StructType([T.StructField(n, T.VariantType()) for n in spec.names])
    return F.when(image_json.rlike(_wrong_type_pattern(spec)), F.from_json(image_json, members))


def _wrong(members: Column, column: WireColumn) -> Column:
    """Whether the member of that name holds another JSON type than its wire type."""
    kind = F.schema_of_variant(members[column.name])
    return F.coalesce(~kind.rlike(f"^(?:{_VARIANT_KINDS[_json_kind(column)]})$"), F.lit(False))


def _image_wrong_type(image_json: Column, members: Column, spec: TableSpec) -> Column:
    """Whether the image is no object or one of its fields holds another JSON type."""
    own = reduce(or_, [_wrong(members, c) for c in spec.columns])
    return F.coalesce(~image_json.startswith("{"), F.lit(False)) | (members.isNotNull() & own)


def open_envelopes(messages: DataFrame, embedded: bool = False) -> DataFrame:
    """Parse each message value against the declared envelope schema, whatever table it is about.

    Adds ``utf8_ok``, ``has_payload``, ``op``, ``source``, ``capture_ts_ms`` and the raw image texts ``before_json`` and ``after_json``;
    with ``embedded`` also the embedded schema as ``schema_json``.
    """
    df = messages.withColumn("utf8_ok", is_utf8("value"))
    # Only invalid values pay for the repair; valid ones are parsed as they are.
    text = F.when(F.col("utf8_ok"), F.col("value").cast("string")).otherwise(utf8_text("value"))
    df = once(df, F.from_json(F.concat(F.lit("["), text, F.lit(_END)), T.ArrayType(envelope_schema(embedded))), "_all")
    alone = (F.size("_all") == 2) & (F.get("_all", F.lit(1))["payload"]["op"] == _END_MARK)
    df = df.withColumn("_env", F.when(alone, F.get("_all", F.lit(0))))
    return df.select(
        *messages.columns,
        "utf8_ok",
        F.col("_env.payload").isNotNull().alias("has_payload"),
        F.col("_env.payload.op").alias("op"),
        F.col("_env.payload.source").alias("source"),
        F.col("_env.payload.ts_ms").alias("capture_ts_ms"),
        F.col("_env.payload.before").alias("before_json"),
        F.col("_env.payload.after").alias("after_json"),
        *([F.col("_env.schema").alias("schema_json")] if embedded else []),
    )


def type_images(df: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Add the wire-typed images ``before`` and ``after`` of opened envelopes, and ``images_typed``.

    A field holding another JSON type is null, the other fields keep their values; ``images_typed`` tells that no field of either image
    holds a JSON type other than its wire type.
    """
    wire = spec.wire_schema()
    images = F.struct(
        F.from_json("before_json", wire).alias("before"),
        F.from_json("after_json", wire).alias("after"),
        _suspect_members(F.col("before_json"), spec).alias("before_members"),
        _suspect_members(F.col("after_json"), spec).alias("after_members"),
    )
    df = once(df, images, "_img")
    before_bad = _image_wrong_type(F.col("before_json"), F.col("_img.before_members"), spec)
    after_bad = _image_wrong_type(F.col("after_json"), F.col("_img.after_members"), spec)
    return df.select(
        *[c for c in df.columns if c != "_img"],
        _strict(F.col("_img.before"), F.col("_img.before_members"), spec).alias("before"),
        _strict(F.col("_img.after"), F.col("_img.after_members"), spec).alias("after"),
        (~(before_bad | after_bad)).alias("images_typed"),
    )


def parse_envelopes(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Messages with their opened envelopes and typed images."""
    return type_images(open_envelopes(messages), spec)


def _strict(image: Column, members: Column, spec: TableSpec) -> Column:
    """Null the text fields that hold another JSON type.

    The JSON reader turns a number into text for a string field; integer
    fields already come out null on a type mismatch.  Only images flagged as
    badly typed take the slower per-field path.
    """
    fields = []
    for c in spec.columns:
        value = image[c.name]
        if not c.wire_is_integer:
            value = F.when(~_wrong(members, c), value)
        fields.append(value.alias(c.name))
    return F.when(members.isNull(), image).otherwise(F.when(image.isNotNull(), F.struct(*fields)))


def message_class(spec: TableSpec = BUS_STATUS) -> Column:
    """Class of a parsed message; the first rule that applies wins."""
    after = F.col("after")
    missing = after.isNull()
    for name in spec.required:
        missing = missing | after[name].isNull()
    malformed = (
        ~F.col("utf8_ok")
        | ~F.col("has_payload")
        | ~F.coalesce(F.col("op").isin(*OPS), F.lit(False))
        | ~F.col("images_typed")
    )
    return (
        F.when(F.col("value").isNull(), F.lit(TOMBSTONE))
        .when(malformed, F.lit(MALFORMED))
        .when(F.col("op") == "d", F.lit(DELETE))
        .when(missing, F.lit(MISSING_REQUIRED))
        .otherwise(F.lit(OK))
    )


def classify(messages: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Parsed messages with their quarantine ``class``."""
    return parse_envelopes(messages, spec).withColumn("class", message_class(spec))


def decode_image(image: Column | str, spec: TableSpec = BUS_STATUS) -> Column:
    """Wire-typed image struct -> struct of table types (null stays null)."""
    img = F.col(image) if isinstance(image, str) else image
    fields = [decode_wire(c, img[c.name]).alias(c.name) for c in spec.columns]
    return F.when(img.isNotNull(), F.struct(*fields))


def log_position() -> list[Column]:
    """The binlog position columns of a parsed message, in order."""
    return [F.col(f"source.{p}").alias(p) for p in LOG_POSITION]


def flatten_image(df: DataFrame, image: str, spec: TableSpec = BUS_STATUS, decoded: bool = False) -> list[Column]:
    """The image's fields as top-level columns."""
    img = F.col(image)
    if decoded:
        return [decode_wire(c, img[c.name]).alias(c.name) for c in spec.columns]
    return [img[c].alias(c) for c in spec.names]


def ok_changes(
    messages: DataFrame,
    spec: TableSpec = BUS_STATUS,
    ops: tuple[str, ...] = ("c", "r", "u"),
    topic: str | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Ok messages of one topic, with the decoded after image flattened.

    Keeps the arrival columns (topic, partition, offset, timestamp), ``op``,
    the binlog position and ``capture_ts_ms``.  ``extra`` names members of the
    after image outside the spec (columns the source gained later), returned
    as text.  The topic filter reaches the Parquet scan.
    """
    topic = spec.topic if topic is None else topic
    msgs = messages.where(F.col("topic") == topic)
    df = classify(msgs, spec).where((F.col("class") == OK) & F.col("op").isin(*ops))
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "op",
        *log_position(),
        F.col("source.ts_ms").alias("source_ts_ms"),
        "capture_ts_ms",
        *flatten_image(df, "after", spec, decoded=True),
        *[F.get_json_object("after_json", f"$.{name}").alias(name) for name in extra],
    )
