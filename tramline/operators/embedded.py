"""Table columns from the schemas that change messages embed, so that no captured table has to be declared."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from tramline import spec as wire
from tramline.spec import WireColumn

# Types of plain columns, and of those to which a logical type name gives another meaning.
_PLAIN = {
    "int8": (wire.WIRE_INT16, T.ShortType()),
    "int16": (wire.WIRE_INT16, T.ShortType()),
    "int32": (wire.WIRE_INT32, T.IntegerType()),
    "int64": (wire.WIRE_INT64, T.LongType()),
    "string": (wire.WIRE_STRING, T.StringType()),
    "boolean": (wire.WIRE_BOOLEAN, T.BooleanType()),
    "float": (wire.WIRE_NUMBER, T.DoubleType()),
    "double": (wire.WIRE_NUMBER, T.DoubleType()),
    "bytes": (wire.WIRE_STRING, T.StringType()),
}
_LOGICAL = {
    "io.debezium.time.Timestamp": (wire.WIRE_TIMESTAMP, T.TimestampType()),
    "io.debezium.time.MicroTimestamp": (wire.WIRE_MICROS, T.TimestampType()),
    "io.debezium.time.Date": (wire.WIRE_DATE, T.DateType()),
}
_DECIMAL_NAME = "org.apache.kafka.connect.data.Decimal"
_WIDENING = [wire.WIRE_INT16, wire.WIRE_INT32, wire.WIRE_INT64]


def column_of(field: dict) -> WireColumn:
    """One field of an embedded schema; binary columns stay base64 text."""
    kind = field.get("name")
    if kind == _DECIMAL_NAME:
        parameters = field.get("parameters", {})
        scale = int(parameters.get("scale", 0))
        return WireColumn(field["field"], wire.WIRE_DECIMAL, T.DecimalType(int(parameters.get("connect.decimal.precision", 38)), scale))
    if kind not in _LOGICAL and field["type"] not in _PLAIN:
        raise ValueError(f"column {field['field']} has the unknown type {field['type']}")
    return WireColumn(field["field"], *(_LOGICAL.get(kind) or _PLAIN[field["type"]]))


def table_columns(schema_json: str) -> list[WireColumn]:
    """The row image's columns in an envelope's embedded schema."""
    for member in json.loads(schema_json).get("fields") or []:
        if member.get("field") == "after":
            return [column_of(field) for field in member.get("fields") or []]
    return []


def merge_columns(known: list[WireColumn], found: list[WireColumn]) -> list[WireColumn]:
    """Known columns with those that are new behind them; an integer column may widen, but no column may change its kind."""
    merged = {c.name: c for c in known}
    for column in found:
        old = merged.setdefault(column.name, column)
        if old.wire in _WIDENING and column.wire in _WIDENING:
            merged[column.name] = max(old, column, key=lambda c: _WIDENING.index(c.wire))
        elif (old.wire, old.table_type) != (column.wire, column.table_type):
            raise ValueError(f"column {column.name} changed from {old.table_type.simpleString()} to {column.table_type.simpleString()}")
    return list(merged.values())
