"""Stored schemas of the keyed tables the streaming jobs maintain."""

from __future__ import annotations

from pyspark.sql import types as T

from tramline.spec import BUS_STATUS, LOG_POSITION, SOURCE_SCHEMA, TableSpec


def columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


ROUTE_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("routeId", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("reports", T.LongType()),
        T.StructField("kph_sum", T.LongType()),
        T.StructField("kph_n", T.LongType()),
        T.StructField("max_kph", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)

# Record ids as bitmaps per range of ids, with how many of them are in the source table.
ID_BITMAP_SCHEMA = columns(bucket=T.LongType(), seen=T.BinaryType(), gone=T.BinaryType(), reports=T.LongType(), part=T.LongType())

THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("tombstones", T.LongType()),
        T.StructField("value_bytes", T.LongType()),
        T.StructField("last_sent", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def mirror_schema(spec: TableSpec = BUS_STATUS) -> T.StructType:
    pos = [T.StructField(p, SOURCE_SCHEMA[p].dataType) for p in LOG_POSITION]
    return T.StructType(
        [T.StructField("_rid", T.LongType())] + pos + [T.StructField("op", T.StringType())]
        + list(spec.table_schema().fields) + [T.StructField("bucket", T.LongType())]
    )
