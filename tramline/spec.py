"""Table specs: one description drives parsing, decoding, checks and merges.

A :class:`TableSpec` lists a source table's columns with their wire type (how
the capture connector writes them into change envelopes) and their table type
(how the lake stores them), plus the keys used by the merge.  The bus report
table is one instance; any other captured table can be described the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Wire types of the change-envelope format and their JSON representation.
WIRE_INT16 = "int16"
WIRE_INT32 = "int32"
WIRE_INT64 = "int64"
WIRE_STRING = "string"
WIRE_DECIMAL = "decimal"  # bytes: base64 of the big-endian two's-complement unscaled value
WIRE_TIMESTAMP = "timestamp"  # int64 epoch milliseconds
WIRE_FLAG = "flag"  # int16 holding a boolean, 0 is false
WIRE_DATE = "date"  # int32 days since 1970
WIRE_MICROS = "micros"  # int64 epoch microseconds
WIRE_BOOLEAN = "boolean"
WIRE_NUMBER = "number"  # float or double

_INTEGER_WIRES = {WIRE_INT16, WIRE_INT32, WIRE_INT64, WIRE_TIMESTAMP, WIRE_FLAG, WIRE_DATE, WIRE_MICROS}


@dataclass(frozen=True)
class WireColumn:
    name: str
    wire: str
    table_type: T.DataType
    nullable: bool = True
    max_length: int | None = None

    @property
    def wire_spark_type(self) -> T.DataType:
        return {
            WIRE_INT16: T.ShortType(),
            WIRE_FLAG: T.ShortType(),
            WIRE_INT32: T.IntegerType(),
            WIRE_INT64: T.LongType(),
            WIRE_TIMESTAMP: T.LongType(),
            WIRE_STRING: T.StringType(),
            WIRE_DECIMAL: T.StringType(),
            WIRE_DATE: T.IntegerType(),
            WIRE_MICROS: T.LongType(),
            WIRE_BOOLEAN: T.BooleanType(),
            WIRE_NUMBER: T.DoubleType(),
        }[self.wire]

    @property
    def wire_is_integer(self) -> bool:
        return self.wire in _INTEGER_WIRES

    @property
    def connector_type(self) -> str:
        """Type name the connector writes into the embedded schema."""
        return {
            WIRE_FLAG: "int16", WIRE_TIMESTAMP: "int64", WIRE_DECIMAL: "bytes", WIRE_DATE: "int32", WIRE_MICROS: "int64", WIRE_NUMBER: "double",
        }.get(self.wire, self.wire)


@dataclass(frozen=True)
class TableSpec:
    """A captured table: columns, source key, state key, ordering and layout."""

    name: str
    server: str
    database: str
    columns: tuple[WireColumn, ...]
    record_key: str
    state_key: tuple[str, ...]
    event_order: tuple[str, ...]
    partition_by: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def topic(self) -> str:
        return f"{self.server}.{self.database}.{self.name}"

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> WireColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def wire_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.wire_spark_type, True) for c in self.columns])

    def table_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.table_type, True) for c in self.columns])


COORD = T.DecimalType(10, 8)

# The report table of the vehicle feed, as created in the source database:
# record_id is the auto-increment primary key; the lake keeps one row per
# (routeId, id), newest by event_time, partitioned by routeId.
BUS_STATUS = TableSpec(
    name="bus_status",
    server="fleetcdc",
    database="transit",
    columns=(
        WireColumn("record_id", WIRE_INT64, T.LongType(), nullable=False),
        WireColumn("id", WIRE_INT32, T.IntegerType(), nullable=False),
        WireColumn("routeId", WIRE_INT32, T.IntegerType(), nullable=False),
        WireColumn("directionId", WIRE_STRING, T.StringType(), max_length=40),
        WireColumn("predictable", WIRE_FLAG, T.BooleanType()),
        WireColumn("secsSinceReport", WIRE_INT32, T.IntegerType(), nullable=False),
        WireColumn("kph", WIRE_INT32, T.IntegerType(), nullable=False),
        WireColumn("heading", WIRE_INT32, T.IntegerType()),
        WireColumn("lat", WIRE_DECIMAL, COORD, nullable=False),
        WireColumn("lon", WIRE_DECIMAL, COORD, nullable=False),
        WireColumn("leadingVehicleId", WIRE_INT32, T.IntegerType()),
        WireColumn("event_time", WIRE_TIMESTAMP, T.TimestampType()),
    ),
    record_key="record_id",
    state_key=("routeId", "id"),
    event_order=("event_time", "record_id"),
    partition_by=("routeId",),
    required=("id", "routeId", "event_time"),
)

# Binlog position of a change: total order of the source's writes.
LOG_POSITION = ("server_id", "file", "pos", "row")

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("gtid", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("thread", T.LongType()),
        T.StructField("query", T.StringType()),
    ]
)

# Columns of a landed topic: the same as Spark's Kafka source.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Columns of a landed answer of the vehicle feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("route_id", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
