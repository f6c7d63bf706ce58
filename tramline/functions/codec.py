"""Wire-format codecs as Column expressions (JVM-side, inside whole-stage codegen).

The capture connector writes DECIMAL columns as base64 text of the big-endian
two's-complement unscaled integer, timestamps as epoch milliseconds and
booleans as small integers.  These helpers convert both ways without any
Python per-row code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramline.spec import WIRE_DATE, WIRE_DECIMAL, WIRE_FLAG, WIRE_MICROS, WIRE_TIMESTAMP, WireColumn

# Unscaled values are decoded through a signed 64-bit integer.
_MAX_DECIMAL_BYTES = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_from_base64(c: Column | str, dtype: T.DecimalType) -> Column:
    """Base64 two's-complement unscaled integer -> decimal(p, s).

    Invalid base64, an empty value, more than eight bytes, or a value that does
    not fit ``dtype`` give null.
    """
    raw = F.try_to_binary(_col(c), F.lit("base64"))
    h = F.hex(raw)
    # Sign-extend to 16 hex digits, then read the digits as a signed long.
    fill = F.when(F.substring(h, 1, 1) >= F.lit("8"), F.lit("F")).otherwise(F.lit("0"))
    signed = F.conv(F.lpad(h, 16, fill), 16, -10)
    unscaled = signed.try_cast("decimal(20,0)")
    # Exact decimal arithmetic: never pass through a double.
    scaled = unscaled * F.expr(f"CAST(1E-{dtype.scale} AS DECIMAL({dtype.scale + 1},{dtype.scale}))")
    ok = (F.length(raw) >= 1) & (F.length(raw) <= _MAX_DECIMAL_BYTES)
    return F.when(ok, scaled.try_cast(dtype))


def decimal_to_base64(c: Column | str, scale: int) -> Column:
    """decimal -> base64 of the shortest big-endian two's-complement unscaled value."""
    u = (_col(c) * F.expr(f"CAST(1E{scale} AS DECIMAL({scale + 1},0))")).cast("bigint")
    magnitude = F.when(u < 0, F.bitwise_not(u)).otherwise(u)
    nbytes = (F.floor(F.length(F.bin(magnitude)) / 8) + 1).cast("int")
    digits = F.right(F.lpad(F.hex(u), 16, "0"), nbytes * 2)
    return F.base64(F.unhex(digits))


def flag_to_boolean(c: Column | str) -> Column:
    """Small-integer flag -> boolean: null stays null, 0 is false, else true."""
    c = _col(c)
    return F.when(c.isNotNull(), c != 0)


def boolean_to_flag(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c, F.lit(1)).when(~c, F.lit(0)).cast("smallint")


# Years 1 to 9999, in milliseconds since 1970.
TIMESTAMP_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds -> timestamp; null outside the years that a timestamp can hold."""
    c = _col(c)
    return F.when(c.between(*TIMESTAMP_MILLIS), F.timestamp_millis(c))


def timestamp_to_millis(c: Column | str) -> Column:
    return F.unix_millis(_col(c).cast("timestamp"))


def decode_wire(column: WireColumn, c: Column) -> Column:
    """One wire-typed field -> its table type."""
    if column.wire == WIRE_DECIMAL:
        return decimal_from_base64(c, column.table_type)
    if column.wire == WIRE_TIMESTAMP:
        return millis_to_timestamp(c)
    if column.wire == WIRE_FLAG:
        return flag_to_boolean(c)
    if column.wire == WIRE_DATE:
        return F.date_from_unix_date(c)
    if column.wire == WIRE_MICROS:
        return F.timestamp_micros(c)
    return c.cast(column.table_type)


def encode_wire(column: WireColumn, c: Column) -> Column:
    """One table-typed field -> its wire type (the JSON value the connector writes)."""
    if column.wire == WIRE_DECIMAL:
        return decimal_to_base64(c, column.table_type.scale)
    if column.wire == WIRE_TIMESTAMP:
        return timestamp_to_millis(c)
    if column.wire == WIRE_FLAG:
        return boolean_to_flag(c)
    if column.wire == WIRE_DATE:
        return F.unix_date(c)
    if column.wire == WIRE_MICROS:
        return F.unix_micros(c)
    return c.cast(column.wire_spark_type)
