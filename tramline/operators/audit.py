"""Compare a mirrored table with its source by digests, and row by row only where those differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.spec import BUS_STATUS, TableSpec

RANGE = 10_000
# Up to so many differing ranges (8 bytes each) go to every task; beyond, rows are shuffled to them.
BROADCAST_RANGES = 1_000_000


def range_digests(rows: DataFrame, spec: TableSpec = BUS_STATUS, width: int = RANGE) -> DataFrame:
    """Rows and a digest of all their values for each range of record keys; what leaves a task is one row for each of its ranges."""
    # A hash passes over nulls, so whether a value is null is hashed along with it.
    values = [part for c in spec.columns for part in (F.col(c.name), F.col(c.name).isNull())]
    return rows.groupBy(F.floor(F.col(spec.record_key) / width).alias("range")).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("digest")
    )


def differing_ranges(source: DataFrame, mirror: DataFrame, spec: TableSpec = BUS_STATUS, width: int = RANGE) -> DataFrame:
    """Ranges of record keys in which the tables are not equal."""
    a, b = (range_digests(rows, spec, width).select("range", F.struct("rows", "digest").alias(name)) for rows, name in ((source, "a"), (mirror, "b")))
    return a.join(b, "range", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("range")


def audit_mirror(source: DataFrame, mirror: DataFrame, spec: TableSpec = BUS_STATUS, width: int = RANGE) -> DataFrame:
    """Record keys on which both tables disagree: ``problem`` is missing, extra or different, ``differing`` names the columns.

    Both tables should be stored ones, since they are read twice: once for digests, and once, without a shuffle, for the rows of ranges that differ.
    """
    key, names = spec.record_key, [c.name for c in spec.columns if c.name != spec.record_key]
    ranges = differing_ranges(source, mirror, spec, width).checkpoint()
    if ranges.count() <= BROADCAST_RANGES:
        ranges = F.broadcast(ranges)

    def suspects(rows: DataFrame, side: str) -> DataFrame:
        own = rows.join(ranges, F.floor(F.col(key) / width) == F.col("range"), "left_semi")
        return own.select(key, F.struct(*[F.col(c.name).cast(c.table_type).alias(c.name) for c in spec.columns if c.name != key]).alias(side))

    both = suspects(source, "_source").join(suspects(mirror, "_mirror"), key, "full")
    unequal = F.array_compact(F.array(*[F.when(~F.col("_source")[n].eqNullSafe(F.col("_mirror")[n]), F.lit(n)) for n in names]))
    problem = F.when(F.col("_mirror").isNull(), "missing").when(F.col("_source").isNull(), "extra").when(F.size(unequal) > 0, "different")
    differing = F.when(F.col("problem") == "different", F.col("_unequal")).otherwise(F.array().cast("array<string>"))
    return both.select(key, problem.alias("problem"), unequal.alias("_unequal")).where("problem is not null").select(key, "problem", differing.alias("differing"))
