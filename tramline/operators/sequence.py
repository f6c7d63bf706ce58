"""Gaps in integer sequences (topic offsets, auto-increment ids) at any size.

A window over a whole topic partition would sort all of its offsets in one
task.  Instead values are cut into fixed-width buckets: gaps inside a bucket
come from a window over that bucket alone, and gaps between buckets from a
second window over per-bucket bounds, which has one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def consecutive_gaps(df: DataFrame, groups: list[str], value: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per group, one row per pair of consecutive distinct values more than 1 apart.

    Output: the group columns, ``gap_start`` (lower + 1) and ``gap_end``
    (higher - 1).  Values are made distinct first, with map-side partial
    aggregation, so a value repeated by many copies cannot pile up in one
    window task.
    """
    v = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v")).distinct()
    v = v.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    inner_w = Window.partitionBy(*groups, "_b").orderBy("_v")
    inner = (
        v.withColumn("_next", F.lead("_v").over(inner_w))
        .where(F.col("_next") - F.col("_v") > 1)
        .select(*groups, (F.col("_v") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    bounds = v.groupBy(*groups, "_b").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    outer_w = Window.partitionBy(*groups).orderBy("_b")
    outer = (
        bounds.withColumn("_next", F.lead("_lo").over(outer_w))
        .where(F.col("_next") - F.col("_hi") > 1)
        .select(*groups, (F.col("_hi") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    return inner.unionByName(outer)
