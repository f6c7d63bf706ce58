"""Order-dependent steps per key that stay parallel when one key is huge.

A window partitioned by the key alone sends all rows of a key to one task;
one bus can send a tenth of all reports.  These helpers add a bucket column
that follows the order (for example the hour of the event time), shuffle the
rows once by (key, bucket), run the window per (key, bucket), and carry state
across buckets through a second window over one summary row per (key,
bucket).  The per-bucket summary is aggregated from the same shuffled rows,
which are checkpointed, so the input is computed and shuffled once.  It grows
with the input, so it joins by merging, whatever small size Spark expects of
it: a broadcast would pass it whole through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramline.session import checkpoint_root


def _by_bucket(df: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """Rows shuffled by (key, bucket) and checkpointed to the shared folder.

    Both the window and the per-bucket summary read the checkpoint, which
    keeps its partitioning: the input is computed and shuffled once, and the
    lineage below stays short.
    """
    checkpoint_root(df.sparkSession)
    return df.withColumn("_bk", bucket).repartition(*keys, "_bk").checkpoint()


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str], bucket: Column, name: str = "prev", following: bool = False) -> DataFrame:
    """Add struct ``name`` holding ``order`` + ``carry`` of the row before (or after) each row.

    ``bucket`` must not decrease along ``order`` within a key.  The first
    (or last) row of a key gets null.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry if c not in order])
    d = _by_bucket(df, keys, bucket).withColumn("_pk", packed)
    sort = [F.col(c).desc() for c in order] if following else [F.col(c) for c in order]
    w = Window.partitionBy(*keys, "_bk").orderBy(*sort)
    d = d.withColumn("_in", F.lag("_pk").over(w))
    # Edge row of each bucket: the last one (or the first one, looking ahead).
    edge_value = F.min("_pk") if following else F.max("_pk")
    edge = d.groupBy(*keys, "_bk").agg(edge_value.alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy(F.col("_bk").desc() if following else F.col("_bk"))
    edge = edge.select(*keys, "_bk", F.lag("_edge").over(wb).alias("_across"))
    d = d.join(edge.hint("merge"), [*keys, "_bk"], "left")
    return d.withColumn(name, F.coalesce(F.col("_in"), F.col("_across"))).drop("_bk", "_pk", "_in", "_across")


def running_max_before(df: DataFrame, keys: list[str], order: list[str], value: Column, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over earlier rows of the key (null for the first)."""
    d = _by_bucket(df, keys, bucket).withColumn("_val", value)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max("_val").over(w))
    per_bucket = d.groupBy(*keys, "_bk").agg(F.max("_val").alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "_bk", F.max("_bmax").over(wb).alias("_across"))
    d = d.join(per_bucket.hint("merge"), [*keys, "_bk"], "left")
    best = F.when(F.col("_in").isNull(), F.col("_across")).when(F.col("_across").isNull(), F.col("_in")).otherwise(F.greatest("_in", "_across"))
    return d.withColumn(name, best).drop("_bk", "_val", "_in", "_across")


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: Column, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: how many rows up to and including this one have ``flag`` set."""
    d = _by_bucket(df, keys, bucket).withColumn("_f", F.when(flag, 1).otherwise(0))
    w = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.sum("_f").over(w))
    per_bucket = d.groupBy(*keys, "_bk").agg(F.sum("_f").alias("_bsum"))
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "_bk", F.coalesce(F.sum("_bsum").over(wb), F.lit(0)).alias("_across"))
    d = d.join(per_bucket.hint("merge"), [*keys, "_bk"], "left")
    return d.withColumn(name, (F.col("_in") + F.col("_across")).cast("bigint")).drop("_bk", "_f", "_in", "_across")


def sequence_numbers(df: DataFrame, groups: list[str], order: list[str], bucket: Column, start: Column, name: str) -> DataFrame:
    """Consecutive numbers per group in ``order``, the first being ``start``.

    ``start`` may be a literal or a scalar subquery.  No window spans a whole
    group: rows are numbered within buckets and offset by the sizes of the
    earlier buckets.
    """
    d = _by_bucket(df, groups, bucket)
    w = Window.partitionBy(*groups, "_bk").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    sizes = d.groupBy(*groups, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*groups).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*groups, "_bk", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_base"))
    d = d.join(sizes.hint("merge"), [*groups, "_bk"], "left")
    return d.withColumn(name, (start + F.col("_base") + F.col("_rn") - 1).cast("bigint")).drop("_bk", "_rn", "_base")
