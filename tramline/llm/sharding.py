"""Reproducible shuffle into shards: a keyed permutation of row numbers gives each row its shard and slot.

Rows are numbered without gaps in an order that depends on their contents only.  A Feistel network over pairs (a, b) with
a * b barely above the row count permutes the numbers; a result beyond the last row is permuted again until it is a row
(cycle walking).  The permuted number p lies in shard p mod shards, at slot p div shards, so shards differ by one row at most, and
whoever knows the seed and the row count can compute the place of any row number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 4096
ROUNDS = 6


def number_rows(rows: DataFrame, order: list[str], name: str, total: str) -> DataFrame:
    """Add each row's number from 0 and the row count.

    Rows are grouped by a hash of the ordering columns; groups follow each other, and rows lie in order inside theirs.
    No task sorts more than a group, and the table of group sizes that is broadcast has at most 4096 rows.  Rows equal in all
    these columns are interchangeable; nulls are values like others.
    """
    group = F.pmod(F.xxhash64(*order), F.lit(GROUPS))
    sizes = rows.groupBy(group.alias("_group")).count()
    before = F.sum("count").over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("count")
    sizes = sizes.select(F.col("_group").alias("_sized"), before.alias("_before"), F.sum("count").over(Window.partitionBy()).alias(total))
    inside = F.row_number().over(Window.partitionBy("_group").orderBy(*order)) - 1
    numbered = rows.withColumn("_group", group).withColumn("_inside", inside).join(F.broadcast(sizes), F.col("_group") == F.col("_sized"))
    return numbered.withColumn(name, F.col("_before") + F.col("_inside")).drop("_group", "_sized", "_before", "_inside")


def permute(number: Column, total: Column, seed: int) -> Column:
    """Where a row number from 0 to total - 1 goes; different numbers go to different places."""
    high = F.ceil(F.sqrt(total)).cast("long")
    low = F.ceil(total / high).cast("long")

    def once(x: Column) -> Column:
        def step(x: Column, turn: Column) -> Column:
            a, b = F.floor(x / low).cast("long"), x % low
            moved_a = F.pmod(a + F.pmod(F.xxhash64(b, turn, F.lit(seed)), high), high)
            moved_b = F.pmod(b + F.pmod(F.xxhash64(a, turn, F.lit(seed)), low), low)
            return F.when(turn % 2 == 0, moved_a * low + b).otherwise(a * low + moved_b)

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x, step)

    # A walk leaves the places beyond the last row after as many steps as there are such places, or sooner.
    first, beyond = once(number), F.greatest(high * low - total, F.lit(1))
    walked = F.aggregate(F.sequence(F.lit(1).cast("long"), beyond), first, lambda x, _: F.when(x < total, x).otherwise(once(x)))
    return F.when(first < total, first).otherwise(walked)


def shuffle_into_shards(rows: DataFrame, order: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps) to every row."""
    numbered = number_rows(rows, order, "_number", "_total").withColumn("_place", permute(F.col("_number"), F.col("_total"), seed))
    place = {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long")}
    return numbered.withColumns(place).drop("_number", "_total", "_place")
