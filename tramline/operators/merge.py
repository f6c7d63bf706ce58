"""Precombine and keyed merge: the upsert rules of the current-state table.

Two orderings are offered.  ``event_time`` keeps, per key, the image with the
greatest (event_time, record_id, binlog position): the result does not depend
on how messages are split into batches or in which order they arrive.
``arrival`` reproduces a plain upsert: each batch is reduced by event time,
then its rows replace stored rows of the same key even when they are older.

Reductions are ``groupBy(key).agg(max(struct(order..., row...)))``, which
Spark plans as a partial aggregation before the shuffle, so a hot key is
combined on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.spec import BUS_STATUS, LOG_POSITION, TableSpec


def state_order(spec: TableSpec = BUS_STATUS) -> list[str]:
    """Total order of images within a key: event order, then binlog position."""
    return [*spec.event_order, *LOG_POSITION]


def top_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str], smallest: bool = False) -> DataFrame:
    """One row per key: the row greatest (or smallest) by ``order``.

    Rows whose order values are all equal are copies; which copy survives does
    not matter.  Columns keep their names and order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = F.min(packed) if smallest else F.max(packed)
    out = df.groupBy(*keys).agg(agg.alias("_top"))
    return out.select(*[F.col(c) for c in keys], *[F.col(f"_top.{c}").alias(c) for c in order + rest]).select(*df.columns)


def precombine_latest(batch: DataFrame, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Reduce a batch to its newest image per state key."""
    return top_per_key(batch, spec.state_key, state_order(spec))


def keyed_merge(state: DataFrame, batch: DataFrame, spec: TableSpec = BUS_STATUS, ordering: str = "event_time") -> DataFrame:
    """Upsert ``batch`` into ``state`` as a pure transform.

    ``arrival``: matched keys are replaced whole by the batch's newest image,
    even an older one; new keys are added; other rows are kept.
    ``event_time``: the newest image per key over state and batch wins.
    """
    latest = precombine_latest(batch, spec)
    keys = list(spec.state_key)
    if ordering == "arrival":
        kept = state.join(latest.select(*keys), keys, "left_anti")
        return kept.unionByName(latest)
    if ordering == "event_time":
        return precombine_latest(state.unionByName(latest), spec)
    raise ValueError(f"unknown ordering {ordering!r}")


def latest_per(df: DataFrame, key: str, spec: TableSpec = BUS_STATUS) -> DataFrame:
    """Per ``key`` (the vehicle), the row with the greatest event order across partitions."""
    return top_per_key(df, [key], list(spec.event_order))


def first_per(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return top_per_key(df, keys, order, smallest=True)

