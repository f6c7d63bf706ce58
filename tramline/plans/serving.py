"""Serving: the landed tables and the state table as SQL views for ad hoc monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.sources.tables import TABLES, read_table, read_topic


def register_views(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> list[str]:
    """Create temporary views over the landed tables (and ``bus_state`` if given).

    Queries across the source log and the lake table then run with
    ``spark.sql``; Catalyst plans them like any other job.
    """
    names = []
    for name in TABLES:
        df = read_topic(spark, data_dir) if name == "change_topic" else read_table(spark, data_dir, name)
        df.createOrReplaceTempView(name)
        names.append(name)
    if state is not None:
        state.createOrReplaceTempView("bus_state")
        names.append("bus_state")
    return names


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str, state: DataFrame | None = None) -> DataFrame:
    """Run one monitoring query over the registered views."""
    register_views(spark, data_dir, state)
    return spark.sql(sql)
