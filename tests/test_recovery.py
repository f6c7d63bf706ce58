"""Crashes before and during publishing a batch; the replay restores the uninterrupted table."""

import os

import pytest
from pyspark.sql import functions as F

from tramline.operators.envelope import ok_changes
from tramline.operators.state import state_columns
from tramline.sinks import table as sink
from tramline.sources.tables import read_topic
from tests import model


class Crash(RuntimeError):
    pass


def _rows(spark, data_dir):
    return ok_changes(read_topic(spark, data_dir)).select(*state_columns())


def _table(spark, path):
    return sorted(tuple(r) for r in sink.read_state(spark, path).select(*model.FIELDS).collect())


@pytest.mark.parametrize("when", ["after_staging", "during_publish"])
def test_replay_after_crash_matches_uninterrupted(spark, data_dir, scratch, monkeypatch, when):
    rows = _rows(spark, data_dir)
    first, second = rows.where(F.col("record_id") % 2 == 0), rows.where(F.col("record_id") % 2 == 1)
    clean = f"{scratch}/clean"
    sink.upsert_batch(spark, first, 0, clean)
    sink.upsert_batch(spark, second, 1, clean)

    path = f"{scratch}/crashed"
    sink.upsert_batch(spark, first, 0, path)
    real_write = sink.partitioned_write

    def failing_write(df, target, partition_by, mode="overwrite"):
        if target == path:
            if when == "during_publish":
                # Publish part of the partitions, then fail.
                values = sorted(r[0] for r in df.select(partition_by[0]).distinct().collect())
                real_write(df.where(F.col(partition_by[0]).isin(values[: len(values) // 2])), target, partition_by, mode)
            raise Crash("publishing interrupted")
        real_write(df, target, partition_by, mode)

    monkeypatch.setattr(sink, "partitioned_write", failing_write)
    with pytest.raises(Crash):
        sink.upsert_batch(spark, second, 1, path)
    monkeypatch.setattr(sink, "partitioned_write", real_write)
    sink.upsert_batch(spark, second, 1, path)
    assert _table(spark, path) == _table(spark, clean)


def test_replay_restores_a_partition_removed_while_publishing(spark, data_dir, scratch, monkeypatch):
    rows = _rows(spark, data_dir)
    first, second = rows.where(F.col("record_id") % 2 == 0), rows.where(F.col("record_id") % 2 == 1)
    clean, path = f"{scratch}/clean", f"{scratch}/crashed"
    for target in (clean, path):
        sink.upsert_batch(spark, first, 0, target)
    sink.upsert_batch(spark, second, 1, clean)
    real_write = sink.partitioned_write

    def failing_write(df, target, partition_by, mode="overwrite"):
        if target == path:
            # The old partition is gone and the new one not there yet.
            gone = next(d for d in sorted(os.listdir(path)) if d.startswith("routeId="))
            os.rename(f"{path}/{gone}", f"{scratch}/gone")
            raise Crash("publishing interrupted")
        real_write(df, target, partition_by, mode)

    monkeypatch.setattr(sink, "partitioned_write", failing_write)
    with pytest.raises(Crash):
        sink.upsert_batch(spark, second, 1, path)
    monkeypatch.setattr(sink, "partitioned_write", real_write)
    sink.upsert_batch(spark, second, 1, path)
    assert _table(spark, path) == _table(spark, clean)


def test_a_new_query_does_not_publish_the_staging_of_an_old_one(spark, sf001, scratch, monkeypatch):
    rows = _rows(spark, sf001)
    first, second = rows.where(F.col("record_id") % 2 == 0), rows.where(F.col("record_id") % 2 == 1)
    for target, ids in ((f"{scratch}/clean", (0, 1)), (f"{scratch}/restarted", (0, 0))):
        for query, part, batch in zip("ab", (first, second), ids):
            monkeypatch.setattr(sink, "query_id", lambda _, query=query: query)
            sink.upsert_batch(spark, part, batch, target)
    assert _table(spark, f"{scratch}/restarted") == _table(spark, f"{scratch}/clean")
