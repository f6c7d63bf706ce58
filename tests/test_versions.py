"""Versions of the state table against the plain model, batch by batch, before and after an expiry."""

import datetime as dt
import os

import pytest

from tests import model
from tramline.operators.envelope import ok_changes
from tramline.operators.state import state_columns
from tramline.plans import streams
from tramline.sinks.versions import Expired, StateVersions
from tramline.sources.tables import read_topic


def daily_states(data_dir):
    """After each day with messages: the rows, and how many keys are new or replaced."""
    images, days = {}, {r["timestamp"].date() for r in model.rows(data_dir, "change_topic") if r["topic"] == model.MAIN}
    for rec in model.ok_images(data_dir):
        images.setdefault(rec["_arrival"][0].date(), []).append(rec)
    state, found = {}, {}
    for day in sorted(days):
        before = dict(state)
        for rec in images.get(day, []):
            key = (rec["routeId"], rec["id"])
            if key not in state or model._order_key(rec) > model._order_key(state[key][0]):
                state[key] = (rec, day)
        rows = {(*model.report_tuple(rec), since) for rec, since in state.values()}
        found[day] = (rows, len(state) - len(before), sum(state[k] != before[k] for k in before))
    return found


def rows(df):
    got = [tuple(r) for r in df.select(*model.FIELDS, "written_batch").collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_every_day_can_be_read_back(spark, data_dir, scratch):
    want = daily_states(data_dir)
    versions = streams.daily_versions(spark, data_dir, scratch)
    assert versions.batches() == sorted(want)
    for day in [*sorted(want)[::6], max(want)]:
        assert rows(versions.state_at(day)) == want[day][0]
    assert rows(versions.state_at(dt.date(2030, 1, 1))) == want[max(want)][0]
    assert versions.state_at(dt.date(2020, 1, 1)).count() == 0
    asked = dt.date(2026, 3, 21)
    assert rows(streams.state_by_batch(spark, data_dir)) == want[max(d for d in want if d <= asked)][0]


def test_expiry_keeps_the_latest_batches(spark, data_dir, scratch):
    want = daily_states(data_dir)
    versions = streams.daily_versions(spark, data_dir, scratch)
    kept = sorted(want)[-10:]
    for _ in range(2):
        assert versions.expire(10) == []
        history = {r["batch"]: tuple(r)[1:] for r in versions.history().collect()}
        assert history == {d: (len(want[d][0]), *want[d][1:]) for d in kept}
        assert rows(versions.state_at(kept[0])) == want[kept[0]][0] and rows(versions.state_at(kept[-1])) == want[kept[-1]][0]
        with pytest.raises(Expired):
            versions.state_at(sorted(want)[-11])
    left = {name for name in os.listdir(f"{scratch}/changes") if name.startswith("batch=")}
    assert left <= {f"batch={d}" for d in kept}
    assert {tuple(r) for r in streams.state_version_retention(spark, data_dir).collect()} == {(d, *n) for d, n in history.items()}


def test_batches_one_by_one_give_the_same_versions(spark, data_dir, scratch):
    changes = ok_changes(read_topic(spark, data_dir))
    # Numbered batches, one of them written twice, and one that brings nothing.
    cuts = [None, dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 20), None]
    whole = StateVersions(spark, f"{scratch}/whole", "bigint", copy_every=2)
    for number in (0, 1, 2, 2, 3):
        low, high = cuts[number], cuts[number + 1]
        part = changes.where(("true" if low is None else f"timestamp >= '{low}'") + ("" if high is None else f" and timestamp < '{high}'"))
        whole.add(part.selectExpr(*state_columns(), f"{number}L as batch"), spark.createDataFrame([(number,)], "batch bigint"))
    assert whole.batches() == [0, 1, 2, 3]
    got = {tuple(r) for r in whole.state_at(3).select(*model.FIELDS).collect()}
    assert got == {model.report_tuple(r) for r in model.current_state(data_dir).values()}
    # What an earlier run wrote is named, not deleted.
    later = StateVersions(spark, f"{scratch}/whole", "bigint", copy_every=2)
    assert later.expire(1) and os.path.isdir(f"{scratch}/whole/changes/batch=0")
    with pytest.raises(Expired):
        later.state_at(2)
    assert {tuple(r) for r in later.state_at(3).select(*model.FIELDS).collect()} == got


def test_no_batches(spark, scratch):
    versions = StateVersions(spark, scratch)
    assert versions.batches() == [] and versions.expire() == [] and versions.history().count() == 0
    assert versions.state_at(dt.date(2026, 3, 1)).count() == 0
