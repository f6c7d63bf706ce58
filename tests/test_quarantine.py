"""Repaired messages brought back into the state, against the plain model, repeated and interrupted."""

import json

import pytest
from pyspark.sql import functions as F

from tests import model
from tramline.plans import streams
from tramline.sinks.table import read_state
from tramline.sources.tables import read_table, read_topic, table_path
from tramline.streaming import quarantine


def newest(images):
    best = {}
    for rec in images:
        key = (rec["routeId"], rec["id"])
        if key not in best or model._order_key(rec) > model._order_key(best[key]):
            best[key] = rec
    return {k: model.report_tuple(r) for k, r in best.items()}


def image(p):
    return {**model.decode(p["after"]), "_pos": model.position(p)}


def expected(data_dir):
    """Rows with ``reapplied`` and ``changed``, and the messages that stay in quarantine."""
    repairs = {}
    for r in model.rows(data_dir, "message_repairs"):
        key = (r["topic"], r["partition"], r["offset"])
        if key not in repairs or r["repair_id"] > repairs[key]["repair_id"]:
            repairs[key] = r
    clean, again, count, left = [], {}, {}, {}
    for p in model.parsed(data_dir):
        at = (p["topic"], p["partition"], p["offset"])
        if p["topic"] != model.MAIN:
            continue
        if p["class"] == "ok":
            clean.append(image(p))
        elif p["class"] in ("malformed", "missing_required"):
            repaired = model.parse({**p, "value": repairs[at]["value"]}) if at in repairs else None
            if repaired and model.message_class(repaired) == "ok":
                again[at] = image(repaired)
            else:
                left[at] = p["class"]
    for rec in again.values():
        count[rec["routeId"], rec["id"]] = count.get((rec["routeId"], rec["id"]), 0) + 1
    before, after = newest(clean), newest([*clean, *again.values()])
    return {(*row, count.get(k, 0), before.get(k) != row) for k, row in after.items()}, left


def test_state_after_reprocessing_equals_the_model(spark, data_dir):
    df = streams.quarantine_reprocess(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    want, _ = expected(data_dir)
    assert df.columns == [*model.FIELDS, "reapplied", "changed"] and len(rows) == len(want) and set(rows) == want


def test_interrupted_and_repeated_moves_change_nothing(spark, data_dir, scratch, monkeypatch):
    streams.run_state_stream(spark, table_path(data_dir, "change_topic"), scratch, "event_time", None)
    state, bad, repairs = f"{scratch}/table", f"{scratch}/quarantine", read_table(spark, data_dir, "message_repairs")
    want, left = expected(data_dir)

    def stop(*_, **__):
        raise InterruptedError

    # Stopped once the release is stored, then once the state has it.
    monkeypatch.setattr(quarantine, "upsert_batch", stop)
    with pytest.raises(InterruptedError):
        quarantine.reprocess(spark, state, bad, repairs)
    monkeypatch.undo()
    stored = spark.read.parquet(f"{bad}/_releases/release=0")
    quarantine.upsert_batch(spark, stored.select(*quarantine.state_columns()), 0, state, job="quarantine-release")
    moved = quarantine.reprocess(spark, state, bad, repairs)
    assert moved == sum(r[12] for r in want)
    for _ in range(2):
        rows = streams.reprocessed_state(spark, read_topic(spark, data_dir), repairs, scratch).collect()
        assert {tuple(r) for r in rows} == want
        waiting = quarantine.quarantined(spark, bad).where("class in ('malformed', 'missing_required')").collect()
        assert {(r["topic"], r["partition"], r["offset"]): r["class"] for r in waiting} == left
        assert quarantine.reprocess(spark, state, bad, repairs) == 0


def test_a_state_that_differs_from_the_rebuild_is_an_error(spark, data_dir, scratch):
    streams.run_state_stream(spark, table_path(data_dir, "change_topic"), scratch, "event_time", None)
    moved = read_table(spark, data_dir, "message_repairs").limit(0)
    rebuilt = quarantine.rebuilt_states(read_topic(spark, data_dir), moved)
    assert quarantine.compare_with_rebuild(read_state(spark, f"{scratch}/table"), rebuilt).where("changed").count() == 0
    with pytest.raises(RuntimeError, match="1 rows"):
        quarantine.compare_with_rebuild(read_state(spark, f"{scratch}/table").orderBy("record_id").offset(1), rebuilt)


def change(record_id, kph):
    """A made-up change message without its embedded schema."""
    after = {"record_id": record_id, "id": 7, "routeId": 5, "kph": kph, "event_time": 1_772_500_000_000 + record_id}
    return bytearray(json.dumps({"payload": {"op": "c", "after": after}}, separators=(",", ":")).encode())


def test_a_rebuild_shuffles_images_and_not_whole_messages(spark):
    topic = [(change(1, 10), 0), (change(2, 20), 1), (bytearray(b"{"), 2), (change(4, 40), 3)]
    messages = spark.createDataFrame([(v, model.MAIN, 0, o) for v, o in topic], "value binary, topic string, partition int, offset long")
    messages = messages.withColumn("timestamp", F.lit(None).cast("timestamp"))
    moved = spark.createDataFrame([(model.MAIN, 0, 2, change(3, 30)), (model.MAIN, 0, 3, None)], "topic string, partition int, offset long, value binary")
    rebuilt = quarantine.rebuilt_states(messages, moved)
    # A corrected value takes the place of the one in the topic, whatever that was.
    assert [(r["clean"]["kph"], r["before"]["kph"]) for r in rebuilt.collect()] == [(30, 20)]
    plan = rebuilt._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and plan.index("Join LeftOuter") < plan.index("from_json")
