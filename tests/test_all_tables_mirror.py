"""The mirror of all captured tables: against the plain model, and with a table and columns that appear while it runs."""

import json
import os

from tests import model
from tests.test_state import _land
from tramline.plans import streams
from tramline.spec import TOPIC_SCHEMA
from tramline.streaming.mirror import known_tables, read_all_mirrors, read_mirror, start_all_tables_mirror
from tramline.streaming.source import landed_topic_stream

TYPES = {"record_id": "bigint", "predictable": "smallint", "lat": "decimal(10,8)", "event_time": "timestamp", "occupancyStatus": "string", "kph": "int"}


def expected(data_dir):
    """Last change of each (topic, record_id), rows of deleted records left out."""
    last = {}
    for p in model.parsed(data_dir):
        if p["class"] in ("tombstone", "malformed"):
            continue
        image = p["before"] if p["op"] == "d" else p["after"]
        if image is None or image["record_id"] is None:
            continue
        raw = (p["payload"]["before"] if p["op"] == "d" else p["payload"]["after"])
        key = (p["topic"], image["record_id"])
        if key not in last or model.position(p) > last[key][0]:
            last[key] = (model.position(p), p["op"], {**model.decode(image), "predictable": image["predictable"], "occupancyStatus": raw.get("occupancyStatus")})
    return {k: tuple(row[c] for c in [*model.FIELDS, "occupancyStatus"]) for k, (_, op, row) in last.items() if op != "d"}


def found(df):
    return {(r["topic"], r["record_id"]): tuple(r[c] for c in [*model.FIELDS, "occupancyStatus"]) for r in df.collect()}


def test_mirror_equals_the_model(spark, data_dir):
    df = streams.all_tables_mirror(spark, data_dir)
    assert df.columns == ["topic", *model.FIELDS, "occupancyStatus"]
    assert {f.name: f.dataType.simpleString() for f in df.schema if f.name in TYPES} == TYPES
    rows = df.collect()
    assert len(rows) == len({(r["topic"], r["record_id"]) for r in rows})
    assert found(df) == expected(data_dir)


def test_stop_between_batches_changes_nothing(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    paths = _land(data_dir, landing, 3)
    held = f"{scratch}/held-back.parquet"
    os.rename(paths[0], held)
    for _ in range(2):
        start_all_tables_mirror(spark, landed_topic_stream(spark, landing, 1), f"{scratch}/tables", f"{scratch}/checkpoint").awaitTermination()
        if os.path.exists(held):
            os.rename(held, paths[0])
    assert found(read_all_mirrors(spark, f"{scratch}/tables")) == expected(data_dir)


def message(topic, fields, key, op, pos, before, after):
    """A made-up change message of a table with these fields: (name, type, logical type)."""
    row = [{"field": n, "type": t, "optional": True, **({"name": logical} if logical else {})} for n, t, logical in fields]
    schema = {"type": "struct", "fields": [{"field": side, "type": "struct", "fields": row} for side in ("before", "after")]}
    payload = {"before": before, "after": after, "source": {"server_id": 1, "file": "f", "pos": pos, "row": 0}, "op": op, "ts_ms": 1}
    own = {"schema": {}, "payload": {k: (after or before)[k] for k in key}} if key else None
    return (own and json.dumps(own).encode(), json.dumps({"schema": schema, "payload": payload}).encode(), topic, 0, pos, None, 0)


STOPS = [("stop", "string", None), ("line", "int32", None), ("open", "boolean", None), ("since", "int32", "io.debezium.time.Date")]


def test_new_tables_and_columns_appear_without_a_restart(spark, scratch):
    first = [
        message("s.d.stops", STOPS, ["stop", "line"], "c", 1, None, {"stop": "a", "line": 1, "open": True, "since": 0}),
        message("s.d.stops", STOPS, ["stop", "line"], "c", 2, None, {"stop": "a", "line": 2, "open": None, "since": None}),
        message("s.d.stops", STOPS, ["stop", "line"], "c", 3, None, {"stop": "b", "line": 1, "open": "yes", "since": None}),
        message("s.d.no_key", STOPS, None, "c", 4, None, {"stop": "b", "line": 1, "open": True, "since": 1}),
    ]
    # The table has gained a column, another one has widened, and a table with the same name in capitals is new.
    grown = [STOPS[0], ("line", "int64", None), *STOPS[2:], ("width", "double", None)]
    second = [
        message("s.d.stops", grown, ["stop", "line"], "u", 6, {"stop": "a", "line": 1}, {"stop": "a", "line": 1, "open": False, "since": 1, "width": 2.5}),
        message("s.d.stops", grown, ["stop", "line"], "c", 7, None, {"stop": "a", "line": 1 << 40, "open": True, "since": 1, "width": 3}),
        message("s.d.stops", STOPS, ["stop", "line"], "d", 5, {"stop": "a", "line": 2, "open": None, "since": None}, None),
        message("s.d.STOPS", [("n", "int32", None)], ["n"], "r", 1, None, {"n": 5}),
    ]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/{i}")
        [part] = [n for n in os.listdir(f"{scratch}/{i}") if n.endswith(".parquet")]
        os.rename(f"{scratch}/{i}/{part}", f"{landing}/{i}.parquet")
        os.utime(f"{landing}/{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    start_all_tables_mirror(spark, landed_topic_stream(spark, landing, 1), f"{scratch}/tables", f"{scratch}/checkpoint").awaitTermination()
    tables = known_tables(spark, f"{scratch}/tables")
    assert sorted(tables) == ["s.d.STOPS", "s.d.stops"]
    rows = read_mirror(spark, f"{scratch}/tables", tables["s.d.stops"]).collect()
    assert sorted((r["stop"], r["line"], r["open"], str(r["since"]), r["width"]) for r in rows) == [
        ("a", 1, False, "1970-01-02", 2.5), ("a", 1 << 40, True, "1970-01-02", 3.0),
    ]
    assert [tuple(r) for r in read_mirror(spark, f"{scratch}/tables", tables["s.d.STOPS"]).collect()] == [(5,)]
