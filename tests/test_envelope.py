"""Classification, flattening and decoding against the plain-Python model."""

import json
from collections import Counter

from tests import model
from tramline.operators.topic import after_image_flatten, quarantine
from tramline.plans import topic
from tramline.spec import TOPIC_SCHEMA


def test_quarantine_matches_model(spark, data_dir):
    rows = topic.message_quarantine(spark, data_dir).collect()
    got = Counter((r.topic, r.partition, r.offset, r["class"]) for r in rows)
    want = Counter((p["topic"], p["partition"], p["offset"], p["class"]) for p in model.parsed(data_dir))
    assert got == want
    assert sum(got.values()) == len(model.rows(data_dir, "change_topic"))


def test_after_image_flatten_matches_model(spark, data_dir):
    rows = topic.after_image_flatten(spark, data_dir).collect()
    got = Counter(tuple(r) for r in rows)
    want = Counter()
    for p in model.parsed(data_dir):
        img = p["after"] if p["payload"] is not None else None
        want[(p["partition"], p["offset"], *[None if img is None else img[f] for f in model.FIELDS])] += 1
    assert got == want


def test_after_image_decode_matches_model(spark, data_dir):
    rows = topic.after_image_decode(spark, data_dir).collect()
    got = Counter(tuple(r) for r in rows)
    want = Counter()
    for p in model.parsed(data_dir):
        if p["utf8"] and p["payload"] is not None and p["payload"].get("after") is not None and p["after"] is not None:
            d = model.decode(p["after"])
            want[(p["partition"], p["offset"], *[d[f] for f in model.FIELDS])] += 1
    assert got == want


def test_crafted_messages(spark):
    # Made-up change messages covering each class and the type rules.
    good = {"record_id": 1, "id": 7, "routeId": 3, "directionId": "3_0_3", "predictable": 1, "secsSinceReport": 5, "kph": 10,
            "heading": None, "lat": "AQSZKAI=", "lon": "/iaO7Qo=", "leadingVehicleId": None, "event_time": 1653509431000}

    def env(after, op="c", before=None):
        return json.dumps({"schema": {"type": "struct"}, "payload": {"before": before, "after": after, "source": {"db": "transit", "server_id": 1, "file": "f", "pos": 1, "row": 0, "ts_ms": 1}, "op": op, "ts_ms": 2}})

    cases = [
        (None, "tombstone"),
        (env(good)[:-7], "malformed"),
        (env({**good, "kph": "n/a"}), "malformed"),
        (env({**good, "directionId": 5}), "malformed"),
        (env({**good, "lat": 43.7}), "malformed"),
        (b'{"payload":{"op":"c","after":{"id":1}}}\xff', "malformed"),
        ("[1,2]", "malformed"),
        ('{"payload": 5}', "malformed"),
        (env(good, op="x"), "malformed"),
        (env(None, op="d", before=good), "delete"),
        (env({**good, "id": None}), "missing_required"),
        (env({k: v for k, v in good.items() if k != "event_time"}), "missing_required"),
        (env({**good, "occupancyStatus": "FULL"}), "ok"),
        (env(good, op="r"), "ok"),
        (env(good) + " oops", "malformed"),
        (env(good) + "," + env(good), "malformed"),
        (env(good) + "]", "malformed"),
        (env(good) + "] junk", "malformed"),
        (env(good) + ",", "malformed"),
        ("", "malformed"),
        ("\n" + env(good), "ok"),
        (env(good) + " \n", "ok"),
        (env({**good, "source_extra": {"nested": [1]}}), "ok"),
    ]
    rows = [(None if v is None else (v if isinstance(v, bytes) else v.encode()), "fleetcdc.transit.bus_status", 0, i, None, 0) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame([(None, *r) for r in rows], TOPIC_SCHEMA)
    got = [r["class"] for r in quarantine(df).orderBy("offset").collect()]
    assert got == [c for _, c in cases]
    flat = {r.offset: r for r in after_image_flatten(df).collect()}
    assert flat[2].kph is None and flat[2].id == 7
    assert flat[3].directionId is None and flat[3].kph == 10
    assert flat[4].lat is None and flat[4].lon == "/iaO7Qo="
