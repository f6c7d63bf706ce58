"""Source-side jobs: report log rules, dumps, capture and feed polls."""

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests import model
from tramline.plans import source, streams


def _log(data_dir):
    return model.rows(data_dir, "report_log")


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def test_count_and_gaps(spark, data_dir):
    log = _log(data_dir)
    assert source.report_log_count(spark, data_dir).collect()[0].reports == len(log)
    ids = sorted({r["record_id"] for r in log})
    want = {(a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b - a > 1}
    assert {tuple(r) for r in source.record_id_gap_audit(spark, data_dir).collect()} == want


def test_constraint_check(spark, data_dir):
    log = _log(data_dir)
    per_id = Counter(r["record_id"] for r in log)
    want = Counter()
    for r in log:
        v = [f"not_null_{c}" for c in ("id", "routeId", "secsSinceReport", "kph", "lat", "lon") if r[c] is None]
        if r["directionId"] is not None and len(r["directionId"]) > 40:
            v.append("directionId_length")
        v += [f"{c}_range" for c in ("lat", "lon") if r[c] is not None and abs(r[c]) >= 100]
        if per_id[r["record_id"]] > 1:
            v.append("record_id_unique")
        if v:
            want[(r["record_id"], r["kph"], tuple(v))] += 1
    got = Counter((r.record_id, r.kph, tuple(r.violations)) for r in source.report_constraint_check(spark, data_dir).collect())
    assert got == want


def test_direction_tags(spark, data_dir):
    routes = {r["route_id"]: {d["tag"] for d in r["directions"]} for r in model.rows(data_dir, "routes")}
    rows = {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in _log(data_dir) if r["routeId"] is not None and r["directionId"] is not None}
    want = Counter()
    for t in rows:
        r = dict(t)
        if r["routeId"] not in routes:
            s = "unknown_route"
        elif r["directionId"].split("_", 1)[0] != str(r["routeId"]):
            s = "route_mismatch"
        elif r["directionId"] not in routes[r["routeId"]]:
            s = "unlisted"
        else:
            s = "ok"
        want[(r["routeId"], s)] += 1
    got = {(r.routeId, r.status): r.reports for r in source.direction_tag_validation(spark, data_dir).collect()}
    assert got == dict(want)


def test_diff_law_and_snapshot_reads(spark, data_dir):
    dumps = model.rows(data_dir, "log_exports")
    old = {r["record_id"]: r for r in dumps if r["export_id"] == 1}
    new = {r["record_id"]: r for r in dumps if r["export_id"] == 2}
    diff = source.snapshot_change_diff(spark, data_dir).collect()
    applied = {k: tuple(_naive(v[f]) if f == "event_time" else v[f] for f in model.FIELDS) for k, v in old.items()}
    for d in diff:
        if d.op == "d":
            del applied[d.record_id]
        else:
            a = d.after
            applied[d.record_id] = tuple(_naive(a[f]) if f == "event_time" else a[f] for f in model.FIELDS)
    assert applied == {k: tuple(_naive(v[f]) if f == "event_time" else v[f] for f in model.FIELDS) for k, v in new.items()}
    reads = source.source_snapshot_read(spark, data_dir).collect()
    last = {e: max(r["record_id"] for r in dumps if r["export_id"] == e) for e in {r["export_id"] for r in dumps}}
    assert len(reads) == len(dumps)
    assert all((r.snapshot == "last") == (r.record_id == last[r.export_id]) for r in reads)


def test_encode_round_trips(spark, data_dir):
    dumps = {(r["export_id"], r["record_id"]): r for r in model.rows(data_dir, "log_exports")}
    for r in source.change_envelope_encode(spark, data_dir).collect():
        env = json.loads(r.value)
        assert json.loads(r.key)["payload"]["record_id"] == r.record_id
        p = env["payload"]
        assert p["before"] is None and p["op"] == "c" and p["source"]["db"] == "transit"
        assert set(p["after"]) == set(model.FIELDS)
        back = model.decode({f: model.wire_value(f, p["after"][f]) for f in model.FIELDS})
        src = dumps[(r.export_id, r.record_id)]
        assert tuple(back[f] for f in model.FIELDS) == tuple(_naive(src[f]) if f == "event_time" else src[f] for f in model.FIELDS)


def test_log_change_capture(spark, data_dir):
    dumps = model.rows(data_dir, "log_exports")
    old = {r["record_id"]: r for r in dumps if r["export_id"] == 1}
    new = {r["record_id"]: r for r in dumps if r["export_id"] == 2}
    same = lambda a, b: all(a[f] == b[f] for f in model.FIELDS)
    want = Counter({"r": len(old), "c": len(new.keys() - old.keys()), "d": len(old.keys() - new.keys()),
                    "u": sum(1 for k in old.keys() & new.keys() if not same(old[k], new[k]))})
    want[None] = want["d"]
    got = Counter(r.op for r in source.log_change_capture(spark, data_dir).collect())
    assert got == want


def _feed_model(data_dir):
    out = {}
    for resp in model.rows(data_dir, "feed_responses"):
        if resp["http_status"] != 200:
            continue
        try:
            arr = json.loads(resp["body"], parse_float=Decimal)
        except (ValueError, TypeError):
            continue
        if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
            continue
        for i, e in enumerate(arr, 1):
            def ident(v):
                if isinstance(v, bool):
                    return None
                if isinstance(v, int):
                    return v
                if isinstance(v, str) and v.isdigit() and v.isascii():
                    return int(v)
                return None

            def num(v):
                if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
                    return None
                return Decimal(v).quantize(Decimal("1E-8"), rounding=ROUND_HALF_UP)

            def integer(v):
                return v if isinstance(v, int) and not isinstance(v, bool) else None

            out[(resp["response_id"], i)] = (
                ident(e.get("id")), ident(e.get("routeId")), e.get("directionId") if isinstance(e.get("directionId"), str) else None,
                e.get("predictable") if isinstance(e.get("predictable"), bool) else None,
                integer(e.get("secsSinceReport")), integer(e.get("kph")), integer(e.get("heading")),
                num(e.get("lat")), num(e.get("lon")), ident(e.get("leadingVehicleId")), resp["polled_at"],
            )
    return out


def test_feed_parse_and_ingest(spark, data_dir):
    want = _feed_model(data_dir)
    rows = source.feed_response_parse(spark, data_dir).collect()
    got = {(r.response_id, r.position): (r.id, r.routeId, r.directionId, r.predictable, r.secsSinceReport, r.kph, r.heading, r.lat, r.lon, r.leadingVehicleId) for r in rows}
    assert got == {k: v[:10] for k, v in want.items()}
    start = max(r["record_id"] for r in _log(data_dir)) + 1
    order = sorted(want, key=lambda k: (want[k][10], k[0], k[1]))
    expect = {start + i: want[k][:10] for i, k in enumerate(order)}
    ingested = source.feed_ingest_to_log(spark, data_dir).collect()
    assert {r.record_id: (r.id, r.routeId, r.directionId, r.predictable, r.secsSinceReport, r.kph, r.heading, r.lat, r.lon, r.leadingVehicleId) for r in ingested} == expect


def test_repeated_ingestion_adds_nothing(spark, data_dir, scratch):
    log, rejects = f"{scratch}/log", f"{scratch}/rejects"
    first = source.feed_ingest_to_log(spark, data_dir, log, rejects).count()
    turned_down = spark.read.parquet(rejects).count()
    assert first > 0
    assert source.feed_ingest_to_log(spark, data_dir, log, rejects).count() == 0
    stored = spark.read.parquet(log)
    assert stored.count() == stored.select("record_id").distinct().count() == first
    assert spark.read.parquet(rejects).count() == turned_down


def test_poll_health(spark, data_dir):
    per = {}
    for resp in model.rows(data_dir, "feed_responses"):
        try:
            arr = json.loads(resp["body"])
        except (ValueError, TypeError):
            arr = None
        ok = resp["http_status"] == 200 and isinstance(arr, list)
        ids = {str(e.get("id")) for e in arr if isinstance(e, dict) and e.get("id") is not None} if ok else set()
        per[resp["response_id"]] = (resp["route_id"], resp["polled_at"].date(), ok, len(arr) if ok else 0, ids)
    want = defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    for route, day, ok, n, ids in per.values():
        w = want[(route, day)]
        w[0] += 1
        w[1] += ok
        w[2] += ok and n == 0
        w[3] += not ok
        w[4] += n
        w[5] |= ids
    got = {(r.route_id, r.day): [r.polls, r.ok_polls, r.empty_polls, r.failed_polls, r.vehicles, r.distinct_vehicles] for r in source.feed_poll_health(spark, data_dir).collect()}
    assert got == {k: [*v[:5], len(v[5])] for k, v in want.items()}


def test_mirror_stream_matches_model(spark, data_dir):
    last = {}
    for p in model.parsed(data_dir):
        if p["topic"] != model.MAIN or p["class"] in ("tombstone", "malformed") or p["op"] not in ("c", "r", "u", "d"):
            continue
        img = p["before"] if p["op"] == "d" else p["after"]
        if img is None or img["record_id"] is None:
            continue
        rid = img["record_id"]
        pos = tuple("" if v is None else v for v in model.position(p))
        if rid not in last or pos > last[rid][0]:
            last[rid] = (pos, p)
    want = sorted(model.report_tuple(model.decode(p["after"])) for pos, p in last.values() if p["op"] != "d")
    got = sorted(tuple(r) for r in streams.report_table_mirror(spark, data_dir).select(*model.FIELDS).collect())
    assert got == want


def test_jdbc_mirror_rows(spark, data_dir):
    want = Counter()
    for p in model.parsed(data_dir):
        if p["topic"] == model.MAIN and p["class"] not in ("tombstone", "malformed"):
            want[(p["partition"], p["offset"], p["op"])] += 1
    got = Counter((r.partition, r.offset, r.op) for r in streams.jdbc_mirror_stream(spark, data_dir).collect())
    assert got == want


def test_route_activity(spark, data_dir):
    want = defaultdict(lambda: [0, set(), 0, 0, None])
    for r in model.inserted_reports(data_dir).values():
        t = r["event_time"]
        w = want[(r["routeId"], t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0))]
        w[0] += 1
        w[1].add(r["id"])
        if r["kph"] is not None:
            w[2] += r["kph"]
            w[3] += 1
            w[4] = r["kph"] if w[4] is None else max(w[4], r["kph"])
    got = {(r.routeId, r.window_start): (r.reports, r.buses, r.max_kph) for r in streams.route_activity_windows(spark, data_dir).collect()}
    assert got == {k: (v[0], len(v[1]), v[4]) for k, v in want.items()}


def test_log_change_capture_messages(spark, data_dir, scratch):
    dumps = model.rows(data_dir, "log_exports")
    old = {r["record_id"]: r for r in dumps if r["export_id"] == 1}
    new = {r["record_id"]: r for r in dumps if r["export_id"] == 2}
    store = f"{scratch}/topic"
    rows = source.log_change_capture(spark, data_dir, out_dir=store).collect()

    def image(img):
        if img is None:
            return None
        d = model.decode({f: model.wire_value(f, img[f]) for f in model.FIELDS})
        return tuple(d[f] for f in model.FIELDS)

    def table_row(r):
        return tuple(_naive(r[f]) if f == "event_time" else r[f] for f in model.FIELDS)

    last_id = max(old)
    for r in rows:
        assert json.loads(r.key)["payload"]["record_id"] == r.record_id
        if r.op is None:
            assert r.value is None and r.record_id in old and r.record_id not in new
            continue
        p = json.loads(r.value)["payload"]
        assert p["op"] == r.op and p["source"]["db"] == "transit"
        if r.op == "r":
            assert image(p["after"]) == table_row(old[r.record_id]) and p["before"] is None
            assert p["source"]["snapshot"] == ("last" if r.record_id == last_id else "true")
        elif r.op == "c":
            assert image(p["after"]) == table_row(new[r.record_id]) and r.record_id not in old
        elif r.op == "u":
            assert image(p["before"]) == table_row(old[r.record_id]) and image(p["after"]) == table_row(new[r.record_id])
        else:
            assert r.op == "d" and image(p["before"]) == table_row(old[r.record_id]) and p["after"] is None
    # Offsets are consecutive per partition; each delete is followed by its tombstone.
    stored = spark.read.parquet(store).orderBy("partition", "offset").collect()
    by_part = defaultdict(list)
    for r in stored:
        by_part[r.partition].append(r)
    for part, msgs in by_part.items():
        assert [m.offset for m in msgs] == list(range(len(msgs)))
        for a, b in zip(msgs, msgs[1:]):
            if a.op == "d":
                assert b.op is None and b.value is None and b.key == a.key
