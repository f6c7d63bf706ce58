"""Report analytics checked against brute-force versions over the model."""

import math
from collections import defaultdict

from tests import model
from tramline.plans import reports, state, streams, topic


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (float(a["lat"]), float(a["lon"]), float(b["lat"]), float(b["lon"])))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, h)))


def _by_bus(reps):
    out = defaultdict(list)
    for r in reps.values():
        out[r["id"]].append(r)
    for v in out.values():
        v.sort(key=lambda r: (r["event_time"], r["record_id"]))
    return out


def test_fleet_size_hourly(spark, data_dir):
    reps = model.inserted_reports(data_dir)
    want = defaultdict(lambda: [0, set(), set()])
    for r in reps.values():
        h = r["event_time"].replace(minute=0, second=0, microsecond=0)
        want[h][0] += 1
        want[h][1].add(r["id"])
        want[h][2].add(r["routeId"])
    got = {r.hour: (r.reports, r.buses, r.routes) for r in reports.fleet_size_hourly(spark, data_dir).collect()}
    assert got == {h: (v[0], len(v[1]), len(v[2])) for h, v in want.items()}


def test_position_jumps_and_route_changes(spark, data_dir):
    reps = model.inserted_reports(data_dir)
    jumps, changes = set(), set()
    for bus, rs in _by_bus(reps).items():
        fixes = [r for r in rs if not (r["lat"] == 0 and r["lon"] == 0)]
        for prev, cur in zip(fixes, fixes[1:]):
            secs = int((cur["event_time"] - prev["event_time"]).total_seconds())
            if secs > 0 and cur["lat"] is not None and prev["lat"] is not None and cur["lon"] is not None and prev["lon"] is not None:
                if _haversine(prev, cur) / secs * 3.6 > 150:
                    jumps.add((bus, cur["record_id"], prev["record_id"], secs))
        for prev, cur in zip(rs, rs[1:]):
            if prev["routeId"] != cur["routeId"]:
                changes.add((bus, cur["record_id"], prev["routeId"], cur["routeId"]))
    got = {(r.id, r.record_id, r.prev_record_id, r.seconds) for r in reports.position_jump_outliers(spark, data_dir).collect()}
    assert got == jumps
    got = {(r.id, r.record_id, r.from_routeId, r.to_routeId) for r in reports.vehicle_route_changes(spark, data_dir).collect()}
    assert got == changes


def _sessions(data_dir):
    out = set()
    for bus, rs in _by_bus(model.inserted_reports(data_dir)).items():
        cur = [rs[0]]
        for prev, r in zip(rs, rs[1:]):
            if (r["event_time"] - prev["event_time"]).total_seconds() > 1200:
                out.add((bus, cur[0]["event_time"], cur[-1]["event_time"], len(cur), len({x["routeId"] for x in cur})))
                cur = []
            cur.append(r)
        out.add((bus, cur[0]["event_time"], cur[-1]["event_time"], len(cur), len({x["routeId"] for x in cur})))
    return out


def test_sessions_batch_and_stream(spark, data_dir):
    want = _sessions(data_dir)
    got = {tuple(r) for r in reports.vehicle_report_sessions_batch(spark, data_dir).select("id", "session_start", "session_end", "reports", "routes").collect()}
    assert got == want
    got = {tuple(r) for r in streams.vehicle_report_sessions(spark, data_dir).select("id", "session_start", "session_end", "reports", "routes").collect()}
    assert got == want


def test_quality_flags(spark, data_dir):
    want = {}
    for r in model.inserted_reports(data_dir).values():
        lat, lon = r["lat"], r["lon"]
        if lat is None or lon is None:
            want[r["record_id"]] = "undecodable"
        elif lat == 0 and lon == 0:
            want[r["record_id"]] = "zero_fix"
        elif not (41 <= lat <= 43 and -89 <= lon <= -87):
            want[r["record_id"]] = "outside_area"
    got = {r.record_id: r.reason for r in reports.position_quality_flags(spark, data_dir).collect()}
    assert got == want


def test_quantiles_within_rank_tolerance(spark, data_dir):
    moving = defaultdict(list)
    for r in model.inserted_reports(data_dir).values():
        if r["kph"] is not None and r["kph"] > 0:
            moving[r["routeId"]].append(r["kph"])
    for row in reports.route_speed_quantiles_approx(spark, data_dir).collect():
        vals = sorted(moving[row.routeId])
        assert row.moving_reports == len(vals)
        for q, got in ((0.5, row.p50_kph), (0.9, row.p90_kph)):
            exact = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_distinct_buses_within_error(spark, data_dir):
    exact = defaultdict(set)
    for r in model.inserted_reports(data_dir).values():
        exact[(r["routeId"], r["event_time"].replace(minute=0, second=0, microsecond=0))].add(r["id"])
    got = {(r.routeId, r.hour): r.approx_buses for r in reports.distinct_vehicles_route_hour_approx(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, ids in exact.items():
        n = len(ids)
        assert abs(got[k] - n) <= (1 if n < 20 else 0.10 * n)


def test_busiest_topk(spark, data_dir):
    counts = defaultdict(int)
    for r in model.inserted_reports(data_dir).values():
        counts[r["id"]] += 1
    total = sum(counts.values())
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.id, r.reports, r.share) for r in topic.busiest_vehicles_topk(spark, data_dir).orderBy("rank").collect()]
    assert got == [(i + 1, k, v, v / total) for i, (k, v) in enumerate(want)]


def test_occupancy_share(spark, data_dir):
    per = defaultdict(lambda: defaultdict(int))
    for p in model.parsed(data_dir):
        if p["topic"] == model.MAIN and p["class"] == "ok" and p["op"] in ("c", "r"):
            occ = p["after_raw"].get("occupancyStatus")
            if occ is not None:
                per[p["after"]["record_id"]] = (p["after"]["routeId"], occ)
    counts = defaultdict(int)
    for route, occ in {k: v for k, v in per.items() if isinstance(v, tuple)}.values():
        counts[(route, occ)] += 1
    got = {(r.routeId, r.occupancyStatus): r.reports for r in reports.occupancy_share_by_route(spark, data_dir).collect()}
    assert got == dict(counts)


def test_late_reports(spark, data_dir):
    seen = {}
    msgs = {}
    for rec in model.ok_images(data_dir):
        msgs[(rec["_arrival"][1], rec["_arrival"][2])] = rec
    want = {}
    for rec in sorted(msgs.values(), key=lambda r: r["_arrival"]):
        k = (rec["routeId"], rec["id"])
        prior = seen.get(k)
        if prior is not None and prior > (rec["event_time"], rec["record_id"]):
            want[rec["_arrival"][1:]] = int((prior[0] - rec["event_time"]).total_seconds())
        mine = (rec["event_time"], rec["record_id"])
        seen[k] = mine if prior is None else max(prior, mine)
    got = {(r.partition, r.offset): r.lateness_seconds for r in state.late_report_detection(spark, data_dir).collect()}
    assert got == want


def test_history_versions(spark, data_dir):
    per = defaultdict(dict)
    for rec in model.ok_images(data_dir):
        per[(rec["routeId"], rec["id"])][model._order_key(rec)] = rec
    want = set()
    for key, recs in per.items():
        ordered = [recs[k] for k in sorted(recs)]
        kept = []
        for r in ordered:
            vals = tuple(r[f] for f in model.FIELDS if f not in ("routeId", "id"))
            if kept and kept[-1][0] == vals:
                continue
            kept.append((vals, r))
        for i, (_, r) in enumerate(kept):
            nxt = kept[i + 1][1]["event_time"] if i + 1 < len(kept) else None
            want.add((key[0], key[1], r["record_id"], i + 1, r["event_time"], nxt, nxt is None))
    got = {(r.routeId, r.id, r.record_id, r.version, r.valid_from, r.valid_to, r.is_current) for r in state.state_history_versions(spark, data_dir).collect()}
    assert got == want
