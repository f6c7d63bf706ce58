"""Reports over the whole chain against plain versions: tiles, headways, playback, deliveries, silences, audits and statistics."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from tests import model
from tramline.plans import reports, source, streams

DUMPED = dt.datetime(2026, 3, 22)


def near(got, want):
    """Equal rows, with floating-point numbers equal but for rounding."""
    got, want = sorted(map(tuple, got), key=str), sorted(want, key=str)
    assert len(got) == len(want)
    assert all(a == b or (isinstance(a, float) and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)) for r, w in zip(got, want, strict=True) for a, b in zip(r, w, strict=True))


def by_bus(data_dir, keep):
    found = defaultdict(list)
    for rec in model.inserted_reports(data_dir).values():
        if keep(rec):
            found[rec["id"]].append(rec)
    return found


def located(rec):
    return rec["lat"] is not None and rec["lon"] is not None and (rec["lat"] != 0 or rec["lon"] != 0)


def test_tiles_add_up_at_every_zoom(spark, data_dir):
    tiles = defaultdict(list)
    for rec in model.inserted_reports(data_dir).values():
        if located(rec) and abs(rec["lat"]) <= 85.05:
            turned = math.radians(float(rec["lat"]))
            for z in range(8, 16):
                x = math.floor((float(rec["lon"]) + 180) / 360 * 2**z)
                y = math.floor((1 - math.log(math.tan(turned) + 1 / math.cos(turned)) / math.pi) / 2 * 2**z)
                tiles[z, x, y].append(rec)
    want = []
    for tile, own in tiles.items():
        speeds = [r["kph"] for r in own if r["kph"] is not None]
        want.append((*tile, len(own), len({r["id"] for r in own}), sum(speeds) / len(speeds) if speeds else None))
    near(reports.map_tile_pyramid(spark, data_dir).collect(), want)


def test_headways(spark, data_dir):
    departures, want = defaultdict(list), defaultdict(list)
    for own in by_bus(data_dir, lambda r: r["directionId"] is not None).values():
        last = None
        for r in sorted(own, key=lambda r: (r["event_time"], r["record_id"])):
            line = (r["routeId"], r["directionId"])
            if last is None or last[0] != line or (r["event_time"] - last[1]).total_seconds() > 1200:
                departures[line].append(r["event_time"])
            last = (line, r["event_time"])
    for line, times in departures.items():
        times.sort()
        for a, b in zip(times, times[1:], strict=False):
            if (b - a).total_seconds() <= 7200:
                want[(*line, b.date())].append((b - a).total_seconds())
    rows = [(*k, len(h), sum(h) / len(h), max(h), sum(x * x for x in h) / (2 * sum(h)) if sum(h) else None) for k, h in want.items()]
    near(reports.headway_regularity(spark, data_dir).collect(), rows)


def test_playback_frames(spark, data_dir):
    want, minute = [], dt.timedelta(minutes=1)
    for bus, own in by_bus(data_dir, located).items():
        fixes = {}
        for r in sorted(own, key=lambda r: r["record_id"]):
            fixes[r["event_time"] - dt.timedelta(seconds=r["secsSinceReport"] or 0)] = r
        times = sorted(fixes)
        for a, b in zip(times, [*times[1:], None], strict=True):
            first = fixes[a]
            at = a.replace(second=0, microsecond=0)
            at += minute if at < a else dt.timedelta()
            while at == a or (b and at < b and b - a <= 10 * minute):
                share = (at - a) / (b - a) if at > a else 0
                place = [float(first[c]) + (float(fixes[b][c]) - float(first[c])) * share if share else float(first[c]) for c in ("lat", "lon")]
                want.append((at, bus, first["routeId"], *place))
                at += minute
    near(reports.map_playback_frames(spark, data_dir).collect(), want)


def delivered(data_dir):
    first = {}
    for rec in model.ok_images(data_dir, ("c", "r")):
        if rec["record_id"] not in first or rec["_arrival"] < first[rec["record_id"]]["_arrival"]:
            first[rec["record_id"]] = rec
    return first.values()


def test_deliveries(spark, data_dir):
    ops = {(p["timestamp"], p["partition"], p["offset"]): p["op"] for p in model.parsed(data_dir) if p["topic"] == model.MAIN}
    records = defaultdict(list)
    same = ("id", "routeId", "secsSinceReport", "lat", "lon")
    for rec in delivered(data_dir):
        records[tuple(rec[c] for c in same)].append(rec)
    want = []
    for r in source.feed_response_parse(spark, data_dir).collect():
        polled = r["polled_at"]
        cut, found = polled.replace(microsecond=0), None
        if all(r[c] is not None for c in same):
            near_by = [x for x in records[tuple(r[c] for c in same)] if 0 <= (x["event_time"] - cut).total_seconds() <= 60]
            found = min(near_by, key=lambda x: (x["event_time"], x["record_id"]), default=None)
        tail = (None,) * 4
        if found:
            sent = found["_arrival"][0].replace(tzinfo=None)
            tail = (found["record_id"], ops[found["_arrival"]], sent, (sent - polled) // dt.timedelta(milliseconds=1))
        want.append((r["response_id"], r["position"], polled, r["id"], r["routeId"], *tail))
    near(reports.report_delivery_trace(spark, data_dir).collect(), want)


def test_silences(spark, data_dir):
    arrivals, polls, want = defaultdict(list), defaultdict(dict), []
    for rec in delivered(data_dir):
        arrivals[rec["routeId"]].append(rec["_arrival"][0].replace(tzinfo=None))
    for r in model.rows(data_dir, "feed_responses"):
        try:
            body = json.loads(r["body"]) if r["http_status"] == 200 else None
        except (TypeError, ValueError):
            body = None
        polls[r["route_id"]][r["response_id"]] = (r["polled_at"].replace(tzinfo=None), len(body) if isinstance(body, list) else None)
    for route, times in arrivals.items():
        times.sort()
        for a, b in zip(times, times[1:], strict=False):
            if (b - a).total_seconds() > 1800:
                own = [n for at, n in polls[route].values() if a < at < b - dt.timedelta(minutes=5)]
                vehicles = sum(n or 0 for n in own)
                cause = "not_polled" if not own else "delivery" if vehicles else "no_buses" if any(n is not None for n in own) else "feed_failure"
                want.append((route, a, b, len(own), vehicles, cause))
    near(reports.route_silence_causes(spark, data_dir).collect(), want)


def last_changes(data_dir, keep):
    """Row of each record after its last change, or None if that is a delete."""
    last = {}
    for p in model.parsed(data_dir):
        image = p["before"] if p["op"] == "d" else p["after"]
        if p["topic"] == model.MAIN and p["class"] not in ("tombstone", "malformed") and image and image["record_id"] is not None and keep(p["source"]["ts_ms"]):
            if image["record_id"] not in last or model.position(p) > last[image["record_id"]][0]:
                last[image["record_id"]] = (model.position(p), None if p["op"] == "d" else model.report_tuple(model.decode(image)))
    return {k: row for k, (_, row) in last.items()}


def dump(data_dir):
    return {r["record_id"]: tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in model.report_tuple(r)) for r in model.rows(data_dir, "log_exports") if r["export_id"] == 2}


CUT = int(DUMPED.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_seeded_mirror_catches_up_once(spark, data_dir, scratch):
    table = {**dump(data_dir), **last_changes(data_dir, lambda ms: ms >= CUT)}
    near(streams.mirror_seed_and_catch_up(spark, data_dir).collect(), [row for row in table.values() if row])
    # Seeding and catching up again leave the table as it is.
    for checkpoint in ("first", "second"):
        streams.jobs.seed_mirror(streams._dump(spark, data_dir), f"{scratch}/table")
        streams.jobs.start_mirror(streams._stream(spark, data_dir), f"{scratch}/table", f"{scratch}/{checkpoint}", since=streams.DUMPED_AT).awaitTermination()
        rows = streams.read_table_at(spark, f"{scratch}/table", streams.mirror_schema()).where("op != 'd'").select(*model.FIELDS)
        near(rows.collect(), [row for row in table.values() if row])


def test_audit_names_what_differs(spark, data_dir):
    want, mine, theirs = [], dump(data_dir), {k: r for k, r in last_changes(data_dir, lambda ms: ms < CUT).items() if r}
    for key in mine.keys() | theirs.keys():
        a, b = mine.get(key), theirs.get(key)
        if a != b:
            columns = [c for c, x, y in zip(model.FIELDS, a, b, strict=True) if x != y] if a and b else []
            want.append((key, "different" if a and b else "missing" if a else "extra", columns))
    near(streams.mirror_source_audit(spark, data_dir).collect(), want)


def test_route_statistics(spark, data_dir):
    want, groups = [], defaultdict(list)
    for row in last_changes(data_dir, lambda ms: True).values():
        r = dict(zip(model.FIELDS, row, strict=True)) if row else None
        if r and r["routeId"] is not None and r["event_time"] is not None:
            groups[r["routeId"], r["event_time"].date()].append(r)
    for key, own in groups.items():
        speeds = [r["kph"] for r in own if r["kph"] is not None]
        want.append((*key, len(own), len({r["id"] for r in own} - {None}), sum(s > 0 for s in speeds), sum(speeds) / len(speeds) if speeds else None, max(r["event_time"] for r in own)))
    near(streams.route_day_statistics_live(spark, data_dir).collect(), want)


@pytest.mark.parametrize("columns", [("kph", "heading")])
def test_digests_tell_nulls_in_different_columns_apart(spark, sf001, columns):
    from tramline.operators.audit import audit_mirror, differing_ranges

    rows = streams._dump(spark, sf001).where("kph is not null and heading is not null")
    key = rows.agg({"record_id": "min"}).first()[0]
    one, other = (rows.selectExpr(*[f"if(record_id = {key}, {'null' if c == gone else 7}, {c}) as {c}" if c in columns else c for c in model.FIELDS]) for gone in columns)
    assert [tuple(r) for r in audit_mirror(one, other, width=10).collect()] == [(key, "different", list(columns))]
    # Only the rows of the one range that differs are compared.
    assert [r["range"] for r in differing_ranges(one, other, width=10).collect()] == [key // 10]
