"""Readers of latest positions and schema jobs checked against brute force."""

import json
import math
import re
from collections import defaultdict

from tests import model
from tramline.plans import source, state, topic


def _latest(data_dir):
    return model.latest_positions(model.current_state(data_dir))


def test_convoy_chains_union_find(spark, data_dir):
    latest = _latest(data_dir)
    parent = {i: i for i in latest}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, r in latest.items():
        lead = r["leadingVehicleId"]
        if lead is not None and lead != i and lead in latest:
            a, b = find(i), find(lead)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in latest:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}
    got = {r.id: (r.chain_id, r.chain_size) for r in state.convoy_chains(spark, data_dir).collect()}
    assert got == want


def test_leader_distance(spark, data_dir):
    latest = _latest(data_dir)
    want = {}
    for i, r in latest.items():
        lead = r["leadingVehicleId"]
        if lead is None or lead == i or lead not in latest:
            continue
        o = latest[lead]
        la1, lo1, la2, lo2 = map(math.radians, (float(r["lat"]), float(r["lon"]), float(o["lat"]), float(o["lon"])))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        want[i] = (lead, round(2 * 6371000.0 * math.asin(math.sqrt(min(1.0, h))), 3), abs(int((r["event_time"] - o["event_time"]).total_seconds())))
    got = {r.id: (r.leader_id, round(r.distance_m, 3), r.time_gap_s) for r in state.leader_follower_distance(spark, data_dir).collect()}
    assert got == want


def test_catalog_positions(spark, data_dir):
    routes = {r["route_id"]: r for r in model.rows(data_dir, "routes")}
    want = {}
    for i, r in _latest(data_dir).items():
        route = routes.get(r["routeId"])
        title = None if route is None or route["title"] is None else re.sub(r"[ \t\n\x0b\f\r]+", " ", route["title"]).strip(" ")
        want[i] = (title, None if route is None else route["kind"])
    got = {r.id: (r.route_title, r.route_kind) for r in state.route_catalog_positions(spark, data_dir).collect()}
    assert got == want


def test_log_state_reconcile(spark, data_dir):
    log = {(r["routeId"], r["id"]) for r in model.rows(data_dir, "report_log") if r["routeId"] is not None and r["id"] is not None}
    st = set(model.current_state(data_dir))
    want = {}
    for route in {k[0] for k in log | st}:
        lp = {k for k in log if k[0] == route}
        sp = {k for k in st if k[0] == route}
        want[route] = (len(lp), len(sp), len(lp - sp), len(sp - lp))
    got = {r.routeId: (r.log_buses, r.state_buses, r.missing_in_state, r.extra_in_state) for r in state.log_state_reconcile(spark, data_dir).collect()}
    assert got == want


def test_feed_log_reconcile(spark, data_dir):
    feed = defaultdict(int)
    for r in source.feed_response_parse(spark, data_dir).collect():
        if r.routeId is not None:
            feed[(r.routeId, r.polled_at.date())] += 1
    log = defaultdict(int)
    for r in {tuple(sorted(x.items(), key=lambda kv: kv[0])) for x in model.rows(data_dir, "report_log")}:
        d = dict(r)
        if d["routeId"] is not None and d["event_time"] is not None:
            log[(d["routeId"], d["event_time"].date())] += 1
    got = {(r.routeId, r.day): (r.feed_reports, r.log_reports, r.difference) for r in source.feed_log_reconcile(spark, data_dir).collect()}
    assert got == {k: (feed[k], log[k], feed[k] - log[k]) for k in feed.keys() | log.keys()}


def _leaf_types(doc, prefix, out):
    if isinstance(doc, dict):
        for k, v in doc.items():
            _leaf_types(v, (*prefix, k), out)
    elif isinstance(doc, list):
        if not doc:
            out[prefix].add("null")
        for v in doc:
            _leaf_types(v, prefix, out)
    elif isinstance(doc, bool):
        out[prefix].add("boolean")
    elif isinstance(doc, int):
        out[prefix].add("bigint")
    elif isinstance(doc, float):
        out[prefix].add("double")
    elif isinstance(doc, str):
        out[prefix].add("string")
    else:
        out[prefix].add("null")


def test_schema_inference_rules(spark, data_dir):
    kinds = defaultdict(set)
    objects = set()
    for r in model.rows(data_dir, "change_topic"):
        if r["topic"] != model.MAIN or r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"].decode("utf-8", "replace"))
        except ValueError:
            continue
        if isinstance(doc, dict):
            _leaf_types(doc, (), kinds)

            def walk(d, p):
                if isinstance(d, dict):
                    objects.add(p)
                    for k, v in d.items():
                        walk(v, (*p, k))
                elif isinstance(d, list):
                    for v in d:
                        walk(v, p)

            walk(doc, ())
    # Null and empty arrays merge with anything; an object seen as a
    # non-null leaf elsewhere becomes one text leaf.
    conflicted = {p for p in objects if kinds.get(p, set()) - {"null"}}
    want = {}
    for path, ks in kinds.items():
        if any(path[:i] in conflicted for i in range(1, len(path))):
            continue
        if path in objects and path not in conflicted:
            continue
        ks = ks - {"null"}
        if path in conflicted:
            want[path] = "string"
        else:
            want[path] = "string" if not ks else next(iter(ks)) if len(ks) == 1 else "double" if ks == {"bigint", "double"} else "string"
    for path in objects:
        if path and path not in conflicted and not any(k[: len(path)] == path and k != path for k in kinds) and not any(path[:i] in conflicted for i in range(1, len(path))):
            want[path] = "string"
    got = {tuple(r.path): r.type for r in topic.envelope_schema_infer(spark, data_dir).collect()}
    assert got == want
