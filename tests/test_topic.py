"""Topic audits and profiles checked with plain Python over the landed rows."""

import hashlib
import json
from collections import defaultdict

from tests import model
from tramline.plans import streams, topic


def _rows(data_dir):
    return model.rows(data_dir, "change_topic")


def _naive(ts):
    return ts.replace(tzinfo=None)


def test_offset_bounds_and_gaps(spark, data_dir):
    offs = defaultdict(set)
    for r in _rows(data_dir):
        offs[(r["topic"], r["partition"])].add(r["offset"])
    gaps = set()
    for k, s in offs.items():
        v = sorted(s)
        gaps |= {(k[0], k[1], a + 1, b - 1) for a, b in zip(v, v[1:]) if b - a > 1}
    got = {tuple(r) for r in topic.offset_gap_audit(spark, data_dir).collect()}
    assert got == gaps
    bounds = {(r.topic, r.partition): (r.min_offset, r.max_offset, r.messages) for r in topic.partition_offset_bounds(spark, data_dir).collect()}
    assert bounds == {k: (min(s), max(s), len(s)) for k, s in offs.items()}


def test_gaps_across_buckets(spark):
    from tramline.operators.sequence import consecutive_gaps

    values = [1, 2, 3, 7, 8, 8, 15, 16, 40, 41, 64, 100]
    df = spark.createDataFrame([(0, v) for v in values] + [(1, 5), (1, 9)], "g int, v bigint")
    got = sorted(tuple(r) for r in consecutive_gaps(df, ["g"], "v", bucket_width=8).collect())
    assert got == [(0, 4, 6), (0, 9, 14), (0, 17, 39), (0, 42, 63), (0, 65, 99), (1, 6, 8)]


def test_size_profile(spark, data_dir):
    seen = {}
    for r in _rows(data_dir):
        seen[(r["topic"], r["partition"], r["offset"])] = r
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in seen.values():
        w = want[(r["topic"], r["timestamp"].date())]
        vb = len(r["value"]) if r["value"] is not None else 0
        w[0] += 1
        w[1] += r["value"] is None
        w[2] += len(r["key"]) if r["key"] is not None else 0
        w[3] += vb
        w[4] = max(w[4], vb)
    got = {(r.topic, r.day): [r.messages, r.tombstones, r.key_bytes, r.value_bytes, r.max_value_bytes] for r in topic.message_size_profile(spark, data_dir).collect()}
    assert got == dict(want)


def test_compaction(spark, data_dir):
    last = {}
    for r in _rows(data_dir):
        if r["key"] is None:
            continue
        k = (r["topic"], r["partition"], r["key"])
        if k not in last or r["offset"] > last[k]["offset"]:
            last[k] = r
    want = {(k[0], k[1], r["offset"]) for k, r in last.items() if r["value"] is not None}
    got = {(r.topic, r.partition, r.offset) for r in topic.tombstone_compacted_view(spark, data_dir).collect()}
    assert got == want


def test_duplicate_deliveries(spark, data_dir):
    groups = defaultdict(list)
    for r in _rows(data_dir):
        if r["value"] is not None:
            groups[(r["topic"], r["key"], r["value"])].append(r)
    want = set()
    for (t, key, _), rs in groups.items():
        if len(rs) > 1:
            rid = None if key is None else json.loads(key.decode())["payload"]["record_id"]
            want.add((t, rid, len(rs), len({(x["partition"], x["offset"]) for x in rs}), _naive(min(x["timestamp"] for x in rs))))
    got = {(r.topic, r.record_id, r.deliveries, r.distinct_offsets, r.first_timestamp) for r in topic.duplicate_delivery_audit(spark, data_dir).collect()}
    assert got == want


def test_capture_delay_profile(spark, data_dir):
    seen = {}
    for p in model.parsed(data_dir):
        if p["topic"] == model.MAIN and p["utf8"] and p["payload"] is not None and p["op"] in ("c", "u"):
            seen.setdefault(model.position(p), (p["source"]["ts_ms"], p["payload"]["ts_ms"]))
    want = defaultdict(list)
    for src, cap in seen.values():
        want[model.naive_utc(src).replace(minute=0, second=0, microsecond=0)].append(cap - src)
    got = {r.hour: (r.changes, r.min_delay_ms, r.max_delay_ms) for r in topic.capture_delay_profile(spark, data_dir).collect()}
    assert got == {h: (len(v), min(v), max(v)) for h, v in want.items()}


def test_quarantine_daily_adds_up(spark, data_dir):
    want = defaultdict(int)
    for p in model.parsed(data_dir):
        want[(p["topic"], p["timestamp"].date(), p["class"])] += 1
    got = {(r.topic, r.day, r["class"]): r.messages for r in topic.quarantine_daily_summary(spark, data_dir).collect()}
    assert got == dict(want)


def test_route_and_metadata(spark, data_dir):
    want = defaultdict(int)
    for p in model.parsed(data_dir):
        s = p["source"]
        if p["utf8"] and s is not None and s.get("db") == "transit":
            want[(".".join(str(s.get(k)) for k in ("name", "db", "table")), p["op"])] += 1
    got = {(r.derived_topic, r.op): r.messages for r in topic.change_topic_route(spark, data_dir).collect()}
    assert got == dict(want)
    meta = topic.change_metadata_extract(spark, data_dir).collect()
    assert len(meta) == sum(1 for p in model.parsed(data_dir) if p["utf8"] and p["payload"] is not None)


def test_deletes_and_updates(spark, data_dir):
    deletes = {}
    changes = set()
    seen_updates = set()
    for p in model.parsed(data_dir):
        if p["topic"] != model.MAIN:
            continue
        if p["class"] == "delete" and p["before"] is not None:
            rid = p["before"]["record_id"]
            if rid not in deletes or model.position(p) < deletes[rid][0]:
                deletes[rid] = (model.position(p), p["source"]["ts_ms"])
        if p["class"] == "ok" and p["op"] == "u" and model.position(p) not in seen_updates:
            seen_updates.add(model.position(p))
            for f in model.FIELDS:
                if p["before"][f] != p["after"][f]:
                    changes.add((p["after"]["record_id"], p["source"]["file"], p["source"]["pos"], f))
    got = {r.record_id: r.deleted_at for r in topic.deleted_report_audit(spark, data_dir).collect()}
    assert got == {k: model.naive_utc(v[1]) for k, v in deletes.items()}
    got = {(r.record_id, r.file, r.pos, r.column_name) for r in topic.update_field_changes(spark, data_dir).collect()}
    assert got == changes


def test_snapshot_completeness(spark, data_dir):
    per = defaultdict(lambda: [set(), set()])
    for p in model.parsed(data_dir):
        if p["utf8"] and p["payload"] is not None and p["op"] == "r" and p["after"] is not None:
            k = (p["topic"], p["source"]["server_id"])
            per[k][0].add(p["after"]["record_id"])
            if p["source"].get("snapshot") == "last":
                per[k][1].add(p["after"]["record_id"])
    got = {(r.topic, r.server_id): (r.snapshot_records, r.last_markers, r.complete) for r in topic.snapshot_completeness_check(spark, data_dir).collect()}
    want = {k: (len(a), len(b), len(b) == 1 and min(b) == max(a)) for k, (a, b) in per.items()}
    assert got == want


def test_schema_versions_and_inference(spark, data_dir):
    versions = topic.schema_version_history(spark, data_dir).collect()
    main = sorted({r.version for r in versions if r.topic == model.MAIN})
    assert main == list(range(1, len(main) + 1))
    cols = [r.column_name for r in sorted((r for r in versions if r.topic == model.MAIN and r.version == 1), key=lambda r: r.position)]
    assert cols[:12] == model.FIELDS
    inferred = {tuple(r.path): r.type for r in topic.envelope_schema_infer(spark, data_dir).collect()}
    assert inferred[("payload", "after", "record_id")] == "bigint"
    assert inferred[("payload", "after", "lat")] == "string"
    assert inferred[("payload", "op")] == "string"


def test_throughput_windows_count_every_row(spark, data_dir):
    want = defaultdict(lambda: [0, 0, 0])
    for r in _rows(data_dir):
        w = want[(r["topic"], _naive(r["timestamp"]).replace(second=0, microsecond=0))]
        w[0] += 1
        w[1] += r["value"] is None
        w[2] += len(r["value"]) if r["value"] is not None else 0
    got = {(r.topic, r.window_start): [r.messages, r.tombstones, r.value_bytes] for r in streams.topic_throughput_windows(spark, data_dir).collect()}
    assert got == dict(want)


def test_replay_from_position(spark, data_dir):
    import datetime as dt

    t = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    rows = _rows(data_dir)
    start = {}
    for r in rows:
        if r["timestamp"] < t:
            k = (r["topic"], r["partition"])
            start[k] = max(start.get(k, -1), r["offset"])
    want = sorted((r["topic"], r["partition"], r["offset"]) for r in rows if r["offset"] > start.get((r["topic"], r["partition"]), -(2**63)))
    got = sorted((r.topic, r.partition, r.offset) for r in streams.topic_replay_from_position(spark, data_dir).collect())
    assert got == want


def test_print_stream_lines(spark, data_dir):
    rows = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in _rows(data_dir)}
    got = streams.topic_print_stream(spark, data_dir).collect()
    assert len(got) == len(_rows(data_dir))
    for r in got[:200]:
        v = rows[(r.topic, r.partition, r.offset)]
        assert r.line == (None if v is None else "This is a string: " + v.decode("utf-8", "replace"))


def test_count_monitor(spark, data_dir):
    seen, gone = set(), set()
    for r in _rows(data_dir):
        if r["topic"] != model.MAIN or r["key"] is None:
            continue
        rid = json.loads(r["key"].decode("utf-8", "replace"))["payload"]["record_id"]
        seen.add(rid)
        if r["value"] is None:
            gone.add(rid)
    assert streams.report_count_monitor(spark, data_dir).collect()[0].reports == len(seen) - len(gone)


def test_digest_grouping_is_exact_for_landed_copies(data_dir):
    values = [r["value"] for r in _rows(data_dir) if r["value"] is not None]
    assert len({hashlib.sha256(v).digest() for v in values}) == len(set(values))


def test_capture_delay_quantiles_within_rank_tolerance(spark, data_dir):
    import math

    seen = {}
    for p in model.parsed(data_dir):
        if p["topic"] == model.MAIN and p["utf8"] and p["payload"] is not None and p["op"] in ("c", "u"):
            seen.setdefault(model.position(p), (p["source"]["ts_ms"], p["payload"]["ts_ms"]))
    per_day = defaultdict(list)
    for src, cap in seen.values():
        per_day[model.naive_utc(src).date()].append(cap - src)
    rows = topic.capture_delay_quantiles(spark, data_dir).collect()
    assert {r.day for r in rows} == set(per_day)
    for r in rows:
        vals = sorted(per_day[r.day])
        assert r.changes == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_after_image_struct_matches_flatten(spark, data_dir):
    structs = {(r.partition, r.offset, r.topic): (None if r.after is None else tuple(r.after)) for r in topic.after_image_struct(spark, data_dir).collect()}
    flat = topic.after_image_flatten(spark, data_dir).collect()
    assert len(structs) <= len(flat)
    by_pos = defaultdict(set)
    for r in flat:
        by_pos[(r.partition, r.offset)].add(tuple(r)[2:])
    for (part, off, _), img in structs.items():
        assert (img if img is not None else (None,) * 12) in by_pos[(part, off)]


def test_topic_text_stream(spark, data_dir, scratch):
    from tramline.sources.tables import table_path
    from tramline.streaming.source import landed_topic_stream, topic_text

    stream = topic_text(landed_topic_stream(spark, table_path(data_dir, "change_topic")))
    q = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == len(_rows(data_dir))
    assert got.schema.simpleString() == "struct<topic:string,partition:int,offset:bigint,value:string>"
