"""A plain-Python model of the change-envelope rules, used as a brute-force check.

It reads the same Parquet files with pyarrow and applies the rules row by
row with the ``json`` module: no Spark code is shared with the library.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq

MAIN = "fleetcdc.transit.bus_status"
INT_FIELDS = ["record_id", "id", "routeId", "predictable", "secsSinceReport", "kph", "heading", "leadingVehicleId", "event_time"]
TEXT_FIELDS = ["directionId", "lat", "lon"]
FIELDS = ["record_id", "id", "routeId", "directionId", "predictable", "secsSinceReport", "kph", "heading", "lat", "lon", "leadingVehicleId", "event_time"]
INT32 = {"id", "routeId", "secsSinceReport", "kph", "heading", "leadingVehicleId"}
POS = ("server_id", "file", "pos", "row")
UTC = dt.timezone.utc


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def decimal_of(b64):
    if b64 is None:
        return None
    try:
        raw = base64.b64decode(b64 + "=" * (-len(b64) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None
    if not 1 <= len(raw) <= 8:
        return None
    v = Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-8)
    return v if abs(v) < 100 else None


def b64_of(value: Decimal) -> str:
    u = int(value.scaleb(8))
    n = (u if u >= 0 else ~u).bit_length() // 8 + 1
    return base64.b64encode(u.to_bytes(n, "big", signed=True)).decode()


def _kind_ok(name, v):
    if v is None:
        return True
    if name in INT_FIELDS:
        return isinstance(v, int) and not isinstance(v, bool)
    return isinstance(v, str)


def wire_value(name, v):
    """The value the wire-typed parse keeps: wrong kinds and int32 overflow become null."""
    if not _kind_ok(name, v):
        return None
    if name in INT32 and v is not None and not -(2**31) <= v < 2**31:
        return None
    if name == "predictable" and v is not None and not -(2**15) <= v < 2**15:
        return None
    return v


def parse(row: dict) -> dict:
    """Parse one topic row into the fields the rules need."""
    out = {"topic": row["topic"], "partition": row["partition"], "offset": row["offset"], "timestamp": row["timestamp"], "value": row["value"]}
    value = row["value"]
    out.update(utf8=False, env=None, payload=None, op=None, after=None, before=None, typed=True, source=None)
    if value is None:
        return out
    try:
        text = value.decode("utf-8")
        out["utf8"] = True
    except UnicodeDecodeError:
        text = value.decode("utf-8", "replace")
    try:
        env = json.loads(text)
    except ValueError:
        env = None
    out["env"] = env
    if not isinstance(env, dict):
        return out
    payload = env.get("payload")
    if not isinstance(payload, dict):
        return out
    out["payload"] = payload
    out["op"] = payload.get("op") if isinstance(payload.get("op"), str) else None
    out["source"] = payload.get("source") if isinstance(payload.get("source"), dict) else None
    for side in ("before", "after"):
        img = payload.get(side)
        if img is None:
            continue
        if not isinstance(img, dict):
            out["typed"] = False
            continue
        if any(not _kind_ok(f, img.get(f)) for f in FIELDS if f in img):
            out["typed"] = False
        out[side] = {f: wire_value(f, img.get(f)) for f in FIELDS}
        out[side + "_raw"] = img
    return out


def message_class(p: dict) -> str:
    if p["value"] is None:
        return "tombstone"
    if not p["utf8"] or p["payload"] is None or p["op"] not in ("c", "u", "d", "r") or not p["typed"]:
        return "malformed"
    if p["op"] == "d":
        return "delete"
    a = p["after"]
    if a is None or any(a.get(f) is None for f in ("id", "routeId", "event_time")):
        return "missing_required"
    return "ok"


def decode(img: dict | None) -> dict | None:
    if img is None:
        return None
    out = dict(img)
    out["lat"] = decimal_of(img["lat"])
    out["lon"] = decimal_of(img["lon"])
    out["predictable"] = None if img["predictable"] is None else img["predictable"] != 0
    out["event_time"] = None if img["event_time"] is None else naive_utc(img["event_time"])
    return out


def position(p: dict) -> tuple:
    s = p["source"] or {}
    return tuple(s.get(k) for k in POS)


def parsed(data_dir: str) -> list[dict]:
    out = []
    for r in rows(data_dir, "change_topic"):
        p = parse(r)
        p["class"] = message_class(p)
        out.append(p)
    return out


def _order_key(rec: dict):
    return (rec["event_time"], rec["record_id"] if rec["record_id"] is not None else -(2**63), *[("" if v is None else v) for v in rec["_pos"]])


def ok_images(data_dir: str, ops=("c", "r", "u")) -> list[dict]:
    out = []
    for p in parsed(data_dir):
        if p["topic"] == MAIN and p["class"] == "ok" and p["op"] in ops:
            rec = decode(p["after"])
            rec["_pos"] = position(p)
            rec["_arrival"] = (p["timestamp"], p["partition"], p["offset"])
            out.append(rec)
    return out


def current_state(data_dir: str) -> dict:
    best = {}
    for rec in ok_images(data_dir):
        k = (rec["routeId"], rec["id"])
        if k not in best or _order_key(rec) > _order_key(best[k]):
            best[k] = rec
    return best


def latest_positions(state: dict) -> dict:
    best = {}
    for rec in state.values():
        k = rec["id"]
        if k not in best or (rec["event_time"], rec["record_id"]) > (best[k]["event_time"], best[k]["record_id"]):
            best[k] = rec
    return best


def inserted_reports(data_dir: str) -> dict:
    out = {}
    for rec in ok_images(data_dir, ("c", "r")):
        rid = rec["record_id"]
        if rid not in out or rec["_pos"] < out[rid]["_pos"]:
            out[rid] = rec
    return out


def report_tuple(rec: dict) -> tuple:
    return tuple(rec[f] for f in FIELDS)


def naive_utc(ms: int) -> dt.datetime:
    """Epoch milliseconds as the naive UTC datetime Spark returns in a UTC process."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
