"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each constant is a complete query over views named after the landed tables
(``routes``, ``report_log``, ``log_exports``, ``feed_responses``,
``change_topic``), evaluated with the session time zone set to UTC.  The
tests compare every job listed in :data:`REFERENCE_SQL` with its query; the
SQL is written independently of the Spark code, as row-at-a-time rules and
window functions over whole tables.
"""

from __future__ import annotations

# Messages with their class and decoded after image.  Type rules: integer
# fields hold JSON integers or null, text fields (including base64 decimals)
# hold JSON strings or null.
_INT = ["record_id", "id", "routeId", "predictable", "secsSinceReport", "kph", "heading", "leadingVehicleId", "event_time"]
_TEXT = ["directionId", "lat", "lon"]


def _bad(side: str) -> str:
    ints = " OR ".join(f"coalesce(json_type(payload, '$.{side}.{f}') NOT IN ('UBIGINT','BIGINT','NULL'), false)" for f in _INT)
    texts = " OR ".join(f"coalesce(json_type(payload, '$.{side}.{f}') NOT IN ('VARCHAR','NULL'), false)" for f in _TEXT)
    return f"(coalesce(json_type(payload, '$.{side}') NOT IN ('OBJECT','NULL'), false) OR {ints} OR {texts})"


def _dec(side: str, f: str) -> str:
    b = f"try(from_base64(json_extract_string(payload, '$.{side}.{f}')))"
    u = (
        f"(CAST(('0x' || hex({b})) AS UBIGINT)::HUGEINT - CASE WHEN substr(hex({b}), 1, 1) >= '8' "
        f"THEN (CAST(1 AS HUGEINT) << (8 * octet_length({b}))) ELSE 0 END)"
    )
    scaled = f"(CAST({u} AS DECIMAL(20,0)) * CAST('0.00000001' AS DECIMAL(9,8)))"
    return f"CASE WHEN octet_length({b}) BETWEEN 1 AND 8 AND abs({scaled}) < 100 THEN CAST({scaled} AS DECIMAL(10,8)) END"


def _image(side: str) -> str:
    j = lambda f, t: f"TRY_CAST(json_extract(payload, '$.{side}.{f}') AS {t})"
    return f"""
      CASE WHEN json_type(payload, '$.{side}.record_id') IN ('UBIGINT','BIGINT') THEN {j('record_id', 'BIGINT')} END AS record_id,
      CASE WHEN json_type(payload, '$.{side}.id') IN ('UBIGINT','BIGINT') THEN {j('id', 'INTEGER')} END AS id,
      CASE WHEN json_type(payload, '$.{side}.routeId') IN ('UBIGINT','BIGINT') THEN {j('routeId', 'INTEGER')} END AS routeId,
      CASE WHEN json_type(payload, '$.{side}.directionId') = 'VARCHAR' THEN json_extract_string(payload, '$.{side}.directionId') END AS directionId,
      CASE WHEN json_type(payload, '$.{side}.predictable') IN ('UBIGINT','BIGINT') THEN {j('predictable', 'BIGINT')} <> 0 END AS predictable,
      CASE WHEN json_type(payload, '$.{side}.secsSinceReport') IN ('UBIGINT','BIGINT') THEN {j('secsSinceReport', 'INTEGER')} END AS secsSinceReport,
      CASE WHEN json_type(payload, '$.{side}.kph') IN ('UBIGINT','BIGINT') THEN {j('kph', 'INTEGER')} END AS kph,
      CASE WHEN json_type(payload, '$.{side}.heading') IN ('UBIGINT','BIGINT') THEN {j('heading', 'INTEGER')} END AS heading,
      {_dec(side, 'lat')} AS lat,
      {_dec(side, 'lon')} AS lon,
      CASE WHEN json_type(payload, '$.{side}.leadingVehicleId') IN ('UBIGINT','BIGINT') THEN {j('leadingVehicleId', 'INTEGER')} END AS leadingVehicleId,
      CASE WHEN json_type(payload, '$.{side}.event_time') IN ('UBIGINT','BIGINT') THEN make_timestamp({j('event_time', 'BIGINT')} * 1000) END AS event_time"""


MESSAGES_CTE = f"""
msg_text AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt FROM change_topic
),
msg_payload AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.payload') = 'OBJECT'
                 THEN json_extract(txt, '$.payload') END AS payload
  FROM msg_text
),
messages AS (
  SELECT topic, "partition", "offset", "timestamp", value, payload,
    json_extract_string(payload, '$.op') AS op,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN payload IS NULL OR coalesce(json_extract_string(payload, '$.op'), '') NOT IN ('c','u','d','r') OR {_bad('before')} OR {_bad('after')} THEN 'malformed'
         WHEN json_extract_string(payload, '$.op') = 'd' THEN 'delete'
         WHEN coalesce(json_type(payload, '$.after'), 'NULL') <> 'OBJECT'
           OR coalesce(json_type(payload, '$.after.id'), 'NULL') = 'NULL'
           OR coalesce(json_type(payload, '$.after.routeId'), 'NULL') = 'NULL'
           OR coalesce(json_type(payload, '$.after.event_time'), 'NULL') = 'NULL' THEN 'missing_required'
         ELSE 'ok' END AS class
  FROM msg_payload
),
ok_images AS (
  SELECT topic, "partition", "offset", "timestamp", op, {_image('after')},
    CAST(json_extract(payload, '$.source.server_id') AS BIGINT) AS server_id,
    json_extract_string(payload, '$.source.file') AS file,
    CAST(json_extract(payload, '$.source.pos') AS BIGINT) AS pos,
    CAST(json_extract(payload, '$.source."row"') AS INTEGER) AS src_row,
    json_extract_string(payload, '$.after.occupancyStatus') AS occupancyStatus
  FROM messages
  WHERE class = 'ok' AND topic = 'fleetcdc.transit.bus_status'
),
state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY routeId, id ORDER BY event_time DESC, record_id DESC, server_id DESC, file DESC, pos DESC, src_row DESC) AS rn
    FROM ok_images WHERE op IN ('c','r','u')) WHERE rn = 1
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, record_id DESC) AS rn FROM state) WHERE rn = 1
),
inserted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY server_id, file, pos, src_row) AS rn
    FROM ok_images WHERE op IN ('c','r')) WHERE rn = 1
)
"""

REPORT_COLUMNS = "record_id, id, routeId, directionId, predictable, secsSinceReport, kph, heading, lat, lon, leadingVehicleId, event_time"

MESSAGE_QUARANTINE_SQL = f"WITH {MESSAGES_CTE} SELECT topic, \"partition\", \"offset\", class FROM messages"

CURRENT_STATE_SQL = f"WITH {MESSAGES_CTE} SELECT {REPORT_COLUMNS} FROM state"

LIVE_POSITION_DASHBOARD_SQL = f"""WITH {MESSAGES_CTE}
SELECT directionId AS directionid, event_time, heading, id, kph, lat AS Latitude, leadingVehicleId AS leadingvehicleid,
       lon AS Longitude, predictable, record_id
FROM latest ORDER BY event_time DESC, id ASC LIMIT 5000"""

ROUTE_LIVE_POSITIONS_SQL = f"""WITH {MESSAGES_CTE},
busiest AS (SELECT routeId FROM state GROUP BY routeId ORDER BY count(*) DESC, routeId ASC LIMIT 1)
SELECT {REPORT_COLUMNS} FROM latest WHERE routeId = (SELECT routeId FROM busiest)"""

ROUTE_DIRECTION_COUNTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT routeId, directionId, count(*) AS buses, count(*) FILTER (WHERE kph > 0) AS moving, avg(kph)::DOUBLE AS avg_kph
FROM latest GROUP BY routeId, directionId"""

STALE_VEHICLE_REPORT_SQL = f"""WITH {MESSAGES_CTE}
SELECT id, routeId, event_time, secsSinceReport,
       CAST(epoch((SELECT max(event_time) FROM latest)) - epoch(event_time) + coalesce(secsSinceReport, 0) AS BIGINT) AS age_s
FROM latest
WHERE epoch((SELECT max(event_time) FROM latest)) - epoch(event_time) + coalesce(secsSinceReport, 0) > 900"""

STALE_ROUTE_ROWS_SQL = f"""WITH {MESSAGES_CTE}
SELECT s.routeId, s.id, s.record_id, s.event_time, l.routeId AS current_routeId, l.event_time AS current_event_time
FROM state s JOIN latest l ON s.id = l.id
WHERE (s.event_time, s.record_id) < (l.event_time, l.record_id)"""

STATE_PARTITION_INVENTORY_SQL = f"""WITH {MESSAGES_CTE}
SELECT routeId, 'routeId=' || CAST(routeId AS VARCHAR) AS "partition", count(*) AS "rows" FROM state GROUP BY routeId"""

FLEET_SIZE_HOURLY_SQL = f"""WITH {MESSAGES_CTE}
SELECT date_trunc('hour', event_time) AS hour, count(*) AS reports, count(DISTINCT id) AS buses, count(DISTINCT routeId) AS routes
FROM inserted GROUP BY 1"""

POSITION_QUALITY_FLAGS_SQL = f"""WITH {MESSAGES_CTE},
flagged AS (
  SELECT record_id, id, routeId, lat, lon, event_time,
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'undecodable'
         WHEN lat = 0 AND lon = 0 THEN 'zero_fix'
         WHEN NOT (lat BETWEEN 41.0 AND 43.0 AND lon BETWEEN -89.0 AND -87.0) THEN 'outside_area' END AS reason
  FROM inserted)
SELECT * FROM flagged WHERE reason IS NOT NULL"""

VEHICLE_ROUTE_CHANGES_SQL = f"""WITH {MESSAGES_CTE},
ordered AS (
  SELECT id, record_id, event_time, routeId, lag(routeId) OVER (PARTITION BY id ORDER BY event_time, record_id) AS prev_route,
         row_number() OVER (PARTITION BY id ORDER BY event_time, record_id) AS n
  FROM inserted)
SELECT id, record_id, event_time AS changed_at, prev_route AS from_routeId, routeId AS to_routeId
FROM ordered WHERE n > 1 AND prev_route IS DISTINCT FROM routeId"""

VEHICLE_REPORT_SESSIONS_SQL = f"""WITH {MESSAGES_CTE},
gaps AS (
  SELECT id, routeId, event_time, record_id,
    CASE WHEN lag(event_time) OVER w IS NULL OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1200 THEN 1 ELSE 0 END AS starts
  FROM inserted WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING) AS session_no FROM gaps)
SELECT id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS reports, count(DISTINCT routeId) AS routes
FROM numbered GROUP BY id, session_no"""

BUSIEST_VEHICLES_TOPK_SQL = f"""WITH {MESSAGES_CTE},
counts AS (SELECT id, count(*) AS reports FROM inserted GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY reports DESC, id ASC) AS INTEGER) AS rank, id, reports,
       reports / (SELECT sum(reports) FROM counts)::DOUBLE AS share
FROM counts ORDER BY reports DESC, id ASC LIMIT 10"""

ROUTE_ACTIVITY_WINDOWS_SQL = f"""WITH {MESSAGES_CTE}
SELECT routeId, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS reports, count(DISTINCT id) AS buses,
       avg(kph)::DOUBLE AS avg_kph, max(kph) AS max_kph
FROM inserted GROUP BY 1, 2"""

STATE_AS_OF_TIME_SQL = CURRENT_STATE_SQL.replace(
    "FROM change_topic", "FROM change_topic WHERE \"timestamp\" <= TIMESTAMPTZ '2026-03-15 12:00:00+00'", 1
)

REPORT_LOG_COUNT_SQL = "SELECT count(*) AS reports FROM report_log"

RECORD_ID_GAP_AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT record_id FROM report_log),
nxt AS (SELECT record_id, lead(record_id) OVER (ORDER BY record_id) AS next_id FROM ids)
SELECT record_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - record_id - 1 AS missing FROM nxt WHERE next_id - record_id > 1"""

REPORT_CONSTRAINT_CHECK_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY record_id) AS copies FROM report_log),
v AS (
  SELECT record_id, id, routeId, directionId, predictable, secsSinceReport, kph, heading, lat, lon, leadingVehicleId, event_time,
    list_filter([
      CASE WHEN id IS NULL THEN 'not_null_id' END,
      CASE WHEN routeId IS NULL THEN 'not_null_routeId' END,
      CASE WHEN secsSinceReport IS NULL THEN 'not_null_secsSinceReport' END,
      CASE WHEN kph IS NULL THEN 'not_null_kph' END,
      CASE WHEN lat IS NULL THEN 'not_null_lat' END,
      CASE WHEN lon IS NULL THEN 'not_null_lon' END,
      CASE WHEN length(directionId) > 40 THEN 'directionId_length' END,
      CASE WHEN abs(lat) >= 100 THEN 'lat_range' END,
      CASE WHEN abs(lon) >= 100 THEN 'lon_range' END,
      CASE WHEN copies > 1 THEN 'record_id_unique' END], lambda x: x IS NOT NULL) AS violations
  FROM r)
SELECT * FROM v WHERE len(violations) > 0"""

DIRECTION_TAG_VALIDATION_SQL = """
WITH rows AS (SELECT DISTINCT * FROM report_log WHERE routeId IS NOT NULL AND directionId IS NOT NULL),
reg AS (SELECT route_id, list_transform(directions, lambda d: d.tag) AS tags FROM routes)
SELECT r.routeId,
  CASE WHEN g.route_id IS NULL THEN 'unknown_route'
       WHEN split_part(r.directionId, '_', 1) <> CAST(r.routeId AS VARCHAR) THEN 'route_mismatch'
       WHEN NOT coalesce(list_contains(g.tags, r.directionId), false) THEN 'unlisted'
       ELSE 'ok' END AS status,
  count(*) AS reports
FROM rows r LEFT JOIN reg g ON g.route_id = r.routeId
GROUP BY 1, 2"""

SOURCE_SNAPSHOT_READ_SQL = """
SELECT export_id, 'r' AS op,
  CASE WHEN record_id = max(record_id) OVER (PARTITION BY export_id) THEN 'last' ELSE 'true' END AS snapshot,
  record_id, id, routeId, directionId, predictable, secsSinceReport, kph, heading, lat, lon, leadingVehicleId, event_time
FROM log_exports"""

PARTITION_OFFSET_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(DISTINCT "offset") AS messages,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM change_topic GROUP BY 1, 2"""

OFFSET_GAP_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM change_topic),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end FROM n WHERE next_offset - "offset" > 1"""

MESSAGE_SIZE_PROFILE_SQL = """
WITH once AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_topic)
SELECT topic, CAST("timestamp" AS DATE) AS day, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
  sum(coalesce(octet_length(key), 0)) AS key_bytes, sum(coalesce(octet_length(value), 0)) AS value_bytes,
  max(coalesce(octet_length(value), 0)) AS max_value_bytes
FROM once GROUP BY 1, 2"""

TOMBSTONE_COMPACTED_VIEW_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM change_topic WHERE key IS NOT NULL)
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM ranked WHERE rn = 1 AND value IS NOT NULL"""

TOPIC_REPLAY_FROM_POSITION_SQL = """
WITH starts AS (
  SELECT topic, "partition", max("offset") AS start_offset FROM change_topic
  WHERE "timestamp" < TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY 1, 2)
SELECT c.key, c.value, c.topic, c."partition", c."offset", c."timestamp", c."timestampType"
FROM change_topic c LEFT JOIN starts s ON c.topic = s.topic AND c."partition" = s."partition"
WHERE s.start_offset IS NULL OR c."offset" > s.start_offset"""

QUARANTINE_DAILY_SUMMARY_SQL = f"""WITH {MESSAGES_CTE}
SELECT topic, CAST("timestamp" AS DATE) AS day, class, count(*) AS messages FROM messages GROUP BY 1, 2, 3"""

def _int(path: str, t: str = "BIGINT") -> str:
    """An integer member by the JSON reader's rules: integers only, else null."""
    return f"CASE WHEN json_type(payload, '{path}') IN ('UBIGINT','BIGINT') THEN TRY_CAST(json_extract(payload, '{path}') AS {t}) END"


def _millis(expr: str) -> str:
    return f"make_timestamp(({expr}) * 1000)"


AFTER_IMAGE_DECODE_SQL = f"""WITH {MESSAGES_CTE}
SELECT "partition", "offset", {_image('after')}
FROM messages WHERE payload IS NOT NULL AND coalesce(json_type(payload, '$.after'), 'NULL') <> 'NULL'"""

CHANGE_METADATA_EXTRACT_SQL = f"""WITH {MESSAGES_CTE}
SELECT topic, "partition", "offset", op,
  json_extract_string(payload, '$.source.snapshot') AS snapshot,
  json_extract_string(payload, '$.source.db') AS db,
  json_extract_string(payload, '$.source.table') AS table_name,
  {_int('$.source.server_id')} AS server_id,
  json_extract_string(payload, '$.source.file') AS file,
  {_int('$.source.pos')} AS pos,
  {_int('$.source."row"', 'INTEGER')} AS source_row,
  CASE WHEN coalesce(json_type(payload, '$.after'), 'NULL') = 'NULL' THEN {_int('$.before.record_id')} ELSE {_int('$.after.record_id')} END AS record_id,
  coalesce(json_type(payload, '$.before'), 'NULL') <> 'NULL' AS has_before,
  coalesce(json_type(payload, '$.after'), 'NULL') <> 'NULL' AS has_after,
  {_millis(_int('$.source.ts_ms'))} AS source_ts,
  {_millis(_int('$.ts_ms'))} AS capture_ts,
  {_int('$.ts_ms')} - {_int('$.source.ts_ms')} AS capture_delay_ms
FROM messages WHERE payload IS NOT NULL"""

_SOURCE_CHANGES = f"""
changes AS (
  SELECT DISTINCT ON (server_id, file, pos, src_row) server_id, file, pos, src_row, src_ts, cap_ts, cap_ts - src_ts AS delay_ms
  FROM (
    SELECT {_int('$.source.server_id')} AS server_id, json_extract_string(payload, '$.source.file') AS file,
           {_int('$.source.pos')} AS pos, {_int('$.source."row"', 'INTEGER')} AS src_row,
           {_int('$.source.ts_ms')} AS src_ts, {_int('$.ts_ms')} AS cap_ts
    FROM messages WHERE payload IS NOT NULL AND topic = 'fleetcdc.transit.bus_status' AND op IN ('c','u'))
  ORDER BY server_id, file, pos, src_row, src_ts, cap_ts)"""

CAPTURE_DELAY_PROFILE_SQL = f"""WITH {MESSAGES_CTE}, {_SOURCE_CHANGES}
SELECT date_trunc('hour', {_millis('src_ts')}) AS hour, count(*) AS changes, min(delay_ms) AS min_delay_ms,
       max(delay_ms) AS max_delay_ms, avg(delay_ms)::DOUBLE AS avg_delay_ms
FROM changes WHERE src_ts IS NOT NULL GROUP BY 1"""

DELETED_REPORT_AUDIT_SQL = f"""WITH {MESSAGES_CTE},
deletes AS (
  SELECT {_image('before')}, {_int('$.source.server_id')} AS server_id, json_extract_string(payload, '$.source.file') AS file,
         {_int('$.source.pos')} AS pos, {_int('$.source."row"', 'INTEGER')} AS src_row,
         {_millis(_int('$.source.ts_ms'))} AS deleted_at, {_millis(_int('$.ts_ms'))} AS captured_at
  FROM messages WHERE class = 'delete' AND topic = 'fleetcdc.transit.bus_status')
SELECT DISTINCT ON (record_id) {REPORT_COLUMNS}, deleted_at, captured_at FROM deletes
ORDER BY record_id, server_id, file, pos, src_row"""

_UPDATE_COLS = ["record_id", "id", "routeId", "directionId", "predictable", "secsSinceReport", "kph", "heading", "lat", "lon", "leadingVehicleId", "event_time"]

UPDATE_FIELD_CHANGES_SQL = f"""WITH {MESSAGES_CTE},
updates AS (
  SELECT DISTINCT ON (server_id, file, pos, src_row) * FROM (
    SELECT payload, {_int('$.source.server_id')} AS server_id, json_extract_string(payload, '$.source.file') AS file,
           {_int('$.source.pos')} AS pos, {_int('$.source."row"', 'INTEGER')} AS src_row
    FROM messages WHERE class = 'ok' AND op = 'u' AND topic = 'fleetcdc.transit.bus_status')
  ORDER BY server_id, file, pos, src_row),
pairs AS (
  SELECT {_int('$.after.record_id')} AS record_id, file, pos, {_millis(_int('$.after.event_time'))} AS event_time,
         UNNEST([{", ".join(f"{{'c': '{c}', 'o': json_extract_string(payload, '$.before.{c}'), 'n': json_extract_string(payload, '$.after.{c}')}}" for c in _UPDATE_COLS)}]) AS p
  FROM updates)
SELECT record_id, file, pos, event_time, p.c AS column_name, p.o AS old_value, p.n AS new_value
FROM pairs WHERE p.o IS DISTINCT FROM p.n"""

SNAPSHOT_COMPLETENESS_CHECK_SQL = f"""WITH {MESSAGES_CTE},
reads AS (
  SELECT topic, {_int('$.source.server_id')} AS server_id, {_int('$.after.record_id')} AS record_id,
         json_extract_string(payload, '$.source.snapshot') = 'last' AS is_last
  FROM messages WHERE payload IS NOT NULL AND op = 'r' AND coalesce(json_type(payload, '$.after'), 'NULL') <> 'NULL'),
agg AS (
  SELECT topic, server_id, count(DISTINCT record_id) AS snapshot_records, min(record_id) AS min_record_id, max(record_id) AS max_record_id,
         count(DISTINCT record_id) FILTER (WHERE is_last) AS last_markers, min(record_id) FILTER (WHERE is_last) AS last_record_id
  FROM reads GROUP BY 1, 2)
SELECT *, last_markers = 1 AND coalesce(last_record_id = max_record_id, false) AS complete FROM agg"""

CHANGE_TOPIC_ROUTE_SQL = f"""WITH {MESSAGES_CTE}
SELECT concat_ws('.', json_extract_string(payload, '$.source.name'), json_extract_string(payload, '$.source.db'),
                 json_extract_string(payload, '$.source.table')) AS derived_topic, op, count(*) AS messages
FROM messages
WHERE payload IS NOT NULL AND json_type(payload, '$.source') = 'OBJECT' AND json_extract_string(payload, '$.source.db') IN ('transit')
GROUP BY 1, 2"""

DUPLICATE_DELIVERY_AUDIT_SQL = """
SELECT topic, TRY_CAST(json_extract_string(try(decode(key)), '$.payload.record_id') AS BIGINT) AS record_id,
       count(*) AS deliveries, count(DISTINCT ("partition", "offset")) AS distinct_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM change_topic WHERE value IS NOT NULL
GROUP BY topic, key, value HAVING count(*) > 1"""

OCCUPANCY_SHARE_BY_ROUTE_SQL = f"""WITH {MESSAGES_CTE},
counts AS (SELECT routeId, occupancyStatus, count(*) AS reports FROM inserted WHERE occupancyStatus IS NOT NULL GROUP BY 1, 2)
SELECT routeId, occupancyStatus, reports, (reports / sum(reports) OVER (PARTITION BY routeId))::DOUBLE AS share FROM counts"""

KEYED_STATE_MERGE_SQL = f"""WITH {MESSAGES_CTE},
ranked AS (
  SELECT *, "timestamp" < TIMESTAMPTZ '2026-03-21 11:00:00+00' AS first_batch,
    row_number() OVER (PARTITION BY "timestamp" < TIMESTAMPTZ '2026-03-21 11:00:00+00', routeId, id
                       ORDER BY event_time DESC, record_id DESC, server_id DESC, file DESC, pos DESC, src_row DESC) AS rn
  FROM ok_images WHERE op IN ('c','r','u')),
b1 AS (SELECT * FROM ranked WHERE first_batch AND rn = 1),
b2 AS (SELECT * FROM ranked WHERE NOT first_batch AND rn = 1)
SELECT {REPORT_COLUMNS} FROM b2
UNION ALL
SELECT {REPORT_COLUMNS} FROM b1 WHERE NOT EXISTS (SELECT 1 FROM b2 WHERE b2.routeId = b1.routeId AND b2.id = b1.id)"""

LATE_REPORT_DETECTION_SQL = f"""WITH {MESSAGES_CTE},
arrivals AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ok_images WHERE op IN ('c','r','u') ORDER BY topic, "partition", "offset"),
prior AS (
  SELECT *, max({{'t': event_time, 'r': record_id}}) OVER (PARTITION BY routeId, id ORDER BY "timestamp", "partition", "offset"
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM arrivals)
SELECT "partition", "offset", routeId, id, record_id, event_time, newest.t AS newest_event_time,
       CAST(epoch(newest.t) - epoch(event_time) AS BIGINT) AS lateness_seconds
FROM prior WHERE newest > {{'t': event_time, 'r': record_id}}"""

_HAVERSINE = """2 * 6371000.0 * asin(sqrt(least(1.0,
    pow(sin((radians(CAST({la2} AS DOUBLE)) - radians(CAST({la1} AS DOUBLE))) / 2), 2)
    + cos(radians(CAST({la1} AS DOUBLE))) * cos(radians(CAST({la2} AS DOUBLE)))
      * pow(sin((radians(CAST({lo2} AS DOUBLE)) - radians(CAST({lo1} AS DOUBLE))) / 2), 2))))"""

POSITION_JUMP_OUTLIERS_SQL = f"""WITH {MESSAGES_CTE},
fixes AS (SELECT * FROM inserted WHERE NOT (lat = 0 AND lon = 0) OR lat IS NULL OR lon IS NULL),
pairs AS (
  SELECT id, record_id, event_time, lat, lon,
         lag(record_id) OVER w AS prev_record_id, lag(event_time) OVER w AS prev_time, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM fixes WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id)),
measured AS (
  SELECT id, record_id, prev_record_id, event_time,
         {_HAVERSINE.format(la1='prev_lat', lo1='prev_lon', la2='lat', lo2='lon')} AS distance_m,
         CAST(epoch(event_time) - epoch(prev_time) AS BIGINT) AS seconds
  FROM pairs WHERE prev_time IS NOT NULL)
SELECT *, distance_m / seconds * 3.6 AS implied_kph FROM measured WHERE seconds > 0 AND distance_m / seconds * 3.6 > 150"""

LEADER_FOLLOWER_DISTANCE_SQL = f"""WITH {MESSAGES_CTE}
SELECT f.id, f.routeId, l.id AS leader_id, l.routeId AS leader_routeId,
       {_HAVERSINE.format(la1='f.lat', lo1='f.lon', la2='l.lat', lo2='l.lon')} AS distance_m,
       CAST(abs(epoch(f.event_time) - epoch(l.event_time)) AS BIGINT) AS time_gap_s
FROM latest f JOIN latest l ON f.leadingVehicleId = l.id AND f.leadingVehicleId <> f.id"""

LOG_STATE_RECONCILE_SQL = f"""WITH {MESSAGES_CTE},
lp AS (SELECT DISTINCT routeId, id FROM report_log WHERE routeId IS NOT NULL AND id IS NOT NULL),
sp AS (SELECT DISTINCT routeId, id FROM state),
j AS (SELECT coalesce(lp.routeId, sp.routeId) AS routeId, lp.id IS NOT NULL AS in_log, sp.id IS NOT NULL AS in_state
      FROM lp FULL OUTER JOIN sp ON lp.routeId = sp.routeId AND lp.id = sp.id)
SELECT routeId, count(*) FILTER (WHERE in_log) AS log_buses, count(*) FILTER (WHERE in_state) AS state_buses,
       count(*) FILTER (WHERE in_log AND NOT in_state) AS missing_in_state, count(*) FILTER (WHERE in_state AND NOT in_log) AS extra_in_state
FROM j GROUP BY routeId"""

ROUTE_CATALOG_POSITIONS_SQL = f"""WITH {MESSAGES_CTE}
SELECT l.id, l.routeId, trim(regexp_replace(r.title, '\\s+', ' ', 'g')) AS route_title, r.kind AS route_kind, l.lat, l.lon, l.event_time
FROM latest l LEFT JOIN routes r ON r.route_id = l.routeId"""

REPORT_TABLE_MIRROR_SQL = f"""WITH {MESSAGES_CTE},
changes AS (
  SELECT op, {_image('after')},
    CASE WHEN op = 'd' THEN {_int('$.before.record_id')} ELSE {_int('$.after.record_id')} END AS rid,
    {_int('$.source.server_id')} AS server_id, json_extract_string(payload, '$.source.file') AS file,
    {_int('$.source.pos')} AS pos, {_int('$.source."row"', 'INTEGER')} AS src_row
  FROM messages
  WHERE topic = 'fleetcdc.transit.bus_status' AND class IN ('ok', 'delete', 'missing_required') AND op IN ('c','r','u','d')),
last AS (SELECT DISTINCT ON (rid) * FROM changes WHERE rid IS NOT NULL ORDER BY rid, server_id DESC, file DESC, pos DESC, src_row DESC)
SELECT {REPORT_COLUMNS} FROM last WHERE op <> 'd'"""

JDBC_MIRROR_STREAM_SQL = f"""WITH {MESSAGES_CTE}
SELECT "partition", "offset", op, {_image('after')}
FROM messages WHERE topic = 'fleetcdc.transit.bus_status' AND class NOT IN ('tombstone', 'malformed')"""

REPORT_COUNT_MONITOR_SQL = """
WITH keyed AS (
  SELECT TRY_CAST(json_extract_string(try(decode(key)), '$.payload.record_id') AS BIGINT) AS record_id, value IS NULL AS tomb
  FROM change_topic WHERE topic = 'fleetcdc.transit.bus_status')
SELECT (count(DISTINCT record_id) - count(DISTINCT record_id) FILTER (WHERE tomb))::BIGINT AS reports FROM keyed"""

def _feed_id(name: str) -> str:
    e = f"json_extract(el, '$.{name}')"
    return (
        f"CASE WHEN json_type(el, '$.{name}') IN ('UBIGINT','BIGINT') THEN TRY_CAST({e} AS INTEGER) "
        f"WHEN json_type(el, '$.{name}') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.{name}'), '[0-9]+') "
        f"THEN TRY_CAST(json_extract_string(el, '$.{name}') AS INTEGER) END"
    )


def _feed_int(name: str) -> str:
    return f"CASE WHEN json_type(el, '$.{name}') IN ('UBIGINT','BIGINT') THEN TRY_CAST(json_extract(el, '$.{name}') AS INTEGER) END"


def _feed_num(name: str) -> str:
    return (
        f"CASE WHEN json_type(el, '$.{name}') IN ('UBIGINT','BIGINT','DOUBLE') "
        f"THEN CAST(round(CAST(json_extract_string(el, '$.{name}') AS DECIMAL(38,18)), 8) AS DECIMAL(12,8)) END"
    )


FEED_ELEMENTS_CTE = f"""
responses AS (SELECT DISTINCT * FROM feed_responses),
good AS (
  SELECT * FROM responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)),
elements AS (
  SELECT response_id, polled_at, route_id, CAST(i + 1 AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS el
  FROM good, (SELECT unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i)),
vehicles AS (
  SELECT response_id, polled_at, route_id, position,
    {_feed_id('id')} AS id, {_feed_id('routeId')} AS routeId,
    CASE WHEN json_type(el, '$.directionId') = 'VARCHAR' THEN json_extract_string(el, '$.directionId') END AS directionId,
    CASE WHEN json_type(el, '$.predictable') = 'BOOLEAN' THEN CAST(json_extract(el, '$.predictable') AS BOOLEAN) END AS predictable,
    {_feed_int('secsSinceReport')} AS secsSinceReport, {_feed_int('kph')} AS kph, {_feed_int('heading')} AS heading,
    {_feed_num('lat')} AS lat, {_feed_num('lon')} AS lon, {_feed_id('leadingVehicleId')} AS leadingVehicleId
  FROM elements)
"""

FEED_RESPONSE_PARSE_SQL = f"WITH {FEED_ELEMENTS_CTE} SELECT * FROM vehicles"

FEED_INGEST_TO_LOG_SQL = f"""WITH {FEED_ELEMENTS_CTE}
SELECT (SELECT max(record_id) FROM report_log) + row_number() OVER (ORDER BY polled_at, response_id, position) AS record_id,
       id, routeId, directionId, predictable, secsSinceReport, kph, heading, lat, lon, leadingVehicleId,
       date_trunc('second', polled_at) AS event_time
FROM vehicles"""

FEED_LOG_RECONCILE_SQL = f"""WITH {FEED_ELEMENTS_CTE},
feed AS (SELECT routeId, CAST(polled_at AS DATE) AS day, count(*) AS n FROM vehicles WHERE routeId IS NOT NULL GROUP BY 1, 2),
logged AS (SELECT routeId, CAST(event_time AS DATE) AS day, count(*) AS n FROM (SELECT DISTINCT * FROM report_log)
           WHERE routeId IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(f.routeId, l.routeId) AS routeId, coalesce(f.day, l.day) AS day, coalesce(f.n, 0) AS feed_reports,
       coalesce(l.n, 0) AS log_reports, coalesce(f.n, 0) - coalesce(l.n, 0) AS difference
FROM feed f FULL OUTER JOIN logged l ON f.routeId = l.routeId AND f.day = l.day"""

FEED_POLL_HEALTH_SQL = """
WITH responses AS (SELECT DISTINCT * FROM feed_responses),
polls AS (
  SELECT response_id, route_id, CAST(polled_at AS DATE) AS day, body,
         http_status = 200 AND coalesce(json_valid(body), false) AND coalesce(try(json_type(body)) = 'ARRAY', false) AS ok
  FROM responses),
sized AS (SELECT *, CASE WHEN ok THEN try(json_array_length(body)) ELSE 0 END AS n FROM polls),
ids AS (
  SELECT route_id, day, count(DISTINCT json_extract_string(json_extract(body, '$[' || i || ']'), '$.id')) AS distinct_vehicles
  FROM sized, (SELECT unnest(range(CAST(n AS BIGINT))) AS i) WHERE ok GROUP BY 1, 2),
counts AS (
  SELECT route_id, day, count(*) AS polls, count(*) FILTER (WHERE ok) AS ok_polls, count(*) FILTER (WHERE ok AND n = 0) AS empty_polls,
         count(*) FILTER (WHERE NOT ok) AS failed_polls, CAST(sum(n) AS BIGINT) AS vehicles
  FROM sized GROUP BY 1, 2)
SELECT c.*, coalesce(i.distinct_vehicles, 0) AS distinct_vehicles FROM counts c LEFT JOIN ids i USING (route_id, day)"""

TOPIC_THROUGHPUT_WINDOWS_SQL = """
SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM change_topic GROUP BY 1, 2"""

STATE_HISTORY_VERSIONS_SQL = f"""WITH {MESSAGES_CTE},
images AS (
  SELECT DISTINCT ON (routeId, id, event_time, record_id, server_id, file, pos, src_row) *
  FROM ok_images WHERE op IN ('c','r','u')
  ORDER BY routeId, id, event_time, record_id, server_id, file, pos, src_row),
compared AS (
  SELECT *, lag({{'a': record_id, 'b': directionId, 'c': predictable, 'd': secsSinceReport, 'e': kph, 'f': heading,
                  'g': lat, 'h': lon, 'i': leadingVehicleId, 'j': event_time}})
            OVER (PARTITION BY routeId, id ORDER BY event_time, record_id, server_id, file, pos, src_row) AS prev_vals,
         {{'a': record_id, 'b': directionId, 'c': predictable, 'd': secsSinceReport, 'e': kph, 'f': heading,
           'g': lat, 'h': lon, 'i': leadingVehicleId, 'j': event_time}} AS vals,
         row_number() OVER (PARTITION BY routeId, id ORDER BY event_time, record_id, server_id, file, pos, src_row) AS n
  FROM images),
kept AS (SELECT * FROM compared WHERE n = 1 OR prev_vals IS DISTINCT FROM vals),
versions AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(event_time) OVER w AS valid_to
  FROM kept WINDOW w AS (PARTITION BY routeId, id ORDER BY event_time, record_id, server_id, file, pos, src_row))
SELECT {REPORT_COLUMNS}, version, event_time AS valid_from, valid_to, valid_to IS NULL AS is_current FROM versions"""

SCHEMA_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT topic, "timestamp", "partition", "offset", try(decode(value)) AS txt FROM change_topic WHERE value IS NOT NULL),
s AS (
  SELECT *, json_extract(txt, '$.schema') AS sch FROM v
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' AND coalesce(json_type(txt, '$.schema'), 'NULL') <> 'NULL'),
a AS (
  SELECT *, list_filter(CAST(json_extract(sch, '$.fields[*]') AS JSON[]), lambda f: json_extract_string(f, '$.field') = 'after')[1] AS af FROM s),
c AS (
  SELECT topic, "timestamp", "partition", "offset",
    list_transform(CAST(json_extract(af, '$.fields[*]') AS JSON[]),
      lambda f: {'n': json_extract_string(f, '$.field'), 't': json_extract_string(f, '$.type'), 'o': TRY_CAST(json_extract(f, '$.optional') AS BOOLEAN)}) AS cols
  FROM a WHERE af IS NOT NULL),
firsts AS (SELECT topic, cols, min({'t': "timestamp", 'p': "partition", 'o': "offset"}) AS first FROM c WHERE cols IS NOT NULL GROUP BY topic, cols),
numbered AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY first) AS version FROM firsts)
SELECT topic, CAST(version AS INTEGER) AS version, first.t AS first_timestamp, first.p AS first_partition, first.o AS first_offset,
       CAST(i AS INTEGER) AS position, cols[i].n AS column_name, cols[i].t AS wire_type, cols[i].o AS optional
FROM numbered, (SELECT unnest(range(1, len(cols) + 1)) AS i)"""

CONVOY_CHAINS_SQL = f"""WITH RECURSIVE {MESSAGES_CTE},
edges AS (
  SELECT f.id AS a, f.leadingVehicleId AS b FROM latest f JOIN latest l ON l.id = f.leadingVehicleId WHERE f.leadingVehicleId <> f.id
  UNION SELECT f.leadingVehicleId, f.id FROM latest f JOIN latest l ON l.id = f.leadingVehicleId WHERE f.leadingVehicleId <> f.id),
reach(src, dst) AS (SELECT id, id FROM latest UNION SELECT r.src, e.b FROM reach r JOIN edges e ON r.dst = e.a)
SELECT src AS id, min(dst) AS chain_id, count(*) AS chain_size FROM reach GROUP BY src HAVING count(*) >= 2"""



REFERENCE_SQL: dict[str, str] = {
    "schema_version_history": SCHEMA_VERSION_HISTORY_SQL,
    "convoy_chains": CONVOY_CHAINS_SQL,
    "current_state_table": CURRENT_STATE_SQL,
    "vehicle_report_sessions_batch": VEHICLE_REPORT_SESSIONS_SQL,
    "report_table_mirror_batch": REPORT_TABLE_MIRROR_SQL,
    "feed_response_parse": FEED_RESPONSE_PARSE_SQL,
    "feed_ingest_to_log": FEED_INGEST_TO_LOG_SQL,
    "feed_log_reconcile": FEED_LOG_RECONCILE_SQL,
    "feed_poll_health": FEED_POLL_HEALTH_SQL,
    "topic_throughput_windows": TOPIC_THROUGHPUT_WINDOWS_SQL,
    "state_history_versions": STATE_HISTORY_VERSIONS_SQL,
    "after_image_decode": AFTER_IMAGE_DECODE_SQL,
    "change_metadata_extract": CHANGE_METADATA_EXTRACT_SQL,
    "capture_delay_profile": CAPTURE_DELAY_PROFILE_SQL,
    "deleted_report_audit": DELETED_REPORT_AUDIT_SQL,
    "update_field_changes": UPDATE_FIELD_CHANGES_SQL,
    "snapshot_completeness_check": SNAPSHOT_COMPLETENESS_CHECK_SQL,
    "change_topic_route": CHANGE_TOPIC_ROUTE_SQL,
    "duplicate_delivery_audit": DUPLICATE_DELIVERY_AUDIT_SQL,
    "occupancy_share_by_route": OCCUPANCY_SHARE_BY_ROUTE_SQL,
    "keyed_state_merge": KEYED_STATE_MERGE_SQL,
    "late_report_detection": LATE_REPORT_DETECTION_SQL,
    "position_jump_outliers": POSITION_JUMP_OUTLIERS_SQL,
    "leader_follower_distance": LEADER_FOLLOWER_DISTANCE_SQL,
    "log_state_reconcile": LOG_STATE_RECONCILE_SQL,
    "route_catalog_positions": ROUTE_CATALOG_POSITIONS_SQL,
    "report_table_mirror": REPORT_TABLE_MIRROR_SQL,
    "jdbc_mirror_stream": JDBC_MIRROR_STREAM_SQL,
    "report_count_monitor": REPORT_COUNT_MONITOR_SQL,
    "message_quarantine": MESSAGE_QUARANTINE_SQL,
    "bus_state_stream_upsert": CURRENT_STATE_SQL,
    "bus_state_backfill": CURRENT_STATE_SQL,
    "state_as_of_time": STATE_AS_OF_TIME_SQL,
    "live_position_dashboard": LIVE_POSITION_DASHBOARD_SQL,
    "route_live_positions": ROUTE_LIVE_POSITIONS_SQL,
    "route_direction_counts": ROUTE_DIRECTION_COUNTS_SQL,
    "stale_vehicle_report": STALE_VEHICLE_REPORT_SQL,
    "stale_route_rows": STALE_ROUTE_ROWS_SQL,
    "state_partition_inventory": STATE_PARTITION_INVENTORY_SQL,
    "fleet_size_hourly": FLEET_SIZE_HOURLY_SQL,
    "position_quality_flags": POSITION_QUALITY_FLAGS_SQL,
    "vehicle_route_changes": VEHICLE_ROUTE_CHANGES_SQL,
    "vehicle_report_sessions": VEHICLE_REPORT_SESSIONS_SQL,
    "busiest_vehicles_topk": BUSIEST_VEHICLES_TOPK_SQL,
    "route_activity_windows": ROUTE_ACTIVITY_WINDOWS_SQL,
    "quarantine_daily_summary": QUARANTINE_DAILY_SUMMARY_SQL,
    "report_log_count": REPORT_LOG_COUNT_SQL,
    "record_id_gap_audit": RECORD_ID_GAP_AUDIT_SQL,
    "report_constraint_check": REPORT_CONSTRAINT_CHECK_SQL,
    "direction_tag_validation": DIRECTION_TAG_VALIDATION_SQL,
    "source_snapshot_read": SOURCE_SNAPSHOT_READ_SQL,
    "partition_offset_bounds": PARTITION_OFFSET_BOUNDS_SQL,
    "offset_gap_audit": OFFSET_GAP_AUDIT_SQL,
    "message_size_profile": MESSAGE_SIZE_PROFILE_SQL,
    "tombstone_compacted_view": TOMBSTONE_COMPACTED_VIEW_SQL,
    "topic_replay_from_position": TOPIC_REPLAY_FROM_POSITION_SQL,
}
