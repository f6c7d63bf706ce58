"""Landed vehicle-feed polls: parse, health, ingestion into the report log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramline.operators.envelope import once
from tramline.operators.merge import first_per
from tramline.operators.ordered import sequence_numbers

# Vehicle object of the feed and how each member is read.
_ID_MEMBERS = ("id", "routeId", "leadingVehicleId")
_INT_MEMBERS = ("secsSinceReport", "kph", "heading")
_NUM_MEMBERS = ("lat", "lon")

_ELEMENT = T.StructType(
    [T.StructField(n, T.StringType()) for n in _ID_MEMBERS]
    + [T.StructField("directionId", T.StringType()), T.StructField("predictable", T.BooleanType())]
    + [T.StructField(n, T.IntegerType()) for n in _INT_MEMBERS]
    + [T.StructField(n, T.DecimalType(38, 18)) for n in _NUM_MEMBERS]
)

_END_MARK = "end of body"
FEED_COLUMNS = ["id", "routeId", "directionId", "predictable", "secsSinceReport", "kph", "heading", "lat", "lon", "leadingVehicleId"]


def _member_kinds(element: Column) -> Column:
    """JSON types of a vehicle object's own members, for the few objects with others nested in them; else null.

    A pattern tells the types of a flat object's members, but would find nested ones, too.
    """
    members = F.from_json(element, T.StructType([T.StructField(n, T.VariantType()) for n in FEED_COLUMNS]))
    return F.when(element.rlike(r"^.[^\[{]*[\[{]"), F.struct(*[F.schema_of_variant(members[n]).alias(n) for n in FEED_COLUMNS]))


def _member_is_text(element: Column, kinds: Column, name: str) -> Column:
    return F.when(kinds.isNull(), element.rlike(f'[{{,]"{name}":"')).otherwise(F.coalesce(kinds[name] == "STRING", F.lit(False)))


def _member_is_set(element: Column, kinds: Column, name: str) -> Column:
    return F.when(kinds.isNull(), element.rlike(f'[{{,]"{name}":[^n]')).otherwise(F.coalesce(kinds[name] != "VOID", F.lit(False)))


def _member_kind_ok(element: Column, kinds: Column, name: str, text: bool) -> Column:
    """The member is absent, null, or of the expected JSON kind (text or not)."""
    is_text = _member_is_text(element, kinds, name)
    return ~_member_is_set(element, kinds, name) | (is_text if text else ~is_text)


def feed_bodies(responses: DataFrame) -> DataFrame:
    """Responses with ``elements``: the body's array elements as compact JSON text.

    ``elements`` is null when the body is not a JSON array; ``objects`` tells
    whether every element is an object.
    """
    # Text behind the array, or a second array, moves the end mark to another place of the list, or out of it.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit(f',["{_END_MARK}"]]')), T.ArrayType(T.ArrayType(T.StringType())))
    df = once(responses, bodies, "_all")
    alone = (F.size("_all") == 2) & (F.get(F.get("_all", F.lit(1)), F.lit(0)) == _END_MARK)
    df = df.withColumn("elements", F.when(alone, F.get("_all", F.lit(0)))).drop("_all")
    return df.withColumn("objects", F.forall("elements", lambda e: e.startswith("{")))


def _vehicle_fields(element: Column, v: Column, kinds: Column) -> list[Column]:
    """Typed members of one vehicle object; ``v`` is ``element`` parsed once, ``kinds`` its members' types if it nests others."""
    out = {}
    for n in _ID_MEMBERS:
        raw = v[n]
        as_text = _member_is_text(element, kinds, n)
        digits = F.when(as_text, raw.rlike("^[0-9]+$")).otherwise(raw.rlike("^-?[0-9]+$"))
        out[n] = F.when(digits, raw.try_cast("int"))
    out["directionId"] = F.when(_member_kind_ok(element, kinds, "directionId", True), v["directionId"])
    out["predictable"] = v["predictable"]
    for n in _INT_MEMBERS:
        out[n] = v[n]
    for n in _NUM_MEMBERS:
        out[n] = F.when(_member_kind_ok(element, kinds, n, False), v[n].try_cast(T.DecimalType(12, 8)))
    return [out[n].alias(n) for n in FEED_COLUMNS]


def parse_responses(responses: DataFrame) -> DataFrame:
    """One typed vehicle row per element of a good response.

    Good: status 200 and a body that is a JSON array of objects.  Landed
    copies of a response are one: rows are made unique on (response_id,
    position) after parsing, which shuffles typed rows rather than bodies.
    """
    df = feed_bodies(responses).where((F.col("http_status") == 200) & F.col("objects"))
    df = df.select("response_id", "polled_at", "route_id", F.posexplode("elements").alias("_pos", "_el"))
    df = once(df, F.struct(F.from_json("_el", _ELEMENT).alias("vehicle"), _member_kinds(F.col("_el")).alias("kinds")), "_v")
    df = df.select("response_id", "polled_at", "route_id", (F.col("_pos") + 1).cast("int").alias("position"), *_vehicle_fields(F.col("_el"), F.col("_v.vehicle"), F.col("_v.kinds")))
    return df.dropDuplicates(["response_id", "position"])


def poll_health(responses: DataFrame) -> DataFrame:
    """Per route and day: polls, good, empty and failed answers, vehicles seen.

    Each body is parsed once.  A response becomes one marker row (null id)
    carrying its status and size, plus one row per distinct vehicle id, so a
    single aggregation gives both the poll counts and the exact distinct ids.
    """
    df = feed_bodies(responses)
    ok = (F.col("http_status") == 200) & F.col("elements").isNotNull()
    ids = F.array_distinct(F.filter(F.transform("elements", lambda e: F.get_json_object(e, "$.id")), lambda i: i.isNotNull()))
    per = df.select(
        "response_id", "route_id", F.to_date("polled_at").alias("day"), ok.alias("ok"),
        F.when(ok, F.size("elements")).otherwise(0).alias("n"),
        F.when(ok, ids).otherwise(F.array().cast("array<string>")).alias("ids"),
    )
    per = first_per(per, ["response_id"], ["route_id", "day", "ok", "n", "ids"])
    rows = per.select("route_id", "day", "ok", "n", F.explode(F.concat(F.array(F.lit(None).cast("string")), "ids")).alias("_id"))
    marker = F.col("_id").isNull()
    return rows.groupBy("route_id", "day").agg(
        F.count(F.when(marker, 1)).alias("polls"),
        F.count(F.when(marker & F.col("ok"), 1)).alias("ok_polls"),
        F.count(F.when(marker & F.col("ok") & (F.col("n") == 0), 1)).alias("empty_polls"),
        F.count(F.when(marker & ~F.col("ok"), 1)).alias("failed_polls"),
        F.coalesce(F.sum(F.when(marker, F.col("n"))), F.lit(0)).cast("bigint").alias("vehicles"),
        F.count_distinct("_id").alias("distinct_vehicles"),
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no rows, with the reason, for the ingestion side output."""
    df = feed_bodies(responses)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("elements").isNull(), F.lit("not_json_array"))
        .when(~F.col("objects"), F.lit("not_objects"))
        .when(F.size("elements") == 0, F.lit("empty"))
    )
    out = df.select("response_id", "polled_at", "route_id", "http_status", reason.alias("reason"), "body")
    return out.where(F.col("reason").isNotNull()).dropDuplicates(["response_id"])


def to_report_rows(vehicles: DataFrame, next_record_id: Column) -> DataFrame:
    """Feed vehicles as report rows: consecutive record ids in poll order and whole-second insert times.

    ``response_id`` names the poll that a row came from.  Rows are numbered within minutes of polling and offset by the sizes of the
    earlier minutes, so no single task numbers the whole feed.
    """
    d = sequence_numbers(
        vehicles, [], ["polled_at", "response_id", "position"], F.date_trunc("minute", "polled_at"), next_record_id, "record_id"
    )
    return d.select(
        "record_id", "id", "routeId", "directionId", "predictable", "secsSinceReport", "kph", "heading", "lat", "lon",
        "leadingVehicleId", F.date_trunc("second", "polled_at").alias("event_time"), "response_id",
    )


def feed_log_reconcile(vehicles: DataFrame, log: DataFrame) -> DataFrame:
    """Per route and day: vehicle reports seen in polls against rows in the report log."""
    feed = vehicles.where(F.col("routeId").isNotNull()).groupBy("routeId", F.to_date("polled_at").alias("day")).agg(F.count(F.lit(1)).alias("feed_reports"))
    rows = log.distinct().where(F.col("routeId").isNotNull() & F.col("event_time").isNotNull())
    logged = rows.groupBy("routeId", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("log_reports"))
    j = feed.join(logged, ["routeId", "day"], "full_outer")
    f, lg = F.coalesce("feed_reports", F.lit(0)), F.coalesce("log_reports", F.lit(0))
    return j.select("routeId", "day", f.alias("feed_reports"), lg.alias("log_reports"), (f - lg).alias("difference"))
