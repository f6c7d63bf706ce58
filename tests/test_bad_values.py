"""Single values that no column can hold become null, and text behind a JSON value is an error."""

import datetime as dt

from pyspark.sql import functions as F

from tramline.functions.codec import millis_to_timestamp
from tramline.operators.envelope import classify
from tramline.operators.feed import parse_responses
from tramline.operators.schema import infer_schema_merged, json_object_texts, leaf_paths, schema_versions


def test_epochs_beyond_timestamps_are_null(spark):
    df = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (0,), (None,)], "ms long")
    assert [r[0] is None for r in df.select(millis_to_timestamp(F.col("ms"))).collect()] == [True, True, False, True]


def test_feed_bodies(spark):
    # Made-up feed answers: an oversized coordinate, text behind the array, and an object instead of an array.
    bodies = ['[{"id":1,"lat":123456.5,"lon":-79.5},{"id":2,"lat":43.5,"lon":-79.5}]', '[{"id":3}] oops', '{"id":4}', '[{"id":5}]]', '[{"id":6}]] x', '[{"id":7}],[]', ""]
    rows = [(i, dt.datetime(2026, 3, 3), 5, 200, body) for i, body in enumerate(bodies)]
    got = parse_responses(spark.createDataFrame(rows, "response_id long, polled_at timestamp, route_id int, http_status int, body string"))
    assert sorted((r["id"], None if r["lat"] is None else float(r["lat"])) for r in got.collect()) == [(1, None), (2, 43.5)]


def test_members_of_nested_objects_do_not_count(spark):
    # Made-up vehicles whose nested members bear the names of a vehicle's own ones.
    body = '[{"lat":41.5,"near":{"lat":"x"}},{"id":-6,"x":{"id":"7"}},{"id":"8","x":[{"id":9}]},{"directionId":"a {b","lat":"1.5"}]'
    df = spark.createDataFrame([(1, None, 5, 200, body)], "response_id long, polled_at timestamp, route_id int, http_status int, body string")
    got = [(r["id"], r["directionId"], None if r["lat"] is None else float(r["lat"])) for r in parse_responses(df).orderBy("position").collect()]
    assert got == [(None, None, 41.5), (-6, None, None), (8, None, None), (None, "a {b", None)]


def test_schema_versions_come_from_whole_values_only(spark):
    # Made-up messages: one whole value, and three with something behind the object.
    value = '{"schema":{"fields":[{"field":"after","fields":[{"field":"n","type":"int32","optional":true}]}]},"payload":null}'
    rows = [(f"t{i}", 0, i, None, (value + end).encode()) for i, end in enumerate(["", " oops", "]", "," + value])]
    got = schema_versions(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")).collect()
    assert [(r["topic"], r["column_name"]) for r in got] == [("t0", "n")]


def test_only_lone_objects_count_as_json_objects(spark):
    values = ['{"a":1}', '\n {"a":2}', '{"a":3} oops', '{"a":4},{"a":5}', "[1]", "7", '{"a":6}]', '{"a":7}] oops', ""]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    assert sorted(r["value"].strip() for r in json_object_texts(df).collect()) == ['{"a":1}', '{"a":2}']


def test_an_empty_fraction_is_no_integer(spark):
    values = ['{"a": 5.0, "b": 5, "c": [1, 2.0], "in [1.0] s": 1, "d": "at 5.0, or"}', '{"a": 7, "b": 8, "e": {"f": -3.00}}']
    schema = infer_schema_merged(spark.createDataFrame([(v,) for v in values], "value string"))
    want = {("a",): "double", ("b",): "bigint", ("c",): "double", ("in [1.0] s",): "bigint", ("d",): "string", ("e", "f"): "double"}
    assert {tuple(path): kind for path, kind in leaf_paths(schema)} == want


def test_only_own_members_of_an_image_are_checked(spark):
    # Made-up messages: a column's name inside an unknown nested member, then the column itself with the wrong type.
    images = ['{"id":1,"routeId":2,"event_time":3,"extra":{"id":"x","directionId":4}}', '{"id":"x","routeId":2,"event_time":3}',
              '{"id":1,"routeId":2,"event_time":3,"directionId":4}', '{"id":1.0,"routeId":2,"event_time":3}']
    rows = [(i, ('{"payload":{"op":"c","after":' + image + "}}").encode()) for i, image in enumerate(images)]
    got = classify(spark.createDataFrame(rows, "offset long, value binary")).select("offset", "class", "after.directionId").collect()
    assert sorted(tuple(r) for r in got) == [(0, "ok", None), (1, "malformed", None), (2, "malformed", None), (3, "malformed", None)]


def test_schema_comes_from_objects_alone(spark):
    values = ['{"a":1}', "[1]", "7", '{"b":2},{"c":3}', '{"d":4} end', "", None]
    assert leaf_paths(infer_schema_merged(spark.createDataFrame([(v,) for v in values], "value string"))) == [(["a"], "bigint")]
