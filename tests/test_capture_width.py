"""Captured changes are shuffled as images; their long envelopes are written afterwards."""

import datetime as dt

from pyspark.sql import functions as F

from tramline.operators.source import capture_two_dumps, to_topic_rows
from tramline.spec import BUS_STATUS


def test_envelopes_follow_the_numbering(spark):
    at = dt.datetime(2026, 3, 1, 12)
    kinds = ", ".join(f"{c.name} {c.table_type.simpleString()}" for c in BUS_STATUS.columns)
    blank = dict.fromkeys(BUS_STATUS.names) | {"event_time": at}
    rows = [tuple((blank | {"record_id": r, "id": i}).values()) + (e,) for e, r, i in ((1, 1, 5), (1, 2, 5), (2, 2, 6), (2, 3, 5))]
    changes = capture_two_dumps(spark.createDataFrame(rows, f"{kinds}, export_id int"))
    assert not {"key", "value"} & set(changes.columns)
    got = to_topic_rows(changes, 1, F.current_timestamp()).orderBy("offset").collect()
    assert [(r["offset"], r["record_id"], r["op"], r["value"] is None) for r in got] == [
        (0, 1, "r", False), (1, 2, "r", False), (2, 1, "d", False), (3, 1, None, True), (4, 2, "u", False), (5, 3, "c", False)
    ]
