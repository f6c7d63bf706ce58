"""Jobs compared with their reference SQL, evaluated by DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tramline.plans import reports, source, state, streams, topic
from tramline.plans.reference_sql import REFERENCE_SQL

JOBS = {
    name: getattr(mod, name)
    for mod in (topic, reports, state, source, streams)
    for name in REFERENCE_SQL
    if hasattr(mod, name) and getattr(getattr(mod, name), "__module__", "") == mod.__name__
}
TABLES = ("routes", "report_log", "log_exports", "feed_responses", "change_topic")


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


@pytest.mark.parametrize("name", sorted(n for n in REFERENCE_SQL if n in JOBS))
def test_job_matches_reference_sql(spark, data_dir, name):
    names, want = duck(data_dir, REFERENCE_SQL[name])
    df = JOBS[name](spark, data_dir)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == Counter(tuple(_norm(v) for v in r) for r in want)
