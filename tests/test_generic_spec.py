"""The pipeline is driven by the table spec: a second captured table round-trips."""

from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramline.operators.envelope import classify, flatten_image
from tramline.operators.merge import precombine_latest
from tramline.operators.source import envelope_text, image_struct, key_text, source_struct
from tramline.spec import WIRE_DECIMAL, WIRE_INT64, WIRE_STRING, WIRE_TIMESTAMP, TableSpec, WireColumn

ORDERS = TableSpec(
    name="orders",
    server="shop",
    database="sales",
    columns=(
        WireColumn("o_orderkey", WIRE_INT64, T.LongType(), nullable=False),
        WireColumn("o_custkey", WIRE_INT64, T.LongType(), nullable=False),
        WireColumn("o_orderstatus", WIRE_STRING, T.StringType()),
        WireColumn("o_totalprice", WIRE_DECIMAL, T.DecimalType(15, 2)),
        WireColumn("o_orderpriority", WIRE_STRING, T.StringType()),
        WireColumn("o_orderdate", WIRE_TIMESTAMP, T.TimestampType()),
    ),
    record_key="o_orderkey",
    state_key=("o_custkey",),
    event_order=("o_orderdate", "o_orderkey"),
    partition_by=("o_orderstatus",),
    required=("o_custkey", "o_orderdate"),
)


def test_orders_round_trip_and_latest_per_customer(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    rows = orders.select(
        F.col("o_orderkey").cast("bigint").alias("o_orderkey"),
        F.col("o_custkey").cast("bigint").alias("o_custkey"),
        F.col("o_orderstatus").cast("string").alias("o_orderstatus"),
        F.col("o_totalprice").cast("decimal(15,2)").alias("o_totalprice"),
        F.col("o_orderpriority").cast("string").alias("o_orderpriority"),
        F.col("o_orderdate").cast("timestamp").alias("o_orderdate"),
    )
    src = source_struct(ORDERS, F.unix_millis("o_orderdate"), F.lit("false"))
    value = envelope_text(F.lit(None).cast(ORDERS.table_schema()), image_struct(None, ORDERS), F.lit("c"), src, F.lit(0).cast("bigint"), ORDERS)
    topic = rows.select(
        F.encode(key_text(F.col("o_orderkey"), ORDERS), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(ORDERS.topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("o_orderkey").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    parsed = classify(topic, ORDERS)
    assert {r["class"] for r in parsed.select("class").distinct().collect()} == {"ok"}
    back = parsed.select(*flatten_image(parsed, "after", ORDERS, decoded=True))
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    ordered = back.withColumns({"server_id": F.lit(1).cast("bigint"), "file": F.lit("f"), "pos": F.col("o_orderkey"), "row": F.lit(0)})
    latest = precombine_latest(ordered, replace(ORDERS))
    want = rows.groupBy("o_custkey").agg(F.max(F.struct("o_orderdate", "o_orderkey")).alias("m")).select("o_custkey", "m.o_orderkey")
    assert sorted(tuple(r) for r in latest.select("o_custkey", "o_orderkey").collect()) == sorted(tuple(r) for r in want.collect())


def test_adhoc_sql_over_views(spark, sf001):
    from tramline.plans.serving import adhoc_sql
    from tramline.plans.state import current_state_table

    state = current_state_table(spark, sf001)
    df = adhoc_sql(spark, sf001, "SELECT count(*) AS n FROM bus_state s JOIN routes r ON r.route_id = s.routeId", state)
    joined = state.join(spark.read.parquet(f"{sf001}/routes.parquet"), F.col("route_id") == F.col("routeId")).count()
    assert df.collect()[0].n == joined
