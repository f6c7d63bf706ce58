from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.model import b64_of, decimal_of
from tramline.functions.codec import decimal_from_base64, decimal_to_base64, flag_to_boolean, millis_to_timestamp

COORD = T.DecimalType(10, 8)

# Base64 wire values and the decimal(10,8) each stands for.
VECTORS = [
    ("AQSZKAI=", Decimal("43.72113410")),
    ("/iaO7Qo=", Decimal("-79.43033590")),
    ("AA==", Decimal("0E-8")),
    ("/w==", Decimal("-0.00000001")),
    ("fw==", Decimal("0.00000127")),
    ("AIA=", Decimal("0.00000128")),
    ("gA==", Decimal("-0.00000128")),
    ("!!", None),
    ("", None),
    (None, None),
    ("AQIDBAUGBwgJ", None),  # nine bytes
    ("f/////////8=", None),  # fits a long, not decimal(10,8)
]


def test_decimal_vectors(spark):
    df = spark.createDataFrame([(v,) for v, _ in VECTORS], "w string")
    got = [r[0] for r in df.select(decimal_from_base64("w", COORD)).collect()]
    assert got == [e for _, e in VECTORS]


def test_decimal_encode_is_shortest_and_round_trips(spark):
    values = [Decimal(x) for x in ["0", "0.00000127", "0.00000128", "-0.00000128", "-0.00000001", "43.72113410", "-79.43033590", "99.99999999", "-99.99999999", "41.82180104", "-87.81621029"]]
    df = spark.createDataFrame([(v,) for v in values], "d decimal(10,8)")
    enc = df.select("d", decimal_to_base64("d", 8).alias("w"))
    rows = enc.select("d", "w", decimal_from_base64("w", COORD).alias("back")).collect()
    for d, w, back in rows:
        assert w == b64_of(d)
        assert back == d
        assert decimal_of(w) == d


def test_flag_and_millis(spark):
    df = spark.createDataFrame([(None, 1653509431000), (0, 0), (1, None), (2, -1000)], "f smallint, ms bigint")
    rows = df.select(flag_to_boolean("f"), millis_to_timestamp(F.col("ms")).cast("string")).collect()
    assert [r[0] for r in rows] == [None, False, True, True]
    assert rows[0][1] == "2022-05-25 20:10:31"
    assert rows[3][1] == "1969-12-31 23:59:59"
