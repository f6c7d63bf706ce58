"""Property tests: codecs, gaps, numbering and per-key reduction against brute force."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.model import b64_of
from tramline.functions.codec import decimal_from_base64, decimal_to_base64
from tramline.operators.merge import top_per_key
from tramline.operators.ordered import sequence_numbers
from tramline.operators.sequence import consecutive_gaps

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
COORDS = st.integers(min_value=-(10**10) + 1, max_value=10**10 - 1).map(lambda u: Decimal(u).scaleb(-8))


@SETTINGS
@given(st.lists(COORDS, min_size=1, max_size=40))
def test_decimal_codec_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d decimal(10,8)")
    rows = df.select("d", decimal_to_base64("d", 8).alias("w")).select("d", "w", decimal_from_base64("w", T.DecimalType(10, 8)).alias("back")).collect()
    for d, w, back in rows:
        assert back == d and w == b64_of(d)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300)), min_size=1, max_size=60), st.sampled_from([4, 16, 1 << 20]))
def test_gaps_match_brute_force(spark, pairs, width):
    df = spark.createDataFrame(pairs, "g int, v bigint")
    got = sorted(tuple(r) for r in consecutive_gaps(df, ["g"], "v", bucket_width=width).collect())
    want = []
    for g in sorted({p[0] for p in pairs}):
        vs = sorted({v for gg, v in pairs if gg == g})
        want += [(g, a + 1, b - 1) for a, b in zip(vs, vs[1:]) if b - a > 1]
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 500)), min_size=1, max_size=60, unique=True))
def test_sequence_numbers_are_consecutive(spark, pairs):
    df = spark.createDataFrame(pairs, "g int, t bigint")
    got = sequence_numbers(df, ["g"], ["t"], F.floor(F.col("t") / 50), F.lit(10), "n").collect()
    for g in {p[0] for p in pairs}:
        mine = sorted((r.t, r.n) for r in got if r.g == g)
        assert [n for _, n in mine] == list(range(10, 10 + len(mine)))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 5), st.integers(-9, 9)), min_size=1, max_size=60))
def test_top_per_key_is_the_greatest(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int, v int")
    got = {r.k: (r.a, r.b) for r in top_per_key(df, ["k"], ["a", "b"]).collect()}
    want = {}
    for k, a, b, _ in rows:
        want[k] = max(want.get(k, (a, b)), (a, b))
    assert got == want
