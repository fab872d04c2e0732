from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablero.functions.numbers import ratio_half_even, ratio_half_up
from tablero.plans import business, campaigns

pairs = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1,
                 max_size=40)


def _expected(n, d, dp, mode):
    q = Decimal(n) * 100 / Decimal(d)
    return float(q.quantize(Decimal(1).scaleb(-dp), rounding=mode))


@settings(max_examples=25, deadline=None)
@given(pairs, st.integers(0, 2))
def test_half_up_matches_decimal(spark, rows, dp):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.x for r in df.select(ratio_half_up(F.col("n"), F.col("d"), dp, scale=100).alias("x")).collect()]
    assert got == [_expected(n, d, dp, ROUND_HALF_UP) for n, d in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40),
       st.integers(0, 2))
def test_half_even_matches_decimal(spark, rows, dp):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.x for r in df.select(ratio_half_even(F.col("n"), F.col("d"), dp, scale=100).alias("x")).collect()]
    assert got == [_expected(n, d, dp, ROUND_HALF_EVEN) for n, d in rows]


def test_repartitioning_changes_nothing(spark, root):
    c, events, tracks = campaigns._tables(spark, root)
    a = campaigns.campaign_funnel(c, events, tracks, "2026-03").collect()
    b = campaigns.campaign_funnel(c, events.repartition(37, "user_id"), tracks.repartition(3), "2026-03").collect()
    assert sorted(a) == sorted(b)
    payments = spark.read.parquet(f"{root}/payments.parquet")
    x = business.category_monthly_share(payments).collect()
    y = business.category_monthly_share(payments.repartition(23)).collect()
    assert sorted(x, key=str) == sorted(y, key=str)
