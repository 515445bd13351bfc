"""The exact rounding helpers agree with rational arithmetic on random inputs."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revflow.functions.rounding import money_share, ratio_half_up, signed_ratio_half_up


def _half_up(fr: Fraction, digits: int) -> float:
    """Round the exact rational half away from zero to ``digits`` decimals."""
    scaled = fr * 10**digits
    n, d = abs(scaled.numerator), scaled.denominator
    r = (2 * n + d) // (2 * d)
    return (-r if scaled < 0 else r) / 10**digits


pairs = st.lists(st.tuples(st.integers(-10**7, 10**7), st.integers(1, 10**6)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_ratios_match_fractions(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(
        ratio_half_up(F.abs("a"), "b", 4).alias("u"), signed_ratio_half_up("a", "b", 4).alias("s")
    ).collect()
    for (a, b), r in zip(rows, got):
        assert r.u == _half_up(Fraction(abs(a), b), 4)
        assert r.s == _half_up(Fraction(a, b), 4)


shares = st.lists(
    st.tuples(st.integers(0, 10**9), st.integers(1, 50)).flatmap(
        lambda t: st.tuples(st.just(t[0]), st.integers(1, t[1]), st.just(t[1]))
    ),
    min_size=1, max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(shares)
def test_money_share_matches_fractions(spark, rows):
    data = [(Decimal(c) / 100, k, n) for c, k, n in rows]
    df = spark.createDataFrame(data, "a decimal(18,2), k long, n long")
    got = [r.x for r in df.select(money_share("a", "k", "n").alias("x")).collect()]
    for (cents, k, n), x in zip(rows, got):
        exact_cents = Fraction(cents * k, n)
        rounded = (2 * exact_cents.numerator + exact_cents.denominator) // (2 * exact_cents.denominator)
        assert x == Decimal(rounded) / 100
