"""Exact half-up rounding of ratios and money.

Rounding a double (``round(1.005, 2)``) depends on its binary value; the
governed KPIs must not.  Ratios of whole numbers are rounded with integer
arithmetic on the exact fraction, money is summed and rounded as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(n: Column, d: Column) -> Column:
    # Exact integer division for non-negative n and positive d of up to 38 digits.
    return F.when(d > 0, F.call_function("div", n.cast("decimal(38,0)"), d.cast("decimal(38,0)")))


def ratio_half_up(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half-up to ``digits`` decimals, as a double.

    ``num`` and ``den`` are whole numbers with ``num >= 0``; a zero or null
    denominator gives null.
    """
    n = _col(num).cast("decimal(20,0)")
    d = _col(den).cast("decimal(20,0)")
    scale = 10 ** digits
    q = _floor_div(n * (2 * scale) + d, d * 2)
    return F.when(d > 0, q / F.lit(float(scale)))


def signed_ratio_half_up(num: Column | str, den: Column | str, digits: int) -> Column:
    """Like :func:`ratio_half_up` for any signs: halves round away from zero."""
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    sign = F.signum(n) * F.signum(d)
    mag = ratio_half_up(F.abs(n), F.abs(d), digits)
    return F.when(d != 0, F.when(sign < 0, -mag).otherwise(mag))


def money_ratio_half_up(num: Column | str, den: Column | str, digits: int) -> Column:
    """Signed ratio of two 2-decimal money values, exact, halves away from zero."""
    n = (_col(num).cast("decimal(20,2)") * 100).cast("long")
    d = (_col(den).cast("decimal(20,2)") * 100).cast("long")
    return signed_ratio_half_up(n, d, digits)


def round_money(c: Column | str) -> Column:
    """Round a decimal amount half-up to cents, kept as decimal(18,2)."""
    return F.round(_col(c).cast("decimal(38,6)"), 2).cast("decimal(18,2)")


def money_share(amount: Column | str, k: Column | str, n: Column | str) -> Column:
    """``amount * k / n`` rounded half-up to cents, exactly, for amount >= 0.

    Used for linear credit: a deal's ``k`` touches in one campaign out of
    ``n`` touches in total.
    """
    cents = (_col(amount).cast("decimal(20,2)") * 100).cast("decimal(20,0)")
    kk = _col(k).cast("decimal(12,0)")
    nn = _col(n).cast("decimal(12,0)")
    q = _floor_div(cents * kk * 2 + nn, nn * 2)
    return (q.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def mean_half_up(total: Column | str, count: Column | str, digits: int) -> Column:
    """Mean of whole numbers ``total / count`` rounded half-up (signed total)."""
    return signed_ratio_half_up(total, count, digits)


def round_half_up_double(c: Column | str, digits: int) -> Column:
    """Round a double whose exact value has at most a few decimals (a median
    or percentile of whole numbers) to ``digits`` decimals."""
    return F.round(_col(c).cast("decimal(38,10)"), digits).cast("double")


def money_scaled(amount: Column | str, k: Column | str, n: Column | str) -> Column:
    """``amount * k / n`` for sums of money of any sign, rounded half-up to cents, exactly.

    Halves round away from zero; ``n`` of zero gives null.
    """
    cents = (_col(amount).cast("decimal(28,2)") * 100).cast("decimal(26,0)")
    kk, nn = (_col(c).cast("decimal(11,0)") for c in (k, n))
    q = _floor_div(F.abs(cents) * kk * 2 + nn, nn * 2)
    return (F.when(cents < 0, -q).otherwise(q).cast("decimal(30,0)") / 100).cast("decimal(28,2)")
