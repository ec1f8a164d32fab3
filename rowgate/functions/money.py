"""Exact money and ratio arithmetic.

Amounts are doubles with two decimals. Summing doubles makes the last cent depend on row
order, so every amount is first turned into whole cents (half-up on its shortest decimal
form), sums are exact 38-digit integers, and means and ratios are rounded half-up from the
integer counts.

A damaged line may hold an amount that no such integer can take. Amounts from ``LARGE`` on,
where a double has no cents left, are summed beside the cents, so none is lost or stops a run.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Amounts from here on are summed as doubles. Below it, 10^12 of them fit in a sum of cents.
LARGE = 1e24


def cents(c: Column | str) -> Column:
    """Whole cents of an amount, exact; NULL, NaN, infinities and amounts from ``LARGE`` on give NULL.

    Casting a double to decimal rounds its shortest decimal text half-up, so 1.005 is 101
    cents and 26.39 is 2639, never 2638 from ``26.39 * 100``.
    """
    return (_col(c).try_cast("decimal(26,2)") * 100).cast("decimal(26,0)")


def money_total(c: Column | str) -> Column:
    """Aggregate over amounts, for ``money``, ``mean_money`` and ``round_whole``: the sum of
    cents, the sums of large amounts above and below zero, and how many amounts there are.
    NULL, NaN and infinite amounts do not count."""
    amount, whole = _col(c), cents(c)
    # NaN is greater than any number, so it fails the second test.
    size = F.abs(amount)
    large = F.when((size >= LARGE) & (size <= sys.float_info.max), amount)
    return F.struct(
        F.sum(whole).alias("cents"),
        F.sum(F.when(large > 0, large)).alias("above"),
        F.sum(F.when(large < 0, large)).alias("below"),
        F.count(large).alias("large"),
        (F.count(whole) + F.count(large)).alias("amounts"),
    )


def add_totals(total: Column | str) -> Column:
    """Aggregate: the ``money_total`` of several groups together."""
    t = _col(total)
    return F.struct(*[F.sum(t[part]).alias(part) for part in ("cents", "above", "below", "large", "amounts")])


def _large(total: Column) -> Column:
    """The sum of large amounts. Adding three or more doubles depends on their order in the
    last digits, so those sums keep 15 digits."""
    sums = [F.coalesce(total[side], F.lit(0.0)) for side in ("above", "below")]
    above, below = (F.when(total["large"] > 2, F.format_string("%.14e", s).cast("double")).otherwise(s) for s in sums)
    return above + below


def money(total: Column | str) -> Column:
    """The amount of a ``money_total`` (NULL when there is none)."""
    t = _col(total)
    small = t["cents"].cast("double") / 100
    return F.when(t["large"] > 0, _large(t) + F.coalesce(small, F.lit(0.0))).otherwise(small)


def half_up_div(num: Column | str, den: Column | str) -> Column:
    """round(num / den) half away from zero, exactly, for integral num and den > 0.

    ``(2|n| + d) div 2d`` carries the sign of n; the quotient is taken on an exactly
    divisible decimal so no binary rounding is involved.
    """
    n, d = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    m = F.abs(n) * 2 + d
    d2 = d * 2
    q = ((m - F.pmod(m, d2)).cast("decimal(38,0)") / d2.cast("decimal(38,0)")).cast("decimal(38,0)")
    return F.when(n < 0, -q).otherwise(q)


def mean_money(total: Column | str) -> Column:
    """Mean amount to 2 places, half-up from the sum of cents and the number of amounts."""
    t = _col(total)
    exact = half_up_div(t["cents"], t["amounts"]).cast("double") / 100
    return F.when(t["large"] > 0, F.round(money(t) / t["amounts"], 2)).when(t["amounts"] > 0, exact)


def scaled_ratio(part: Column | str, whole: Column | str, places: int, scale: int = 1) -> Column:
    """``scale * part / whole`` rounded half-up to ``places`` decimals; 0 when whole is 0."""
    unit = 10**places
    w = _col(whole)
    return F.when(w > 0, half_up_div(_col(part) * (scale * unit), w).cast("double") / unit).otherwise(
        F.lit(0.0)
    )


def ratio_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as text with exactly two decimals, half-up ('0.00' when empty)."""
    w = _col(whole)
    basis = F.when(w > 0, half_up_div(_col(part) * 10000, w)).otherwise(F.lit(0).cast("bigint"))
    return F.concat(
        (basis / 100).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(basis, F.lit(100)).cast("string"), 2, "0"),
    )


def round_whole(total: Column | str) -> Column:
    """Whole units of a ``money_total``, half away from zero (NULL when there is no amount)."""
    t = _col(total)
    return F.when(t["large"] > 0, F.round(money(t), 0)).otherwise(half_up_div(t["cents"], F.lit(100)).cast("double"))
