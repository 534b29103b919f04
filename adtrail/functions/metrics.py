"""Ratio and KPI expressions.

Rounded KPIs are exact: the ratio is computed with integer arithmetic on
DECIMAL(38,0) values and rounded half away from zero, so ties such as
14.375 or 1.005 round up exactly as a decimal database would round them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_TYPE = "decimal(38,2)"
_BIG = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, scale: int = 1, places: int = 2) -> Column:
    """round(scale * num / den, places), half away from zero; NULL unless den > 0.

    num and den must be integral (money in minor units, counts).
    """
    num, den = _col(num), _col(den)
    unit = 10 ** places
    n = (num.cast(_BIG) * F.lit(scale * unit * 2)).cast(_BIG)
    d = den.cast(_BIG)
    q = F.call_function("div", F.abs(n) + d, (d * F.lit(2)).cast(_BIG))
    signed = F.when(n < 0, -q).otherwise(q)
    value = signed.cast(_BIG) / F.lit(unit).cast(_BIG)
    return F.when(den > 0, value.cast(f"decimal(38,{places})"))


def kpi_ctr(clicks, impressions) -> Column:
    """Click-through rate in percent, 2 places."""
    return round_ratio(clicks, impressions, 100)


def kpi_cpc(spend, clicks) -> Column:
    """Cost per click, 2 places."""
    return round_ratio(spend, clicks, 1)


def kpi_cpm(spend, impressions) -> Column:
    """Cost per thousand impressions, 2 places."""
    return round_ratio(spend, impressions, 1000)


def kpi_romi(value, spend) -> Column:
    """Return on marketing investment in percent (value over spend), 2 places."""
    return round_ratio(value, spend, 100)


def divide_integer(num, den, scale: int = 1) -> Column:
    """(scale * num) div den, truncating toward zero; NULL unless den > 0."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, F.call_function("div", num * F.lit(scale), den))


def divide_float(num, den, scale: float = 1.0) -> Column:
    """num / den * scale as a double; NULL unless den > 0."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double") * F.lit(scale))


def scaled_ratio(num, den, scale: float = 1.0) -> Column:
    """scale * num / den as a double; NULL unless den > 0."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, (num * F.lit(scale)).cast("double") / den.cast("double"))


def conversion_rate(converted, sessions) -> Column:
    """Fraction of sessions that converted; NULL when there are no sessions."""
    converted, sessions = _col(converted), _col(sessions)
    return F.when(sessions > 0, converted.cast("double") / sessions.cast("double"))


def pearson_corr(x, y) -> Column:
    """Pearson correlation aggregate over rows where both inputs are non-NULL.

    NULL (never NaN, never an error) when fewer than two rows exist or either
    input is constant.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    cov = F.covar_samp(xs, ys)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    r = F.try_divide(cov, den)
    # merged partial results leave a constant with a deviation just above zero
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varies & ~F.isnan(r), r)
