"""Event-level expressions: parameter lookup, session keys and UTC time.

Dates are derived arithmetically from epoch microseconds, so they are UTC
dates whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Funnel event names, in funnel order.
FUNNEL_STEPS = (
    "session_start", "view_item", "add_to_cart", "begin_checkout",
    "add_shipping_info", "add_payment_info", "purchase",
)
# Events that define the channel conversion report's session population.
CONVERSION_EVENTS = ("session_start", "add_to_cart", "begin_checkout", "purchase")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _position(params: Column, key: str) -> Column:
    """1-based position of the first entry with ``key`` in the list, 0 when absent.

    ``params.key`` projects the keys of all entries into one array and
    ``array_position`` scans it; both are compiled by whole-stage code
    generation, unlike a lambda over the list.
    """
    return F.array_position(params["key"], F.lit(key)).cast("int")


def _slot(params: Column | str, key: str, slot: str) -> Column:
    params = _col(params)
    pos = _position(params, key)
    return F.when(pos > 0, F.element_at(params["value"][slot], pos))


def param_int(params: Column | str, key: str) -> Column:
    """Integer slot of the first parameter entry named ``key``; NULL when absent."""
    return _slot(params, key, "int_value")


def param_string(params: Column | str, key: str) -> Column:
    """String slot of the first parameter entry named ``key``; NULL when absent."""
    return _slot(params, key, "string_value")


def session_key(user: Column | str, sid: Column | str, sep: str = "") -> Column:
    """User id followed by the session id as text; NULL if either is NULL.

    Without a separator, user '1' session 23 and user '12' session 3 share a
    key, as in the funnel reports; pass ``sep`` to keep them apart.
    """
    parts = [_col(user)]
    if sep:
        parts.append(F.lit(sep))
    parts.append(_col(sid).cast("string"))
    return F.concat(*parts)


def utc_timestamp(micros: Column | str) -> Column:
    return F.timestamp_micros(_col(micros))


def utc_date(micros: Column | str) -> Column:
    """UTC calendar date of epoch microseconds."""
    days = F.floor(_col(micros) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(micros: Column | str) -> Column:
    """Epoch microseconds truncated to the UTC hour, as a timestamp."""
    m = _col(micros)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def shard_date(suffix: Column | str) -> Column:
    """``yyyyMMdd`` shard suffix as a date."""
    return F.to_date(_col(suffix), "yyyyMMdd")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def week_start(d: Column | str) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", _col(d)).cast("date")
