"""Order reports against DuckDB statements of the same results, and worked by hand on made-up rows."""

import datetime as dt

import pytest
from adtrail.functions.events import MICROS_PER_DAY
from adtrail.plans.event_reports import page_transitions
from adtrail.sources.schemas import SEARCH_ADS_DAILY, WEB_EVENTS

#: Monday, 4 January 2021
MONDAY = 18_631 * MICROS_PER_DAY


def event(days, name, device="a", page=None, channel=("s", "m"), sid=1):
    params = [("ga_session_id", (None, sid)), ("page_location", (page, None))]
    return (MONDAY + int(days * MICROS_PER_DAY), name, device, params, ("X",), ("mobile",), (*channel, "c"), "20210104")


def sent(order, days, revenue, device="a", channel=("s", "m", "tag")):
    return (order, MONDAY + int(days * MICROS_PER_DAY), device, channel, revenue)


def test_moves_between_pages(spark):
    a, b, none = "https://shop.example/a", "https://shop.example/b?x=1", "no path"
    rows = [event(1, "page_view", page=b), event(1, "page_view", page=a), event(1, "page_view", page=a), event(1, "page_view", page=none),
            event(2, "page_view", page=none), event(0, "scroll", page=b), event(0, "page_view", page=b, device=None),
            event(3, "page_view", page=a, sid=2)]
    found = {(r.kind, r.from_path, r.to_path): (r.transitions, r.share) for r in page_transitions(spark.createDataFrame(rows, WEB_EVENTS)).collect()}
    # at equal times in order of their paths, NULL last: a, b, NULL, and NULL again
    assert found == {("entry", None, "a"): (2, 1.0), ("move", "a", "b"): (1, 0.5), ("exit", "a", None): (1, 0.5), ("move", "b", None): (1, 1.0),
                     ("move", None, None): (1, 0.5), ("exit", None, None): (1, 0.5)}
