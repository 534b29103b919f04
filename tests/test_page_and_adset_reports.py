"""Hand-worked results of scroll depth per page and monthly trends per ad set. All rows are made up."""

import datetime as dt

from adtrail.plans.ad_reports import adset_monthly_trends
from adtrail.plans.event_reports import page_scroll_depth
from adtrail.sources.schemas import SEARCH_ADS_DAILY, WEB_EVENTS
from adtrail.sources.tables import AdTables, read_ad_tables


def event(ts, name, page=None, depth=None, user="u", sid=1):
    params = [("ga_session_id", (None, sid)), ("page_location", (page, None)), ("percent_scrolled", (None, depth))]
    return (ts, name, user, [(k, v) for k, v in params if v != (None, None)], ("X",), ("mobile",), ("a", "b", "c"), "20210101")


def test_scrolls_belong_to_the_latest_view(spark):
    a, b = "https://shop.example/a", "https://shop.example/b"
    rows = [event(1, "session_start", a), event(1, "page_view", a), event(1, "page_view", a), event(2, "scroll", b, 90),
            event(3, "page_view", b), event(4, "scroll", b, 50), event(5, "page_view", a),
            event(0, "scroll", a, 90), event(9, "scroll", a, 90, user=None)]
    out = {r.page_path: tuple(r)[1:] for r in page_scroll_depth(spark.createDataFrame(rows, WEB_EVENTS)).collect()}
    assert sorted(out.values()) == [(1, 1, 0, 0.0, 0), (2, 1, 1, 0.5, 1)]


def test_adset_trends_skip_months_without_data(spark, sf001):
    rows = [(dt.date(2021, month, 1), "c", "s", None, spend, 1000, None, 10, None, 50) for month, spend in ((1, 100), (1, 100), (3, 300))]
    tables = read_ad_tables(spark, sf001)
    ads = AdTables(social=tables.social.limit(0), adsets=tables.adsets, campaigns=tables.campaigns, search=spark.createDataFrame(rows, SEARCH_ADS_DAILY))
    first, second = adset_monthly_trends(ads).orderBy("ad_month").collect()
    assert (first.total_spend, first.cpc, first.prev_cpc, first.romi) == (200, 10, None, 50.0)
    assert (second.cpc, second.prev_cpc, second.cpc_diff, second.cpm_diff) == (30, 10, 20, 200)
