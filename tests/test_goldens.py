"""Hand-worked results on small tables built here, including odd rows.

The rows are made up for the tests. Expected values were worked out by
hand from the report definitions, so they catch a misreading that the
Spark code and a SQL restatement could share.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtrail.functions.urls import page_path, url_decode, utm_campaign
from adtrail.plans import ad_reports, event_reports
from adtrail.sources import schemas
from adtrail.sources.tables import AdTables

D = dt.date


@pytest.fixture(scope="module")
def ads(spark):
    social = spark.createDataFrame([
        (D(2021, 1, 5), 1, 10, "utm_campaign=Sale", 100, 100, None, 20, None, 150),
        (D(2021, 1, 5), 1, 99, "utm_campaign=sale", 50, 40, None, 2, None, None),
        (D(2021, 3, 2), 1, 10, "utm_campaign=sale", 201, 3000, None, 200, None, 100),
        (D(2021, 3, 3), 1, 10, "utm_campaign=NaN", None, None, None, None, None, None),
    ], schemas.SOCIAL_ADS_DAILY)
    search = spark.createDataFrame([
        (D(2021, 1, 5), "Brand", "Search", "utm_campaign=sale&x=1", 50, 20, None, 1, None, 150),
    ], schemas.SEARCH_ADS_DAILY)
    adsets = spark.createDataFrame([(10, "Wide")], schemas.SOCIAL_ADSETS)
    campaigns = spark.createDataFrame([(1, "Brand")], schemas.SOCIAL_CAMPAIGNS)
    return AdTables(social=social, adsets=adsets, campaigns=campaigns, search=search)


def test_ad_performance_daily_drops_unmatched_and_keeps_null_sums(ads):
    rows = sorted(ad_reports.ad_performance_daily(ads).collect(),
                  key=lambda r: (r.ad_date, r.media_source))
    assert [tuple(r) for r in rows] == [
        (D(2021, 1, 5), "Facebook Ads", "Brand", "Wide", 100, 100, 20, 150),
        (D(2021, 1, 5), "Google Ads", "Brand", "Search", 50, 20, 1, 150),
        (D(2021, 3, 2), "Facebook Ads", "Brand", "Wide", 201, 3000, 200, 100),
        (D(2021, 3, 3), "Facebook Ads", "Brand", "Wide", None, None, None, None),
    ]


def test_daily_campaign_kpis_rounds_ties_half_up(ads):
    rows = [tuple(r) for r in ad_reports.daily_campaign_kpis(ads).collect()]
    assert rows == [
        (D(2021, 1, 5), "sale", 200, 160, 23, 300,
         Decimal("14.38"), Decimal("8.70"), Decimal("1250.00"), Decimal("150.00")),
        (D(2021, 3, 2), "sale", 201, 3000, 200, 100,
         Decimal("6.67"), Decimal("1.01"), Decimal("67.00"), Decimal("49.75")),
        (D(2021, 3, 3), None, 0, 0, 0, 0, None, None, None, None),
    ]


def test_monthly_trends_look_back_over_missing_months(ads):
    rows = ad_reports.monthly_campaign_trends(ads).collect()
    assert [(r.ad_month, r.utm_campaign) for r in rows] == [
        (D(2021, 1, 1), "sale"), (D(2021, 3, 1), "sale"), (D(2021, 3, 1), None)]
    jan, mar, null = rows
    assert jan.ctr == pytest.approx(14.375) and jan.prev_ctr is None and jan.ctr_diff is None
    assert (jan.cpc, jan.cpm) == (8, 1250)
    assert mar.prev_ctr == pytest.approx(14.375)
    assert mar.ctr_diff == pytest.approx(-7.708333, abs=1e-6)
    assert (mar.cpc, mar.prev_cpc, mar.cpc_diff) == (1, 8, -7)
    assert (mar.cpm, mar.prev_cpm, mar.cpm_diff) == (67, 1250, -1183)
    assert mar.romi == pytest.approx(49.751244, abs=1e-6)
    assert mar.romi_diff == pytest.approx(-100.248756, abs=1e-6)
    assert null.ctr is None and null.prev_ctr is None and null.total_spend == 0


def test_negative_spend_gives_null_romi(spark):
    social = spark.createDataFrame([
        (D(2021, 1, 1), 1, 1, "utm_campaign=refund", -50, 10, None, 5, None, 100),
    ], schemas.SOCIAL_ADS_DAILY)
    search = spark.createDataFrame([], schemas.SEARCH_ADS_DAILY)
    ads = AdTables(social=social, adsets=None, campaigns=None, search=search)
    r = ad_reports.daily_campaign_kpis(ads).first()
    assert r.romi is None and r.cpc == Decimal("-10.00") and r.cpm == Decimal("-5000.00")


CAMPAIGN_CASES = [
    ("utm_source=a&utm_campaign=Sale&x=1", "sale", "sale"),
    ("utm_campaign=NaN", None, None),
    ("utm_campaign=&x=1", None, None),
    (None, None, None),
    ("UTM_CAMPAIGN=a", None, None),
    ("xutm_campaign=a", "a", "a"),
    ("utm_campaign=a+b%2Bc", "a b+c", "a b+c"),
    ("utm_campaign=%D0%94%D0%B0", "Да", "Да"),
    ("utm_campaign=sale#top", "sale", "sale#top"),
    ("utm_campaign=save$5", "save", "save$5"),
    ("utm_campaign=50%+off", "50% off", "50% off"),
    ("utm_campaign=%6Ean", "nan", "nan"),
    ("utm_campaign=a%2520b", "a%20b", "a%20b"),
    ("utm_campaign=rare", "rare", "rare"),
]


def test_campaign_tag_cleaning(spark):
    df = spark.createDataFrame([(c[0],) for c in CAMPAIGN_CASES], "u string")
    got = df.select(utm_campaign("u").alias("d"), utm_campaign("u", "&").alias("m")).collect()
    assert [(r.d, r.m) for r in got] == [(c[1], c[2]) for c in CAMPAIGN_CASES]


def test_url_decode_keeps_stray_percent_and_replaces_bad_utf8(spark):
    df = spark.createDataFrame([("50%",), ("%zz%41",), ("",), (None,), ("%ff",), ("%41%42",)],
                               "u string")
    got = [r[0] for r in df.select(url_decode("u")).collect()]
    assert got == ["50%", "%zzA", None, None, "�", "AB"]


def test_page_paths(spark):
    cases = [("https://s.example/a/b?x=1#top", "a/b"), ("https://s.example/A/", "A/"),
             ("https://s.example/", ""), ("s.example/a", "a"), ("https://s.example", "/s.example"),
             ("s.example", None), (None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    assert [r[0] for r in df.select(page_path("u")).collect()] == [c[1] for c in cases]


@pytest.fixture(scope="module")
def events(spark):
    def ts(y, m, d, hh, mm):
        return int(dt.datetime(y, m, d, hh, mm, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    def params(sid=None, loc=None, engaged=None, ms=None):
        out = []
        if sid is not None:
            out.append(("ga_session_id", (None, sid)))
        if loc is not None:
            out.append(("page_location", (loc, None)))
        if engaged is not None:
            out.append(("session_engaged", (engaged, None)))
        if ms is not None:
            out.append(("engagement_time_msec", (None, ms)))
        return out

    src = (("google",), ("desktop",), ("google", "cpc", "sale"))
    rows = [
        (ts(2020, 12, 30, 10, 0), "session_start", "a", params(1, "https://s.example/", "1", 100)),
        (ts(2020, 12, 30, 10, 5), "add_to_cart", "a", params(1, None, "1", 200)),
        (ts(2020, 12, 30, 10, 10), "purchase", "a", params(1)),
        (ts(2020, 12, 30, 10, 11), "purchase", "a", params(1)),
        (ts(2020, 12, 30, 11, 0), "session_start", "b", params(2, "https://s.example/shoes?x=1",
                                                               "0", 100)),
        (ts(2020, 12, 30, 12, 0), "purchase", "d", params(None, None, "1", 900)),
        (ts(2020, 12, 31, 23, 55), "session_start", "c", params(3, "https://s.example/shoes#top",
                                                                "1", 100)),
        (ts(2021, 1, 1, 0, 5), "purchase", "c", params(3)),
    ]
    data = []
    for t, name, user, p in rows:
        suffix = dt.datetime.fromtimestamp(t / 1e6, dt.timezone.utc).strftime("%Y%m%d")
        data.append((t, name, user, p, ("Country",), src[1], src[2], suffix))
    return spark.createDataFrame(data, schemas.WEB_EVENTS)


def test_funnel_extract_keeps_2021_shards_only(events):
    rows = event_reports.funnel_event_extract(events).collect()
    assert [(r.event_name, r.user_pseudo_id, r.session_id) for r in rows] == [("purchase", "c", 3)]


def test_channel_conversion_counts_a_session_on_each_day(events):
    rows = [tuple(r)[4:] for r in event_reports.channel_conversion_daily(events).collect()]
    assert rows == [(1, 0.0, 0.0, 1.0), (1, 0.0, 0.0, 0.0), (2, 0.5, 0.0, 0.5)]


def test_landing_page_conversion_dedups_purchases_and_respects_range(events):
    rows = [tuple(r) for r in event_reports.landing_page_conversion(events).collect()]
    assert rows == [("shoes", 2, 0, 0.0), ("", 1, 1, 1.0)]


def test_engagement_correlation(events):
    r = event_reports.engagement_purchase_correlation(events).first()
    assert r.correlation_engagement_purchase == pytest.approx(0.866025, abs=1e-6)
    assert r.correlation_activity_time_purchase == pytest.approx(0.5, abs=1e-6)


def test_correlation_of_constant_input_is_null(events):
    no_purchase = events.where(F.col("event_name") != "purchase")
    r = event_reports.engagement_purchase_correlation(no_purchase).first()
    assert r.correlation_engagement_purchase is None
    assert r.correlation_activity_time_purchase is None


def test_session_key_collision(spark):
    # Made-up device ids chosen so that two sessions share a concatenated key.
    rows = [(1, "session_start", "1", [("ga_session_id", (None, 23))]),
            (2, "session_start", "12", [("ga_session_id", (None, 3))])]
    data = [(t, n, u, p, ("x",), ("desktop",), ("s", "m", "c"), "20201201") for t, n, u, p in rows]
    ev = spark.createDataFrame(data, schemas.WEB_EVENTS)
    assert [tuple(r) for r in event_reports.session_key_collisions(ev).collect()] == [("123", 2, 2)]
    assert event_reports.channel_conversion_daily(ev).first().user_sessions_count == 1
    assert event_reports.session_summary(ev).count() == 2


def test_group_with_only_null_sessions_is_kept_with_zero(spark):
    data = [(1, "session_start", None, [], ("x",), ("desktop",), ("s", "m", "c"), "20201201")]
    ev = spark.createDataFrame(data, schemas.WEB_EVENTS)
    r = event_reports.channel_conversion_daily(ev).first()
    assert r.user_sessions_count == 0 and r.visit_to_cart is None


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from adtrail import jobs
    base = sorted(map(tuple, jobs.channel_conversion_daily(spark, sf001).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, jobs.channel_conversion_daily(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_daily_and_monthly_grand_totals_agree(spark, sf001):
    from adtrail import jobs
    d = jobs.daily_campaign_kpis(spark, sf001).agg(F.sum("total_spend"), F.sum("total_value")).first()
    m = jobs.monthly_campaign_trends(spark, sf001).agg(F.sum("total_spend"),
                                                        F.sum("total_value")).first()
    assert tuple(d) == tuple(m)


def test_repeated_events_leave_funnel_reports_unchanged(spark, sf001):
    from adtrail.sources.tables import read_web_events
    ev = read_web_events(spark, sf001)
    doubled = ev.unionByName(ev)
    for report in (event_reports.channel_conversion_daily, event_reports.landing_page_conversion):
        assert sorted(map(tuple, report(ev).collect()), key=repr) == \
            sorted(map(tuple, report(doubled).collect()), key=repr)


def test_campaign_names_fold_case_and_spacing(spark):
    day = D(2021, 2, 1)
    search = spark.createDataFrame([
        (day, " Spring  Sale", "A", None, 10, 100, None, 1, None, 5),
        (day, "spring sale", "B", None, 20, 200, None, 3, None, None),
        (day, None, "C", None, 7, 70, None, 0, None, 0),
    ], schemas.SEARCH_ADS_DAILY)
    social = spark.createDataFrame([
        (day, 1, 10, None, 30, 300, None, 2, None, 40),
    ], schemas.SOCIAL_ADS_DAILY)
    ads = AdTables(social=social,
                   adsets=spark.createDataFrame([(10, "X")], schemas.SOCIAL_ADSETS),
                   campaigns=spark.createDataFrame([(1, "SPRING sale ")], schemas.SOCIAL_CAMPAIGNS),
                   search=search)
    got = {(r.media_source, r.campaign_key): r for r in
           ad_reports.campaign_name_normalized_kpis(ads).collect()}
    assert set(got) == {("Google Ads", "spring sale"), ("Google Ads", None),
                        ("Facebook Ads", "spring sale")}
    folded = got[("Google Ads", "spring sale")]
    assert (folded.name_variants, folded.total_spend, folded.total_impressions,
            folded.total_clicks, folded.total_value) == (2, 30, 300, 4, 5)
    assert got[("Google Ads", None)].name_variants == 0
    assert got[("Facebook Ads", "spring sale")].total_value == 40


def test_campaign_funnel_cost_counts_each_step_independently(ads, events):
    from adtrail.plans import attribution
    rows = attribution.campaign_funnel_cost(ads, events).orderBy("step_order").collect()
    # Spend under "sale": social 100 + 50 + 201 (the 'NaN' tag row has none), search 50.
    assert {r.tag for r in rows} == {"sale"}
    assert all(r.total_spend == 401 for r in rows)
    got = {r.step: (r.sessions, r.cost_per_session) for r in rows}
    assert [r.step for r in rows] == ["session_start", "view_item", "add_to_cart",
                                      "begin_checkout", "add_shipping_info", "add_payment_info",
                                      "purchase"]
    # Device d's purchase has no session id, so no session key: it is not counted.
    assert got["session_start"] == (3, pytest.approx(401 / 3))
    assert got["add_to_cart"] == (1, 401.0)
    assert got["purchase"] == (2, 200.5)
    assert got["view_item"] == (0, None)


def test_new_devices_by_channel(spark):
    day1 = int(dt.datetime(2021, 3, 1, 9, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    day2 = day1 + 86_400 * 1_000_000
    web, mail = ("google", "organic", None), ("news", "email", None)

    def ev(ts, name, device, channel):
        return (ts, name, device, [], ("Country",), ("desktop",), channel, "20210301")

    data = [
        ev(day1, "first_visit", "a", web), ev(day1, "first_visit", "a", web),
        ev(day2, "purchase", "a", web),
        ev(day1, "first_visit", "b", web),
        ev(day1, "first_visit", "c", mail), ev(day2, "first_visit", "c", web),
        ev(day1, "purchase", "c", mail),
        ev(day1, "first_visit", None, web), ev(day1, "purchase", None, web),
    ]
    got = {(r.first_visit_date, r.source): (r.new_devices, r.purchasing_devices, r.purchase_rate)
           for r in event_reports.new_devices_by_channel(
               spark.createDataFrame(data, schemas.WEB_EVENTS)).collect()}
    # The repeated first visit of a counts once; c counts under both of its first
    # visits; the row without a device is left out.
    assert got == {(D(2021, 3, 1), "google"): (2, 1, 0.5),
                   (D(2021, 3, 1), "news"): (1, 1, 1.0),
                   (D(2021, 3, 2), "google"): (1, 1, 1.0)}
