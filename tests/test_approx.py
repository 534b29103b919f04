"""Approximate reports stay within their stated error bounds of the exact answers."""

import math

import pytest

from adtrail import jobs
from adtrail.plans import approx, event_reports
from adtrail.sources.tables import read_web_events

from .conftest import data_dir

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_active_devices_within_five_percent(spark, dataset):
    root = data_dir(dataset)
    exact = {r["event_date"]: r for r in jobs.daily_active_devices(spark, root).collect()}
    est = jobs.approx_daily_active_devices(spark, root).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[r["event_date"]]
        assert r["events"] == e["events"]
        assert abs(r["devices_estimate"] - e["devices"]) <= 0.05 * e["devices"]
        assert abs(r["sessions_estimate"] - e["sessions"]) <= 0.05 * e["sessions"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_channel_conversion_estimates(spark, dataset):
    root = data_dir(dataset)
    events = read_web_events(spark, root)
    exact_counts = event_reports.conversion_counts(events, {
        "source": events["traffic_source.source"], "medium": events["traffic_source.medium"],
        "campaign": events["traffic_source.name"]})
    key = ("event_date", "source", "medium", "campaign")
    exact = {tuple(r[k] for k in key): r for r in exact_counts.collect()}
    est = approx.approx_channel_conversion(events).collect()
    assert len(est) == len(exact)
    pairs = [("sessions_estimate", "sessions"), ("cart_estimate", "cart"),
             ("checkout_estimate", "checkout"), ("purchase_estimate", "purchase")]
    for r in est:
        e = exact[tuple(r[k] for k in key)]
        for a, b in pairs:
            assert abs(r[a] - e[b]) <= max(0.05 * e[b], 2), (r, e)


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    need = math.ceil(q * n - 1e-12)
    return values[max(need, 1) - 1]


@pytest.mark.parametrize("dataset", DATASETS)
def test_session_time_quantiles_rank_error(spark, dataset):
    root = data_dir(dataset)
    summary = event_reports.session_features(read_web_events(spark, root)).select(
        "first_ts", "activity_time_msec").toPandas()
    summary["start_date"] = (summary["first_ts"] // 86_400_000_000)
    by_day = summary.groupby("start_date")["activity_time_msec"].apply(list).to_dict()
    rows = jobs.approx_session_time_quantiles(spark, root).collect()
    assert len(rows) == len(by_day)
    for r in rows:
        day = (r["start_date"].toordinal() - 719163)
        values = by_day[day]
        assert r["sessions"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = _exact_quantile(values, max(q - 0.01, 0.0))
            hi = _exact_quantile(values, min(q + 0.01, 1.0))
            assert lo <= r[col] <= hi


@pytest.mark.parametrize("dataset", DATASETS)
def test_sampled_correlation_close_to_exact(spark, dataset):
    root = data_dir(dataset)
    exact = jobs.engagement_purchase_correlation(spark, root).first()
    sessions = event_reports.session_features(read_web_events(spark, root)).count()
    got = jobs.sampled_engagement_correlation(spark, root).first()
    assert abs(got["sampled_sessions"] - 0.1 * sessions) <= 0.1 * 0.1 * sessions
    # A correlation estimated from n sampled sessions has a standard error
    # of about 1 / sqrt(n); the 0.05 bound is reachable once the sample holds
    # a few thousand sessions, so small tables get the 4-sigma bound instead.
    bound = max(0.05, 4.0 / math.sqrt(got["sampled_sessions"]))
    for c in ("correlation_engagement_purchase", "correlation_activity_time_purchase"):
        assert abs(got[c] - exact[c]) <= bound
    again = jobs.sampled_engagement_correlation(spark, root).first()
    assert again == got


@pytest.mark.parametrize("dataset", DATASETS)
def test_top_landing_pages_close_to_exact(spark, dataset):
    root = data_dir(dataset)
    events = read_web_events(spark, root)
    exact_rows = event_reports.landing_page_sessions(events, "00000000", "99999999") \
        .groupBy("page_path").count().collect()
    pairs = event_reports.landing_page_sessions(events, "00000000", "99999999")
    exact = {r["page_path"]: r["count"] for r in
             pairs.where("session_key IS NOT NULL").groupBy("page_path").count().collect()}
    for r in exact_rows:
        exact.setdefault(r["page_path"], 0)
    kth = sorted(exact.values(), reverse=True)[9]
    got = jobs.approx_top_landing_pages(spark, root).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        e = exact[r["page_path"]]
        assert abs(r["sessions_estimate"] - e) <= 0.01 * e
        assert e >= 0.99 * kth
