"""Clickstream reports against DuckDB statements of the same results."""

import pytest

from adtrail import jobs
from adtrail.plans import event_reports as ev

from .conftest import data_dir
from .oracle import assert_same, duck

NAMES = ['events_flat', 'event_params_long', 'funnel_event_extract', 'page_path_of_urls', 'channel_conversion_daily', 'funnel_by_device', 'funnel_by_country', 'daily_funnel_steps', 'landing_sessions', 'landing_page_conversion', 'landing_page_conversion_by_channel', 'page_transitions', 'page_path_popularity', 'session_summary', 'engagement_purchase_correlation', 'engagement_correlation_by_channel', 'session_duration_daily', 'time_to_purchase', 'new_vs_returning_sessions', 'session_key_collisions', 'daily_active_devices', 'new_devices_by_channel', 'hourly_event_counts', 'late_event_arrivals', 'duplicate_event_report', 'event_param_inventory']
ORDERED = {"channel_conversion_daily", "landing_page_conversion"}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, dataset):
    root = data_dir(dataset)
    job = getattr(jobs, name)
    sql = getattr(ev, name.upper() + "_SQL")
    assert_same(job(spark, root), duck(root), sql, ordered=name in ORDERED)
