"""One entry point per report, taking (spark, tables_root).

Jobs that write (loads, exports, models) take an optional target folder;
without one they write to a fresh folder under the cluster's shared
checkpoint directory (``spark.checkpoint.dir``).

``tables_root`` is the folder holding the input tables as
``<name>.parquet``. Each function reads what its report needs with the
declared schemas and returns the report as a DataFrame. Reports are lazy;
jobs that write do so before they return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adtrail.plans import (ad_facts, ad_quality, ad_reports, approx, attribution, audiences, delivery,
                           event_reports, loads, orders, propensity)
from adtrail.session import shared_work_dir
from adtrail.sources.tables import read_ad_tables, read_web_events, read_web_purchases


# --- ad reports ---------------------------------------------------------------------------

def ad_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.ad_performance_daily(read_ad_tables(spark, root))


def ad_performance_monthly(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.ad_performance_monthly(read_ad_tables(spark, root))


def adset_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.adset_daily_kpis(read_ad_tables(spark, root))


def campaign_name_normalized_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.campaign_name_normalized_kpis(read_ad_tables(spark, root))


def daily_campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.daily_campaign_kpis(read_ad_tables(spark, root))


def campaign_kpis_by_platform_month(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.campaign_kpis_by_platform_month(read_ad_tables(spark, root))


def weekly_campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.weekly_campaign_kpis(read_ad_tables(spark, root))


def monthly_campaign_trends(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.monthly_campaign_trends(read_ad_tables(spark, root))


def adset_monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.adset_monthly_trends(read_ad_tables(spark, root))


def monthly_trend_percent_change(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.monthly_trend_percent_change(read_ad_tables(spark, root))


def campaign_spend_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.campaign_spend_day_over_day(read_ad_tables(spark, root))


def campaign_cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.campaign_cumulative_spend(read_ad_tables(spark, root))


def top_campaigns_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ad_reports.top_campaigns_by_spend(read_ad_tables(spark, root), k)


def campaign_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.campaign_activity_span(read_ad_tables(spark, root))


def platform_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return ad_reports.platform_share_monthly(read_ad_tables(spark, root))


def utm_campaign_tags(spark: SparkSession, root: str) -> DataFrame:
    return ad_facts.utm_campaign_tags(read_ad_tables(spark, root))


def ad_facts_unified(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the facts of both platforms as one table partitioned by month."""
    target = target or shared_work_dir(spark, "ad-facts-unified")
    return loads.load_ad_facts(read_ad_tables(spark, root), target)


def social_ads_named(spark: SparkSession, root: str) -> DataFrame:
    return ad_facts.social_ads_named(read_ad_tables(spark, root))


# --- ad data quality ----------------------------------------------------------------------

def ad_fact_validation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check every ad fact row and write passing and quarantined rows apart."""
    target = target or shared_work_dir(spark, "ad-facts-validated")
    return loads.write_validated_facts(ad_quality.ad_fact_validation(read_ad_tables(spark, root)), target)


def unmatched_ad_references(spark: SparkSession, root: str) -> DataFrame:
    return ad_quality.unmatched_ad_references(read_ad_tables(spark, root))


def ad_data_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return ad_quality.ad_data_quality_daily(read_ad_tables(spark, root))


def campaign_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return ad_quality.campaign_name_variants(read_ad_tables(spark, root))


def adset_dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ad_quality.adset_dimension_conflicts(read_ad_tables(spark, root))


def url_parameters_decoded(spark: SparkSession, root: str) -> DataFrame:
    return ad_quality.url_parameters_decoded(read_ad_tables(spark, root))


def utm_parameter_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ad_quality.utm_parameter_pairs(read_ad_tables(spark, root))


# --- clickstream reports -----------------------------------------------------------------


def events_flat(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.events_flat(read_web_events(spark, root))


def event_params_long(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.event_params_long(read_web_events(spark, root))


def funnel_event_extract(spark: SparkSession, root: str, prefix: str = "2021") -> DataFrame:
    return event_reports.funnel_event_extract(read_web_events(spark, root), prefix)


def page_path_of_urls(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.page_path_of_urls(read_web_events(spark, root))


def channel_conversion_daily(spark: SparkSession, root: str, limit: int | None = 1000) -> DataFrame:
    return event_reports.channel_conversion_daily(read_web_events(spark, root), limit)


def funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.funnel_by_device(read_web_events(spark, root))


def funnel_by_country(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.funnel_by_country(read_web_events(spark, root))


def daily_funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.daily_funnel_steps(read_web_events(spark, root))


def landing_sessions(spark: SparkSession, root: str, start: str | None = "20200101", end: str | None = "20201231") -> DataFrame:
    return event_reports.landing_sessions(read_web_events(spark, root), start, end)


def landing_page_conversion(spark: SparkSession, root: str, start: str | None = "20200101", end: str | None = "20201231", top: int | None = 10) -> DataFrame:
    return event_reports.landing_page_conversion(read_web_events(spark, root), start, end, top)


def landing_page_conversion_by_channel(spark: SparkSession, root: str, start: str | None = "20200101", end: str | None = "20201231") -> DataFrame:
    return event_reports.landing_page_conversion_by_channel(read_web_events(spark, root), start, end)


def page_scroll_depth(spark: SparkSession, root: str, threshold: int = 90) -> DataFrame:
    return event_reports.page_scroll_depth(read_web_events(spark, root), threshold)


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.page_transitions(read_web_events(spark, root))


def page_path_popularity(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.page_path_popularity(read_web_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.session_summary(read_web_events(spark, root))


def engagement_purchase_correlation(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.engagement_purchase_correlation(read_web_events(spark, root))


def engagement_correlation_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.engagement_correlation_by_channel(read_web_events(spark, root))


def session_duration_daily(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.session_duration_daily(read_web_events(spark, root))


def time_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.time_to_purchase(read_web_events(spark, root))


def new_vs_returning_sessions(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.new_vs_returning_sessions(read_web_events(spark, root))


def session_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.session_key_collisions(read_web_events(spark, root))


def daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.daily_active_devices(read_web_events(spark, root))


def new_devices_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.new_devices_by_channel(read_web_events(spark, root))


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.hourly_event_counts(read_web_events(spark, root))


def late_event_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.late_event_arrivals(read_web_events(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.duplicate_event_report(read_web_events(spark, root))


def event_param_inventory(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.event_param_inventory(read_web_events(spark, root))


# --- approximate reports --------------------------------------------------------------------

def approx_daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_devices(read_web_events(spark, root))


def approx_channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_channel_conversion(read_web_events(spark, root))


def approx_session_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_session_time_quantiles(read_web_events(spark, root))


def sampled_engagement_correlation(spark: SparkSession, root: str) -> DataFrame:
    return approx.sampled_engagement_correlation(read_web_events(spark, root))


def approx_top_landing_pages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return approx.approx_top_landing_pages(read_web_events(spark, root), k)


# --- ads beside site sessions ---------------------------------------------------------------

def campaign_cost_per_session(spark: SparkSession, root: str) -> DataFrame:
    return attribution.campaign_cost_per_session(read_ad_tables(spark, root),
                                                 read_web_events(spark, root))


def campaign_monthly_spend_vs_site(spark: SparkSession, root: str) -> DataFrame:
    return attribution.campaign_monthly_spend_vs_site(read_ad_tables(spark, root),
                                                      read_web_events(spark, root))


def campaign_funnel_cost(spark: SparkSession, root: str) -> DataFrame:
    return attribution.campaign_funnel_cost(read_ad_tables(spark, root),
                                            read_web_events(spark, root))


def landing_page_conversion_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return attribution.landing_page_conversion_by_campaign(read_ad_tables(spark, root),
                                                           read_web_events(spark, root))


# --- orders ---------------------------------------------------------------------------------

def campaign_revenue_vs_ad_value(spark: SparkSession, root: str) -> DataFrame:
    return orders.campaign_revenue_vs_ad_value(read_ad_tables(spark, root), read_web_purchases(spark, root))


def acquisition_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    return orders.acquisition_cohort_value(read_web_events(spark, root), read_web_purchases(spark, root))


def revenue_attribution(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return orders.revenue_attribution(read_web_events(spark, root), read_web_purchases(spark, root), days)


# --- audiences and alerts --------------------------------------------------------------------

def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    return audiences.abandoned_carts(read_web_events(spark, root), read_web_purchases(spark, root))


def device_value_segments(spark: SparkSession, root: str) -> DataFrame:
    return audiences.device_value_segments(read_web_purchases(spark, root))


def expired_device_erasure(spark: SparkSession, root: str, target: str | None = None, days: int = 60) -> DataFrame:
    target = target or shared_work_dir(spark, "retained-events")
    return audiences.erase_expired_devices(read_web_events(spark, root), read_web_purchases(spark, root), target, days)


def campaign_delivery_alerts(spark: SparkSession, root: str, days: int = 28, deviations: float = 3.0) -> DataFrame:
    return delivery.campaign_delivery_alerts(read_ad_tables(spark, root), days, deviations)


# --- model --------------------------------------------------------------------------------

def session_purchase_propensity(spark: SparkSession, root: str,
                                model_path: str | None = None) -> DataFrame:
    model_path = model_path or shared_work_dir(spark, "purchase-propensity-model")
    return propensity.session_purchase_propensity(read_web_events(spark, root), model_path)


# --- loads and exports ----------------------------------------------------------------------

def event_shard_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or shared_work_dir(spark, "web-events-by-shard")
    return loads.load_event_shards(read_web_events(spark, root), target)


def sql_url_decode_function(spark: SparkSession, root: str) -> DataFrame:
    return loads.decode_with_sql_function(read_ad_tables(spark, root))


def report_export_bundle(spark: SparkSession, root: str, out: str | None = None,
                         start: dt.date = dt.date(1000, 1, 1),
                         end: dt.date = dt.date(9999, 12, 31)) -> DataFrame:
    """Write the seven reports over the days from ``start`` to ``end``: all days by default."""
    out = out or shared_work_dir(spark, "report-bundle")
    return loads.export_report_bundle(read_ad_tables(spark, root), read_web_events(spark, root),
                                      out, start, end)
