"""Ad reports against DuckDB statements of the same results."""

import pytest

from adtrail import jobs
from adtrail.plans import ad_facts, ad_quality, ad_reports

from .oracle import assert_same, duck

CASES = [
    (jobs.ad_performance_daily, ad_reports.AD_PERFORMANCE_DAILY_SQL, False),
    (jobs.ad_performance_monthly, ad_reports.AD_PERFORMANCE_MONTHLY_SQL, False),
    (jobs.adset_daily_kpis, ad_reports.ADSET_DAILY_KPIS_SQL, False),
    (jobs.campaign_name_normalized_kpis, ad_reports.CAMPAIGN_NAME_NORMALIZED_KPIS_SQL, False),
    (jobs.daily_campaign_kpis, ad_reports.DAILY_CAMPAIGN_KPIS_SQL, True),
    (jobs.campaign_kpis_by_platform_month, ad_reports.CAMPAIGN_KPIS_BY_PLATFORM_MONTH_SQL, False),
    (jobs.weekly_campaign_kpis, ad_reports.WEEKLY_CAMPAIGN_KPIS_SQL, False),
    (jobs.monthly_campaign_trends, ad_reports.MONTHLY_CAMPAIGN_TRENDS_SQL, True),
    (jobs.monthly_trend_percent_change, ad_reports.MONTHLY_TREND_PERCENT_CHANGE_SQL, False),
    (jobs.campaign_spend_day_over_day, ad_reports.CAMPAIGN_SPEND_DAY_OVER_DAY_SQL, False),
    (jobs.campaign_cumulative_spend, ad_reports.CAMPAIGN_CUMULATIVE_SPEND_SQL, False),
    (jobs.top_campaigns_by_spend, ad_reports.TOP_CAMPAIGNS_BY_SPEND_SQL, True),
    (jobs.campaign_activity_span, ad_reports.CAMPAIGN_ACTIVITY_SPAN_SQL, False),
    (jobs.platform_share_monthly, ad_reports.PLATFORM_SHARE_MONTHLY_SQL, False),
    (jobs.utm_campaign_tags, ad_facts.UTM_CAMPAIGN_TAGS_SQL, False),
    (jobs.ad_facts_unified, ad_facts.AD_FACTS_UNIFIED_SQL, False),
    (jobs.social_ads_named, ad_facts.SOCIAL_ADS_NAMED_SQL, False),
    (jobs.ad_fact_validation, ad_quality.AD_FACT_VALIDATION_SQL, False),
    (jobs.unmatched_ad_references, ad_quality.UNMATCHED_AD_REFERENCES_SQL, False),
    (jobs.ad_data_quality_daily, ad_quality.AD_DATA_QUALITY_DAILY_SQL, False),
    (jobs.campaign_name_variants, ad_quality.CAMPAIGN_NAME_VARIANTS_SQL, False),
    (jobs.adset_dimension_conflicts, ad_quality.ADSET_DIMENSION_CONFLICTS_SQL, False),
    (jobs.url_parameters_decoded, ad_quality.URL_PARAMETERS_DECODED_SQL, False),
    (jobs.utm_parameter_pairs, ad_quality.UTM_PARAMETER_PAIRS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, ordered, dataset):
    from .conftest import data_dir
    root = data_dir(dataset)
    assert_same(job(spark, root), duck(root), sql, ordered=ordered)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_named_facts_agree_with_and_without_broadcast(spark, dataset):
    from pyspark.sql import functions as F

    from adtrail.sources.tables import read_ad_tables

    from .conftest import data_dir
    ads = read_ad_tables(spark, data_dir(dataset))
    keys = ["ad_date", "media_source", *ad_facts.NAME_KEYS]

    def totals(threshold):
        before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        facts = ad_facts.named_facts(ads)
        sums = facts.groupBy(*keys).agg(*[F.sum(c) for c in ("spend", "impressions", "clicks",
                                                             "value")])
        found = sorted((tuple(r) for r in sums.collect()), key=repr)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        return found

    assert totals("-1") == totals("100m")
