"""Ad fact preparation shared by the ad reports.

The two platforms export differently: social rows carry campaign and
ad-set ids resolved through dimension tables, search rows carry the names
inline. The helpers here tag each row with its platform, derive the
campaign tags from ``url_parameters`` and stack both platforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.events import month_start
from adtrail.functions.urls import DAILY_TAG_STOPS, MONTHLY_TAG_STOPS, utm_campaign
from adtrail.plans.duckdb_sql import stacked_facts_sql, tag_sql
from adtrail.operators.joins import join_dimensions
from adtrail.sources.schemas import AD_MEASURES
from adtrail.sources.tables import AdTables

SOCIAL = "Facebook Ads"
SEARCH = "Google Ads"

NAME_KEYS = ("campaign_name", "adset_name")


def measures(zero_fill: bool) -> list:
    if zero_fill:
        return [F.coalesce(F.col(m), F.lit(0)).alias(m) for m in AD_MEASURES]
    return [F.col(m) for m in AD_MEASURES]


def stacked_facts(ads: AdTables, zero_fill: bool = True) -> DataFrame:
    """Every fact row of both platforms, repeats kept.

    Columns: ad_date, ad_month, media_source, campaign_id, adset_id,
    campaign_name, adset_name, url_parameters, utm_campaign (daily tag),
    utm_campaign_monthly (monthly tag) and the six measures.
    """
    common = [
        F.col("ad_date"),
        month_start("ad_date").alias("ad_month"),
    ]
    social = ads.social.select(
        *common,
        F.lit(SOCIAL).alias("media_source"),
        F.col("campaign_id"), F.col("adset_id"),
        F.lit(None).cast("string").alias("campaign_name"),
        F.lit(None).cast("string").alias("adset_name"),
        F.col("url_parameters"),
        *measures(zero_fill),
    )
    search = ads.search.select(
        *common,
        F.lit(SEARCH).alias("media_source"),
        F.lit(None).cast("bigint").alias("campaign_id"),
        F.lit(None).cast("bigint").alias("adset_id"),
        F.col("campaign_name"), F.col("adset_name"),
        F.col("url_parameters"),
        *measures(zero_fill),
    )
    return (social.unionByName(search)
            .withColumn("utm_campaign", utm_campaign("url_parameters", DAILY_TAG_STOPS))
            .withColumn("utm_campaign_monthly",
                        utm_campaign("url_parameters", MONTHLY_TAG_STOPS)))


def named_facts(ads: AdTables, zero_fill: bool = False) -> DataFrame:
    """Rows of both platforms keyed by (ad_date, media_source, campaign_name, adset_name).

    Social facts take their names from the dimensions (inner join: NULL or
    unknown ids drop, repeated dimension ids multiply).
    Output measures: spend, impressions, clicks, value (NULLs kept unless
    ``zero_fill``).
    """
    cols = ["spend", "impressions", "clicks", "value"]

    def m(c):
        return F.coalesce(F.col(c), F.lit(0)).alias(c) if zero_fill else F.col(c)

    social = ads.social.select("ad_date", "campaign_id", "adset_id", *[m(c) for c in cols])
    joined = join_dimensions(social, ads.adsets, ads.campaigns)
    social_named = joined.select(
        "ad_date", F.lit(SOCIAL).alias("media_source"), *NAME_KEYS, *cols)
    search_named = ads.search.select(
        "ad_date", F.lit(SEARCH).alias("media_source"), *NAME_KEYS, *[m(c) for c in cols])
    return social_named.unionByName(search_named)


def social_ads_named(ads: AdTables) -> DataFrame:
    """Social facts with campaign and ad-set names from the dimensions, unchanged."""
    joined = join_dimensions(ads.social, ads.adsets, ads.campaigns)
    return joined.select("ad_date", "campaign_id", "campaign_name", "adset_id", "adset_name",
                         "url_parameters", *AD_MEASURES)


def ad_facts_unified(ads: AdTables) -> DataFrame:
    """One cleaned fact table of both platforms for downstream reports."""
    return stacked_facts(ads, zero_fill=True).select(
        "ad_date", "ad_month", "media_source", "campaign_id", "adset_id",
        "campaign_name", "adset_name", "url_parameters", "utm_campaign", *AD_MEASURES)


def utm_campaign_tags(ads: AdTables) -> DataFrame:
    """Per fact row, the daily and the monthly campaign tag."""
    return stacked_facts(ads, zero_fill=False).select(
        "ad_date", "media_source", "url_parameters", "utm_campaign", "utm_campaign_monthly")


SOCIAL_ADS_NAMED_SQL = """
SELECT f.ad_date, f.campaign_id, c.campaign_name, f.adset_id, a.adset_name, f.url_parameters,
       f.spend, f.impressions, f.reach, f.clicks, f.leads, f.value
FROM social_ads_daily f
JOIN social_adsets a ON f.adset_id = a.adset_id
JOIN social_campaigns c ON f.campaign_id = c.campaign_id
"""

UTM_CAMPAIGN_TAGS_SQL = f"""
SELECT ad_date, media_source, url_parameters, utm_campaign, utm_campaign_monthly
FROM ({stacked_facts_sql(zero_fill=False)}) t
"""

AD_FACTS_UNIFIED_SQL = f"""
SELECT ad_date, CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, 'Facebook Ads' AS media_source,
       campaign_id, adset_id, CAST(NULL AS VARCHAR) AS campaign_name, CAST(NULL AS VARCHAR) AS adset_name,
       url_parameters, {tag_sql()} AS utm_campaign,
       COALESCE(spend, 0) AS spend, COALESCE(impressions, 0) AS impressions, COALESCE(reach, 0) AS reach,
       COALESCE(clicks, 0) AS clicks, COALESCE(leads, 0) AS leads, COALESCE(value, 0) AS value
FROM social_ads_daily
UNION ALL
SELECT ad_date, CAST(date_trunc('month', ad_date) AS DATE), 'Google Ads',
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), campaign_name, adset_name,
       url_parameters, {tag_sql()},
       COALESCE(spend, 0), COALESCE(impressions, 0), COALESCE(reach, 0),
       COALESCE(clicks, 0), COALESCE(leads, 0), COALESCE(value, 0)
FROM search_ads_daily
"""
