"""Ad spend and KPI reports over both ad platforms.

All reports aggregate with partial (map-side) aggregation before a single
hash shuffle on their keys; derived ratios are computed from the group
sums after the aggregate. Look-back and running totals use one window
specification per report, partitioned by campaign tag, over already
aggregated rows (one row per tag and period), so a window partition holds
at most the number of periods, never raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.events import month_start, week_start
from adtrail.functions.metrics import (divide_float, divide_integer, kpi_cpc, kpi_cpm, kpi_ctr,
                                       kpi_romi, scaled_ratio)
from adtrail.operators.ordering import asc_keys
from adtrail.operators.windows import with_previous
from adtrail.plans.ad_facts import NAME_KEYS, named_facts, stacked_facts
from adtrail.plans.ad_quality import normal_name
from adtrail.plans.duckdb_sql import kpis_sql, round_ratio_sql, stacked_facts_sql, totals_sql
from adtrail.sources.tables import AdTables

TOTALS = ("total_spend", "total_impressions", "total_clicks", "total_value")
KPIS = ("ctr", "cpc", "cpm", "romi")


def _totals() -> list:
    return [F.sum(c).alias(f"total_{c}") for c in ("spend", "impressions", "clicks", "value")]


def rounded_kpis() -> list:
    return [
        kpi_ctr("total_clicks", "total_impressions").alias("ctr"),
        kpi_cpc("total_spend", "total_clicks").alias("cpc"),
        kpi_cpm("total_spend", "total_impressions").alias("cpm"),
        kpi_romi("total_value", "total_spend").alias("romi"),
    ]


def kpi_rollup(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Totals and rounded CTR, CPC, CPM, ROMI per group of zero-filled facts."""
    sums = facts.groupBy(*keys).agg(*_totals())
    return sums.select(*keys, *TOTALS, *rounded_kpis())


# --- daily platform / campaign / ad-set reports -------------------------------------------

def ad_performance_daily(ads: AdTables) -> DataFrame:
    """Daily totals per platform, campaign name and ad-set name (NULL sums kept)."""
    keys = ["ad_date", "media_source", *NAME_KEYS]
    return named_facts(ads, zero_fill=False).groupBy(*keys).agg(*_totals())


def ad_performance_monthly(ads: AdTables) -> DataFrame:
    """Monthly totals per platform, campaign and ad-set name, with active days.

    Built on the daily report: one row per day and key is summed per month,
    and counting those rows gives the distinct active days without a
    distinct aggregate.
    """
    daily = ad_performance_daily(ads)
    keys = ["ad_month", "media_source", *NAME_KEYS]
    return (daily.withColumn("ad_month", month_start("ad_date"))
            .groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in TOTALS], F.count(F.lit(1)).alias("active_days")))


def adset_daily_kpis(ads: AdTables) -> DataFrame:
    """Daily totals and rounded KPIs per platform, campaign and ad-set name."""
    keys = ["ad_date", "media_source", *NAME_KEYS]
    return kpi_rollup(named_facts(ads, zero_fill=True), keys)


def campaign_name_normalized_kpis(ads: AdTables) -> DataFrame:
    """Daily totals and rounded KPIs per platform and folded campaign name.

    Campaign names that differ only by case or white space (the variants
    listed by ``campaign_name_variants``) are folded to one normal form, so
    a campaign is no longer split across spellings. ``name_variants`` counts
    the distinct spellings folded into the row; NULL names form one group.
    The fold runs on the named facts before the single aggregation, and the
    distinct-spelling count is planned by Spark as a partial aggregate on
    (keys, spelling), so no group is gathered whole.
    """
    keys = ["ad_date", "media_source", "campaign_key"]
    facts = named_facts(ads, zero_fill=True).withColumn(
        "campaign_key", normal_name(F.col("campaign_name")))
    sums = facts.groupBy(*keys).agg(
        F.count_distinct("campaign_name").alias("name_variants"), *_totals())
    return sums.select(*keys, "name_variants", *TOTALS, *rounded_kpis())


# --- campaign tag reports -------------------------------------------------------------------

def daily_campaign_kpis(ads: AdTables, sort: bool = True) -> DataFrame:
    """Daily totals and rounded KPIs per decoded campaign tag, both platforms."""
    out = kpi_rollup(stacked_facts(ads), ["ad_date", "utm_campaign"])
    return out.orderBy(*asc_keys(["ad_date", "utm_campaign"])) if sort else out


def campaign_kpis_by_platform_month(ads: AdTables) -> DataFrame:
    return kpi_rollup(stacked_facts(ads), ["ad_month", "media_source", "utm_campaign"])


def weekly_campaign_kpis(ads: AdTables) -> DataFrame:
    facts = stacked_facts(ads).withColumn("week_start", week_start("ad_date"))
    return kpi_rollup(facts, ["week_start", "utm_campaign"])


def monthly_kpis(ads: AdTables) -> DataFrame:
    """Unrounded monthly KPIs per monthly campaign tag.

    CPC and CPM use integer division of the sums (truncating toward zero);
    CTR and ROMI are doubles. Each is NULL unless its denominator is > 0.
    """
    facts = stacked_facts(ads).withColumnRenamed("utm_campaign", "daily_tag") \
        .withColumnRenamed("utm_campaign_monthly", "utm_campaign")
    return _monthly_rollup(facts, ["ad_month", "utm_campaign"])


def _monthly_rollup(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(*_totals()).select(
        *keys, *TOTALS,
        divide_float("total_clicks", "total_impressions", 100.0).alias("ctr"),
        divide_integer("total_spend", "total_clicks").alias("cpc"),
        divide_integer("total_spend", "total_impressions", 1000).alias("cpm"),
        scaled_ratio("total_value", "total_spend", 100.0).alias("romi"),
    )


def monthly_campaign_trends(ads: AdTables, sort: bool = True) -> DataFrame:
    """Monthly KPIs, each with the campaign's previous month-with-data value and change."""
    trends = with_previous(monthly_kpis(ads), KPIS, ["utm_campaign"], "ad_month")
    cols = ["ad_month", "utm_campaign", *TOTALS]
    for k in KPIS:
        cols += [k, f"prev_{k}", f"{k}_diff"]
    out = trends.select(*cols)
    return out.orderBy(*asc_keys(["utm_campaign", "ad_month"])) if sort else out


def adset_monthly_trends(ads: AdTables) -> DataFrame:
    """Monthly KPIs per platform and ad-set name, each with its previous month-with-data value and change."""
    facts = named_facts(ads, zero_fill=True).withColumn("ad_month", month_start("ad_date"))
    series = ["media_source", "adset_name"]
    trends = with_previous(_monthly_rollup(facts, ["ad_month", *series]), KPIS, series, "ad_month")
    return trends.select("ad_month", *series, *TOTALS, *[c for k in KPIS for c in (k, f"prev_{k}", f"{k}_diff")])


def monthly_trend_percent_change(ads: AdTables) -> DataFrame:
    """Month-over-month percentage change of each KPI against the previous month with data."""
    w = Window.partitionBy("utm_campaign").orderBy(F.col("ad_month").asc())
    base = with_previous(monthly_kpis(ads), KPIS, ["utm_campaign"], "ad_month") \
        .withColumn("prev_month", F.lag("ad_month", 1).over(w))

    def pct(k):
        prev = F.col(f"prev_{k}").cast("double")
        cur = F.col(k).cast("double")
        return F.when(prev != 0, F.lit(100.0) * (cur - prev) / prev).alias(f"{k}_pct_change")

    months = F.months_between("ad_month", "prev_month").cast("int").alias("months_since_prev")
    return base.select("ad_month", "utm_campaign", months, *[pct(k) for k in KPIS])


def campaign_spend_day_over_day(ads: AdTables) -> DataFrame:
    daily = stacked_facts(ads).groupBy("ad_date", "utm_campaign") \
        .agg(F.sum("spend").alias("total_spend"))
    out = with_previous(daily, ["total_spend"], ["utm_campaign"], "ad_date",
                        prev_fmt="prev_spend", diff_fmt="spend_diff")
    return out.select("ad_date", "utm_campaign", "total_spend", "prev_spend", "spend_diff")


def campaign_cumulative_spend(ads: AdTables) -> DataFrame:
    daily = stacked_facts(ads).groupBy("ad_date", "utm_campaign").agg(
        F.sum("spend").alias("day_spend"), F.sum("value").alias("day_value"))
    w = (Window.partitionBy("utm_campaign").orderBy(F.col("ad_date").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("ad_date", "utm_campaign", "day_spend", "day_value",
                        F.sum("day_spend").over(w).alias("cum_spend"),
                        F.sum("day_value").over(w).alias("cum_value"))


def top_campaigns_by_spend(ads: AdTables, k: int = 10) -> DataFrame:
    """The k campaign tags with the highest total spend, ranked 1..k."""
    per_tag = stacked_facts(ads).groupBy("utm_campaign").agg(
        F.sum("spend").alias("total_spend"), F.sum("value").alias("total_value"))
    order = [F.col("total_spend").desc(), F.col("utm_campaign").asc_nulls_last()]
    top = per_tag.orderBy(*order).limit(k)
    # The window runs over the k surviving rows only.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "utm_campaign", "total_spend", "total_value",
                      kpi_romi("total_value", "total_spend").alias("romi"))


def campaign_activity_span(ads: AdTables) -> DataFrame:
    """First and last active day per tag and the calendar months without data between."""
    days = stacked_facts(ads).select("utm_campaign", "ad_date").distinct()
    per_tag = days.groupBy("utm_campaign").agg(
        F.min("ad_date").alias("first_date"), F.max("ad_date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.count_distinct(month_start("ad_date")).alias("active_months"))
    span = F.months_between(month_start("last_date"), month_start("first_date")).cast("bigint") + 1
    return per_tag.select("utm_campaign", "first_date", "last_date", "active_days",
                          "active_months", (span - F.col("active_months")).alias("gap_months"))


def platform_share_monthly(ads: AdTables) -> DataFrame:
    """Each platform's share of the month's spend, clicks and value."""
    sums = stacked_facts(ads).groupBy("ad_month", "media_source").agg(
        F.sum("spend").alias("total_spend"), F.sum("clicks").alias("total_clicks"),
        F.sum("value").alias("total_value"))
    w = Window.partitionBy("ad_month")

    def share(c):
        month_total = F.sum(c).over(w)
        return F.when(month_total > 0, F.col(c).cast("double") / month_total.cast("double"))

    return sums.select("ad_month", "media_source", "total_spend", "total_clicks", "total_value",
                       share("total_spend").alias("spend_share"),
                       share("total_clicks").alias("clicks_share"),
                       share("total_value").alias("value_share"))


# --- DuckDB statements of the same results ------------------------------------------------

_NAMED_FACTS_SQL = """
SELECT f.ad_date, 'Facebook Ads' AS media_source, c.campaign_name, a.adset_name,
       f.spend, f.impressions, f.clicks, f.value
FROM social_ads_daily f
JOIN social_adsets a ON f.adset_id = a.adset_id
JOIN social_campaigns c ON f.campaign_id = c.campaign_id
UNION ALL
SELECT ad_date, 'Google Ads', campaign_name, adset_name, spend, impressions, clicks, value
FROM search_ads_daily
"""

AD_PERFORMANCE_DAILY_SQL = f"""
SELECT ad_date, media_source, campaign_name, adset_name, {totals_sql()}
FROM ({_NAMED_FACTS_SQL}) t
GROUP BY ad_date, media_source, campaign_name, adset_name
"""

AD_PERFORMANCE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, media_source, campaign_name,
       adset_name, {totals_sql()}, CAST(COUNT(DISTINCT ad_date) AS BIGINT) AS active_days
FROM ({_NAMED_FACTS_SQL}) t
GROUP BY 1, media_source, campaign_name, adset_name
"""

ADSET_DAILY_KPIS_SQL = f"""
SELECT *, {kpis_sql()}
FROM (
  SELECT ad_date, media_source, campaign_name, adset_name,
         CAST(SUM(COALESCE(spend, 0)) AS BIGINT) AS total_spend,
         CAST(SUM(COALESCE(impressions, 0)) AS BIGINT) AS total_impressions,
         CAST(SUM(COALESCE(clicks, 0)) AS BIGINT) AS total_clicks,
         CAST(SUM(COALESCE(value, 0)) AS BIGINT) AS total_value
  FROM ({_NAMED_FACTS_SQL}) t
  GROUP BY ad_date, media_source, campaign_name, adset_name
) s
"""

CAMPAIGN_NAME_NORMALIZED_KPIS_SQL = f"""
SELECT *, {kpis_sql()}
FROM (
  SELECT ad_date, media_source,
         lower(regexp_replace(regexp_replace(campaign_name, '^\\s+|\\s+$', '', 'g'),
                              '\\s+', ' ', 'g')) AS campaign_key,
         CAST(COUNT(DISTINCT campaign_name) AS BIGINT) AS name_variants,
         CAST(SUM(COALESCE(spend, 0)) AS BIGINT) AS total_spend,
         CAST(SUM(COALESCE(impressions, 0)) AS BIGINT) AS total_impressions,
         CAST(SUM(COALESCE(clicks, 0)) AS BIGINT) AS total_clicks,
         CAST(SUM(COALESCE(value, 0)) AS BIGINT) AS total_value
  FROM ({_NAMED_FACTS_SQL}) t
  GROUP BY 1, 2, 3
) s
"""


def _kpi_rollup_sql(key_exprs: list[tuple[str, str]], order: str = "") -> str:
    keys = ", ".join(f"{e} AS {n}" for e, n in key_exprs)
    group = ", ".join(str(i + 1) for i in range(len(key_exprs)))
    return (f"SELECT *, {kpis_sql()} FROM ("
            f"SELECT {keys}, {totals_sql()} FROM ({stacked_facts_sql()}) f GROUP BY {group}"
            f") s {order}")


DAILY_CAMPAIGN_KPIS_SQL = _kpi_rollup_sql(
    [("ad_date", "ad_date"), ("utm_campaign", "utm_campaign")],
    "ORDER BY ad_date, utm_campaign NULLS LAST")

CAMPAIGN_KPIS_BY_PLATFORM_MONTH_SQL = _kpi_rollup_sql(
    [("CAST(date_trunc('month', ad_date) AS DATE)", "ad_month"),
     ("media_source", "media_source"), ("utm_campaign", "utm_campaign")])

WEEKLY_CAMPAIGN_KPIS_SQL = _kpi_rollup_sql(
    [("CAST(date_trunc('week', ad_date) AS DATE)", "week_start"),
     ("utm_campaign", "utm_campaign")])

_MONTHLY_KPIS_SQL = f"""
SELECT ad_month, utm_campaign, total_spend, total_impressions, total_clicks, total_value,
  CASE WHEN total_impressions > 0 THEN CAST(total_clicks AS DOUBLE) / CAST(total_impressions AS DOUBLE) * 100.0 END AS ctr,
  CASE WHEN total_clicks > 0 THEN CAST(trunc(CAST(total_spend AS HUGEINT) / total_clicks) AS BIGINT) END AS cpc,
  CASE WHEN total_impressions > 0 THEN CAST(trunc(CAST(total_spend AS HUGEINT) * 1000 / total_impressions) AS BIGINT) END AS cpm,
  CASE WHEN total_spend > 0 THEN CAST(total_value * 100 AS DOUBLE) / CAST(total_spend AS DOUBLE) END AS romi
FROM (
  SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, utm_campaign_monthly AS utm_campaign,
         {totals_sql()}
  FROM ({stacked_facts_sql()}) f GROUP BY 1, 2
) s
"""


def _trend_cols() -> str:
    parts = []
    for k in ("ctr", "cpc", "cpm", "romi"):
        lag = f"LAG({k}, 1) OVER (PARTITION BY utm_campaign ORDER BY ad_month)"
        parts.append(f"{k}, {lag} AS prev_{k}, {k} - {lag} AS {k}_diff")
    return ", ".join(parts)


MONTHLY_CAMPAIGN_TRENDS_SQL = f"""
SELECT ad_month, utm_campaign, total_spend, total_impressions, total_clicks, total_value, {_trend_cols()}
FROM ({_MONTHLY_KPIS_SQL}) m
ORDER BY utm_campaign NULLS LAST, ad_month
"""


def _pct_cols() -> str:
    parts = []
    for k in ("ctr", "cpc", "cpm", "romi"):
        lag = f"CAST(LAG({k}, 1) OVER w AS DOUBLE)"
        parts.append(f"CASE WHEN {lag} <> 0 THEN 100.0 * (CAST({k} AS DOUBLE) - {lag}) / {lag} END "
                     f"AS {k}_pct_change")
    return ", ".join(parts)


MONTHLY_TREND_PERCENT_CHANGE_SQL = f"""
SELECT ad_month, utm_campaign,
       CAST(datediff('month', LAG(ad_month, 1) OVER w, ad_month) AS INTEGER) AS months_since_prev,
       {_pct_cols()}
FROM ({_MONTHLY_KPIS_SQL}) m
WINDOW w AS (PARTITION BY utm_campaign ORDER BY ad_month)
"""

CAMPAIGN_SPEND_DAY_OVER_DAY_SQL = f"""
SELECT ad_date, utm_campaign, total_spend,
       LAG(total_spend, 1) OVER w AS prev_spend,
       total_spend - LAG(total_spend, 1) OVER w AS spend_diff
FROM (SELECT ad_date, utm_campaign, CAST(SUM(spend) AS BIGINT) AS total_spend
      FROM ({stacked_facts_sql()}) f GROUP BY 1, 2) d
WINDOW w AS (PARTITION BY utm_campaign ORDER BY ad_date)
"""

CAMPAIGN_CUMULATIVE_SPEND_SQL = f"""
SELECT ad_date, utm_campaign, day_spend, day_value,
       CAST(SUM(day_spend) OVER w AS BIGINT) AS cum_spend,
       CAST(SUM(day_value) OVER w AS BIGINT) AS cum_value
FROM (SELECT ad_date, utm_campaign, CAST(SUM(spend) AS BIGINT) AS day_spend,
             CAST(SUM(value) AS BIGINT) AS day_value
      FROM ({stacked_facts_sql()}) f GROUP BY 1, 2) d
WINDOW w AS (PARTITION BY utm_campaign ORDER BY ad_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TOP_CAMPAIGNS_BY_SPEND_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC, utm_campaign ASC NULLS LAST) AS INTEGER) AS rank,
       utm_campaign, total_spend, total_value,
       {round_ratio_sql('total_value', 'total_spend', 100)} AS romi
FROM (SELECT utm_campaign, CAST(SUM(spend) AS BIGINT) AS total_spend, CAST(SUM(value) AS BIGINT) AS total_value
      FROM ({stacked_facts_sql()}) f GROUP BY 1) t
ORDER BY total_spend DESC, utm_campaign ASC NULLS LAST
LIMIT 10
"""

CAMPAIGN_ACTIVITY_SPAN_SQL = f"""
SELECT utm_campaign, MIN(ad_date) AS first_date, MAX(ad_date) AS last_date,
       CAST(COUNT(DISTINCT ad_date) AS BIGINT) AS active_days,
       CAST(COUNT(DISTINCT date_trunc('month', ad_date)) AS BIGINT) AS active_months,
       CAST(datediff('month', date_trunc('month', MIN(ad_date)), date_trunc('month', MAX(ad_date))) + 1
            - COUNT(DISTINCT date_trunc('month', ad_date)) AS BIGINT) AS gap_months
FROM ({stacked_facts_sql()}) f
GROUP BY utm_campaign
"""

PLATFORM_SHARE_MONTHLY_SQL = f"""
SELECT ad_month, media_source, total_spend, total_clicks, total_value,
  CASE WHEN SUM(total_spend) OVER w > 0 THEN CAST(total_spend AS DOUBLE) / CAST(SUM(total_spend) OVER w AS DOUBLE) END AS spend_share,
  CASE WHEN SUM(total_clicks) OVER w > 0 THEN CAST(total_clicks AS DOUBLE) / CAST(SUM(total_clicks) OVER w AS DOUBLE) END AS clicks_share,
  CASE WHEN SUM(total_value) OVER w > 0 THEN CAST(total_value AS DOUBLE) / CAST(SUM(total_value) OVER w AS DOUBLE) END AS value_share
FROM (SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, media_source,
             CAST(SUM(spend) AS BIGINT) AS total_spend, CAST(SUM(clicks) AS BIGINT) AS total_clicks,
             CAST(SUM(value) AS BIGINT) AS total_value
      FROM ({stacked_facts_sql()}) f GROUP BY 1, 2) m
WINDOW w AS (PARTITION BY ad_month)
"""
