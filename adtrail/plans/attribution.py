"""Ad spend beside the site sessions acquired under the same campaign tag.

The ad side is summed per (period, tag) and the site side counted per
(period, tag); both are small aggregates, joined with a full outer join on
the period and tag so either side may be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.events import FUNNEL_STEPS, month_start, param_int, session_key, utc_date
from adtrail.operators.aggregates import session_step_counts
from adtrail.plans.ad_facts import stacked_facts
from adtrail.plans.duckdb_sql import param_sql, stacked_facts_sql
from adtrail.plans.event_reports import (SID, LANDING_COUNTS_SQL, landing_counts,
                                         landing_page_sessions)
from adtrail.sources.tables import AdTables


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))


def _site_sessions(events: DataFrame, period: Column, name: str) -> DataFrame:
    rows = events.where(F.col("event_name").isin("session_start", "purchase")).select(
        period.alias(name), F.col("traffic_source.name").alias("tag"), "event_name",
        session_key("user_pseudo_id", param_int("event_params", SID)).alias("session_key")) \
        .where(F.col("tag").isNotNull())
    steps = {"sessions": F.col("event_name") == "session_start",
             "purchasing_sessions": F.col("event_name") == "purchase"}
    return session_step_counts(rows, [name, "tag"], "session_key", steps, total="__any") \
        .drop("__any")


def campaign_cost_per_session(ads: AdTables, events: DataFrame) -> DataFrame:
    """Daily spend per tag over sessions and purchasing sessions acquired under the tag."""
    spend = (stacked_facts(ads).where(F.col("utm_campaign").isNotNull())
             .groupBy(F.col("ad_date").alias("day"), F.col("utm_campaign").alias("tag"))
             .agg(F.sum("spend").alias("total_spend")))
    site = _site_sessions(events, utc_date("event_timestamp"), "day")
    joined = spend.join(site, ["day", "tag"], "full_outer")
    out = joined.select(
        "day", "tag",
        F.coalesce(F.col("total_spend"), F.lit(0)).alias("total_spend"),
        F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.col("purchasing_sessions"), F.lit(0)).alias("purchasing_sessions"))
    return out.withColumn("cost_per_session", _ratio("total_spend", "sessions")) \
        .withColumn("cost_per_purchase", _ratio("total_spend", "purchasing_sessions"))


def campaign_monthly_spend_vs_site(ads: AdTables, events: DataFrame) -> DataFrame:
    """Monthly spend and value per tag beside sessions and purchasing sessions."""
    spend = (stacked_facts(ads).where(F.col("utm_campaign").isNotNull())
             .groupBy(F.col("ad_month").alias("month"), F.col("utm_campaign").alias("tag"))
             .agg(F.sum("spend").alias("total_spend"), F.sum("value").alias("total_value")))
    site = _site_sessions(events, month_start(utc_date("event_timestamp")), "month")
    joined = spend.join(site, ["month", "tag"], "full_outer")
    out = joined.select(
        "month", "tag",
        F.coalesce(F.col("total_spend"), F.lit(0)).alias("total_spend"),
        F.coalesce(F.col("total_value"), F.lit(0)).alias("total_value"),
        F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.col("purchasing_sessions"), F.lit(0)).alias("purchasing_sessions"))
    return out.withColumn("spend_per_purchasing_session",
                          _ratio("total_spend", "purchasing_sessions"))


def landing_page_conversion_by_campaign(ads: AdTables, events: DataFrame) -> DataFrame:
    """Landing-page purchase rate per paid campaign tag, over every shard.

    A session's campaign is the ``traffic_source.name`` of its start event;
    only tags that also appear as a campaign tag in the ad facts (paid
    traffic) are kept. The tag set is distinct and small, so the restriction
    is a left-semi join that Spark may broadcast once its measured size
    allows it (AQE), applied to the distinct landing pairs before the
    purchase join so unpaid sessions never reach that shuffle.
    """
    paid = (stacked_facts(ads).where(F.col("utm_campaign").isNotNull())
            .select(F.col("utm_campaign").alias("campaign")).distinct())
    pairs = landing_page_sessions(
        events, None, None, {"campaign": F.col("traffic_source.name")},
        restrict=lambda p: p.join(paid, "campaign", "left_semi"))
    return landing_counts(pairs, ["campaign", "page_path"]).select(
        "campaign", "page_path", "sessions_count", "purchase_count", "cr_to_purchase")


def campaign_funnel_cost(ads: AdTables, events: DataFrame) -> DataFrame:
    """Spend per campaign tag beside the sessions reaching each funnel step.

    One row per (tag, step) for every tag on either side: the tag's total
    spend, the distinct sessions acquired under it (``traffic_source.name``)
    with at least one event of the step, and the spend per such session.
    Steps count independently, as in the other funnel reports. Both sides
    are aggregated to one row per tag before the full outer join, and the
    session counts are two partial hash aggregations, so a hot tag or
    session is combined map-side.
    """
    spend = (stacked_facts(ads).where(F.col("utm_campaign").isNotNull())
             .groupBy(F.col("utm_campaign").alias("tag"))
             .agg(F.sum("spend").alias("total_spend")))
    rows = events.where(F.col("event_name").isin(*FUNNEL_STEPS)).select(
        F.col("traffic_source.name").alias("tag"), "event_name",
        session_key("user_pseudo_id", param_int("event_params", SID)).alias("session_key")) \
        .where(F.col("tag").isNotNull())
    steps = {s: F.col("event_name") == s for s in FUNNEL_STEPS}
    site = session_step_counts(rows, ["tag"], "session_key", steps, total="__any").drop("__any")
    wide = spend.join(site, "tag", "full_outer").select(
        "tag", F.coalesce(F.col("total_spend"), F.lit(0)).alias("total_spend"),
        *[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in FUNNEL_STEPS])
    long = wide.unpivot(["tag", "total_spend"], list(FUNNEL_STEPS), "step", "sessions")
    order = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STEPS]), F.col("step"))
    return long.select("tag", order.cast("int").alias("step_order"), "step", "sessions",
                       "total_spend", _ratio("total_spend", "sessions").alias("cost_per_session"))


_SITE_SQL = f"""
SELECT {{period}} AS {{name}}, traffic_source.name AS tag,
       COUNT(DISTINCT skey) FILTER (WHERE event_name = 'session_start') AS sessions,
       COUNT(DISTINCT skey) FILTER (WHERE event_name = 'purchase') AS purchasing_sessions
FROM (SELECT *, user_pseudo_id || CAST({param_sql('ga_session_id', 'int_value')} AS VARCHAR) AS skey
      FROM web_events) e
WHERE traffic_source.name IS NOT NULL AND event_name IN ('session_start', 'purchase')
GROUP BY 1, 2
"""

CAMPAIGN_COST_PER_SESSION_SQL = f"""
WITH a AS (SELECT ad_date AS day, utm_campaign AS tag, SUM(spend) AS total_spend
           FROM ({stacked_facts_sql()}) f WHERE utm_campaign IS NOT NULL GROUP BY 1, 2),
s AS ({_SITE_SQL.format(period="CAST(make_timestamp(event_timestamp) AS DATE)", name="day")}),
j AS (SELECT COALESCE(a.day, s.day) AS day, COALESCE(a.tag, s.tag) AS tag,
             CAST(COALESCE(a.total_spend, 0) AS BIGINT) AS total_spend,
             CAST(COALESCE(s.sessions, 0) AS BIGINT) AS sessions,
             CAST(COALESCE(s.purchasing_sessions, 0) AS BIGINT) AS purchasing_sessions
      FROM a FULL OUTER JOIN s ON a.day = s.day AND a.tag = s.tag)
SELECT *, CASE WHEN sessions > 0 THEN CAST(total_spend AS DOUBLE) / sessions END AS cost_per_session,
       CASE WHEN purchasing_sessions > 0 THEN CAST(total_spend AS DOUBLE) / purchasing_sessions END AS cost_per_purchase
FROM j
"""

CAMPAIGN_MONTHLY_SPEND_VS_SITE_SQL = f"""
WITH a AS (SELECT CAST(date_trunc('month', ad_date) AS DATE) AS month, utm_campaign AS tag,
                  SUM(spend) AS total_spend, SUM(value) AS total_value
           FROM ({stacked_facts_sql()}) f WHERE utm_campaign IS NOT NULL GROUP BY 1, 2),
s AS ({_SITE_SQL.format(period="CAST(date_trunc('month', make_timestamp(event_timestamp)) AS DATE)", name="month")}),
j AS (SELECT COALESCE(a.month, s.month) AS month, COALESCE(a.tag, s.tag) AS tag,
             CAST(COALESCE(a.total_spend, 0) AS BIGINT) AS total_spend,
             CAST(COALESCE(a.total_value, 0) AS BIGINT) AS total_value,
             CAST(COALESCE(s.sessions, 0) AS BIGINT) AS sessions,
             CAST(COALESCE(s.purchasing_sessions, 0) AS BIGINT) AS purchasing_sessions
      FROM a FULL OUTER JOIN s ON a.month = s.month AND a.tag = s.tag)
SELECT *, CASE WHEN purchasing_sessions > 0 THEN CAST(total_spend AS DOUBLE) / purchasing_sessions END
          AS spend_per_purchasing_session
FROM j
"""

LANDING_PAGE_CONVERSION_BY_CAMPAIGN_SQL = f"""
SELECT campaign, page_path, sessions_count, purchase_count, cr_to_purchase FROM (
WITH paid AS (SELECT DISTINCT utm_campaign AS campaign FROM ({stacked_facts_sql()}) f
              WHERE utm_campaign IS NOT NULL),
{LANDING_COUNTS_SQL.format(extra=", traffic_source.name AS campaign", names=", campaign",
                           where="campaign IN (SELECT campaign FROM paid)", shards="TRUE")}
) r
"""

_STEP_COUNTS_SQL = ",\n       ".join(
    f"COUNT(DISTINCT skey) FILTER (WHERE event_name = '{s}') AS {s}" for s in FUNNEL_STEPS)
_STEP_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT tag, {i} AS step_order, '{s}' AS step, {s} AS sessions, total_spend FROM j"
    for i, s in enumerate(FUNNEL_STEPS, 1))
_STEP_LIST_SQL = ", ".join(f"'{s}'" for s in FUNNEL_STEPS)

CAMPAIGN_FUNNEL_COST_SQL = f"""
WITH a AS (SELECT utm_campaign AS tag, SUM(spend) AS total_spend
           FROM ({stacked_facts_sql()}) f WHERE utm_campaign IS NOT NULL GROUP BY 1),
s AS (SELECT traffic_source.name AS tag,
       {_STEP_COUNTS_SQL}
      FROM (SELECT *, user_pseudo_id || CAST({param_sql('ga_session_id', 'int_value')} AS VARCHAR) AS skey
            FROM web_events) e
      WHERE traffic_source.name IS NOT NULL AND event_name IN ({_STEP_LIST_SQL})
      GROUP BY 1),
j AS (SELECT COALESCE(a.tag, s.tag) AS tag, CAST(COALESCE(a.total_spend, 0) AS BIGINT) AS total_spend,
             {", ".join(f"CAST(COALESCE(s.{x}, 0) AS BIGINT) AS {x}" for x in FUNNEL_STEPS)}
      FROM a FULL OUTER JOIN s ON a.tag = s.tag),
r AS ({_STEP_ROWS_SQL})
SELECT tag, step_order, step, sessions, total_spend,
       CASE WHEN sessions > 0 THEN CAST(total_spend AS DOUBLE) / sessions END AS cost_per_session
FROM r
"""
