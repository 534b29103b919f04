"""Alerts on campaigns whose daily figures left their usual range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.plans.ad_facts import stacked_facts
from adtrail.plans.duckdb_sql import stacked_facts_sql
from adtrail.sources.tables import AdTables

WATCHED = ("spend", "impressions", "clicks", "value")


def campaign_delivery_alerts(ads: AdTables, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Daily totals of each campaign tag beside the mean and standard deviation of the ``days`` before.

    Each tag has every day from its first to the last one in either table, so a
    campaign that stopped delivering shows up with totals of 0. Totals are
    squared and summed as exact decimals: the spread of equal totals is exactly 0.
    """
    tag = "utm_campaign"
    facts = stacked_facts(ads).groupBy(tag, "ad_date").agg(*[F.sum(name).alias(name) for name in WATCHED])
    last = ads.social.select("ad_date").unionByName(ads.search.select("ad_date")).agg(F.max("ad_date").alias("last"))
    calendar = facts.groupBy(tag).agg(F.min("ad_date").alias("first")).crossJoin(F.broadcast(last)).select(
        tag, F.explode(F.sequence("first", "last")).alias("ad_date"), *[F.lit(0).cast("bigint").alias(name) for name in WATCHED])
    # stacked and summed rather than joined, since a missing tag is a group too
    daily = facts.unionByName(calendar).groupBy(tag, "ad_date").agg(*[F.sum(name).alias(name) for name in WATCHED])
    before = Window.partitionBy(tag).orderBy("ad_date").rowsBetween(-days, -1)

    def watched(name: str) -> Column:
        exact = F.col(name).cast("decimal(18,0)")
        return F.struct(F.lit(name).alias("measure"), F.col(name).alias("total"), F.sum(name).over(before).alias("sum"),
                        F.sum((exact * exact).cast("decimal(28,0)")).over(before).alias("squares"))

    known = F.count("*").over(before) == days
    rows = daily.select(tag, "ad_date", known.alias("known"), F.array(*[watched(name) for name in WATCHED]).alias("all")).select(tag, "ad_date", "known", F.inline("all"))
    total = F.col("sum").cast("decimal(18,0)")
    variation = (F.col("squares") * days).cast("decimal(38,0)") - (total * total).cast("decimal(38,0)")
    ranged = rows.select(tag, "measure", "ad_date", "total", F.when(F.col("known"), F.col("sum") / days).alias("expected"),
                         F.when(F.col("known"), F.sqrt(variation.cast("double")) / days).alias("spread"))
    deviation = F.when(F.col("spread") > 0, (F.col("total") - F.col("expected")) / F.col("spread"))
    return ranged.withColumn("deviation", deviation).withColumn(
        "alert", F.coalesce(F.abs("deviation") > deviations, (F.col("spread") == 0) & (F.col("total") != F.col("expected")), F.lit(False)))


# The default of 28 days and 3 standard deviations.
CAMPAIGN_DELIVERY_ALERTS_SQL = f"""
WITH f AS ({stacked_facts_sql()}),
g AS (SELECT utm_campaign, CAST(unnest(generate_series(CAST(min(ad_date) AS TIMESTAMP), (SELECT CAST(max(ad_date) AS TIMESTAMP) FROM f), INTERVAL 1 DAY)) AS DATE) AS ad_date
      FROM f GROUP BY utm_campaign),
m AS (SELECT g.utm_campaign, g.ad_date, {", ".join(f"coalesce(sum({name}), 0) AS {name}" for name in WATCHED)}
      FROM g LEFT JOIN f ON g.ad_date = f.ad_date AND g.utm_campaign IS NOT DISTINCT FROM f.utm_campaign GROUP BY ALL),
u AS ({" UNION ALL ".join(f"SELECT utm_campaign, '{name}' AS measure, ad_date, CAST({name} AS BIGINT) AS total FROM m" for name in WATCHED)}),
s AS (SELECT *, CASE WHEN count(*) OVER w = 28 THEN avg(total) OVER w END AS expected, CASE WHEN count(*) OVER w = 28 THEN
             CASE WHEN min(total) OVER w = max(total) OVER w THEN 0.0 ELSE stddev_pop(total) OVER w END END AS spread
      FROM u WINDOW w AS (PARTITION BY utm_campaign, measure ORDER BY ad_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT utm_campaign, measure, ad_date, total, expected, spread, CASE WHEN spread > 0 THEN (total - expected) / spread END AS deviation,
       coalesce(CASE WHEN spread > 0 THEN abs((total - expected) / spread) > 3 ELSE total <> expected END, false) AS alert
FROM s
"""
