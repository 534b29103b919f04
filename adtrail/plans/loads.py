"""Loading jobs: shard loads, the unified fact table, restatements and report exports.

All loads are idempotent. Tables are partitioned by the unit that is
replaced (a shard, a month, a platform-day slice) and written with
dynamic partition overwrite, so rerunning a load after a failure replaces
exactly the partitions it writes and never duplicates rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrail.functions.events import utc_date
from adtrail.functions.sql import register_sql_functions
from adtrail.plans import ad_facts, ad_reports, event_reports
from adtrail.sources.schemas import LOADED_WEB_EVENTS
from adtrail.sources.tables import AdTables, shard_range

LOADED_COLUMNS = [f.name for f in LOADED_WEB_EVENTS.fields]
MANIFEST = "_loaded_shards"


def read_optional(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# --- event shards ---------------------------------------------------------------------------

def load_event_shards(events: DataFrame, target: str, reload: Sequence[str] = ()) -> DataFrame:
    """Load daily event shards into ``target``, partitioned by ``table_suffix``.

    Shards recorded in the manifest (``<target>/_loaded_shards``) are
    skipped unless listed in ``reload``; the others are written with dynamic
    partition overwrite, so a shard loaded twice is replaced, not appended.
    The manifest is appended only after the data is written: a stop in
    between makes the next run reload those shards, which is harmless.
    Events without a shard are written anew by each run that has any.
    Returns the loaded table.
    """
    spark = events.sparkSession
    manifest_path = f"{target.rstrip('/')}/{MANIFEST}"
    loaded = read_optional(spark, manifest_path, "table_suffix string, loaded_at timestamp") \
        .select("table_suffix").where(~F.col("table_suffix").isin(*reload)).distinct()
    # one value a day: as a literal list it prunes the folders that are loaded already
    suffixes = [r["table_suffix"] for r in events.select("table_suffix").distinct().join(
        loaded, "table_suffix", "left_anti").collect()]
    if not suffixes and not loaded.isEmpty():
        return read_loaded_events(spark, target)
    wanted = F.col("table_suffix").isin([s for s in suffixes if s is not None])
    if None in suffixes:
        wanted = F.col("table_suffix").isNull() | wanted
    pending = events.where(wanted) \
        .withColumn("event_date", utc_date("event_timestamp")) \
        .select(*LOADED_COLUMNS)
    overwrite_partitions(pending, target, ["table_suffix"])
    (pending.select("table_suffix").distinct()
     .withColumn("loaded_at", F.current_timestamp())
     .write.mode("append").parquet(manifest_path))
    return read_loaded_events(spark, target)


def read_loaded_events(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(LOADED_WEB_EVENTS).parquet(target).select(*LOADED_COLUMNS)


# --- unified ad facts -----------------------------------------------------------------------

def load_ad_facts(ads: AdTables, target: str, months: Sequence[dt.date] = ()) -> DataFrame:
    """Write the unified fact table partitioned by ad_month; only ``months`` when given.

    Rerunning a month replaces that month's partition only.
    """
    facts = ad_facts.ad_facts_unified(ads)
    if months:
        facts = facts.where(F.col("ad_month").isin(*months))
    overwrite_partitions(facts, target, ["ad_month"])
    spark = facts.sparkSession
    return spark.read.schema(facts.schema).parquet(target).select(*facts.columns)


# --- restatements ---------------------------------------------------------------------------

SLICE = ("media_source", "ad_date")


def restate_ad_facts(facts: DataFrame, target: str, delivery: int) -> DataFrame:
    """Merge a delivery of ad facts so that each platform-day slice holds its latest delivery.

    ``target`` is partitioned by (media_source, ad_date) and each row carries
    the number of its delivery, so data and record cannot part. Slices that
    hold a newer delivery are left alone; the others are replaced whole.
    Merging again, or in another order, gives the same table. Returns it.
    """
    spark = facts.sparkSession
    rows = facts.withColumn("delivery", F.lit(delivery).cast("int"))
    newer = read_optional(spark, target, rows.schema).where(F.col("delivery") > delivery).select(
        *[F.col(c).alias(f"__{c}") for c in SLICE]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in SLICE]
    overwrite_partitions(rows.join(newer, same, "left_anti"), target, SLICE)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


# --- validated facts --------------------------------------------------------------------------

def write_validated_facts(checked: DataFrame, target: str) -> DataFrame:
    """Write checked ad facts apart: passing rows to ``quarantined=false``, the others to ``quarantined=true``.

    Each folder is a table of its own and is replaced whole, also when no row
    belongs there any more. Returns all rows, read back.
    """
    for quarantined in (False, True):
        (checked.where(F.col("quarantined") == quarantined).drop("quarantined")
         .write.mode("overwrite").parquet(f"{target.rstrip('/')}/quarantined={str(quarantined).lower()}"))
    return checked.sparkSession.read.schema(checked.schema).parquet(target).select(*checked.columns)


# --- SQL function -----------------------------------------------------------------------------

def decode_with_sql_function(ads: AdTables, name: str = "urldecode") -> DataFrame:
    """Register the SQL URL decoder and apply it to every url_parameters value."""
    spark = ads.social.sparkSession
    register_sql_functions(spark, name)
    rows = (ads.social.select(F.lit(ad_facts.SOCIAL).alias("media_source"), "url_parameters")
            .unionByName(ads.search.select(F.lit(ad_facts.SEARCH).alias("media_source"),
                                           "url_parameters")))
    return rows.select("media_source", "url_parameters",
                       F.call_function(name, F.col("url_parameters")).alias("decoded"))


# --- report export --------------------------------------------------------------------------

def _period_ads(ads: AdTables, start: dt.date, end: dt.date) -> AdTables:
    def cut(df):
        return df.where(F.col("ad_date").between(F.lit(start), F.lit(end)))
    return AdTables(social=cut(ads.social), adsets=ads.adsets, campaigns=ads.campaigns,
                    search=cut(ads.search))


def export_report_bundle(ads: AdTables, events: DataFrame, out: str, start: dt.date,
                         end: dt.date, run_date: dt.date | None = None) -> DataFrame:
    """Run the seven core reports for [start, end] and write each to a dated folder.

    Ad reports keep ad_date in the period; event reports keep shards whose
    suffix lies in the period. Each report goes to
    ``<out>/<report>/run_date=<yyyy-mm-dd>``. Returns one row per report with
    its folder and row count, read back from what was written.
    """
    spark = events.sparkSession
    run_date = run_date or dt.date.today()
    period = _period_ads(ads, start, end)
    s, e = start.strftime("%Y%m%d"), end.strftime("%Y%m%d")
    period_events = shard_range(events, s, e)
    reports = {
        "ad_performance_daily": ad_reports.ad_performance_daily(period),
        "daily_campaign_kpis": ad_reports.daily_campaign_kpis(period),
        "monthly_campaign_trends": ad_reports.monthly_campaign_trends(period),
        "funnel_event_extract": event_reports.funnel_extract_columns(
            period_events.where(F.col("event_name").isin(*event_reports.FUNNEL_STEPS))),
        "channel_conversion_daily": event_reports.channel_conversion_daily(period_events, None),
        "landing_page_conversion": event_reports.landing_page_conversion(period_events, s, e),
        "engagement_purchase_correlation":
            event_reports.engagement_purchase_correlation(period_events),
    }
    written = []
    for name, df in reports.items():
        path = f"{out.rstrip('/')}/{name}/run_date={run_date.isoformat()}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "report string, path string, rows bigint")


SQL_URL_DECODE_FUNCTION_SQL = """
SELECT 'Facebook Ads' AS media_source, url_parameters,
       CASE WHEN url_parameters <> '' THEN url_decode(replace(url_parameters, '+', ' ')) END AS decoded
FROM social_ads_daily
UNION ALL
SELECT 'Google Ads', url_parameters,
       CASE WHEN url_parameters <> '' THEN url_decode(replace(url_parameters, '+', ' ')) END
FROM search_ads_daily
"""

EVENT_SHARD_LOAD_SQL = """
SELECT event_timestamp, event_name, user_pseudo_id, event_params, geo, device, traffic_source,
       table_suffix, CAST(make_timestamp(event_timestamp) AS DATE) AS event_date
FROM web_events
"""
