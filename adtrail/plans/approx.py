"""Approximate versions of the distinct-count reports, for very large event volumes.

Distinct counts use mergeable sketches (HyperLogLog), so each task keeps
one small sketch per group and the shuffle moves sketches, not session
keys. Quantiles use Spark's percentile sketch. The sampled correlation
keeps or drops whole sessions by a hash of the session identity, so the
sample does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.events import CONVERSION_EVENTS, param_int, session_key, utc_date
from adtrail.functions.metrics import pearson_corr
from adtrail.functions.urls import page_path
from adtrail.functions.events import param_string
from adtrail.plans.event_reports import SID, session_features
from adtrail.operators.ordering import top_k

# Relative standard deviation of the HyperLogLog++ estimates.
DEFAULT_RSD = 0.01
# log2 of the HLL sketch size for page ranking; relative error about 1.04 / 2**(k/2).
DEFAULT_LG_CONFIG_K = 18
# The same for a table with very many groups: an error of about 0.8 %.
GROUP_LG_CONFIG_K = 14


def _key():
    return session_key("user_pseudo_id", param_int("event_params", SID))


def approx_daily_active_devices(events: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    rows = events.select(utc_date("event_timestamp").alias("event_date"), "user_pseudo_id",
                         _key().alias("session_key"))
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("devices_estimate"),
        F.approx_count_distinct("session_key", rsd).cast("double").alias("sessions_estimate"))


def approx_channel_conversion(events: DataFrame, lg_config_k: int = GROUP_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct sessions per UTC day and channel, overall and at each step.

    The sketches start as short lists, so a group of few sessions costs a few
    bytes. They are exact until they fill up.
    """
    rows = events.where(F.col("event_name").isin(*CONVERSION_EVENTS)).select(
        utc_date("event_timestamp").alias("event_date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        "event_name", _key().alias("k"))

    def estimate(key: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)), F.lit(0)).cast("double")

    steps = {"cart": "add_to_cart", "checkout": "begin_checkout", "purchase": "purchase"}
    out = rows.groupBy("event_date", "source", "medium", "campaign").agg(
        estimate(F.col("k")).alias("sessions_estimate"),
        *[estimate(F.when(F.col("event_name") == event, F.col("k"))).alias(f"{step}_estimate") for step, event in steps.items()])
    order = [F.col("event_date").desc(), F.col("source").asc_nulls_last(),
             F.col("medium").asc_nulls_last(), F.col("campaign").asc_nulls_last()]
    return top_k(out, order, None)


def approx_session_time_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    s = session_features(events)
    q = F.percentile_approx("activity_time_msec", [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy(utc_date("first_ts").alias("start_date")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return out.select("start_date", "sessions", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def session_sample_predicate(fraction: float, seed: int):
    """Keep a session when a 53-bit hash of (seed, user, session id) falls below fraction."""
    h = F.xxhash64(F.lit(seed), F.col("user_pseudo_id"), param_int("event_params", SID))
    unit = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return unit < F.lit(fraction)


def sampled_engagement_correlation(events: DataFrame, fraction: float = 0.1,
                                   seed: int = 42) -> DataFrame:
    """The engagement-purchase correlations on a uniform sample of whole sessions."""
    sample = events.where(session_sample_predicate(fraction, seed))
    s = session_features(sample)
    return s.agg(
        F.count(F.lit(1)).alias("sampled_sessions"),
        pearson_corr("is_engaged_count", "purchased").alias("correlation_engagement_purchase"),
        pearson_corr("activity_time_msec", "purchased").alias("correlation_activity_time_purchase"))


def approx_top_landing_pages(events: DataFrame, k: int = 10,
                             lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """The k landing paths with the most distinct sessions, by HLL sketch per path."""
    starts = events.where(F.col("event_name") == "session_start").select(
        page_path(param_string("event_params", "page_location")).alias("page_path"),
        _key().alias("session_key"))
    sketches = starts.groupBy("page_path").agg(
        F.hll_sketch_agg("session_key", lg_config_k).alias("sketch"))
    est = sketches.select("page_path",
                          F.hll_sketch_estimate("sketch").cast("double").alias("sessions_estimate"))
    order = [F.col("sessions_estimate").desc(), F.col("page_path").asc_nulls_last()]
    top = est.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "page_path", "sessions_estimate")
