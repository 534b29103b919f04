"""Attribution, loads, exports, the SQL function and the propensity model."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.__main__ import options
from adtrail.plans import attribution, event_reports, loads, propensity
from adtrail.sources.tables import read_ad_tables, read_web_events

from .conftest import data_dir
from .oracle import assert_same, duck

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", [
    (jobs.campaign_cost_per_session, attribution.CAMPAIGN_COST_PER_SESSION_SQL),
    (jobs.campaign_monthly_spend_vs_site, attribution.CAMPAIGN_MONTHLY_SPEND_VS_SITE_SQL),
    (jobs.sql_url_decode_function, loads.SQL_URL_DECODE_FUNCTION_SQL),
    (jobs.landing_page_conversion_by_campaign,
     attribution.LANDING_PAGE_CONVERSION_BY_CAMPAIGN_SQL),
    (jobs.campaign_funnel_cost, attribution.CAMPAIGN_FUNNEL_COST_SQL),
], ids=["cost_per_session", "monthly_spend_vs_site", "sql_function", "landing_by_campaign",
        "funnel_cost"])
def test_matches_duckdb(spark, job, sql, dataset):
    root = data_dir(dataset)
    assert_same(job(spark, root), duck(root), sql)


def test_sql_function_is_callable_from_sql(spark):
    jobs.sql_url_decode_function(spark, data_dir("sf0.01"))
    got = spark.sql("SELECT urldecode('a+b%2Bc'), urldecode('50%+off'), urldecode(''), "
                    "urldecode(NULL)").first()
    assert tuple(got) == ("a b+c", "50% off", None, None)


def _multiset(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@pytest.mark.parametrize("dataset", DATASETS)
def test_shard_load_is_idempotent(spark, dataset):
    root = data_dir(dataset)
    target = os.path.join(tempfile.mkdtemp(prefix="shards-"), "events")
    events = read_web_events(spark, root)
    n = events.count()
    assert loads.load_event_shards(events, target).count() == n
    assert loads.load_event_shards(events, target).count() == n      # every shard skipped
    reloaded = loads.load_event_shards(events, target, reload=["20201201", "20210101"])
    expected = events.withColumn("event_date", F.to_date(F.timestamp_micros("event_timestamp")))
    assert _multiset(reloaded) == _multiset(expected.select(*loads.LOADED_COLUMNS))
    assert dict(reloaded.dtypes)["table_suffix"] == "string"


@pytest.mark.parametrize("dataset", DATASETS)
def test_ad_fact_load_replaces_one_month(spark, dataset):
    root = data_dir(dataset)
    ads = read_ad_tables(spark, root)
    target = os.path.join(tempfile.mkdtemp(prefix="facts-"), "facts")
    full = loads.load_ad_facts(ads, target)
    n = full.count()
    month = full.select(F.min("ad_month")).first()[0]
    # made up for the test: the month is exported again with another spend
    changed = replace(ads, social=ads.social.withColumn("spend", F.lit(7)), search=ads.search.withColumn("spend", F.lit(7)))
    before = _multiset(full.where(F.col("ad_month") != month))
    again = loads.load_ad_facts(changed, target, months=[month])
    assert again.count() == n
    assert [r[0] for r in again.where(F.col("ad_month") == month).select("spend").distinct().collect()] == [7]
    assert _multiset(again.where(F.col("ad_month") != month)) == before


def test_validated_facts_are_written_apart(spark, tmp_path):
    rows = jobs.ad_fact_validation(spark, data_dir("sf0.001"), str(tmp_path / "facts"))
    apart = [spark.read.parquet(str(tmp_path / "facts" / f"quarantined={flag}")) for flag in ("false", "true")]
    assert [part.count() for part in apart] == [rows.where(~F.col("quarantined")).count(), rows.where("quarantined").count()]
    assert all(part.count() for part in apart)


def test_validating_mended_facts_again_leaves_each_row_once(spark, tmp_path):
    checked = jobs.ad_fact_validation(spark, data_dir("sf0.001"), str(tmp_path / "first"))
    mended = checked.withColumn("quarantined", F.lit(False))
    for rows in (checked, mended):
        found = loads.write_validated_facts(rows, str(tmp_path / "facts"))
        assert found.exceptAll(rows).count() == rows.exceptAll(found).count() == 0


def test_command_line_parameters():
    assert options(jobs.channel_conversion_daily, ["limit=all"]) == {"limit": None}
    assert options(jobs.landing_page_conversion, ["start=20210101", "end=all", "top=3"]) == {"start": "20210101", "end": None, "top": 3}
    assert options(jobs.report_export_bundle, ["start=2021-01-01"]) == {"start": dt.date(2021, 1, 1)}


def test_restatement_replaces_slices(spark):
    root = data_dir("sf0.01")
    ads = read_ad_tables(spark, root)
    from adtrail.plans.ad_facts import ad_facts_unified
    facts = ad_facts_unified(ads)
    target = os.path.join(tempfile.mkdtemp(prefix="restate-"), "facts")
    loads.restate_ad_facts(facts, target, delivery=1)
    day = facts.select(F.max("ad_date")).first()[0]
    # A made-up restated delivery for the last day of the social platform.
    newer = facts.where((F.col("ad_date") == day) & (F.col("media_source") == "Facebook Ads")) \
        .limit(3).withColumn("spend", F.lit(999))
    out = loads.restate_ad_facts(newer, target, delivery=2)
    slice_rows = out.where((F.col("ad_date") == day) & (F.col("media_source") == "Facebook Ads"))
    assert slice_rows.count() == 3
    assert {r["spend"] for r in slice_rows.collect()} == {999}
    others = out.where(~((F.col("ad_date") == day) & (F.col("media_source") == "Facebook Ads")))
    assert others.count() == facts.count() - facts.where(
        (F.col("ad_date") == day) & (F.col("media_source") == "Facebook Ads")).count()
    # An older delivery arriving late does not overwrite the newer slice.
    out = loads.restate_ad_facts(facts.where(F.col("ad_date") == day), target, delivery=1)
    assert {r["spend"] for r in out.where((F.col("ad_date") == day)
                                          & (F.col("media_source") == "Facebook Ads")).collect()} \
        == {999}


def test_export_bundle_writes_dated_folders(spark):
    out = tempfile.mkdtemp(prefix="bundle-")
    manifest = jobs.report_export_bundle(spark, data_dir("sf0.01"), out=out).collect()
    assert len(manifest) == 7
    for r in manifest:
        assert "run_date=" in r["path"] and os.path.isdir(r["path"])
        assert spark.read.parquet(r["path"]).count() == r["rows"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_propensity_scores_later_sessions_with_auc(spark, dataset):
    root = data_dir(dataset)
    model_dir = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    scores = jobs.session_purchase_propensity(spark, root, model_path=model_dir)
    assert os.path.isdir(model_dir)
    labels = event_reports.session_summary(read_web_events(spark, root)).select(
        "user_pseudo_id", "ga_session_id", "purchased", "first_event")
    later = labels.where(F.col("first_event") >= F.lit("2021-01-01 00:00:00").cast("timestamp"))
    joined = scores.join(labels, ["user_pseudo_id", "ga_session_id"])
    assert scores.count() == later.count() == joined.count()
    probs = joined.select(F.min("purchase_probability"), F.max("purchase_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    auc = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability", labelCol="label") \
        .evaluate(joined.withColumn("label", F.col("purchased").cast("double")))
    assert auc >= 0.65


def test_propensity_features_take_the_first_event_without_sorting_events(spark):
    def event(user, at, name, source, page):
        params = [("ga_session_id", (None, 1)), ("page_location", (page, None))]
        return (user, at, name, (source, None), ("mobile",), params)

    rows = [event("a", 5, "purchase", "x", "https://shop/cart?id=1"), event("a", 3, "page_view", "y", "https://shop/?id=2"),
            event("a", 4, "page_view", "x", "https://shop/new"), event("b", 9, "page_view", None, None)]
    events = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, event_name string, traffic_source struct<source string, medium string>, "
                                         "device struct<category string>, event_params array<struct<key string, value struct<string_value string, int_value long>>>")
    features = propensity.propensity_features(events)
    assert {r.user_pseudo_id: (r.first_ts, r.other_events, r.device_category, r.source, r.medium, r.first_path, r.label) for r in features.collect()} == {
        "a": (3, 2.0, "mobile", "y", "(missing)", "/", 1.0), "b": (9, 1.0, "mobile", "(missing)", "(missing)", "(missing)", 0.0)}
    plan = features._jdf.queryExecution().sparkPlan().toString()
    # names are looked up by a sorted table of the different ones; sessions are aggregated by hash
    assert "SortAggregate(key=[user_pseudo_id" not in plan and "HashAggregate(keys=[user_pseudo_id" in plan


def test_shard_load_adds_only_new_days(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from adtrail.plans.loads import load_event_shards
    from adtrail.sources.tables import read_web_events

    events = read_web_events(spark, sf001)
    first = events.agg(F.min("table_suffix")).first()[0]
    target = str(tmp_path / "events")
    assert load_event_shards(events.where(F.col("table_suffix") == first), target).count() == events.where(F.col("table_suffix") == first).count()
    for _ in range(2):
        loaded = load_event_shards(events, target)
        assert loaded.count() == events.count()


def test_shard_load_keeps_events_without_a_shard(spark, sf001):
    some = read_web_events(spark, sf001).limit(20).cache()
    events = some.unionByName(some.limit(5).withColumn("table_suffix", F.lit(None).cast("string")))
    with tempfile.TemporaryDirectory() as target:
        for _ in range(2):
            loaded = loads.load_event_shards(events, target)
            assert (loaded.count(), loaded.where("table_suffix is null").count()) == (25, 5)


def test_correlation_by_channel_sorts_no_pages(spark):
    events = read_web_events(spark, data_dir("sf0.001"))
    plan = event_reports.engagement_correlation_by_channel(events)._jdf.queryExecution().optimizedPlan().toString()
    assert "page_location" not in plan and "category" not in plan.split("Relation")[0]
