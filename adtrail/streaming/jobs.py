"""Streaming jobs over landing folders of event shards and ad export chunks.

Each job starts one streaming query with an ``availableNow`` trigger by
default (process everything that has landed, then stop), which is how a
scheduled incremental job runs; pass ``trigger`` to run continuously
instead. Progress lives in ``checkpoint``; rerunning a job after a stop
continues where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.events import CONVERSION_EVENTS, FUNNEL_STEPS, utc_date, utc_timestamp
from adtrail.functions.metrics import conversion_rate
from adtrail.operators.aggregates import any_flag, count_if, session_step_counts
from adtrail.plans import ad_reports, event_reports
from adtrail.plans.event_reports import SID
from adtrail.plans.ad_facts import stacked_facts
from adtrail.plans.loads import read_loaded_events
from adtrail.sources.schemas import SEARCH_ADS_DAILY, SOCIAL_ADS_DAILY, WEB_EVENTS
from adtrail.sources.tables import AdTables
from adtrail.streaming.partials import merge_batch

DEFAULT_TRIGGER = {"availableNow": True}
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Shards that a task writes side by side. Rows of further ones are sorted first.
OPEN_SHARDS = 200


def read_event_stream(spark: SparkSession, landing: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Event files landing under ``landing``, oldest file first."""
    reader = spark.readStream.schema(WEB_EVENTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def read_ad_streams(spark: SparkSession, social_landing: str, search_landing: str,
                    max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    def read(schema, path):
        reader = spark.readStream.schema(schema).option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return read(SOCIAL_ADS_DAILY, social_landing), read(SEARCH_ADS_DAILY, search_landing)


def _run(writer, trigger: dict | None) -> None:
    query = writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- append jobs (Spark's exactly-once file sink) --------------------------------------------

def ingest_events(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Land arriving event rows in ``target`` partitioned by arrival shard.

    Rows are unchanged apart from the added UTC ``event_date``; the file
    sink's commit log makes each input row appear exactly once across
    restarts. Returns the landed table.
    """
    stream = read_event_stream(spark, landing, max_files_per_trigger) \
        .withColumn("event_date", utc_date("event_timestamp"))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("table_suffix")
              .option("path", target))
    # with a file open for each shard, whole events need not be sorted, nor spilled, to be written
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(OPEN_SHARDS))
    try:
        _run(writer, trigger)
    finally:
        spark.conf.set(OPEN_FILES, before)
    return read_loaded_events(spark, target)


def stream_funnel_extract(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          prefix: str = "2021", trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the funnel events of shards matching ``prefix`` to an extract folder."""
    stream = read_event_stream(spark, landing, max_files_per_trigger)
    rows = stream.where(F.col("table_suffix").startswith(prefix)
                        & F.col("event_name").isin(*FUNNEL_STEPS))
    writer = (event_reports.funnel_extract_columns(rows).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", target))
    _run(writer, trigger)
    schema = event_reports.funnel_extract_columns(spark.createDataFrame([], WEB_EVENTS)).schema
    return spark.read.schema(schema).parquet(target)


# --- result tables kept current (see adtrail.streaming.partials) -------------------------------

def _keep_current(stream: DataFrame, reduce, combine, finish, day: str, target: str, checkpoint: str,
                  trigger: dict | None) -> None:
    """Reduce each batch to partial results, combine them with earlier ones and finish the days it touched in ``target``.

    The partial results are part of the stream's progress, so they live in its
    checkpoint folder: starting afresh without it starts from nothing.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        merge_batch(reduce(batch), batch_id, f"{checkpoint.rstrip('/')}/partials", target, day, combine, finish)

    _run(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), trigger)


CHANNEL = ("event_date", "source", "medium", "campaign")
STEPS = {"cart": "add_to_cart", "checkout": "begin_checkout", "purchase": "purchase"}


def channel_sessions(events: DataFrame) -> DataFrame:
    """One row per UTC day, channel and session, with flags for the steps it reached."""
    rows = events.where(F.col("event_name").isin(*CONVERSION_EVENTS)).select(
        utc_date("event_timestamp").alias("event_date"), "traffic_source.source", "traffic_source.medium",
        F.col("traffic_source.name").alias("campaign"),
        event_reports.session_key_column().alias("session_key"), "event_name")
    return rows.groupBy(*CHANNEL, "session_key").agg(
        *[any_flag(F.col("event_name") == event).alias(step) for step, event in STEPS.items()])


def combined_channel_sessions(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*CHANNEL, "session_key").agg(*[F.max(step).alias(step) for step in STEPS])


def channel_rates(parts: DataFrame) -> DataFrame:
    counts = session_step_counts(parts, CHANNEL, "session_key", {s: F.col(s) == 1 for s in STEPS})
    return counts.select(*CHANNEL, F.col("sessions").alias("user_sessions_count"),
                         *[conversion_rate(step, "sessions").alias(f"visit_to_{step}") for step in STEPS])


def stream_channel_conversion(spark: SparkSession, landing: str, target: str, checkpoint: str,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily channel conversion table current as event files land, in any order."""
    _keep_current(read_event_stream(spark, landing, max_files_per_trigger), channel_sessions,
                  combined_channel_sessions, channel_rates, "event_date", target, checkpoint, trigger)
    schema = ("event_date date, source string, medium string, campaign string, "
              "user_sessions_count bigint, visit_to_cart double, visit_to_checkout double, "
              "visit_to_purchase double")
    return _read_result(spark, target, schema)


def stream_daily_campaign_kpis(spark: SparkSession, social_landing: str, search_landing: str,
                               target: str, checkpoint: str, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily campaign KPIs current as both ad exports land, late rows included."""
    social, search = read_ad_streams(spark, social_landing, search_landing,
                                     max_files_per_trigger)
    ads = AdTables(social=social, adsets=None, campaigns=None, search=search)
    measures = ("spend", "impressions", "clicks", "value")

    def sums(facts: DataFrame) -> DataFrame:
        return facts.groupBy("ad_date", "utm_campaign").agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])

    _keep_current(stacked_facts(ads), sums, sums, lambda parts: ad_reports.kpi_rollup(parts, ["ad_date", "utm_campaign"]),
                  "ad_date", target, checkpoint, trigger)
    schema = ("ad_date date, utm_campaign string, total_spend bigint, total_impressions bigint, "
              "total_clicks bigint, total_value bigint, ctr decimal(38,2), cpc decimal(38,2), "
              "cpm decimal(38,2), romi decimal(38,2)")
    return _read_result(spark, target, schema)


LAST_START = 4_102_444_800
"""2100-01-01 in epoch seconds; session ids past it are no start times."""


def session_parts(events: DataFrame) -> DataFrame:
    """What a batch knows of each session (device and ga_session_id).

    ``session_day`` comes from the id, which is the session's start in epoch
    seconds. Clients send it, so ids that are no sensible time share day -1.
    """
    sid = F.col(SID)
    start = F.when(F.col("event_name") == "session_start", F.struct(
        "event_timestamp", F.col("page_location").isNull().alias("no_page"), "page_location"))
    return event_reports.session_rows(events).groupBy("user_pseudo_id", SID).agg(
        F.count(F.lit(1)).alias("events"),
        count_if(F.col("session_engaged") == "1").alias("is_engaged_count"),
        F.sum(F.coalesce("engagement_time_msec", F.lit(0))).alias("activity_time_msec"),
        any_flag(F.col("event_name") == "purchase").alias("purchased"),
        F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts"),
        F.min(start).alias("start"),
    ).withColumn("session_day", F.when(sid.between(0, LAST_START), F.floor(sid / 86_400).cast("int")).otherwise(-1))


def combined_sessions(parts: DataFrame) -> DataFrame:
    totals = ("events", "is_engaged_count", "activity_time_msec")
    return parts.groupBy("session_day", "user_pseudo_id", SID).agg(
        *[F.sum(c).alias(c) for c in totals], F.max("purchased").alias("purchased"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.min("start").alias("start")).select(*parts.columns)


def finished_sessions(parts: DataFrame) -> DataFrame:
    return parts.select("session_day", "user_pseudo_id", SID, "events", "is_engaged_count", "activity_time_msec", "purchased",
                        utc_timestamp("first_ts").alias("first_event"), utc_timestamp("last_ts").alias("last_event"),
                        F.col("start.page_location").alias("landing_page"))


def stream_session_summary(spark: SparkSession, landing: str, target: str, checkpoint: str,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one summary row per session current as event files land, in any order."""
    _keep_current(read_event_stream(spark, landing, max_files_per_trigger), session_parts,
                  combined_sessions, finished_sessions, "session_day", target, checkpoint, trigger)
    schema = ("user_pseudo_id string, ga_session_id bigint, events bigint, "
              "is_engaged_count bigint, activity_time_msec bigint, purchased int, "
              "first_event timestamp, last_event timestamp, landing_page string, "
              "session_day int")
    return _read_result(spark, target, schema).drop("session_day")


def _read_result(spark: SparkSession, target: str, schema: str) -> DataFrame:
    table = spark.read.schema(schema).parquet(target)
    return table.select(*spark.createDataFrame([], schema).columns)
