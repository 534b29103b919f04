"""Clickstream reports over the nested event export.

Every report starts from one pass over the events that pulls the few
parameters it needs out of ``event_params`` (array ``filter`` within the
row, no explode and no self-join), and aggregates from there.

Distinct session counts use two hash aggregations (per group and session,
then per group); both combine map-side, so one heavy device or one long
session never lands whole in a single task. Session-level features are
computed in one aggregation per session and joined to nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.events import (CONVERSION_EVENTS, FUNNEL_STEPS, MICROS_PER_SECOND,
                                      param_int, param_string, session_key, shard_date, utc_date,
                                      utc_hour, utc_timestamp)
from adtrail.functions.metrics import conversion_rate, pearson_corr
from adtrail.functions.urls import page_path
from adtrail.operators.aggregates import any_flag, count_if, session_step_counts
from adtrail.operators.ordering import top_k
from adtrail.sources.tables import shard_prefix, shard_range

SID = "ga_session_id"


def session_key_column() -> Column:
    """user_pseudo_id followed by the ga_session_id int slot; the funnel reports' session key."""
    return session_key("user_pseudo_id", param_int("event_params", SID))


# --- flat views ---------------------------------------------------------------------------

def events_flat(events: DataFrame) -> DataFrame:
    """One flat row per event with the four parameters the reports use."""
    sid = param_int("event_params", SID)
    return events.select(
        utc_timestamp("event_timestamp").alias("event_time"),
        utc_date("event_timestamp").alias("event_date"),
        "table_suffix", "event_name", "user_pseudo_id",
        sid.alias("ga_session_id"),
        session_key("user_pseudo_id", sid).alias("session_key"),
        param_string("event_params", "page_location").alias("page_location"),
        param_string("event_params", "session_engaged").alias("session_engaged"),
        param_int("event_params", "engagement_time_msec").alias("engagement_time_msec"),
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
    )


def event_params_long(events: DataFrame) -> DataFrame:
    """One row per parameter entry, with its 1-based position in the list."""
    return events.select(
        "event_timestamp", "event_name", "user_pseudo_id", "table_suffix",
        F.posexplode("event_params").alias("pos", "param"),
    ).select(
        "event_timestamp", "event_name", "user_pseudo_id", "table_suffix",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("param.key").alias("key"),
        F.col("param.value.string_value").alias("string_value"),
        F.col("param.value.int_value").alias("int_value"),
    )


def funnel_event_extract(events: DataFrame, prefix: str = "2021") -> DataFrame:
    """Flat extract of the seven funnel event types from the shards matching ``prefix``."""
    rows = shard_prefix(events, prefix).where(F.col("event_name").isin(*FUNNEL_STEPS))
    return funnel_extract_columns(rows)


def funnel_extract_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        utc_timestamp("event_timestamp").alias("event_timestamp"),
        "event_name", "user_pseudo_id",
        param_int("event_params", SID).alias("session_id"),
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("category"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
    )


def page_path_of_urls(events: DataFrame) -> DataFrame:
    """Every distinct page URL with its path and the number of events carrying it."""
    urls = events.select(param_string("event_params", "page_location").alias("page_location")) \
        .where(F.col("page_location").isNotNull())
    counts = urls.groupBy("page_location").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("page_location", page_path("page_location").alias("page_path"), "events")


# --- funnel and conversion ---------------------------------------------------------------

_CONVERSION_STEPS = {
    "visit_to_cart": "add_to_cart",
    "visit_to_checkout": "begin_checkout",
    "visit_to_purchase": "purchase",
}


def conversion_counts(events: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Distinct sessions per UTC day and group, and those with cart/checkout/purchase events.

    Output columns: event_date, the keys, sessions, cart, checkout, purchase.
    """
    rows = events.where(F.col("event_name").isin(*CONVERSION_EVENTS)).select(
        utc_date("event_timestamp").alias("event_date"),
        *[c.alias(n) for n, c in keys.items()],
        "event_name", session_key_column().alias("session_key"))
    steps = {"cart": F.col("event_name") == "add_to_cart",
             "checkout": F.col("event_name") == "begin_checkout",
             "purchase": F.col("event_name") == "purchase"}
    return session_step_counts(rows, ["event_date", *keys], "session_key", steps)


def _rates(count_col: str) -> list[Column]:
    return [conversion_rate(src, count_col).alias(name)
            for name, src in zip(_CONVERSION_STEPS, ("cart", "checkout", "purchase"))]


def channel_conversion_daily(events: DataFrame, limit: int | None = 1000) -> DataFrame:
    """Per UTC day and channel: sessions and cart, checkout, purchase fractions.

    Rows are ordered newest day first, then by channel; ``limit`` keeps the
    first rows of that order (None keeps all).
    """
    keys = {"source": F.col("traffic_source.source"), "medium": F.col("traffic_source.medium"),
            "campaign": F.col("traffic_source.name")}
    counts = conversion_counts(events, keys)
    out = counts.select("event_date", "source", "medium", "campaign",
                        F.col("sessions").alias("user_sessions_count"), *_rates("sessions"))
    order = [F.col("event_date").desc(), F.col("source").asc_nulls_last(),
             F.col("medium").asc_nulls_last(), F.col("campaign").asc_nulls_last()]
    return top_k(out, order, limit)


def funnel_by_device(events: DataFrame) -> DataFrame:
    counts = conversion_counts(events, {"device_category": F.col("device.category")})
    return counts.select("event_date", "device_category", "sessions", *_rates("sessions"))


def funnel_by_country(events: DataFrame) -> DataFrame:
    counts = conversion_counts(events, {"country": F.col("geo.country")})
    return counts.select("event_date", "country", "sessions", *_rates("sessions"))


def daily_funnel_steps(events: DataFrame) -> DataFrame:
    """Per UTC day, distinct sessions at each of the seven funnel steps.

    All events take part, so every day with any event gets all seven steps,
    zero counts included; the per-day counts are then unpivoted to one row
    per step.
    """
    rows = events.select(utc_date("event_timestamp").alias("event_date"), "event_name",
                         session_key_column().alias("session_key"))
    steps = {s: F.col("event_name") == s for s in FUNNEL_STEPS}
    per_day = session_step_counts(rows, ["event_date"], "session_key", steps)
    long = per_day.unpivot(["event_date"], list(FUNNEL_STEPS), "step", "sessions")
    order = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STEPS]), F.col("step"))
    starts = F.first(F.when(F.col("step") == "session_start", F.col("sessions")), True)
    w = Window.partitionBy("event_date")
    return long.select(
        "event_date", order.cast("int").alias("step_order"), "step", "sessions",
        conversion_rate(F.col("sessions"), starts.over(w)).alias("share_of_starts"))


# --- landing pages -----------------------------------------------------------------------

def landing_sessions(events: DataFrame, start: str = "20200101", end: str = "20201231") -> DataFrame:
    """Session key and landing page path of every session_start event in the shard range."""
    rows = shard_range(events, start, end).where(F.col("event_name") == "session_start")
    loc = param_string("event_params", "page_location")
    return rows.select("table_suffix", session_key_column().alias("session_key"), loc.alias("page_location")) \
        .withColumn("page_path", page_path("page_location"))


def _purchase_keys(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    rows = shard_range(events, start, end).where(F.col("event_name") == "purchase")
    return (rows.select(session_key_column().alias("session_key")).where(F.col("session_key").isNotNull())
            .distinct().withColumn("purchased_key", F.col("session_key")))


def landing_page_sessions(events: DataFrame, start: str | None, end: str | None,
                          keys: dict[str, Column] | None = None,
                          restrict: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Distinct (session, landing path[, channel]) pairs with the session's purchase key.

    Both sides are de-duplicated before the join, so the join matches each
    landing pair with at most one purchase row and never fans out.
    ``restrict`` (for example a semi-join) is applied to the distinct pairs
    before the purchase join, so rows it drops are never shuffled for it.
    """
    keys = keys or {}
    starts = shard_range(events, start, end).where(F.col("event_name") == "session_start")
    pairs = starts.select(
        session_key_column().alias("session_key"),
        page_path(param_string("event_params", "page_location")).alias("page_path"),
        *[c.alias(n) for n, c in keys.items()]).distinct()
    if restrict is not None:
        pairs = restrict(pairs)
    return pairs.join(_purchase_keys(events, start, end), "session_key", "left")


def landing_counts(pairs: DataFrame, keys: list[str]) -> DataFrame:
    counts = pairs.groupBy(*keys).agg(
        F.count("session_key").alias("sessions_count"),
        F.count("purchased_key").alias("purchase_count"))
    return counts.withColumn("cr_to_purchase",
                             conversion_rate(F.col("purchase_count"), F.col("sessions_count")))


def landing_page_conversion(events: DataFrame, start: str = "20200101", end: str = "20201231",
                            top: int | None = 10) -> DataFrame:
    """Purchase rate by landing page path in a shard range; the ``top`` paths by sessions."""
    counts = landing_counts(landing_page_sessions(events, start, end), ["page_path"])
    order = [F.col("sessions_count").desc(), F.col("page_path").asc_nulls_last()]
    return top_k(counts.select("page_path", "sessions_count", "purchase_count", "cr_to_purchase"),
                 order, top)


def landing_page_conversion_by_channel(events: DataFrame, start: str = "20200101",
                                       end: str = "20201231") -> DataFrame:
    keys = {"source": F.col("traffic_source.source"), "medium": F.col("traffic_source.medium")}
    pairs = landing_page_sessions(events, start, end, keys)
    return landing_counts(pairs, ["page_path", "source", "medium"]).select(
        "page_path", "source", "medium", "sessions_count", "purchase_count", "cr_to_purchase")


def page_path_popularity(events: DataFrame) -> DataFrame:
    views = events.where(F.col("event_name") == "page_view").select(
        utc_date("event_timestamp").alias("event_date"),
        page_path(param_string("event_params", "page_location")).alias("page_path"),
        "user_pseudo_id", session_key_column().alias("session_key"))
    return views.groupBy("event_date", "page_path").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_pseudo_id").alias("devices"),
        F.count_distinct("session_key").alias("sessions"))


def page_scroll_depth(events: DataFrame, threshold: int = 90) -> DataFrame:
    """Per page path: distinct views, the scroll events that followed them and the share scrolled to ``threshold``.

    A scroll belongs to its session's latest view at or before it. Sessions
    without a device or session id are left out, and repeated rows count once.
    """
    session = ["user_pseudo_id", SID]
    is_view = F.col("event_name") == "page_view"
    depths = F.transform(F.filter("event_params", lambda p: p["key"] == "percent_scrolled"), lambda p: p["value"]["int_value"])
    rows = events.where(F.col("event_name").isin("page_view", "scroll", "session_start")).select(
        "user_pseudo_id", param_int("event_params", SID).alias(SID), "event_name", "event_timestamp",
        F.when(F.col("event_name") != "scroll", page_path(param_string("event_params", "page_location"))).alias("page_path"),
        F.when(F.col("event_name") == "scroll", F.array_max(depths)).alias("depth")).dropna(subset=session)
    until_now = Window.partitionBy(*session).orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, 0)
    hits = rows.where(F.col("event_name") != "session_start").distinct().withColumn(
        "viewed_at", F.max(F.when(is_view, F.col("event_timestamp"))).over(until_now)).where("viewed_at is not null")
    moments = hits.groupBy(*session, "viewed_at").agg(
        F.collect_set(F.when(is_view, F.struct("page_path"))).alias("pages"), count_if(~is_view).alias("scrolls"),
        any_flag(F.col("depth") >= threshold).alias("deep"))
    pages = moments.select(F.explode("pages").alias("page"), "scrolls", "deep").groupBy("page.page_path").agg(
        F.count("*").alias("views"), F.sum("scrolls").alias("scrolls"), F.sum("deep").alias("scrolled_views"))
    landings = rows.where(F.col("event_name") == "session_start").select("page_path", *session).distinct().groupBy(
        F.col("page_path").alias("landing_path")).agg(F.count("*").alias("landing_sessions"))
    return pages.join(landings, F.col("page_path").eqNullSafe(F.col("landing_path")), "left").select(
        "page_path", "views", "scrolls", "scrolled_views", (F.col("scrolled_views") / F.col("views")).alias("scroll_share"),
        F.coalesce("landing_sessions", F.lit(0)).cast("bigint").alias("landing_sessions"))


def page_transitions(events: DataFrame) -> DataFrame:
    """How often sessions enter at a page, move from page to page, and leave from a page.

    Sessions without a device or session id are left out. A page without a path is
    a page of its own, and a view sent again counts once. ``share`` is the part of all
    entries, or of all that follows views of the same page.

    Repeated views are neighbours in a session's order, so they go without a
    shuffle of their own.
    """
    session = ["user_pseudo_id", SID]
    views = events.where(F.col("event_name") == "page_view").select(
        "user_pseudo_id", param_int("event_params", SID).alias(SID), "event_timestamp",
        page_path(param_string("event_params", "page_location")).alias("page_path")).dropna(subset=session)
    in_order = Window.partitionBy(*session).orderBy("event_timestamp", F.col("page_path").asc_nulls_last())
    view, page = F.struct("event_timestamp", "page_path"), F.struct("page_path")
    distinct = views.withColumn("before", F.lag(view).over(in_order)).where(~view.eqNullSafe(F.col("before")))
    steps = distinct.select("page_path", F.col("before").isNull().alias("first"), F.lead(page).over(in_order).alias("next"))
    onward = F.struct(F.when(F.col("next").isNull(), "exit").otherwise("move").alias("kind"), F.col("page_path").alias("from_path"), F.col("next.page_path").alias("to_path"))
    entry = F.struct(F.lit("entry").alias("kind"), F.lit(None).cast("string").alias("from_path"), F.col("page_path").alias("to_path"))
    counts = steps.select(F.inline(F.when(F.col("first"), F.array(entry, onward)).otherwise(F.array(onward)))).groupBy(
        "kind", "from_path", "to_path").agg(F.count("*").alias("transitions"))
    totals = counts.groupBy((F.col("kind") == "entry").alias("enters"), F.col("from_path").alias("page")).agg(F.sum("transitions").alias("total"))
    same = (F.col("enters") == (F.col("kind") == "entry")) & F.col("page").eqNullSafe(F.col("from_path"))
    return counts.join(totals, same).select("kind", "from_path", "to_path", "transitions", (F.col("transitions") / F.col("total")).alias("share"))


# --- sessions ----------------------------------------------------------------------------

def session_rows(events: DataFrame) -> DataFrame:
    """Events of identifiable sessions: user and ga_session_id both non-NULL."""
    return events.select(
        "user_pseudo_id", param_int("event_params", SID).alias(SID),
        "event_timestamp", "event_name", "traffic_source", "device",
        param_string("event_params", "session_engaged").alias("session_engaged"),
        param_int("event_params", "engagement_time_msec").alias("engagement_time_msec"),
        param_string("event_params", "page_location").alias("page_location"),
        param_int("event_params", "ga_session_number").alias("ga_session_number"),
    ).where(F.col("user_pseudo_id").isNotNull() & F.col(SID).isNotNull())


def session_features(events: DataFrame, more: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per (user_pseudo_id, ga_session_id) with its engagement and purchase features.

    Columns: user_pseudo_id, ga_session_id, events, is_engaged_count,
    activity_time_msec, purchased, purchase_events, first_ts, last_ts,
    landing_page, first_source and first_medium (of the earliest event),
    min_session_number, first_purchase_ts, and ``more`` aggregates of the rows
    of ``session_rows`` by their names.
    """
    more = more or {}
    is_start = F.col("event_name") == "session_start"
    landing = F.min(F.when(is_start, F.struct(
        F.col("event_timestamp"), F.col("page_location").isNull(), F.col("page_location"))))
    first = F.min(F.struct(
        F.col("event_timestamp"),
        F.col("traffic_source.source").isNull(), F.col("traffic_source.source"),
        F.col("traffic_source.medium").isNull(), F.col("traffic_source.medium")))
    is_purchase = F.col("event_name") == "purchase"
    agg = session_rows(events).groupBy("user_pseudo_id", SID).agg(
        F.count(F.lit(1)).alias("events"),
        count_if(F.col("session_engaged") == "1").alias("is_engaged_count"),
        F.sum(F.coalesce(F.col("engagement_time_msec"), F.lit(0))).alias("activity_time_msec"),
        any_flag(is_purchase).alias("purchased"),
        count_if(is_purchase).alias("purchase_events"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.min(F.when(is_purchase, F.col("event_timestamp"))).alias("first_purchase_ts"),
        F.min("ga_session_number").alias("min_session_number"),
        landing.alias("__landing"), first.alias("__first"),
        *[value.alias(name) for name, value in more.items()])
    return agg.select(
        "user_pseudo_id", SID, "events", "is_engaged_count", "activity_time_msec", "purchased",
        "purchase_events", "first_ts", "last_ts", "first_purchase_ts", "min_session_number",
        F.col("__landing.page_location").alias("landing_page"),
        F.col("__first.source").alias("first_source"),
        F.col("__first.medium").alias("first_medium"),
        *more,
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: counts, engagement, purchase flag, first/last time, landing page."""
    s = session_features(events)
    return s.select("user_pseudo_id", SID, "events", "is_engaged_count", "activity_time_msec",
                    "purchased", utc_timestamp("first_ts").alias("first_event"),
                    utc_timestamp("last_ts").alias("last_event"), "landing_page")


def engagement_purchase_correlation(events: DataFrame) -> DataFrame:
    """Pearson correlation of engaged-event count and engagement time with purchasing."""
    s = session_features(events)
    return s.agg(
        pearson_corr("is_engaged_count", "purchased").alias("correlation_engagement_purchase"),
        pearson_corr("activity_time_msec", "purchased").alias("correlation_activity_time_purchase"))


def engagement_correlation_by_channel(events: DataFrame) -> DataFrame:
    """The two correlations per traffic channel of each session's earliest event."""
    s = session_features(events)
    return s.groupBy(F.col("first_source").alias("source"),
                     F.col("first_medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("sessions"),
        pearson_corr("is_engaged_count", "purchased").alias("correlation_engagement_purchase"),
        pearson_corr("activity_time_msec", "purchased").alias("correlation_activity_time_purchase"))


def session_duration_daily(events: DataFrame) -> DataFrame:
    s = session_features(events)
    duration = (F.col("last_ts") - F.col("first_ts")).cast("double") / F.lit(float(MICROS_PER_SECOND))
    return s.groupBy(utc_date("first_ts").alias("start_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("events") == 1).alias("single_event_sessions"),
        F.avg(duration).alias("avg_duration_sec"),
        F.max(duration).alias("max_duration_sec"))


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Seconds from each purchasing session's first event to its first purchase, and the events before it.

    Few sessions buy, so their first purchases are found first and only their
    events are aggregated. AQE splits a skewed session.
    """
    session = ["user_pseudo_id", SID]
    times = events.select("user_pseudo_id", param_int("event_params", SID).alias(SID), "event_timestamp", "event_name").dropna(subset=session)
    purchases = times.where(F.col("event_name") == "purchase").groupBy(*session).agg(F.min("event_timestamp").alias("purchased_at"))
    bought = times.join(purchases, session).groupBy(*session, "purchased_at").agg(
        F.min("event_timestamp").alias("first_ts"), count_if(F.col("event_timestamp") < F.col("purchased_at")).alias("events_before"))
    seconds = (F.col("purchased_at") - F.col("first_ts")).cast("double") / F.lit(float(MICROS_PER_SECOND))
    return bought.select(*session, utc_timestamp("first_ts").alias("first_event"), utc_timestamp("purchased_at").alias("first_purchase"),
                         seconds.alias("seconds_to_purchase"), "events_before")


def new_vs_returning_sessions(events: DataFrame) -> DataFrame:
    s = session_features(events)
    kind = (F.when(F.col("min_session_number").isNull(), F.lit("unknown"))
            .when(F.col("min_session_number") == 1, F.lit("new"))
            .when(F.col("min_session_number") > 1, F.lit("returning")))
    return (s.groupBy(utc_date("first_ts").alias("start_date"), kind.alias("visitor_type"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("purchased").cast("bigint").alias("purchasing_sessions"))
            .withColumn("purchase_rate",
                        conversion_rate(F.col("purchasing_sessions"), F.col("sessions"))))


def session_key_collisions(events: DataFrame) -> DataFrame:
    """Concatenated session keys produced by two or more distinct (device, session) pairs."""
    pairs = events.select("user_pseudo_id", param_int("event_params", SID).alias(SID)) \
        .where(F.col("user_pseudo_id").isNotNull() & F.col(SID).isNotNull()) \
        .groupBy("user_pseudo_id", SID).agg(F.count(F.lit(1)).alias("n"))
    keyed = pairs.withColumn("session_key", session_key("user_pseudo_id", SID))
    return (keyed.groupBy("session_key")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("events"))
            .where(F.col("pairs") >= 2))


# --- activity ----------------------------------------------------------------------------

def daily_active_devices(events: DataFrame) -> DataFrame:
    """Per UTC day: events, devices, sessions and devices over the trailing seven days.

    The trailing distinct count is exact. A device's active days meet in one
    row, where each is credited to the days it counts toward, up to the device's
    next active day. So no day gets a device twice, and none has to be removed.
    """
    rows = events.select(utc_date("event_timestamp").alias("event_date"), "user_pseudo_id",
                         session_key_column().alias("session_key"))
    daily = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("devices"),
        F.count_distinct("session_key").alias("sessions"))
    active = rows.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.array_sort(F.collect_set("event_date")).alias("days"))
    until_next = F.transform("days", lambda day, at: F.sequence(day, F.least(F.date_add(day, 6), F.date_sub(F.get("days", at + 1), 1))))
    trailing = active.select(F.explode(F.flatten(until_next)).alias("event_date")).groupBy("event_date").agg(F.count(F.lit(1)).alias("devices_7d"))
    return daily.join(trailing, "event_date", "left").select(
        "event_date", "events", "devices", "sessions",
        F.coalesce(F.col("devices_7d"), F.lit(0)).alias("devices_7d"))


def new_devices_by_channel(events: DataFrame) -> DataFrame:
    """New devices per UTC day of their first visit and channel, and how many ever purchase.

    A device is new on the day of a ``first_visit`` event, under that
    event's source and medium; a device with first visits on several days
    or channels counts in each. ``purchasing_devices`` counts those with a
    purchase event anywhere in the data. Both sides are de-duplicated to one
    row per device (and day and channel) before the join, so it never fans
    out, and the join is a shuffle on the device id like any other.
    """
    device = F.col("user_pseudo_id")
    firsts = events.where((F.col("event_name") == "first_visit") & device.isNotNull()).select(
        utc_date("event_timestamp").alias("first_visit_date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"), device).distinct()
    buyers = events.where((F.col("event_name") == "purchase") & device.isNotNull()) \
        .select(device).distinct().withColumn("buyer", device)
    counts = firsts.join(buyers, "user_pseudo_id", "left").groupBy(
        "first_visit_date", "source", "medium").agg(
        F.count(F.lit(1)).alias("new_devices"), F.count("buyer").alias("purchasing_devices"))
    return counts.withColumn(
        "purchase_rate", conversion_rate(F.col("purchasing_devices"), F.col("new_devices")))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_hour("event_timestamp").alias("event_hour"), "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("devices"))


def late_event_arrivals(events: DataFrame) -> DataFrame:
    counts = events.groupBy("table_suffix", utc_date("event_timestamp").alias("event_date")) \
        .agg(F.count(F.lit(1)).alias("events"))
    sd = shard_date("table_suffix")
    return counts.select("table_suffix", sd.alias("shard_date"), "event_date",
                         F.datediff(sd, F.col("event_date")).alias("days_late"), "events")


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per shard: rows, distinct rows, repeated rows and the most copies of one row.

    Rows are told apart by the SHA-256 of their JSON form, NULLs included, so
    32 bytes of each are shuffled and not the row.
    """
    row = F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"})
    copies = events.groupBy("table_suffix", F.unhex(F.sha2(row, 256)).alias("digest")).agg(F.count(F.lit(1)).alias("c"))
    return copies.groupBy("table_suffix").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("c") - 1).alias("repeated_rows"), F.max("c").alias("max_copies"))


def event_param_inventory(events: DataFrame) -> DataFrame:
    """Per parameter key: entries, events carrying it, slot use and in-event repeats.

    Each event's entries are put in order of their keys. An entry whose key
    differs from the one before it is the event's first with that key, and the
    next one with the same key is its second, so events are counted without
    looking through the list again. Events with an empty list give one entry
    without a place; their number is attached to every row of the small result.
    """
    entries = events.select(F.sort_array("event_params").alias("sorted")).select(F.col("sorted.key").alias("keys"), F.posexplode_outer("sorted").alias("at", "entry"))

    def key_before(steps: int) -> Column:
        return F.get("keys", F.col("at") - steps).eqNullSafe(F.col("entry.key")) & (F.col("at") >= steps)

    text, number = F.col("entry.value.string_value"), F.col("entry.value.int_value")
    grouped = entries.groupBy(F.col("at").isNull().alias("marker"), F.col("entry.key").alias("key")).agg(
        F.count(F.lit(1)).alias("entries"), count_if(~key_before(1)).alias("events_with_key"), F.count(text).alias("string_slot"), F.count(number).alias("int_slot"),
        count_if(text.isNull() & number.isNull()).alias("both_null"), count_if(key_before(1) & ~key_before(2)).alias("events_with_repeat"))
    empty = F.sum(F.when(F.col("marker"), F.col("entries")).otherwise(F.lit(0))).over(Window.partitionBy())
    return (grouped.withColumn("empty_param_events", empty.cast("bigint"))
            .where(~F.col("marker"))
            .select("key", "entries", "events_with_key", "string_slot", "int_slot", "both_null",
                    "events_with_repeat", "empty_param_events"))


# --- DuckDB statements of the same results ------------------------------------------------

def _events_cte() -> str:
    from adtrail.plans.duckdb_sql import param_sql
    return f"""e AS (
  SELECT *, {param_sql('ga_session_id', 'int_value')} AS sid,
         {param_sql('page_location', 'string_value')} AS page_location,
         {param_sql('session_engaged', 'string_value')} AS session_engaged,
         {param_sql('engagement_time_msec', 'int_value')} AS engagement_time_msec,
         {param_sql('ga_session_number', 'int_value')} AS ga_session_number,
         CAST(make_timestamp(event_timestamp) AS DATE) AS event_date,
         user_pseudo_id || CAST({param_sql('ga_session_id', 'int_value')} AS VARCHAR) AS skey
  FROM web_events)"""


_PATH = r"(?:\w+://)?[^/]+/([^?#]*)"
_PATH_SQL = (f"(CASE WHEN regexp_matches(page_location, '{_PATH}') "
             f"THEN regexp_extract(page_location, '{_PATH}', 1) END)")
_E = _events_cte()

EVENTS_FLAT_SQL = f"""
WITH {_E}
SELECT make_timestamp(event_timestamp) AS event_time, event_date, table_suffix, event_name, user_pseudo_id,
       sid AS ga_session_id, skey AS session_key, page_location, session_engaged, engagement_time_msec,
       geo.country AS country, device.category AS device_category, traffic_source.source AS source,
       traffic_source.medium AS medium, traffic_source.name AS campaign
FROM e
"""

EVENT_PARAMS_LONG_SQL = """
SELECT event_timestamp, event_name, user_pseudo_id, table_suffix, position,
       p.key AS key, p.value.string_value AS string_value, p.value.int_value AS int_value
FROM (SELECT event_timestamp, event_name, user_pseudo_id, table_suffix,
             CAST(generate_subscripts(event_params, 1) AS INTEGER) AS position, unnest(event_params) AS p
      FROM web_events) t
"""

FUNNEL_EVENT_EXTRACT_SQL = f"""
WITH {_E}
SELECT make_timestamp(event_timestamp) AS event_timestamp, event_name, user_pseudo_id, sid AS session_id,
       geo.country AS country, device.category AS category, traffic_source.source AS source,
       traffic_source.medium AS medium, traffic_source.name AS campaign
FROM e
WHERE starts_with(table_suffix, '2021')
  AND event_name IN ('session_start', 'view_item', 'add_to_cart', 'begin_checkout',
                     'add_shipping_info', 'add_payment_info', 'purchase')
"""

PAGE_PATH_OF_URLS_SQL = f"""
WITH {_E}
SELECT page_location, {_PATH_SQL} AS page_path, CAST(COUNT(*) AS BIGINT) AS events
FROM e WHERE page_location IS NOT NULL GROUP BY page_location
"""


def _conversion_sql(keys: list[tuple[str, str]], count_name: str) -> str:
    sel = ", ".join(f"{expr} AS {name}" for expr, name in keys)
    names = ", ".join(name for _, name in keys)
    return f"""
WITH {_E}, c AS (
  SELECT event_date, {sel}, event_name, skey FROM e
  WHERE event_name IN ('session_start', 'add_to_cart', 'begin_checkout', 'purchase')
), g AS (
  SELECT event_date, {names}, CAST(COUNT(DISTINCT skey) AS BIGINT) AS n,
         COUNT(DISTINCT skey) FILTER (WHERE event_name = 'add_to_cart') AS cart,
         COUNT(DISTINCT skey) FILTER (WHERE event_name = 'begin_checkout') AS checkout,
         COUNT(DISTINCT skey) FILTER (WHERE event_name = 'purchase') AS purchase
  FROM c GROUP BY event_date, {names}
)
SELECT event_date, {names}, n AS {count_name},
       CASE WHEN n > 0 THEN CAST(cart AS DOUBLE) / n END AS visit_to_cart,
       CASE WHEN n > 0 THEN CAST(checkout AS DOUBLE) / n END AS visit_to_checkout,
       CASE WHEN n > 0 THEN CAST(purchase AS DOUBLE) / n END AS visit_to_purchase
FROM g"""


# Every day and channel, uncapped; the daily report keeps the newest 1000 rows.
CHANNEL_CONVERSION_ALL_DAYS_SQL = _conversion_sql(
    [("traffic_source.source", "source"), ("traffic_source.medium", "medium"),
     ("traffic_source.name", "campaign")], "user_sessions_count")

CHANNEL_CONVERSION_DAILY_SQL = CHANNEL_CONVERSION_ALL_DAYS_SQL + """
ORDER BY event_date DESC, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
LIMIT 1000
"""

FUNNEL_BY_DEVICE_SQL = _conversion_sql([("device.category", "device_category")], "sessions")
FUNNEL_BY_COUNTRY_SQL = _conversion_sql([("geo.country", "country")], "sessions")

DAILY_FUNNEL_STEPS_SQL = f"""
WITH {_E},
steps(step_order, step) AS (VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'),
  (4, 'begin_checkout'), (5, 'add_shipping_info'), (6, 'add_payment_info'), (7, 'purchase')),
days AS (SELECT DISTINCT event_date FROM e),
counts AS (SELECT event_date, event_name, COUNT(DISTINCT skey) AS n FROM e GROUP BY 1, 2),
grid AS (
  SELECT d.event_date, CAST(s.step_order AS INTEGER) AS step_order, s.step,
         CAST(COALESCE(c.n, 0) AS BIGINT) AS sessions
  FROM days d CROSS JOIN steps s
  LEFT JOIN counts c ON c.event_date = d.event_date AND c.event_name = s.step
)
SELECT event_date, step_order, step, sessions,
       CASE WHEN MAX(CASE WHEN step = 'session_start' THEN sessions END) OVER (PARTITION BY event_date) > 0
            THEN CAST(sessions AS DOUBLE) / MAX(CASE WHEN step = 'session_start' THEN sessions END) OVER (PARTITION BY event_date)
       END AS share_of_starts
FROM grid
"""

LANDING_SESSIONS_SQL = f"""
WITH {_E}
SELECT table_suffix, skey AS session_key, page_location, {_PATH_SQL} AS page_path
FROM e WHERE table_suffix BETWEEN '20200101' AND '20201231' AND event_name = 'session_start'
"""


# Landing counts as a CTE chain; {extra} adds key columns of the start event,
# {names} lists them, {where} filters the landing rows, {shards} the suffixes.
LANDING_COUNTS_SQL = f"""{_E},
s0 AS (SELECT skey, {_PATH_SQL} AS page_path{{extra}} FROM e
       WHERE {{shards}} AND event_name = 'session_start'),
s AS (SELECT * FROM s0 WHERE {{where}}),
p AS (SELECT skey FROM e WHERE {{shards}} AND event_name = 'purchase')
SELECT page_path{{names}}, CAST(COUNT(DISTINCT s.skey) AS BIGINT) AS sessions_count,
       CAST(COUNT(DISTINCT p.skey) AS BIGINT) AS purchase_count,
       CASE WHEN COUNT(DISTINCT s.skey) > 0
            THEN CAST(COUNT(DISTINCT p.skey) AS DOUBLE) / COUNT(DISTINCT s.skey) END AS cr_to_purchase
FROM s LEFT JOIN p ON s.skey = p.skey
GROUP BY page_path{{names}}"""


def _landing_sql(extra: list[tuple[str, str]]) -> str:
    sel = "".join(f", {expr} AS {name}" for expr, name in extra)
    names = "".join(f", {name}" for _, name in extra)
    return "WITH " + LANDING_COUNTS_SQL.format(
        extra=sel, names=names, where="TRUE",
        shards="table_suffix BETWEEN '20200101' AND '20201231'")


LANDING_PAGE_CONVERSION_SQL = _landing_sql([]) + """
ORDER BY sessions_count DESC, page_path ASC NULLS LAST
LIMIT 10
"""

LANDING_PAGE_CONVERSION_BY_CHANNEL_SQL = _landing_sql(
    [("traffic_source.source", "source"), ("traffic_source.medium", "medium")])

PAGE_PATH_POPULARITY_SQL = f"""
WITH {_E}
SELECT event_date, {_PATH_SQL} AS page_path, CAST(COUNT(*) AS BIGINT) AS views,
       CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) AS devices,
       CAST(COUNT(DISTINCT skey) AS BIGINT) AS sessions
FROM e WHERE event_name = 'page_view' GROUP BY 1, 2
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {_E},
v AS (SELECT DISTINCT user_pseudo_id, sid, event_timestamp, {_PATH_SQL} AS page_path FROM e
      WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND sid IS NOT NULL),
n AS (SELECT *, row_number() OVER s AS place, count(*) OVER (PARTITION BY user_pseudo_id, sid) AS places,
             lead(page_path) OVER s AS next_path FROM v
      WINDOW s AS (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, page_path NULLS LAST)),
t AS (SELECT 'entry' AS kind, NULL AS from_path, page_path AS to_path FROM n WHERE place = 1
      UNION ALL SELECT 'move', page_path, next_path FROM n WHERE place < places
      UNION ALL SELECT 'exit', page_path, NULL FROM n WHERE place = places),
c AS (SELECT kind, from_path, to_path, count(*) AS transitions FROM t GROUP BY ALL)
SELECT kind, from_path, to_path, transitions,
       transitions / sum(transitions) OVER (PARTITION BY kind = 'entry', from_path) AS share
FROM c
"""

_SESSIONS_SQL = f"""
{_E},
ss AS (
  SELECT user_pseudo_id, sid AS ga_session_id, CAST(COUNT(*) AS BIGINT) AS events,
         CAST(COUNT(*) FILTER (WHERE session_engaged = '1') AS BIGINT) AS is_engaged_count,
         CAST(SUM(COALESCE(engagement_time_msec, 0)) AS BIGINT) AS activity_time_msec,
         CAST(MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS purchased,
         MIN(event_timestamp) AS first_ts, MAX(event_timestamp) AS last_ts,
         MIN(event_timestamp) FILTER (WHERE event_name = 'purchase') AS first_purchase_ts,
         MIN(ga_session_number) AS min_session_number,
         first(page_location ORDER BY event_timestamp, page_location NULLS LAST)
           FILTER (WHERE event_name = 'session_start') AS landing_page,
         first(traffic_source.source ORDER BY event_timestamp, traffic_source.source NULLS LAST,
               traffic_source.medium NULLS LAST) AS first_source,
         first(traffic_source.medium ORDER BY event_timestamp, traffic_source.source NULLS LAST,
               traffic_source.medium NULLS LAST) AS first_medium
  FROM e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
  GROUP BY user_pseudo_id, sid
)"""

SESSION_SUMMARY_SQL = f"""
WITH {_SESSIONS_SQL}
SELECT user_pseudo_id, ga_session_id, events, is_engaged_count, activity_time_msec, purchased,
       make_timestamp(first_ts) AS first_event, make_timestamp(last_ts) AS last_event, landing_page
FROM ss
"""


def _corr_sql(x: str) -> str:
    c = f"corr(CAST({x} AS DOUBLE), CAST(purchased AS DOUBLE))"
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"


ENGAGEMENT_PURCHASE_CORRELATION_SQL = f"""
WITH {_SESSIONS_SQL}
SELECT {_corr_sql('is_engaged_count')} AS correlation_engagement_purchase,
       {_corr_sql('activity_time_msec')} AS correlation_activity_time_purchase
FROM ss
"""

ENGAGEMENT_CORRELATION_BY_CHANNEL_SQL = f"""
WITH {_SESSIONS_SQL}
SELECT first_source AS source, first_medium AS medium, CAST(COUNT(*) AS BIGINT) AS sessions,
       {_corr_sql('is_engaged_count')} AS correlation_engagement_purchase,
       {_corr_sql('activity_time_msec')} AS correlation_activity_time_purchase
FROM ss GROUP BY 1, 2
"""

SESSION_DURATION_DAILY_SQL = f"""
WITH {_SESSIONS_SQL}
SELECT CAST(make_timestamp(first_ts) AS DATE) AS start_date, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE events = 1) AS BIGINT) AS single_event_sessions,
       AVG(CAST(last_ts - first_ts AS DOUBLE) / 1000000.0) AS avg_duration_sec,
       MAX(CAST(last_ts - first_ts AS DOUBLE) / 1000000.0) AS max_duration_sec
FROM ss GROUP BY 1
"""

TIME_TO_PURCHASE_SQL = f"""
WITH {_SESSIONS_SQL}
SELECT ss.user_pseudo_id, ss.ga_session_id, make_timestamp(first_ts) AS first_event,
       make_timestamp(first_purchase_ts) AS first_purchase,
       CAST(first_purchase_ts - first_ts AS DOUBLE) / 1000000.0 AS seconds_to_purchase,
       CAST((SELECT COUNT(*) FROM e WHERE e.user_pseudo_id = ss.user_pseudo_id AND e.sid = ss.ga_session_id
             AND e.event_timestamp < ss.first_purchase_ts) AS BIGINT) AS events_before
FROM ss WHERE purchased = 1
"""

NEW_VS_RETURNING_SESSIONS_SQL = f"""
WITH {_SESSIONS_SQL}
SELECT CAST(make_timestamp(first_ts) AS DATE) AS start_date,
       CASE WHEN min_session_number IS NULL THEN 'unknown' WHEN min_session_number = 1 THEN 'new'
            WHEN min_session_number > 1 THEN 'returning' END AS visitor_type,
       CAST(COUNT(*) AS BIGINT) AS sessions, CAST(SUM(purchased) AS BIGINT) AS purchasing_sessions,
       CAST(SUM(purchased) AS DOUBLE) / COUNT(*) AS purchase_rate
FROM ss GROUP BY 1, 2
"""

SESSION_KEY_COLLISIONS_SQL = f"""
WITH {_E}
SELECT skey AS session_key, CAST(COUNT(DISTINCT (user_pseudo_id, sid)) AS BIGINT) AS pairs,
       CAST(COUNT(*) AS BIGINT) AS events
FROM e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
GROUP BY skey HAVING COUNT(DISTINCT (user_pseudo_id, sid)) >= 2
"""

DAILY_ACTIVE_DEVICES_SQL = f"""
WITH {_E},
daily AS (SELECT event_date, CAST(COUNT(*) AS BIGINT) AS events,
                 CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) AS devices,
                 CAST(COUNT(DISTINCT skey) AS BIGINT) AS sessions FROM e GROUP BY 1),
dd AS (SELECT DISTINCT user_pseudo_id, event_date FROM e WHERE user_pseudo_id IS NOT NULL)
SELECT d.event_date, d.events, d.devices, d.sessions,
       CAST((SELECT COUNT(DISTINCT user_pseudo_id) FROM dd
             WHERE dd.event_date BETWEEN d.event_date - INTERVAL 6 DAY AND d.event_date) AS BIGINT) AS devices_7d
FROM daily d
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS event_hour, event_name,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) AS devices
FROM web_events GROUP BY 1, 2
"""

LATE_EVENT_ARRIVALS_SQL = """
SELECT table_suffix, CAST(strptime(table_suffix, '%Y%m%d') AS DATE) AS shard_date,
       CAST(make_timestamp(event_timestamp) AS DATE) AS event_date,
       CAST(datediff('day', CAST(make_timestamp(event_timestamp) AS DATE),
                     CAST(strptime(table_suffix, '%Y%m%d') AS DATE)) AS INTEGER) AS days_late,
       CAST(COUNT(*) AS BIGINT) AS events
FROM web_events GROUP BY 1, 2, 3, 4
"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH c AS (SELECT table_suffix, COUNT(*) AS c FROM web_events
           GROUP BY event_timestamp, event_name, user_pseudo_id, event_params, geo, device,
                    traffic_source, table_suffix)
SELECT table_suffix, CAST(SUM(c) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(c) AS BIGINT) AS max_copies
FROM c GROUP BY table_suffix
"""

EVENT_PARAM_INVENTORY_SQL = """
WITH ent AS (
  SELECT rid, p.key AS key, p.value.string_value AS sv, p.value.int_value AS iv
  FROM (SELECT row_number() OVER () AS rid, unnest(event_params) AS p FROM web_events) t
), per_event AS (
  SELECT rid, key, COUNT(*) AS n FROM ent GROUP BY rid, key
), k AS (
  SELECT key, CAST(COUNT(*) AS BIGINT) AS entries,
         CAST(COUNT(sv) AS BIGINT) AS string_slot, CAST(COUNT(iv) AS BIGINT) AS int_slot,
         CAST(COUNT(*) FILTER (WHERE sv IS NULL AND iv IS NULL) AS BIGINT) AS both_null
  FROM ent GROUP BY key
), r AS (
  SELECT key, CAST(COUNT(*) AS BIGINT) AS events_with_key,
         CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS events_with_repeat
  FROM per_event GROUP BY key
)
SELECT k.key, k.entries, r.events_with_key, k.string_slot, k.int_slot, k.both_null, r.events_with_repeat,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM web_events WHERE len(event_params) = 0) AS empty_param_events
FROM k JOIN r ON k.key IS NOT DISTINCT FROM r.key
"""

NEW_DEVICES_BY_CHANNEL_SQL = """
WITH f AS (SELECT DISTINCT CAST(make_timestamp(event_timestamp) AS DATE) AS first_visit_date,
                  traffic_source.source AS source, traffic_source.medium AS medium, user_pseudo_id
           FROM web_events WHERE event_name = 'first_visit' AND user_pseudo_id IS NOT NULL),
p AS (SELECT DISTINCT user_pseudo_id FROM web_events
      WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL)
SELECT first_visit_date, source, medium, CAST(COUNT(*) AS BIGINT) AS new_devices,
       CAST(COUNT(p.user_pseudo_id) AS BIGINT) AS purchasing_devices,
       CAST(COUNT(p.user_pseudo_id) AS DOUBLE) / COUNT(*) AS purchase_rate
FROM f LEFT JOIN p ON f.user_pseudo_id = p.user_pseudo_id
GROUP BY 1, 2, 3
"""
