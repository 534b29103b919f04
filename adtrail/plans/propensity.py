"""Purchase propensity: learn from earlier sessions, score later ones.

Features are per-session aggregates (engaged events, engagement time,
non-purchase event count) plus the device, traffic source and medium and
the landing path of the session's first event. A Spark ML pipeline
(feature hashing, logistic regression) is fitted on sessions
that start before the cut-off and applied to sessions from the cut-off on.
Training and scoring are distributed; the fitted model is saved. Categories are
hashed to a vector of fixed width, so no list of them is kept, however many
landing pages a site has.

Sessions are put together from numbers alone, which Spark aggregates without
sorting the events. The categories of an event are one number there, and a
table of the different ones gives their names back.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.urls import page_path
from adtrail.plans.event_reports import SID, session_features, session_rows
from adtrail.session import shared_work_dir

CATEGORICAL = ("device_category", "source", "medium", "first_path")
NUMERIC = ("engaged_events", "activity_time_log", "other_events")
#: Numbers that categories are hashed to: with a time before it, each fits a decimal of 38 digits.
CATEGORY_IDS = 10 ** 18
DEFAULT_CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def event_categories() -> dict[str, Column]:
    """The categories of a row of ``session_rows``."""
    # Category names must be non-empty; the home page's empty path shows as '/'.
    path = page_path("page_location")
    path = F.when(path == F.lit(""), F.lit("/")).otherwise(path)
    values = (F.col("device.category"), F.col("traffic_source.source"), F.col("traffic_source.medium"), path)
    return {name: F.coalesce(value, F.lit("(missing)")).alias(name) for name, value in zip(CATEGORICAL, values)}


def propensity_features(events: DataFrame) -> DataFrame:
    """Per-session model inputs and the purchase label.

    Of several events at the time of a session's first one, that with the
    least category number counts.
    """
    categories = event_categories()
    ids = F.lit(Decimal(CATEGORY_IDS))
    category_id = F.pmod(F.xxhash64(*categories.values()), F.lit(CATEGORY_IDS))
    first = F.min(F.col("event_timestamp").cast("decimal(19,0)") * ids + category_id)
    s = session_features(events, {"first": first}).withColumn("category_id", F.pmod("first", ids).cast("long"))
    names = session_rows(events).groupBy(category_id.alias("category_id"), *categories.values()).agg(F.count("*").alias("n"))
    # should two share a number, the more frequent one has it
    names = names.groupBy("category_id").agg(F.max(F.struct("n", *CATEGORICAL)).alias("names"))
    return s.join(names, "category_id").select(
        "user_pseudo_id", SID, "first_ts",
        F.col("is_engaged_count").cast("double").alias("engaged_events"),
        F.log1p(F.col("activity_time_msec").cast("double")).alias("activity_time_log"),
        (F.col("events") - F.col("purchase_events")).cast("double").alias("other_events"),
        *[f"names.{name}" for name in CATEGORICAL], F.col("purchased").cast("double").alias("label"))


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50, width: int = 1 << 13) -> Pipeline:
    """``width`` is the number of places that categories are hashed to."""
    hasher = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="categories", numFeatures=width)
    assembler = VectorAssembler(inputCols=[*NUMERIC, "categories"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter, standardization=True)
    return Pipeline(stages=[hasher, assembler, lr])


def _cutoff_micros(cutoff: dt.datetime) -> int:
    return int(cutoff.timestamp() * 1_000_000)


def fit_propensity(features: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                   model_path: str | None = None) -> PipelineModel:
    """Fit on sessions whose first event is before ``cutoff``; save when a path is given."""
    train = features.where(F.col("first_ts") < _cutoff_micros(cutoff))
    model = propensity_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_sessions(model: PipelineModel, features: DataFrame,
                   cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Purchase probability of every session whose first event is on or after ``cutoff``."""
    later = features.where(F.col("first_ts") >= _cutoff_micros(cutoff))
    scored = model.transform(later)
    return scored.select("user_pseudo_id", SID,
                         vector_to_array("probability")[1].alias("purchase_probability"))


def session_purchase_propensity(events: DataFrame, model_path: str | None = None,
                                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    # fitting reads the features several times, so they are written once
    folder = shared_work_dir(events.sparkSession, "propensity-features")
    propensity_features(events).write.parquet(folder)
    features = events.sparkSession.read.parquet(folder)
    model = fit_propensity(features, cutoff, model_path)
    return score_sessions(model, features, cutoff)
