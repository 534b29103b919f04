"""Aggregation operators.

Distinct counts over sessions are computed in two hash aggregations:
first one row per (group, session) carrying step flags, then plain counts
per group. This avoids Spark's Expand of each row once per distinct
aggregate, and both stages aggregate partially before their shuffle, so a
hot group or a hot session is combined map-side instead of landing in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def session_step_counts(df: DataFrame, keys: Sequence[str], session: str,
                        steps: Mapping[str, Column], total: str = "sessions") -> DataFrame:
    """Distinct non-NULL sessions per group, overall and per step predicate.

    ``steps`` maps an output name to a predicate over the input rows; the
    step count is the number of distinct sessions of the group with at least
    one row matching it. Groups whose sessions are all NULL are kept with
    counts of 0.
    """
    flags = [F.max(F.when(pred, F.lit(1)).otherwise(F.lit(0))).alias(f"__{name}")
             for name, pred in steps.items()]
    per_session = df.groupBy(*keys, session).agg(*flags)
    has = F.col(session).isNotNull()
    counts = [F.count(F.when(has, F.col(session))).alias(total)]
    counts += [F.count(F.when(has & (F.col(f"__{name}") == 1), F.lit(1))).alias(name)
               for name in steps]
    return per_session.groupBy(*keys).agg(*counts)


def count_if(pred: Column) -> Column:
    """Rows where the predicate is true; NULL counts as false."""
    return F.count(F.when(pred, F.lit(1)))


def any_flag(pred: Column) -> Column:
    """1 if any row of the group matches the predicate, else 0."""
    return F.max(F.when(pred, F.lit(1)).otherwise(F.lit(0))).cast("int")
