"""Scores by rank over a whole table, without sorting it in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values are dealt out between so many approximate quantiles to be ranked.
SLICES = 200


def with_rank_scores(df: DataFrame, scores: dict[str, str], parts: int = 5) -> DataFrame:
    """Add a score from 1 to ``parts`` for each whole-number column: ``scores`` maps columns to the names of their scores.

    A score is 1 + floor(parts * lower / rows), where ``lower`` counts the rows
    with a lower value. Values must not be NULL.

    Only the values at which a score begins are needed. They are exact: the
    approximate quantiles merely deal the different values out, so that each
    slice is counted up on its own.
    """
    names = list(scores)
    cuts = F.array(*[F.lit(at / SLICES) for at in range(1, SLICES)])
    slices = df.agg(*[F.percentile_approx(name, cuts, 10 * SLICES).alias(f"cuts_{name}") for name in names]).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.array_distinct(f"cuts_{name}").alias("cuts")) for name in names])))
    values = df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).cast("bigint").alias("value")) for name in names]))).groupBy(
        "name", "value").agg(F.count("*").alias("n"))
    dealt = values.join(F.broadcast(slices), "name").select("name", "value", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("slice"))
    up_to = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    before = dealt.groupBy("name", "slice").agg(F.sum("n").alias("own")).select(
        "name", "slice", (F.sum("own").over(up_to) - F.col("own")).alias("before"), F.sum("own").over(Window.partitionBy("name")).alias("rows"))
    within = Window.partitionBy("name", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    counted = dealt.withColumn("within", F.sum("n").over(within)).join(F.broadcast(before), ["name", "slice"])
    reached = (F.col("before") + F.col("within")) * parts
    # a higher value than this has at least at / parts of all rows below it
    ends = counted.groupBy().agg(*[
        F.min(F.when((F.col("name") == name) & (reached >= at * F.col("rows")), F.col("value"))).alias(f"end_{name}_{at}") for name in names for at in range(1, parts)])

    def score(name: str) -> Column:
        return reduce(Column.__add__, [F.when(F.col(name) > F.col(f"end_{name}_{at}"), 1).otherwise(0) for at in range(1, parts)], F.lit(1))

    return df.crossJoin(F.broadcast(ends)).select(*df.columns, *[score(name).cast("int").alias(new) for name, new in scores.items()])
