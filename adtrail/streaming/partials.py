"""Tables kept current by a stream, built from the partial results of its batches.

Each micro-batch is reduced to partial results that can be merged in any order
(sums, minima, flags). Those of the days it touched are merged with what is
stored of these days, and the result table gets these days anew. The result
table is never read to update it: whatever a stop leaves behind there, the
replayed batch puts right.

A day is stored at most twice: as of the last batch that touched it, and as of
the one before. A batch replaces the older version, so if it is stopped and
replayed, the version it started from is still there.

No rows are dropped for being late, and Spark holds no state between batches. A
day costs as much to store and to merge as it has groups, however many batches
have touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.plans.loads import read_optional


def merge_batch(parts: DataFrame, batch_id: int, folder: str, target: str, day: str,
                combine: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a batch's partial results into those under ``folder`` and bring ``target`` up to date.

    ``day`` is the column that both are partitioned by. ``combine`` merges
    partial results to fewer ones with the same columns, and ``finish`` turns them into
    result rows that still have the day.
    """
    spark, folder = parts.sparkSession, folder.rstrip("/")
    parts.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{folder}/incoming")
    incoming = spark.read.schema(parts.schema).parquet(f"{folder}/incoming")
    # one value for each day that the batch touched: as a literal list it prunes the other days
    days = [r[0] for r in incoming.select(day).distinct().collect()]
    if not days:
        return
    touched = F.col(day).isin([d for d in days if d is not None])
    if None in days:
        touched = F.col(day).isNull() | F.coalesce(touched, F.lit(False))

    version = incoming.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("side", F.lit(0)).schema
    stored = read_optional(spark, f"{folder}/merged", version).where(touched)
    # versions of this batch or later ones come from a run that was stopped
    latest = stored.where(F.col("batch") < batch_id).groupBy(F.col(day).alias("of_day")).agg(F.max(F.struct("batch", "side"))["side"].alias("valid"))
    of_day = F.col(day).eqNullSafe(F.col("of_day"))
    current = stored.join(latest, of_day & (F.col("side") == F.col("valid"))).select(*parts.columns)
    merged = combine(current.unionByName(incoming)).join(latest, of_day, "left").select(
        *parts.columns, F.lit(batch_id).cast("long").alias("batch"), (1 - F.coalesce("valid", F.lit(1))).alias("side"))
    (merged.hint("rebalance", F.col(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day, "side").parquet(f"{folder}/merged"))
    now = spark.read.schema(version).parquet(f"{folder}/merged").where(touched & (F.col("batch") == batch_id)).select(*parts.columns)
    (finish(now).hint("rebalance", F.col(day)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(target))
