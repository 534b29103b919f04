"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import shared_work_dir

EDGES_PER_TASK = 100_000
#: Most keys that are sent to all tasks.
SHARED_KEYS = 1_000_000


def kept(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written to the shared checkpoint folder, so that lost executors cost nothing."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(root) if root else shared_work_dir(df.sparkSession, "checkpoint")
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written as a table to the shared folder.

    Safe from lost executors like ``kept``, but compressed and read back in tasks
    of even size, which suits large results and very small ones.
    """
    folder = shared_work_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def rows_of(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` whose column ``name``, a number, is among the different ``keys``.

    A few keys go to all tasks, so that long rows need not be shuffled to find
    them. More than SHARED_KEYS are joined as Spark sees fit.
    """
    keys = kept(keys)
    return df.join(F.broadcast(keys) if keys.count() <= SHARED_KEYS else keys, name, "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node, component: the least node that can be reached over the edges (columns a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least one, then its smaller neighbours. Both keep the
    components and shrink their depth, to a star around the least node, in
    logarithmically many rounds. Nodes that only have an edge to themselves or
    none at all are left out; edges with a null end are ignored.
    """

    def turned(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = kept(turned(edges.dropna(subset=["a", "b"])))
    before = state(edges)
    while before[0]:
        # a graph that has become small needs few tasks, and so few shuffle files
        edges = edges.coalesce(1 + before[0] // EDGES_PER_TASK)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = kept(turned(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(least.select("a", F.col("least").alias("b")))))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
