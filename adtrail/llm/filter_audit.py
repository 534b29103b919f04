"""How the filters of a corpus interact, for every order they could be applied in.

Each document passes or fails each filter by itself, so all that an order does
follows from how many documents have each combination of failures. These
numbers form a table with one axis of length two for each filter. A step of an
order is a contraction of that table: along each axis it takes those that pass
(filters before it), those that fail (the filter itself) or all (filters after
it). The documents are read once, however many orders there are.

Null texts count as empty, and null labels as neither good nor toxic. Texts are
compared by their SHA-256. Of equal texts the one with the least id passes, as do
rows that repeat it with the same id; null ids count as greater than all others.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.expressions import bound

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "[#$%&*|]"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails by too few words, too many repeated words, too many capitals, or a symbol."""
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    sizes = bound(words, lambda found: F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("different")))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return [sizes["all"] < MIN_WORDS, 100 * sizes["different"] < MIN_DISTINCT_PERCENT * sizes["all"],
            100 * capitals > MAX_CAPITALS_PERCENT * F.length(text), text.rlike(SYMBOLS)]


def failure_counts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Columns part, cell, n, good, toxic: the documents with each combination of failures.

    ``cell`` has a bit for each failure, the first filter's highest. ``labels`` has the columns doc_id, quality, toxic.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    bits = sum((F.when(fails, 1 << (len(FILTERS) - 1 - at)).otherwise(0) for at, fails in enumerate(text_failures(F.col("content")))), F.lit(0))
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), content.alias("content")).select(
        "id", "part", F.unhex(F.sha2("content", 256)).alias("digest"), bits.alias("cell"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = rows.join(marks, "id", "left").select("id", "part", "digest", "cell", *[F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")])
    # equal texts become a row for each part and label before they meet, so a text with very many copies is no burden
    kind = ["digest", "part", "cell", "good", "toxic"]
    copies = marked.groupBy("id", *kind).agg(F.count("*").alias("copies"))
    found = copies.groupBy(*kind).agg(F.sum("copies").alias("n"), F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "copies")).alias("first"))
    place = F.struct("first.no_id", "first.id")
    first = F.min(place).over(Window.partitionBy("digest"))
    passes = F.when(first.eqNullSafe(place), F.col("first.copies")).otherwise(0)
    split = found.select("part", "cell", "good", "toxic", "n", passes.alias("passes")).select(
        "part", "good", "toxic", F.inline(F.array(F.struct("cell", F.col("passes").alias("n")), F.struct((F.col("cell") + 1).alias("cell"), (F.col("n") - F.col("passes")).alias("n")))))
    return split.groupBy("part", "cell").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in ("good", "toxic")])


def audit_steps(counts: np.ndarray) -> list[tuple]:
    """filter_order, step and the MEASURES of every step of every order, from a table of 2 x 2 x 2 x 2 x 2 x (all, good, toxic)."""
    size = len(FILTERS)
    passing, failing, both = (1, 0), (0, 1), (1, 1)
    orders = list(permutations(range(size)))
    steps = [(order, step) for order in orders for step in range(size)]

    def count(taken: list[list[tuple]]) -> np.ndarray:
        """The documents taken in each step: a choice along each axis for each step."""
        choice = np.array(taken, np.int64)
        return np.einsum("abcdek,sa,sb,sc,sd,se->sk", counts, *(choice[:, axis] for axis in range(size)), optimize=True)

    kept = count([[passing if order.index(axis) <= step else both for axis in range(size)] for order, step in steps])
    removed = count([[failing if axis == order[step] else passing if order.index(axis) < step else both for axis in range(size)] for order, step in steps])
    fails = count([[failing if axis == own else both for axis in range(size)] for own in range(size)])
    alone = count([[failing if axis == own else passing for axis in range(size)] for own in range(size)])
    own = np.array([order[step] for order, step in steps])
    shapley = np.bincount(own, removed[:, 0], size).astype(np.int64)
    columns = kept[:, 0], removed[:, 0], fails[own, 0] - removed[:, 0], alone[own, 0], removed[:, 1], removed[:, 2], shapley[own]
    return [("".join(FILTERS[i] for i in order), step + 1, *map(int, values)) for (order, step), *values in zip(steps, *columns)]


def filter_interactions(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Columns part, filter_order, step and the MEASURES: a row for each step of each order in each part.

    - ``kept``: left after this step; ``removed``: taken out by it
    - ``redundant``: failing its filter, but removed before; ``unique_fails``: failing no other filter
    - ``good_lost``, ``toxic_lost``: removed here and labelled so
    - ``shapley``: what its filter removes, summed over all orders

    Without documents there are no parts and no rows.
    """

    def audit(table: pa.Table) -> pa.Table:
        counts = np.zeros((1 << len(FILTERS), 3), np.int64)
        counts[table["cell"].to_numpy()] = np.column_stack([table[name].to_numpy() for name in ("n", "good", "toxic")])
        columns = list(zip(*audit_steps(counts.reshape(*[2] * len(FILTERS), 3))))
        return pa.table([pa.array([table["part"][0].as_py()] * len(columns[0]), pa.string()), pa.array(columns[0]), pa.array(columns[1], pa.int32()),
                         *(pa.array(column, pa.int64()) for column in columns[2:])], ["part", "filter_order", "step", *MEASURES])

    return failure_counts(docs, labels, doc_id, text, part).groupBy("part").applyInArrow(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in MEASURES))
