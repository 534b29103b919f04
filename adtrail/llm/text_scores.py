"""Score texts by the byte model, beside a baseline from word counts.

The baseline gives each word, and the end of the text, its add-one smoothed
frequency in the training texts. Frequent words are looked up in a table of
fixed size that all tasks share; the rest are joined with their counts, so the
number of different words is not bounded. The byte model does the same with runs
of bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import kept
from adtrail.llm.partial_matching import Trie, frequent_scores, learn_bytes, rare_scores, slices

#: Stands for the end of a text among its words; no word is empty.
END = b""
SHARED_WORDS = 200_000


def words(text: str) -> list[bytes]:
    """Words between white space with A to Z in lower case, then the end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Columns word (binary), count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(words(value.as_py() or ""))
                if len(found) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "count"])
                    found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "count"])

    return texts.select(text).mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text",
                max_entries: int = 1_200_000) -> DataFrame:
    """Columns doc_id, n_tokens, n_known, train_tokens, base_score, score for each row of ``docs``.

    Both scores are log10 probabilities of the text, learnt from ``training``.
    A null text counts as empty. Rows with equal or null ids are scored apart.
    """
    spark = docs.sparkSession
    model = learn_bytes(training, text, max_entries)
    frequent, buckets = model.frequent, model.buckets
    counts = kept(word_counts(training, text))
    total, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(SHARED_WORDS).toArrow()
    shared = spark.sparkContext.broadcast(dict(zip(top["word"].to_pylist(), np.log10(top["count"].to_numpy() + 1.0).tolist())))

    runs_type = pa.list_(pa.struct([("bucket", pa.int32()), ("grams", pa.binary()), ("texts", pa.binary())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        weight, runs = shared.value, Trie(*frequent.value)
        for batch in batches:
            ids, texts = batch.column(0), (value.as_py() or "" for value in batch.column(1))
            done = 0
            for some in slices(texts):
                n_tokens, n_known, base, rare = [], [], [], []
                for value in some:
                    found = words(value)
                    weights = [weight[w] for w in found if w in weight]
                    n_tokens.append(len(found))
                    n_known.append(len(weights))
                    base.append(sum(weights))
                    rare.append([w for w in found if w not in weight] if len(weights) < len(found) else [])
                scores, others = frequent_scores(some, runs, buckets)
                # the first row of a slice has the other runs of all its texts
                asked = [[dict(zip(("bucket", "grams", "texts"), found)) for found in others], *[[]] * (len(some) - 1)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(some))), ids[done:done + len(some)], pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                    pa.array(base, pa.float64()), pa.array(scores), pa.array(rare, pa.list_(pa.binary())), pa.array(asked, runs_type)],
                    ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare", "asked"])
                row += len(some)
                done += len(some)

    scored = kept(docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<binary>, "
        "asked array<struct<bucket:int,grams:binary,texts:binary>>"))
    others = rare_scores(scored.select("row", F.inline("asked")), model).withColumnRenamed("score", "others")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("weight")))
    norm = F.log10(F.lit(float(total + different + 1)))
    return scored.drop("rare", "asked").join(rare, "row", "left").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("weight", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce("others", F.lit(0.0))).alias("score"))
