"""Benchmark decontamination by winnowing.

Texts are compared as sequences of words. An item's windows are its runs of
``WINDOW`` words; a shorter item is one window. Each run of ``GRAM`` words is
hashed, and of every ``WINDOW - GRAM + 1`` neighbouring hashes the least is
kept as a fingerprint. Two texts that share a window have the same hashes
there, and so share a fingerprint: every shared span is found, at a fraction of
the hashes. Items shorter than a window are hashed whole, as are the document's
runs of that length.

Documents that share a fingerprint with an item are then extended to exact
windows: the words around the hit are compared one by one. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import kept
from adtrail.llm.expressions import bound, runs

#: What stands between words, once A to Z are in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of letters and digits, with A to Z in lower case; an empty array for null."""
    found = F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN), lambda word: word != "")
    return F.coalesce(found, F.array().cast("array<string>"))


def run_hashes(words: Column, length: int) -> Column:
    """Hash of each run of so many words."""
    return runs(words, length, lambda _, *run: F.xxhash64(*run), "bigint")


def winnowed(hashes: Column) -> Column:
    """The least of every few neighbouring hashes, each once."""
    return F.array_distinct(runs(hashes, WINDOW - GRAM + 1, lambda _, *near: F.least(*near), "bigint"))


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Columns item_id, length, words: the distinct windows of each item."""
    def cut(words: Column) -> Column:
        whole = runs(words, WINDOW, lambda _, *run: F.array(*run), "array<string>")
        return F.when(F.size(words) >= WINDOW, whole).when(F.size(words) > 0, F.array(words))

    windows = benchmark.select(F.col(item_id).alias("item_id"), F.explode(bound(words_of(F.col(text)), cut)).alias("words"))
    return windows.select("item_id", F.size("words").alias("length"), "words").distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Columns doc_id, text_hash, n_hit, item_ids: the documents that hold a window of any item.

    ``n_hit`` counts the words inside windows. ``text_hash`` is the MD5 of the
    text: with the id it finds the row again, so null or repeated ids are no
    trouble; equal rows are one. Items without words have no windows. Items
    with a null id count as hits but are not listed.
    """
    windows = kept(item_windows(benchmark, item_id, item_text))
    short = sorted(r["length"] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    prints = windows.where(F.col("length") == WINDOW).select(F.explode(bound(run_hashes(F.col("words"), GRAM), winnowed)).alias("print"))
    for length in short:
        prints = prints.unionByName(windows.where(F.col("length") == length).select(F.explode(run_hashes(F.col("words"), length)).alias("print")))
    prints = prints.distinct()

    hashes = bound(words_of(F.col(text)), lambda words: F.array_distinct(F.concat(
        bound(run_hashes(words, GRAM), winnowed), *[run_hashes(words, n) for n in short])))
    suspects = docs.select(F.col(doc_id).alias("doc_id"), F.md5(F.col(text)).alias("text_hash"), F.explode(hashes).alias("print")).join(prints, "print").select("doc_id", "text_hash").distinct()

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.md5(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    same = [F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), F.col("d.text_hash") == F.col("s.text_hash")]
    suspects = texts.alias("d").join(suspects.alias("s"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    lengths = [*short, WINDOW]
    spans = bound(words_of(F.col("text")), lambda words: F.concat(*[runs(
        words, n, lambda start, *run: F.struct(start.alias("start"), F.array(*run).alias("words")), "struct<start:int,words:array<string>>") for n in lengths]))
    spans = suspects.select("doc_id", "text_hash", F.inline(spans)).join(windows, "words")
    covered = F.aggregate(F.array_sort(F.collect_set(F.struct("start", "length"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("next")), lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(done["next"], span["start"]))).alias("n"),
        F.greatest(done["next"], span["start"] + span["length"]).alias("next")), lambda done: done["n"])
    return spans.groupBy("doc_id", "text_hash").agg(covered.cast("long").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
