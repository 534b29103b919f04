"""Group spelling variants of words by a variable-length gram index.

Two words are near if one inserted, deleted or replaced character turns one into
the other. The index finds all near words without comparing each word with
every other:

- Runs of ``SHORTEST`` characters and more that occur in very many words are
  common. A word's grams are the shortest runs from each place on that aren't
  common (``LONGEST`` characters at most), without those that lie within another.
- An edit changes only so many grams of a word: those around it, and those after
  it that a longer common run could swallow. The largest number over all places
  of the word bounds how many of its grams a near word can lack.
- If that leaves at least one gram in common, near words already meet in the
  lists of the word's rarest grams, one more of them than the bound. The
  long lists of its other grams are never read. Words in which one edit can change every gram
  also meet by their rarest runs of ``SHORTEST`` characters.
- Words that meet in a list, at the place and length that one edit allows, are
  verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import kept

WORDS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as frequent as a word its form must be.
RATIO = 2
SHORTEST, LONGEST = 3, 9
#: Stand before and after each word, so that its ends have as many grams as its middle.
START, END = "<" * (SHORTEST - 1), ">" * (SHORTEST - 1)
COUNTED = 1_000_000


def counts_batch(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns word, n: the runs of letters in all texts with A to Z in lower case, if they are long and frequent enough to be judged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(WORDS.findall(value.as_py() or ""))
                if len(found) > COUNTED:
                    yield counts_batch(lower_case(found))
                    found = Counter()
        yield counts_batch(lower_case(found))

    def lower_case(found: Counter) -> Counter:
        lower: Counter = Counter()
        for word, n in found.items():
            if len(word) >= MIN_LETTERS:
                lower[word.encode().lower().decode()] += n  # of bytes, only A to Z have a lower case
        return lower

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def common_grams(words: DataFrame, least: int = 1000, most_grams: int = 100_000) -> dict[str, int]:
    """Runs that occur over ``least`` times in the different words, and how often.

    The limit rises with the words, so that there are at most ``most_grams`` of each length.
    """
    letters = words.agg(F.sum(F.length("word") + len(START))).first()[0] or 0
    limit = max(least, letters // most_grams)
    common: dict[str, int] = {}

    def of_length(length: int, shorter: dict[str, int]) -> dict[str, int]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter = Counter()
            for batch in batches:
                for word in batch.column(0).to_pylist():
                    word = START + word + END
                    # a common run only has common runs in it
                    found.update([word[at:at + length] for at in range(len(word) - length + 1) if length == SHORTEST or word[at:at + length - 1] in shorter])
            yield counts_batch(found)

        counted = words.select("word").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
        return {row["word"]: row["n"] for row in counted.where(F.col("n") > limit).collect()}

    for length in range(SHORTEST, LONGEST):
        found = of_length(length, common)
        common |= found
        if not found:
            break
    return common


def grams_of(word: str, common: dict[str, int]) -> list[tuple[int, int]]:
    """Start and end of each gram of a word, which has START and END around it."""
    found, last = [], 0
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(word) and end - start < LONGEST and word[start:end] in common:
            end += 1
        if end > last:
            found.append((start, end))
            last = end
    return found


def most_affected(word: str, grams: list[tuple[int, int]], swallowed: set[str]) -> int:
    """The most grams that one edit can change.

    Replacing a character changes no fewer than deleting it, or than inserting
    one beside it. Grams that end before it stay: what follows a run that isn't
    common makes no longer gram of it.
    """
    most = 0
    for at in range(len(START), len(word) - len(END)):
        most = max(most, sum(end > at if start <= at else end - at <= LONGEST and word[at + 1:end - 1] in swallowed for start, end in grams))
    return most


def index_keys(word: str, common: dict[str, int], swallowed: set[str]) -> list[tuple[str, int]]:
    """The grams (and their places) in whose lists a word is entered: every near word shares one of them."""
    word = START + word + END

    def rarest(spans: list[tuple[int, int]]) -> list[tuple[str, int]]:
        ordered = sorted((common.get(word[start:end], 0), word[start:end], start) for start, end in spans)
        return [(gram, start) for _, gram, start in ordered]

    grams = grams_of(word, common)
    affected = most_affected(word, grams, swallowed)
    if affected < len(grams):
        return rarest(grams)[:affected + 1]
    short = rarest([(at, at + SHORTEST) for at in range(len(word) - SHORTEST + 1)])[:SHORTEST + 1]
    return rarest(grams) + [("=" + gram, at) for gram, at in short]


def near_words(words: DataFrame) -> DataFrame:
    """Columns word, n, other, other_n: each pair of near words (columns word, n) in both directions."""
    context = words.sparkSession.sparkContext
    shared = context.broadcast(common_grams(words))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        # the last characters of a common run are a common run, or too few to be one
        swallowed = common.keys() | {gram[1:] for gram in common if len(gram) == SHORTEST}
        for batch in batches:
            keys = [list(zip(*index_keys(word, common, swallowed))) for word in batch.column(0).to_pylist()]
            letters = [sum({1 << ord(letter) % 31 for letter in word}) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(letters, pa.int32()), pa.array([k[0] for k in keys], pa.list_(pa.string())),
                                              pa.array([k[1] for k in keys], pa.list_(pa.int32()))], ["word", "n", "letters", "grams", "places"])

    entered = words.select("word", "n").mapInArrow(enter, "word string, n long, letters int, grams array<string>, places array<int>")
    keys = kept(entered).select("word", "n", "letters", F.length("word").alias("size"), F.inline(F.arrays_zip("grams", "places"))).withColumnsRenamed(
        {"grams": "gram", "places": "place"})

    def key(longer: int, later: int):
        return F.xxhash64("gram", F.col("size") + longer, F.col("place") + later)

    lists = keys.select(key(0, 0).alias("key"), "word", "n", "letters")
    # a gram before an inserted character keeps its place, one after it moves on
    asked = keys.select(F.explode(F.array(key(0, 0), key(1, 0), key(1, 1))).alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("others"))
    once = (F.length("word") > F.length("other")) | (F.col("word") > F.col("other"))
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("others"))) <= 2
    pairs = lists.join(asked, "key").where(alike & once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n").distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))))


def last_forms(forms: DataFrame) -> DataFrame:
    """Columns word, root: the end of each chain of forms (columns word, form). Chains have no circles: counts rise along them."""
    chains = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = kept(chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        chains = further.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns word, n, n_near, form, form_n, root: a row for each word of MIN_LETTERS and more that occurs MIN_COUNT times.

    ``form`` is the most frequent near word, the first in code-point order of
    several, if it is at least RATIO times as frequent; otherwise null. ``root`` is
    where the forms lead from word to word: the word itself if it has none.
    ``n_near`` is the number of near words.

    Null and empty texts have no words; repeated rows count as often as they occur.
    """
    words = kept(word_counts(docs, text))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = kept(words.join(near, "word", "left").withColumn("fits", -F.col("best.rank") >= RATIO * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("fits"), F.col("best.other")).alias("form"),
        F.when(F.col("fits"), -F.col("best.rank")).alias("form_n")))
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
