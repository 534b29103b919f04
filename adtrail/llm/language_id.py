"""Language identification for texts that may mix several languages.

Each language has the smoothed frequencies of its letter trigrams. A document
is taken as a mixture: expectation-maximisation estimates the share of each
language from the likelihoods of its trigrams, summed over short stretches of
text. The set of languages is the one whose likelihood, less a penalty for
each further language, is greatest. The language with the largest share of
that set is the prediction, and its share the score.

Texts that are null or hold no letter get the language ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
STRETCH = 24
SLICE_CHARS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log frequency of each trigram bucket in each."""

    languages: tuple[str, ...]
    log_frequency: np.ndarray


class Letters:
    """Lower case of every code point, with 0 for what is no letter."""

    def __init__(self) -> None:
        self.table = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                lower = char.lower()
                self.table[code] = ord(lower) if len(lower) == 1 else code

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of the trigram around each letter, and the places of the letters."""
        codes = self.table[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
        mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
        mixed *= np.uint32(0x27D4EB2F)
        places = np.flatnonzero(codes[1:-1])
        return (mixed >> np.uint32(16))[places], places


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    docs_per_language: int = 4000) -> LanguageModel:
    """Trigram frequencies per language.

    They are counted over about ``docs_per_language`` documents of each
    language, chosen by a hash of their text, so that neither time nor memory
    grows with the corpus. Rows without a text or a language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, docs_per_language / size)).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, counts = Letters(), {}
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                buckets, _ = letters.trigrams(value.as_py())
                counts[name] = counts.get(name, 0) + np.bincount(buckets, minlength=BUCKETS)
        for name, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(seen), "bucket": seen.astype(np.int32), "n": found[seen].astype(np.int64)})

    totals = (sample.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = tuple(sorted(sizes))
    found = np.zeros((BUCKETS, len(languages)))
    at = {name: i for i, name in enumerate(languages)}
    columns = np.array([at[name] for name in totals["lang"].to_pylist()], np.int64)
    found[totals["bucket"].to_numpy(), columns] = totals["n"].to_numpy()
    return LanguageModel(languages, np.log((found + 0.05) / (found.sum(0) + 0.05 * BUCKETS)).astype(np.float32))


def mixture(likelihood: np.ndarray, doc_starts: np.ndarray, allowed: np.ndarray,
            rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and its log likelihood.

    ``likelihood`` has a row for each stretch, scaled to a maximum of 1.
    """
    lengths = np.diff(np.append(doc_starts, len(likelihood)))
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        weighted = likelihood * np.repeat(shares, lengths, axis=0)
        weighted /= weighted.sum(1, keepdims=True)
        shares = np.add.reduceat(weighted, doc_starts, axis=0) / lengths[:, None]
    total = np.log((likelihood * np.repeat(shares, lengths, axis=0)).sum(1))
    return shares, np.add.reduceat(total, doc_starts)


def identify(texts: list[str], letters: Letters, model: LanguageModel,
             penalty: float = 1.0) -> list[tuple[str, float]]:
    """Language and score of each text."""
    sums, doc_starts, with_letters, size = [], [], [], 0
    for i, text in enumerate(texts):
        buckets, _ = letters.trigrams(text)
        if len(buckets) and model.languages:
            cuts = np.arange(0, len(buckets), STRETCH)
            sums.append(np.add.reduceat(model.log_frequency[buckets], cuts, axis=0))
            doc_starts.append(size)
            with_letters.append(i)
            size += len(cuts)
    answers = [(UNDETERMINED, 0.0)] * len(texts)
    if not sums:
        return answers
    logs = np.concatenate(sums).astype(np.float64)
    likelihood = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -200))
    starts = np.array(doc_starts)
    stretches = np.diff(np.append(starts, size))
    everything = np.ones((len(starts), len(model.languages)))
    order = np.argsort(-mixture(likelihood, starts, everything)[0], axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    best = np.full(len(starts), -np.inf)
    chosen = np.zeros_like(everything)
    for count in range(1, len(model.languages) + 1):
        shares, fit = mixture(likelihood, starts, (rank < count).astype(np.float64))
        fit -= penalty * (count - 1) * np.log(stretches + 1)
        better = fit > best + 1e-9
        best[better], chosen[better] = fit[better], shares[better]
    for i, shares in zip(with_letters, chosen):
        top = int(shares.argmax())
        answers[i] = (model.languages[top], min(1.0, float(shares[top])))
    return answers


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to struct<lang_pred, score>."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = Letters()
        for batch in batches:
            answers, some, chars = [], [], 0
            for value in batch:
                some.append(value.as_py() or "")
                chars += len(some[-1])
                if chars >= SLICE_CHARS:
                    answers += identify(some, letters, model)
                    some, chars = [], 0
            answers += identify(some, letters, model)
            yield pa.StructArray.from_arrays([pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64())], ["lang_pred", "score"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
