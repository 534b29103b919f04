"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on words from toxic texts, one on
words from ordinary ones. A window of text that takes fewer bytes with the
toxic dictionary than with the ordinary one resembles toxic text. Windows are
single words, so that a few insults in a long text are not averaged away, and
each distinct word is compressed once. The number of windows that save at
least 1, 2, ... bytes, alone and per word, is weighed by a calibration fitted
to the labels, which gives a score from 0 to 1.

Null and empty texts are scored like any other: they have no windows.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import kept, rows_of

DICTIONARY_BYTES = 8192
LEVEL = 9
#: zstandard stores inputs of a few bytes as they are, so a fixed lead goes before each window.
LEAD = b"." * 16
GRAM = 5
SAVED = range(1, 9)
CACHED_WINDOWS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the weights of the standardised features; the last weight stands alone."""

    toxic: bytes
    ordinary: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def windows(text: str) -> list[bytes]:
    return [b" " + word.strip(b".,;:!?") + b" " for word in text.encode("utf-8", "surrogatepass").lower().split()]


class SavedBytes(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, for each window met so far."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.compressors = [self.compressor(data) for data in (ordinary, toxic)]

    @staticmethod
    def compressor(data: bytes) -> Callable[[bytes], bytes]:
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False).compress

    def __missing__(self, window: bytes) -> int:
        ordinary, toxic = (len(compress(LEAD + window)) for compress in self.compressors)
        if len(self) >= CACHED_WINDOWS:
            self.clear()
        self[window] = ordinary - toxic
        return ordinary - toxic

    def features(self, text: str) -> np.ndarray:
        saved = Counter(map(self.__getitem__, windows(text)))
        total = sum(saved.values())
        counts = np.array([sum(n for size, n in saved.items() if size >= least) for least in SAVED], float)
        return np.concatenate((np.log1p(counts), np.log1p(1000 * counts / (total + 5)), [np.log1p(total)]))


def grams(window: bytes) -> set[bytes]:
    return {window[i:i + GRAM] for i in range(len(window) - GRAM + 1)}


def train_dictionaries(toxic: list[str], ordinary: list[str], lift: float = 10, max_copies: int = 100, max_windows: int = 200_000) -> tuple[bytes, bytes]:
    """Dictionaries trained on telling windows of toxic texts, and on the windows of ordinary texts without them.

    Most words of a toxic text are ordinary. A window is telling if it holds a
    run of bytes that is ``lift`` times as frequent in toxic texts. An ordinary
    window counts at most ``max_copies`` times, and each dictionary is trained on
    at most ``max_windows`` windows, chosen at random.
    """
    words = [Counter(w for text in texts for w in set(windows(text))) for texts in (toxic, ordinary)]
    runs = [Counter() for _ in words]
    for found, counts in zip(runs, words):
        for window, n in counts.items():
            for gram in grams(window):
                found[gram] += n
    enough = max(3, len(toxic) / 400)
    telling = {gram for gram, n in runs[0].items() if n >= enough and n / len(toxic) >= lift * (runs[1][gram] + 1) / len(ordinary)}
    samples = ([w for w, n in words[0].items() if not telling.isdisjoint(grams(w)) for _ in range(n)],
               [w for w, n in words[1].items() if telling.isdisjoint(grams(w)) for _ in range(min(n, max_copies))])

    def train(sample: list[bytes]) -> bytes:
        random.Random(0).shuffle(sample)
        joined = [b"".join(sample[i:i + 8]) for i in range(0, min(len(sample), max_windows), 8)]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, joined).as_bytes()
        except zstandard.ZstdError:  # too few samples to choose from: they are the dictionary
            return b"".join(joined)[-DICTIONARY_BYTES:] or LEAD

    return train(samples[0]), train(samples[1])


def calibrate(features: np.ndarray, labels: np.ndarray, shares: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression in which each row counts by its share, by Newton's method."""
    inputs = np.column_stack((features, np.ones(len(features))))
    penalty = ridge * len(inputs) * 0.1 + 0.1
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (inputs * (shares * chance * (1 - chance))[:, None]) + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(slope, inputs.T @ (shares * (chance - labels)) + penalty * weights)
    return weights


def sample_texts(docs: DataFrame, labels: DataFrame, most: dict[int, int]) -> tuple[dict[int, list[str]], dict[int, int]]:
    """For each label, different texts with the least hashes, at most so many; and the number of rows of each label.

    ``docs`` has the columns id, text and ``labels`` the columns id, toxic. Only
    hashes are joined and counted; the texts of those chosen are fetched at the end.
    """
    hashed = docs.select("id", F.xxhash64("text").alias("hash"), "text").where(F.col("text").isNotNull())
    found = kept(hashed.select("id", "hash").join(labels.dropna(), "id").groupBy("toxic", "hash").count())
    counts = {r["toxic"]: r["n"] for r in found.groupBy("toxic").agg(F.sum("count").alias("n")).collect()}
    chosen = {label: [r["hash"] for r in found.where(F.col("toxic") == label).orderBy("hash").limit(size).collect()] for label, size in most.items()}
    hashes = docs.sparkSession.createDataFrame([(h,) for h in {h for found in chosen.values() for h in found}], "hash long")
    texts = {r["hash"]: r["text"] for r in rows_of(hashed, hashes, "hash").select("hash", "text").dropDuplicates(["hash"]).collect()}
    return {label: [texts[h] for h in found] for label, found in chosen.items()}, counts


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   max_toxic: int = 2000, max_ordinary: int = 4000) -> ToxicityModel:
    """Fit the model on at most ``max_toxic`` and ``max_ordinary`` different labelled texts, chosen by a hash of the text.

    ``labels`` has the columns ``doc_id`` and ``toxic``. In the calibration both
    kinds weigh as much as they do among all labelled rows, so that scores don't
    depend on how many were taken of each. A text's features for it come from dictionaries of the
    other half of the texts, as they do for texts to be scored. Rows without a
    text or a label are left out, and repeated rows count as often as they
    occur. Without examples of both kinds every text gets the same score.
    """
    texts, counts = sample_texts(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
                                 labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")), {1: max_toxic, 0: max_ordinary})
    bad, good = texts[1], texts[0]
    features, found = [], []
    for half in (0, 1):
        saved = SavedBytes(*train_dictionaries(bad[half::2] or [""], good[half::2] or [""]))
        for label, rows in ((1, bad[1 - half::2]), (0, good[1 - half::2])):
            features += [saved.features(text) for text in rows]
            found += [label] * len(rows)
    features, marks = np.array(features or [saved.features("")]), np.array(found or [0])
    # the shares add up to the number of texts in the sample
    shares = np.where(marks == 1, counts.get(1, 0) / max(1, len(bad)), counts.get(0, 1) / max(1, len(good)))
    shares *= len(shares) / shares.sum()
    centre, scale = features.mean(0), features.std(0) + 1e-9
    return ToxicityModel(*train_dictionaries(bad or [""], good or [""]), centre, scale, calibrate((features - centre) / scale, marks, shares))


def score_texts(texts: Iterable[str], saved: SavedBytes, model: ToxicityModel) -> np.ndarray:
    features = (np.array([saved.features(text) for text in texts]).reshape(-1, len(model.centre)) - model.centre) / model.scale
    return 1 / (1 + np.exp(-np.clip(features @ model.weights[:-1] + model.weights[-1], -30, 30)))


def toxicity_of(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from a text column to its score, a double from 0 to 1."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        saved = SavedBytes(model.toxic, model.ordinary)
        for texts in batches:
            yield pa.array(score_texts((value.as_py() or "" for value in texts), saved, model), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")
