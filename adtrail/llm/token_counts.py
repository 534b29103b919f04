"""Number of tokens of each text by a SentencePiece BPE model.

No piece of such a model joins a character to a space after it, so a text can be
cut before every run of white space, and its tokens are those of the parts. A few parts
make up most of a corpus. Their numbers of tokens are shared with all tasks in
a table of at most ``max_shared`` entries. Each task encodes the parts that the table lacks once
and remembers them, so no part of any text is shuffled.

Null texts count as empty and have no tokens. Each row is counted on its own, so
repeated rows and ids change nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: The model writes a space as the second of these.
PARTS = re.compile("[ ▁\n]*[^ ▁\n]+|[ ▁\n]+")
#: No piece holds a line break, so what follows one is encoded as if it stood alone.
FENCE = "\n"
#: Parts that a task remembers or counts at a time, and the longest one it remembers.
REMEMBERED = 300_000
LONGEST = 100


def parts_of(text: str) -> list[str]:
    """The text in parts that are encoded apart. The model puts a space before every text that isn't empty."""
    return PARTS.findall(" " + text) if text else []


class Lengths(dict):
    """Number of tokens of each part, encoded when it is first asked for."""

    def __init__(self, model: bytes, known: dict[str, int] | None = None):
        super().__init__(known or {})
        self.known = known or {}
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(FENCE in piece or re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("texts can't be cut at white space: the model has pieces that go across it")
        self.fence = len(self.processor.encode(FENCE))

    def __missing__(self, part: str) -> int:
        found = len(self.processor.encode(FENCE + part)) - self.fence
        if len(part) <= LONGEST:
            if len(self) >= len(self.known) + REMEMBERED:
                self.clear()
                self.update(self.known)
            self[part] = found
        return found

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, parts_of(text)))


def frequent_parts(texts: DataFrame, text: str = "text", most: int = 30_000) -> list[str]:
    """About the ``most`` most frequent parts over all texts.

    Each task counts its own texts and hands on its most frequent parts. These
    short lists are merged in a tree, so neither a task nor the driver gets many
    of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(parts_of(value.as_py() or ""))
                if len(found) > 2 * REMEMBERED:
                    found = Counter(dict(found.most_common(REMEMBERED)))
        top = [(part, n) for part, n in found.most_common(most) if len(part) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([[part for part, _ in top]], pa.list_(pa.string())), pa.array([[n for _, n in top]], pa.list_(pa.int64()))],
                                         ["parts", "counts"])

    def merge(a: list[tuple[str, int]], b: list[tuple[str, int]]) -> list[tuple[str, int]]:
        both = Counter(dict(a))
        both.update(dict(b))
        return both.most_common(most)

    lists = texts.select(text).mapInArrow(count, "parts array<string>, counts array<long>").rdd.map(lambda row: list(zip(row[0], row[1])))
    return [part for part, _ in lists.treeReduce(merge, depth=3)] if lists.getNumPartitions() else []


def token_counter(texts: DataFrame, model: bytes, text: str = "text", max_shared: int = 30_000) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens, a long, which is fastest for texts like these.

    ``model`` is the content of the model file. ``max_shared`` bounds the shared
    table and changes no count.
    """
    lengths = Lengths(model)
    shared = texts.sparkSession.sparkContext.broadcast({part: lengths[part] for part in frequent_parts(texts, text, max_shared)})

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = Lengths(model, shared.value)
        for values in batches:
            yield pa.array([lengths.of(value.as_py() or "") for value in values], pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")
