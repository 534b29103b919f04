"""Language-model scoring by prediction by partial matching.

A trie holds how often each byte followed each context of up to ``ORDER``
bytes in the training texts. A byte is predicted from the longest context in
the trie. If it never followed that context, the model escapes to the context
that is one byte shorter, where the bytes just ruled out are excluded; below
the empty context all bytes left are equally likely. Escapes are estimated from
the number of different bytes seen (a fixed part of a count for each).

The bytes seen after a context have all been seen after its shorter form, so
what is excluded depends on a context alone. Every cost can therefore be put
into one hash table, and a whole text is scored with a few lookups per byte.

Counts cover every training text, and none are dropped. Runs of up to ``SHORT``
bytes are few and shared with all tasks. Longer ones stay spread over the
cluster, dealt out so that a task has all that follows a context. All tasks also
share the costs of the most frequent runs; a text's other runs are sent to the
tasks that can tell their costs, and the sums come back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import kept

ORDER = 6
SHORT = 3
#: Stands before and after each text; UTF-8 has no such byte.
EDGE = b"\xff"
BYTE = np.uint64(8)
SLICE_BYTES = 2_000_000
CONTEXT = 16
#: Taken off each count; what is taken off in a context is the chance of an escape.
DISCOUNT = 0.6
BLOCKS = "bucket int, grams binary, counts binary"
#: The contexts that end in the same two bytes are spread over so many buckets.
SPREAD = 8
#: Runs that are looked up at a time.
ASKED = 500_000


def packed(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The last ORDER + 1 bytes up to each byte of the texts and their ends, as numbers, and the text each belongs to."""
    data = [text.encode("utf-8", "surrogatepass") for text in texts]
    raw = np.frombuffer(b"".join(EDGE * ORDER + d + EDGE for d in data), np.uint8).astype(np.uint64)
    grams = np.zeros(max(0, len(raw) - ORDER), np.uint64)
    for i in range(ORDER + 1):
        grams = (grams << BYTE) | raw[i:i + len(grams)]
    lengths = np.array([len(d) + 1 for d in data], np.int64)
    # the grams that end among the edge bytes before the next text don't count
    own = np.repeat(np.arange(len(data)) * ORDER, lengths) + np.arange(lengths.sum())
    return grams[own], np.repeat(np.arange(len(data)), lengths)


def slices(texts: Iterable[str]) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams with the sums of their counts."""
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))[:len(grams)])
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


class Sums:
    """Counts of grams, added up whenever as many are waiting as there are sums."""

    def __init__(self) -> None:
        self.grams, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((grams, counts))
        if sum(len(g) for g, _ in self.waiting) > max(4_000_000, len(self.grams)):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self.grams, self.counts = summed(np.concatenate([self.grams, *(g for g, _ in self.waiting)]), np.concatenate([self.counts, *(c for _, c in self.waiting)]))
        self.waiting = []
        return self.grams, self.counts


def pack(numbers: np.ndarray) -> bytes:
    """Numbers of eight bytes, compressed place by place: the leading bytes of sorted ones hardly change."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def first_bucket(ends: np.ndarray, buckets: int) -> np.ndarray:
    """The first of the SPREAD buckets for contexts that end in these two bytes."""
    return ((ends & np.uint64(0xFFFF)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)


def dealt(grams: np.ndarray, values: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The packed grams and values of each bucket that has any.

    The three bytes before the last one decide, so all that follows a context of three bytes or more is together.
    """
    bucket = (first_bucket(grams >> BYTE, buckets) + (grams >> np.uint64(24)) % np.uint64(SPREAD)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for i in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
        own = order[cuts[i]:cuts[i + 1]]
        yield i, pack(grams[own]), pack(values[own])


def count_grams(texts: DataFrame, buckets: int) -> DataFrame:
    """A row for each bucket: its runs of ORDER + 1 bytes in the column text, sorted, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Sums()
        for some in slices(value.as_py() or "" for batch in batches for value in batch.column(0)):
            sums.add(*np.unique(packed(some)[0], return_counts=True))
        for found in dealt(*sums.total(), buckets):
            yield block(*found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Sums] = {}
        for batch in batches:
            for bucket, grams, counts in zip(*batch.columns):
                found.setdefault(bucket.as_py(), Sums()).add(unpack(grams.as_py(), np.uint64), unpack(counts.as_py()))
        for bucket, sums in found.items():
            yield block(bucket, *map(pack, sums.total()))

    return texts.select("text").mapInArrow(count, BLOCKS).repartition(buckets, "bucket").mapInArrow(add, BLOCKS)


def block(bucket: int, grams: bytes, counts: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([grams], pa.binary()), pa.array([counts], pa.binary())], ["bucket", "grams", "counts"])


def shorter_levels(grams: np.ndarray, counts: np.ndarray, longest: int, shortest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The grams of each length from ``shortest`` to ``longest``, and their counts, from those of the longest."""
    levels = []
    for n in range(longest, shortest - 1, -1):
        grams, counts = summed(grams & np.uint64((1 << 8 * n) - 1), counts)
        levels.insert(0, (grams, counts))
    return levels


def short_levels(blocks: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """All grams of each length up to SHORT, and their counts."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, counts in zip(batch.column(0), batch.column(1)):
                grams, counts = summed(unpack(grams.as_py(), np.uint64) & np.uint64((1 << 8 * SHORT) - 1), unpack(counts.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "count"])

    found = blocks.select("grams", "counts").mapInArrow(ends, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    return shorter_levels(found["gram"].to_numpy().astype(np.uint64), found["count"].to_numpy().astype(np.int64), SHORT, 1)


def frequent(blocks: DataFrame, max_entries: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams that are frequent enough for all of them to fit, and their costs."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(65, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                found += np.bincount(np.log2(unpack(counts.as_py())).astype(int), minlength=65)
        yield pa.RecordBatch.from_pydict({"power": np.arange(65, dtype=np.int32), "n": found})

    powers = {r["power"]: r["n"] for r in blocks.select("counts").mapInArrow(sizes, "power int, n long").groupBy("power").agg(F.sum("n").alias("n")).collect()}
    least = next(power for power in range(66) if sum(n for p, n in powers.items() if p >= power) <= max_entries)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, counts in zip(batch.column(0), batch.column(1)):
                grams, counts = unpack(grams.as_py(), np.uint64), unpack(counts.as_py())
                _, own = np.unique(grams >> BYTE, return_inverse=True)
                costs = np.log10((counts - DISCOUNT) / np.bincount(own, counts)[own])
                enough = np.log2(counts).astype(int) >= least
                yield pa.RecordBatch.from_arrays([pa.array(grams[enough].view(np.int64)), pa.array(costs[enough])], ["gram", "cost"])

    found = blocks.select("grams", "counts").mapInArrow(keep, "gram long, cost double").toArrow()
    return found["gram"].to_numpy().astype(np.uint64), found["cost"].to_numpy()


@dataclass(frozen=True)
class Trie:
    """A hash table of predictions and contexts, with three log10 costs for each.

    A prediction (context and byte, with its length in the top byte) has its
    probability after its own context, and its count. A context has its escape
    probability, and for the next shorter context, less what is excluded, the
    total and the escape probability.
    """

    slots: np.ndarray
    entries: np.ndarray
    costs: np.ndarray
    unseen: float

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        mask = len(self.slots) - 1
        at = home(keys, len(self.slots))
        rest = None
        while True:
            here = self.slots[at]
            hit = here == (keys if rest is None else keys[rest])
            on = ~hit & (here != 0)
            if rest is None:
                found[hit] = self.entries[at[hit]]
                rest = np.flatnonzero(on)
            else:
                found[rest[hit]] = self.entries[at[hit]]
                rest = rest[on]
            if not len(rest):
                return found
            at = (at[on] + 1) & mask


def home(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def key_of(kind: int, grams: np.ndarray) -> np.ndarray:
    return grams | np.uint64(kind << 56)


def build_trie(levels: list[tuple[np.ndarray, np.ndarray]]) -> Trie:
    """From the sorted grams of each length and their counts."""
    keys, costs, before = [], [], None
    for n, (grams, counts) in enumerate(levels, 1):
        contexts, own, kinds = np.unique(grams >> BYTE, return_inverse=True, return_counts=True)
        followed = np.bincount(own, counts, len(contexts))
        next_total, next_escape = np.zeros(len(contexts)), np.zeros(len(contexts))
        if before is not None:
            short, short_counts, short_contexts, short_followed, short_kinds = before
            shorter = np.searchsorted(short_contexts, contexts & np.uint64((1 << 8 * (n - 2)) - 1))
            excluded = np.bincount(own, short_counts[np.searchsorted(short, grams & np.uint64((1 << 8 * (n - 1)) - 1))], len(contexts))
            left = short_followed[shorter] - excluded
            escape = DISCOUNT * (short_kinds[shorter] - kinds)
            some = (left > 0) & (escape > 0)
            next_total[some] = np.log10(left[some])
            next_escape[some] = np.log10(escape[some] / left[some])
        keys.append(key_of(n, grams))
        costs.append(np.column_stack((np.log10((counts - DISCOUNT) / followed[own]), np.log10(counts - DISCOUNT), np.zeros(len(grams)))))
        keys.append(key_of(CONTEXT + n, contexts))
        costs.append(np.column_stack((np.log10(DISCOUNT * kinds / followed), next_total, next_escape)))
        before = grams, counts, contexts, followed, kinds
    return Trie(*hashed(np.concatenate(keys)), np.concatenate(costs), -float(np.log10(max(1, 256 - len(levels[0][0])))))


def hashed(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and entries of a hash table of the keys."""
    size = 1 << max(4, (2 * len(keys)).bit_length())
    slots, entries = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
    waiting, at = np.arange(len(keys)), home(keys, size)
    while len(waiting):
        free = slots[at] == 0
        slots[at[free]] = keys[waiting[free]]
        settled = slots[at] == keys[waiting]
        entries[at[settled]] = waiting[settled]
        waiting, at = waiting[~settled], (at[~settled] + 1) & (size - 1)
    return slots, entries


def log_probabilities(texts: list[str], trie: Trie) -> np.ndarray:
    """log10 of the probability of each text, its end included."""
    grams, text = packed(texts)
    return np.bincount(text, gram_costs(grams, trie), len(texts))


def gram_costs(grams: np.ndarray, trie: Trie) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the others."""
    cost = np.zeros(len(grams))
    open_, longer = np.arange(len(grams)), None
    for n in range(ORDER + 1, 0, -1):
        own = grams[open_] & np.uint64((1 << 8 * n) - 1)
        seen = trie.find(key_of(n, own))
        hit = seen >= 0
        if longer is None:
            cost[open_[hit]] += trie.costs[seen[hit], 0]
            open_, own = open_[~hit], own[~hit]
            longer = np.full(len(open_), -1, np.int32)
        else:
            after = longer >= 0
            both = hit & after
            cost[open_[both]] += trie.costs[seen[both], 1] - trie.costs[longer[both], 1]
            plain = hit & ~after
            cost[open_[plain]] += trie.costs[seen[plain], 0]
            missed = ~hit & after
            cost[open_[missed]] += trie.costs[longer[missed], 2]
            open_, own, longer = open_[~hit], own[~hit], longer[~hit]
        context = trie.find(key_of(CONTEXT + n, own >> BYTE))
        fresh = (longer < 0) & (context >= 0)
        cost[open_[fresh]] += trie.costs[context[fresh], 0]
        longer = context
    cost[open_] += trie.unseen
    return cost


@dataclass(frozen=True)
class ByteModel:
    """All counted runs in buckets, and what tasks share: the short levels, and a ``Trie``'s fields with the costs of frequent runs."""

    blocks: DataFrame
    buckets: int
    short: Broadcast
    frequent: Broadcast


def learn_bytes(texts: DataFrame, text: str = "text", max_entries: int = 1_200_000) -> ByteModel:
    """Count the texts. At most ``max_entries`` frequent runs are shared with all tasks, which saves time and changes no score."""
    spark = texts.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = kept(count_grams(texts.select(F.col(text).alias("text")), buckets))
    grams, costs = frequent(blocks, max_entries)
    share = spark.sparkContext.broadcast
    return ByteModel(blocks, buckets, share(short_levels(blocks)), share((*hashed(key_of(ORDER + 1, grams)), costs, 0.0)))


def frequent_scores(texts: list[str], shared: Trie, buckets: int) -> tuple[np.ndarray, list[tuple[int, bytes, bytes]]]:
    """What the frequent runs add to the score of each text; and for each bucket, the other runs and the texts they are in."""
    grams, text = packed(texts)
    found = shared.find(key_of(ORDER + 1, grams))
    hit = found >= 0
    grams, others = grams[~hit], text[~hit]
    order = np.argsort(grams)
    return np.bincount(text[hit], shared.costs[found[hit]], len(texts)), list(dealt(grams[order], others[order], buckets))


def rare_scores(asked: DataFrame, model: ByteModel) -> DataFrame:
    """Columns row, score: what the runs in ``asked`` add to the scores of texts.

    ``asked`` has the columns row, bucket, grams, texts, where texts are counted from row.
    """
    short, buckets = model.short, model.buckets

    def trie_of(bucket: int, grams: np.ndarray, counts: np.ndarray) -> Trie:
        levels = list(short.value)
        ends, ends_counts = levels[-1]
        near = (np.uint64(bucket + buckets) - first_bucket(ends >> BYTE, buckets)) % np.uint64(buckets) < SPREAD
        return build_trie([*levels[:-1], (ends[near], ends_counts[near]), *shorter_levels(grams, counts, ORDER + 1, SHORT + 1)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        waiting: list[tuple[int, np.ndarray, np.ndarray]] = []
        now, trie = None, None

        def settle() -> None:
            if waiting:
                costs = np.split(gram_costs(np.concatenate([g for _, g, _ in waiting]), trie), np.cumsum([len(g) for _, g, _ in waiting])[:-1])
                for (row, _, texts), cost in zip(waiting, costs):
                    sums[row] = plus(sums.get(row, np.zeros(0)), np.bincount(texts, cost))
                waiting.clear()

        for batch in batches:
            for bucket, row, grams, values in zip(*batch.columns):
                bucket, row, grams, values = bucket.as_py(), row.as_py(), unpack(grams.as_py(), np.uint64), unpack(values.as_py())
                if bucket != now:
                    settle()
                    # a bucket's counts come first, if it has any
                    now, trie = bucket, trie_of(bucket, *((grams, values) if row is None else (grams[:0], values[:0])))
                if row is not None:
                    waiting.append((row, grams, values))
                    if sum(len(g) for _, g, _ in waiting) > ASKED:
                        settle()
        settle()
        for row, scores in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([row]), pa.array([scores.tobytes()], pa.binary())], ["row", "scores"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, scores in zip(*batch.columns):
                sums[row.as_py()] = plus(sums.get(row.as_py(), np.zeros(0)), np.frombuffer(scores.as_py()))
        for row, scores in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(scores))), pa.array(scores)], ["row", "score"])

    counted = model.blocks.select("bucket", F.lit(None).cast("long").alias("row"), "grams", F.col("counts").alias("values"))
    both = counted.unionByName(asked.select("bucket", "row", "grams", F.col("texts").alias("values")))
    parts = both.repartition(buckets // 2, "bucket").sortWithinPartitions("bucket", F.asc_nulls_first("row")).mapInArrow(look_up, "row long, scores binary")
    return parts.repartition("row").mapInArrow(add, "row long, score double")


def plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two rows of numbers, of which the shorter one goes on with zeros."""
    total = np.zeros(max(len(a), len(b)))
    total[:len(a)] += a
    total[:len(b)] += b
    return total
