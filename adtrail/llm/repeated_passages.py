"""Exact removal of passages that occur more than once, by sorting suffixes.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else goes, whether in another document or in the same one.

Sorting the suffixes at all positions would need many times the corpus, so only
those at anchors are sorted. An anchor is the position with the least hash of
``GRAM`` bytes among the places where it can start within a string of
``LENGTH`` bytes. Equal strings have their anchor at the same place, so no
match is missed, and there is about one anchor per hundred bytes.

- Anchors whose ``GRAM`` bytes occur once are done: nothing around them repeats.
- If all occurrences also agree in everything around them that a string of
  ``LENGTH`` bytes could reach, all of it repeats.
- The others are compared byte by byte, each different surrounding once. Their
  suffixes are dealt out by sampled splitters on the leading bytes, so that no
  match crosses a boundary. Each task sorts its suffixes by multikey quicksort,
  and the text before the anchors likewise, backwards. The common prefixes of
  neighbours then tell which strings around an anchor occur again.

Null texts are empty, and texts under ``LENGTH`` bytes lose nothing. Rows with
equal id and text repeat each other like any other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import kept, rows_of

LENGTH = 400
GRAM = 200
#: Most bytes before an anchor that a string around it can take in, and most after its GRAM bytes.
REACH = LENGTH - GRAM
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PLACE = np.uint64((1 << 24) - 1)


class Hashes:
    """Hashes of all parts of a text, from running sums."""

    def __init__(self) -> None:
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            steps = np.full(2 * len(data), BASE, np.uint64), np.full(2 * len(data), INVERSE, np.uint64)
            self.up, self.down = (np.concatenate(([np.uint64(1)], np.cumprod(step))) for step in steps)
        return np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * self.up[:len(data)])))

    def parts(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (sums[end] - sums[start]) * self.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def anchors(data: np.ndarray, hashes: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors, the hash of the GRAM bytes at each, and that of all within reach."""
    count = len(data) - GRAM + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums, places = hashes.sums(data.astype(np.uint64)), np.arange(count)
    grams = hashes.parts(sums, places, places + GRAM)
    # the last of equal hashes counts: it has the lower number
    least = (grams & ~PLACE) | (PLACE - (places.astype(np.uint64) & PLACE))
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    near = (PLACE - (least & PLACE)).astype(np.int64)
    first = np.arange(len(least))
    at = first + ((near - first) & int(PLACE))
    at = at[np.concatenate(([True], at[1:] != at[:-1]))]
    around = hashes.parts(sums, np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(data)))
    return at, grams[at], around ^ (np.minimum(at, REACH).astype(np.uint64) * np.uint64(BASE))


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of bytes, and how many bytes each shares with the row before it in that order.

    Multikey quicksort, eight bytes at a time: after each step only rows that
    are still equal to a neighbour are sorted further, within their group.
    """
    keys = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    order, group = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    shared = np.full(len(keys), strings.shape[1])
    shared[:1] = 0
    for depth in range(keys.shape[1]):
        same = np.concatenate((group[1:] == group[:-1], [False]))
        tied = np.flatnonzero(same | np.concatenate(([False], same[:-1])))
        if not len(tied):
            break
        sub = np.lexsort((keys[order[tied], depth], group[tied]))
        order[tied] = order[tied[sub]]
        word = keys[order, depth]
        split = np.flatnonzero((group[1:] == group[:-1]) & (word[1:] != word[:-1])) + 1
        differ = (word[split] ^ word[split - 1]).astype(">u8").view(np.uint8).reshape(-1, 8)
        shared[split] = 8 * depth + (differ != 0).argmax(1)
        starts = np.concatenate((group[1:] != group[:-1], [])).astype(bool)
        starts[split - 1] = True
        group = np.concatenate(([0], np.cumsum(starts)))
    return order, shared


def repeated_reach(before: np.ndarray, after: np.ndarray, room: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, how far to its left and right the strings that occur again reach; -1 if none does.

    ``before`` has the bytes before the anchors, backwards, and ``after`` those
    from the anchors on; ``room`` has how many of both are text.
    """
    count = len(before)
    left, right = np.full(count, -1), np.full(count, -1)
    (left_order, left_shared), (right_order, right_shared) = sort_strings(before), sort_strings(after)
    for reach in range(REACH + 1):
        key = np.empty(count, np.int64)
        key[left_order] = np.cumsum(left_shared < reach) * (count + 1)
        key[right_order] += np.cumsum(right_shared < LENGTH - reach)
        fits = (room[:, 0] >= reach) & (room[:, 1] >= LENGTH - reach)
        own = key[fits]
        in_order = np.sort(own)
        again = (np.searchsorted(in_order, own, "right") - np.searchsorted(in_order, own) > 1) | (copies[fits] > 1)
        found = np.flatnonzero(fits)[again]
        left[found] = reach
        right[found] = np.maximum(right[found], LENGTH - reach)
    return left, right


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, text_hash, spans: start and end bytes to remove, for documents that have any; spans may overlap.

    ``text_hash`` is ``xxhash64`` of the text: with the id it finds the row again.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            found = [anchors(np.frombuffer((value.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8), hashes) for value in batch.column(2)]
            ends = np.concatenate(([0], np.cumsum([len(at) for at, _, _ in found]))).astype(np.int32)
            columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(3)]
            lists = [pa.ListArray.from_arrays(ends, pa.array(column.astype(kind) if kind is np.int32 else column.view(np.int64), kind_name))
                     for column, kind, kind_name in zip(columns, (np.int32, None, None), (pa.int32(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["doc_id", "text_hash", "at", "gram", "around"])

    by_doc = kept(texts.mapInArrow(find, "doc_id long, text_hash long, at array<int>, gram array<long>, around array<long>"))
    each = by_doc.select("doc_id", "text_hash", F.inline(F.arrays_zip("at", "gram", "around")))
    repeated = each.groupBy("gram").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")).where("n > 1")
    live = kept(each.join(repeated.select("gram", (F.col("low") == F.col("high")).alias("alike")), "gram"))

    unlike = live.where(~F.col("alike")).groupBy("gram", "around").agg(
        F.count("*").cast("int").alias("copies"), F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at")).alias("first"))
    wanted = kept(unlike.groupBy("first.doc_id", "first.text_hash").agg(F.collect_list(F.struct("gram", "around", "copies", F.col("first.at").alias("at"))).alias("wanted")))
    same = [F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")), F.col("d.text_hash") == F.col("w.text_hash")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, places in zip(batch.column(0), batch.column(1)):
                data, places = value.as_py().encode("utf-8", "surrogatepass"), places.values.flatten()
                at = places[3].to_pylist()
                yield pa.RecordBatch.from_arrays([*places[:3], pa.array([data[max(0, i - REACH):i][::-1] for i in at], pa.binary()),
                                                  pa.array([data[i:i + LENGTH] for i in at], pa.binary())], ["gram", "around", "copies", "before", "after"])

    sources = rows_of(texts, wanted.select("text_hash").distinct(), "text_hash")
    suffixes = sources.alias("d").join(wanted.alias("w"), same).select("d.text", "w.wanted").mapInArrow(
        cut, "gram long, around long, copies int, before binary, after binary").dropDuplicates(["gram", "around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, suffix_schema)
        if len(table):
            sides = []
            for name, width in (("before", REACH), ("after", LENGTH)):
                values = table[name].to_pylist()
                sides.append((np.frombuffer(b"".join(v.ljust(width, b"\xff") for v in values), np.uint8).reshape(-1, width), [len(v) for v in values]))
            left, right = repeated_reach(sides[0][0], sides[1][0], np.column_stack((sides[0][1], sides[1][1])), table["copies"].to_numpy())
            yield pa.RecordBatch.from_arrays([table["gram"].combine_chunks(), table["around"].combine_chunks(), pa.array(left, pa.int32()), pa.array(right, pa.int32())],
                                             ["gram", "around", "left", "right"])

    suffix_schema = pa.schema([("gram", pa.int64()), ("around", pa.int64()), ("copies", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])
    reach = kept(suffixes).repartitionByRange(tasks, F.substring("after", 1, GRAM)).mapInArrow(
        compare, "gram long, around long, left int, right int").where("left >= 0")
    spans = live.where("alike").select("doc_id", "text_hash", "at", F.lit(REACH).alias("left"), F.lit(LENGTH).alias("right")).unionByName(
        live.where(~F.col("alike")).join(reach, ["gram", "around"]).select("doc_id", "text_hash", "at", "left", "right"))
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
        F.greatest(F.lit(0), F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))).alias("spans"))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, n_bytes, n_removed, n_spans, kept (binary), a row for each document.

    ``kept`` are the remaining bytes; cuts may fall inside a character.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1), batch.column(2)):
                data = (value.as_py() or "").encode("utf-8", "surrogatepass")
                kept_parts, done, runs, removed = [], 0, 0, 0
                for start, end in sorted((s["start"], min(s["end"], len(data))) for s in spans.as_py() or ()):
                    if start > done or not runs:
                        kept_parts.append(data[done:start])
                        runs += 1
                        done = start
                    removed += max(0, end - done)
                    done = max(done, end)
                rows.append((len(data), removed, runs, b"".join([*kept_parts, data[done:]])))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    same = [F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), F.col("d.text_hash") == F.col("s.text_hash")]
    return texts.alias("d").join(repeated_spans(docs, doc_id, text).alias("s"), same, "left").select("d.doc_id", "d.text", "s.spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
