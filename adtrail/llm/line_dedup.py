"""Fuzzy line deduplication by MinHash.

Lines are compared as sets of character shingles: the ``SHINGLE`` characters
from every character on, or the whole line if it is shorter. The least and the greatest shingle
hash in several random orders are the line's signature. Lines that agree in one of several bands of four values are compared by the exact Jaccard
similarity of their shingles' hashes, and those of ``SIMILARITY`` or more are linked:
of pairs of just that similarity, two in 1,000 share no band. Unlike lines
rarely agree in four values, so bands stay small as a corpus grows.
Only lines whose signatures differ in at most ``MOST_DIFFERENT`` values are
compared: of pairs of just that similarity, four in 10,000 don't.
Of each component of linked lines the first in document and line order stays.

Equal lines are one node from the start, known by a 64-bit hash: among ten
billion different lines a few may share one. Within a band's group the most
repeated line is compared with the others first, then random lines, in growing
numbers if the group is large. Lines that are already in one component are not compared again, so
large groups of near copies need few comparisons.

Signatures are made where the lines are read. Only they are shuffled, and the
text of those lines alone that are to be compared. Lines to be compared with
each other come together in cells of at most twice ``GROUP`` lines, so that a
text is sent and cut once for each cell, not for each pair.

Lines of nothing but spaces are always kept. Null texts have no lines. Rows with
equal id and text are one document: what holds for one holds for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from adtrail.llm.components import connected_components, rows_of, written

SHINGLE = 5
#: Values of a band, and the bits kept of each, so that a band fills 64 bits.
BAND, VALUE_BITS = 4, 16
#: Bands that have no value in common. There are as many again that take their values from four of these.
BANDS = 8
SIMILARITY = 0.8
#: Random orders of the shingles. Each gives two values of a signature, its least and its greatest shingle.
ORDERS = BAND * BANDS // 2
#: Bits of each value that lines of a band are told apart by: those of all values fill 64 bits.
MARK_BITS = 2
#: Most values in which lines may differ, by these bits, to be compared.
MOST_DIFFERENT = 12
#: Characters of lines that are hashed at once: as many as stay in a core's cache.
CHUNK = 1 << 15
#: Shingles that a task keeps of the lines it compares.
KEPT_SHINGLES = 500_000
#: Rows with a text that a task unpacks at once.
UNPACKED = 128
#: Lines of a band that are all compared with each other at once. Larger groups are compared in rounds.
GROUP = 64
#: Odd numbers to multiply hashes by: one for the characters and one for each order.
FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, 1 + ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers whose every bit depends on all bits of ``values``."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines, with where each line's start and how many it has."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    # room after each line, so that short ones have a shingle too
    room = SHINGLE - 1
    chars = np.frombuffer(("\0" * room).join([*lines, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = chars[:len(chars) - room]
    for at in range(1, SHINGLE):
        hashes = hashes * FACTORS[0] + chars[at:len(chars) - room + at]
    starts = np.cumsum(lengths + room) - lengths - room
    short = lengths < SHINGLE
    hashes[starts[short]] += lengths[short].astype(np.uint64) << np.uint64(32)
    return mixed(hashes), starts, np.maximum(lengths - room, 1)


def signature_values(lines: list[str]) -> np.ndarray:
    """The 2 * ORDERS values of each line, a row for each value."""
    hashes, starts, sizes = shingle_hashes(lines)
    # every other part is what lies between the shingles of two lines
    parts = np.stack([starts, starts + sizes], axis=1).ravel()
    parts = parts[:-1] if parts[-1] >= len(hashes) else parts
    values = np.empty((2 * ORDERS, len(lines)), np.uint64)
    for order in range(ORDERS):
        again = hashes * FACTORS[1 + order]
        values[2 * order] = np.minimum.reduceat(again, parts)[::2]
        values[2 * order + 1] = np.maximum.reduceat(again, parts)[::2]
    return values


@F.arrow_udf(ArrayType(LongType()))
def signature(lines: pa.Array) -> pa.Array:
    """The first BANDS bands of each line."""
    texts = lines.to_pylist()
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // CHUNK
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)] if texts else []
    out = np.empty((len(texts), BANDS), np.uint64)
    for start, end in zip(cuts, cuts[1:]):
        values = mixed(signature_values(texts[start:end])) & np.uint64((1 << VALUE_BITS) - 1)
        for band in range(BANDS):
            out[start:end, band] = reduce(np.bitwise_or, [values[BAND * band + at] << np.uint64(VALUE_BITS * at) for at in range(BAND)])
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, out.view(np.int64).ravel())


def shingles(line: str) -> np.ndarray:
    """The different shingles of a line, as sorted hashes."""
    hashes, _, sizes = shingle_hashes([line])
    return np.unique(hashes[:sizes[0]])


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether the Jaccard similarity of two lines with these shingles is SIMILARITY or more."""
    part, whole = round(100 * SIMILARITY), 100
    if min(len(x), len(y)) * whole < max(len(x), len(y)) * part:
        return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    # common / (x + y - common) >= SIMILARITY, in whole numbers
    return int(np.count_nonzero(both[1:] == both[:-1])) * (whole + part) >= len(both) * part


def links(texts: dict[int, str], pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the pairs of a cell that are alike, without those that others connect already."""
    joined, sets, held, found = {}, {}, 0, []

    def first(node: int) -> int:
        while node in joined:
            node = joined[node]
        return node

    for pair in pairs:
        node, hub = map(first, pair)
        if node == hub:
            continue
        if held > KEPT_SHINGLES:
            sets, held = {}, 0
        for one in pair:
            if one not in sets:
                sets[one] = shingles(texts[one])
                held += len(sets[one])
        if similar(sets[pair[0]], sets[pair[1]]):
            joined[node] = hub
            found.append(pair)
    return found


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns a, b: the links within each cell. Rows (cell, node, hubs, line) come sorted by cell; ``hubs`` are the lines to compare with."""

    def rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([pair[end] for pair in found], pa.int64()) for end in (0, 1)], ["a", "b"])

    now, texts, pairs = None, {}, []
    for batch in batches:
        found = []
        for at in range(0, batch.num_rows, UNPACKED):
            for cell, node, hubs, line in zip(*[column.to_pylist() for column in batch.slice(at, UNPACKED).columns]):
                if cell != now:
                    found += links(texts, pairs)
                    now, texts, pairs = cell, {}, []
                texts[node] = line
                pairs += [(node, hub) for hub in hubs]
        yield rows(found)
    yield rows(links(texts, pairs))


def signed(bits: int) -> Column:
    """A number of 64 bits as Spark has it."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def signatures(lines: DataFrame, *more: Column) -> DataFrame:
    """Columns node, copies, marks, bands for each different line of ``lines`` (columns node, line), and ``more`` aggregates of its copies."""
    each = lines.withColumn("signature", signature.asNondeterministic()("line"))
    # copies have the same signature; numbers of fixed width are summed up without sorting
    names = [f"band{at}" for at in range(BANDS)]
    once = written(each.groupBy("node").agg(F.count("*").alias("copies"), *more, *[F.max(F.get("signature", F.lit(at))).alias(name) for at, name in enumerate(names)]))
    value = [signed(((1 << VALUE_BITS) - 1) << VALUE_BITS * at) for at in range(BAND)]
    mixed_bands = [reduce(Column.bitwiseOR, [F.col(names[(band + at) % BANDS]).bitwiseAND(value[at]) for at in range(BAND)]) for band in range(BANDS)]
    low = signed(sum(((1 << MARK_BITS) - 1) << VALUE_BITS * at for at in range(BAND)))
    marks = reduce(Column.bitwiseOR, [F.shiftleft(F.col(name).bitwiseAND(low), MARK_BITS * at) for at, name in enumerate(names)])
    return once.withColumns({"marks": marks, "bands": F.array(*names, *mixed_bands)}).drop(*names)


def promising(marks: Column, other: Column) -> Column:
    """Whether two lines with these marks may be alike."""
    differ = marks.bitwiseXOR(other)
    # the bits of each value are folded into its lowest one
    folded = reduce(Column.bitwiseOR, [F.shiftrightunsigned(differ, bit) for bit in range(1, MARK_BITS)], differ)
    return F.bit_count(folded.bitwiseAND(signed(sum(1 << MARK_BITS * at for at in range(2 * ORDERS))))) <= MOST_DIFFERENT


def lines_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Columns doc_id, text_hash, at, line: every line that has more than white space."""
    # the text is hashed and cut before its lines are rows of their own, so that no line carries it along
    cut = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))
    return cut.select("doc_id", "text_hash", F.posexplode("lines").alias("at", "line")).where(F.trim("line") != "")


def similar_lines(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """Columns node, component for those distinct lines (see ``signatures``) that resemble another.

    ``lines`` has columns node, row, line. Of a repeated line that row is read
    which ``distinct`` has too.
    """
    in_band = Window.partitionBy("band").orderBy(F.desc("copies"), "node")
    each = distinct.select("copies", "node", "marks", F.explode("bands").alias("band"))
    turns = each.select("*", (F.row_number().over(in_band) - 1).alias("turn"), F.lead("node").over(in_band).alias("next"))
    # most bands belong to one line
    groups = turns.where(((F.col("turn") > 0) | F.col("next").isNotNull()) & (F.col("turn") <= GROUP))
    before = F.collect_list(F.struct("node", "marks", "turn")).over(in_band.rowsBetween(-GROUP, -1))
    pairs = groups.select("band", "node", "marks", "turn", before.alias("before")).select(
        F.when(F.col("turn") == GROUP, F.col("band")).alias("large"), "band", "node",
        F.explode_outer(F.filter("before", lambda hub: promising(F.col("marks"), hub["marks"]))).alias("hub")).where("large is not null or hub is not null")
    pairs = written(pairs.groupBy("large", "node", F.col("hub.node").alias("hub")).agg(F.min("hub.turn").alias("hub_turn"), F.min("band").alias("cell")))

    found = distinct.select("node", F.col("node").alias("component")).limit(0)
    for turn in (F.col("hub_turn") == 0, F.col("hub_turn") > 0):
        found = linked(pairs.where(turn).select("cell", "node", "hub"), distinct, lines, found)
    large = pairs.select(F.col("large").alias("band")).where("band is not null").distinct()
    if large.isEmpty():
        return found
    rest = rows_of(each, large, "band").select("band", "node", "marks", (F.row_number().over(in_band) - 1).alias("turn"))
    cell = F.xxhash64("band", F.floor(F.col("turn") / GROUP), F.floor(F.col("hub_turn") / GROUP))
    until, step = 1, GROUP
    members = open_groups(rest, found)
    while not members.isEmpty():
        hubs = members.where(F.col("turn") < until).select("band", F.col("node").alias("hub"), F.col("marks").alias("hub_marks"), F.col("turn").alias("hub_turn"), F.col("component").alias("hub_component"))
        pairs = written(members.join(hubs, "band").where((F.col("turn") > F.col("hub_turn")) & (F.col("component") != F.col("hub_component")) & promising(
            F.col("marks"), F.col("hub_marks"))).groupBy("node", "hub").agg(F.min(cell).alias("cell")))
        found = linked(pairs, distinct, lines, found)
        # lines that were compared with their whole group are done
        members = open_groups(members.where(F.col("turn") >= until).drop("component"), found)
        until, step = until + step, step * 64
    return found


def open_groups(members: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of those bands whose lines are not all in one component yet, with the component of each."""
    members = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return written(members.join(members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band"), "band"))


def linked(pairs: DataFrame, distinct: DataFrame, lines: DataFrame, found: DataFrame) -> DataFrame:
    """The components ``found`` so far, joined by those ``pairs`` (columns cell, node, hub) whose lines are alike."""
    groups = [found.select(F.col("node").alias(node), F.col("component").alias(f"{node}_component")) for node in ("node", "hub")]
    apart = F.coalesce("node_component", "node") != F.coalesce("hub_component", "hub")
    pairs = written(pairs.join(groups[0], "node", "left").join(groups[1], "hub", "left").where(apart).select("cell", "node", "hub"))
    if pairs.isEmpty():
        return found
    hubs = pairs.select("cell", F.col("hub").alias("node"), F.lit(None).cast("long").alias("hub"))
    members = written(pairs.unionByName(hubs).groupBy("cell", "node").agg(F.collect_set("hub").alias("hubs")))
    rows = rows_of(distinct.select("node", "row"), members.select("node").distinct(), "node").select("row")
    # documents may repeat with their ids, and their lines with them
    texts = rows_of(lines, rows, "row").select("node", "line").dropDuplicates(["node"])
    near = members.join(texts, "node").select("cell", "node", "hubs", "line").repartition("cell").sortWithinPartitions("cell").mapInArrow(alike, "a long, b long")
    return written(connected_components(near.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, text_hash, lines: the places (from 0) of the lines to drop from each document that has any.

    ``text_hash`` is ``xxhash64`` of the text: with the id it finds the row again.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at")
    lines = lines_of(docs, doc_id, text).select(F.xxhash64("line").alias("node"), place.alias("place"), F.xxhash64("doc_id", "text_hash", "at").alias("row"), "line")
    distinct = signatures(lines.select("node", "row", "line"), F.max("row").alias("row"))
    found = similar_lines(distinct, lines.select("node", "row", "line"))
    judged = distinct.select("node", "copies").join(found, "node", "left").where("copies > 1 or component is not null").select(
        "node", F.coalesce("component", "node").alias("component"))
    places = written(lines.select("node", "place").join(judged, "node").select("component", "place"))
    stays = places.groupBy("component").agg(F.min("place").alias("stays"))
    return places.join(stays, "component").where(~F.col("place").eqNullSafe(F.col("stays"))).groupBy(
        "place.doc_id", "place.text_hash").agg(F.array_sort(F.collect_set("place.at")).alias("lines"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns, with the repeated lines taken out of the text."""
    drop = repeated_lines(docs, doc_id, text)
    same = docs[doc_id].eqNullSafe(drop["doc_id"]) & (F.xxhash64(docs[text]) == drop["text_hash"])
    rest = F.array_join(F.filter(F.split(docs[text], "\n"), lambda line, at: ~F.array_contains(drop["lines"], at)), "\n")
    return docs.join(drop, same, "left").select(*[
        F.when(drop["lines"].isNull(), docs[text]).otherwise(rest).alias(text) if name == text else docs[name] for name in docs.columns])
