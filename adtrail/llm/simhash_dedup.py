"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

The fingerprint has a bit for each that is set in over half the hashes of the
document's word shingles. Two fingerprints that differ in at most
``MAX_BITS`` (3) of 64 bits agree in at least two of five blocks of bits, so
only fingerprints that share two blocks are compared. Each fingerprint also
has a table of its Hamming distances to ``PIVOTS`` fixed reference
fingerprints. By the triangle inequality near fingerprints have near
distances, so pairs with a larger difference in any coordinate are discarded,
and only the survivors are verified bit by bit.

Equal fingerprints are one node, so a group of exact copies of any size costs
one row. Null and empty texts have the fingerprint zero, and are linked to each
other like any other documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import connected_components, kept

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 12, np.uint64)
#: First bit and number of bits of each block.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text; upper-case A to Z count as lower case."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    starts = [0]
    for word in found:
        starts.append(starts[-1] + len(word) + 1)
    last = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end - 1], SEED) for start, end in zip(starts, starts[min(words, len(found)):])], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(last, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * bits > last, bitorder="little").view(np.uint64)[0])


def simhash_of(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a long with the same bits."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([simhash(value.as_py() or "", words) for value in texts], np.uint64).view(np.int64))

    fingerprints.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(fingerprints, "long")(text)


def links_of_block(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints with equal keys, though not every pair of them.

    ``keys`` is sorted. Within a key the fingerprints are ordered by their
    distance to the first pivot and each is compared with those after it, until
    that distance differs by too much or the whole key is joined already.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    ends = np.searchsorted(keys, keys, side="right")
    label = np.arange(len(keys))
    active, step, found = label.copy(), 0, []
    while len(active):
        step += 1
        active = active[active + step < ends[active]]
        active = active[table[active + step, 0] - table[active, 0] <= max_bits]
        apart = active[label[active] != label[active + step]]
        near = apart[(np.abs(table[apart] - table[apart + step]) <= max_bits).all(1)]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if len(near):
            found.append((prints[near], prints[near + step]))
            one, two = near, near + step
            while len(one):
                low, high = np.minimum(label[one], label[two]), np.maximum(label[one], label[two])
                np.minimum.at(label, high, low)
                while (label != label[label]).any():
                    label = label[label]
                apart = label[one] != label[two]
                one, two = one[apart], two[apart]
        if step & (step - 1) == 0:
            first = np.searchsorted(keys, keys[active])
            joined = np.add.reduceat(label != label[np.searchsorted(keys, keys)], np.unique(first)) == 0 if len(first) else first
            active = active[~joined[np.searchsorted(np.unique(first), first)]] if len(first) else active
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns a, b: links between distinct fingerprints (column ``fingerprint``) that join all near ones."""
    if max_bits > MAX_BITS:
        raise ValueError(f"five blocks only find fingerprints that differ in {MAX_BITS} bits or fewer")
    blocks = [F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << bits) - 1) for first, bits in BLOCKS]
    keys = [F.shiftleft(blocks[i], 13).bitwiseOR(blocks[j]).bitwiseOR(F.lit(at << 26)) for at, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if whole:
                yield links(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield links(keys, prints)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = links_of_block(keys, prints, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (nodes.select(F.explode(F.array(*keys)).alias("key"), "fingerprint").repartition("key")
            .sortWithinPartitions("key").mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns doc_id, fingerprint (long), component_id: the least id reachable over near fingerprints.

    Documents with a null id take part, but give a component its id only if
    none of its documents has one.
    """
    return components_of(docs.select(F.col(doc_id).alias("doc_id"), simhash_of(F.col(text), words).alias("fingerprint")), max_bits).drop("component")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component: the one with the least id, then the least hash of its text. Null ids come last."""
    found = components_of(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), simhash_of(F.col(text), words).alias("fingerprint")), max_bits)
    stays = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("stays")).select(
        F.col("stays.doc_id").alias("stays_id"), F.col("stays.text_hash").alias("stays_hash"))
    # whole rows in one column can't clash with the others
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    return rows.join(stays, F.col("id").eqNullSafe(F.col("stays_id")) & (F.col("hash") == F.col("stays_hash")), "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def components_of(prints: DataFrame, max_bits: int) -> DataFrame:
    """The rows (columns doc_id, fingerprint and others) with component, a fingerprint, and component_id, its least id."""
    prints = kept(prints)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(near_fingerprints(nodes, max_bits))
    labels = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(labels.join(least, "component").select("fingerprint", "component", "component_id"), "fingerprint").select(
        *prints.columns, "component", "component_id")
