"""Order MinHash: document fingerprints that follow the edit distance.

The k-mers of a text (overlapping runs of ``KMER`` code points) are numbered
by occurrence, so that repeats count. For each of ``SIGNATURES`` random orders
the two least numbered k-mers are taken, put back into the order in which they
stand in the text, and hashed together. The share of equal hashes between two
fingerprints falls both when k-mers differ and when they are rearranged.

A text shorter than ``KMER`` is one k-mer. The fingerprint of an empty or null
text is all zeros. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KMER = 8
SIGNATURES = 64
#: An order of the numbered k-mers is their hash less a start: the orders start at even steps around the circle of hashes.
STARTS = np.arange(SIGNATURES, dtype=np.uint64) << np.uint64(58)
ODD = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def fingerprint(text: str) -> np.ndarray:
    """The hashes of the ordered pairs, as 32-bit numbers."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(SIGNATURES, np.uint32)
    if len(codes) < KMER:
        codes = np.concatenate((codes, np.full(KMER - len(codes), 0x110000, np.uint32)))
    kmers = codes.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < KMER:
        kmers = kmers[:-width] * (ODD[0] + np.uint64(2 * width)) + kmers[width:]
        width *= 2
    kmers = mix(kmers)
    count = len(kmers)
    place_mask = np.uint64((1 << count.bit_length()) - 1)
    places = np.arange(count, dtype=np.uint64)

    by_kmer = np.sort((kmers & ~place_mask) | places)
    groups, at = by_kmer & ~place_mask, (by_kmer & place_mask).astype(np.int64)
    first = np.zeros(count, np.int64)
    first[1:] = np.where(groups[1:] != groups[:-1], np.arange(1, count), 0)
    occurrence = (np.arange(count) - np.maximum.accumulate(first)).astype(np.uint64)

    numbered = mix(kmers[at] + occurrence * ODD[0])
    in_order = np.sort((numbered & ~place_mask) | at.astype(np.uint64))
    least = np.searchsorted(in_order, STARTS)
    one = (in_order[least % count] & place_mask).astype(np.int64)
    two = (in_order[(least + 1) % count] & place_mask).astype(np.int64)
    pairs = mix(kmers[np.minimum(one, two)] * ODD[0] + kmers[np.maximum(one, two)])
    return (pairs >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the orders in which two fingerprints agree, 0 to 1."""
    return float((a == b).mean())


def beside_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns part, is_next, doc_id, text: the documents in id order, cut into parts.

    Each part ends with a copy, marked ``is_next``, of the document that
    follows its last one; the very first document follows the very last. The
    cuts are quantiles of the ids, so a part has about as many rows as any
    other, and no task needs to see another's rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * tasks
    cuts = sorted(set(rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    part = F.lit(0)
    if cuts:
        edges = F.array(*[F.lit(int(cut)) for cut in cuts])
        part = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(edges, lambda edge: edge < F.col("doc_id"))))
    rows = rows.withColumn("part", part)
    firsts = sorted(rows.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"))
                    .select("part", "first.doc_id").collect())
    before = {first.doc_id: firsts[i - 1].part for i, first in enumerate(firsts)}
    known = [F.lit(x) for first, previous in before.items() if first is not None for x in (int(first), previous)]
    copy_to = F.when(F.col("doc_id").isNull(), F.lit(before.get(None)).cast("int"))
    if known:
        copy_to = copy_to.otherwise(F.try_element_at(F.create_map(*known), F.col("doc_id").cast("long")))
    places = F.filter(F.array(F.struct(F.col("part"), F.lit(False).alias("is_next")),
                              F.struct(copy_to.alias("part"), F.lit(True).alias("is_next"))), lambda x: x["part"].isNotNull())
    return (rows.select(F.explode(places).alias("place"), "doc_id", "text").select("place.*", "doc_id", "text")
            .repartition(tasks, "part").sortWithinPartitions("part", "is_next", F.col("doc_id").asc_nulls_first(), "text"))


def compare_with_edited(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document and an edited version of it.

    The edit replaces the last quarter of the text by the start of the next
    document in id order. Documents with a null id come first, and those with
    equal ids follow the order of their texts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for part, is_next, key, value in zip(*(column.to_pylist() if i != 3 else column for i, column in enumerate(batch.columns))):
                value = value.as_py()
                if is_next and (last is None or last[0] != part or last[1]):
                    continue
                found = fingerprint(value)
                if last is not None and last[0] == part and not last[1]:
                    _, _, before, whole, own = last
                    quarter = len(whole) // 4
                    edited = whole[:len(whole) - quarter] + value[:quarter]
                    changed = own if edited == whole else fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((before, len(whole), digest, own.tobytes().hex(), changed.tobytes().hex(), likeness(own, changed), likeness(own, found)))
                last = (part, is_next, key, value, found)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * len(kinds), kinds)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return beside_next(docs, doc_id, text).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
