"""One job for each text operator, over the tables of a folder.

Each takes a session and the folder that holds ``documents.parquet`` and the
other tables, and returns one row for each document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import (byte_bpe, decontamination, filter_audit, language_id, line_dedup, order_minhash, repeated_passages, simhash_dedup,
                         text_scores, token_counts, toxicity)
from adtrail.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def remainder(parts: int) -> Column:
    """A part from 0 for each document, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The rank file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def edit_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Order MinHash fingerprints of each document and of an edited version, and how alike they are."""
    return order_minhash.compare_with_edited(read(spark, tables, "documents"))


def unrepeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    left = repeated_passages.without_repeated_passages(read(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the bytes they decode to."""
    ranks = tokenizer_ranks()
    encoded = read(spark, tables, "documents").select("doc_id", byte_bpe.encoder(ranks)("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decoder(ranks)("ids"), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of each document, learnt from three quarters of the labels."""
    docs = read(spark, tables, "documents").select("doc_id", "text", (remainder(4) == 2).alias("held_out"))
    model = toxicity.learn_toxicity(docs.where(~F.col("held_out")), read(spark, tables, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, learnt from three quarters of them."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang", (remainder(4) == 2).alias("held_out"))
    model = language_id.learn_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_id.language_of(model)("text").alias("found")).select("doc_id", "held_out", "found.*")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, read(spark, tables, "benchmark")).withColumnRenamed("doc_id", "id")
    counted = docs.select("doc_id", F.md5("text").alias("hash"), F.size(decontamination.words_of(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def repeated_line_places(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of each document that repeat or resemble an earlier one, by their place from 0."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    drop = line_dedup.repeated_lines(docs).withColumnRenamed("doc_id", "id")
    counted = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    lines = F.coalesce("lines", F.array().cast("array<int>"))
    return counted.join(drop, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left").select(
        "doc_id", F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"), F.size(lines).cast("long").alias("n_removed"), lines.alias("removed_lines"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash of each document and the least id among those it is linked to."""
    found = simhash_dedup.near_duplicates(read(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of each document by the byte model and by word counts, both learnt from six sevenths of them."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    held_out = remainder(7) == 2
    return text_scores.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each filter removes in each language, for every order of the filters."""
    return filter_audit.filter_interactions(read(spark, tables, "documents"), read(spark, tables, "labels"))


def document_lengths(spark: SparkSession, tables: str, folder: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than ``limit``.

    The model is read from ``folder``, or from the one that TOKENIZER_DIR names.
    """
    docs = read(spark, tables, "documents").select("doc_id", "text")
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        count = token_counts.token_counter(docs, file.read())
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
