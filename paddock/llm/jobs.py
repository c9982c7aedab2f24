"""Corpus jobs: one function per operator, applied to the whole ``documents`` table of a folder.

Each takes a Spark session and the folder of Parquet tables and returns one
row per document, piece or finding, with compact columns (counts, checksums and
ids) in place of texts. The operators themselves return texts and token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, language, licenses, line_dedup, lm_score, neighbours, packing, quality, sharding, simhash
from paddock.llm.common import scratch_folder
from paddock.llm.token_totals import TokenTotals

SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document: number of places, first and last word, labels and best score."""
    found = licenses.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    base = F.filter("licenses", lambda p: p["base"])
    starts = F.transform("base", lambda p: p["start"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("base").alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), width=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, re-parameterised ones included; one row a document and item."""
    return decontamination.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from new totals that take in all documents."""
    path = packing.tokenizer_file()
    totals = TokenTotals.create(spark, f"{scratch_folder(spark)}/token-totals-{uuid.uuid4().hex}")
    totals.apply("first load", table(spark, folder, "documents").withColumn("change", F.lit("insert")), path, os.path.basename(path))
    return totals.totals()


def _checksum(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in eight shards of near-equal bytes, equal texts side by side."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    placed = sharding.shard_by_bytes(table(spark, folder, "documents").select("doc_id", "text"), SHARDS, size, ["text"], ["doc_id"])
    return placed.select("doc_id", size.alias("size"), _checksum("text").alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, its likeness to trusted documents, and whether it is kept."""
    docs = table(spark, folder, "documents")
    return quality.judge(docs, quality.fit_likeness(docs, table(spark, folder, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, predicted from profiles of three quarters of the labelled documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def likeness_to_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's loss per token under a model of trusted documents less that under a model of all."""
    return lm_score.score(table(spark, folder, "documents"), table(spark, folder, "labels"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them ten or more documents share, and a digest of what is left."""
    kept = line_dedup.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"), least_docs=10, least_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents")).drop("ids").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one, by cosine."""
    vectors = table(spark, folder, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("found_id").alias("vec_id"), "score")
