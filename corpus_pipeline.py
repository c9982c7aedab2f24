"""Prepares a corpus for training a language model, stage by stage.

``STAGES`` names the stages in order. Each is a function of the session, the
documents left by the stage before and the folder of tables; ``run`` writes
every stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, language, line_dedup, packing, simhash
from paddock.llm.common import stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in none of the corpus's languages go; those without a language label get the identified one.

    Profiles are learned from three quarters of the texts, and from the rest how alike a document must be. Texts without
    letters go too. Rows with equal texts fare alike. Without any labelled text, all documents stay as they are.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 2
    profiles = language.learn_profiles(docs.filter(~held_out))
    if not profiles.languages:
        return docs
    told = stage(language.identify(docs, profiles))
    least = language.least_likeness(told.filter(held_out & F.col("lang").isNotNull()))
    kept = told.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= least))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten or more documents share stay only where they first stand."""
    cleaned = line_dedup.drop_shared_lines(docs, least_docs=10, least_chars=1, keep_first=True)
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays: the one with the smallest id."""
    found = simhash.near_duplicates(docs, width=3, distance=2)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go, re-parameterised items included."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontamination.find_benchmark_items(docs, items).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, folder))
    return docs
