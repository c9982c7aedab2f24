"""The corpus pipeline: each stage takes what the one before kept."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import COLUMNS, odd_rows


def test_stages_keep_the_columns_and_thin_the_documents(spark, sf001):
    docs = spark.createDataFrame(odd_rows(), COLUMNS).selectExpr("*", "length(text) AS n_chars")
    kept = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, sf001))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[0] == len(odd_rows()) - 5
    # Copies lose their lines to the first of them; one empty document stands for all that are left without text.
    assert docs.filter("doc_id BETWEEN 100 AND 111").count() <= 1 and docs.filter("doc_id = 1").count() == 1


def test_runs_over_a_folder(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0.5 * n < packed.select("doc_id").distinct().count() < n


def test_foreign_documents_go_and_missing_labels_are_filled(spark, sf001):
    """The foreign texts are made up: real ones with every letter moved on by eight, and some in other scripts."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    moved = F.translate(F.lower("text"), "abcdefghijklmnopqrstuvwxyz", "ijklmnopqrstuvwxyzabcdefgh")
    long = docs.filter("length(text) > 60")
    foreign = long.filter("doc_id % 10 = 0").withColumn("text", moved).withColumn("lang", F.lit(None).cast("string"))
    script = long.filter("doc_id % 50 = 0").withColumn("text", F.translate(F.lower("text"), "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщ"))
    unlabelled = docs.withColumn("lang", F.when(F.col("doc_id") % 7 != 0, F.col("lang")))
    mixed = unlabelled.union(foreign.withColumn("doc_id", F.col("doc_id") + 10**6)).union(script.withColumn("doc_id", F.col("doc_id") + 10**7).withColumn("lang", F.lit(None)))
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, mixed, sf001).collect()}
    want = {r.doc_id: r.lang for r in docs.filter("text RLIKE '[A-Za-z]'").collect()}
    assert got.keys() == want.keys()
    assert sum(got[i] == lang for i, lang in want.items()) >= 0.99 * len(want)


def test_an_empty_table_and_one_without_labels(spark, sf001):
    docs = spark.createDataFrame([(1, "Some words.", None, None)], COLUMNS)
    assert corpus_pipeline.identify_language(spark, docs, sf001).count() == 1
    for _, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs.limit(0), sf001).count() == 0
