"""Token totals by source, language and tokenizer version, maintained by signed changes.

Every batch of changes turns into signed contributions: an inserted document
adds its tokens, a deleted one takes back what it had added, a revised one does
both. Totals are sums over the contributions of all committed batches, so
batches may arrive in any number without recounting the corpus. A batch counts
from the moment its commit is logged; applying it again changes nothing, and
what a stopped run left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import small_batches
from paddock.llm.tokens import word_ids

GROUPS = ["source", "lang", "tokenizer"]
_ENTRIES = "doc_id string, source string, lang string, tokenizer string, docs long, tokens long, run string"
_TOTALS = "source string, lang string, tokenizer string, docs long, tokens long, run string"


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokens) of every row; null texts have no tokens."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_ids(tokenizer)
        for batch in small_batches(batches):
            n = [len(vocabulary.of(t)) // 4 for t in batch.column(3).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(*(F.col(c).cast("string").alias(c) for c in ("doc_id", "source", "lang")), "text")
    return rows.mapInArrow(counted, "doc_id string, source string, lang string, tokens long")


class TokenTotals:
    """The totals kept in one folder of shared storage; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> TokenTotals:
        """Empty totals in a new folder; fails if the folder holds some already."""
        own = cls(spark, folder)
        for name, schema in (("entries", _ENTRIES), ("totals", _TOTALS), ("commits", "batch string, run string")):
            spark.createDataFrame([], schema).write.mode("error").parquet(f"{own.folder}/{name}")
        return own

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _committed(self, name: str, schema: str) -> DataFrame:
        """Rows of committed runs; there is one commit a batch."""
        return self._read(name, schema).join(self._read("commits", "batch string, run string").select("run"), "run")

    def apply(self, batch: str, changes: DataFrame, tokenizer: str, version: str) -> bool:
        """Commits a batch of changes; returns False, changing nothing, if it was committed before.

        ``changes`` holds doc_id, source, lang, text and ``change``: insert, delete or revise. Deletes and
        revisions take back all that earlier batches have counted for the id, under any tokenizer version;
        for unknown ids there is nothing to take back. Every inserted or revised row counts, repeated ones too.
        """
        if self._read("commits", "batch string, run string").filter(F.col("batch") == batch).count():
            return False
        run = uuid.uuid4().hex
        new = count_tokens(changes.filter("change IN ('insert', 'revise')"), tokenizer)
        new = new.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), F.lit(1).cast("long").alias("docs"), "tokens")
        gone = changes.filter("change IN ('delete', 'revise')").select(F.col("doc_id").cast("string").alias("doc_id")).distinct()
        old = self._committed("entries", _ENTRIES).join(gone, "doc_id", "left_semi").groupBy("doc_id", *GROUPS)
        old = old.agg((-F.sum("docs")).alias("docs"), (-F.sum("tokens")).alias("tokens")).filter("docs != 0")
        new.unionByName(old).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{self.folder}/entries")
        own = self._read("entries", _ENTRIES).filter(F.col("run") == run).groupBy(*GROUPS, "run")
        own = own.agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).select(*GROUPS, "docs", "tokens", "run")
        own.write.mode("append").parquet(f"{self.folder}/totals")
        commit = self.spark.createDataFrame([(batch, run)], "batch string, run string")
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, docs, tokens) of every group that has documents; nulls form groups of their own."""
        sums = self._committed("totals", _TOTALS).groupBy(*GROUPS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return sums.filter("docs != 0")
