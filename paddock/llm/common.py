"""What several corpus operators share: scratch storage, row identity and whole-text word splitting."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space, as bytes.split() and bytes.strip() treat it: tab to carriage return, and space.
WHITE = " \t\n\x0b\x0c\r"


def scratch_folder(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary one; a cluster session
    must name one, since executors cannot see each other's local folders.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="paddock-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, free: bool = False, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later jobs then neither recompute it nor depend on the executors that made it. With ``free``, executors also
    delete the shuffle files behind it, which nothing needs any more.
    """
    spark = df.sparkSession
    path, before = f"{scratch_folder(spark)}/stage-{uuid.uuid4().hex}", spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, str(free or before == "true").lower())
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes over the columns in both orders, which identify a row by its content.

    Rows equal in all the columns share a key, so whatever is decided for one holds for all of them.
    """
    return [F.xxhash64(*columns).alias("key_a"), F.xxhash64(*reversed(columns)).alias("key_b")]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are held as Python objects at a time."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the table has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_numbers(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of a text in order of appearance, and each word's number among them."""
    seen: dict[bytes, int] = {}
    number = seen.setdefault
    ids = np.fromiter((number(w, len(seen)) for w in words), np.int64, len(words))
    return list(seen), ids
