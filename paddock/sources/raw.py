"""Readers for raw drops.

A drop is everything delivered on one Sunday, named by its date (yyyy-MM-dd).
Two layouts are supported behind one interface, ``DropSource.read``:

* ``TableDrops``: one table per dataset (Parquet by default) in which every
  fact row carries the ``file_date`` of its drop. Dimension tables hold the
  full snapshot that every drop delivers. Restricting to some drops is a
  filter on ``file_date`` that Spark pushes into the scan.
* ``FolderDrops``: the upstream exchange layout ``<root>/<file_date>/<entry>``
  with CSV and JSON files. Restricting to some drops lists only their folders.

Both always read with the declared schemas of ``schemas.RAW_SCHEMAS``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import matches_glob
from paddock.sources.schemas import DIMENSIONS, FACTS, FILE_DATE, RAW_SCHEMAS, raw_table_schema

DATE_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             header: bool = True) -> DataFrame:
    """A CSV file, a folder of CSV parts or a wildcard path, with a declared schema."""
    return spark.read.schema(schema).option("header", header).csv(path)


def read_json_lines(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """JSON Lines, flat or nested, parsed permissively: a broken line is an all-NULL row."""
    return spark.read.schema(schema).json(path)


def read_multiline_json(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Multi-line JSON documents (an array of objects or one object per file).

    Such a file cannot be split, so parallelism comes from the number of files.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_matching(spark: SparkSession, folder: str, file_glob: str, fmt: str,
                  schema: T.StructType, **options) -> DataFrame:
    """Only the files of a folder whose names match a wildcard."""
    reader = spark.read.schema(schema).format(fmt).option("pathGlobFilter", file_glob)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def _date_filter(dates: Sequence[str] | None) -> Column | None:
    if dates is None:
        return None
    return F.col(FILE_DATE).isin(list(dates))


class DropSource:
    """Where raw drops come from. Subclasses implement ``read``."""

    def read(self, dataset: str, dates: Sequence[str] | None = None) -> DataFrame:
        """Raw rows of one dataset, camelCase columns; facts add ``file_date``.

        ``dates=None`` means every drop. Dimensions are snapshots and ignore
        ``dates`` beyond picking the snapshot of the latest listed drop.
        """
        raise NotImplementedError

    def snapshots(self, dataset: str, dates: Sequence[str] | None = None) -> DataFrame:
        """A dimension's raw rows as each of the drops delivered them.

        ``file_date`` names the drop; it is absent if all drops share one snapshot.
        """
        return self.read(dataset, dates)

    def read_pattern(self, dataset: str, pattern: str) -> DataFrame:
        """Fact rows of the drops whose date matches a '*'/'?' wildcard."""
        raise NotImplementedError

    def drop_dates(self) -> list[str]:
        """All drop dates, ascending: the distinct file_date values of the facts."""
        raise NotImplementedError


@dataclass
class TableDrops(DropSource):
    """Raw datasets stored as tables, facts carrying their ``file_date``."""

    spark: SparkSession
    paths: dict[str, str]
    fmt: str = "parquet"

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "TableDrops":
        """The eight datasets as ``<folder>/<dataset>.<fmt>``."""
        folder = folder.rstrip("/")
        return cls(spark, {d: f"{folder}/{d}.{fmt}" for d in FACTS + DIMENSIONS}, fmt)

    def table(self, dataset: str) -> DataFrame:
        return self.spark.read.schema(raw_table_schema(dataset)).format(self.fmt).load(self.paths[dataset])

    def read(self, dataset: str, dates: Sequence[str] | None = None) -> DataFrame:
        df = self.table(dataset)
        cond = _date_filter(dates) if dataset in FACTS else None
        return df if cond is None else df.where(cond)

    def read_pattern(self, dataset: str, pattern: str) -> DataFrame:
        return self.table(dataset).where(matches_glob(FILE_DATE, pattern))

    def drop_dates(self) -> list[str]:
        dates = None
        for fact in FACTS:
            d = self.table(fact).select(FILE_DATE).where(F.col(FILE_DATE).isNotNull()).distinct()
            dates = d if dates is None else dates.union(d)
        return sorted(r[0] for r in dates.distinct().collect())


# Dated-folder layout: the entry name and the kind of reader per dataset.
FOLDER_ENTRIES: dict[str, tuple[str, str]] = {
    "circuits": ("circuits.csv", "csv"),
    "races": ("races.csv", "csv"),
    "constructors": ("constructors.json", "json_lines"),
    "drivers": ("drivers.json", "json_lines"),
    "results": ("results.json", "json_lines"),
    "pit_stops": ("pit_stops.json", "multiline_json"),
    "lap_times": ("lap_times", "csv"),
    "qualifying": ("qualifying", "multiline_json"),
}


@dataclass
class FolderDrops(DropSource):
    """Drops laid out as ``<root>/<file_date>/<entry>`` in CSV and JSON.

    ``lap_times_header`` states whether lap-time parts start with a header line;
    it applies to every part, so a stray header row is read as a row of NULLs
    and is then rejected for its null key.
    """

    spark: SparkSession
    root: str
    lap_times_header: bool = False

    def entry_path(self, dataset: str, date: str) -> str:
        return f"{self.root.rstrip('/')}/{date}/{FOLDER_ENTRIES[dataset][0]}"

    def _read_paths(self, dataset: str, paths: list[str]) -> DataFrame:
        _, kind = FOLDER_ENTRIES[dataset]
        schema = RAW_SCHEMAS[dataset]
        if kind == "csv":
            header = self.lap_times_header if dataset == "lap_times" else True
            return read_csv(self.spark, paths, schema, header=header)
        if kind == "json_lines":
            return read_json_lines(self.spark, paths, schema)
        return read_multiline_json(self.spark, paths, schema)

    def _with_date(self, df: DataFrame) -> DataFrame:
        return df.withColumn(FILE_DATE, F.regexp_extract(F.col("_metadata.file_path"), DATE_IN_PATH, 1))

    def read(self, dataset: str, dates: Sequence[str] | None = None) -> DataFrame:
        dates = list(dates) if dates is not None else self.drop_dates()
        if dataset in DIMENSIONS:
            return self._read_paths(dataset, [self.entry_path(dataset, max(dates))])
        return self._read_dated(dataset, dates)

    def snapshots(self, dataset: str, dates: Sequence[str] | None = None) -> DataFrame:
        return self._read_dated(dataset, list(dates) if dates is not None else self.drop_dates())

    def _read_dated(self, dataset: str, dates: list[str]) -> DataFrame:
        paths = [self.entry_path(dataset, d) for d in dates if self._exists(self.entry_path(dataset, d))]
        if not paths:
            return self.spark.createDataFrame([], raw_table_schema(dataset))
        return self._with_date(self._read_paths(dataset, paths))

    def read_pattern(self, dataset: str, pattern: str) -> DataFrame:
        # A partial folder scan: the wildcard goes into the path itself.
        path = f"{self.root.rstrip('/')}/{pattern}/{FOLDER_ENTRIES[dataset][0]}"
        df = self._with_date(self._read_paths(dataset, [path]))
        return df.where(matches_glob(FILE_DATE, pattern))

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def drop_dates(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
        return sorted(n for n in names if re.fullmatch(r"\d{4}-\d{2}-\d{2}", n))

