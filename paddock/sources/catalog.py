"""Registering raw drops in the catalog, so they can be queried by name with SQL.

Nothing is copied: a registration points at the files where they are. For
the dated folder layout each dataset becomes an external CSV or JSON table
over the drop's files. For raw tables that carry ``file_date``, each dataset
becomes a view of its table restricted to the drop (dimensions in full).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.tables import create_database
from paddock.sources.raw import FOLDER_ENTRIES, DropSource, FolderDrops, TableDrops
from paddock.sources.schemas import DATASETS, EXTERNAL_SCHEMAS, FACTS, FILE_DATE, raw_table_schema


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_raw_tables(spark: SparkSession, source: DropSource, database: str, file_date: str,
                        location: str | None = None) -> DataFrame:
    """Drop and recreate one registration per raw dataset for one drop.

    Returns (table_name, row_count): the rows readable through each
    registration.
    """
    create_database(spark, database, location)
    counts = []
    for ds in DATASETS:
        name = f"`{database}`.`{ds}`"
        if spark.catalog.tableExists(f"{database}.{ds}"):
            kind = spark.catalog.getTable(f"{database}.{ds}").tableType
            spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
        if isinstance(source, FolderDrops):
            entry, kind = FOLDER_ENTRIES[ds]
            path = source.entry_path(ds, file_date)
            if kind == "csv":
                header = source.lap_times_header if ds == "lap_times" else True
                opts = f"path '{path}', header '{str(header).lower()}'"
                fmt = "csv"
            else:
                opts = f"path '{path}', multiLine '{str(kind == 'multiline_json').lower()}'"
                fmt = "json"
            spark.sql(f"CREATE TABLE {name} ({_ddl(EXTERNAL_SCHEMAS[ds])}) USING {fmt} OPTIONS ({opts})")
        elif isinstance(source, TableDrops):
            path = source.paths[ds]
            external = {f.name: f.dataType for f in EXTERNAL_SCHEMAS[ds].fields}
            cols = ", ".join(
                f"try_cast(`{f.name}` AS {external[f.name].simpleString()}) AS `{f.name}`"
                if f.name in external and external[f.name] != f.dataType else f"`{f.name}`"
                for f in raw_table_schema(ds).fields)
            where = f" WHERE `{FILE_DATE}` = '{file_date}'" if ds in FACTS else ""
            spark.sql(f"CREATE VIEW {name} AS SELECT {cols} FROM {source.fmt}.`{path}`{where}")
        else:
            raise TypeError(f"cannot register {type(source).__name__}")
        counts.append((ds, spark.table(f"{database}.{ds}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
