"""Data-quality and load-audit reports over the raw drops and the load history.

These answer "what did the loads do?": which rows were set aside and why,
which facts point at unknown dimensions, which results were corrected later,
what each drop changed, and which presentation rows went stale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.quality import any_null, collapse_repeats, COPIES, REASON
from paddock.plans import ingest, presentation
from paddock.plans.current import Snapshot
from paddock.plans.current_sql import CALCULATED_AFTER_SQL, DIMENSIONS_SQL, RESULTS_BY_DROP_SQL, sql_with
from paddock.sources.raw import DropSource
from paddock.sources.schemas import FACTS, FILE_DATE

CHECKS = ("rows", "null_key", "repeat", "conflict", "orphan")

# Which dimension each fact column must point into.
REFERENCES = {
    "results": (("raceId", "races", "raceId"), ("driverId", "drivers", "driverId"),
                ("constructorId", "constructors", "constructorId")),
    "pit_stops": (("raceId", "races", "raceId"), ("driverId", "drivers", "driverId")),
    "lap_times": (("raceId", "races", "raceId"), ("driverId", "drivers", "driverId")),
    "qualifying": (("raceId", "races", "raceId"), ("driverId", "drivers", "driverId"),
                   ("constructorId", "constructors", "constructorId")),
    "races": (("circuitId", "circuits", "circuitId"),),
}


class DropRejected(RuntimeError):
    """A drop failed validation beyond the configured threshold."""


def _orphan_flag(df: DataFrame, source: DropSource, refs) -> DataFrame:
    """``df`` with ``_orphan``: some non-null reference is unknown to its dimension."""
    flag = F.lit(False)
    for i, (col, dim, dim_col) in enumerate(refs):
        known = source.read(dim).select(F.col(dim_col).alias(f"_k{i}")).where(F.col(f"_k{i}").isNotNull()).distinct()
        df = df.join(known, df[col] == known[f"_k{i}"], "left")
        flag = flag | (F.col(col).isNotNull() & F.col(f"_k{i}").isNull())
    return df.withColumn("_orphan", flag)


def validate_drop(source: DropSource, file_date: str) -> DataFrame:
    """Counts per fact table of rows, null keys, exact repeats, conflicting keys and orphans."""
    out = None
    for table in FACTS:
        key = list(ingest.SPECS[table].raw_key)
        raw = source.read(table, [file_date])
        distinct = collapse_repeats(raw)
        counts = [
            ("rows", raw.agg(F.count(F.lit(1)).alias("n"))),
            ("null_key", raw.agg(F.count(F.when(any_null(key), True)).alias("n"))),
            ("repeat", distinct.agg(F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).alias("n"))),
            ("conflict", distinct.where(~any_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_v"))
             .agg(F.count(F.when(F.col("_v") > 1, True)).alias("n"))),
            ("orphan", _orphan_flag(raw, source, REFERENCES[table])
             .agg(F.count(F.when(F.col("_orphan"), True)).alias("n"))),
        ]
        for check, df in counts:
            row = df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                            F.col("n").cast("long").alias("row_count"))
            out = row if out is None else out.unionByName(row)
    return out


@dataclass
class Threshold:
    """Largest share of a table's rows that a check may flag before the drop is rejected."""

    max_share: float = 0.05
    checks: Sequence[str] = ("null_key", "conflict", "orphan")
    fail: bool = True


def enforce(spark: SparkSession, counts: DataFrame, audit_table: str | None,
            threshold: Threshold = Threshold()) -> list[str]:
    """Write the counts to an audit table and fail or warn on checks over the threshold."""
    rows = counts.collect()  # 20 rows: four tables by five checks
    if audit_table:
        counts.withColumn("checked_at", F.current_timestamp()).write.mode("append").format("parquet").saveAsTable(audit_table)
    total = {r["table_name"]: r["row_count"] for r in rows if r["check"] == "rows"}
    problems = [f"{r['table_name']}.{r['check']}={r['row_count']}" for r in rows
                if r["check"] in threshold.checks and total.get(r["table_name"])
                and r["row_count"] / total[r["table_name"]] > threshold.max_share]
    if problems and threshold.fail:
        raise DropRejected("; ".join(problems))
    return problems


def quarantine_results(snapshot: Snapshot) -> DataFrame:
    """Every raw results row that the loads set aside, with the reason."""
    rejected = snapshot.rejected("results")
    return rejected.select(FILE_DATE, "resultId", "raceId", "driverId", REASON)


def orphan_facts(source: DropSource) -> DataFrame:
    """Non-null references unknown to their dimension, with the rows carrying each."""
    out = None
    for table, refs in REFERENCES.items():
        raw = source.read(table)
        for col, dim, dim_col in refs:
            known = source.read(dim).select(F.col(dim_col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
            counts = raw.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id")).agg(
                F.count(F.lit(1)).alias("rows"))
            miss = (counts.join(known, counts["missing_id"] == known["_id"], "left_anti")
                    .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                            "missing_id", "rows"))
            out = miss if out is None else out.unionByName(miss)
    return out


def late_corrections(snapshot: Snapshot) -> DataFrame:
    """Results stored by two or more drops: first and latest version side by side."""
    versions = snapshot.results_by_drop
    value = F.struct(F.col(FILE_DATE).alias("d"), "position", "points")
    per_key = versions.groupBy("result_id", "race_id").agg(
        F.min_by(value, F.col(FILE_DATE)).alias("f"), F.max_by(value, F.col(FILE_DATE)).alias("l"),
        F.countDistinct(FILE_DATE).alias("versions"))
    return per_key.where(F.col("versions") >= 2).select(
        "result_id", "race_id", F.col("f.d").alias("first_drop"), F.col("l.d").alias("last_drop"),
        "versions", F.col("f.position").alias("position_before"), F.col("l.position").alias("position_after"),
        F.col("f.points").alias("points_before"), F.col("l.points").alias("points_after"))


def drop_change_summary(snapshot: Snapshot) -> DataFrame:
    """Per drop: result keys inserted, updated and left identical, and rows set aside."""
    versions = snapshot.results_by_drop
    value_cols = [c for c in ingest.columns_of("results") if c not in ingest.AUDIT_A]
    w = Window.partitionBy("result_id", "race_id").orderBy(FILE_DATE)
    cmp = versions.select("result_id", "race_id", FILE_DATE, F.struct(*value_cols).alias("v")) \
        .withColumn("prev", F.lag("v").over(w))
    kinds = cmp.groupBy(FILE_DATE).agg(
        F.count(F.when(F.col("prev").isNull(), True)).alias("inserted"),
        F.count(F.when(F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(F.col("v")), True)).alias("updated"),
        F.count(F.when(F.col("prev").isNotNull() & F.col("prev").eqNullSafe(F.col("v")), True)).alias("unchanged"))
    rejected = snapshot.rejected("results").groupBy(FILE_DATE).agg(F.count(F.lit(1)).alias("quarantined"))
    return (kinds.join(rejected, FILE_DATE, "full_outer")
            .select(FILE_DATE, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in ("inserted", "updated", "unchanged", "quarantined")]))


def load_audit_counts(snapshot: Snapshot) -> DataFrame:
    """Per drop: scored rows staged, and rows stored in calculated_race_results after it."""
    staged = snapshot.scored_by_drop
    per_drop = staged.groupBy(FILE_DATE).agg(F.count(F.lit(1)).alias("staged_rows"))
    first = staged.groupBy("driver_id", "race_id").agg(F.min(FILE_DATE).alias(FILE_DATE))
    new_keys = first.groupBy(FILE_DATE).agg(F.count(F.lit(1)).alias("new_keys"))
    drops = snapshot.raw("results").select(FILE_DATE).distinct()
    # One row per drop: a window over all drops is bounded by the calendar.
    w = Window.orderBy(FILE_DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (drops.join(per_drop, FILE_DATE, "left").join(new_keys, FILE_DATE, "left")
            .select(FILE_DATE, F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long").alias("staged_rows"),
                    F.sum(F.coalesce(F.col("new_keys"), F.lit(0))).over(w).cast("long").alias("stored_rows")))


def _key_text(cols: Sequence[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def stale_presentation_rows(snapshot: Snapshot) -> DataFrame:
    """Stored presentation keys that a full recomputation would not produce."""
    s = snapshot
    rebuilt_rr = presentation.race_results_rebuild(s.results, s.races, s.circuits, s.drivers, s.constructors)
    stored_rr = s.race_results
    checks = [
        ("race_results", stored_rr, rebuilt_rr, ["driver_name", "race_id"]),
        ("driver_standings", presentation.driver_standings(stored_rr),
         presentation.driver_standings(rebuilt_rr), ["race_year", "driver_name"]),
        ("constructor_standings", presentation.constructor_standings(stored_rr),
         presentation.constructor_standings(rebuilt_rr), ["race_year", "team"]),
        ("calculated_race_results", s.calculated_race_results,
         presentation.scored_rows(s.results, s.races, s.drivers, s.constructors), ["driver_id", "race_id"]),
    ]
    out = None
    for name, stored, rebuilt, key in checks:
        st = stored.select(*key)
        rb = rebuilt.select(*key).distinct()
        cond = None
        for k in key:
            c = st[k].eqNullSafe(rb[k])
            cond = c if cond is None else cond & c
        stale = st.join(rb, cond, "left_anti").select(F.lit(name).alias("table_name"), _key_text(key).alias("key_text"))
        out = stale if out is None else out.unionByName(stale)
    return out.distinct()


def lap_times_by_drop_pattern(source: DropSource, pattern: str) -> DataFrame:
    """Raw lap-time rows of the drops whose date matches a '*'/'?' wildcard."""
    return source.read_pattern("lap_times", pattern).select(
        "raceId", "driverId", "lap", "position", "time", "milliseconds", FILE_DATE)


def export_processed_parquet(spark: SparkSession, snapshot: Snapshot, root: str) -> DataFrame:
    """Write the four processed dimensions as plain Parquet folders, races by season."""
    from paddock.operators.tables import write_parquet

    counts = []
    for ds in ("circuits", "races", "constructors", "drivers"):
        path = f"{root.rstrip('/')}/{ds}"
        part = [ingest.SPECS[ds].partition] if ingest.SPECS[ds].partition else []
        write_parquet(snapshot.dimension(ds), path, part)
        counts.append((ds, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------------------
# The same reports stated in SQL over the raw tables, for checking the plans.

ORPHAN_FACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS missing_id, count(*) AS rows "
    f"FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {dim_col} FROM {dim} WHERE {dim_col} IS NOT NULL) GROUP BY {col}"
    for table, refs in REFERENCES.items() for col, dim, dim_col in refs)

_RAW_RESULT_COLUMNS = ("resultId, raceId, driverId, constructorId, number, grid, position, positionText, "
                       "positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, "
                       "fastestLapSpeed, statusId, file_date")

QUARANTINE_RESULTS_SQL = f"""
SELECT file_date, resultId, raceId, driverId, 'null_key' AS reason FROM results
WHERE resultId IS NULL OR raceId IS NULL
UNION ALL
SELECT file_date, resultId, raceId, driverId, 'repeat' FROM (
  SELECT *, row_number() OVER (PARTITION BY {_RAW_RESULT_COLUMNS}) AS rn FROM results
  WHERE resultId IS NOT NULL AND raceId IS NOT NULL) WHERE rn > 1
UNION ALL
SELECT file_date, resultId, raceId, driverId, 'duplicate_driver' FROM (
  SELECT *, min(resultId) OVER (PARTITION BY file_date, raceId, driverId) AS lo
  FROM (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL))
WHERE resultId > lo
UNION ALL
SELECT file_date, resultId, raceId, driverId, 'duplicate_key' FROM (
  SELECT *, row_number() OVER (
    PARTITION BY file_date, resultId, raceId
    ORDER BY driverId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
             position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
             laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
             rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST, statusId NULLS FIRST) AS rn
  FROM (SELECT *, min(resultId) OVER (PARTITION BY file_date, raceId, driverId) AS lo
        FROM (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL))
  WHERE resultId = lo)
WHERE rn > 1"""

LATE_CORRECTIONS_SQL = sql_with(RESULTS_BY_DROP_SQL, body="""
SELECT resultId AS result_id, raceId AS race_id, min(file_date) AS first_drop, max(file_date) AS last_drop,
       count(DISTINCT file_date) AS versions,
       arg_min({'p': position, 'x': points}, file_date).p AS position_before,
       arg_max({'p': position, 'x': points}, file_date).p AS position_after,
       arg_min({'p': position, 'x': points}, file_date).x AS points_before,
       arg_max({'p': position, 'x': points}, file_date).x AS points_after
FROM results_by_drop GROUP BY resultId, raceId HAVING count(DISTINCT file_date) >= 2""")

DROP_CHANGE_SUMMARY_SQL = sql_with(RESULTS_BY_DROP_SQL, body="""
, versions AS (
  SELECT file_date, v, lag(v) OVER (PARTITION BY resultId, raceId ORDER BY file_date) AS prev FROM (
    SELECT resultId, raceId, file_date,
           {'a': driverId, 'b': constructorId, 'c': number, 'd': grid, 'e': position, 'f': positionText,
            'g': positionOrder, 'h': points, 'i': laps, 'j': time, 'k': milliseconds, 'l': fastestLap,
            'm': rank, 'n': fastestLapTime, 'o': fastestLapSpeed} AS v
    FROM results_by_drop)),
kinds AS (
  SELECT file_date, count(*) FILTER (WHERE prev IS NULL) AS inserted,
         count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM v) AS updated,
         count(*) FILTER (WHERE prev IS NOT NULL AND prev IS NOT DISTINCT FROM v) AS unchanged,
         count(*) AS kept
  FROM versions GROUP BY file_date),
raw AS (SELECT file_date, count(*) AS n FROM results GROUP BY file_date)
SELECT raw.file_date, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(unchanged, 0) AS unchanged, raw.n - coalesce(kept, 0) AS quarantined
FROM raw LEFT JOIN kinds ON raw.file_date = kinds.file_date""").replace("\n\n, versions", ",\nversions")

LOAD_AUDIT_COUNTS_SQL = sql_with(RESULTS_BY_DROP_SQL, DIMENSIONS_SQL, CALCULATED_AFTER_SQL, body="""
, drops AS (SELECT DISTINCT file_date FROM results),
staged AS (SELECT file_date, count(*) AS n FROM scored_by_drop GROUP BY file_date),
new_keys AS (SELECT file_date, count(*) AS n FROM (
  SELECT min(file_date) AS file_date FROM scored_by_drop GROUP BY driver_id, race_id) GROUP BY file_date)
SELECT d.file_date, coalesce(s.n, 0) AS staged_rows,
       CAST(sum(coalesce(k.n, 0)) OVER (ORDER BY d.file_date) AS BIGINT) AS stored_rows
FROM drops d LEFT JOIN staged s ON d.file_date = s.file_date LEFT JOIN new_keys k ON d.file_date = k.file_date
""").replace("\n\n, drops", ",\ndrops")



def lap_times_by_drop_pattern_sql(pattern: str) -> str:
    like = pattern.replace("*", "%").replace("?", "_")
    return f"SELECT raceId, driverId, lap, position, time, milliseconds, file_date FROM lap_times WHERE file_date LIKE '{like}'"
