"""Per-drop acceptance rules for fact rows, and the latest version per key.

Every rule works inside one drop (``file_date``), so a whole history of drops
can be checked in a single pass and gives the same survivors as checking each
drop on its own. Rows that are set aside keep all their columns plus a
``reason`` column:

* ``null_key``: a key column is NULL.
* ``repeat``: an extra copy of an exactly repeated row; one copy goes on.
* ``conflict``: the key has two or more different rows in the drop; all of
  them are set aside, so the stored version stays as it was.
* ``duplicate_driver`` (results): another row of the drop for the same race
  and driver has a lower result id.
* ``duplicate_key`` (results): another surviving row of the drop has the same
  result key; the first in a fixed column order is kept.

``decide_*`` collapses exact repeats and judges each distinct row with windows
over its key. The result, one row per distinct row with its copy count and
status, is small enough to stage once; ``kept_rows`` and ``rejected_rows`` read
it without repeating the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.schemas import FILE_DATE

REASON = "reason"
COPIES = "_copies"
STATUS = "_status"
LATEST = "_latest"
FIRST = "_first"
KEPT = "kept"


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _order_all(df: DataFrame, first: Sequence[str], skip: Sequence[str] = ()) -> list[Column]:
    """A total order over a row's values: the named columns, then all others."""
    rest = [c for c in df.columns if c not in set(first) | set(skip)]
    return [F.col(c).asc_nulls_first() for c in list(first) + rest]


def collapse_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row, with the number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def together(df: DataFrame, cluster: Sequence[str], ranges: bool = False) -> DataFrame:
    """Rows with equal ``cluster`` values on one task; with ``ranges``, rows with neighbouring values as well."""
    return df.repartitionByRange(*cluster) if ranges else df.repartition(*cluster)


def decide_keyed(df: DataFrame, key: Sequence[str], cluster: Sequence[str] | None = None, ranges: bool = False) -> DataFrame:
    """Distinct rows with a non-null key, their copies and status (kept or conflict).

    ``cluster`` (columns of the key, by default all of it) is the one
    partitioning used by every window here; later steps grouped by it
    or by a finer key reuse it without another shuffle. All windows share one
    sort, which goes to disk when it must, however many copies a row has.
    """
    rows = together(df.where(~any_null(key)), cluster or key, ranges)
    rest = [c for c in df.columns if c not in (*key, FILE_DATE)] or [FILE_DATE]
    drop = Window.partitionBy(*key, FILE_DATE).orderBy(*rest)
    n, whole = F.count(F.lit(1)), drop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Copies share a rank, and the running count at each of them includes them all.
    counted = (rows.withColumns({"_rows": n.over(whole), "_rank": F.rank().over(drop), "_row": F.row_number().over(drop), COPIES: n.over(drop)})
               .where("_row = _rank").withColumn(COPIES, F.col(COPIES) - F.col("_rank") + 1))
    status = F.when(F.col(COPIES) == F.col("_rows"), F.lit(KEPT)).otherwise(F.lit("conflict"))
    return _mark_latest(counted.withColumn(STATUS, status).drop("_rows", "_rank", "_row"), key)


def _mark_latest(decided: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag the kept rows of the latest (``_latest``) and the first drop (``_first``) of each key."""
    dated = decided.withColumn("_kept_in", F.when(F.col(STATUS) == KEPT, F.col(FILE_DATE)))
    # A key has at most one kept row a drop. Looking for the next one costs far less than comparing all.
    alone = lambda towards: F.expr(f"_kept_in IS NOT NULL AND {towards}(_kept_in) IGNORE NULLS OVER "
                                   f"(PARTITION BY {', '.join(key)} ORDER BY {FILE_DATE}) IS NULL")
    return dated.withColumns({LATEST: alone("lead"), FIRST: alone("lag")}).drop("_kept_in")


def decide_results(df: DataFrame, ranges: bool = False) -> DataFrame:
    """Distinct results rows with a non-null key, their copies and status.

    Status is kept, duplicate_driver (a lower resultId exists for the same
    race and driver in the drop) or duplicate_key (the same result key
    survives twice in the drop; the first in column order stays). Every rule
    groups within one race, so one partitioning by race serves all the
    windows; a race's rows are bounded by the cars that start it.
    """
    key = ["resultId", "raceId"]
    collapsed = collapse_repeats(together(df.where(~any_null(key)), ["raceId"], ranges))
    lowest = F.min("resultId").over(Window.partitionBy(FILE_DATE, "raceId", "driverId"))
    ranked = collapsed.withColumn("_lowest", lowest)
    order = _order_all(collapsed, ["driverId"], key + [FILE_DATE, COPIES])
    by_key = Window.partitionBy(*key, FILE_DATE).orderBy(
        (F.col("resultId") != F.col("_lowest")).asc(), *order)
    numbered = ranked.withColumn("_rn", F.row_number().over(by_key))
    status = (F.when(F.col("resultId") > F.col("_lowest"), F.lit("duplicate_driver"))
              .when(F.col("_rn") > 1, F.lit("duplicate_key"))
              .otherwise(F.lit(KEPT)))
    return _mark_latest(numbered.withColumn(STATUS, status).drop("_lowest", "_rn"), key)


def kept_rows(decided: DataFrame) -> DataFrame:
    """The surviving rows: one copy of each kept distinct row, every drop."""
    return decided.where(F.col(STATUS) == KEPT).drop(COPIES, STATUS, LATEST, FIRST)


def latest_rows(decided: DataFrame) -> DataFrame:
    """The surviving row of each key from its latest drop: the table after all the drops."""
    return decided.where(F.col(LATEST)).drop(COPIES, STATUS, LATEST, FIRST)


def rejected_rows(raw: DataFrame, decided: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every set-aside raw row once, with its reason.

    Null-key rows come from ``raw``; extra copies are repeats; the remaining
    copy of a rejected distinct row carries its status as the reason.
    """
    null_rows = raw.where(any_null(key)).withColumn(REASON, F.lit("null_key"))
    extra = (decided.where(F.col(COPIES) > 1)
             .withColumn("_n", F.explode(F.sequence(F.lit(2), F.col(COPIES))))
             .drop("_n", COPIES, STATUS, LATEST, FIRST).withColumn(REASON, F.lit("repeat")))
    judged = decided.where(F.col(STATUS) != KEPT).withColumn(REASON, F.col(STATUS)).drop(COPIES, STATUS, LATEST, FIRST)
    return null_rows.unionByName(extra).unionByName(judged)


def keyed_survivors(df: DataFrame, key: Sequence[str],
                    cluster: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows kept and rows set aside under the null-key, repeat and conflict rules."""
    decided = decide_keyed(df, key, cluster)
    return kept_rows(decided), rejected_rows(df, decided, key)


def result_survivors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows kept and set aside by the results rules, drop by drop."""
    decided = decide_results(df)
    return kept_rows(decided), rejected_rows(df, decided, ["resultId", "raceId"])


def latest_per_key(df: DataFrame, key: Sequence[str], order: str = FILE_DATE) -> DataFrame:
    """The row with the greatest ``order`` value for each key.

    When the input is not yet partitioned by the key, the
    ``row_number() == 1`` filter lets Spark keep only the best row per key
    within each input partition before the shuffle.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
