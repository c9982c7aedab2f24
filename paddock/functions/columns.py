"""Column expressions shared by the jobs.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finishing places that score in the all-era scale: tenth scores 1, first 10.
SCORED_PLACES = 10

# Start times are read as this pattern, in the session's time zone.
START_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# A lap time text: minutes, two-digit seconds and three-digit milliseconds.
LAP_TIME_REGEX = r"^(\d+):([0-5]\d)\.(\d{3})$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    return F.concat(col(forename), F.lit(" "), col(surname))


def race_start(date: str | Column, time: str | Column) -> Column:
    """A race's start timestamp from its date and its 'HH:mm:ss' text.

    Text that does not parse (such as the \\N marker or TBC) gives NULL and
    never fails the job, whatever the session's ANSI setting.
    """
    text = F.concat(F.date_format(col(date), "yyyy-MM-dd"), F.lit(" "), col(time))
    return F.try_to_timestamp(text, F.lit(START_TIME_PATTERN))


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of an 'm:ss.mmm' lap time; NULL for anything else."""
    t = col(text)
    ok = t.rlike(LAP_TIME_REGEX)
    minutes = F.regexp_extract(t, LAP_TIME_REGEX, 1).cast("int")
    seconds = F.regexp_extract(t, LAP_TIME_REGEX, 2).cast("int")
    millis = F.regexp_extract(t, LAP_TIME_REGEX, 3).cast("int")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis).cast("int")


def top_ten_score(position: str | Column, places: int = SCORED_PLACES) -> Column:
    """The all-era score of a finish: places + 1 - position (10 for a win)."""
    return (F.lit(places + 1) - col(position)).cast("int")


def truncate_points(points: str | Column) -> Column:
    """Points narrowed to INT by truncation toward zero."""
    return col(points).cast("int")


def load_time(clock: _dt.datetime | None = None) -> Column:
    """The load time stamped on written rows: the query's start, or a fixed clock."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def glob_to_like(pattern: str) -> str:
    """A '*'/'?' wildcard pattern as a SQL LIKE pattern with '\\' as escape."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def matches_glob(value: str | Column, pattern: str) -> Column:
    """Whole-value, case-sensitive wildcard match of a string column."""
    return col(value).like(glob_to_like(pattern))

