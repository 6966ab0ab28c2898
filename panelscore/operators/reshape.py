"""Reshaping: wide day columns to rows, day calendars, per-key totals.

Wide series are unpivoted with one generator over the array of a row's values. Each value's
position gives its date from a literal array, so the plan carries no per-row string parsing
of column names. Aggregations over wide tables are done before the unpivot where the
semantics allow, which shrinks what is shuffled by the number of days.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_COLUMN = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")


def wide_day_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(column, date) of every ``d_YYYY_MM_DD`` column of ``df``, in date order."""
    found = []
    for name in df.columns:
        m = DAY_COLUMN.match(name)
        if m:
            found.append((name, dt.date(int(m[1]), int(m[2]), int(m[3]))))
    return sorted(found, key=lambda p: p[1])


def melt_dates(
    df: DataFrame,
    ids: Sequence[str],
    day_cols: Sequence[tuple[str, dt.date]] | None = None,
    period: str = "obs_date",
    value: str = "value",
) -> DataFrame:
    """One row per input row and day column: ``ids``, ``period`` (date), ``value``.
    NULL cells are kept."""
    day_cols = list(day_cols) if day_cols is not None else wide_day_columns(df)
    # The values are gathered before the generator, not in it: one method with both is too long for
    # the JVM to compile well, and every row made would pay for that.
    values = F.array(*[F.col(name).cast("double") for name, _ in day_cols])
    days = F.array(*[F.lit(day) for _, day in day_cols])
    long = df.select(*ids, values.alias("_values")).select(*ids, F.posexplode("_values").alias("_day", value))
    return long.select(*ids, F.get(days, F.col("_day")).alias(period), value)


def date_spine(start: dt.date, end: dt.date) -> Column:
    """``array<date>`` of every day from ``start`` to ``end`` inclusive."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def daily_sums_wide(
    df: DataFrame,
    keys: Sequence[str],
    day_cols: Sequence[tuple[str, dt.date]],
) -> DataFrame:
    """Sum every day column per ``keys`` in one aggregate (NULLs ignored, NULL when all
    are NULL), keeping the wide shape: the shuffle carries one row per key and map task."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name, _ in day_cols])


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row, for tables whose repeated rows are exact copies of each
    other (rows equal in their id are equal everywhere).

    A hash aggregate on the whole row drops the copies map-side before the shuffle, with
    no sort and no per-column buffers (``first`` over strings would force a sort-based
    aggregate)."""
    return df.distinct()


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """As :func:`drop_exact_copies`, for wide tables in which few rows repeat and copies share ``key``.

    Only the keys are shuffled to find those that repeat. All other rows pass straight on; the
    few rows of repeated keys are read again and made distinct. A NULL key is a key too."""
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    same = df[key].eqNullSafe(repeated["_key"])
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").distinct())
