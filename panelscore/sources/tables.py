"""Explicit schemas of the raw collector tables and a reader that enforces them.

Every source is read with its declared schema, so a file whose columns drift fails at
the scan instead of silently changing types further down the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Study calendars of the two wide series, as the collectors deliver them.
CASE_SERIES_DAYS = (dt.date(2020, 1, 22), dt.date(2020, 4, 20))
VISIT_SERIES_DAYS = (dt.date(2020, 3, 1), dt.date(2020, 3, 21))


def day_column(day: dt.date) -> str:
    """Name of a wide day column: ``d_`` then year_month_day."""
    return day.strftime("d_%Y_%m_%d")


def day_columns(first: dt.date, last: dt.date) -> list[tuple[str, dt.date]]:
    """(column name, date) for every day from ``first`` to ``last`` inclusive."""
    days = (last - first).days + 1
    return [(day_column(first + dt.timedelta(i)), first + dt.timedelta(i)) for i in range(days)]


def _fields(*spec: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in spec]


S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "provinces": T.StructType(_fields(
        ("geo_code", S), ("country_code", S), ("country", S), ("latitude", D),
        ("longitude", D), ("state_code", S), ("state_name", S), ("state_latitude", D),
        ("state_longitude", D))),
    "search_terms": T.StructType(_fields(("position", I), ("term", S))),
    "county_capacity": T.StructType(_fields(
        ("fips", S), ("state_name", S), ("geo_code", S), ("icu_beds", D),
        ("total_population", D), ("population_60_plus", D))),
    "case_series_wide": T.StructType(
        _fields(("uid", L), ("fips", S), ("admin2", S), ("province_state", S), ("measure", S))
        + _fields(*[(name, D) for name, _ in day_columns(*CASE_SERIES_DAYS)])),
    "visit_series_wide": T.StructType(
        _fields(("uid", L), ("fips", S), ("venue", S))
        + _fields(*[(name, D) for name, _ in day_columns(*VISIT_SERIES_DAYS)])),
    "air_pages": T.StructType(_fields(
        ("page_id", L), ("region_id", S), ("kind", S), ("status", I), ("fetched_at", TS),
        ("html", S))),
    "trend_responses": T.StructType(_fields(
        ("response_id", L), ("kind", S), ("geo", S), ("time_window", S), ("status", I),
        ("fetched_at", TS), ("body", S))),
    "model_rows": T.StructType(_fields(
        ("row_id", L), ("geo_code", S), ("obs_date", T.DateType()), ("mortality_rate", D),
        ("latitude", D), ("residents_60_per_icu_bed", D), ("mask", D), ("face_mask", D),
        ("covid_19", D), ("coronavirus", D), ("sanitizer", D), ("air_quality", D))),
    "panel_handoffs": T.StructType(_fields(("file_id", L), ("file_name", S), ("content", S))),
    "events": T.StructType(_fields(
        ("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L), ("event_type", S),
        ("value", D), ("props", S))),
    "customer": T.StructType(_fields(
        ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D),
        ("c_mktsegment", S))),
}


def table_path(source_dir: str, name: str) -> str:
    """Path of a raw table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
