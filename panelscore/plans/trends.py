"""Search-interest jobs: raw API bodies to keyword scores per state and day.

For each country and day the collector first asks for the explore widgets (whose
``GEO_MAP`` widget carries a token) and then for interest by region, a ``geoMapData``
array of regions with one score per keyword. Bodies start with junk characters; some
requests are throttled and retried, some are fetched weeks late, cut off, empty, or
delivered twice.

Bodies are parsed with ``from_json`` against an explicit schema in the scan stage. The
winning response per (country, day) is chosen by one aggregate over compact response
rows, before any array is exploded.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators.reshape import date_spine
from panelscore.session import fresh_output
from panelscore.sources.parts import Replacement, read_parts, replace_parts
from panelscore.sources.jsonbody import (
    GEO_MAP_SCHEMA,
    WIDGETS_SCHEMA,
    first_where,
    is_parsed,
    parse_prefixed,
    window_start,
)
from panelscore.sources.tables import read_table

# Junk characters before the JSON of each kind of body.
PREFIX = {"widgets": 4, "geo_map": 5}
COLLECTION_DAYS = (dt.date(2020, 1, 20), dt.date(2020, 4, 21))
SCORE_NAMES = ("mask", "face_mask", "covid_19", "coronavirus", "sanitizer")


def score_column_names(terms: DataFrame, expected: int = 5) -> list[str]:
    """Column name of each keyword position: the term with non-alphanumerics as ``_``.
    The keyword table is a short fixed list, so it is read on the driver."""
    rows = terms.orderBy("position").limit(expected + 1).collect()
    if len(rows) > expected:
        raise ValueError(f"expected at most {expected} search terms")
    names = [re.sub(r"[^0-9a-zA-Z]+", "_", r["term"].strip()).lower() for r in rows]
    if [r["position"] for r in rows] != list(range(len(rows))):
        raise ValueError("search term positions must run 0, 1, 2, ...")
    return names


def parsed_widgets(responses: DataFrame) -> DataFrame:
    """Explore responses with their parsed body in ``j``."""
    w = responses.filter(F.col("kind") == "widgets")
    return w.withColumn("j", parse_prefixed("body", WIDGETS_SCHEMA, PREFIX["widgets"]))


def parsed_geo_maps(responses: DataFrame) -> DataFrame:
    """Interest-by-region responses with their parsed body in ``j``."""
    g = responses.filter(F.col("kind") == "geo_map")
    return g.withColumn("j", parse_prefixed("body", GEO_MAP_SCHEMA, PREFIX["geo_map"]))


def widget_tokens(responses: DataFrame) -> DataFrame:
    """The GEO_MAP widget's token per parsed explore response."""
    w = parsed_widgets(responses.filter(F.col("status") == 200))
    w = w.filter(is_parsed(F.col("j")) & F.col("j.widgets").isNotNull())
    geo = first_where(F.col("j.widgets"), "id", "GEO_MAP")
    return w.select(
        "response_id",
        "geo",
        window_start("time_window").alias("window_start"),
        geo["token"].alias("token"),
        F.get_json_object(geo["request"], "$.geo.country").alias("request_geo"),
        F.size("j.widgets").alias("n_widgets"),
    )


def geo_responses(responses: DataFrame) -> DataFrame:
    """Compact rows of the parsed 200 interest responses: ids, window and the array."""
    g = parsed_geo_maps(responses.filter(F.col("status") == 200)).filter(is_parsed(F.col("j")))
    return g.select(
        "response_id",
        "geo",
        "fetched_at",
        window_start("time_window").alias("window_start"),
        F.col("j.default.geoMapData").alias("regions"),
    )


def geo_rows(responses: DataFrame) -> DataFrame:
    """One row per parsed interest response and region element."""
    return geo_responses(responses).select(
        "response_id", "geo", "fetched_at", "window_start", F.inline("regions")
    ).select(
        "response_id",
        "geo",
        "fetched_at",
        "window_start",
        F.col("geoCode").alias("geo_code"),
        F.col("geoName").alias("geo_name"),
        F.col("value").alias("scores"),
    )


def bad_responses(responses: DataFrame) -> DataFrame:
    """Unusable responses with the first failing check: status, malformed, empty."""
    w = parse_prefixed("body", WIDGETS_SCHEMA, PREFIX["widgets"])
    g = parse_prefixed("body", GEO_MAP_SCHEMA, PREFIX["geo_map"])
    is_widgets = F.col("kind") == "widgets"
    parsed_ok = F.when(is_widgets, is_parsed(w)).otherwise(is_parsed(g))
    has_content = F.when(
        is_widgets, first_where(F.coalesce(w["widgets"], F.array()), "id", "GEO_MAP").isNotNull()
    ).otherwise(F.size(F.coalesce(g["default"]["geoMapData"], F.array())) > 0)
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(~parsed_ok, "malformed")
        .when(~has_content, "empty")
    )
    return responses.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def latest_usable(geo_resp: DataFrame) -> DataFrame:
    """Per (geo, window_start): the usable response (non-empty array) with the greatest
    fetched_at, then response_id, from compact response rows. One aggregate over
    compact rows, before any array is exploded."""
    usable = geo_resp.filter(F.size("regions") > 0)
    return usable.groupBy("geo", "window_start").agg(
        F.max_by(F.struct("response_id", "regions"), F.struct("fetched_at", "response_id")).alias("w")
    ).select("geo", "window_start", "w.response_id", "w.regions")


def interest_from_geo_responses(
    geo_resp: DataFrame, names: list[str], start: dt.date = COLLECTION_DAYS[0],
    end: dt.date = COLLECTION_DAYS[1],
) -> DataFrame:
    """Keyword scores per state and day from the winning response of each country-day;
    a code repeated within a response keeps its first element."""
    winners = latest_usable(geo_resp.filter(F.col("window_start").between(F.lit(start), F.lit(end))))
    elems = winners.select(
        "geo", "window_start", F.posexplode("regions").alias("pos", "r")
    ).filter(F.col("r.geoCode").isNotNull())
    first = elems.groupBy("geo", "window_start", F.col("r.geoCode").alias("geo_code")).agg(
        F.min_by(F.col("r.value"), "pos").alias("scores")
    )
    return first.select(
        "geo_code",
        F.col("window_start").alias("obs_date"),
        *[F.get("scores", i).alias(name) for i, name in enumerate(names)],
    )


def interest_daily(
    responses: DataFrame, names: list[str], start: dt.date = COLLECTION_DAYS[0],
    end: dt.date = COLLECTION_DAYS[1],
) -> DataFrame:
    """Keyword scores per state and day from raw responses."""
    picked = responses.filter(window_start("time_window").between(F.lit(start), F.lit(end)))
    return interest_from_geo_responses(geo_responses(picked), names, start, end)


def missing_days(
    responses: DataFrame, start: dt.date = COLLECTION_DAYS[0], end: dt.date = COLLECTION_DAYS[1]
) -> DataFrame:
    """Per country and collection day without a usable interest response: attempts that
    day (any status) and the status of the latest attempt."""
    calendar = responses.select("geo").distinct().select(
        "geo", F.explode(date_spine(start, end)).alias("window_start")
    )
    usable = geo_responses(responses).filter(F.size("regions") > 0).select(
        "geo", "window_start"
    ).distinct()
    attempts = (
        responses.filter(F.col("kind") == "geo_map")
        .withColumn("window_start", window_start("time_window"))
        .groupBy("geo", "window_start")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
        )
    )
    return (
        calendar.join(usable, ["geo", "window_start"], "left_anti")
        .join(attempts, ["geo", "window_start"], "left")
        .select(
            "geo",
            "window_start",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            "last_status",
        )
    )


# ---------------------------------------------------------------------------- jobs


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trend_responses")


def _names(spark: SparkSession, source_dir: str) -> list[str]:
    return score_column_names(read_table(spark, source_dir, "search_terms"))


def trend_widget_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GEO_MAP widget's token per parsed explore response."""
    return widget_tokens(_responses(spark, source_dir))


def trend_geo_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per interest response and region element."""
    return geo_rows(_responses(spark, source_dir))


def trend_bad_responses(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Writes the quarantined responses (bodies included) and returns them read back."""
    quarantined = bad_responses(_responses(spark, source_dir))
    out = out or fresh_output(spark, "trend_bad_responses")
    quarantined.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(
        "response_id", "kind", "geo", "time_window", "status", "fetched_at", "reason"
    )


def search_interest_daily(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: the state-day search factors, written ordered by date then code."""
    daily = interest_daily(_responses(spark, source_dir), _names(spark, source_dir))
    out = out or fresh_output(spark, "search_interest_daily")
    daily.orderBy("obs_date", "geo_code").write.mode("errorifexists").parquet(out)
    return spark.read.schema(daily.schema).parquet(out)


def trend_missing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-days without a usable interest response, with attempts."""
    return missing_days(_responses(spark, source_dir))


def append_interest_days(
    spark: SparkSession, source_dir: str, table: str, days: list[dt.date]
) -> None:
    """Compute the given collection days from the whole response table and replace
    their ``obs_date`` partitions of ``table`` in one commit; other days are left untouched, so days
    can run in any order and a rerun replaces instead of adding. A run that stops at any
    point leaves every day as it was."""
    responses = _responses(spark, source_dir)
    prefixes = sorted({d.isoformat() for d in days})
    picked = responses.filter(F.substring("time_window", 1, 10).isin(prefixes))
    daily = interest_daily(picked, _names(spark, source_dir))
    asked = spark.createDataFrame([(d,) for d in days], "obs_date date")
    replace_parts(spark, table, Replacement("days", daily, "obs_date", asked))


def interest_daily_append(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Run every collection day into a day-partitioned table and read it back."""
    table = table or fresh_output(spark, "interest_daily")
    first, last = COLLECTION_DAYS
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    append_interest_days(spark, source_dir, table, days)
    return read_interest_table(spark, table, _names(spark, source_dir))


def read_interest_table(spark: SparkSession, table: str, names: list[str]) -> DataFrame:
    """Read a day-partitioned interest table with its schema."""
    schema = "geo_code string, " + ", ".join(f"{n} int" for n in names) + ", obs_date date"
    return read_parts(spark, table, "days", schema).select("geo_code", "obs_date", *names)


# ------------------------------------------------------- SQL restatements (DuckDB)
# Each statement restates a job's result over the raw tables registered as views.

TREND_GEO_ROWS_SQL = """
WITH g AS (
  SELECT response_id, geo, fetched_at,
         CAST(substr(time_window, 1, 10) AS DATE) AS window_start,
         json_transform(json_extract(substr(body, 6), '$.default.geoMapData'),
              '[{"geoCode": "VARCHAR", "geoName": "VARCHAR", "value": ["INTEGER"]}]') AS regions
  FROM trend_responses
  WHERE kind = 'geo_map' AND status = 200 AND json_valid(substr(body, 6))),
e AS (SELECT response_id, geo, fetched_at, window_start, unnest(regions) AS r FROM g)
SELECT response_id, geo, fetched_at, window_start, r.geoCode AS geo_code, r.geoName AS geo_name,
       r."value" AS scores
FROM e
"""

SEARCH_INTEREST_DAILY_SQL = """
WITH g AS (
  SELECT response_id, geo, fetched_at,
         CAST(substr(time_window, 1, 10) AS DATE) AS window_start,
         json_transform(json_extract(substr(body, 6), '$.default.geoMapData'),
              '[{"geoCode": "VARCHAR", "geoName": "VARCHAR", "value": ["INTEGER"]}]') AS regions
  FROM trend_responses
  WHERE kind = 'geo_map' AND status = 200 AND json_valid(substr(body, 6))),
w AS (
  SELECT * FROM g
  WHERE len(regions) > 0 AND window_start BETWEEN DATE '2020-01-20' AND DATE '2020-04-21'
  QUALIFY row_number() OVER (PARTITION BY geo, window_start ORDER BY fetched_at DESC, response_id DESC) = 1),
e AS (
  SELECT geo, window_start, unnest(regions) AS r, unnest(range(len(regions))) AS pos FROM w),
f AS (
  SELECT * FROM e WHERE r.geoCode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY geo, window_start, r.geoCode ORDER BY pos) = 1)
SELECT r.geoCode AS geo_code, window_start AS obs_date,
       r."value"[1] AS mask, r."value"[2] AS face_mask, r."value"[3] AS covid_19,
       r."value"[4] AS coronavirus, r."value"[5] AS sanitizer
FROM f
"""

TREND_WIDGET_TOKENS_SQL = """
WITH w AS (
  SELECT response_id, geo, CAST(substr(time_window, 1, 10) AS DATE) AS window_start,
         json_transform(json_extract(substr(body, 5), '$.widgets'),
           '[{"id": "VARCHAR", "token": "VARCHAR", "request": {"geo": {"country": "VARCHAR"}}}]') AS widgets
  FROM trend_responses
  WHERE kind = 'widgets' AND status = 200 AND json_valid(substr(body, 5))),
g AS (SELECT *, list_filter(widgets, lambda x: x.id = 'GEO_MAP') AS geo_maps FROM w WHERE widgets IS NOT NULL)
SELECT response_id, geo, window_start, geo_maps[1].token AS token,
       geo_maps[1].request.geo.country AS request_geo, CAST(len(widgets) AS INTEGER) AS n_widgets
FROM g
"""

TREND_BAD_RESPONSES_SQL = """
WITH p AS (
  SELECT *, CASE WHEN kind = 'widgets' THEN substr(body, 5) ELSE substr(body, 6) END AS js FROM trend_responses),
c AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'status'
         WHEN NOT json_valid(js) THEN 'malformed'
         WHEN kind = 'widgets' AND coalesce(len(list_filter(
                json_transform(json_extract(js, '$.widgets'), '[{"id": "VARCHAR"}]'),
                lambda x: x.id = 'GEO_MAP')), 0) = 0 THEN 'empty'
         WHEN kind <> 'widgets' AND coalesce(json_array_length(json_extract(js, '$.default.geoMapData')), 0) = 0
              THEN 'empty' END AS reason
  FROM p)
SELECT response_id, kind, geo, time_window, status, fetched_at, reason FROM c WHERE reason IS NOT NULL
"""

TREND_MISSING_DAYS_SQL = f"""
WITH rows AS ({TREND_GEO_ROWS_SQL}),
usable AS (SELECT DISTINCT geo, window_start FROM rows),
cal AS (
  SELECT g.geo, CAST(d AS DATE) AS window_start
  FROM (SELECT DISTINCT geo FROM trend_responses) g,
       generate_series(TIMESTAMP '2020-01-20', TIMESTAMP '2020-04-21', INTERVAL 1 DAY) AS s(d)),
att AS (
  SELECT geo, CAST(substr(time_window, 1, 10) AS DATE) AS window_start, count(*) AS attempts,
         arg_max(status, (fetched_at, response_id)) AS last_status
  FROM trend_responses WHERE kind = 'geo_map' GROUP BY 1, 2)
SELECT cal.geo, cal.window_start, coalesce(att.attempts, 0) AS attempts, att.last_status
FROM cal
LEFT JOIN usable u ON u.geo = cal.geo AND u.window_start = cal.window_start
LEFT JOIN att ON att.geo = cal.geo AND att.window_start = cal.window_start
WHERE u.geo IS NULL
"""
