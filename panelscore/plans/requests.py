"""The interest requests that a collector still has to send."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators.reshape import date_spine
from panelscore.plans.trends import COLLECTION_DAYS, TREND_GEO_ROWS_SQL, geo_responses
from panelscore.session import fresh_output
from panelscore.sources.tables import read_table


def write_keywords(terms: DataFrame, path: str) -> None:
    """Write the terms to one text file, a keyword per line, in order of ``position``."""
    in_order = F.array_sort(F.collect_list(F.struct("position", "term")))
    terms.agg(F.array_join(in_order["term"], "\n").alias("value")).write.mode("errorifexists").text(path)


def read_keywords(spark: SparkSession, path: str) -> list[str]:
    """The lines of a keyword file, with their case and blanks. The list is short: one request
    names all of them."""
    lines = [line for file in spark.read.text(path, wholetext=True).collect() for line in file.value.split("\n")[:-1]]
    return [] if lines == [""] else lines


def open_requests(
    countries: DataFrame,
    responses: DataFrame,
    keywords: list[str],
    start: dt.date = COLLECTION_DAYS[0],
    end: dt.date = COLLECTION_DAYS[1],
) -> DataFrame:
    """One request per country (``geo``) and day without a usable interest response."""
    usable = geo_responses(responses).where(F.size("regions") > 0).select("geo", "window_start").distinct()
    days = countries.select("geo").distinct().select("geo", F.explode(date_spine(start, end)).alias("window_start"))
    time = F.concat_ws(" ", F.col("window_start").cast("string"), F.date_add("window_start", 1).cast("string"))
    items = [
        F.struct(F.lit(k).alias("keyword"), F.col("time_window").alias("time"), F.col("geo").alias("geo")) for k in keywords
    ]
    return (
        days.join(usable, ["geo", "window_start"], "left_anti")
        .withColumn("time_window", time)
        .withColumn("comparison_item", F.array(*items))
    )


def trend_request_plan(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: keywords through a text file, then the open requests as JSON, one per line,
    read back."""
    out = out or fresh_output(spark, "trend_request_plan")
    write_keywords(read_table(spark, source_dir, "search_terms"), f"{out}/keywords")
    countries = read_table(spark, source_dir, "provinces").select(F.col("country_code").alias("geo"))
    requests = open_requests(
        countries, read_table(spark, source_dir, "trend_responses"), read_keywords(spark, f"{out}/keywords")
    )
    requests.write.mode("errorifexists").json(f"{out}/requests")
    return spark.read.schema(requests.schema).json(f"{out}/requests")


TREND_REQUEST_PLAN_SQL = f"""
WITH usable AS (SELECT DISTINCT geo, window_start FROM ({TREND_GEO_ROWS_SQL})),
cal AS (
  SELECT c.geo, CAST(d AS DATE) AS window_start
  FROM (SELECT DISTINCT country_code AS geo FROM provinces) c,
       generate_series(TIMESTAMP '2020-01-20', TIMESTAMP '2020-04-21', INTERVAL 1 DAY) AS s(d)),
t AS (
  SELECT geo, window_start, CAST(window_start AS VARCHAR) || ' ' || CAST(window_start + 1 AS VARCHAR) AS time_window
  FROM cal ANTI JOIN usable USING (geo, window_start))
SELECT geo, window_start, time_window,
       list_transform((SELECT list(term ORDER BY position) FROM search_terms),
                      lambda k: {{'keyword': k, 'time': time_window, 'geo': geo}}) AS comparison_item
FROM t
"""
