"""Air-quality jobs: fetched site pages to one mean reading per state and day.

The collector stores every fetched page whole: index pages list the regions in an
``<option>`` menu, region pages carry an area label ending in the state code and a
table of daily records, nine cells each. Error pages, refetches, repeated dates,
truncated tables and unparseable readings all occur.

Plan shape: pages are parsed in the scan stage (regular expressions over ``html``);
the only shuffle before the state aggregate groups a region's report pages to keep the
latest one, with partial aggregation so each map task sends at most one candidate page
per region. Calendar filling and duplicate dates are then resolved inside the region's
row with array functions, so no join is needed to densify the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.functions.columns import round_even, valid_reading
from panelscore.operators.ordering import ordered_index, ordered_runs
from panelscore.operators.reshape import date_spine
from panelscore.session import fresh_output, materialize
from panelscore.sources.files import read_vector, write_vector
from panelscore.sources.html import (
    after_last,
    attribute_values,
    cell_texts,
    first_element_text,
    table_records,
    text_after_closing,
)
from panelscore.sources.tables import read_table

ERROR_HEADING = "This request completed with errors."
PLACEHOLDER_OPTIONS = ("-1", "")
RECORD_WIDTH = 9
RECORD_FIELDS = ("date_text", "reading_text", "category", "pollutant", "site")
CALENDAR = (dt.date(2020, 1, 1), dt.date(2020, 4, 27))


def is_error_page(html: str = "html"):
    """True when the first ``<h1>`` of the page reads exactly as the site's error."""
    return F.coalesce(first_element_text(html, "h1") == F.lit(ERROR_HEADING), F.lit(False))


def region_index(pages: DataFrame) -> DataFrame:
    """(page_id, region_id) for each distinct region offered by an index page."""
    values = attribute_values("html", "option", "value")
    return (
        pages.filter(F.col("kind") == "index")
        .select("page_id", F.explode(F.array_distinct(values)).alias("region_id"))
        .filter(~F.col("region_id").isin(*PLACEHOLDER_OPTIONS))
    )


def error_pages(pages: DataFrame) -> DataFrame:
    """Region pages the site answered with an error instead of a report."""
    return pages.filter((F.col("kind") == "region") & is_error_page()).select(
        "page_id", "region_id", "fetched_at"
    )


def report_pages(pages: DataFrame) -> DataFrame:
    """Region pages that are reports (not errors)."""
    return pages.filter((F.col("kind") == "region") & ~is_error_page())


def region_labels(pages: DataFrame) -> DataFrame:
    """Area label of each report page and the state code after its last comma."""
    label = text_after_closing("html", "strong")
    return report_pages(pages).select(
        "page_id", "region_id", label.alias("label")
    ).withColumn("geo_code", after_last("label", ","))


def _records(cells_col: str = "cells"):
    return table_records(cells_col, RECORD_WIDTH, RECORD_FIELDS)


def table_records_rows(pages: DataFrame) -> DataFrame:
    """One row per report page and nine-cell record of its table."""
    cells = report_pages(pages).select("page_id", cell_texts("html").alias("cells"))
    recs = cells.select("page_id", F.inline(_records("cells")))
    return recs.select(
        "page_id",
        "record",
        "date_text",
        F.try_to_date("date_text", "MM/dd/yyyy").alias("obs_date"),
        "reading_text",
        "category",
        "pollutant",
        "site",
    )


def compact_records(cells_col: str = "cells"):
    """``array<struct<record, obs_date, reading>>``: each record reduced to what the
    daily table needs, so that only dates and integers cross the shuffle."""
    return F.transform(
        _records(cells_col),
        lambda r: F.struct(
            r["record"].alias("record"),
            F.try_to_date(r["date_text"], "MM/dd/yyyy").alias("obs_date"),
            valid_reading(r["reading_text"]).alias("reading"),
        ),
    )


def latest_region_pages(pages: DataFrame) -> DataFrame:
    """One row per region: its latest report page (greatest fetched_at, then page_id)
    as (page_id, fetched_at, geo_code, recs). Pages are parsed and reduced to compact
    records before the shuffle, and partial aggregation keeps one candidate per region
    and map task, so only those cross it."""
    parsed = report_pages(pages).select(
        "region_id",
        "page_id",
        "fetched_at",
        after_last(text_after_closing("html", "strong"), ",").alias("geo_code"),
        cell_texts("html").alias("cells"),
    ).select("region_id", "page_id", "fetched_at", "geo_code", compact_records("cells").alias("recs"))
    latest = parsed.groupBy("region_id").agg(
        F.max_by(
            F.struct("page_id", "fetched_at", "geo_code", "recs"), F.struct("fetched_at", "page_id")
        ).alias("p")
    )
    return latest.select("region_id", "p.page_id", "p.fetched_at", "p.geo_code", "p.recs")


def calendar_records(start: dt.date, end: dt.date) -> Column:
    """For each calendar day its record (``hit``) among ``recs``, NULL without one; the later
    record wins a repeated date. Days and records are sorted together, so no day searches all records."""
    days = F.transform(date_spine(start, end), lambda d: F.struct(d.alias("obs_date"), F.lit(None).alias("hit")))
    dated = F.filter(F.coalesce("recs", F.array()), lambda r: r["obs_date"].between(F.lit(start), F.lit(end)))
    hits = F.transform(dated, lambda r: F.struct(r["obs_date"].alias("obs_date"), r.alias("hit")))
    # A day without a record sorts before its records, and these by number: the last entry of a date counts.
    entries = F.sort_array(F.concat(days, hits))
    pairs = F.arrays_zip(entries.alias("day"), F.slice(entries, 2, F.size(entries)).alias("next"))
    return F.filter(pairs, lambda p: ~p["day"]["obs_date"].eqNullSafe(p["next"]["obs_date"]))["day"]


def densify_readings(latest: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per region and calendar day from its latest page's records; days without a
    record are filled as missing."""
    per_day = calendar_records(start, end)
    keep = [c for c in ("page_id", "fetched_at") if c in latest.columns]
    return (
        latest.select("region_id", "geo_code", *keep, "recs")
        .select("region_id", "geo_code", *keep, F.inline(per_day))
        .select(
            "region_id",
            "geo_code",
            *keep,
            "obs_date",
            F.col("hit.reading").alias("reading"),
            F.col("hit").isNull().alias("filled"),
        )
    )


def region_daily(pages: DataFrame, start: dt.date = CALENDAR[0], end: dt.date = CALENDAR[1]) -> DataFrame:
    """Every region's parsed reading for each calendar day, from its latest report."""
    latest = latest_region_pages(pages).drop("page_id", "fetched_at")
    return densify_readings(latest, start, end)


def state_daily(region_days: DataFrame) -> DataFrame:
    """Mean daily reading per state over its regions (half-even to one decimal, 0.0 when
    no region has a reading), with the reading and region counts."""
    return (
        region_days.filter(F.col("geo_code").isNotNull())
        .groupBy("geo_code", "obs_date")
        .agg(
            F.coalesce(round_even(F.avg("reading"), 1), F.lit(0.0)).alias("air_value_avg"),
            F.count("reading").alias("n_readings"),
            F.count(F.lit(1)).alias("n_regions"),
        )
    )


def missing_regions(pages: DataFrame) -> DataFrame:
    """Regions offered by an index page that have no report page yet."""
    offered = region_index(pages).select("region_id").distinct()
    fetched = (
        pages.filter(F.col("kind") == "region")
        .select("region_id", "fetched_at", is_error_page().alias("err"))
        .groupBy("region_id")
        .agg(
            F.count_if("err").alias("error_fetches"),
            F.count_if(~F.col("err")).alias("reports"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return (
        offered.join(fetched, "region_id", "left")
        .filter(F.coalesce(F.col("reports"), F.lit(0)) == 0)
        .select(
            "region_id",
            F.coalesce("error_fetches", F.lit(0)).cast("long").alias("error_fetches"),
            "last_fetched_at",
        )
    )


def run_means(region_days: DataFrame) -> DataFrame:
    """Run-based averaging: runs of consecutive rows (by region, then day) with the same
    state code. A region keeps one code across its days, so runs are built from
    per-region totals and then summed per run."""
    per_region = region_days.groupBy("region_id").agg(
        F.first("geo_code").alias("geo_code"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("reading").alias("total"),
        F.count("reading").alias("n_read"),
        F.max("obs_date").alias("last_date"),
    )
    runs = ordered_runs(per_region, ["region_id"], "geo_code")
    # A NULL region id sorts first, so it is the first region of any run holding it.
    return runs.groupBy("run_no").agg(
        F.first("geo_code").alias("geo_code"),
        F.when(F.count_if(F.col("region_id").isNull()) > 0, F.lit(None).cast("string"))
        .otherwise(F.min("region_id")).alias("first_region"),
        F.max("region_id").alias("last_region"),
        F.max("last_date").alias("last_date"),
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(round_even(F.sum("total") / F.sum("n_read"), 1), F.lit(0.0)).alias("air_value_avg"),
    ).select("run_no", "geo_code", "first_region", "last_region", "last_date", "n_rows", "air_value_avg")


def reading_quantiles(region_days: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each state's daily readings."""
    return (
        region_days.filter(F.col("geo_code").isNotNull() & F.col("reading").isNotNull())
        .groupBy("geo_code")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.percentile_approx(F.col("reading").cast("double"), [0.5, 0.9], accuracy).alias("q"),
        )
        .select("geo_code", "n_readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# ---------------------------------------------------------------------------- jobs


def air_region_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region ids offered by each index page, without the placeholder option."""
    return region_index(read_table(spark, source_dir, "air_pages"))


def air_error_pages(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Writes the quarantined pages (with their html) apart from the reports and
    returns the quarantine list read back."""
    pages = read_table(spark, source_dir, "air_pages")
    out = out or fresh_output(spark, "air_error_pages")
    quarantined = pages.filter((F.col("kind") == "region") & is_error_page())
    quarantined.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("page_id", "region_id", "fetched_at")


def air_region_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each report page's area label and the state code after its last comma."""
    return region_labels(read_table(spark, source_dir, "air_pages"))


def air_table_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each report page's table cells cut into nine-cell daily records."""
    return table_records_rows(read_table(spark, source_dir, "air_pages"))


def air_region_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """One parsed reading per region and calendar day, from its latest report."""
    return region_daily(read_table(spark, source_dir, "air_pages"))


def air_quality_daily(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: pages to the state-day air table, written under ``daily`` and read back. Pages that the
    site answered with an error are written apart, under ``error_pages``, with their html."""
    out = out or fresh_output(spark, "air_quality_daily")
    air_error_pages(spark, source_dir, f"{out}/error_pages")
    daily = state_daily(air_region_daily(spark, source_dir))
    daily.write.mode("errorifexists").parquet(f"{out}/daily")
    return spark.read.schema(daily.schema).parquet(f"{out}/daily")


def air_run_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Means over runs of consecutive rows of one state (by region, then day)."""
    return run_means(air_region_daily(spark, source_dir))


def approx_state_reading_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each state's readings."""
    return reading_quantiles(air_region_daily(spark, source_dir))


def air_missing_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offered regions without a usable report page, with their error fetches."""
    return missing_regions(read_table(spark, source_dir, "air_pages"))


def air_vectors_zip(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write the three parallel vectors a crawler keeps (states; dates; readings, '0'
    for missing) as (pos, value) files, read them back and pair them by position in
    blocks of one calendar length."""
    block = (CALENDAR[1] - CALENDAR[0]).days + 1
    days = materialize(air_region_daily(spark, source_dir))  # pages are parsed once
    regions = ordered_index(days.select("region_id", "geo_code").distinct(), ["region_id"], "i")
    ids = regions.select(F.col("region_id").alias("_r"), "i")
    # Pages without a region id form one region: match it null-safely.
    rows = days.join(ids, days["region_id"].eqNullSafe(ids["_r"])).select(
        (F.col("i") * block + F.datediff("obs_date", F.lit(CALENDAR[0]))).alias("pos"),
        F.date_format("obs_date", "MM/dd/yyyy").alias("date_text"),
        F.coalesce(F.col("reading").cast("string"), F.lit("0")).alias("reading_text"),
    )
    out = out or fresh_output(spark, "air_vectors")
    write_vector(regions.select(F.col("i").alias("pos"), F.col("geo_code").alias("value")), f"{out}/states")
    write_vector(rows.select("pos", F.col("date_text").alias("value")), f"{out}/dates")
    write_vector(rows.select("pos", F.col("reading_text").alias("value")), f"{out}/readings")
    states = read_vector(spark, f"{out}/states").withColumnRenamed("value", "geo_code")
    dates = read_vector(spark, f"{out}/dates").withColumnRenamed("value", "date_text")
    readings = read_vector(spark, f"{out}/readings").withColumnRenamed("value", "reading_text")
    return zip_blocks(states, dates, readings, block)


def zip_blocks(states: DataFrame, dates: DataFrame, readings: DataFrame, block: int) -> DataFrame:
    """Pair entity i with the dates and values at positions ``block*i`` to
    ``block*i + block - 1``."""
    paired = dates.join(readings, "pos").withColumn("i", F.floor(F.col("pos") / block))
    return paired.join(states.withColumnRenamed("pos", "i"), "i", "left").select(
        "pos",
        "geo_code",
        F.try_to_date("date_text", "MM/dd/yyyy").alias("obs_date"),
        "reading_text",
    )


# ------------------------------------------------------- SQL restatements (DuckDB)
# Each statement restates a job's result over the raw tables registered as views.

_FIRST_H1 = r"(?is)<h1\b[^>]*>(.*?)</h1\s*>"
_IS_ERROR_SQL = (
    f"coalesce(regexp_matches(html, '{_FIRST_H1}') AND "
    f"regexp_replace(regexp_replace(regexp_extract(html, '{_FIRST_H1}', 1), '<[^>]*>', '', 'g'), "
    r"'^\s+|\s+$', '', 'g') = 'This request completed with errors.', false)"
)

AIR_ERROR_PAGES_SQL = f"""
SELECT page_id, region_id, fetched_at FROM air_pages
WHERE kind = 'region' AND {_IS_ERROR_SQL}
"""

AIR_REGION_INDEX_SQL = r"""
WITH tags AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?i)<option\b[^>]*>', 0)) AS t
  FROM air_pages WHERE kind = 'index'),
vals AS (
  SELECT page_id,
         CASE WHEN regexp_matches(t, '(?i)\svalue\s*=\s*"([^"]*)"')
              THEN regexp_extract(t, '(?i)\svalue\s*=\s*"([^"]*)"', 1)
              ELSE regexp_extract(t, '(?i)\svalue\s*=\s*''([^'']*)''', 1) END AS region_id
  FROM tags)
SELECT DISTINCT page_id, region_id FROM vals WHERE region_id NOT IN ('-1', '')
"""

_LABEL_SQL = (
    r"CASE WHEN regexp_matches(html, '(?is)</strong\s*>([^<]*)') THEN "
    r"regexp_replace(regexp_extract(html, '(?is)</strong\s*>([^<]*)', 1), '^\s+|\s+$', '', 'g') END"
)
_AFTER_COMMA_SQL = (
    r"CASE WHEN strpos(label, ',') > 0 THEN "
    r"regexp_replace(regexp_extract(label, ',([^,]*)$', 1), '^\s+|\s+$', '', 'g') END"
)

AIR_REGION_LABELS_SQL = f"""
WITH l AS (
  SELECT page_id, region_id, {_LABEL_SQL} AS label FROM air_pages
  WHERE kind = 'region' AND NOT {_IS_ERROR_SQL})
SELECT page_id, region_id, label, {_AFTER_COMMA_SQL} AS geo_code FROM l
"""

_REGION_DAILY_SQL = f"""
WITH rp AS (
  SELECT page_id, region_id, fetched_at, html FROM air_pages
  WHERE kind = 'region' AND NOT {_IS_ERROR_SQL}),
latest AS (
  SELECT * FROM rp
  QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY fetched_at DESC, page_id DESC) = 1),
lab AS (SELECT region_id, html, {_LABEL_SQL} AS label FROM latest),
cells AS (
  SELECT region_id, {_AFTER_COMMA_SQL} AS geo_code,
         list_transform(regexp_extract_all(html, '(?is)<td\\b[^>]*>(.*?)</td\\s*>', 1),
           lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '^\\s+|\\s+$', '', 'g')) AS cells
  FROM lab),
recs AS (
  SELECT region_id, k, cells[9 * k + 1] AS date_text, cells[9 * k + 2] AS reading_text
  FROM (SELECT region_id, cells, unnest(range(0, (len(cells) + 8) // 9)) AS k FROM cells)),
parsed AS (
  SELECT region_id, k,
         CASE WHEN regexp_full_match(date_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END AS obs_date,
         CASE WHEN regexp_full_match(reading_text, '[0-9]+') AND TRY_CAST(reading_text AS INTEGER) <> 0
              THEN TRY_CAST(reading_text AS INTEGER) END AS reading
  FROM recs),
best AS (
  SELECT region_id, obs_date, reading FROM parsed
  WHERE obs_date BETWEEN DATE '2020-01-01' AND DATE '2020-04-27'
  QUALIFY row_number() OVER (PARTITION BY region_id, obs_date ORDER BY k DESC) = 1),
cal AS (
  SELECT region_id, geo_code, CAST(d AS DATE) AS obs_date
  FROM cells, generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-04-27', INTERVAL 1 DAY) AS g(d))
SELECT cal.region_id, cal.geo_code, cal.obs_date, best.reading,
       best.obs_date IS NULL AS filled
FROM cal LEFT JOIN best ON cal.region_id IS NOT DISTINCT FROM best.region_id AND cal.obs_date = best.obs_date
"""

AIR_REGION_DAILY_SQL = _REGION_DAILY_SQL

# Half-even rounding to one decimal of sum / n, in exact integer arithmetic.
AIR_QUALITY_DAILY_SQL = f"""
WITH rd AS ({_REGION_DAILY_SQL}),
g AS (
  SELECT geo_code, obs_date, CAST(sum(reading) AS HUGEINT) AS s, count(reading) AS n_readings,
         count(*) AS n_regions
  FROM rd WHERE geo_code IS NOT NULL GROUP BY geo_code, obs_date),
q AS (SELECT *, (10 * s) // n_readings AS fl, (10 * s) % n_readings AS r FROM g)
SELECT geo_code, obs_date,
       CASE WHEN n_readings = 0 THEN 0.0
            ELSE CAST(fl + CASE WHEN 2 * r > n_readings THEN 1
                                WHEN 2 * r = n_readings AND fl % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 10
       END AS air_value_avg,
       n_readings, n_regions
FROM q
"""

_CELLS_SQL = (
    r"list_transform(regexp_extract_all(html, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1), "
    r"lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g'))"
)

AIR_TABLE_RECORDS_SQL = f"""
WITH c AS (
  SELECT page_id, {_CELLS_SQL} AS cells FROM air_pages
  WHERE kind = 'region' AND NOT {_IS_ERROR_SQL}),
r AS (SELECT page_id, cells, unnest(range(0, (len(cells) + 8) // 9)) AS k FROM c)
SELECT page_id, CAST(k AS INTEGER) AS record, cells[9 * k + 1] AS date_text,
       CASE WHEN regexp_full_match(cells[9 * k + 1], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN CAST(try_strptime(cells[9 * k + 1], '%m/%d/%Y') AS DATE) END AS obs_date,
       cells[9 * k + 2] AS reading_text, cells[9 * k + 3] AS category,
       cells[9 * k + 4] AS pollutant, cells[9 * k + 5] AS site
FROM r
"""

AIR_MISSING_REGIONS_SQL = f"""
WITH idx AS (SELECT DISTINCT region_id FROM ({AIR_REGION_INDEX_SQL})),
rp AS (SELECT region_id, fetched_at, {_IS_ERROR_SQL} AS err FROM air_pages WHERE kind = 'region'),
s AS (SELECT region_id, count(*) FILTER (WHERE err) AS error_fetches,
             count(*) FILTER (WHERE NOT err) AS reports, max(fetched_at) AS last_fetched_at
      FROM rp GROUP BY region_id)
SELECT idx.region_id, coalesce(s.error_fetches, 0) AS error_fetches, s.last_fetched_at
FROM idx LEFT JOIN s ON idx.region_id = s.region_id
WHERE coalesce(s.reports, 0) = 0
"""

AIR_RUN_MEANS_SQL = f"""
WITH rd AS ({_REGION_DAILY_SQL}),
o AS (
  SELECT *, row_number() OVER (ORDER BY region_id NULLS FIRST, obs_date) AS rn,
         lag(geo_code) OVER (ORDER BY region_id NULLS FIRST, obs_date) AS prev_code
  FROM rd),
f AS (SELECT *, CASE WHEN rn = 1 OR geo_code IS DISTINCT FROM prev_code THEN 1 ELSE 0 END AS st FROM o),
r AS (SELECT *, sum(st) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM f),
g AS (
  SELECT run_no, any_value(geo_code) AS geo_code, arg_min(region_id, rn) AS first_region,
         arg_max(region_id, rn) AS last_region, arg_max(obs_date, rn) AS last_date, count(*) AS n_rows,
         CAST(sum(reading) AS HUGEINT) AS s, count(reading) AS n
  FROM r GROUP BY run_no),
q AS (SELECT *, (10 * s) // n AS fl, (10 * s) % n AS rem FROM g WHERE n > 0)
SELECT g.run_no, g.geo_code, g.first_region, g.last_region, g.last_date, g.n_rows,
       CASE WHEN g.n = 0 THEN 0.0
            ELSE CAST(q.fl + CASE WHEN 2 * q.rem > q.n THEN 1
                                  WHEN 2 * q.rem = q.n AND q.fl % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 10 END
         AS air_value_avg
FROM g LEFT JOIN q USING (run_no)
"""

AIR_VECTORS_ZIP_SQL = f"""
WITH rd AS ({_REGION_DAILY_SQL}),
reg AS (SELECT region_id, row_number() OVER (ORDER BY region_id NULLS FIRST) - 1 AS i FROM (SELECT DISTINCT region_id FROM rd))
SELECT reg.i * 118 + date_diff('day', DATE '2020-01-01', rd.obs_date) AS pos, rd.geo_code, rd.obs_date,
       coalesce(CAST(rd.reading AS VARCHAR), '0') AS reading_text
FROM rd JOIN reg ON rd.region_id IS NOT DISTINCT FROM reg.region_id
"""
