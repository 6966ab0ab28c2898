"""Validation of the wide county series: every problem found per series.

One aggregate per series id (counting its copies) and per-row array folds over the day
cells find every issue in a single pass; the only lookup is the bounded list of known
state names, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.functions.columns import state_key
from panelscore.operators.reshape import wide_day_columns
from panelscore.plans.panel import state_rows
from panelscore.session import fresh_output
from panelscore.sources.tables import read_table


def series_issues(series: DataFrame, provinces: DataFrame) -> DataFrame:
    """(uid, issue, n) for repeated rows, unknown states, decreasing running totals,
    NULL day cells and NULL county codes; copies of a row are judged once."""
    days = [c for c, _ in wide_day_columns(series)]
    others = [c for c in series.columns if c != "uid"]
    per_uid = series.groupBy("uid").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in others]
    )
    known = (state_rows(provinces).select("state_key").distinct().withColumn("_known", F.lit(True)))
    checked = per_uid.withColumn("state_key", state_key("province_state")).join(known, "state_key", "left")
    cells = F.array(*[F.col(c) for c in days])
    decreases = F.aggregate(
        cells,
        F.struct(F.lit(None).cast("double").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(
            F.coalesce(x, acc["last"]).alias("last"),
            (acc["n"] + F.when(x < acc["last"], 1).otherwise(0)).cast("long").alias("n"),
        ),
        lambda acc: acc["n"],
    )
    nulls = F.size(F.filter(cells, lambda x: x.isNull())).cast("long")
    issues = F.array(
        F.struct(F.lit("repeated_row").alias("issue"), (F.col("_copies") - 1).cast("long").alias("n")),
        F.struct(F.lit("unknown_state").alias("issue"), F.when(F.col("_known").isNull(), 1).otherwise(0).cast("long").alias("n")),
        F.struct(F.lit("count_decrease").alias("issue"), decreases.alias("n")),
        F.struct(F.lit("null_cells").alias("issue"), nulls.alias("n")),
        F.struct(F.lit("null_fips").alias("issue"), F.when(F.col("fips").isNull(), 1).otherwise(0).cast("long").alias("n")),
    )
    return checked.select("uid", F.inline(issues)).filter(F.col("n") > 0)


def case_series_quality(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write the problem list beside the panel inputs and return it read back."""
    issues = series_issues(
        read_table(spark, source_dir, "case_series_wide"), read_table(spark, source_dir, "provinces")
    )
    out = out or fresh_output(spark, "case_series_quality")
    issues.write.mode("errorifexists").parquet(out)
    return spark.read.schema(issues.schema).parquet(out)


# ------------------------------------------------------- SQL restatements (DuckDB)

CASE_SERIES_QUALITY_SQL = """
WITH c AS (SELECT uid, count(*) AS copies FROM case_series_wide GROUP BY uid),
u AS (SELECT DISTINCT * FROM case_series_wide),
long AS (
  SELECT uid, CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS d, value
  FROM u UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d_')))),
lastv AS (
  SELECT uid, d, value,
         last_value(value IGNORE NULLS) OVER (PARTITION BY uid ORDER BY d
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM long),
cells AS (SELECT uid, count(*) FILTER (WHERE value < prev) AS decreases,
                 count(*) FILTER (WHERE value IS NULL) AS nulls FROM lastv GROUP BY uid),
known AS (SELECT DISTINCT lower(trim(state_name)) AS k FROM provinces WHERE state_name IS NOT NULL),
issues AS (
  SELECT u.uid, 'repeated_row' AS issue, c.copies - 1 AS n FROM u JOIN c USING (uid)
  UNION ALL SELECT uid, 'unknown_state', CASE WHEN lower(trim(province_state)) IN (SELECT k FROM known) THEN 0 ELSE 1 END FROM u
  UNION ALL SELECT uid, 'count_decrease', decreases FROM cells
  UNION ALL SELECT uid, 'null_cells', nulls FROM cells
  UNION ALL SELECT uid, 'null_fips', CASE WHEN fips IS NULL THEN 1 ELSE 0 END FROM u)
SELECT uid, issue, CAST(n AS BIGINT) AS n FROM issues WHERE n > 0
"""
