"""The scorecard method on the shared event tables: which daily event mixes separate
high-error nation-days from the rest.

Events are first reduced to one row per (user, day) with per-type counts and an exact
decimal value sum; only those partial rows are joined to customers and re-aggregated
per (nation, day). A user that produces a large share of all events therefore becomes
one row per day before any shuffle of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators import scorecard as sc
from panelscore.sources.tables import read_table

SHARE_TYPES = ("click", "view", "purchase", "error")
ERROR_SHARE_THRESHOLD = 0.2
EVENT_FACTORS = (
    sc.Factor("click", "share_click", "level_click", (0.17, 0.23)),
    sc.Factor("view", "share_view", "level_view", (0.17, 0.23)),
    sc.Factor("purchase", "share_purchase", "level_purchase", (0.17, 0.23)),
    sc.Factor("value", "mean_value", "level_value", (45.0, 55.0)),
)
# Values carry cents; summing them as decimals keeps the mean exact for the cut test.
VALUE_DECIMAL = "decimal(38,6)"


def nation_day_panel(events: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (nation, day): event type shares and the exact mean value."""
    per_user = (
        events.filter(F.col("ts").isNotNull())
        .groupBy("user_id", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(F.col("event_type") == t).alias(f"n_{t}") for t in SHARE_TYPES],
            F.sum(F.col("value").cast(VALUE_DECIMAL)).alias("value_sum"),
            F.count("value").alias("value_n"),
        )
    )
    joined = per_user.join(
        customers.filter(F.col("c_nationkey").isNotNull()).select("c_custkey", "c_nationkey"),
        per_user["user_id"] == F.col("c_custkey"),
    )
    per_nation = joined.groupBy("c_nationkey", "day").agg(
        F.sum("n").alias("n"),
        *[F.sum(f"n_{t}").alias(f"n_{t}") for t in SHARE_TYPES],
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_n").alias("value_n"),
    )
    return per_nation.select(
        "c_nationkey",
        "day",
        *[(F.col(f"n_{t}") / F.col("n")).alias(f"share_{t}") for t in SHARE_TYPES],
        F.try_divide(F.col("value_sum"), F.col("value_n")).alias("mean_value"),
        "value_sum",
        "value_n",
    )


def error_woe(panel: DataFrame) -> DataFrame:
    """WOE and IV of the event-mix factors for high-error nation-days."""
    target = F.when(F.col("share_error") > ERROR_SHARE_THRESHOLD, 2).otherwise(1)
    levels = panel.withColumn("level_target", target).withColumns(
        {f.level_column: sc.level_by_cuts_exact(f.source, f.cuts) for f in EVENT_FACTORS}
    )
    # A quotient is rounded, so the mean is compared with a cut by its exact sum.
    low, high = (F.lit(c).cast("decimal(6,2)") * F.col("value_n") for c in EVENT_FACTORS[-1].cuts)
    total = F.col("value_sum")
    levels = levels.withColumn(
        "level_value",
        F.when(F.col("value_n") > 0, F.when(total <= low, 1).when(total <= high, 2).otherwise(3)),
    )
    woe = sc.woe_table(sc.contingency(levels, EVENT_FACTORS, "level_target"))
    iv = sc.information_value(sc.iv_terms(woe))
    return woe.join(iv.select("factor", "iv"), "factor").select(
        "factor", "level", "goods", "bads", "woe", "iv"
    )


def event_error_woe(spark: SparkSession, source_dir: str) -> DataFrame:
    """WOE and IV of the daily event mix for high-error nation-days."""
    return error_woe(
        nation_day_panel(read_table(spark, source_dir, "events"), read_table(spark, source_dir, "customer"))
    )


# ------------------------------------------------------- SQL restatements (DuckDB)

EVENT_ERROR_WOE_SQL = """
WITH p AS (
  SELECT c.c_nationkey, CAST(e.ts AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE e.event_type = 'click') AS n_click,
         count(*) FILTER (WHERE e.event_type = 'view') AS n_view,
         count(*) FILTER (WHERE e.event_type = 'purchase') AS n_purchase,
         count(*) FILTER (WHERE e.event_type = 'error') AS n_error,
         sum(CAST(e.value AS DECIMAL(38, 6))) AS vs, count(e.value) AS vn
  FROM events e JOIN customer c ON e.user_id = c.c_custkey
  WHERE e.ts IS NOT NULL AND c.c_nationkey IS NOT NULL
  GROUP BY 1, 2),
s AS (
  SELECT CASE WHEN n_error / n > 0.2 THEN 2 ELSE 1 END AS t,
         n_click / n AS click, n_view / n AS view, n_purchase / n AS purchase,
         vs, vn
  FROM p),
long AS (
  SELECT 'click' AS factor, t, CASE WHEN click <= 0.17 THEN 1 WHEN click <= 0.23 THEN 2 ELSE 3 END AS level FROM s
  UNION ALL SELECT 'view', t, CASE WHEN view <= 0.17 THEN 1 WHEN view <= 0.23 THEN 2 ELSE 3 END FROM s
  UNION ALL SELECT 'purchase', t, CASE WHEN purchase <= 0.17 THEN 1 WHEN purchase <= 0.23 THEN 2 ELSE 3 END FROM s
  UNION ALL SELECT 'value', t, CASE WHEN vn = 0 THEN NULL WHEN vs <= 45 * vn THEN 1
                                    WHEN vs <= 55 * vn THEN 2 ELSE 3 END FROM s),
grid AS (SELECT * FROM (VALUES ('click'), ('view'), ('purchase'), ('value')) f(factor), (VALUES (1), (2), (3)) v(level)),
c AS (SELECT factor, level, count(*) FILTER (WHERE t = 1) AS goods, count(*) FILTER (WHERE t = 2) AS bads
      FROM long WHERE level IS NOT NULL GROUP BY 1, 2),
g AS (SELECT grid.factor, grid.level, coalesce(goods, 0) AS goods, coalesce(bads, 0) AS bads
      FROM grid LEFT JOIN c USING (factor, level)),
t AS (SELECT *, sum(goods) OVER (PARTITION BY factor) AS gg, sum(bads) OVER (PARTITION BY factor) AS bb FROM g),
w AS (SELECT factor, level, goods, bads,
             CASE WHEN gg = 0 OR bb = 0 THEN NULL ELSE goods / gg END AS dg,
             CASE WHEN gg = 0 OR bb = 0 THEN NULL ELSE bads / bb END AS db FROM t),
x AS (SELECT *, CASE WHEN dg > 0 AND db > 0 THEN ln(dg / db) END AS woe FROM w)
SELECT factor, level, goods, bads, woe,
       coalesce(sum((dg - db) * woe) OVER (PARTITION BY factor), 0.0) AS iv
FROM x
"""
