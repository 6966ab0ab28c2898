"""How well a scorecard holds up: on later days, and without any single state.

All jobs read the levelled panel once and reduce it to counts per factor and level (and state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.functions.columns import log_ratio, ratio
from panelscore.operators import scorecard as sc
from panelscore.plans import scorecard as card
from panelscore.plans.panel import panel_frame
from panelscore.session import fresh_output, materialize

LEVELS = (1, 2, 3)


def _grid():
    """All factors and levels, as an array of structs."""
    return F.array(*[
        F.struct(F.lit(f.name).alias("factor"), F.lit(level).alias("level")) for f in card.PANEL_FACTORS for level in LEVELS
    ])


def level_shifts(levels: DataFrame) -> DataFrame:
    """The population stability index of each factor between training days and later ones, with
    its term for each level."""
    long = sc.factor_levels_long(levels, card.PANEL_FACTORS, "obs_date").where("level is not null")
    is_train = F.col("_target") < F.lit(card.TRAIN_END)
    counts = long.groupBy("factor", "level").agg(
        F.count_if(is_train).alias("n_train"), F.count_if(~is_train).alias("n_test")
    )
    grid = levels.sparkSession.range(1).select(F.inline(_grid()))
    factor = Window.partitionBy("factor")
    shares = grid.join(counts, ["factor", "level"], "left").na.fill(0, ["n_train", "n_test"]).withColumns({
        "share_train": ratio("n_train", F.sum("n_train").over(factor)),
        "share_test": ratio("n_test", F.sum("n_test").over(factor)),
    })
    term = (F.col("share_test") - F.col("share_train")) * log_ratio("share_test", "share_train")
    return shares.withColumn("psi_term", term).withColumn(
        "psi", F.coalesce(F.sum("psi_term").over(factor), F.lit(0.0))
    )


def _information(counts: DataFrame, goods: str, bads: str, name: str) -> DataFrame:
    """Information value per state and factor from counts per level, added in level order."""
    group = Window.partitionBy("geo_code", "factor")
    shares = counts.withColumns({
        "dist_goods": ratio(goods, F.sum(goods).over(group)), "dist_bads": ratio(bads, F.sum(bads).over(group)),
    })
    term = (F.col("dist_goods") - F.col("dist_bads")) * log_ratio("dist_goods", "dist_bads")
    terms = [F.max(F.when(F.col("level") == level, F.col("term"))) for level in LEVELS]
    total = sum((F.coalesce(t, F.lit(0.0)) for t in terms[1:]), F.coalesce(terms[0], F.lit(0.0)))
    return shares.withColumn("term", term).groupBy("geo_code", "factor").agg(
        total.alias(name), F.count_if(F.col("term").isNull()).cast("int").alias("levels_skipped")
    )


def information_without_each_state(levels: DataFrame) -> DataFrame:
    """Each factor's information value over all states, and again without each one.

    Counts are taken once, per state; what is left without a state is the total less its own."""
    target = F.struct("geo_code", "level_mr")
    long = sc.factor_levels_long(levels.withColumn("_row", target), card.PANEL_FACTORS, "_row")
    own = long.where("level is not null").groupBy(F.col("_target.geo_code").alias("geo_code"), "factor", "level").agg(
        F.count_if(F.col("_target.level_mr") == 1).alias("goods"), F.count_if(F.col("_target.level_mr") == 2).alias("bads")
    )
    grid = levels.select("geo_code").distinct().select("geo_code", F.inline(_grid()))
    own = materialize(grid.join(own, ["geo_code", "factor", "level"], "left").na.fill(0, ["goods", "bads"]))
    everyone = own.groupBy("factor", "level").agg(F.sum("goods").alias("all_goods"), F.sum("bads").alias("all_bads"))
    counts = own.join(everyone, ["factor", "level"]).withColumns({
        "other_goods": F.col("all_goods") - F.col("goods"), "other_bads": F.col("all_bads") - F.col("bads"),
    })
    whole = _information(counts, "all_goods", "all_bads", "iv_all").drop("levels_skipped")
    return whole.join(_information(counts, "other_goods", "other_bads", "iv_without"), ["geo_code", "factor"])


def separation(scored: DataFrame) -> DataFrame:
    """How well ``score`` separates good rows (``level_mr`` 1) from bad ones (2), per ``scorecard``.

    Rows are counted per score first. A score adds up one of three points for each of seven
    factors, so there are at most 3**7 of them to put in order, however many rows there are."""
    counts = scored.groupBy("scorecard", F.round("score", 6).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("level_mr") == 1).alias("g"), F.count_if(F.col("level_mr") == 2).alias("b")
    )
    has_score = F.col("score").isNotNull()
    card_rows = Window.partitionBy("scorecard")
    up_to = card_rows.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g, b = F.when(has_score, F.col("g")).otherwise(0), F.when(has_score, F.col("b")).otherwise(0)
    steps = counts.select("scorecard", "n", g.alias("g"), b.alias("b"), F.sum(g).over(up_to).alias("g_to"),
                          F.sum(b).over(up_to).alias("b_to"), F.sum(g).over(card_rows).alias("goods"),
                          F.sum(b).over(card_rows).alias("bads"))
    # Pairs in which the bad row scores higher; equal scores count half.
    wins = F.sum(F.col("b") * (F.col("g_to") - F.col("g") / 2))
    return steps.groupBy("scorecard").agg(
        F.sum("n").alias("n_test"), F.max("goods").alias("goods"), F.max("bads").alias("bads"),
        ratio(wins, F.max("goods").cast("double") * F.max("bads")).alias("auc"),
        F.max(F.abs(ratio("g_to", "goods") - ratio("b_to", "bads"))).alias("ks"),
    )


def scored_levels(levels: DataFrame, points: DataFrame) -> DataFrame:
    """``level_mr`` and ``score``, the sum of the row's unrounded points, for each row of a levelled panel."""
    rows = sc.encode_levels(levels, points, card.PANEL_FACTORS, "point", card.POINT_NAMES)
    return rows.select("level_mr", sc.sum_points(list(card.POINT_NAMES.values())).alias("score"))


def split_levels(levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows, and the later rows that have a target."""
    is_train = F.col("obs_date") < F.lit(card.TRAIN_END)
    return levels.where(is_train), levels.where(~is_train & F.col("level_mr").isNotNull())


def validate(levels: DataFrame) -> DataFrame:
    """Fit weights of evidence and coefficients on the training days; judge later days by the
    fixed and by the fitted scorecard."""
    train, test = split_levels(levels)
    woe = materialize(card.woe_from_levels(train))
    coefficients, intercept = card.fit_scorecard_coefficients(card.encoded(train, woe))
    fitted = sc.points(
        woe, sc.coefficient_table(levels.sparkSession, coefficients), intercept, card.POINTS_SCALE, card.POINTS_OFFSET, False
    )

    def scored(name: str, points: DataFrame) -> DataFrame:
        return scored_levels(test, points).select(F.lit(name).alias("scorecard"), "level_mr", "score")

    measured = separation(scored("fixed", card.fixed_model_points(woe, rounded=False)).union(scored("fitted", fitted)))
    names = levels.sparkSession.createDataFrame([("fixed",), ("fitted",)], "scorecard string")
    return names.join(measured, "scorecard", "left").na.fill(0, ["n_test", "goods", "bads"])


# ----------------------------------------------------------------------------- jobs


def factor_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level shares on training and later days, with each factor's stability index."""
    return level_shifts(card.levelled(panel_frame(spark, source_dir)))


def iv_without_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each factor's information value rests on a single state."""
    return information_without_each_state(materialize(card.levelled(panel_frame(spark, source_dir))))


def scorecard_validation(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: the validation table of the fixed and the fitted scorecard, written and read back."""
    table = validate(materialize(card.levelled(panel_frame(spark, source_dir))))
    out = out or fresh_output(spark, "scorecard_validation")
    table.write.mode("errorifexists").parquet(out)
    return spark.read.schema(table.schema).parquet(out)


# ------------------------------------------------------- SQL restatements (DuckDB)

_LEVELS_LONG_SQL = " UNION ALL ".join(
    f"SELECT geo_code, obs_date, level_mr, '{f.name}' AS factor, {f.level_column} AS level FROM l" for f in card.PANEL_FACTORS
)

FACTOR_STABILITY_SQL = f"""
WITH l AS MATERIALIZED ({card.LEVELLED_PANEL_SQL}), long AS ({_LEVELS_LONG_SQL}),
grid AS (SELECT * FROM (SELECT DISTINCT factor FROM long), (VALUES (1), (2), (3)) v(level)),
c AS (
  SELECT g.factor, g.level, count(*) FILTER (WHERE obs_date < DATE '{card.TRAIN_END}') AS n_train,
         count(*) FILTER (WHERE obs_date >= DATE '{card.TRAIN_END}') AS n_test
  FROM grid g LEFT JOIN long ON long.factor = g.factor AND long.level = g.level GROUP BY ALL),
s AS (
  SELECT *, n_train / nullif(sum(n_train) OVER (PARTITION BY factor), 0) AS share_train,
         n_test / nullif(sum(n_test) OVER (PARTITION BY factor), 0) AS share_test FROM c),
t AS (
  SELECT *, CASE WHEN share_train > 0 AND share_test > 0
                 THEN (share_test - share_train) * ln(share_test / share_train) END AS psi_term FROM s)
SELECT *, coalesce(sum(psi_term) OVER (PARTITION BY factor), 0.0) AS psi FROM t
"""

IV_WITHOUT_STATE_SQL = f"""
WITH l AS MATERIALIZED ({card.LEVELLED_PANEL_SQL}), long AS MATERIALIZED ({_LEVELS_LONG_SQL}),
states AS (SELECT DISTINCT geo_code AS code FROM l UNION ALL SELECT NULL),
grid AS (SELECT * FROM states, (SELECT DISTINCT factor FROM long), (VALUES (1), (2), (3)) v(level)),
c AS (
  SELECT g.code, g.factor, g.level, count(*) FILTER (WHERE level_mr = 1) AS g, count(*) FILTER (WHERE level_mr = 2) AS b
  FROM grid g LEFT JOIN long ON long.factor = g.factor AND long.level = g.level AND long.geo_code IS DISTINCT FROM g.code
  GROUP BY ALL),
d AS (
  SELECT code, factor, g / nullif(sum(g) OVER w, 0) AS dg, b / nullif(sum(b) OVER w, 0) AS db
  FROM c WINDOW w AS (PARTITION BY code, factor)),
t AS (SELECT code, factor, CASE WHEN dg > 0 AND db > 0 THEN (dg - db) * ln(dg / db) END AS term FROM d),
iv AS (
  SELECT code, factor, coalesce(sum(term), 0.0) AS iv, count(*) FILTER (WHERE term IS NULL) AS skipped FROM t GROUP BY ALL)
SELECT o.code AS geo_code, o.factor, a.iv AS iv_all, o.iv AS iv_without, o.skipped AS levels_skipped
FROM iv o JOIN iv a ON a.factor = o.factor AND a.code IS NULL WHERE o.code IS NOT NULL
"""
