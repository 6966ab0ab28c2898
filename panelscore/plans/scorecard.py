"""Scorecard jobs over the state-day panel: levels, weights of evidence, information
values, points and scores.

The panel is levelled once; every table after that has one row per factor and level
(or per factor), so the only data-sized work is the single scan that counts all
factors together and the broadcast joins that put per-level values back on the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.operators import scorecard as sc
from panelscore.operators.fitting import newton_fit
from panelscore.operators.modeling import balanced_weights
from panelscore.plans.merge import write_version
from panelscore.plans.panel import STATE_DAY_PANEL_SQL, panel_frame
from panelscore.session import fresh_output, materialize, result_table
from panelscore.sources.tables import CASE_SERIES_DAYS

# Target: a day is good when its mortality rate is at most 1 percent.
MORTALITY_THRESHOLD = 0.01

# The seven panel factors and their right-closed cut points (a, b):
# level 1 for x <= a, 2 for a < x <= b, 3 above.
PANEL_FACTORS = (
    sc.Factor("ICU", "residents_60_per_icu_bed", "level_icu", (750.0, 1000.0)),
    sc.Factor("trends_mask", "mask", "level_trends_mask", (6.0, 12.0)),
    sc.Factor("trends_face_mask", "face_mask", "level_trends_face_mask", (2.0, 5.0)),
    sc.Factor("trends_covid_19", "covid_19", "level_trends_covid_19", (3.0, 4.0)),
    sc.Factor("trends_coronavirus", "coronavirus", "level_trends_coronavirus", (77.0, 85.0)),
    sc.Factor("trends_sanitizer", "sanitizer", "level_trends_sanitizer", (1.0, 2.0)),
    sc.Factor("air_avg", "air_value_avg", "level_air_avg", (32.0, 48.0)),
)

# The fixed scoring model: shared intercept, points scale and offset, and one
# coefficient per factor.
FIXED_INTERCEPT = -0.01161306
POINTS_SCALE = 115.41
POINTS_OFFSET = 148.5
FIXED_COEFFICIENTS = {
    "ICU": -0.0019276020458007983,
    "trends_mask": 0.12154219147248996,
    "trends_face_mask": -0.7607582033915038,
    "trends_covid_19": -0.18961628153937474,
    "trends_coronavirus": -0.06276454502412158,
    "trends_sanitizer": 0.036090109535216006,
    "air_avg": -0.03141952587420972,
}

# Training days of the time split: the first int(90 * 0.8) = 72 days of the calendar.
TRAIN_DAYS = int(((CASE_SERIES_DAYS[1] - CASE_SERIES_DAYS[0]).days + 1) * 0.8)
TRAIN_END = CASE_SERIES_DAYS[0] + dt.timedelta(days=TRAIN_DAYS)

LEVEL_COLUMNS = ["geo_code", "obs_date", "level_mr", *[f.level_column for f in PANEL_FACTORS]]
WOE_NAMES = {f.name: f.level_column.replace("level_", "woe_", 1) for f in PANEL_FACTORS}
POINT_NAMES = {f.name: f.level_column.replace("level_", "point_", 1) for f in PANEL_FACTORS}


# --------------------------------------------------------------------------- builders


def levelled(panel: DataFrame) -> DataFrame:
    """Target and factor levels of each panel row."""
    return sc.add_levels(panel, PANEL_FACTORS, "mortality_rate", MORTALITY_THRESHOLD).select(
        *LEVEL_COLUMNS
    )


def woe_from_levels(levels: DataFrame) -> DataFrame:
    """WOE table of the panel factors from a levelled panel."""
    return sc.woe_table(sc.contingency(levels, PANEL_FACTORS))


def fixed_model_points(woe: DataFrame, rounded: bool = True) -> DataFrame:
    """Points per level from the fixed scoring model."""
    coefs = sc.coefficient_table(woe.sparkSession, FIXED_COEFFICIENTS)
    return sc.points(woe, coefs, FIXED_INTERCEPT, POINTS_SCALE, POINTS_OFFSET, rounded)


def encoded(levels: DataFrame, woe: DataFrame) -> DataFrame:
    """Each factor level replaced by its weight of evidence."""
    out = sc.encode_levels(levels, woe, PANEL_FACTORS, "woe", WOE_NAMES)
    return out.select("geo_code", "obs_date", "level_mr", *WOE_NAMES.values())


def scores(levels: DataFrame, unrounded_points: DataFrame) -> DataFrame:
    """Row score: the sum of the seven unrounded points of the row's levels."""
    out = sc.encode_levels(levels, unrounded_points, PANEL_FACTORS, "point", POINT_NAMES)
    return out.select("geo_code", "obs_date", sc.sum_points(list(POINT_NAMES.values())).alias("score"))


def entity_scores(row_scores_df: DataFrame) -> DataFrame:
    """One score per state: the mean of its non-NULL daily scores."""
    return row_scores_df.groupBy("geo_code").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("score"),
    )


def quantile_cuts(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate terciles of each factor's non-NULL, non-NaN values."""
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("factor"), F.lit(i).alias("o"), F.col(f.source).cast("double").alias("x"))
        for i, f in enumerate(PANEL_FACTORS)
    ])
    long = panel.select(F.inline(pairs)).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    return (
        long.groupBy("factor", "o")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("x", [1.0 / 3.0, 2.0 / 3.0], accuracy).alias("q"),
        )
        .orderBy("o")
        .select("factor", "n", F.col("q")[0].alias("cut_1"), F.col("q")[1].alias("cut_2"))
    )


def _replace(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new current version of the result table at ``path`` (an
    earlier result is superseded, never appended to) and return it read back."""
    return write_version(df, path)


# ----------------------------------------------------------------------------- jobs


def levelled_panel(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Target and factor levels per panel row, written and read back."""
    levels = levelled(panel_frame(spark, source_dir))
    out = out or fresh_output(spark, "levelled_panel")
    levels.write.mode("errorifexists").parquet(out)
    return spark.read.schema(levels.schema).parquet(out)


def contingency_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods and bads per factor and level."""
    return sc.contingency(levelled(panel_frame(spark, source_dir)), PANEL_FACTORS)


def global_class_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods and bads per factor over its levels."""
    counts = sc.contingency(levelled(panel_frame(spark, source_dir)), PANEL_FACTORS)
    return sc.class_totals(counts)


def woe_table(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Weights of evidence per factor and level, written as the current result."""
    woe = woe_from_levels(levelled(panel_frame(spark, source_dir)))
    return _replace(woe, out or result_table(spark, "woe_table"))


def iv_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each factor level's information value term."""
    return sc.iv_terms(woe_from_levels(levelled(panel_frame(spark, source_dir))))


def information_value(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Information value per factor, written as the current result."""
    iv = sc.information_value(sc.iv_terms(woe_from_levels(levelled(panel_frame(spark, source_dir)))))
    return _replace(iv, out or result_table(spark, "information_value"))


def scorecard_points(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Points per factor level from the fixed model, written as the current result."""
    pts = fixed_model_points(woe_from_levels(levelled(panel_frame(spark, source_dir))))
    return _replace(pts, out or result_table(spark, "scorecard_points"))


def _levels_and_woe(spark: SparkSession, source_dir: str):
    """The levelled panel and its WOE table, each computed once: the per-factor lookups
    that follow read them from the checkpoint instead of recomputing the panel."""
    levels = materialize(levelled(panel_frame(spark, source_dir)))
    return levels, materialize(woe_from_levels(levels))


def woe_encoded_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows with each factor level replaced by its WOE."""
    levels, woe = _levels_and_woe(spark, source_dir)
    return encoded(levels, woe)


def row_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of every state-day row: the sum of its seven points."""
    levels, woe = _levels_and_woe(spark, source_dir)
    return scores(levels, fixed_model_points(woe, rounded=False))


def state_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """One score per state: the mean of its daily scores."""
    return entity_scores(row_scores(spark, source_dir))


def score_drift(levels: DataFrame, unrounded_points: DataFrame) -> DataFrame:
    """Day-over-day change of each state's score and the factor whose points moved
    most (ties go to the factor listed first). All NULL after a day without a score; no factor
    is named when none moved. The window is per state, over its days."""
    per_factor = sc.encode_levels(levels, unrounded_points, PANEL_FACTORS, "point", POINT_NAMES)
    cols = list(POINT_NAMES.values())
    by_state = Window.partitionBy("geo_code").orderBy("obs_date")
    day_before = F.lag("obs_date").over(by_state) == F.date_sub("obs_date", 1)
    scored = per_factor.select(
        "geo_code", "obs_date", sc.sum_points(cols).alias("score"),
        *[F.col(c) for c in cols],
        *[F.when(day_before, F.lag(c).over(by_state)).alias(f"_prev_{c}") for c in cols],
        F.when(day_before, F.lag(sc.sum_points(cols)).over(by_state)).alias("_prev_score"),
    )
    moves = F.array(*[
        F.struct(
            F.abs(F.col(c) - F.col(f"_prev_{c}")).alias("size"),
            F.lit(-i).alias("order"),
            F.lit(f.name).alias("factor"),
            (F.col(c) - F.col(f"_prev_{c}")).alias("change"),
        )
        for i, (f, c) in enumerate(zip(PANEL_FACTORS, cols))
    ])
    # Largest move wins; a tie goes to the factor listed first.
    top = F.array_max(F.filter(moves, lambda m: m["size"] > 0))
    return scored.select(
        "geo_code", "obs_date", "score",
        (F.col("score") - F.col("_prev_score")).alias("score_change"),
        top["factor"].alias("top_factor"),
        top["change"].alias("top_factor_change"),
    )


def state_score_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and day: the score, its change from the state's previous day, and the
    factor whose points changed most (NULL on a state's first day)."""
    levels, woe = _levels_and_woe(spark, source_dir)
    return score_drift(levels, fixed_model_points(woe, rounded=False))


def woe_train_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """WOE table over the training days only."""
    levels = levelled(panel_frame(spark, source_dir)).filter(F.col("obs_date") < F.lit(TRAIN_END))
    return woe_from_levels(levels)


def factor_quantile_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate terciles of each factor, as candidate cut points."""
    return quantile_cuts(panel_frame(spark, source_dir))


def build_scorecard(
    spark: SparkSession,
    panel: DataFrame,
    out: str,
    factors=PANEL_FACTORS,
    target: str = "mortality_rate",
    threshold: float = MORTALITY_THRESHOLD,
    coefficients: dict[str, float] | None = None,
    intercept: float | None = None,
    keys: tuple[str, ...] = ("geo_code", "obs_date"),
) -> DataFrame:
    """Panel to levels, WOE, IV and points for any factor specification. Each table is
    written under ``out`` as a new version and the next step reads the written table, so
    the panel is computed once. Without ``coefficients`` they are fitted (class-balanced
    logistic regression of bad rows on the WOE-encoded rows) and written too."""
    level_cols = [f.level_column for f in factors]
    levels = _replace(
        sc.add_levels(panel, factors, target, threshold).select(*keys, "level_mr", *level_cols),
        f"{out}/levelled_panel",
    )
    woe = _replace(sc.woe_table(sc.contingency(levels, factors)), f"{out}/woe_table")
    _replace(sc.information_value(sc.iv_terms(woe)), f"{out}/information_value")
    if coefficients is None:
        names = {f.name: f.level_column.replace("level_", "woe_", 1) for f in factors}
        enc = sc.encode_levels(levels, woe, factors, "woe", names)
        coefficients, intercept = _fit_coefficients(enc, factors, list(names.values()))
        _replace(
            spark.createDataFrame(
                [(k, v) for k, v in coefficients.items()] + [("intercept", intercept)],
                "term string, coefficient double",
            ),
            f"{out}/coefficients",
        )
    coefs = sc.coefficient_table(spark, coefficients)
    pts = sc.points(woe, coefs, FIXED_INTERCEPT if intercept is None else intercept, POINTS_SCALE, POINTS_OFFSET)
    return _replace(pts, f"{out}/scorecard")


def _fit_coefficients(encoded_rows: DataFrame, factors, woe_cols: list[str]):
    train = encoded_rows.dropna(subset=["level_mr", *woe_cols]).select(
        F.array(*[F.col(c) for c in woe_cols]).alias("features"),
        (F.col("level_mr") == 2).cast("int").alias("label"),
    )
    fit = newton_fit(balanced_weights(train).cache(), "features", "label", "weight", len(woe_cols), "logistic", 1.0, False)
    beta = fit.coefficients[None]
    return {f.name: float(beta[i]) for i, f in enumerate(factors)}, float(beta[-1])


def scorecard_build(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whole scorecard with the fixed coefficients; returns the points table."""
    return build_scorecard(
        spark, panel_frame(spark, source_dir), out or result_table(spark, "scorecard_build"),
        coefficients=FIXED_COEFFICIENTS, intercept=FIXED_INTERCEPT,
    )


def fit_scorecard_coefficients(encoded_rows: DataFrame):
    """Class-balanced L2 logistic regression of bad days (level 2) on the seven WOE
    columns, over rows where all of them and the target are present. Returns
    (coefficient per factor, intercept)."""
    return _fit_coefficients(encoded_rows, PANEL_FACTORS, list(WOE_NAMES.values()))


def fitted_scorecard(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whole job with fitted coefficients: levels and WOE (written once), a logistic fit
    on the WOE-encoded rows, its coefficients written by factor name, and the points
    table from them."""
    return build_scorecard(spark, panel_frame(spark, source_dir), out or fresh_output(spark, "fitted_scorecard"))


# ------------------------------------------------------- SQL restatements (DuckDB)
# Each statement restates a job's result over the raw tables registered as views.

def _level_sql(col: str, a: float, b: float) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL WHEN {col} <= {a} THEN 1 "
        f"WHEN {col} <= {b} THEN 2 ELSE 3 END"
    )


_PANEL_SQL = STATE_DAY_PANEL_SQL

LEVELLED_PANEL_SQL = f"""
WITH p AS ({_PANEL_SQL})
SELECT geo_code, obs_date,
       CASE WHEN mortality_rate IS NULL OR isnan(mortality_rate) THEN NULL
            WHEN mortality_rate <= 0.01 THEN 1 ELSE 2 END AS level_mr,
       {", ".join(f"{_level_sql('CAST(' + f.source + ' AS DOUBLE)', *f.cuts)} AS {f.level_column}" for f in PANEL_FACTORS)}
FROM p
"""

CONTINGENCY_COUNTS_SQL = f"""
WITH l AS ({LEVELLED_PANEL_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT '{f.name}' AS factor, level_mr, {f.level_column} AS level FROM l" for f in PANEL_FACTORS)}),
grid AS (
  SELECT factor, level FROM (VALUES {", ".join(f"('{f.name}')" for f in PANEL_FACTORS)}) f(factor),
  (VALUES (1), (2), (3)) v(level)),
c AS (
  SELECT factor, level, count(*) FILTER (WHERE level_mr = 1) AS goods,
         count(*) FILTER (WHERE level_mr = 2) AS bads
  FROM long WHERE level_mr IS NOT NULL AND level IS NOT NULL GROUP BY factor, level)
SELECT grid.factor, grid.level, coalesce(goods, 0) + coalesce(bads, 0) AS count,
       coalesce(goods, 0) AS goods, coalesce(bads, 0) AS bads
FROM grid LEFT JOIN c USING (factor, level)
"""

WOE_TABLE_SQL = f"""
WITH c AS ({CONTINGENCY_COUNTS_SQL}),
t AS (
  SELECT *, sum(goods) OVER (PARTITION BY factor) AS gg, sum(bads) OVER (PARTITION BY factor) AS bb FROM c),
d AS (
  SELECT factor, level, count, goods, bads,
         CASE WHEN gg + bb = 0 THEN NULL ELSE (goods + bads) / (gg + bb) END AS dist_count,
         CASE WHEN gg = 0 THEN NULL ELSE goods / gg END AS dist_goods,
         CASE WHEN bb = 0 THEN NULL ELSE bads / bb END AS dist_bads,
         CASE WHEN bads = 0 THEN NULL ELSE goods / bads END AS odds
  FROM t),
r AS (SELECT *, CASE WHEN dist_bads = 0 THEN NULL ELSE dist_goods / dist_bads END AS goods_divide_bads FROM d)
SELECT *, CASE WHEN goods_divide_bads > 0 THEN ln(goods_divide_bads) END AS woe FROM r
"""

IV_CONTRIBUTIONS_SQL = f"""
SELECT factor, level, (dist_goods - dist_bads) * woe AS iv_term FROM ({WOE_TABLE_SQL})
"""

INFORMATION_VALUE_SQL = f"""
SELECT factor, coalesce(sum(iv_term), 0.0) AS iv,
       CAST(count(*) FILTER (WHERE iv_term IS NULL) AS INTEGER) AS levels_skipped
FROM ({IV_CONTRIBUTIONS_SQL}) GROUP BY factor
"""

GLOBAL_CLASS_TOTALS_SQL = f"""
SELECT factor, sum(goods) AS goods, sum(bads) AS bads, sum(count) AS count
FROM ({CONTINGENCY_COUNTS_SQL}) GROUP BY factor
"""

SCORECARD_POINTS_SQL = f"""
WITH w AS ({WOE_TABLE_SQL}),
k AS (SELECT * FROM (VALUES {", ".join(f"('{k}', {v!r})" for k, v in FIXED_COEFFICIENTS.items())}) k(factor, coefficient))
SELECT factor || '_Level_' || CAST(level AS VARCHAR) AS characteristic_name, factor, level,
       round_even((woe * coefficient + ({FIXED_INTERCEPT!r})) * {POINTS_SCALE!r} + {POINTS_OFFSET!r}, 2) AS point
FROM w JOIN k USING (factor)
"""

WOE_TRAIN_ONLY_SQL = WOE_TABLE_SQL.replace(
    f"WITH p AS ({_PANEL_SQL})",
    f"WITH p AS (SELECT * FROM ({_PANEL_SQL}) WHERE obs_date < DATE '{TRAIN_END.isoformat()}')",
)

_WOE_JOINS = "\n".join(
    f"LEFT JOIN w AS w{i} ON w{i}.factor = '{f.name}' AND w{i}.level = l.{f.level_column}"
    for i, f in enumerate(PANEL_FACTORS)
)

WOE_ENCODED_PANEL_SQL = f"""
WITH l AS ({LEVELLED_PANEL_SQL}), w AS ({WOE_TABLE_SQL})
SELECT l.geo_code, l.obs_date, l.level_mr,
       {", ".join(f"w{i}.woe AS {WOE_NAMES[f.name]}" for i, f in enumerate(PANEL_FACTORS))}
FROM l
{_WOE_JOINS}
"""

ROW_SCORES_SQL = f"""
WITH e AS ({WOE_ENCODED_PANEL_SQL})
SELECT geo_code, obs_date,
       {" + ".join(
           f"(({WOE_NAMES[f.name]} * {FIXED_COEFFICIENTS[f.name]!r} + ({FIXED_INTERCEPT!r})) * {POINTS_SCALE!r} + {POINTS_OFFSET!r})"
           for f in PANEL_FACTORS)} AS score
FROM e
"""

STATE_SCORES_SQL = f"""
SELECT geo_code, count(*) AS n_days, count(score) AS n_scored, avg(score) AS score
FROM ({ROW_SCORES_SQL}) GROUP BY geo_code
"""

_POINT_EXPRS = {
    f.name: f"(({WOE_NAMES[f.name]} * {FIXED_COEFFICIENTS[f.name]!r} + ({FIXED_INTERCEPT!r})) * {POINTS_SCALE!r} + {POINTS_OFFSET!r})"
    for f in PANEL_FACTORS
}

STATE_SCORE_DRIFT_SQL = f"""
WITH e AS ({WOE_ENCODED_PANEL_SQL}),
p AS (SELECT geo_code, obs_date, {", ".join(f"{v} AS p{i}" for i, v in enumerate(_POINT_EXPRS.values()))} FROM e),
l AS (
  SELECT *, {" + ".join(f"p{i}" for i in range(len(PANEL_FACTORS)))} AS score,
         {", ".join(f"CASE WHEN lag(obs_date) OVER w = obs_date - 1 THEN p{i} - lag(p{i}) OVER w END AS d{i}" for i in range(len(PANEL_FACTORS)))},
         CASE WHEN lag(obs_date) OVER w = obs_date - 1
              THEN lag({" + ".join(f"p{i}" for i in range(len(PANEL_FACTORS)))}) OVER w END AS prev_score
  FROM p WINDOW w AS (PARTITION BY geo_code ORDER BY obs_date)),
m AS (
  SELECT geo_code, obs_date, score, score - prev_score AS score_change,
         unnest([{", ".join(f"{{'i': {i}, 'factor': '{f.name}', 'change': d{i}}}" for i, f in enumerate(PANEL_FACTORS))}]) AS mv
  FROM l),
r AS (
  SELECT *, row_number() OVER (PARTITION BY geo_code, obs_date
                               ORDER BY abs(mv.change) DESC NULLS LAST, mv.i) AS k
  FROM m)
SELECT geo_code, obs_date, score, score_change,
       CASE WHEN mv.change <> 0 THEN mv.factor END AS top_factor,
       CASE WHEN mv.change <> 0 THEN mv.change END AS top_factor_change
FROM r WHERE k = 1
"""
