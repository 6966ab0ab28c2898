"""Scorecard operators: levels, contingency counts, weight of evidence, information
value and points.

All factors are handled in one pass: the factor level columns are unpivoted into
``(factor, level)`` rows with a generator and counted by one aggregate, so the panel is
scanned once however many factors there are. The per-level tables that follow have
``factors x levels`` rows, bounded by the specification rather than by the data, which
is why they may be broadcast back onto the panel.

For one factor with ``g`` goods and ``b`` bads at a level and totals ``G`` and ``B``::

    dist_count = (g + b) / (G + B)   dist_goods = g / G   dist_bads = b / B
    odds = g / b   goods_divide_bads = dist_goods / dist_bads   woe = ln(goods_divide_bads)
    iv_term = (dist_goods - dist_bads) * woe
    point = (woe * slope + intercept) * scale + offset
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.functions.columns import binary_target, level_by_cuts, log_ratio, ratio, round_even


@dataclass(frozen=True)
class Factor:
    """A binned factor: its name, the column it bins, its level column and cut points."""

    name: str
    source: str
    level_column: str
    cuts: tuple[float, ...]

    @property
    def levels(self) -> tuple[int, ...]:
        return tuple(range(1, len(self.cuts) + 2))


def add_levels(
    df: DataFrame,
    factors: Sequence[Factor],
    target_source: str,
    threshold: float,
    target_column: str = "level_mr",
    inclusive: bool = True,
) -> DataFrame:
    """Add the target level (1 good, 2 bad) and one ordinal level per factor."""
    cols = {target_column: binary_target(target_source, threshold, inclusive)}
    cols.update({f.level_column: level_by_cuts(f.source, f.cuts) for f in factors})
    return df.withColumns(cols)


def level_by_cuts_exact(source: str, cuts: Sequence[float]):
    """Right-closed levels that compare decimals exactly and doubles as doubles."""
    x = F.col(source)
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(x <= F.lit(cut), F.lit(i + 1))
    return expr.otherwise(F.lit(len(cuts) + 1))


def _level_grid(spark: SparkSession, factors: Sequence[Factor]) -> DataFrame:
    rows = [(f.name, lv, i) for i, f in enumerate(factors) for lv in f.levels]
    return spark.createDataFrame(rows, "factor string, level int, factor_order int")


def factor_levels_long(levelled: DataFrame, factors: Sequence[Factor], target: str) -> DataFrame:
    """(target, factor, level) rows, one per panel row and factor."""
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("factor"), F.col(f.level_column).cast("int").alias("level"))
        for f in factors
    ])
    return levelled.select(F.col(target).alias("_target"), F.inline(pairs))


def contingency(
    levelled: DataFrame, factors: Sequence[Factor], target: str = "level_mr"
) -> DataFrame:
    """Goods (target 1), bads (target 2) and their sum per factor and level; every level
    of the specification appears, with zeros when no row falls in it. Rows with a NULL
    target or a NULL level do not count for that factor."""
    long = factor_levels_long(levelled, factors, target).filter(
        F.col("_target").isNotNull() & F.col("level").isNotNull()
    )
    counts = long.groupBy("factor", "level").agg(
        F.count_if(F.col("_target") == 1).alias("goods"),
        F.count_if(F.col("_target") == 2).alias("bads"),
    )
    grid = _level_grid(levelled.sparkSession, factors)
    return (
        F.broadcast(grid)
        .join(counts, ["factor", "level"], "left")
        .select(
            "factor",
            "level",
            "factor_order",
            F.coalesce("goods", F.lit(0)).alias("goods"),
            F.coalesce("bads", F.lit(0)).alias("bads"),
        )
        .withColumn("count", F.col("goods") + F.col("bads"))
        .orderBy("factor_order", "level")
        .select("factor", "level", "count", "goods", "bads")
    )


def class_totals(counts: DataFrame) -> DataFrame:
    """Goods, bads and count per factor, over its levels."""
    return counts.groupBy("factor").agg(
        F.sum("goods").alias("goods"), F.sum("bads").alias("bads"), F.sum("count").alias("count")
    )


def woe_table(counts: DataFrame, smoothing: float = 0.0) -> DataFrame:
    """Shares, odds and weight of evidence per factor and level. With ``smoothing`` 0
    (the default) a zero count gives a NULL woe; a positive ``smoothing`` is added to
    every level's goods and bads before the shares are taken."""
    by_factor = Window.partitionBy("factor")
    g = F.col("goods") + F.lit(float(smoothing)) if smoothing else F.col("goods")
    b = F.col("bads") + F.lit(float(smoothing)) if smoothing else F.col("bads")
    big_g, big_b = F.sum(g).over(by_factor), F.sum(b).over(by_factor)
    t = counts.select(
        "factor", "level", "count", "goods", "bads",
        ratio(g + b, big_g + big_b).alias("dist_count"),
        ratio(g, big_g).alias("dist_goods"),
        ratio(b, big_b).alias("dist_bads"),
        ratio(g, b).alias("odds"),
    )
    t = t.withColumn("goods_divide_bads", ratio("dist_goods", "dist_bads"))
    return t.withColumn("woe", log_ratio("dist_goods", "dist_bads"))


def iv_terms(woe: DataFrame) -> DataFrame:
    """Each level's information value term; NULL where the woe is NULL."""
    return woe.select(
        "factor", "level", ((F.col("dist_goods") - F.col("dist_bads")) * F.col("woe")).alias("iv_term")
    )


def information_value(terms: DataFrame) -> DataFrame:
    """Information value per factor (sum of the non-NULL terms, 0.0 when none) and the
    number of levels skipped for a NULL term."""
    return terms.groupBy("factor").agg(
        F.coalesce(F.sum("iv_term"), F.lit(0.0)).alias("iv"),
        F.count_if(F.col("iv_term").isNull()).cast("int").alias("levels_skipped"),
    ).orderBy(F.desc("iv"), "factor")


def characteristic_name(factor: str = "factor", level: str = "level"):
    """Label of a factor level: the factor, ``_Level_``, then the level."""
    return F.concat_ws("_Level_", F.col(factor), F.col(level).cast("string"))


def coefficient_table(spark: SparkSession, coefficients: Mapping[str, float]) -> DataFrame:
    """(factor, coefficient) rows from a mapping."""
    return spark.createDataFrame(
        [(k, float(v)) for k, v in coefficients.items()], "factor string, coefficient double"
    )


def points(
    woe: DataFrame,
    coefficients: DataFrame,
    intercept: float,
    scale: float,
    offset: float,
    rounded: bool = True,
    split_base: bool = False,
) -> DataFrame:
    """Points per factor level from one slope per factor (``coefficients``: factor,
    coefficient) and a shared intercept. By default the whole intercept and offset are
    added for every factor; with ``split_base`` they are divided by the number of
    factors, so that a row's points add up to ``scale * log_odds + offset``. Half-even
    to 2 decimals unless ``rounded`` is false; NULL where the woe is NULL."""
    n = coefficients.count() if split_base else 1
    raw = (F.col("woe") * F.col("coefficient") + F.lit(intercept / n)) * F.lit(scale) + F.lit(offset / n)
    point = round_even(raw, 2) if rounded else raw
    return woe.join(F.broadcast(coefficients), "factor", "left").select(
        characteristic_name().alias("characteristic_name"), "factor", "level", point.alias("point")
    )


def points_per_level(woe: DataFrame, params: DataFrame, scale: float, offset: float) -> DataFrame:
    """Points when each factor level has its own intercept and slope (``params``:
    factor, level, intercept, slope). A repeated (factor, level) fails the job."""
    checked = params.groupBy("factor", "level").agg(
        F.first("intercept").alias("intercept"),
        F.first("slope").alias("slope"),
        F.count(F.lit(1)).alias("_n"),
    ).withColumn(
        "_n",
        F.when(F.col("_n") > 1, F.raise_error(F.lit("repeated (factor, level) in the parameters")))
        .otherwise(F.col("_n")),
    )
    raw = (F.col("woe") * F.col("slope") + F.col("intercept")) * F.lit(scale) + F.lit(offset)
    return woe.join(checked, ["factor", "level"], "left").select(
        characteristic_name().alias("characteristic_name"),
        "factor",
        "level",
        F.when(F.col("_n").isNotNull(), round_even(raw, 2)).alias("point"),
    )


def encode_levels(
    levelled: DataFrame,
    table: DataFrame,
    factors: Sequence[Factor],
    value: str,
    names: Mapping[str, str],
) -> DataFrame:
    """Replace each factor's level by ``value`` of ``table`` (factor, level, value) for that level, as column
    ``names[factor]``; NULL for a level that the table lacks. The table is gathered into one
    row, an array of values per factor, and every level is an index into it: no join."""
    of = lambda f, level: F.max(F.when((F.col("factor") == f.name) & (F.col("level") == level), F.col(value)))
    values = table.agg(
        F.struct(*[F.array(*[of(f, level) for level in f.levels]).alias(f"f{i}") for i, f in enumerate(factors)]).alias("v")
    ).scalar()
    return levelled.withColumns({
        names[f.name]: F.get(values[f"f{i}"], F.col(f.level_column) - f.levels[0]) for i, f in enumerate(factors)
    })


def sum_points(points_by_factor: Sequence[str]):
    """Row score: the sum of the factor points, NULL when any is NULL."""
    total = F.lit(0.0)
    for c in points_by_factor:
        total = total + F.col(c)
    return total
