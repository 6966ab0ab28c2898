"""Choices a scorecard's owner makes: which factors, which states, and where to cut its scores."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.functions.columns import excluding, ratio, state_key
from panelscore.operators import scorecard as sc
from panelscore.operators.fitting import newton_fit
from panelscore.plans import scorecard as card
from panelscore.plans.panel import panel_frame
from panelscore.plans.stability import scored_levels, split_levels
from panelscore.session import materialize

BANDS = 10
LEFT_OUT = ("Harbor Reach",)


def subset_separation(levels: DataFrame) -> DataFrame:
    """For every non-empty subset of the factors, how well a scorecard of these factors alone, fitted on the
    training days, separates later bad rows from good ones: ``factors, n_factors, auc``.

    With three levels each, seven factors have at most 3**7 combinations. Rows are counted per
    combination first, and all subsets are fitted in the same passes over those counts."""
    woe = materialize(card.woe_from_levels(split_levels(levels)[0]))
    names = [f.name for f in card.PANEL_FACTORS]
    columns = [card.WOE_NAMES[n] for n in names]
    combos = materialize(
        card.encoded(levels, woe).dropna(subset=["level_mr", *columns])
        .groupBy((F.col("obs_date") < F.lit(card.TRAIN_END)).alias("train"), F.array(*columns).alias("features"))
        .agg(F.count_if(F.col("level_mr") == 1).alias("goods"), F.count_if(F.col("level_mr") == 2).alias("bads"))
    )
    subsets = [c for k in range(1, len(names) + 1) for c in combinations(range(len(names)), k)]
    totals = {r.train: r for r in combos.groupBy("train").agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads")).collect()}
    labels = [(",".join(names[i] for i in s), len(s)) for s in subsets]
    if not all(t in totals and totals[t].goods and totals[t].bads for t in (True, False)):
        return levels.sparkSession.createDataFrame([(*x, None) for x in labels], "factors string, n_factors int, auc double")
    n = totals[True].goods + totals[True].bads
    sides = F.inline(F.array(*[
        F.struct(F.lit(label).alias("label"), (F.col(c) * (n / (2 * totals[True][c]))).alias("w")) for label, c in enumerate(("goods", "bads"))
    ]))
    train = combos.where("train").select("features", sides).withColumn("weight", F.array_repeat("w", len(subsets)))
    fit = newton_fit(train, "features", "label", "weight", len(names), models=range(len(subsets)), uses=subsets)
    betas = F.lit([[float(b) for b in fit.coefficients[m][:-1]] for m in range(len(subsets))])
    odds = F.transform(betas, lambda b: F.aggregate(F.zip_with(b, "features", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x))
    scores = combos.where("not train").select("goods", "bads", F.posexplode(odds).alias("m", "score")).groupBy("m", "score").agg(
        F.sum("goods").alias("g"), F.sum("bads").alias("b")
    )
    upto = Window.partitionBy("m").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wins = scores.withColumn("wins", F.col("b") * (F.sum("g").over(upto) - F.col("g") / 2))
    auc = wins.groupBy("m").agg((F.sum("wins") / (F.sum("g").cast("double") * F.sum("b"))).alias("auc"))
    named = levels.sparkSession.createDataFrame([(i, *x) for i, x in enumerate(labels)], "m int, factors string, n_factors int")
    return named.join(auc, "m").select("factors", "n_factors", "auc")


def cutoff_bands(scored: DataFrame, bands: int = BANDS) -> DataFrame:
    """Goods and bads per band of about a tenth of the scored rows, lowest scores first. Equal scores share a
    band. Rows are counted per score first; scores add up one of three points per factor."""
    counts = scored.where("score is not null").groupBy(F.round("score", 6).alias("score")).agg(
        F.count_if(F.col("level_mr") == 1).alias("g"), F.count_if(F.col("level_mr") == 2).alias("b"), F.count("*").alias("n")
    )
    every = Window.partitionBy()
    upto = every.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = counts.select(
        "score", "g", "b", F.sum("g").over(upto).alias("g_to"), F.sum("b").over(upto).alias("b_to"),
        F.sum("g").over(every).alias("all_g"), F.sum("b").over(every).alias("all_b"),
        F.expr(f"cast(ceil({bands} * sum(n) over (order by score) / sum(n) over ()) as int)").alias("band"),
    )
    return steps.groupBy("band").agg(
        F.min("score").alias("score_min"), F.max("score").alias("score_max"), F.sum("g").alias("goods"), F.sum("b").alias("bads"),
        ratio(F.sum("b"), F.sum("g") + F.sum("b")).alias("bad_rate"),
        ratio(F.max("g_to"), F.max("all_g")).alias("goods_upto"), ratio(F.max("b_to"), F.max("all_b")).alias("bads_upto"),
    )


def points_without(panel: DataFrame, states: Sequence[str | None]) -> DataFrame:
    """The scorecard built without the named states beside the full one, per factor and level. Names match
    whatever their case and the blanks around them; names that no state has leave nothing out."""
    names = [state_key(F.lit(s)) for s in states if s is not None]

    def table(rows: DataFrame, suffix: str) -> DataFrame:
        woe = materialize(card.woe_from_levels(card.levelled(rows)))
        points = card.fixed_model_points(woe).join(woe.select("factor", "level", "count"), ["factor", "level"])
        return points.select("characteristic_name", "factor", "level", *[F.col(c).alias(c + suffix) for c in ("count", "point")])

    return table(panel.where(excluding(state_key("state_name"), names)), "").join(
        table(panel, "_all").drop("factor", "level"), "characteristic_name"
    )


# ----------------------------------------------------------------------------- jobs


def factor_subset_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which factors the scorecard needs: every combination fitted and judged on later days."""
    return subset_separation(materialize(card.levelled(panel_frame(spark, source_dir))))


def score_cutoff_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good and bad later days in each tenth of the fixed scorecard's scores."""
    train, test = split_levels(materialize(card.levelled(panel_frame(spark, source_dir))))
    points = card.fixed_model_points(materialize(card.woe_from_levels(train)), rounded=False)
    return cutoff_bands(scored_levels(test, points))


def scorecard_without_states(
    spark: SparkSession, source_dir: str, states: Sequence[str | None] = LEFT_OUT
) -> DataFrame:
    """The points table without the states in ``states``, beside that of all states."""
    return points_without(materialize(panel_frame(spark, source_dir)), states)
