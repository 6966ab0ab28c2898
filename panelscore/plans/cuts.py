"""Search for each factor's best cut points.

Candidates are order statistics of the factor's values. The values are counted first, so a
value that most rows share is one row; running totals over the counted values then give, in one
pass, both the candidates and the goods and bads on either side of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.functions.columns import binary_target, log_ratio, ratio
from panelscore.operators.ordering import running_totals
from panelscore.plans import scorecard as card
from panelscore.plans.panel import panel_frame

#: Ranks of the candidates as shares of the rows: terciles and deciles.
SHARES = ((1, 3), (2, 3), *((k, 10) for k in range(1, 10)))
#: Information values this close count as equal.
TIE = 1e-9


def _information(levels: list[tuple[Column, Column]], goods: Column, bads: Column) -> Column:
    """Information value from the goods and bads of each level; levels without a weight add nothing."""
    total = F.lit(0.0)
    for g, b in levels:
        share_g, share_b = ratio(g, goods), ratio(b, bads)
        total = total + F.coalesce((share_g - share_b) * log_ratio(share_g, share_b), F.lit(0.0))
    return total


def best_cuts(rows: DataFrame, factors=card.PANEL_FACTORS) -> DataFrame:
    """For each factor the pair of cut points with the greatest information value over ``rows``, which
    have the factors' source columns and ``level_mr`` (1 good, 2 bad): ``factor, n, cut_1, cut_2, iv``. Of equal
    pairs the smallest cuts win; all three are NULL if a factor has fewer than two candidates."""
    values = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("factor"), F.col(f.source).cast("double").alias("x")) for f in factors
    ]))
    counted = (
        rows.where("level_mr is not null").select("level_mr", values).where("x is not null and not isnan(x)")
        .groupBy("factor", "x").agg(F.count("*").alias("n"), F.count_if(F.col("level_mr") == 1).alias("g"))
    )
    upto = running_totals(counted, "factor", "x", ["n", "g"])
    totals = counted.groupBy("factor").agg(F.sum("n").alias("rows"), F.sum("g").alias("goods"))
    ranks = F.array(*[F.floor((k * F.col("rows") + (of - 1)) / of) for k, of in SHARES])
    candidates = upto.join(totals, "factor").where(
        F.exists(ranks, lambda r: (r > F.col("n_upto") - F.col("n")) & (r <= F.col("n_upto")))
    )
    a = candidates.select("factor", "rows", "goods", F.col("x").alias("cut_1"), F.col("n_upto").alias("n1"), F.col("g_upto").alias("g1"))
    b = candidates.select("factor", F.col("x").alias("cut_2"), F.col("n_upto").alias("n2"), F.col("g_upto").alias("g2"))
    n1, g1, n2, g2, n, g = (F.col(c) for c in ("n1", "g1", "n2", "g2", "rows", "goods"))
    levels = [(g1, n1 - g1), (g2 - g1, n2 - g2 - n1 + g1), (g - g2, n - g - n2 + g2)]
    pairs = a.join(b, "factor").where("cut_1 < cut_2").withColumn("iv", _information(levels, g, n - g))
    found = pairs.groupBy("factor").agg(F.max("iv").alias("most"), F.collect_list(F.struct("cut_1", "cut_2", "iv")).alias("pairs"))
    best = found.select("factor", F.array_min(F.filter("pairs", lambda p: p["iv"] >= F.col("most") - TIE)).alias("best"))
    names = rows.sparkSession.createDataFrame([(f.name,) for f in factors], "factor string")
    return names.join(totals, "factor", "left").join(best, "factor", "left").select(
        "factor", F.coalesce("rows", F.lit(0)).alias("n"), "best.cut_1", "best.cut_2", "best.iv"
    )


def factor_cut_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best cut points of every panel factor on the training days."""
    panel = panel_frame(spark, source_dir).where(F.col("obs_date") < F.lit(card.TRAIN_END))
    return best_cuts(panel.withColumn("level_mr", binary_target("mortality_rate", card.MORTALITY_THRESHOLD)))
