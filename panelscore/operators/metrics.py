"""Evaluation of predictions on test rows, as aggregates.

Predictions are joined to the test rows by ``row_id`` after a check that no row is
predicted twice; the check is an expression that fails the job when it trips, so it
costs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_predictions(preds: DataFrame, key: str = "row_id", value: str = "prediction") -> DataFrame:
    """One prediction per key; a key predicted twice fails the job."""
    return preds.groupBy(key).agg(
        F.first(value).alias(value), F.count(F.lit(1)).alias("_n")
    ).select(
        key,
        F.when(F.col("_n") > 1, F.raise_error(F.lit("a row is predicted more than once")))
        .otherwise(F.col(value)).alias(value),
    )


def with_predictions(test: DataFrame, preds: DataFrame, key: str = "row_id", value: str = "prediction") -> DataFrame:
    """Test rows with their (unique) prediction joined by key; missing ones NULL."""
    return test.join(unique_predictions(preds, key, value), key, "left")


def accuracy(test: DataFrame, preds: DataFrame, label: str = "label") -> DataFrame:
    """n_test, n_correct (a missing or NULL prediction is wrong) and their ratio."""
    rows = with_predictions(test, preds)
    correct = F.coalesce(F.col("prediction") == F.col(label), F.lit(False))
    return rows.agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(correct).alias("n_correct")
    ).select("n_test", "n_correct", F.try_divide(F.col("n_correct"), F.col("n_test")).cast("double").alias("accuracy"))


def r_squared(test: DataFrame, preds: DataFrame, target: str = "mortality_rate") -> DataFrame:
    """``1 - SSE / SST`` over the test rows; a missing or NULL prediction fails the job."""
    rows = with_predictions(test, preds, value="predicted").withColumn(
        "predicted",
        F.when(F.col("predicted").isNull(), F.raise_error(F.lit("a test row has no prediction")))
        .otherwise(F.col("predicted")),
    )
    sums = rows.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(F.pow(F.col(target) - F.col("predicted"), 2)).alias("sse"),
        (F.var_pop(target) * F.count(target)).alias("sst"),
    )
    return sums.select(
        "n_test",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r_squared"),
    )


def class_totals(test: DataFrame, preds: DataFrame, label: str = "label", classes=(0, 1)) -> DataFrame:
    """Per class: actual count, predicted count (rows without a prediction in
    neither) and rows where both agree."""
    rows = with_predictions(test, preds)
    aggs = []
    for c in classes:
        aggs += [
            F.count_if(F.col(label) == c).alias(f"a{c}"),
            F.count_if(F.col("prediction") == c).alias(f"p{c}"),
            F.count_if((F.col(label) == c) & (F.col("prediction") == c)).alias(f"k{c}"),
        ]
    wide = rows.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"a{c}").alias("actual"), F.col(f"p{c}").alias("predicted"), F.col(f"k{c}").alias("correct"))
        for c in classes
    ])
    return wide.select(F.inline(pairs))


def daily_class_totals(test: DataFrame, preds: DataFrame, period: str = "obs_date", label: str = "label", classes=(0, 1)) -> DataFrame:
    """Per test day and class: actual and predicted counts, both classes present."""
    rows = with_predictions(test, preds)
    aggs = []
    for c in classes:
        aggs += [F.count_if(F.col(label) == c).alias(f"a{c}"), F.count_if(F.col("prediction") == c).alias(f"p{c}")]
    wide = rows.groupBy(period).agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"a{c}").alias("actual"), F.col(f"p{c}").alias("predicted"))
        for c in classes
    ])
    return wide.select(period, F.inline(pairs))
