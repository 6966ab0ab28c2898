"""Factor levels handed to the model stage as an all-numeric CSV, and the model fitted on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators import modeling as mdl
from panelscore.plans.models import coefficient_rows, fit_logistic
from panelscore.plans.panel import panel_frame
from panelscore.plans.scorecard import PANEL_FACTORS, levelled
from panelscore.session import fresh_output, materialize
from panelscore.sources.files import read_numeric_csv, write_csv

TARGET = "level_mr"
LEVELS = [f.level_column for f in PANEL_FACTORS]


def write_level_rows(levels: DataFrame, path: str) -> None:
    """Write the rows that have a target and all levels as CSV files of numbers, with a header. States are
    numbered in the order of their codes, days from the first one."""
    complete = materialize(levels.dropna(subset=[TARGET, *LEVELS]))
    numbered = mdl.add_panel_index(complete, "geo_code", "obs_date")
    write_csv(numbered.select(TARGET, *LEVELS, F.col("entity_index").alias("state"), F.col("day_index").alias("date")), path)


def fit_level_model(spark: SparkSession, path: str) -> DataFrame:
    """Class-balanced logistic regression of bad rows (``level_mr`` 2) on every other column of a numeric
    CSV, over its days between the burn-in and the test days: ``term, coefficient``, terms named
    by the header."""
    rows = read_numeric_csv(spark, path)
    names = [c for c in rows.columns if c != TARGET]
    train = mdl.burn_in_split(rows, day="date").where("split = 'train'").select(
        mdl.feature_array(names).alias("features"), (F.col(TARGET) == 2).cast("int").alias("label")
    )
    return coefficient_rows(spark, names, fit_logistic(train, len(names)).coefficients[None])


def level_model_from_csv(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: levelled panel to numeric CSV to logistic coefficients."""
    out = out or fresh_output(spark, "level_model")
    write_level_rows(levelled(panel_frame(spark, source_dir)), out)
    return fit_level_model(spark, out)
