"""Metrics with answers worked out by hand, and models on a planted signal. All rows are made
up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from panelscore.operators import metrics
from panelscore.plans import models

DAYS = (dt.date(2020, 4, 1), dt.date(2020, 4, 2))


@pytest.fixture
def predicted(spark):
    """Row 3 is predicted wrongly, row 4 has no prediction; row 9 is no test row."""
    test = spark.createDataFrame(
        [(1, DAYS[0], 0), (2, DAYS[0], 1), (3, DAYS[1], 0), (4, DAYS[1], 0)], "row_id int, obs_date date, label int"
    )
    return test, spark.createDataFrame([(1, 0), (2, 1), (3, 1), (9, 1)], "row_id int, prediction int")


def test_class_totals(predicted):
    got = {r["class"]: (r.actual, r.predicted, r.correct) for r in metrics.class_totals(*predicted).collect()}
    assert got == {0: (3, 1, 1), 1: (1, 2, 1)}


def test_daily_class_totals(predicted):
    got = {(r.obs_date, r["class"]): (r.actual, r.predicted) for r in metrics.daily_class_totals(*predicted).collect()}
    assert got == {(DAYS[0], 0): (1, 1), (DAYS[0], 1): (1, 1), (DAYS[1], 0): (2, 0), (DAYS[1], 1): (0, 1)}


@pytest.mark.parametrize("fit", [models.fit_tree, models.fit_forest])
def test_trees_find_a_planted_signal(spark, fit):
    """The label depends on the first two features together; the third is noise."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        x = [rng.random() for _ in range(3)]
        rows.append((i, "A", DAYS[i % 2], int(x[0] > 0.5 and x[1] > 0.3), x))
    df = spark.createDataFrame(rows, "row_id int, geo_code string, obs_date date, label int, features array<double>")
    found = models._tree_predictions(fit(df.where("row_id < 300")), df.where("row_id >= 300")).collect()
    assert len(found) == 100 and sum(r.prediction == r.label for r in found) >= 90
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in found if r.probability != 0.5)


def test_thresholded_regression_counts_classes(spark, sf001):
    """Against least squares and the threshold in NumPy."""
    from panelscore.operators import modeling

    rows = modeling.time_split(models.with_power_features(models._features(spark, sf001))).select(
        "features", "mortality_rate", "label", "split").collect()
    x = {s: np.array([[*r.features, 1.0] for r in rows if r.split == s]) for s in ("train", "test")}
    y = np.array([r.mortality_rate for r in rows if r.split == "train"])
    scale = np.abs(x["train"]).max(axis=0)
    beta = np.linalg.lstsq(x["train"] / scale, y, rcond=None)[0]
    bad = (x["test"] / scale) @ beta >= models.BAD_RATE
    truth = np.array([r.label for r in rows if r.split == "test"])
    got = {r["class"]: (r.actual, r.predicted, r.correct) for r in models.thresholded_regression(spark, sf001).collect()}
    assert got == {c: ((truth == c).sum(), (bad == c).sum(), ((truth == c) & (bad == c)).sum()) for c in (0, 1)}


def test_perceptron_learns_and_losses_fall(spark, sf001):
    found = models.mlp_classifier(spark, sf001).collect()
    last = max(r.obs_date for r in found)
    assert {(last - r.obs_date).days for r in found} == set(range(20))
    assert all(r.prediction == (r.probability > 0.5) for r in found)
    losses = {}
    for r in models.training_loss_history(spark, sf001).collect():
        losses.setdefault(r.model, {})[r.iteration] = r.loss
    for own in losses.values():
        values = [own[i] for i in sorted(own)]
        assert sorted(own) == list(range(len(own))) and values[-1] < values[0]


def test_comparison_repeats_the_single_metrics(spark, sf001, scratch):
    table = {(r.model, r.metric): (r.value, r.n_test) for r in models.model_comparison(spark, sf001, f"{scratch}/c").collect()}
    single = models.holdout_accuracy(spark, sf001).first()
    assert table["logistic", "accuracy"] == (pytest.approx(single.accuracy), single.n_test)
    r2 = models.regression_r_squared(spark, sf001).first()
    assert table["linear_regression", "r_squared"] == (pytest.approx(r2.r_squared), r2.n_test)
    assert len(table) == 7 and all(n > 0 for _, n in table.values())


def test_comparison_reports_the_forest_of_the_single_job(spark, sf001, scratch):
    table = {(r.model, r.metric): (r.value, r.n_test) for r in models.model_comparison(spark, sf001, f"{scratch}/c").collect()}
    found = models.random_forest(spark, sf001).collect()
    share = sum(r.prediction == r.label for r in found) / len(found)
    assert table["random_forest", "accuracy"] == (pytest.approx(share), len(found))
