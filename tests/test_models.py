import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.operators import fitting
from panelscore.operators import modeling as mdl
from panelscore.plans import models


def _numpy_newton(x, y, w, loss, pen_intercept, c=1.0):
    """Brute-force check: dense Newton steps on the whole matrix in memory."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    pen = np.ones(x1.shape[1])
    if not pen_intercept:
        pen[-1] = 0
    b = np.zeros(x1.shape[1])
    for _ in range(200):
        z = x1 @ b
        if loss == "logistic":
            p = 1 / (1 + np.exp(-z))
            g = c * x1.T @ (w * (p - y)) + pen * b
            h = c * (x1 * (w * p * (1 - p))[:, None]).T @ x1 + np.diag(pen)
        else:
            s = 2 * y - 1
            m = np.maximum(1 - s * z, 0)
            g = c * x1.T @ (-2 * w * s * m) + pen * b
            h = c * (x1 * (2 * w * (m > 0))[:, None]).T @ x1 + np.diag(pen)
        step = np.linalg.solve(h, g)
        b = b - step
        if np.abs(step).max() < 1e-14:
            break
    return b


@pytest.fixture(scope="module")
def burn_in(spark, sf001):
    split = mdl.burn_in_split(models._features(spark, sf001))
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def _arrays(df):
    rows = mdl.balanced_weights(df).select("features", "label", "weight").collect()
    x = np.array([r.features for r in rows])
    return x, np.array([r.label for r in rows], float), np.array([r.weight for r in rows])


def test_logistic_matches_dense_newton(burn_in):
    train, _ = burn_in
    fit = models.fit_logistic(train, len(models.FEATURES)).coefficients[None]
    want = _numpy_newton(*_arrays(train), "logistic", False)
    np.testing.assert_allclose(fit, want, rtol=1e-6, atol=1e-10)


def test_squared_hinge_svm_matches_dense_newton(burn_in):
    train, _ = burn_in
    fit = models.fit_squared_hinge_svm(train, len(models.FEATURES)).coefficients[None]
    want = _numpy_newton(*_arrays(train), "squared_hinge", True)
    np.testing.assert_allclose(fit, want, rtol=1e-6, atol=1e-10)


def test_fits_in_the_same_passes_equal_separate_fits(spark, sf001):
    feats = models._features(spark, sf001)
    rows = feats
    for day in (40, 60):
        own = mdl.balanced_weights(feats.filter(f"day_index < {day}")).select("row_id", F.col("weight").alias(f"w{day}"))
        rows = rows.join(own, "row_id", "left")
    rows = rows.withColumn("weight", F.array(F.coalesce("w40", F.lit(0.0)), F.coalesce("w60", F.lit(0.0)), F.lit(0.0)))
    got = fitting.newton_fit(rows, "features", "label", "weight", 10, models=["a", "b", "none"]).coefficients
    for name, day in (("a", 40), ("b", 60)):
        single = models.fit_logistic(feats.filter(f"day_index < {day}"), 10).coefficients[None]
        np.testing.assert_allclose(got[name], single, rtol=1e-6, atol=1e-10)
    assert not got["none"].any()
    assert not fitting.newton_fit(rows.limit(0), "features", "label", None, 10).coefficients[None].any()


def test_least_squares_fitted_values(spark, sf001):
    beta, train, _ = models._ols_parts(spark, sf001)
    rows = train.select("features", "mortality_rate").collect()
    x = np.hstack([np.array([r.features for r in rows]), np.ones((len(rows), 1))])
    y = np.array([r.mortality_rate for r in rows])
    ref = np.linalg.lstsq(x, y, rcond=None)[0]
    np.testing.assert_allclose(x @ np.array(beta), x @ ref, rtol=1e-6, atol=1e-9)


def test_splits_partition_whole_days(spark, sf001):
    feats = models._features(spark, sf001)
    days = {r.split: r.n for r in mdl.burn_in_split(feats).groupBy("split").agg(F.count_distinct("day_index").alias("n")).collect()}
    assert days == {"discard": 27, "train": 45, "test": 18}
    tail = {r.split: r.n for r in mdl.tail_holdout(feats).groupBy("split").agg(F.count_distinct("day_index").alias("n")).collect()}
    assert tail == {"train": 70, "test": 20}
    with pytest.raises(ValueError):
        mdl.burn_in_split(feats, 0.8, 0.3)


def test_random_split_is_exact_and_stable(spark, sf001):
    feats = models._features(spark, sf001).select("row_id")
    n = feats.count()
    a = mdl.random_split(feats, "row_id", 0.2, 42, bucket_bits=6)
    test_a = {r.row_id for r in a.filter("split = 'test'").collect()}
    assert len(test_a) == int(n * 0.2)
    b = mdl.random_split(feats.repartition(5).orderBy(F.rand(3)), "row_id", 0.2, 42, bucket_bits=6)
    assert {r.row_id for r in b.filter("split = 'test'").collect()} == test_a
    c = mdl.random_split(feats, "row_id", 0.2, 43, bucket_bits=6)
    assert {r.row_id for r in c.filter("split = 'test'").collect()} != test_a


def test_balanced_weights_small_case(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "row_id int, label int")
    got = {r.row_id: r.weight for r in mdl.balanced_weights(df).collect()}
    assert got[1] == pytest.approx(2 / 3) and got[4] == pytest.approx(2.0)


def test_relu_network_shapes_and_scores(spark, sf001):
    feats = models._features(spark, sf001).limit(20)
    w1, b1, w2 = np.zeros((8, 10)), np.zeros(8), np.zeros(8)
    got = models.relu_network_score(feats, w1, b1, w2, 1.0).collect()
    assert all(r.prediction == 1 and r.probability == pytest.approx(1 / (1 + np.exp(-1))) for r in got)
    with pytest.raises(ValueError):
        models.relu_network_score(feats, np.zeros((8, 9)), b1, w2, 1.0)


def test_accuracy_counts_missing_predictions_as_wrong(spark):
    from panelscore.operators import metrics

    test = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "row_id int, label int")
    preds = spark.createDataFrame([(1, 1), (2, 1), (9, 0)], "row_id int, prediction int")
    r = metrics.accuracy(test, preds).first()
    assert (r.n_test, r.n_correct) == (3, 1)
    dup = spark.createDataFrame([(1, 1), (1, 0)], "row_id int, prediction int")
    with pytest.raises(Exception):
        metrics.accuracy(test, dup).collect()


def test_threshold_split_is_stable_and_near_ratio(spark, sf001):
    feats = models._features(spark, sf001).select("row_id")
    a = {r.row_id for r in mdl.random_split(feats, "row_id", 0.2, 42, exact=False).filter("split = 'test'").collect()}
    b = {r.row_id for r in mdl.random_split(feats.repartition(3), "row_id", 0.2, 42, exact=False).filter("split = 'test'").collect()}
    assert a == b
    assert abs(len(a) / feats.count() - 0.2) < 0.05


def test_random_split_on_a_composite_key(spark, sf001):
    feats = models._features(spark, sf001).select("geo_code", "obs_date")
    n = feats.count()
    got = mdl.random_split(feats, ["geo_code", "obs_date"], 0.25, 7, bucket_bits=5)
    assert got.filter("split = 'test'").count() == int(n * 0.25)
    assert got.count() == n


def test_walk_forward_day_equals_a_separate_fit(spark, sf001):
    feats = models._features(spark, sf001)
    got = {r.day_index: r.n_correct for r in models.walk_forward_accuracy(spark, sf001).collect()}
    beta = models.fit_logistic(feats.filter("day_index < 72"), len(models.FEATURES)).coefficients[None]
    day = models.logistic_predictions(feats.filter("day_index = 72"), beta)
    assert got[72] == day.filter("prediction = label").count()
    assert sorted(got) == list(range(72, 90))


def test_newton_passes_have_no_more_tasks_than_cores(spark, monkeypatch):
    """Rows spread over many almost empty partitions are gathered once, not visited in every pass."""
    rows = spark.range(200).selectExpr("array(id % 7 / 7D) as x", "int(id % 3 = 0) as y").repartition(50)
    tasks, totals = [], fitting._totals

    def counted(data, *rest):
        tasks.append(data.rdd.getNumPartitions())
        return totals(data, *rest)

    monkeypatch.setattr(fitting, "_totals", counted)
    fitting.newton_fit(rows, "x", "y", None, 1)
    assert 0 < max(tasks) <= spark.sparkContext.defaultParallelism
