"""Model jobs over ``model_rows``: features, splits, fits, predictions and metrics.

Training rows are cached once per fit; the logistic and squared-hinge models are fitted
by Newton passes that aggregate on the executors, the tree and the forest have an operator of their own, and
the perceptron and least-squares models use MLlib. Scalers, class weights and encodings are always fitted
on the training rows of the split in use.
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators import fitting, forest, metrics
from panelscore.operators import modeling as mdl
from panelscore.session import fresh_output, materialize
from panelscore.sources.tables import read_table

# A day is bad (label 1) when its mortality rate is at least 1 percent.
BAD_RATE = 0.01
BASE_FEATURES = (
    "latitude", "residents_60_per_icu_bed", "mask", "face_mask", "covid_19", "coronavirus",
    "sanitizer", "air_quality",
)
KEYWORDS = ("mask", "face_mask", "covid_19", "coronavirus", "sanitizer")
INDEX_FEATURES = ("entity_index", "day_index")
FEATURES = BASE_FEATURES + INDEX_FEATURES
POWER_FEATURES = (
    BASE_FEATURES
    + tuple(f"square_{k}" for k in KEYWORDS)
    + tuple(f"cube_{k}" for k in KEYWORDS)
    + INDEX_FEATURES
)
C = 1.0


# --------------------------------------------------------------------------- builders


def features_from_rows(rows: DataFrame) -> DataFrame:
    """Complete rows only; the label, the two ordinals and the ten-feature array."""
    complete = rows.where(" and ".join(f"{c} is not null" for c in ("mortality_rate", *BASE_FEATURES)))
    indexed = mdl.add_panel_index(complete, "geo_code", "obs_date")
    return indexed.select(
        "row_id",
        "geo_code",
        "obs_date",
        "mortality_rate",
        (F.col("mortality_rate") >= BAD_RATE).cast("int").alias("label"),
        "entity_index",
        "day_index",
        mdl.feature_array(FEATURES).alias("features"),
        *BASE_FEATURES,
    )


def with_power_features(feats: DataFrame) -> DataFrame:
    """Replace the feature array by the twenty power features."""
    return feats.withColumns(mdl.power_terms(KEYWORDS)).withColumn(
        "features", mdl.feature_array(POWER_FEATURES)
    )


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_from_rows(read_table(spark, source_dir, "model_rows"))


def coefficient_rows(spark: SparkSession, names, beta) -> DataFrame:
    """(term, coefficient) rows: one per named feature, then the intercept (last in
    ``beta``)."""
    rows = [(n, float(b)) for n, b in zip(names, beta[:-1])] + [("intercept", float(beta[-1]))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_logistic(train: DataFrame, n_features: int) -> fitting.NewtonResult:
    """Class-balanced L2 logistic regression, C = 1, intercept not penalised."""
    return fitting.newton_fit(mdl.balanced_weights(train), "features", "label", "weight", n_features, "logistic", C, False)


def fit_squared_hinge_svm(train: DataFrame, n_features: int, c: float = C) -> fitting.NewtonResult:
    """Class-balanced linear SVM with squared hinge loss and penalty ``c``, intercept
    penalised."""
    if not c > 0:
        raise ValueError("C must be positive")
    weighted = mdl.balanced_weights(train)
    return fitting.newton_fit(weighted, "features", "label", "weight", n_features, "squared_hinge", c, True)


def linear_score(beta, features: str = "features"):
    """``w . x + b`` over the feature array, for coefficients with the intercept last."""
    x = F.col(features)
    z = F.lit(float(beta[-1]))
    for j, b in enumerate(beta[:-1]):
        z = z + x[j] * F.lit(float(b))
    return z


def logistic_predictions(rows: DataFrame, beta) -> DataFrame:
    """Add the logistic probability and the class at 0.5."""
    p = 1.0 / (1.0 + F.exp(-linear_score(beta)))
    return rows.withColumn("probability", p).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def relu_network_score(rows: DataFrame, w1, b1, w2, b2, features: str = "features", n_inputs: int = 10) -> DataFrame:
    """Score rows with one ReLU hidden layer and a logistic output (given weights)."""
    import numpy as np

    w1, b1, w2 = np.asarray(w1, float), np.asarray(b1, float), np.asarray(w2, float)
    hidden = w1.shape[0] if w1.ndim == 2 else -1
    if w1.ndim != 2 or w1.shape[1] != n_inputs or b1.shape != (hidden,) or w2.shape != (hidden,) or np.ndim(b2) != 0:
        raise ValueError("weights must be W1 (h x inputs), b1 (h), w2 (h) and a scalar b2")
    x = F.col(features)
    z = F.lit(float(b2))
    for i in range(hidden):
        a = F.lit(float(b1[i]))
        for j in range(n_inputs):
            a = a + x[j] * F.lit(float(w1[i, j]))
        z = z + F.greatest(a, F.lit(0.0)) * F.lit(float(w2[i]))
    p = 1.0 / (1.0 + F.exp(-z))
    return rows.select("row_id", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def _burn_in_parts(spark, source_dir):
    split = mdl.burn_in_split(_features(spark, source_dir))
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def _time_parts(feats: DataFrame):
    split = mdl.time_split(feats)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def _logistic_burn_in(spark, source_dir):
    train, test = _burn_in_parts(spark, source_dir)
    fit = fit_logistic(train, len(FEATURES))
    return fit, test


def _ols(train: DataFrame):
    vec = fitting.to_vector(train, "features")
    lr = LinearRegression(
        featuresCol="features_vec", labelCol="mortality_rate", solver="normal", regParam=0.0,
        elasticNetParam=0.0, fitIntercept=True, standardization=True,
    )
    return lr.fit(vec)


def _ols_parts(spark, source_dir):
    train, test = _time_parts(with_power_features(_features(spark, source_dir)))
    model = _ols(train)
    beta = list(model.coefficients.toArray()) + [model.intercept]
    return beta, train, test


# ----------------------------------------------------------------------------- jobs


def model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete model rows with label, state and day ordinals and ten features."""
    return _features(spark, source_dir).select(
        "row_id", "geo_code", "obs_date", "mortality_rate", "label", "entity_index", "day_index", "features"
    )


def power_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model rows with the twenty power features."""
    return with_power_features(_features(spark, source_dir)).select("row_id", "label", "mortality_rate", "features")


def time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the first 80 percent of days, test on the rest."""
    return mdl.time_split(_features(spark, source_dir)).select("row_id", "day_index", "split")


def burn_in_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discard the first 30 percent of days, train to 80 percent, test the rest."""
    return mdl.burn_in_split(_features(spark, source_dir), 0.3, 0.8).select("row_id", "day_index", "split")


def tail_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test on the last 20 days, train on the days before."""
    return mdl.tail_holdout(_features(spark, source_dir), 20).select("row_id", "day_index", "split")


def random_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded split with exactly 20 percent of the rows as test rows."""
    return mdl.random_split(_features(spark, source_dir), "row_id", 0.2, 42).select("row_id", "split")


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-balanced weights of the time split's training rows."""
    train, _ = _time_parts(_features(spark, source_dir))
    return mdl.balanced_weights(train).select("row_id", "label", "weight")


def class_counts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good and bad model rows per day."""
    return _features(spark, source_dir).groupBy("obs_date").agg(
        F.count_if(F.col("label") == 0).alias("good"),
        F.count_if(F.col("label") == 1).alias("bad"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced L2 logistic regression on the burn-in split's training rows."""
    fit, _ = _logistic_burn_in(spark, source_dir)
    return coefficient_rows(spark, FEATURES, fit.coefficients[None])


def linear_svm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced squared-hinge linear SVM on the burn-in split's training rows."""
    train, _ = _burn_in_parts(spark, source_dir)
    fit = fit_squared_hinge_svm(train, len(FEATURES))
    return coefficient_rows(spark, FEATURES, fit.coefficients[None])


def linear_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of the mortality rate on the power features (time split)."""
    beta, _, _ = _ols_parts(spark, source_dir)
    return coefficient_rows(spark, POWER_FEATURES, beta)


def polynomial_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced L2 logistic regression on the power features (time split)."""
    train, _ = _time_parts(with_power_features(_features(spark, source_dir)))
    fit = fit_logistic(train, len(POWER_FEATURES))
    return coefficient_rows(spark, POWER_FEATURES, fit.coefficients[None])


def _tree_predictions(model, test: DataFrame) -> DataFrame:
    scored = model.transform(fitting.to_vector(test, "features"))
    return scored.select(
        "row_id", "geo_code", "obs_date", "label",
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def fit_tree(train: DataFrame):
    """Gini tree without a depth limit."""
    return forest.fit_tree(train)


def fit_forest(train: DataFrame):
    """100 trees without a depth limit, sqrt features per split, seed 5."""
    return forest.fit(train, n_trees=100, seed=5)


def decision_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini tree without a depth limit on the power features."""
    train, test = _time_parts(with_power_features(_features(spark, source_dir)))
    return _tree_predictions(fit_tree(train), test)


def random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """100 trees without a depth limit, sqrt features per split, seed 5."""
    train, test = _time_parts(with_power_features(_features(spark, source_dir)))
    return _tree_predictions(fit_forest(train), test)


def _mlp(spark: SparkSession, source_dir: str):
    split = mdl.tail_holdout(_features(spark, source_dir), 20)
    vec = fitting.to_vector(split, "features")
    train = vec.filter(F.col("split") == "train").cache()
    scaler = StandardScaler(inputCol="features_vec", outputCol="scaled", withMean=True, withStd=True).fit(train)
    mlp = MultilayerPerceptronClassifier(
        featuresCol="scaled", labelCol="label", layers=[len(FEATURES), 8, 2], maxIter=200, seed=7,
        blockSize=49, stepSize=0.01, solver="l-bfgs",
    )
    model = mlp.fit(scaler.transform(train))
    test = scaler.transform(vec.filter(F.col("split") == "test"))
    return model, test


def mlp_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight sigmoid hidden units, softmax output, inputs standardised on the training
    days; predicts the last 20 days."""
    model, test = _mlp(spark, source_dir)
    return model.transform(test).select(
        "row_id", "geo_code", "obs_date", "label",
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def training_loss_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objective after each Newton pass of the logistic model and after each iteration
    of the perceptron's optimiser."""
    fit, _ = _logistic_burn_in(spark, source_dir)
    rows = [("logistic", i, float(v)) for i, v in enumerate(fit.history[None])]
    model, _ = _mlp(spark, source_dir)
    rows += [("mlp_classifier", i, float(v)) for i, v in enumerate(model.summary().objectiveHistory)]
    return spark.createDataFrame(rows, "model string, iteration int, loss double")


def predict_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic predictions for the burn-in split's test rows."""
    fit, test = _logistic_burn_in(spark, source_dir)
    return logistic_predictions(test, fit.coefficients[None]).select(
        "row_id", "geo_code", "obs_date", "label", "probability", "prediction"
    )


def _holdout(spark: SparkSession, source_dir: str):
    """Burn-in test rows and the logistic model's predictions for them."""
    fit, test = _logistic_burn_in(spark, source_dir)
    preds = logistic_predictions(test, fit.coefficients[None]).select("row_id", "prediction")
    return test, preds


def holdout_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the logistic predictions on the held-out days."""
    return metrics.accuracy(*_holdout(spark, source_dir))


def actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual against predicted class totals on the held-out days."""
    return metrics.class_totals(*_holdout(spark, source_dir))


def daily_actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and predicted class counts per held-out day."""
    return metrics.daily_class_totals(*_holdout(spark, source_dir))


def polynomial_svm(spark: SparkSession, source_dir: str, c: float = 10.0) -> DataFrame:
    """Coefficients of the squared-hinge SVM with penalty ``c`` on the twenty power features,
    fitted on the first 80 percent of days."""
    train = mdl.time_split(with_power_features(_features(spark, source_dir))).filter(F.col("split") == "train")
    fit = fit_squared_hinge_svm(train, len(POWER_FEATURES), c)
    return coefficient_rows(spark, POWER_FEATURES, fit.coefficients[None])


def regression_r_squared(spark: SparkSession, source_dir: str) -> DataFrame:
    """R squared of the least-squares rates on the test days."""
    beta, _, test = _ols_parts(spark, source_dir)
    preds = test.select("row_id", linear_score(beta).alias("predicted"))
    return metrics.r_squared(test, preds)


def thresholded_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares rates turned into classes at 0.01, counted by class."""
    beta, _, test = _ols_parts(spark, source_dir)
    preds = test.select("row_id", (linear_score(beta) >= BAD_RATE).cast("int").alias("prediction"))
    return metrics.class_totals(test, preds)


def walk_forward_accuracy(spark: SparkSession, source_dir: str, first_day: int = 72) -> DataFrame:
    """Refit the logistic model on all earlier days for each day from ``first_day`` on. All refits run
    in the same Newton passes; a row has a weight in each refit that its day comes before."""
    feats = materialize(_features(spark, source_dir))
    # Goods and bads per day: one row per day of the calendar.
    per_day = feats.groupBy("day_index").agg(F.count("*").alias("n"), F.sum("label").alias("bad")).collect()
    scored_days = range(first_day, max((r.day_index for r in per_day), default=-1) + 1)

    def weights(label: int) -> list[float]:
        """n / (2 n_label) over the days before each scored day."""
        out = []
        for t in scored_days:
            n = sum(r.n for r in per_day if r.day_index < t)
            own = sum(r.bad if label else r.n - r.bad for r in per_day if r.day_index < t)
            out.append(n / (2 * own) if own else 0.0)
        return out

    by_label = F.when(F.col("label") == 1, F.lit(weights(1))).otherwise(F.lit(weights(0)))
    weight = F.transform(by_label, lambda w, i: F.when(i + first_day > F.col("day_index"), w).otherwise(0.0))
    fit = fitting.newton_fit(
        feats.withColumn("weight", weight), "features", "label", "weight", len(FEATURES), "logistic", C, models=scored_days
    )
    # One coefficient row per scored day: bounded by the calendar, so it is broadcast.
    betas = spark.createDataFrame(
        [(int(t), [float(v) for v in beta]) for t, beta in fit.coefficients.items()], "t int, beta array<double>"
    )
    d = len(FEATURES)
    z = F.aggregate(
        F.zip_with(F.col("features"), F.slice("beta", 1, d), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
    ) + F.col("beta")[d]
    scored = feats.join(F.broadcast(betas), feats["day_index"] == betas["t"]).select(
        "day_index", "label", ((1.0 / (1.0 + F.exp(-z))) > 0.5).cast("int").alias("prediction")
    )
    return scored.groupBy("day_index").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
    ).select(
        F.col("day_index").cast("int"), "n_rows", "n_correct",
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
    )


def model_comparison(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Every model's test metric side by side; the table is written and read back. The
    feature table is built once and shared by all fits."""
    rows = []

    def add(model, metric_df, metric="accuracy", col="accuracy"):
        r = metric_df.first()
        rows.append((model, metric, float(r[col]) if r[col] is not None else None, int(r["n_test"])))

    feats = materialize(_features(spark, source_dir).repartition(spark.sparkContext.defaultParallelism))
    burn = mdl.burn_in_split(feats)
    train_b, test_b = burn.filter(F.col("split") == "train"), burn.filter(F.col("split") == "test")
    lr = fit_logistic(train_b, len(FEATURES)).coefficients[None]
    add("logistic", metrics.accuracy(test_b, logistic_predictions(test_b, lr).select("row_id", "prediction")))
    svm = fit_squared_hinge_svm(train_b, len(FEATURES)).coefficients[None]
    add("linear_svm", metrics.accuracy(test_b, test_b.select("row_id", (linear_score(svm) > 0).cast("int").alias("prediction"))))

    ptrain, ptest = _time_parts(with_power_features(feats))
    pl = fit_logistic(ptrain, len(POWER_FEATURES)).coefficients[None]
    add("logistic_poly", metrics.accuracy(ptest, logistic_predictions(ptest, pl).select("row_id", "prediction")))
    ols = _ols(ptrain)
    beta = list(ols.coefficients.toArray()) + [ols.intercept]
    add("linear_regression", metrics.r_squared(ptest, ptest.select("row_id", linear_score(beta).alias("predicted"))), "r_squared", "r_squared")
    thr = ptest.select("row_id", (linear_score(beta) >= BAD_RATE).cast("int").alias("prediction"))
    add("linear_regression", metrics.accuracy(ptest, thr), "thresholded_accuracy")
    add("decision_tree", metrics.accuracy(ptest, _tree_predictions(fit_tree(ptrain), ptest).select("row_id", "prediction")))
    add("random_forest", metrics.accuracy(ptest, _tree_predictions(fit_forest(ptrain), ptest).select("row_id", "prediction")))
    table = spark.createDataFrame(rows, "model string, metric string, value double, n_test bigint")
    out = out or fresh_output(spark, "model_comparison")
    table.write.mode("errorifexists").parquet(out)
    return spark.read.schema(table.schema).parquet(out)


# ------------------------------------------------------- SQL restatements (DuckDB)

_COMPLETE_SQL = f"""
SELECT * FROM model_rows
WHERE mortality_rate IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in BASE_FEATURES)}
"""

MODEL_FEATURES_SQL = f"""
WITH k AS ({_COMPLETE_SQL}),
ent AS (SELECT geo_code, CAST(row_number() OVER (ORDER BY geo_code) - 1 AS INTEGER) AS entity_index
        FROM (SELECT DISTINCT geo_code FROM k)),
first AS (SELECT min(obs_date) AS d0 FROM k)
SELECT k.row_id, k.geo_code, k.obs_date, k.mortality_rate,
       CAST(k.mortality_rate >= 0.01 AS INTEGER) AS label, ent.entity_index,
       CAST(date_diff('day', first.d0, k.obs_date) AS INTEGER) AS day_index,
       [{", ".join(f"CAST(k.{c} AS DOUBLE)" for c in BASE_FEATURES)},
        CAST(ent.entity_index AS DOUBLE), CAST(date_diff('day', first.d0, k.obs_date) AS DOUBLE)] AS features
FROM k JOIN ent USING (geo_code), first
"""

TIME_SPLIT_SQL = f"""
WITH f AS ({MODEL_FEATURES_SQL}), m AS (SELECT max(day_index) + 1 AS d FROM f)
SELECT row_id, day_index, CASE WHEN day_index < CAST(floor(d * 0.8) AS INTEGER) THEN 'train' ELSE 'test' END AS split
FROM f, m
"""

BURN_IN_SPLIT_SQL = f"""
WITH f AS ({MODEL_FEATURES_SQL}), m AS (SELECT max(day_index) + 1 AS d FROM f)
SELECT row_id, day_index,
       CASE WHEN day_index < CAST(floor(d * 0.3) AS INTEGER) THEN 'discard'
            WHEN day_index < CAST(floor(d * 0.8) AS INTEGER) THEN 'train' ELSE 'test' END AS split
FROM f, m
"""

TAIL_HOLDOUT_SQL = f"""
WITH f AS ({MODEL_FEATURES_SQL}), m AS (SELECT max(day_index) AS mx FROM f)
SELECT row_id, day_index, CASE WHEN day_index > mx - 20 THEN 'test' ELSE 'train' END AS split
FROM f, m
"""

CLASS_COUNTS_BY_DAY_SQL = f"""
SELECT obs_date, count(*) FILTER (WHERE label = 0) AS good, count(*) FILTER (WHERE label = 1) AS bad,
       count(*) AS n_rows
FROM ({MODEL_FEATURES_SQL}) GROUP BY obs_date
"""

BALANCED_WEIGHTS_SQL = f"""
WITH s AS ({TIME_SPLIT_SQL}), f AS ({MODEL_FEATURES_SQL}),
t AS (SELECT f.row_id, f.label FROM f JOIN s USING (row_id) WHERE s.split = 'train'),
c AS (SELECT label, count(*) AS nl FROM t GROUP BY label),
n AS (SELECT count(*) AS n FROM t)
SELECT t.row_id, t.label, n.n / (2 * c.nl) AS weight FROM t JOIN c USING (label), n
"""

POWER_FEATURES_SQL = f"""
WITH f AS ({MODEL_FEATURES_SQL})
SELECT f.row_id, f.label, f.mortality_rate,
       [{", ".join(f"CAST(k.{c} AS DOUBLE)" for c in BASE_FEATURES)},
        {", ".join(f"pow(CAST(k.{c} AS DOUBLE), 2)" for c in KEYWORDS)},
        {", ".join(f"pow(CAST(k.{c} AS DOUBLE), 3)" for c in KEYWORDS)},
        CAST(f.entity_index AS DOUBLE), CAST(f.day_index AS DOUBLE)] AS features
FROM f JOIN model_rows k USING (row_id)
"""
