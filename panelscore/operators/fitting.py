"""Model fitting on DataFrames.

``newton_fit`` minimises ``0.5 * |beta_penalised|^2 + C * sum(weight * loss)`` for the
logistic and squared-hinge losses by Newton's method. Each iteration is one pass over
the cached training rows: every partition computes its loss, gradient and Hessian sums
with NumPy (``mapInPandas``, Arrow batches), an aggregate on the executors adds them up, and
only model-sized sums reach the driver, however many partitions there are. The rows are cached
in one partition per core, as every pass starts a Python task per partition, almost empty ones too.

Many models can be fitted in the same passes: each row carries one weight per model (0 where
the model doesn't train on it), and matrix products apply all models to the rows at once, so a
walk-forward backtest of many refits neither copies rows nor needs more passes than one fit.

MLlib estimators are used where they express the model directly: least squares
and the perceptron classifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class NewtonResult:
    """Fitted coefficients per model (intercept last) and the objective per iteration."""

    coefficients: dict[object, np.ndarray]
    history: dict[object, list[float]] = field(default_factory=dict)


def _loss_parts(z: np.ndarray, y: np.ndarray, w: np.ndarray, loss: str):
    """Per-row loss, gradient factor and Hessian factor of the linear score ``z``."""
    if loss == "logistic":
        p = 1.0 / (1.0 + np.exp(-z))
        softplus = np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z)))
        return w * (softplus - y * z), w * (p - y), w * p * (1.0 - p)
    if loss == "squared_hinge":
        s = 2.0 * y - 1.0
        m = np.maximum(1.0 - s * z, 0.0)
        return w * m * m, -2.0 * w * s * m, 2.0 * w * (m > 0)
    raise ValueError(f"unknown loss {loss!r}")


def _pass_function(betas: dict[int, np.ndarray], d: int, loss: str):
    """mapInPandas body: per partition and model, the sums of the loss, the gradient and the upper
    triangle of the Hessian at the model's current coefficients (intercept last)."""
    models = sorted(betas)
    beta = np.column_stack([betas[m] for m in models])
    i, j = np.triu_indices(d + 1)

    def run(batches):
        import pandas as pd

        total = np.zeros((1 + d + 1 + len(i), len(models)))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.vstack(pdf["_x"].to_numpy()).astype(float).reshape(len(pdf), d), np.ones(len(pdf))])
            w = np.vstack(pdf["_w"].to_numpy()).astype(float)[:, models]
            value, slope, curve = _loss_parts(x @ beta, pdf["_y"].to_numpy(float)[:, None], w, loss)
            total += np.vstack([value.sum(axis=0), x.T @ slope, (x[:, i] * x[:, j]).T @ curve])
        yield pd.DataFrame({"_m": models, "sums": list(total.T)})

    return run


def _totals(data: DataFrame, betas: dict[int, np.ndarray], d: int, loss: str) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Loss, gradient and Hessian per model over all rows, added up on the executors."""
    parts = data.mapInPandas(_pass_function(betas, d, loss), "_m int, sums array<double>")
    rows = parts.select("_m", F.posexplode("sums")).groupBy("_m", "pos").agg(F.sum("col").alias("total")).collect()
    i, j = np.triu_indices(d + 1)
    sums = {m: np.zeros(d + 2 + len(i)) for m in {r["_m"] for r in rows}}
    for r in rows:
        sums[r["_m"]][r["pos"]] = r["total"]
    out = {}
    for m, own in sums.items():
        hessian = np.zeros((d + 1, d + 1))
        hessian[i, j] = hessian[j, i] = own[d + 2 :]
        out[m] = own[0], own[1 : d + 2], hessian
    return out


def newton_fit(
    df: DataFrame,
    features: str,
    label: str,
    weight: str | None,
    n_features: int,
    loss: str = "logistic",
    c: float = 1.0,
    penalize_intercept: bool = False,
    models: Sequence[object] | None = None,
    uses: Sequence[Sequence[int]] | None = None,
    max_iter: int = 100,
    tol: float = 1e-12,
) -> NewtonResult:
    """Fit one model, or with ``models`` one per name there: ``weight`` then holds an array with the row's
    weight in each of them. Models that no row has a weight in stay at zero. ``uses`` names the features
    that each model may use; its other coefficients are zero."""
    d = n_features
    pen = np.ones(d + 1)
    if not penalize_intercept:
        pen[-1] = 0.0
    own = F.lit(1.0) if weight is None else F.col(weight)
    data = df.select(
        F.col(features).cast("array<double>").alias("_x"),
        F.col(label).cast("double").alias("_y"),
        (own.cast("array<double>") if models is not None else F.array(own.cast("double"))).alias("_w"),
    ).repartition(df.sparkSession.sparkContext.defaultParallelism).cache()
    names = [None] if models is None else list(models)
    keys = range(len(names))
    free = [np.array([*(range(d) if uses is None else uses[m]), d]) for m in keys]
    beta = {m: np.zeros(d + 1) for m in keys}
    step = {m: np.zeros(d + 1) for m in keys}
    scale = {m: 1.0 for m in keys}
    best = {m: np.inf for m in keys}
    history: dict[int, list[float]] = {m: [] for m in keys}
    active = set(keys)
    try:
        for _ in range(max_iter):
            if not active:
                break
            trial = {m: beta[m] - scale[m] * step[m] for m in active}
            totals = _totals(data, trial, d, loss)
            active &= set(totals)  # without any partition there is nothing to fit
            for m, (lz, gr, he) in totals.items():
                b = trial[m]
                obj = 0.5 * float(np.sum(pen * b * b)) + c * lz
                if obj > best[m] * (1 + 1e-15) and scale[m] > 1e-8:
                    scale[m] /= 2.0  # backtrack towards the last accepted point
                    continue
                beta[m], best[m] = b, obj
                history[m].append(obj)
                grad = c * gr + pen * b
                hess = c * he + np.diag(pen)
                # Jacobi scaling keeps the solve accurate for unscaled features.
                own, hess = grad[free[m]], hess[np.ix_(free[m], free[m])]
                ds = 1.0 / np.sqrt(np.maximum(np.diag(hess), 1e-300))
                sol = np.linalg.lstsq(hess * np.outer(ds, ds), own * ds, rcond=None)[0]
                step[m] = np.zeros(d + 1)
                step[m][free[m]] = sol * ds
                scale[m] = 1.0
                if float(grad @ step[m]) < tol * max(1.0, abs(obj)):
                    active.discard(m)
        if active:
            raise RuntimeError(f"{len(active)} fits did not converge in {max_iter} passes")
    finally:
        data.unpersist()
    return NewtonResult({names[m]: beta[m] for m in keys}, {names[m]: history[m] for m in keys})


def to_vector(df: DataFrame, array_col: str, name: str = "features_vec") -> DataFrame:
    """Add an MLlib vector column built from an ``array<double>`` column."""
    return df.withColumn(name, array_to_vector(F.col(array_col)))


def probability_of_one(prob_col: str = "probability"):
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(prob_col))[1]
