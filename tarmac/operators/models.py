"""Training the delay models with MLlib, and the closed-form ridge solution.

``lr`` is least squares with an L2 penalty on standardized features; MLlib solves
it exactly through the normal equations (one distributed pass for the moment
matrix, then a k-by-k solve on the driver), so iteration limits do not matter.
The tree models are MLlib's distributed learners. Feature tables hold vectors as
``array<double>``; they become MLlib vectors only here.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations_with_replacement
from operator import mul

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.vectors import to_ml_vector, vector_as_array

VECTOR = "__features_vec"


def _training_input(df: DataFrame, features: str, label: str, nominal_classes: int | None = None) -> DataFrame:
    lab = F.col(label).cast("double")
    if nominal_classes:
        lab = lab.alias(label, metadata={"ml_attr": {"type": "nominal", "num_vals": nominal_classes, "name": label}})
    else:
        lab = lab.alias(label)
    return df.select(to_ml_vector(features).alias(VECTOR), lab)


@dataclass
class LinearDelayModel:
    """Weights (in feature-vector order) and intercept of a linear model."""

    terms: list[str]
    weights: list[float]
    intercept: float
    penalty: float = 0.8
    ml_model: object = field(default=None, repr=False)

    def prediction(self, features: str = "features") -> Column:
        """intercept + w . features, as a column expression (no UDF)."""
        dot = F.lit(0.0)
        for i, w in enumerate(self.weights):
            dot = dot + F.lit(float(w)) * F.col(features)[i]
        return dot + F.lit(float(self.intercept))

    def coefficient_rows(self) -> list[tuple[str, float]]:
        return [*zip(self.terms, self.weights), ("intercept", self.intercept)]


def fit_ridge(
    train: DataFrame,
    terms: list[str],
    features: str = "features",
    label: str = "label",
    penalty: float = 0.8,
    solver: str = "normal",
    max_iter: int = 5,
    tol: float = 1e-6,
) -> LinearDelayModel:
    """Ridge regression with intercept on standardized features (MLlib ``LinearRegression``)."""
    lr = LinearRegression(
        featuresCol=VECTOR,
        labelCol=label,
        regParam=penalty,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        solver=solver,
        standardization=True,
        fitIntercept=True,
    )
    model = lr.fit(_training_input(train, features, label))
    return LinearDelayModel(
        terms=list(terms),
        weights=[float(v) for v in model.coefficients.toArray()],
        intercept=float(model.intercept),
        penalty=penalty,
        ml_model=model,
    )


def fit_ridge_iterative(
    train: DataFrame,
    terms: list[str],
    features: str = "features",
    label: str = "label",
    penalty: float = 0.8,
    tol: float = 1e-9,
    max_iter: int = 100,
) -> LinearDelayModel:
    """The same ridge model found iteratively, for feature counts too large for a direct solve.

    Conjugate gradients on (C + (p / s) diag(C)) w = c without forming C: one pass
    gives the means, variances and label covariances, then every iteration is one
    distributed pass computing C v = mean((x - m) ((x - m) . v)). It stops when the
    objective 0.5 w'Aw - c'w changes by less than ``tol`` relative, or after
    ``max_iter`` iterations; for this quadratic it converges in at most k steps.
    """
    k = len(terms)
    x = [F.col(features)[i].cast("double") for i in range(k)]
    y = F.col(label).cast("double")
    data = train.select(*[xi.alias(f"x{i}") for i, xi in enumerate(x)], y.alias("y")).persist()
    first = data.agg(
        F.avg("y").alias("my"),
        F.var_pop("y").alias("vy"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(k)],
        *[F.var_pop(f"x{i}").alias(f"v{i}") for i in range(k)],
        *[F.covar_pop(f"x{i}", "y").alias(f"c{i}") for i in range(k)],
    ).first()
    mean_x = np.array([first[f"m{i}"] for i in range(k)])
    diag = np.array([first[f"v{i}"] for i in range(k)])
    c = np.array([first[f"c{i}"] for i in range(k)])
    s = float(np.sqrt(first["vy"]))
    ridge = (penalty / s) * diag if s > 0 else np.zeros(k)
    centered = [F.col(f"x{i}") - F.lit(float(mean_x[i])) for i in range(k)]

    def apply_a(v: np.ndarray) -> np.ndarray:
        dot = F.lit(0.0)
        for i in range(k):
            dot = dot + centered[i] * F.lit(float(v[i]))
        row = data.agg(*[F.avg(centered[i] * dot).alias(f"a{i}") for i in range(k)]).first()
        return np.array([row[f"a{i}"] for i in range(k)]) + ridge * v

    w = np.zeros(k)
    r = c.copy()
    d = r.copy()
    rs = float(r @ r)
    objective = 0.0
    for _ in range(max_iter):
        if rs == 0.0:
            break
        ad = apply_a(d)
        alpha = rs / float(d @ ad)
        w = w + alpha * d
        r = r - alpha * ad
        new_objective = -0.5 * float(w @ (c + r))
        change = abs(new_objective - objective)
        objective = new_objective
        rs_new = float(r @ r)
        if change <= tol * abs(objective):
            break
        d = r + (rs_new / rs) * d
        rs = rs_new
    data.unpersist()
    intercept = float(first["my"] - w @ mean_x)
    return LinearDelayModel(terms=list(terms), weights=[float(v) for v in w], intercept=intercept, penalty=penalty)


# ---------------------------------------------------------------------------
# Ridge from moments: many penalties from one pass.


def moment_aggregates(k: int, features: str = "features", label: str = "label") -> list[Column]:
    """Count, means, population covariances of the features and with the label, label variance."""
    x = [F.col(features)[i].cast("double") for i in range(k)]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
    aggs += [F.avg(x[i]).alias(f"mx{i}") for i in range(k)]
    aggs += [F.covar_pop(x[i], y).alias(f"cy{i}") for i in range(k)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    return aggs


def sums_of_products(columns: list[str]) -> dict[tuple[str, ...], Column]:
    """Exact sums of whole-number columns and of the products of any two, named like ``a*b``."""
    terms = [(c,) for c in columns] + list(combinations_with_replacement(columns, 2))
    return {t: F.sum(reduce(mul, [F.col(c).cast("long") for c in t])).alias("*".join(t)) for t in terms}


@dataclass
class Moments:
    n: int
    mean_x: np.ndarray
    mean_y: float
    var_y: float
    cov: np.ndarray
    cov_y: np.ndarray

    @classmethod
    def from_row(cls, row, k: int) -> "Moments":
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
        return cls(
            n=int(row["n"]),
            mean_x=np.array([row[f"mx{i}"] or 0.0 for i in range(k)]),
            mean_y=float(row["my"] or 0.0),
            var_y=float(row["vy"] or 0.0),
            cov=cov,
            cov_y=np.array([row[f"cy{i}"] or 0.0 for i in range(k)]),
        )

    @classmethod
    def from_sums(cls, n: int, sums: dict[tuple[str, ...], int], features: list[str], label: str) -> "Moments":
        """From sums of whole numbers: ``sums[(a,)]`` of column a, ``sums[(a, b)]`` of the products of a and b.

        Pairs may stand in either order. The differences are taken before any rounding, so a
        constant column has a variance of exactly 0.
        """

        def covariance(a: str, b: str) -> float:
            product = sums[(a, b)] if (a, b) in sums else sums[(b, a)]
            return (n * product - sums[(a,)] * sums[(b,)]) / n**2

        return cls(
            n=n,
            mean_x=np.array([sums[(f,)] / n for f in features]),
            mean_y=sums[(label,)] / n,
            var_y=covariance(label, label),
            cov=np.array([[covariance(f, g) for g in features] for f in features]).reshape(len(features), len(features)),
            cov_y=np.array([covariance(f, label) for f in features]),
        )

    def correlation(self, i: int) -> float | None:
        """Correlation of feature ``i`` with the label; None when either is constant."""
        spread = np.sqrt(self.cov[i, i]) * np.sqrt(self.var_y)
        return float(self.cov_y[i] / spread) if spread > 0 else None

    def rmse(self, weights: np.ndarray, intercept: float) -> float:
        """RMSE of intercept + w.x on the rows these moments describe."""
        if self.n == 0:
            return float("nan")
        mean_r = self.mean_y - intercept - float(weights @ self.mean_x)
        var_r = self.var_y - 2.0 * float(weights @ self.cov_y) + float(weights @ self.cov @ weights)
        return float(np.sqrt(max(var_r, 0.0) + mean_r * mean_r))


def solve_ridge(m: Moments, penalty: float) -> tuple[np.ndarray, float]:
    """Solve (C + (p / s) diag(C)) w = c; intercept = mean(y) - w . mean(x)."""
    s = np.sqrt(m.var_y)
    a = m.cov.copy()
    if s > 0:
        a = a + (penalty / s) * np.diag(np.diag(m.cov))
    try:
        w = np.linalg.solve(a, m.cov_y)
    except np.linalg.LinAlgError:
        w = np.linalg.lstsq(a, m.cov_y, rcond=None)[0]
    return w, float(m.mean_y - w @ m.mean_x)


# ---------------------------------------------------------------------------
# Trees.


def fit_gbt_regressor(train: DataFrame, features: str = "features", label: str = "label", seed: int = 42) -> GBTRegressionModel:
    """30 rounds of depth-5 regression trees on squared error, step 0.1, all features per split."""
    gbt = GBTRegressor(
        featuresCol=VECTOR,
        labelCol=label,
        maxIter=30,
        maxDepth=5,
        maxBins=32,
        stepSize=0.1,
        lossType="squared",
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        checkpointInterval=10,
        seed=seed,
    )
    return gbt.fit(_training_input(train, features, label))


def fit_forest_regressor(train: DataFrame, features: str = "features", label: str = "label", seed: int = 42):
    """20 bootstrap regression trees, depth 5, a third of the features tried per split."""
    rf = RandomForestRegressor(
        featuresCol=VECTOR,
        labelCol=label,
        numTrees=20,
        maxDepth=5,
        maxBins=32,
        impurity="variance",
        featureSubsetStrategy="onethird",
        bootstrap=True,
        seed=seed,
    )
    return rf.fit(_training_input(train, features, label))


def fit_forest_classifier(train: DataFrame, features: str = "features", label: str = "label", seed: int = 42):
    """10 bootstrap Gini trees for a 0/1 label, depth 5, sqrt of the features tried per split."""
    rf = RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=label,
        numTrees=10,
        maxDepth=5,
        maxBins=32,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        seed=seed,
    )
    return rf.fit(_training_input(train, features, label, nominal_classes=2))


def score(model, df: DataFrame, features: str = "features") -> DataFrame:
    """Apply an MLlib model; adds ``prediction`` (and ``probability`` for classifiers)."""
    out = model.transform(df.withColumn(VECTOR, to_ml_vector(features))).drop(VECTOR)
    if "probability" in out.columns:
        out = out.withColumn("probability", vector_as_array("probability"))
    return out.drop("rawPrediction")


MODEL_TRAINERS = {
    "gbtr": fit_gbt_regressor,
    "rfr": fit_forest_regressor,
    "rfc": fit_forest_classifier,
}
