"""Class-weighted logistic regression of cascading delays.

The objective is C * sum_i w_i * logloss_i + 0.5 * |beta|^2 with balanced
weights w_i = n / (2 * n_class(i)) and an unpenalized intercept.  It is fitted by
reweighted least squares (`GeneralizedLinearRegression`), which takes a handful of
passes over the rows whatever their number.  Features are standardized beforehand with train-split statistics
(population deviation), so Spark's own standardization is switched off.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flightops.session import scratch_path, store_stage

DEFAULT_C = 1.0
MAX_ITER = 1000
TOLERANCE = 1e-10
#: Passes after which least squares count as not converging; they end once no coefficient moves by more than the step.
MAX_PASSES = 25
LAST_STEP = 1e-6
#: Largest slope of the objective left by an inexact penalty, as a share of all weights.
SLOPE_TOLERANCE = 1e-6

CascadeClassifier = GeneralizedLinearRegressionModel | LogisticRegressionModel


@dataclass
class Scaler:
    """Per-feature centring and scale fitted on the train split."""

    features: list[str]
    mean: list[float]
    std: list[float]

    @property
    def scale(self) -> list[float]:
        return [s if s != 0 else 1.0 for s in self.std]

    def apply(self, features: Column) -> Column:
        means = F.array(*[F.lit(float(m)) for m in self.mean])
        scales = F.array(*[F.lit(float(s)) for s in self.scale])
        return F.zip_with(F.zip_with(features, means, lambda x, m: x - m), scales, lambda d, s: d / s)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, n, float(m), float(s), float(c))
                for i, (n, m, s, c) in enumerate(zip(self.features, self.mean, self.std, self.scale))]
        return spark.createDataFrame(rows, "position int, feature string, mean double, std double, scale double")


@dataclass
class TrainStats:
    """Per-feature statistics of the train split from one distributed pass."""

    count: float
    mean: list[float]
    variance: list[float]
    max_abs: list[float]

    def scaler(self, names: list[str]) -> Scaler:
        n = self.count
        pop = [((v * (n - 1) / n) if n > 0 else 0.0) ** 0.5 for v in self.variance]
        return Scaler(features=names, mean=list(self.mean), std=pop)


def _vector(rows: DataFrame) -> Column:
    """The `features` of `rows`, vectors or arrays, as vectors."""
    return array_to_vector("features") if isinstance(rows.schema["features"].dataType, ArrayType) else F.col("features")


def train_stats(features: DataFrame) -> TrainStats:
    """Count, mean, sample variance and largest |value| of each train feature.

    One `Summarizer` pass; only per-feature vectors reach the driver.
    """
    train = features.where(F.col("split") == "train").select(_vector(features).alias("v"))
    s = train.select(Summarizer.metrics("mean", "variance", "count", "max", "min")
                     .summary(F.col("v")).alias("s")).first()["s"]
    hi, lo = s["max"].toArray(), s["min"].toArray()
    return TrainStats(count=float(s["count"]), mean=[float(x) for x in s["mean"].toArray()],
                      variance=[float(x) for x in s["variance"].toArray()],
                      max_abs=[max(abs(float(a)), abs(float(b))) for a, b in zip(hi, lo)])


def fit_scaler(features: DataFrame, names: list[str]) -> Scaler:
    """Mean and population standard deviation of each train feature."""
    return train_stats(features).scaler(names)


def balanced_weight(label: str, counts: dict[int, int]) -> Column:
    n = sum(counts.values())
    k = len(counts)
    weights = {c: n / (k * cnt) for c, cnt in counts.items()}
    expr = None
    for c, w in weights.items():
        cond = F.col(label) == c
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr


def fit_classifier(scaled: DataFrame, c: float = DEFAULT_C) -> CascadeClassifier:
    """Fit on the train split of `scaled` (columns `features`, `is_cascade`).

    The rows are stored once and read in every pass, so that memory does not
    limit their number; sparse vectors keep them small.  Leave them uncentred, as
    centring turns every zero into a number to keep.
    """
    train = scaled.where(F.col("split") == "train")
    counts = {int(r["is_cascade"]): int(r["n"]) for r in
              train.groupBy("is_cascade").agg(F.count(F.lit(1)).alias("n")).collect()}
    weight_sum = float(sum(counts.values()))
    data = store_stage(train.select(_vector(train).alias("vec"),
                                    F.col("is_cascade").cast("double").alias("label"),
                                    balanced_weight("is_cascade", counts).alias("weight")), "fit-rows")
    fitted = (_least_squares(data, c, weight_sum) if len(counts) == 2 else None) or _gradient_descent(data, c, weight_sum)
    # A fitted model holds on to its training summary and, through it, to the session. Spark cannot send such a
    # model to tasks once the session has observed a table; a model that was saved and loaded has no summary.
    path = scratch_path(scaled.sparkSession, "fit")
    fitted.save(path)
    return type(fitted).load(path)


def _least_squares(data: DataFrame, c: float, weight_sum: float) -> GeneralizedLinearRegressionModel | None:
    """The optimum by reweighted least squares, or None when they do not converge.

    Spark counts the penalty per unit of working weight, sum w_i * p_i * (1 - p_i),
    which only the fit shows.  It is at most a quarter of all weights; fits on few
    rows, where the difference matters, are repeated with the value found.
    """
    working = weight_sum / 4
    p = F.col("prediction")
    while True:
        fitted = GeneralizedLinearRegression(
            featuresCol="vec", labelCol="label", weightCol="weight", family="binomial", link="logit",
            regParam=1.0 / (c * working), maxIter=MAX_PASSES, tol=LAST_STEP).fit(data)
        if fitted.summary.numIterations >= MAX_PASSES:
            return None
        found = fitted.transform(data).agg(F.sum(F.col("weight") * p * (1 - p))).first()[0]
        largest = max(abs(float(b)) for b in fitted.coefficients.toArray())
        if largest * abs(found / working - 1) <= SLOPE_TOLERANCE * c * weight_sum:
            return fitted
        working = found


def _gradient_descent(data: DataFrame, c: float, weight_sum: float) -> LogisticRegressionModel:
    """The same optimum by L-BFGS, which also ends when classes can be told apart without error."""
    return LogisticRegression(featuresCol="vec", labelCol="label", weightCol="weight",
                              regParam=1.0 / (c * weight_sum), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=MAX_ITER,
                              tol=TOLERANCE, family="binomial").fit(data)


def coefficient_table(model: CascadeClassifier, scaler: Scaler, spark: SparkSession) -> DataFrame:
    """(feature, coefficient, abs_coefficient) per standardized feature, plus 'intercept'.

    `model` takes scaled features that are not centred; centring them changes the intercept alone.
    """
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = [(n, v, abs(v)) for n, v in zip(scaler.features, coefs)]
    intercept = float(model.intercept) + sum(v * m / s for v, m, s in zip(coefs, scaler.mean, scaler.scale))
    rows.append(("intercept", intercept, abs(intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double, abs_coefficient double")


def score(model: CascadeClassifier, scaled: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(event_id, *keep, split, y_true, y_proba, y_pred) for every row of `scaled`."""
    vec = scaled.select("event_id", *keep, "split", "is_cascade", _vector(scaled).alias("vec"))
    out = model.setFeaturesCol("vec").transform(vec)
    linear = isinstance(model, GeneralizedLinearRegressionModel)
    proba = F.col("prediction") if linear else vector_to_array(F.col("probability")).getItem(1)
    return out.select("event_id", *keep, "split", F.col("is_cascade").cast("int").alias("y_true"),
                      proba.alias("y_proba"), (proba > 0.5).cast("int").alias("y_pred"))


def save_artifacts(path: str, model: CascadeClassifier, scaler: Scaler,
                   caps: dict[int, float], metadata: dict) -> None:
    """Model, scaler statistics, ordered feature names and metadata under `path`."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(f"{path}/model")
    scaler.table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
    meta = dict(metadata, fitted_as=type(model).__name__, caps={str(k): v for k, v in caps.items()}, features=scaler.features)
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/metadata")


def load_artifacts(spark: SparkSession, path: str) -> tuple[CascadeClassifier, Scaler, dict[int, float], dict]:
    """Inverse of `save_artifacts`."""
    rows = spark.read.parquet(f"{path}/scaler").orderBy("position").collect()
    scaler = Scaler(features=[r["feature"] for r in rows], mean=[r["mean"] for r in rows],
                    std=[r["std"] for r in rows])
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    caps = {int(k): float(v) for k, v in meta.pop("caps", {}).items()}
    linear = meta.pop("fitted_as", None) == GeneralizedLinearRegressionModel.__name__
    model = (GeneralizedLinearRegressionModel if linear else LogisticRegressionModel).load(f"{path}/model")
    return model, scaler, caps, meta


def objective_gradient(scaled: DataFrame, coefficients: list[float], intercept: float,
                       c: float = DEFAULT_C) -> tuple[list[float], float, float]:
    """Gradient of C * sum w_i logloss_i + 0.5 |beta|^2 on the train split.

    Returns (coefficient gradient, intercept gradient, weight sum).  The sums
    run as one distributed `Summarizer` pass over weighted residual vectors.
    """
    train = scaled.where(F.col("split") == "train")
    counts = {int(r["is_cascade"]): int(r["n"]) for r in
              train.groupBy("is_cascade").agg(F.count(F.lit(1)).alias("n")).collect()}
    beta = F.array(*[F.lit(float(b)) for b in coefficients])
    margin = F.aggregate(F.zip_with(F.col("features"), beta, lambda x, b: x * b), F.lit(float(intercept)),
                         lambda a, v: a + v)
    resid = balanced_weight("is_cascade", counts) * (1 / (1 + F.exp(-margin)) - F.col("is_cascade"))
    weighted = train.select(array_to_vector(F.transform(F.col("features"), lambda x: x * resid)).alias("g"),
                            resid.alias("r"), balanced_weight("is_cascade", counts).alias("w"))
    s = weighted.select(Summarizer.sum(F.col("g")).alias("g"), F.sum("r").alias("r"), F.sum("w").alias("w")).first()
    grad = [c * float(g) + float(b) for g, b in zip(s["g"].toArray(), coefficients)]
    return grad, c * float(s["r"]), float(s["w"])
