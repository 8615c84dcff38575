import math
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from flightops.operators import model as mdl


def _rows(n=600, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.gauss(0, 1), rng.gauss(0, 2), rng.choice([0.0, 1.0]), 3.0]
        z = 0.8 * x[0] - 0.5 * x[1] + 0.7 * x[2] - 0.4 + rng.gauss(0, 1)
        y = 1 if z > 0 else 0
        split = "test" if i % 7 == 0 else "train"
        rows.append((f"e{i}", split, y, x))
    return rows


def test_fit_reaches_stated_optimum_and_reloads(spark, tmp_path):
    df = spark.createDataFrame(_rows(), "event_id string, split string, is_cascade int, features array<double>")
    names = ["a", "b", "c", "const"]
    scaler = mdl.fit_scaler(df, names)
    assert scaler.std[3] == 0.0 and scaler.scale[3] == 1.0
    scaled = df.withColumn("features", scaler.apply(F.col("features")))
    model = mdl.fit_classifier(scaled)
    coefs = [float(v) for v in model.coefficients.toArray()]
    grad, g0, wsum = mdl.objective_gradient(scaled, coefs, float(model.intercept))
    scale = max(1.0, wsum)
    assert max(abs(g) for g in grad) / scale < 1e-4 and abs(g0) / scale < 1e-4
    # balanced weights sum to the number of training rows
    assert math.isclose(wsum, scaled.where("split = 'train'").count(), rel_tol=1e-9)
    scores = {r["event_id"]: r["y_proba"] for r in mdl.score(model, scaled).collect()}
    path = str(tmp_path / "artifacts")
    mdl.save_artifacts(path, model, scaler, {}, {"model_type": "logistic_regression"})
    model2, scaler2, caps2, meta = mdl.load_artifacts(spark, path)
    assert scaler2.features == names and caps2 == {} and meta["model_type"] == "logistic_regression"
    scaled2 = df.withColumn("features", scaler2.apply(F.col("features")))
    again = {r["event_id"]: r["y_proba"] for r in mdl.score(model2, scaled2).collect()}
    assert again == scores
    # probabilities agree with the coefficients' logistic function
    row = scaled.where("event_id = 'e1'").first()
    margin = float(model.intercept) + sum(c * x for c, x in zip(coefs, row["features"]))
    assert abs(scores["e1"] - 1 / (1 + math.exp(-margin))) < 1e-9


def test_model_scores_in_a_session_that_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": 3}
    df = spark.createDataFrame(_rows(60), "event_id string, split string, is_cascade int, features array<double>")
    assert mdl.score(mdl.fit_classifier(df), df).where("y_proba between 0 and 1").count() == 60


def test_fit_of_nearly_equal_features_takes_few_passes_over_its_rows(spark):
    rng, rows = random.Random(3), []
    for i in range(1500):
        base = rng.gauss(0, 1)
        x = [base + rng.gauss(0, 0.02 * (k + 1)) for k in range(8)] + [float(rng.random() < 0.01 * (k + 1)) for k in range(8)]
        rows.append((f"e{i}", "train", int(x[0] - x[3] + x[9] + rng.gauss(0, 1) > 0), x))
    df = spark.createDataFrame(rows, "event_id string, split string, is_cascade int, features array<double>")
    before = set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    model = mdl.fit_classifier(df)
    assert 0 < len(set(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before) < 60
    grad, g0, weight = mdl.objective_gradient(df, [float(v) for v in model.coefficients.toArray()], float(model.intercept))
    assert max(abs(g) for g in [*grad, g0]) / weight < 2e-6


def test_classes_that_a_feature_tells_apart_still_reach_the_optimum(spark):
    rows = [(f"e{i}", "train", int(i >= 20), [float(i), float(i % 3)]) for i in range(40)]
    df = spark.createDataFrame(rows, "event_id string, split string, is_cascade int, features array<double>")
    model = mdl.fit_classifier(df)
    grad, g0, weight = mdl.objective_gradient(df, [float(v) for v in model.coefficients.toArray()], float(model.intercept))
    assert max(abs(g) for g in [*grad, g0]) / weight < 1e-4
