from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flightops.operators import features
from flightops.operators.model import objective_gradient
from flightops.operators.propagation import delay_triggers
from flightops.plans.classifier import CascadeModel, score_telemetry
from flightops.plans.stages import Stages


def test_sparse_fit_reaches_the_optimum_of_standardized_features(spark, tiny):
    model = CascadeModel(Stages.from_folder(spark, tiny), top_locations=20)
    dense = features.scaled_features(model.split_rows, model.vocabulary, {}, [], model.scaler.scale)
    pairs = model.scaled.join(dense.select("event_id", F.col("features").alias("expected")), "event_id")
    values = pairs.select(vector_to_array("features").alias("found"), "expected",
                          F.col("features").cast("string").startswith("(").alias("sparse"))
    assert values.where("exists(zip_with(found, expected, (a, b) -> abs(a - b) > 1e-12), x -> x) or not sparse").count() == 0
    assert values.count() == model.split_rows.count() > 0

    found = {r["feature"]: r["coefficient"] for r in model.coefficients.collect()}
    centred = features.scaled_features(model.split_rows, model.vocabulary, {}, model.scaler.mean, model.scaler.scale)
    slopes, intercept, weight = objective_gradient(centred, [found[n] for n in model.feature_names], found["intercept"])
    assert max(abs(g) for g in [*slopes, intercept]) / weight < 1e-4
