"""Training and evaluation of the cascade classifier.

`CascadeModel` follows the operational `Stages` through labelling, the
stratified split, train-only vocabularies and caps, standardization, the
logistic-regression fit and scoring.  The training set, its split and the test
scores have several readers each, so they are written once below the
session's checkpoint folder; the as-of join and the predictions before them
run once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.operators import evaluation, features as feat, model as mdl
from flightops.operators.propagation import event_location
from flightops.plans.stages import Stages
from flightops.session import store_stage


class CascadeModel:
    """Lazy chain from operational stages to a fitted, scored classifier."""

    def __init__(self, stages: Stages, c: float = mdl.DEFAULT_C, top_locations: int = feat.TOP_LOCATIONS,
                 seed: int = feat.SPLIT_SEED):
        self.stages = stages
        self.c = c
        self.top_locations = top_locations
        self.seed = seed

    @property
    def spark(self):
        return self.stages.spark

    @cached_property
    def training_set(self) -> DataFrame:
        s = self.stages
        return store_stage(feat.training_set(s.telemetry, s.labels, s.assets, s.weather), "training-set")

    @cached_property
    def split_rows(self) -> DataFrame:
        """Training rows with their split."""
        return store_stage(feat.stratified_split(self.training_set, self.seed), "split")

    @cached_property
    def vocabulary(self) -> feat.Vocabulary:
        return feat.fit_vocabulary(self.split_rows, self.top_locations)

    @cached_property
    def feature_names(self) -> list[str]:
        return self.vocabulary.feature_names()

    @cached_property
    def uncapped(self) -> DataFrame:
        return feat.uncapped_features(self.split_rows, self.vocabulary)

    @cached_property
    def uncapped_stats(self) -> mdl.TrainStats:
        return mdl.train_stats(feat.sparse_features(self.split_rows, self.vocabulary))

    @cached_property
    def caps(self) -> dict[int, float]:
        return feat.fit_caps(self.uncapped, self.uncapped_stats.max_abs)

    @cached_property
    def feature_matrix(self) -> DataFrame:
        return feat.apply_caps(self.uncapped, self.caps)

    @cached_property
    def scaler(self) -> mdl.Scaler:
        # Without caps the matrix is the uncapped one, whose statistics exist.
        if not self.caps:
            return self.uncapped_stats.scaler(self.feature_names)
        return mdl.fit_scaler(self.feature_matrix, self.feature_names)

    @cached_property
    def scaled(self) -> DataFrame:
        """Features in units of their deviation, not centred, so that most of them stay zero."""
        return feat.sparse_features(self.split_rows, self.vocabulary, self.caps, self.scaler.scale)

    @cached_property
    def model(self):
        return mdl.fit_classifier(self.scaled, self.c)

    @cached_property
    def coefficients(self) -> DataFrame:
        return mdl.coefficient_table(self.model, self.scaler, self.spark)

    @cached_property
    def scored(self) -> DataFrame:
        return mdl.score(self.model, self.scaled)

    @cached_property
    def test_scores(self) -> DataFrame:
        return store_stage(self.scored.where(F.col("split") == "test"), "test-scores")

    @property
    def validation_scores(self) -> DataFrame:
        return self.scored.where(F.col("split") == "validation")

    def effect_groups(self) -> DataFrame:
        return evaluation.effect_groups(self.coefficients)

    def airport_effects(self) -> DataFrame:
        return evaluation.airport_effects(self.effect_groups(), self.stages.tables.airport_mapping)

    def risk_rankings(self) -> DataFrame:
        return evaluation.risk_rankings(self.effect_groups(), self.airport_effects())

    def metrics_record(self, generated_at: dt.datetime | None = None) -> DataFrame:
        """One row: run time, model type, split sizes, test metrics, top features."""
        when = generated_at or dt.datetime.now(dt.timezone.utc)
        sizes = self.split_rows.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                    F.count_if(F.col("split") == "test").alias("test_rows"))
        perf = evaluation.performance_summary(self.test_scores)
        top = evaluation.feature_importance(self.coefficients, 20).agg(
            F.sort_array(F.collect_list(F.struct("rank", "feature", "coefficient"))).alias("__t"))
        top = top.select(F.transform("__t", lambda x: F.struct(x["feature"].alias("feature"),
                                                                x["coefficient"].alias("coefficient")))
                         .alias("top_features"))
        row = evaluation._attach(evaluation._attach(sizes, perf), top)
        return row.select(F.lit(when).cast("timestamp").alias("generated_at"),
                          F.lit("logistic_regression").alias("model_type"), "train_rows", "test_rows",
                          "accuracy", "precision", "recall", "f1", "roc_auc", "top_features")

    def save(self, path: str) -> str:
        """Save model artifacts, the scored test rows and the metrics record."""
        meta = {"model_type": "logistic_regression", "C": self.c, "seed": self.seed, "centred": False,
                "top_locations": self.top_locations, "levels": self.vocabulary.levels,
                "airports": sorted(self.vocabulary.buckets)}
        mdl.save_artifacts(path, self.model, self.scaler, self.caps, meta)
        self.test_scores.select("event_id", "y_true", "y_pred", "y_proba") \
            .write.mode("overwrite").parquet(f"{path}/test_results")
        self.metrics_record().coalesce(1).write.mode("overwrite").json(f"{path}/metrics")
        return path


def score_with_saved(events: DataFrame, assets: DataFrame, weather: DataFrame, path: str,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Score telemetry events, stored or streaming, with the model that `CascadeModel.save` stored under `path`.

    Levels, airports, caps, scaling and coefficients are the stored ones, so an
    event's score depends on nothing but its own features.  Returns event_id,
    the columns named in `keep`, y_proba and y_pred.
    """
    model, scaler, caps, meta = mdl.load_artifacts(events.sparkSession, path)
    vocabulary = feat.Vocabulary(meta["levels"], {code: str(code) for code in meta["airports"]})
    described = feat.describe_events(events.withColumn("location", event_location()), assets, weather).withColumns(
        {"split": F.lit(None).cast("string"), "is_cascade": F.lit(None).cast("int")})
    if meta.get("centred", True):  # models saved without the mark take centred features
        scaled = feat.scaled_features(described, vocabulary, caps, scaler.mean, scaler.scale, keep)
    else:
        scaled = feat.sparse_features(described, vocabulary, caps, scaler.scale, keep)
    return mdl.score(model, scaled, keep).select("event_id", *keep, "y_proba", "y_pred")


def score_telemetry(stages: Stages, path: str) -> DataFrame:
    """Score every telemetry event with the model saved under `path`."""
    return score_with_saved(stages.telemetry, stages.assets, stages.weather, path)
