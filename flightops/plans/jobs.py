"""One job per derived table or report, each a function of (spark, folder).

`folder` holds the raw inputs as `<table>.parquet`.  Every job reads the
whole tables and returns a lazy DataFrame; callers decide whether to show,
collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.operators import airports, assets as assets_ops, cleaning
from flightops.operators import events as event_ops, propagation, state, weather
from flightops.operators import evaluation, features as feat
from flightops.plans import refresh, report
from flightops.plans import classifier
from flightops.plans.classifier import CascadeModel
from flightops.plans.stages import Stages
from flightops.session import scratch_path
from flightops.sources.tables import load_tables
from flightops.streaming import jobs as streams


# Cleaning -------------------------------------------------------------------

def parse_airport_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return airports.parse_airport_lookup(load_tables(spark, folder).airport_lookup)


def airport_timezones(spark: SparkSession, folder: str) -> DataFrame:
    return airports.airport_timezones(load_tables(spark, folder).airport_lookup)


def domestic_flights(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cleaning.domestic_flights(t.flight_records, t.airport_lookup).select(*cleaning.RAW_COLUMNS)


def operated_flights(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cleaning.operated_flights(t.flight_records).select(*cleaning.RAW_COLUMNS)


def local_flight_times(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.local_flight_times(load_tables(spark, folder).flight_records)


def utc_flight_times(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cleaning.utc_flight_times(t.flight_records, t.airport_lookup)


def dedupe_legs(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cleaning.dedupe_legs(t.flight_records, t.airport_lookup)


def remove_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cleaning.remove_overlaps(t.flight_records, t.airport_lookup)


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder, materialize_stages=False).clean


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_summary(Stages.from_folder(spark, folder).clean)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cleaning.cleaning_funnel(t.flight_records, t.airport_lookup)


def busiest_airports(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.busiest_airports(Stages.from_folder(spark, folder).clean)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.approx_distinct_counts(Stages.from_folder(spark, folder).clean)


# Assets, events, weather ----------------------------------------------------

def normalize_registry(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return assets_ops.normalize_registry(t.aircraft_registry, t.aircraft_types)


def build_assets(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder, materialize_stages=False).assets


def registered_flights(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder).registered


def build_events(spark: SparkSession, folder: str) -> DataFrame:
    # The events are the result, so unlike the legs they are not stored for further readers.
    return event_ops.build_events(Stages.from_folder(spark, folder).registered)


def build_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder).dependencies


def build_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder).telemetry


def build_weather(spark: SparkSession, folder: str) -> DataFrame:
    return Stages(load_tables(spark, folder, needed=weather.REQUIRED_WEATHER_COLUMNS)).weather


def raw_airport_day_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather.raw_airport_day_weather(
        load_tables(spark, folder, needed=weather.REQUIRED_WEATHER_COLUMNS).flight_records)


def delay_cause_summary(spark: SparkSession, folder: str) -> DataFrame:
    return weather.delay_cause_summary(Stages.from_folder(spark, folder).registered)


def weather_share(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_share(Stages.from_folder(spark, folder).registered)


def weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_summary(Stages.from_folder(spark, folder).weather)


def approx_weather_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return weather.approx_weather_quantiles(Stages.from_folder(spark, folder).weather)


def leg_durations(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder).leg_durations


def downstream_events(spark: SparkSession, folder: str) -> DataFrame:
    return event_ops.downstream_events(Stages.from_folder(spark, folder).events)


# Asset state ----------------------------------------------------------------

def initial_asset_state(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder).initial_state


def asset_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return state.asset_timeline(Stages.from_folder(spark, folder).telemetry)


def final_asset_state(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return state.final_asset_state(s.assets, s.telemetry)


# Propagation ----------------------------------------------------------------

def delay_triggers(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.delay_triggers(Stages.from_folder(spark, folder).telemetry)


def predict_delay_impact(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder).predictions


def ripple_summary(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.ripple_summary(Stages.from_folder(spark, folder).predictions)


def worst_triggers(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.worst_triggers(Stages.from_folder(spark, folder).predictions)


def top_multipliers(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.top_multipliers(Stages.from_folder(spark, folder).predictions)


def impacted_event_delays(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.impacted_event_delays(Stages.from_folder(spark, folder).predictions)


def cascade_labels(spark: SparkSession, folder: str) -> DataFrame:
    return Stages.from_folder(spark, folder).labels


def carrier_ripple_summary(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.carrier_ripple_summary(Stages.from_folder(spark, folder).predictions)


def airport_ripple_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return propagation.airport_ripple_summary(s.predictions, s.telemetry)


def daily_ripple_summary(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.daily_ripple_summary(Stages.from_folder(spark, folder).predictions)


def propagation_horizon_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.propagation_horizon_sweep(Stages.from_folder(spark, folder).telemetry)


def weather_trigger_impact(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return propagation.weather_trigger_impact(s.predictions, s.events, s.weather)


def route_ripple_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return propagation.route_ripple_summary(s.predictions, s.events)


def asset_cascade_rate(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return propagation.asset_cascade_rate(s.predictions, s.events, s.assets)


# Classifier -----------------------------------------------------------------



def _model(spark: SparkSession, folder: str) -> CascadeModel:
    return CascadeModel(Stages.from_folder(spark, folder))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).training_set


def asof_weather(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return feat.asof_weather(s.telemetry, s.weather)


def asof_labels(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return feat.asof_labels(s.telemetry, s.labels)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.calendar_features(Stages.from_folder(spark, folder).telemetry)


def duration_hours(spark: SparkSession, folder: str) -> DataFrame:
    return feat.duration_hours(Stages.from_folder(spark, folder).leg_durations)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).split_rows.select("event_id", "is_cascade", "split")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return feat.class_balance(_model(spark, folder).split_rows)


def feature_quality(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return feat.feature_quality(m.split_rows, m.vocabulary)


def bucket_locations(spark: SparkSession, folder: str) -> DataFrame:
    return feat.bucket_locations(_model(spark, folder).split_rows)


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    return feat.one_hot_levels(_model(spark, folder).vocabulary, spark)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).feature_matrix


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).scaler.table(spark)


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).coefficients


def score_events(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).scored


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.classification_report(_model(spark, folder).test_scores)


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.performance_summary(_model(spark, folder).test_scores)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(_model(spark, folder).test_scores)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_curve(_model(spark, folder).test_scores)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.pr_curve(_model(spark, folder).test_scores)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.score_histogram(_model(spark, folder).test_scores)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.threshold_sweep(_model(spark, folder).test_scores)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.feature_importance(_model(spark, folder).coefficients)


def effect_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).effect_groups()


def airport_effects(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).airport_effects()


def risk_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).risk_rankings()


def model_metrics_record(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).metrics_record()


# Runs with stored outputs ---------------------------------------------------



def refresh_operational_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run (or resume) every operational stage into a fresh output folder."""
    return refresh.refresh_operational_tables(spark, folder, scratch_path(spark, "refresh"))


def train_cascade_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return report.train_and_save(_model(spark, folder), scratch_path(spark, "model"))


def score_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, load it again, and store its score of every event."""
    path = scratch_path(spark, "scoring")
    m = _model(spark, folder)
    m.save(f"{path}/model")
    classifier.score_telemetry(m.stages, f"{path}/model").write.parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


def cascade_model_report(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    report.write_report(m, scratch_path(spark, "report"))
    return report.report_summary(m)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_flight_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw records into an appended legs table (run, then resume)."""
    base = scratch_path(spark, "ingest")
    lookup = load_tables(spark, folder).airport_lookup
    for _ in range(2):  # the second start resumes from saved progress
        _run(streams.start_flight_ingest(spark, f"{folder.rstrip('/')}/flight_records.parquet", lookup,
                                         f"{base}/legs", f"{base}/progress"))
    return spark.read.parquet(f"{base}/legs").select(*cleaning.CLEAN_COLUMNS)


def _telemetry_table(spark: SparkSession, folder: str, base: str) -> str:
    refresh.refresh_operational_tables(spark, folder, f"{base}/tables", until="leg_durations").collect()
    return f"{base}/tables"


def stream_triggers(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "triggers")
    tables = _telemetry_table(spark, folder, base)
    schema = spark.read.parquet(f"{tables}/telemetry").schema
    for _ in range(2):
        _run(streams.start_trigger_stream(spark, f"{tables}/telemetry", schema, f"{base}/sink",
                                          f"{base}/progress"))
    return spark.read.parquet(f"{base}/sink").select(*propagation.TRIGGER_COLUMNS)


def stream_cascade_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then score the late events of a telemetry stream with it (run, then resume)."""
    base = scratch_path(spark, "cascade-scores")
    tables = _telemetry_table(spark, folder, base)
    stages = Stages.from_refreshed(spark, folder, tables)
    CascadeModel(stages).save(f"{base}/model")
    for _ in range(2):
        _run(streams.start_cascade_scores(spark, f"{tables}/telemetry", stages.telemetry.schema, stages.assets,
                                          stages.weather, f"{base}/model", f"{base}/sink", f"{base}/progress"))
    return spark.read.parquet(f"{base}/sink")


def stream_asset_state(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "state")
    tables = _telemetry_table(spark, folder, base)
    schema = spark.read.parquet(f"{tables}/telemetry").schema
    durations = spark.read.parquet(f"{tables}/leg_durations")
    for _ in range(2):
        _run(streams.start_asset_state(spark, f"{tables}/telemetry", schema, durations, f"{base}/sink",
                                       f"{base}/progress"))
    return streams.read_keyed_sink(spark, f"{base}/sink", state.STATE_COLUMNS)


def stream_airport_day_weather(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "weather")
    for _ in range(2):
        _run(streams.start_airport_weather(spark, f"{folder.rstrip('/')}/flight_records.parquet",
                                           f"{base}/sink", f"{base}/progress"))
    return streams.read_keyed_sink(spark, f"{base}/sink", weather.WEATHER_COLUMNS)


def aircraft_type_ripple_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return propagation.aircraft_type_ripple_summary(s.predictions, s.events, s.assets)


def hourly_trigger_profile(spark: SparkSession, folder: str) -> DataFrame:
    s = Stages.from_folder(spark, folder)
    return propagation.hourly_trigger_profile(s.predictions, s.events,
                                              airports.us_airport_zones(s.tables.airport_lookup))


def backtest_delay_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.backtest_delay_predictions(Stages.from_folder(spark, folder).telemetry)


def rank_interventions(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.rank_interventions(Stages.from_folder(spark, folder).telemetry)
