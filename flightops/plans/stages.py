"""Lazy wiring of every derived table from the raw inputs.

`Stages` builds each table once per instance.  The tables that many later
stages read - the cleaned legs, the assets and the events - are written as
Parquet below the session's checkpoint folder the first time they are needed
(when `materialize_stages` is on), so the expensive prefix of the plan runs
once and later stages read only the columns they use.  Legs and events are
stored in buckets by aircraft, so the windows along each aircraft's chain need
no further shuffle.  Every other table stays a lazy DataFrame over them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flightops.operators import assets as assets_ops
from flightops.operators import cleaning, events as event_ops, propagation, state, weather
from flightops.session import store_stage
from flightops.sources.tables import FlightTables, load_tables


class Stages:
    """Derived tables of the operational pipeline, built lazily."""

    def __init__(self, tables: FlightTables, threshold_minutes: float = 20,
                 horizon_hours: float = 48, max_depth: int = 5, turnaround_minutes: int = 45,
                 materialize_stages: bool = True):
        self.tables = tables
        self.materialize_stages = materialize_stages
        self.threshold_minutes = threshold_minutes
        self.horizon_hours = horizon_hours
        self.max_depth = max_depth
        self.turnaround_minutes = turnaround_minutes

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **params) -> "Stages":
        return cls(load_tables(spark, folder), **params)

    @classmethod
    def from_refreshed(cls, spark: SparkSession, folder: str, refreshed: str, **params) -> "Stages":
        """Stages whose legs, assets, events, weather and telemetry are those that a refresh stored."""
        stages = cls.from_folder(spark, folder, **params)
        for name, table in (("clean", "clean_flights"), ("assets", "assets"), ("registered", "registered_flights"),
                            ("events", "events"), ("weather", "weather"), ("telemetry", "telemetry")):
            setattr(stages, name, spark.read.parquet(f"{refreshed}/{table}"))
        return stages

    @property
    def spark(self) -> SparkSession:
        return self.tables.flight_records.sparkSession

    def _stored(self, df: DataFrame, name: str, key: str | None = None) -> DataFrame:
        return store_stage(df, name, key) if self.materialize_stages else df

    @cached_property
    def clean(self) -> DataFrame:
        legs = cleaning.clean_flights(self.tables.flight_records, self.tables.airport_lookup)
        return self._stored(legs, "legs", "TAIL_NUM")

    @cached_property
    def assets(self) -> DataFrame:
        assets = assets_ops.build_assets(self.clean, self.tables.aircraft_registry, self.tables.aircraft_types)
        return self._stored(assets, "assets")

    @cached_property
    def registered(self) -> DataFrame:
        return assets_ops.registered_flights(self.clean, self.assets)

    @cached_property
    def events(self) -> DataFrame:
        return self._stored(event_ops.build_events(self.registered), "events", "asset_id")

    @cached_property
    def dependencies(self) -> DataFrame:
        return event_ops.build_dependencies(self.events)

    @cached_property
    def telemetry(self) -> DataFrame:
        return event_ops.build_telemetry(self.events)

    @cached_property
    def weather(self) -> DataFrame:
        return weather.build_weather(self.registered)

    @cached_property
    def predictions(self) -> DataFrame:
        return propagation.predict_delay_impact(
            self.telemetry, self.threshold_minutes, self.horizon_hours, self.max_depth,
            self.turnaround_minutes)

    @cached_property
    def labels(self) -> DataFrame:
        return propagation.cascade_labels(self.predictions)

    @cached_property
    def leg_durations(self) -> DataFrame:
        return event_ops.leg_durations(self.telemetry)

    @cached_property
    def initial_state(self) -> DataFrame:
        return state.initial_asset_state(self.assets, self.events)
