"""Restartable refresh of every operational table, raw records to predictions.

Stages run in dependency order and each writes its table under the output
folder.  A stage whose folder already holds Spark's `_SUCCESS` marker is
skipped, and later stages read the stored copy, so a job restarted after a
stop continues where it ended.  Stored stage tables also cut the lineage, so
a lost executor only recomputes from the last stored stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import assets as assets_ops, cleaning, events as event_ops
from flightops.operators import propagation, weather
from flightops.sources.sinks import write_table
from flightops.sources.tables import exists, load_tables

STAGE_ORDER = [
    "clean_flights", "cleaning_funnel", "assets", "registered_flights", "events", "dependencies", "weather",
    "telemetry", "leg_durations", "predictions", "ripple_summary", "worst_triggers", "top_multipliers",
]


def _sorted_by(name: str) -> list | None:
    chain = [F.col("asset_id"), F.col("scheduled_time").asc_nulls_last(), F.col("event_type").desc(),
             F.col("event_id")]
    return {
        "events": chain,
        "telemetry": [F.col("timestamp").asc_nulls_last(), *chain],
        "weather": [F.col("timestamp"), F.col("location")],
        "worst_triggers": [F.col("rank")],
        "top_multipliers": [F.col("rank")],
    }.get(name)


def refresh_operational_tables(spark: SparkSession, raw_folder: str, out_folder: str,
                               until: str | None = None, **params) -> DataFrame:
    """Build (or resume) the operational tables; returns one status row per stage.

    `until` stops after the named stage.  `params` are the propagation
    settings (threshold_minutes, horizon_hours, max_depth, turnaround_minutes).
    """
    raw = load_tables(spark, raw_folder)
    out = out_folder.rstrip("/")
    stored: dict[str, DataFrame] = {}
    status: list[tuple[str, str]] = []

    def stage(name: str, build: Callable[[], DataFrame]) -> None:
        path = f"{out}/{name}"
        if exists(spark, f"{path}/_SUCCESS"):
            status.append((name, "skipped"))
        else:
            write_table(build(), path, sort_by=_sorted_by(name))
            status.append((name, "written"))
        stored[name] = spark.read.parquet(path)

    counts = cleaning.StepCounts()

    def funnel() -> DataFrame:
        """What the cleaning counted, or a count of its own after a restart or a lost executor."""
        if counts.complete(raw.flight_records):
            return counts.funnel(raw.airport_lookup)
        return cleaning.cleaning_funnel(raw.flight_records, raw.airport_lookup)

    builders: dict[str, Callable[[], DataFrame]] = {
        "clean_flights": lambda: cleaning.clean_flights(raw.flight_records, raw.airport_lookup, counts=counts),
        "cleaning_funnel": funnel,
        "assets": lambda: assets_ops.build_assets(stored["clean_flights"], raw.aircraft_registry,
                                                  raw.aircraft_types),
        "registered_flights": lambda: assets_ops.registered_flights(stored["clean_flights"], stored["assets"]),
        "events": lambda: event_ops.build_events(stored["registered_flights"]),
        "dependencies": lambda: event_ops.build_dependencies(stored["events"]),
        "weather": lambda: weather.build_weather(stored["registered_flights"]),
        "telemetry": lambda: event_ops.build_telemetry(stored["events"]),
        "leg_durations": lambda: event_ops.leg_durations(stored["telemetry"]),
        "predictions": lambda: propagation.predict_delay_impact(stored["telemetry"], **params),
        "ripple_summary": lambda: propagation.ripple_summary(stored["predictions"]),
        "worst_triggers": lambda: propagation.worst_triggers(stored["predictions"]),
        "top_multipliers": lambda: propagation.top_multipliers(stored["predictions"]),
    }
    for name in STAGE_ORDER:
        stage(name, builders[name])
        if name == until:
            break
    parts = [stored[n].agg(F.lit(n).alias("stage"), F.lit(f"{out}/{n}").alias("path"),
                           F.lit(s).alias("status"), F.count(F.lit(1)).alias("rows"))
             for n, s in status]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
