"""Aircraft state: initial, after every event, and final.

State after an event (in replay order: actual time, then chain order):
  available_at        actual time + busy time
  cumulative_delay    running sum of positive lateness in minutes
  number_of_flights   arrivals so far
  current_flight      flight number after a departure, null after an arrival
  last_departure_time latest departure so far, else the initial value

The final state uses only order-independent aggregates (`max_by` on the
replay key, sums and counts), so the same expressions also drive the
streaming version, which sees events in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.events import (
    ARRIVAL, DEPARTURE, busy_seconds, chain_window,
)

STATE_COLUMNS = ["asset_id", "available_at", "cumulative_delay", "current_flight",
                 "number_of_flights", "last_departure_time"]


def initial_asset_state(assets: DataFrame, events: DataFrame) -> DataFrame:
    """Per asset: available at its first scheduled time, counters at zero.

    An asset with no scheduled event starts at the earliest scheduled time of
    all events (a one-row aggregate, broadcast to the join).
    """
    first = events.groupBy("asset_id").agg(F.min("scheduled_time").alias("__first"))
    overall = F.broadcast(events.agg(F.min("scheduled_time").alias("__global")))
    base = assets.select(F.col("TAIL_NUM").alias("asset_id"))
    joined = base.join(first, "asset_id", "left").join(overall, F.lit(True), "left")
    start = F.coalesce(F.col("__first"), F.col("__global"))
    return joined.select(
        "asset_id", start.alias("available_at"), F.lit(0.0).alias("cumulative_delay"),
        F.lit(None).cast("int").alias("current_flight"), F.lit(0).cast("long").alias("number_of_flights"),
        start.alias("last_departure_time"))


def with_event_effects(telemetry: DataFrame, turnaround_minutes: int = 45) -> DataFrame:
    """Per-event contributions to the state, plus a replay sort key.

    Busy time comes from the chain window; the asset's earliest scheduled
    time (its initial state) from the same window's full frame.
    """
    w = chain_window()
    whole = Window.partitionBy("asset_id")
    late = F.unix_seconds(F.col("timestamp")) - F.unix_seconds(F.col("scheduled_time"))
    return telemetry.select(
        "event_id", "asset_id", "event_type", "flight_number", "timestamp", "scheduled_time",
        busy_seconds(turnaround_minutes).alias("busy"),
        F.min("scheduled_time").over(whole).alias("__initial"),
        F.when(late > 0, late / 60.0).otherwise(F.lit(0.0)).alias("__pos_delay"),
        F.struct(F.unix_seconds(F.col("timestamp")).alias("t"),
                 F.col("scheduled_time").isNull().alias("sn"),
                 F.col("scheduled_time").alias("s"),
                 F.when(F.col("event_type") == DEPARTURE, 0).otherwise(1).alias("k"),
                 F.col("event_id").alias("id")).alias("__key"),
    )


def asset_timeline(telemetry: DataFrame, turnaround_minutes: int = 45) -> DataFrame:
    """State after every event with an actual time, in replay order per asset."""
    fx = with_event_effects(telemetry, turnaround_minutes).where(F.col("timestamp").isNotNull())
    # The parts of the key sort as the key does, and faster.
    w = (Window.partitionBy("asset_id").orderBy(*[f"__key.{part}" for part in ("t", "sn", "s", "k", "id")])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_dep = F.col("event_type") == DEPARTURE
    return fx.select(
        "event_id", "asset_id",
        F.timestamp_seconds(F.unix_seconds(F.col("timestamp")) + F.col("busy")).alias("available_at"),
        F.sum("__pos_delay").over(w).alias("cumulative_delay"),
        F.count_if(F.col("event_type") == ARRIVAL).over(w).cast("long").alias("number_of_flights"),
        F.when(is_dep, F.col("flight_number")).cast("int").alias("current_flight"),
        F.coalesce(F.max(F.when(is_dep, F.col("timestamp"))).over(w), F.col("__initial"))
        .alias("last_departure_time"),
    )


def state_aggregates() -> list[Column]:
    """Order-independent aggregates giving an asset's state after all events."""
    has_t = F.col("timestamp").isNotNull()
    is_dep = F.col("event_type") == DEPARTURE
    key = F.when(has_t, F.col("__key"))
    return [
        F.max_by(F.when(has_t, F.timestamp_seconds(F.unix_seconds(F.col("timestamp")) + F.col("busy"))), key)
        .alias("__avail"),
        F.sum(F.when(has_t, F.col("__pos_delay"))).alias("__cum"),
        F.count_if(has_t & (F.col("event_type") == ARRIVAL)).alias("__flights"),
        F.max_by(F.when(is_dep, F.col("flight_number")), key).alias("__current"),
        F.max(F.when(has_t & is_dep, F.col("timestamp"))).alias("__last_dep"),
        F.min("scheduled_time").alias("__initial"),
        F.count_if(has_t).alias("__seen"),
    ]


def finish_state(agg: DataFrame) -> DataFrame:
    """Turn `state_aggregates` output into state columns."""
    seen = F.col("__seen") > 0
    return agg.select(
        "asset_id",
        F.when(seen, F.col("__avail")).otherwise(F.col("__initial")).alias("available_at"),
        F.coalesce(F.col("__cum"), F.lit(0.0)).alias("cumulative_delay"),
        F.when(seen, F.col("__current")).cast("int").alias("current_flight"),
        F.col("__flights").cast("long").alias("number_of_flights"),
        F.coalesce(F.col("__last_dep"), F.col("__initial")).alias("last_departure_time"),
    )


def final_asset_state(assets: DataFrame, telemetry: DataFrame, turnaround_minutes: int = 45) -> DataFrame:
    """Each asset's state after all its events, or its initial state."""
    fx = with_event_effects(telemetry, turnaround_minutes)
    replayed = finish_state(fx.groupBy("asset_id").agg(*state_aggregates()))
    initial = initial_asset_state(assets, telemetry)
    r = replayed.select(*[F.col(c).alias(f"__r_{c}") if c != "asset_id" else F.col(c) for c in STATE_COLUMNS])
    joined = initial.join(r, "asset_id", "left")
    has = F.col("__r_available_at").isNotNull() | F.col("__r_number_of_flights").isNotNull()
    return joined.select("asset_id", *[
        F.when(has, F.col(f"__r_{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLUMNS[1:]])
