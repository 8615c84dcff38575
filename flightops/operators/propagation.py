"""Delay propagation along each aircraft's chain of events.

A trigger is an event at least `threshold` minutes late.  Its prediction
depends only on the trigger and the aircraft's next `max_depth` events, so
every trigger is computed independently: one window over the aircraft's
chain gathers the successors, and a fold over that short array (Spark's
`aggregate` higher-order function) replays them.  No global event replay and
no driver-side loop is needed, and the whole computation is one shuffle by
aircraft.

Fold, per trigger:
  available = trigger time + trigger busy time
  for each successor within the horizon, in replay order:
      start = max(scheduled, available); delay = start - scheduled
      available = start + busy
  departures with delay > 0 are the impacted events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import times
from flightops.operators.events import DEPARTURE, busy_seconds, chain_window, leg_number

DEFAULT_THRESHOLD_MINUTES = 20
DEFAULT_HORIZON_HOURS = 48
DEFAULT_MAX_DEPTH = 5
DEFAULT_TURNAROUND_MINUTES = 45

TRIGGER_COLUMNS = ["event_id", "asset_id", "event_type", "carrier", "flight_number",
                   "scheduled_time", "timestamp", "trigger_delay"]

PREDICTION_COLUMNS = [
    "trigger_event_num", "trigger_carrier", "trigger_flight_number", "trigger_delay",
    "trigger_timestamp", "total_delay", "impacted_events", "event_delays", "num_impacted",
    "affected_event_count",
]


def lateness_minutes() -> Column:
    return times.minutes_between(F.col("scheduled_time"), F.col("timestamp"))


def is_trigger(threshold_minutes: float = DEFAULT_THRESHOLD_MINUTES) -> Column:
    """Both times present and at least `threshold_minutes` late."""
    return F.coalesce(lateness_minutes() >= F.lit(float(threshold_minutes)), F.lit(False))


def delay_triggers(telemetry: DataFrame, threshold_minutes: float = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """Departures and arrivals at least `threshold_minutes` late."""
    return (telemetry.where(is_trigger(threshold_minutes))
            .withColumn("trigger_delay", lateness_minutes())
            .select(*TRIGGER_COLUMNS))


def with_successors(telemetry: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH,
                    turnaround_minutes: int = DEFAULT_TURNAROUND_MINUTES) -> DataFrame:
    """Add busy seconds and the array of the next `max_depth` events.

    Each successor is a struct (actual seconds, chain index, scheduled
    seconds, busy seconds, is departure, event id); the chain index keeps
    chain order among equal actual times when the array is re-sorted.
    """
    w = chain_window()
    with_busy = telemetry.withColumn("busy", busy_seconds(turnaround_minutes))
    succ = F.struct(
        F.unix_seconds(F.col("timestamp")).alias("t"),
        F.row_number().over(w).alias("i"),
        F.unix_seconds(F.col("scheduled_time")).alias("s"),
        F.col("busy").alias("b"),
        (F.col("event_type") == DEPARTURE).alias("dep"),
        F.col("event_id").alias("id"),
    )
    staged = with_busy.withColumn("__me", succ)
    frame = w.rowsBetween(1, max_depth)
    return staged.withColumn("successors", F.collect_list("__me").over(frame)).drop("__me")


def in_replay_order(successors: Column, horizon_end: Column) -> Column:
    """Successors inside the horizon by actual time, then chain index."""
    return F.array_sort(F.filter(successors, lambda x: x["t"] <= horizon_end))


def fold_impacts(successors: Column, start_available: Column, horizon_end: Column) -> Column:
    """Replay successors inside the horizon; returns array<(id, delay minutes)>."""
    return replay(in_replay_order(successors, horizon_end), start_available)


def replay(ordered: Column, start_available: Column, on_time: Column | None = None) -> Column:
    """Delayed departures of a sequence of events, as array<(id, delay minutes)>.

    The event with the chain index `on_time` starts as scheduled, whenever the
    aircraft is available.
    """
    init = F.struct(start_available.alias("avail"),
                    F.array().cast("array<struct<id:string,d:double>>").alias("hits"))

    def step(acc, x):
        start = F.coalesce(F.greatest(x["s"], acc["avail"]), acc["avail"])
        if on_time is not None:
            start = F.when(x["i"] == on_time, F.coalesce(x["s"], start)).otherwise(start)
        delay = start - x["s"]
        hit = F.struct(x["id"].alias("id"), (delay / F.lit(60.0)).alias("d"))
        hits = F.when(x["dep"] & F.coalesce(delay > 0, F.lit(False)),
                      F.concat(acc["hits"], F.array(hit))).otherwise(acc["hits"])
        return F.struct((start + x["b"]).alias("avail"), hits.alias("hits"))

    return F.aggregate(ordered, init, step, lambda acc: acc["hits"])


def total_minutes(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0.0), lambda total, hit: total + hit["d"])


def predictions_from(staged: DataFrame, threshold_minutes: float, horizon_hours: float) -> DataFrame:
    trig = staged.where(is_trigger(threshold_minutes) & (F.size("successors") > 0))
    ts = F.unix_seconds(F.col("timestamp"))
    hits = fold_impacts(F.col("successors"), ts + F.col("busy"),
                        ts + F.lit(int(round(horizon_hours * 3600))))
    return (trig.withColumn("__hits", hits).select(
        F.col("event_id").alias("trigger_event_num"),
        F.col("carrier").alias("trigger_carrier"),
        F.col("flight_number").alias("trigger_flight_number"),
        lateness_minutes().alias("trigger_delay"),
        F.col("timestamp").alias("trigger_timestamp"),
        total_minutes(F.col("__hits")).alias("total_delay"),
        F.transform(F.col("__hits"), lambda h: h["id"]).alias("impacted_events"),
        F.map_from_entries(F.col("__hits")).alias("event_delays"),
        F.size("__hits").cast("int").alias("num_impacted"),
        F.size("successors").cast("int").alias("affected_event_count"),
    ))


def predict_delay_impact(telemetry: DataFrame, threshold_minutes: float = DEFAULT_THRESHOLD_MINUTES,
                         horizon_hours: float = DEFAULT_HORIZON_HOURS,
                         max_depth: int = DEFAULT_MAX_DEPTH,
                         turnaround_minutes: int = DEFAULT_TURNAROUND_MINUTES) -> DataFrame:
    """Downstream delay each trigger pushes onto the aircraft's next departures."""
    staged = with_successors(telemetry, max_depth, turnaround_minutes)
    return predictions_from(staged, threshold_minutes, horizon_hours)


def _ripple_aggs(prefix_counts: bool = True) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("triggers"),
        F.count_if(F.col("num_impacted") >= 1).alias("cascades"),
        F.coalesce(F.sum("trigger_delay"), F.lit(0.0)).alias("total_trigger_delay"),
        F.coalesce(F.sum("total_delay"), F.lit(0.0)).alias("total_downstream_delay"),
    ]


def _amplification() -> Column:
    return F.when(F.col("total_trigger_delay") != 0,
                  F.col("total_downstream_delay") / F.col("total_trigger_delay"))


def ripple_summary(predictions: DataFrame) -> DataFrame:
    """Network-wide trigger count, downstream and trigger delay, amplification."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("trigger_count"),
        F.coalesce(F.sum("total_delay"), F.lit(0.0)).alias("total_downstream_delay"),
        F.coalesce(F.sum("trigger_delay"), F.lit(0.0)).alias("total_trigger_delay"),
        F.avg("total_delay").alias("mean_downstream_delay"),
        F.avg("num_impacted").alias("mean_impacted"),
    )
    return agg.withColumn("amplification", _amplification())


def worst_triggers(predictions: DataFrame, top: int = 5) -> DataFrame:
    """The `top` triggers with the largest downstream delay."""
    ranked = predictions.orderBy(F.col("total_delay").desc(), F.col("trigger_event_num").asc()).limit(top)
    w = Window.orderBy(F.col("total_delay").desc(), F.col("trigger_event_num").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "trigger_event_num",
                         "trigger_carrier", "trigger_flight_number", "trigger_delay",
                         "total_delay", "num_impacted")


def top_multipliers(predictions: DataFrame, top: int = 3, min_trigger_delay: float = 10.0) -> DataFrame:
    """The `top` triggers with the largest downstream-to-own delay ratio."""
    ratio = predictions.where(F.col("trigger_delay") > min_trigger_delay).withColumn(
        "impact_ratio", F.col("total_delay") / F.col("trigger_delay"))
    order = [F.col("impact_ratio").desc(), F.col("trigger_event_num").asc()]
    best = ratio.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "trigger_event_num", "trigger_delay", "total_delay", "impact_ratio")


def impacted_event_delays(predictions: DataFrame) -> DataFrame:
    """One row per (trigger, impacted departure) with its predicted delay."""
    return predictions.select(
        "trigger_event_num", "event_delays",
        F.posexplode("impacted_events").alias("__pos", "impacted_event_id"),
    ).select("trigger_event_num", "impacted_event_id", (F.col("__pos") + 1).cast("int").alias("position"),
             F.element_at("event_delays", F.col("impacted_event_id")).alias("delay_minutes"))


def cascade_labels(predictions: DataFrame, threshold: int = 1) -> DataFrame:
    """Cascading when a trigger delays at least `threshold` later departures."""
    n = F.size("impacted_events").cast("int")
    return predictions.select(
        "trigger_event_num", "trigger_carrier", "trigger_flight_number", "trigger_timestamp",
        n.alias("num_impacted"), (n >= threshold).cast("int").alias("is_cascade"))


def carrier_ripple_summary(predictions: DataFrame) -> DataFrame:
    """Ripple totals per trigger carrier (null carriers form one row)."""
    agg = predictions.groupBy(F.col("trigger_carrier").alias("carrier")).agg(*_ripple_aggs())
    return agg.select("carrier", "triggers", "cascades", "total_trigger_delay", "total_downstream_delay",
                      _amplification().alias("amplification"),
                      (F.col("cascades") / F.col("triggers")).alias("cascade_rate"))


def event_location() -> Column:
    """Origin for a departure, destination otherwise."""
    return F.when(F.col("event_type") == DEPARTURE, F.col("origin")).otherwise(F.col("destination"))


def airport_ripple_summary(predictions: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Ripple totals per airport where the trigger happened."""
    loc = telemetry.select(F.col("event_id").alias("trigger_event_num"), event_location().alias("location"))
    agg = predictions.join(loc, "trigger_event_num", "left").groupBy("location").agg(*_ripple_aggs())
    return agg.select("location", "triggers", "cascades", "total_trigger_delay", "total_downstream_delay",
                      _amplification().alias("amplification"),
                      (F.col("cascades") / F.col("triggers")).alias("cascade_rate"))


def daily_ripple_summary(predictions: DataFrame) -> DataFrame:
    """Ripple totals per UTC day of the trigger."""
    day = times.utc_date(F.col("trigger_timestamp"))
    agg = predictions.groupBy(day.alias("day")).agg(*_ripple_aggs())
    return agg.select("day", "triggers", "cascades", "total_trigger_delay", "total_downstream_delay",
                      _amplification().alias("amplification"))


SWEEP_HORIZONS = [2, 8, 24, 48]


def propagation_horizon_sweep(telemetry: DataFrame, horizons: list[int] = SWEEP_HORIZONS,
                              threshold_minutes: float = DEFAULT_THRESHOLD_MINUTES,
                              max_depth: int = DEFAULT_MAX_DEPTH,
                              turnaround_minutes: int = DEFAULT_TURNAROUND_MINUTES) -> DataFrame:
    """Ripple totals for several horizons from one successor scan.

    The successor arrays are built once; each trigger row is fanned out to
    the handful of horizons before the fold, so the cost is one shuffle.
    """
    staged = with_successors(telemetry, max_depth, turnaround_minutes)
    trig = staged.where(is_trigger(threshold_minutes) & (F.size("successors") > 0))
    fanned = trig.withColumn("horizon_hours", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))
    ts = F.unix_seconds(F.col("timestamp"))
    hits = fold_impacts(F.col("successors"), ts + F.col("busy"), ts + F.col("horizon_hours") * 3600)
    per = fanned.select(
        "horizon_hours", lateness_minutes().alias("trigger_delay"),
        total_minutes(hits).alias("total_delay"),
        F.size(hits).alias("num_impacted"))
    found = per.groupBy("horizon_hours").agg(*_ripple_aggs())
    listed = telemetry.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon_hours"))
    agg = listed.join(found, "horizon_hours", "left").na.fill(0)
    return agg.select(F.col("horizon_hours").cast("int"), "triggers", "cascades",
                      "total_downstream_delay", _amplification().alias("amplification"))


def weather_trigger_impact(predictions: DataFrame, events: DataFrame, weather: DataFrame) -> DataFrame:
    """Spread of triggers grouped by the weather severity where they happened.

    Weather is one row per airport-day, matched on (location, flight date).
    """
    ev = events.select(F.col("event_id").alias("trigger_event_num"), event_location().alias("location"),
                       F.col("flight_date"))
    wx = weather.select(F.col("location"), times.utc_date(F.col("timestamp")).alias("flight_date"),
                        F.col("weather_severity_index").alias("severity"))
    joined = predictions.join(ev, "trigger_event_num", "left").join(wx, ["location", "flight_date"], "left")
    agg = joined.groupBy("severity").agg(
        F.count(F.lit(1)).alias("triggers"),
        F.count_if(F.col("num_impacted") >= 1).alias("cascades"),
        F.avg("trigger_delay").alias("mean_trigger_delay"),
        F.avg("total_delay").alias("mean_downstream_delay"),
    )
    return agg.withColumn("cascade_rate", F.col("cascades") / F.col("triggers"))


def asset_cascade_rate(predictions: DataFrame, events: DataFrame, assets: DataFrame) -> DataFrame:
    """Per aircraft with triggers: cascade rate and downstream delay beside utilization."""
    ev = events.select(F.col("event_id").alias("trigger_event_num"), "asset_id")
    per = predictions.join(ev, "trigger_event_num", "inner").groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("triggers"),
        F.count_if(F.col("num_impacted") >= 1).alias("cascades"),
        F.coalesce(F.sum("total_delay"), F.lit(0.0)).alias("total_downstream_delay"),
    )
    util = assets.select(F.col("TAIL_NUM").alias("asset_id"), "avg_flights_per_day", "avg_hours_per_day")
    return per.join(util, "asset_id", "left").select(
        "asset_id", "triggers", "cascades", (F.col("cascades") / F.col("triggers")).alias("cascade_rate"),
        "total_downstream_delay", "avg_flights_per_day", "avg_hours_per_day")


def route_ripple_summary(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Ripple totals per (origin, destination) route of the trigger's leg.

    Shows which routes' delays spread furthest along their aircraft's day.
    """
    ev = events.select(F.col("event_id").alias("trigger_event_num"), "origin", "destination")
    agg = predictions.join(ev, "trigger_event_num", "left").groupBy("origin", "destination").agg(*_ripple_aggs())
    return agg.select("origin", "destination", "triggers", "cascades", "total_trigger_delay",
                      "total_downstream_delay", _amplification().alias("amplification"),
                      (F.col("cascades") / F.col("triggers")).alias("cascade_rate"))


def aircraft_type_ripple_summary(predictions: DataFrame, events: DataFrame, assets: DataFrame) -> DataFrame:
    """Ripple totals per model code and seat count of the trigger's aircraft (nulls form rows of their own)."""
    ev = events.select(F.col("event_id").alias("trigger_event_num"), F.col("asset_id").alias("TAIL_NUM"))
    kinds = assets.select("TAIL_NUM", "MFR_MDL_CODE", "NO_SEATS")
    joined = predictions.join(ev, "trigger_event_num").join(kinds, "TAIL_NUM")
    agg = joined.groupBy("MFR_MDL_CODE", "NO_SEATS").agg(*_ripple_aggs())
    return agg.select("MFR_MDL_CODE", "NO_SEATS", "triggers", "cascades", "total_trigger_delay",
                      "total_downstream_delay", _amplification().alias("amplification"),
                      (F.col("cascades") / F.col("triggers")).alias("cascade_rate"))


def hourly_trigger_profile(predictions: DataFrame, events: DataFrame, zones: DataFrame) -> DataFrame:
    """Triggers and their cascade share per hour that the airport's clock shows at the scheduled time.

    `zones` gives each airport's time zone (Code, tz).  Always 24 rows; the
    session's own time zone plays no part.
    """
    ev = events.select(F.col("event_id").alias("trigger_event_num"), "scheduled_time",
                       event_location().alias("Code"))
    local = F.unix_seconds(F.from_utc_timestamp("scheduled_time", F.col("tz")))
    hours = predictions.join(ev, "trigger_event_num").join(zones.select("Code", "tz"), "Code").select(
        F.floor(F.pmod(local, F.lit(86400)) / 3600).cast("int").alias("local_hour"), "num_impacted")
    found = hours.groupBy("local_hour").agg(F.count("*").alias("triggers"),
                                            F.count_if(F.col("num_impacted") >= 1).alias("cascades"))
    listed = predictions.sparkSession.range(24).select(F.col("id").cast("int").alias("local_hour"))
    return listed.join(found, "local_hour", "left").na.fill(0).withColumn(
        "cascade_rate", F.when(F.col("triggers") > 0, F.col("cascades") / F.col("triggers")))


def _late_with_queue(telemetry: DataFrame, threshold_minutes: float, horizon_hours: float, max_depth: int,
                     turnaround_minutes: int) -> DataFrame:
    """Triggers with their successors, the end of the horizon and when the aircraft is free again."""
    time = F.unix_seconds("timestamp")
    return with_successors(telemetry, max_depth, turnaround_minutes).where(is_trigger(threshold_minutes)).select(
        F.col("event_id").alias("trigger_event_num"), "successors", (time + F.col("busy")).alias("free"),
        (time + F.lit(int(round(horizon_hours * 3600)))).alias("end"))


def backtest_delay_predictions(telemetry: DataFrame, threshold_minutes: float = DEFAULT_THRESHOLD_MINUTES,
                               horizon_hours: float = DEFAULT_HORIZON_HOURS,
                               max_depth: int = DEFAULT_MAX_DEPTH,
                               turnaround_minutes: int = DEFAULT_TURNAROUND_MINUTES) -> DataFrame:
    """Predicted against real delays of the departures after each trigger, by flights ahead.

    A departure counts once for each trigger before it.  One without a
    scheduled time has no real delay and is left out of the means that need it.
    """
    late = _late_with_queue(telemetry, threshold_minutes, horizon_hours, max_depth, turnaround_minutes)
    delays = F.map_from_entries(fold_impacts(F.col("successors"), F.col("free"), F.col("end")))
    ahead = late.withColumn("delays", delays).select(
        "end", "delays", F.posexplode(F.filter("successors", lambda x: x["dep"])).alias("position", "next"))
    pairs = ahead.where(F.col("next.t") <= F.col("end")).select(
        (F.col("position") + 1).cast("int").alias("flights_ahead"),
        F.coalesce(F.element_at("delays", F.col("next.id")), F.lit(0.0)).alias("predicted"),
        F.when(F.col("next.s").isNotNull(), F.greatest(F.col("next.t") - F.col("next.s"), F.lit(0)) / 60)
        .alias("actual"))
    expected = F.col("predicted") >= threshold_minutes
    happened = F.coalesce(F.col("actual") >= threshold_minutes, F.lit(False))
    return pairs.groupBy("flights_ahead").agg(
        F.count("*").alias("departures"), F.avg("predicted").alias("mean_predicted_delay"),
        F.avg("actual").alias("mean_actual_delay"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mean_abs_error"),
        F.count_if(expected & happened).alias("hits"), F.count_if(expected & ~happened).alias("false_alarms"),
        F.count_if(~expected & happened).alias("misses"))


def rank_interventions(telemetry: DataFrame, threshold_minutes: float = DEFAULT_THRESHOLD_MINUTES,
                       horizon_hours: float = DEFAULT_HORIZON_HOURS, max_depth: int = DEFAULT_MAX_DEPTH,
                       turnaround_minutes: int = DEFAULT_TURNAROUND_MINUTES) -> DataFrame:
    """Downstream delay that each possible action after a trigger would prevent.

    SWAP_ASSET lets a spare aircraft fly the next departure on time, SKIP_TASK
    leaves its leg out, and REORDER_TASKS flies the leg after it first.  Each
    replays the trigger's few successors anew, so all actions share one shuffle.
    """
    late = _late_with_queue(telemetry, threshold_minutes, horizon_hours, max_depth, turnaround_minutes)
    queued = late.select("trigger_event_num", "free",
                         in_replay_order(F.col("successors"), F.col("end")).alias("queue"))
    departures = F.filter("queue", lambda x: x["dep"])
    legs = queued.withColumns({"first": F.get(departures, 0), "second": F.get(departures, 1)}).where(
        "first is not null")
    queue, first, second = F.col("queue"), F.col("first"), F.col("second")

    def of(leg: Column, x: Column) -> Column:
        return leg_number(x["id"]) == leg_number(leg["id"])

    def before_first(x: Column) -> Column:
        return F.struct(x["t"], x["i"]) < F.struct(first["t"], first["i"])

    reordered = F.concat(F.filter(queue, lambda x: before_first(x) & ~of(second, x)),
                         F.filter(queue, lambda x: of(second, x)),
                         F.filter(queue, lambda x: ~before_first(x) & ~of(second, x)))

    def action(name: str, hits: Column, loss: Column) -> Column:
        return F.struct(total_minutes(hits).alias("delay"), loss.alias("loss"), F.lit(name).alias("name"))

    free, none = F.col("free"), F.lit(0.0)
    actions = F.array(
        action("SWAP_ASSET", replay(queue, free, first["i"]), none),
        action("SKIP_TASK", replay(F.filter(queue, lambda x: ~of(first, x)), free), first["b"] / 60),
        F.when(second.isNotNull(), action("REORDER_TASKS", replay(reordered, free), none)))
    # The least remaining delay is the greatest leverage, so sorting the structs ranks them.
    ranked = legs.select("trigger_event_num", total_minutes(replay(queue, free)).alias("baseline_delay"),
                         F.array_sort(F.array_compact(actions)).alias("actions")).select(
        "trigger_event_num", "baseline_delay", F.posexplode("actions").alias("position", "action"))
    return ranked.select(
        "trigger_event_num", F.col("action.name").alias("intervention"), "baseline_delay",
        F.col("action.delay").alias("intervention_delay"),
        (F.col("baseline_delay") - F.col("action.delay")).alias("leverage"),
        F.col("action.loss").alias("utilization_loss"), (F.col("position") + 1).cast("int").alias("rank"))
