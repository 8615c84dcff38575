"""Events, dependency edges, telemetry and leg durations.

Every registered leg becomes a DEPARTURE and an ARRIVAL event.  Within an
aircraft the events form one chain in *chain order*: scheduled time (nulls
last), DEPARTURE before ARRIVAL at equal times, then event id.  All per-chain
work is a window over `asset_id`, so the whole stage needs one shuffle by
aircraft; sequential ids are a per-aircraft row number plus per-aircraft
offsets, never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import times
from flightops.operators.ordering import running_totals
from flightops.schemas import CAUSE_COLUMNS

DEPARTURE = "DEPARTURE"
ARRIVAL = "ARRIVAL"
MAX_ABS_DEP_DELAY_MINUTES = 720

EVENT_COLUMNS = [
    "event_id", "asset_id", "scheduled_time", "actual_time", "event_type", "flight_date",
    "carrier", "flight_number", "origin", "destination", *CAUSE_COLUMNS,
]

TELEMETRY_COLUMNS = [
    "event_id", "timestamp", "scheduled_time", "asset_id", "state", "event_type", "carrier",
    "flight_number", "origin", "destination", "carrier_delay", "weather_delay", "nas_delay",
    "security_delay", "late_aircraft_delay",
]


def chain_order() -> list[Column]:
    """Sort keys of chain order within one aircraft."""
    return [F.col("scheduled_time").asc_nulls_last(), F.col("event_type").desc(),
            F.col("event_id").asc()]


def chain_window() -> Window:
    return Window.partitionBy("asset_id").orderBy(*chain_order())


def sequence_within_groups(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Global 1-based numbering ordered by (`group`, `order`); `group` is never null.

    A row number inside each group plus the running count of all earlier
    groups.  The per-group counts are one row per group and are summed with
    a range-partitioned running total, so no step sees all rows at once.
    """
    w = Window.partitionBy(group).orderBy(*order)
    numbered = df.withColumn("__rn", F.row_number().over(w))
    counts = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = running_totals(counts, [F.col(group).asc_nulls_first()], {"__upto": F.col("__cnt")})
    offsets = offsets.select(group, (F.col("__upto") - F.col("__cnt")).alias("__off"))
    return (numbered.join(offsets, group)
            .withColumn(name, F.col("__off") + F.col("__rn"))
            .drop("__rn", "__off"))


def padded_id(prefix: str, n: Column) -> Column:
    """`prefix` + n with at least eight digits, zero-padded."""
    digits = n.cast("string")
    return F.concat(F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(8)), F.lit("0")))


def leg_number(event_id: Column) -> Column:
    """Number of the leg that `build_events` made an event from."""
    return F.floor((F.substring(event_id, 5, 20).cast("long") + 1) / 2)


def build_events(registered: DataFrame) -> DataFrame:
    """Two events per registered leg, numbered in (tail, departure) order.

    Legs whose departure delay is null or at least 12 hours in size are
    dropped first.  Leg i gives `EVT_` 2i-1 (departure) and 2i (arrival).
    """
    legs = registered.where(F.abs(F.col("dep_delay_minutes")) < MAX_ABS_DEP_DELAY_MINUTES)
    legs = sequence_within_groups(legs, "TAIL_NUM", [F.col("scheduled_dep_utc").asc_nulls_last()], "__leg")
    common = [F.col("TAIL_NUM").alias("asset_id"), F.col("FL_DATE").alias("flight_date"),
              F.col("OP_UNIQUE_CARRIER").alias("carrier"),
              F.col("MKT_CARRIER_FL_NUM").alias("flight_number"),
              F.col("ORIGIN_AIRPORT_ID").alias("origin"),
              F.col("DEST_AIRPORT_ID").alias("destination"), *[F.col(c) for c in CAUSE_COLUMNS]]
    dep = F.struct(padded_id("EVT_", F.col("__leg") * 2 - 1).alias("event_id"),
                   F.col("scheduled_dep_utc").alias("scheduled_time"),
                   F.col("actual_dep_utc").alias("actual_time"),
                   F.lit(DEPARTURE).alias("event_type"))
    arr = F.struct(padded_id("EVT_", F.col("__leg") * 2).alias("event_id"),
                   F.col("scheduled_arr_utc").alias("scheduled_time"),
                   F.col("actual_arr_utc").alias("actual_time"),
                   F.lit(ARRIVAL).alias("event_type"))
    exploded = legs.select(*common, F.explode(F.array(dep, arr)).alias("__e"))
    return exploded.select(
        "__e.event_id", "asset_id", "__e.scheduled_time", "__e.actual_time", "__e.event_type",
        "flight_date", "carrier", "flight_number", "origin", "destination", *CAUSE_COLUMNS)


def build_dependencies(events: DataFrame) -> DataFrame:
    """Edge from each event's chain predecessor; edges numbered `DEP_` i.

    FLIGHT_LEG is departure then arrival, AIRCRAFT_TURNAROUND arrival then
    departure, anything else OTHER.  The first event of a chain has no edge.
    """
    w = chain_window()
    linked = events.select(
        "asset_id", "event_id", "event_type", "scheduled_time",
        F.lag("event_id").over(w).alias("upstream_event_id"),
        F.lag("event_type").over(w).alias("__up_type"),
    ).where(F.col("upstream_event_id").isNotNull())
    kind = (F.when((F.col("__up_type") == DEPARTURE) & (F.col("event_type") == ARRIVAL), "FLIGHT_LEG")
            .when((F.col("__up_type") == ARRIVAL) & (F.col("event_type") == DEPARTURE), "AIRCRAFT_TURNAROUND")
            .otherwise("OTHER"))
    linked = linked.withColumn("dependency_type", kind)
    numbered = sequence_within_groups(linked, "asset_id", chain_order(), "__dep")
    return numbered.select(
        padded_id("DEP_", F.col("__dep")).alias("dependency_id"),
        "upstream_event_id", F.col("event_id").alias("downstream_event_id"),
        "asset_id", "dependency_type")


def build_telemetry(events: DataFrame) -> DataFrame:
    """Actual-time event log with cause flags (true for any non-null value)."""
    flags = [F.col(c).isNotNull().alias(c.lower()) for c in CAUSE_COLUMNS]
    return events.select(
        "event_id", F.col("actual_time").alias("timestamp"), "scheduled_time", "asset_id",
        F.lit("actual").alias("state"), "event_type", "carrier", "flight_number", "origin",
        "destination", *flags)


def busy_seconds(turnaround_minutes: int = 45) -> Column:
    """Busy time of each event, for use over `chain_window()`.

    A departure is busy until its next event's scheduled time when that next
    event is an ARRIVAL (its leg), else 0; an arrival for the turnaround.
    """
    w = chain_window()
    nxt_type = F.lead("event_type").over(w)
    leg = times.seconds_between(F.col("scheduled_time"), F.lead("scheduled_time").over(w))
    dep_busy = F.when(nxt_type == ARRIVAL, F.coalesce(leg, F.lit(0))).otherwise(F.lit(0))
    return (F.when(F.col("event_type") == DEPARTURE, dep_busy)
            .when(F.col("event_type") == ARRIVAL, F.lit(turnaround_minutes * 60))
            .otherwise(F.lit(0))).cast("long")


def leg_durations(telemetry: DataFrame) -> DataFrame:
    """Scheduled leg duration (seconds) on each departure opening a FLIGHT_LEG.

    Every other event, and a null difference, gets 0.
    """
    w = chain_window()
    nxt_type = F.lead("event_type").over(w)
    leg = times.seconds_between(F.col("scheduled_time"), F.lead("scheduled_time").over(w))
    dur = F.when((F.col("event_type") == DEPARTURE) & (nxt_type == ARRIVAL), F.coalesce(leg, F.lit(0)))
    return telemetry.select("event_id", "asset_id", "event_type",
                            F.coalesce(dur, F.lit(0)).cast("long").alias("scheduled_duration"))


def downstream_events(events: DataFrame, max_depth: int = 5) -> DataFrame:
    """(event, hop, successor) for the next `max_depth` events in chain order."""
    w = chain_window()
    leads = events.select("event_id", *[F.lead("event_id", h).over(w).alias(f"__n{h}")
                                        for h in range(1, max_depth + 1)])
    nexts = F.array(*[F.struct(F.lit(h).alias("hop"), F.col(f"__n{h}").alias("id"))
                      for h in range(1, max_depth + 1)])
    return (leads.select("event_id", F.explode(nexts).alias("__n"))
            .where(F.col("__n.id").isNotNull())
            .select("event_id", F.col("__n.hop").cast("int").alias("hop"),
                    F.col("__n.id").alias("downstream_event_id")))
