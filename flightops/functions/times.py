"""Date, clock and time-zone expressions.

All conversions are independent of the session time zone: local wall-clock
times are carried as `timestamp_ntz`, and a local time is turned into an
instant by interpreting its wall clock in an explicit IANA zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# `M/D/YYYY h:mm:ss AM` with unpadded month, day and hour.
FLIGHT_DATE_FORMAT = "M/d/yyyy h:mm:ss a"


def parse_flight_date(text: Column) -> Column:
    """Date of a flight-date text such as `1/5/2024 12:00:00 AM`; null if unparsable."""
    return F.to_date(F.try_to_timestamp(F.trim(text), F.lit(FLIGHT_DATE_FORMAT)))


def clock_to_local(day: Column, clock: Column) -> Column:
    """`day` plus an HHMM clock as naive local time; 2400 is the next midnight.

    A clock v adds floor(v / 100) hours and v mod 100 minutes.
    """
    minutes = (F.floor(clock / 100) * 60 + F.pmod(clock, F.lit(100.0))).cast("long")
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def roll_past(later: Column, earlier: Column) -> Column:
    """Add one day to `later` when it is before `earlier` (midnight crossing)."""
    return F.when(later < earlier, F.timestamp_add("DAY", F.lit(1), later)).otherwise(later)


def wall_seconds(local: Column) -> Column:
    # unix_timestamp of a timestamp_ntz reads its wall clock as UTC.
    return F.unix_timestamp(local)


def _convert(wall: Column, tz: Column) -> Column:
    """Instant of wall-clock seconds `wall` in zone `tz`, null in gaps and repeats."""
    instant = F.to_utc_timestamp(F.timestamp_seconds(wall), tz)
    secs = F.unix_seconds(instant)

    def back(offset: int) -> Column:
        return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(secs + offset), tz))

    gap = back(0) != wall
    repeated = (back(3600) == wall) | (back(-3600) == wall)
    return F.when(gap | repeated, None).otherwise(instant)


def local_to_utc(local: Column, zone: Column, known_zones: list[str] | None = None) -> Column:
    """Instant of a naive local time in `zone` (null zone means UTC).

    Local times that do not exist (spring-forward gap) or occur twice
    (fall-back repeat) give null.  A time is in a gap when converting back
    does not reproduce it, and repeated when a neighbouring hour's instant
    shows the same wall clock.

    Zone conversion with a column zone resolves the zone name on every call.
    The zones that occur are a short, known list, so each gets its own branch
    with a literal zone, resolved once when the expression is compiled; any
    other zone takes the general per-row branch.
    """
    from flightops.operators.airports import STATE_ZONES

    zones = known_zones if known_zones is not None else list(STATE_ZONES)
    wall = wall_seconds(local)
    expr = F.when(wall.isNull(), None).when(zone.isNull() | (zone == "UTC"), F.timestamp_seconds(wall))
    for z in zones:
        expr = expr.when(zone == z, _convert(wall, F.lit(z)))
    return expr.otherwise(_convert(wall, zone))


#: Days that `steady_offsets` covers, as days since 1970: from 1987 on, when the first on-time records were reported.
CALENDAR_DAYS = (6209, 29220)
DAY_SECONDS = 24 * 60 * 60
STEADY_DAYS = 3


def steady_offsets(spark: SparkSession, zones: list[str]) -> DataFrame:
    """Offset from UTC, in seconds, of each zone from each day on, as (tz, day, offset).

    An offset holds for all wall-clock times of its day and the two days after it.
    Days with a clock change near them have no row; no zone changes twice within
    the five days that are looked at.
    """
    def offset(zone: str, days: int) -> Column:
        at = (F.col("id") + days) * DAY_SECONDS
        return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(at), F.lit(zone))) - at

    found = F.array(*[F.struct(F.lit(zone).alias("tz"), offset(zone, -1).alias("offset"),
                               offset(zone, STEADY_DAYS + 1).alias("later")) for zone in zones])
    return spark.range(*CALENDAR_DAYS, numPartitions=1).select(
        F.col("id").cast("int").alias("day"), F.inline(found)).where("offset = later").select("tz", "day", "offset")


def wall_to_utc(wall: Column, zone: Column, day: Column, offset: Column) -> Column:
    """Instant of wall-clock seconds `wall` in `zone`, by the `offset` that `steady_offsets` has for `day`.

    Times without an offset, and those outside the days it holds for, are
    converted one by one.  Gaps and repeats are null, as in `local_to_utc`.
    """
    start = day.cast("long") * DAY_SECONDS
    steady = offset.isNotNull() & (wall >= start) & (wall < start + STEADY_DAYS * DAY_SECONDS)
    return F.when(steady, F.timestamp_seconds(wall - offset)).otherwise(_convert(wall, zone))


def minutes_between(start: Column, end: Column) -> Column:
    """Signed minutes from `start` to `end` as double; null if either is null."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(60.0)


def seconds_between(start: Column, end: Column) -> Column:
    """Signed whole seconds from `start` to `end`."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
