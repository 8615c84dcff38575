"""Airport-day weather statistics, delay-cause comparisons and profiles.

Weather is read from the flights themselves: per local date and origin
airport, how much weather delay the departures carried, how many were
cancelled for weather (code `B`) and a 0-10 severity index.  All groupings
are hash aggregates with map-side partial aggregation, so a hub airport that
holds a large share of rows adds only one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions import times
from flightops.functions.weather import severity_index
from flightops.schemas import CAUSE_COLUMNS

DATA_SOURCE = "FLIGHT_WEATHER_DELAY"
REQUIRED_WEATHER_COLUMNS = ["FL_DATE", "ORIGIN_AIRPORT_ID", "WEATHER_DELAY"]

# Other-cause averages: output name and accepted input spellings.
CAUSE_AVERAGES = [
    ("avg_carrier_delay_min", ["CARRIER_DELAY", "CarrierDelay"]),
    ("avg_nas_delay_min", ["NAS_DELAY", "NASDelay"]),
    ("avg_security_delay_min", ["SECURITY_DELAY", "SecurityDelay"]),
    ("avg_late_aircraft_delay_min", ["LATE_AIRCRAFT_DELAY", "LateAircraftDelay"]),
]

WEATHER_COLUMNS = [
    "timestamp", "location", "weather_severity_index", "avg_weather_delay_min",
    "max_weather_delay_min", "flights_affected", "flights_with_weather_delay",
    "pct_flights_delayed", "weather_cancellations", "diversions", "data_source",
    "avg_carrier_delay_min", "avg_nas_delay_min", "avg_security_delay_min",
    "avg_late_aircraft_delay_min",
]


def _first_present(df: DataFrame, names: list[str]) -> str | None:
    for n in names:
        if n in df.columns:
            return n
    return None


def airport_day_weather(flights: DataFrame, day: Column | None = None) -> DataFrame:
    """Weather statistics and severity per (date, origin airport).

    `day` defaults to the `FL_DATE` column (already a date).  Missing
    cancellation or diversion columns count as 0; missing cause columns give
    null averages.  Raises `ValueError` when a required column is absent.
    """
    missing = [c for c in REQUIRED_WEATHER_COLUMNS if c not in flights.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    wd = F.coalesce(F.col("WEATHER_DELAY"), F.lit(0.0))
    cancel = (F.count_if(F.col("CANCELLATION_CODE") == "B") if "CANCELLATION_CODE" in flights.columns
              else F.lit(0).cast("long"))
    divert = (F.count_if(F.col("DIVERTED") == 1) if "DIVERTED" in flights.columns
              else F.lit(0).cast("long"))
    causes = []
    for out, names in CAUSE_AVERAGES:
        src = _first_present(flights, names)
        causes.append((F.avg(F.coalesce(F.col(src), F.lit(0.0))) if src else F.lit(None).cast("double")).alias(out))
    keyed = flights.withColumn("__day", day if day is not None else F.col("FL_DATE"))
    agg = keyed.groupBy(F.col("__day"), F.col("ORIGIN_AIRPORT_ID").alias("location")).agg(
        F.avg(wd).alias("avg_weather_delay_min"),
        F.max(wd).alias("max_weather_delay_min"),
        F.count(F.lit(1)).alias("flights_affected"),
        F.count_if(wd > 0).alias("flights_with_weather_delay"),
        cancel.cast("long").alias("weather_cancellations"),
        divert.cast("long").alias("diversions"),
        *causes,
    )
    share = F.col("flights_with_weather_delay") / F.col("flights_affected")
    return agg.select(
        times.utc_midnight(F.col("__day")).alias("timestamp"),
        "location",
        severity_index(F.col("avg_weather_delay_min"), F.col("max_weather_delay_min"), share,
                       F.col("weather_cancellations"), F.col("flights_affected")).alias("weather_severity_index"),
        "avg_weather_delay_min", "max_weather_delay_min", "flights_affected",
        "flights_with_weather_delay", (share * 100.0).alias("pct_flights_delayed"),
        "weather_cancellations", "diversions", F.lit(DATA_SOURCE).alias("data_source"),
        "avg_carrier_delay_min", "avg_nas_delay_min", "avg_security_delay_min",
        "avg_late_aircraft_delay_min",
    )


def build_weather(registered: DataFrame) -> DataFrame:
    """Airport-day weather from registered legs (FL_DATE is a date)."""
    return airport_day_weather(registered)


def raw_airport_day_weather(records: DataFrame) -> DataFrame:
    """Airport-day weather straight from raw records, every row included."""
    return airport_day_weather(records, times.parse_flight_date(F.col("FL_DATE")))


def delay_cause_summary(legs: DataFrame) -> DataFrame:
    """Per cause: mean minutes per leg, percent of legs affected, total minutes.

    One aggregation pass over the legs, then five output rows.
    """
    aggs = []
    for c in CAUSE_COLUMNS:
        v = F.coalesce(F.col(c), F.lit(0.0))
        aggs += [F.avg(v).alias(f"{c}__avg"), F.sum(v).alias(f"{c}__sum"),
                 F.count_if(v > 0).alias(f"{c}__pos")]
    wide = legs.agg(F.count(F.lit(1)).alias("__n"), *aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(f"{c}__avg").alias("avg_delay_min"),
                              (F.try_divide(F.col(f"{c}__pos") * 100.0, F.col("__n"))).alias("pct_flights_delayed"),
                              F.coalesce(F.col(f"{c}__sum"), F.lit(0.0)).alias("total_delay_min"))
                     for c in CAUSE_COLUMNS])
    return wide.select(F.inline(rows))


def weather_share(legs: DataFrame) -> DataFrame:
    """Weather minutes against the other four causes, totals and percents."""
    others = [c for c in CAUSE_COLUMNS if c != "WEATHER_DELAY"]
    wide = legs.agg(
        F.coalesce(F.sum(F.coalesce(F.col("WEATHER_DELAY"), F.lit(0.0))), F.lit(0.0)).alias("weather_minutes"),
        F.coalesce(F.sum(sum(F.coalesce(F.col(c), F.lit(0.0)) for c in others)), F.lit(0.0)).alias("other_minutes"),
    )
    total = F.col("weather_minutes") + F.col("other_minutes")
    return wide.select(
        "weather_minutes", "other_minutes",
        F.when(total != 0, F.col("weather_minutes") / total * 100.0).alias("weather_pct"),
        F.when(total != 0, F.col("other_minutes") / total * 100.0).alias("other_pct"),
    )


def weather_summary(weather: DataFrame) -> DataFrame:
    """Size, date range, airports and severity distribution of a weather table.

    Quartiles interpolate linearly between order statistics.  The exact
    percentile keeps one counter per distinct severity (at most eleven).
    """
    sev = F.col("weather_severity_index")
    day = times.utc_date(F.col("timestamp"))
    return weather.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_distinct("location").alias("airports"),
        F.avg(sev).alias("severity_mean"),
        F.stddev_samp(sev).alias("severity_std"),
        F.min(sev).alias("severity_min"),
        F.percentile(sev, F.lit(0.25)).alias("severity_p25"),
        F.percentile(sev, F.lit(0.5)).alias("severity_p50"),
        F.percentile(sev, F.lit(0.75)).alias("severity_p75"),
        F.max(sev).alias("severity_max"),
    )


QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_weather_quantiles(weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of severity and mean weather delay.

    Greenwald-Khanna sketches merge across tasks; with the default accuracy
    the rank error is at most 1/10000 of the rows, well inside 1%.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    wide = weather.agg(
        F.percentile_approx(F.col("weather_severity_index").cast("double"), qs, accuracy).alias("sev"),
        F.percentile_approx(F.col("avg_weather_delay_min"), qs, accuracy).alias("avg"),
    )
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q"),
                              F.get(F.col(src), i).alias("value"))
                     for m, src in [("weather_severity_index", "sev"), ("avg_weather_delay_min", "avg")]
                     for i, q in enumerate(QUANTILES)])
    return wide.select(F.inline(rows))
