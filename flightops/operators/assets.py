"""Aircraft registry normalization, utilization table and registered legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions import times


def normalize_registry(registry: DataFrame, types: DataFrame) -> DataFrame:
    """Registry marks as flight-record tails, with model code and seat count.

    `'100AB  '` becomes `N100AB`; the model code is trimmed (blank is null)
    and the seat count comes from the aircraft type whose trimmed code
    matches.
    """
    code = F.trim(F.col("MFR_MDL_CODE"))
    seats = types.select(F.trim(F.col("CODE")).alias("__code"),
                         F.col("NO_SEATS").cast("int").alias("NO_SEATS")).where(F.col("__code").isNotNull())
    reg = registry.select(
        F.upper(F.trim(F.concat(F.lit("N"), F.col("N_NUMBER")))).alias("TAIL_NUM"),
        "N_NUMBER",
        F.when(code == "", None).otherwise(code).alias("MFR_MDL_CODE"),
    )
    return (reg.join(seats, reg["MFR_MDL_CODE"] == seats["__code"], "left")
            .select("TAIL_NUM", "N_NUMBER", "MFR_MDL_CODE", "NO_SEATS"))


def utilization(clean: DataFrame) -> DataFrame:
    """Per-tail flight count, date span, flight hours, rates and modes.

    The date span has no +1, so a single-day tail has span 0 and null rates.
    Most frequent origin and carrier break ties towards the smallest value.
    """
    flight_secs = times.seconds_between(F.col("actual_dep_utc"), F.col("actual_arr_utc"))
    agg = clean.groupBy("TAIL_NUM").agg(
        F.mode("ORIGIN_AIRPORT_ID", True).alias("ORIGIN_AIRPORT_ID"),
        F.mode("OP_UNIQUE_CARRIER", True).alias("OP_UNIQUE_CARRIER"),
        F.count(F.lit(1)).alias("total_flights"),
        F.datediff(F.max("FL_DATE"), F.min("FL_DATE")).alias("date_range"),
        (F.coalesce(F.sum(flight_secs), F.lit(0)) / 3600.0).alias("total_flight_time"),
    )
    return (agg
            .withColumn("avg_flights_per_day", F.try_divide(F.col("total_flights").cast("double"), F.col("date_range")))
            .withColumn("avg_hours_per_day", F.try_divide(F.col("total_flight_time"), F.col("date_range"))))


ASSET_COLUMNS = [
    "TAIL_NUM", "ORIGIN_AIRPORT_ID", "OP_UNIQUE_CARRIER", "total_flights", "date_range",
    "total_flight_time", "avg_flights_per_day", "avg_hours_per_day", "MFR_MDL_CODE", "NO_SEATS",
]


def build_assets(clean: DataFrame, registry: DataFrame, types: DataFrame) -> DataFrame:
    """Utilization of registered tails, with model code and seat count.

    Tails without a registry row are dropped.  Both sides are keyed by tail,
    and the aggregate's output is already hash-partitioned on it, so only
    the registry side moves for the join.
    """
    reg = (normalize_registry(registry, types).where(F.col("TAIL_NUM").isNotNull())
           .groupBy("TAIL_NUM").agg(F.min_by(F.struct("MFR_MDL_CODE", "NO_SEATS"), "N_NUMBER").alias("__r"))
           .select("TAIL_NUM", "__r.MFR_MDL_CODE", "__r.NO_SEATS"))
    return utilization(clean).join(reg, "TAIL_NUM", "inner").select(*ASSET_COLUMNS)


def registered_flights(clean: DataFrame, assets: DataFrame) -> DataFrame:
    """Cleaned legs of tails present in the asset table, every column unchanged."""
    tails = assets.select(F.upper(F.trim(F.col("TAIL_NUM"))).alias("__tail")).distinct()
    return (clean.join(tails, clean["TAIL_NUM"] == tails["__tail"], "left_semi")
            .select(*clean.columns))
