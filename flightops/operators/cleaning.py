"""Cleaning raw on-time records into UTC-aligned, deduplicated legs.

The steps, each available on its own:

1. `domestic_flights`  - both airports in the fifty states.
2. `operated_flights`  - not cancelled; tail, scheduled clocks and airports set.
3. `local_flight_times` - naive local times from the date text and HHMM clocks.
4. `utc_flight_times`  - instants in each airport's zone; DST gaps/repeats null.
5. `dedupe_legs`       - first reported row per (tail, scheduled departure).
6. `remove_overlaps`   - drop a leg leaving before the previous one arrives.

`clean_flights` runs them as one lazy plan.  Steps 5 and 6 share a single
shuffle by tail: both are window scans over the same partitioning and order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from flightops.functions import times
from flightops.operators.airports import STATE_ZONES, airport_timezones, us_airport_zones
from flightops.schemas import CAUSE_COLUMNS
from flightops.sources.tables import FILE_ORDER

RAW_COLUMNS = [
    "FL_DATE", "OP_UNIQUE_CARRIER", "TAIL_NUM", "MKT_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID",
    "DEST_AIRPORT_ID", "CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME", "CANCELLED",
    "CANCELLATION_CODE", "DIVERTED", *CAUSE_COLUMNS,
]

LEG_ID_COLUMNS = [
    "TAIL_NUM", "OP_UNIQUE_CARRIER", "MKT_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID",
    "DEST_AIRPORT_ID", "FL_DATE",
]

UTC_COLUMNS = ["scheduled_dep_utc", "scheduled_arr_utc", "actual_dep_utc", "actual_arr_utc"]

DEDUPED_COLUMNS = [
    "TAIL_NUM", "scheduled_dep_utc", "OP_UNIQUE_CARRIER", "MKT_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "FL_DATE", "scheduled_arr_utc",
    "actual_dep_utc", "actual_arr_utc",
]

CLEAN_COLUMNS = DEDUPED_COLUMNS + [
    "dep_delay_minutes", "arr_delay_minutes", "DIVERTED", *CAUSE_COLUMNS,
]


def normalize_tail(col: Column) -> Column:
    """Trimmed, upper-case tail number; blank becomes null."""
    t = F.upper(F.trim(col))
    return F.when(t == "", None).otherwise(t)


def _us_codes(lookup: DataFrame) -> DataFrame:
    return us_airport_zones(lookup)


def domestic_flights(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records whose origin and destination are both US airports.

    Rows are unchanged and repeats kept; two broadcast semi joins against the
    US airport list (a few hundred rows) filter the records in one pass.
    """
    us = _us_codes(lookup).select("Code")
    out = (records
           .join(us.withColumnRenamed("Code", "ORIGIN_AIRPORT_ID"), "ORIGIN_AIRPORT_ID", "left_semi")
           .join(us.withColumnRenamed("Code", "DEST_AIRPORT_ID"), "DEST_AIRPORT_ID", "left_semi"))
    return out.select(*records.columns)


def operated_condition() -> Column:
    """Not cancelled, with a tail, both scheduled clocks and both airports."""
    return (F.coalesce(F.col("CANCELLED") == 0, F.lit(False))
            & F.coalesce(F.trim("TAIL_NUM") != "", F.lit(False))
            & F.col("CRS_DEP_TIME").isNotNull() & F.col("CRS_ARR_TIME").isNotNull()
            & F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("DEST_AIRPORT_ID").isNotNull())


def operated_flights(records: DataFrame) -> DataFrame:
    """Records of legs that operated; diverted and clock-less legs stay."""
    return records.where(operated_condition())


def with_local_times(df: DataFrame) -> DataFrame:
    """Add naive local scheduled and actual times and the crossing flags."""
    day = times.parse_flight_date(F.col("FL_DATE"))
    sdep = times.clock_to_local(F.col("__day"), F.col("CRS_DEP_TIME"))
    sarr = times.clock_to_local(F.col("__day"), F.col("CRS_ARR_TIME"))
    adep = F.coalesce(times.clock_to_local(F.col("__day"), F.col("DEP_TIME")), F.col("scheduled_dep_local"))
    aarr = F.coalesce(times.clock_to_local(F.col("__day"), F.col("ARR_TIME")), F.col("__sarr_raw"))
    return (df.withColumn("__day", day)
            .withColumn("scheduled_dep_local", sdep)
            .withColumn("__sarr_raw", sarr)
            .withColumn("actual_dep_local", adep)
            .withColumn("__aarr_raw", aarr)
            .withColumn("scheduled_crossing", F.coalesce(F.col("__sarr_raw") < F.col("scheduled_dep_local"), F.lit(False)))
            .withColumn("actual_crossing", F.coalesce(F.col("__aarr_raw") < F.col("actual_dep_local"), F.lit(False)))
            .withColumn("scheduled_arr_local", times.roll_past(F.col("__sarr_raw"), F.col("scheduled_dep_local")))
            .withColumn("actual_arr_local", times.roll_past(F.col("__aarr_raw"), F.col("actual_dep_local")))
            .withColumn("FL_DATE", F.col("__day"))
            .drop("__day", "__sarr_raw", "__aarr_raw"))


def local_flight_times(records: DataFrame) -> DataFrame:
    """Naive local leg times of the operated records, one row per record.

    An actual time with a null clock equals the scheduled one; an arrival
    before its departure (compared in local clocks, zones ignored) gains a
    day, scheduled and actual pairs separately.  The tail is as reported.
    """
    df = with_local_times(operated_flights(records))
    return df.select(*LEG_ID_COLUMNS, "scheduled_dep_local", "scheduled_arr_local",
                     "actual_dep_local", "actual_arr_local")


def with_utc_times(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Convert the four local times to instants using broadcast lookups of zones and their offsets.

    All but the times near a clock change take their offset from the flight's date.
    """
    offsets = times.steady_offsets(df.sparkSession, list(STATE_ZONES))
    df = df.withColumn("__day", F.unix_date("FL_DATE"))
    # Each side is converted before the next join, which keeps the generated code short enough to be compiled.
    for side, airport in (("dep", "ORIGIN_AIRPORT_ID"), ("arr", "DEST_AIRPORT_ID")):
        names = [f"{kind}_{side}" for kind in ("scheduled", "actual")]
        df = df.join(zones.select(F.col("Code").alias(airport), F.col("tz").alias("__tz")), airport, "left").withColumns(
            {"__tz": F.coalesce("__tz", F.lit("UTC")), **{f"__{n}": times.wall_seconds(F.col(f"{n}_local")) for n in names}})
        df = df.join(F.broadcast(offsets.toDF("__tz", "__day", "__offset")), ["__tz", "__day"], "left").withColumns(
            {f"{n}_utc": times.wall_to_utc(F.col(f"__{n}"), F.col("__tz"), F.col("__day"), F.col("__offset"))
             for n in names}).drop("__tz", "__offset", *[f"__{n}" for n in names])
    return df.drop("__day")


class StepCounts:
    """Counts that the cleaning steps take of the rows passing through them.

    They are complete once the cleaned legs are written, and cost no scan of
    their own.  Tasks that are redone after the loss of an executor count twice;
    `complete` tells whether that happened.
    """

    def __init__(self):
        self.steps: list[Observation] = []

    def take(self, df: DataFrame, **counts: Column) -> DataFrame:
        self.steps.append(Observation())
        return df.observe(self.steps[-1], *[value.alias(name) for name, value in counts.items()])

    def complete(self, records: DataFrame) -> bool:
        """Whether each of `records` was counted just once; Parquet files know their number of rows."""
        return bool(self.steps) and self.steps[0].get["raw_rows"] == records.count()

    def funnel(self, lookup: DataFrame) -> DataFrame:
        """The table of `cleaning_funnel`."""
        counted = {name: value for step in self.steps for name, value in step.get.items()}
        used = {code for side in ("origins", "destinations") for code in counted.pop(side)}
        zones = airport_timezones(lookup)
        spark = lookup.sparkSession
        codes = spark.createDataFrame([(code,) for code in used], "Code long")
        excluded = codes.join(zones.where("is_us"), "Code", "left_anti").agg(F.count("*").alias("excluded_airports"))
        rows = spark.createDataFrame(list(counted.items()), "metric string, value long")
        return rows.unionByName(_long(_airport_counts(zones))).unionByName(_long(excluded))


def converted_legs(records: DataFrame, lookup: DataFrame, by_tail: bool = False,
                   counts: StepCounts | None = None) -> DataFrame:
    """Domestic, operated records with normalized tail, local and UTC times.

    No duplicate or overlap removal: one output row per qualifying record.
    Keeps every raw column plus the file-order columns when present.

    With `by_tail` the filtered records are hash-partitioned by tail before
    the time conversion.  The per-aircraft windows that follow need exactly
    that partitioning, so this moves their shuffle ahead of the row-level
    work instead of adding one: the conversion then runs spread over all
    shuffle partitions even when the input arrives in few, large splits.
    """
    zones = _us_codes(lookup)
    codes = zones.select("Code")
    rows = F.count(F.lit(1))
    if counts:
        records = counts.take(records, raw_rows=rows, origins=F.collect_set("ORIGIN_AIRPORT_ID"),
                              destinations=F.collect_set("DEST_AIRPORT_ID"))
    df = (records.join(codes.withColumnRenamed("Code", "ORIGIN_AIRPORT_ID"), "ORIGIN_AIRPORT_ID", "left_semi")
          .join(codes.withColumnRenamed("Code", "DEST_AIRPORT_ID"), "DEST_AIRPORT_ID", "left_semi"))
    if counts:
        df = counts.take(df, after_domestic=rows)
    df = df.where(operated_condition()).withColumn("TAIL_NUM", normalize_tail(F.col("TAIL_NUM")))
    if by_tail:
        df = df.repartition("TAIL_NUM")
    df = with_local_times(df)
    if counts:
        df = counts.take(df, after_operated=rows, scheduled_midnight_crossings=F.count_if("scheduled_crossing"),
                         actual_midnight_crossings=F.count_if("actual_crossing"))
    return with_utc_times(df, zones)


def with_delays(df: DataFrame) -> DataFrame:
    return (df.withColumn("dep_delay_minutes", times.minutes_between(F.col("scheduled_dep_utc"), F.col("actual_dep_utc")))
              .withColumn("arr_delay_minutes", times.minutes_between(F.col("scheduled_arr_utc"), F.col("actual_arr_utc"))))


def utc_flight_times(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """UTC instants of every domestic operated record (one row per record).

    The tail is as reported; deduplication normalizes it.
    """
    zones = _us_codes(lookup)
    codes = zones.select("Code")
    df = (records.where(operated_condition())
          .join(codes.withColumnRenamed("Code", "ORIGIN_AIRPORT_ID"), "ORIGIN_AIRPORT_ID", "left_semi")
          .join(codes.withColumnRenamed("Code", "DEST_AIRPORT_ID"), "DEST_AIRPORT_ID", "left_semi"))
    return with_utc_times(with_local_times(df), zones).select(*LEG_ID_COLUMNS, *UTC_COLUMNS)


def _tail_window() -> Window:
    return Window.partitionBy("TAIL_NUM").orderBy(
        F.col("scheduled_dep_utc").asc_nulls_last(), *[F.col(c).asc() for c in FILE_ORDER])


def mark_duplicates(legs: DataFrame) -> DataFrame:
    """Flag `__dup` on every row but the first in file order per (tail, departure).

    Rows sharing a tail are ordered by departure (nulls last) and file order,
    so a duplicate is a row whose predecessor has the same departure (two
    nulls count as equal).
    """
    w = _tail_window()
    prev_dep = F.lag("scheduled_dep_utc").over(w)
    first = F.row_number().over(w) == 1
    return legs.withColumn("__dup", ~first & prev_dep.eqNullSafe(F.col("scheduled_dep_utc")))


def mark_overlaps(deduped: DataFrame) -> DataFrame:
    """Flag `__overlap` on legs departing before the previous leg's arrival.

    One pass against the previous row in (departure, file order), whether or
    not that row is itself flagged.  A null comparison keeps the row.
    """
    prev_arr = F.lag("scheduled_arr_utc").over(_tail_window())
    return deduped.withColumn(
        "__overlap", F.coalesce(F.col("scheduled_dep_utc") < prev_arr, F.lit(False)))


def dedupe_legs(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per (tail, scheduled departure): the first one reported."""
    legs = converted_legs(records, lookup, by_tail=True)
    return mark_duplicates(legs).where(~F.col("__dup")).select(*DEDUPED_COLUMNS)


def remove_overlaps(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicated legs without those overlapping the previous leg."""
    legs = mark_overlaps(mark_duplicates(converted_legs(records, lookup, by_tail=True)).where(~F.col("__dup")))
    return legs.where(~F.col("__overlap")).select(*DEDUPED_COLUMNS)


def clean_flights(records: DataFrame, lookup: DataFrame, keep_order: bool = False,
                  counts: StepCounts | None = None) -> DataFrame:
    """Deduplicated, overlap-free domestic legs with UTC times and delays.

    `records` must carry the file-order columns (see `read_table`).  With
    `keep_order` they stay in the output for later incremental merges.  `counts`
    notes how many rows each step leaves.
    """
    legs = converted_legs(records, lookup, by_tail=True, counts=counts)
    legs = mark_overlaps(mark_duplicates(legs).where(~F.col("__dup")))
    if counts:
        legs = counts.take(legs, after_dedupe=F.count(F.lit(1)), after_overlap=F.count_if(~F.col("__overlap")))
    legs = with_delays(legs.where(~F.col("__overlap")))
    return legs.select(*CLEAN_COLUMNS, *(FILE_ORDER if keep_order else []))


def cleaning_summary(clean: DataFrame) -> DataFrame:
    """One-row profile of cleaned legs: size, dates, distinct counts, delays."""
    dep, arr = F.col("dep_delay_minutes"), F.col("arr_delay_minutes")
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("FL_DATE").alias("first_date"),
        F.max("FL_DATE").alias("last_date"),
        F.count_distinct("TAIL_NUM").alias("distinct_tails"),
        F.count_distinct("ORIGIN_AIRPORT_ID").alias("distinct_origins"),
        F.count_distinct("DEST_AIRPORT_ID").alias("distinct_destinations"),
        F.avg(dep).alias("mean_dep_delay"),
        F.median(dep).alias("median_dep_delay"),
        F.avg(arr).alias("mean_arr_delay"),
        F.median(arr).alias("median_arr_delay"),
        F.count_if(dep > 15).alias("dep_over_15"),
        F.count_if(dep > 60).alias("dep_over_60"),
        F.count_if(arr > 15).alias("arr_over_15"),
    )


def _airport_counts(zones: DataFrame) -> DataFrame:
    return zones.agg(F.count_if("is_us").alias("us_airports"), F.count(F.lit(1)).alias("lookup_airports"),
                     F.count_if(F.col("is_us") & F.col("tz").isNull()).alias("zoneless_us_airports"))


def _long(row: DataFrame) -> DataFrame:
    """One row of counts as (metric, value) rows."""
    return row.select(*[F.col(c).cast("long").alias(c) for c in row.columns]).unpivot([], row.columns, "metric", "value")


def cleaning_funnel(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows kept per cleaning step, midnight crossings and airport counts.

    One row per metric.  Record-level counts come from one flagged scan;
    the deduplication and overlap counts from the shared tail window.
    """
    zones = airport_timezones(lookup)
    us = zones.where("is_us").select("Code", "tz")
    o = us.select(F.col("Code").alias("ORIGIN_AIRPORT_ID"), F.lit(True).alias("__o_us"))
    d = us.select(F.col("Code").alias("DEST_AIRPORT_ID"), F.lit(True).alias("__d_us"))
    flagged = (records.join(o, "ORIGIN_AIRPORT_ID", "left").join(d, "DEST_AIRPORT_ID", "left")
               .withColumn("__dom", F.col("__o_us").isNotNull() & F.col("__d_us").isNotNull())
               .withColumn("__op", F.col("__dom") & operated_condition()))
    crossings = with_local_times(flagged.where("__op"))
    record_counts = flagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("__dom").alias("after_domestic"),
        F.count_if("__op").alias("after_operated"),
    )
    crossing_counts = crossings.agg(
        F.count_if("scheduled_crossing").alias("scheduled_midnight_crossings"),
        F.count_if("actual_crossing").alias("actual_midnight_crossings"),
    )
    marked = mark_overlaps(mark_duplicates(converted_legs(records, lookup, by_tail=True)).where(~F.col("__dup")))
    leg_counts = marked.agg(
        F.count(F.lit(1)).alias("after_dedupe"),
        F.count_if(~F.col("__overlap")).alias("after_overlap"),
    )
    used = (records.select(F.col("ORIGIN_AIRPORT_ID").alias("Code"))
            .union(records.select(F.col("DEST_AIRPORT_ID").alias("Code")))
            .where(F.col("Code").isNotNull()).distinct())
    excluded = used.join(us.select("Code"), "Code", "left_anti").agg(
        F.count(F.lit(1)).alias("excluded_airports"))
    parts = [record_counts, crossing_counts, leg_counts, _airport_counts(zones), excluded]
    return reduce(DataFrame.unionByName, map(_long, parts))


def busiest_airports(clean: DataFrame, top: int = 10) -> DataFrame:
    """Top `top` origins and destinations by cleaned legs, smaller id first on ties."""
    sides = (clean.select(F.lit("origin").alias("side"), F.col("ORIGIN_AIRPORT_ID").alias("airport_id"))
             .unionByName(clean.select(F.lit("destination").alias("side"),
                                       F.col("DEST_AIRPORT_ID").alias("airport_id"))))
    counts = sides.groupBy("side", "airport_id").agg(F.count(F.lit(1)).alias("legs"))
    w = Window.partitionBy("side").orderBy(F.col("legs").desc(), F.col("airport_id").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("side", F.col("rank").cast("int"), "airport_id", "legs"))


def approx_distinct_counts(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct counts of tails, airports and carrier flights.

    `rsd` is the target relative standard deviation of each sketch; 0.005
    keeps the error well inside 2%.
    """
    pair = F.when(F.col("OP_UNIQUE_CARRIER").isNotNull() & F.col("MKT_CARRIER_FL_NUM").isNotNull(),
                  F.struct("OP_UNIQUE_CARRIER", "MKT_CARRIER_FL_NUM"))
    wide = clean.agg(
        F.approx_count_distinct("TAIL_NUM", rsd).alias("tails"),
        F.approx_count_distinct("ORIGIN_AIRPORT_ID", rsd).alias("origins"),
        F.approx_count_distinct("DEST_AIRPORT_ID", rsd).alias("destinations"),
        F.approx_count_distinct(pair, rsd).alias("carrier_flights"),
    )
    return wide.unpivot([], ["tails", "origins", "destinations", "carrier_flights"],
                        "measure", "estimate")
