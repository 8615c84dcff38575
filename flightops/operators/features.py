"""Labelled training rows and the numeric feature matrix of the classifier.

Rows are telemetry events matched, by carrier and flight number within five
minutes, to a cascade label; weather comes from the nearest airport-day row
within one hour.  Vocabularies (top airports, one-hot levels) and caps are
fitted on the train split only.  They are small by construction (a capped
number of airports, a handful of carriers and event types), which is why
they may be collected to the driver to build the column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightops.functions.calendar import calendar_columns
from flightops.functions.durations import seconds_to_hours
from flightops.operators.joins import asof_join
from flightops.operators.propagation import event_location
from flightops.operators.quantiles import exact_quantile

LABEL_TOLERANCE_SECONDS = 5 * 60
WEATHER_TOLERANCE_SECONDS = 60 * 60
DAY_SECONDS = 24 * 60 * 60
SPLIT_SEED = 42
TEST_SHARE = 0.15
VALIDATION_SHARE = 0.176
TOP_LOCATIONS = 200
CAP_TRIGGER = 1e10
CAP_QUANTILE = 0.99

CALENDAR_FEATURES = ["hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos",
                     "month_sin", "month_cos", "is_weekend"]
ASSET_FEATURES = ["avg_flights_per_day", "avg_hours_per_day", "total_flights", "NO_SEATS",
                  "total_flight_time"]
CAUSE_FLAGS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
BASE_FEATURES = CALENDAR_FEATURES + ASSET_FEATURES + ["weather_severity_index"] + CAUSE_FLAGS
ONE_HOT_VARIABLES = [("carrier", "carrier"), ("airport", "bucket"), ("event_type", "event_type")]

TRAINING_COLUMNS = [
    "event_id", "asset_id", "event_type", "carrier", "location", "timestamp", *CAUSE_FLAGS,
    "total_flights", "total_flight_time", "avg_flights_per_day", "avg_hours_per_day", "NO_SEATS",
    "weather_severity_index", "is_cascade",
]


def asof_labels(telemetry: DataFrame, labels: DataFrame,
                tolerance_seconds: int = LABEL_TOLERANCE_SECONDS) -> DataFrame:
    """Nearest cascade label of the same carrier and flight number, matched only."""
    joined = asof_join(
        telemetry.select("event_id", "carrier", "flight_number", "timestamp"),
        labels, left_time="timestamp", right_time="trigger_timestamp",
        by=[("carrier", "trigger_carrier"), ("flight_number", "trigger_flight_number")],
        tolerance_seconds=tolerance_seconds, right_tie="trigger_event_num",
        right_cols=["trigger_event_num", "is_cascade"], matched=True)
    return joined.select("event_id", "trigger_event_num", "is_cascade")


def asof_weather(telemetry: DataFrame, weather: DataFrame,
                 tolerance_seconds: int = WEATHER_TOLERANCE_SECONDS) -> DataFrame:
    """Nearest airport-day weather row at the event's location within the tolerance."""
    left = telemetry.select("event_id", event_location().alias("location"), "timestamp")
    return with_weather(left, weather, tolerance_seconds).select(
        "event_id", "location", "weather_timestamp", "weather_severity_index")


def with_weather(events: DataFrame, weather: DataFrame,
                 tolerance_seconds: int = WEATHER_TOLERANCE_SECONDS) -> DataFrame:
    """Add weather_timestamp and weather_severity_index of the nearest midnight at `location`.

    Weather has one row per airport and UTC midnight, so the nearest row is
    found by equality; beyond the tolerance (at most 12 hours), both are null.
    A year of all US airports is some 130,000 such rows, so they are broadcast.
    """
    second = F.unix_micros(F.col("timestamp").cast("timestamp")) / 1e6
    midnight = (F.floor(second / DAY_SECONDS + 0.5) * DAY_SECONDS).cast("long")
    near = F.abs(second - F.col("__midnight")) <= tolerance_seconds
    days = weather.where(F.col("data_source").isNotNull()).select(
        "location", F.unix_seconds("timestamp").alias("__midnight"), F.col("timestamp").alias("__stamp"),
        F.col("weather_severity_index").alias("__severity"))
    joined = events.withColumn("__midnight", midnight).join(F.broadcast(days), ["location", "__midnight"], "left")
    return joined.select(*[F.col(c) for c in events.columns],
                         F.when(near, F.col("__stamp")).alias("weather_timestamp"),
                         F.when(near, F.col("__severity")).alias("weather_severity_index"))


def training_set(telemetry: DataFrame, labels: DataFrame, assets: DataFrame,
                 weather: DataFrame) -> DataFrame:
    """Labelled events with asset utilization and airport-day severity.

    Airport descriptions are not features, so the airport mapping table
    (unique per airport) does not take part.
    """
    ev = telemetry.select("event_id", "asset_id", "event_type", "carrier", "flight_number",
                          event_location().alias("location"), "timestamp", *CAUSE_FLAGS)
    labelled = asof_join(
        ev, labels, left_time="timestamp", right_time="trigger_timestamp",
        by=[("carrier", "trigger_carrier"), ("flight_number", "trigger_flight_number")],
        tolerance_seconds=LABEL_TOLERANCE_SECONDS, right_tie="trigger_event_num",
        right_cols=["is_cascade"], prefix="label_", matched=True).where("label_is_cascade is not null")
    return describe_events(labelled, assets, weather).withColumn(
        "is_cascade", F.col("label_is_cascade").cast("int")).select(*TRAINING_COLUMNS)


def describe_events(events: DataFrame, assets: DataFrame, weather: DataFrame) -> DataFrame:
    """Located events with their aircraft's utilization and airport-day severity (0 when unknown)."""
    described = with_weather(events, weather)
    util = assets.select(F.col("TAIL_NUM").alias("asset_id"), "total_flights",
                         "total_flight_time", "avg_flights_per_day", "avg_hours_per_day", "NO_SEATS")
    severity = F.coalesce(F.col("weather_severity_index"), F.lit(0)).cast("int")
    return described.join(F.broadcast(util), "asset_id", "left").withColumn("weather_severity_index", severity)


def calendar_features(telemetry: DataFrame) -> DataFrame:
    """Hour, weekday, month, weekend flag and cyclical encodings per event."""
    cols = calendar_columns(F.col("timestamp"))
    return telemetry.select("event_id", *[c.alias(n) for n, c in cols.items()])


def duration_hours(durations: DataFrame) -> DataFrame:
    """Scheduled leg durations in hours."""
    return durations.select("event_id",
                            seconds_to_hours(F.col("scheduled_duration")).alias("scheduled_duration_hours"))


def split_key(seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of `'<seed>:' + event_id`."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("event_id")))


SPLIT_BUCKET_CHARS = 3


def stratified_split(rows: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
                     validation_share: float = VALIDATION_SHARE) -> DataFrame:
    """Assign `split` (train / validation / test) per label class.

    Within each class of n rows ordered by the seeded hash, the first
    ceil(test_share * n) are test and the next ceil(validation_share * m) of
    the remaining m are validation.  Only the last test and the last validation
    row of each class are looked up: counts of 4096 hash buckets (the first three
    hex digits) tell which buckets hold them, and only those are sorted.  The
    rows themselves then need no shuffle.
    """
    keyed = rows.where("event_id is not null").select(
        "is_cascade", "event_id", split_key(seed).alias("hash")).withColumn("bucket", F.substring("hash", 1, SPLIT_BUCKET_CHARS))
    counts = keyed.groupBy("is_cascade", "bucket").agg(F.count("*").alias("size"))
    whole = Window.partitionBy("is_cascade")
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    n_test = F.ceil(F.lit(float(test_share)) * F.col("n"))
    offsets = counts.withColumns({"before": F.coalesce(F.sum("size").over(before), F.lit(0)), "n": F.sum("size").over(whole)})
    offsets = offsets.withColumn("test", n_test).withColumn(
        "validation", F.col("test") + F.ceil(F.lit(float(validation_share)) * (F.col("n") - F.col("test"))))
    ends = offsets.select(
        F.col("is_cascade").alias("class"), F.col("bucket").alias("held"), "before",
        F.explode(F.array(*[F.struct(F.lit(name).alias("split"), F.col(name).alias("last")) for name in ("test", "validation")])).alias("end"),
        "size").where("end.last > before and end.last <= before + size")
    within = Window.partitionBy("class", "end.split").orderBy("hash", "event_id")
    last = keyed.join(F.broadcast(ends), F.col("is_cascade").eqNullSafe(F.col("class")) & (F.col("bucket") == F.col("held"))).withColumn(
        "place", F.col("before") + F.row_number().over(within)).where("place = end.last").select(
        "class", "end.split", "hash", "event_id").orderBy("split").collect()

    found, key = F.lit("train"), split_key(seed)
    for row in reversed(last):  # "test" is looked at before "validation"
        upto = (key < row["hash"]) | ((key == row["hash"]) & (F.col("event_id") <= row["event_id"]))
        found = F.when(F.col("is_cascade").eqNullSafe(F.lit(row["class"])) & upto, row["split"]).otherwise(found)
    return rows.where("event_id is not null").withColumn("split", found)


def class_balance(split_rows: DataFrame) -> DataFrame:
    """Rows and cascade share overall ('all') and per split."""
    per = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(F.col("is_cascade") == 1).alias("cascades"))
    total = split_rows.agg(F.lit("all").alias("split"), F.count(F.lit(1)).alias("rows"),
                           F.count_if(F.col("is_cascade") == 1).alias("cascades"))
    names = split_rows.sparkSession.createDataFrame(
        [("all",), ("train",), ("validation",), ("test",)], "split string")
    both = names.join(F.broadcast(total.unionByName(per)), "split", "left").select(
        "split", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("cascades"), F.lit(0)).alias("cascades"))
    return both.withColumn("cascade_pct", F.try_divide(F.col("cascades") * 100.0, F.col("rows")))


def bucket_locations(split_rows: DataFrame, top: int = TOP_LOCATIONS) -> DataFrame:
    """The `top` most frequent train locations keep their id; others are OTHER.

    One row per distinct location over all splits.  The ranking runs over
    per-location counts, one row per airport.
    """
    counts = split_rows.groupBy("location").agg(F.count_if(F.col("split") == "train").alias("rows_in_train"))
    w = Window.orderBy(F.col("location").isNull().asc(), F.col("rows_in_train").desc(), F.col("location").asc())
    ranked = counts.withColumn(
        "__rank", F.when((F.col("rows_in_train") > 0) & F.col("location").isNotNull(), F.row_number().over(w)))
    keep = F.coalesce(F.col("__rank") <= top, F.lit(False))
    return ranked.select("location", "rows_in_train",
                         F.when(keep, F.col("location").cast("string")).otherwise("OTHER").alias("bucket"))


def _level_sort_key(variable: str, level: str):
    if variable == "airport":
        return (1, 0) if level == "OTHER" else (0, int(level))
    return (0, level)


@dataclass
class Vocabulary:
    """One-hot levels per variable, in sorted order, fitted on train rows."""

    levels: dict[str, list[str]]
    buckets: dict[int, str]

    def kept(self, variable: str) -> list[str]:
        return self.levels.get(variable, [])[1:]

    def feature_names(self) -> list[str]:
        names = list(BASE_FEATURES)
        for variable, _ in ONE_HOT_VARIABLES:
            names += [f"{variable}_{lv}" for lv in self.kept(variable)]
        return names


def fit_vocabulary(split_rows: DataFrame, top: int = TOP_LOCATIONS) -> Vocabulary:
    """Collect the train split's levels; bounded by the location cap.

    Carriers are two-character codes and event types two values, so the
    collected lists stay small whatever the row count.
    """
    buckets = bucket_locations(split_rows, top).where(F.col("bucket") != "OTHER").collect()
    bucket_map = {int(r["location"]): r["bucket"] for r in buckets}
    train = split_rows.where(F.col("split") == "train")
    carriers = [r[0] for r in train.select("carrier").where(F.col("carrier").isNotNull()).distinct().collect()]
    types = [r[0] for r in train.select("event_type").where(F.col("event_type").isNotNull()).distinct().collect()]
    has_other = train.where(~F.col("location").isin(list(bucket_map)) | F.col("location").isNull()).limit(1).count() > 0
    airports = list(bucket_map.values()) + (["OTHER"] if has_other else [])
    levels = {
        "carrier": sorted(carriers, key=lambda v: _level_sort_key("carrier", v)),
        "airport": sorted(airports, key=lambda v: _level_sort_key("airport", v)),
        "event_type": sorted(types, key=lambda v: _level_sort_key("event_type", v)),
    }
    return Vocabulary(levels=levels, buckets=bucket_map)


def one_hot_levels(vocab: Vocabulary, spark) -> DataFrame:
    """(variable, level, feature_name, kept, position) rows of a vocabulary."""
    rows = []
    for variable, _ in ONE_HOT_VARIABLES:
        for i, level in enumerate(vocab.levels[variable]):
            rows.append((variable, level, f"{variable}_{level}", i > 0, i - 1 if i > 0 else None))
    return spark.createDataFrame(
        rows, "variable string, level string, feature_name string, kept boolean, position int")


def _bucket_column(vocab: Vocabulary) -> Column:
    if not vocab.buckets:
        return F.lit("OTHER")
    mapping = F.create_map(*[x for k, v in sorted(vocab.buckets.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(mapping, F.col("location")), F.lit("OTHER"))


def _one_hot(value: Column, kept: list[str], off: list[float], on: list[float]) -> Column:
    """One number per kept level: that of `on` at the level of `value`, those of `off` elsewhere.

    The array is cut from constants, which costs the same however many levels there are.
    """
    if not kept:
        return F.array().cast("array<double>")
    place = F.element_at(F.create_map(*[x for i, lv in enumerate(kept) for x in (F.lit(lv), F.lit(i))]), value)
    rest = F.lit(off)
    hot = F.concat(F.slice(rest, F.lit(1), place), F.array(F.get(F.lit(on), place)),
                   F.slice(rest, place + 2, F.lit(len(kept))))
    return F.when(place.isNull(), rest).otherwise(hot)


def raw_feature_columns(split_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Base features before sanitizing, as named double columns; `keep` names columns that stay beside them."""
    cal = calendar_columns(F.col("timestamp"))
    cols = [cal[n].cast("double").alias(n) for n in CALENDAR_FEATURES]
    cols += [F.col(n).cast("double").alias(n) for n in ASSET_FEATURES]
    cols += [F.col("weather_severity_index").cast("double").alias("weather_severity_index")]
    cols += [F.col(n).cast("double").alias(n) for n in CAUSE_FLAGS]
    return split_rows.select("event_id", "split", "is_cascade", "carrier", "event_type", "location", *cols,
                             *[F.col(c).alias(f"kept_{c}") for c in keep])


def sanitize(col: Column) -> Column:
    """Null, NaN and infinities become 0 (NaN counts as larger than infinity)."""
    return F.when(F.abs(col) < float("inf"), col).otherwise(0.0)


def feature_values(raw: DataFrame, vocab: Vocabulary, clean: Callable[[Column], Column],
                   caps: dict[int, float] | None = None, mean: list[float] | None = None,
                   scale: list[float] | None = None) -> Column:
    """All features of a row of `raw_feature_columns`, base ones passed through `clean`.

    Values above their cap are cut; with `mean` and `scale` all are standardized.
    """
    size = len(vocab.feature_names())
    mean, scale = mean or [0.0] * size, scale or [1.0] * size

    def base(i: int, name: str) -> Column:
        value = clean(raw[name])
        if caps and i in caps:
            value = F.least(value, F.lit(caps[i]))
        return value if (mean[i], scale[i]) == (0.0, 1.0) else (value - mean[i]) / scale[i]

    parts, at = [F.array(*[base(i, name) for i, name in enumerate(BASE_FEATURES)])], len(BASE_FEATURES)
    for variable, value in (("carrier", F.col("carrier")), ("airport", _bucket_column(vocab)), ("event_type", F.col("event_type"))):
        kept = vocab.kept(variable)
        own = list(zip(mean[at:at + len(kept)], scale[at:at + len(kept)]))
        parts.append(_one_hot(value, kept, [(0.0 - m) / s for m, s in own], [(1.0 - m) / s for m, s in own]))
        at += len(kept)
    return F.concat(*parts)


def feature_quality(split_rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Infinite and missing counts per named feature, before sanitizing.

    Every feature of every row is looked at; only the faulty values are
    counted by position, so sound rows add nothing to the shuffle.
    """
    raw = raw_feature_columns(split_rows)
    flagged = F.transform(feature_values(raw, vocab, lambda value: value), lambda x, i: F.struct(
        i.alias("position"), (F.abs(x) == float("inf")).alias("infinite"), (x.isNull() | F.isnan(x)).alias("missing")))
    faults = raw.select(F.inline(F.filter(flagged, lambda f: f["infinite"] | f["missing"]))).groupBy("position").agg(
        F.count_if("infinite").alias("infinite_count"), F.count_if("missing").alias("missing_count"))
    names = split_rows.sparkSession.createDataFrame(
        list(enumerate(vocab.feature_names())), "position int, feature string")
    counted = names.join(faults, "position", "left").na.fill(0, ["infinite_count", "missing_count"])
    rows = split_rows.agg(F.count("*").alias("rows"))
    return counted.join(F.broadcast(rows), F.lit(True)).select(
        "feature", "infinite_count", "missing_count",
        F.try_divide(F.col("infinite_count") * 100.0, F.col("rows")).alias("infinite_pct"),
        F.try_divide(F.col("missing_count") * 100.0, F.col("rows")).alias("missing_pct"))


def uncapped_features(split_rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(event_id, split, is_cascade, features) with sanitized values, uncapped."""
    raw = raw_feature_columns(split_rows)
    return raw.select("event_id", "split", "is_cascade", feature_values(raw, vocab, sanitize).alias("features"))


def scaled_features(split_rows: DataFrame, vocab: Vocabulary, caps: dict[int, float], mean: list[float],
                    scale: list[float], keep: tuple[str, ...] = ()) -> DataFrame:
    """(event_id, split, is_cascade, *keep, features) with sanitized, capped and standardized values."""
    raw = raw_feature_columns(split_rows, keep)
    return raw.select("event_id", "split", "is_cascade", *[F.col(f"kept_{c}").alias(c) for c in keep],
                      feature_values(raw, vocab, sanitize, caps, mean, scale).alias("features"))


def sparse_features(split_rows: DataFrame, vocab: Vocabulary, caps: dict[int, float] | None = None,
                    scale: list[float] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """(event_id, split, is_cascade, *keep, features) as vectors of sanitized, capped values in units of `scale`.

    They are not centred, so a row's vector holds little more than its base
    features and one number for each one-hot variable.  Each level's vector is
    made once and joined to the rows.
    """
    scale = scale or [1.0] * len(vocab.feature_names())
    rows = raw_feature_columns(split_rows, keep)
    rows = rows.withColumns({name: (F.least(sanitize(F.col(name)), F.lit((caps or {}).get(i))) / scale[i])
                             for i, name in enumerate(BASE_FEATURES)}).withColumn("airport", _bucket_column(vocab))
    parts, at = list(BASE_FEATURES), len(BASE_FEATURES)
    for variable, _ in ONE_HOT_VARIABLES:
        kept = vocab.kept(variable)
        if not kept:
            continue
        part, size = f"{variable}_levels", len(kept)
        levels = split_rows.sparkSession.createDataFrame(
            [(level, Vectors.sparse(size, [i], [1.0 / scale[at + i]])) for i, level in enumerate(kept)],
            StructType([StructField(variable, StringType()), StructField(part, VectorUDT())]))
        rows = rows.join(F.broadcast(levels), variable, "left").withColumn(
            part, F.coalesce(part, array_to_vector(F.lit([0.0] * size))))
        rows = VectorSizeHint(inputCol=part, size=size, handleInvalid="optimistic").transform(rows)
        parts.append(part)
        at += size
    rows = VectorAssembler(inputCols=parts, outputCol="features").transform(rows)
    return rows.select("event_id", "split", "is_cascade", *[F.col(f"kept_{c}").alias(c) for c in keep], "features")


def fit_caps(features: DataFrame, max_abs: list[float]) -> dict[int, float]:
    """Training 99th percentiles of features whose max |value| exceeds 1e10.

    `max_abs` comes from the train statistics pass; the exact percentile
    runs only for the (normally absent) offending features.
    """
    train = features.where(F.col("split") == "train")
    return {i: exact_quantile(train.select(F.get("features", F.lit(i)).alias("value")), "value", CAP_QUANTILE)
            for i, most in enumerate(max_abs) if most is not None and most > CAP_TRIGGER}


def apply_caps(features: DataFrame, caps: dict[int, float]) -> DataFrame:
    if not caps:
        return features
    capped = F.transform(F.col("features"), lambda x, i: _cap_expr(x, i, caps))
    return features.withColumn("features", capped)


def _cap_expr(x: Column, i: Column, caps: dict[int, float]) -> Column:
    expr = x
    for pos, limit in caps.items():
        expr = F.when(i == pos, F.least(x, F.lit(limit))).otherwise(expr)
    return expr
