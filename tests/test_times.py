import datetime as dt

from pyspark.sql import functions as F

from flightops.functions import times


def _local(spark, day, clock):
    row = spark.createDataFrame([(day, clock)], "d string, c double").select(
        times.clock_to_local(F.to_date("d"), F.col("c")).alias("v")).first()
    return row["v"]


def test_clock_2400_is_next_midnight(spark):
    assert _local(spark, "2024-01-05", 2400.0) == dt.datetime(2024, 1, 6, 0, 0)
    assert _local(spark, "2024-01-05", 1435.0) == dt.datetime(2024, 1, 5, 14, 35)


def test_flight_date_text(spark):
    df = spark.createDataFrame([("1/5/2024 12:00:00 AM",), ("12/31/2024 12:00:00 AM",), ("junk",)], "t string")
    got = [r[0] for r in df.select(times.parse_flight_date(F.col("t"))).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 12, 31), None]


def _utc(spark, local, zone):
    df = spark.createDataFrame([(local, zone)], "l string, z string").select(
        F.unix_seconds(times.local_to_utc(F.to_timestamp_ntz("l"), F.col("z"))).alias("u"))
    return df.first()["u"]


def test_daylight_saving_gap_and_repeat_are_null(spark):
    ny = "America/New_York"
    assert _utc(spark, "2024-03-10 02:30:00", ny) is None
    assert _utc(spark, "2024-11-03 01:30:00", ny) is None
    seven = int(dt.datetime(2024, 11, 3, 7, 0, tzinfo=dt.timezone.utc).timestamp())
    assert _utc(spark, "2024-11-03 02:00:00", ny) == seven


def test_null_zone_means_utc(spark):
    noon = int(dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc).timestamp())
    assert _utc(spark, "2024-06-01 12:00:00", None) == noon


def test_result_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = _utc(spark, "2024-07-01 08:00:00", "America/Chicago")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == int(dt.datetime(2024, 7, 1, 13, 0, tzinfo=dt.timezone.utc).timestamp())


def test_offsets_of_days_give_the_instants_of_single_conversions(spark):
    zones = ["America/New_York", "America/Phoenix", "Pacific/Honolulu"]
    quarters = spark.range(24 * 4 * 366).select(
        F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id * 15)").alias("l"),
        F.explode(F.array(*[F.lit(z) for z in zones])).alias("tz"), (F.col("id") % 4).cast("int").alias("back"))
    # A flight's times lie up to a day or more after its date; some here lie outside the days that an offset holds for.
    days = quarters.withColumn("day", F.unix_date(F.to_date("l")) - F.col("back"))
    offsets = times.steady_offsets(spark, zones)
    both = days.join(F.broadcast(offsets), ["tz", "day"], "left").select(
        "offset", times.local_to_utc(F.col("l"), F.col("tz")).alias("single"),
        times.wall_to_utc(times.wall_seconds(F.col("l")), F.col("tz"), F.col("day"), F.col("offset")).alias("found"))
    assert both.where("not (single <=> found)").count() == 0
    missing = both.where("single is null").count()
    assert missing == 4 + 4 and both.where("offset is null").count() < 0.03 * both.count()
