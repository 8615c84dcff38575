import datetime as dt

import pytest

from flightops.operators import weather
from flightops.plans import jobs
from flightops.session import scratch_path


def _flights(spark, delays, codes=None):
    codes = codes or [None] * len(delays)
    rows = [(dt.date(2024, 1, 5), 7, d, c, 0.0) for d, c in zip(delays, codes)]
    return spark.createDataFrame(rows, "FL_DATE date, ORIGIN_AIRPORT_ID long, WEATHER_DELAY double, "
                                       "CANCELLATION_CODE string, DIVERTED double")


def test_severity_worked_cases(spark):
    delays = [120.0, 30.0] + [None] * 8
    row = weather.airport_day_weather(_flights(spark, delays)).first()
    assert row["weather_severity_index"] == 3
    assert row["avg_weather_delay_min"] == 15.0 and row["pct_flights_delayed"] == 20.0
    row = weather.airport_day_weather(_flights(spark, delays, [None] * 9 + ["B"])).first()
    assert row["weather_severity_index"] == 5 and row["weather_cancellations"] == 1


def test_missing_required_column_fails(spark):
    df = _flights(spark, [1.0]).drop("WEATHER_DELAY")
    try:
        weather.airport_day_weather(df)
    except ValueError as exc:
        assert "WEATHER_DELAY" in str(exc)
    else:
        raise AssertionError("expected a failure")


def test_summary_quartiles(spark):
    rows = [(dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc), d, s) for d, s in [(1, 0), (2, 1), (3, 2), (4, 10)]]
    df = spark.createDataFrame(rows, "timestamp timestamp, location long, weather_severity_index int")
    r = weather.weather_summary(df).first()
    assert r["severity_p25"] == 0.75 and r["severity_p50"] == 1.5 and r["severity_p75"] == 4.0
    assert r["rows"] == 4 and r["airports"] == 4


def test_weather_jobs_need_the_weather_delay_column(spark, tiny):
    folder = scratch_path(spark, "no-weather")
    for name in ("flight_records", "airport_lookup", "airport_mapping", "aircraft_registry", "aircraft_types"):
        spark.read.parquet(f"{tiny}/{name}.parquet").drop("WEATHER_DELAY").write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.build_weather, jobs.raw_airport_day_weather):
        with pytest.raises(ValueError, match="WEATHER_DELAY"):
            job(spark, folder)


def test_summary_dates_do_not_follow_the_session_zone(spark):
    table = spark.sql("SELECT timestamp_seconds(1704067200) AS timestamp, 1L AS location,"
                      " 3 AS weather_severity_index")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert weather.weather_summary(table).first()["first_date"] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
