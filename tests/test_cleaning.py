import datetime as dt
import re

from pyspark.sql import functions as F

from flightops.operators import cleaning
from flightops.plans.jobs import clean_flights
from flightops.session import METHOD_LIMIT
from tests.helpers import leg, lookup, records

NY_AIRPORTS = [(1, "New York, NY: A"), (2, "Boston, MA: B"), (3, "Chicago, IL: C"), (4, "San Juan, PR: D")]


def test_overlap_removal_is_one_pass(spark):
    rows = [leg("1/5/2024 12:00:00 AM", "n1", 800.0, 1200.0), leg("1/5/2024 12:00:00 AM", "N1", 900.0, 1000.0),
            leg("1/5/2024 12:00:00 AM", " N1 ", 1030.0, 1130.0)]
    out = cleaning.clean_flights(records(spark, rows), lookup(spark, NY_AIRPORTS)).orderBy("scheduled_dep_utc")
    deps = [r["scheduled_dep_utc"].hour for r in out.collect()]
    # 09:00 leaves before 12:00 and goes; 10:30 is compared with that dropped leg and stays.
    assert [h - 5 for h in deps] == [8, 10]


def test_dedupe_keeps_first_reported(spark):
    rows = [leg("1/5/2024 12:00:00 AM", "N1", 800.0, 900.0, DEP_TIME=805.0),
            leg("1/5/2024 12:00:00 AM", "N1", 800.0, 900.0, DEP_TIME=830.0),
            leg("3/10/2024 12:00:00 AM", "N1", 230.0, 500.0),   # departure in the DST gap -> null
            leg("3/10/2024 12:00:00 AM", "N1", 245.0, 520.0)]   # also null: equal key, dropped
    out = cleaning.clean_flights(records(spark, rows), lookup(spark, NY_AIRPORTS)).collect()
    assert len(out) == 2
    first = [r for r in out if r["scheduled_dep_utc"] is not None][0]
    assert first["dep_delay_minutes"] == 5.0
    nulls = [r for r in out if r["scheduled_dep_utc"] is None]
    assert len(nulls) == 1 and nulls[0]["scheduled_arr_utc"].hour == 9


def test_filters_and_midnight(spark):
    rows = [leg("1/5/2024 12:00:00 AM", "N1", 2330.0, 130.0),
            leg("1/5/2024 12:00:00 AM", "N2", 1000.0, 955.0, DEST_AIRPORT_ID=3),   # zones ignored: next day
            leg("1/5/2024 12:00:00 AM", "N3", 1000.0, 1100.0, CANCELLED=1.0),
            leg("1/5/2024 12:00:00 AM", "N4", 1000.0, 1100.0, DEST_AIRPORT_ID=4),  # PR is not a state
            leg("1/5/2024 12:00:00 AM", "  ", 1000.0, 1100.0),
            leg("1/5/2024 12:00:00 AM", "N5", 2350.0, 300.0, DEP_TIME=20.0, ARR_TIME=None, DIVERTED=1.0)]
    local = {r["TAIL_NUM"]: r for r in cleaning.local_flight_times(records(spark, rows)).collect()}
    assert set(local) == {"N1", "N2", "N4", "N5"}
    assert local["N1"]["scheduled_arr_local"] == dt.datetime(2024, 1, 6, 1, 30)
    assert local["N2"]["scheduled_arr_local"] == dt.datetime(2024, 1, 6, 9, 55)
    # a departure slipping past midnight is not moved; a null actual arrival takes the scheduled one
    assert local["N5"]["actual_dep_local"] == dt.datetime(2024, 1, 5, 0, 20)
    assert local["N5"]["actual_arr_local"] == dt.datetime(2024, 1, 5, 3, 0)
    clean = {r["TAIL_NUM"]: r for r in cleaning.clean_flights(records(spark, rows), lookup(spark, NY_AIRPORTS)).collect()}
    assert set(clean) == {"N1", "N2", "N5"}
    assert clean["N5"]["dep_delay_minutes"] == -1410.0


def test_funnel_counts(spark):
    rows = [leg("1/5/2024 12:00:00 AM", "N1", 800.0, 900.0), leg("1/5/2024 12:00:00 AM", "N1", 800.0, 900.0),
            leg("1/5/2024 12:00:00 AM", "N2", 1000.0, 1100.0, DEST_AIRPORT_ID=4),
            leg("1/5/2024 12:00:00 AM", "N3", 1000.0, 1100.0, CANCELLED=1.0)]
    got = {r["metric"]: r["value"] for r in
           cleaning.cleaning_funnel(records(spark, rows), lookup(spark, NY_AIRPORTS)).collect()}
    assert got["raw_rows"] == 4 and got["after_domestic"] == 3 and got["after_operated"] == 2
    assert got["after_dedupe"] == 1 and got["after_overlap"] == 1
    assert got["us_airports"] == 3 and got["lookup_airports"] == 4 and got["excluded_airports"] == 1


def test_generated_code_is_short_enough_to_be_compiled(spark, tiny, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans have no code before they run
    try:
        clean_flights(spark, tiny).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= METHOD_LIMIT
