from flightops.operators import cleaning
from flightops.plans import refresh
from flightops.session import scratch_path
from flightops.sources.tables import load_tables


def test_restart_skips_finished_stages(spark, tiny):
    out = scratch_path(spark, "refresh-test")
    first = {r["stage"]: (r["status"], r["rows"]) for r in
             refresh.refresh_operational_tables(spark, tiny, out, until="events").collect()}
    assert list(first) == refresh.STAGE_ORDER[:5] and all(s == "written" for s, _ in first.values())
    second = {r["stage"]: (r["status"], r["rows"]) for r in
              refresh.refresh_operational_tables(spark, tiny, out).collect()}
    assert [second[n][0] for n in refresh.STAGE_ORDER[:5]] == ["skipped"] * 5
    assert all(second[n][0] == "written" for n in refresh.STAGE_ORDER[5:])
    assert all(second[n][1] == first[n][1] for n in first)
    events = spark.read.parquet(f"{out}/events")
    telemetry = spark.read.parquet(f"{out}/telemetry")
    assert telemetry.count() == events.count()


def test_funnel_is_counted_while_cleaning(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        tables = load_tables(spark, f"{data_dir}/{folder}")
        counts = cleaning.StepCounts()
        assert not counts.complete(tables.flight_records)
        cleaning.clean_flights(tables.flight_records, tables.airport_lookup, counts=counts).write.parquet(
            scratch_path(spark, "counted"))
        assert counts.complete(tables.flight_records)
        expected = dict(map(tuple, cleaning.cleaning_funnel(tables.flight_records, tables.airport_lookup).collect()))
        assert dict(map(tuple, counts.funnel(tables.airport_lookup).collect())) == expected and expected["after_overlap"] > 0
