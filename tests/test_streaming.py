"""Streams over the smallest table set must equal their batch forms."""

from pyspark.sql import functions as F

from flightops.operators import cleaning, propagation, state, weather
from flightops.plans import jobs
from flightops.plans.stages import Stages
from flightops.session import scratch_path
from flightops.sources.tables import load_tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trigger_stream_equals_batch(spark, tiny):
    streamed = jobs.stream_triggers(spark, tiny)
    batch = propagation.delay_triggers(Stages.from_folder(spark, tiny).telemetry)
    assert streamed.count() > 0 and _same(streamed, batch)


def test_asset_state_stream_equals_final_state(spark, tiny):
    streamed = jobs.stream_asset_state(spark, tiny)
    s = Stages.from_folder(spark, tiny)
    final = state.final_asset_state(s.assets, s.telemetry)
    with_events = final.join(s.telemetry.select("asset_id").distinct(), "asset_id", "left_semi")
    assert _same(streamed.select(*state.STATE_COLUMNS), with_events.select(*state.STATE_COLUMNS))


def test_weather_stream_equals_batch(spark, tiny):
    streamed = jobs.stream_airport_day_weather(spark, tiny)
    batch = weather.raw_airport_day_weather(load_tables(spark, tiny).flight_records)
    assert _same(streamed, batch.select(*streamed.columns))


def test_ingest_stream_equals_converted_rows(spark, tiny):
    streamed = jobs.stream_flight_ingest(spark, tiny)
    t = load_tables(spark, tiny)
    batch = cleaning.with_delays(cleaning.converted_legs(t.flight_records, t.airport_lookup)) \
        .select(*cleaning.CLEAN_COLUMNS)
    assert _same(streamed, batch)
    assert streamed.where(F.col("TAIL_NUM") != F.upper(F.trim("TAIL_NUM"))).count() == 0


def test_weather_stream_reads_a_folder_of_part_files_by_uri(spark, tiny):
    folder = scratch_path(spark, "parts")
    spark.read.parquet(f"{tiny}/flight_records.parquet").repartition(3).write.parquet(
        f"{folder}/flight_records.parquet")
    uri = folder if folder.startswith("file:") else f"file://{folder}"
    streamed = jobs.stream_airport_day_weather(spark, uri)
    batch = weather.raw_airport_day_weather(load_tables(spark, tiny).flight_records)
    assert streamed.count() > 0 and _same(streamed, batch.select(*streamed.columns))
