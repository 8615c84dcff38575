import math

from flightops.operators import features


def test_split_counts_and_determinism(spark):
    rows = [(f"EVT_{i:08d}", 1 if i % 3 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "event_id string, is_cascade int")
    first = {r["event_id"]: r["split"] for r in features.stratified_split(df).collect()}
    again = {r["event_id"]: r["split"] for r in features.stratified_split(df.repartition(5)).collect()}
    assert first == again
    for label in (0, 1):
        n = sum(1 for _, y in rows if y == label)
        test = sum(1 for e, y in rows if y == label and first[e] == "test")
        val = sum(1 for e, y in rows if y == label and first[e] == "validation")
        assert test == math.ceil(0.15 * n)
        assert val == math.ceil(0.176 * (n - test))


def test_split_follows_hash_order(spark):
    import hashlib
    rows = [(f"e{i}", 0) for i in range(40)]
    got = {r["event_id"]: r["split"] for r in
           features.stratified_split(spark.createDataFrame(rows, "event_id string, is_cascade int")).collect()}
    order = sorted((hashlib.md5(f"42:{e}".encode()).hexdigest(), e) for e, _ in rows)
    assert [got[e] for _, e in order[:6]] == ["test"] * 6
    assert [got[e] for _, e in order[6:12]] == ["validation"] * 6


def test_split_moves_no_rows(spark, capsys):
    rows = spark.range(500).selectExpr("concat('e', id) as event_id", "cast(id % 2 as int) as is_cascade", "id as other")
    features.stratified_split(rows).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_caps_clip_only_extreme_features(spark):
    from flightops.operators import model as mdl
    rows = [(f"e{i}", "train", 0, [float(i), 1e12 if i == 99 else float(i)]) for i in range(100)]
    df = spark.createDataFrame(rows, "event_id string, split string, is_cascade int, features array<double>")
    caps = features.fit_caps(df, mdl.train_stats(df).max_abs)
    assert list(caps) == [1]
    expected = 98 + 0.01 * (1e12 - 98)  # linear interpolation at position 0.99 * 99
    assert abs(caps[1] - expected) <= 1e-6 * expected
    row = features.apply_caps(df, caps).where("event_id = 'e99'").first()["features"]
    assert row == [99.0, caps[1]]


def test_quality_counts_every_feature_of_every_row(spark):
    vocab = features.Vocabulary({"carrier": ["AA", "BB"], "airport": ["1", "OTHER"], "event_type": ["ARRIVAL"]},
                                {1: "1"})
    assets = [c for c in features.ASSET_FEATURES if c != "NO_SEATS"]
    rows = [(None, 1.0), (5.0, float("inf")), (6.0, float("-inf")), (float("nan"), 2.0)]
    df = spark.createDataFrame(rows, "NO_SEATS double, total_flights double").selectExpr(
        "'e' as event_id", "'train' as split", "1 as is_cascade", "'BB' as carrier", "'ARRIVAL' as event_type",
        "cast(null as bigint) as location", "timestamp'2024-01-01 00:00:00' as timestamp", "NO_SEATS", "total_flights",
        *[f"1.0D as {c}" for c in assets if c != "total_flights"], "3 as weather_severity_index",
        *[f"true as {c}" for c in features.CAUSE_FLAGS])
    got = {r["feature"]: r for r in features.feature_quality(df, vocab).collect()}
    assert list(sorted(got)) == sorted(vocab.feature_names())
    assert (got["NO_SEATS"]["missing_count"], got["NO_SEATS"]["missing_pct"]) == (2, 50.0)
    assert (got["total_flights"]["infinite_count"], got["total_flights"]["infinite_pct"]) == (2, 50.0)
    assert all(r["missing_count"] + r["infinite_count"] == 0 for f, r in got.items()
               if f not in ("NO_SEATS", "total_flights"))


def test_weather_comes_from_the_nearest_midnight_within_an_hour(spark):
    weather = spark.sql("""select * from values
        (7L, timestamp'2024-01-02 00:00:00', 4, 'a'), (7L, timestamp'2024-01-03 00:00:00', 9, null)
        as t(location, timestamp, weather_severity_index, data_source)""")
    times = ["2024-01-01 22:59:59", "2024-01-01 23:00:00", "2024-01-02 01:00:00", "2024-01-02 01:00:00.5",
             "2024-01-02 23:30:00", None]
    events = spark.createDataFrame([(t, "DEPARTURE", 7, 8) for t in times] + [(times[1], "ARRIVAL", 7, 8)],
                                   "event_id string, event_type string, origin long, destination long")
    events = events.withColumn("timestamp", events["event_id"].cast("timestamp"))
    got = [(r["event_id"], r["location"], r["weather_severity_index"])
           for r in features.asof_weather(events, weather).collect()]
    expected = [(t, 7, s) for t, s in zip(times, [None, 4, 4, None, None, None])] + [(times[1], 8, None)]
    assert sorted(got, key=str) == sorted(expected, key=str)
