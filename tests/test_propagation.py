import datetime as dt
import random

from flightops.operators import propagation, state
from tests.helpers import telemetry

WORKED = [
    ("EVT_00000001", "N1", "DEPARTURE", "2024-01-05 08:00", "2024-01-05 09:00", 11),
    ("EVT_00000002", "N1", "ARRIVAL", "2024-01-05 10:00", "2024-01-05 11:00", 11),
    ("EVT_00000003", "N1", "DEPARTURE", "2024-01-05 10:50", "2024-01-05 11:45", 12),
    ("EVT_00000004", "N1", "ARRIVAL", "2024-01-05 12:00", "2024-01-05 12:55", 12),
    ("EVT_00000005", "N1", "DEPARTURE", "2024-01-05 13:00", "2024-01-05 13:40", 13),
    ("EVT_00000006", "N1", "ARRIVAL", "2024-01-05 14:00", "2024-01-05 14:40", 13),
]


def test_worked_example(spark):
    tel = telemetry(spark, WORKED)
    got = {r["trigger_event_num"]: r for r in propagation.predict_delay_impact(tel).collect()}
    assert sorted(got) == [f"EVT_0000000{i}" for i in range(1, 6)]
    e1 = got["EVT_00000001"]
    assert (e1["trigger_delay"], e1["total_delay"], e1["affected_event_count"]) == (60.0, 95.0, 5)
    assert e1["impacted_events"] == ["EVT_00000003", "EVT_00000005"]
    assert e1["event_delays"] == {"EVT_00000003": 55.0, "EVT_00000005": 40.0}
    assert (got["EVT_00000002"]["total_delay"], got["EVT_00000002"]["affected_event_count"]) == (95.0, 4)
    assert got["EVT_00000003"]["event_delays"] == {"EVT_00000005": 40.0}
    assert (got["EVT_00000004"]["total_delay"], got["EVT_00000004"]["affected_event_count"]) == (40.0, 2)
    assert (got["EVT_00000005"]["total_delay"], got["EVT_00000005"]["num_impacted"]) == (0.0, 0)
    summary = propagation.ripple_summary(propagation.predict_delay_impact(tel)).first()
    assert summary["amplification"] == 1.0 and summary["trigger_count"] == 5


def test_short_horizon(spark):
    tel = telemetry(spark, WORKED)
    e1 = propagation.predict_delay_impact(tel, horizon_hours=2).where("trigger_event_num = 'EVT_00000001'").first()
    assert e1["total_delay"] == 0.0 and e1["affected_event_count"] == 5


def test_final_state_worked_example(spark):
    tel = telemetry(spark, WORKED)
    assets = spark.createDataFrame([("N1",), ("N9",)], "TAIL_NUM string")
    got = {r["asset_id"]: r for r in state.final_asset_state(assets, tel).collect()}
    n1 = got["N1"]
    assert n1["available_at"] == dt.datetime(2024, 1, 5, 15, 25)
    assert n1["cumulative_delay"] == 310.0 and n1["number_of_flights"] == 3
    assert n1["last_departure_time"] == dt.datetime(2024, 1, 5, 13, 40) and n1["current_flight"] is None
    assert got["N9"]["available_at"] == dt.datetime(2024, 1, 5, 8, 0)  # no events: global first time
    timeline = state.asset_timeline(tel).orderBy("event_id").collect()
    assert timeline[-1]["available_at"] == n1["available_at"]
    assert [r["current_flight"] for r in timeline] == [11, None, 12, None, 13, None]


def test_trigger_threshold_edge(spark):
    rows = [("E1", "N1", "DEPARTURE", "2024-01-05 08:00", "2024-01-05 08:19", 1),
            ("E2", "N1", "ARRIVAL", "2024-01-05 09:00", "2024-01-05 09:20", 1),
            ("E3", "N1", "DEPARTURE", "2024-01-05 10:00", None, 2)]
    got = [r["event_id"] for r in propagation.delay_triggers(telemetry(spark, rows)).collect()]
    assert got == ["E2"]


def _brute_force(rows, threshold=20, horizon_h=48, depth=5, turnaround=45):
    """Direct loop over the stated fold, for comparison."""
    def t(s):
        return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M").timestamp()

    out = {}
    by_asset = {}
    for r in rows:
        by_asset.setdefault(r[1], []).append(r)
    for asset, evs in by_asset.items():
        chain = sorted(evs, key=lambda r: (r[3] is None, t(r[3]) or 0, 0 if r[2] == "DEPARTURE" else 1, r[0]))

        def busy(i):
            e = chain[i]
            if e[2] == "ARRIVAL":
                return turnaround * 60
            if i + 1 < len(chain) and chain[i + 1][2] == "ARRIVAL" and e[3] and chain[i + 1][3]:
                return t(chain[i + 1][3]) - t(e[3])
            return 0

        for i, e in enumerate(chain):
            if e[3] is None or e[4] is None or (t(e[4]) - t(e[3])) < threshold * 60:
                continue
            succ = list(range(i + 1, min(i + 1 + depth, len(chain))))
            if not succ:
                continue
            kept = [j for j in succ if chain[j][4] is not None and t(chain[j][4]) <= t(e[4]) + horizon_h * 3600]
            kept.sort(key=lambda j: (t(chain[j][4]), j))
            avail = t(e[4]) + busy(i)
            total, hits = 0.0, []
            for j in kept:
                s = t(chain[j][3])
                start = avail if s is None else max(s, avail)
                delay = None if s is None else start - s
                avail = start + busy(j)
                if chain[j][2] == "DEPARTURE" and delay is not None and delay > 0:
                    hits.append(chain[j][0])
                    total += delay / 60
            out[e[0]] = (round(total, 6), hits, len(succ))
    return out


def test_matches_brute_force_on_random_chains(spark):
    rng = random.Random(7)
    rows = []
    n = 0
    for a in range(6):
        clock = dt.datetime(2024, 3, 1, 5, 0)
        for _ in range(rng.randint(3, 25)):
            for kind, dur in (("DEPARTURE", rng.choice([0, 60, 90, 150])), ("ARRIVAL", rng.choice([30, 45, 80]))):
                n += 1
                late = rng.choice([-5, 0, 10, 19, 20, 35, 90, 400, None])
                actual = None if late is None else (clock + dt.timedelta(minutes=late)).strftime("%Y-%m-%d %H:%M")
                rows.append((f"E{n:05d}", f"N{a}", kind, clock.strftime("%Y-%m-%d %H:%M"), actual, n))
                clock += dt.timedelta(minutes=dur)
    expected = _brute_force(rows)
    got = {r["trigger_event_num"]: (round(r["total_delay"], 6), r["impacted_events"], r["affected_event_count"])
           for r in propagation.predict_delay_impact(telemetry(spark, rows)).collect()}
    assert got == expected


def test_route_summary_totals_match_network(spark):
    tel = telemetry(spark, WORKED)
    preds = propagation.predict_delay_impact(tel)
    events = tel.select("event_id", "origin", "destination")
    routes = propagation.route_ripple_summary(preds, events).collect()
    assert len(routes) == 1 and routes[0]["triggers"] == 5 and routes[0]["amplification"] == 1.0


def test_sweep_lists_every_horizon_without_triggers(spark):
    log = telemetry(spark, [("e1", "N1", "DEPARTURE", "2024-01-01 10:00", "2024-01-01 10:00", 1)])
    rows = propagation.propagation_horizon_sweep(log).collect()
    assert {r["horizon_hours"]: r["triggers"] for r in rows} == {2: 0, 8: 0, 24: 0, 48: 0}


def test_hourly_profile_uses_the_airports_clock(spark):
    predictions = spark.createDataFrame([("e1", 2), ("e2", 0)], "trigger_event_num string, num_impacted int")
    events = spark.sql("""
        SELECT * FROM VALUES ('e1', timestamp_seconds(1719801000), 'DEPARTURE', 1L, 2L),
                             ('e2', timestamp_seconds(1719801000), 'ARRIVAL', 1L, 2L)
        AS t(event_id, scheduled_time, event_type, origin, destination)""")
    zones = spark.createDataFrame([(1, "America/New_York"), (2, "America/Los_Angeles")], "Code long, tz string")
    rows = {r["local_hour"]: r for r in propagation.hourly_trigger_profile(predictions, events, zones).collect()}
    assert len(rows) == 24 and sum(r["triggers"] for r in rows.values()) == 2
    assert rows[22]["cascade_rate"] == 1.0 and rows[19]["cascade_rate"] == 0.0 and rows[0]["cascade_rate"] is None


def test_aircraft_type_summary_keeps_unknown_types(spark):
    predictions = spark.createDataFrame([("e1", 2, 30.0, 60.0), ("e2", 0, 20.0, 0.0)],
                                        "trigger_event_num string, num_impacted int, trigger_delay double,"
                                        " total_delay double")
    events = spark.createDataFrame([("e1", "N1"), ("e2", "N2")], "event_id string, asset_id string")
    assets = spark.createDataFrame([("N1", "M1", 100), ("N2", None, None)],
                                   "TAIL_NUM string, MFR_MDL_CODE string, NO_SEATS int")
    rows = {r["MFR_MDL_CODE"]: r for r in propagation.aircraft_type_ripple_summary(
        predictions, events, assets).collect()}
    assert rows["M1"]["amplification"] == 2.0 and rows[None]["triggers"] == 1


CHAIN = [
    ("EVT_00000001", "N1", "DEPARTURE", "2024-01-05 08:00", "2024-01-05 08:00", 11),
    ("EVT_00000002", "N1", "ARRIVAL", "2024-01-05 09:00", "2024-01-05 09:45", 11),
    ("EVT_00000003", "N1", "DEPARTURE", "2024-01-05 10:00", "2024-01-05 10:10", 12),
    ("EVT_00000004", "N1", "ARRIVAL", "2024-01-05 11:00", "2024-01-05 11:00", 12),
    ("EVT_00000005", "N1", "DEPARTURE", "2024-01-05 12:00", "2024-01-05 11:55", 13),
    ("EVT_00000006", "N1", "ARRIVAL", "2024-01-05 13:00", "2024-01-05 13:00", 13),
]


def test_interventions_are_ranked_by_prevented_delay(spark):
    rows = propagation.rank_interventions(telemetry(spark, CHAIN)).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("SWAP_ASSET", 45.0, 0.0, 45.0, 0.0, 1), ("SKIP_TASK", 45.0, 0.0, 45.0, 60.0, 2),
        ("REORDER_TASKS", 45.0, 225.0, -180.0, 0.0, 3)]


def test_last_departure_cannot_be_reordered(spark):
    rows = propagation.rank_interventions(telemetry(spark, CHAIN[:4])).collect()
    assert {r["intervention"] for r in rows} == {"SWAP_ASSET", "SKIP_TASK"}


def test_backtest_compares_each_departure_ahead(spark):
    log = telemetry(spark, CHAIN)
    rows = propagation.backtest_delay_predictions(log).orderBy("flights_ahead").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 30.0, 10.0, 20.0, 0, 1, 0), (2, 1, 15.0, 0.0, 15.0, 0, 0, 0)]
    worked = telemetry(spark, WORKED)
    total = sum(r["departures"] * r["mean_predicted_delay"]
                for r in propagation.backtest_delay_predictions(worked).collect())
    assert total == propagation.ripple_summary(
        propagation.predict_delay_impact(worked)).first()["total_downstream_delay"]
