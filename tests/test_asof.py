import datetime as dt
import random

from flightops.operators.joins import asof_join

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _at(m):
    return BASE + dt.timedelta(minutes=m)


def _join(spark, left, right, tol_minutes):
    l_df = spark.createDataFrame([(i, k, _at(m) if m is not None else None) for i, k, m in left],
                                 "lid int, k string, t timestamp")
    r_df = spark.createDataFrame([(name, k, _at(m)) for name, k, m in right], "name string, rk string, rt timestamp")
    out = asof_join(l_df, r_df, left_time="t", right_time="rt", by=[("k", "rk")],
                    tolerance_seconds=tol_minutes * 60, right_tie="name", right_cols=["name"])
    return {r["lid"]: r["name"] for r in out.collect()}


def test_worked_example(spark):
    right = [("a", "x", 5), ("b", "x", 5), ("c", "x", 15), ("d", "x", 15)]
    got = _join(spark, [(1, "x", 10), (2, "x", 11), (3, "x", 21), (4, None, 10), (5, "x", None)], right, 5)
    assert got == {1: "b", 2: "c", 3: None, 4: None, 5: None}


def _nearest(left, right, tol):
    out = {}
    for i, k, m in left:
        cands = [(name, rm) for name, rk, rm in right if rk == k and k is not None and m is not None]
        back = [c for c in cands if c[1] <= m]
        fwd = [c for c in cands if c[1] > m]
        b = max(back, key=lambda c: (c[1], c[0])) if back else None
        f = min(fwd, key=lambda c: (c[1], c[0])) if fwd else None
        best = None
        if b and m - b[1] <= tol:
            best = b
        if f and f[1] - m <= tol and (best is None or f[1] - m < m - b[1]):
            best = f
        out[i] = best[0] if best else None
    return out


def test_random_against_brute_force(spark):
    rng = random.Random(3)
    right = [(f"r{i:03d}", rng.choice("xyz"), rng.randint(0, 3000)) for i in range(150)]
    left = [(i, rng.choice("xyz"), rng.choice([None] + list(range(0, 3100)))) for i in range(300)]
    # bucket edges are crossed often: tolerance 7 minutes, buckets of 64 tolerances
    assert _join(spark, left, right, 7) == _nearest(left, right, 7)
