"""Spark jobs against their DuckDB reference SQL on the small table sets."""

import collections
import datetime as dt
import math
import os

import duckdb
import pytest

from flightops.operators.reference_sql import REFERENCE_SQL
from flightops.plans import jobs

TABLES = ["flight_records", "airport_lookup", "airport_mapping", "aircraft_registry", "aircraft_types"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(records):
    return collections.Counter(tuple(_norm(x) for x in r) for r in records)


@pytest.fixture(scope="module")
def duck():
    return {}


def _duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    expected, cols = _duck_rows(folder, REFERENCE_SQL[name])
    got_df = getattr(jobs, name)(spark, folder)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in got_df.collect()]
    assert _rows(got) == _rows(expected)
