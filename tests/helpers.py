"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flightops import schemas

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM'."""
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw flight records; unspecified columns are null, file order = list order."""
    from pyspark.sql import functions as F
    names = [f.name for f in schemas.FLIGHT_RECORDS.fields]
    data = [tuple(r.get(n) for n in names) + ("f", i) for i, r in enumerate(rows)]
    schema = StructType(list(schemas.FLIGHT_RECORDS.fields)
                        + [StructField("src_file", StringType()), StructField("src_row", LongType())])
    return spark.createDataFrame(data, schema).select(*names, F.col("src_file"), F.col("src_row"))


def lookup(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "Code long, Description string")


def leg(date: str, tail: str, dep: float, arr: float, origin: int = 1, dest: int = 2, **kw) -> dict:
    row = {"FL_DATE": date, "OP_UNIQUE_CARRIER": "AA", "TAIL_NUM": tail, "MKT_CARRIER_FL_NUM": 1,
           "ORIGIN_AIRPORT_ID": origin, "DEST_AIRPORT_ID": dest, "CRS_DEP_TIME": dep,
           "CRS_ARR_TIME": arr, "DEP_TIME": dep, "ARR_TIME": arr, "CANCELLED": 0.0, "DIVERTED": 0.0}
    row.update(kw)
    return row


TELEMETRY_SCHEMA = ("event_id string, timestamp timestamp, scheduled_time timestamp, asset_id string, "
                    "state string, event_type string, carrier string, flight_number int, origin long, "
                    "destination long, carrier_delay boolean, weather_delay boolean, nas_delay boolean, "
                    "security_delay boolean, late_aircraft_delay boolean")


def telemetry(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (event_id, asset, type, scheduled 'YYYY-MM-DD HH:MM', actual or None, flight)."""
    data = []
    for eid, asset, kind, sched, actual, flight in rows:
        data.append((eid, ts(actual) if actual else None, ts(sched) if sched else None, asset, "actual",
                     kind, "AA", flight, 1, 2, False, False, False, False, False))
    return spark.createDataFrame(data, TELEMETRY_SCHEMA)
