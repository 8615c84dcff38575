"""Reference SQL (DuckDB) of the queries whose result plain SQL can state.

Each constant computes one query from the raw tables, registered as views
under their own names (`flight_records`, `airport_lookup`,
`aircraft_registry`, `aircraft_types`).  File order is the order in which
DuckDB scans `flight_records`.  Tests run every statement and compare it with
the Spark job of the same name.  Timestamps are naive UTC values.
"""

from flightops.operators.airports import CITY_ZONES, STATE_ZONES, US_STATES


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _zone_case() -> str:
    parts = [f"WHEN state = '{st}' AND lower(city) LIKE '%{frag.lower().replace(chr(39), chr(39) * 2)}%' "
             f"THEN '{zone}'" for st, frag, zone in CITY_ZONES]
    parts += [f"WHEN state IN ({_quoted(states)}) THEN '{zone}'" for zone, states in STATE_ZONES.items()]
    return "CASE " + " ".join(parts) + " END"


# Airports parsed from their descriptions, with the US flag and zone.
AIRPORTS_CTE = f"""
airport_parts AS (
  SELECT Code, Description,
         CASE WHEN strpos(Description, ':') > 0 THEN substr(Description, 1, strpos(Description, ':') - 1)
              ELSE Description END AS place,
         CASE WHEN strpos(Description, ':') > 0 THEN trim(substr(Description, strpos(Description, ':') + 1))
              END AS airport_name
  FROM airport_lookup),
airport_fields AS (
  SELECT Code, airport_name,
         trim(CASE WHEN strpos(place, ',') > 0 THEN substr(place, 1, strpos(place, ',') - 1) ELSE place END) AS city,
         CASE WHEN strpos(place, ',') > 0 THEN trim(substr(place, strpos(place, ',') + 1)) END AS state
  FROM airport_parts),
airports AS (
  SELECT Code, city, state, airport_name, coalesce(state IN ({_quoted(US_STATES)}), false) AS is_us
  FROM airport_fields),
zones AS (
  SELECT Code, state, is_us, CASE WHEN is_us THEN {_zone_case()} END AS tz FROM airports)"""


def _local(clock: str) -> str:
    return (f"(CAST(day AS TIMESTAMP) + to_minutes(CAST(floor({clock} / 100) * 60 + ({clock} % 100) AS BIGINT)))")


def _utc(local: str, zone: str) -> str:
    tz = f"coalesce({zone}, 'UTC')"
    u = f"timezone({tz}, {local})"
    return (f"CASE WHEN {local} IS NULL THEN NULL "
            f"WHEN timezone({tz}, {u}) <> {local} THEN NULL "
            f"WHEN timezone({tz}, {u} + INTERVAL 1 HOUR) = {local} THEN NULL "
            f"WHEN timezone({tz}, {u} - INTERVAL 1 HOUR) = {local} THEN NULL "
            f"ELSE timezone('UTC', {u}) END")


# Operated domestic records with normalized tail, local and UTC times.
CONVERTED_CTE = AIRPORTS_CTE + f""",
records AS (SELECT *, row_number() OVER () AS src_row FROM flight_records),
operated AS (
  SELECT * FROM records
  WHERE CANCELLED = 0 AND nullif(upper(trim(TAIL_NUM)), '') IS NOT NULL
    AND CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL
    AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL),
local_raw AS (
  SELECT *, CAST(try_strptime(trim(FL_DATE), '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day FROM operated),
local1 AS (
  SELECT *, {_local('CRS_DEP_TIME')} AS sdep, {_local('CRS_ARR_TIME')} AS sarr_raw,
         coalesce({_local('DEP_TIME')}, {_local('CRS_DEP_TIME')}) AS adep,
         coalesce({_local('ARR_TIME')}, {_local('CRS_ARR_TIME')}) AS aarr_raw
  FROM local_raw),
local_times AS (
  SELECT *, upper(trim(TAIL_NUM)) AS tail,
         CASE WHEN sarr_raw < sdep THEN sarr_raw + INTERVAL 1 DAY ELSE sarr_raw END AS sarr,
         CASE WHEN aarr_raw < adep THEN aarr_raw + INTERVAL 1 DAY ELSE aarr_raw END AS aarr
  FROM local1),
domestic AS (
  SELECT l.*, o.tz AS otz, d.tz AS dtz FROM local_times l
  JOIN zones o ON o.Code = l.ORIGIN_AIRPORT_ID AND o.is_us
  JOIN zones d ON d.Code = l.DEST_AIRPORT_ID AND d.is_us),
converted AS (
  SELECT *, {_utc('sdep', 'otz')} AS scheduled_dep_utc, {_utc('sarr', 'dtz')} AS scheduled_arr_utc,
         {_utc('adep', 'otz')} AS actual_dep_utc, {_utc('aarr', 'dtz')} AS actual_arr_utc
  FROM domestic),
deduped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tail, scheduled_dep_utc ORDER BY src_row) AS rn FROM converted)
  WHERE rn = 1),
flagged AS (
  SELECT *, coalesce(scheduled_dep_utc < lag(scheduled_arr_utc) OVER (
              PARTITION BY tail ORDER BY scheduled_dep_utc NULLS LAST, src_row), false) AS overlapped
  FROM deduped),
clean AS (
  SELECT tail AS TAIL_NUM, scheduled_dep_utc, OP_UNIQUE_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID,
         DEST_AIRPORT_ID, day AS FL_DATE, scheduled_arr_utc, actual_dep_utc, actual_arr_utc,
         date_diff('second', scheduled_dep_utc, actual_dep_utc) / 60.0 AS dep_delay_minutes,
         date_diff('second', scheduled_arr_utc, actual_arr_utc) / 60.0 AS arr_delay_minutes,
         DIVERTED, CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY, LATE_AIRCRAFT_DELAY
  FROM flagged WHERE NOT overlapped)"""

LEG_KEYS = "TAIL_NUM, scheduled_dep_utc, OP_UNIQUE_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID, " \
           "DEST_AIRPORT_ID, FL_DATE, scheduled_arr_utc, actual_dep_utc, actual_arr_utc"
RAW_COLUMNS = ("FL_DATE, OP_UNIQUE_CARRIER, TAIL_NUM, MKT_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, "
               "CRS_DEP_TIME, DEP_TIME, CRS_ARR_TIME, ARR_TIME, CANCELLED, CANCELLATION_CODE, DIVERTED, "
               "CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY, LATE_AIRCRAFT_DELAY")

PARSE_AIRPORT_LOOKUP = f"WITH {AIRPORTS_CTE} SELECT Code, city, state, airport_name, is_us FROM airports"

AIRPORT_TIMEZONES = f"WITH {AIRPORTS_CTE} SELECT Code, state, is_us, tz FROM zones"

DOMESTIC_FLIGHTS = f"""WITH {AIRPORTS_CTE}
SELECT {RAW_COLUMNS} FROM flight_records
WHERE ORIGIN_AIRPORT_ID IN (SELECT Code FROM airports WHERE is_us)
  AND DEST_AIRPORT_ID IN (SELECT Code FROM airports WHERE is_us)"""

OPERATED_FLIGHTS = f"""SELECT {RAW_COLUMNS} FROM flight_records
WHERE CANCELLED = 0 AND nullif(upper(trim(TAIL_NUM)), '') IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
  AND CRS_ARR_TIME IS NOT NULL AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL"""

LOCAL_FLIGHT_TIMES = f"""WITH {CONVERTED_CTE}
SELECT TAIL_NUM, OP_UNIQUE_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID,
       day AS FL_DATE, sdep AS scheduled_dep_local, sarr AS scheduled_arr_local, adep AS actual_dep_local,
       aarr AS actual_arr_local
FROM local_times"""

UTC_FLIGHT_TIMES = f"""WITH {CONVERTED_CTE}
SELECT TAIL_NUM, OP_UNIQUE_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID,
       day AS FL_DATE, scheduled_dep_utc, scheduled_arr_utc, actual_dep_utc, actual_arr_utc
FROM converted"""

DEDUPE_LEGS = f"""WITH {CONVERTED_CTE}
SELECT tail AS TAIL_NUM, scheduled_dep_utc, OP_UNIQUE_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID,
       DEST_AIRPORT_ID, day AS FL_DATE, scheduled_arr_utc, actual_dep_utc, actual_arr_utc
FROM deduped"""

REMOVE_OVERLAPS = f"WITH {CONVERTED_CTE} SELECT {LEG_KEYS} FROM clean"

CLEAN_FLIGHTS = f"WITH {CONVERTED_CTE} SELECT * FROM clean"

CLEANING_SUMMARY = f"""WITH {CONVERTED_CTE}
SELECT count(*) AS total_rows, min(FL_DATE) AS first_date, max(FL_DATE) AS last_date,
       count(DISTINCT TAIL_NUM) AS distinct_tails, count(DISTINCT ORIGIN_AIRPORT_ID) AS distinct_origins,
       count(DISTINCT DEST_AIRPORT_ID) AS distinct_destinations,
       avg(dep_delay_minutes) AS mean_dep_delay, median(dep_delay_minutes) AS median_dep_delay,
       avg(arr_delay_minutes) AS mean_arr_delay, median(arr_delay_minutes) AS median_arr_delay,
       count(*) FILTER (WHERE dep_delay_minutes > 15) AS dep_over_15,
       count(*) FILTER (WHERE dep_delay_minutes > 60) AS dep_over_60,
       count(*) FILTER (WHERE arr_delay_minutes > 15) AS arr_over_15
FROM clean"""

BUSIEST_AIRPORTS = f"""WITH {CONVERTED_CTE},
sides AS (SELECT 'origin' AS side, ORIGIN_AIRPORT_ID AS airport_id FROM clean
          UNION ALL SELECT 'destination', DEST_AIRPORT_ID FROM clean),
counts AS (SELECT side, airport_id, count(*) AS legs FROM sides GROUP BY side, airport_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY legs DESC, airport_id) AS rank FROM counts)
SELECT side, CAST(rank AS INTEGER) AS rank, airport_id, legs FROM ranked WHERE rank <= 10"""

REGISTRY_CTE = """
registry AS (
  SELECT upper(trim('N' || N_NUMBER)) AS TAIL_NUM, N_NUMBER,
         nullif(trim(MFR_MDL_CODE), '') AS MFR_MDL_CODE FROM aircraft_registry),
registry_seats AS (
  SELECT r.TAIL_NUM, r.N_NUMBER, r.MFR_MDL_CODE, t.NO_SEATS
  FROM registry r LEFT JOIN aircraft_types t ON trim(t.CODE) = r.MFR_MDL_CODE)"""

NORMALIZE_REGISTRY = f"WITH {REGISTRY_CTE} SELECT TAIL_NUM, N_NUMBER, MFR_MDL_CODE, NO_SEATS FROM registry_seats"

ASSETS_CTE = CONVERTED_CTE + "," + REGISTRY_CTE + """,
origin_modes AS (
  SELECT TAIL_NUM, ORIGIN_AIRPORT_ID FROM (
    SELECT TAIL_NUM, ORIGIN_AIRPORT_ID, row_number() OVER (PARTITION BY TAIL_NUM ORDER BY count(*) DESC,
           ORIGIN_AIRPORT_ID) AS rn
    FROM clean WHERE ORIGIN_AIRPORT_ID IS NOT NULL GROUP BY TAIL_NUM, ORIGIN_AIRPORT_ID) WHERE rn = 1),
carrier_modes AS (
  SELECT TAIL_NUM, OP_UNIQUE_CARRIER FROM (
    SELECT TAIL_NUM, OP_UNIQUE_CARRIER, row_number() OVER (PARTITION BY TAIL_NUM ORDER BY count(*) DESC,
           OP_UNIQUE_CARRIER) AS rn
    FROM clean WHERE OP_UNIQUE_CARRIER IS NOT NULL GROUP BY TAIL_NUM, OP_UNIQUE_CARRIER) WHERE rn = 1),
utilization AS (
  SELECT TAIL_NUM, count(*) AS total_flights, CAST(date_diff('day', min(FL_DATE), max(FL_DATE)) AS INTEGER)
         AS date_range,
         coalesce(sum(date_diff('second', actual_dep_utc, actual_arr_utc)), 0) / 3600.0 AS total_flight_time
  FROM clean GROUP BY TAIL_NUM),
assets AS (
  SELECT u.TAIL_NUM, o.ORIGIN_AIRPORT_ID, c.OP_UNIQUE_CARRIER, u.total_flights, u.date_range,
         u.total_flight_time,
         CASE WHEN u.date_range <> 0 THEN u.total_flights / u.date_range END AS avg_flights_per_day,
         CASE WHEN u.date_range <> 0 THEN u.total_flight_time / u.date_range END AS avg_hours_per_day,
         r.MFR_MDL_CODE, r.NO_SEATS
  FROM utilization u
  JOIN registry_seats r ON r.TAIL_NUM = u.TAIL_NUM
  LEFT JOIN origin_modes o ON o.TAIL_NUM = u.TAIL_NUM
  LEFT JOIN carrier_modes c ON c.TAIL_NUM = u.TAIL_NUM),
registered AS (SELECT * FROM clean WHERE TAIL_NUM IN (SELECT TAIL_NUM FROM assets))"""

BUILD_ASSETS = f"WITH {ASSETS_CTE} SELECT * FROM assets"

REGISTERED_FLIGHTS = f"WITH {ASSETS_CTE} SELECT * FROM registered"

CAUSES = "CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY, LATE_AIRCRAFT_DELAY"

EVENTS_CTE = ASSETS_CTE + f""",
legs AS (
  SELECT *, row_number() OVER (ORDER BY TAIL_NUM, scheduled_dep_utc) AS leg_no
  FROM registered WHERE abs(dep_delay_minutes) < 720),
events AS (
  SELECT printf('EVT_%08d', 2 * leg_no - 1) AS event_id, TAIL_NUM AS asset_id,
         scheduled_dep_utc AS scheduled_time, actual_dep_utc AS actual_time, 'DEPARTURE' AS event_type,
         FL_DATE AS flight_date, OP_UNIQUE_CARRIER AS carrier, MKT_CARRIER_FL_NUM AS flight_number,
         ORIGIN_AIRPORT_ID AS origin, DEST_AIRPORT_ID AS destination, {CAUSES}
  FROM legs
  UNION ALL
  SELECT printf('EVT_%08d', 2 * leg_no), TAIL_NUM, scheduled_arr_utc, actual_arr_utc, 'ARRIVAL', FL_DATE,
         OP_UNIQUE_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, {CAUSES}
  FROM legs),
chained AS (
  SELECT *,
    lag(event_id) OVER w AS prev_id, lag(event_type) OVER w AS prev_type,
    lead(event_type) OVER w AS next_type, lead(scheduled_time) OVER w AS next_sched,
    row_number() OVER w AS chain_no
  FROM events
  WINDOW w AS (PARTITION BY asset_id ORDER BY scheduled_time NULLS LAST, event_type DESC, event_id))"""

BUILD_EVENTS = f"WITH {EVENTS_CTE} SELECT * FROM events"

BUILD_DEPENDENCIES = f"""WITH {EVENTS_CTE}
SELECT printf('DEP_%08d', row_number() OVER (ORDER BY asset_id, scheduled_time NULLS LAST, event_type DESC,
                                              event_id)) AS dependency_id,
       prev_id AS upstream_event_id, event_id AS downstream_event_id, asset_id,
       CASE WHEN prev_type = 'DEPARTURE' AND event_type = 'ARRIVAL' THEN 'FLIGHT_LEG'
            WHEN prev_type = 'ARRIVAL' AND event_type = 'DEPARTURE' THEN 'AIRCRAFT_TURNAROUND'
            ELSE 'OTHER' END AS dependency_type
FROM chained WHERE prev_id IS NOT NULL"""

BUILD_TELEMETRY = f"""WITH {EVENTS_CTE}
SELECT event_id, actual_time AS timestamp, scheduled_time, asset_id, 'actual' AS state, event_type, carrier,
       flight_number, origin, destination, CARRIER_DELAY IS NOT NULL AS carrier_delay,
       WEATHER_DELAY IS NOT NULL AS weather_delay, NAS_DELAY IS NOT NULL AS nas_delay,
       SECURITY_DELAY IS NOT NULL AS security_delay, LATE_AIRCRAFT_DELAY IS NOT NULL AS late_aircraft_delay
FROM events"""

LEG_DURATIONS = f"""WITH {EVENTS_CTE}
SELECT event_id, asset_id, event_type,
       CAST(CASE WHEN event_type = 'DEPARTURE' AND next_type = 'ARRIVAL'
                 THEN coalesce(date_diff('second', scheduled_time, next_sched), 0) ELSE 0 END AS BIGINT)
         AS scheduled_duration
FROM chained"""

DELAY_TRIGGERS = f"""WITH {EVENTS_CTE}
SELECT event_id, asset_id, event_type, carrier, flight_number, scheduled_time, actual_time AS timestamp,
       date_diff('second', scheduled_time, actual_time) / 60.0 AS trigger_delay
FROM events WHERE date_diff('second', scheduled_time, actual_time) >= 20 * 60"""

DOWNSTREAM_EVENTS = f"""WITH {EVENTS_CTE}
SELECT a.event_id, CAST(b.chain_no - a.chain_no AS INTEGER) AS hop, b.event_id AS downstream_event_id
FROM chained a JOIN chained b ON a.asset_id = b.asset_id AND b.chain_no - a.chain_no BETWEEN 1 AND 5"""


def _weather(source: str, day: str, cancel: str) -> str:
    return f"""
day_rows AS (
  SELECT {day} AS d, ORIGIN_AIRPORT_ID AS location, coalesce(WEATHER_DELAY, 0) AS wd, {cancel} AS cancel,
         DIVERTED, CARRIER_DELAY, NAS_DELAY, SECURITY_DELAY, LATE_AIRCRAFT_DELAY FROM {source}),
agg AS (
  SELECT d, location, avg(wd) AS avg_weather_delay_min, max(wd) AS max_weather_delay_min,
         count(*) AS flights_affected, count(*) FILTER (WHERE wd > 0) AS flights_with_weather_delay,
         count(*) FILTER (WHERE cancel = 'B') AS weather_cancellations,
         count(*) FILTER (WHERE DIVERTED = 1) AS diversions,
         avg(coalesce(CARRIER_DELAY, 0)) AS avg_carrier_delay_min, avg(coalesce(NAS_DELAY, 0)) AS avg_nas_delay_min,
         avg(coalesce(SECURITY_DELAY, 0)) AS avg_security_delay_min,
         avg(coalesce(LATE_AIRCRAFT_DELAY, 0)) AS avg_late_aircraft_delay_min
  FROM day_rows GROUP BY d, location)
SELECT CAST(d AS TIMESTAMP) AS timestamp, location,
       CAST(least(10,
         (avg_weather_delay_min >= 15)::INT + (avg_weather_delay_min >= 30)::INT
         + (avg_weather_delay_min >= 60)::INT + (avg_weather_delay_min >= 90)::INT
         + (flights_with_weather_delay / flights_affected >= 0.10)::INT
         + (flights_with_weather_delay / flights_affected >= 0.25)::INT
         + (flights_with_weather_delay / flights_affected >= 0.50)::INT
         + (weather_cancellations / flights_affected >= 0.05)::INT
         + (weather_cancellations / flights_affected >= 0.10)::INT
         + (max_weather_delay_min >= 120)::INT) AS INTEGER) AS weather_severity_index,
       avg_weather_delay_min, max_weather_delay_min, flights_affected, flights_with_weather_delay,
       100.0 * flights_with_weather_delay / flights_affected AS pct_flights_delayed,
       weather_cancellations, diversions, 'FLIGHT_WEATHER_DELAY' AS data_source,
       avg_carrier_delay_min, avg_nas_delay_min, avg_security_delay_min, avg_late_aircraft_delay_min
FROM agg"""


BUILD_WEATHER = f"WITH {ASSETS_CTE}, {_weather('registered', 'FL_DATE', 'CAST(NULL AS VARCHAR)')}"

RAW_AIRPORT_DAY_WEATHER = "WITH " + _weather(
    "flight_records", "CAST(try_strptime(trim(FL_DATE), '%m/%d/%Y %I:%M:%S %p') AS DATE)", "CANCELLATION_CODE")

DELAY_CAUSE_SUMMARY = f"""WITH {ASSETS_CTE},
causes AS (
  SELECT 'CARRIER_DELAY' AS cause, coalesce(CARRIER_DELAY, 0) AS v FROM registered
  UNION ALL SELECT 'WEATHER_DELAY', coalesce(WEATHER_DELAY, 0) FROM registered
  UNION ALL SELECT 'NAS_DELAY', coalesce(NAS_DELAY, 0) FROM registered
  UNION ALL SELECT 'SECURITY_DELAY', coalesce(SECURITY_DELAY, 0) FROM registered
  UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', coalesce(LATE_AIRCRAFT_DELAY, 0) FROM registered)
SELECT cause, avg(v) AS avg_delay_min, 100.0 * count(*) FILTER (WHERE v > 0) / count(*) AS pct_flights_delayed,
       CAST(sum(v) AS DOUBLE) AS total_delay_min
FROM causes GROUP BY cause"""

WEATHER_SHARE = f"""WITH {ASSETS_CTE},
totals AS (
  SELECT CAST(coalesce(sum(coalesce(WEATHER_DELAY, 0)), 0) AS DOUBLE) AS weather_minutes,
         CAST(coalesce(sum(coalesce(CARRIER_DELAY, 0) + coalesce(NAS_DELAY, 0) + coalesce(SECURITY_DELAY, 0)
                           + coalesce(LATE_AIRCRAFT_DELAY, 0)), 0) AS DOUBLE) AS other_minutes
  FROM registered)
SELECT weather_minutes, other_minutes,
       CASE WHEN weather_minutes + other_minutes <> 0
            THEN weather_minutes / (weather_minutes + other_minutes) * 100 END AS weather_pct,
       CASE WHEN weather_minutes + other_minutes <> 0
            THEN other_minutes / (weather_minutes + other_minutes) * 100 END AS other_pct
FROM totals"""

REFERENCE_SQL = {
    "parse_airport_lookup": PARSE_AIRPORT_LOOKUP,
    "airport_timezones": AIRPORT_TIMEZONES,
    "domestic_flights": DOMESTIC_FLIGHTS,
    "operated_flights": OPERATED_FLIGHTS,
    "local_flight_times": LOCAL_FLIGHT_TIMES,
    "utc_flight_times": UTC_FLIGHT_TIMES,
    "dedupe_legs": DEDUPE_LEGS,
    "remove_overlaps": REMOVE_OVERLAPS,
    "clean_flights": CLEAN_FLIGHTS,
    "cleaning_summary": CLEANING_SUMMARY,
    "busiest_airports": BUSIEST_AIRPORTS,
    "normalize_registry": NORMALIZE_REGISTRY,
    "build_assets": BUILD_ASSETS,
    "registered_flights": REGISTERED_FLIGHTS,
    "build_events": BUILD_EVENTS,
    "build_dependencies": BUILD_DEPENDENCIES,
    "build_telemetry": BUILD_TELEMETRY,
    "leg_durations": LEG_DURATIONS,
    "delay_triggers": DELAY_TRIGGERS,
    "downstream_events": DOWNSTREAM_EVENTS,
    "build_weather": BUILD_WEATHER,
    "raw_airport_day_weather": RAW_AIRPORT_DAY_WEATHER,
    "delay_cause_summary": DELAY_CAUSE_SUMMARY,
    "weather_share": WEATHER_SHARE,
}
