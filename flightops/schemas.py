"""Declared schemas of the raw inputs.

Column names follow the source files, with spaces and hyphens replaced by
underscores.  Readers select and cast by name to these types, so a CSV copy
of a table (clocks written as `1435.0`) and a Parquet copy load identically.
"""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

CAUSE_COLUMNS = [
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]

FLIGHT_RECORDS = StructType([
    StructField("FL_DATE", StringType()),
    StructField("OP_UNIQUE_CARRIER", StringType()),
    StructField("TAIL_NUM", StringType()),
    StructField("MKT_CARRIER_FL_NUM", IntegerType()),
    StructField("ORIGIN_AIRPORT_ID", LongType()),
    StructField("DEST_AIRPORT_ID", LongType()),
    StructField("CRS_DEP_TIME", DoubleType()),
    StructField("DEP_TIME", DoubleType()),
    StructField("CRS_ARR_TIME", DoubleType()),
    StructField("ARR_TIME", DoubleType()),
    StructField("CANCELLED", DoubleType()),
    StructField("CANCELLATION_CODE", StringType()),
    StructField("DIVERTED", DoubleType()),
] + [StructField(c, DoubleType()) for c in CAUSE_COLUMNS])

# Columns the cleaning stage cannot work without; the rest may be absent and
# then load as nulls.
FLIGHT_RECORDS_REQUIRED = [
    "FL_DATE", "OP_UNIQUE_CARRIER", "TAIL_NUM", "MKT_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "CRS_DEP_TIME", "DEP_TIME",
    "CRS_ARR_TIME", "ARR_TIME", "CANCELLED",
]

AIRPORT_LOOKUP = StructType([
    StructField("Code", LongType()),
    StructField("Description", StringType()),
])

AIRPORT_MAPPING = StructType([
    StructField("AIRPORT_ID", LongType()),
    StructField("DESCRIPTION", StringType()),
    StructField("ICAO_CODE", StringType()),
    StructField("MATCH_METHOD", StringType()),
    StructField("CONFIDENCE", StringType()),
    StructField("STATUS_REASON", StringType()),
])

AIRCRAFT_REGISTRY = StructType([
    StructField("N_NUMBER", StringType()),
    StructField("SERIAL_NUMBER", StringType()),
    StructField("MFR_MDL_CODE", StringType()),
    StructField("YEAR_MFR", IntegerType()),
    StructField("TYPE_AIRCRAFT", StringType()),
    StructField("STATUS_CODE", StringType()),
    StructField("CERT_ISSUE_DATE", StringType()),
])

AIRCRAFT_TYPES = StructType([
    StructField("CODE", StringType()),
    StructField("MFR", StringType()),
    StructField("MODEL", StringType()),
    StructField("NO_SEATS", IntegerType()),
    StructField("NO_ENG", IntegerType()),
    StructField("TYPE_ACFT", StringType()),
])

TABLE_SCHEMAS = {
    "flight_records": (FLIGHT_RECORDS, FLIGHT_RECORDS_REQUIRED),
    "airport_lookup": (AIRPORT_LOOKUP, ["Code", "Description"]),
    "airport_mapping": (AIRPORT_MAPPING, ["AIRPORT_ID", "DESCRIPTION"]),
    "aircraft_registry": (AIRCRAFT_REGISTRY, ["N_NUMBER", "MFR_MDL_CODE"]),
    "aircraft_types": (AIRCRAFT_TYPES, ["CODE", "NO_SEATS"]),
}
