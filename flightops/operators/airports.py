"""Airport lookup parsing and time-zone assignment.

Descriptions look like `City, ST: Airport name`.  Only the fifty states count
as US; DC, territories and foreign airports do not.  Time zones come from a
state default, refined by city overrides in states split across zones.  All
rules are plain column expressions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fifty US state codes.
US_STATES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]

# Default IANA zone of each state.
STATE_ZONES = {
    "America/New_York": ["CT", "DE", "FL", "GA", "IN", "KY", "ME", "MD", "MA", "MI", "NH", "NJ",
                         "NY", "NC", "OH", "PA", "RI", "SC", "VT", "VA", "WV"],
    "America/Chicago": ["AL", "AR", "IL", "IA", "KS", "LA", "MN", "MS", "MO", "NE", "ND", "OK",
                        "SD", "TN", "TX", "WI"],
    "America/Denver": ["CO", "ID", "MT", "NM", "UT", "WY"],
    "America/Los_Angeles": ["CA", "NV", "OR", "WA"],
    "America/Phoenix": ["AZ"],
    "America/Anchorage": ["AK"],
    "Pacific/Honolulu": ["HI"],
}

# City overrides (state, city name contained in the city, zone).
CITY_ZONES = [
    ("FL", "Pensacola", "America/Chicago"),
    ("FL", "Panama City", "America/Chicago"),
    ("TN", "Nashville", "America/Chicago"),
    ("TN", "Memphis", "America/Chicago"),
    ("TX", "El Paso", "America/Denver"),
    ("KS", "Dodge City", "America/Denver"),
    ("NE", "Scottsbluff", "America/Denver"),
    ("SD", "Rapid City", "America/Denver"),
    ("ND", "Dickinson", "America/Denver"),
    ("OR", "Ontario", "America/Denver"),
    ("KY", "Louisville", "America/New_York"),
    ("KY", "Lexington", "America/New_York"),
    ("TN", "Knoxville", "America/New_York"),
    ("ID", "Coeur d'Alene", "America/Los_Angeles"),
]


def parse_airport_lookup(lookup: DataFrame) -> DataFrame:
    """Split descriptions into city, state and airport name; flag US airports.

    Columns: Code, city, state, airport_name, is_us.
    """
    desc = F.col("Description")
    halves = F.split(desc, ":", 2)
    place = F.get(halves, 0)
    name = F.trim(F.get(halves, 1))
    place_parts = F.split(place, ",", 2)
    city = F.trim(F.get(place_parts, 0))
    state = F.trim(F.get(place_parts, 1))
    return lookup.select(
        "Code",
        city.alias("city"),
        state.alias("state"),
        name.alias("airport_name"),
        F.coalesce(state.isin(US_STATES), F.lit(False)).alias("is_us"),
    )


def zone_of(city: Column, state: Column) -> Column:
    """IANA zone of a US airport from its state and city; null otherwise."""
    expr = None
    lowered = F.lower(city)
    for st, fragment, zone in CITY_ZONES:
        cond = (state == F.lit(st)) & lowered.contains(fragment.lower())
        expr = F.when(cond, F.lit(zone)) if expr is None else expr.when(cond, F.lit(zone))
    for zone, states in STATE_ZONES.items():
        expr = expr.when(state.isin(states), F.lit(zone))
    return expr


def airport_timezones(lookup: DataFrame) -> DataFrame:
    """Every airport with its state, US flag and zone (null outside the US).

    Columns: Code, state, is_us, tz.
    """
    parsed = parse_airport_lookup(lookup)
    return parsed.select(
        "Code", "state", "is_us",
        F.when(F.col("is_us"), zone_of(F.col("city"), F.col("state"))).alias("tz"),
    )


def us_airport_zones(lookup: DataFrame) -> DataFrame:
    """(Code, tz) of the US airports: the lookup side of the cleaning joins."""
    return airport_timezones(lookup).where("is_us").select("Code", "tz")
