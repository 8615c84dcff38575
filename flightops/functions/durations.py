"""Durations in hours, from seconds or from `D days HH:MM:SS` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_TEXT = r"^\s*(-?\d+) days? (\d+):(\d+):(\d+(?:\.\d+)?)\s*$"


def seconds_to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / 3600.0


def duration_text_to_hours(text: Column) -> Column:
    """Hours of text like `1 days 02:30:00` (26.5); null when it does not parse."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, DURATION_TEXT, i).try_cast("double")

    ok = text.rlike(DURATION_TEXT)
    hours = part(1) * 24 + part(2) + part(3) / 60 + part(4) / 3600
    return F.when(ok, hours)


def coerce_numeric(col: Column) -> Column:
    """A number from any value or text; 0 when it does not parse."""
    return F.coalesce(F.trim(col.cast("string")).try_cast("double"), F.lit(0.0))
