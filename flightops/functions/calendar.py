"""Calendar and cyclical features of an instant (read in UTC)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _utc_parts(ts: Column) -> tuple[Column, Column, Column]:
    secs = F.unix_seconds(ts)
    hour = F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int")
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    return hour, day, secs


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour, weekday, month and cyclical encodings of `ts` in UTC.

    Weekday counts Monday as 0; month counts January as 1.  A null
    instant gives null in every column.
    """
    hour, day, secs = _utc_parts(ts)
    weekday = F.weekday(day)
    month = F.month(day)
    two_pi = 2 * math.pi
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    months = F.array(*[F.lit(m) for m in MONTH_ABBR])
    return {
        "hour": hour,
        "day_name": F.get(names, weekday),
        "month_abbr": F.get(months, month - 1),
        "is_weekend": F.when(secs.isNull(), None).otherwise((weekday >= 5).cast("int")),
        "hour_sin": F.sin(two_pi * hour / 24),
        "hour_cos": F.cos(two_pi * hour / 24),
        "day_of_week_sin": F.sin(two_pi * weekday / 7),
        "day_of_week_cos": F.cos(two_pi * weekday / 7),
        "month_sin": F.sin(two_pi * month / 12),
        "month_cos": F.cos(two_pi * month / 12),
    }
