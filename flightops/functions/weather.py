"""Airport-day weather severity index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the 0-10 severity index: one point per threshold reached (>=).
MEAN_DELAY_STEPS = [15, 30, 60, 90]          # mean weather delay, minutes
DELAYED_SHARE_STEPS = [0.10, 0.25, 0.50]     # share of flights with weather delay
CANCELLED_SHARE_STEPS = [0.05, 0.10]         # weather cancellations per flight
MAX_DELAY_STEPS = [120]                      # longest weather delay, minutes
SEVERITY_CAP = 10


def severity_index(avg_delay: Column, max_delay: Column, delayed_share: Column,
                   cancellations: Column, flights: Column) -> Column:
    """Severity points from an airport-day's weather-delay statistics.

    Diversions do not count.  Shares with zero flights count as 0.
    """
    def points(value: Column, steps: list) -> Column:
        total = F.lit(0)
        for step in steps:
            total = total + F.when(F.coalesce(value >= F.lit(step), F.lit(False)), 1).otherwise(0)
        return total

    cancel_share = F.try_divide(cancellations.cast("double"), flights.cast("double"))
    score = (points(avg_delay, MEAN_DELAY_STEPS) + points(delayed_share, DELAYED_SHARE_STEPS)
             + points(cancel_share, CANCELLED_SHARE_STEPS) + points(max_delay, MAX_DELAY_STEPS))
    return F.least(score, F.lit(SEVERITY_CAP)).cast("int")
