"""Exact quantiles of large columns, found by counting instead of gathering values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.session import store_stage

BINS = 1024


def _ranked_value(values: DataFrame, rank: int, low: float, high: float) -> float:
    """The value at `rank` (from 0) of the column `x`, all of whose values lie from `low` to `high`.

    Each round counts values in BINS equal parts of the range and goes on with
    the part that holds the rank, cut to the values found in it.
    """
    while low < high:
        # Halves keep the width of the widest range finite.
        share = F.try_divide(F.col("x") / 2 - F.lit(low / 2), F.lit(high / 2 - low / 2))
        part = (F.when(F.col("x") == low, 0).when(F.col("x") == high, BINS)
                .otherwise(F.least(F.floor(F.coalesce(share, F.lit(0.0)) * BINS), F.lit(BINS - 1))))
        parts = values.where(F.col("x").between(low, high)).groupBy(part.alias("part")).agg(
            F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("part").collect()
        for row in parts:
            if rank < row["n"]:
                low, high = row["low"], row["high"]
                break
            rank -= row["n"]
    return low


def exact_quantile(df: DataFrame, column: str, share: float) -> float | None:
    """The quantile of a numeric column, interpolated between its two nearest values.

    Equals Spark's `percentile`, which keeps every different value in one
    task's memory; here a task holds at most BINS + 1 counts.  The column is
    stored once and read again in each round.  Values must be finite; nulls
    are left out; without values the result is null.
    """
    values = store_stage(df.select(F.col(column).cast("double").alias("x")).where("x is not null"), "values")
    n, low, high = values.agg(F.count("*"), F.min("x"), F.max("x")).first()
    if not n:
        return None
    position = share * (n - 1)
    below, above = math.floor(position), math.ceil(position)
    first = _ranked_value(values, below, low, high)
    if above == below:
        return first
    second = _ranked_value(values, above, low, high)
    return first if first == second else (above - position) * first + (position - below) * second
