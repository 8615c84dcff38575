"""Global ranks and running totals without a single-partition window.

A window with no PARTITION BY moves every row into one task.  These helpers
range-partition the rows on the sort key instead, number or sum rows inside
each partition, and add per-partition offsets computed from one small
aggregate (one row per partition).

Range bounds come from sampling, and a sample depends on the order rows
reach it, so two evaluations of the same frame may cut it differently.  The
numbered frame is therefore materialized once (see `materialize`) before its
per-partition counts and its rows are combined.  The sort key must be unique so
the numbering does not depend on how ties land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.session import materialize

_LOCAL_BITS = (1 << 33) - 1


def _partitioned(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    return (ranged.withColumn("__mid", mid)
            .withColumn("__pid", F.shiftright(F.col("__mid"), 33))
            .withColumn("__local", F.col("__mid").bitwiseAND(F.lit(_LOCAL_BITS))))


def _offsets(stats: DataFrame, cols: list[str]) -> DataFrame:
    # One row per range partition: a tiny table, so the ordered window over
    # it is cheap and its broadcast is bounded by the partition count.
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(stats.select(
        "__pid", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"__off_{c}") for c in cols]))


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number following `order` over the whole DataFrame."""
    ranged = materialize(_partitioned(df, order, partitions))
    stats = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    off = _offsets(stats, ["__n"])
    return (ranged.join(off, "__pid")
            .withColumn(name, F.col("__off___n") + F.col("__local") + 1)
            .drop("__mid", "__pid", "__local", "__off___n"))


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of the `sums` expressions in `order`."""
    base = df
    for name, expr in sums.items():
        base = base.withColumn(f"__v_{name}", expr)
    ranged = materialize(_partitioned(base, order, partitions))
    vals = [f"__v_{n}" for n in sums]
    stats = ranged.groupBy("__pid").agg(*[F.sum(v).alias(v) for v in vals])
    off = _offsets(stats, vals)
    w = (Window.partitionBy("__pid").orderBy("__local")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.join(off, "__pid")
    for name in sums:
        out = out.withColumn(name, F.col(f"__off___v_{name}") + F.sum(f"__v_{name}").over(w))
    return out.drop("__mid", "__pid", "__local", *vals, *[f"__off___v_{n}" for n in sums])
