"""A skew-tolerant as-of join.

Spark has no as-of join in its DataFrame API.  `asof_join` composes one from
a union of both sides and one window scan.  Rows are partitioned by the
equality keys *and* a coarse time bucket, so one hot key (a hub airport) is
spread over many tasks; right rows near a bucket edge are copied into the
neighbouring bucket, which keeps the result exact without emitting pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Groups over which left rows without a key or time are spread.
SPREAD = 4096


def asof_join(left: DataFrame, right: DataFrame, *, left_time: str, right_time: str,
              by: list[tuple[str, str]], tolerance_seconds: int, right_tie: str,
              right_cols: list[str], bucket_seconds: int | None = None,
              prefix: str = "", matched: bool = False) -> DataFrame:
    """Nearest-row as-of join of `right` onto every row of `left`.

    For each left row, among right rows with equal `by` keys, the backward
    candidate is the latest right row at or before the left time (the last by
    `right_tie` among equal times) and the forward candidate the earliest one
    after it (the first by `right_tie`).  The nearer one within
    `tolerance_seconds` (inclusive) wins; equal distance picks the backward
    one.  Null keys or times never match.  Every left row is returned once,
    with `right_cols` and `right_time` (renamed with `prefix`) null when
    nothing matched.  With `matched`, only left rows that found one are returned,
    beside `right_cols` alone.

    Left rows travel through the union as one struct, so no join back is
    needed: the plan is one shuffle on (keys, time bucket) and one sorted
    window scan.
    """
    tol = int(tolerance_seconds)
    width = int(bucket_seconds or max(tol * 64, 3600))
    key_names = [f"__k{i}" for i in range(len(by))]
    names = list(right_cols) + ([] if matched else [right_time])
    rtype = StructType([StructField(c, right.schema[c].dataType) for c in names])
    # A matched row has all its keys, so they need not travel twice.
    keyed = {lk: n for (lk, _), n in zip(by, key_names)} if matched else {}
    carried = [c for c in left.columns if c not in keyed]
    ltype = StructType([StructField(c, left.schema[c].dataType) for c in carried])

    lt = F.unix_seconds(F.col(left_time).cast("timestamp"))
    valid = lt.isNotNull()
    for lk, _ in by:
        valid = valid & F.col(lk).isNotNull()

    # Rows that cannot match travel along without keys, spread over many groups.
    lpart = (left.where(valid) if matched else left).select(
        *[F.when(valid, F.col(lk)).alias(n) for (lk, _), n in zip(by, key_names)],
        lt.alias("__t"), F.lit(1).alias("__side"),
        F.lit(None).cast(right.schema[right_tie].dataType).alias("__tie"),
        F.lit(None).cast(rtype).alias("__r"),
        F.struct(*[F.col(c) for c in carried]).alias("__l"),
        F.when(valid, F.floor(lt / width)).otherwise(F.pmod(F.xxhash64(*left.columns), F.lit(SPREAD))).alias("__b"),
    )

    rt = F.unix_seconds(F.col(right_time).cast("timestamp"))
    rsel = right.select(
        *[F.col(rk).alias(n) for (_, rk), n in zip(by, key_names)],
        rt.alias("__t"), F.lit(0).alias("__side"), F.col(right_tie).alias("__tie"),
        F.struct(*[F.col(c) for c in names]).alias("__r"),
        F.lit(None).cast(ltype).alias("__l"),
    ).where(F.col("__t").isNotNull())
    for n in key_names:
        rsel = rsel.where(F.col(n).isNotNull())
    # Home bucket plus any neighbour bucket within tolerance of the row.
    rpart = rsel.withColumn("__b", F.explode(F.array_distinct(F.array(
        F.floor((F.col("__t") - tol) / width),
        F.floor(F.col("__t") / width),
        F.floor((F.col("__t") + tol) / width),
    ))))

    both = lpart.unionByName(rpart)
    part = key_names + ["__b"]
    # Right rows come before left ones of the same time, so the next right row is always a later one.
    order = (Window.partitionBy(*part)
             .orderBy(F.col("__t").asc(), F.col("__side").asc(), F.col("__tie").asc_nulls_last()))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("__cand", F.when(F.col("__side") == 0, F.struct(F.col("__t").alias("t"), F.col("__r").alias("r"))))
    scanned = both.select(
        "__side", "__t", "__l", *keyed.values(),
        F.last("__cand", ignorenulls=True).over(so_far).alias("__bk"),
        F.expr("lead(__cand) ignore nulls").over(order).alias("__fw"),
    ).where(F.col("__side") == 1)
    bdist = F.col("__t") - F.col("__bk.t")
    fdist = F.col("__fw.t") - F.col("__t")
    bok = F.col("__bk").isNotNull() & (bdist <= tol)
    fok = F.col("__fw").isNotNull() & (fdist <= tol)
    chosen = (F.when(bok & (~fok | (bdist <= fdist)), F.col("__bk.r"))
              .when(fok, F.col("__fw.r")))
    found = scanned.withColumn("__found", chosen)
    if matched:
        found = found.where("__found is not null")
    return found.select(
        *[F.col(keyed[c]).alias(c) if c in keyed else F.col("__l").getField(c).alias(c) for c in left.columns],
        *[F.col("__found").getField(c).alias(prefix + c) for c in names],
    )
