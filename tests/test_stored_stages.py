import glob

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from flightops.operators.joins import asof_join
from flightops.session import store_stage


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_stored_by_a_key_are_grouped_without_another_shuffle(spark):
    rows = spark.range(1000).select(F.concat(F.lit("N"), F.col("id") % 37).alias("tail"), "id")
    stored = store_stage(rows, "by-tail", "tail")
    numbered = stored.withColumn("place", F.row_number().over(Window.partitionBy("tail").orderBy("id")))
    assert "Exchange" not in _plan(numbered)
    assert numbered.exceptAll(rows.withColumn("place", F.floor(F.col("id") / 37).cast("int") + 1)).count() == 0
    assert stored.count() == 1000 and not [t for t in spark.catalog.listTables() if t.name.startswith("flightops")]


def test_asof_join_sorts_its_rows_once_and_returns_matched_rows_alone(spark):
    left = spark.createDataFrame([(1, "x", 100), (2, "x", 900), (3, None, 100), (4, "x", None)], "id int, k string, s long")
    right = spark.createDataFrame([("a", "x", 130), ("b", "x", 95)], "name string, rk string, s long")
    joined = asof_join(left.withColumn("t", F.timestamp_seconds("s")), right.select("name", "rk", F.timestamp_seconds("s").alias("rt")),
                       left_time="t", right_time="rt", by=[("k", "rk")], tolerance_seconds=60, right_tie="name",
                       right_cols=["name"], matched=True)
    assert [tuple(r) for r in joined.select("id", "k", "s", "name").collect()] == [(1, "x", 100, "b")]
    assert joined.columns == ["id", "k", "s", "t", "name"]
    assert _plan(joined).count("Sort [") == 1
