"""Delimited text files as rows that know their line number.

Spark cuts large files into splits and reads each on its own, so a row's number
in the file, and whether a line begins inside a quoted field, depend on the
splits before.  Both follow from two counts per split, lines and quote marks:
one row for each split, however large the files are.  Only lines that belong to
a field with line ends of its own are ever gathered.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.session import store_stage

SPLIT = ["src_file", "split"]


def _lines(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    marks = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return reader.text(path).select(
        "value", F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"), (marks % 2).alias("odd"))


def _splits(lines: DataFrame) -> DataFrame:
    """For each split: lines before it in all files, its first `seq`, whether it begins in a quoted field, the header."""
    found = store_stage(lines.groupBy(*SPLIT).agg(
        F.min("seq").alias("first"), F.count("*").alias("lines"), F.sum("odd").alias("marks"),
        F.min_by("value", "seq").alias("header")), "splits")
    unclosed = found.groupBy("src_file").agg((F.sum("marks") % 2).alias("odd")).where("odd = 1").first()
    if unclosed:
        raise ValueError(f"a quoted field is never closed in {unclosed['src_file']}")
    order = Window.orderBy(*SPLIT)
    own = Window.partitionBy("src_file").orderBy("split")
    return found.select(
        *SPLIT, "first", "lines", (F.sum("lines").over(order) - F.col("lines")).alias("before"),
        ((F.sum("marks").over(own) - F.col("marks")) % 2).alias("quoted"), (F.col("marks") > 0).alias("broken"),
        F.regexp_replace(F.first("header").over(own), "^﻿|\r$", "").alias("header"))


def _joined(lines: DataFrame) -> DataFrame:
    """Records whose quoted fields hold line ends, put together from their lines.

    `lines` has those of broken splits, each with its number.
    """
    here = Window.partitionBy(*SPLIT).orderBy("src_row")
    inside = (F.col("quoted") + F.sum("odd").over(here) - F.col("odd")) % 2
    marked = lines.withColumn("inside", inside)
    parts = marked.where("odd = 1 or inside = 1").withColumn(
        "begin", F.last(F.when(F.col("inside") == 0, F.col("src_row")), ignorenulls=True).over(here))
    # A record may begin in one split and end in another.
    earlier = Window.partitionBy("src_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    open_before = parts.groupBy(*SPLIT).agg(F.max("begin").alias("last")).select(
        *SPLIT, F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    whole = parts.join(open_before, SPLIT).withColumn("src_row", F.coalesce("begin", "carried")).groupBy(
        "src_file", "header", "src_row").agg(F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: p["value"]), "\n")
    return marked.where("odd = 0 and inside = 0").select("src_file", "header", "src_row", "value").unionByName(
        whole.select("src_file", "header", "src_row", text.alias("value")))


def read_text(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Comma-separated files with a header line: their columns as text, `src_file` and `src_row`.

    `src_row` is the line on which a record begins, counted over all files in
    order of their path, so it tells which of two records came first.  Fields may
    be quoted; a doubled quote mark inside stands for one, and line ends inside
    belong to the text.  Text keeps its blanks; empty text becomes null.  Files
    may list their columns in different orders; blank lines are skipped.
    """
    lines = _lines(spark, path, glob)
    splits = _splits(lines)
    at = F.col("seq") - F.col("first")
    number = F.when((at >= 0) & (at < F.col("lines")), F.col("before") + at).otherwise(
        F.raise_error(F.lit("the files changed while they were read")).cast("long"))
    placed = lines.join(splits, SPLIT).withColumn("src_row", number).where(
        (F.col("split") > 0) | (F.col("seq") != F.col("first")))
    columns = ["src_file", "header", "src_row", "value"]
    # A split without odd lines that begins inside a quoted field is part of that field.
    broken = F.col("broken") | (F.col("quoted") == 1)
    records = placed.where(~broken).select(*columns)
    if not splits.where(broken).isEmpty():
        records = records.unionByName(_joined(placed.where(broken)).select(*columns))
    return _parsed(records, [r["header"] for r in splits.select("header").distinct().collect()])


def _parsed(records: DataFrame, headers: list[str]) -> DataFrame:
    """Columns of records by the names in their file's header."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header in headers:
        layouts.setdefault(tuple(next(csv.reader([header]), [])), []).append(header)
    names = dict.fromkeys(name for layout in layouts for name in layout)
    text = F.regexp_replace("value", "\r$", "")
    schema = ", ".join(f"c{i} string" for i in range(max(map(len, layouts), default=0) or 1))
    fields = F.from_csv(text, schema, {"escape": '"', "maxCharsPerColumn": "-1"})
    rows = records.where(text != "").select("src_file", "src_row", "header", fields.alias("fields"))

    def column(name: str) -> Column:
        found = [F.when(F.col("header").isin(own), F.col(f"fields.c{layout.index(name)}"))
                 for layout, own in layouts.items() if name in layout]
        value = F.coalesce(*found) if len(layouts) > 1 else F.col(f"fields.c{list(names).index(name)}")
        return F.when(value != "", value).alias(name)

    return rows.select(*map(column, names), "src_file", "src_row")
