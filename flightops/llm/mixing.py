"""Sampling of documents so that their sources reach target weights.

Targets share the corpus's size by source weight.  A source may be repeated at
most a few times; what it cannot take is shared among the others.  Within a
source whole epochs come first; the rest is drawn by Efraimidis-Spirakis
sampling: every document gets an exponential key whose rate is its quality
weight, and documents are taken in key order until the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.llm.stage import stored

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
ROWS_PER_PART = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, words: Column) -> Column:
    """From 0.5 for texts with a symbol to every other word, or more, up to 1 for those without."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.greatest(F.lit(0.5), 1 - symbols / F.greatest(words, F.lit(1)))


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Add `target` to the table of sources (source, source_size).

    Weights go to sources in code-point order, null last, and repeat.  Targets
    are min(most * size, level * weight), at the level where they add up to the
    size of all: sources are filled in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * most
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level)
    chosen = F.max(F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))).over(everything)
    return (levels.withColumn("chosen", chosen)
            .withColumn("target", F.least(limit.cast("double"), F.col("chosen") * F.col("weight")))
            .drop("weight", "level", "chosen"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = SOURCE_WEIGHTS, most: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document a mix with the wanted source weights takes.

    Returns one row per input row: doc_id, source, size (words; null text: 0),
    source_size, target (of its source, in words) and taken (repeats counted).
    The last document drawn from a source gives only the words still missing,
    so each source meets its rounded target.  No document is taken more than
    `most` times.  Keys depend on id and seed alone, so reruns agree.
    """
    size = word_count(F.col(text))
    key = F.xxhash64(F.lit(seed), F.col(doc_id))
    uniform = (F.pmod(key, F.lit(1 << 52)) + 0.5) / (1 << 52)
    sized = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"),
        (1 - F.pow(uniform, 1 / quality_weight(F.col(text), size))).alias("draw")), "sizes")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources, weights, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")), "targets")

    # `draw` rises with the exponential key (it is 1 - exp(-key)), so equal steps of it cut a source
    # of any size into parts that are summed first and ordered on their own.
    planned = plan.withColumnRenamed("source", "name")
    dealt = sized.join(planned, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "part", F.floor(F.col("draw") * F.ceil(F.col("rows") / ROWS_PER_PART)))
    sums = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("name"), F.col("part").alias("number"),
                          F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    drawn = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    return (dealt.join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("number")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + drawn).cast("long").alias("taken")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document for the wanted mix of sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
