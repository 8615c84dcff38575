"""Training-corpus pipeline: from raw documents to a mix of clean, different ones.

Each stage works on all that the one before it kept:

    quality rules -> line removal -> near-duplicate removal
        -> benchmark decontamination -> mixing of sources
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.decontamination import find_passages
from flightops.llm.lines import deduplicate_lines
from flightops.llm.mixing import mix_sources
from flightops.llm.near_duplicates import near_duplicates
from flightops.llm.quality import judge_documents
from flightops.llm.stage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return judge_documents(docs).where("kept").select("row.*")


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen earlier; those left without a word go."""
    kept = deduplicate_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    columns = {c: F.col(f"row.{c}") for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[column.alias(name) for name, column in columns.items()])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the final mix takes."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
