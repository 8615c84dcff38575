"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightops.session import scratch_path


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write `df` once below `spark.checkpoint.dir` and return the stored rows.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
