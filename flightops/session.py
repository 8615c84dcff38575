"""Session helpers: a configured SparkSession and shared scratch locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: The JVM never compiles methods above this many bytes; longer ones run interpreted, several times slower.
METHOD_LIMIT = 8000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "flightops", extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session configured the way the library expects.

    Times are computed zone-independently, but the session zone is pinned to
    UTC so that `timestamp` columns print as the UTC instants they are.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", str(METHOD_LIMIT))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def limit_generated_methods(spark: SparkSession) -> None:
    """Have Spark split generated code that the JVM would not compile, unless the session's limit is lower already."""
    if int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) > METHOD_LIMIT:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(METHOD_LIMIT))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Lineage cuts, stream progress and intermediate tables live below it, so
    they survive the loss of any executor.  Raises when the session has none.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/flightops-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def long_timestamps(spark: SparkSession) -> Iterator[None]:
    """Within this context, Parquet files take timestamps as microseconds in 8 bytes instead of 12 opaque ones.

    They are smaller, quicker to write and read, and have statistics to filter by.
    """
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def store_stage(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """Write `df` once as Parquet below the checkpoint root and return the stored rows.

    For tables with several consumers: each reads only the columns and rows it
    needs, and a lost executor costs a re-read instead of a recomputation.  With
    `key`, the rows are stored in buckets of that column, so that later windows,
    groups and joins by it need no shuffle.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.option("compression", "zstd")
    if key is None:
        with long_timestamps(spark):
            writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    table = f"flightops_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with long_timestamps(spark):
        writer.format("parquet").option("path", path).bucketBy(buckets, key).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # forgets the name; the rows stay in their folder
    return stored


def materialize(df):
    """Write `df` once to the checkpoint folder and return the re-read copy.

    The frame is cached while the reliable checkpoint is written, so its
    plan runs once; afterwards the cache is dropped and every consumer reads
    the same stored rows (which also cuts the lineage).
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored
