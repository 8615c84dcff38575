"""Scan raw tables with a declared schema.

`read_table` accepts Parquet or header CSV (including the registry `.txt`
files), checks that required columns exist, casts every column by name to its
declared type and fills absent optional columns with typed nulls.  Whole numbers
may be written `1435.0`.  `import_tables` turns delivered text files into the
Parquet tables that the jobs read.

With `with_order=True` the reader adds the two file-order columns
`FILE_ORDER` = (`src_file`, `src_row`): the file path and the row index
inside that file (of text files, the line).  They give "first reported" its meaning for deduplication
without funnelling rows through one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DoubleType, IntegerType, LongType, StringType, StructType,
)

from flightops import schemas
from flightops.session import limit_generated_methods
from flightops.sources.text import read_text

FILE_ORDER = ["src_file", "src_row"]


def _fmt_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.lower().rstrip("/")
    if lowered.endswith(".csv") or lowered.endswith(".txt"):
        return "csv"
    return "parquet"


def _cast(col: Column, source_type: DataType, target: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target, (IntegerType, LongType)):
        kind = target.simpleString()
        return F.coalesce(F.trim(col).try_cast(kind), F.trim(col).try_cast("double").try_cast(kind))
    if isinstance(source_type, StringType) and isinstance(target, DoubleType):
        number = F.trim(col).try_cast("double")
        return F.when(~F.isnan(number), number)
    if source_type == target:
        return col
    return col.try_cast(target.simpleString())


def conform(df: DataFrame, schema: StructType, required: list[str] = (),
            keep: list[str] = ()) -> DataFrame:
    """Select `schema`'s columns from `df` by name and cast them.

    Names are matched after replacing spaces and hyphens by underscores.
    Missing required columns raise `ValueError`; missing optional ones become
    typed nulls.  Columns listed in `keep` are carried through unchanged.
    """
    present = {f.name.strip().replace(" ", "_").replace("-", "_"): f for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = present[field.name]
            cols.append(_cast(F.col(f"`{src.name}`"), src.dataType, field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def read_table(spark: SparkSession, path: str, schema: StructType,
               required: list[str] = (), fmt: str | None = None,
               with_order: bool = False, glob: str | None = None) -> DataFrame:
    """Read one table at `path` (a file or folder) to the declared `schema`."""
    kind = _fmt_of(path, fmt)
    if kind == "csv":
        return conform(read_text(spark, path, glob), schema, required, FILE_ORDER if with_order else [])
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.format(kind).load(path)
    if with_order:
        raw = raw.withColumn("src_file", F.col("_metadata.file_path")) \
                 .withColumn("src_row", F.col("_metadata.row_index"))
    return conform(raw, schema, required, FILE_ORDER if with_order else [])


@dataclass
class FlightTables:
    """The five raw inputs of the flight-operations jobs."""

    flight_records: DataFrame
    airport_lookup: DataFrame
    airport_mapping: DataFrame
    aircraft_registry: DataFrame
    aircraft_types: DataFrame


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`, in any store that Spark reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path`, in any store that Spark reads, is a folder."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(location) and store.getFileStatus(location).isDirectory()


def load_tables(spark: SparkSession, folder: str, suffix: str = ".parquet",
                needed: tuple[str, ...] | list[str] = ()) -> FlightTables:
    """Load the five inputs from `folder/<name><suffix>`.

    Flight records carry their file-order columns; the small tables do not.
    `needed` names further columns that the flight records must have.  The jobs
    over these tables make wide rows, so the session's limit on generated methods
    is lowered to what the JVM compiles.
    """
    limit_generated_methods(spark)

    def one(name: str, with_order: bool = False) -> DataFrame:
        schema, required = schemas.TABLE_SCHEMAS[name]
        if name == "flight_records":
            required = [*required, *(c for c in needed if c not in required)]
        return read_table(spark, f"{folder.rstrip('/')}/{name}{suffix}", schema,
                          required, with_order=with_order)

    return FlightTables(
        flight_records=one("flight_records", with_order=True),
        airport_lookup=one("airport_lookup"),
        airport_mapping=one("airport_mapping"),
        aircraft_registry=one("aircraft_registry"),
        aircraft_types=one("aircraft_types"),
    )


#: Rows in each file that `import_tables` writes.
FILE_ROWS = 4_000_000


def import_tables(spark: SparkSession, source: str, target: str, file_rows: int = FILE_ROWS) -> None:
    """Write the delivered text files of all five inputs as typed Parquet tables.

    `source` has each table as `<name>.csv` or `<name>.txt`, a file or a folder
    of files; `target` gets `<name>.parquet`.  Rows keep their order: each output
    file holds a run of `file_rows` lines, so jobs that prefer the first of
    several records choose as they would from the text.
    """
    for name, (schema, required) in schemas.TABLE_SCHEMAS.items():
        found = [path for path in (f"{source.rstrip('/')}/{name}.{end}" for end in ("csv", "txt")) if exists(spark, path)]
        if len(found) != 1:
            raise FileNotFoundError(f"{source} needs one of {name}.csv and {name}.txt")
        rows = read_table(spark, found[0], schema, required, with_order=True)
        last = rows.agg(F.max("src_row")).first()[0] or 0
        ordered = rows.repartitionById(last // file_rows + 1, F.floor(F.col("src_row") / file_rows).cast("int"))
        ordered.sortWithinPartitions("src_row").drop(*FILE_ORDER).write.parquet(f"{target.rstrip('/')}/{name}.parquet")
