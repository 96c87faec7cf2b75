"""Scans of landed trip files and conformance to the declared trip schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from zonecast.config import TRIP_COLUMNS, TRIP_SCHEMA

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: Files whose stored schema is looked up at the same time.
FOOTERS_AT_ONCE = 16

#: What a field must look like to be read as a number or time; anything else is NULL.
INTEGER_FIELD = r"^[+-]?[0-9]+$"
TIMESTAMP_FIELD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DECIMAL_FIELD = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


class EmptyLandingFolder(FileNotFoundError):
    """Raised when a landing folder holds no file of the expected kind."""


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a trip table stored as Parquet (a file or a folder), stored types kept."""
    return spark.read.parquet(path)


def landed_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """Paths of the files of a landing folder whose names end in ``suffix``, sorted; none if there is no folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = store.listStatus(path) if store.exists(path) else []
    return sorted(f.getPath().toString() for f in found if f.isFile() and f.getPath().getName().endswith(suffix))


def scan_landing_parquet(spark: SparkSession, folder: str, file_col: str = "source_file") -> DataFrame:
    """All ``*.parquet`` files of a landing folder as one table.

    Columns keep their stored names and physical types; ``file_col`` is the name of
    the file that carried each row, taken from the scan's file metadata.  Other files
    in the folder are ignored.  A folder without a Parquet file is an error.
    """
    if not landed_files(spark, folder):
        raise EmptyLandingFolder(f"no Parquet file in landing folder {folder}")
    df = spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)
    if file_col in df.columns:
        df = df.drop(file_col)
    # Zone-free Parquet timestamps read as TIMESTAMP_NTZ; in the UTC session the jobs
    # run in, TIMESTAMP holds the same wall-clock value and is what later stages use.
    cols = [
        F.col(f.name).cast(T.TimestampType()).alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols, F.col("_metadata.file_name").alias(file_col))


def read_landed_trips(spark: SparkSession, folder: str, schema: T.StructType = TRIP_SCHEMA, file_col: str = "source_file") -> DataFrame:
    """All Parquet files of a landing folder as trips with the declared columns and types.

    Files may store a column under different types, in another order, or with further columns
    beside it.  Those of one stored schema are read together and cast to the declared types;
    ``file_col`` is the name of the file that carried each row.  A folder without a Parquet file
    is an error."""
    files = landed_files(spark, folder)
    if not files:
        raise EmptyLandingFolder(f"no Parquet file in landing folder {folder}")
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        stored = list(pool.map(lambda f: spark.read.parquet(f).schema, files))
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for file, kind in zip(files, stored):
        groups.setdefault(kind.json(), (kind, []))[1].append(file)
    parts = [
        spark.read.schema(kind).parquet(*own).select(*_declared(kind.names, schema), F.col("_metadata.file_name").alias(file_col))
        for kind, own in groups.values()
    ]
    return reduce(DataFrame.union, parts)


def _declared(stored: list[str], schema: T.StructType) -> list[Column]:
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"trip rows lack declared columns: {missing}")
    return [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]


def conform_trips(df: DataFrame, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Extra columns are discarded.  NULL stays NULL, NaN stays NaN, text is untouched
    and zone-free timestamps keep their wall-clock value (in a UTC session).  A value
    that its declared type can't hold becomes NULL.
    """
    return df.select(*_declared(df.columns, schema))


def csv_value(text: Column, kind: T.DataType) -> Column:
    """A CSV field as a value of its declared type; NULL if it is empty or no such value."""
    if isinstance(kind, T.StringType):
        return F.when(text != "", text)
    if isinstance(kind, T.NumericType):
        return F.when(text.rlike(INTEGER_FIELD if isinstance(kind, T.IntegralType) else DECIMAL_FIELD), text.try_cast(kind))
    # The pattern keeps out what the cast would read too, such as a date alone.
    return F.when(text.rlike(TIMESTAMP_FIELD), text.try_cast(kind))


def read_trip_csv(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = TRIP_SCHEMA,
    pattern: str | None = None,
) -> DataFrame:
    """Read landed CSV trip files with a header and the declared schema.

    Fields bind by position and types are never inferred.  A field that is not a
    valid value of its type becomes NULL while the other fields of its line are kept;
    missing trailing fields are NULL and fields beyond the schema are ignored.  Blank
    lines yield no row.  Every file of the folder (or those matching ``pattern``) is
    read, including files in sub-folders; an empty folder is an error.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("multiLine", False)
    )
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    try:
        df = reader.csv(folder)
        files = df.inputFiles()
    except AnalysisException as exc:
        raise EmptyLandingFolder(f"no CSV file in landing folder {folder}") from exc
    if not files:
        raise EmptyLandingFolder(f"no CSV file in landing folder {folder}")
    return df.select(*[csv_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The landed trips of a folder: its Parquet files if it has any, otherwise its CSV files."""
    if landed_files(spark, folder):
        return read_landed_trips(spark, folder)
    return read_trip_csv(spark, folder, pattern="*.csv")


__all__ = [
    "EmptyLandingFolder",
    "TRIP_COLUMNS",
    "conform_trips",
    "read_landed_trips",
    "read_trip_csv",
    "read_trip_table",
    "scan_landing",
    "scan_landing_parquet",
]
