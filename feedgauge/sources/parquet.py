"""Batch and streaming I/O for Parquet tables with explicit schemas."""

from __future__ import annotations

import posixpath
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from feedgauge.sources.folders import Folder, to_glob_escaped_path

# By default Spark skips files over a week older than the newest, which can miss restored files.
_UNLIMITED_FILE_AGE = "1000000d"

# An extreme value for each type, so that min/max statistics can nearly always prune the file.
_SENTINEL_DEFAULTS = {
    "bigint": "-9223372036854775001L",
    "int": "-2147483001",
    "double": "-1.7E308D",
    "string": "'\U0010ffff'",
    "date": "DATE '9999-12-30'",
    "timestamp": "TIMESTAMP '9999-12-30 00:00:00Z'",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table's declared columns and any partition columns. Files are opened lazily."""
    return spark.read.schema(schema).parquet(path)


def read_validated_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like ``read_table``, but raise if any file has a missing column or a type mismatch.

    Validation runs on the executors and reads little more than the Parquet footers.
    """
    try:
        _validate_schema(spark.read.parquet(path, mergeSchema=True), schema, path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatchError(
            f"{path}: its files disagree on a column's type"
        ) from error
    for (file_path,) in _find_files_missing_columns(
        spark, path, schema
    ).toLocalIterator():
        _validate_schema(
            spark.read.parquet(to_glob_escaped_path(file_path)), schema, file_path
        )
    return read_table(spark, path, schema)


def _validate_schema(df: DataFrame, schema: StructType, path: str) -> None:
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")


def _find_files_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return the paths of files that may be missing a column, which schema merging would hide.

    Spark fills a missing column with its declared default, so this declares a sentinel default
    for each column and looks for files that return it.
    """
    defaults = {
        field: _SENTINEL_DEFAULTS[field.dataType.simpleString()] for field in schema
    }
    sentinel_schema = StructType(
        [
            StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": v})
            for f, v in defaults.items()
        ]
    )
    has_sentinel = reduce(
        or_, (F.col(f.name) == F.expr(value) for f, value in defaults.items())
    )
    return (
        read_table(spark, path, sentinel_schema)
        .filter(has_sentinel)
        .select("_metadata.file_path")
        .distinct()
    )


def read_all_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an output directory recursively, returning an empty DataFrame if it doesn't exist."""
    paths = [path] if Folder(spark, path).holds(".") else []
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, oldest first, regardless of age."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream, including files that are added later."""
    reader = file_stream_reader(spark, files_per_batch).schema(schema)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)
