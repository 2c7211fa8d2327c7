"""Text exports of the feed log: nine tab-separated fields per line, unquoted, ``\\N`` for null."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedgauge.sources.parquet import file_stream_reader
from feedgauge.sources.schemas import FEED_ACTIONS_SCHEMA, STRING, TIMESTAMP

EXPORTED_ACTIONS_SCHEMA = StructType(
    [field for field in FEED_ACTIONS_SCHEMA if field.name != "loaded_at"]
)

# Parse statuses. Blank lines and headers are expected and skipped; malformed lines are rejected.
STATUS_OK = "ok"
BLANK, HEADER = SKIPPED = ("blank", "header")
BAD_SHAPE, BAD_VALUE = REJECTED = ("bad_shape", "bad_value")

_NULL_MARKER = "\\N"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files arriving in ``folder`` as a stream of ``(file_name, line)`` rows."""
    lines_df = file_stream_reader(spark, files_per_batch).text(folder)
    # Spark reports a URI-encoded name. Escape literal plus signs so they aren't decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines_df.select(file_name.alias("file_name"), F.col("value").alias("line"))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into a status and nine typed columns, which are null unless it is valid.

    Malformed lines never fail the job. Spark's CSV reader isn't used because it accepts padded
    numbers and loosely formatted timestamps, which indicate corruption in an export.
    """
    split_df = lines_df.withColumn("fields", F.split("line", "\t"))
    raw_cols = {
        field.name: F.get("fields", index)
        for index, field in enumerate(EXPORTED_ACTIONS_SCHEMA)
    }
    typed_df = split_df.withColumns(
        {f.name: _cast_field(raw_cols[f.name], f) for f in EXPORTED_ACTIONS_SCHEMA}
    )
    cast_failed = reduce(
        or_,
        (
            F.col(name).isNull() & (raw != _NULL_MARKER)
            for name, raw in raw_cols.items()
        ),
    )
    status = (
        F.when(F.col("line").isNull() | (F.col("line") == ""), BLANK)
        .when(F.col("line") == "\t".join(EXPORTED_ACTIONS_SCHEMA.names), HEADER)
        .when(F.size("fields") != len(EXPORTED_ACTIONS_SCHEMA), BAD_SHAPE)
        .when(cast_failed | F.col("time").isNull(), BAD_VALUE)
        .otherwise(STATUS_OK)
    )
    value_cols = (
        F.when(F.col("status") == STATUS_OK, F.col(name)).alias(name)
        for name in raw_cols
    )
    return typed_df.withColumn("status", status).select(
        *lines_df.columns, "status", *value_cols
    )


def _cast_field(raw: Column, field: StructField) -> Column:
    """Cast ``raw`` to the field's type, returning null for the null marker or an invalid value."""
    if field.dataType == STRING:
        return F.when(raw != _NULL_MARKER, raw)
    if field.dataType == TIMESTAMP:
        return F.when(
            raw.rlike(_TIMESTAMP_PATTERN), F.concat(raw, F.lit("Z")).try_cast(TIMESTAMP)
        )
    return F.when(raw.rlike(_INTEGER_PATTERN), raw.try_cast(field.dataType))
