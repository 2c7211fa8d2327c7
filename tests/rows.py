"""Helpers for building small test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.sources.schemas import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA


def to_utc(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        if isinstance(timestamp, str)
        else timestamp
    )


def make_action(user_id, kind, time, **overrides) -> tuple:
    """Build a feed row with no load delay; keyword arguments override the column defaults."""
    defaults = dict(
        post_id=10,
        gender=0,
        age=20,
        os="iOS",
        source="ads",
        exp_group=1,
        loaded_at=time,
    )
    row = {
        **defaults,
        **overrides,
        "user_id": user_id,
        "action": kind,
        "time": to_utc(time),
    }
    row["loaded_at"] = to_utc(row["loaded_at"])
    return tuple(row[name] for name in FEED_ACTIONS_SCHEMA.names)


def make_actions(user_id, likes: int, views: int, time, **overrides) -> list[tuple]:
    return [
        make_action(user_id, kind, time, **overrides)
        for kind in ["like"] * likes + ["view"] * views
    ]


def make_message(sender, receiver, time, loaded_at=None) -> tuple:
    return sender, receiver, to_utc(time), to_utc(loaded_at or time)


def readings(
    metric: str, start, values: Iterable, step=timedelta(minutes=15)
) -> list[tuple]:
    """Build one metric reading per time step; a None value leaves a gap in the series."""
    indexed_values = enumerate(values)
    return [
        (metric, to_utc(start) + n * step, float(v))
        for n, v in indexed_values
        if v is not None
    ]


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_feed_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, rows, FEED_ACTIONS_SCHEMA)


def create_messages_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, rows, MESSAGE_ACTIONS_SCHEMA)


def deliver(folder: str, rows: Sequence[tuple], schema: StructType) -> None:
    """Write a new Parquet file to a folder, with a later modification time than existing files."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(folder))
    path = Path(folder, f"part-{file_index:04}.parquet")
    pq.write_table(_to_arrow_table(rows, schema), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


MAY_17, MAY_18, MAY_19 = (date(2022, 5, day) for day in (17, 18, 19))

_SECOND_USER_ATTRS = dict(source="organic", exp_group=2)
TWO_DAYS_OF_FEED = [
    make_action(1, "view", "2022-05-17 10:00"),
    make_action(2, "view", "2022-05-17 11:00", **_SECOND_USER_ATTRS),
    make_action(2, "like", "2022-05-17 11:01", **_SECOND_USER_ATTRS),
    make_action(1, "view", "2022-05-18 00:00", post_id=11),
    make_action(1, "view", "2022-05-18 09:00"),
    make_action(1, "like", "2022-05-18 09:01", post_id=11),
    make_action(2, "view", "2022-05-18 12:00", post_id=12, **_SECOND_USER_ATTRS),
    make_action(
        3,
        "like",
        "2022-05-18 23:59:59",
        post_id=12,
        gender=1,
        age=30,
        os="Android",
        **_SECOND_USER_ATTRS,
    ),
    make_action(1, "view", "2022-05-19 00:00", post_id=13),
]
TWO_DAYS_OF_MESSAGES = [
    make_message(1, 2, "2022-05-17 12:00"),
    make_message(1, 2, "2022-05-18 10:00"),
    make_message(1, 2, "2022-05-18 10:05"),
    make_message(4, 1, "2022-05-18 11:00"),
]


def create_two_day_dfs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return create_feed_df(spark, TWO_DAYS_OF_FEED), create_messages_df(
        spark, TWO_DAYS_OF_MESSAGES
    )
