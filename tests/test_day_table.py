from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedgauge.plans.running_totals import add_stored_counts
from feedgauge.sources.day_table import DayPartitionedTable
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import DATE, LONG, STRING, schema
from tests.compare import assert_rows_equal
from tests.rows import MAY_17, MAY_18, MAY_19, create_df

COUNTS_SCHEMA = schema(day=DATE, name=STRING, count=LONG)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def table(spark, folder):
    return DayPartitionedTable(spark, f"{folder}/table", COUNTS_SCHEMA, "day")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, COUNTS_SCHEMA)


def add(matched):
    return matched.withColumns(add_stored_counts("count"))


def list_partition_files(table, day):
    return set(Path(table.path, f"day={day}").iterdir())


def test_missing_table_reads_as_empty(table):
    assert table.read().dtypes == [
        ("day", "date"),
        ("name", "string"),
        ("count", "bigint"),
    ]
    assert_rows_equal(table.read(), [])


def test_replace_days_does_not_rewrite_other_partitions(table, rows):
    table.append(
        rows((MAY_17, "a", 1), (MAY_18, "a", 2), (MAY_18, "b", 2), (MAY_19, "a", 3))
    )
    files_before = list_partition_files(table, MAY_17)
    table.replace_days(rows((MAY_18, "c", 9)), [MAY_18, MAY_19])
    assert_rows_equal(table.read(), [(MAY_17, "a", 1), (MAY_18, "c", 9)])
    assert table.days_with_rows([MAY_18, MAY_19]) == {MAY_18}
    assert list_partition_files(table, MAY_17) == files_before


def test_failed_job_leaves_no_partial_partition(spark, table, rows):
    table.append(rows((MAY_17, "a", 1)))
    failing_df = spark.range(0, 8, numPartitions=8).select(
        F.lit(MAY_18).alias("day"),
        F.when(F.col("id") == 7, F.raise_error("lost")).otherwise("a").alias("name"),
        F.col("id").alias("count"),
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_days(failing_df, [MAY_17, MAY_18])
    assert_rows_equal(table.read(), [(MAY_17, "a", 1)])


def test_upsert_matches_null_keys_and_rewrites_only_changed_partitions(
    spark, table, rows
):
    table.upsert(
        rows((MAY_17, "a", 1), (MAY_18, None, 2), (MAY_18, "b", 3)), ["day", "name"]
    )
    files_before = list_partition_files(table, MAY_17)
    updates_df = rows((MAY_17, "a", 1), (MAY_18, None, 5), (MAY_19, "c", 6))
    for _ in range(2):
        assert table.upsert(updates_df, ["day", "name"], load_id="retried") == {
            MAY_18,
            MAY_19,
        }
    assert table.upsert(updates_df, ["day", "name"], load_id="nothing new") == set()
    expected = [(MAY_17, "a", 1), (MAY_18, None, 5), (MAY_18, "b", 3), (MAY_19, "c", 6)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(
        spark.read.parquet(table.path).select(*COUNTS_SCHEMA.names), expected
    )
    assert list_partition_files(table, MAY_17) == files_before


def test_upsert_can_move_the_only_row_out_of_a_partition(table, rows):
    table.upsert(rows((MAY_18, "a", 1)), ["name"])
    table.upsert(rows((MAY_17, "a", 1)), ["name"], add)
    assert_rows_equal(table.read(), [(MAY_17, "a", 2)])


def test_upsert_is_idempotent_when_retried_after_later_loads(table, rows):
    for load_id in ("first/load", "second", "first/load"):
        table.upsert(rows((MAY_17, "a", 1)), ["name"], add, load_id)
    assert_rows_equal(table.read(), [(MAY_17, "a", 2)])


def test_upsert_tolerates_cache_eviction(table, rows, monkeypatch):
    monkeypatch.setattr("feedgauge.sources.day_table.cached", nullcontext)
    table.upsert(rows((MAY_18, "a", 1), (MAY_19, "b", 1)), ["name"], add)
    table.upsert(rows((MAY_17, "a", 1), (MAY_19, "b", 1)), ["name"], add)
    assert_rows_equal(table.read(), [(MAY_17, "a", 2), (MAY_19, "b", 2)])


def stop_while_noting(original):
    def write_truncated_and_crash(folder, name, text=""):
        original(folder, name, text[: len(text) // 2])
        raise SimulatedCrash

    return write_truncated_and_crash


def stop_with_days_lost(original):
    def replace_partially_and_crash(table, rows, days):
        original(table, rows.filter(F.col("day") == MAY_19), days)
        raise SimulatedCrash

    return replace_partially_and_crash


def stop_before_recording(original):
    def replace_and_crash(table, rows, days):
        original(table, rows, days)
        raise SimulatedCrash

    return replace_and_crash


@pytest.mark.parametrize(
    ("owner", "method", "stop"),
    [
        (Folder, "write_note", stop_while_noting),
        (DayPartitionedTable, "_replace", stop_with_days_lost),
        (DayPartitionedTable, "_replace", stop_before_recording),
    ],
)
def test_interrupted_upsert_does_not_double_count_or_lose_rows(
    table, rows, monkeypatch, owner, method, stop
):
    table.upsert(
        rows((MAY_17, "a", 1), (MAY_18, "b", 1), (MAY_18, "c", 1)), ["name"], add, "one"
    )
    updates_df = rows((MAY_17, "a", 10), (MAY_18, "b", 10), (MAY_19, "d", 10))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, stop(getattr(owner, method)))
        table.upsert(updates_df, ["name"], add, "two")
    assert_rows_equal(
        table.read(), [(MAY_17, "a", 1), (MAY_18, "b", 1), (MAY_18, "c", 1)]
    )
    assert_rows_equal(table.read([MAY_17, MAY_19]), [(MAY_17, "a", 1)])
    table.upsert(updates_df, ["name"], add, "two")
    expected = [
        (MAY_17, "a", 11),
        (MAY_18, "b", 11),
        (MAY_18, "c", 1),
        (MAY_19, "d", 10),
    ]
    assert_rows_equal(table.read(), expected)


def test_reregistering_table_exposes_new_partitions_to_sql(spark, table, rows):
    table.register("day_counts")
    table.append(rows((MAY_17, "a", 1), (MAY_18, "a", 2)))
    table.register("day_counts")
    assert_rows_equal(
        spark.sql("SELECT day, count FROM day_counts"), [(MAY_17, 1), (MAY_18, 2)]
    )
