from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.operators import logs, quality
from feedgauge.periods import Buckets, Days
from feedgauge.plans import ingest, running_totals
from feedgauge.sources import exports
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.parquet import (
    SchemaMismatchError,
    read_validated_table,
    read_table,
)
from feedgauge.sources.schemas import (
    EXPORT_LINES_SCHEMA,
    FEED_ACTIONS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    NOTICES_SCHEMA,
)
from tests.compare import assert_rows_equal
from tests.rows import (
    MAY_17,
    MAY_18,
    TWO_DAYS_OF_FEED,
    TWO_DAYS_OF_MESSAGES,
    make_action,
    to_utc,
    deliver,
    create_feed_df,
    create_df,
    make_message,
    create_messages_df,
)

VALID_FIELDS = [
    "007",
    "-5",
    " view",
    "2022-05-18 07:05:00",
    "\\N",
    "20",
    "",
    "\\N",
    "1",
]
VALID_PARSED_VALUES = (
    7,
    -5,
    " view",
    to_utc("2022-05-18 07:05"),
    None,
    20,
    "",
    None,
    1,
)


def make_export_line(**overrides):
    return "\t".join(
        {
            **dict(zip(exports.EXPORTED_ACTIONS_SCHEMA.names, VALID_FIELDS)),
            **overrides,
        }.values()
    )


# Synthetic invalid export lines, mapped to their expected parse status.
EXPECTED_STATUS_BY_LINE = {
    None: "blank",
    "": "blank",
    "\t".join(exports.EXPORTED_ACTIONS_SCHEMA.names): "header",
    " ": "bad_shape",
    make_export_line() + "\t": "bad_shape",
    make_export_line().replace("\t", ","): "bad_shape",
    **{
        make_export_line(age=age): "bad_value"
        for age in ("", " 31", "+3", "2.0", "２４", "-", str(2**31))
    },
    make_export_line(user_id=str(2**63)): "bad_value",
    make_export_line(exp_group="1\n"): "bad_value",
    make_export_line(time="\\N"): "bad_value",
    make_export_line(time="2022-02-30 00:00:00"): "bad_value",
    make_export_line(time="2022-05-18 24:00:00"): "bad_value",
    make_export_line(time="2022-05-18 23:59:60"): "bad_value",
    make_export_line(time="2022-05-18T07:05:00"): "bad_value",
    make_export_line(time="2022-5-18 07:05:00"): "bad_value",
    make_export_line(time="0000-01-01 00:00:00"): "bad_value",
}


def test_parse_lines_returns_values_only_for_valid_lines(spark):
    lines_df = create_df(
        spark,
        [(line,) for line in (make_export_line(), *EXPECTED_STATUS_BY_LINE)],
        "line string",
    )
    invalid_rows = [
        (line, status, *[None] * 9) for line, status in EXPECTED_STATUS_BY_LINE.items()
    ]
    assert_rows_equal(
        exports.parse_lines(lines_df),
        [(make_export_line(), "ok", *VALID_PARSED_VALUES), *invalid_rows],
    )


def test_parse_lines_accepts_integer_boundary_values(spark):
    line = make_export_line(
        user_id=str(-(2**63)), post_id="0" * 40 + "9", age=str(2**31 - 1)
    )
    parsed_df = exports.parse_lines(create_df(spark, [(line,)], "line string"))
    assert_rows_equal(
        parsed_df.select("user_id", "post_id", "age"), [(-(2**63), 9, 2**31 - 1)]
    )


def test_export_store_round_trips_boundary_timestamps(spark, folder):
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    store = ingest.ExportStore(spark, folder)
    store.load(
        create_df(
            spark,
            [(1, "a.tsv", make_export_line(time=ts)) for ts in timestamps],
            EXPORT_LINES_SCHEMA,
        ),
        "one",
    )
    assert_rows_equal(
        store.read("actions").select("time"), [(to_utc(ts),) for ts in timestamps]
    )


def test_export_reload_is_idempotent_and_preserves_other_loads(spark, folder):
    store = ingest.ExportStore(spark, folder)
    monday_lines = [
        (1, "a.tsv", make_export_line()),
        (2, "a.tsv", make_export_line()),
        (3, "a.tsv", "cut"),
        (4, "a.tsv", None),
    ]
    for load_id, lines in (
        ("mon", monday_lines),
        ("tue", [(5, "b.tsv", make_export_line())]),
        ("mon", monday_lines),
    ):
        store.load(create_df(spark, lines, EXPORT_LINES_SCHEMA), load_id)
    origins = [(1, "a.tsv"), (2, "a.tsv"), (5, "b.tsv")]
    assert_rows_equal(
        store.read("actions"),
        [(*origin, "ok", *VALID_PARSED_VALUES) for origin in origins],
    )
    assert_rows_equal(store.read("quarantine"), [(3, "a.tsv", "cut", "bad_shape")])
    assert_rows_equal(store.file_counts(), [("a.tsv", 2, 1, 1), ("b.tsv", 1, 0, 0)])


def test_archive_keeps_all_rows_sorted_by_time_and_supports_partition_pruning(
    spark, folder
):
    feed_rows = [
        *reversed(TWO_DAYS_OF_FEED),
        *TWO_DAYS_OF_FEED,
        make_action(None, None, "1970-01-01"),
    ]
    deliver(f"{folder}/feed", feed_rows, FEED_ACTIONS_SCHEMA)
    deliver(f"{folder}/messages", TWO_DAYS_OF_MESSAGES, MESSAGE_ACTIONS_SCHEMA)
    for _ in range(2):
        ingest.archive_logs(
            spark, f"{folder}/feed", f"{folder}/messages", f"{folder}/archive"
        )

    archived_df = read_table(spark, f"{folder}/archive/feed", FEED_ACTIONS_SCHEMA)
    assert_rows_equal(archived_df.drop("event_date"), feed_rows)
    for path in Path(folder, "archive").rglob("*.parquet"):
        times = pq.ParquetFile(path).read(["time"])["time"].to_pylist()
        assert times == sorted(times)

    # Corrupt a file in another date partition to verify that it is never read.
    next(
        Path(folder, f"archive/feed/event_date={MAY_18}").glob("*.parquet")
    ).write_text("damaged")
    assert logs.filter_time_range(archived_df, Days(MAY_17, MAY_17)).count() == 6


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (
            lambda df: df.drop("receiver_id"),
            "receiver_id should be bigint but is missing",
        ),
        (
            lambda df: df.withColumn("time", F.lit("x")),
            "time should be timestamp but is string",
        ),
    ],
)
def test_archive_rejects_schema_mismatch_before_writing(
    spark, folder, change, complaint
):
    deliver(f"{folder}/feed", TWO_DAYS_OF_FEED, FEED_ACTIONS_SCHEMA)
    change(create_messages_df(spark, TWO_DAYS_OF_MESSAGES)).write.parquet(
        f"{folder}/messages"
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        ingest.archive_logs(
            spark, f"{folder}/feed", f"{folder}/messages", f"{folder}/archive"
        )
    assert not Path(folder, "archive").exists()


@pytest.mark.parametrize(
    ("receiver", "complaint"),
    [
        ("", "receiver_id should be bigint but is missing"),
        (", receiver_id int", "disagree"),
    ],
)
def test_archive_rejects_schema_mismatch_in_last_file(
    spark, folder, receiver, complaint
):
    deliver(f"{folder}/feed", TWO_DAYS_OF_FEED, FEED_ACTIONS_SCHEMA)
    deliver(f"{folder}/messages", TWO_DAYS_OF_MESSAGES, MESSAGE_ACTIONS_SCHEMA)
    invalid_schema = StructType.fromDDL(
        f"user_id long, time timestamp, loaded_at timestamp{receiver}"
    )
    row = 1, to_utc("2022-05-18"), to_utc("2022-05-18"), 2
    deliver(f"{folder}/messages", [row[: len(invalid_schema)]], invalid_schema)
    with pytest.raises(SchemaMismatchError, match=complaint):
        ingest.archive_logs(
            spark, f"{folder}/feed", f"{folder}/messages", f"{folder}/archive"
        )
    assert not Path(folder, "archive").exists()


def test_nulls_and_extreme_values_are_not_treated_as_missing_columns(spark, folder):
    rows = [make_message(-9223372036854775001, None, "9999-12-30")]
    deliver(f"{folder}/a log", rows, MESSAGE_ACTIONS_SCHEMA)
    assert_rows_equal(
        read_validated_table(spark, f"{folder}/a log", MESSAGE_ACTIONS_SCHEMA), rows
    )


def test_outbox_append_does_not_read_existing_notices_or_write_empty_partitions(
    spark, folder
):
    # Synthetic chat notices. The stored files are corrupted below to verify that they are never read.
    notices = [(key, "ops", to_utc("2022-05-18"), "hello") for key in "abc"]
    outbox = Outbox(spark, folder)
    for count in (1, 2, 2):
        outbox.add(create_df(spark, notices[:count], NOTICES_SCHEMA))
    for path in Path(folder, "notices").rglob("*.parquet"):
        path.write_text("damaged")
    existing_partitions = set(Path(folder, "notices").glob("append=*"))
    outbox.add(create_df(spark, notices, NOTICES_SCHEMA))
    (new_partition,) = (
        set(Path(folder, "notices").glob("append=*")) - existing_partitions
    )
    assert len(existing_partitions) == 2
    assert_rows_equal(spark.read.parquet(str(new_partition)), notices[2:])


def test_outbox_keeps_first_complete_request_per_key(spark, folder):
    # Synthetic chat notices.
    early = to_utc("2022-05-18 10:00")
    late = to_utc("2022-05-18 10:05")
    existing_notice = ("a", "ops", late, "stored")
    accepted = [
        ("b", "ops", early, "Z\nline"),
        ("B", "ops", late, ""),
        ("c", "ops", late, "whole"),
    ]
    rejected = [
        ("a", "ops", early, "earlier than the stored one"),
        ("b", "ops", early, "a"),
        ("b", "zoo", early, "A"),
        ("b", "all", late, "A"),
        ("c", None, early, "no channel"),
        ("d", "ops", early, None),
        (None, "ops", early, "no key"),
    ]
    outbox = Outbox(spark, folder)
    for requests in (
        [existing_notice],
        rejected + accepted + accepted,
        rejected + accepted,
    ):
        outbox.add(create_df(spark, requests, NOTICES_SCHEMA))
    assert_rows_equal(outbox.notices(), [existing_notice, *accepted])


def test_outbox_ignores_uncommitted_task_output_from_interrupted_append(spark, folder):
    # A synthetic chat notice, written where a completed task of a killed job leaves its output.
    notice = ("a", "ops", to_utc("2022-05-18"), "hello")
    for append_dir in ("notices", "notices/append=stopped"):
        deliver(
            f"{folder}/{append_dir}/_temporary/0/task_1_0001_m_000000",
            [notice],
            NOTICES_SCHEMA,
        )
    outbox = Outbox(spark, folder)
    outbox.add(create_df(spark, [notice], NOTICES_SCHEMA))
    assert_rows_equal(outbox.notices(), [notice])


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_running_totals_are_idempotent_and_independent_of_load_order(
    spark, folder, order
):
    loads = [
        [make_action(1, "view", "2022-05-18", source=None)] * 2
        + [make_action(2, None, "2022-05-18")],
        [make_action(1, "like", "2022-05-17", source=None)]
        + [make_action(None, "like", "2022-05-18", post_id=7)],
    ]
    users = running_totals.first_seen_table(spark, f"{folder}/users")
    posts = running_totals.post_totals_table(spark, f"{folder}/posts")
    for load_index in order:
        running_totals.upsert_first_seen(
            create_feed_df(spark, loads[load_index]), users
        )
        running_totals.upsert_post_totals(
            create_feed_df(spark, loads[load_index]), str(load_index), posts
        )
    may_17_ts = to_utc("2022-05-17")
    may_18_ts = to_utc("2022-05-18")
    assert_rows_equal(
        users.read(), [(1, None, may_17_ts, MAY_17), (2, "ads", may_18_ts, MAY_18)]
    )
    assert_rows_equal(
        posts.read(),
        [(10, may_17_ts, 2, 1, 0.5, MAY_17), (7, may_18_ts, 0, 1, None, MAY_18)],
    )


def test_audit_counts_row_under_each_failed_check(spark):
    null_fields = dict(post_id=None, os=None)
    feed_rows = [
        make_action(
            None,
            "VIEW",
            "2022-05-18 10:00",
            loaded_at="2022-05-19 05:00",
            **null_fields,
        ),
        make_action(
            None,
            "VIEW",
            "2022-05-18 10:00",
            loaded_at="2022-05-18 09:00",
            **null_fields,
        ),
        make_action(1, None, "2022-05-18 10:00"),
        make_action(1, "view", "2022-05-18 10:00"),
    ]
    message_rows = [make_message(1, None, "2022-05-17")]
    assert_rows_equal(
        quality.audit_logs(
            create_feed_df(spark, feed_rows), create_messages_df(spark, message_rows)
        ),
        [
            ("feed", MAY_18, 4, 2, 2, 3, 1, 1, 1),
            ("messages", MAY_17, 1, 0, 1, 0, 0, 0, 0),
        ],
    )


def test_outages_are_clipped_to_range_and_empty_log_is_one_outage(spark):
    def to_timestamp(time):
        return to_utc(f"2022-05-18 {time}")

    times = ("09:59:59", "10:15", "10:44:59.999999", "11:15", "12:00")
    feed_df = create_feed_df(
        spark, [make_action(None, None, to_timestamp(time)) for time in times]
    )
    assert_rows_equal(
        quality.find_outages(
            feed_df,
            create_messages_df(spark, []),
            Buckets(to_timestamp("10:00"), to_timestamp("12:00")),
        ),
        [
            ("feed", to_timestamp("10:00"), to_timestamp("10:15"), 1),
            ("feed", to_timestamp("10:45"), to_timestamp("11:15"), 2),
            ("feed", to_timestamp("11:30"), to_timestamp("12:00"), 2),
            ("messages", to_timestamp("10:00"), to_timestamp("12:00"), 8),
        ],
    )


def test_previews_sort_nulls_last_and_give_duplicates_distinct_row_numbers(spark):
    df = create_df(
        spark,
        [("a", None), ("a", 2), ("a", 2), ("a", 1), ("b", None)],
        "k string, n int",
    )
    first_n_df = logs.first_n_rows(df, ["n"], count=3)
    assert_rows_equal(first_n_df, [(1, "a", 1), (2, "a", 2), (3, "a", 2)])
    top_n_df = logs.top_n_per_group(df, ["k"], ["n"], count=2)
    assert_rows_equal(top_n_df, [("a", 1, 2), ("a", 2, 2), ("b", 1, None)])
