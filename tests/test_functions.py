import math
import struct
from datetime import UTC, date, datetime, timedelta, timezone

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.functions import events, ratios, statistics, times
from feedgauge.functions.hashing import hash_bucket
from feedgauge.periods import Buckets, Days
from tests.compare import assert_rows_equal
from tests.rows import make_action, to_utc, create_feed_df, create_df


def evaluate_expression(spark, expression, values, data_type="double"):
    df = create_df(spark, list(enumerate(values)), f"n int, x {data_type}")
    return [value for _, value in sorted(df.select("n", expression).collect())]


def test_date_range_before_excludes_run_date():
    week = Days.before(date(2022, 4, 20), 7)
    assert list(week) == [date(2022, 4, day) for day in range(13, 20)]
    assert (week.start, week.end) == (to_utc("2022-04-13"), to_utc("2022-04-20"))


def test_closed_buckets_exclude_in_progress_bucket():
    utc_plus_3 = timezone(timedelta(hours=3))
    buckets = Buckets.closed_at(datetime(2022, 4, 21, 0, 10, tzinfo=utc_plus_3))
    assert (buckets.start, buckets.last) == (
        to_utc("2022-03-21"),
        to_utc("2022-04-20 20:45"),
    )
    assert buckets.per_day == 96
    assert Buckets.closed_at(datetime(2022, 4, 20, 18, 15)).end == to_utc(
        "2022-04-20 18:15"
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Days(date(2022, 4, 2), date(2022, 4, 1)),
        lambda: Buckets(to_utc("2022-04-02"), to_utc("2022-04-01")),
        lambda: Buckets(to_utc("2022-04-01 00:05"), to_utc("2022-04-02")),
        lambda: Buckets(datetime(2022, 4, 1), datetime(2022, 4, 2)),
        lambda: Buckets(
            to_utc("2022-04-01"), to_utc("2022-04-02"), timedelta(minutes=7)
        ),
    ],
)
def test_invalid_ranges_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1960, 1, 1), datetime(2100, 1, 1)), max_size=30))
def test_days_and_buckets_are_in_utc(spark, naive_datetimes):
    edge_cases = ["2022-04-19 23:59:59.999999", "2022-04-20", "1969-12-31 23:59:59.5"]
    timestamps = [ts.replace(tzinfo=UTC) for ts in naive_datetimes] + [
        to_utc(case) for case in edge_cases
    ]
    result_df = create_df(spark, [(ts,) for ts in timestamps], "x timestamp").select(
        times.utc_date("x"),
        times.day_start(times.utc_date("x")),
        times.bucket_start("x"),
        times.slot_number("x"),
        times.slot_label("x"),
    )
    expected = [
        (
            ts.date(),
            to_utc(str(ts.date())),
            to_utc(f"{ts:%F %H}:{ts.minute // 15 * 15:02}"),
            ts.hour * 4 + ts.minute // 15,
            f"{ts:%H:%M}",
        )
        for ts in timestamps
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    ("loaded_at", "on_time", "missed_the_night"),
    [
        ("2022-04-19 10:13:59", False, False),
        ("2022-04-19 10:14:00", True, False),
        ("2022-04-19 10:19:59.999999", True, False),
        ("2022-04-19 10:20:00", False, False),
        ("2022-04-20 04:59:59.999999", False, False),
        ("2022-04-20 05:00:00", False, True),
    ],
)
def test_arrival_flags_at_deadline_boundaries(
    spark, loaded_at, on_time, missed_the_night
):
    feed_df = create_feed_df(
        spark, [make_action(1, "view", "2022-04-19 10:14", loaded_at=loaded_at)]
    )
    flags_df = feed_df.select(events.arrived_on_time(), events.missed_nightly_load())
    assert tuple(flags_df.first()) == (on_time, missed_the_night)


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 2.675, 1.015, *(np.arange(-2000, 2000) / 1000).tolist()]
    assert (
        evaluate_expression(spark, ratios.round_half_even("x"), values)
        == np.round(values, 2).tolist()
    )


def test_percent_change_from_zero_is_null(spark):
    change = ratios.percent_change(F.lit(3.0), "x")
    assert evaluate_expression(spark, change, [2.0, 0.0, None, 3.0 + 1e-15]) == [
        50.0,
        None,
        None,
        0.0,
    ]


@pytest.mark.parametrize(
    ("kind", "layout", "bits"), [("int", "<i", 31), ("bigint", "<q", 63)]
)
@pytest.mark.parametrize("buckets", [7, 50])
def test_hash_bucket_matches_unsigned_xxhash64(spark, kind, layout, bits, buckets):
    ids = [*range(-500, 500), -(2**bits), 2**bits - 1]
    expected = [xxhash.xxh64_intdigest(struct.pack(layout, n)) % buckets for n in ids]
    assert evaluate_expression(spark, hash_bucket("x", buckets), ids, kind) == expected


@pytest.mark.parametrize(
    ("df", "closed_form"),
    [
        (1, lambda t: 1 - 2 * math.atan(abs(t)) / math.pi),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (1e9, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_student_t_p_values_match_closed_form(spark, df, closed_form):
    values = [0.0, 1e-5, -0.5, 1.0, 1.96, -6.0]
    p_values = evaluate_expression(
        spark, statistics.t_two_sided_p_value(F.col("x"), F.lit(df)), [*values, None]
    )
    assert p_values.pop() is None
    assert p_values == pytest.approx([*map(closed_form, values)], rel=1e-6)


def test_normal_p_values_are_accurate_in_extreme_tails(spark):
    values = [0.1, 1.96, 10.0, 35.0]
    p_values = evaluate_expression(
        spark,
        statistics.normal_two_sided_p_value(F.col("x")),
        [*values, -0.3, 1e6, None],
    )
    expected = [math.erfc(z / math.sqrt(2)) for z in values]
    assert p_values.pop() is None
    assert p_values == pytest.approx([*expected, 1.0, 0.0], rel=1e-10, abs=0)


def test_constant_column_has_exact_mean_and_zero_variance(spark):
    constant_df = spark.range(0, 1000, numPartitions=7).select(F.lit(0.1).alias("x"))
    moments_df = constant_df.agg(
        statistics.sample_mean("x"), statistics.sample_variance("x")
    )
    assert tuple(moments_df.first()) == (0.1, 0.0)


def test_quantiles_of_sorted_array(spark):
    quantiles = F.array(
        *(statistics.sorted_quantile("x", level) for level in (0.1, 0.5, 0.9))
    )
    actual = evaluate_expression(
        spark, quantiles, [[1.0, 2.0, 4.0, 8.0], [7.0], []], "array<double>"
    )
    assert actual == [pytest.approx([1.3, 3.0, 6.8]), [7.0] * 3, [None] * 3]
