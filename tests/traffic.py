"""Synthetic feed traffic with daily seasonality for the monitoring tests."""

from datetime import timedelta

from feedgauge.periods import QUARTER_HOUR
from tests.rows import make_action, to_utc

START = to_utc("2022-05-15")


def generate_traffic(num_buckets: int, extra_likes=()) -> list[tuple]:
    """Generate feed rows in time order, with a spike in likes at the `extra_likes` bucket indices.

    Each time slot alternates between high and low counts from day to day, so normal buckets
    stay within their expected bounds and do not trigger false positives.
    """
    rows = []
    for bucket_index in range(num_buckets):
        day, slot = divmod(bucket_index, 96)
        jitter = (day + slot) % 2
        num_users = 8 + slot // 24 + jitter
        num_likes = 4 + jitter + 25 * (bucket_index in extra_likes)
        actions = ["view"] * 2 * num_users + ["like"] * num_likes
        bucket_start = START + bucket_index * QUARTER_HOUR
        rows += [
            make_action(i % num_users, action, bucket_start + timedelta(seconds=15 * i))
            for i, action in enumerate(actions)
        ]
    return rows
