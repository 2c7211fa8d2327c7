"""A small synthetic snapshot with nulls, duplicates, ties, clock skew and boundary timestamps."""

import random
from datetime import date, timedelta

from feedgauge.periods import DAY, QUARTER_HOUR
from feedgauge.queries.snapshot import RUN_TIME, TABLES
from tests.rows import to_utc, deliver

_START_TIME = to_utc("2022-03-13")
_NUM_BUCKETS = (RUN_TIME - _START_TIME) // QUARTER_HOUR

# Skewed key: one user accounts for a third of all rows.
_USER_IDS = [1001] * 30 + [None, -7, -(2**63), 2**63 - 1, *range(56)]
_EDGE_CASE_STRINGS = [None, "", " ", "ads ", "ADS", "é\n☾"]


def _random_timestamps(rng: random.Random) -> tuple:
    offset = rng.choice([0, -1e-6, 300, rng.uniform(0, 900)])
    time = (
        _START_TIME
        + rng.randrange(_NUM_BUCKETS + 1) * QUARTER_HOUR
        + timedelta(seconds=offset)
    )
    delay = timedelta(
        minutes=rng.choice([0] * 8 + [15, 20, 29 * 60, 4 * 1440, -2 * 1440])
    )
    return to_utc("1970-01-01") if rng.random() < 0.002 else time, time + delay


def _random_action(rng: random.Random) -> tuple:
    time, loaded_at = _random_timestamps(rng)
    new_id = time.toordinal() * 10 + rng.randrange(3)
    return (
        rng.choice([rng.choice(_USER_IDS)] * 9 + [new_id]),
        rng.choice([None, 501, new_id]),
        rng.choice(["view"] * 8 + ["like"] * 4 + ["View", "like ", None]),
        time,
        rng.choice([0, 1, None]),
        rng.choice([-1, 20, 35, None]),
        rng.choice(["iOS"] * 30 + _EDGE_CASE_STRINGS[:2]),
        rng.choice(["ads", "organic"] * 20 + _EDGE_CASE_STRINGS),
        rng.choice([0, 1, 1, 2, 2, None]),
        loaded_at,
    )


def _random_readings(rng: random.Random) -> list[tuple]:
    value_generators = {
        "noisy": lambda: rng.choice([rng.uniform(90, 110)] * 12 + [300, 0, -1, None]),
        "Noisy": lambda: rng.choice(
            [rng.uniform(1, 2)] * 5 + [float("nan"), float("-inf")]
        ),
        "flat": lambda: 0.1,
        "idle": lambda: 0,
    }
    last_bucket = _START_TIME + _NUM_BUCKETS * QUARTER_HOUR
    return [
        (
            f"{name}/{length}",
            last_bucket - lag * QUARTER_HOUR + timedelta(seconds=lag % 50),
            generate_value(),
        )
        for name, generate_value in value_generators.items()
        for length in (1, 191, 192, 420)
        for lag in range(length + 1)
    ]


def _random_summary_row(rng: random.Random) -> tuple:
    day = date(2022, 4, 19) - rng.choice([0, 2, 9, 50]) * DAY
    segment = (
        rng.choice(["0", None]),
        rng.choice(_EDGE_CASE_STRINGS),
        rng.choice([20, None]),
    )
    return day, *segment, *(rng.randrange(5) for _ in range(6))


def _random_export_line(rng: random.Random) -> str | None:
    fields = ["1", "\\N", "view", "2022-04-19 07:05:00", "0", "020", "", "ads", "-1"]
    fields[rng.randrange(9)] = rng.choice(
        ["7", "\\N", "", " 7", "7.0", "a\tb", str(2**31)]
    )
    return rng.choice(["\t".join(fields)] * 9 + ["", None])


def write_edge_case_snapshot(folder: str) -> None:
    rng = random.Random(13)
    april_dates = [None, *(date(2022, 4, day) for day in (1, 4, 10))]
    keys = [*_EDGE_CASE_STRINGS, *"abcdef"]
    tables = {
        "feed_actions": [_random_action(rng) for _ in range(6000)],
        "message_actions": [
            (*rng.choices(_USER_IDS, k=2), *_random_timestamps(rng))
            for _ in range(3000)
        ],
        "metric_readings": _random_readings(rng),
        "stored_summary": [_random_summary_row(rng) for _ in range(150)],
        "notice_queue": [
            (
                rng.choice(keys),
                rng.choice(_EDGE_CASE_STRINGS),
                RUN_TIME - n % 2 * DAY,
                rng.choice(_EDGE_CASE_STRINGS),
            )
            for n in range(100)
        ],
    }
    tables_with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
    shares = [0.1, 0.25, 1.0] * 3 + [None, 0.0, 20.0]
    metrics = ["noisy/420", "views", " views"]
    unique_key_tables = {
        "feed_export_lines": [
            (n, f"{n % 3}.tsv", _random_export_line(rng)) for n in range(300)
        ],
        "experiments": [
            (
                n,
                None,
                *rng.choices(april_dates, k=2),
                *rng.choices([0, 1, 2, 9, None], k=2),
            )
            for n in range(40)
        ],
        "experiment_plans": [(n, *rng.choices(shares, k=2)) for n in range(5, 45)],
        "known_incidents": [
            (
                n,
                rng.choice(["readings", "feed", "other"]),
                rng.choice(metrics),
                *_random_timestamps(rng),
            )
            for n in range(60)
        ],
        "stored_outbox": [(key, "ops", RUN_TIME, "stored") for key in ("a", "", "z")],
    }
    for name, rows in {**tables_with_duplicates, **unique_key_tables}.items():
        for part in range(2):
            deliver(f"{folder}/{name}.parquet", rows[part::2], TABLES[name])


def write_empty_snapshot(folder: str) -> None:
    for name, schema in TABLES.items():
        deliver(f"{folder}/{name}.parquet", [], schema)
