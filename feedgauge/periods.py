"""UTC date and time ranges for jobs. No job reads the system clock, so runs are reproducible."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

DAY = timedelta(days=1)
QUARTER_HOUR = timedelta(minutes=15)
HISTORY_DAYS = 30


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


@dataclass(frozen=True)
class Days:
    """An inclusive range of UTC days, from ``first`` through ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day, {self.first}, is after the last, {self.last}"
            )

    @classmethod
    def before(cls, run_date: date, num_days: int = 1) -> Days:
        """Return the ``num_days`` complete days before ``run_date``; by default, yesterday."""
        return cls(run_date - num_days * DAY, run_date - DAY)

    @property
    def start(self) -> datetime:
        """The inclusive start timestamp."""
        return start_of_day(self.first)

    @property
    def end(self) -> datetime:
        """The exclusive end timestamp."""
        return start_of_day(self.last + DAY)

    def with_earlier(self, num_days: int) -> Days:
        """Return this range extended back by ``num_days``."""
        return Days(self.first - num_days * DAY, self.last)

    def __iter__(self) -> Iterator[date]:
        return (self.first + n * DAY for n in range((self.last - self.first).days + 1))


@dataclass(frozen=True)
class Buckets:
    """Fixed-width time buckets covering ``[start, end)``, aligned to midnight."""

    start: datetime
    end: datetime
    width: timedelta = QUARTER_HOUR

    def __post_init__(self) -> None:
        minute = timedelta(minutes=1)
        if not minute <= self.width < DAY or DAY % self.width or self.width % minute:
            raise ValueError(
                f"{self.width} does not cut a day into buckets of whole minutes"
            )
        for bound in (self.start, self.end):
            if (
                bound.utcoffset() != timedelta(0)
                or (bound - start_of_day(bound.date())) % self.width
            ):
                raise ValueError(f"{bound} is not a bucket boundary in UTC")
        if self.start >= self.end:
            raise ValueError(f"there is no bucket from {self.start} up to {self.end}")

    @classmethod
    def closed_at(
        cls,
        run_time: datetime,
        history_days: int = HISTORY_DAYS,
        width: timedelta = QUARTER_HOUR,
    ) -> Buckets:
        """Return the buckets closed by ``run_time``, for that day and ``history_days`` before."""
        now = as_utc(run_time)
        today = start_of_day(now.date())
        return cls(today - history_days * DAY, now - (now - today) % width, width)

    @property
    def last(self) -> datetime:
        """The start of the last bucket."""
        return self.end - self.width

    @property
    def days(self) -> Days:
        """The date range that the buckets span."""
        return Days(self.start.date(), self.last.date())

    @property
    def per_day(self) -> int:
        """The number of buckets in a day, which is the period of the daily seasonality."""
        return DAY // self.width
