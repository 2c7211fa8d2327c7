"""UTC dates and time buckets, computed from epoch seconds to be independent of time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName
from feedgauge.periods import DAY, QUARTER_HOUR, Days


def duration_seconds(duration: timedelta) -> Column:
    """Return a duration as a literal number of whole seconds."""
    return F.lit(int(duration.total_seconds())).cast("long")


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / duration_seconds(DAY)).cast("int")
    )


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day) * duration_seconds(DAY))


def bucket_start(timestamp: ColumnOrName, width: timedelta = QUARTER_HOUR) -> Column:
    """Truncate a timestamp to its bucket start. Buckets are start-inclusive and end-exclusive."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, duration_seconds(width))
    )


def slot_number(timestamp: ColumnOrName, width: timedelta = QUARTER_HOUR) -> Column:
    """Return the zero-based index of a timestamp's bucket within its UTC day."""
    return (
        F.pmod(F.unix_seconds(timestamp), duration_seconds(DAY))
        / duration_seconds(width)
    ).cast("int")


def slot_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's UTC time of day as ``HH:mm``, e.g. ``07:45``."""
    minutes = slot_number(timestamp, timedelta(minutes=1))
    return F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60)


def explode_days(date_range: Days) -> Column:
    """Explode a date range into one row per day."""
    return F.explode(F.sequence(F.lit(date_range.first), F.lit(date_range.last)))
