"""Format alerts as chat notifications, with idempotency keys that are stable across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.text import count_text, decimal_text, signed_percent_text
from feedgauge.functions.times import slot_label, utc_date

ALERT_CHANNEL = "alerts"
ALERT_TEMPLATE = "Metric %s:\nCurrent value: %s\nDeviation from forecast: %s"


def _series_name(by: Sequence[str]) -> Column:
    """Return the metric name, or JSON for a composite key to disambiguate nulls and separators."""
    if len(by) == 1:
        return F.col(by[0])
    return F.to_json(F.struct(*by), {"ignoreNullFields": "false"})


def _notice_key(scope: str, by: Sequence[str]) -> Column:
    day = utc_date("ts").cast("string")
    parts = F.lit(scope), day, slot_label("ts"), _series_name(by)
    return F.format_string("alert:%s:%sT%s:%s", *parts).alias("notice_key")


def build_alert_notifications(
    alerts: DataFrame,
    scope: str,
    by: Sequence[str],
    channel: str = ALERT_CHANNEL,
    template: str = ALERT_TEMPLATE,
) -> DataFrame:
    """Build a three-line notification per alert: series name, value and deviation from forecast.

    ``scope`` namespaces the keys, so that two monitors can share metric names and an outbox.
    """
    value = F.col("value")
    is_integer = (value == F.rint(value)) & (F.abs(value) < 2**53)
    text = F.format_string(
        template,
        F.regexp_replace(_series_name(by), r"\R", " "),
        F.when(is_integer, count_text(value)).otherwise(decimal_text(value)),
        signed_percent_text("deviation_pct"),
    )
    return alerts.select(
        _notice_key(scope, by),
        F.lit(channel).alias("channel"),
        "ts",
        text.alias("text"),
    )


def alert_details(alerts: DataFrame, scope: str, by: Sequence[str]) -> DataFrame:
    """Add each alert's ``notice_key`` and set ``metric`` to its full series name."""
    return alerts.withColumns(
        {"notice_key": _notice_key(scope, by), "metric": _series_name(by)}
    )
