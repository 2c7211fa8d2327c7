"""Exact running counts of rows and distinct users, with a per-batch cost independent of history.

Structured Streaming doesn't support exact distinct counts. A set per group would put all of its
users in one state row, and ``dropDuplicates`` would send all rows of a hot user key to one task.
Instead, a single aggregation keeps one state row per group and one per group and user, with partial
aggregation before the shuffle. A user's state row holds the timestamps of the first and last
batches they appeared in; if both equal the current batch timestamp, the user is new.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.logs import filter_known_users


@dataclass(frozen=True)
class RunningCounts:
    """Running counts of the ``rows`` and distinct ``users`` that match each condition, by ``key``."""

    key: str
    rows: Mapping[str, Column]
    users: Mapping[str, Column]

    def track(self, stream_df: DataFrame) -> DataFrame:
        """Build the stateful aggregation, to run in update mode. Rows without a user are ignored."""
        # In a stream this is the batch timestamp, which is checkpointed and so stable on replay.
        batch_ts = F.current_timestamp()
        flagged_df = filter_known_users(stream_df).select(
            self.key,
            "user_id",
            *(condition.alias(name) for name, condition in self.rows.items()),
            *(
                F.when(condition, batch_ts).alias(name)
                for name, condition in self.users.items()
            ),
        )
        state_df = flagged_df.groupingSets(
            [[self.key], [self.key, "user_id"]], self.key, "user_id"
        ).agg(
            *(F.count_if(name).alias(name) for name in self.rows),
            *(
                F.when(F.min(name) == F.max(name), F.max(name)).alias(name)
                for name in self.users
            ),
        )
        return state_df.withColumns(
            {name: F.col(name) == batch_ts for name in self.users}
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return cumulative row counts and new user counts per group for one batch of ``track``."""
        is_user_row = F.col("user_id").isNotNull()
        return batch_df.groupBy(self.key).agg(
            *(
                F.max(F.when(~is_user_row, F.col(name))).alias(name)
                for name in self.rows
            ),
            *(F.count_if(is_user_row & F.col(name)).alias(name) for name in self.users),
        )
