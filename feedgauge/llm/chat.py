"""Format conversations as training text with a loss mask, and validate their turn order."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.columns import map_lookup
from feedgauge.llm.spaces import null_to_empty
from feedgauge.llm.tables import skew_join_aggregate

ESCAPE_CHAR = "\\"
TURNS_PER_PART = 256


@dataclass(frozen=True)
class RoleStateMachine:
    """Finite-state machine for turn order. The state is the previous role, or null initially."""

    opening: Sequence[str] = ("system", "user")
    transitions: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    accepting: Sequence[str] = ("assistant",)

    def fault(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return the validation error for the transition from ``state`` to ``role``, or null."""
        transitions = {
            source: list(targets) for source, targets in self.transitions.items()
        }
        known_roles = {*self.opening, *transitions}.union(*transitions.values())
        allowed = F.when(state.isNull(), F.lit(list(self.opening)))
        allowed = F.array_contains(
            allowed.otherwise(map_lookup(transitions, state)), role
        )
        return (
            F.when(~role.isin(sorted(known_roles)), "unknown role")
            .when(~allowed.eqNullSafe(True), "out of order")
            .when(is_last & ~role.isin(list(self.accepting)), "unfinished")
        )


@dataclass(frozen=True)
class ChatTemplate:
    """Template that defines the turn format and the loss mask.

    A turn is ``turn_start``, the role, ``role_end``, the text, ``turn_end`` and ``separator``.
    The loss covers the texts of ``loss_roles``, and their ``turn_end`` if ``loss_on_turn_end``.
    To prevent turn injection, texts and roles are escaped: backslashes are doubled, and one is
    inserted after the first character of ``turn_start``, ``turn_end`` and each ``reserved`` token.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: Sequence[str] = ("<|endoftext|>",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False
    machine: RoleStateMachine = field(default_factory=RoleStateMachine)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(c) < 2 or ESCAPE_CHAR in c or first_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, "
                "and a first character that stands nowhere else in any of them"
            )
        if not self.role_end or self.role_end[0] in ESCAPE_CHAR + "".join(
            self.controls
        ):
            raise ValueError("the role's end must start with a character of its own")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens that must be escaped in input text."""
        return self.turn_start, self.turn_end, *self.reserved

    def escaped(self, text: Column, *extra_chars: str) -> Column:
        """Escape backslashes, control tokens and each of ``extra_chars`` in ``text``."""
        patterns = [
            f"(?<=\\Q{token[0]}\\E)(?=\\Q{token[1:]}\\E)" for token in self.controls
        ]
        patterns += [f"(?=\\Q{char}\\E)" for char in extra_chars]
        escaped_text = F.replace(text, F.lit(ESCAPE_CHAR), F.lit(2 * ESCAPE_CHAR))
        return F.regexp_replace(escaped_text, "|".join(patterns), 2 * ESCAPE_CHAR)

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as an array of ``(text, loss)`` structs."""
        is_loss_role = role.isin(list(self.loss_roles))
        no_loss = F.lit(False)
        escaped_role = self.escaped(role, self.role_end[0])
        parts = [
            (
                F.concat(F.lit(self.turn_start), escaped_role, F.lit(self.role_end)),
                no_loss,
            ),
            (self.escaped(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role if self.loss_on_turn_end else no_loss),
            (F.lit(self.separator), no_loss),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def turn_pattern(self) -> re.Pattern[str]:
        """Return a regex that matches one formatted turn and captures its escaped role and text."""
        markers = self.turn_start, self.role_end, self.turn_end + self.separator
        start, middle, end = map(re.escape, markers)
        return re.compile(rf"{start}((?:\\.|[^\\])*?){middle}(.*?){end}", re.DOTALL)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``ChatTemplate.escaped``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows, returning one row per turn.

    The result has ``conv_id``, a zero-based ``position``, ``role``, ``fault`` (the validation error
    or null) and ``segments``. Concatenating the segments in order gives the conversation's text.
    Invalid turns are still formatted. Long conversations are partitioned by ``turn`` range, and
    each ``part`` is joined with its initial state and position offset. ``is_short`` flags
    conversations that fit in a single part of at most ``TURNS_PER_PART`` rows.

    A null text or role is treated as empty. Null turn numbers sort last. Rows with the same turn
    number, including duplicates, are all kept and ordered by role, then text. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored.
    """
    turn = F.col("turn").cast("long")
    turns_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.floor(turn / TURNS_PER_PART), F.lit(2**63 - 1)).alias("part"),
        turn,
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        F.count("*").alias("turns"),
        F.max(F.struct("turn", "role"))["role"].alias("exit_state"),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    total_turns = F.sum("turns").over(Window.partitionBy("conv_id"))
    parts_df = parts_df.select(
        "conv_id",
        "part",
        F.lag("exit_state").over(conv_window).alias("entry_state"),
        (F.sum("turns").over(conv_window) - F.col("turns")).alias("before"),
        total_turns.alias("total"),
        ((F.col("turns") == total_turns) & (total_turns <= TURNS_PER_PART)).alias(
            "is_short"
        ),
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    state = F.coalesce(F.lag("role").over(part_window), "entry_state")
    position = F.col("before") + F.row_number().over(part_window) - 1
    return turns_df.join(parts_df, ["conv_id", "part"]).select(
        "conv_id",
        position.alias("position"),
        "role",
        template.machine.fault(
            state, F.col("role"), position == F.col("total") - 1
        ).alias("fault"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
        "part",
        "is_short",
    )


def filter_valid_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return the formatted turns of conversations that have no validation errors."""
    invalid_ids_df = (
        formatted_df.filter("fault IS NOT NULL").select("conv_id").distinct()
    )
    return skew_join_aggregate(formatted_df, invalid_ids_df, "conv_id", "left_anti")
