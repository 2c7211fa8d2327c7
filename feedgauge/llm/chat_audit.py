"""Parse formatted conversations to verify that their content and loss mask round-trip."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.chat import ChatTemplate, unescape

_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_faults long"
)
_OUTPUT_BATCH_ROWS = 1024


def _audit_conversation(
    conv_id: int, rows: Iterable[dict], template: ChatTemplate
) -> dict:
    """Compute one conversation's audit metrics incrementally, buffering only an incomplete turn."""
    pattern = template.turn_pattern()
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    buffer = ""
    n_turns = loss_chars = formatted_chars = n_faults = 0
    for row in rows:
        n_faults += row["fault"] is not None
        for segment in row["segments"]:
            buffer += segment["text"]
            formatted_chars += len(segment["text"])
            if segment["loss"]:
                loss_text = unescape(segment["text"])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        while match := pattern.match(buffer):
            turns_hash.update(
                "".join(f"{unescape(part)}\n" for part in match.groups()).encode()
            )
            n_turns = n_turns + 1
            buffer = buffer[match.end() :]
    if buffer:
        raise ValueError(
            f"conversation {conv_id} doesn't follow the template: {buffer[:80]!r}"
        )
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_faults": n_faults,
    }


def _audit_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    audits = (
        _audit_conversation(key, group, template)
        for key, group in groupby(rows, itemgetter("conv_id"))
    )
    while output_rows := list(islice(audits, _OUTPUT_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(output_rows)


def audit_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return one audit row per conversation.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a newline after each
    value. ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text included
    in the loss. ``formatted_chars`` is the total length, and ``n_faults`` counts invalid turns.

    SHA-256 can't be computed in parallel, so each conversation is streamed through a single task.
    Short conversations reuse their existing partitioning; only long ones are shuffled again.
    """
    turn_cols = ["position", "fault", "segments"]
    short_df = formatted_df.filter("is_short").groupBy("conv_id", "part")
    short_df = short_df.agg(
        F.sort_array(F.collect_list(F.struct(*turn_cols))).alias("turns")
    )
    long_df = (
        formatted_df.filter("NOT is_short")
        .select("conv_id", *turn_cols)
        .repartition("conv_id")
    )
    sorted_df = short_df.select("conv_id", F.inline("turns")).union(
        long_df.sortWithinPartitions("conv_id", "position")
    )
    return sorted_df.mapInArrow(
        partial(_audit_batches, template=template), _AUDIT_SCHEMA
    )
