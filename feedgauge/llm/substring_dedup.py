"""Substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. These blocks form the index. The block-sized n-gram at each word probes the index, and each
match is extended in both directions to every full window that contains it. A window's first
occurrence and all its duplicates match the same block, so none is missed. Overlapping duplicate
windows are merged into maximal spans.

Matches are never compared pairwise: those that extend to the same window are only compared with
the earliest. Texts are shuffled once, into *shards*. Shards and index *buckets* then exchange
packed fingerprints, deduplicated per shard so that frequent duplicates don't skew a bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    BATCH_BYTES,
    WordBatch,
    lengths_to_offsets,
    rolling_hashes,
    to_binary_array,
    unpack_texts,
)

_MESSAGE_SCHEMA = "address long, sender long, records binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "spans array<struct<start: long, length: long>>, text string"
)
_SHARDS_PER_TASK = 8
_BYTES_PER_WORD = 8

# A probe is a 30-bit fingerprint plus two flags. A false positive only costs an extra extension.
_PROBE_DTYPE = np.dtype("<u4")
_IS_BLOCK, _RECURS, _FLAGS = 1, 2, 3
# A window is identified by its 64-bit fingerprint and its bucket, which comes from a second hash.
# The bucket count grows with the corpus, so the collision probability per window does not.
_WINDOW_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("place", "<u4"), ("doc_id", "<i8"), ("repeat", "?")]
)
_POSITION_DTYPE = _WINDOW_DTYPE["place"]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _pack_messages(sender: int, addresses: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack the records into one message per destination address."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order].astype(np.int64)
    run_starts = np.flatnonzero(_run_start_mask(addresses))
    return pa.table(
        {
            "address": addresses[run_starts],
            "sender": np.full(len(run_starts), sender, np.int64),
            "records": to_binary_array(
                records.take(order), np.append(run_starts, len(order))
            ),
        }
    )


def _unpack_messages(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of senders and records."""
    data, offsets = unpack_texts(parcels["records"])
    senders = np.repeat(
        parcels["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
    return senders, data.view(dtype)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, np.maximum(starts, 0), np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _load_shard(shard: pa.Table) -> tuple[pa.Table, WordBatch]:
    """Sort and word-split the shard. Corpus order keeps word positions stable across steps."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return shard, WordBatch.of(shard["text"])


def _find_probe_matches(parcels: pa.Table) -> pa.Table:
    """Reply to each shard with its probes that match a block occurring more than once."""
    senders, probes = _unpack_messages(parcels, _PROBE_DTYPE)
    order = np.argsort(probes)
    senders, probes = senders[order], probes[order]
    run_starts = np.flatnonzero(_run_start_mask(probes | _FLAGS))
    flags = np.bitwise_or.reduceat(probes, run_starts)
    shard_counts = np.diff(run_starts, append=len(probes))
    is_anchor = (flags & _IS_BLOCK > 0) & ((shard_counts > 1) | (flags & _RECURS > 0))
    is_match = np.repeat(is_anchor, shard_counts)
    return _pack_messages(
        parcels["address"][0].as_py(), senders[is_match], probes[is_match]
    )


def _find_duplicate_windows(parcels: pa.Table) -> pa.Table:
    """Reply to each shard with the positions of its windows that have an earlier occurrence."""
    senders, windows = _unpack_messages(parcels, _WINDOW_DTYPE)
    is_duplicate = windows["repeat"].copy()
    order = np.lexsort((windows["doc_id"], windows["fingerprint"]))
    order = order[~is_duplicate[order]]
    is_duplicate[order] = ~_run_start_mask(windows["fingerprint"][order])
    return _pack_messages(
        parcels["address"][0].as_py(),
        senders[is_duplicate],
        windows["place"][is_duplicate],
    )


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard steps that run before, between and after the two exchanges with the buckets."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _probes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the probe starting at each word, with its bucket in the upper 32 bits."""
        block_hashes = rolling_hashes(hashes, self.block)
        return ((block_hashes >> 32) % self.buckets << 32) | (
            block_hashes & (0xFFFFFFFF ^ _FLAGS)
        )

    def probe(self, shard: pa.Table) -> pa.Table:
        """Send each distinct probe to its bucket, flagged if it is a block or recurs locally."""
        words = WordBatch.of(shard["text"])
        is_block = words.positions() % self.block == 0
        probes = np.sort(
            (self._probes(words.hashes()) | is_block)[words.remaining() >= self.block]
        )
        is_first = _run_start_mask(probes | _FLAGS)
        probes[~is_first] |= _RECURS
        probes = np.bitwise_or.reduceat(probes, np.flatnonzero(is_first))
        return _pack_messages(
            shard["shard"][0].as_py(), probes >> 32, probes.astype(_PROBE_DTYPE)
        )

    def extend(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        """Send the shard's earliest occurrence of each window containing a match to its bucket.

        Later occurrences are known duplicates, so they round-trip through the shard's own bucket.
        """
        shard, words = _load_shard(shard)
        shard_id = shard["shard"][0].as_py()
        hashes = words.hashes()
        buckets, anchors = _unpack_messages(replies, _PROBE_DTYPE)
        anchors = pa.array((buckets.astype(np.uint64) << 32) | anchors | _FLAGS)
        matches = np.flatnonzero(pc.is_in(self._probes(hashes) | _FLAGS, anchors))
        contains_match = _coverage_mask(
            matches - (self.window - self.block), matches + 1, len(hashes)
        )
        positions = np.flatnonzero(contains_match & (words.remaining() >= self.window))

        windows = np.empty(len(positions), _WINDOW_DTYPE)
        windows["place"] = positions
        windows["fingerprint"] = rolling_hashes(hashes, self.window)[positions]
        windows["doc_id"] = np.repeat(shard["doc_id"].to_numpy(), words.counts)[
            positions
        ]
        order = np.argsort(windows["fingerprint"], kind="stable")
        windows["repeat"][order] = ~_run_start_mask(windows["fingerprint"][order])
        addresses = rolling_hashes(hashes, self.window, variant=2)[positions]
        addresses[windows["repeat"]] = shard_id
        return _pack_messages(shard_id, addresses % self.buckets, windows)

    def cut(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        """Merge the duplicate windows into maximal spans and remove them from the texts."""
        shard, words = _load_shard(shard)
        positions = _unpack_messages(replies, _POSITION_DTYPE)[1].astype(np.int64)
        is_removed = _coverage_mask(
            positions, positions + self.window, len(words.values)
        )
        first_words = np.flatnonzero(
            is_removed & ((words.positions() == 0) | ~np.roll(is_removed, 1))
        )
        last_words = np.flatnonzero(
            is_removed & ((words.remaining() == 1) | ~np.roll(is_removed, -1))
        )
        spans = pa.StructArray.from_arrays(
            [words.positions()[first_words], last_words - first_words + 1],
            ["start", "length"],
        )
        span_bounds = np.searchsorted(first_words, words.bounds)

        data, offsets = unpack_texts(shard["text"])
        starts = words.starts[first_words]
        ends = words.ends[last_words]
        deduplicated = data[~_coverage_mask(starts, ends, len(data))]
        deduplicated = to_binary_array(
            deduplicated, offsets - lengths_to_offsets(ends - starts)[span_bounds]
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
                "spans": pa.ListArray.from_arrays(span_bounds, spans),
                "text": deduplicated.view(pa.string()),
            }
        )


def compute_shard_count(corpus_bytes: int, shard_bytes: int = BATCH_BYTES) -> int:
    """Return the shard count, capped at the words per shard even if that makes shards larger.

    With this cap, a window present in every shard at most doubles the records in its bucket. By
    default, shards start to grow at about 2 TB of text and reach 28 MB at 100 TB.
    """
    return 1 + min(
        corpus_bytes // shard_bytes, math.isqrt(corpus_bytes // _BYTES_PER_WORD)
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or earlier in the same one. Sequences are
    matched against the original input, by words only and without normalization. The result has one
    row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans``
    (``start`` and ``length`` in words) and the remaining ``text``, with all other whitespace
    preserved. ``shard_bytes`` sets how much text a task holds at once, subject to the cap in
    ``compute_shard_count``, and doesn't affect the result.

    Null texts become empty, and texts shorter than a window are unchanged. Rows that share a
    ``doc_id`` are ordered by text, so a duplicate row counts as a repeated passage. Rows with a
    null ``doc_id`` can't be ordered and are dropped. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    num_shards = compute_shard_count(
        texts.agg(F.sum(row_bytes)).first()[0] or 0, shard_bytes
    )
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, num_shards // _SHARDS_PER_TASK)
    processor = _ShardProcessor(window, buckets=num_shards)

    texts = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)))
    shards = texts.repartition(num_partitions, "shard").groupBy("shard")

    def group_by_address(parcels: DataFrame) -> GroupedData:
        return parcels.repartition(num_partitions, "address").groupBy("address")

    probes = shards.applyInArrow(lambda shard: processor.probe(shard), _MESSAGE_SCHEMA)
    matches = group_by_address(probes).applyInArrow(
        _find_probe_matches, _MESSAGE_SCHEMA
    )
    with_matches = shards.cogroup(group_by_address(matches))
    windows = with_matches.applyInArrow(
        lambda shard, replies: processor.extend(shard, replies), _MESSAGE_SCHEMA
    )
    duplicates = group_by_address(windows).applyInArrow(
        _find_duplicate_windows, _MESSAGE_SCHEMA
    )
    with_duplicates = shards.cogroup(group_by_address(duplicates))
    return with_duplicates.applyInArrow(
        lambda shard, replies: processor.cut(shard, replies), _RESULT_SCHEMA
    )
