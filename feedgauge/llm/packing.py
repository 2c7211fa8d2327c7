"""Pack documents into training sequences with best-fit decreasing and swap-based local search.

Each task packs the pieces it has just tokenized, one bounded pool at a time, so most tokens are
never shuffled. Only underfilled sequences are shuffled into new pools, where the local search
continues across sequences from different tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    iter_batch_ranges,
    to_binary_array,
    unpack_texts,
)
from feedgauge.llm.bins import Bin, best_fit_decreasing, local_search
from feedgauge.llm.tables import stage
from feedgauge.llm.tokens import Encoder, make_encoder_provider

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long, fill long"


def _split_into_pieces(
    docs: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> pa.Table:
    """Tokenize and split each document. Only its first piece can be shorter than ``capacity``."""
    token_ids, token_counts = encoder.ids(docs["text"])
    token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
    token_counts = token_counts + 1
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    end = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    length = np.minimum(end, capacity)
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(token_ids, lengths_to_offsets(length)),
        }
    )


def _assign_pieces_to_bins(
    pieces: pa.Table, bins: list[Bin], sequence_ids: Iterable[int]
) -> pa.Table:
    """Assign each piece to a bin slot of the same length, and record the bin's total ``fill``."""
    slot_counts = list(map(len, bins))
    slot_lengths = np.array([length for items in bins for length in items], np.int64)
    slot_indices = np.empty(len(slot_lengths), np.int64)
    slot_indices[np.argsort(pieces["length"], kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    bin_indices = np.repeat(np.arange(len(bins)), slot_counts)[slot_indices]
    slot_starts = lengths_to_offsets(slot_lengths)
    bin_starts = slot_starts[lengths_to_offsets(slot_counts)]
    return (
        pieces.append_column(
            "sequence_id", [np.fromiter(sequence_ids, np.int64, len(bins))[bin_indices]]
        )
        .append_column("offset", [slot_starts[slot_indices] - bin_starts[bin_indices]])
        .append_column("fill", [np.diff(bin_starts)[bin_indices]])
    )


def _iter_pools(
    tables: Iterable[pa.Table], capacity: int, pool_tokens: int
) -> Iterator[pa.Table]:
    """Buffer short pieces into pools. Full-length pieces need no packing and are not buffered."""
    pool, buffered_tokens = [], 0
    for pieces in tables:
        yield pieces.filter(pc.equal(pieces["length"], capacity))
        pool.append(pieces.filter(pc.less(pieces["length"], capacity)))
        buffered_tokens += pc.sum(pool[-1]["length"], min_count=0).as_py()
        if buffered_tokens >= pool_tokens:
            yield pa.concat_tables(pool)
            pool, buffered_tokens = [], 0
    if pool:
        yield pa.concat_tables(pool)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    *,
    encoder: Callable[[], Encoder],
    capacity: int,
    end_id: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    sequence_ids = iter(range(partition_id << 32, (partition_id + 1) << 32))
    pieces = (
        _split_into_pieces(batch[start:end], encoder(), capacity, end_id)
        for batch in batches
        for start, end in iter_batch_ranges(unpack_texts(batch["text"])[1], BATCH_BYTES)
    )
    for pool in filter(len, _iter_pools(pieces, capacity, pool_tokens)):
        bins = local_search(
            best_fit_decreasing(pool["length"].to_pylist(), capacity), capacity
        )
        yield from _assign_pieces_to_bins(pool, bins, sequence_ids).to_batches()


def _repack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Resume the local search from the pool's current sequences, reusing their sequence ids."""
    pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    bins = defaultdict(list)
    for sequence_id, length in zip(
        pool["sequence_id"].to_pylist(), pool["length"].to_pylist()
    ):
        bins[sequence_id].append(length)
    pieces = pool.drop_columns(["sequence_id", "offset", "fill"])
    return _assign_pieces_to_bins(
        pieces, local_search(bins.values(), capacity), bins.keys()
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, minimizing the sequence count.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full length.
    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` within the document,
    ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` within the sequence.
    ``pool_tokens`` bounds per-task memory. Packing is heuristic and may not be optimal.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Pieces of equal length are assigned in input order. Other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = make_encoder_provider(docs.sparkSession, tokenizer_path)
    pack_fn = partial(
        _pack_partition,
        encoder=encoder,
        capacity=capacity,
        end_id=end_id,
        pool_tokens=pool_tokens,
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    packed = stage(texts.mapInArrow(pack_fn, _PLACED_PIECE_SCHEMA), "pieces")
    underfilled = packed.filter(F.col("fill") < capacity)
    num_pools = 1 + (underfilled.agg(F.sum("length")).first()[0] or 0) // pool_tokens
    pools = underfilled.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools)))
    repacked = pools.applyInArrow(
        lambda pool: _repack_pool(pool, capacity), _PLACED_PIECE_SCHEMA
    )
    return packed.filter(F.col("fill") == capacity).unionByName(repacked).drop("fill")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``: ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
