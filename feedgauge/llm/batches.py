"""Executor-side helpers for Arrow text columns. They use UTF-8 bytes and treat null as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator: odd, with well-mixed bits.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

Built = TypeVar("Built")


def unpack_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated bytes and offsets, with text ``i`` at ``offsets[i]:offsets[i + 1]``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_batch_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open row ranges whose offsets span at most ``max_size``.

    A row larger than ``max_size`` gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Words of text ``i`` start at ``bounds[i]``.

    ``starts`` and ``ends`` are each word's byte offsets in the buffer from ``unpack_texts``.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        word_byte_table: bytes = NON_WHITESPACE_TABLE,
    ) -> WordBatch:
        """Split texts into words: runs of bytes flagged in the 256-entry ``word_byte_table``."""
        data, offsets = unpack_texts(texts)
        word_mask = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        prev_in_word = np.append(False, word_mask)
        next_in_word = np.append(word_mask, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        values = to_binary_array(data[word_mask], lengths_to_offsets(ends - starts))
        return cls(values, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def positions(self) -> np.ndarray:
        """Return the zero-based index of each word within its text."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.values))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]


def rolling_hashes(
    hashes: np.ndarray, window_size: int, variant: int = 0
) -> np.ndarray:
    """Hash the ``window_size`` values starting at each position, zero-padding past the end.

    ``variant`` (0, 1 or 2) selects one of three independent hash functions.
    """
    window_hashes = hashes.copy()
    for offset in range(1, window_size):
        window_hashes *= HASH_MULTIPLIERS[variant]
        window_hashes[:-offset] += hashes[offset:]
    for multiplier in HASH_MULTIPLIERS[1:]:
        window_hashes ^= window_hashes >> 30
        window_hashes *= multiplier
    return window_hashes ^ (window_hashes >> 31)


class MemoizedTransform:
    """Applies an expensive function to a column of short strings, once per distinct value.

    Results are cached across calls. Once the cache exceeds ``capacity`` bytes, entries not used
    by the current column are evicted.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], list],
        kind: pa.DataType,
        capacity: int = 32 << 20,
    ) -> None:
        self._compute = compute_fn
        self._capacity = capacity
        self._keys = pa.array([], pa.binary())
        self._results = pa.array([], kind)

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        hit_mask = pc.is_in(self._keys, encoded.dictionary)
        cached_keys = self._keys.filter(hit_mask)
        cached_results = self._results.filter(hit_mask)
        new_keys = encoded.dictionary.filter(
            pc.invert(pc.is_in(encoded.dictionary, cached_keys))
        )
        new_results = [
            pa.array(
                self._compute(new_keys[start:end].to_pylist()), cached_results.type
            )
            for start, end in iter_batch_ranges(unpack_texts(new_keys)[1], 32 << 10)
        ]
        if self._keys.nbytes + self._results.nbytes > self._capacity:
            self._keys, self._results = cached_keys, cached_results
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._results = pa.concat_arrays([self._results, *new_results])
        result_indices = pc.index_in(
            encoded.dictionary, pa.concat_arrays([cached_keys, new_keys])
        )
        return pa.concat_arrays([cached_results, *new_results]).take(
            result_indices.take(encoded.indices)
        )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter that calls ``factory`` once per Python worker rather than once per task."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
