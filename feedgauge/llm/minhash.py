"""Shingling, MinHash signatures and an inverted-index similarity join within a bounded block."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedgauge.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    iter_batch_ranges,
    rolling_hashes,
)

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``similarity``. Signatures of length ``coordinates`` select candidate
    pairs for verification. For a pair exactly at the threshold, the false negative rate is at most
    ``miss_rate``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be in (0, 1]"
            )
        if self.min_collisions < 1:
            raise ValueError("so low a similarity needs more coordinates")

    @property
    def min_collisions(self) -> int:
        """The number of matching signature values required for a candidate pair.

        This is the ``miss_rate`` quantile of Binomial(``coordinates``, ``similarity``).
        """
        n, p = self.coordinates, self.similarity
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_rate for prob in cdf)

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing."""
        words = WordBatch.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = rolling_hashes(word_hashes, shingle_size)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_size:
                shingle_sets.append(
                    rolling_hashes(word_hashes[start:end], shingle_size)[:1]
                )
            else:
                sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum under each permutation, or zeros if empty."""
        multipliers = (
            rolling_hashes(np.arange(1, self.coordinates + 1, dtype=np.uint64), 1) | 1
        )
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        nonempty_idx = np.flatnonzero(sizes)
        shingles = np.concatenate(shingle_sets)
        offsets = lengths_to_offsets(sizes[nonempty_idx])
        min_hashes = np.empty((self.coordinates, len(nonempty_idx)), np.uint64)
        for start, end in iter_batch_ranges(offsets, _SHINGLE_BATCH_SIZE):
            batch = shingles[offsets[start] : offsets[end]]
            batch_offsets = offsets[start:end] - offsets[start]
            permuted = np.empty_like(batch)
            for row, multiplier in zip(min_hashes, multipliers):
                row[start:end] = np.minimum.reduceat(
                    np.multiply(batch, multiplier, permuted), batch_offsets
                )
        signatures = np.zeros((len(shingle_sets), self.coordinates), np.int64)
        signatures[nonempty_idx] = min_hashes.T.view(np.int64)
        return signatures


def digest_of(shingles: np.ndarray) -> bytes:
    """Return the 128-bit hash of a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    """Check whether the exact Jaccard similarity meets ``threshold``, using integer arithmetic."""
    merged = np.sort(np.concatenate([left, right]))
    n_common = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return (
        n_common * threshold.denominator
        >= (len(merged) - n_common) * threshold.numerator
    )


def _bitmask_to_indices(mask: int) -> np.ndarray:
    packed = np.frombuffer(
        mask.to_bytes(mask.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def find_block_edges(block: pa.Table, minhash: MinHash) -> pa.Table:
    """Return edges ``(a, b)`` between similar rows' ``component`` ids, one star per merged cluster.

    Each row with ``probes`` set finds candidates among earlier indexed (``posted``) rows by merging
    the posting lists of its ``prefix``. Longer posting lists are skipped; their collisions are
    counted from the signatures, for these candidates only. Candidates that reach ``min_collisions``
    are verified against the full shingle sets in descending order of collisions, unless they are
    already in the row's cluster.
    """
    block = block.sort_by([("posted", "descending"), ("centrality", "descending")])
    shingle_sets = minhash.shingle_sets(block["text"])
    signatures = minhash.signatures(shingle_sets)
    min_collisions = minhash.min_collisions
    min_similarity = Fraction(str(minhash.similarity))
    initial_labels = block["component"].to_numpy()
    labels = initial_labels.copy()
    postings: defaultdict[int, int] = defaultdict(
        int
    )  # Posting lists as bitmasks of row indices.
    columns = (
        block[name].to_pylist() for name in ("digest", "prefix", "probes", "posted")
    )
    for i, (digest, prefix, is_probe, is_indexed) in enumerate(zip(*columns)):
        if digest != digest_of(shingle_sets[i]):
            continue  # A different text with the same id represents this document.
        candidate_mask = 0
        for token in prefix:
            candidate_mask |= postings[token]
            postings[token] |= is_indexed << i
        candidates = _bitmask_to_indices(candidate_mask if is_probe else 0)
        candidates = candidates[labels[candidates] != labels[i]]
        collisions = np.count_nonzero(signatures[candidates] == signatures[i], axis=1)
        ranked_idx = np.argsort(-collisions, kind="stable")[
            : np.sum(collisions >= min_collisions)
        ]
        for j in candidates[ranked_idx].tolist():
            if labels[j] != labels[i] and _meets_jaccard_threshold(
                shingle_sets[i], shingle_sets[j], min_similarity
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return pa.table(
        {
            "a": initial_labels[initial_labels != labels],
            "b": labels[initial_labels != labels],
        }
    )
