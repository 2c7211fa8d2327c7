"""A text classifier that compares compressed lengths under class-specific zstandard dictionaries.

A toxic document is mostly non-toxic text, so over long inputs the noise between two dictionaries
outweighs the few bytes saved on a toxic word. Each word is therefore compressed separately. Its
*gain* is the number of bytes the toxic dictionary saves over the best non-toxic one. A sliding
window counts the gains that reach each of several thresholds, and a logistic regression,
calibrated on labelled texts, converts the maximum counts into a probability.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from feedgauge.llm.batches import (
    BATCH_BYTES,
    MemoizedTransform,
    WordBatch,
    iter_batch_ranges,
    rolling_hashes,
    unpack_texts,
)

WINDOW_WORDS = 250
GAIN_THRESHOLDS = (1, 2, 3, 4)

_ALNUM_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# A framed word needs one match if the dictionary contains the whole word, and two if it contains
# only substrings. Without the padding, zstandard would store such a short input uncompressed.
_FRAME, _PADDING = b"<[(%s)]>", bytes(24)
_DICTIONARY_BYTES = 32 << 10
_STEM_BYTES = range(3, 11)
_MIN_ENRICHMENT = 20
_RIDGE_PENALTY = 0.05


def _tokenize_words(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase alphanumeric tokens, so matching ignores case and punctuation."""
    return WordBatch.of(pc.utf8_lower(texts), _ALNUM_TABLE)


class DictionaryCompressors:
    """Extracts compression features using a toxic dictionary followed by any non-toxic ones."""

    def __init__(self, dictionaries: Sequence[bytes]) -> None:
        params = zstandard.ZstdCompressionParameters.from_level(
            6,
            source_size=64,
            dict_size=_DICTIONARY_BYTES,
            strategy=zstandard.STRATEGY_BTLAZY2,
            search_log=9,
            min_match=4,
        )
        # Load as raw content: the dictionaries' entropy tables would add a byte or two of noise.
        raw_dicts = (
            zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
            for dictionary in dictionaries
        )
        self._compress = [
            zstandard.ZstdCompressor(
                dict_data=raw_dict, compression_params=params
            ).compress
            for raw_dict in raw_dicts
        ]
        self._gains = MemoizedTransform(
            lambda words: list(map(self.gain, words)), pa.int8()
        )

    def gain(self, word: bytes) -> int:
        """Return the bytes saved by the toxic dictionary, clamped to [0, highest threshold]."""
        if not self._compress:
            return 0
        framed = _FRAME % word + _PADDING
        gain = GAIN_THRESHOLDS[-1]
        toxic_size = len(self._compress[0](framed))
        for compress_nontoxic in self._compress[1:]:
            gain = min(gain, len(compress_nontoxic(framed)) - toxic_size)
            if gain <= 0:
                return 0
        return gain

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: an intercept, then three features per threshold.

        For the window with the most hits, these are ``log1p`` of the hit count, of the hits after
        the first, and of the hit density. All are 0 without a hit, so a text with no compression
        gain gets only the baseline score.
        """
        ranges = iter_batch_ranges(unpack_texts(texts)[1], BATCH_BYTES)
        counts = [
            self._counts(_tokenize_words(texts[start:end])) for start, end in ranges
        ]
        counts = np.concatenate([np.empty((0, 1 + len(GAIN_THRESHOLDS))), *counts])
        n_words, hits = counts[:, :1], counts[:, 1:]
        raw_features = (
            hits,
            np.maximum(hits - 1, 0),
            100 * hits / (n_words + WINDOW_WORDS / 10),
        )
        return np.column_stack([np.ones(len(texts)), *np.log1p(raw_features)])

    def _counts(self, words: WordBatch) -> np.ndarray:
        gains = self._gains(words.values).to_numpy()
        hit_idx = np.flatnonzero(gains)
        text_idx = np.searchsorted(words.bounds, hit_idx, "right") - 1
        # Deduplicate hits by bigram within each text, so a repeated phrase counts once.
        prev_idx = np.maximum(hit_idx - 1, words.bounds[text_idx])
        bigrams = [
            words.values.take(idx).dictionary_encode().indices
            for idx in (prev_idx, hit_idx)
        ]
        unique_idx = np.sort(
            np.unique(np.column_stack([text_idx, *bigrams]), True, axis=0)[1]
        )
        hit_idx, text_idx = hit_idx[unique_idx], text_idx[unique_idx]

        max_hits = np.zeros((len(GAIN_THRESHOLDS), len(words.counts)), np.int64)
        for threshold_max, threshold in zip(max_hits, GAIN_THRESHOLDS):
            mask = gains[hit_idx] >= threshold
            window_ends = np.minimum(
                hit_idx[mask] + WINDOW_WORDS, words.bounds[text_idx[mask] + 1]
            )
            window_hits = np.searchsorted(hit_idx[mask], window_ends) - np.arange(
                len(window_ends)
            )
            np.maximum.at(threshold_max, text_idx[mask], window_hits)
        return np.column_stack([np.minimum(words.counts, WINDOW_WORDS), max_hits.T])


@dataclass(frozen=True)
class CompressionModel:
    """A fitted model: the dictionaries (toxic first) and the calibrated feature weights."""

    dictionaries: tuple[bytes, ...]
    weights: tuple[float, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the toxicity probability for each row of ``DictionaryCompressors.features``."""
        return _sigmoid((features * self.weights).sum(axis=1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_word_contexts(texts: pa.Array) -> Counter:
    """Count each word's distinct trigram contexts, so duplicate passages don't inflate counts."""
    words = _tokenize_words(texts)
    _, unique_idx = np.unique(
        rolling_hashes(np.roll(words.hashes(), 1), 3), return_index=True
    )
    counts = pc.value_counts(words.values.take(unique_idx))
    return Counter(dict(zip(*(column.to_pylist() for column in counts.flatten()))))


def _word_stems(word: bytes) -> set[bytes]:
    return {word + b" ", *(word[:length] for length in _STEM_BYTES)}


def _select_toxic_words(toxic_counts: Counter, nontoxic_counts: Counter) -> set[bytes]:
    """Select words with a stem (prefix) that is significantly overrepresented in toxic texts.

    To correct for multiple comparisons, the likelihood ratio must exceed the number of stems
    tested, so almost none pass by chance.
    """
    toxic_share = toxic_counts.total() / (
        toxic_counts.total() + nontoxic_counts.total()
    )

    def is_enriched(n_toxic: float, n_nontoxic: float) -> bool:
        return n_toxic / toxic_share >= _MIN_ENRICHMENT * n_nontoxic / (1 - toxic_share)

    def log_likelihood_ratio(n_toxic: int, n_nontoxic: int) -> float:
        classes = (n_toxic, toxic_share), (n_nontoxic, 1 - toxic_share)
        return sum(
            n * math.log(n / (n_toxic + n_nontoxic) / expected)
            for n, expected in classes
            if n
        )

    toxic_stems = Counter()
    for word, count in toxic_counts.items():
        for stem in _word_stems(word):
            toxic_stems[stem] += count
    min_llr = math.log(len(toxic_stems))
    nontoxic_stems = {
        stem: 0
        for stem, count in toxic_stems.items()
        if -count * math.log(toxic_share) > min_llr
    }
    for word, count in nontoxic_counts.items():
        for stem in nontoxic_stems.keys() & _word_stems(word):
            nontoxic_stems[stem] += count
    selected_stems = {
        stem
        for stem, count in nontoxic_stems.items()
        if is_enriched(toxic_stems[stem], count)
        and log_likelihood_ratio(toxic_stems[stem], count) > min_llr
    }
    # Per-word counts are sparse, so rely on the stem unless the word's counts clearly contradict it.
    return {
        w
        for w, n in toxic_counts.items()
        if _word_stems(w) & selected_stems and is_enriched(4 * n, nontoxic_counts[w])
    }


def _train_dictionary(words: Sequence[bytes]) -> bytes:
    """Train a dictionary on shuffled words, so it learns individual words rather than phrases.

    If all the words fit, they form a single segment that contains each word twice, so no word is
    lost to a split at the segment boundary.
    """
    rng = random.Random(0)
    framed = [_FRAME % word for word in words]
    corpus = b"".join(rng.sample(framed, len(framed)) + rng.sample(framed, len(framed)))
    segment_size = max(64, len(corpus)) if len(corpus) < 0.9 * _DICTIONARY_BYTES else 64
    corpus *= 1 + 8 * _DICTIONARY_BYTES // len(corpus)
    samples = [corpus[start : start + 256] for start in range(0, len(corpus), 256)]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=segment_size, d=8
    ).as_bytes()


def _train_dictionaries(
    toxic_counts: Counter, nontoxic_counts: Counter
) -> tuple[bytes, ...]:
    """Train toxic and non-toxic dictionaries, plus a third on their false positives, if any."""
    toxic_words = (
        _select_toxic_words(toxic_counts, nontoxic_counts)
        if toxic_counts and nontoxic_counts
        else set()
    )
    nontoxic_words = sorted(nontoxic_counts.keys() - toxic_words)
    if not toxic_words or not nontoxic_words:
        return ()
    base_dicts = _train_dictionary(sorted(toxic_words)), _train_dictionary(
        nontoxic_words
    )
    false_positives = list(
        filter(DictionaryCompressors(base_dicts).gain, nontoxic_words)
    )
    return (
        (*base_dicts, _train_dictionary(false_positives))
        if false_positives
        else base_dicts
    )


def _calibrate(
    x_toxic: np.ndarray, x_nontoxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, reweighted to match the class priors."""
    features = np.concatenate([x_toxic, x_nontoxic])
    sizes = [len(x_toxic), len(x_nontoxic)]
    labels = np.repeat([1.0, 0.0], sizes)
    sample_weights = np.repeat(
        np.array([toxic_prior, 1 - toxic_prior]) / sizes * sum(sizes), sizes
    )
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step / max(1, np.abs(step).max())
    return weights


def fit_model(
    toxic_texts: pa.Array, nontoxic_texts: pa.Array, toxic_prior: float
) -> CompressionModel:
    """Fit the model to labelled texts, where ``toxic_prior`` is the population's toxic fraction.

    A third of the non-toxic texts is held out from dictionary training, so calibration can estimate
    how often unseen words gain by chance. If no words distinguish the classes, the model predicts
    the prior for every text.
    """
    n_holdout = len(nontoxic_texts) // 3
    dictionaries = _train_dictionaries(
        _count_word_contexts(toxic_texts),
        _count_word_contexts(nontoxic_texts[n_holdout:]),
    )
    if not dictionaries:
        clipped_prior = min(max(toxic_prior, 1e-9), 1 - 1e-9)
        zero_weights = (0.0,) * 3 * len(GAIN_THRESHOLDS)
        return CompressionModel(
            (), (math.log(clipped_prior / (1 - clipped_prior)), *zero_weights)
        )
    featurize = DictionaryCompressors(dictionaries).features
    weights = _calibrate(
        featurize(toxic_texts),
        featurize(nontoxic_texts[: n_holdout or None]),
        toxic_prior,
    )
    return CompressionModel(dictionaries, tuple(weights.tolist()))
