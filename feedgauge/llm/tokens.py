"""Tokenization and token counting, using batch encoding in Arrow UDFs.

Texts are split only at *safe boundaries*: positions the tokenizer never merges across, so that
encoding the chunks gives the same tokens as encoding the whole text. This keeps batches the same
size in bytes regardless of text length, and lets a worker encode each distinct chunk only once.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    BATCH_BYTES,
    MemoizedTransform,
    cache_per_worker,
    to_binary_array,
    unpack_texts,
)
from feedgauge.llm.spaces import null_to_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_PROBE_TEXT = " It's a test,  of 12 cuts: café au lait.\nNext\tline \n\n(漢字 ok) <s> end. ".encode()
_CROSS_WORD_PATTERN = re.compile("[!-~][ Ġ▁]")
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map non-printable Latin-1 bytes to characters starting at U+0100.
_BYTE_TO_UNICODE = dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], range(0x100, 0x200))
)


@dataclass(frozen=True)
class SplitRule:
    """A rule that splits text at each space between two visible characters.

    ``eat_space`` drops that space, for tokenizers that add a prefix space to every input.
    ``punctuation`` also splits around line breaks and between a letter and ``.`` or ``,``.
    """

    eat_space: bool = False
    punctuation: bool = False

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes before which the text can be split."""
        ascii_visible = (data > 0x20) & (data < 0x7F)
        # Characters with these lead bytes are never whitespace or a tokenizer's whitespace marker.
        two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
        three_byte_lead = (data >= 0xE4) & (data <= 0xED)
        ends_visible = ascii_visible.copy()
        ends_visible[1:] |= two_byte_lead[:-1]
        ends_visible[2:] |= three_byte_lead[:-2]
        between_visible = (
            ends_visible[:-2] & (ascii_visible | two_byte_lead | three_byte_lead)[2:]
        )
        can_split = np.zeros(len(data), bool)
        can_split[1:-1] = between_visible & (data[1:-1] == ord(" "))
        if self.punctuation:
            line_break = between_visible & (data[1:-1] == ord("\n"))
            can_split[1:-1] |= line_break
            can_split[2:] |= line_break
            after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
            can_split[1:] |= after_letter & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
        return can_split


EncodeFn = Callable[[list[str]], Iterable[list[int]]]


def _load_sentencepiece(model: bytes) -> tuple[EncodeFn, list[SplitRule]]:
    """Return the encode function and candidate split rules for a SentencePiece model."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    rules = [SplitRule(eat_space=True), SplitRule()]
    if any(map(_CROSS_WORD_PATTERN.search, pieces)):
        rules = []
    return lambda texts: processor.encode(texts, num_threads=1), rules


def _load_hf_tokenizer(model: bytes) -> tuple[EncodeFn, list[SplitRule]]:
    """Return the encode function and candidate split rules for a ``tokenizers`` JSON file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pre_tokenizer = json.loads(model)["pre_tokenizer"] or {}
    tokenize_word = tokenizer.model.tokenize

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_byte_level(texts: list[str]) -> Iterator[list[int]]:
        """Encode texts, skipping pre-tokenization for single Latin words, which need none."""
        word_mask = list(map(bool, map(_LATIN_WORD_PATTERN.fullmatch, texts)))
        fallback_ids = iter(
            encode([text for text, is_word in zip(texts, word_mask) if not is_word])
        )
        for text, is_word in zip(texts, word_mask):
            if is_word:
                yield [
                    t.id
                    for t in tokenize_word(
                        text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
            else:
                yield next(fallback_ids)

    def is_split_safe(token: tokenizers.AddedToken) -> bool:
        return (
            bool(re.fullmatch(r"<[^.,\s]*>", token.content)) and not token.single_word
        )

    has_cross_word_tokens = any(map(_CROSS_WORD_PATTERN.search, tokenizer.get_vocab()))
    if has_cross_word_tokens or any(
        token.lstrip or token.rstrip for token in added_tokens
    ):
        return encode, []
    is_byte_level = (
        pre_tokenizer.get("use_regex") and not pre_tokenizer["add_prefix_space"]
    )
    if (
        is_byte_level
        and tokenizer.normalizer is None
        and all(map(is_split_safe, added_tokens))
    ):
        return encode_byte_level, [SplitRule(punctuation=True)]
    return encode, [SplitRule(), SplitRule(eat_space=True)]


_LOADERS_BY_EXTENSION = {".model": _load_sentencepiece, ".json": _load_hf_tokenizer}


def _iter_text_batches(
    texts: pa.Array, rule: SplitRule | None, batch_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield source row indices and text chunks in batches of about ``batch_bytes``."""
    data, offsets = unpack_texts(texts)
    start, read_size = 0, batch_bytes
    while start < len(data):
        buffer = data[start : start + read_size]
        row_offsets = (
            offsets[(offsets >= start) & (offsets <= start + len(buffer))] - start
        )
        can_split = np.append(
            rule.find(buffer) if rule else np.zeros(len(buffer), bool), False
        )
        can_split[row_offsets] = can_split[row_offsets - 1] = False
        split_points = np.flatnonzero(can_split)
        can_split[row_offsets] = can_split[0] = True
        chunk_offsets = np.flatnonzero(can_split)
        if len(chunk_offsets) == 1:
            read_size *= 2
            continue
        row_indices = np.searchsorted(offsets, start + chunk_offsets[:-1], "right") - 1
        consumed = chunk_offsets[-1]
        if rule and rule.eat_space:
            consumed += consumed in split_points[-1:]
            buffer = np.delete(buffer, split_points)
            chunk_offsets = chunk_offsets - np.searchsorted(split_points, chunk_offsets)
        yield row_indices, to_binary_array(buffer, chunk_offsets)
        start, read_size = start + consumed, batch_bytes


class Encoder:
    """Encodes Arrow text columns to exactly the token ids the tokenizer gives for each whole text.

    If no split rule is compatible with the tokenizer, texts are encoded whole. So is any span of
    text without a safe boundary, regardless of its length.
    """

    def __init__(
        self, model: bytes, suffix: str, batch_bytes: int = BATCH_BYTES
    ) -> None:
        self._encode, rules = _LOADERS_BY_EXTENSION[suffix](model)
        self._batch_bytes = batch_bytes
        self._ids_of = MemoizedTransform(self._packed_ids, pa.binary())
        self.boundaries = next(filter(self._keeps_tokens, rules), None)

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        encoded = self._encode([chunk.decode(errors="replace") for chunk in chunks])
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]

    def _keeps_tokens(self, rule: SplitRule) -> bool:
        ((_, chunks),) = _iter_text_batches(
            pa.array([_PROBE_TEXT]), rule, len(_PROBE_TEXT)
        )
        return [b"".join(self._packed_ids(chunks.to_pylist()))] == self._packed_ids(
            [_PROBE_TEXT]
        )

    def _encoded(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text token counts of each batch."""
        for row_indices, chunks in _iter_text_batches(
            texts, self.boundaries, self._batch_bytes
        ):
            data, offsets = unpack_texts(self._ids_of(chunks))
            bounds = offsets[np.searchsorted(row_indices, np.arange(len(texts) + 1))]
            yield data.view(TOKEN_ID_DTYPE), np.diff(bounds) // TOKEN_ID_DTYPE.itemsize

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return sum(
            (counts for _, counts in self._encoded(texts)),
            np.zeros(len(texts), np.int64),
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        empty_batch = np.empty(0, TOKEN_ID_DTYPE), np.zeros(len(texts), np.int64)
        ids, counts = zip(empty_batch, *self._encoded(texts))
        return np.concatenate(ids), sum(counts)


def make_encoder_provider(
    spark: SparkSession, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], Encoder]:
    """Return a getter for the worker's cached encoder. Only the driver needs the tokenizer file."""
    path = Path(tokenizer_path)
    if path.suffix not in _LOADERS_BY_EXTENSION:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_LOADERS_BY_EXTENSION)}: {path}"
        )
    model, suffix = path.read_bytes(), path.suffix
    return cache_per_worker(spark, lambda: Encoder(model, suffix, batch_bytes))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for the full ``text``, without a shuffle.

    The tokenizer file is a ``sentencepiece`` ``.model`` or a ``tokenizers`` ``.json``. No special
    tokens, padding or truncation are applied. Null and empty texts count as 0. Rows are counted
    independently, including duplicates. Existing columns with these two names are overwritten, and
    all others pass through.
    """
    get_encoder = make_encoder_provider(docs.sparkSession, tokenizer_path, batch_bytes)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().lengths(texts))

    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens("text")})
