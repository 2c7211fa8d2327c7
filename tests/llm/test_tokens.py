from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedgauge.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from feedgauge.llm.tokens import Encoder, count_tokens
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text

FRAGMENTS = [
    *"   \n\n\t\r.,'sta1é漢😀▁\xa0　́\x00",
    "the",
    "'ll",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@cache
def library(name):
    """Return a reference function that encodes a whole text directly with the tokenizer library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name, batch_bytes):
    path = Path(resolve_tokenizer_path(name))
    return Encoder(path.read_bytes(), path.suffix, batch_bytes)


@pytest.mark.parametrize("batch_bytes", [7, 1 << 20])
@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "word_bpe_49k.json"]
)
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_splitting_text_preserves_token_ids(name, batch_bytes, texts):
    splitting_encoder = encoder(name, batch_bytes)
    assert splitting_encoder.boundaries is not None
    expected = [library(name)(text or "") for text in texts]
    ids, counts = splitting_encoder.ids(pa.array(texts, pa.string()))
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == sum(expected, [])


def test_does_not_split_text_when_token_can_span_words():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.add_tokens(["New York"])
    expected = tokenizer.encode("to New York and back").ids
    tokenizer.enable_truncation(2)
    full_text_encoder = Encoder(tokenizer.to_str().encode(), ".json", batch_bytes=4)
    assert full_text_encoder.boundaries is None
    assert (
        full_text_encoder.ids(pa.array(["to New York and back"]))[0].tolist()
        == expected
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_count_tokens_handles_edge_case_rows(spark, name):
    texts = [
        None,
        "",
        " ",
        "<s> café </s>",
        generate_text(0, 40_000),
        "x" * 20_000,
        "漢字" * 3000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = documents(spark, rows).withColumnRenamed("size", "n_tokens")
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(name), batch_bytes=4096)
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "row"),
        [
            (n, len((t or "").encode()), len(library(name)(t or "")), "own row")
            for n, t in rows
        ],
    )


def test_empty_input(spark):
    assert_rows_equal(
        count_tokens(documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)),
        [],
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="ends in"):
        count_tokens(documents(spark, []), "vocabulary.txt")
