import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgauge.llm.bins import best_fit_decreasing, local_search
from feedgauge.llm.packing import assemble_sequences, pack_documents
from feedgauge.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text


def sum_squared_bin_loads(bins):
    return sum(sum(items) ** 2 for items in bins)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_worsens_packing(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = local_search(initial_bins, 30)
    assert Counter(sum(bins, [])) == Counter(lengths)
    assert all(0 < sum(items) <= 30 for items in bins)
    assert len(bins) <= len(initial_bins)
    assert sum_squared_bin_loads(bins) >= sum_squared_bin_loads(initial_bins)


@pytest.mark.parametrize(
    "bins",
    [[[7], [3], [10]], [[5, 4], [5, 3], [3]], [[5, 2, 2], [5, 3], [3]]],
    ids=["a move", "one for one", "two for one"],
)
def test_each_move_type_can_eliminate_a_bin(bins):
    assert list(map(sum, local_search(bins, 10))) == [10, 10]


def test_local_search_outperforms_best_fit_on_medium_items():
    rng = random.Random(0)
    lengths = [rng.randint(200, 500) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 1024)
    assert len(local_search(initial_bins, 1024)) < 0.99 * len(initial_bins)


def expected_pieces(rows, capacity, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize(
    "pool_tokens", [4_000_000, 1000], ids=["large pools", "small pools"]
)
def test_packs_each_token_once_with_near_optimal_sequence_count(spark, pool_tokens):
    edge_cases = [None, "", " ", "a<|endoftext|>b", generate_text("long", 20_000)]
    edge_cases += [" a" * num_tokens for num_tokens in (63, 64, 127)]
    rows = list(
        enumerate([*edge_cases, *(generate_text(n, 1 + n % 37) for n in range(400))])
    )
    rows += [rows[20], (None, "no id")]
    packed_df = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        64,
        2,
        pool_tokens,
    )
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(rows, 64, 2)
    )
    sequences = validate_and_group_sequences(pieces, 64)
    assert len(sequences) <= 1.005 * sum(piece.length for piece in pieces) / 64
    assert {
        row.sequence_id: row[1:] for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(p.ids for p in sequence),
            [p.doc_id for p in sequence],
            [p.offset for p in sequence],
        )
        for sequence_id, sequence in sequences.items()
    }


def test_packs_remainders_from_different_tasks_into_one_sequence(spark):
    docs_df = documents(spark, [(n, "a few words") for n in range(8)])
    pieces = pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 64, 2
    ).collect()
    assert len(validate_and_group_sequences(pieces, 64)) == 1


def test_empty_input(spark):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 64, 2
    ).isEmpty()
