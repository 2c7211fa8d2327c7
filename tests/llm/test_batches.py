import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.batches import (
    MemoizedTransform,
    WordBatch,
    iter_batch_ranges,
    rolling_hashes,
)
from feedgauge.llm.components import connected_components
from feedgauge.llm.tables import skew_join_aggregate, stage
from feedgauge.session import get_shared_folder
from tests.compare import assert_rows_equal
from tests.llm.corpus import get_query_plan, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\v\f\r\x00\x1cab\xa0é漢"), min_size=1))
def test_word_batch_matches_word_pattern_on_sliced_array(texts):
    batch = WordBatch.of(pa.array(texts, pa.string())[1:])
    expected = [split_words(text) for text in texts[1:]]
    assert batch.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in batch.values.to_pylist()] == sum(expected, [])


def test_rolling_hashes_are_position_independent():
    hashes = rolling_hashes(WordBatch.of(pa.array(["a b c a b c b a c"])).hashes(), 3)
    assert hashes[0] == hashes[3]
    assert len(set(hashes.tolist())) == len(hashes) - 1


def test_batch_ranges_fit_size_limit_or_contain_single_row():
    assert list(iter_batch_ranges(np.array([0, 2, 4, 20, 20, 23]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


def test_memoized_transform_computes_each_key_once_and_evicts_when_full():
    computed_keys = []

    def compute_lengths(keys):
        computed_keys.extend(keys)
        return list(map(len, keys))

    for capacity, expected in (1000, [b"a", b"bb", b"ccc"]), (
        0,
        [b"a", b"bb", b"ccc", b"a"],
    ):
        computed_keys.clear()
        transform = MemoizedTransform(compute_lengths, pa.int64(), capacity)
        for keys in [b"a", b"bb", b"a"], [b"ccc", b"bb"], [b"a", b"ccc"], []:
            assert transform(pa.array(keys, pa.binary())).to_pylist() == list(
                map(len, keys)
            )
        assert computed_keys == expected


def test_stage_writes_to_shared_folder(spark):
    staged_df = stage(spark.range(3), "numbers")
    assert_rows_equal(staged_df, [(0,), (1,), (2,)])
    assert all(get_shared_folder(spark) in file for file in staged_df.inputFiles())


def test_skew_join_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(50_000).selectExpr("if(id % 10 = 0, id, -1) AS key", "id")
    joined_df = skew_join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in get_query_plan(joined_df)


def test_connected_components_handles_chain_cycle_self_loop_and_null(spark):
    chain = [(n, n + 1) for n in range(100, 140)]
    cycle = [(7, -3), (-3, 9), (9, 8), (8, 7), (8, 7)]
    edges_df = spark.createDataFrame(
        [*chain, *cycle, (5, 5), (6, None)], "a long, b long"
    )
    expected = [(n, 100) for n in range(101, 141)] + [(7, -3), (8, -3), (9, -3)]
    assert_rows_equal(connected_components(edges_df), expected)
