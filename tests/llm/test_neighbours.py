import math

import numpy as np
import pytest

from feedgauge.llm.neighbours import build_index, compute_recall, search_index
from feedgauge.llm.queries import nearest_neighbours
from feedgauge.llm.vantage_tree import TreeSearch, build_tree
from tests.compare import assert_rows_equal
from tests.llm.corpus import get_query_plan, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_ids, k):
    vectors = dict(rows)
    for query_id in query_ids:
        query = vectors[query_id]
        scores = [
            (math.fsum(np.multiply(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        scores.sort(key=lambda pair: (-pair[0], pair[1]))
        for rank, (score, vec_id) in enumerate(scores[:k], start=1):
            yield query_id, rank, vec_id, score


def test_search_is_exact_without_relaxation(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 5)) * rng.lognormal(size=(900, 1))
    vectors[::3] = [9, 9, 9, 0.1, 0]
    rows = [
        *enumerate(vectors.tolist()),
        (1000, [1.0, 2.0]),
        (1001, [-3.0, 1.0]),
        (1020, [5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        *([x] + [1.0] * 4 for x in (None, math.nan, -math.inf)),
    ]
    edge_cases = [
        *((2000 + 20 * n, v) for n, v in enumerate(invalid_vectors)),
        (None, [9.0] * 5),
        *rows[:30],
    ]
    embeddings_df = table(spark, rows + edge_cases, EMBEDDINGS_SCHEMA)
    index = build_index(embeddings_df, shard_rows=250, leaf_rows=4)
    result_df = search_index(
        index, embeddings_df.filter("vec_id % 20 = 0"), k=7, block_rows=20
    )
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    assert_rows_equal(result_df, list(brute_force_neighbours(rows, query_ids, 7)))
    assert index.trees.count() == len(rows)
    top_k_df = result_df.filter("query_id < 900")
    assert compute_recall(top_k_df.filter("rank = 1"), top_k_df) == 1 / 7


@pytest.mark.parametrize(
    ("sigma", "stretch"), [(0, 2), (0.25, 1)], ids=["one long", "log-normal"]
)
def test_production_settings_achieve_full_recall_with_unequal_norms(
    spark, folder, sigma, stretch
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 64))
    vectors *= rng.lognormal(0, sigma, (2000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[1] *= stretch
    rows = list(enumerate(vectors.tolist()))
    table(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    expected = list(brute_force_neighbours(enumerate(vectors), range(0, 2000, 20), 20))
    result_df = nearest_neighbours(spark, folder)
    assert (
        compute_recall(result_df, spark.createDataFrame(expected, result_df.schema))
        == 1
    )
    assert_rows_equal(result_df, expected)


def test_merges_duplicate_query_ids_and_applies_top_k_before_shuffle(spark):
    rows = [(1, [5.0, 4.0]), (2, [3.0, 0.0]), (3, [0.0, 2.0]), (4, [1.0, 1.0])]
    index = build_index(table(spark, rows, EMBEDDINGS_SCHEMA), shard_rows=2)
    result_df = search_index(
        index, table(spark, [(9, [1.0, 0.0]), (9, [0.0, 1.0])], EMBEDDINGS_SCHEMA), k=3
    )
    assert_rows_equal(result_df, [(9, 1, 1, 5.0), (9, 2, 2, 3.0), (9, 3, 3, 2.0)])
    plan_after_search = get_query_plan(result_df).split("FlatMapCoGroupsInArrow")[0]
    _, plan_before_shuffle = plan_after_search.split("Exchange")
    assert "WindowGroupLimit" in plan_before_shuffle


def test_relaxation_trades_recall_for_fewer_comparisons():
    vectors = np.random.default_rng(1).normal(size=(4000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order, radii = build_tree(vectors, 8)
    tree = (order, vectors[order], radii)
    queries = (np.arange(100), vectors[:100])
    exact, relaxed, very_relaxed = (
        TreeSearch(tree, queries, 10, factor, 8) for factor in (1, 2, 20)
    )
    assert (
        exact.found.tolist() == np.argsort(-vectors[:100] @ vectors.T)[:, 1:11].tolist()
    )
    assert (
        100 * 4000 / 2
        > exact.comparisons
        > relaxed.comparisons
        > very_relaxed.comparisons
    )

    def mean_recall(search):
        return np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact.found, search.found)
            ]
        )

    assert mean_recall(relaxed) > 0.9 > mean_recall(very_relaxed)


def test_empty_index_or_queries(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    vectors_df = table(spark, [(1, [1.0]), (2, [2.0])], EMBEDDINGS_SCHEMA)
    assert_rows_equal(search_index(build_index(empty_df), vectors_df, k=3), [])
    assert_rows_equal(search_index(build_index(vectors_df), empty_df, k=3), [])


def test_rejects_relaxation_below_one():
    with pytest.raises(ValueError):
        search_index(None, None, k=3, relaxation=0.5)
