"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors don't cause skew. Queries are
split into bounded blocks, and each (block, shard) pair is searched in one task. Each task emits
only the top k per query across all of its shards, and these partial results are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.tables import stage
from feedgauge.llm.vantage_tree import TreeSearch, build_tree
from feedgauge.session import repartition_for_parallelism

_INDEX_SCHEMA = "dimensions int, shard long, vec_id long, vector array<double>, place long, radius double"
_QUERY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class VectorIndex:
    """Sharded vantage-point tree index.

    ``trees`` is a regular DataFrame with one row per vector and can be saved like any other table.
    """

    trees: DataFrame
    leaf_rows: int


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(
        F.size(vector).alias("dimensions"),
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
    )


def _partition_vectors(
    vectors: DataFrame, rows_per_group: int, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition the vectors of each dimensionality into groups.

    Returns the vectors with their group id, and the ``last`` group id per dimensionality.
    """
    max_group_id = F.floor((F.count("*") - 1) / rows_per_group).alias("last")
    groups = stage(
        vectors.groupBy("dimensions").agg(max_group_id), f"vector-{group_col}s"
    )
    group_id = F.pmod(F.xxhash64("vec_id"), F.col("last") + 1).alias(group_col)
    partitioned = vectors.join(groups, "dimensions").select(
        "dimensions", group_id, "vec_id", "vector"
    )
    return partitioned, groups


def _replicate_to_groups(df: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Replicate each row to every group with the same dimensionality."""
    group_id = F.explode(F.sequence(F.lit(0), "last"))
    return df.join(groups, "dimensions").withColumn(group_col, group_id).drop("last")


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["vector"]).to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _max_score_per_pair(matches: pa.Table) -> pa.Table:
    max_scores = matches.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    return max_scores.select(["query_id", "vec_id", "score_max"]).rename_columns(
        matches.column_names
    )


def build_index(
    embeddings: DataFrame, shard_rows: int = 8192, leaf_rows: int = 128
) -> VectorIndex:
    """Index every valid ``(vec_id, embedding)`` row, without training or sampling.

    Vectors are skipped if they are null, empty or all zeros, contain a null or non-finite value, or
    have a null id. Each dimensionality gets separate trees. Other columns are ignored.
    """
    if min(shard_rows, leaf_rows) < 1:
        raise ValueError("shards and leaves need at least one row")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        ids, vectors = _to_numpy_arrays(shard)
        sorted_indices = np.lexsort((-np.linalg.norm(vectors, axis=1), ids))
        unique_indices = sorted_indices[
            np.unique(ids[sorted_indices], return_index=True)[1]
        ]
        order, radii = build_tree(vectors[unique_indices], leaf_rows)
        tree_rows = shard.take(unique_indices[order]).append_column(
            "place", [np.arange(len(order))]
        )
        return tree_rows.append_column("radius", [radii])

    vectors, _ = _partition_vectors(
        _filter_valid_vectors(embeddings), shard_rows, "shard"
    )
    trees = vectors.groupBy("dimensions", "shard").applyInArrow(
        build_shard_tree, _INDEX_SCHEMA
    )
    return VectorIndex(stage(trees, "vantage-trees"), leaf_rows)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_rows: int = 32768,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The search is exact when ``relaxation`` is 1. Larger values prune more aggressively and reduce
    recall, and can miss most neighbours if vector norms vary. Scores are always exact inner
    products in double precision. Ties are broken by the smaller ``vec_id``, and a query with fewer
    than ``k`` candidates returns all of them.

    Queries are ``(vec_id, embedding)`` rows, validated as in ``build_index``. A query only matches
    vectors of the same dimensionality, and never one with its own id. Indexed rows with the same id
    and dimensionality are deduplicated, keeping the largest norm. Results for queries with the same
    id are merged.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and the relaxation must be at least 1")
    leaf_rows = index.leaf_rows

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        shard, batch_results = shard.sort_by("place"), []
        tree = *_to_numpy_arrays(shard), shard["radius"].to_numpy()
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
            ids, vectors = _to_numpy_arrays(query_block.slice(start, _QUERY_BATCH_SIZE))
            top_k = TreeSearch(tree, (ids, vectors), k, relaxation, leaf_rows)
            match_indices = np.nonzero(top_k.scores > -np.inf)
            columns = [
                ids[match_indices[0]],
                top_k.found[match_indices],
                top_k.scores[match_indices],
            ]
            batch_results.append(pa.table(columns, ["query_id", "vec_id", "score"]))
        matches = pa.concat_tables(batch_results)
        has_duplicate_ids = len(query_block["vec_id"].unique()) < len(query_block)
        return _max_score_per_pair(matches) if has_duplicate_ids else matches

    query_vectors, blocks = _partition_vectors(
        _filter_valid_vectors(queries), block_rows, "block"
    )
    shards = index.trees.groupBy("dimensions").agg(F.max("shard").alias("last"))
    group_keys = ["dimensions", "shard", "block"]
    trees = repartition_for_parallelism(
        _replicate_to_groups(index.trees, blocks, "block"), *group_keys
    ).groupBy(*group_keys)
    query_vectors = repartition_for_parallelism(
        _replicate_to_groups(query_vectors, stage(shards, "tree-counts"), "shard"),
        *group_keys,
    ).groupBy(*group_keys)
    matches = trees.cogroup(query_vectors).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )

    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(score_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0
