"""Exact upper bound on cross-component Jaccard similarity, computed without pairwise comparisons.

A document's *exclusive* shingles are those that appear in no other component. For any
cross-component pair, they count toward the union but never the intersection. The similarity of a
document with ``n`` shingles to another is therefore at most
``(n - exclusive) / (n + other_exclusive)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import BATCH_BYTES, iter_batch_ranges, unpack_texts
from feedgauge.llm.minhash import MinHash
from feedgauge.llm.tables import skew_join_aggregate, stage

_SHINGLE_SCHEMA = "doc_id long, component long, shingle long"


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_batch_ranges(
            unpack_texts(batch["text"])[1], BATCH_BYTES
        ):
            shingle_sets = minhash.shingle_sets(batch["text"][start:end])
            doc_indices = np.repeat(np.arange(start, end), list(map(len, shingle_sets)))
            doc_keys = batch.select(["doc_id", "component"]).take(doc_indices)
            yield doc_keys.append_column(
                "shingle", np.concatenate(shingle_sets).view(np.int64)
            )


def _count_shared_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count each document's shingles shared with another component; omit documents with none."""
    shingles = texts.mapInArrow(
        partial(_explode_shingles, minhash=minhash), _SHINGLE_SCHEMA
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared = (
        shingles.groupBy("shingle").agg(is_shared).filter("is_shared").select("shingle")
    )
    matched = shingles.join(stage(shared, "shared-shingles"), "shingle", "left_semi")
    return matched.groupBy("doc_id").count()


def filter_by_overlap_bound(
    entries: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the ``entries`` that could match a document in another component on their posting list.

    ``entries`` must have ``posting``, ``doc_id``, ``component`` and ``n_shingles`` columns.
    ``texts`` provides the ``text`` for each ``doc_id``; extra texts for one id only loosen the
    bound.
    """
    members = entries.select("doc_id", "component").distinct()
    texts = members.join(texts.select("doc_id", "text"), "doc_id").distinct()
    shared_counts = stage(
        entries.join(_count_shared_shingles(texts, minhash), "doc_id"), "shared-counts"
    )
    exclusive_count = F.greatest(F.col("n_shingles") - F.col("count"), F.lit(0))
    min_exclusive = shared_counts.groupBy("posting").agg(
        F.min(exclusive_count).alias("fewest")
    )
    min_union_size = F.col("n_shingles") + F.col("fewest")
    is_candidate = F.col("count") >= F.floor(min_union_size * minhash.similarity)
    return (
        skew_join_aggregate(shared_counts, min_exclusive, "posting")
        .filter(is_candidate)
        .select(entries.columns)
    )
