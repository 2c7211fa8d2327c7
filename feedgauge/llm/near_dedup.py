"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, and index each remaining document under every
   (coordinate, value) pair of its signature.
2. Apply prefix filtering. With postings ordered rarest first, two documents that collide in ``t``
   of ``k`` coordinates share one of their first ``k - t + 1`` postings (the *prefix*). Most
   documents share no prefix posting and need no further work.
3. Cluster the remaining candidates by leader (the ``home`` column): the most central document on
   any posting list in their prefix. Clusters are split into bounded blocks, and each block is
   self-joined in one task.
4. A posting list may still span several components. Its documents outside the largest component
   then probe the list's other blocks, which covers every pair that could still change the result.
5. Pages built from one template create *hot* posting lists, with more than a block of such
   documents. These lists are processed last, and an exact upper bound on similarity prunes pages
   with too much unique text.

A group of near duplicates or templated pages therefore costs about one comparison per member, and
posting lists are never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.batches import BATCH_BYTES, iter_batch_ranges, unpack_texts
from feedgauge.llm.components import connected_components
from feedgauge.llm.minhash import MinHash, digest_of, find_block_edges
from feedgauge.llm.overlap_bound import filter_by_overlap_bound
from feedgauge.llm.tables import skew_join_aggregate, stage

# Block load is the shingle count plus a fixed cost per document, so it also bounds the pair count.
BLOCK_LOAD = 500_000
_DOCUMENT_LOAD = 3_000
_SHORT_LIST = 16


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_batch_ranges(
            unpack_texts(batch["text"])[1], BATCH_BYTES
        ):
            shingle_sets = minhash.shingle_sets(batch["text"][start:end])
            offsets = np.arange(len(shingle_sets) + 1) * minhash.coordinates
            signatures = pa.ListArray.from_arrays(
                offsets, minhash.signatures(shingle_sets).ravel()
            )
            columns = [
                list(map(len, shingle_sets)),
                list(map(digest_of, shingle_sets)),
                signatures,
            ]
            names = ["doc_id", "n_shingles", "digest", "signature"]
            yield pa.record_batch([batch["doc_id"][start:end], *columns], names)


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute ``n_shingles``, the shingle set ``digest`` and the ``signature`` per ``doc_id``."""
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    signatures = texts.mapInArrow(
        partial(_compute_signature_batches, minhash=minhash), schema
    )
    largest_set = F.max(F.struct("n_shingles", "digest", "signature"))
    return (
        signatures.groupBy("doc_id")
        .agg(largest_set.alias("set"))
        .select("doc_id", "set.*")
    )


def _build_prefix_postings(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return the shared prefix postings of each distinct shingle set, omitting sets with none.

    ``centrality`` is the total length of the document's shared posting lists.
    """
    distinct_sets = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
    )
    postings = distinct_sets.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select(
        "doc_id", F.xxhash64("coordinate", "value").alias("posting")
    )
    posting_counts = postings.groupBy("posting").count().filter("count > 1")
    shared_postings = (
        skew_join_aggregate(postings, posting_counts, "posting")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "posting"))).alias("rarest"),
            F.sum("count").alias("centrality"),
        )
    )
    # Unshared postings are the rarest, so they already account for the rest of the prefix.
    prefix_length = F.size("rarest") - min_collisions + 1
    prefix = F.slice("rarest.posting", 1, prefix_length)
    return shared_postings.filter(prefix_length > 0).select(
        "doc_id", "centrality", prefix.alias("prefix")
    )


def _assign_cluster_leaders(prefixes: DataFrame) -> DataFrame:
    """Assign each document the most central document that shares a prefix posting with it."""
    rank = F.struct("centrality", "doc_id")
    entries = prefixes.select(
        "doc_id", "centrality", F.explode("prefix").alias("posting")
    )
    leaders = entries.groupBy("posting").agg(F.max(rank).alias("leader"))
    with_leaders = skew_join_aggregate(entries, leaders, "posting")
    return with_leaders.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("home"))


def _document_salt(count: str) -> Column:
    """Return a deterministic per-document salt in ``[0, n)``, with ``n`` from column ``count``."""
    return F.pmod(F.xxhash64("doc_id", F.lit(count)), F.col(count))


def _explode_salts(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _compute_split_counts(
    rows: DataFrame, keys: list[str], block_load: int, name: str
) -> DataFrame:
    """Compute how many splits each group needs for each split to fit in one task."""
    return rows.groupBy(*keys).agg(F.ceil(F.sum("load") / block_load).alias(name))


def _assign_cluster_blocks(members: DataFrame) -> DataFrame:
    """Assign documents to blocks, replicating each leader to its cluster's blocks to link them."""
    clusters = members.select("home", "blocks").distinct()
    leaders = clusters.select(
        F.col("home").alias("doc_id"), "home", _explode_salts("blocks").alias("block")
    )
    assignments = members.select(leaders.columns).union(leaders).distinct()
    return assignments.select(
        "doc_id",
        F.col("doc_id").alias("component"),
        F.xxhash64("home", "block").alias("meeting"),
        F.lit(True).alias("probes"),
        F.lit(True).alias("posted"),
    )


def _filter_cross_component_postings(entries: DataFrame) -> DataFrame:
    """Keep the entries of posting lists that span more than one component.

    Adds ``main`` (the list's largest component), ``outsiders`` (the number of entries outside that
    component) and ``is_short``.
    """
    component_sizes = entries.groupBy("posting", "component").count()
    posting_stats = component_sizes.groupBy("posting").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        (F.sum("count") <= _SHORT_LIST).alias("is_short"),
    )
    return stage(
        skew_join_aggregate(entries, posting_stats.filter("outsiders > 0"), "posting"),
        "lists",
    )


def _find_probe_blocks(entries: DataFrame) -> DataFrame:
    """Find the other blocks that each document outside a list's largest component must probe.

    Short posting lists reference their blocks directly. Long lists mostly reference the same
    clusters, so each emits a cluster once, and a document's clusters are deduplicated before being
    exploded into blocks.
    """
    probe_cols = ["doc_id", "component", "load", F.struct("home", "block").alias("own")]
    probe_docs = entries.filter("component != main").select("posting", *probe_cols)
    explicit_blocks = F.when(F.col("is_short"), F.array("block")).alias("named")
    targets = entries.select("posting", "home", "blocks", explicit_blocks).distinct()
    probes = (
        skew_join_aggregate(probe_docs, targets, "posting").drop("posting").distinct()
    )
    block = F.explode(F.coalesce("named", F.sequence(F.lit(0), F.col("blocks") - 1)))
    probes = probes.withColumn("block", block).filter(
        F.col("own") != F.struct("home", "block")
    )
    return probes.drop("own", "blocks", "named").distinct()


def _assign_probe_blocks(
    members: DataFrame, probes: DataFrame, block_load: int
) -> DataFrame:
    """Salt each block's probes into bounded groups, and replicate the block to every group."""
    block_keys = ["home", "block"]
    split_counts = _compute_split_counts(probes, block_keys, block_load, "parties")

    def assign_groups(rows: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        return (
            skew_join_aggregate(rows, split_counts, block_keys)
            .withColumn("party", salt)
            .select(
                "doc_id",
                "component",
                F.xxhash64(*block_keys, "party").alias("meeting"),
                F.lit(is_probe).alias("probes"),
                F.lit(not is_probe).alias("posted"),
            )
        )

    return assign_groups(probes, _document_salt("parties"), True).union(
        assign_groups(members, _explode_salts("parties"), False)
    )


def _find_similarity_edges(
    assignments: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    grouped = assignments.join(candidates, "doc_id").groupBy("meeting")
    return grouped.applyInArrow(
        lambda block: find_block_edges(block, minhash), "a long, b long"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.withColumnRenamed("node", "doc_id")
    labelled = rows.join(roots, "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _find_components(
    texts: DataFrame, signatures: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Find connected components of the distinct shingle sets, labelled by smallest ``doc_id``."""
    prefixes = stage(
        _build_prefix_postings(signatures, minhash.min_collisions), "prefixes"
    )
    digests = signatures.select("doc_id", "digest")
    candidates = stage(
        prefixes.join(digests, "doc_id").join(texts, "doc_id"), "candidates"
    )

    load = (F.col("n_shingles") + _DOCUMENT_LOAD).alias("load")
    doc_loads = signatures.select("doc_id", "n_shingles", load)
    members = stage(
        _assign_cluster_leaders(prefixes).join(doc_loads, "doc_id"), "homes"
    )
    members = skew_join_aggregate(
        members, _compute_split_counts(members, ["home"], block_load, "blocks"), "home"
    )
    members = stage(members.withColumn("block", _document_salt("blocks")), "members")
    components = connected_components(
        _find_similarity_edges(_assign_cluster_blocks(members), candidates, minhash)
    )

    def probe_and_merge(list_entries: DataFrame, components: DataFrame) -> DataFrame:
        probes = stage(_find_probe_blocks(list_entries), "visits")
        if probes.isEmpty():
            return components
        assignments = _assign_probe_blocks(
            _with_component(members, components), probes, block_load
        )
        return connected_components(
            _find_similarity_edges(assignments, candidates, minhash).union(components)
        )

    entries = _with_component(members, components).join(
        prefixes.drop("centrality"), "doc_id"
    )
    list_entries = _filter_cross_component_postings(
        entries.withColumn("posting", F.explode("prefix")).drop("prefix")
    )
    is_hot = F.col("outsiders") * _DOCUMENT_LOAD > block_load
    components = probe_and_merge(list_entries.filter(~is_hot), components)
    hot_entries = list_entries.filter(is_hot).drop(
        "component", "main", "outsiders", "is_short"
    )
    if hot_entries.isEmpty():
        return components
    filtered_entries = filter_by_overlap_bound(
        _with_component(hot_entries, components), candidates, minhash
    )
    return probe_and_merge(
        _filter_cross_component_postings(filtered_entries), components
    )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, and that
    document is the one kept. Every edge is verified against the shingle sets of the full texts.
    ``block_load`` controls how much data each task holds and doesn't affect the result.

    Text with fewer words than the shingle size forms a single shingle. Null, empty or blank text
    has no shingles and matches nothing. Rows with the same ``doc_id`` are treated as one document,
    represented by the text with the most shingles. Rows with a null ``doc_id`` are excluded. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures = stage(_compute_signatures(texts, minhash), "signatures")
    non_empty = signatures.filter("n_shingles > 0")
    distinct_sets = non_empty.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    distinct_sets = _with_component(
        distinct_sets, _find_components(texts, non_empty, minhash, block_load)
    )
    component_id = F.coalesce("component", "doc_id")
    return skew_join_aggregate(
        signatures, distinct_sets.drop("doc_id"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest ``doc_id`` in each component.

    All columns are preserved. Among rows with the same ``doc_id``, the one with the longest text is
    kept. Rows with a null ``doc_id`` are always kept.
    """
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    deduplicated = docs.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    length_window = Window.partitionBy("doc_id").orderBy(
        F.octet_length("row.text").desc(), "row.text"
    )
    ranked = deduplicated.filter("doc_id IS NOT NULL").withColumn(
        "rank", F.row_number().over(length_window)
    )
    return (
        ranked.filter("rank = 1").select("row.*").union(docs.filter("doc_id IS NULL"))
    )
