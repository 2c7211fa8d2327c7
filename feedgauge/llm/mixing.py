"""Mixing sources to target weights by Pareto order sampling. Only SQL functions are used.

A source that must give 2.4 times its words gives two copies of every document for certain. The
other 0.4 is a sample without replacement (Rosén, 1997): documents are ranked by their random odds
over their inclusion odds, and taken from the lowest rank up. The sample's size is fixed
beforehand, in words, so a source misses its target by half a document at most.

No source is ever sorted. Its ranks are summed in bands, and only the band in which the sample
ends is ordered. What comes out is a row per source, by which any document can be judged alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.spaces import word_count
from feedgauge.llm.tables import stage

_EPSILON = 1e-30


def cyclic_source_weights(pattern: Sequence[float]) -> Column:
    """Weights that repeat ``pattern`` over the sources in code point order, with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in pattern])[place % len(pattern)]


def _sampling_columns(seed: int) -> list[Column]:
    """A document's source as a key that is never null, its words and its uniform draw."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    draw = (bits + 0.5) / 2.0**52
    return [
        F.struct("source").alias("key"),
        word_count("text").alias("size"),
        draw.alias("draw"),
    ]


def _shortness_score() -> Column:
    """From 1 for the shortest documents down to 0 for the longest."""
    return 1 / (1 + F.log1p("size") / 8)


def _compute_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """A row per source: its ``target`` words, as ``whole`` copies and the ``rest`` to sample.

    Sources reach their limit in the order of limit over weight. Each prefix of that order gives a
    level, the words per unit of weight that are left for the others, and the highest one holds.
    """
    # A decimal sum doesn't depend on the order of the rows.
    summed_appeal = F.sum(
        F.col("size") * _shortness_score().cast("decimal(9, 8)")
    ).cast("double")
    sources = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(summed_appeal, F.sum("size")).alias("mean_appeal"),
        F.ceil(F.sqrt(F.count("*"))).alias("bands"),
    )
    sources = sources.select("*", "key.source").withColumn(
        "weight", F.greatest(weight, F.lit(0.0))
    )
    size = F.col("source_size")
    weight = F.col("weight")
    limit = size * max_copies
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.try_divide(limit, weight).asc_nulls_last(), "source")
    used = F.sum(limit).over(in_order) - limit
    sharing = F.sum(weight).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.sum(size).over(everything) * float(share) - used, sharing)
    highest = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    rate = F.coalesce(F.try_divide("target", size), F.lit(0.0))
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(limit, weight * highest))
        .withColumns({"whole": F.floor(rate), "fraction": rate - F.floor(rate)})
        .withColumn("rest", F.col("target") - F.col("whole") * size)
        .drop("source", "weight", "level")
    )


def _odds(probability: Column) -> Column:
    return F.greatest(probability, F.lit(_EPSILON)) / F.greatest(
        1 - probability, F.lit(_EPSILON)
    )


def _add_pareto_rank(documents: DataFrame) -> DataFrame:
    """Add the Pareto ``rank``, and the ``band`` of ranks that it falls in.

    Inclusion probabilities lean toward short documents, which buys more distinct ones for the
    words. They stay between 0 and 1, and their mean by words is the source's ``fraction``.
    """
    fraction = F.col("fraction")
    inclusion = fraction * (
        1 + (1 - fraction) * (_shortness_score() - F.col("mean_appeal"))
    )
    rank = _odds(F.col("draw")) / _odds(inclusion)
    nearly_uniform = 1 - 1 / (1 + rank * _odds(fraction))
    return documents.withColumns(
        {"rank": rank, "band": F.floor(nearly_uniform * F.col("bands"))}
    )


def _preceding_word_count(order: str) -> Column:
    return F.sum("words").over(Window.partitionBy("key").orderBy(order)) - F.col(
        "words"
    )


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """For each source with a sample, the ``(band, rank)`` up to which it is nearest its size."""
    words = F.sum("size").alias("words")
    bands = ranked.groupBy("key", "rest", "band").agg(words)
    bands = bands.withColumn("missing", F.col("rest") - _preceding_word_count("band"))
    last_bands = bands.filter("missing > 0 AND missing <= words").select(
        "key", "band", "missing"
    )
    ranks = (
        ranked.join(last_bands, ["key", "band"])
        .groupBy(*last_bands.columns, "rank")
        .agg(words)
    )
    helps = _preceding_word_count("rank") + F.col("words") / 2 < F.col("missing")
    ranks = ranks.withColumn("rank", F.when(helps, F.col("rank")).otherwise(-1.0))
    return ranks.groupBy("key").agg(F.max(F.struct("band", "rank")).alias("sample_end"))


def _add_copy_counts(
    docs: DataFrame, weight: Column, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Each input ``row``, with its ``size`` and ``copies`` and its source's figures."""
    if share < 0 or max_copies < 1:
        raise ValueError(
            "the share can't be negative, and at least one copy must be allowed"
        )
    sizes = stage(docs.select(_sampling_columns(seed)), "document-sizes")
    targets = stage(
        _compute_source_targets(sizes, weight, share, max_copies), "source-targets"
    )
    ends = _find_sample_cutoffs(_add_pareto_rank(sizes.join(targets, "key")))
    sources = stage(targets.join(ends, "key", "left"), "source-samples")
    rows = _add_pareto_rank(
        docs.select(F.struct("*").alias("row"), *_sampling_columns(seed)).join(
            sources, "key"
        )
    )
    sampled = F.when(F.struct("band", "rank") <= F.col("sample_end"), 1).otherwise(0)
    return rows.withColumn("copies", F.col("whole") + sampled)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes and targets are in words. The sources divide ``share`` of all words by ``weight``, an
    expression of the column ``source``; null or less than 0 is 0. A target stops at ``max_copies``
    times its source's size, and the excess is shared out again. The draw depends only on ``seed``
    and each row's ``doc_id`` and ``text``, so reruns agree however the input is partitioned.

    Null is a source like any other. A null or blank text has size 0, and a source without words
    has target 0. A null ``doc_id`` is drawn like any other. Repeated rows each count, and tie, so
    they are sampled together. Other columns are ignored.
    """
    rows = _add_copy_counts(docs, weight, share, max_copies, seed)
    return rows.select(
        "row.doc_id", "row.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as many times as ``plan_mix`` says."""
    rows = _add_copy_counts(docs, weight, share, max_copies, seed)
    each_copy = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return rows.select("row", each_copy).select("row.*")
