"""Compression-distance toxicity classifier, fit on a bounded sample and applied with no shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.llm.batches import cache_per_worker
from feedgauge.llm.compression_model import (
    CompressionModel,
    DictionaryCompressors,
    fit_model,
)
from feedgauge.llm.spaces import null_to_empty
from feedgauge.llm.tables import stage

_LONG_TEXT_FRACTION = 0.05


def _sample_training_texts(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample the texts with the lowest hashes, up to ``max_rows`` and ``max_bytes``.

    Very long texts sort last so that a few of them can't use up the byte budget.
    """
    sort_keys = [F.col("bytes") > max_bytes * _LONG_TEXT_FRACTION, F.col("draw")]
    candidates = (
        labelled.filter(F.col("bytes") <= max_bytes).orderBy(sort_keys).limit(max_rows)
    )
    with_running_total = candidates.withColumn(
        "so_far", F.sum("bytes").over(Window.orderBy(sort_keys))
    )
    return with_running_total.filter(F.col("so_far") <= max_bytes).select(
        "doc_id", "draw", "toxic"
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 6 << 20
) -> CompressionModel:
    """Train a model on the documents that ``labels`` marks as ``toxic`` 1 or 0.

    The model is fitted on the driver, using a deterministic sample of at most ``max_rows`` distinct
    untruncated texts and ``max_bytes`` of text per class. Null labels and labels with no matching
    document are ignored, and a text with both labels is used in both classes. If either class has
    no examples, the model always predicts the fraction of toxic labels, or nearly 0 if none exist.
    """
    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    texts = texts.withColumn("draw", F.xxhash64("text"))
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labelled = texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
    labelled = labelled.join(valid_labels, "doc_id").groupBy("toxic", "draw", "bytes")
    labelled = stage(labelled.agg(F.min("doc_id").alias("doc_id")), "labelled-texts")

    toxic = labelled.filter("toxic = 1")
    non_toxic = labelled.filter("toxic = 0")
    sample_keys = _sample_training_texts(toxic, max_rows, max_bytes).union(
        _sample_training_texts(non_toxic, max_rows, max_bytes)
    )
    sample = texts.join(F.broadcast(sample_keys), ["doc_id", "draw"]).distinct()
    sample = sample.toArrow().sort_by("draw")
    is_toxic = sample["toxic"].to_numpy() == 1
    examples = sample["text"].combine_chunks()
    toxic_prior = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_model(examples.filter(is_toxic), examples.filter(~is_toxic), toxic_prior)


def _toxicity_column(spark: SparkSession, model: CompressionModel) -> Column:
    get_compressors = cache_per_worker(
        spark, lambda: DictionaryCompressors(model.dictionaries)
    )

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(get_compressors().features(texts)))

    return toxicity(F.make_valid_utf8("text"))


def score_toxicity(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``toxicity``, the probability that a document is toxic, based only on its full ``text``.

    The most toxic window determines the score, so a toxic passage is detected regardless of text
    length. Null and empty texts score like any text without words, and identical texts get the same
    score. All rows and columns pass through, except that an existing ``toxicity`` is overwritten.
    """
    return docs.withColumn("toxicity", _toxicity_column(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: CompressionModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(_toxicity_column(docs.sparkSession, model) < threshold)
