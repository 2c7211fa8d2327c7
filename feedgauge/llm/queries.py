"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.compression_model import CompressionModel
from feedgauge.llm.exact_dedup import read_duplicate_groups, start_exact_dedup
from feedgauge.llm.line_dedup import find_repeated_chunks
from feedgauge.llm.minhash import MinHash
from feedgauge.llm.mixing import plan_mix, cyclic_source_weights
from feedgauge.llm.near_dedup import find_near_duplicates
from feedgauge.llm.neighbours import build_index, search_index
from feedgauge.llm.packing import pack_documents
from feedgauge.llm.spaces import collapse_whitespace
from feedgauge.llm.substring_dedup import remove_repeated_passages
from feedgauge.llm.tokens import count_tokens
from feedgauge.llm.toxicity import score_toxicity, train_toxicity_model
from feedgauge.session import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
# Use exact search, since relaxed pruning misses most neighbours when vector norms vary.
PRUNING_RELAXATION = 1.0


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which can be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str) -> CompressionModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return train_toxicity_model(read_corpus_table(spark, folder, "documents"), labels)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=3, similarity=0.85))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word passages; return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), window=20
    )
    kept_sha256 = F.sha2(F.trim(collapse_whitespace("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return search_index(
        build_index(embeddings), queries, k=20, relaxation=PRUNING_RELAXATION
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    return find_repeated_chunks(read_corpus_table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization, and flag the document to keep."""
    output_path = new_scratch_path(spark, "exact-copies")
    start_exact_dedup(
        spark, f"{folder}/documents.parquet", output_path
    ).awaitTermination()
    groups = read_duplicate_groups(spark, output_path)
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_corpus_table(spark, folder, "documents")
    return score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    plan = plan_mix(
        read_corpus_table(spark, folder, "documents"),
        cyclic_source_weights(SOURCE_WEIGHTS),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_corpus_table(spark, folder, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
