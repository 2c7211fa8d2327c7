"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, whatever their names, and empty input
produces empty output. Null and empty texts pass the filters, have zero weight in mixing and are
packed as a single end-of-document token. Rows with a null id are never treated as duplicates.
Exact duplicate rows are collapsed during near-deduplication. Texts are never truncated, and ties
are broken by the smaller id.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm import queries
from feedgauge.llm.line_dedup import drop_repeated_chunks
from feedgauge.llm.minhash import MinHash
from feedgauge.llm.mixing import mix_sources, cyclic_source_weights
from feedgauge.llm.near_dedup import drop_near_duplicates
from feedgauge.llm.packing import assemble_sequences, pack_documents
from feedgauge.llm.tables import stage
from feedgauge.llm.toxicity import drop_toxic
from feedgauge.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, dropping documents that contain nothing else."""
    deduped_df = drop_repeated_chunks(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        docs.columns
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled rows keep their id."""
    return mix_sources(docs, cyclic_source_weights(queries.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packed_df = run(build_session("corpus pipeline"), args.tables)
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
