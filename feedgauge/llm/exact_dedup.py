"""Exact deduplication with a stateful streaming query, using only Spark SQL functions.

The RocksDB state store has no TTL and maps each digest to the first document seen with it (the
``witness`` column). It holds that document's id, file path and row index, but not its text. When
another document arrives with the same digest, both texts are fetched and compared in full, so a
hash collision can't merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.llm.spaces import collapse_whitespace
from feedgauge.llm.tables import skew_join_aggregate
from feedgauge.session import cached, default_settings
from feedgauge.sources.folders import to_glob_escaped_path
from feedgauge.sources.parquet import read_all_files, read_stream
from feedgauge.streaming.runner import start_aggregate_sink

_DOCUMENT_SCHEMA = "doc_id long, text string"
# ``other_text`` is set only on a hash collision, when the text differs from the first-seen text.
_ARRIVAL_SCHEMA = "doc_id long, digest binary, witness_id long, other_text string"
# Single-batch runs unload the state store on commit to free the memory and disk it reserves.
_UNLOAD_STATE_STORE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _fetch_texts(locators_df: DataFrame) -> DataFrame:
    """Fetch the normalised ``text`` for each ``locator``, reading only the referenced files."""
    paths = [
        to_glob_escaped_path(path)
        for (path,) in locators_df.select("locator.file").distinct().collect()
    ]
    docs_df = locators_df.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(*paths)
    matched_df = docs_df.select(_row_locator(), "text").join(
        locators_df, "locator", "left_semi"
    )
    return matched_df.withColumn("text", collapse_whitespace("text"))


def _verify_and_write_batch(batch_df: DataFrame, path: str) -> None:
    """Verify digest matches against the first-seen texts and append a row per incoming document."""
    first_seen_df = batch_df.filter("witness IS NOT NULL").select(
        "digest",
        F.col("witness.doc_id").alias("witness_id"),
        F.col("witness.locator").alias("seen"),
    )
    incoming_df = (
        batch_df.filter("witness IS NULL").drop("witness").join(first_seen_df, "digest")
    )
    candidates_df = incoming_df.filter("locator != seen")
    locators_df = candidates_df.select(
        F.explode(F.array("locator", "seen")).alias("locator")
    ).distinct()
    with cached(_fetch_texts(locators_df)) as texts_df:
        joined_df = incoming_df.join(texts_df, "locator", "left")
        joined_df = skew_join_aggregate(
            joined_df, texts_df.toDF("seen", "seen_text"), "seen", "left"
        )
        other_text = F.when(
            ~F.col("text").eqNullSafe(F.col("seen_text")), F.col("text")
        )
        verified_df = joined_df.select(
            "doc_id", "digest", "witness_id", other_text.alias("other_text")
        )
        verified_df.write.mode("append").parquet(path)


def start_exact_dedup(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    files_per_batch: int | None = None,
    hash_fn: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Stream Parquet documents from ``source_path`` and record their digests in ``output_dir``.

    Texts are compared after collapsing each run of whitespace to one space, with null treated as
    empty. The query runs every ``trigger_interval``, or stops after processing the available data
    if none is given. It resumes from its checkpoint in ``output_dir``. Source files must not be
    moved or deleted, because the state references them. Rows with a null ``doc_id`` are dropped,
    and other columns are ignored.
    """
    digest = hash_fn(collapse_whitespace("text")).alias("digest")
    docs_df = read_stream(spark, source_path, _DOCUMENT_SCHEMA, files_per_batch)
    incoming_df = docs_df.select("doc_id", digest, _row_locator()).filter(
        "doc_id IS NOT NULL"
    )
    # The batch timestamp is checkpointed, so a replay selects the same first-seen document.
    by_digest = incoming_df.withColumn("since", F.current_timestamp()).groupBy("digest")
    first_seen_df = by_digest.agg(
        F.min(F.struct("since", "doc_id", "locator")).alias("witness")
    )
    combined_df = incoming_df.unionByName(first_seen_df, allowMissingColumns=True)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        _verify_and_write_batch(batch_df, f"{output_dir}/arrivals/{load_id}")

    is_single_batch = trigger_interval is None and files_per_batch is None
    with default_settings(spark, _UNLOAD_STATE_STORE_CONF if is_single_batch else {}):
        return start_aggregate_sink(
            combined_df,
            "update",
            write_batch,
            "documents",
            output_dir,
            trigger_interval,
        )


def read_duplicate_groups(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every document processed so far with its duplicate group.

    The result has ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Each group keeps
    its smallest ``doc_id``, regardless of arrival order. Rows with the same id and text are
    deduplicated, which also makes batch replays idempotent. An id with several different texts has
    one row per text.
    """
    arrivals_df = read_all_files(spark, f"{output_dir}/arrivals", _ARRIVAL_SCHEMA)
    content_key = F.struct("witness_id", "digest", "other_text").alias("content")
    docs_df = arrivals_df.select("doc_id", content_key).distinct()
    groups_df = docs_df.groupBy("content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    joined_df = skew_join_aggregate(docs_df, groups_df, "content")
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept, "content.digest"
    )
