"""Validate the predefined queries on the provided tables against SQL, brute force or held-out labels."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedgauge.llm import queries, queries_sql
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.test_mixing import assert_plan_meets_targets
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_packing import expected_pieces, validate_and_group_sequences
from tests.llm.test_tokens import library


def read_parquet_rows(folder, table_name, *columns):
    return collect_sorted_rows(
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    )


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "repeated_passages", "exact_copy_groups"]
)
def test_deduplication_matches_sql(spark, snapshot, name):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{snapshot}/documents.parquet"))
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    result_df = getattr(queries, name)(spark, snapshot)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_sorted_rows(expected))


def test_line_deduplication_preserves_every_distinct_line(spark, snapshot):
    counts_before = Counter(
        line
        for (text,) in read_parquet_rows(snapshot, "documents", "text")
        for line in text.split("\n")
    )
    deduplicated_rows = queries.deduplicated_lines(spark, snapshot).collect()
    counts_after = Counter(
        line for row in deduplicated_rows if row.text for line in row.text.split("\n")
    )
    assert counts_after.keys() == counts_before.keys()
    assert (
        counts_before.total() - counts_after.total()
        == sum(row.n_removed for row in deduplicated_rows)
        > 0
    )


def test_packing_is_within_half_percent_of_lower_bound(spark, snapshot):
    pieces = queries.packed_pieces(spark, snapshot).collect()
    expected = expected_pieces(
        read_parquet_rows(snapshot, "documents", "doc_id", "text"), 1024, 2
    )
    assert sorted(p[:5] for p in pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert (
        len(validate_and_group_sequences(pieces, 1024))
        <= 1.005 * sum(p.length for p in pieces) / 1024
    )


def test_nearest_neighbours_meets_recall_target(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = read_parquet_rows(folder, "embeddings", "vec_id", "embedding")
    expected = {
        row[::2]
        for row in brute_force_neighbours(rows, [n for n, _ in rows if n % 20 == 0], 20)
    }
    actual = {row[::2] for row in queries.nearest_neighbours(spark, folder).collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = dict(read_parquet_rows(folder, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_source_mix_meets_targets(spark, snapshot):
    plan = queries.source_mix(spark, snapshot).collect()
    assert_plan_meets_targets(plan)
    assert all(row.taken == row.size * row.copies for row in plan)


def test_token_counts_match_reference_tokenizer(spark, snapshot):
    encode = library(queries.COUNTING_TOKENIZER)
    rows = read_parquet_rows(snapshot, "documents", "doc_id", "text")
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows]
    assert_rows_equal(
        queries.token_counts(spark, snapshot), [(*row, row[2] > 4096) for row in counts]
    )
