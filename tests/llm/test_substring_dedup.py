import random
from itertools import groupby

import pytest

from feedgauge.llm.substring_dedup import remove_repeated_passages, compute_shard_count
from feedgauge.llm.tables import stage
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    get_query_plan,
    generate_text,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [(span[0], len(span)) for span in spans],
                remaining_words,
            )
        )
    return sorted(results)


def assert_matches_brute_force(spark, rows, window, shard_bytes):
    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.spans)), split_words(row.text))
        for row in deduplicated_rows
    ]
    assert sorted(actual) == brute_force_substring_dedup(rows, window)


@pytest.mark.parametrize(
    "shard_bytes", [1 << 22, 20_000], ids=["one shard", "many shards"]
)
def test_matches_brute_force_for_all_alignments_and_edge_cases(spark, shard_bytes):
    long_text = generate_text("long", 25_000)
    texts = [
        long_text,
        replace_random_words(long_text, 0, 500),
        "echo " * 70,
        None,
        "",
        " \n",
        "short",
        "short",
    ]
    for shift in range(11):
        for length in (19, 20, 21, 55):
            passage = generate_text((shift, length), length)
            texts.append(
                f"{generate_text((shift, length, 'a'), shift)} {passage} {generate_text(len(texts), 5)}"
            )
            texts.append(
                f"{generate_text(len(texts), 3)}\t" + passage.replace(" ", " \n")
            )
    texts += [generate_text("copied", 30)] * 50 + [generate_text("copied", 30).upper()]
    rows = [(11 * n % 257 - 100, text) for n, text in enumerate(texts)]
    assert_matches_brute_force(
        spark,
        [*rows, rows[10], (rows[10][0], generate_text("same id", 25))],
        20,
        shard_bytes,
    )


@pytest.mark.parametrize("window", [1, 4, 7])
def test_handles_overlapping_duplicates_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abé", k=rng.randrange(30)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, window, shard_bytes=400)


def test_preserves_surrounding_whitespace_and_drops_null_ids(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, " x\n\na  b c\ty\n"), (None, "x a b")]
    )
    deduplicated_df = remove_repeated_passages(docs_df, window=3).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduplicated_df, [(1, "a b c"), (2, " x\n\n\ty\n")])


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows, 20, 1 << 22)


def test_shard_count_limits_bucket_skew_from_window_in_every_shard():
    assert compute_shard_count(0) == 1
    assert compute_shard_count(30 << 30, 4 << 20) == 7681
    num_shards = compute_shard_count(10**14)
    assert num_shards < 10**14 / num_shards / 6 and 10**14 / num_shards < 32 << 20


def test_texts_are_scanned_and_shuffled_once(spark):
    docs_df = stage(
        documents(spark, [(n, generate_text(n % 2, 60)) for n in range(6)]), "documents"
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    deduplicated_df.collect()
    assert get_query_plan(deduplicated_df).count("FileScan") == 1
