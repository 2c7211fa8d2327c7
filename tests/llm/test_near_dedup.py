import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import near_dedup
from feedgauge.llm.minhash import MinHash
from feedgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from feedgauge.llm.overlap_bound import filter_by_overlap_bound
from feedgauge.llm.tables import stage
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, replace_random_words, generate_text, split_words

TRIGRAM_MINHASH = MinHash(shingle_words=3, similarity=0.85)


def brute_force_near_dedup(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(1, len(words) - 2) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 3]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component, component == doc_id)
        for doc_id, component in components.items()
    ]


def generate_edge_case_texts():
    base, mutated, ref_words = (
        generate_text("base", 120),
        generate_text("drift", 200),
        generate_text("ruler", 102).split(),
    )
    chain = [mutated := replace_random_words(mutated, step, 4) for step in range(12)]
    long_text = generate_text("long", 30_000)
    return [
        *(replace_random_words(base, n, 1 + n % 6) for n in range(150)),
        *reversed(chain),
        *(generate_text(n, 40) for n in range(30)),
        *[generate_text("copied", 30)] * 40,
        " ".join(ref_words),
        " ".join(ref_words[:87]),  # Exactly 85% of the reference text's shingles.
        " ".join(ref_words[16:]),  # 84%, just below the threshold.
        long_text,
        replace_random_words(long_text, "long", 300),
        long_text[:100_000] + " " + generate_text("other ending", 15_000),
        *(
            None,
            None,
            "",
            "",
            " \n\t",
            "one",
            "ONE",
            "one two",
            "one\ttwo ",
            "two one",
            "É",
            "é",
        ),
        *("la la la la la", "la la la", "la la"),
    ]


@pytest.mark.parametrize(
    "block_load", [500_000, 20_000], ids=["large blocks", "small blocks"]
)
def test_components_match_brute_force(spark, block_load):
    rows = [
        (7 * n % 1009 - 500, text) for n, text in enumerate(generate_edge_case_texts())
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), TRIGRAM_MINHASH, block_load
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_rows_equal(result_df, brute_force_near_dedup(rows))


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    visits = []

    def stage_spy(df, label):
        staged_df = stage(df, label)
        visits.extend(staged_df.collect() if label == "visits" else [])
        return staged_df

    monkeypatch.setattr(near_dedup, "stage", stage_spy)
    template = generate_text("template", 172)
    pages = [f"{template} {generate_text(n, 22 + n % 30)}" for n in range(300)]
    near_duplicates = [f"{page} again" for page in pages[:60]]
    # The first two are exactly 85% similar; the third is just below the threshold against both.
    short_pages = [
        f"{template} {generate_text(('bare', n), num_words)}"
        for n, num_words in enumerate([10, 20, 21])
    ]
    rows = list(enumerate(pages + near_duplicates + short_pages))
    result_df = find_near_duplicates(
        documents(spark, rows + rows[:5]), TRIGRAM_MINHASH, block_load=30_000
    )
    assert_rows_equal(result_df, brute_force_near_dedup(rows))
    # The pages fill about 40 blocks, so an all-pairs comparison would need 40 block visits per page.
    assert 0 < len(visits) < 2 * len(rows)


def test_overlap_bound_keeps_all_documents_that_meet_threshold(spark):
    template = generate_text("template", 172)
    suffix = generate_text("ending", 60)
    suffixes = {
        1: generate_text(1, 10),
        2: generate_text(2, 20),
        3: generate_text(3, 25),
        4: suffix,
        5: suffix + " more",
    }
    # Documents 6 and 7 share a component; the long suffix of 7 must not cause 6 to be pruned.
    suffixes |= {
        6: generate_text(6, 15),
        7: f"{generate_text(6, 15)} {generate_text(7, 30)}",
    }
    docs = [(n, f"{template} {doc_suffix}") for n, doc_suffix in suffixes.items()]
    entries_df = spark.createDataFrame(
        [(0, n, min(n, 6), len(split_words(text)) - 2) for n, text in docs],
        "posting long, doc_id long, component long, n_shingles long",
    )
    docs = spark.createDataFrame(docs, "doc_id long, text string")

    def get_retained_ids(candidates_df, docs_df):
        return {
            row.doc_id
            for row in filter_by_overlap_bound(
                candidates_df, docs_df, TRIGRAM_MINHASH
            ).collect()
        }

    assert get_retained_ids(entries_df.filter("doc_id != 5"), docs) == {1, 2, 6}
    assert get_retained_ids(entries_df, docs) == {1, 2, 3, 4, 5, 6}
    assert get_retained_ids(entries_df.filter("doc_id < 4"), docs.union(docs)) == {1, 2}


def test_drop_near_duplicates_preserves_columns_and_handles_duplicate_and_null_ids(
    spark,
):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (1, text),
        (1, text),
        (1, "short"),
        (2, replace_random_words(text, 0, 2)),
        (3, other_text),
        (4, None),
    ]
    docs_df = documents(spark, [*rows, (None, text), (None, text)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, text), (3, other_text), (4, None), (None, text), (None, text)]
    assert_rows_equal(deduplicated_df, documents(spark, expected))


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_collisions_follow_binomial_distribution_and_exceed_threshold():
    word_lists = [generate_text(n, 102).split() for n in range(400)]
    texts = pa.array(
        [" ".join(variant) for words in word_lists for variant in (words, words[:87])]
    )
    signatures = TRIGRAM_MINHASH.signatures(TRIGRAM_MINHASH.shingle_sets(texts))
    collisions = np.sum(signatures[::2] == signatures[1::2], axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.85, abs=0.6)
    assert collisions.var() == pytest.approx(96 * 0.85 * 0.15, rel=0.25)
    assert collisions.min() > TRIGRAM_MINHASH.min_collisions == 63


@pytest.mark.parametrize(
    "fields", [{"similarity": 0}, {"similarity": 0.05}, {"shingle_words": 0}]
)
def test_rejects_invalid_minhash_settings(fields):
    with pytest.raises(ValueError):
        MinHash(**fields)
