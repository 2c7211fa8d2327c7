import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedgauge.functions.columns import map_lookup
from feedgauge.llm.mixing import mix_sources, plan_mix, cyclic_source_weights
from tests.compare import assert_rows_equal
from tests.llm.corpus import table, split_words

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def brute_force_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while weights:
        size_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                3 * source_sizes[source], weights.pop(source) * size_per_weight
            )
    return targets


def assert_plan_meets_targets(plan):
    """Assert that each source's target matches brute force and is met to within half its longest document."""
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = brute_force_targets(source_sizes)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.copies <= 3
            and abs(row.copies - row.target / (row.source_size or 1)) < 1
        )
    for source, target in targets.items():
        assert sampled_sizes[source] == pytest.approx(
            target, abs=max_doc_sizes[source] / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    shares = {"web": 60, "Web": 4, "": 1, "é": 8, "😀": 6, "￮": 12, None: 9}
    sources = rng.choices(list(shares), list(shares.values()), k=3000)
    generated_rows = [
        (n, source, "w\t" * rng.randrange(1, 120)) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (5000, "web", None),
        (5001, "blank", " "),
        (5002, "zz", "w " * 20_000),
        (None, "é", "w"),
    ]
    return generated_rows + edge_cases + [(5003, "web", "a b")] * 2


def test_mix_meets_targets_and_is_deterministic(spark, rows):
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    plan = plan_mix(docs_df, cyclic_source_weights([5, 2, 1])).collect()
    assert Counter(row[:3] for row in plan) == Counter(
        (n, s, len(split_words(t))) for n, s, t in rows
    )
    assert_plan_meets_targets(plan)

    mixed_df = mix_sources(docs_df.repartition(5), cyclic_source_weights([5, 2, 1]))
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id, "own size") for row in plan for _ in range(row.copies)]
    assert_rows_equal(mixed_df.select("doc_id", "size"), expected)


def test_sampling_rates_depend_on_document_size_and_named_weights(spark):
    text_col = F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 400).otherwise(1))
    source_col = F.when(F.col("id") < 20_000, "books").otherwise("unnamed")
    docs_df = (
        spark.range(20_100)
        .select("id", source_col, text_col)
        .toDF("doc_id", "source", "text")
    )
    plan_df = plan_mix(docs_df, map_lookup({"books": 1}, "source"), share=0.5)
    rates = {
        row[:2]: row[2]
        for row in plan_df.groupBy("source", "size").avg("copies").collect()
    }
    assert rates.pop(("unnamed", 1)) == rates.pop(("unnamed", 400)) == 0
    assert rates == pytest.approx(
        {("books", 400): 0.502, ("books", 1): 0.589}, abs=0.02
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input(spark, texts):
    docs_df = table(spark, [(1, "web", text) for text in texts], DOCUMENTS_SCHEMA)
    assert_rows_equal(
        plan_mix(docs_df, cyclic_source_weights([5, 2])),
        [(1, "web", 0, 0, 0.0, 0)] * len(texts),
    )
