import random

import pytest

from feedgauge.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text

# Made-up words that stand in for real insults.
INSULTS = ["grobnik", "zarfwit", "blugmop", "vuxhead", "kwibbler"]
LABELS_SCHEMA = "doc_id long, toxic int"


def sample(number):
    """Generate a random text, inserting a few insults if ``number`` is a multiple of four."""
    rng = random.Random(number)
    words = generate_text(number, rng.randint(20, 200)).split()
    for _ in range(rng.randint(2, 5) if number % 4 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, sample(n)) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    docs_df = documents(
        spark, [*rows, *rows[:9], (400, None), (401, sample(0)), (None, "")]
    )
    edge_case_labels = [(400, 0), (401, None), (999, 1), (None, 1), labels[0]]
    return docs_df, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.toxicity for row in sorted(scored_df.collect())]


def test_classifies_unseen_texts(spark, model):
    seeds = range(1000, 1400)
    toxicity_scores = scores(spark, model, map(sample, seeds))
    assert (
        sum((score >= 0.3) == (n % 4 == 0) for n, score in zip(seeds, toxicity_scores))
        >= 396
    )


def test_detects_toxicity_at_end_of_long_text_regardless_of_case(spark, model):
    long_text = generate_text("long", 50_000)
    toxic_suffix = "GROBNIK!! you ZARFWIT, Blugmop."
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} {toxic_suffix}"]
    )
    assert clean_score < 0.3 < toxic_score


def test_texts_without_words_get_same_low_score(spark, model):
    assert (
        len(distinct_scores := set(scores(spark, model, [None, "", " \n", "?!"]))) == 1
    )
    assert 0 < distinct_scores.pop() < 0.3


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    clean_rows = [(1, sample(1)), (1, sample(1)), (None, sample(2)), (3, None)]
    docs_df = documents(spark, [*clean_rows, (4, sample(4)), (None, sample(8))])
    assert_rows_equal(drop_toxic(docs_df, model, 0.3), documents(spark, clean_rows))
    assert_rows_equal(drop_toxic(documents(spark, []), model, 0.3), [])


def test_training_sample_is_bounded_and_independent_of_partitioning(training, model):
    docs_df, labels_df = training
    assert train_toxicity_model(docs_df.repartition(5), labels_df) == model
    assert train_toxicity_model(docs_df, labels_df, max_bytes=50).dictionaries == ()


def test_long_labelled_texts_do_not_dominate_training_sample(spark, training):
    docs_df, labels_df = training
    long_docs = [(n, generate_text(n, 14_000)[:95_000]) for n in range(2000, 2020)]
    long_doc_labels_df = spark.createDataFrame(
        [(n, n % 2) for n, _ in long_docs], LABELS_SCHEMA
    )
    extended_training = docs_df.union(documents(spark, long_docs)), labels_df.union(
        long_doc_labels_df
    )
    fitted_model = train_toxicity_model(*extended_training, max_bytes=100_000)
    clean_score, toxic_score = scores(spark, fitted_model, [sample(1001), sample(1000)])
    assert clean_score < 0.3 < toxic_score
    assert (
        fitted_model.dictionaries
        == train_toxicity_model(*training, max_bytes=100_000).dictionaries
    )


@pytest.mark.parametrize(
    "marks", [[], [0, 0], [0, 1, 1, 1]], ids=["none", "one class", "too few"]
)
def test_falls_back_to_base_rate_with_insufficient_training_data(spark, marks):
    docs_df = documents(spark, [(n, f"text {n}") for n in range(len(marks))])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(list(enumerate(marks)), LABELS_SCHEMA)
    )
    base_rate = sum(marks) / (len(marks) or 1)
    assert scores(spark, model, ["text 1", None]) == pytest.approx(
        [base_rate] * 2, abs=1e-6
    )
