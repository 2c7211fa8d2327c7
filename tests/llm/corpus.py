"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.spaces import WORD_PATTERN

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = """row rank count size key draw band copies weight whole target digest signature prefix
    component home block load shard address version span spans chunk chunks fingerprint locator
    witness content part position fault vector dimensions last ids fill bytes toxic""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text whose words rarely repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words of the text with random strings."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with ``COLLIDING_COLUMNS`` added."""
    return with_colliding_columns(spark.createDataFrame(list(rows), schema).coalesce(3))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def get_query_plan(df: DataFrame) -> str:
    """Return the final physical plan, or the initial plan if the query has not run yet."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
