"""Column expressions for counting words and normalizing ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def has_words(text: ColumnOrName) -> Column:
    """Return true unless the text is null, empty or whitespace-only."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of whitespace-separated words, or 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space. Null becomes an empty string."""
    return F.regexp_replace(null_to_empty(text), WHITESPACE_PATTERN, " ")
