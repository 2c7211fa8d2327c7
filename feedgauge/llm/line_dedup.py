"""Repeated runs of lines, found by overlapping chunks. Only SQL functions are used.

A chunk reaches from each line of words to the next. So a passage has the same chunks wherever it
stands, and they cover it from its first line to its last, however short it is. Chunks are counted
by fingerprint, and only those that seem repeated are shuffled as text, to be compared byte for
byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.spaces import has_words
from feedgauge.llm.tables import skew_join_aggregate, stage


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once rather than for each element of an array."""
    return F.transform(F.array(value), body)[0]


def _index_range(start: Column, end: Column) -> Column:
    """The numbers from ``start`` up to, but without, ``end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _zip_spans(starts: Column, ends: Column) -> Column:
    return F.zip_with(starts, ends, _make_span)


def _slice_lines(lines: Column, span: Column) -> Column:
    # ``slice`` would copy the whole document for each span.
    return F.transform(
        _index_range(span["start"], span["end"]), lambda place: lines[place]
    )


def _split_lines(text: str) -> Column:
    return F.split(text, "\n", -1)


def _text_version(text: str) -> Column:
    return F.xxhash64(text).alias("version")


def _chunk_spans(lines: Column) -> Column:
    """Half-open ranges of line numbers, each with two successive lines of words.

    Such a pair makes a further chunk with the blank lines before it, and one with those after it,
    so that a gap goes where it is repeated too and hides no copy where it isn't.
    """

    def pairs(edges: Column) -> Column:
        def around(n: Column) -> Column:
            start, end = edges[n], edges[n + 1] + 1
            spans = (
                _make_span(edges[n - 1] + 1, end),
                _make_span(start, end),
                _make_span(start, edges[n + 2]),
            )
            return F.array_distinct(F.array(*spans))

        return F.flatten(F.transform(_index_range(F.lit(1), F.size(edges) - 2), around))

    worded = F.filter(
        _index_range(F.lit(0), F.size(lines)), lambda place: has_words(lines[place])
    )
    return _bind_once(
        F.concat(F.array(F.lit(-1)), worded, F.array(F.size(lines))), pairs
    )


def extract_line_chunks(docs: DataFrame) -> DataFrame:
    """The overlapping chunks with two lines of words: ``doc_id``, ``span`` and ``fingerprint``.

    ``version`` tells apart texts that share a ``doc_id``.
    """

    def describe(lines: Column, span: Column) -> Column:
        return F.struct(
            span.alias("span"),
            F.xxhash64(_slice_lines(lines, span)).alias("fingerprint"),
        )

    chunks = _bind_once(
        _split_lines("text"),
        lambda lines: F.transform(_chunk_spans(lines), lambda s: describe(lines, s)),
    )
    named = docs.filter("doc_id IS NOT NULL")
    chunked = named.select("doc_id", _text_version("text"), chunks.alias("chunks"))
    return chunked.select("doc_id", "version", F.inline_outer("chunks")).filter(
        "span IS NOT NULL"
    )


def _collect_spans_by_document(chunks: DataFrame) -> DataFrame:
    spans = F.sort_array(F.collect_set("span"))
    return chunks.groupBy("doc_id", "version").agg(spans.alias("spans"))


def _find_duplicate_chunks(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """The suspect chunks whose very bytes also stand at an earlier place."""

    def with_text(lines: Column) -> Column:
        joined = F.transform(
            "spans", lambda span: F.array_join(_slice_lines(lines, span), "\n")
        )
        return F.arrays_zip(F.col("spans").alias("span"), joined.alias("chunk"))

    texts = docs.select("doc_id", _text_version("text"), "text")
    texts = texts.join(_collect_spans_by_document(suspects), ["doc_id", "version"])
    chunks = texts.select(
        "doc_id", "version", F.inline_outer(_bind_once(_split_lines("text"), with_text))
    )
    chunks = stage(chunks, "suspect-chunks")
    place = F.struct("doc_id", "version", "span")
    firsts = chunks.groupBy("chunk").agg(F.min(place).alias("first")).select("first.*")
    return chunks.drop("chunk").join(firsts, firsts.columns, "left_anti")


def _merge_spans(spans: Column) -> Column:
    """Join the spans that overlap or touch. Both their starts and their ends must be in order."""
    opening = F.filter(
        spans, lambda s, n: (n == 0) | (F.get(spans, n - 1)["end"] < s["start"])
    )
    last = F.size(spans) - 1
    closing = F.filter(
        spans, lambda s, n: (n == last) | (s["end"] < F.get(spans, n + 1)["start"])
    )
    return _zip_spans(opening["start"], closing["end"])


def _remove_spans(lines: Column, spans: Column) -> Column:
    kept = _zip_spans(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], F.size(lines))
    )
    return F.array_join(
        F.flatten(F.transform(kept, lambda span: _slice_lines(lines, span))), "\n"
    )


def _clean_documents(docs: DataFrame) -> DataFrame:
    """Each input ``row``, the ``spans`` that it loses or null, and the ``text`` that is left."""
    chunks = stage(extract_line_chunks(docs), "line-chunks")
    repeated = chunks.groupBy("fingerprint").count().filter("count > 1")
    suspects = skew_join_aggregate(chunks, repeated, "fingerprint", "left_semi")
    removals = _collect_spans_by_document(_find_duplicate_chunks(docs, suspects))
    removals = removals.withColumn("spans", _bind_once(F.col("spans"), _merge_spans))

    rows = docs.select("doc_id", _text_version("text"), F.struct("*").alias("row"))
    shortened = _bind_once(
        _split_lines("row.text"), lambda lines: _remove_spans(lines, F.col("spans"))
    )
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(shortened)
    return rows.join(removals, ["doc_id", "version"], "left").withColumn("text", text)


def find_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove each run of lines wherever it occurs after its first place, and say what went.

    The first place is in the document with the smallest ``doc_id``. Lines end at a line feed and
    are compared as written. A run needs two lines of words, so lone headings and stock phrases
    stay. The blank lines beside a run go only if they are all repeated with it. The result has a
    row per input row: ``doc_id``, ``n_lines``, ``n_removed``, the removed ``spans`` (half-open
    ranges of lines that don't touch) and the remaining ``text``.

    A null text stays null and has no lines, and a text that loses every line becomes empty. Rows
    with the same ``doc_id`` and text are one document and fare alike; different texts under one id
    are ordered by their hash. Rows without a ``doc_id`` take no part and lose nothing. Other
    columns are ignored.
    """
    spans = F.coalesce("spans", F.array())
    n_lines = F.coalesce(F.array_size(_split_lines("row.text")), F.lit(0))
    n_removed = F.aggregate(
        spans, F.lit(0), lambda total, s: total + s["end"] - s["start"]
    )
    return _clean_documents(docs).select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
        spans.alias("spans"),
        "text",
    )


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with all their columns, and the texts that ``find_repeated_chunks`` leaves.

    A document that loses all its words goes. One that never had any stays.
    """
    left = _clean_documents(docs).filter(F.col("spans").isNull() | has_words("text"))
    return left.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
