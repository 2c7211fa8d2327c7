from collections import defaultdict

from feedgauge.llm.line_dedup import (
    drop_repeated_chunks,
    find_repeated_chunks,
    extract_line_chunks,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text, split_words


def generate_lines(seed, num_lines):
    return [generate_text((seed, n), 4) for n in range(num_lines)]


def collect_spans_by_document(docs_df):
    spans = defaultdict(list)
    for chunk in extract_line_chunks(docs_df).collect():
        spans[chunk.doc_id].append(tuple(chunk.span))
    return spans


def brute_force_line_dedup(lines_by_doc, longest):
    """Yield each document with previously seen chunks of up to ``longest`` lines removed."""
    seen = set()
    for doc_id, lines in sorted(lines_by_doc.items()):
        removed_indices = set()
        for start in range(len(lines)):
            for end in range(start + 2, min(start + longest, len(lines)) + 1):
                chunk = tuple(lines[start:end])
                if (
                    chunk in seen
                    and sum(bool(split_words(line)) for line in chunk) >= 2
                ):
                    removed_indices.update(range(start, end))
                seen.add(chunk)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, len(lines), len(removed_indices), "\n".join(remaining_lines)


def test_chunks_cover_text_and_are_shift_invariant(spark):
    passage = generate_lines("passage", 200)
    docs_df = documents(
        spark, [(n, "\n".join(generate_lines(n, n) + passage)) for n in range(5)]
    )
    expected = {shift: [(n, n + 2) for n in range(shift + 199)] for shift in range(5)}
    assert collect_spans_by_document(docs_df) == expected


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    passage = generate_lines("passage", 30)
    long_text = generate_lines("long", 20_000)
    texts = [
        generate_lines(n, n % 7) + passage + generate_lines((n, "end"), n % 3)
        for n in range(40)
    ]
    texts += [
        long_text,
        long_text[5000:],
        passage * 3,
        [line.upper() for line in passage],
    ]
    texts += [
        [
            *generate_lines((n, "a"), 3),
            "All rights reserved.",
            *generate_lines((n, "b"), 3),
        ]
        for n in range(9)
    ]
    lines_by_doc = {(13 * n) % 101: lines for n, lines in enumerate(texts)}
    docs_df = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )

    expected = list(brute_force_line_dedup(lines_by_doc, longest=4))
    assert_rows_equal(find_repeated_chunks(docs_df).drop("spans"), expected)
    assert sum(passage[15] in text for *_, text in expected) == 1
    assert sum("All rights reserved." in text for *_, text in expected) == 9


def test_fully_removes_short_duplicate_blocks_regardless_of_context(spark):
    rows, expected = [], []
    for size in range(2, 7):
        block = generate_lines(("block", size), size)
        for copy_index in range(12):
            doc_id = 100 * size + copy_index
            before = generate_lines((doc_id, "a"), copy_index % 4)
            after = generate_lines((doc_id, "b"), copy_index % 3)
            rows.append((doc_id, "\n".join(before + block + after)))
            spans = (
                [{"start": len(before), "end": len(before) + size}]
                if copy_index
                else []
            )
            expected.append(
                (
                    doc_id,
                    spans,
                    "\n".join(before + after) if copy_index else rows[-1][1],
                )
            )
    result_df = find_repeated_chunks(documents(spark, rows))
    assert_rows_equal(result_df.select("doc_id", "spans", "text"), expected)


def test_detects_duplicates_across_blank_lines_and_removes_repeated_blanks(spark):
    cases = [
        ("\na\n\nb\n\n\nown", "\na\n\nb\n\n\nown"),
        ("\na\n\nb\n\n", ""),
        ("c\na\n\nb\nd", "c\nd"),
        ("e\n \na\n\nb\n\t\nf", "e\n \n\t\nf"),
        ("b\n\na", "b\n\na"),
        ("g\nh\ng\nh\ng\nh", "g\nh"),
    ]
    docs_df = documents(
        spark, [(n, input_text) for n, (input_text, _) in enumerate(cases)]
    )
    expected = [(n, expected_text) for n, (_, expected_text) in enumerate(cases)]
    assert_rows_equal(find_repeated_chunks(docs_df).select("doc_id", "text"), expected)


EDGE_CASE_ROWS = [
    (1, "a\nb\n"),
    (1, "a\nb\n"),
    (2, "a\nb\n"),
    (3, "a\r\nb\n"),
    (4, None),
    (5, ""),
    (6, "title\n\n"),
    (7, "title\n\n"),
    (None, "a\nb\n"),
]


def test_handles_edge_case_rows(spark):
    expected = [
        (n, 0 if t is None else t.count("\n") + 1, 0, [], t)
        for n, t in EDGE_CASE_ROWS
        if n != 2
    ]
    expected.append((2, 3, 3, [{"start": 0, "end": 3}], ""))
    assert_rows_equal(find_repeated_chunks(documents(spark, EDGE_CASE_ROWS)), expected)


def test_drop_repeated_chunks_preserves_columns_and_drops_only_emptied_documents(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (2, "c\nd")])
    deduplicated_df = drop_repeated_chunks(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df, docs_df.filter("NOT doc_id <=> 2 OR text = 'c\nd'")
    )


def test_empty_input(spark):
    assert_rows_equal(find_repeated_chunks(documents(spark, [])), [])
