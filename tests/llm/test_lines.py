"""Tests for the deletion-neighbourhood join against brute-force pairwise edit distances between lines."""

import random

import pytest

from starloom.llm.lines import (
    find_duplicate_lines,
    remove_duplicate_lines,
    within_edit_distance,
)
from starloom.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    make_dirty_docs,
    words_of,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def brute_force_similar_lines(texts, max_edits, min_chars):
    first_seen, duplicates = {}, []
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate(text.split("\n")):
            if line in first_seen:
                duplicates.append((doc_id, line_no, *first_seen[line], True))
            elif words_of(line):
                candidates = (
                    other
                    for other in first_seen
                    if min(len(line), len(other)) >= min_chars
                )
                if near_match := next(
                    (
                        other
                        for other in candidates
                        if levenshtein(line, other) <= max_edits
                    ),
                    None,
                ):
                    duplicates.append((doc_id, line_no, *first_seen[near_match], False))
                first_seen[line] = (doc_id, line_no)
    return duplicates


@pytest.mark.parametrize(("session", "max_edits"), [("as_if_large", 1), ("spark", 2)])
def test_matches_brute_force_on_small_alphabet(request, session, max_edits):
    spark = request.getfixturevalue(session)
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices("ab😀 ", [5, 5, 1, 1], k=rng.randrange(7 + 4 * max_edits)))
        for _ in range(300)
    ]
    texts = {doc_id - 20: "\n".join(lines[doc_id::50]) for doc_id in range(50)}
    result = find_duplicate_lines(
        documents(spark, texts), max_edits, min_chars=4, variants_per_task=500
    )
    assert sorted(map(tuple, result.collect())) == brute_force_similar_lines(
        texts, max_edits, 4
    )
    pairs = list(zip(lines, lines[1:], strict=False))
    assert [within_edit_distance(*pair, max_edits) for pair in pairs] == [
        levenshtein(*pair) <= max_edits for pair in pairs
    ]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_no_minimum_line_length_by_default(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [
        "x",
        "y",
        "zy",
        *("".join(rng.choices("abcd😀 ", k=rng.randrange(7))) for _ in range(200)),
    ]
    texts = {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)}
    result = find_duplicate_lines(documents(spark, texts), max_edits)
    assert sorted(map(tuple, result.collect())) == brute_force_similar_lines(
        texts, max_edits, 1
    )


def test_query_removes_short_near_duplicates(spark, source):
    # These lines and their typos are synthetic. The last lines of the two texts have 15 and 16 characters.
    texts = {
        1: "Page 1 of 12\nPrivacy policy\na\nTerms of servic",
        2: "Page 2 of 12\nHome\nb\nTerms of service",
    }
    documents(spark, texts).write.parquet(f"{source}/documents.parquet")
    assert [row[:2] for row in brute_force_similar_lines(texts, 1, 1)] == [
        (2, 0),
        (2, 2),
        (2, 3),
    ]
    rows = deduplicated_lines(spark, source).collect()
    assert sorted(map(tuple, rows)) == [(1, texts[1], 4, 0, 0), (2, "Home", 4, 0, 3)]


def test_keeps_first_occurrence_of_each_line(spark):
    footer = "All rights reserved 2023"
    long_line = generate_text(1, 20_000).replace("\n", " ")
    texts = {
        1: f"{footer}\n\nHi\n\n{long_line}",
        2: f"Ho\n{footer[:-1]}4\nHi\n \n{footer}\n",
        3: long_line[:70_000] + long_line[70_001:],
        4: f"{footer[:-2]}99",
        5: None,
        6: "",
    }
    rows = index_by_doc_id(
        remove_duplicate_lines(
            make_dirty_docs(documents(spark, texts), "line", "line_no", "spans")
        )
    )
    assert {doc_id: tuple(row)[1:] for doc_id, row in rows.items()} == {
        1: (texts[1], 5, 0, 0),
        2: (" \n", 6, 2, 2),
        3: ("", 1, 0, 1),
        4: (texts[4], 1, 0, 0),
        5: ("", 1, 0, 0),
        6: ("", 1, 0, 0),
    }


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, {})).isEmpty()
