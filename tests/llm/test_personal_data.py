"""Tests for fixed-format PII detection against reference regexes and for iterative pattern bootstrapping.

All addresses and numbers in these tests are synthetic.
"""

import random
import re

import pytest

from starloom.frames import create_dataframe
from starloom.llm.personal_data import IDENTIFIER, find_personal_data, redact
from tests.llm.corpora import index_by_doc_id, documents, generate_text, make_dirty_docs
from tests.support import count_written_rows


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def brute_force_pii_matches(texts):
    return sorted(
        (doc_id, kind, *match.span(), match[0])
        for doc_id, text in texts.items()
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


def fixed(findings):
    return sorted(
        tuple(row)[:5] for row in findings.collect() if row.kind != IDENTIFIER
    )


def test_fixed_formats_match_reference_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        *"1.. -@+_a😀\n(",
        "255",
        "256",
        "0099",
        "b.c",
        "4111111111111111",
        "10.0.0.",
        "+1 555 010",
    ]
    fragments.append("x@example.org")
    texts = {doc_id: "".join(rng.choices(fragments, k=40)) for doc_id in range(400)}
    texts |= {
        -1: None,
        -2: "",
        -3: "a@b.c_d@e.f",
        -4: generate_text(1, 30_000) + " 192.0.2.1",
    }
    expected = brute_force_pii_matches(texts)
    assert {row[1] for row in expected} == set(REFERENCE_DETECTORS)
    docs = make_dirty_docs(
        documents(spark, texts), "kind", "value", "start", "patterns"
    )
    assert fixed(find_personal_data(docs, iterations=1)) == expected


def test_long_inputs_avoid_catastrophic_backtracking_and_stack_overflow(spark):
    texts = {
        1: "1 " * 200_000,
        2: "7" * 400_000 + ".",
        3: "a" * 400_000 + " @",
        4: "x@" + "a." * 100_000 + "b",
    }
    findings = find_personal_data(documents(spark, texts), iterations=1)
    assert [row[:4] for row in fixed(findings)] == [(4, "email", 0, 200_003)]


def test_confidence_propagates_from_seeds_through_patterns_to_new_identifiers(
    as_if_large,
):
    lines = [f"Reach me on user{i}@example.org today" for i in range(60)]
    lines += [
        f"Reach me on handle_{i:04} or see my account: handle_{i:04}" for i in range(14)
    ]
    lines += [
        "My account: ZX-90417.",
        *(f"It weighs about {i}000000 grams" for i in range(1, 30)),
    ]
    lines += [
        "It weighs about 192.0.2.7",
        *["Once more 192.0.2.8 and once more item-0001"] * 40,
    ]
    docs = documents(as_if_large, dict(enumerate(lines)))

    def discover_identifiers(iterations):
        findings = find_personal_data(docs, iterations=iterations).collect()
        assert all(
            lines[row.doc_id][row.start : row.end] == row.value for row in findings
        )
        return {row.value for row in findings if row.kind == IDENTIFIER}

    handles = {f"handle_{i:04}" for i in range(14)}
    assert discover_identifiers(1) == handles
    assert discover_identifiers(2) == {*handles, "ZX-90417"}


def test_precise_patterns_match_any_handle_format_and_broad_patterns_are_ignored(spark):
    handles = ["jane_doe", "@janedoe", "jd42", "janedoe", "jane.doe", "zoë", "4711"]
    lines = [
        *(f"😀 From 192.0.2.1! Reach me on {handle}." for handle in handles),
        "Reach me on jd",
        "Room 4711",
    ]
    lines += [
        f"Reach me on user{i}@example.org, one of the x{i}@example.org"
        for i in range(30)
    ]
    lines += [f"One of the {word}" for word in generate_text(1, 100).split()]
    findings = find_personal_data(
        documents(spark, dict(enumerate(lines))), iterations=1
    ).collect()
    assert all(lines[row.doc_id][row.start : row.end] == row.value for row in findings)
    identifiers = sorted(
        (row.doc_id, row.value) for row in findings if row.kind == IDENTIFIER
    )
    assert identifiers == list(enumerate([*handles, "jd"]))


def test_broad_pattern_is_pruned_early_and_precise_pattern_scans_all_documents(
    spark, monkeypatch
):
    lines = [
        f"Reach me on user{i}@example.org, one of the x{i}@example.org"
        for i in range(30)
    ]
    lines += [f"One of the {i}" for i in range(12_000)]
    lines += [f"Reach me on {name}" for name in ("ama", "kofi") * 50]
    written_row_counts = count_written_rows(monkeypatch)
    findings = find_personal_data(
        documents(spark, dict(enumerate(lines))), iterations=1
    ).collect()
    confidence_by_doc_id = {
        row.doc_id: row.confidence for row in findings if row.kind == IDENTIFIER
    }
    assert confidence_by_doc_id == pytest.approx(
        dict.fromkeys(range(12_030, 12_130), 30 / 34)
    )
    assert max(written_row_counts) < 3000


def test_redacts_custom_seeds_and_fixed_formats(spark):
    texts = {
        1: "😀 Badge AB-1234, call +1 411 111 111 1110 or mail 10.0.0.1@example.org.",
        2: "Nothing here",
        3: None,
    }
    docs = make_dirty_docs(documents(spark, texts), "spans")
    findings = find_personal_data(
        docs,
        create_dataframe(spark, [("AB-1234",), (None,)], "value string"),
        iterations=1,
    )
    redacted_df = redact(docs, findings, "#")
    assert redacted_df.columns == docs.columns
    assert {
        doc_id: row.text for doc_id, row in index_by_doc_id(redacted_df).items()
    } == texts | {1: "😀 Badge #, call # or mail #."}


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, {}), iterations=1).isEmpty()
