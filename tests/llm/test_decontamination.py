"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, size

from starloom.frames import create_dataframe
from starloom.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import index_by_doc_id, documents, generate_text, make_dirty_docs

BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (2, "Short item!"),
    (10, generate_text(1, 14)),
    (3, None),
    (4, "?!"),
    (5, "É_x"),
    (2, "short ITEM"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_dataframe(spark, items, "item_id bigint, text string").withColumn(
        "doc_id", lit(0)
    )


def brute_force_contamination(text, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def outcome(report):
    return {
        doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for doc_id, row in index_by_doc_id(report).items()
    }


@pytest.mark.parametrize(
    "session, max_broadcast", [("spark", 2**22), ("as_if_large", 8)]
)
def test_matches_brute_force_on_edge_cases(request, session, max_broadcast):
    spark = request.getfixturevalue(session)
    item_words = generate_text(1, 30).split()
    rng = random.Random(1)
    texts = {
        n: " ".join(
            [generate_text(n, n), *item_words[rng.randrange(9) : rng.randrange(12, 31)]]
        )
        for n in range(9, 60)
    }
    texts |= {
        1: None,
        2: "",
        3: "SHORT-item",
        4: "short",
        5: "é x É x",
        6: generate_text(6, 50_000) + " " + generate_text(1, 30),
    }
    texts |= {
        7: generate_text(7, 38) + " short item",
        8: generate_text(7, 39) + " short item",
    }
    docs = make_dirty_docs(
        documents(spark, texts), "words", "hash", "window", "item_id"
    )
    expected = {
        doc_id: brute_force_contamination(text, BENCHMARK_ITEMS)
        for doc_id, text in texts.items()
    }
    assert expected[7][3] and not expected[8][3]
    assert (
        outcome(find_contamination(docs, benchmark(spark), max_broadcast=max_broadcast))
        == expected
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda words: size(words).cast("bigint"))
    texts = {1: generate_text(5, 40), 2: "a short item"}
    report = find_contamination(documents(spark, texts), benchmark(spark))
    assert outcome(report) == {
        doc_id: brute_force_contamination(text, BENCHMARK_ITEMS)
        for doc_id, text in texts.items()
    }


def test_decontaminate_drops_documents_or_removes_matched_spans(spark):
    prefix = "  " + generate_text(2, 40)
    suffix = generate_text(3, 40)
    texts = {
        1: f"{prefix} Short, item: {suffix} short item",
        2: generate_text(1, 20),
        3: prefix,
        4: None,
    }
    docs = make_dirty_docs(documents(spark, texts), "found", "spans").withColumn(
        "n_chars", length("text").cast("bigint")
    )
    cleaned_docs = decontaminate(docs, benchmark(spark))
    assert cleaned_docs.columns == docs.columns
    expected_text = f"{prefix} {suffix} "
    actual = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in index_by_doc_id(cleaned_docs).items()
    }
    assert actual == {
        1: (expected_text, len(expected_text)),
        3: (prefix, len(prefix)),
        4: (None, None),
    }


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark, {}), benchmark(spark)).isEmpty()
    assert outcome(
        find_contamination(documents(spark, {1: "a b"}), benchmark(spark, []))
    ) == {1: (2, 0, [], False)}
