"""Tests for quality signals against reference counts, and the label model against known accuracies and held-out labels."""

import random
import re
from collections import Counter

import pytest

from starloom.llm.corpus import read_table
from starloom.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    score_quality,
    filter_by_quality,
)
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    make_dirty_docs,
    words_of,
)


def reference_quality_counts(text):
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_counts_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    texts = {
        doc_id: "".join(
            rng.choices(["a ", "b\n", "😀\t", "\n"], [20, 5, 1, 1], k=doc_id)
        )
        for doc_id in range(120)
    }
    texts |= {
        -1: None,
        -2: " \n \n",
        -3: "x\r\nx\r\nx\nA\na",
        -4: "<#> $",
        -5: "w " * 9,
        -6: "w " * 8,
    }
    texts |= {
        -7: generate_text(1, 40_000) + " " + generate_text(1, 5000),
        -8: "word " * 50_000,
    }
    rows = index_by_doc_id(
        score_quality(
            make_dirty_docs(documents(spark, texts), "n_words", "votes", "kept")
        )
    )
    actual = {doc_id: (*row[1:6], row.base_failed) for doc_id, row in rows.items()}
    assert actual == {
        doc_id: reference_quality_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    assert set(rows[-1].votes) == {ABSTAIN}


def test_expectation_maximisation_recovers_accuracies():
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, 5, prior_share=0.001)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_filter_tolerates_one_failed_rule_and_drops_low_quality_documents(spark):
    clean_texts = {
        doc_id: generate_text(doc_id, 40 + 5 * doc_id) for doc_id in range(60)
    }
    unpunctuated_lines = generate_text(100, 200).replace(".\n", "\n")
    low_quality_texts = {
        200 + i: generate_text(i, 100).replace(" ", [" | ", "### "][i % 2])
        for i in range(10)
    }
    docs = make_dirty_docs(
        documents(spark, clean_texts | {100: unpunctuated_lines} | low_quality_texts),
        "votes",
        "kept",
    )
    assert BAD in index_by_doc_id(score_quality(docs))[100].votes
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert index_by_doc_id(filtered_df).keys() == {*clean_texts, 100}


def test_filter_keeps_all_documents_in_clean_corpus(spark):
    assert (
        filter_by_quality(
            documents(
                spark,
                {
                    doc_id: generate_text(doc_id, 20 + 7 * doc_id)
                    for doc_id in range(80)
                },
            )
        ).count()
        == 80
    )
    assert filter_by_quality(documents(spark, {})).isEmpty()


def test_predictions_match_labels(spark, sample_source):
    scored_df = score_quality(read_table(spark, sample_source, "documents")).filter(
        "NOT base_failed"
    )
    rows = scored_df.join(
        read_table(spark, sample_source, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        is_correct = [row.kept == label for row in rows if row.quality == label]
        assert sum(is_correct) >= 0.98 * len(is_correct) > 0
