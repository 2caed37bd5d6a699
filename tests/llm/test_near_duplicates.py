"""Tests for the grouped prefix-filter join against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from starloom.llm import near_duplicates
from starloom.llm.near_duplicates import (
    find_similar_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    make_dirty_docs,
    words_of,
)


def brute_force_near_duplicates(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in component_ids.items()
            }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in texts
    }


def outcome(result):
    return {doc_id: tuple(row) for doc_id, row in index_by_doc_id(result).items()}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_clustering_handles_duplicates_chains_shared_passages_and_edge_cases(spark):
    rng = random.Random(1)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "Two words",
        5: "two\tWORDS ",
        6: "two words more",
        7: "É a",
        8: "é a",
    }
    texts |= {
        9: generate_text(9, 20_000),
        10: apply_random_edits(generate_text(9, 20_000), 100, rng),
        -5: "two words",
    }
    texts |= {
        100 + i: apply_random_edits(generate_text(1, 200), i % 8, rng)
        for i in range(40)
    }
    texts |= {
        200 + i: f"{generate_text(2, 150)} {generate_text(i + 50, 3 * i)}"
        for i in range(25)
    }
    texts[300] = generate_text(3, 120)
    for doc_id in range(301, 320):
        texts[doc_id] = apply_random_edits(texts[doc_id - 1], 2, rng)
    # Sharing 17 of 20 shingles meets the threshold exactly; 16 of 19 falls below it.
    numbered_words = [f"w{i}" for i in range(23)]
    texts |= {400: " ".join(numbered_words), 401: " ".join(numbered_words[:20])}
    texts |= {
        402: " ".join(numbered_words[22:0:-1]),
        403: " ".join(numbered_words[22:3:-1]),
    }
    docs = make_dirty_docs(
        documents(spark, texts), "is_marked", "component_id", "shingles", "root"
    )
    expected = brute_force_near_duplicates(texts, 4, 0.85)
    assert (expected[401][2], expected[403][2], expected[319][2]) == (400, 403, 300)
    assert (
        outcome(cluster_near_duplicates(docs, 4, 0.85, block_bytes=20_000)) == expected
    )


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary"), [(1, 0.75, 16), (2, 0.6, 5)]
)
def test_matches_brute_force_on_small_vocabulary(spark, width, threshold, vocabulary):
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(
            f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(14))
        )
        for doc_id in range(250)
    }
    result = cluster_near_duplicates(
        documents(spark, texts), width, threshold, block_bytes=1000
    )
    assert outcome(result) == brute_force_near_duplicates(texts, width, threshold)


def test_link_counts_and_similar_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SETS", 8)
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghi", rng.randrange(8)))
        for doc_id in range(150)
    }
    word_sets = [set(text.split()) for text in texts.values()]
    pairs = [(a, b) for b, a in combinations(texts, 2) if word_sets[a]]
    links = [
        (a, b)
        for a, b in pairs
        if 4 * len(word_sets[a] & word_sets[b]) >= 3 * len(word_sets[a] | word_sets[b])
    ]
    expected = {
        doc_id: (*row, sum(doc_id in link for link in links))
        for doc_id, row in brute_force_near_duplicates(texts, 1, 0.75).items()
    }
    assert (
        outcome(
            cluster_near_duplicates(documents(spark, texts), 1, 0.75, count_links=True)
        )
        == expected
    )
    canonical_ids = [word_sets.index(words) for words in word_sets]
    expected_pairs = [
        (a, b, canonical_ids[a] == b)
        for a, b in links
        if canonical_ids[b] == b and canonical_ids[a] in (a, b)
    ]
    assert sorted(
        map(tuple, find_similar_pairs(documents(spark, texts), 1, 0.75).collect())
    ) == sorted(expected_pairs)


def test_large_cluster_avoids_all_pairs_comparison(as_if_large, monkeypatch):
    rng = random.Random(2)
    original_verify = near_duplicates._verified
    candidate_counts = []

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    texts = {
        doc_id: apply_random_edits(generate_text(1, 300), 1, rng)
        for doc_id in range(400)
    }
    deduplicated_rows = drop_near_duplicates(
        make_dirty_docs(documents(as_if_large, texts), "component_id")
    ).collect()
    assert [(row.doc_id, row.text, row.component_id) for row in deduplicated_rows] == [
        (0, texts[0], "extra")
    ]
    assert sum(candidate_counts) < 20 * len(texts)


def test_documents_that_only_share_a_template_are_never_compared(spark):
    template = generate_text(1, 180)
    texts = {
        doc_id: " ".join([template, *(f"own{doc_id}x{i}" for i in range(30))])
        for doc_id in range(20_000)
    }
    assert (
        cluster_near_duplicates(documents(spark, texts))
        .filter("doc_id <> component_id")
        .isEmpty()
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert outcome(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 5, 0.8)
