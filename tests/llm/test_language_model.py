"""Tests for the Pitman-Yor language model, using exact posteriors of small models and held-out text."""

import math
import random
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.llm import language_model
from starloom.llm.arrays import stable_sort
from starloom.llm.language_model import PitmanYorConfig, score_documents
from starloom.llm.seating import Franchise, Seating, TableSampler
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    make_dirty_docs,
    words_of,
)


@cache
def stirling(customers, tables, discount):
    if tables == 0 or tables > customers:
        return float(customers == tables)
    existing_table_term = (customers - 1 - discount * tables) * stirling(
        customers - 1, tables, discount
    )
    return stirling(customers - 1, tables - 1, discount) + existing_table_term


def generate_markov_text(seed, num_words):
    """Generate second-order Markov text in which the previous two words determine the next 90% of the time."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(num_words):
        word_ids.append(
            (3 * word_ids[-1] + 7 * word_ids[-2] + 1) % 11
            if rng.random() < 0.9
            else rng.randrange(11)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids[2:])


@pytest.mark.parametrize(
    ("customers", "weight"), [(2, 0.3), (7, 1.5), (64, 4.0), (150, 0.2), (150, 30.0)]
)
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    log_weights = np.array(
        [
            math.log(stirling(customers, t, 0.8)) + t * math.log(weight)
            for t in range(1, customers + 1)
        ]
    )
    expected_mean = np.average(
        np.arange(1, customers + 1), weights=np.exp(log_weights - log_weights.max())
    )
    samples = TableSampler(0.8).draw(
        np.full(20_000, customers), np.full(20_000, weight), np.random.default_rng(0)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(expected_mean, rel=0.02)


def test_mean_predictions_converge_to_exact_posterior():
    counts = {(0, 0): 4, (0, 1): 2, (1, 0): 3, (1, 1): 1}
    discount = 0.5
    strength = 2.0
    uniform = 1 / 3

    def compute_seating_weight(dishes):
        customers, tables = map(sum, zip(*dishes, strict=True))
        weight = math.prod(strength + discount * t for t in range(tables)) / math.gamma(
            strength + customers
        )
        return weight * math.prod(stirling(*dish, discount) for dish in dishes)

    def predict(dishes, word, parent_prob):
        customers, tables = map(sum, zip(*dishes, strict=True))
        discounted_count = dishes[word][0] - discount * dishes[word][1]
        return (discounted_count + (strength + discount * tables) * parent_prob) / (
            strength + customers
        )

    weights, predictions = [], []
    for tables in product(*(range(1, count + 1) for count in counts.values())):
        dishes = list(zip(counts.values(), tables, strict=True))
        root_customers = (tables[0] + tables[2], tables[1] + tables[3])
        for root_tables in product(*(range(1, count + 1) for count in root_customers)):
            root = list(zip(root_customers, root_tables, strict=True))
            weights.append(
                math.prod(map(compute_seating_weight, (dishes[:2], dishes[2:], root)))
                * uniform ** sum(root_tables)
            )
            predictions.append(
                [
                    predict(dishes[2 * u : 2 * u + 2], w, predict(root, w, uniform))
                    for u, w in counts
                ]
            )

    ngrams = list(np.array(list(counts)).T)
    franchise = Franchise(
        ngrams,
        np.array([*counts.values()]),
        np.zeros(4, bool),
        [discount] * 2,
        strength,
        3,
    )
    rng, samples = np.random.default_rng(0), []
    for _ in range(1500):
        franchise.sweep(rng)
        samples.append(franchise.predict())
    assert np.mean(samples, axis=0) == pytest.approx(
        np.average(predictions, axis=0, weights=weights), abs=0.005
    )


def test_counts_and_base_scores_on_edge_case_texts(spark):
    texts = {
        1: None,
        2: "",
        3: "A a\tÉ é é",
        4: "a unseen",
        5: generate_text(1, 30_000),
        6: generate_text(1, 99),
        7: "A" * 5000,
    }
    docs = make_dirty_docs(documents(spark, texts), "is_marked", "score", "held_out")
    rows = index_by_doc_id(
        score_documents(docs, col("doc_id") % 2 == 0, block_bytes=40_000)
    )
    tokens = {doc_id: [*words_of(text), None] for doc_id, text in texts.items()}
    train_counts = Counter(
        token for doc_id in texts if doc_id % 2 for token in tokens[doc_id]
    )
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        num_in_vocab = sum(token in train_counts for token in tokens[doc_id])
        assert tuple(row)[1:5] == (
            doc_id % 2 == 0,
            len(tokens[doc_id]),
            num_in_vocab,
            train_counts.total(),
        )
        base_score = sum(
            math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token in tokens[doc_id]
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        assert -math.inf < row.score < 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_sharded_model_matches_single_shard_on_held_out_text(spark):
    texts = {doc_id: generate_markov_text(doc_id, 100) for doc_id in range(200)}

    def sum_held_out_scores(num_partitions, block_bytes):
        scores_df = score_documents(
            documents(spark, texts, num_partitions),
            col("doc_id") < 40,
            block_bytes=block_bytes,
        )
        return (
            scores_df.filter("held_out")
            .agg(F.sum("score"), F.sum("base_score"))
            .first()
        )

    single_shard_score, base_score = sum_held_out_scores(1, 2**20)
    sharded_score, _ = sum_held_out_scores(3, 4000)
    assert single_shard_score > 0.35 * base_score
    assert sharded_score == pytest.approx(single_shard_score, rel=0.02)
    assert sum_held_out_scores(5, 4000)[0] == pytest.approx(sharded_score, rel=1e-12)


def test_probabilities_sum_to_one_per_context():
    rng = np.random.default_rng(1)
    ngrams = list(np.array(list(product(range(4), range(4), range(6)))).T)
    counts = rng.poisson(1.5, len(ngrams[0])) * (ngrams[2] < 5) * (ngrams[0] < 3)
    franchise = Franchise(
        ngrams, counts, np.zeros(len(counts), bool), (0.5, 0.7, 0.8), 1.0, 6
    )
    for _ in range(3):
        franchise.sweep(rng)
        assert franchise.predict().reshape(16, 6).sum(axis=1) == pytest.approx(
            np.ones(16)
        )


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, {})).isEmpty()
    [row] = score_documents(
        documents(spark, {1: "a b"}), lit(True), PitmanYorConfig(discounts=(0.5, 0.5))
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


@pytest.mark.parametrize("scale", [1, 2**58], ids=["narrow", "wide"])
def test_stable_sort_preserves_order_of_ties(scale):
    values = np.random.default_rng(1).integers(0, 9, 500) * scale
    order, sorted_values = stable_sort(values)
    assert order.tolist() == sorted(
        range(500), key=values.__getitem__
    ) and sorted_values.tolist() == sorted(values)


def test_shards_sort_ngrams_by_context_and_reuse_samplers():
    ngrams = list(np.random.default_rng(1).integers(0, 9, (3, 500)))
    first, second = (
        Franchise(ngrams, np.ones(500), np.zeros(500, bool), (0.5, 0.7, 0.8), 1.0, 9)
        for _ in range(2)
    )
    expected = np.unique(
        np.stack([ngrams[1], ngrams[0], ngrams[2]], axis=1), axis=0, return_inverse=True
    )[1]
    assert first.dish_of.tolist() == expected.ravel().tolist()
    assert all(
        left.sampler is right.sampler
        for left, right in zip(first.levels, second.levels, strict=True)
    )


def test_ngrams_are_partitioned_twice_regardless_of_exchange_count(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_fn = language_model._deal_ngrams

    def count_calls(*args):
        call_count.add(1)
        return original_fn(*args)

    monkeypatch.setattr(language_model, "_deal_ngrams", count_calls)
    [row] = score_documents(
        documents(spark, {1: generate_markov_text(1, 200)}),
        model=PitmanYorConfig(exchanges=3),
    ).collect()
    assert call_count.value == 2 and row.base_score < row.score < 0


@pytest.mark.parametrize(("words", "split_words"), [(9, 3), (40, 0), (10**6, 0)])
def test_sweeps_on_outline_match_full_shard(words, split_words):
    rng = np.random.default_rng(1)
    model_params = ((0.5, 0.7, 0.8), 1.0, words)
    ngrams = list(rng.integers(0, words, (3, 900)))
    full_shard = Franchise(
        ngrams, rng.integers(0, 2, 900), ngrams[1] < split_words, *model_params
    )
    restored_shard = Seating.of(
        [language_model._downcast(values) for values in full_shard.outline()],
        *model_params,
    )
    remote_counts = rng.integers(1, 400, len(full_shard.shared_keys)).astype(float)

    def run_sweeps(seating):
        seating.resume(
            [level.tables + 1 for level in seating.levels],
            remote_counts,
            remote_counts / 2,
        )
        for seed in range(3):
            seating.sweep(np.random.default_rng(seed))
        return [
            values.tolist()
            for values in (
                *seating.shared_counts(),
                *(level.tables for level in seating.levels),
            )
        ]

    assert run_sweeps(restored_shard) == run_sweeps(full_shard)
