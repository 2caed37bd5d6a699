"""Score documents with a hierarchical Pitman-Yor n-gram model trained on the corpus itself.

The model is as large as the corpus, so it stays distributed. Contexts (the restaurants of the Chinese restaurant
franchise) are sharded by their last word, which colocates each with its parents, up to the shared root. The contexts
of a frequent word are split across several shards. Shards run Gibbs sweeps independently and periodically exchange
the counts of shared keys, as in Newman et al. (Distributed Algorithms for Topic Models, 2009). The n-grams are
shuffled twice, for initialization and for prediction; the sweeps in between need only a much smaller outline of
each shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starloom.llm.arrays import hash_columns, mix64, factorize, run_sums, stable_argsort
from starloom.llm.corpus import store, select_texts
from starloom.llm.packed import (
    GatheredArrays,
    scatter,
    hash_bucket,
    pack_local,
    map_groups,
    map_rows,
    filter_by_kind,
)
from starloom.llm.seating import Franchise, Seating
from starloom.llm.word_blocks import (
    BLOCK_BYTES,
    Block,
    estimate_group_count,
    build_word_blocks,
)
from starloom.storage.scratch import release

_SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
# Hash of the end-of-text token, which also pads the context before a text's first word. It sorts before all words.
_END = np.uint64(0)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Model hyperparameters and sampling schedule.

    There is one discount per context length, starting with the empty context, so three define a trigram model. The
    shards exchange their counts ``exchanges`` times, with ``sweeps`` Gibbs sweeps before each exchange. Predictions
    are then averaged over ``samples`` more sweeps.
    """

    discounts: tuple[float, ...] = (0.7, 0.85, 0.9)
    strength: float = 10.0
    exchanges: int = 2
    sweeps: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if len(self.discounts) < 2 or not all(
            0 < discount < 1 for discount in self.discounts
        ):
            raise ValueError("Give at least two discounts, each between 0 and 1")
        if self.strength <= 0 or min(self.exchanges, self.sweeps, self.samples) < 1:
            raise ValueError(
                "The strength and the numbers of exchanges, sweeps and samples must be positive"
            )


class _Tokens(NamedTuple):
    """A block with an end token after each text. ``codes`` index into ``word_ids``, ``train_counts`` and ``lanes``."""

    codes: np.ndarray
    word_ids: np.ndarray
    train_counts: np.ndarray
    lanes: np.ndarray
    doc_ids: np.ndarray
    lengths: np.ndarray
    held_out: np.ndarray


class _Ngrams(NamedTuple):
    """The n-gram that ends at each token of a block, as ``columns`` of word ids, and its target ``shard``.

    ``dealt`` holds the indices of the n-grams to shuffle, in send order. ``split`` holds the indices of those whose
    context ends in a word that is split across shards; their deduplicated representatives, ``listed[number]``, are
    sent instead.
    """

    columns: list[np.ndarray]
    shard: np.ndarray
    dealt: np.ndarray
    split: np.ndarray
    listed: np.ndarray
    number: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    model: PitmanYorConfig | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out`` (a predicate on ``doc_id`` and ``text``), then score every one.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased and an end token appended; a null or empty text
    has only the end token. All out-of-vocabulary words share one extra vocabulary entry.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (corpus total), ``base_score`` (log10 probability under a unigram model with add-one smoothing),
    ``score`` (log10 probability under the n-gram model) and ``perplexity``. Without training documents every token
    has probability 1. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other
    columns are ignored. Empty input returns no rows. Scores are deterministic for a given corpus, seed and
    ``block_bytes``.
    """
    model = model or PitmanYorConfig()
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    blocks = build_word_blocks(
        select_texts(docs).withColumn("is_marked", is_held_out), block_bytes
    )
    tokens_per_shard = max(block_bytes // 8, 1)
    shards = estimate_group_count(blocks, tokens_per_shard)

    # Word ids compress best when the number of word groups is a power of two.
    n_word_groups = 1 << (shards - 1).bit_length()
    word_counts = map_rows(blocks, partial(_count_words, n_word_groups))
    words = store(
        map_groups(
            word_counts,
            n_word_groups,
            partial(_assign_word_ids, n_word_groups, shards, tokens_per_shard),
        )
    )
    sizes = map_rows(
        filter_by_kind(words, "vocabulary"),
        _vocabulary_size,
        "words bigint, tokens bigint",
    )
    vocab_size, train_tokens = (total or 0 for total in sizes.groupBy().sum().first())
    tokens = store(
        map_groups(
            blocks.union(filter_by_kind(words, "numbers")), shards, _encode_tokens
        )
    )
    release(blocks, words)

    ngrams = map_rows(tokens, partial(_deal_ngrams, len(model.discounts), shards))
    probabilities = _run_sampler(ngrams, model, shards, vocab_size + 1)
    score_block = partial(
        _aggregate_scores, len(model.discounts), shards, train_tokens + vocab_size + 1
    )
    scores = store(
        map_groups(tokens.union(probabilities), shards, score_block, _SCORES)
    )
    release(tokens, probabilities)
    return scores.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score"),
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _run_sampler(
    ngrams: DataFrame, model: PitmanYorConfig, shards: int, vocabulary: int
) -> DataFrame:
    """Run the Gibbs sampler and materialize each n-gram's mean probability, keyed by its source block."""

    def run_sweeps(inputs: DataFrame, exchange: int) -> DataFrame:
        return store(
            map_groups(
                inputs,
                shards,
                partial(_sweep_shard, model, vocabulary, shards, exchange),
            )
        )

    def exchange_counts(state: DataFrame) -> DataFrame:
        return map_groups(
            filter_by_kind(state, "shared"), shards, _sum_remote_counts
        ).union(filter_by_kind(state, "tables", "outline"))

    state = run_sweeps(ngrams, 0)
    for exchange in range(1, model.exchanges):
        prev_state, state = state, run_sweeps(exchange_counts(state), exchange)
        release(prev_state)
    final_state = store(exchange_counts(state))
    release(state)
    probabilities = store(
        map_groups(
            ngrams.union(final_state),
            shards,
            partial(_predict_in_shard, model, vocabulary),
        )
    )
    release(final_state)
    return probabilities


def _append_end_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's codes and words with the end token (word 0) appended to each text."""
    return np.insert(block.codes + 1, np.cumsum(block.lengths), 0), np.insert(
        block.words, 0, _END
    )


def _count_words(
    groups: int, origin: int, *arrays: np.ndarray
) -> Iterator[pa.RecordBatch]:
    block = Block(*arrays)
    codes, words = _append_end_tokens(block)
    train_counts = np.bincount(
        codes[np.repeat(~block.is_marked, block.lengths + 1)], minlength=len(words)
    )
    counts = (
        values.astype(np.uint32)
        for values in (train_counts, np.bincount(codes) - train_counts)
    )
    yield scatter("counts", origin, hash_bucket(words, groups), words, *counts)


def _assign_word_ids(
    groups: int, shards: int, lane_tokens: int, group: int, counts: GatheredArrays
) -> Iterator[pa.RecordBatch]:
    """Send each word's id (lower for frequent words), training count and shard count back to its source blocks."""
    words, train_counts, held_out_counts = counts.arrays
    word_codes = factorize(words)[1]
    train_counts = np.bincount(word_codes, train_counts).astype(np.int64)
    total_counts = train_counts + np.bincount(word_codes, held_out_counts)
    ids = np.empty(len(total_counts), np.int64)
    ids[np.argsort(-total_counts, kind="stable")] = np.arange(len(ids)) * groups + group
    shards_per_word = np.minimum(np.ceil(total_counts / lane_tokens), shards).astype(
        np.uint32
    )
    yield counts.answer(
        "numbers",
        group,
        *(
            _downcast(values)[word_codes]
            for values in (ids, train_counts, shards_per_word)
        ),
    )
    yield pack_local(
        "vocabulary",
        group,
        np.array([np.count_nonzero(train_counts)]),
        train_counts.sum(keepdims=True),
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _vocabulary_size(
    _: int, words: np.ndarray, tokens: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"words": words, "tokens": tokens})


def _encode_tokens(
    group: int, block: GatheredArrays, numbers: GatheredArrays
) -> Iterator[pa.RecordBatch]:
    word_block = Block(*block.arrays)
    tokens = _Tokens(
        _append_end_tokens(word_block)[0],
        *numbers.arrays,
        word_block.doc_ids,
        word_block.lengths + 1,
        word_block.is_marked,
    )
    yield pack_local("tokens", group, *tokens)


def _block_ngrams(tokens: _Tokens, order: int, shards: int) -> _Ngrams:
    """Build a block's n-grams and their send order, sorted by target shard.

    N-grams whose context ends in a word that is split across shards are deduplicated per block to avoid skew.
    """
    prev_codes = np.roll(tokens.codes, 1).astype(np.intp)
    columns = [tokens.word_ids[prev_codes]]
    end_id = tokens.word_ids[0]
    columns.append(np.roll(columns[0], -1))
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][columns[1] == end_id] = end_id
    base_shard = hash_bucket(mix64(tokens.word_ids), shards)
    shard = _downcast(np.where(tokens.lanes > 1, shards, base_shard))[prev_codes]
    split_idx = np.flatnonzero(shard == shards)
    hashes = hash_columns(*(ids[split_idx] for ids in columns))
    hash_idx, inverse = factorize(hashes)
    unique_idx = split_idx[hash_idx]
    shard[unique_idx] = (
        base_shard[prev_codes[unique_idx]]
        + hashes[hash_idx].astype(np.uint32) % tokens.lanes[prev_codes[unique_idx]]
    ) % shards
    # NumPy's stable sort uses radix sort for integers of up to 16 bits.
    shard_order = (
        np.argsort(shard, kind="stable")
        if shard.itemsize <= 2
        else stable_argsort(shard)
    )
    return _Ngrams(
        columns,
        shard,
        shard_order[: len(shard) - len(split_idx) + len(unique_idx)],
        split_idx,
        unique_idx,
        inverse,
    )


def _deal_ngrams(
    order: int, shards: int, origin: int, *arrays: np.ndarray
) -> Iterator[pa.RecordBatch]:
    tokens = _Tokens(*arrays)
    columns, shard, send_idx, split_idx, unique_idx, inverse = _block_ngrams(
        tokens, order, shards
    )
    is_train = np.repeat(~tokens.held_out, tokens.lengths)
    unique_counts = _downcast(
        np.bincount(inverse[is_train[split_idx]], minlength=len(unique_idx))
    )
    counts = is_train.astype(unique_counts.dtype)
    is_split = np.zeros(len(shard), bool)
    counts[unique_idx], is_split[unique_idx] = unique_counts, True
    yield scatter(
        "ngrams",
        origin,
        *(values.take(send_idx) for values in (shard, counts, is_split, *columns)),
    )


def _build_franchise(
    model: PitmanYorConfig, vocabulary: int, ngrams: GatheredArrays
) -> Franchise:
    counts, is_split, *words = ngrams.arrays
    return Franchise(
        words, counts, is_split, model.discounts, model.strength, vocabulary
    )


def _restore_seating(
    seating: Seating, tables: GatheredArrays | None, remote: GatheredArrays | None
) -> np.ndarray:
    """Restore a shard's sampler state from the last exchange, if any, and return the send order of its shared keys."""
    key_order = stable_argsort(seating.shared_keys >> 33)
    if tables:
        remote_counts = np.empty((2, len(key_order)))
        remote_counts[0][key_order], remote_counts[1][key_order] = remote.arrays
        seating.resume(tables.arrays, *remote_counts)
    return key_order


def _sweep_shard(
    model: PitmanYorConfig,
    vocabulary: int,
    shards: int,
    exchange: int,
    shard: int,
    ngrams: GatheredArrays | None = None,
    outline: GatheredArrays | None = None,
    tables: GatheredArrays | None = None,
    remote: GatheredArrays | None = None,
) -> Iterator[pa.RecordBatch]:
    if outline:
        seating = Seating.of(
            outline.arrays, model.discounts, model.strength, vocabulary
        )
    else:
        seating = _build_franchise(model, vocabulary, ngrams)
    key_order = _restore_seating(seating, tables, remote)
    rng = np.random.default_rng([model.seed, exchange, shard])
    for _ in range(model.sweeps):
        seating.sweep(rng)
    if exchange + 1 < model.exchanges:
        yield pack_local("outline", shard, *map(_downcast, seating.outline()))
    yield pack_local(
        "tables", shard, *(_downcast(np.ceil(level.tables)) for level in seating.levels)
    )
    keys = seating.shared_keys[key_order]
    total_counts = np.take(seating.shared_counts(), key_order, axis=1)
    local_counts = (
        np.maximum(total_counts - remote.arrays, 0) if remote else total_counts
    )
    yield scatter(
        "shared",
        shard,
        hash_bucket(keys >> 33 << 33, shards),
        keys,
        *local_counts.astype(np.float32),
    )


def _sum_remote_counts(group: int, shared: GatheredArrays) -> Iterator[pa.RecordBatch]:
    keys, *counts = shared.arrays
    key_codes = factorize(keys)[1]
    yield shared.answer(
        "remote",
        group,
        *(
            (np.bincount(key_codes, local)[key_codes] - local).astype(np.float32)
            for local in counts
        ),
    )


def _predict_in_shard(
    model: PitmanYorConfig,
    vocabulary: int,
    shard: int,
    ngrams: GatheredArrays,
    tables: GatheredArrays,
    remote: GatheredArrays,
) -> Iterator[pa.RecordBatch]:
    franchise = _build_franchise(model, vocabulary, ngrams)
    _restore_seating(franchise, tables, remote)
    rng = np.random.default_rng([model.seed, model.exchanges, shard])
    prob_sums = 0.0
    for _ in range(model.samples):
        franchise.sweep(rng)
        prob_sums += franchise.predict_dishes()
    mean_probs = np.minimum(prob_sums / model.samples, 1).astype(np.float32)
    yield ngrams.answer("probabilities", shard, mean_probs.take(franchise.dish_of))


def _aggregate_scores(
    order: int,
    shards: int,
    smoothed_total: int,
    _: int,
    tokens: GatheredArrays,
    probabilities: GatheredArrays,
) -> Iterator[pa.RecordBatch]:
    block = _Tokens(*tokens.arrays)
    ngrams = _block_ngrams(block, order, shards)
    token_probs = np.empty(len(block.codes), np.float32)
    token_probs[ngrams.dealt] = probabilities.arrays[0]
    token_probs[ngrams.split] = token_probs[ngrams.listed].take(ngrams.number)
    token_metrics = {
        "n_known": (block.train_counts > 0).take(block.codes).astype(np.int64),
        "base_score": np.log10((block.train_counts + 1.0) / smoothed_total).take(
            block.codes
        ),
        "score": np.log10(token_probs, dtype=np.float64),
    }
    doc_metrics = {
        name: run_sums(values, block.lengths) for name, values in token_metrics.items()
    }
    yield pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            **doc_metrics,
        }
    )
