"""Tests for substring deduplication against brute-force window counts, and the BWT merge against a full suffix sort."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from starloom.llm import bwt, corpus
from starloom.llm.queries import repeated_passages
from starloom.llm.repeats import remove_repeats
from starloom.storage.scratch import materialize
from tests.llm.corpora import index_by_doc_id, documents, generate_text, make_dirty_docs


def brute_force_repeats(texts, window):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + window]
        for text in encoded_texts.values()
        for i in range(len(text) - window + 1)
    )
    expected = {}
    for doc_id, text in encoded_texts.items():
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removed_mask[i : i + window] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        expected[doc_id] = (
            len(text),
            int(removed_mask.sum()),
            num_spans,
            np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
        )
    return expected


def outcome(result):
    return {
        doc_id: (row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for doc_id, row in index_by_doc_id(result).items()
    }


def test_handles_shared_passages_duplicates_and_min_length_boundary(spark):
    passage = generate_text(1, 150)
    long_text = generate_text(2, 30_000)
    at_min = generate_text(3, 200, "abc")[:400]
    below_min = generate_text(4, 200, "abc")[:399]
    texts = {
        **{
            doc_id: f"{generate_text(doc_id, 40)} {passage} {generate_text(-doc_id - 99, 9 * doc_id)}"
            for doc_id in range(10, 30)
        },
        **{
            1: None,
            2: "",
            3: "tiny",
            4: "tiny",
            5: long_text,
            6: long_text[:50_000] + "é" + long_text[50_003:90_000],
        },
        **{
            40: f"x{at_min}y",
            41: f"zz{at_min}w",
            42: f"x{below_min}y",
            43: f"z{below_min}w",
            44: "ab" * 201,
            45: "c" * 400,
        },
        **{
            46: generate_text(5, 90),
            47: generate_text(5, 90),
            48: at_min[:200],
            49: at_min[200:],
            -(2**40): generate_text(6, 80) * 2,
        },
    }
    docs = make_dirty_docs(
        documents(spark, texts), "data", "id", "spans", "start", "kept"
    )
    assert outcome(
        remove_repeats(docs, merge_bytes=50_000, max_core_pieces=5)
    ) == brute_force_repeats(texts, 400)


@pytest.mark.parametrize(("window", "max_core_pieces"), [(16, 1000), (24, 2)])
def test_matches_brute_force_on_two_letter_alphabet(spark, window, max_core_pieces):
    rng = random.Random(window)
    texts = {
        doc_id: "".join(rng.choices("ab", [window // 8 - 1, 1], k=rng.randrange(120)))
        for doc_id in range(400)
    }
    result = remove_repeats(
        documents(spark, texts),
        window,
        merge_bytes=5000,
        max_core_pieces=max_core_pieces,
    )
    expected = brute_force_repeats(texts, window)
    assert any(
        0 < num_removed < num_bytes
        for num_bytes, num_removed, _, _ in expected.values()
    )
    assert outcome(result) == expected


def test_handles_multi_megabyte_texts(spark):
    long_text = generate_text(1, 400_000, "abcdefgh")
    rows = index_by_doc_id(
        remove_repeats(
            documents(
                spark,
                {1: long_text, 2: f"{long_text[:1_500_000]}#{long_text[1_500_001:]}"},
            )
        )
    )
    assert (bytes(rows[1].kept), bytes(rows[2].kept)) == (
        long_text[1_500_000].encode(),
        b"#",
    )


def test_coalesces_small_partitions_into_fewer_files(
    spark, source, target, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    file_counts = []
    session.conf.set("spark.sql.shuffle.partitions", 3 * num_cores)
    session.conf.set("spark.sql.files.minPartitionNum", 3 * num_cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {generate_text(0, 90)} {generate_text(10**6 + doc_id // 2, 90)}"
        for doc_id in range(1, 12 * num_cores)
    }
    documents(session, texts, 3 * num_cores).write.parquet(
        f"{source}/documents.parquet"
    )

    def materialize_and_count_files(df, **options):
        stored_df = materialize(df, **options)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(corpus, "materialize", materialize_and_count_files)
    repeated_passages(session, source).write.parquet(target)
    report_df = session.read.parquet(target)
    assert max(file_counts) == num_cores
    assert len(report_df.inputFiles()) <= num_cores
    expected = {
        doc_id: (*counts, sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in brute_force_repeats(texts, 400).items()
    }
    assert {
        doc_id: row[1:] for doc_id, row in index_by_doc_id(report_df).items()
    } == expected


@pytest.mark.parametrize("texts", [{}, {1: None, 2: generate_text(1, 200)}])
def test_handles_input_without_repeats(spark, texts):
    assert outcome(remove_repeats(documents(spark, texts))) == brute_force_repeats(
        texts, 400
    )


def test_min_bytes_must_be_multiple_of_symbol_size(spark):
    with pytest.raises(ValueError, match="multiple of 8"):
        remove_repeats(documents(spark, {}), min_bytes=100)


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_refinement_matches_global_suffix_sort(depth):
    rng = random.Random(depth)
    strings = [tuple(rng.choices([7, 8, 9], k=rng.randrange(1, 25))) for _ in range(30)]
    shards = np.arange(30) // 10
    suffixes = sorted(
        (shard, text[start:], string_id)
        for string_id, (shard, text) in enumerate(zip(shards, strings, strict=True))
        for start in range(len(text) + 1)
    )
    transforms = bwt.transform(
        np.concatenate(strings), np.array([len(text) for text in strings]), shards
    )
    preceding_symbols = [
        strings[string_id][: len(strings[string_id]) - len(suffix)][-1:]
        for _, suffix, string_id in suffixes
    ]
    assert [
        () if is_full_string else (symbol,)
        for _, symbol, is_full_string in zip(*transforms, strict=True)
    ] == preceding_symbols

    rows = np.arange(len(suffixes))
    merged = bwt.BwtMerger(transforms).repeated_intervals(
        rows, np.ones(len(rows)), depth
    )
    prefixes = [suffixes[row][1][:depth] for row in merged.rows]
    counts = Counter(
        suffix[:depth] for _, suffix, _ in suffixes if len(suffix) >= depth
    )
    assert prefixes == sorted(
        prefix for prefix in counts.elements() if counts[prefix] > 1
    )
    assert (
        len(set(merged.interval))
        == len(set(zip(prefixes, merged.interval, strict=True)))
        == len(set(prefixes))
    )
