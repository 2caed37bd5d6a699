"""Tests for the queries and pipeline on a sample corpus against brute-force implementations of their operators."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.frames import create_dataframe
from starloom.llm import corpus, queries
from starloom.llm.corpus import read_table
from starloom.llm.token_files import tokenizer_path
from tests.llm import (
    test_decontamination,
    test_near_duplicates,
    test_personal_data,
    test_quality,
    test_repeats,
)
from tests.llm.corpora import index_by_doc_id, generate_text, make_dirty_docs
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def small_source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small_source):
    return collect_texts_by_id(read_table(spark, small_source, "documents"))


@pytest.fixture(scope="module")
def items(spark, small_source):
    return read_table(spark, small_source, "benchmark").collect()


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if a materialized step runs Python on the executors."""
    materialize = corpus.materialize

    def check_plan_and_materialize(df, **options):
        assert not any(
            keyword in get_physical_plan(df)
            for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
        )
        return materialize(df, **options)

    monkeypatch.setattr(corpus, "materialize", check_plan_and_materialize)


def collect_texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def digest(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def values(result):
    return {doc_id: tuple(row)[1:] for doc_id, row in index_by_doc_id(result).items()}


def test_repeated_passages(spark, small_source, texts):
    expected = {
        doc_id: (*counts, digest(kept_bytes))
        for doc_id, (*counts, kept_bytes) in test_repeats.brute_force_repeats(
            texts, 400
        ).items()
    }
    assert values(queries.repeated_passages(spark, small_source)) == expected


def test_benchmark_contamination(spark, small_source, texts, items, without_python):
    def compute_expected(text):
        num_words, num_hits, matched_items, is_contaminated = (
            test_decontamination.brute_force_contamination(text, items)
        )
        return (
            num_words,
            num_hits,
            len(matched_items),
            digest(",".join(sorted(map(str, matched_items)))),
            is_contaminated,
        )

    result = values(queries.benchmark_contamination(spark, small_source))
    assert result == {doc_id: compute_expected(text) for doc_id, text in texts.items()}


def test_personal_data_spans(spark, small_source, texts, without_python):
    kinds = list(test_personal_data.REFERENCE_DETECTORS)
    result = values(queries.personal_data_spans(spark, small_source))
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        matches = sorted(
            test_personal_data.brute_force_pii_matches({doc_id: text}),
            key=lambda row: kinds.index(row[1]),
        )
        spans = [f"{kind}:{start}:{end}" for _, kind, start, end, _ in matches]
        counts = Counter(row[1] for row in matches)
        assert result[doc_id][:5] == (
            *map(counts.__getitem__, kinds),
            digest(",".join(spans)),
        )
        assert result[doc_id][5].startswith(",".join(spans))


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, small_source, texts, items, monkeypatch
):
    stage_outputs = []
    expected_dtypes = read_table(spark, small_source, "documents").dtypes

    def store_and_capture(docs):
        stored_df = corpus.store(docs)
        assert stored_df.dtypes == expected_dtypes
        stage_outputs.append(collect_texts_by_id(stored_df))
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "store", store_and_capture)
    result = values(corpus_pipeline.run(spark, small_source))
    filtered, deduplicated, decontaminated, resampled = stage_outputs
    assert (
        len(texts)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        > len(resampled)
        > len(decontaminated) / 2
    )
    assert not any(
        test_quality.reference_quality_counts(text)[-1] for text in filtered.values()
    )
    assert deduplicated.keys() == {
        component_id
        for *_, component_id in test_near_duplicates.brute_force_near_duplicates(
            filtered, 5, 0.8
        ).values()
    }
    assert decontaminated.keys() == {
        doc_id
        for doc_id in deduplicated
        if not test_decontamination.brute_force_contamination(
            deduplicated[doc_id], items
        )[-1]
    }
    assert (
        resampled.items() <= decontaminated.items()
        and result.keys() == resampled.keys()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    offset = 0
    for doc_id, text in sorted(resampled.items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert result[doc_id] == (offset, len(token_ids), zlib.crc32(token_ids))
        offset += len(token_ids)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_source, name, stage
):
    texts = [
        None,
        "",
        generate_text(1, 20_000),
        generate_text(2, 90),
        generate_text(2, 90),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    base_df = create_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs = make_dirty_docs(base_df, "kept", "component_id", "found", "copies", "start")
    result = stage(spark, docs, small_source)
    expected = {"quality": {2, 3, 4}, "near_duplicates": {0, 1, 2, 3}}.get(
        name, {0, 1, 2, 3, 4}
    )
    assert (
        index_by_doc_id(result).keys() <= expected
        if name == "mixing"
        else index_by_doc_id(result).keys() == expected
    )
    assert result.columns == docs.columns or name == "token_files"
    assert stage(spark, docs.limit(0), small_source).isEmpty()
