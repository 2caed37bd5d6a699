"""Test the binary layout of token files and that they round-trip the tokenizer's output exactly."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import stream_vbyte
from starloom.llm.token_files import (
    parse_file,
    read_token_files,
    tokenizer_path,
    write_token_files,
)
from tests.llm.corpora import documents, generate_text, make_dirty_docs

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 2024, isn't it?!",
    "ΟΔΟΣ Σ İ é ́x",
    "a b\x1cc\x0bd\x00",
    "😀 x<|endoftext|>y",
]
TEXTS = {
    7 * key - 20: text
    for key, text in enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 8000),
            *(generate_text(n, n) for n in range(2, 80)),
        ]
    )
}


def test_stream_vbyte_encodes_known_values():
    control, data = stream_vbyte.encode(np.array([1, 256, 65_536, 2**24, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, data[:-1], 5)


@pytest.mark.parametrize("count", [0, 1, 4, 1001])
def test_stream_vbyte_round_trips_all_byte_widths(count):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count) >> rng.integers(33, size=count)
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(values), count).tolist()
        == values.tolist()
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_tokenizer_output(spark, tmp_path, name, by_word):
    target = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in TEXTS.values()
    ]
    docs_df = make_dirty_docs(documents(spark, TEXTS), "start", "ids", "file")
    index = write_token_files(
        docs_df, str(target), tokenizer_path(name), 2, by_word, block_bytes=9000
    ).collect()

    rows = sorted(read_token_files(spark, str(target)).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected_ids
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert [row[:3] for row in rows] == list(
        zip(TEXTS, offsets, map(len, expected_ids), strict=False)
    )

    paths = sorted(target.glob("tokens-*"))
    assert len(paths) == len(index) > 2
    assert [
        doc_id for path in paths for doc_id in parse_file(path.read_bytes())[0]
    ] == list(TEXTS)
    token_counts = Counter(token for token_ids in expected_ids for token in token_ids)
    assert np.fromfile(target / "ranks.bin", "<u4").tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(target), tokenizer_path(name), 2)


@pytest.mark.parametrize("texts", [{}, {5: None}])
def test_empty_input_and_null_text(spark, target, texts):
    write_token_files(
        documents(spark, texts),
        target,
        tokenizer_path("word_bpe_49k.json"),
        2,
        by_word=True,
    )
    assert [tuple(row) for row in read_token_files(spark, target).collect()] == [
        (5, 0, 1, b"\2\0\0\0")
    ] * len(texts)
    assert len(list(Path(target).glob("*tokens*"))) == len(texts)
