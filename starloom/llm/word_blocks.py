"""Store a corpus as blocks of whole documents, split into words once and dictionary-encoded."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from starloom.llm.arrays import flatten_strings, hash_strings, factorize, rebatch
from starloom.llm.corpus import store
from starloom.llm.packed import PACKED, pack_local

BLOCK_BYTES = 5 * 2**20


class Block(NamedTuple):
    """The concatenated words of a document batch. ``words[codes]`` are their hashes; ``words`` is sorted ascending."""

    codes: np.ndarray
    words: np.ndarray
    doc_ids: np.ndarray
    lengths: np.ndarray
    is_marked: np.ndarray


def build_word_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Store rows of ``doc_id``, ``text`` and ``is_marked`` as packed rows of kind ``block``, one per group."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch(batches, "text", block_bytes):
            hashes, lengths = hash_words(rows["text"])
            unique_idx, codes = factorize(hashes)
            block = Block(
                codes,
                hashes[unique_idx],
                rows["doc_id"].to_numpy(),
                lengths,
                rows["is_marked"].to_numpy(),
            )
            yield pack_local("block", 0, *block)

    return store(
        texts.mapInArrow(encode_blocks, PACKED).withColumn(
            "group", monotonically_increasing_id()
        )
    )


def estimate_group_count(blocks: DataFrame, values_per_group: int) -> int:
    """Return the number of groups needed for about ``values_per_group`` values each, and at least one per block."""
    n_values, n_blocks = blocks.agg(F.sum("size"), count("*")).first()
    return max(math.ceil((n_values or 0) / values_per_group), n_blocks, 1)


def hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning a 64-bit hash per word and a word count per text."""
    data, offsets = flatten_strings(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_strings(data, starts, ends), np.diff(np.searchsorted(starts, offsets))
