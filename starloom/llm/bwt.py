"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (Merging of Multi-String BWTs with Applications, 2014). As in Egidi and
Manzini (Lightweight BWT and LCP Merging via the Gap Algorithm, 2017), each pass also identifies common prefixes
and skips rows whose position is already final.
"""

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import (
    run_start_mask,
    factorize,
    concat_ranges,
    stable_argsort,
    run_starts,
)


class ShardTransforms(NamedTuple):
    """The concatenated BWTs of several shards.

    Each shard has one row per suffix in sorted order, starting with the empty suffixes in input string order.
    A row holds the symbol preceding its suffix, unless ``is_whole`` marks the suffix as an entire string.
    """

    shard: np.ndarray
    symbols: np.ndarray
    is_whole: np.ndarray


class Interleave(NamedTuple):
    """Rows of all shards in merged order. After ``n`` passes, rows in an interval share a prefix of ``n`` symbols.

    ``origin`` maps each row to the index of the initial merge row it was reached from.
    """

    rows: np.ndarray
    interval: np.ndarray
    origin: np.ndarray


def transform(
    symbols: np.ndarray, lengths: np.ndarray, shard_ids: np.ndarray
) -> ShardTransforms:
    """Compute one BWT per shard from concatenated strings. ``shard_ids`` must be in ascending order."""
    starts = run_starts(lengths + 1)
    text = np.zeros(len(symbols) + len(lengths), symbols.dtype)
    text[concat_ranges(starts, lengths)] = symbols
    # Give each string a unique terminator that sorts before every symbol.
    codes = np.empty(len(text), np.int64)
    codes[concat_ranges(starts, lengths)] = factorize(symbols)[1] + len(lengths)
    codes[starts + lengths] = np.arange(len(lengths))
    row_shard_ids = np.repeat(shard_ids, lengths + 1)
    suffix_array = _build_suffix_array(row_shard_ids << 32 | codes)
    is_string_start = np.zeros(len(text), bool)
    is_string_start[starts] = True
    return ShardTransforms(
        row_shard_ids, text[suffix_array - 1], is_string_start[suffix_array]
    )


def _build_suffix_array(codes: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    suffix_array = np.argsort(codes)
    rank = np.empty(len(codes), np.int64)
    active_indices = np.arange(len(codes))
    keys = codes[suffix_array]
    prefix_length = 1
    while len(active_indices):
        is_run_start = run_start_mask(keys)
        rank[suffix_array[active_indices]] = np.maximum.accumulate(
            np.where(is_run_start, active_indices, 0)
        )
        active_indices = active_indices[
            ~(is_run_start & np.append(is_run_start[1:], True))
        ]
        tied_suffixes = suffix_array[active_indices]
        keys = rank[tied_suffixes] << 32 | rank[tied_suffixes + prefix_length]
        order = np.argsort(keys)
        suffix_array[active_indices], keys, prefix_length = (
            tied_suffixes[order],
            keys[order],
            2 * prefix_length,
        )
    return suffix_array


class BwtMerger:
    """Merges BWTs without the original text or any further suffix comparisons."""

    def __init__(self, transforms: ShardTransforms):
        self.letters = np.where(
            transforms.is_whole, 0, factorize(transforms.symbols)[1] + 1
        )
        symbol_order = stable_argsort(self.letters)
        first_column = symbol_order[
            stable_argsort(np.cumsum(run_start_mask(transforms.shard))[symbol_order])
        ]
        # Last-to-first (LF) mapping: each row points to the suffix one symbol longer in the same shard.
        self.longer = np.empty(len(self.letters), np.int32)
        self.longer[first_column] = np.arange(len(self.letters))

    def refine(self, interleave: Interleave) -> Interleave:
        """Run one refinement pass: stably sort rows by their preceding symbol and apply the LF mapping."""
        codes = self.letters[interleave.rows]
        order = stable_argsort(codes)[np.count_nonzero(codes == 0) :]
        interval_ids = np.cumsum(
            run_start_mask(codes[order], interleave.interval[order]), dtype=np.int32
        )
        return Interleave(
            self.longer[interleave.rows[order]], interval_ids, interleave.origin[order]
        )

    def repeated_intervals(
        self, rows: np.ndarray, counts: np.ndarray, depth: int
    ) -> Interleave:
        """Return the intervals of the merged BWT whose common prefix of ``depth`` symbols occurs more than once.

        Only suffixes starting ``depth`` symbols before one of ``rows`` are tracked, with multiplicities given by
        ``counts``. Intervals with a single occurrence are final and are pruned from later passes.
        """
        interleave = Interleave(
            rows, np.zeros(len(rows), np.int32), np.arange(len(rows), dtype=np.int32)
        )
        has_duplicates = counts > 1
        for _ in range(depth):
            interleave = self.refine(interleave)
            is_repeated = (
                has_adjacent_duplicate(interleave.interval)
                | has_duplicates[interleave.origin]
            )
            if not is_repeated.all():
                interleave = Interleave(*(values[is_repeated] for values in interleave))
        return interleave


def has_adjacent_duplicate(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that equal the previous or next row in all columns."""
    matches_previous = ~run_start_mask(*columns)
    return (
        matches_previous
        | np.append(matches_previous[1:], False)[: len(matches_previous)]
    )
