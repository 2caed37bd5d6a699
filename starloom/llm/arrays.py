"""NumPy and Arrow helpers that the corpus operators use on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The two multipliers of the SplitMix64 finalizer, and 2**64 divided by the golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_columns(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row across equal-length integer columns."""
    hashes = mix64(first_column)
    for column in other_columns:
        hashes = mix64(hashes + GOLDEN_GAMMA + column.astype(np.uint64))
    return hashes


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(
        int(lengths.sum())
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs with the given lengths. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, run_starts(lengths)[lengths > 0])
    return sums


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of keys below 2**31. Sorting packed key-index pairs is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative values, returning the sort indices and the sorted values."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits >= 64:
        order = np.argsort(values, kind="stable")
        return order, values[order]
    # Small values leave room to pack the index into the low bits, so a single sort also yields the indices.
    sorted_values = np.left_shift(values, index_bits, dtype=np.int64, casting="unsafe")
    order = np.arange(len(values))
    sorted_values |= order
    sorted_values.sort()
    np.bitwise_and(sorted_values, (1 << index_bits) - 1, out=order)
    sorted_values >>= index_bits
    return order, sorted_values


def run_ids(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based run ID, given a mask of run starts."""
    ids = is_run_start.astype(np.int32)
    ids[:1] = 0
    return np.cumsum(ids, dtype=np.int32, out=ids)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign integer codes in ascending value order. Return one index per distinct value and each element's code."""
    index_bits = len(values).bit_length()
    if (
        len(values)
        and values.min() >= 0
        and int(values.max()).bit_length() + index_bits < 64
    ):
        order, sorted_values = stable_sort(values)
    else:
        order = np.argsort(values)
        sorted_values = values[order]
    is_run_start = run_start_mask(sorted_values)
    codes = np.empty(len(values), np.int32)
    codes[order] = run_ids(is_run_start)
    return order[is_run_start], codes


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets plus the final end offset."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each offset in ``data`` as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, mixing each 8-byte chunk with the remaining byte count."""
    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).astype(np.uint64)
    chunks = uint64_windows(data)[chunk_offsets] << 8 * (
        8 - np.minimum(remaining_bytes, 8)
    )
    return run_sums(mix64(mix64(chunks) + remaining_bytes * GOLDEN_GAMMA), chunk_counts)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables, preserving row order and flushing once ``column`` reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 8)
            row_count = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffered.append(batch.slice(0, row_count))
            batch = batch.slice(row_count)
            remaining_bytes = remaining_bytes - cumulative_bytes[row_count - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)
