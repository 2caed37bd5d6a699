"""Exact substring deduplication: remove every byte covered by a long substring that is repeated in the corpus.

A corpus has too many suffixes to sort on one machine, so they are first partitioned by content:

1. Winnowing (Schleimer et al., 2003) assigns each window of ``min_bytes`` a *core*: its minimizer, the fixed-length
   substring with the smallest hash. Adjacent windows with the same core form a *piece*. Equal windows have equal cores,
   so a piece whose core occurs once can be pruned, and pieces with different cores never need to be compared.
2. Each task builds the Burrows-Wheeler transforms (BWTs) of its remaining pieces, one shard per range of cores.
3. The shards of a range are shuffled together and merged by interleave refinement. Intervals that have not been
   split by the time their common prefix reaches the window length are the repeats.

Symbols are eight bytes wide and aligned to the core, so a merge needs an eighth of the passes over an eighth of
the rows. Window bytes that fall outside whole symbols are compared after the last pass.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    inline,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)

from starloom.llm import bwt
from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    uint64_windows,
    flatten_strings,
    mix64,
    concat_ranges,
    rebatch,
    stable_argsort,
)
from starloom.llm.corpus import store, select_texts, bind_once
from starloom.llm.packed import PACKED, GatheredArrays, scatter, hash_bucket, map_groups
from starloom.llm.spans import (
    total_span_length,
    replace_spans,
    merge_spans,
    array_or_empty,
)
from starloom.operators.joins import skew_join
from starloom.operators.sizing import coalesce_for_write
from starloom.storage.scratch import release

_PIECES_SCHEMA = "id bigint, start int, windows int, lead int, core bigint, digest bigint, copies int"
_RUNS_SCHEMA = "piece bigint, first int, last int"
_SYMBOL_BYTES = 8
# Windows are hashed in chunks that fit in the CPU cache, and pieces are emitted one section at a time.
_CHUNK_SIZE = 2**15
_SECTION_SIZE = 32 * _CHUNK_SIZE


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    merge_bytes: int = 4 * 2**20,
    max_core_pieces: int = 1000,
) -> DataFrame:
    """Remove all bytes covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as unmodified UTF-8 bytes. A match never crosses a document boundary, but its occurrences may
    be in the same document and may overlap. Every occurrence is removed, including the first. ``min_bytes`` must be
    a multiple of 8. ``merge_bytes`` (the size of one merge) and ``max_core_pieces`` (the piece count above which a
    core is a hot key) only affect how the work is distributed.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the
    ``kept`` bytes, which may start or end mid-character. Null text is treated as empty, and text shorter than a
    window is unchanged. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other
    columns are ignored, and empty input returns no rows.
    """
    if min_bytes % _SYMBOL_BYTES or min_bytes < 2 * _SYMBOL_BYTES:
        raise ValueError(
            f"min_bytes must be a multiple of 8 and at least 16, not {min_bytes}"
        )
    texts = select_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    strings = texts.select(col("doc_id").alias("id"), "data", lit(1).alias("copies"))
    runs = _find_repeated_windows(
        strings, min_bytes, 2 * min_bytes // 3, merge_bytes, max_core_pieces
    )
    repeated_spans = runs.selectExpr(
        "id AS doc_id", "first AS start", f"last + {min_bytes} AS end"
    )
    merged_spans = _materialize_compacted(merge_spans(repeated_spans), "doc_id")
    release(runs)
    return (
        texts.join(merged_spans, "doc_id", "left")
        .withColumn("spans", array_or_empty("spans"))
        .select(
            "doc_id",
            length("data").cast("bigint").alias("n_bytes"),
            total_span_length("spans").alias("n_removed"),
            "spans",
            replace_spans("data", "spans").cast("binary").alias("kept"),
        )
    )


def _materialize_compacted(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize an intermediate result in few files, shuffling by ``keys`` if it is small.

    On a mounted folder, Hadoop without its native library makes the executor spawn subprocesses for every file.
    """
    return store(coalesce_for_write(df, *keys))


def _find_repeated_windows(
    strings: DataFrame, window: int, core: int, merge_bytes: int, max_core_pieces: int
) -> DataFrame:
    """Materialize the runs ``first..last`` of offsets at which a repeated window starts, for each string ``id``.

    Identical pieces are transformed once, with ``copies`` capped at 2. A core that still has too many pieces, such
    as one at the boundary of a passage shared by many documents, is split by processing its pieces recursively with
    each full window as its own core.
    """
    pieces = _pieces_of_repeated_cores(strings, window, core)
    distinct_pieces = _deduplicate_pieces(
        pieces, max_core_pieces if core < window else math.inf
    )
    total_bytes, has_hot_cores = distinct_pieces.agg(
        F.sum(col("windows") + (window - 1)), bool_or("is_hot")
    ).first()
    piece_data = _materialize_compacted(
        _extract_pieces(strings, distinct_pieces, window)
    )
    merges = max(math.ceil((total_bytes or 0) / merge_bytes), 1)
    shards = piece_data.filter("NOT is_hot").mapInArrow(
        partial(_shard_transforms, merges, merge_bytes), PACKED
    )
    piece_runs = _materialize_compacted(
        map_groups(shards, merges, partial(_merge_shards, window), _RUNS_SCHEMA),
        "piece",
    )
    intermediates = [pieces, distinct_pieces, piece_data, piece_runs]
    if has_hot_cores:
        hot_pieces = _materialize_compacted(
            piece_data.filter("is_hot").selectExpr("piece AS id", "data", "copies"),
            "id",
        )
        intermediates += [
            hot_pieces,
            _find_repeated_windows(
                hot_pieces, window, window, merge_bytes, max_core_pieces
            ),
        ]
        piece_runs = piece_runs.union(intermediates[-1])
    runs_by_content = piece_runs.join(
        distinct_pieces.select("piece", "core", "digest"), "piece"
    )
    occurrences = skew_join(pieces, runs_by_content, ["core", "digest"])
    runs = _materialize_compacted(
        occurrences.selectExpr("id", "start + first AS first", "start + last AS last")
    )
    release(*intermediates)
    return runs


def _pieces_of_repeated_cores(strings: DataFrame, window: int, core: int) -> DataFrame:
    all_pieces = _materialize_compacted(
        strings.mapInArrow(partial(_winnow, window, core), _PIECES_SCHEMA)
    )
    core_counts = all_pieces.groupBy("core").agg(F.sum("copies").alias("copies"))
    repeated_cores = _materialize_compacted(
        core_counts.filter("copies > 1").select("core"), "core"
    )
    pieces = _materialize_compacted(
        skew_join(all_pieces, repeated_cores, ["core"]), "core"
    )
    release(all_pieces, repeated_cores)
    return pieces


def _deduplicate_pieces(pieces: DataFrame, max_core_pieces: float) -> DataFrame:
    """Deduplicate pieces, giving each a unique id, one representative occurrence and a hot-core flag."""
    grouped = pieces.groupBy("core", "digest").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("id", "start", "windows", "lead")).alias("example"),
    )
    indexed_pieces = _materialize_compacted(
        grouped.select(
            monotonically_increasing_id().alias("piece"), "*", "example.*"
        ).drop("example")
    )
    hot_cores = _materialize_compacted(
        indexed_pieces.groupBy("core").count().filter(col("count") > max_core_pieces),
        "core",
    )
    distinct_pieces = _materialize_compacted(
        skew_join(indexed_pieces, hot_cores, ["core"], "left").withColumn(
            "is_hot", isnotnull("count")
        )
    )
    release(indexed_pieces, hot_cores)
    return distinct_pieces


def _extract_pieces(
    strings: DataFrame, distinct_pieces: DataFrame, window: int
) -> DataFrame:
    """Extract each distinct piece's ``data``. Pieces are grouped by string so a long string is read only once."""
    metadata_cols = ["piece", "core", "lead", "copies", "is_hot"]
    pieces_by_string = distinct_pieces.groupBy("id").agg(
        collect_list(struct("start", "windows", *metadata_cols)).alias("pieces")
    )

    def with_data(string_data: Column, piece: Column) -> Column:
        data = string_data.substr(piece["start"] + 1, piece["windows"] + (window - 1))
        return struct(
            *(piece[name].alias(name) for name in metadata_cols), data.alias("data")
        )

    pieces = bind_once(
        "data",
        lambda string_data: transform(
            "pieces", lambda piece: with_data(string_data, piece)
        ),
    )
    return pieces_by_string.join(strings, "id").select(inline(pieces))


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> 29
    combined ^= left
    combined *= GOLDEN_GAMMA
    combined += right
    return combined


def _winnow(
    window: int, core: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each string's windows into pieces. ``lead`` is the left padding that aligns the core to a symbol."""
    for batch in rebatch(batches, "data", _SECTION_SIZE):
        data, offsets = flatten_strings(batch["data"])
        n_positions = len(data) - window + 1
        for start in range(0, n_positions, _SECTION_SIZE):
            string_idx, columns = _split_into_pieces(
                data,
                offsets,
                range(start, min(start + _SECTION_SIZE, n_positions)),
                window,
                core,
            )
            ids, copies = (
                batch[name].to_numpy()[string_idx] for name in ("id", "copies")
            )
            yield pa.record_batch({"id": ids, **columns, "copies": copies})


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, positions: range, window: int, core: int
) -> tuple[np.ndarray, dict]:
    """Group the windows starting at ``positions`` in the concatenated strings into pieces.

    Returns the source string index of each piece, and the piece columns.
    """
    chunk_minimizers = [
        _find_minimizers(data, start, window, core)
        for start in positions[::_CHUNK_SIZE]
    ]
    boundaries, core_offsets, core_hashes = map(
        np.concatenate, zip(*chunk_minimizers, strict=True)
    )
    # Also split pieces where each string's windows begin and end.
    starts = np.sort(
        np.concatenate([boundaries, offsets, offsets - window + 1]).clip(
            positions.start, positions.stop
        )
    )
    starts, window_counts = starts[:-1], np.diff(starts)
    string_idx = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (window_counts > 0) & (starts + window <= offsets[string_idx + 1])
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]
    string_idx = string_idx[is_valid]
    core_idx = np.searchsorted(boundaries, starts, "right") - 1
    view = memoryview(data)
    ends = starts + window_counts + window - 1
    digests = map(
        xxhash.xxh3_64_intdigest,
        map(view.__getitem__, map(slice, starts.tolist(), ends.tolist())),
    )
    return string_idx, {
        "start": (starts - offsets[string_idx]).astype(np.int32),
        "windows": window_counts.astype(np.int32),
        "lead": ((starts - core_offsets[core_idx]) % _SYMBOL_BYTES).astype(np.int32),
        "core": mix64(core_hashes[core_idx]).view(np.int64),
        "digest": np.fromiter(digests, np.uint64, len(starts)).view(np.int64),
    }


def _find_minimizers(
    data: np.ndarray, start: int, window: int, core: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of a chunk's windows at which the core changes, plus each new core's offset and hash."""
    chunk = data[start : start + _CHUNK_SIZE + window - 1]
    hashes = _sliding_reduce(
        uint64_windows(chunk)[: len(chunk) - 7] * GOLDEN_GAMMA, 8, core, _combine_hashes
    )
    # Pack the offset into the low 32 bits of each hash so that ties resolve to the leftmost core.
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_reduce(sort_keys, 1, window - core + 1, np.minimum)
    boundaries = np.flatnonzero(run_start_mask(min_keys))
    core_offsets = (min_keys[boundaries] & 0xFFFFFFFF).astype(np.int64)
    return start + boundaries, start + core_offsets, hashes[core_offsets]


def _shard_transforms(
    merges: int, batch_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one BWT shard per merge for each batch of pieces. The transforms are shuffled instead of the text."""
    for batch in rebatch(batches, "data", batch_bytes):
        buckets = hash_bucket(batch["core"].to_numpy().view(np.uint64), merges)
        batch, buckets = batch.take(stable_argsort(buckets)), np.sort(buckets)
        data, offsets = flatten_strings(batch["data"])
        piece_ids, lead, copies = (
            batch[name].to_numpy() for name in ("piece", "lead", "copies")
        )
        sizes = np.diff(offsets).astype(np.int32)
        symbol_counts = (lead + sizes + _SYMBOL_BYTES - 1) // _SYMBOL_BYTES
        # The first and last symbols are padded with adjacent bytes, which are not part of any of the piece's windows.
        symbol_offsets = np.repeat(
            offsets[:-1] - lead, symbol_counts
        ) + _SYMBOL_BYTES * concat_ranges(1, symbol_counts)
        symbols = uint64_windows(np.pad(data, (_SYMBOL_BYTES, 0)), ">")[
            symbol_offsets
        ].astype(np.uint64)
        yield scatter(
            "transforms", piece_ids[0], *bwt.transform(symbols, symbol_counts, buckets)
        )
        yield scatter("pieces", piece_ids[0], buckets, piece_ids, lead, sizes, copies)


def _merge_shards(
    window: int, _: int, transforms: GatheredArrays, pieces: GatheredArrays
) -> Iterator[pa.RecordBatch]:
    """Merge the shards of one range of cores, and yield each piece's runs of repeated windows."""
    symbols, is_whole = transforms.arrays
    piece_ids, lead, sizes, copies = pieces.arrays
    merger = bwt.BwtMerger(
        bwt.ShardTransforms(
            np.repeat(transforms.origins, transforms.sizes), symbols, is_whole
        )
    )
    depth = window // _SYMBOL_BYTES - 1
    empty_suffixes = concat_ranges(
        np.cumsum(transforms.sizes) - transforms.sizes, pieces.sizes
    )
    symbol_counts = (lead + sizes + _SYMBOL_BYTES - 1) // _SYMBOL_BYTES
    rows, piece_idx, positions, first_symbols = _walk_suffixes(
        depth, merger, symbols, empty_suffixes, symbol_counts
    )

    repeated = merger.repeated_intervals(rows, copies[piece_idx], depth)
    piece_idx = piece_idx[repeated.origin]
    prev_symbols = symbols[repeated.rows]
    next_symbols = first_symbols[repeated.origin]
    aligned_starts = (positions[repeated.origin] - depth) * _SYMBOL_BYTES - lead[
        piece_idx
    ]
    matches = []
    for shift in range(_SYMBOL_BYTES):
        # This window takes ``shift`` bytes from the symbol before the common prefix, and the rest from the one after.
        starts = aligned_starts - shift
        edge_bytes = prev_symbols << 8 * (7 - shift) << 8 | next_symbols >> 8 * shift
        candidates = np.flatnonzero(
            (starts >= 0) & (starts + window <= sizes[piece_idx])
        )
        candidates = candidates[np.argsort(edge_bytes[candidates])]
        candidates = candidates[stable_argsort(repeated.interval[candidates])]
        candidates = candidates[
            bwt.has_adjacent_duplicate(
                repeated.interval[candidates], edge_bytes[candidates]
            )
            | (copies[piece_idx[candidates]] > 1)
        ]
        matches.append(piece_idx[candidates] << 32 | starts[candidates])

    matches = np.sort(np.concatenate(matches))
    run_starts = np.flatnonzero(run_start_mask(matches - np.arange(len(matches))))
    first = (matches[run_starts] & 0xFFFFFFFF).astype(np.int32)
    last = (first + np.diff(run_starts, append=len(matches)) - 1).astype(np.int32)
    yield pa.record_batch(
        {"piece": piece_ids[matches[run_starts] >> 32], "first": first, "last": last}
    )


def _walk_suffixes(
    min_position: int,
    merger: bwt.BwtMerger,
    symbols: np.ndarray,
    empty_suffixes: np.ndarray,
    symbol_counts: np.ndarray,
) -> list[np.ndarray]:
    """Traverse each piece backwards and return the row, piece index, position and first symbol of each suffix visited."""
    rows = empty_suffixes
    piece_idx = np.arange(len(symbol_counts))
    positions = symbol_counts
    steps = []
    while len(rows):
        is_active = positions > min_position
        rows = rows[is_active]
        piece_idx = piece_idx[is_active]
        positions = positions[is_active] - 1
        rows, first_symbols = merger.longer[rows], symbols[rows]
        steps.append((rows, piece_idx, positions, first_symbols))
    return [np.concatenate(column) for column in zip(*steps, strict=True)]
