"""Shuffle NumPy arrays as a few compressed rows instead of one row per word.

Storing a corpus as one row per word takes about six times the space of its text. Instead, each task sorts its values
by destination group and emits one row per group, so Spark's ``groupBy`` shuffles a fraction of the data.
Each row also records its origin, so a group can send back a result for each value in the original order.

With a very large number of groups, these rows would hold only one or two values. In that case a task bundles its
values by one radix digit of the group's hash, and relay stages merge bundles from many tasks and repartition them by
the next digit. Rows stay large at any scale, at the cost of one extra shuffle each time the number of groups grows
by a factor of ``FAN_OUT``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starloom import settings
from starloom.llm.arrays import run_start_mask, mix64, concat_ranges, run_starts

FAN_OUT = 1024
# Rows of the same ``kind`` share an array layout; ``size`` is the length of the first array. For a bundle, ``group``
# holds the hash digits used so far. A row with multiple origins or groups lists them in ``runs``.
PACKED = "kind string, group bigint, origin bigint, size bigint, arrays binary, is_bundle boolean, runs binary"
_NUMBERS = dict.fromkeys(("group", "origin", "size"), pa.int64())
_ARROW = pa.schema(
    {
        "kind": pa.string(),
        **_NUMBERS,
        "arrays": pa.binary(),
        "is_bundle": "bool",
        "runs": pa.binary(),
    }
)
_VALUES_PER_RELAY = 2**20
_HEADER = np.dtype([("type", "S3"), ("length", "<u4")])


class GatheredArrays(NamedTuple):
    """A group's arrays of one kind, concatenated in origin order."""

    arrays: list[np.ndarray]
    origins: np.ndarray
    sizes: np.ndarray

    def answer(self, kind: str, group: int, *arrays: np.ndarray) -> pa.RecordBatch:
        """Send one result per received value back to its origin, which gathers them in the original scatter order."""
        return scatter(kind, group, np.repeat(self.origins, self.sizes), *arrays)


class _Runs(NamedTuple):
    """The group, origin and size of each contiguous run in a list of arrays."""

    groups: np.ndarray
    origins: np.ndarray
    sizes: np.ndarray


def pack(
    *arrays: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress arrays one byte plane at a time, so the high bytes of small or sorted numbers take almost no space."""
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj()
    header = np.array([(values.dtype.str, len(values)) for values in arrays], _HEADER)
    parts = [bytes([len(arrays)]), header.tobytes()]
    for values in arrays:
        for plane in (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        ):
            parts += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def unpack(
    packed: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> list[np.ndarray]:
    """Decompress the arrays serialized by ``pack``."""
    header = np.frombuffer(packed, _HEADER, count=packed[0], offset=1)
    data = (
        (decompressor or zstandard.ZstdDecompressor())
        .decompressobj()
        .decompress(packed[1 + header.nbytes :])
    )
    arrays, offset = [], 0
    for dtype_name, length in header.tolist():
        dtype = np.dtype(dtype_name.decode())
        planes = np.frombuffer(data, np.uint8, length * dtype.itemsize, offset).reshape(
            dtype.itemsize, length
        )
        arrays.append(np.stack(planes, axis=1).reshape(-1).view(dtype))
        offset += planes.size
    return arrays


def pack_local(kind: str, group: int, *arrays: np.ndarray) -> pa.RecordBatch:
    """Pack arrays of any lengths into a single row with ``group`` as both origin and destination."""
    return pa.record_batch(
        [[kind], [group], [group], [len(arrays[0])], [pack(*arrays)], [False], [None]],
        _ARROW,
    )


def scatter(
    kind: str, origin: int, groups: np.ndarray, *arrays: np.ndarray
) -> pa.RecordBatch:
    """Build the packed rows that send each group its slice of every array. ``groups`` must be sorted ascending."""
    starts = np.flatnonzero(run_start_mask(groups))
    runs = _Runs(
        groups[starts].astype(np.int64),
        np.full(len(starts), origin),
        np.diff(starts, append=len(groups)),
    )
    return _rows(kind, runs, arrays, FAN_OUT if len(starts) > FAN_OUT else 0)


def hash_bucket(hashes: np.ndarray, n_groups: int) -> np.ndarray:
    """Assign each 64-bit hash to one of ``n_groups`` equal-width ranges. Sorted hashes give sorted groups."""
    return ((hashes >> 32) * np.uint64(n_groups) >> 32).astype(np.int64)


def filter_by_kind(packed: DataFrame, *kinds: str) -> DataFrame:
    """Return the packed rows of the given kinds."""
    return packed.filter(packed["kind"].isin(*kinds))


def map_rows(
    packed: DataFrame,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: str = PACKED,
) -> DataFrame:
    """Apply ``func(group, *arrays)`` to each packed row and return the batches it yields. Does not shuffle."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, arrays in zip(batch["group"], batch["arrays"], strict=True):
                yield from func(group.as_py(), *unpack(arrays.as_py()))

    return packed.select("group", "arrays").mapInArrow(apply, schema)


def map_groups(
    packed: DataFrame,
    n_groups: int,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: str = PACKED,
) -> DataFrame:
    """Apply ``func(group, **kinds)`` to each group and return the batches it yields.

    Each kind is passed as a ``GatheredArrays``. ``n_groups`` is an upper bound on the number of groups.
    """

    def apply(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        kinds = groupby(
            table.sort_by([("kind", "ascending"), ("origin", "ascending")]).to_pylist(),
            itemgetter("kind"),
        )
        return pa.Table.from_batches(
            func(key[0].as_py(), **{kind: _gather(list(rows)) for kind, rows in kinds})
        )

    n_bundles = FAN_OUT
    n_partitions = settings.shuffle_partitions(packed.sparkSession)
    while n_bundles < n_groups:
        salt = pmod(xxhash64("arrays"), lit(math.ceil(n_partitions / n_bundles)))
        # Sort deterministically so that a recomputed task merges the same rows.
        shuffled = packed.repartition("group", salt).sortWithinPartitions(
            "kind", "is_bundle", "group", "origin", "arrays"
        )
        n_bundles *= FAN_OUT
        packed = shuffled.mapInArrow(
            partial(_relay_bundles, n_bundles if n_bundles < n_groups else 0), PACKED
        )
    return packed.groupBy("group").applyInArrow(apply, schema)


def _relay_bundles(
    bundles: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge bundles with the same hash digits in bounded chunks, and scatter them for the next shuffle."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (kind, is_bundle, _), group_rows in groupby(
        rows, itemgetter("kind", "is_bundle", "group")
    ):
        for chunk in _chunk_rows(group_rows):
            yield (
                _rows(kind, *_unpack_rows(chunk), bundles)
                if is_bundle
                else pa.RecordBatch.from_pylist(chunk, _ARROW)
            )


def _chunk_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, size = [], 0
    for row in rows:
        if size >= _VALUES_PER_RELAY:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += row["size"]
    yield chunk


def _rows(
    kind: str, runs: _Runs, arrays: Sequence[np.ndarray], bundles: int
) -> pa.RecordBatch:
    """Pack the runs into one row per group, or one row per bundle if the ``bundles`` count is nonzero."""
    targets = (
        (mix64(runs.groups) % bundles).astype(np.int64) if bundles else runs.groups
    )
    runs, arrays = _sort_runs(targets, runs, arrays)
    targets = np.sort(targets)
    offsets = np.append(0, np.cumsum(runs.sizes)).tolist()
    compress = partial(pack, compressor=zstandard.ZstdCompressor(level=1))
    rows = []
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(targets)).tolist(), len(targets)]
    ):
        packed_arrays = compress(
            *(values[offsets[start] : offsets[end]] for values in arrays)
        )
        packed_runs = (
            compress(*(column[start:end] for column in runs))
            if bundles or end > start + 1
            else None
        )
        metadata = (
            int(targets[start]),
            int(runs.origins[start]),
            offsets[end] - offsets[start],
        )
        rows.append(
            dict(
                zip(
                    _ARROW.names,
                    (kind, *metadata, packed_arrays, bundles > 0, packed_runs),
                    strict=True,
                )
            )
        )
    return pa.RecordBatch.from_pylist(rows, _ARROW)


def _unpack_rows(rows: Sequence[dict]) -> tuple[_Runs, list[np.ndarray]]:
    """Unpack rows of one kind and concatenate their runs and arrays."""
    decompress = partial(unpack, decompressor=zstandard.ZstdDecompressor())
    runs = [
        decompress(row["runs"]) if row["runs"] else [[row[name]] for name in _NUMBERS]
        for row in rows
    ]
    arrays = [decompress(row["arrays"]) for row in rows]
    return _Runs(*map(np.concatenate, zip(*runs, strict=True))), list(
        map(np.concatenate, zip(*arrays, strict=True))
    )


def _sort_runs(
    key: np.ndarray, runs: _Runs, arrays: Sequence[np.ndarray]
) -> tuple[_Runs, list[np.ndarray]]:
    if np.all(key[:-1] <= key[1:]):
        return runs, list(arrays)
    order = np.argsort(key, kind="stable")
    indices = concat_ranges(run_starts(runs.sizes)[order], runs.sizes[order])
    return _Runs(*(column[order] for column in runs)), [
        values[indices] for values in arrays
    ]


def _gather(rows: Sequence[dict]) -> GatheredArrays:
    if any(row["is_bundle"] for row in rows):
        raise ValueError("Values were dealt to more groups than were announced")
    runs, arrays = _unpack_rows(rows)
    runs, arrays = _sort_runs(runs.origins, runs, arrays)
    return GatheredArrays(arrays, runs.origins, runs.sizes)
