"""Write a corpus as compact binary files of token ids, and read them back.

Ids are replaced by their frequency rank, so the most frequent take one byte, and encoded with Stream VByte. An output
folder contains these files, with all integers little-endian:

- ``ranks.bin``: the 32-bit tokenizer id for each rank.
- ``tokens-*.svb``, whose names sort by ``doc_id``: the magic bytes ``SVB1``, a 32-bit document count, 64-bit document
  ids, 32-bit token counts, all control bytes, and all data bytes.
- ``index``: a Parquet table with each file's global token offset, ``start``. It is written last and commits the folder.
"""

import math
import os
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from starloom import settings
from starloom.llm import stream_vbyte
from starloom.llm.arrays import (
    flatten_strings,
    hash_strings,
    concat_ranges,
    rebatch,
    run_sums,
    run_starts,
)
from starloom.llm.corpus import file_uri, store, select_texts
from starloom.llm.packed import (
    PACKED,
    GatheredArrays,
    scatter,
    hash_bucket,
    pack_local,
    map_groups,
    map_rows,
    filter_by_kind,
)
from starloom.llm.word_blocks import BLOCK_BYTES, estimate_group_count
from starloom.operators.timeline import Timeline
from starloom.storage import files
from starloom.storage.scratch import release

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_RANKS, _INDEX = "ranks.bin", "index"
_INDEX_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_UNITS_PER_CALL = 4096
# Loading a tokenizer takes as long as encoding thousands of words, so each instance is reused for several blocks.
_BLOCKS_PER_ENCODER = 4


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer: str,
    end_id: int,
    by_word: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize all texts with a ``tokenizers`` file, append ``end_id`` to each, and write them in ``doc_id`` order.

    Set ``by_word`` if the tokenizer drops whitespace and never merges across it. Each distinct word of the corpus
    is then encoded once, instead of each distinct text. Each file covers about ``block_bytes`` of text.

    Null or empty texts encode to just the end id. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by
    ``doc_id``, and other columns are ignored. Returns the index, which is empty for empty input. Raises
    ``FileExistsError`` if ``target`` already has an index; a folder left by an interrupted run can be reused.
    """
    spark = docs.sparkSession
    if files.has_glob_match(spark, files.join(target, _INDEX), "*.parquet"):
        raise FileExistsError(f"{target} already holds token files")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer).read_text(encoding="utf-8")
    )
    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    blocks = store(
        sorted_docs.mapInArrow(partial(_split_into_units, by_word, block_bytes), PACKED)
    )
    groups = estimate_group_count(filter_by_kind(blocks, "units"), block_bytes)
    bucketed = map_rows(
        filter_by_kind(blocks, "units"),
        partial(_scatter_units, math.ceil(groups / _BLOCKS_PER_ENCODER)),
    )
    encoded = store(
        map_groups(bucketed, groups, partial(_encode_units, definition)).union(
            filter_by_kind(blocks, "block")
        )
    )
    release(blocks)

    folder = file_uri(spark, target)
    by_rank = _ids_by_frequency(encoded, end_id)
    _write_atomic(folder, _RANKS, by_rank.tobytes())
    write_block = partial(_write_block, folder, end_id, by_rank)
    written = store(
        map_groups(
            filter_by_kind(encoded, "block", "lengths", "ids"),
            groups,
            write_block,
            _INDEX_SCHEMA,
        )
    )
    ends = Timeline.balanced(
        written.withColumn("all", lit(0)), ["all"], ["file"]
    ).with_running_sum("end", "n_tokens")
    index = ends.frame().select(*written.columns, expr("end - n_tokens AS start"))
    index.write.mode("append").parquet(files.join(target, _INDEX))
    release(encoded, written)
    definition.unpersist()
    return _read_index(spark, target)


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """Decode a folder into rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    folder = file_uri(spark, target)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = np.frombuffer(_read_bytes(folder, _RANKS), "<u4")
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, lengths, ranks = parse_file(_read_bytes(folder, entry["file"]))
            starts = entry["start"] + run_starts(lengths)
            ids = _binary_array(by_rank[ranks].view(np.uint8), 4 * lengths)
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
            )

    return (
        _read_index(spark, target)
        .repartition(settings.shuffle_partitions(spark))
        .mapInArrow(decode_files, _DOCUMENTS_SCHEMA)
    )


def parse_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse a token file into document ids, per-document token counts, and token ranks."""
    magic, n_docs = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("This is not a token file")
    doc_ids = np.frombuffer(content, "<i8", n_docs, _HEADER_BYTES)
    lengths = np.frombuffer(content, "<u4", n_docs, _HEADER_BYTES + doc_ids.nbytes)
    payload = np.frombuffer(content, np.uint8)[
        _HEADER_BYTES + doc_ids.nbytes + lengths.nbytes :
    ]
    n_tokens = int(lengths.sum())
    control, data = np.split(payload, [stream_vbyte.control_size(n_tokens)])
    return (
        doc_ids,
        lengths.astype(np.int64),
        stream_vbyte.decode(control, data, n_tokens),
    )


def _read_index(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(f"{_INDEX_SCHEMA}, start bigint").parquet(
        files.escape_glob(files.join(target, _INDEX))
    )


def _binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _unit_hashes(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return hash_strings(data, run_starts(sizes), np.cumsum(sizes, dtype=np.int64))


def _split_into_units(
    by_word: bool, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block as hash-sorted units (words or texts) and codes, keyed by its first ``doc_id``."""
    for rows in rebatch(batches, "text", block_bytes):
        texts = rows["text"].combine_chunks()
        doc_ids = rows["doc_id"].to_numpy()
        unit_lists = (
            pc.ascii_split_whitespace(texts)
            if by_word
            else pa.FixedSizeListArray.from_arrays(texts, 1)
        )
        dict_array = unit_lists.flatten().dictionary_encode()
        data, offsets = flatten_strings(dict_array.dictionary)
        hash_order = np.argsort(_unit_hashes(data, np.diff(offsets)))
        data, offsets = flatten_strings(dict_array.dictionary.take(hash_order))
        codes = np.argsort(hash_order).astype(np.int32)[dict_array.indices.to_numpy()]
        yield pack_local(
            "units",
            doc_ids[0],
            data,
            np.diff(offsets).astype(np.int32),
            np.bincount(codes).astype(np.int32),
        )
        yield pack_local(
            "block",
            doc_ids[0],
            doc_ids,
            pc.list_value_length(unit_lists).to_numpy(),
            codes,
        )


def _scatter_units(
    groups: int, origin: int, data: np.ndarray, sizes: np.ndarray, counts: np.ndarray
) -> Iterator:
    group = hash_bucket(_unit_hashes(data, sizes), groups)
    yield scatter("units", origin, group, sizes, counts)
    yield scatter("spelling", origin, np.repeat(group, sizes), data)


def _load_tokenizer(definition: str) -> Tokenizer:
    """Load a single-threaded tokenizer with caching off: units don't repeat, and cache memory outlives the tokenizer."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)
    return tokenizer


def _encode_units(
    definition: Broadcast,
    group: int,
    units: GatheredArrays,
    spelling: GatheredArrays | None = None,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each distinct unit once, send the result to every block containing it, and count token frequencies."""
    sizes, counts = units.arrays
    dict_array = _binary_array(
        spelling.arrays[0] if spelling else np.zeros(0, np.uint8), sizes
    ).dictionary_encode()
    tokenizer = _load_tokenizer(definition.value)
    ids = []
    lengths = []
    for start in range(0, len(dict_array.dictionary), _UNITS_PER_CALL):
        texts = [
            unit.decode(errors="replace")
            for unit in dict_array.dictionary.slice(start, _UNITS_PER_CALL).to_pylist()
        ]
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids += encoding.ids
            lengths.append(len(encoding))
    ids = np.array(ids, np.uint32)
    lengths = np.array(lengths, np.int32)
    codes = dict_array.indices.to_numpy()

    destinations = np.repeat(np.repeat(units.origins, units.sizes), lengths[codes])
    yield units.answer("lengths", group, lengths[codes])
    yield scatter(
        "ids",
        group,
        destinations,
        ids[concat_ranges(run_starts(lengths)[codes], lengths[codes])],
    )
    yield pack_local(
        "uses",
        group,
        np.bincount(ids, np.repeat(np.bincount(codes, counts), lengths)).astype(
            np.int64
        ),
    )


def _ids_by_frequency(encoded: DataFrame, end_id: int) -> np.ndarray:
    """Return the token ids in use, by descending frequency. The result is bounded by the vocabulary size."""

    def unpack_counts(_: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    end_counts = filter_by_kind(encoded, "block").select(
        lit(end_id).cast("bigint"), "size"
    )
    token_counts = map_rows(
        filter_by_kind(encoded, "uses"), unpack_counts, "id bigint, uses bigint"
    ).union(end_counts)
    totals = token_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return (
        totals.sort_by([("uses", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _write_block(
    folder: str,
    end_id: int,
    by_rank: np.ndarray,
    first_doc_id: int,
    block: GatheredArrays,
    lengths: GatheredArrays,
    ids: GatheredArrays | None = None,
) -> Iterator[pa.RecordBatch]:
    doc_ids, units_per_text, codes = block.arrays
    rank_by_id = np.zeros(by_rank.max() + 1, np.uint32)
    rank_by_id[by_rank] = np.arange(len(by_rank))
    # Treat the end-of-text token as an extra unit.
    unit_ranks = rank_by_id[np.append(ids.arrays[0], end_id) if ids else [end_id]]
    unit_lengths = np.append(lengths.arrays[0], 1)
    codes = np.insert(codes, np.cumsum(units_per_text), len(unit_lengths) - 1)
    ranks = unit_ranks[
        concat_ranges(run_starts(unit_lengths)[codes], unit_lengths[codes])
    ]
    n_tokens = run_sums(unit_lengths[codes], units_per_text + 1)

    parts = (doc_ids.astype("<i8"), n_tokens.astype("<u4"), *stream_vbyte.encode(ranks))
    content = struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_ids)) + b"".join(
        part.tobytes() for part in parts
    )
    name = f"tokens-{first_doc_id + 2**63:016x}.svb"
    _write_atomic(folder, name, content)
    stats = {
        "n_documents": [len(doc_ids)],
        "n_tokens": [len(ranks)],
        "n_bytes": [len(content)],
    }
    yield pa.record_batch({"file": [name], **stats})


def _write_atomic(folder: str, name: str, content: bytes) -> None:
    """Write to a unique temporary file and rename it, so a failed or retried task never leaves a partial file."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, f"{path}/{name}")


def _read_bytes(folder: str, name: str) -> bytes:
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{path}/{name}") as file:
        return file.read()
