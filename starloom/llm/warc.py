"""Read and parse WARC records (ISO 28500), the archive format for web crawls."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    decode,
    get,
    instr,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from starloom.functions import ColumnOrName, optimization_barrier

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
_BATCH_BYTES = 8 * 2**20


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files in a folder into a binary ``record`` column.

    Each task streams whole files. If a file is truncated or corrupt, a null record represents the unreadable remainder.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    paths = reader.load(folder).select(
        regexp_replace("path", "^s3[an]:", "s3:").alias("uri")
    )
    return paths.mapInArrow(_read_files, "record binary")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for record in (
        record
        for batch in batches
        for uri in batch["uri"].to_pylist()
        for record in _read_file(uri)
    ):
        buffer.append(record)
        if (size := size + len(record or b"")) >= _BATCH_BYTES:
            yield pa.record_batch({"record": pa.array(buffer, pa.binary())})
            buffer, size = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _read_file(uri: str) -> Iterator[bytes | None]:
    fs, path = FileSystem.from_uri(quote(uri, safe="/:@"))
    with fs.open_input_stream(path, compression=None) as file:
        try:
            yield from _split_records(
                gzip.open(file) if path.endswith(".gz") else io.BufferedReader(file)
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    while header_bytes := stream.readline():
        if not header_bytes.strip():
            continue
        while (line := stream.readline()).strip():
            header_bytes += line
        length_match = _CONTENT_LENGTH.search(header_bytes)
        yield header_bytes + line + stream.read(
            int(length_match[1]) if length_match else 0
        )


def header(headers: ColumnOrName, name: str) -> Column:
    """Return the value of the first header matching ``name``, or null if absent. ``name`` must be lowercase."""
    return get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into its WARC fields and its HTTP message.

    Returns ``record_id``, ``type``, ``profile``, ``url``, ``date``, ``is_truncated`` (flagged, or shorter than its
    declared length), ``status``, ``headers`` (in original order, with lowercase names) and ``payload``. Missing fields
    are null, except for headers, which are empty. Other input columns are ignored.
    """
    length = header("fields", "content-length").try_cast("int")
    sections = (
        records.select(
            optimization_barrier(col("record").cast("binary")).alias("record")
        )
        .select("record", optimization_barrier(_extract_header("record")).alias("head"))
        .select("*", optimization_barrier(_fields("head", "WARC/")).alias("fields"))
        .select(
            "fields",
            length.alias("length"),
            optimization_barrier(_extract_body("record", "head", length)).alias(
                "block"
            ),
        )
        .select("*", optimization_barrier(_extract_header("block")).alias("head"))
    )
    is_incomplete = coalesce(F.length("block") < col("length"), lit(True))
    return sections.select(
        header("fields", "warc-record-id").alias("record_id"),
        lower(header("fields", "warc-type")).alias("type"),
        header("fields", "warc-profile").alias("profile"),
        btrim(header("fields", "warc-target-uri"), lit("<>")).alias("url"),
        header("fields", "warc-date").try_cast("timestamp").alias("date"),
        (isnotnull(header("fields", "warc-truncated")) | is_incomplete).alias(
            "is_truncated"
        ),
        regexp_extract("head", r"^HTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        _fields("head", "HTTP/").alias("headers"),
        _extract_body("block", "head", col("length")).alias("payload"),
    )


def _extract_header(message_col: str) -> Column:
    """Return the text before the first blank line, one character per byte. Searches bytes to avoid decoding the body."""
    raw_header = substring_index(
        col(message_col).cast("string"), _BLANK_LINE.decode(), 1
    )
    return decode(raw_header.cast("binary"), "ISO-8859-1")


def _extract_body(message_col: str, header_col: str, length: Column) -> Column:
    return col(message_col).substr(F.length(header_col) + len(_BLANK_LINE) + 1, length)


def _fields(header_col: str, protocol: str) -> Column:
    """Parse the name-value fields after a header's start line, joining folded lines."""

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            lower(trim(substring_index(line, ":", 1))).alias("name"),
            value.alias("value"),
        )

    lines = regexp_extract_all(
        regexp_replace(header_col, r"\r\n[ \t]+", " "), lit(r"\n([^:\r\n]+:[^\r\n]*)")
    )
    return when(
        col(header_col).startswith(protocol), transform(lines, parse_field)
    ).otherwise(array())
