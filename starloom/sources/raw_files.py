"""Read raw text, CSV and JSON files, tracking the source file and line number of each row."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starloom.storage import files
from starloom.storage.scratch import materialize

_SPLIT_KEY = ["source_file", "_split_start"]
_PART_FILE_PATTERN = r"/part-[0-9]+-[^/]*\z"


def _relative_path(spark: SparkSession, source: str) -> Column:
    """Return each row's file path relative to the ``source`` directory."""
    encoded_path = regexp_replace(
        "_metadata.file_path", r"\A[A-Za-z0-9+.-]+:(//[^/]*)?", ""
    )
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(files.absolute_path(spark, source).rstrip("/")) + 2))


def _add_line_numbers(df: DataFrame, combine_part_files: bool) -> DataFrame:
    """Add 1-based line numbers per file without sorting the rows, even if multiple tasks read the file.

    Row IDs are consecutive within a split, so the window only runs over one summary row per split.
    The summaries are materialized so that the optimizer knows their size and can join them without shuffling the rows.
    """
    materialized_df = materialize(df)
    logical_file = (
        regexp_replace("source_file", _PART_FILE_PATTERN, "")
        if combine_part_files
        else col("source_file")
    )
    splits_df = materialized_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("_lines"), F.max("_place").alias("_last")
    )
    lineage_cols = {
        "source_file": logical_file,
        "line_no": col("_place") + col("_offset"),
    }
    return materialized_df.join(
        materialize(_compute_split_offsets(splits_df, logical_file)), _SPLIT_KEY
    ).withColumns(lineage_cols)


def _number_malformed_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Return malformed records with their ``line_no``. For valid rows, only one summary per split is shuffled."""
    malformed_record = when(
        isnotnull("reason"), struct("_place", text_col, "reason")
    ).alias("_broken")
    counts_df = df.groupBy(*_SPLIT_KEY, malformed_record).agg(
        count("*").alias("_lines"), F.max("_place").alias("_last")
    )
    materialized_df = materialize(counts_df)
    splits_df = materialized_df.groupBy(*_SPLIT_KEY).agg(
        F.sum("_lines").alias("_lines"), F.max("_last").alias("_last")
    )
    malformed_df = materialized_df.filter(isnotnull("_broken")).join(
        _compute_split_offsets(splits_df, col("source_file")), _SPLIT_KEY
    )
    return malformed_df.select(
        "source_file", expr("_broken._place + _offset AS line_no"), "_broken.*"
    )


def _compute_split_offsets(splits_df: DataFrame, logical_file: Column) -> DataFrame:
    """Compute the per-split offset that converts a ``_place`` row ID to a line number."""
    window = Window.partitionBy(logical_file).orderBy(
        length("source_file"), *_SPLIT_KEY
    )
    return splits_df.select(
        *_SPLIT_KEY, (F.sum("_lines").over(window) - col("_last")).alias("_offset")
    )


@dataclass(frozen=True, eq=False)
class RawFiles:
    """Describes a feed's raw files: their location in the source directory, reader settings and parser.

    With ``joins_parts``, Spark part files in a directory are treated as one logical file named after that directory.
    If records can be malformed, ``text`` names the raw text column and ``parse`` sets a ``reason`` on those records.
    """

    folder: str
    name_pattern: str
    file_format: str
    scanned_columns: str
    options: Mapping[str, str] = field(default_factory=dict)
    parse: Callable[[DataFrame], DataFrame] | None = None
    numbered: bool = False
    joins_parts: bool = False
    text: str | None = None

    def scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        source: str,
        paths: str | list[str],
    ) -> DataFrame:
        """Recursively read all matching files under ``paths``, as a batch or a stream."""
        reader = (
            reader.format(self.file_format)
            .schema(self.scanned_columns)
            .options(**self.options)
        )
        df = reader.options(
            recursiveFileLookup="true", pathGlobFilter=self.name_pattern
        ).load(paths)
        source_file = _relative_path(df.sparkSession, source)
        return df.withColumns(
            {
                "source_file": source_file,
                "_split_start": col("_metadata.file_block_start"),
            }
        )

    def names(self, spark: SparkSession, source: str) -> DataFrame:
        """List the ``source_file`` of every non-empty file without reading file contents."""
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup="true", pathGlobFilter=self.name_pattern
        )
        files_df = reader.load(
            files.join(files.escape_glob(source), self.folder)
        ).filter("length > 0")
        return files_df.select(_relative_path(spark, source).alias("source_file"))

    def finish(
        self, raw_df: DataFrame, on_malformed: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Parse a batch of raw records and add ``line_no`` if line numbering is enabled.

        Malformed records are dropped and passed to ``on_malformed`` with the columns ``source_file``, ``line_no``,
        ``record`` and ``reason``.
        """
        indexed_df = raw_df.withColumn("_place", monotonically_increasing_id())
        parsed_df = self.parse(indexed_df) if self.parse else indexed_df
        if self.text:
            parsed_df = parsed_df.withColumn(
                self.text, when(isnotnull("reason"), col(self.text))
            )
        if self.numbered:
            parsed_df = _add_line_numbers(parsed_df, self.joins_parts)
        if self.text and on_malformed:
            malformed_df = (
                parsed_df.filter(isnotnull("reason"))
                if self.numbered
                else _number_malformed_lines(parsed_df, self.text)
            )
            on_malformed(malformed_df.withColumnRenamed(self.text, "record"))
        return parsed_df.filter(isnull("reason")) if self.text else parsed_df
