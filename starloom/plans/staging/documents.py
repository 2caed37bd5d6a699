"""Stage raw JSON, quarantining invalid documents instead of failing the load."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from starloom.operators.checks import reconcile_row_counts
from starloom.operators.constraints import ValidationSplit, truncate_to_widths
from starloom.operators.sizing import repartition_if_small
from starloom.sources.json_fields import (
    Field,
    fields_to_ddl,
    extract_fields,
    with_json_paths,
)
from starloom.sources.music import (
    EVENT_FIELDS,
    LOG_JSON_LINES,
    SONG_FIELDS,
    SONG_JSON_DOCS,
    SONG_TEXT_WIDTHS,
)
from starloom.storage.scratch import cached
from starloom.storage.tables import Table, Warehouse

_TYPE_OVERRIDES = {"registration": "bigint", "ts": "epoch_millis", "user_id": "bigint"}

# Ordered JSON path mappings for the event staging table, which stores typed timestamps and numeric IDs.
EVENT_PATHS = tuple(
    replace(field, kind=_TYPE_OVERRIDES.get(field.column, field.kind))
    for field in EVENT_FIELDS
)


def stage_json(
    warehouse: Warehouse,
    table_name: str,
    documents: DataFrame,
    json_col: str,
    fields: Sequence[Field],
    widths: Mapping[str, int] | None = None,
) -> ValidationSplit:
    """Overwrite ``table_name`` and its ``_rejects`` quarantine table from a single parse, and return both as stored.

    All columns of ``documents`` other than ``json_col`` are lineage metadata and are written to both tables.
    """
    lineage_ddl = documents.drop(json_col).schema.toDDL()
    staging_table = Table(table_name, f"{lineage_ddl}, {fields_to_ddl(fields)}")
    rejects_table = Table(
        f"{table_name}_rejects",
        f"{lineage_ddl}, {json_col} string, reason string, bad_field string",
    )
    typed_df = truncate_to_widths(
        extract_fields(repartition_if_small(documents), json_col, fields), widths or {}
    )
    with cached(
        typed_df.withColumn(json_col, when(isnotnull("reason"), col(json_col)))
    ) as parsed_df:
        staged_df = warehouse.refresh(staging_table, parsed_df.filter("reason IS NULL"))
        split = ValidationSplit(
            staged_df,
            warehouse.refresh(rejects_table, parsed_df.filter("reason IS NOT NULL")),
        )
    reconcile_row_counts(documents, *split)
    return split


def _stage_log(
    spark: SparkSession,
    source: str,
    target: str | None,
    paths: Sequence[Field],
    paths_file: str | None,
) -> ValidationSplit:
    if paths_file:
        paths_df = spark.read.schema("jsonpaths array<string>").json(
            paths_file, multiLine=True, mode="FAILFAST"
        )
        paths = with_json_paths(paths, paths_df.first().jsonpaths or [])
    return stage_json(
        Warehouse(spark, target),
        "staged_log",
        LOG_JSON_LINES.read(spark, source),
        "line",
        paths,
    )


def stage_log_json(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    paths: Sequence[Field] = EVENT_PATHS,
    paths_file: str | None = None,
) -> DataFrame:
    """Parse raw log lines using an ordered list of JSON paths, then overwrite and return the typed event table.

    A ``paths_file`` such as ``{"jsonpaths": ["$['artist']", ...]}`` maps JSON paths to columns by position.
    """
    return _stage_log(spark, source, target, paths, paths_file).passing


def stage_log_rejects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    paths: Sequence[Field] = EVENT_PATHS,
    paths_file: str | None = None,
) -> DataFrame:
    """Stage the raw log and return the quarantined lines with their source location and rejection reason."""
    return _stage_log(spark, source, target, paths, paths_file).offending


def stage_song_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the typed catalog table from ``.json`` files, mapping keys by name and truncating oversized strings."""
    documents = SONG_JSON_DOCS.read(spark, source).filter(
        col("source_file").endswith(".json")
    )
    warehouse = Warehouse(spark, target)
    return stage_json(
        warehouse, "staged_catalog", documents, "body", SONG_FIELDS, SONG_TEXT_WIDTHS
    ).passing
