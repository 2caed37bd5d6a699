"""Parse the daily exports and consolidate their plays into one fully quoted CSV dataset."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from starloom.functions import optimization_barrier
from starloom.functions.text import csv_fields, csv_unquote, is_csv_record
from starloom.operators.sizing import repartition_if_small
from starloom.sources.music import ARRIVAL_ORDER, EVENT_CSV_LINES, EXPORT_FIELDS
from starloom.storage.scratch import cached
from starloom.storage.tables import QUOTED_CSV, Table, Warehouse

logger = logging.getLogger(__name__)

CONSOLIDATED = Table(
    "event_plays",
    "artist string, first_name string, gender string, item_in_session string, last_name string, length string, "
    "level string, location string, session_id string, song string, user_id string",
    file_format=QUOTED_CSV,
)
MALFORMED = Table("malformed_records", EVENT_CSV_LINES.columns)


@contextmanager
def exported_plays(warehouse: Warehouse, source: str) -> Iterator[DataFrame]:
    """Quarantine malformed lines and yield the records with a non-empty artist, with their fields as strings.

    The parsed data is cached for the duration of the ``with`` block, so each line is parsed only once.
    """
    lines = EVENT_CSV_LINES.read(warehouse.spark, source).filter("line_no <> 1")
    records = repartition_if_small(lines).withColumn(
        "fields", optimization_barrier(csv_fields("line"))
    )
    malformed_line = when(
        ~is_csv_record("line", "fields", len(EXPORT_FIELDS)), col("line")
    ).alias("line")
    values = (
        csv_unquote(get("fields", EXPORT_FIELDS.index(name))).alias(name)
        for name in CONSOLIDATED.schema.names
    )
    with cached(records.select(*ARRIVAL_ORDER, malformed_line, *values)) as parsed:
        warehouse.append_absent(MALFORMED, parsed.filter("line IS NOT NULL"))
        yield parsed.filter("line IS NULL AND artist <> ''").drop("line")


def event_csv_consolidate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the plays from all daily exports as CSV with eleven quoted columns, then read back and return them."""
    warehouse = Warehouse(spark, target)
    with exported_plays(warehouse, source) as plays:
        warehouse.overwrite(CONSOLIDATED, plays)
    # No nulls were written, but the CSV reader can't distinguish empty fields from missing ones.
    written = warehouse.read(CONSOLIDATED).fillna("")
    logger.info("Wrote %d plays to %s", written.count(), warehouse.path(CONSOLIDATED))
    return written
