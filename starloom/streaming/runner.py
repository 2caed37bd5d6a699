"""Micro-batch runner for file-based feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starloom.sources.feed import Feed
from starloom.storage import files
from starloom.storage.scratch import short_lived_scratch
from starloom.storage.tables import Warehouse

LoadBatch = Callable[[Warehouse, DataFrame, int], None]


def run_file_stream(
    feed: Feed,
    source: str,
    columns: Sequence[str],
    warehouse: Warehouse,
    checkpoint_name: str,
    load_batch: LoadBatch,
    files_per_batch: int | None,
    interval: str | None,
) -> None:
    """Call ``load_batch`` with each micro-batch of new files and its ID. A restart may replay the last batch.

    The checkpoint is stored under the warehouse root so that it shares the tables' lifecycle.
    """
    reader = warehouse.spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df, transform_batch = feed.into(warehouse).stream(
        warehouse.spark, reader, source, columns
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            load_batch(warehouse, transform_batch(batch_df), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = files.join(warehouse.root, "_checkpoints", checkpoint_name)
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
