"""Reporting of model evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from starloom.storage.tables import Table, Warehouse

logger = logging.getLogger(__name__)


def publish_report(warehouse: Warehouse, table: Table, metrics: DataFrame) -> None:
    """Overwrite ``table`` with a small DataFrame of metrics and log each row."""
    for row in warehouse.refresh(table, metrics).collect():
        logger.info("%s: %s", table.name, row.asDict())
