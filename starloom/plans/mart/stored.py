"""Queries against a persisted mart, whether fully rebuilt or loaded incrementally each day."""

from pyspark.sql import DataFrame, SparkSession

from starloom.frames import run_sql
from starloom.operators.ranking import preview_tables
from starloom.plans.mart.daily import RUNS, DailyMart
from starloom.plans.mart.load import MART_TABLES, STAGING_TABLES, rebuild_mart
from starloom.storage.tables import Warehouse


def read_mart_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the eight mart tables, keyed by name. Missing tables are returned as empty DataFrames."""
    warehouse = Warehouse(spark, target)
    if warehouse.has_data(RUNS):
        return DailyMart(warehouse).tables()
    return {table.name: warehouse.read_or_empty(table) for table in MART_TABLES}


def mart_table_previews(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    rows: int = 10,
) -> DataFrame:
    """Preview the first rows of each mart table to spot-check a load.

    If ``source`` is given, the mart is rebuilt first.
    """
    return preview_tables(
        (
            rebuild_mart(spark, source, target)
            if source
            else read_mart_tables(spark, target)
        ),
        rows,
    )


def mart_query(spark: SparkSession, target: str, query: str) -> DataFrame:
    """Run an ad hoc SQL query against the staging and mart tables in ``target``."""
    staging = {
        table.name: Warehouse(spark, target).read_or_empty(table)
        for table in STAGING_TABLES
    }
    return run_sql(spark, staging | read_mart_tables(spark, target), query)
