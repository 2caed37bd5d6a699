"""Reconcile the warehouse and lake fact tables before migrating from one to the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starloom.frames import create_dataframe
from starloom.functions.numbers import floor_div
from starloom.functions.times import epoch_micros
from starloom.operators.checks import QualityError
from starloom.plans.models.reports import publish_report
from starloom.plans.plays import is_play
from starloom.plans.star.lake import SONGPLAYS, Lake
from starloom.plans.star.warehouse import SONGPLAY, StarWarehouse
from starloom.sources.music import LISTEN_LOG
from starloom.steps import run_concurrently
from starloom.storage.tables import Table, Warehouse

_PLAY_KEY_COLUMNS = ("session_id", "song_id", "artist_id")
DIFFERENCES = Table(
    "fact_differences",
    "start_second bigint, session_id bigint, song_id string, artist_id string, warehouse_rows bigint, "
    "lake_rows bigint, difference string",
)
REPORT = Table("fact_sizes", "warehouse_rows bigint, lake_rows bigint")


def warehouse_lake_reconcile(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    warehouse: str | None = None,
    lake: str | None = None,
) -> DataFrame:
    """Store the play keys whose row counts differ between the fact tables at the ``warehouse`` and ``lake`` paths.

    If ``source`` is given, both tables are rebuilt first. The differences must sum to the total row count difference.
    """
    if not source and not (warehouse and lake):
        raise ValueError("Give a source, or both the warehouse and the lake to compare")
    star_warehouse = StarWarehouse(spark, warehouse)
    data_lake = Lake(spark, lake)
    if source:
        _rebuild_facts(star_warehouse, data_lake, source)
    facts = star_warehouse.tables.read(SONGPLAY), data_lake.tables.read(SONGPLAYS)
    output_tables = Warehouse(spark, target)
    differences = output_tables.refresh(DIFFERENCES, _diff_facts(*facts))

    net_diff_df = differences.agg(F.sum(col("warehouse_rows") - col("lake_rows")))
    warehouse_count, lake_count, (net_diff,) = run_concurrently(
        spark, facts[0].count, facts[1].count, net_diff_df.first
    )
    publish_report(
        output_tables,
        REPORT,
        create_dataframe(spark, [(warehouse_count, lake_count)], REPORT.columns),
    )
    if (net_diff or 0) != warehouse_count - lake_count:
        raise QualityError(
            f"The differences explain {net_diff} rows of a gap of {warehouse_count - lake_count}"
        )
    return differences


def _rebuild_facts(warehouse: StarWarehouse, lake: Lake, source: str) -> None:
    def load_warehouse() -> None:
        warehouse.fill_songplay(
            warehouse.read_log(source), warehouse.read_catalog(source)
        )

    def load_lake() -> None:
        lake.load_catalog(source)
        lake.load_songplays(
            LISTEN_LOG.into(lake.tables).read(lake.spark, source).filter(is_play())
        )

    run_concurrently(lake.spark, load_warehouse, load_lake)


def _diff_facts(warehouse_facts: DataFrame, lake_facts: DataFrame) -> DataFrame:
    start_second = floor_div(epoch_micros("start_time"), 1_000_000).alias(
        "start_second"
    )
    combined = warehouse_facts.select(
        start_second, *_PLAY_KEY_COLUMNS, lit(False).alias("is_lake")
    ).union(lake_facts.select("start_time", *_PLAY_KEY_COLUMNS, lit(True)))
    diff_type = "CASE 0 WHEN lake_rows THEN 'only_warehouse' WHEN warehouse_rows THEN 'only_lake' ELSE 'count_differs' END"
    return (
        combined.groupBy("start_second", *_PLAY_KEY_COLUMNS)
        .agg(
            expr("count_if(NOT is_lake) AS warehouse_rows"),
            expr("count_if(is_lake) AS lake_rows"),
        )
        .filter("warehouse_rows <> lake_rows")
        .withColumn("difference", expr(diff_type))
    )
