"""Stage the full quote history from the listing API's responses, one document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    to_json,
    when,
)

from starloom.settings import overridden
from starloom.sources.crypto import read_responses
from starloom.steps import run_concurrently
from starloom.storage.scratch import materialize, short_lived_scratch
from starloom.storage.tables import Table, Warehouse

QUOTE_HISTORY = Table(
    "staged_quotes",
    "response_id bigint, position int, outcome string, crypto_id bigint, cmc_rank int, name string, symbol string, "
    "date_added string, max_supply double, num_market_pairs bigint, curr_price double, curr_volume_24h double, "
    "total_supply double, circulating_supply double",
)
REJECTED_RESPONSES = Table(
    "rejected_responses",
    "source_file string, response_id bigint, position int, outcome string, record string",
)


def stage_responses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new entries from a directory of responses to the quote history, and return it with each entry's outcome.

    An entry's outcome is ``staged`` or ``no_id``. A ``malformed``, ``no_data`` or ``empty`` response produces one row
    at position 0. Records that fail validation or lack a response id are also stored in full in ``rejected_responses``.
    """
    warehouse = Warehouse(spark, target)
    with short_lived_scratch(spark):
        with overridden(spark, _small_file_settings(spark)):
            entries = materialize(_explode_responses(read_responses(spark, source)))
        run_concurrently(
            spark,
            lambda: warehouse.append_absent(
                QUOTE_HISTORY, entries.filter("response_id IS NOT NULL")
            ),
            lambda: warehouse.append_absent(
                REJECTED_RESPONSES, entries.filter("record IS NOT NULL")
            ),
        )
    return warehouse.read(QUOTE_HISTORY)


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that reduce task overhead when reading many small files.

    By default, Spark starts one task to list each directory and one to read every 32 files, however small they are.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }


def _explode_responses(responses: DataFrame) -> DataFrame:
    outcome = (
        when(isnotnull("reason"), "malformed")
        .when(isnull("listed"), "no_data")
        .when(col("listed") == 0, "empty")
        .when(isnull("coin.id"), "no_id")
        .otherwise("staged")
    )
    is_rejected = col("outcome").isin("malformed", "no_data", "no_id") | isnull(
        "response_id"
    )
    record = when(col("listed") > 0, coalesce(to_json("coin"), lit("null"))).otherwise(
        col("document")
    )
    return (
        responses.withColumn("listed", array_size("coins"))
        .select("*", posexplode_outer("coins").alias("place", "coin"))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "record": when(is_rejected, record),
                "coin": expr("if(outcome = 'staged', coin, NULL)"),
            }
        )
        .selectExpr(
            *(
                "source_file",
                "response_id",
                "coalesce(place + 1, 0) AS position",
                "outcome",
                "record",
                "coin.*",
            ),
            *(
                "coin.quote.usd.price AS curr_price",
                "coin.quote.usd.volume_24h AS curr_volume_24h",
            ),
        )
        .withColumnRenamed("id", "crypto_id")
    )
