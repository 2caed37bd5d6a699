"""Stage a single landing area folder, overwriting any previously staged data."""

from pyspark.sql import DataFrame, SparkSession

from starloom.moments import TimeLike, fill_template
from starloom.sources.crypto import BAR_COLUMNS, read_price_csv
from starloom.sources.music import ARRIVAL_COLUMNS, LISTEN_LOG
from starloom.storage.tables import Table, Warehouse

MONTH_TEMPLATE = "log_data/{year}/{month}/"

STAGED_RUN = Table(
    "staged_run",
    f"{ARRIVAL_COLUMNS}, ts bigint, user_id string, session_id bigint, item_in_session int, page string, "
    "level string, artist string, song string",
)
STAGED_PRICES = Table("staged_prices", BAR_COLUMNS)


def stage_log_folder(
    spark: SparkSession,
    source: str,
    run_date: TimeLike,
    target: str | None = None,
    template: str = MONTH_TEMPLATE,
) -> DataFrame:
    """Stage the log files matching ``template`` for ``run_date``. Rows are selected by file path, not event time."""
    events = LISTEN_LOG.read_under(spark, source, fill_template(template, run_date))
    return Warehouse(spark, target).refresh(STAGED_RUN, events)


def stage_price_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage all price CSV files under ``source``, mapping columns by position and detecting each timestamp's format."""
    return Warehouse(spark, target).refresh(
        STAGED_PRICES, read_price_csv(spark, source)
    )
