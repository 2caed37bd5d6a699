"""Recovery drills: interrupt, rerun and reset the loads on real input, and report the resulting table state.

Run them against a non-production target before scheduling jobs on a new cluster or file system.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starloom.frames import create_dataframe, union_all
from starloom.moments import TimeLike
from starloom.operators.checks import row_counts
from starloom.plans.staging.folders import MONTH_TEMPLATE, stage_log_folder
from starloom.plans.star import upsert, warehouse
from starloom.plans.star.dimensions import artists_distinct_load
from starloom.plans.star.lake import Lake
from starloom.sources.music import UNNUMBERED_LISTEN_LOG
from starloom.steps import run_concurrently
from starloom.storage import files
from starloom.storage.tables import LoadMode, Table, Warehouse


class _InterruptedStar(upsert.UpsertStar):
    """An ``UpsertStar`` that simulates a crash by writing plays and file names without committing them."""

    def commit(self, additions: Mapping[Table, DataFrame]) -> None:
        self.ledger.write(
            {
                table: additions[table]
                for table in (upsert.PLAYS_WITH_LINEAGE, upsert.LOADED_LOG_FILES)
            }
        )


def star_upsert_resume(
    spark: SparkSession, source: str, target: str | None = None, *, stop_at: str
) -> DataFrame:
    """Interrupt the upsert load between write and commit, and count each table's rows before and after a restart.

    Log files that sort before ``stop_at`` are committed. For the rest, plays and file names are written uncommitted
    and must stay invisible to readers, or the restart would duplicate the plays or skip the files as already loaded.
    """
    initial_star = upsert.UpsertStar(spark, target)
    initial_star.load_catalog(source)
    initial_star.load_log(source, before=stop_at)
    _InterruptedStar(spark, initial_star.ledger.warehouse.root).load_log(source)
    snapshots = {table: initial_star.read(table) for table in upsert.STAR_TABLES}

    restarted_star = upsert.UpsertStar(spark, initial_star.ledger.warehouse.root)
    restarted_star.load_catalog(source)
    restarted_star.load_log(source)

    def compare_counts(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
        combined = before.withColumn("is_final", lit(False)).union(
            after.withColumn("is_final", lit(True))
        )
        paid_expr = (
            "count_if(is_final AND level = 'paid')"
            if "level" in after.columns
            else "CAST(NULL AS BIGINT)"
        )
        counts = [
            "count_if(NOT is_final) AS rows_at_stop",
            "count_if(is_final) AS rows_final",
            f"{paid_expr} AS paid_final",
        ]
        return combined.agg(lit(name).alias("table_name"), *map(expr, counts))

    return union_all(
        compare_counts(table.name, df, restarted_star.read(table))
        for table, df in snapshots.items()
    )


def songplays_late_catalog_repair(
    spark: SparkSession, source: str, target: str | None = None, *, known_before: str
) -> DataFrame:
    """Load all plays against a partial catalog, then repair unmatched plays using the late-arriving catalog files."""
    star = upsert.UpsertStar(spark, target)
    star.load_catalog(source, known_before)
    star.load_log(source)
    return upsert.songplays_repair(spark, source, star.ledger.warehouse.root)


def warehouse_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count each warehouse table's rows after rerunning table creation, after a reset, and after restaging."""
    star = warehouse.StarWarehouse(spark, target)

    def read_tables() -> dict[str, DataFrame]:
        return {table.name: star.catalog.read(table) for table in warehouse.TABLES}

    star.create()
    star.stage(source)
    star.create()
    counts_after_create = dict(row_counts(read_tables()).collect())
    star.reset()
    counts_after_reset = dict(row_counts(read_tables()).collect())
    star.stage(source)

    reloaded = read_tables()
    prior_counts = create_dataframe(
        spark,
        [
            (name, len(df.columns), counts_after_create[name], counts_after_reset[name])
            for name, df in reloaded.items()
        ],
        "table_name string, column_count int, rows_kept bigint, rows_after_reset bigint",
    )
    return prior_counts.join(row_counts(reloaded), "table_name").withColumnRenamed(
        "row_count", "rows_after_reload"
    )


def lake_month_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    month: TimeLike,
    arrived_before: str,
) -> DataFrame:
    """Load plays from the files before ``arrived_before``, reload one month from all files, and return daily counts."""
    lake = Lake(spark, target)
    log = UNNUMBERED_LISTEN_LOG.read(spark, source)
    lake.load_plays(log.filter(col("source_file") < arrived_before))
    lake.reload_month(log, month)
    return lake.daily_plays()


def stage_run_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_dates: Sequence[TimeLike],
    template: str = MONTH_TEMPLATE,
) -> DataFrame:
    """Stage the log directory for each run date in sequence. Only the last run's rows should remain."""
    root = Warehouse(spark, target).root
    *_, staged = (
        stage_log_folder(spark, source, run_date, root, template)
        for run_date in run_dates
    )
    return staged


def artists_reload_modes(
    spark: SparkSession, source: str, target: str | None = None, loads: int = 2
) -> DataFrame:
    """Load the artists several times in each mode, and return the rows of both tables, tagged by ``load_mode``."""
    root = Warehouse(spark, target).root

    def load_repeatedly(mode: LoadMode) -> DataFrame:
        *_, artists = (
            artists_distinct_load(spark, source, files.join(root, mode), mode)
            for _ in range(loads)
        )
        return artists.select(lit(mode.value).alias("load_mode"), "*")

    return union_all(
        run_concurrently(spark, *(partial(load_repeatedly, mode) for mode in LoadMode))
    )
