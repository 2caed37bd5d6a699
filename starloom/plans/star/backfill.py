"""Backfill any number of hourly runs of the scheduled fact load. Each run overwrites only its own rows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
)

from starloom.functions.numbers import floor_to
from starloom.functions.times import DAY_MS, HOUR_MS, from_epoch_millis
from starloom.moments import TimeLike, to_millis
from starloom.operators.timeline import Timeline
from starloom.plans.plays import is_play, numeric_user_id
from starloom.plans.star.matching import PLAY_KEY
from starloom.plans.star.model import PLAY_DETAILS
from starloom.plans.star.scheduled import FACT_COLUMNS, fact_rows
from starloom.sources.music import SONG_CATALOG, UNNUMBERED_LISTEN_LOG
from starloom.storage import files
from starloom.storage.merging import MergeTable
from starloom.storage.scratch import materialize, short_lived_scratch
from starloom.storage.tables import Table, Warehouse

# A run is keyed by the start of its hour, and a partition by the start and end of its period, in epoch milliseconds.
SONGPLAYS = Table(
    "songplays",
    f"{FACT_COLUMNS}, run bigint, period bigint, until bigint",
    ("period", "until"),
)
FINISHED_RUNS = Table(
    "finished_runs",
    "run bigint, staged_rows bigint, rejected_rows bigint, period bigint",
    ("period",),
)

_RUN_LOG_PERIOD_MS = 100 * DAY_MS


@dataclass(frozen=True)
class HourRange:
    """A half-open interval ``[start, end)``. Bounds are hour-aligned epoch milliseconds, or None if unbounded."""

    start: int | None
    end: int | None

    @classmethod
    def spanning(cls, first: TimeLike | None, last: TimeLike | None) -> Self:
        """Build the range from the hour containing ``first`` through the hour containing ``last``, inclusive."""
        start = to_millis(first) // HOUR_MS * HOUR_MS if first else None
        end = (to_millis(last) // HOUR_MS + 1) * HOUR_MS if last else None
        return cls(start, end)

    def hold(self, ts_column: str) -> Column:
        """Return a predicate for timestamps in this range. Simple comparisons allow Parquet predicate pushdown."""
        in_range = isnotnull(ts_column)
        if self.start is not None:
            in_range &= col(ts_column) >= self.start
        if self.end is not None:
            in_range &= col(ts_column) < self.end
        return in_range

    def overlap(self, start: int, end: int) -> bool:
        """Return whether ``[start, end)`` overlaps this range."""
        return (self.start is None or self.start < end) and (
            self.end is None or start < self.end
        )

    def period_around(self, ts_column: str, period_ms: int) -> dict[str, Column]:
        """Return the ``period`` and ``until`` bounds of a timestamp's tumbling window, clipped to this range."""
        start = floor_to(ts_column, period_ms)
        return {
            "period": greatest(start, lit(self.start)),
            "until": least(start + period_ms, lit(self.end)),
        }


class HourlyLoads:
    """Manages the fact table of the hourly runs and the log of finished runs.

    Events are assigned to runs by event time, however late they arrive. A run executed alone gets its own partition.
    Runs backfilled together share one partition per ``folder_hours``, which must never decrease for a given target.
    """

    def __init__(
        self, spark: SparkSession, target: str | None = None, folder_hours: int = 24
    ):
        self.warehouse = Warehouse(spark, target)
        self.songplays = MergeTable(self.warehouse, SONGPLAYS)
        self.finished = MergeTable(self.warehouse, FINISHED_RUNS)
        self.period_ms = folder_hours * HOUR_MS

    def run(self, log: DataFrame, catalog: DataFrame, hours: HourRange) -> None:
        """Execute the runs in ``hours`` with a single scan of the log. Partitions of other hours are untouched."""
        run_start = floor_to("ts", HOUR_MS)
        replace_condition = hours.hold("run")
        is_rejected = is_play() & (isnull("session_id") | isnull(numeric_user_id()))
        with short_lived_scratch(self.warehouse.spark):
            events = materialize(
                log.filter(hours.hold("ts")).select("page", *PLAY_DETAILS, *PLAY_KEY)
            )
            counts = events.groupBy(run_start.alias("run")).agg(
                count("*").alias("staged_rows"),
                count_if(is_rejected).alias("rejected_rows"),
            )
            run_columns = {
                "run": run_start,
                **hours.period_around("ts", self.period_ms),
            }
            partitions = self.songplays.folders_of(
                events.withColumns(run_columns)
            ).union(self._stored_folders(hours))
            self.songplays.replace_where(
                replace_condition,
                fact_rows(events, catalog).withColumns(run_columns),
                partitions,
            )
            self.finished.replace_where(
                replace_condition,
                counts.withColumn("period", floor_to("run", _RUN_LOG_PERIOD_MS)),
            )

    def latest_run(self) -> HourRange | None:
        """Return the hour of the latest finished run, or None if no run has finished."""
        (start,) = self.finished.read().agg(F.max("run")).first()
        return None if start is None else HourRange(start, start + HOUR_MS)

    def report(self) -> DataFrame:
        """Return the staged, rejected, fact and cumulative fact row counts for each finished run."""
        fact_counts = (
            self.songplays.read().groupBy("run").agg(count("*").alias("fact_rows"))
        )
        runs = materialize(
            self.finished.read().join(fact_counts, "run", "left").fillna(0, "fact_rows")
        )
        timeline = Timeline.by_period(runs, [], ["run"], col("period"))
        totals = timeline.with_running_sum("fact_rows_so_far", "fact_rows").frame()
        return totals.select(
            from_epoch_millis("run").alias("run_hour"),
            "staged_rows",
            "rejected_rows",
            "fact_rows",
            "fact_rows_so_far",
        )

    def _stored_folders(self, hours: HourRange) -> list[str]:
        """List the existing fact partitions that overlap ``hours``, based on their directory names."""
        self.songplays.recover()
        spark = self.warehouse.spark
        table_path = self.warehouse.path(SONGPLAYS)
        period_starts = [
            int(name.removeprefix("period="))
            for name in files.names(spark, table_path, "period=*")
        ]
        return [
            f"period={start}/{name}"
            for start in period_starts
            if hours.overlap(start, start + self.period_ms)
            for name in files.names(
                spark, files.join(table_path, f"period={start}"), "until=*"
            )
            if hours.overlap(start, int(name.removeprefix("until=")))
        ]


def star_hourly_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_hour: TimeLike | None = None,
    last_hour: TimeLike | None = None,
    repeat_latest: bool = True,
    folder_hours: int = 24,
) -> DataFrame:
    """Backfill the hourly runs in a range (the full history by default) and report on every finished run.

    With ``repeat_latest``, the latest hour is then rerun, since its events may still have been arriving during the load.
    """
    loads = HourlyLoads(spark, target, folder_hours)
    log, catalog = (
        feed.into(loads.warehouse).read(spark, source)
        for feed in (UNNUMBERED_LISTEN_LOG, SONG_CATALOG)
    )
    loads.run(log, catalog, HourRange.spanning(first_hour, last_hour))
    if repeat_latest and (latest_hour := loads.latest_run()):
        loads.run(log, catalog, latest_hour)
    return loads.report()
