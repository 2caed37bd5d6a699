"""Incremental daily refresh of the mart. The cost of each run scales with that day's rows."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    expr,
    isnotnull,
    lag,
    lit,
)

from starloom.frames import union_all
from starloom.functions.numbers import sum_or_zero
from starloom.functions.times import parse_instant
from starloom.moments import TimeLike, to_datetime
from starloom.operators.constraints import split_required
from starloom.operators.numbering import with_dense_ids
from starloom.operators.survivors import last_per_key
from starloom.plans.mart import listings, prices, tweets
from starloom.plans.mart.load import (
    MART_TABLES,
    REJECTED_TWEETS,
    MartInputs,
    check_not_empty,
    build_tweet_tables,
)
from starloom.plans.models.reports import publish_report
from starloom.plans.social.sentiment import with_sentiment
from starloom.sources.crypto import PRICE_BARS
from starloom.steps import run_concurrently
from starloom.storage.ledger import LOAD_NO, Ledger
from starloom.storage.scratch import materialize, short_lived_scratch
from starloom.storage.tables import Table, Warehouse

_CHANGE_COUNT_COLUMNS = (
    "bars_added",
    "coins_added",
    "coins_replaced",
    "top_entered",
    "top_left",
    "tweets_added",
    "tweets_replaced",
)
RUNS = Table(
    "finished_runs",
    ", ".join(f"{name} bigint" for name in (*_CHANGE_COUNT_COLUMNS, "tweet_fact_rows")),
)
TABLE_CHECKS = Table("table_checks", "table_name string, passed boolean")
REJECTED_BARS = Table(
    "rejected_prices", f"{PRICE_BARS.columns}, missing_columns string"
)
COIN_VERSIONS = Table("coin_versions", listings.LATEST_INFO_FACT.columns)
TWEET_VERSIONS = Table("tweet_versions", tweets.TWEET_FACT.columns)


def _with_run_day_schema(table: Table) -> Table:
    return Table(table.name, f"run_day date, {table.columns}")


class DailyMart:
    """An append-only mart in which each run commits all its tables atomically.

    Bars are appended as is. Coins and tweets are stored as one version per day and resolved to the latest on read.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.ledger = Ledger(warehouse)
        self._recall_runs()

    def read(self, table: Table) -> DataFrame:
        """Read a table with its ``run_day`` column, keeping only the latest load of any day that was rerun."""
        df = self.ledger.read_numbered(_with_run_day_schema(table))
        latest_loads = {run.run_day: run[LOAD_NO] for run in self._runs}
        superseded = [
            f"{run.run_day} {run[LOAD_NO]}"
            for run in self._runs
            if run[LOAD_NO] < latest_loads[run.run_day]
        ]
        return (
            df.filter(~concat_ws(" ", "run_day", LOAD_NO).isin(superseded))
            if superseded
            else df
        ).drop(LOAD_NO)

    def tables(self) -> dict[str, DataFrame]:
        """Return the three fact and five dimension tables as of the latest run."""
        coins = last_per_key(self.read(COIN_VERSIONS), ["crypto_id"], ["run_day"])
        derived = build_tweet_tables(
            last_per_key(self.read(TWEET_VERSIONS), ["tweet_id"], ["run_day"])
        )
        derived |= {
            listings.LATEST_INFO_FACT: coins,
            listings.TOP_COINS: listings.filter_top_ranked(coins),
        }
        return {
            table.name: table.by_name(
                derived[table] if table in derived else self.read(table)
            )
            for table in MART_TABLES
        }

    def first_rows(self) -> dict[str, DataFrame]:
        """Return one row for each table, or no rows if the table is empty.

        Tweet tables use a placeholder row based on the run log, which avoids deduplicating the tweet versions.
        """
        has_tweets = bool(self._runs and self._runs[-1].tweet_fact_rows)
        tweet_table_names = (
            table.name
            for table in (tweets.TWEET_FACT, tweets.TWEET_USERS, tweets.USER_SENTIMENT)
        )
        first_rows = {name: df.limit(1) for name, df in self.tables().items()}
        return first_rows | dict.fromkeys(
            tweet_table_names, self.spark.range(int(has_tweets), numPartitions=1)
        )

    def run(
        self,
        inputs: MartInputs,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Load a date range in one batch. The latest completed day can be rerun; earlier days are immutable."""
        first_day = max(
            filter(None, [first_day, *(run.run_day for run in self._runs)]),
            default=None,
        )

        def filter_to_run_days(df: DataFrame, time_column: str) -> DataFrame:
            filtered = df.filter(isnotnull(time_column)).withColumn(
                "run_day", col(time_column).cast("date")
            )
            filtered = (
                filtered.filter(col("run_day") >= first_day) if first_day else filtered
            )
            return filtered.filter(col("run_day") <= last_day) if last_day else filtered

        entries = filter_to_run_days(
            listings.flatten_listings(inputs.listings), "fetched_at"
        )
        hits = tweets.flatten_hits(
            filter_to_run_days(inputs.hits, "run_date"), "run_day"
        )
        with short_lived_scratch(self.spark):
            batches = (
                filter_to_run_days(inputs.listings, "fetched_at")
                .select("run_day")
                .distinct(),
                filter_to_run_days(inputs.bars, "price_timestamp"),
                last_per_key(entries, ["crypto_id", "run_day"], listings.LISTING_ORDER),
                with_sentiment(
                    last_per_key(hits, ["tweet_id", "run_day"], ["hit_id"]),
                    inputs.lexicon,
                ),
            )
            staged = run_concurrently(
                self.spark, *(partial(materialize, df) for df in batches)
            )
            if (
                start_day := union_all(df.select("run_day") for df in staged)
                .agg(F.min("run_day"))
                .first()[0]
            ):
                additions = self._additions(start_day, *staged)
                self.ledger.commit(
                    self.ledger.write(
                        {
                            _with_run_day_schema(table): df
                            for table, df in additions.items()
                        }
                    )
                )
                self._recall_runs()

    def _recall_runs(self) -> None:
        """Collect the run log to the driver. It stays small, with one row per daily run or rerun."""
        self._runs = sorted(
            self.ledger.read_numbered(_with_run_day_schema(RUNS)).collect(),
            key=lambda r: (r.run_day, r[LOAD_NO]),
        )

    def _additions(
        self,
        start_day: date,
        listing_days: DataFrame,
        bars: DataFrame,
        new_coins: DataFrame,
        new_tweets: DataFrame,
    ) -> dict[Table, DataFrame]:
        """Build the rows to append to each table for the runs from ``start_day`` onwards.

        A day gets a run log entry even if all its listing requests failed.
        """

        def read_history(table: Table) -> DataFrame:
            return self.read(table).filter(col("run_day") < start_day)

        is_top = col("cmc_rank") <= listings.TOP_RANK
        has_author = isnotnull("tweet_user_id")
        counts = [
            listing_days,
            bars.groupBy("run_day").agg(count("*").alias("bars_added")),
            _count_daily_changes(
                new_coins,
                read_history(COIN_VERSIONS),
                "crypto_id",
                is_top,
                "coins",
                "top",
            ),
            _count_daily_changes(
                new_tweets,
                read_history(TWEET_VERSIONS),
                "tweet_id",
                has_author,
                "tweets",
                "fact",
            ),
        ]
        totals = (
            sum_or_zero(name).alias(name)
            for name in (*_CHANGE_COUNT_COLUMNS, "fact_entered", "fact_left")
        )
        prior_runs = {run.run_day: run for run in self._runs if run.run_day < start_day}
        prior_fact_count = (
            prior_runs[max(prior_runs)].tweet_fact_rows if prior_runs else 0
        )
        running_delta = F.sum(col("fact_entered") - col("fact_left")).over(
            Window.orderBy("run_day")
        )
        return {
            prices.PRICE_FACT: with_dense_ids(
                bars, "crypto_id", sum(run.bars_added for run in prior_runs.values())
            ),
            **{
                table: _with_run_day(df)
                for table, df in prices.build_price_dimensions(bars).items()
            },
            COIN_VERSIONS: new_coins.withColumn(
                "date_added", parse_instant("date_added")
            ),
            TWEET_VERSIONS: new_tweets,
            REJECTED_TWEETS: build_tweet_tables(new_tweets)[REJECTED_TWEETS],
            RUNS: union_all(counts)
            .groupBy("run_day")
            .agg(*totals)
            .withColumn("tweet_fact_rows", running_delta + prior_fact_count),
        }


def _with_run_day(bars: DataFrame) -> DataFrame:
    return bars.withColumn("run_day", col("price_timestamp").cast("date"))


def _count_daily_changes(
    incoming: DataFrame,
    existing: DataFrame,
    key: str,
    condition: Column,
    entity: str,
    group: str,
) -> DataFrame:
    """Count the keys added and replaced each day, and those that started or stopped matching ``condition``.

    ``entity`` prefixes the added/replaced columns and ``group`` prefixes the entered/left columns.
    """
    columns = (key, "run_day", condition.eqNullSafe(True).alias("is_in"))
    history = existing.select(*columns).join(incoming.select(key), key, "left_semi")
    was_in_group = lag("is_in").over(Window.partitionBy(key).orderBy("run_day"))
    with_previous = union_all(
        [history, incoming.select(*columns, lit(True).alias("is_new"))]
    ).withColumn("was_in", was_in_group)
    predicates = {
        f"{entity}_added": "was_in IS NULL",
        f"{entity}_replaced": "was_in IS NOT NULL",
        f"{group}_entered": "is_in AND was_in IS NOT TRUE",
        f"{group}_left": "was_in AND NOT is_in",
    }
    by_day = with_previous.filter("is_new").groupBy("run_day")
    return by_day.agg(
        *(
            count_if(expr(predicate)).alias(name)
            for name, predicate in predicates.items()
        )
    )


def mart_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: TimeLike | None = None,
    last_day: TimeLike | None = None,
    gate: bool = False,
) -> DataFrame:
    """Incrementally refresh the mart for a date range (all pending days by default) and return the run log.

    Each run loads its day's bars, listings and search hits. Bars without a timestamp go to ``rejected_prices``.
    Empty tables are reported in ``table_checks``, or raise ``QualityError`` if ``gate`` is set.
    """
    warehouse = Warehouse(spark, target)
    mart = DailyMart(warehouse)
    inputs = MartInputs.read(warehouse, source)
    rejected_bars = split_required(inputs.bars, "price_timestamp").offending
    run_concurrently(
        spark,
        partial(
            mart.run,
            inputs,
            *(day and to_datetime(day).date() for day in (first_day, last_day)),
        ),
        partial(warehouse.append_absent, REJECTED_BARS, rejected_bars),
    )
    publish_report(warehouse, TABLE_CHECKS, check_not_empty(mart.first_rows(), gate))
    return mart.read(RUNS)


def mart_daily_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill all days but the last, run the last day twice, and return the run log."""
    warehouse = Warehouse(spark, target)
    mart = DailyMart(warehouse)
    inputs = MartInputs.read(warehouse, source)
    dated_inputs = zip(
        inputs, ("price_timestamp", "fetched_at", "run_date"), strict=False
    )
    days = union_all(
        df.select(col(time_column).cast("date").alias("day"))
        for df, time_column in dated_inputs
    )
    last_day, previous_day = days.agg(F.max("day"), date_sub(F.max("day"), 1)).first()
    mart.run(inputs, last_day=previous_day)
    mart.run(inputs, first_day=last_day)
    return mart_refresh(spark, source, warehouse.root, last_day)
