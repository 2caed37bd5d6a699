"""Example calls to jobs that take a date, ID or file name, using values for winter 2018-2019.

Each function is named after the job it wraps and needs only a Spark session and a source directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.exports import lookups
from starloom.plans.mart import prices
from starloom.plans.models import price_range, propensity, recommendations
from starloom.plans.quality import declared
from starloom.plans.social import search
from starloom.plans.star import dimensions, drills, upsert, warehouse

TITLE = "Lanterns Over Velmora Bay"
NEW_YEAR = "2019-01-01"
MID_JANUARY = "2019-01-15"
LOGS_OF_NEW_YEAR = "log_data/2019"
LATE_CATALOG_FILES = "song_data/E"


def users_upsert_latest_level(spark: SparkSession, source: str) -> DataFrame:
    """Load users from the 2018 logs, then upsert users from the 2019 logs."""
    return dimensions.users_upsert_latest_level(
        spark, source, batch_starts=[LOGS_OF_NEW_YEAR]
    )


def artists_insert_first_wins(spark: SparkSession, source: str) -> DataFrame:
    """Load artists from the initial catalogue files, then insert new artists from the late-arriving files."""
    return dimensions.artists_insert_first_wins(
        spark, source, batch_starts=[LATE_CATALOG_FILES]
    )


def star_upsert_resume(spark: SparkSession, source: str) -> DataFrame:
    """Interrupt the star schema upsert at the start of the 2019 logs, then resume it."""
    return drills.star_upsert_resume(spark, source, stop_at=LOGS_OF_NEW_YEAR)


def songplays_late_catalog_repair(spark: SparkSession, source: str) -> DataFrame:
    """Load all song plays without the late-arriving catalogue files, then repair the unmatched plays."""
    return drills.songplays_late_catalog_repair(
        spark, source, known_before=LATE_CATALOG_FILES
    )


def stage_run_month(spark: SparkSession, source: str) -> DataFrame:
    """Stage November and December, then rerun December."""
    return drills.stage_run_month(
        spark, source, run_dates=["2018-11-15", "2018-12-15", "2018-12-15"]
    )


def lake_month_reload(spark: SparkSession, source: str) -> DataFrame:
    """Reload December in a data lake that was initially loaded on December 3."""
    return drills.lake_month_reload(
        spark, source, month="2018-12-01", arrived_before="log_data/2018/12/2018-12-03"
    )


def song_id_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the IDs for the example song title."""
    return upsert.song_id_lookup(spark, source, title=TITLE)


def warehouse_session_plays(spark: SparkSession, source: str) -> DataFrame:
    """List the song plays in session 987."""
    return warehouse.warehouse_session_plays(spark, source, session_id=987)


def warehouse_user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """List the profiles of user 53."""
    return warehouse.warehouse_user_profiles(spark, source, user_id=53)


def lookup_session_item(spark: SparkSession, source: str) -> DataFrame:
    """Look up the song at position 4 of session 338."""
    return lookups.lookup_session_item(spark, source, session_id=338, item_in_session=4)


def lookup_user_session(spark: SparkSession, source: str) -> DataFrame:
    """List the songs that user 10 played in session 182."""
    return lookups.lookup_user_session(spark, source, user_id=10, session_id=182)


def lookup_song_listeners(spark: SparkSession, source: str) -> DataFrame:
    """List the users who played the example song."""
    return lookups.lookup_song_listeners(spark, source, title=TITLE)


def bitcoin_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Read the Bitcoin price bars after the start of 2019."""
    return prices.bitcoin_price_history(spark, source, after=NEW_YEAR)


def dq_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign key violations after reloading users from January's logs."""
    return declared.dq_foreign_keys(
        spark, source, users_loaded_from="log_data/2019/01/"
    )


def tweet_term_cap(spark: SparkSession, source: str) -> DataFrame:
    """Cap the number of tweets per search term for the February 1 run."""
    return search.tweet_term_cap(spark, source, run_day="2019-02-01")


def price_range_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast price ranges for the second half of January."""
    return price_range.price_range_forecast(spark, source, cutoff=MID_JANUARY)


def upgrade_propensity(spark: SparkSession, source: str) -> DataFrame:
    """Predict January's new subscribers."""
    return propensity.upgrade_propensity(spark, source, month=NEW_YEAR)


def artist_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend artists for the second half of January."""
    return recommendations.artist_recommendations(spark, source, cutoff=MID_JANUARY)
