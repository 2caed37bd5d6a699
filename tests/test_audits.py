"""Test that audits report constraint violations in stored tables."""

import pytest

from starloom.frames import create_dataframe
from starloom.operators.checks import QualityError
from starloom.plans.mart import tweets
from starloom.plans.quality.stored import mart_audit, warehouse_audit
from starloom.plans.star.model import ARTISTS, SONGS
from starloom.plans.star.warehouse import SONGPLAY, StarWarehouse, star_warehouse_load
from starloom.sources.music import LISTEN_LOG, SONG_CATALOG
from starloom.storage.tables import Warehouse
from tests.rows import append_feed_rows, make_play, song
from tests.support import get_physical_plan, collect_sorted_rows


def collect_violations(report_df):
    return collect_sorted_rows(report_df.filter("violations > 0"))


def test_warehouse_audit_reports_constraint_violations(as_if_large, source, target):
    spark = as_if_large
    append_feed_rows(source, SONG_CATALOG, [song("A")])
    append_feed_rows(source, LISTEN_LOG, [make_play(1), make_play(2, 1)])
    star_warehouse_load(spark, source, target)
    assert warehouse_audit(spark, target, gate=True).count() == 15
    catalog = StarWarehouse(spark, target).catalog
    assert "Exchange" not in get_physical_plan(
        catalog.read(SONGS).join(catalog.read(ARTISTS), "artist_id")
    )

    invalid_row = (0, None, 99, "free", "S9", None, 1, None, None)
    Warehouse(spark, target).append(
        SONGPLAY, create_dataframe(spark, [invalid_row, invalid_row], SONGPLAY.columns)
    )
    assert collect_violations(warehouse_audit(spark, target)) == [
        ("songplay", "song_id", "reference", 4, 2),
        ("songplay", "songplay_id", "unique", 4, 2),
        ("songplay", "start_time", "not_null", 4, 2),
        ("songplay", "user_id", "reference", 4, 2),
    ]
    with pytest.raises(
        QualityError, match="songplay.start_time breaks the rule not_null in 2 rows"
    ):
        warehouse_audit(spark, target, gate=True)


def test_mart_audit_checks_tweet_fact_and_logs_missing_tables(spark, target, caplog):
    null_padding = (None,) * (len(tweets.TWEET_FACT.schema) - 2)
    rows = [
        ("a", "1", *null_padding),
        ("a", "1", *null_padding),
        ("b", None, *null_padding),
    ]
    Warehouse(spark, target).append(
        tweets.TWEET_FACT, create_dataframe(spark, rows, tweets.TWEET_FACT.columns)
    )
    assert collect_violations(mart_audit(spark, target)) == [
        (tweets.TWEET_FACT.name, "tweet_id", "unique", 3, 1),
        (tweets.TWEET_FACT.name, "tweet_user_id", "reference", 3, 2),
    ]
    assert "user_sentiment" in caplog.text and tweets.TWEET_FACT.name not in caplog.text
