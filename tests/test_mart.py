"""Tests for data mart loads across multiple runs."""

import json
from datetime import date

import pytest

from starloom.operators.checks import QualityError
from starloom.plans.mart.daily import mart_refresh
from starloom.plans.mart.listings import coin_listing_ingest
from starloom.plans.mart.load import MART_TABLES, crypto_mart_load
from starloom.plans.mart.prices import price_fact_load, price_history_preview
from starloom.plans.mart.stored import mart_query, mart_table_previews, read_mart_tables
from starloom.plans.mart.tweets import tweet_ingest
from starloom.sources.crypto import (
    COIN_LISTINGS,
    PRICE_BARS,
    SENTIMENT_LEXICON,
    TWEET_HITS,
)
from tests.rows import NOON, at, make_bar, append_feed_rows, make_search_hit
from tests.support import assert_matches_sql, collect_sorted_rows, get_reference_sql


def test_append_continues_surrogate_key_sequence(spark, source, target):
    append_feed_rows(
        source,
        PRICE_BARS,
        [
            make_bar(1, 0, 1.0),
            make_bar(1, 0, 1.0),
            make_bar(2, 1, 1.0, price_timestamp=None),
        ],
    )
    price_fact_load(spark, source, target)
    assert collect_sorted_rows(price_fact_load(spark, source, target), "crypto_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_preview_accepts_currency_pair_and_row_limit(spark, source):
    append_feed_rows(
        source,
        PRICE_BARS,
        [make_bar(1, 5, 1.0), make_bar(3, 0, 3.0), make_bar(2, 0, 2.0)],
    )
    assert [
        row.price_close
        for row in price_history_preview(spark, source, "btcusd", 2).collect()
    ] == [2.0, 3.0]


def test_stale_response_does_not_overwrite_newer_document(spark, tmp_path, target):
    responses = {
        2: [{"id": 1, "name": "New"}],
        1: [{"id": 1, "name": "Old"}, {"id": 2, "name": "Gone"}],
    }
    for response_id, coins in responses.items():
        append_feed_rows(
            tmp_path / str(response_id),
            COIN_LISTINGS,
            [{"response_id": response_id, "fetched_at": NOON, "coins": coins}],
        )
        fact_df = coin_listing_ingest(spark, str(tmp_path / str(response_id)), target)
    assert collect_sorted_rows(fact_df, "crypto_id", "name") == [
        (1, "New"),
        (2, "Gone"),
    ]


def test_tweet_ingest_upserts_latest_search_hit(spark, tmp_path, target):
    runs = {
        "first": [
            make_search_hit(1, "a", "so so"),
            make_search_hit(2, "b", "good"),
            make_search_hit(3, "too recent", run_date=date(2018, 11, 6)),
        ],
        "second": [make_search_hit(4, "a", "Good!", search_term="ETH")],
    }
    for name, hits in runs.items():
        append_feed_rows(tmp_path / name, TWEET_HITS, hits)
        append_feed_rows(
            tmp_path / name,
            SENTIMENT_LEXICON,
            [{"word": "good", "lang": "en", "is_positive": True}],
        )
        documents_df = tweet_ingest(spark, str(tmp_path / name), target)
    assert collect_sorted_rows(
        documents_df, "tweet_id", "search_term", "sentiment"
    ) == [
        ("a", "ETH", "POSITIVE"),
        ("b", "BTC", "POSITIVE"),
    ]
    assert spark.read.json(f"{target}/tweet_documents").count() == 2


def test_quality_gate_reports_empty_tables_and_leaves_them_queryable(
    spark, empty_source, target
):
    with pytest.raises(QualityError, match="empty: bitcoin_historical_price, "):
        crypto_mart_load(spark, empty_source, target, gate=True)
    assert collect_sorted_rows(
        mart_query(spark, target, "SELECT count(*) FROM user_sentiment")
    ) == [(0,)]


def test_rebuild_is_idempotent_and_empty_source_clears_mart(
    spark, odd_source, empty_source, target
):
    previews = collect_sorted_rows(
        mart_table_previews(spark, odd_source, target, rows=3)
    )
    assert [row[:2] for row in previews] == sorted(
        (table.name, n) for table in MART_TABLES for n in (1, 2, 3)
    )
    timestamp_rows = [
        json.loads(row_json)
        for name, _, row_json in previews
        if name == "crypto_price_timestamp"
    ]
    assert timestamp_rows[0]["price_timestamp"].startswith("1969-12-31T23:00")
    assert_matches_sql(
        crypto_mart_load(spark, odd_source, target),
        odd_source,
        get_reference_sql(crypto_mart_load),
    )
    assert set(
        collect_sorted_rows(
            crypto_mart_load(spark, empty_source, target), "row_count", "passed"
        )
    ) == {(0, False)}


def test_daily_refresh_updates_mart_and_rerun_loads_late_arriving_rows(
    spark, source, target
):
    def make_listing(day, *ranks):
        coins = [
            {"id": coin_id, "cmc_rank": rank} for coin_id, rank in enumerate(ranks)
        ]
        return {"response_id": day, "fetched_at": at(1440 * day), "coins": coins}

    monday = date(2018, 11, 5)
    tuesday = date(2018, 11, 6)
    append_feed_rows(
        source, SENTIMENT_LEXICON, [{"word": "good", "lang": "en", "is_positive": True}]
    )
    append_feed_rows(
        source,
        PRICE_BARS,
        [
            make_bar(1, 0, 1.0),
            make_bar(2, 1440, 2.0),
            make_bar(3, 0, 1.0, price_timestamp=None),
        ],
    )
    append_feed_rows(
        source,
        COIN_LISTINGS,
        [make_listing(0, 100, 101), make_listing(1, None, 100, 5)],
    )
    monday_hits = [
        make_search_hit(1, "a", run_date=monday),
        make_search_hit(2, "b", run_date=monday),
    ]
    tuesday_hits = [
        make_search_hit(3, "a", "good", run_date=tuesday),
        make_search_hit(4, "b", run_date=tuesday, author=None),
    ]
    append_feed_rows(source, TWEET_HITS, monday_hits + tuesday_hits)
    mart_refresh(spark, source, target)
    append_feed_rows(source, PRICE_BARS, [make_bar(4, 1441, 3.0)])
    assert collect_sorted_rows(mart_refresh(spark, source, target, gate=True)) == [
        (monday, 1, 2, 0, 1, 0, 2, 0, 2),
        (tuesday, 2, 1, 2, 2, 1, 0, 2, 1),
    ]
    mart = read_mart_tables(spark, target)
    assert collect_sorted_rows(
        mart["crypto_historical_info_fact_table"], "crypto_id"
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(mart["cryptocurrency_top_100"], "crypto_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(mart["user_sentiment"], "sentiment") == [("POSITIVE",)]
    assert spark.read.parquet(f"{target}/rejected_prices").count() == 1
