"""Test how reports handle ties, nulls and boundary values against hand-computed expected rows."""

import json
from datetime import date
from math import inf, nan

from starloom.jobs import JOBS
from starloom.sources.crypto import COIN_LISTINGS, PRICE_BARS, TWEET_HITS
from starloom.sources.music import LISTEN_LOG, SONG_JSON_DOCS
from tests.rows import NOON, at, make_bar, append_feed_rows, make_search_hit, make_play
from tests.support import assert_same_rows, collect_sorted_rows

MONDAY, DAY = date(2018, 11, 5), 24 * 60


def check(spark, source, job_name, expected, *columns):
    assert_same_rows(
        collect_sorted_rows(JOBS[job_name](spark, source), *columns), expected
    )


def test_upgrade_funnel(spark, source):
    steps_by_user = {
        "at once": [(0, "NextSong"), (0, "Upgrade"), (0, "Submit Upgrade")],
        "in three hours": [
            (0, "NextSong"),
            (30, "Submit Upgrade"),
            (60, "Upgrade"),
            (180, "Submit Upgrade"),
        ],
        "page before the play": [
            (-1, "Upgrade"),
            (0, "NextSong"),
            (5, "Submit Upgrade"),
        ],
        "on Sunday night": [(-721, "NextSong"), (0, "NextSong"), (1, "Upgrade")],
        "": [(0, "NextSong")],
    }
    events = [
        make_play(1, minute, user_id=user, page=page)
        for user, steps in steps_by_user.items()
        for minute, page in steps
    ]
    append_feed_rows(
        source,
        LISTEN_LOG,
        [
            *events,
            *events,
            make_play(1, user_id="paid", level="paid"),
            make_play(1, ts=None),
        ],
    )
    check(
        spark,
        source,
        "upgrade_funnel",
        [(date(2018, 10, 29), 1, 1, 0, None), (MONDAY, 3, 2, 2, 1.5)],
    )


def test_session_summary(spark, source):
    events = [
        make_play(1, item_in_session=0, user_id="", length=10.0),
        make_play(2, item_in_session=0, user_id="logged again", length=99.0),
        make_play(3, item_in_session=None, user_id=None, page=None),
        make_play(4, 1, item_in_session=1, user_id="7", length=inf),
        make_play(5, 1, item_in_session=2, user_id="8", page="nextsong"),
        make_play(6, session_id=2, user_id="", page="Home"),
        make_play(7, session_id=3, ts=None),
    ]
    append_feed_rows(source, LISTEN_LOG, events)
    expected = [
        (1, "7", NOON, at(1), 4, 2, 10.0, None, "nextsong"),
        (2, None, NOON, NOON, 1, 0, 0.0, "Home", "Home"),
    ]
    check(spark, source, "session_summary", expected)


def test_user_level_history(spark, source):
    events = [
        make_play(1, 5),
        make_play(2, 5, level="paid"),
        make_play(3, 5),
        make_play(4, 6, level=None),
        make_play(5, 7),
        make_play(6, 0),
    ]
    append_feed_rows(source, LISTEN_LOG, [*events, *events, make_play(7, user_id="")])
    expected = [
        (1, "free", NOON, at(5), False),
        (2, "paid", at(5), at(5), False),
        (3, "free", at(5), None, True),
    ]
    check(spark, source, "user_level_history", [("1", *period) for period in expected])


def test_price_max_drawdown(spark, source):
    recovered_bars = [
        make_bar(minute, minute, price)
        for minute, price in enumerate([8.0, 8.0, 4.0, 0.0, 4.0, 8.0, 16.0, 1.0])
    ]
    rising_bars = [
        make_bar(minute, minute, 1.0 + minute, currency_name="up")
        for minute in range(2)
    ]
    unrecovered_bars = [
        make_bar(minute, minute, 4.0 - minute, currency_name="down")
        for minute in range(2)
    ]
    append_feed_rows(
        source,
        PRICE_BARS,
        [*recovered_bars, make_bar(9, 7, 8.0), *rising_bars, *unrecovered_bars],
    )
    expected = [
        ("btcusd", 0.5, NOON, at(2), at(5)),
        ("up", 0.0, NOON, NOON, at(1)),
        ("down", 0.25, NOON, at(1), None),
    ]
    check(spark, source, "price_max_drawdown", expected)


def test_price_hourly_filled(spark, source):
    excluded_bars = [make_bar(4, 90, 7.0), make_bar(5, 90, nan), make_bar(6, 300, None)]
    append_feed_rows(
        source,
        PRICE_BARS,
        [
            make_bar(2, 0, 1.0),
            make_bar(1, 59, 2.0),
            make_bar(3, 180, 3.0),
            *excluded_bars,
        ],
    )
    expected = [
        (NOON, 2.0, 2, 0),
        (at(60), 2.0, 0, 1),
        (at(120), 2.0, 0, 2),
        (at(180), 3.0, 1, 0),
    ]
    check(
        spark, source, "price_hourly_filled", [("btcusd", *hour) for hour in expected]
    )


def test_tweet_price_as_of(spark, source):
    append_feed_rows(
        source,
        PRICE_BARS,
        [
            make_bar(1, 0, 1.0),
            make_bar(2, 1, 2.0),
            make_bar(3, 2, 0.0),
            make_bar(1, 0, 0.0, currency_name="xusd"),
        ],
    )
    timestamps = {
        "early": at(0.99),
        "on the minute": at(1),
        "much later": at(99 * DAY),
        "timeless": None,
    }
    hits = [
        make_search_hit(hit_id, tweet_id, created_at=ts)
        for hit_id, (tweet_id, ts) in enumerate(timestamps.items(), start=1)
    ]
    extra_hits = [
        make_search_hit(0, "timeless", created_at=at(5)),
        make_search_hit(8, "x", search_term="X"),
        make_search_hit(9, "y", search_term="unknown"),
    ]
    append_feed_rows(source, TWEET_HITS, hits + extra_hits)
    matched_rows = [("on the minute", NOON, 1.0), ("much later", at(1), 2.0)]
    expected = [
        *matched_rows,
        *((tweet_id, None, None) for tweet_id in ("early", "timeless", "x")),
    ]
    check(
        spark,
        source,
        "tweet_price_as_of",
        expected,
        "tweet_id",
        "price_timestamp",
        "price_close",
    )


def test_dq_price_bars(spark, source):
    duplicate_bars = [make_bar(1, 0, None)] * 2
    conflicting_bars = [make_bar(2, 1, 1.0), make_bar(3, 1, 1.0, volume=None)]
    invalid_bars = [
        make_bar(4, 2, 0.0),
        make_bar(5, 3, 1.0, volume=-1.0),
        make_bar(6, 5.51, 1.0, price_close=1.5),
    ]
    null_timestamp_bar = make_bar(7, 0, 1.0, price_timestamp=None, volume=0.0)
    append_feed_rows(
        source,
        PRICE_BARS,
        [
            *duplicate_bars,
            *conflicting_bars,
            *invalid_bars,
            null_timestamp_bar,
            make_bar(1, 0, inf, currency_name="one"),
        ],
    )
    check(
        spark,
        source,
        "dq_price_bars",
        [("btcusd", 8, 1, 3, 3, 2, 1, 150), ("one", 1, 0, 1, 0, 0, 0, None)],
    )


def test_dq_log_delivery(spark, source):
    lines = [
        make_play(1),
        make_play(1),
        make_play(2),
        make_play(3, -721),
        make_play(4, -720),
        make_play(5, -3 * DAY),
        make_play(6, ts=None),
    ]
    append_feed_rows(
        source,
        LISTEN_LOG,
        [
            *lines,
            make_play(1, ts=None, file="2018/13/2018-13-01"),
            make_play(1, -DAY, file="x"),
        ],
    )
    expected = [(MONDAY, 7, 1, 1, 2, 3), (None, 1, 0, 1, 0, 0), (None, 1, 0, 0, 0, 0)]
    metric_columns = (
        "row_count",
        "redelivered_rows",
        "resent_lines",
        "late_lines",
        "max_days_late",
    )
    check(spark, source, "dq_log_delivery", expected, "file_date", *metric_columns)


def test_stage_song_json(spark, source):
    # All documents are synthetic, including the malformed ones.
    bodies = {
        "long.json": json.dumps(
            {"title": " " + "😀" * 300, "year": "2001.0", "duration": ""}, indent=2
        ),
        "deep/cased.json": '{"Title": "ignored", "title": "", "year": 2147483647, "duration": "1e2"}',
        "big.json": '{"year": 2147483648}',
        "fraction.json": '{"year": 1.5}',
        "word.json": '{"duration": "long"}',
        "two.json": "{} {}",
        "copy.json.bak": "{}",
    }
    append_feed_rows(
        source,
        SONG_JSON_DOCS,
        [{"source_file": name, "body": body} for name, body in bodies.items()],
    )
    expected = [
        ("long.json", " " + "😀" * 255, 2001, None),
        ("deep/cased.json", "", 2**31 - 1, 100.0),
    ]
    check(
        spark,
        source,
        "stage_song_json",
        expected,
        "source_file",
        "title",
        "year",
        "duration",
    )


def test_coin_market_share_daily(spark, source):
    def make_coin(coin_id, rank, price):
        return {
            "id": coin_id,
            "cmc_rank": rank,
            "circulating_supply": 10.0,
            "quote": {"usd": {"price": price}},
        }

    listings = [
        (
            0,
            [
                make_coin(1, 9, 9.0),
                make_coin(1, 5, 3.0),
                make_coin(2, None, 1.0),
                make_coin(3, 7, -1.0),
                make_coin(None, 1, 1.0),
                None,
            ],
        ),
        (3, [make_coin(1, 2, 0.0), make_coin(2, 4, nan)]),
        (4, None),
    ]
    responses = [
        {"response_id": day, "fetched_at": at(day * DAY), "coins": coins}
        for day, coins in listings
    ]
    append_feed_rows(source, COIN_LISTINGS, responses)
    expected_monday = [
        (1, MONDAY, 5, 30.0, 0.75, None),
        (2, MONDAY, None, 10.0, 0.25, None),
        (3, MONDAY, 7, None, None, None),
    ]
    expected_thursday = [
        (1, date(2018, 11, 8), 2, 0.0, None, 3),
        (2, date(2018, 11, 8), 4, None, None, None),
    ]
    check(spark, source, "coin_market_share_daily", expected_monday + expected_thursday)
