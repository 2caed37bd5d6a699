"""DuckDB reference queries that define the expected results of the mart jobs.

Surrogate keys are omitted because their assignment order is unspecified.
"""

from starloom.plans.duckdb_sql import (
    BAR_COLUMNS,
    COIN_ENTRIES,
    LABELLED_HITS,
    LATEST_COINS,
    CLEAN_BARS,
    TWEET_AUTHORS,
    parse_decimal_sql,
    parse_digits_sql,
    qualify_latest_hit,
)


def _csv_field_sql(name: str) -> str:
    return (
        f"string_split(l.line, ',')[list_position(string_split(h.line, ','), '{name}')]"
    )


PRICE_HISTORY_PREPARE = f"""
SELECT epoch_ms({parse_digits_sql(_csv_field_sql("time"), 14)}) AS price_timestamp,
    {parse_decimal_sql(_csv_field_sql("open"), "DOUBLE")} AS price_open,
    {parse_decimal_sql(_csv_field_sql("close"), "DOUBLE")} AS price_close,
    {parse_decimal_sql(_csv_field_sql("high"), "DOUBLE")} AS price_high,
    {parse_decimal_sql(_csv_field_sql("low"), "DOUBLE")} AS price_low,
    {parse_decimal_sql(_csv_field_sql("volume"), "DOUBLE")} AS volume,
    split_part(string_split(l.source_file, '/')[-1], '.', 1) AS currency_name
FROM price_csv_lines l LEFT JOIN price_csv_lines h ON h.source_file = l.source_file AND h.line_no = 1
WHERE ends_with(l.source_file, '.csv') AND l.line <> '' AND l.line IS DISTINCT FROM h.line
"""

PRICE_FACT_LOAD = (
    f"SELECT {BAR_COLUMNS} FROM price_bars WHERE price_timestamp IS NOT NULL"
)

_BITCOIN_BARS = (
    f"(SELECT DISTINCT * FROM ({PRICE_FACT_LOAD}) WHERE currency_name = 'btcusd')"
)

BITCOIN_PRICE_HISTORY = (
    f"SELECT * FROM {_BITCOIN_BARS} WHERE price_timestamp > TIMESTAMP '2019-01-01'"
)

PRICE_TIME_DIM = f"""
SELECT t AS price_timestamp, hour(t)::INT AS hours, day(t)::INT AS day, week(t)::INT AS week, month(t)::INT AS month,
    year(t)::INT AS year, dayofweek(t)::INT AS weekday
FROM (SELECT DISTINCT price_timestamp AS t FROM ({PRICE_FACT_LOAD}))
"""

PRICE_HISTORY_PREVIEW = """
SELECT currency_name, price_timestamp, price_close, price_high, price_low, price_open, volume FROM price_bars
WHERE currency_name = 'ethusd' AND price_timestamp IS NOT NULL ORDER BY price_timestamp, line_no LIMIT 100
"""

COIN_LISTING_INGEST = f"SELECT * FROM {LATEST_COINS}"

TOP_RANKED_COINS_DIM = f"""
SELECT crypto_id, cmc_rank, name, symbol, curr_price, curr_volume_24h, total_supply FROM {LATEST_COINS}
WHERE cmc_rank <= 100
"""

COINS_PRICED_100_UP = f"""
SELECT crypto_id, name, circulating_supply, cmc_rank, curr_price FROM {LATEST_COINS}
WHERE curr_price >= 100 AND NOT isnan(curr_price)
"""

TOP_RANKED_PRICE_RANGE = f"""
SELECT count(*) AS coins, TRY_CAST(trunc(min(curr_price)) AS BIGINT) AS minimum,
    TRY_CAST(trunc(max(curr_price)) AS BIGINT) AS maximum
FROM ({TOP_RANKED_COINS_DIM}) WHERE isfinite(curr_price)
"""

TWEET_INGEST = f"""
SELECT id_str AS tweet_id, author.id::VARCHAR AS tweet_user_id, author.name AS name, author.screen_name AS nickname,
    author.location AS user_location, author.followers_count AS followers_count, author.statuses_count AS tweets_count,
    strftime(author.created_at, '%Y-%m-%d %H:%M:%S') AS user_join_date, author.verified AS is_verified, text,
    favorite_count AS likes, retweet_count AS retweets, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS tweet_date,
    place.full_name AS tweet_location, source, sentiment, search_term
FROM {LABELLED_HITS} WHERE created_at < run_date - 1 {qualify_latest_hit("id_str")}
"""

TWEET_USERS_DIM = f"SELECT * FROM {TWEET_AUTHORS}"

_TWEET_FACT = f"(SELECT * FROM (SELECT * FROM {LABELLED_HITS} {qualify_latest_hit('id_str')}) WHERE author.id IS NOT NULL)"

USER_SENTIMENT_DIM = f"""
SELECT DISTINCT author.id::VARCHAR AS tweet_user_id, author.name AS name, author.location AS user_location,
    author.followers_count AS followers_count, author.statuses_count AS tweets_count, created_at AS tweet_date,
    place.full_name AS tweet_location, sentiment, search_term
FROM {_TWEET_FACT}
"""

CRYPTO_MART_LOAD = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM ({query})"
    for name, query in {
        "crypto_historical_info_fact_table": PRICE_FACT_LOAD,
        "bitcoin_historical_price": _BITCOIN_BARS,
        "crypto_price_timestamp": PRICE_TIME_DIM,
        "crypto_latest_info_fact_table": COIN_LISTING_INGEST,
        "cryptocurrency_top_100": TOP_RANKED_COINS_DIM,
        "crypto_tweet_fact_table": _TWEET_FACT,
        "crypto_tweet_users": TWEET_USERS_DIM,
        "user_sentiment": USER_SENTIMENT_DIM,
    }.items()
)

MART_DAILY_REFRESH = f"""
WITH days AS (
    SELECT price_timestamp::DATE AS run_day FROM price_bars WHERE price_timestamp IS NOT NULL
    UNION SELECT fetched_at::DATE FROM coin_listings UNION SELECT run_date FROM tweet_hits
), coins AS (
    SELECT *, lag(is_top) OVER (PARTITION BY crypto_id ORDER BY listed) AS was_top FROM (
        SELECT crypto_id, fetched_at::DATE AS listed, coalesce(cmc_rank <= 100, false) AS is_top FROM {COIN_ENTRIES}
        QUALIFY row_number() OVER (PARTITION BY crypto_id, listed ORDER BY response_id DESC, place DESC) = 1
    )
), tweets AS (
    SELECT run_date, author.id AS author_id, lag(run_date) OVER runs AS earlier, lead(run_date) OVER runs AS later
    FROM (SELECT * FROM tweet_hits {qualify_latest_hit("id_str, run_date")})
    WINDOW runs AS (PARTITION BY id_str ORDER BY run_date)
)
SELECT run_day,
    (SELECT count(*) FROM price_bars WHERE price_timestamp::DATE = run_day) AS bars_added,
    (SELECT count(*) FROM coins WHERE listed = run_day AND was_top IS NULL) AS coins_added,
    (SELECT count(was_top) FROM coins WHERE listed = run_day) AS coins_replaced,
    (SELECT count(*) FROM coins WHERE listed = run_day AND is_top AND was_top IS NOT TRUE) AS top_entered,
    (SELECT count(*) FROM coins WHERE listed = run_day AND was_top AND NOT is_top) AS top_left,
    (SELECT count(*) FROM tweets WHERE run_date = run_day AND earlier IS NULL) AS tweets_added,
    (SELECT count(earlier) FROM tweets WHERE run_date = run_day) AS tweets_replaced,
    (SELECT count(author_id) FROM tweets WHERE run_date <= run_day AND coalesce(later > run_day, true))
        AS tweet_fact_rows
FROM days
"""

COIN_OVERVIEW_PUBLISH = f"""
WITH coins AS (
    SELECT crypto_id, symbol, name, cmc_rank, curr_price, fetched_at AS as_of FROM {COIN_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY crypto_id ORDER BY response_id DESC, place DESC) = 1
), trends AS (
    SELECT crypto_id, min(price_close) AS low_30d, max(price_close) AS high_30d,
        arg_max(price_close, price_timestamp) / arg_min(price_close, price_timestamp) - 1 AS return_30d
    FROM coins JOIN {CLEAN_BARS} ON currency_name = lower(symbol) || 'usd'
    WHERE price_timestamp >= as_of - INTERVAL 30 DAYS AND price_timestamp < as_of GROUP BY crypto_id
), moods AS (
    SELECT crypto_id, count(*) AS tweets, avg((sentiment = 'POSITIVE')::INT - (sentiment = 'NEGATIVE')::INT) AS mood_7d
    FROM (
        SELECT * FROM coins JOIN {LABELLED_HITS} ON lower(search_term) IN (lower(symbol), lower(name))
        {qualify_latest_hit("crypto_id, id_str")}
    )
    WHERE created_at >= as_of - INTERVAL 7 DAYS AND created_at < as_of GROUP BY crypto_id
)
SELECT crypto_id, symbol, cmc_rank, curr_price, as_of, low_30d, high_30d, return_30d,
    coalesce(tweets, 0) AS tweets_7d, mood_7d
FROM coins LEFT JOIN trends USING (crypto_id) LEFT JOIN moods USING (crypto_id)
"""
