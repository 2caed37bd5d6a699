"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output independently of Spark.

Each package's ``duckdb_sql`` has one constant per job, named after it. The queries read each feed from a view
of the same name. They favour readability over speed and are only run by the tests.
"""

NUMERIC_USER = "regexp_full_match(user_id, '[0-9]{1,18}')"

PLAYS = "(SELECT * FROM listen_log WHERE page = 'NextSong')"

VALID_PLAYS = f"""(
    SELECT * REPLACE (TRY_CAST(user_id AS BIGINT) AS user_id) FROM {PLAYS} WHERE ts IS NOT NULL AND {NUMERIC_USER}
)"""

USER_EVENTS = "(SELECT *, epoch_ms(ts) AS moment FROM listen_log WHERE user_id <> '' AND ts IS NOT NULL)"

ARTIST_COLUMNS = """artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
    artist_longitude AS longitude"""

BAR_COLUMNS = "price_timestamp, price_open, price_close, price_high, price_low, volume, currency_name"

CLEAN_BARS = """(
    SELECT *, price_timestamp::DATE AS price_date, CASE WHEN isfinite(volume) AND volume >= 0 THEN volume END AS traded
    FROM (
        SELECT * FROM price_bars WHERE price_timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY currency_name, price_timestamp ORDER BY line_no DESC) = 1
    )
    WHERE isfinite(price_open) AND isfinite(price_close) AND isfinite(price_high) AND isfinite(price_low)
        AND least(price_open, price_close, price_high, price_low) > 0
)"""

OHLCV_AGGREGATES = """arg_min(price_open, price_timestamp) AS price_open, arg_max(price_close, price_timestamp) AS price_close,
    max(price_high) AS price_high, min(price_low) AS price_low, coalesce(sum(traded), 0) AS volume"""

DAILY_CLOSES = f"""(
    SELECT currency_name, price_date, arg_max(price_close, price_timestamp) AS close FROM {CLEAN_BARS} GROUP BY ALL
)"""

COIN_ENTRIES = """(
    SELECT response_id, fetched_at, place, coin.id AS crypto_id, coin.cmc_rank, coin.name, coin.symbol,
        CASE WHEN regexp_full_match(coin.date_added, '[0-9-]{10}T[0-9:]{8}([.][0-9]+)?(Z|[+-][0-9:]{2,5})')
            THEN TRY_CAST(coin.date_added AS TIMESTAMPTZ) END AS date_added,
        coin.max_supply, coin.num_market_pairs, coin.quote.usd.price AS curr_price,
        coin.quote.usd.volume_24h AS curr_volume_24h, coin.total_supply, coin.circulating_supply
    FROM (SELECT *, unnest(coins) AS coin, generate_subscripts(coins, 1) AS place FROM coin_listings)
    WHERE coin.id IS NOT NULL
)"""

LATEST_COINS = f"""(
    SELECT * EXCLUDE (response_id, fetched_at, place) FROM {COIN_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY crypto_id ORDER BY response_id DESC, place DESC) = 1
)"""

LABELLED_HITS = r"""(
    SELECT *, CASE
        WHEN lang IS NULL OR lang NOT IN (SELECT lang FROM sentiment_lexicon)
            THEN 'Unable to detect sentiment in this language'
        WHEN positive_words > 0 AND negative_words > 0 THEN 'MIXED'
        WHEN positive_words > 0 THEN 'POSITIVE'
        WHEN negative_words > 0 THEN 'NEGATIVE'
        ELSE 'NEUTRAL' END AS sentiment
    FROM tweet_hits LEFT JOIN (
        SELECT hit_id, count(*) FILTER (is_positive) AS positive_words,
            count(*) FILTER (NOT is_positive) AS negative_words
        FROM (SELECT hit_id, lang, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM tweet_hits)
        JOIN sentiment_lexicon USING (lang, word)
        GROUP BY hit_id
    ) USING (hit_id)
)"""


def qualify_latest_hit(keys: str) -> str:
    """Return a QUALIFY clause that keeps the hit with the highest id for each value of ``keys``."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY hit_id DESC) = 1"


TWEET_AUTHORS = f"""(
    SELECT DISTINCT author.id::VARCHAR AS tweet_user_id, author.name AS name, author.screen_name AS nickname,
        author.location AS user_location, author.followers_count AS followers_count,
        author.statuses_count AS tweets_count, author.created_at AS user_join_date, author.verified AS is_verified,
        source
    FROM (SELECT * FROM tweet_hits {qualify_latest_hit("id_str")}) WHERE author.id IS NOT NULL
)"""


def parse_decimal_sql(expr: str, data_type: str) -> str:
    """Return a SQL expression that parses a decimal string, yielding null for invalid input."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_digits_sql(expr: str, max_digits: int = 18) -> str:
    """Return a SQL expression that parses ASCII digits as a BIGINT, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}') THEN TRY_CAST({expr} AS BIGINT) END"
