"""DuckDB reference queries that define the expected results of the market reports."""

from starloom.plans.duckdb_sql import (
    OHLCV_AGGREGATES,
    COIN_ENTRIES,
    DAILY_CLOSES,
    CLEAN_BARS,
)

PRICE_DAILY_CANDLES = f"""
SELECT currency_name, price_date, {OHLCV_AGGREGATES}, sum(price_close * traded) / nullif(sum(traded), 0) AS vwap, count(*) AS bars
FROM {CLEAN_BARS} GROUP BY currency_name, price_date
"""

PRICE_MOVING_AVERAGE = f"""
SELECT currency_name, price_timestamp, price_close, avg(price_close) OVER last_hour AS mean_1h,
    avg(price_close) OVER last_day AS mean_24h, count(*) OVER last_day AS bars_24h
FROM {CLEAN_BARS}
WINDOW last_hour AS (PARTITION BY currency_name ORDER BY epoch_us(price_timestamp) RANGE 3599999999 PRECEDING),
    last_day AS (PARTITION BY currency_name ORDER BY epoch_us(price_timestamp) RANGE 86399999999 PRECEDING)
"""

PRICE_HOURLY_FILLED = f"""
WITH traded AS (
    SELECT currency_name, date_trunc('hour', price_timestamp) AS hour,
        arg_max(price_close, price_timestamp) AS price_close, count(*) AS bars
    FROM {CLEAN_BARS} GROUP BY 1, 2
), hours AS (
    SELECT currency_name, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour_start
    FROM traded GROUP BY currency_name
)
SELECT hours.currency_name, hour_start, price_close, if(hour = hour_start, bars, 0) AS bars,
    date_diff('hour', hour, hour_start) AS hours_stale
FROM hours ASOF JOIN traded ON hours.currency_name = traded.currency_name AND hour_start >= hour
"""

PRICE_DAILY_VOLATILITY = f"""
SELECT currency_name, price_date, count(*) AS return_count, sqrt(sum(move * move)) AS volatility,
    max(abs(move)) AS largest_move
FROM (
    SELECT *, ln(price_close / lag(price_close) OVER (PARTITION BY currency_name ORDER BY price_timestamp)) AS move
    FROM {CLEAN_BARS}
) WHERE move IS NOT NULL GROUP BY ALL
"""

PRICE_MAX_DRAWDOWN = f"""
WITH bars AS (
    SELECT *, max(price_close) OVER (PARTITION BY currency_name ORDER BY price_timestamp) AS peak FROM {CLEAN_BARS}
), worst AS (
    SELECT currency_name, 1 - price_close / peak AS max_drawdown, price_timestamp AS trough_at, peak FROM bars
    QUALIFY row_number() OVER (PARTITION BY currency_name ORDER BY max_drawdown DESC, price_timestamp) = 1
)
SELECT currency_name, max_drawdown, min(price_timestamp) FILTER (price_close = worst.peak) AS peak_at, trough_at,
    min(price_timestamp) FILTER (price_timestamp > trough_at AND price_close >= worst.peak) AS recovered_at
FROM worst JOIN bars USING (currency_name) GROUP BY ALL
"""

PAIR_RETURN_CORRELATION = f"""
WITH closes AS {DAILY_CLOSES}, moves AS (
    SELECT t.currency_name, t.price_date, ln(t.close / y.close) AS move
    FROM closes t JOIN closes y ON y.currency_name = t.currency_name AND y.price_date = t.price_date - 1
)
SELECT a.currency_name AS currency_a, b.currency_name AS currency_b, count(*) AS common_days,
    CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.price_date = b.price_date AND a.currency_name < b.currency_name
GROUP BY 1, 2 HAVING count(*) >= 10
"""

COIN_MARKET_SHARE_DAILY = f"""
WITH daily AS (
    SELECT crypto_id, fetched_at::DATE AS listing_date, cmc_rank,
        CASE WHEN isfinite(curr_price) AND isfinite(circulating_supply) AND least(curr_price, circulating_supply) >= 0
            THEN curr_price * circulating_supply END AS market_cap
    FROM {COIN_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY crypto_id, listing_date ORDER BY response_id DESC, place DESC) = 1
)
SELECT *, market_cap / nullif(sum(market_cap) OVER (PARTITION BY listing_date), 0) AS market_share,
    lag(cmc_rank::BIGINT) OVER (PARTITION BY crypto_id ORDER BY listing_date) - cmc_rank AS rank_gain
FROM daily
"""
