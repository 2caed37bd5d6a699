"""DuckDB reference queries that define the expected output of the tweet reports."""

from starloom.plans.duckdb_sql import (
    DAILY_CLOSES,
    LABELLED_HITS,
    CLEAN_BARS,
    qualify_latest_hit,
)

_TWEETS_PER_TERM = (
    f"(SELECT * FROM {LABELLED_HITS} {qualify_latest_hit('search_term, id_str')})"
)
_TWEETS_PER_PAIR = f"""(
    SELECT *, lower(search_term) || 'usd' AS currency_name
    FROM {LABELLED_HITS} {qualify_latest_hit("currency_name, id_str")}
)"""

TWEET_TERM_MATCH = f"""
SELECT id_str AS tweet_id, arg_max(term, term_no) AS search_term, arg_min(term, term_no) AS first_term,
    count(DISTINCT lower(term))::INT AS term_count
FROM (SELECT * FROM tweet_hits {qualify_latest_hit("id_str")}) JOIN search_terms ON contains(lower(text), lower(term))
GROUP BY id_str
"""

TWEET_TERM_CAP = f"""
SELECT search_term,
    (row_number() OVER (PARTITION BY search_term ORDER BY created_at DESC, id_str DESC))::INT AS recency_rank,
    id_str AS tweet_id, created_at
FROM {_TWEETS_PER_TERM} WHERE created_at < TIMESTAMP '2019-01-31' QUALIFY recency_rank <= 5000
"""

TOP_AUTHORS_PER_TERM = f"""
SELECT search_term,
    (row_number() OVER (PARTITION BY search_term ORDER BY engagement DESC, author_id))::INT AS author_rank,
    * EXCLUDE (search_term)
FROM (
    SELECT search_term, author.id AS author_id, last(author.screen_name ORDER BY hit_id) AS nickname,
        last(author.followers_count ORDER BY hit_id) AS followers_count, count(*) AS tweets,
        sum(coalesce(favorite_count, 0) + coalesce(retweet_count, 0))::BIGINT AS engagement
    FROM {_TWEETS_PER_TERM} WHERE author.id IS NOT NULL GROUP BY 1, 2
) QUALIFY author_rank <= 10
"""

TWEET_SENTIMENT_LEXICON = f"""
SELECT id_str AS tweet_id, lang, coalesce(positive_words, 0)::INT AS positive_words,
    coalesce(negative_words, 0)::INT AS negative_words, sentiment
FROM {LABELLED_HITS} {qualify_latest_hit("id_str")}
"""

SENTIMENT_BY_TERM_DAY = f"""
SELECT search_term, created_at::DATE AS tweet_date, count(*) AS tweets,
    count(*) FILTER (sentiment = 'POSITIVE') AS positive, count(*) FILTER (sentiment = 'NEGATIVE') AS negative,
    count(*) FILTER (sentiment = 'MIXED') AS mixed, count(*) FILTER (sentiment = 'NEUTRAL') AS neutral,
    count(*) FILTER (sentiment LIKE 'Unable%') AS undetected,
    (positive - negative) / nullif(tweets - undetected, 0) AS net_sentiment
FROM {_TWEETS_PER_TERM} WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_VS_PRICE = f"""
WITH closes AS {DAILY_CLOSES}, moods AS (
    SELECT currency_name, created_at::DATE AS price_date, count(*) AS tweets,
        avg(CASE sentiment WHEN 'POSITIVE' THEN 1 WHEN 'NEGATIVE' THEN -1 ELSE 0 END) AS mean_score
    FROM {_TWEETS_PER_PAIR} GROUP BY 1, 2
)
SELECT moods.*, t.close / y.close - 1 AS day_return, n.close / t.close - 1 AS next_day_return
FROM moods JOIN closes t USING (currency_name, price_date)
LEFT JOIN closes y ON y.currency_name = t.currency_name AND y.price_date = t.price_date - 1
LEFT JOIN closes n ON n.currency_name = t.currency_name AND n.price_date = t.price_date + 1
"""

TWEET_PRICE_AS_OF = f"""
SELECT id_str AS tweet_id, t.currency_name, created_at, max(price_timestamp) AS price_timestamp,
    arg_max(price_close, price_timestamp) AS price_close
FROM {_TWEETS_PER_PAIR} t LEFT JOIN {CLEAN_BARS} b
    ON b.currency_name = t.currency_name AND price_timestamp + INTERVAL 1 MINUTE <= created_at
WHERE t.currency_name IN (SELECT currency_name FROM price_bars) GROUP BY 1, 2, 3
"""
