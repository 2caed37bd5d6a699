"""Feeds for the crypto data mart: minute price bars, coin listings, tweet searches and their word lists."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    regexp_extract,
    struct,
    transform,
    when,
)

from starloom.functions import all_of
from starloom.functions.times import epoch_micros, parse_time
from starloom.sources.feed import Feed
from starloom.sources.json_fields import extract_columns
from starloom.sources.raw_files import RawFiles
from starloom.storage import files
from starloom.storage.tables import CSV

PRICE_FIELDS = ("price_open", "price_close", "price_high", "price_low")
BAR_VALUE_FIELDS = (*PRICE_FIELDS, "volume")
BAR_VALUE_COLUMNS = ", ".join(f"{name} double" for name in BAR_VALUE_FIELDS)
BAR_COLUMNS = (
    f"price_timestamp timestamp_ntz, {BAR_VALUE_COLUMNS}, currency_name string"
)


def _json_lines_files(
    name: str, parse: Callable[[DataFrame], DataFrame], *keys: str
) -> RawFiles:
    """Define a JSON Lines source that flags a record as malformed if any of its ``keys`` is null."""

    def parse_and_validate(lines: DataFrame) -> DataFrame:
        missing_key_reason = when(~all_of(map(isnotnull, keys)), "no_key")
        return parse(lines).withColumn("reason", coalesce("reason", missing_key_reason))

    return RawFiles(
        name,
        "*.json",
        "text",
        "document string",
        parse=parse_and_validate,
        text="document",
    )


def _json_lines_feed(name: str, schema: str, *keys: str) -> Feed:
    return Feed(
        name,
        schema,
        _json_lines_files(
            name, lambda lines: extract_columns(lines, "document", schema), *keys
        ),
    )


def _parse_bars(records: DataFrame) -> DataFrame:
    """Parse timestamps and fill null pair names: every bar has a pair, but the CSV reader reads empty names as null."""
    return records.withColumn("price_timestamp", parse_time("price_timestamp")).fillna(
        "", "currency_name"
    )


_PRICE_HISTORY_FILES = RawFiles(
    "price_history",
    "*.csv",
    "csv",
    f"price_timestamp string, {BAR_VALUE_COLUMNS}, currency_name string",
    # Reuse the writer's options, but let the reader auto-detect line endings.
    {option: value for option, value in CSV.options.items() if option != "lineSep"}
    | {"enforceSchema": "true"},
    parse=_parse_bars,
    numbered=True,
    joins_parts=True,
)


def read_price_csv(spark: SparkSession, directory: str) -> DataFrame:
    """Read price bars from all CSV files under a directory. Columns are mapped by position; headers are ignored."""
    raw_bars = _PRICE_HISTORY_FILES.scan(
        spark.read, directory, files.escape_glob(directory)
    )
    return _parse_bars(raw_bars).select(
        "price_timestamp", *BAR_VALUE_FIELDS, "currency_name"
    )


PRICE_BARS = Feed("price_bars", f"line_no bigint, {BAR_COLUMNS}", _PRICE_HISTORY_FILES)
# Raw bars are numbered per file, and files that sort later supersede earlier ones. Table sources have no source files.
BARS_WITH_SOURCE_FILE = replace(
    PRICE_BARS, columns=f"source_file string, {PRICE_BARS.columns}"
)

PRICE_CSV_LINES = Feed(
    "price_csv_lines",
    "source_file string, line_no bigint, line string",
    RawFiles("crypto_data", "*", "text", "line string", numbered=True),
)

_COINS_SCHEMA_TEMPLATE = """array<struct<id bigint, cmc_rank int, name string, symbol string, date_added string, max_supply double,
    num_market_pairs bigint, total_supply double, circulating_supply double, quote {}>>"""
_QUOTE_SCHEMA = "struct<price double, volume_24h double>"
_RAW_COINS_SCHEMA = _COINS_SCHEMA_TEMPLATE.format(f"map<string, {_QUOTE_SCHEMA}>")
_RESPONSE_SCHEMA = f"""response_id bigint, fetched_at string, status struct<timestamp string>, data {_RAW_COINS_SCHEMA},
    coins {_RAW_COINS_SCHEMA}"""
# Captures the numeric suffix of the file name (``17.json``) or of a part file's directory (``17/part-0-a.json``).
_RESPONSE_ID_PATH_PATTERN = r"(?:\A|[/=_-])([0-9]+)(?:\.json|/part-[^/]*)\z"


def parse_responses(documents: DataFrame) -> DataFrame:
    """Parse listing responses in either the raw API format (``data``, ``quote.USD``) or the feed's own schema.

    A missing ``response_id`` falls back to the number in the file path, then to the status timestamp in microseconds.
    """

    def normalize_usd_quote(coin: Column) -> Column:
        return coin.withField(
            "quote",
            struct(coalesce(coin["quote"]["USD"], coin["quote"]["usd"]).alias("usd")),
        )

    status_time = parse_time("status.timestamp")
    id_from_path = regexp_extract("source_file", _RESPONSE_ID_PATH_PATTERN, 1).try_cast(
        "bigint"
    )
    return extract_columns(documents, "document", _RESPONSE_SCHEMA).withColumns(
        {
            "response_id": coalesce(
                "response_id", id_from_path, epoch_micros(status_time)
            ),
            "fetched_at": coalesce(parse_time("fetched_at"), status_time),
            "coins": transform(coalesce("data", "coins"), normalize_usd_quote),
        }
    )


def read_responses(spark: SparkSession, directory: str) -> DataFrame:
    """Parse each file under a directory as one ``document``, setting ``reason`` if it is not a single JSON object."""
    response_files = RawFiles(
        "", "*.{json,txt}", "text", "document string", {"wholetext": "true"}
    )
    return parse_responses(
        response_files.scan(spark.read, directory, files.escape_glob(directory))
    )


COIN_LISTINGS = Feed(
    "coin_listings",
    f"response_id bigint, fetched_at timestamp_ntz, coins {_COINS_SCHEMA_TEMPLATE.format(f'struct<usd {_QUOTE_SCHEMA}>')}",
    _json_lines_files("coin_listings", parse_responses, "response_id"),
)

TWEET_HITS = _json_lines_feed(
    "tweet_hits",
    """hit_id bigint, run_date date, search_term string, id_str string, text string, lang string, source string,
    created_at timestamp_ntz, favorite_count bigint, retweet_count bigint, place struct<full_name string>,
    author struct<id bigint, name string, screen_name string, location string, followers_count bigint,
        statuses_count bigint, created_at timestamp_ntz, verified boolean>""",
    "hit_id",
    "id_str",
)

TWEET_LABELS = _json_lines_feed(
    "tweet_labels", "id_str string, sentiment string", "id_str", "sentiment"
)
SEARCH_TERMS = _json_lines_feed(
    "search_terms", "term_no bigint, term string", "term_no", "term"
)
SENTIMENT_LEXICON = _json_lines_feed(
    "sentiment_lexicon", "word string, lang string, is_positive boolean", "word"
)
