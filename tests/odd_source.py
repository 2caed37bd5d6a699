"""Generate a source directory of edge-case data. All data is synthetic, and the malformed lines are intentional."""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from starloom.moments import to_millis
from starloom.sources import crypto, music
from tests.rows import append_feed_rows

LONG_TEXT = "𝄞é" * 140
ARTISTS = [
    "Quartet",
    "Quartet",
    "quartet ",
    "Żółć",
    "😀",
    "～",
    'The "Q", Jr.',
    "",
    LONG_TEXT,
    None,
]
TITLES = [
    "Harbour",
    "Harbour",
    "harbour",
    "Har\tbour ",
    "Hárbour",
    "Harb",
    "a",
    "ab",
    "",
    "x\r\ny\\",
]
TITLES += [LONG_TEXT, LONG_TEXT[:256], None]
LENGTHS = [218.2, 218.2, 218.9, 0.0, -0.5, 1e20, nan, inf, None]
USERS = [
    "7",
    "7",
    "7",
    "007",
    "53",
    "10",
    "9" * 18,
    "9" * 19,
    "",
    "unknown",
    "7\n",
    " 7",
    "-1",
    "٧",
    None,
]
PAGES = ["NextSong"] * 8 + ["Home", "Upgrade", "Submit Upgrade", "nextsong", None]
PRICES = [1.0, 1.0, 2.0, 2.5, 0.0001, 4000.125, 3.0] * 6 + [0.0, -1.0, nan, inf, None]

# Covers New Year in ISO week 1, a leap day, an hour skipped by DST in many time zones, and the day before the epoch.
DAYS = [
    datetime(2018, 11, 30, 23),
    datetime(2018, 12, 2),
    datetime(2018, 12, 30, 23),
    datetime(2018, 12, 31, 23),
]
DAYS += [
    datetime(2019, 1, 20),
    datetime(2016, 2, 29),
    datetime(2019, 3, 10, 2),
    datetime(1969, 12, 31, 23),
]

LOG_FILES = [
    "2018/11/2018-11-30-a",
    "2018/12/2018-12-02-a",
    "2018/12/2018-12-31-b",
    "2019/01/2019-01-02-a",
]
LOG_FILES += ["2019/01/2019-02-30-a", "undated"]

JSON_NUMBERS = ["7", "7", "7.0", '"7"', '"7.00"', "null", '""', "-0", "1e2"] * 5
JSON_NUMBERS += [
    "7.5",
    '" 7"',
    '"n/a"',
    "true",
    "[]",
    "2147483648",
    "9223372036854775808",
    "253402300800000",
    '"NaN"',
]
JSON_TEXTS = [
    '"Quartet"',
    '" padded "',
    '""',
    "null",
    r'"é\n\"\\\/😀"',
    json.dumps(LONG_TEXT),
]
NON_OBJECT_LINES = ["", " \t", "\r", "[]", "null", "7", '"{}"']
NON_OBJECT_LINES += ["{", "{} x", "{}{}", "{},{}", "{}]", "[{}]", "{'a':1}", '{"a":01}']

CSV_TEXTS = ["Quartet", " ", "", '""', '"a,""b"""', '"two\nlines"', '"cr\r\nlf\r"']
CSV_TEXTS += ["back\\", '"\\"""', "#x", '""""""', "ü😀"]
CSV_TITLES = [
    *CSV_TEXTS,
    "Lanterns Over Velmora Bay",
    '"Lanterns Over Velmora Bay"',
    "lanterns over velmora bay",
]
CSV_NUMBERS = [
    "1.5",
    "-2",
    "+3.",
    ".5",
    "1e-3",
    "1E+2",
    "",
    " 1",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "halted",
]


class _EdgeCaseFeedGenerator(Random):
    def moment(self) -> datetime:
        day = self.choice(DAYS)
        return day + timedelta(
            minutes=self.choice(range(0, 150, 10)),
            milliseconds=self.choice([0, 0, 1, 999]),
        )

    def maybe(self, value):
        return value if self.random() < 0.9 else None

    def listen_log(self) -> Iterator[dict]:
        for line_no in range(1, 1400, 2):
            event = {
                "source_file": f"log_data/{self.choice(LOG_FILES)}.json",
                "line_no": line_no,
                "artist": self.choice(ARTISTS),
                "song": self.choice(TITLES),
                "length": self.choice(LENGTHS),
                "page": self.choice(PAGES),
                "user_id": self.choice(USERS),
                "first_name": self.choice(["Ama", "", LONG_TEXT, None]),
                "gender": self.choice(["F", "é", None]),
                "level": self.choice(["free", "free", "paid", "Paid", None]),
                "location": self.choice(["Here, XY", None]),
                "session_id": self.maybe(self.choice([987, self.randrange(40)])),
                "item_in_session": self.maybe(self.randrange(3)),
                "ts": self.maybe(to_millis(self.moment())),
            }
            yield from [event] * self.choice([1, 1, 1, 1, 2, 12])
            if self.random() < 0.1:
                yield event | {
                    "line_no": line_no + 1,
                    "source_file": f"log_data/{self.choice(LOG_FILES)}.json",
                }

    def song_catalog(self) -> Iterator[dict]:
        for file_no in range(150):
            yield {
                "source_file": f"song_data/{self.choice('ADEZ')}/A/A/{file_no}.json",
                "song_id": self.choice(
                    [f"S{self.randrange(60)}"] * 6 + ["", LONG_TEXT, None]
                ),
                "title": self.choice(TITLES),
                "duration": self.choice(LENGTHS),
                "year": self.choice([0, 2001, -1, None]),
                "artist_id": self.choice(
                    [f"A{self.randrange(70)}"] * 9 + ["", "a/b=c%", None]
                ),
                "artist_name": self.choice(ARTISTS),
                "artist_location": self.choice(["", "There", None]),
                "artist_latitude": self.choice([1.5, nan, None]),
            }

    def document(self, fields) -> str:
        if self.random() < 0.15:
            return self.choice(NON_OBJECT_LINES)
        values = {
            field.path: self.choice(
                JSON_TEXTS if field.kind == "string" else JSON_NUMBERS
            )
            for field in fields
        }
        values |= {
            "userId": self.choice(JSON_NUMBERS),
            "TS": '"x"',
            "_seal": "{}",
            r"a\"b": '{"ts":"x"}',
            "": "[1]",
        }
        sampled_keys = self.sample(sorted(values), self.randrange(len(values)))
        return (
            " {"
            + ",\n ".join(f'"{key}": {values[key]}' for key in sampled_keys)
            + "}\t"
        )

    def log_json_lines(self) -> Iterator[dict]:
        for line_no in range(1, 400):
            source_file = f"log_data/{self.choice(LOG_FILES)}{self.choice(['.json', '.json', '.JSON'])}"
            yield {
                "source_file": source_file,
                "line_no": line_no,
                "line": self.document(music.EVENT_FIELDS),
            }

    def song_json_docs(self) -> Iterator[dict]:
        for file_no in range(200):
            path_template = self.choice(
                [
                    "A/B/C/{}.json",
                    "A/B/C/D/{}.json",
                    "{}.json",
                    "A/B/C/{}.json.bak",
                    "A/B/C/{}xjson",
                ]
            )
            yield {
                "source_file": f"song_data/{path_template.format(file_no)}",
                "body": self.document(music.SONG_FIELDS),
            }

    def event_csv_lines(self) -> Iterator[dict]:
        for file_name in ("a.csv", "b.csv", "old/c.csv"):
            for line_no in range(1, 150):
                fields = {
                    column: self.choice(CSV_TEXTS) for column in music.EXPORT_FIELDS
                } | {
                    "song": self.choice(CSV_TITLES),
                    "length": self.choice(CSV_NUMBERS),
                    "session_id": self.choice(
                        ["338", '"0338"', "182", "182", "1.8E2", ""]
                    ),
                    "item_in_session": self.choice(["4", "4", "10", "2", "#REF"]),
                    "user_id": self.choice(["10", "10", "11", "9" * 19, ""]),
                }
                line = ",".join(fields.values())
                malformed_lines = [
                    "",
                    line + ",",
                    line[: len(line) // 2],
                    '"open' + line,
                    'in"side' + line,
                    '"a"b' + line,
                ]
                yield {
                    "source_file": f"event_data/{file_name}",
                    "line_no": line_no,
                    "line": self.choice([line] * 30 + malformed_lines),
                }

    def price_csv_lines(self) -> Iterator[dict]:
        headers = {
            "btcusd.csv": "time,open,close,high,low,volume",
            "deep/ethusd.v2.csv": "Unnamed: 0,volume,low,high,close,open,time",
            'é "q", 100%.csv': ",time,open,open,Close",
            ".csv": "time",
            "skipped.csv.bak": "time,open",
            "headless.csv": None,
        }
        for file_name, header in headers.items():
            lines = [
                ",".join(
                    self.choices(
                        [*CSV_NUMBERS, "1541079000123", "9" * 15], k=self.randrange(9)
                    )
                )
                for _ in range(60)
            ]
            for line_no, line in enumerate([header, *lines, header], start=1):
                if line is not None:
                    yield {
                        "source_file": f"crypto_data/{file_name}",
                        "line_no": line_no,
                        "line": line,
                    }

    def price_bars(self) -> Iterator[dict]:
        start = datetime(2018, 12, 22)
        for line_no in range(1500):
            pair = self.choice(
                ["btcusd", "btcusd", "ethusd", "flatusd", "ünïcödé-pair-usd"]
            )
            offset = timedelta(
                days=self.randrange(30),
                minutes=self.choice([0, 1, 14, 15, 60, 1439, 1439.99999]),
            )
            prices = {
                name: 5.0 if pair == "flatusd" else self.choice(PRICES)
                for name in crypto.PRICE_FIELDS
            }
            row = {
                "currency_name": pair,
                "line_no": line_no,
                "price_timestamp": self.maybe(start + offset),
            }
            yield from [row | prices | {"volume": self.choice(PRICES)}] * self.choice(
                [1, 1, 1, 2]
            )
        yield {"currency_name": "voidusd", "line_no": 1}
        yield {
            "currency_name": "oneusd",
            "line_no": 1,
            "price_timestamp": DAYS[-1],
        } | dict.fromkeys(crypto.PRICE_FIELDS, 1.0)

    def coin(self) -> dict | None:
        date_added_values = [
            "2017-09-30T00:00:00.123456Z",
            "2019-03-10T02:30:00-03:30",
            "2017-09-30T00:00:00",
            "2017-02-30T00:00:00Z",
        ]
        usd_quote = {
            "price": self.choice([100.0, 99.9, 0.3, -0.3, 1e19, nan, inf, None]),
            "volume_24h": self.choice(PRICES),
        }
        return self.maybe(
            {
                "id": self.maybe(self.randrange(60)),
                "cmc_rank": self.choice([1, 100, 101, -(2**31), 2**31 - 1, None]),
                "name": self.choice(ARTISTS),
                "date_added": self.choice([*date_added_values, "n/a", None]),
                "circulating_supply": self.choice(PRICES),
                "quote": self.maybe({"usd": self.maybe(usd_quote)}),
            }
        )

    def coin_listings(self) -> Iterator[dict]:
        for response_id in range(40):
            coins = self.maybe([self.coin() for _ in range(self.randrange(12))])
            yield {
                "response_id": response_id,
                "fetched_at": self.moment(),
                "coins": coins,
            }

    def tweet_hits(self) -> Iterator[dict]:
        words = [
            "GOOD",
            "good!",
            "bad",
            "goodish",
            "good2bad",
            "Schön",
            "schon",
            "BTC",
            "a.c",
            "abc",
            "🚀",
            "\n",
            LONG_TEXT,
        ]
        for hit_id in self.sample(range(10**6), 500):
            offset = timedelta(
                days=self.randrange(43), minutes=self.choice([0, 1, 2, 1439.5])
            )
            created_at = datetime(2018, 12, 21) + offset
            author = {
                "id": self.maybe(self.randrange(14)),
                "screen_name": self.choice(ARTISTS),
                "created_at": self.moment(),
            }
            yield {
                "hit_id": hit_id,
                "run_date": created_at.date() + timedelta(days=self.randrange(4)),
                "search_term": self.choice(
                    ["BTC", "BTC", "btc", "ETH", "Void", "One", "other", ""]
                ),
                "id_str": str(self.randrange(200)),
                "text": self.maybe(" ".join(self.choices(words, k=self.randrange(5)))),
                "lang": self.choice(["en", "en", "de", "EN", "ja", None]),
                "source": self.choice(["", "App", None]),
                "created_at": self.maybe(created_at),
                "favorite_count": self.maybe(self.randrange(3)),
                "retweet_count": self.maybe(self.randrange(3)),
                "place": self.choice(
                    [None, {"full_name": None}, {"full_name": "Here"}]
                ),
                "author": self.maybe(author),
            }

    def tweet_labels(self) -> Iterator[dict]:
        for tweet_id in self.sample(range(220), 100):
            yield {
                "id_str": str(tweet_id),
                "sentiment": self.choice(["POSITIVE", "NEGATIVE", "MIXED"]),
            }

    def search_terms(self) -> Iterator[dict]:
        for term_no, term in enumerate(
            ["btc", "Good", "goodish", "BTC", "a.c", "ön", "d b", "🚀", "%", "nothing"]
        ):
            yield {"term_no": term_no, "term": term}

    def sentiment_lexicon(self) -> Iterator[dict]:
        entries = [
            ("good", "en", True),
            ("bad", "en", False),
            ("schön", "de", True),
            ("bad", "de", True),
        ]
        for word, lang, is_positive in entries:
            yield {"word": word, "lang": lang, "is_positive": is_positive}


FEEDS = (
    music.LISTEN_LOG,
    music.SONG_CATALOG,
    music.LOG_JSON_LINES,
    music.SONG_JSON_DOCS,
    music.EVENT_CSV_LINES,
    crypto.PRICE_CSV_LINES,
    crypto.PRICE_BARS,
    crypto.COIN_LISTINGS,
    crypto.TWEET_HITS,
    crypto.TWEET_LABELS,
    crypto.SEARCH_TERMS,
    crypto.SENTIMENT_LEXICON,
)


def write_edge_case_source(source_dir: Path, seed: int = 0) -> None:
    """Write edge-case rows for every feed, shuffled and split across three files per feed."""
    generator = _EdgeCaseFeedGenerator(seed)
    for feed in FEEDS:
        rows = list(getattr(generator, feed.name)())
        generator.shuffle(rows)
        for part in range(3):
            append_feed_rows(source_dir, feed, rows[part::3])


def write_empty_source(source_dir: Path) -> None:
    """Write a zero-row Parquet file for every feed."""
    for feed in FEEDS:
        append_feed_rows(source_dir, feed, [])
