"""Helpers for building small test feeds. All names, text and malformed lines are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.moments import to_millis
from starloom.sources.feed import Feed
from starloom.sources.music import EVENT_FIELDS

NOON = datetime(2018, 11, 5, 12)


def append_feed_rows(source: str | Path, feed: Feed, rows: Iterable[Mapping]) -> None:
    """Append rows to a feed as a single Parquet file. Missing columns default to null."""
    feed_dir = Path(source) / f"{feed.name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(feed.columns))
    )
    # Write to a temporary name and rename, so a streaming reader never sees a partial file.
    pq.write_table(table, feed_dir / "_unfinished")
    (feed_dir / "_unfinished").rename(feed_dir / f"{uuid.uuid4().hex}.parquet")


def write_raw_file(source: str | Path, relative_path: str, *lines: str) -> None:
    """Write lines to a raw file in the source directory."""
    path = Path(source) / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``NOON``, which falls on a Monday."""
    return NOON + timedelta(minutes=minutes)


def make_play(
    line_no: int, minutes: float = 0, file: str = "2018/11/2018-11-05", **overrides
) -> dict:
    """Build a play event that matches the default catalog row from ``song``."""
    return {
        "source_file": f"log_data/{file}-events.json",
        "line_no": line_no,
        "page": "NextSong",
        "ts": to_millis(at(minutes)),
        "user_id": "1",
        "first_name": "Ama",
        "level": "free",
        "session_id": 1,
        "artist": "Quartet",
        "song": "Harbour",
        "length": 218.2,
    } | overrides


def as_json(event: Mapping) -> str:
    """Serialize an event as a raw JSON log line."""
    return json.dumps({field.path: event.get(field.column) for field in EVENT_FIELDS})


def song(file: str, **overrides) -> dict:
    """Build a song catalog row."""
    return {
        "source_file": f"song_data/{file[0]}/A/A/{file}.json",
        "song_id": "S1",
        "title": "Harbour",
        "artist_id": "A1",
        "artist_name": "Quartet",
        "duration": 218.2,
        "year": 2001,
    } | overrides


def make_bar(line_no: int, minutes: float, price: float | None, **overrides) -> dict:
    """Build a one-minute bar with equal open, high, low and close prices."""
    prices = dict.fromkeys(
        ("price_open", "price_close", "price_high", "price_low"), price
    )
    key_fields = {
        "currency_name": "btcusd",
        "line_no": line_no,
        "price_timestamp": at(minutes),
    }
    return key_fields | prices | {"volume": 1.0} | overrides


def make_search_hit(
    hit_id: int, id_str: str, text: str | None = "", **overrides
) -> dict:
    """Build a tweet search result."""
    return {
        "hit_id": hit_id,
        "id_str": id_str,
        "text": text,
        "lang": "en",
        "search_term": "BTC",
        "run_date": date(2018, 11, 8),
        "created_at": NOON,
        "author": {"id": 9},
    } | overrides
