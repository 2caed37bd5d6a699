"""Test revisit resolution on synthetic crawls, using hand-computed cases and a linear-search reference for a hot URL."""

import gzip
import random

from pyspark.sql.functions import col, lit

from starloom.frames import create_dataframe
from starloom.llm.revisits import canonical_url, resolve_revisits
from starloom.llm.warc import parse_records, read_records

PROFILE = "http://netpreserve.org/warc/1.1/revisit/"
URL = "http://example.org/a"


def record(record_id, second, status, *headers, url=URL, body=b"", fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
        if status
        else b""
    )
    revisit_fields = [
        "WARC-Type: revisit",
        f"WARC-Profile: {PROFILE}server-not-modified",
    ]
    lines = [
        *(
            "WARC/1.1",
            *fields,
            *(revisit_fields if status in (304, None) else ["warc-type: response"]),
        ),
        *(
            f"WARC-Record-ID: {record_id}",
            f"WARC-Target-URI: {url}",
            f"Content-Length: {len(block)}",
        ),
        f"WARC-Date: 2024-01-01T00:00:{second:02}Z",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block


def resolved(spark, records):
    parsed_df = parse_records(
        create_dataframe(
            spark, [(raw, "extra") for raw in records], "record binary, head string"
        )
    )
    rows = resolve_revisits(
        parsed_df.withColumns({"capture": lit(1), "outcome": lit(1)})
    ).collect()
    assert len(rows) == len({row.record_id for row in rows})
    return {row.record_id: row for row in rows}


def test_canonical_urls(spark):
    expected = {
        "HTTP://user:pw@Example.ORG.:80?b=2&utm_source=x&a=%c3%a9#top": "http://example.org/?a=%C3%A9&b=2",
        " https://example.org:443/A%2fb/?gclid=1& ": "https://example.org/A%2Fb/",
        "https://example.org:80/100%": "https://example.org:80/100%",
        "dns:example.org": None,
        "": None,
        None: None,
    }
    urls_df = create_dataframe(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_outcomes_and_merged_headers(spark):
    body = b"\xff\x00\r\n\r\n" + b"x" * 300_000
    original_headers = (
        'ETag: "b"',
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "Age: 1",
        "Last-Modified: Mon",
    )
    revisit_headers = (
        'etag: W/"b"',
        "Content-Type: none",
        "VARY: c,",
        " d",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "New: 1",
    )
    records = [
        record("old", 10, 200, 'ETag: "a"', body=b"old"),
        record("new-1", 20, 200, 'ETag: "tied"'),
        record("new-2", 20, 200, *original_headers, body=body),
        record("error", 21, 500),
        record("marked", 22, 200, fields=["WARC-Truncated: length"]),
        record("cut", 23, 200, body=b"whole")[:-2],
        record("by-tag", 30, 304, *revisit_headers, url="<HTTP://EXAMPLE.org:80/a#x>"),
        record("by-time", 30, 304, "Last-Modified: Mon"),
        record("bare", 30, None),
        record("same-moment", 20, 304, 'ETag: "a"'),
        record("stale", 30, 304, 'ETag: "a"', "Last-Modified: Mon"),
        record("unverifiable", 15, 304, "Last-Modified: Mon"),
        record("early", 5, 304),
        record("elsewhere", 30, 304, url=URL + "b"),
        record("no-url", 30, 304, url=""),
        record("no-date", 99, 304),
        record(
            "by-digest",
            30,
            200,
            fields=[
                "WARC-Type: revisit",
                f"WARC-Profile: {PROFILE}identical-payload-digest",
            ],
        ),
    ]
    rows = resolved(spark, [*records, *records, None, b"", b"\xfe not a record"])
    assert {
        record_id: (row.outcome, row.validator, row.original_id, row.payload)
        for record_id, row in rows.items()
    } == {
        "by-tag": ("resolved", "etag", "new-2", body),
        "by-time": ("resolved", "last-modified", "new-2", body),
        "bare": ("resolved", "none", "new-2", body),
        "same-moment": ("resolved", "etag", "old", b"old"),
        "stale": ("validator_mismatch", "etag", "new-2", None),
        "unverifiable": ("validator_mismatch", "none", "old", None),
        "early": ("no_original", None, None, None),
        "elsewhere": ("no_original", None, None, None),
        "no-url": ("malformed", None, None, None),
        "no-date": ("malformed", None, None, None),
    }
    assert [f"{name}: {value}" for name, value in rows["by-tag"].headers] == [
        *("content-type: text/html", "age: 1", "last-modified: Mon"),
        *('etag: W/"b"', "vary: c, d", "new: 1"),
    ]


def test_hot_url_resolution_matches_linear_search(as_if_large):
    rng = random.Random(1)
    visits = [
        (rng.randrange(60), f"id{n:03}", URL + rng.choice("aaaabc"), rng.random() < 0.1)
        for n in range(400)
    ]
    records = [
        record(record_id, second, 200 if is_original else 304, url=url)
        for second, record_id, url, is_original in visits
    ]
    expected = {
        record_id: max(
            (
                visit
                for visit in visits
                if visit[0] < second and visit[2:] == (url, True)
            ),
            default=[0, None],
        )[1]
        for second, record_id, url, is_original in visits
        if not is_original
    }
    assert {
        record_id: row.original_id
        for record_id, row in resolved(as_if_large, records).items()
    } == expected


def test_reads_records_from_plain_gzipped_and_truncated_files(spark, tmp_path):
    records = [record(f"id{n}", n, 200, body=b"WARC/1.1\r\n\r\n" * n) for n in range(5)]
    framed = [raw + b"\r\n\r\n" for raw in records]
    (tmp_path / "a b.warc").write_bytes(b"".join(framed[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, framed[2:]))[:-40])
    actual = [row.record for row in read_records(spark, str(tmp_path)).collect()]
    assert sorted(actual, key=repr) == sorted([*records[:4], None], key=repr)


def test_empty_input(spark):
    assert resolved(spark, []) == {}
