"""Table-driven tests for column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import array, concat_ws, transform

from starloom import moments
from starloom.frames import create_dataframe
from starloom.functions import numbers, text, times

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30, 5, 123456)

CASES = {
    "parse_digits": (
        numbers.parse_digits,
        "string",
        {"007": 7, "9" * 19: None, "7\n": None, "-1": None, "": None},
    ),
    "parse_decimal": (
        numbers.parse_decimal,
        "string",
        {"-1.5e2": -150.0, ".5": 0.5, "NaN": None, "1d": None, " 1": None},
    ),
    "non_negative": (
        numbers.non_negative,
        "double",
        {0.0: 0.0, -1.0: None, nan: None, inf: None},
    ),
    "toward_zero": (
        numbers.toward_zero,
        "double",
        {218.9: 218.0, -1.9: -1.0, 1e20: 1e20, nan: None},
    ),
    "whole_number": (
        numbers.whole_number,
        "double",
        {218.9: Decimal(218), -1.9: Decimal(-1), 1e18: None, nan: None},
    ),
    "floor_div": (
        lambda c: numbers.floor_div(c, 1000),
        "bigint",
        {-1: -1, 999: 0, 2**62 + 96: (2**62 + 96) // 1000},
    ),
    "from_epoch_millis": (
        times.from_epoch_millis,
        "bigint",
        {-1: datetime(1969, 12, 31, 23, 59, 59, 999000), 2**62: None},
    ),
    "utc_date": (
        times.utc_date,
        "bigint",
        {-1: date(1969, 12, 31), 1541105830796: date(2018, 11, 1)},
    ),
    "utc_hour": (times.utc_hour, "bigint", {-1: 23, 1541105830796: 20}),
    "epoch_micros": (
        times.epoch_micros,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: 1552185005123456},
    ),
    "floor_time": (
        lambda c: times.floor_time(c, times.HOUR_MS),
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: datetime(2019, 3, 10, 2)},
    ),
    "format_seconds": (
        times.format_seconds,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: "2019-03-10 02:30:05"},
    ),
    "week_start": (
        times.week_start,
        "date",
        {date(2019, 1, 6): date(2018, 12, 31), date(2019, 1, 7): date(2019, 1, 7)},
    ),
    "weekdays": (
        lambda c: concat_ws(
            " ", *(weekday_format.of(c) for weekday_format in times.WeekdayFormat)
        ),
        "date",
        {date(2018, 12, 30): "6 0 Sun", date(2018, 12, 31): "0 1 Mon"},
    ),
    "calendar_parts": (
        lambda c: array(*times.calendar_parts(c)),
        "timestamp_ntz",
        {
            datetime(2018, 12, 31, 23): [23, 31, 1, 12, 2018],
            datetime(2021, 1, 1): [0, 1, 53, 1, 2021],
        },
    ),
    "parse_time": (
        times.parse_time,
        "string",
        {
            "2019-03-10 02:30:05.123456": DST_GAP_TIMESTAMP,
            "2019-03-10T02:30:05.123456Z": DST_GAP_TIMESTAMP,
            "2019-03-10T04:30:05.123456+02:00": DST_GAP_TIMESTAMP,
            "2019-03-10": datetime(2019, 3, 10),
            "soon": None,
        },
    ),
    "parse_instant": (
        times.parse_instant,
        "string",
        {
            "2017-09-30T02:00:00+02:00": datetime(2017, 9, 30, tzinfo=UTC),
            "2017-09-30T00:00:00": None,
            "n/a": None,
        },
    ),
    "words": (
        text.words,
        "string",
        {"SCHÖN, good2bad!": ["schön", "good", "bad"], None: []},
    ),
    "normalise": (text.normalise, "string", {" A\t\n É ": "a é "}),
    "file_stem": (
        text.file_stem,
        "string",
        {"a.b/btcusd.v2.csv": "btcusd", ".csv": ""},
    ),
    "one_folder": (
        lambda c: text.matches_glob(c, "a/*.json"),
        "string",
        {"a/b.json": True, "a/b/c.json": False, "a/bxjson": False},
    ),
    "any_depth": (
        lambda c: text.matches_glob(c, "a/**.json"),
        "string",
        {"a/b/c.json": True, "a/b.json.bak": False},
    ),
    "is_csv_record": (
        lambda c: text.is_csv_record(c, text.csv_fields(c), 2),
        "string",
        {
            ",": True,
            '"a,""b",c': True,
            '"' + 'x""' * 100_000 + '",': True,
            "a": False,
            'a"b,c': False,
            '"a"b,c': False,
        },
    ),
    "csv_with_a_broken_tail": (
        lambda c: text.is_csv_record(c, text.csv_fields(c), 2),
        "string",
        {'a,b,"c': False},
    ),
    "csv_fields": (
        lambda c: transform(text.csv_fields(c), text.csv_unquote),
        "string",
        {' a,"b,""c""\r\n",,""': [" a", 'b,"c"\r\n', "", ""]},
    ),
    "csv_quote": (text.csv_quote, "string", {"a": "a", 'a"b': '"a""b"', None: ""}),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    function, column_type, expected = CASES[name]
    input_df = create_dataframe(
        spark, [(value,) for value in expected], f"value {column_type}"
    )
    assert input_df.select(function("value")).toArrow()[0].to_pylist() == list(
        expected.values()
    )


def test_datetime_helpers_use_utc():
    assert moments.to_millis("1970-01-01T02:00:00+01:00") == 3_600_000
    assert moments.to_millis(date(1970, 1, 2)) == 86_400_000
    assert moments.add_months("2019-01-31", -1) == datetime(2018, 12, 1)
    assert (
        moments.fill_template("{year}/{month}/{day}/{hour}/{date}", "2019-01-02T03:04")
        == "2019/01/02/03/2019-01-02"
    )
