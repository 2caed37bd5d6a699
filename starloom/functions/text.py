"""String helpers for tokenization, normalization, file paths and CSV records."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring_index,
    trim,
    when,
)

from starloom.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WILDCARDS = {"**": ".*", "*": "[^/]*"}


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of Unicode letters; return an empty array for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def normalise(text: ColumnOrName) -> Column:
    """Lowercase text, collapse ASCII whitespace to single spaces and trim both ends."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def file_stem(path: ColumnOrName) -> Column:
    """Return a path's base name up to its first dot."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def matches_glob(path: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire path matches a glob, where ``**`` matches slashes and ``*`` doesn't."""
    parts = re.split(r"(\*\*|\*)", pattern)
    regex = "".join(_WILDCARDS.get(part, re.escape(part)) for part in parts)
    return as_column(path).rlike(rf"(?s)\A{regex}\z")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV record into fields, preserving quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CSV_FIELD}),"), 1)


def is_csv_record(line: ColumnOrName, fields: ColumnOrName, field_count: int) -> Column:
    """Check whether ``csv_fields`` parsed the entire line into exactly ``field_count`` fields."""
    return (size(fields) == field_count) & (array_join(fields, ",") == as_column(line))


def csv_unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field."""
    unquoted = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def csv_quote(value: ColumnOrName) -> Column:
    """Format a value as a CSV field, quoting only when needed. Null becomes an empty field."""
    value = coalesce(value, lit(""))
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
