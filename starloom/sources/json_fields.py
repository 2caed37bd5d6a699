"""Parse JSON text into typed columns, with a rejection reason for each invalid document."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    size,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starloom.functions import optimization_barrier
from starloom.functions.numbers import finite_or_null
from starloom.functions.times import (
    FIRST_CALENDAR_MS,
    LAST_CALENDAR_MS,
    from_epoch_micros,
    parse_time,
)

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"
_PLAIN_WHOLE_NUMBER = r"\A-?(0|[1-9][0-9]*+)(\.0++)?\z"
_DOTTED_PATH = r"\$(\.[^.\[\]*]+(\[[0-9]+\])*)+"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_seal"
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
# Matches numbers the parser would round to a double: those with an exponent or more digits than a decimal can hold.
_INEXACT_NUMBER = r"-?(?=[0-9.]*+[eE]|[0-9.]{38})(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,\]}])"
_NEXT_INEXACT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_INEXACT_NUMBER})[0-9.eE+-]++)*+)({_INEXACT_NUMBER})'
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def _parse_double(text: Column) -> Column:
    return when(text.rlike(_JSON_NUMBER), finite_or_null(text.try_cast("double")))


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|[-.]", ""), lit("0"))


def _parse_integral_decimal(text: Column) -> Column:
    """Parse a number such as ``0.7e1`` as a bigint, or return null if the cast would lose significant digits."""
    converted = text.try_cast("decimal(19,0)").try_cast("bigint")
    is_integral = _significant_digits(text) == _significant_digits(
        converted.cast("string")
    )
    return when(text.rlike(_JSON_NUMBER) & is_integral, converted)


def _parse_bigint(text: Column) -> Column:
    """Parse a bigint, skipping decimal arithmetic for the common forms ``7`` and ``7.0``."""
    fast_path = substring_index(text, ".", 1).try_cast("bigint")
    # The lambda keeps the rare fallback out of codegen, where it would make the generated code too large for the JIT.
    fallback = transform(array(text), _parse_integral_decimal)[0]
    return when(text.rlike(_PLAIN_WHOLE_NUMBER), fast_path).otherwise(fallback)


def _parse_epoch_millis(text: Column) -> Column:
    in_range = text.try_cast("double").between(FIRST_CALENDAR_MS, LAST_CALENDAR_MS)
    return when(in_range, from_epoch_micros(_parse_bigint(text) * 1000))


# Maps each field kind to its column type and its converter from text. Converters return null on failure.
_FIELD_CONVERTERS = {
    "string": ("string", lambda text: text),
    "boolean": ("boolean", lambda text: text.try_cast("boolean")),
    "double": ("double", _parse_double),
    "bigint": ("bigint", _parse_bigint),
    "int": ("int", lambda text: _parse_bigint(text).try_cast("int")),
    "epoch_millis": ("timestamp_ntz", _parse_epoch_millis),
    "time": ("timestamp_ntz", parse_time),
}


@dataclass(frozen=True)
class Field:
    """Maps a JSON path, such as ``ts``, ``device.os`` or ``tags[0]``, to a typed output column."""

    path: str
    column: str
    kind: str = "string"

    def __post_init__(self) -> None:
        if self.kind not in _FIELD_CONVERTERS:
            raise ValueError(
                f"Field {self.column} has kind {self.kind!r}; use one of {sorted(_FIELD_CONVERTERS)}"
            )

    @property
    def key(self) -> str:
        """The top-level key of the path."""
        return re.split(r"[.\[]", self.path, maxsplit=1)[0]

    @property
    def is_plain_text(self) -> bool:
        """Whether the field is a top-level string."""
        return self.kind == "string" and self.path == self.key


def fields_to_ddl(fields: Sequence[Field]) -> str:
    """Return the DDL schema string for the fields' output columns."""
    return ", ".join(
        f"`{field.column}` {_FIELD_CONVERTERS[field.kind][0]}" for field in fields
    )


def with_json_paths(fields: Sequence[Field], json_paths: Sequence[str]) -> list[Field]:
    """Return the fields remapped, by position, to JSONPaths such as ``$.device.os`` or ``$['tags'][0]``."""
    if len(json_paths) != len(fields):
        raise ValueError(f"{len(json_paths)} paths can't fill {len(fields)} columns")
    dotted_paths = [
        re.sub(r"""\[(['"])([^.\[\]]+)\1\]""", r".\2", path) for path in json_paths
    ]
    if invalid_paths := [
        path for path in dotted_paths if not re.fullmatch(_DOTTED_PATH, path)
    ]:
        raise ValueError(
            f"A path must name one value by plain keys and positions: {invalid_paths}"
        )
    return [
        replace(field, path=path.removeprefix("$."))
        for field, path in zip(fields, dotted_paths, strict=True)
    ]


def _with_json_object(
    df: DataFrame,
    text: str,
    schema: StructType | MapType,
    output_col: str,
    preprocess: Callable[[str], Column] = col,
) -> DataFrame:
    """Parse the ``text`` column into ``output_col``, which is null unless the text is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with a trailing sentinel holding the text's hash. The sentinel only parses as the second element if the text
    is a single, complete value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), preprocess(text), lit(f',{{"{_SENTINEL_KEY}":"'), sentinel, lit('"}]')
    )
    parsed_df = df.withColumn(
        output_col,
        optimization_barrier(from_json(wrapped_json, ArrayType(schema), _STRICT_JSON)),
    )
    is_single_object = (size(output_col) == 2) & (
        get(output_col, 1)[_SENTINEL_KEY] == sentinel
    )
    return parsed_df.withColumn(output_col, when(is_single_object, get(output_col, 0)))


def _quote_inexact_numbers(fields: Sequence[Field], text: str) -> Column:
    """Quote numbers that the JSON parser would round, so that they are validated against their original digits.

    Double fields are rounded regardless, so an exponent in such a field alone does not trigger the rewrite.
    """
    exact_paths = " ".join(field.path for field in fields if field.kind != "double")
    double_paths = (field.path for field in fields if field.path not in exact_paths)
    negative_lookbehinds = "".join(
        f'(?<!"{re.escape(path)}":)' for path in double_paths
    )
    quoted = regexp_replace(text, _NEXT_INEXACT_NUMBER, '$1"$2"')
    return when(
        col(text).rlike(rf"[:,\[]{negative_lookbehinds}\s*+{_INEXACT_NUMBER}"), quoted
    ).otherwise(col(text))


def _invalid_object_reason(text: str) -> Column:
    return when(
        isnull("_object"),
        when(col(text).rlike(r"\A[ \t]*+\z"), "blank").otherwise("not_object"),
    )


def extract_columns(df: DataFrame, text: str, columns: str) -> DataFrame:
    """Add the declared, possibly nested columns, plus a ``reason`` where the text is not exactly one JSON object."""
    schema = StructType.fromDDL(columns)
    parsed_df = _with_json_object(
        df,
        text,
        StructType([*schema, StructField(_SENTINEL_KEY, StringType())]),
        "_object",
    )
    values = {name: col("_object")[name] for name in schema.names}
    return parsed_df.withColumns(
        {**values, "reason": _invalid_object_reason(text)}
    ).drop("_object")


def extract_fields(
    df: DataFrame, text: str, fields: Sequence[Field], lenient: bool = False
) -> DataFrame:
    """Add one column per field, plus ``reason`` and ``bad_field``, which are null for valid documents.

    Keys are case-sensitive. Numbers may be quoted, and an empty string is treated as a missing number.
    ``reason`` is ``blank``, ``not_object`` or ``bad_value``; ``bad_field`` is the path of the first invalid value.
    If ``lenient``, invalid values become null without setting ``reason``, so filtering on it triggers no conversions.
    """
    # Variants preserve nested values and the digits of plain numbers, but are more expensive than strings.
    variant_keys = {field.key for field in fields if not field.is_plain_text}
    keys = dict.fromkeys([*(field.key for field in fields), _SENTINEL_KEY])
    schema = StructType(
        [
            StructField(key, VariantType() if key in variant_keys else StringType())
            for key in keys
        ]
    )

    def extract_text(field: Field) -> Column:
        value = col("_object")[field.key]
        subpath = "$" + field.path.removeprefix(field.key)
        return (
            try_variant_get(value, subpath, "string")
            if field.key in variant_keys
            else value
        )

    text_cols = {f"_text_{i}": field for i, field in enumerate(fields)}
    parsed_df = _with_json_object(
        df, text, schema, "_object", partial(_quote_inexact_numbers, fields)
    )
    parsed_df = parsed_df.withColumns(
        {name: extract_text(field) for name, field in text_cols.items()}
    )
    typed_df = parsed_df.withColumns(
        {
            field.column: _FIELD_CONVERTERS[field.kind][1](col(name))
            for name, field in text_cols.items()
        }
    )
    invalid_paths = [
        when((col(name) != "") & isnull(field.column), field.path)
        for name, field in text_cols.items()
        if field.kind != "string"
    ]
    malformed_reason = _invalid_object_reason(text)
    return (
        typed_df.withColumn(
            "bad_field", coalesce(*invalid_paths, lit(None).cast("string"))
        )
        .withColumn(
            "reason",
            (
                malformed_reason
                if lenient
                else malformed_reason.when(isnotnull("bad_field"), "bad_value")
            ),
        )
        .drop("_object", *text_cols)
    )


def count_keys(df: DataFrame, text: str) -> DataFrame:
    """Count ``documents`` per top-level ``field_name`` and ``json_type``, grouped by all columns except ``text``.

    Most documents share the same keys and types, so they are pre-aggregated by schema before the keys are exploded.
    """

    def prefix_strings(column: str) -> Column:
        """Prefix every JSON string with ``s`` to distinguish it from other types once all values are read as text."""
        return regexp_replace(column, _JSON_STRING, '"s$1')

    def infer_json_type(value: Column) -> Column:
        json_type = when(value.isNull(), "null")
        for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
            json_type = json_type.when(value.startswith(prefix), type_name)
        return json_type.otherwise("number")

    group_cols = df.drop(text).columns
    parsed_df = _with_json_object(
        df, text, MapType(StringType(), StringType()), "_object", prefix_strings
    )
    types = transform(map_values("_object"), infer_json_type)
    schema_counts_df = parsed_df.groupBy(
        *group_cols, map_keys("_object").alias("_keys"), types.alias("_types")
    ).count()
    return (
        schema_counts_df.select("*", posexplode("_keys").alias("_place", "_key"))
        .filter("array_position(_keys, _key) = _place + 1")
        .groupBy(
            *group_cols,
            expr("substr(_key, 2) AS field_name"),
            expr("_types[_place] AS json_type"),
        )
        .agg(F.sum("count").alias("documents"))
    )
