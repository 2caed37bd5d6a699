"""Validate stored tables against their declared primary key, not-null and foreign key constraints."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.frames import create_dataframe, union_all
from starloom.functions.numbers import sum_or_zero
from starloom.operators.checks import QualityError

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, column_name string, rule string, row_count bigint, violations bigint"


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary key, its other required columns, and the table that each foreign key references."""

    key: str
    required: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)


def audit(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return one row per check, in declaration order, with the table's ``row_count`` and the number of ``violations``.

    ``not_null`` counts nulls, ``unique`` counts duplicates beyond the first row per value, and ``reference`` counts
    rows whose non-null foreign key has no match. Only the checked columns are read, pre-aggregated by value.
    """
    checks = [
        check_df.select(lit(name).alias("table_name"), "*")
        for name, spec in constraints.items()
        for check_df in _build_checks(tables[name], spec, tables)
    ]
    report = union_all(checks).collect()
    if empty_tables := sorted({row.table_name for row in report if not row.row_count}):
        logger.warning("These tables are empty: %s", ", ".join(empty_tables))
    return create_dataframe(checks[0].sparkSession, report, _REPORT_SCHEMA)


def enforce_audit(report: DataFrame) -> DataFrame:
    """Raise ``QualityError`` for the first failed check, or return the report if all checks passed."""
    if row := report.filter("violations > 0").first():
        raise QualityError(
            f"{row.table_name}.{row.column_name} breaks the rule {row.rule} in {row.violations} rows"
        )
    return report


def _build_checks(
    df: DataFrame, spec: TableConstraints, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    def build_result(column: str, rule: str, violations: Column) -> Column:
        labels = (lit(column).alias("column_name"), lit(rule).alias("rule"))
        return struct(
            *labels,
            sum_or_zero("_rows").alias("row_count"),
            sum_or_zero(violations).alias("violations"),
        )

    row_count = count("*").alias("_rows")
    required = (spec.key, *spec.required)
    by_key = df.groupBy(spec.key).agg(
        row_count, *(count_if(isnull(name)).alias(f"_{name}") for name in required)
    )
    results = [build_result(name, "not_null", col(f"_{name}")) for name in required]
    results.append(
        build_result(spec.key, "unique", when(isnotnull(spec.key), col("_rows") - 1))
    )
    yield by_key.agg(array(*results).alias("outcomes")).select(inline("outcomes"))

    for column, parent_table in spec.references.items():
        parent_keys = (
            tables[parent_table].select(column, lit(True).alias("_is_known")).distinct()
        )
        orphan_count = when(isnotnull(column) & isnull("_is_known"), col("_rows"))
        foreign_key_counts = (
            df.groupBy(column).agg(row_count).join(parent_keys, column, "left")
        )
        yield foreign_key_counts.agg(
            build_result(column, "reference", orphan_count).alias("outcome")
        ).select("outcome.*")
