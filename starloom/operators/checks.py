"""Declarative data quality checks on counts, used to build a report or to fail a load."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, count, lit, struct

from starloom.frames import run_sql, union_all


class QualityError(ValueError):
    """Raised when data fails a quality check that a load depends on."""


@dataclass(frozen=True)
class Check:
    """A scalar SQL query and its expected result."""

    name: str
    sql: str
    expected: int = 0

    @classmethod
    def no_nulls(cls, table: str, column: str) -> "Check":
        """Build a not-null check. If the column has no nulls, Parquet statistics answer it without a scan."""
        return cls(
            f"{table}.{column}",
            f"SELECT count(*) FROM `{table}` WHERE `{column}` IS NULL",
        )


def run_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run all checks in one Spark query and return one row per check. ``stops_run`` flags the first failure."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            run_sql(spark, tables, check.sql).scalar().alias("actual"),
            lit(check.expected).alias("expected"),
        )
        for check in checks
    ]
    results_array = array(*results).cast(
        "array<struct<check_name string, actual bigint, expected bigint>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(results_array.alias("outcomes"))
        .selectExpr(
            "posexplode(outcomes) AS (place, outcome)",
            "array_position(transform(outcomes, each -> each.actual <=> each.expected), false) AS first_failure",
        )
        .selectExpr(
            "place + 1 AS check_no",
            "outcome.*",
            "outcome.actual <=> outcome.expected AS passed",
            "place + 1 = first_failure AS stops_run",
        )
    )


def enforce_checks(report: Iterable[Row]) -> None:
    """Raise ``QualityError`` for the first failed check in a ``run_checks`` report."""
    for row in report:
        if row.stops_run:
            raise QualityError(
                f"Check {row.check_no} ({row.check_name}) expected {row.expected}, found {row.actual}"
            )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def reconcile_row_counts(
    source_df: DataFrame, valid_df: DataFrame, rejected_df: DataFrame
) -> None:
    """Raise ``QualityError`` unless the valid and rejected row counts add up to the source row count."""
    counts = dict(
        row_counts(
            {"read": source_df, "kept": valid_df, "set aside": rejected_df}
        ).collect()
    )
    if counts["kept"] + counts["set aside"] != counts["read"]:
        raise QualityError(f"Rows were lost or doubled: {counts}")
