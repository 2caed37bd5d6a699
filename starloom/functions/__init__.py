"""Column expressions that use only Spark built-in functions and run entirely in the JVM."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def optimization_barrier(value: ColumnOrName) -> Column:
    """Wrap an expression so the optimizer can't inline it. The value is unchanged.

    Otherwise, predicate pushdown moves later filters below the projection and repeats the expression at each use.
    """
    return explode(array(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)
