"""Numeric parsing and arithmetic that return null on invalid input instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, when

from starloom.functions import ColumnOrName, as_column

_DECIMAL_NUMBER = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_digits(text: ColumnOrName, max_digits: int = 18) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint; return null for any other string."""
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_decimal(text: ColumnOrName, as_type: str = "double") -> Column:
    """Parse a decimal with optional sign and exponent; return null for non-numeric, ``NaN`` or padded strings."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast(as_type))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN or infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def non_negative(number: ColumnOrName) -> Column:
    """Replace negative and non-finite values with null."""
    number = as_column(number)
    return when(is_finite(number) & (number >= 0), number)


def sum_or_zero(number: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return coalesce(F.sum(number), lit(0))


def toward_zero(number: ColumnOrName) -> Column:
    """Truncate a double toward zero; return null if it isn't finite."""
    number = finite_or_null(number)
    return number - number % 1


def whole_number(number: ColumnOrName) -> Column:
    """Cast a double to ``decimal(18,0)``, truncating instead of rounding; return null on overflow."""
    number = as_column(number)
    return when(
        F.abs(number) < 1e18, number.try_cast("bigint").try_cast("decimal(18,0)")
    )


def floor_to(number: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return as_column(number) - pmod(number, lit(step))


def floor_div(number: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", floor_to(number, divisor), lit(divisor))
