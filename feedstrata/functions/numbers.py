"""Safe numeric parsing, with or without ANSI mode, and numerically stable sums.

Each cast is guarded by a regex, because Spark also accepts ``1.5d``, ``0x1p3`` and
tab-padded numbers, none of which are valid in this feed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

REPORT_DECIMALS = 6

_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan|inf|infinity))\z"


def is_integer(text: Column) -> Column:
    """Check whether the text is an optional sign followed by ASCII digits, of any length."""
    return text.rlike(_INTEGER)


def to_int(text: Column) -> Column:
    """Parse the text as a 32-bit integer; return null if it is invalid or out of range."""
    parsed = text.try_cast("int")
    # Nearly all values round-trip through the cast, which is cheaper to check than the regex.
    return when((parsed.cast("string") == text) | is_integer(text), parsed)


def to_double(text: Column) -> Column:
    """Parse the text as a double, including ``NaN`` and ``Infinity``; return null if invalid."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and ``NaN`` values with null."""
    return when(F.abs(value) < float("inf"), value)


def round_for_report(value: Column | str) -> Column:
    """Round to report precision, so that summation order cannot affect ties."""
    return F.round(value, REPORT_DECIMALS)


def stable_sum(column: str) -> Column:
    """Sum a column without floating-point drift from the row count or row order."""
    return expr(stable_sum_sql(column))


def stable_sum_sql(column: str) -> str:
    """Build the Spark SQL expression for :func:`stable_sum`.

    Over the millions of rows in a hot series, a plain sum's error exceeds the report precision.
    Whole millionths are summed exactly as decimals, and only the remainder as a double.
    """
    scale = 10**REPORT_DECIMALS
    scaled = f"if(abs({column}) < {2**53 // scale}, rint({column} * {scale}), 0D)"
    exact_sum = f"double(sum(CAST(bigint({scaled}) AS DECIMAL(18, 0))) / {scale})"
    return f"({exact_sum} + sum({column} - {scaled} / {scale}))"
