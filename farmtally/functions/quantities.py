"""Column expressions for parsing and formatting quantities.

A reported value is a string in one of three categories:

* *numeric*: an optional sign and 1 to 15 digits, after removing commas and trimming spaces;
* *blank*: null, or empty after that cleanup;
* *withheld*: anything else, such as the marker `` (D)`` or a free-text remark.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIGITS = 15


def strip_separators(column: str) -> Column:
    """Remove all commas, leaving the rest of the value unchanged."""
    return F.replace(column, F.lit(","), F.lit(""))


def parse_number(column: str) -> Column:
    """Parse a value as a bigint, returning null if it is blank or withheld."""
    text = _clean_value_sql(column)
    # The cast accepts leading and trailing tabs and is slow on invalid input, so validate both ends first: signs
    # sort just before the digits and ':' just after. This runs on every report and is cheaper than a regex.
    return F.expr(f"""CASE WHEN {text} >= '+' AND {text} < ':'
            AND contains('0123456789', substring({text}, -1))
            AND octet_length({text}) - int({text} < '0') <= {MAX_DIGITS}
        THEN try_cast({text} AS bigint) END""")


def parse_amount(column: str) -> Column:
    """Parse a value for use in totals and averages: its number if numeric, 0 if withheld, null if blank."""
    return F.coalesce(
        parse_number(column),
        F.expr(f"CASE WHEN {_clean_value_sql(column)} != '' THEN 0 END"),
    )


def is_withheld(column: str) -> Column:
    """Check whether a value is neither blank nor numeric. Never returns null."""
    return F.isnull(parse_number(column)) & F.expr(
        f"({_clean_value_sql(column)} != '') IS TRUE"
    )


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def clip(number: Column, limit: float) -> Column:
    """Clamp a number between ``-limit`` and ``limit``, preserving nulls."""
    return F.when(number > limit, limit).when(number < -limit, -limit).otherwise(number)


def median_of(numbers: Column) -> Column:
    """Return the median of an ascending array without nulls, or null if the array is empty."""
    count = F.size(numbers)
    lower, upper = (F.get(numbers, F.shiftright(pos, 1)) for pos in (count - 1, count))
    return (lower.cast("double") + upper) / 2


def magnitude_bucket(number: Column, buckets_per_doubling: int) -> Column:
    """Return a monotonically non-decreasing log-scale bucket id for range partitioning."""
    value = number.cast("double")
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * buckets_per_doubling)


def format_quantity(number: Column) -> Column:
    """Format a number with thousands separators and no decimals, rounding half away from zero."""
    return F.format_number(F.round(number), 0)


def _clean_value_sql(column: str) -> str:
    return f"trim(replace(`{column}`, ',', ''))"
