"""Calendar arithmetic on years and period labels, independent of the session time zone."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from farmtally.model import MONTHS


def month_number(period: Column) -> Column:
    """Map the exact period labels JAN to DEC to 1 to 12, and anything else to null."""
    return F.nullif(F.find_in_set(period, F.lit(",".join(MONTHS))), F.lit(0))


def month_index(year: Column, month: Column | int) -> Column:
    """Return the number of months since January of year 0, so differences work across year boundaries."""
    return year.cast("bigint") * 12 + (month - 1)


def year_of(index: Column) -> Column:
    """Extract the year from a month index."""
    return F.floor(index / 12).cast("int")


def month_of(index: Column) -> Column:
    """Extract the month (1 to 12) from a month index."""
    return (F.pmod(index, F.lit(12)) + 1).cast("int")


def months_late(year: Column, period: Column, received_at: Column) -> Column:
    """Return the calendar months from the reporting month to the month received, or null for non-monthly periods."""
    received_date = received_at.cast("date")
    return month_index(F.year(received_date), F.month(received_date)) - month_index(
        year, month_number(period)
    )


def month_bit(month: Column) -> Column:
    """Encode a month as a single-bit integer mask. Combine masks with ``bit_or``."""
    return F.call_function("shiftleft", F.lit(1), month - 1)


def has_month(month_mask: Column, month: Column) -> Column:
    """Check whether the month is set in a month bitmask."""
    return month_mask.bitwiseAND(month_bit(month)) != 0


def last_month(month_mask: Column) -> Column:
    """Return the latest month in a month bitmask, or null if no bits are set."""
    return F.when(month_mask != 0, F.length(F.bin(month_mask)))


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))


def week_start(moment: Column) -> Column:
    """Return the Monday of a timestamp's week."""
    return F.trunc(moment.cast("date"), "week")


def previous_year_value(value: Column | str, *partition_cols: str) -> Column:
    """Return the previous calendar year's value, or null if that year is missing. Expects one row per key and year."""
    window = Window.partitionBy(*partition_cols).orderBy("year")
    return F.when(
        F.lag("year").over(window) + 1 == F.col("year"), F.lag(value).over(window)
    )
