"""Transform the raw commodity tables into a single fact DataFrame."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.functions import quantities

FACT_COLUMNS = (
    "commodity",
    "year",
    "period",
    "state_ansi",
    "site_id",
    "amount",
    "is_suppressed",
)


def union_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables with a ``commodity`` label, keeping duplicates. Filtering on the label prunes whole tables."""
    labelled_dfs = (
        df.select(F.lit(commodity).alias("commodity"), "*")
        for commodity, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Strip thousands separators from ``value``, leaving everything else unchanged. This is idempotent."""
    return df.withColumn("value", quantities.strip_separators("value"))


def to_facts(reports: DataFrame, withheld_as_zero: bool = True) -> DataFrame:
    """Parse each report's ``value`` without dropping any rows.

    ``figure`` is the published number, if any. ``amount`` is used for sums and averages and equals ``figure``,
    except that withheld values become 0 when ``withheld_as_zero`` is true. ``is_suppressed`` flags
    withheld values.
    """
    figure = quantities.parse_number("value")
    return reports.withColumns(
        {
            "figure": figure,
            "amount": quantities.parse_amount("value") if withheld_as_zero else figure,
            "is_suppressed": quantities.is_withheld("value"),
        }
    )
