import csv
import io
import itertools
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from farmtally.functions import periods, quantities, text
from tests.building import at, make_df


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}").select(
        function(F.col("value"))
    )
    return [row[0] for row in df.collect()]


def test_value_parsing_matches_reference_regex(spark):
    short_values = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("07+-, .\t\n/:e٣", repeat=n)
    ]
    long_values = [
        sign + "9" * digits
        for sign in ("", "+", "-", "0")
        for digits in (14, 15, 16, 19, 40)
    ]
    values = [None, " (D)", *short_values, *long_values]

    def parse_with_regex(value):
        cleaned = (value or "").replace(",", "").strip(" ")
        if re.fullmatch("[+-]?[0-9]{1,15}", cleaned):
            return (int(cleaned), int(cleaned), False)
        return (None, 0, True) if cleaned else (None, None, False)

    parsed_cols = (
        quantities.parse_number("value"),
        quantities.parse_amount("value"),
        quantities.is_withheld("value"),
    )
    actual = (
        make_df(spark, [(value,) for value in values], "value string")
        .select(*parsed_cols)
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        parse_with_regex(value) for value in values
    ]


def test_format_quantity_preserves_precision_and_rounds_half_up(spark):
    numbers = [0, 950, -1204000, 2**62 + 1]
    assert apply_column_function(
        spark, quantities.format_quantity, numbers, "bigint"
    ) == [f"{number:,}" for number in numbers]
    assert apply_column_function(
        spark, quantities.format_quantity, [2.5, 1000.4, None], "double"
    ) == ["3", "1,000", None]


def test_median_of_odd_even_and_empty_arrays(spark):
    assert apply_column_function(
        spark, quantities.median_of, [[1, 2, 9], [1, 2], [4], []], "array<bigint>"
    ) == [2, 1.5, 4, None]


def test_magnitude_bucket_is_monotonic(spark):
    numbers = sorted(
        {
            sign * (2**power + offset)
            for sign in (1, -1)
            for power in range(63)
            for offset in (-1, 0, 1)
        }
    )
    buckets = apply_column_function(
        spark, lambda number: quantities.magnitude_bucket(number, 64), numbers, "bigint"
    )
    assert buckets == sorted(buckets)


def test_month_number_requires_exact_label(spark):
    labels = ["JAN", "DEC", "Jan", "JAN ", "JAN,FEB", "YEAR", "", None]
    assert (
        apply_column_function(spark, periods.month_number, labels)
        == [1, 12] + [None] * 6
    )


@pytest.mark.parametrize("month", [1, 12])
def test_month_index_round_trip(spark, month):
    def round_trip(year):
        index = periods.month_index(year, month)
        return F.array(periods.year_of(index), periods.month_of(index))

    years = [-(2**31), -1, 0, 2023, 2**31 - 1]
    assert apply_column_function(spark, round_trip, years, "int") == [
        [year, month] for year in years
    ]


def test_weeks_begin_on_monday(spark):
    timestamps = [at("2024-01-07 23:59:59"), at("2024-01-08"), at("1969-12-31")]
    expected = [date(2024, 1, 1), date(2024, 1, 8), date(1969, 12, 29)]
    assert (
        apply_column_function(spark, periods.week_start, timestamps, "timestamp_ntz")
        == expected
    )


def test_fold_case_preserves_accented_characters(spark):
    assert apply_column_function(spark, text.fold_case, ["ÉVAN k"]) == ["Évan k"]


def test_csv_quoting_and_splitting_round_trip(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a ,"未', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(["1", 'a "long", remark ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()

    assert (
        apply_column_function(
            spark,
            lambda line: F.transform(text.split_fields(line), text.unquote),
            lines,
        )
        == records
    )
    assert (
        apply_column_function(
            spark,
            lambda row: F.array_join(F.transform(row, text.quote), ","),
            records,
            "array<string>",
        )
        == lines
    )
