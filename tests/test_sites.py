import itertools
import random
import statistics

import pytest

from farmtally.model import MONTHS
from farmtally.operators import coverage, site_months, sites
from tests.building import facts, make_df, make_report
from tests.comparing import assert_rows


def create_milk_site_years_df(spark, reports):
    return site_months.build_site_years(facts(spark, milk=reports))


def test_site_years_keep_latest_figure_and_break_ties_by_largest(spark):
    submissions = [
        ("2020-02-01", "9,000"),
        ("2020-03-01", "900"),
        ("2020-03-01", "1,000"),
        ("2020-04-01", " (D)"),
    ]
    (row,) = create_milk_site_years_df(
        spark,
        [
            make_report(2020, "JAN", value, received=received_at)
            for received_at, value in submissions
        ],
    ).collect()
    assert row.figures == [1000] + [None] * 11


def test_reporting_gaps_span_years_and_end_at_any_monthly_report(spark):
    rows = [
        make_report(2019, "DEC", 1),
        make_report(2020, "YEAR", 1),
        make_report(2021, "FEB", None),
        make_report(2021, "APR", 1),
    ]
    gaps_df = coverage.find_reporting_gaps(
        facts(spark, milk=[*rows, make_report(2021, "MAY", 1)])
    )
    assert_rows(gaps_df, [("Milk", 1, 2020, 1, 13), ("Milk", 1, 2021, 3, 1)])


def test_rolling_year_window_uses_calendar_months(spark):
    rows = [
        make_report(2019, "MAR", 1),
        make_report(2019, "APR", 10),
        make_report(2020, "MAR", 100),
        make_report(2022, "MAR", 1000),
    ]
    rolling_df = site_months.compute_rolling_year_totals(
        create_milk_site_years_df(spark, rows)
    ).select("rolling_total", "months_present", "year_ago")
    assert_rows(rolling_df, [(1, 1, None), (11, 2, None), (110, 2, 1), (1000, 1, None)])


def test_interpolation_spans_years_without_figures(spark):
    rows = [
        make_report(2018, "DEC", 0),
        make_report(2019, "JUN", " (D)"),
        make_report(2020, "DEC", 240),
        make_report(2021, "JAN", ""),
    ]
    interpolated_df = site_months.interpolate_missing_months(
        create_milk_site_years_df(spark, rows)
    ).drop("commodity", "site_id")
    assert_rows(interpolated_df, [(2019, 6, 6, 18, 60.0), (2021, 1, 1, None, None)])


def test_anomaly_thresholds_are_exclusive(spark):
    rows = [
        make_report(2020, month, value)
        for month, value in zip(MONTHS, (30, 30, 30, 90, 91, 10, 9))
    ]
    anomalies_df = site_months.detect_anomalies(create_milk_site_years_df(spark, rows))
    assert_rows(
        anomalies_df.select("figure", "median_figure", "direction"),
        [(91, 30, "high"), (9, 30, "low")],
    )


@pytest.mark.parametrize("bands_per_doubling", [0, 1, 64])
def test_concentration_is_exact_for_any_bucket_width(spark, bands_per_doubling):
    rng = random.Random(2)
    site_counts = (1, 2, 9, 10, 11, 500)
    totals_by_year = {
        n: [rng.choice([50, int(rng.lognormvariate(5, 2)) + 1]) for _ in range(n)]
        for n in site_counts
    }
    totals_by_year |= {0: [7] * 24, -1: [5, 3, 2], -2: [10**17, 10**17 - 1, 1]}
    rows = [
        ("Milk", year, total)
        for year, totals in totals_by_year.items()
        for total in totals
    ]
    concentration_df = sites.compute_concentration(
        make_df(spark, rows, "commodity string, year int, site_total bigint"),
        bands_per_doubling,
    )

    def compute_expected(totals):
        totals, grand_total = sorted(totals, reverse=True), sum(totals)
        sites_for_half = next(
            n
            for n, running_total in enumerate(itertools.accumulate(totals), 1)
            if 2 * running_total >= grand_total
        )
        herfindahl_index = sum((total / grand_total) ** 2 for total in totals)
        return pytest.approx(
            (
                len(totals),
                sum(totals[:10]) / grand_total,
                herfindahl_index,
                statistics.median(totals),
                sites_for_half,
            )
        )

    assert {row.year: row[2:] for row in concentration_df.collect()} == {
        year: compute_expected(totals) for year, totals in totals_by_year.items()
    }


def test_growth_decomposes_into_entry_exit_expansion_and_contraction(spark):
    values_by_site = {1: (10, 15), 2: (20, 18), 3: (7, " (D)"), 4: (None, 100)}
    rows = [
        make_report(2020 + n, "YEAR", values[n], site=site)
        for site, values in values_by_site.items()
        for n in (0, 1)
    ]
    components_df = sites.decompose_growth(
        sites.compute_site_totals(facts(spark, honey=rows))
    )
    assert_rows(components_df, [("Honey", 2021, 100, -7, 5, -2, 96)])


def test_trend_line_accounts_for_gaps_between_years(spark):
    rows = [make_report(2000 + n, "YEAR", 2**n) for n in (0, 1, 5)] + [
        make_report(2009, "YEAR", 0)
    ]
    (trend,) = sites.fit_trend_lines(
        sites.get_latest_yearly_figures(facts(spark, honey=rows))
    ).collect()
    assert trend[2:] == pytest.approx((3, 2005, 2.0, 64.0))
