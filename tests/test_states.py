import pytest

from farmtally.model import MONTHS
from farmtally.operators import coverage, state_trends
from tests.building import annual, facts, make_report, states
from tests.comparing import assert_rows


def build_annual_rows(
    totals: list, state: str = "ALDER", commodity: str = "Milk"
) -> list[tuple]:
    """Build consolidated annual rows for consecutive years starting in 2000."""
    return [(state, year, commodity, total) for year, total in enumerate(totals, 2000)]


def test_yearly_growth_is_null_after_missing_year(spark):
    growth_df = state_trends.compute_yearly_growth(
        annual(spark, build_annual_rows([0, 10, 15, None, 35])), average_years=3
    )
    expected = [
        (2000, None, None, 0),
        (2001, 10, None, 5),
        (2002, 5, 0.5, 25 / 3),
        (2004, None, None, 25),
    ]
    assert_rows(
        growth_df.select("year", "yearly_change", "growth", "moving_average"), expected
    )


def test_flat_or_missing_year_ends_declining_run(spark):
    rows = build_annual_rows([9, 8, 7, 6, 6, 5, 4, 0, 3, 2]) + build_annual_rows(
        [1, 1, 1, 1, 1, 1, 4, 3, 2, 1], "BIRCH"
    )
    runs_df = state_trends.find_declining_runs(annual(spark, rows)).drop("commodity")
    assert_rows(
        runs_df, [("ALDER", 2001, 2003, 9, 6, False), ("BIRCH", 2007, 2009, 4, 1, True)]
    )


def test_tied_states_have_same_rank(spark):
    rows = (
        build_annual_rows([4, 1])
        + build_annual_rows([4, 2], "BIRCH")
        + build_annual_rows([2, 5], "CEDAR")
    )
    ranks_df = state_trends.compute_share_and_rank(annual(spark, rows)).filter(
        "state != 'BIRCH'"
    )
    expected = [(1, 0.4, None), (3, 0.125, -2), (3, 0.2, None), (1, 0.625, 2)]
    assert_rows(ranks_df.select("state_rank", "share", "places_gained"), expected)


def test_constant_series_has_null_correlation(spark):
    rows = build_annual_rows([1, 2, 3, 4, 5]) + build_annual_rows(
        [50, 40, 30, 20, 10], commodity="Honey"
    )
    rows += build_annual_rows([7] * 5, commodity="Cheese") + build_annual_rows(
        [1, 2, 3, 4, 0], commodity="Coffee"
    )
    correlations = {
        row[1:3]: row.correlation
        for row in state_trends.compute_commodity_correlations(
            annual(spark, rows)
        ).collect()
    }
    assert correlations == {
        ("Cheese", "Honey"): None,
        ("Cheese", "Milk"): None,
        ("Honey", "Milk"): pytest.approx(-1),
    }


def test_outliers_include_spikes_and_dips_but_not_level_shifts(spark):
    rows = build_annual_rows(
        [10, 10, 21, 10, 10, 0, 10, 20, 10, 10]
    ) + build_annual_rows([1, 1, 1, 9, 9, 9], "BIRCH")
    outliers_df = state_trends.find_outlier_totals(annual(spark, rows))
    assert_rows(
        outliers_df,
        [
            ("ALDER", 2002, "Milk", 21, 10, "spike"),
            ("ALDER", 2005, "Milk", 0, 10, "dip"),
        ],
    )


def test_seasonal_index_uses_only_complete_years(spark):
    complete_year = [
        make_report(2020, month, 13 if month == "MAY" else 1) for month in MONTHS
    ]
    incomplete_year = [
        make_report(2021, month, " (D)" if month == "MAY" else 50) for month in MONTHS
    ]
    index_df = state_trends.compute_seasonal_index(
        facts(spark, milk=complete_year + incomplete_year), states(spark)
    )
    assert_rows(
        index_df,
        [
            ("Milk", "ALDER", month, 1, 6.5 if month == 5 else 0.5)
            for month in range(1, 13)
        ],
    )


def test_missing_states_include_last_reported_year(spark):
    rows = [
        make_report(year, None, None, state_code)
        for year, state_code in ((2000, 1), (2000, 2), (2003, None), (2005, 1))
    ]
    missing_df = coverage.find_missing_states_by_year(
        facts(spark, honey=rows), states(spark, [("ALDER", 1), ("BIRCH", 2)])
    )
    expected = [
        (2003, "ALDER", 2000, True),
        (2003, "BIRCH", 2000, True),
        (2005, "BIRCH", 2000, False),
    ]
    assert_rows(missing_df.drop("commodity"), expected)
