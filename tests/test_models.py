"""Test the fitted models against brute-force reference implementations."""

import math
import random

import numpy as np
import pytest

from farmtally.jobs import get_all_jobs
from farmtally.models import attention, comovement, eras, production_index
from tests.building import annual, make_data_dir, facts, make_df, make_report, states
from tests.comparing import assert_rows


def enumerate_segmentations(points: list, min_length: int):
    """Yield every split of ``points`` into contiguous segments of at least ``min_length`` items."""
    if not points:
        yield []
    for length in range(min_length, len(points) + 1):
        yield from (
            [points[:length], *rest]
            for rest in enumerate_segmentations(points[length:], min_length)
        )


def test_eras_match_minimum_cost_segmentation(spark):
    rng = random.Random(6)
    series = {}
    for count in (4, 5, 9, 10, 17, 22):
        years = sorted(rng.sample(range(1990, 2020), count))
        series[f"S{count}"] = [
            (y, int(math.exp(9 + 3 * math.sin(y / 3) + rng.gauss(0, 0.2))))
            for y in years
        ]
    rows = [
        (state, year, "Milk", total)
        for state, points in series.items()
        for year, total in points
    ]
    invalid_rows = [
        ("S4", None, "Milk", 5),
        ("S4", 1, "Milk", 0),
        ("S4", 2, "Milk", None),
        ("S4", 3, "Milk", -1),
    ]

    def fit_era(era):
        years = [year for year, _ in era]
        log_totals = np.log([total for _, total in era])
        coefficients = np.polyfit(years, log_totals, 1)
        return 1 + (
            (np.polyval(coefficients, years) - log_totals) ** 2
        ).sum(), math.exp(coefficients[0])

    expected = []
    for state, points in series.items():
        best_split = min(
            enumerate_segmentations(points, 5),
            key=lambda split: sum(fit_era(era)[0] for era in split),
            default=[],
        )
        for era_number, era in enumerate(best_split, 1):
            expected.append(
                (
                    state,
                    "Milk",
                    era_number,
                    era[0][0],
                    era[-1][0],
                    pytest.approx(fit_era(era)[1]),
                )
            )
    assert sorted(
        map(tuple, eras.find_eras(annual(spark, rows + invalid_rows)).collect())
    ) == sorted(expected)
    assert max(era[2] for era in expected) > 2


def test_index_matches_full_least_squares_solution(spark):
    rng = random.Random(7)
    observations = [
        (site, year, rng.randrange(1, 9_999))
        for site in range(40)
        for year in range(8)
        if rng.random() < 0.4
    ]
    disconnected = [(100, 50, 5), (100, 51, 6), (101, 60, 7)]
    invalid = [(1, 70, 0), (1, 71, None), (1, 72, -4)]
    rows = [
        ("Milk", *observation) for observation in observations + disconnected + invalid
    ] + [("Honey", 1, 1, 5), ("Honey", 1, 2, 10)]
    figures_df = make_df(
        spark, rows, "commodity string, site_id bigint, year int, figure bigint"
    )

    design_matrix = np.zeros((len(observations), 48))
    for row, (site, year, _) in enumerate(observations):
        design_matrix[row, [site, 40 + year]] = 1
    year_effects = np.linalg.lstsq(
        design_matrix, np.log([figure for *_, figure in observations])
    )[0][40:]
    site_counts = design_matrix[:, 40:].sum(axis=0)
    base_year = max(range(8), key=lambda year: (site_counts[year], year))
    expected = [("Honey", 1, 1, pytest.approx(50)), ("Honey", 2, 1, 100)]
    expected += [
        (
            "Milk",
            y,
            site_counts[y],
            pytest.approx(100 * math.exp(year_effects[y] - year_effects[base_year])),
        )
        for y in range(8)
    ]
    expected += [("Milk", year, 1, None) for year in (50, 51, 60)]
    assert (
        sorted(
            map(
                tuple,
                production_index.compute_like_for_like_index(figures_df).collect(),
            )
        )
        == expected
    )


def test_comovement_groups_are_transitive_and_constant_growth_stays_isolated(spark):
    def make_series(state, rates):
        return [
            (state, year, "Honey", int(1e9 * math.exp(log_growth)))
            for year, log_growth in enumerate(np.cumsum([0, *rates]))
        ]

    # Sine waves 50 degrees out of phase have a correlation of 0.64; the larger offsets here fall below 0.5.
    rows = [
        row
        for i, state in enumerate("CEADB")
        for row in make_series(
            state, np.sin(np.radians(np.arange(12) * 30 + i * 50)) / 5
        )
    ]
    rows += [
        (state, year, "Honey", 3**year) for state in "XY" for year in range(13)
    ] + [("Z", 1, "Honey", 5)]
    expected_component = [
        (state, 1 if state in "CB" else 2, "A", 5) for state in "ABCDE"
    ]
    groups_df = comovement.find_comoving_groups(annual(spark, rows)).drop("commodity")
    assert_rows(groups_df, [*expected_component, ("X", 0, "X", 1), ("Y", 0, "Y", 1)])


def test_each_signal_produces_a_suggestion(spark):
    years, sites = range(2011, 2021), range(4)
    stable_reports = [
        make_report(year, "YEAR", 100, 1, site) for year in years for site in sites
    ]
    declining_reports = [
        make_report(year, "YEAR", 100, 2, 10 + site)
        for year in years
        for site in sites
        if year < 2016 or site == 0
    ]
    stale_reports = [
        make_report(year, "YEAR", 10, 3, 20 + site)
        for year in years[:-2]
        for site in sites
    ]
    partly_withheld_reports = [
        make_report(year, "YEAR", 10 if site else " (D)", 4, 30 + site)
        for year in years
        for site in sites
    ]
    ignored_reports = [
        make_report(None, "YEAR", 1),
        make_report(2030, "YEAR", 1, state=99),
        make_report(1990, "YEAR", 10**9),
    ]
    honey_df = facts(
        spark,
        honey=stable_reports
        + declining_reports
        + stale_reports
        + partly_withheld_reports
        + ignored_reports,
    )
    suggestions = (
        attention.build_suggestions(honey_df, states(spark))
        .orderBy("priority")
        .collect()
    )

    assert [
        (row.priority, row.state, row.signal, round(row.measure, 2))
        for row in suggestions
    ] == [
        (1, "BIRCH", "falling_output", 0.75),
        (2, "BIRCH", "losing_sites", 0.75),
        (3, "BIRCH", "losing_share", 0.62),
        (4, "BIRCH", "one_site_dominates", 1.0),
        (5, "CEDAR", "gone_silent", 2.0),
        (6, "DOGWOOD", "unusable_reports", 0.25),
    ]
    assert suggestions[0].suggestion.startswith("Output is down 75% ")


@pytest.mark.parametrize(
    "name",
    [
        *(
            "growth_and_decline_eras",
            "like_for_like_index",
            "attention_suggestions",
            "approx_figure_quantiles",
        ),
        *(
            "approx_reporting_sites",
            "stratified_audit_sample",
            "seasonal_site_clusters",
            "forecast_monthly_milk",
        ),
        *("estimate_withheld_honey", "site_dropout_risk"),
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    assert_rows(get_all_jobs()[name](spark, make_data_dir(tmp_path)), [])
