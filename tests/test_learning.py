"""Test the ML jobs for accuracy on held-out data and for data leakage."""

import math
import random

import numpy as np
import pytest

from farmtally.model import MONTHS
from farmtally.plans import learning
from farmtally.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.building import make_data_dir, make_report
from tests.comparing import assert_rows, assert_tables_equal


def perturb_held_out_reports(reports: list[tuple], is_held_out) -> list[tuple]:
    """Replace the value with a positive constant in each report where ``is_held_out(site, year)`` is true."""
    return [
        (*row[:3], "123", *row[4:]) if is_held_out(row[4], row[0]) else row
        for row in reports
    ]


def median_relative_error(pairs) -> float:
    return float(
        np.median([abs(predicted / actual - 1) for predicted, actual in pairs])
    )


@pytest.fixture(scope="module")
def seasonal_milk() -> dict[tuple, int]:
    """Return noisy production figures keyed by (site, year, month). Each site peaks in one of four quarters."""
    rng, figures = random.Random(8), {}
    for site in range(60):
        for year in range(2022 - site % 5, 2024):
            for month in range(1, 13):
                seasonality = 0.25 * math.sin(math.pi * (month / 6 + site % 4 / 2))
                figures[site, year, month] = int(
                    math.exp(9 + site / 20 + seasonality + rng.gauss(0, 0.05))
                )
    return figures


def build_milk_reports(figures: dict[tuple, int]) -> list[tuple]:
    return [
        make_report(year, MONTHS[month - 1], figure, site=site)
        for (site, year, month), figure in figures.items()
    ]


def test_clustering_recovers_four_seasonal_patterns(
    spark, tmp_path, out, seasonal_milk
):
    incomplete_reports = [
        make_report(2020, month, 0 if month == "MAY" else 5, site=100)
        for month in MONTHS
    ]
    data_dir = make_data_dir(
        tmp_path,
        milk=build_milk_reports(seasonal_milk)
        + incomplete_reports
        + [make_report(2020, "JAN", 5, site=101)],
    )
    assignments = learning.seasonal_site_clusters(spark, data_dir, out).collect()

    assert sorted(row[:2] for row in assignments) == [
        (site, site % 5 + 2) for site in range(60)
    ]
    assert sorted(
        cluster
        for _, cluster in {(row.site_id % 4, row.cluster) for row in assignments}
    ) == [0, 1, 2, 3]
    profiles = Store(spark, out).read(learning.CLUSTER_PROFILES).collect()
    assert [(row.sites, round(sum(row.profile), 1)) for row in profiles] == [
        (15, 1.0)
    ] * 4


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path,
        milk=[
            make_report(2020, month, 5, site=site)
            for month in MONTHS
            for site in (1, 2)
        ],
    )
    first, second = learning.seasonal_site_clusters(spark, data_dir).collect()
    assert first.cluster == second.cluster


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, tmp_path, out, seasonal_milk
):
    edge_cases = [
        make_report(2022, "MAY", 7, site=100),
        make_report(2022, "MAY", 0, site=101),
        make_report(2021, "MAY", 7, site=102),
    ]
    outliers = [
        make_report(
            2022, "JAN", seasonal_milk[0, 2022, 1] * 10, site=0, received="2023-01-01"
        )
    ]
    reports = build_milk_reports(seasonal_milk) + edge_cases + outliers
    result_df = learning.forecast_monthly_milk(
        spark, make_data_dir(tmp_path, milk=reports), out
    )
    forecasts = {(row.site_id, row.month): row.forecast for row in result_df.collect()}

    assert [forecasts.pop((100, month)) for month in range(1, 13)] == pytest.approx(
        [7] * 12
    )
    assert len(forecasts) == 60 * 12
    assert forecasts[0, 1] == pytest.approx(seasonal_milk[0, 2023, 1], rel=0.2)
    model_error = median_relative_error(
        (predicted, seasonal_milk[site, 2023, month])
        for (site, month), predicted in forecasts.items()
    )
    metrics = Store(spark, out).read(learning.FORECAST_ERRORS).first()
    assert (metrics.cases, metrics.model_error) == (
        720,
        pytest.approx(model_error, rel=0.02),
    )
    assert metrics.model_error < 0.9 * metrics.baseline_error

    perturbed_dir = make_data_dir(
        tmp_path / "other",
        milk=perturb_held_out_reports(reports, lambda _, year: year > 2022),
    )
    assert_tables_equal(
        learning.forecast_monthly_milk(spark, perturbed_dir).toArrow(),
        result_df.toArrow(),
    )


def test_withheld_estimates_beat_previous_value_baseline_without_leakage(
    spark, tmp_path, out
):
    rng = random.Random(9)
    state_year_effects = {
        (state, year): rng.gauss(0, 0.2) for state in range(3) for year in range(12)
    }
    figures = {
        (site, year): int(
            math.exp(
                7 + site / 30 + state_year_effects[site % 3, year] + rng.gauss(0, 0.04)
            )
        )
        for site in range(90)
        for year in range(site % 7, site % 7 + 6)
    }
    reports = [
        make_report(year, "YEAR", figure, site % 3, site)
        for (site, year), figure in figures.items()
    ]
    reports += [
        make_report(9, "YEAR", " (D)", 0, 0),
        make_report(50, "YEAR", None, None, 500),
        make_report(9, "JAN", None, 0, 501),
    ]
    result_df = learning.estimate_withheld_honey(
        spark, make_data_dir(tmp_path, honey=reports), out
    )
    rows = result_df.collect()
    held_out = {(site, site % 7 + 2) for site in range(90)}

    assert_rows(
        result_df.drop("estimate"),
        [(*key, True) for key in held_out] + [(0, 9, False), (500, 50, False)],
    )
    assert all(0 < row.estimate < math.inf for row in rows)
    model_error = median_relative_error(
        (row.estimate, figures[row[:2]]) for row in rows if row.held_out
    )
    baseline_error = median_relative_error(
        (figures[site, year - 1], figures[site, year]) for site, year in held_out
    )
    assert model_error < 0.4 * baseline_error
    metrics = Store(spark, out).read(learning.ESTIMATE_ERRORS).first()
    assert tuple(metrics) == pytest.approx((90, model_error, baseline_error), rel=0.1)

    perturbed_dir = make_data_dir(
        tmp_path / "other",
        honey=perturb_held_out_reports(reports, lambda *key: key in held_out),
    )
    assert_tables_equal(
        learning.estimate_withheld_honey(spark, perturbed_dir).toArrow(),
        result_df.toArrow(),
    )


def test_dropout_model_is_accurate_and_reusable_without_leakage(spark, tmp_path, out):
    rng, reports, site_years = random.Random(10), [], set()
    for site in range(300):
        first_year = rng.randrange(2008, 2022)
        last_year = first_year + rng.randrange(1, 6)
        for year in range(first_year, min(last_year, 2023) + 1):
            site_years.add((site, year))
            production = 1000 * math.exp(
                rng.gauss(-0.25 if year == last_year else 0, 0.1)
            )
            reports += [
                make_report(year, period, int(production), site=site)
                for period in ("JUN", "DEC")
            ]
    reports.append(make_report(2020, None, None, site=999))
    site_years.add((999, 2020))
    data_dir = make_data_dir(tmp_path, milk=reports)
    result_df = learning.site_dropout_risk(spark, data_dir, out)
    rows = result_df.collect()

    expected_labels = {
        (site, year): (site, year + 1) not in site_years
        for site, year in site_years
        if 2018 <= year <= 2022
    }
    assert {row[:2]: row.dropped_out for row in rows} == expected_labels
    dropout_scores, retained_scores = (
        np.array([row.risk for row in rows if row.dropped_out == label])
        for label in (True, False)
    )
    auc = (np.sign(dropout_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc > 0.85
    assert Store(spark, out).read(
        learning.DROPOUT_ACCURACY
    ).first().area_under_curve == pytest.approx(auc, abs=1e-3)

    risks_2019 = result_df.filter("year = 2019").drop("dropped_out").toArrow()
    assert_tables_equal(
        learning.score_dropout_risk(spark, data_dir, out, 2019).toArrow(), risks_2019
    )
    truncated_dir = make_data_dir(
        tmp_path / "other", milk=[row for row in reports if row[0] <= 2019]
    )
    retrained_df = (
        learning.site_dropout_risk(spark, truncated_dir)
        .filter("year = 2019")
        .drop("dropped_out")
    )
    assert_tables_equal(retrained_df.toArrow(), risks_2019)


@pytest.mark.parametrize(
    ("job", "column", "limit"),
    [
        (learning.forecast_monthly_milk, "forecast", math.inf),
        (learning.estimate_withheld_honey, "estimate", math.inf),
        (learning.site_dropout_risk, "risk", 1),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, tmp_path, job, column, limit
):
    predictions = [
        row[column]
        for row in job(
            spark, make_data_dir(tmp_path, **generate_edge_case_tables())
        ).collect()
    ]
    assert predictions and all(0 < prediction < limit for prediction in predictions)


def test_models_meet_accuracy_thresholds_on_sample_data(spark, data_root, out):
    for job in (
        learning.forecast_monthly_milk,
        learning.estimate_withheld_honey,
        learning.site_dropout_risk,
    ):
        job(spark, str(data_root / "sf0.01"), out)
    store = Store(spark, out)
    forecast_metrics = store.read(learning.FORECAST_ERRORS).first()
    estimate_metrics = store.read(learning.ESTIMATE_ERRORS).first()
    assert forecast_metrics.model_error <= 0.97 * forecast_metrics.baseline_error
    assert estimate_metrics.model_error <= 0.8 * estimate_metrics.baseline_error
    assert store.read(learning.DROPOUT_ACCURACY).first().area_under_curve >= 0.7
