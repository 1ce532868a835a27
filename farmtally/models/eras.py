"""Segment each state and commodity time series into eras of steady growth or decline.

Uses segmented least squares, solved exactly by dynamic programming. Each series has one point per calendar
year, and Spark processes the series in parallel.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from farmtally.execution import register_pickle_by_value
from farmtally.operators.state_trends import filter_positive_totals

register_pickle_by_value(__name__)

_SCHEMA = "state string, commodity string, era_no int, first_year int, last_year int, growth_factor double"


def find_eras(
    annual: DataFrame, min_points: int = 5, penalty: float = 1.0
) -> DataFrame:
    """Find the minimum-cost segmentation of each series of positive totals into eras of at least ``min_points`` years.

    An era's cost is ``penalty`` plus the residual sum of squares of a linear fit to its log totals.
    """

    def segment_series(key: tuple, series_pdf: pd.DataFrame) -> pd.DataFrame:
        year_order = np.argsort(series_pdf["year"].to_numpy())
        years = series_pdf["year"].to_numpy("int64")[year_order]
        log_totals = np.log(
            series_pdf["total_production"].to_numpy("float64")[year_order]
        )
        eras = _find_optimal_segmentation(years, log_totals, min_points, penalty)
        return pd.DataFrame(
            [(*key, era_no, *era) for era_no, era in enumerate(eras, 1)]
        )

    return (
        filter_positive_totals(annual)
        .groupBy("state", "commodity")
        .applyInPandas(segment_series, _SCHEMA)
    )


def _find_optimal_segmentation(
    years: np.ndarray, log_totals: np.ndarray, min_points: int, penalty: float
) -> list[tuple]:
    """Return each era's first year, last year and annual growth factor, or ``[]`` if the series is too short."""
    num_points = len(years)
    if num_points < min_points:
        return []
    slopes, rss = _fit_segment_lines(years - years[0], log_totals - log_totals.mean())
    min_cost = np.full(num_points + 1, np.inf)
    best_start = np.zeros(num_points + 1, dtype=int)
    min_cost[0] = 0.0
    for end in range(min_points, num_points + 1):
        starts = slice(end - min_points + 1)
        candidate_costs = min_cost[starts] + rss[starts, end]
        best_start[end] = candidate_costs.argmin()
        min_cost[end] = candidate_costs[best_start[end]] + penalty

    eras, end = [], num_points
    while end:
        eras.append(
            (
                years[best_start[end]],
                years[end - 1],
                np.exp(slopes[best_start[end], end]),
            )
        )
        end = best_start[end]
    return eras[::-1]


def _fit_segment_lines(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the slope and residual sum of squares of every segment ``start:end``, indexed by ``[start, end]``."""

    def segment_sums(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
        return prefix_sums[None, :] - prefix_sums[:, None]

    n = segment_sums(np.ones_like(y))
    sum_x = segment_sums(x)
    sum_y = segment_sums(y)
    with np.errstate(divide="ignore", invalid="ignore"):
        ss_xy = segment_sums(x * y) - sum_x * sum_y / n
        slopes = ss_xy / (segment_sums(x * x) - sum_x * sum_x / n)
        return slopes, segment_sums(y * y) - sum_y * sum_y / n - slopes * ss_xy
