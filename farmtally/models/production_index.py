"""A like-for-like production index that controls for site openings and closures.

The fixed-effects model log(figure) = site effect + year effect is fitted by least squares. The number of site
effects grows with the data, so they are eliminated per site on the executors. This leaves one equation per
year, and each commodity's small linear system is solved directly.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.execution import register_pickle_by_value

register_pickle_by_value(__name__)


def compute_like_for_like_index(annual_values: DataFrame) -> DataFrame:
    """Compute the production index per commodity and year from one annual value per site.

    The base year (index 100) is the year with the most sites, with ties going to the latest. Years not connected
    to it, directly or transitively, through shared sites have no index.
    """
    site_histories = (
        annual_values.where(F.col("figure") > 0)
        .groupBy("site_id", "commodity")
        .agg(
            F.collect_list(F.struct("year", F.log("figure").alias("size"))).alias(
                "points"
            )
        )
        .select(
            "commodity",
            F.col("points.year").alias("years"),
            F.col("points.size").alias("sizes"),
        )
    )
    terms_schema = "commodity string, year int, other_year int, weight double, excess double, sites bigint"
    return (
        site_histories.mapInPandas(_partial_normal_equations, terms_schema)
        .groupBy("commodity", "year", "other_year")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "excess", "sites")))
        .groupBy("commodity")
        .applyInPandas(
            _solve_year_effects,
            "commodity string, year int, sites bigint, production_index double",
        )
    )


def _partial_normal_equations(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield each batch's contribution to the normal equations for the year effects.

    ``weight`` is a matrix entry. Diagonal entries also carry the year's site count and its right-hand side,
    ``excess``: the sum of that year's log values after subtracting each site's mean.
    """
    for batch in batches:
        for commodity, sites in batch.groupby("commodity"):
            year_counts = sites["years"].map(len).to_numpy()
            site_idx = np.repeat(np.arange(len(sites)), year_counts)
            years, year_idx = np.unique(
                np.concatenate(sites["years"].to_numpy()), return_inverse=True
            )
            log_values = np.concatenate(sites["sizes"].to_numpy())
            rhs = np.bincount(
                year_idx,
                log_values
                - (np.bincount(site_idx, log_values) / year_counts)[site_idx],
            )

            incidence = np.zeros((len(sites), len(years)))
            incidence[site_idx, year_idx] = 1.0
            weights = incidence.T @ (incidence / year_counts[:, None])
            row, column = np.nonzero(weights)
            yield pd.DataFrame(
                {
                    "commodity": commodity,
                    "year": years[row],
                    "other_year": years[column],
                    "weight": weights[row, column],
                    "excess": np.where(row == column, rhs[row], 0.0),
                    "sites": np.where(row == column, np.bincount(year_idx)[row], 0),
                }
            )


def _solve_year_effects(terms: pd.DataFrame) -> pd.DataFrame:
    diagonal = terms[terms["year"] == terms["other_year"]].sort_values("year")
    weights = (
        terms.pivot(index="year", columns="other_year", values="weight")
        .fillna(0.0)
        .to_numpy()
    )
    site_counts = diagonal["sites"].to_numpy()
    is_base = (
        np.arange(len(site_counts))
        == np.flatnonzero(site_counts == site_counts.max())[-1]
    )

    connected = is_base
    while (reachable := weights[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable

    free = connected & ~is_base
    effects = np.where(is_base, 0.0, np.nan)
    effects[free] = np.linalg.solve(
        (np.diag(site_counts) - weights)[np.ix_(free, free)],
        diagonal["excess"].to_numpy()[free],
    )
    return diagonal[["commodity", "year", "sites"]].assign(
        production_index=100 * np.exp(effects)
    )
