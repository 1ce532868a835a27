"""Group states with correlated production growth.

Spark aggregates the reports to one growth rate per state and year. Each commodity's matrix is bounded by the
number of states times the number of years, so correlations are computed in memory without shuffling state pairs.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.execution import register_pickle_by_value
from farmtally.functions.periods import previous_year_value
from farmtally.operators.state_trends import filter_positive_totals

register_pickle_by_value(__name__)

_SCHEMA = "commodity string, state string, links int, group_name string, group_size int"


def find_comoving_groups(
    annual: DataFrame, min_correlation: float = 0.5, min_years: int = 10
) -> DataFrame:
    """Return each state's degree and connected component in each commodity's correlation graph.

    Two states are linked if the correlation of their log growth is at least ``min_correlation`` over at least
    ``min_years`` overlapping years. Each component is named after its first state in sort order.
    """

    def group_states(key: tuple, growth_pdf: pd.DataFrame) -> pd.DataFrame:
        growth_by_state = growth_pdf.pivot(
            index="year", columns="state", values="growth"
        )
        adjacency = (
            growth_by_state.corr(min_periods=min_years).to_numpy() >= min_correlation
        )
        np.fill_diagonal(adjacency, False)
        labels = _label_components(adjacency)
        return pd.DataFrame(
            {
                "commodity": key[0],
                "state": growth_by_state.columns,
                "links": adjacency.sum(axis=1),
                "group_name": growth_by_state.columns[labels],
                "group_size": np.bincount(labels)[labels],
            }
        )

    total = F.col("total_production")
    growth = F.log(total / previous_year_value(total, "state", "commodity"))
    growth_rates = (
        filter_positive_totals(annual)
        .select("commodity", "state", "year", growth.alias("growth"))
        .dropna()
    )
    return growth_rates.groupBy("commodity").applyInPandas(group_states, _SCHEMA)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels
    return labels
