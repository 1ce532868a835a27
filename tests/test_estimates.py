"""Test sketches and sampling against exact results computed in Python."""

import bisect
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from farmtally.model import REQUEST_SCHEMA
from farmtally.operators import sampling, sketches
from farmtally.plans import dashboard, quality
from farmtally.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.building import make_data_dir, facts, make_df, make_report, make_request
from tests.comparing import assert_rows, collect_rows


def test_quantiles_are_observed_values_within_rank_error_bound(spark):
    rng = random.Random(3)
    rows = [
        make_report(
            2020, rng.choice(["YEAR", "JAN", None]), int(rng.lognormvariate(8, 3)) - 5
        )
        for _ in range(30_000)
    ]
    rows.append(make_report(2021, "YEAR", 10**15 - 1))
    groups = defaultdict(list)
    for year, period, _, value, *_ in rows:
        bisect.insort(groups[year, period == "YEAR"], int(value))
    ignored_rows = [
        make_report(None, "JAN", 1),
        make_report(2020, "JAN", " (D)"),
        make_report(2022, "JAN", None),
    ]

    actual = sketches.compute_figure_quantiles(
        facts(spark, milk=rows + ignored_rows)
    ).collect()
    assert sorted((row.year, row.is_annual) for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row.year, row.is_annual]
        assert row.figures == len(values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                values.index(row[name]) + 1, bisect.bisect_right(values, row[name]) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.001 * len(values) + 1
            )


def test_estimates_distinct_sites_for_every_year_range(spark):
    rng = random.Random(4)
    years = [1990, *range(2000, 2009), 2012]
    reports = {
        "milk": [
            make_report(year, None, None, site=rng.choice([None, *range(40)]))
            for year in [*years, None] * 4
        ],
        "honey": [make_report(2003, "YEAR", 1, site=site) for site in (1, 2, 100)],
        "coffee": [
            make_report(2000 + site % 5, "YEAR", 1, site=site // 2)
            for site in range(60_000)
        ],
    }
    bounds = [None, 1980, *years, 2010, 2020]
    selections = list(
        product((["Milk"], ["Milk", "Honey", "Milk"]), product(bounds, bounds))
    )
    selections += [
        (commodities, (None, 2003))
        for commodities in (None, [], [None, "milk"], ["Coffee", "Honey"])
    ]
    requests_df = make_df(
        spark,
        [make_request(i, None, *selection) for i, selection in enumerate(selections)],
        REQUEST_SCHEMA,
    )

    estimates = dict(
        sketches.estimate_sites_per_request(
            sketches.build_site_sketches(facts(spark, **reports)), requests_df
        ).collect()
    )
    assert len(estimates) == len(selections)
    for request_id, (commodities, (year_from, year_to)) in enumerate(selections):
        selected_rows = [
            row
            for name, rows in reports.items()
            if name.title() in (commodities or ["Honey"])
            for row in rows
        ]
        exact_count = len(
            {
                row[4]
                for row in selected_rows
                if row[0] and (year_from or 0) <= row[0] <= (year_to or 9999)
            }
            - {None}
        )
        assert estimates[request_id] == pytest.approx(
            exact_count, rel=0.02
        ), selections[request_id]


def test_persisted_sketches_are_reusable_for_new_requests(spark, tmp_path, out):
    data_dir = make_data_dir(
        tmp_path,
        honey=[
            make_report(year, "YEAR", 1, site=site)
            for year in (1, 2)
            for site in (year, 9)
        ],
    )
    assert_rows(dashboard.approx_reporting_sites(spark, data_dir, out), [])
    new_requests_df = make_df(
        spark, [make_request(1), make_request(2, years=(2, 2))], REQUEST_SCHEMA
    )
    assert_rows(
        sketches.estimate_sites_per_request(
            Store(spark, out).read(dashboard.SITE_SKETCHES), new_requests_df
        ),
        [(1, 3), (2, 2)],
    )


def test_audit_sample_is_weighted_subset_of_each_stratum(spark, tmp_path):
    tables = generate_edge_case_tables()
    population = Counter(
        (name.title(), state, site, year, period, value, received)
        for name in ("milk", "cheese", "honey", "coffee", "yogurt")
        for year, period, state, value, site, received in tables[name]
    )
    sizes = Counter(row[:2] for row in population.elements())
    sample = quality.stratified_audit_sample(
        spark, make_data_dir(tmp_path, **tables)
    ).collect()

    assert Counter(row[:7] for row in sample) <= population
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 20) for stratum, size in sizes.items()
    }
    assert all(
        row[7:] == (sizes[row[:2]], sizes[row[:2]] / min(sizes[row[:2]], 20))
        for row in sample
    )


@pytest.fixture
def strata_with_copies(spark):
    """Return 400 strata of 90 rows each, with 30 identical rows per stratum."""
    return spark.range(36_000).selectExpr(
        "id % 400 AS stratum", "least(id div 400, 60) AS item"
    )


@pytest.mark.parametrize("cells", [3, 512])
def test_duplicates_are_sampled_as_individual_rows(
    strata_with_copies, monkeypatch, cells
):
    monkeypatch.setattr(sampling, "CELLS_PER_STRATUM", cells)
    sample_pdf = sampling.stratified_sample(
        strata_with_copies, ["stratum"], 9
    ).toPandas()
    duplicate_counts = (sample_pdf["item"] == 60).groupby(sample_pdf["stratum"]).sum()
    # Sampling 9 of 90 rows without replacement yields 3 of the 30 duplicates on average (hypergeometric variance 1.82).
    assert duplicate_counts.mean() == pytest.approx(3, abs=0.25)
    assert duplicate_counts.var() == pytest.approx(1.82, abs=0.45)
    assert sample_pdf["item"].value_counts().drop(60).between(18, 65).sum() == 60


def test_sample_depends_on_seed_not_row_order_or_partitioning(strata_with_copies):
    def collect_sample(df, seed):
        return collect_rows(sampling.stratified_sample(df, ["stratum"], 3, seed))

    shuffled_df = strata_with_copies.orderBy(F.desc("item")).repartition(5)
    assert (
        collect_sample(strata_with_copies, 1)
        == collect_sample(shuffled_df, 1)
        != collect_sample(strata_with_copies, 2)
    )
