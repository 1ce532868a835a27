"""End-to-end job tests that compare results on a small dataset with manually calculated values."""

from datetime import date

import pytest

from farmtally.jobs import get_all_jobs
from farmtally.model import MONTHS
from tests.building import make_data_dir, make_report, make_request
from tests.comparing import assert_rows

STATES = [("FENWALLA", 1), ("KELDRAY", 2), ("OAK", 3)]
MILK_REPORTS = [
    make_report(2019, "JAN", "1,000", received="2019-02-04"),
    make_report(2019, "JAN", 40, received="2019-04-01"),
    make_report(2019, "FEB", 60, received="2019-04-07 23:59:59"),
    make_report(2019, "YEAR", 100, received="2019-04-08"),
]
CHEESE_REPORTS = [
    make_report(2019, "JAN", 10, received="2019-02-10"),
    make_report(2019, "MAR", 7, received="2019-02-10"),
]
HONEY_REPORTS = [
    *(
        make_report(2019, "YEAR", value, 1, site)
        for site, value in ((4, 30), (3, 30), (2, 15), (1, 25), (5, " (D)"))
    ),
    *[make_report(2019, "YEAR", 4, 2, 6)] * 2,
    make_report(2020, "YEAR", None, 2, 6),
]
COFFEE_REPORTS = [
    *(make_report(2009, "YEAR", 3, 2), make_report(2009, "YEAR", 5, 99)),
    *(make_report(2010, "YEAR", 0, 2), make_report(None, None, " ", None)),
]
REQUESTS = [
    make_request(1, ["KELDRAY", "KELDRAY", None, "keldray"]),
    make_request(
        2, ["KELDRAY", " OAK"], ["Coffee", "Milk", "Coffee", "milk"], years=(2010, 2019)
    ),
    make_request(3, [], ["Coffee"], years=(2030, 2009)),
]

EXPECTED = {
    "find_state": [("keldray", True, "KELDRAY", 2), ("FENWALLA", False, "FENWALLA", 1)],
    "coffee_yearly_series": [(8, 2009), (0, 2010), (None, None)],
    "filter_domains": [
        *(
            ("state", 1, "FENWALLA"),
            ("state", 2, "KELDRAY"),
            ("min_year", 1, "2009"),
            ("max_year", 1, "2020"),
        ),
        *(
            ("commodity", 1, "Cheese"),
            ("commodity", 2, "Coffee"),
            ("commodity", 3, "Honey"),
            ("commodity", 4, "Milk"),
        ),
    ],
    "cheese_to_milk_ratio": [(1, 2019, 1, 40, 10, 0.25)],
    "co_producer_matrix": [
        *(
            (2019, "Milk", "Cheese", 1, 1100, 1100),
            (2019, "Milk", "Honey", 1, 1100, 1100),
        ),
        *((2019, "Cheese", "Milk", 1, 17, 17), (2019, "Cheese", "Honey", 1, 17, 17)),
        *((2019, "Honey", "Milk", 1, 100, 108), (2019, "Honey", "Cheese", 1, 100, 108)),
    ],
    "commodities_side_by_side": [
        ("FENWALLA", 2019, 1100, 17, 100, None, None, 3),
        ("KELDRAY", 2009, None, None, None, 3, None, 1),
        ("KELDRAY", 2010, None, None, None, 0, None, 1),
        ("KELDRAY", 2019, None, None, 8, None, None, 1),
        ("KELDRAY", 2020, None, None, None, None, None, 0),
    ],
    "production_subtotals": [
        *(
            ("Milk", "state_decade", "FENWALLA", 2010, 1100, 1),
            ("Milk", "state", "FENWALLA", None, 1100, 1),
        ),
        *(
            ("Milk", "decade", None, 2010, 1100, 1),
            ("Milk", "all", None, None, 1100, 1),
        ),
        *(
            ("Cheese", "state_decade", "FENWALLA", 2010, 17, 1),
            ("Cheese", "state", "FENWALLA", None, 17, 1),
        ),
        *(
            ("Cheese", "decade", None, 2010, 17, 1),
            ("Cheese", "all", None, None, 17, 1),
        ),
        *(
            ("Honey", "state_decade", "FENWALLA", 2010, 100, 1),
            ("Honey", "state", "FENWALLA", None, 100, 1),
        ),
        *(
            ("Honey", "state_decade", "KELDRAY", 2010, 8, 1),
            ("Honey", "state", "KELDRAY", None, 8, 1),
        ),
        *(
            ("Honey", "decade", None, 2010, 108, 2),
            ("Honey", "all", None, None, 108, 2),
        ),
        *(
            ("Coffee", "state_decade", "KELDRAY", 2000, 3, 1),
            ("Coffee", "decade", None, 2000, 3, 1),
        ),
        *(
            ("Coffee", "state_decade", "KELDRAY", 2010, 0, 1),
            ("Coffee", "decade", None, 2010, 0, 1),
        ),
        *(
            ("Coffee", "state", "KELDRAY", None, 3, 2),
            ("Coffee", "all", None, None, 3, 2),
        ),
    ],
    "raw_quality_profile": [
        ("Milk", 4, 0, 0, 0, 1, 3, 0, 0, 0, 2019, 2019),
        ("Cheese", 2, 0, 0, 0, 0, 2, 0, 0, 0, 2019, 2019),
        ("Honey", 8, 0, 0, 0, 8, 0, 1, 1, 1, 2019, 2020),
        ("Coffee", 4, 1, 1, 1, 3, 0, 1, 0, 0, 2009, 2010),
    ],
    "reconcile_year_with_months": [
        ("Milk", 1, 2019, 100, 2, 100, "incomplete"),
        ("Cheese", 1, 2019, None, 2, 17, "months_only"),
    ],
    "withheld_value_impact": [
        *(
            ("Milk", 1, 2019, 4, 0, 300, 300),
            ("Cheese", 1, 2019, 2, 0, 8.5, 8.5),
            ("Honey", 1, 2019, 4, 1, 20, 25),
        ),
        *(
            ("Honey", 2, 2019, 2, 0, 4, 4),
            ("Honey", 2, 2020, 0, 0, None, None),
            ("Coffee", 2, 2009, 1, 0, 3, 3),
        ),
        *(
            ("Coffee", 99, 2009, 1, 0, 5, 5),
            ("Coffee", 2, 2010, 1, 0, 0, 0),
            ("Coffee", None, None, 0, 0, None, None),
        ),
    ],
    "top_sites_per_state": [
        *(
            ("Milk", "FENWALLA", 2019, 1, 1, 1100, 1),
            ("Cheese", "FENWALLA", 2019, 1, 1, 17, 1),
        ),
        *(
            ("Honey", "FENWALLA", 2019, 1, 3, 30, 0.3),
            ("Honey", "FENWALLA", 2019, 2, 4, 30, 0.3),
        ),
        *(
            ("Honey", "FENWALLA", 2019, 3, 1, 25, 0.25),
            ("Honey", "KELDRAY", 2019, 1, 6, 8, 1),
        ),
        ("Coffee", "KELDRAY", 2009, 1, 1, 3, 1),
    ],
    "request_trends": [
        (1, "Honey", 2019, 108),
        (1, "Honey", 2020, 0),
        (2, "Coffee", 2010, 0),
        (2, "Milk", 2019, 1100),
    ],
    "request_top_producers": [
        (1, 1, "KELDRAY", "Honey", 0, 2020),
        (2, 1, "FENWALLA", "Milk", 1100, 2019),
        (3, 1, "KELDRAY", "Coffee", 3, 2009),
    ],
    "resolve_requested_states": [
        ("KELDRAY", 2, "exact", "KELDRAY", 2),
        ("keldray", 1, "ignoring_case", "KELDRAY", 2),
        (" OAK", 1, "none", None, None),
    ],
    "stream_intake_monitor": [
        *(
            ("Milk", date(2019, 2, 4), 1, 0, 0, 0),
            ("Milk", date(2019, 4, 1), 2, 0, 0, 1),
        ),
        *(
            ("Milk", date(2019, 4, 8), 1, 0, 0, 0),
            ("Cheese", date(2019, 2, 4), 2, 0, 0, 0),
        ),
        *(
            ("Honey", date(2019, 12, 30), 8, 0, 2, 0),
            ("Coffee", date(2019, 12, 30), 4, 1, 1, 0),
        ),
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    tables = {
        "states": STATES,
        "milk": MILK_REPORTS,
        "cheese": CHEESE_REPORTS,
        "honey": HONEY_REPORTS,
        "coffee": COFFEE_REPORTS,
        "requests": REQUESTS,
    }
    return make_data_dir(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data, name):
    assert_rows(get_all_jobs()[name](spark, data), EXPECTED[name])


def test_reconciles_full_year_of_monthly_reports_with_annual_total(spark, tmp_path):
    milk_reports = [
        make_report(2020, month, 1, site=site) for month in MONTHS for site in (1, 2)
    ]
    milk_reports += [
        make_report(2020, "YEAR", 11 + site, site=site) for site in (1, 2, 3)
    ]
    reconciled_df = get_all_jobs()["reconcile_year_with_months"](
        spark, make_data_dir(tmp_path, milk=milk_reports)
    ).drop("commodity", "year")
    assert_rows(
        reconciled_df,
        [
            (1, 12, 12, 12, "equal"),
            (2, 13, 12, 12, "differs"),
            (3, 14, 0, None, "annual_only"),
        ],
    )


def test_imputes_only_missing_months_from_quarterly_then_annual_totals(spark, tmp_path):
    values_by_period = {
        "JAN": 10,
        "FEB": " (D)",
        "JAN THRU MAR": 15,
        "APR": 9,
        "APR THRU JUN": 4,
        "DEC": 6,
        "YEAR": 50,
    }
    milk_reports = [
        make_report(2020, period, value) for period, value in values_by_period.items()
    ]
    milk_reports += [
        make_report(2020, "JAN", 99, received="2019-01-01"),
        make_report(2020, "FEB", 1, site=2),
    ]
    series_df = get_all_jobs()["monthly_dairy_series"](
        spark, make_data_dir(tmp_path, milk=milk_reports)
    )
    expected_first_half = [
        (1, 1, 10, 0),
        (2, 2, 1, 2.5),
        (3, 1, 0, 2.5),
        (4, 1, 9, 0),
        (5, 1, 0, 0),
        (6, 1, 0, 0),
    ]
    expected_second_half = [
        *((month, 1, 0, 4) for month in range(7, 12)),
        (12, 1, 6, 0),
    ]
    assert_rows(
        series_df.drop("commodity", "state", "year"),
        expected_first_half + expected_second_half,
    )
