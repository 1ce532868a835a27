from pyspark.sql import functions as F

from farmtally.model import DELIVERY_SCHEMA, REVISION_SCHEMA
from farmtally.operators import coverage, quality, revisions, sites
from farmtally.sources.tables import Inputs
from tests.building import (
    make_data_dir,
    make_delivery,
    facts,
    make_df,
    make_report,
    make_revision,
    states,
)
from tests.comparing import assert_rows, get_query_plan


def test_loss_audit_reconciles_with_source_counts_and_consolidated_totals(
    spark, data_root
):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    audit = quality.audit_consolidation_losses(
        inputs.facts(), inputs.states()
    ).collect()
    assert sum(row.row_count for row in audit) == inputs.reports().count()
    assert_rows(
        inputs.annual().agg(F.sum("total_production")),
        [(sum(r.total for r in audit if r.outcome == "kept"),)],
    )


def test_profile_repartitions_before_sorting_or_aggregating(spark, tmp_path):
    milk = [make_report(2020, "JAN", "1,200")] * 3 + [
        make_report(2020, "JAN", "1200"),
        make_report(1999, "YEAR", " (D)", state=99),
    ]
    honey = [make_report(None, None, None, state=None, site=None)] * 2 + [
        make_report(None, None, "", state=None, site=None)
    ]
    inputs = Inputs(
        spark, make_data_dir(tmp_path, milk=milk, cheese=milk[:1], honey=honey)
    )
    profile_df = quality.profile(inputs.reports(), inputs.states())

    post_shuffle, repartition_marker, pre_shuffle = (
        get_query_plan(profile_df)
        .partition("BroadcastExchange")[0]
        .partition("REPARTITION_BY_NUM")
    )
    assert (
        repartition_marker
        and "FileScan" in pre_shuffle
        and not any(
            operator in pre_shuffle for operator in ("Aggregate", "Sort", "Exchange")
        )
    )
    assert post_shuffle.count("Sort [") == 1
    expected = [
        ("Milk", 5, 0, 0, 1, 1, 4, 0, 1, 2, 1999, 2020),
        ("Cheese", 1, 0, 0, 0, 0, 1, 0, 0, 0, 2020, 2020),
        ("Honey", 3, 3, 3, 0, 0, 0, 3, 0, 1, None, None),
    ]
    assert_rows(profile_df, expected)


def test_duplicate_conflicts_compare_amounts_and_treat_blank_as_distinct(spark):
    values_by_site = {
        1: ("1,200", "1200"),
        2: ("5", None),
        3: ("", None),
        4: ("0", " (D)", "7"),
        5: ("1",),
    }
    rows = [
        make_report(2020, "JAN", value, site=site)
        for site, values in values_by_site.items()
        for value in values
    ]
    duplicates_df = quality.find_duplicate_reports(facts(spark, milk=rows)).drop(
        "commodity", "year", "period"
    )
    assert_rows(
        duplicates_df,
        [
            (1, 2, False, 1200, 1200),
            (2, 2, True, 5, 0),
            (3, 2, False, None, 0),
            (4, 3, True, 7, 0),
        ],
    )


def test_state_code_is_recovered_only_for_site_with_one_known_state(spark):
    codes_by_site = {1: (2, None, 99), 2: (1, 3, None), 3: (None,), None: (1, None)}
    rows = [
        make_report(2020, "YEAR", 10, code, site)
        for site, codes in codes_by_site.items()
        for code in codes
    ]
    assert_rows(
        quality.find_recoverable_codes(facts(spark, honey=rows), states(spark)),
        [("BIRCH", 2020, "Honey", 2, 20)],
    )


def test_annual_only_output_excludes_sites_with_counted_reports(spark):
    rows = [
        make_report(2020, "YEAR", 99, site=1),
        make_report(2020, "JAN THRU MAR", 30, site=1),
        make_report(2020, "YEAR", 5, 2, 3),
    ]
    rows += [
        make_report(2020, "YEAR", 70, site=2),
        make_report(2020, "YEAR", 10, site=2, received="2021-01-01"),
    ]
    annual_only_df = quality.compute_annual_only_output(
        facts(spark, milk=rows), states(spark)
    ).drop("year", "commodity")
    assert_rows(annual_only_df, [("ALDER", 1, 10, 30, 0.25), ("BIRCH", 1, 5, 0, 1.0)])


def test_misspelt_annual_period_is_double_counted_only_with_another_counted_report(
    spark,
):
    rows = [
        make_report(2020, period, 5)
        for period in ("Year ", "SPRING", "APR THRU JUN", None)
    ]
    standalone_rows = [
        make_report(2021, "Year ", 5),
        *(make_report(2020, period, 5, site=2) for period in ("Year ", "YEAR")),
    ]
    misspelt_df = quality.find_misspelt_periods(
        facts(spark, milk=rows + standalone_rows, honey=rows[::2])
    ).drop("total")
    expected = [
        ("Milk", "Year ", 3, "YEAR", 1),
        ("Milk", "SPRING", 1, None, 0),
        ("Honey", "Year ", 1, "YEAR", 0),
    ]
    assert_rows(misspelt_df, expected)


def test_duplicate_deliveries_match_on_file_name_and_content(spark):
    files = [
        make_delivery(1, "a", name="x", received="2021-01-01"),
        make_delivery(2, "a", name="x"),
        make_delivery(3, "b", name="x"),
    ]
    duplicates_df = quality.find_duplicate_deliveries(
        make_df(spark, [*files, make_delivery(4, "a", name="y")], DELIVERY_SCHEMA)
    )
    assert_rows(
        duplicates_df.select("file_name", "deliveries", "first_file_id"), [("x", 2, 2)]
    )


def test_reporting_lag_is_clamped_between_zero_and_horizon(spark):
    values_by_date = {"2020-10-31": 1, "2021-01-01": 2, "2029-01-01": 1}
    milk_df = facts(
        spark,
        milk=[
            make_report(2020, "DEC", value, received=received_at)
            for received_at, value in values_by_date.items()
        ],
    )
    assert_rows(
        coverage.compute_reporting_lag(milk_df, 6).select(
            "months_after", "share_known"
        ),
        [(0, 0.25), (1, 0.75), (6, 1)],
    )


def test_restatement_deduplicates_reports_and_applies_state_code_changes(spark):
    rows = [make_report(2020, "JAN", 10, site=site) for site in (1, 1, 2, None, None)]
    reports_df = facts(spark, milk=rows).drop("figure", "amount", "is_suppressed")
    revisions_df = make_df(
        spark,
        [make_revision(1, "UPSERT", "7", "2021-01-01", site=2, state=2)],
        REVISION_SCHEMA,
    )
    restated_df = revisions.restate_totals(
        reports_df, revisions_df, states(spark)
    ).drop("year", "commodity")
    assert_rows(restated_df, [("ALDER", 50, 30, -20), ("BIRCH", None, 7, 7)])


def test_survival_curve_treats_active_sites_as_censored(spark):
    years_by_site = {1: (2000,), 2: (2002,), 3: (2000, 2001), 4: (2000, 2002)}
    rows = [
        make_report(year, "YEAR", 1, site=site)
        for site, years in years_by_site.items()
        for year in years
    ]
    survival_df = sites.estimate_survival(facts(spark, honey=rows)).drop("commodity")
    assert_rows(survival_df, [(1, 4, 1, 0.75), (2, 2, 1, 0.375), (3, 1, 0, 0.375)])
