import pytest

from farmtally.operators import questions as ask
from farmtally.operators.facts import to_facts
from farmtally.plans import questions as jobs
from farmtally.sources.store import Store
from tests.building import make_data_dir, facts, make_report, states
from tests.comparing import assert_rows, collect_rows


def create_tallies_df(spark, **reports):
    return ask.aggregate_reports(facts(spark, **reports))


def test_year_average_counts_withheld_as_zero_by_default_and_ignores_blanks(spark):
    honey_df = facts(
        spark,
        honey=[make_report(2022, "YEAR", value) for value in ("1,200", " (D)", "")],
    )
    assert_rows(
        ask.get_year_average(ask.aggregate_reports(honey_df), "Honey", 2022),
        [(600, 2022)],
    )
    assert_rows(
        ask.get_year_average(
            ask.aggregate_reports(to_facts(honey_df, withheld_as_zero=False)),
            "Honey",
            2022,
        ),
        [(1200, 2022)],
    )


def test_year_max_compares_values_numerically(spark):
    yogurt_df = create_tallies_df(
        spark,
        yogurt=[make_report(2022, "YEAR", value) for value in ("900", "1,000", " (D)")],
    )
    assert_rows(ask.get_year_max(yogurt_df, "Yogurt", 2022), [(1000, 2022)])


def test_year_total_is_returned_with_and_without_double_counting(spark):
    rows = [
        make_report(2023, "JAN", 10),
        make_report(2023, "FEB", 20),
        make_report(2023, "YEAR", 30),
        make_report(2023, None, 5),
    ]
    assert_rows(
        ask.get_year_total(create_tallies_df(spark, milk=rows), "Milk", 2023),
        [(65, 30)],
    )


def test_queries_handle_year_without_reports(spark):
    honey_df = create_tallies_df(spark, honey=[make_report(2022, "YEAR", 1)])
    assert_rows(ask.get_year_total(honey_df, "Honey", 1999), [(None, None)])
    assert_rows(ask.get_year_average(honey_df, "Honey", 1999), [(None, None)])
    assert_rows(ask.get_year_max(honey_df, "Honey", 1999), [])
    assert ask.find_missing_states(honey_df, states(spark), "Honey", 1999).count() == 4


def test_period_total_variants_and_threshold_filter(spark):
    cheese_df = create_tallies_df(
        spark,
        cheese=[
            make_report(2023, "APR", 7),
            make_report(2023, "MAY", 9, 2),
            make_report(None, "MAY", 4, 3),
        ],
    )
    april_args = (cheese_df, states(spark), "Cheese", 2023, "APR")
    assert_rows(ask.get_period_totals(*april_args), [("ALDER", 7)])
    assert_rows(
        ask.get_period_totals_with_never_reported(*april_args),
        [("ALDER", 7), ("CEDAR", 4), ("DOGWOOD", 0)],
    )
    expected_all_states = [
        ("ALDER", 1, 7),
        ("BIRCH", 0, 0),
        ("CEDAR", 0, 0),
        ("DOGWOOD", 0, 0),
    ]
    assert_rows(ask.get_period_totals_for_all_states(*april_args), expected_all_states)
    assert_rows(ask.find_states_above_threshold(*april_args, 6), [("ALDER",)])
    assert_rows(ask.find_states_above_threshold(*april_args, 7), [])


def test_null_state_code_yields_no_missing_states_by_default(spark):
    milk_df = create_tallies_df(
        spark,
        milk=[make_report(2023, "JAN", 1), make_report(2023, "JAN", 1, state=None)],
    )
    assert_rows(ask.find_missing_states(milk_df, states(spark), "Milk", 2023), [])
    likely_missing_df = ask.find_missing_states(
        milk_df, states(spark), "Milk", 2023, only_if_certain=False
    )
    assert_rows(likely_missing_df, [("BIRCH",), ("CEDAR",), ("DOGWOOD",)])


def test_co_producer_total_includes_unknown_codes_only_without_lookup(spark):
    rows = [
        make_report(2022, "YEAR", value, state=code)
        for code, value in ((1, 1), (1, 1), (99, 10), (None, 100))
    ]
    query_args = (
        create_tallies_df(spark, yogurt=rows, cheese=rows),
        "Yogurt",
        2022,
        "Cheese",
        2022,
    )
    assert_rows(ask.get_co_producer_total(*query_args), [(12,)])
    assert_rows(ask.get_co_producer_total(*query_args, states(spark)), [(2,)])


def test_average_in_qualifying_years_is_weighted_by_report_count(spark):
    coffee = [
        make_report(year, "YEAR", value)
        for year, value in ((1, 10), (1, 20), (2, 60), (3, 1000))
    ]
    honey = [
        make_report(year, "YEAR", value)
        for year, value in ((1, 6), (2, 3), (2, 3), (3, 5))
    ]
    tallies_df = create_tallies_df(spark, coffee=coffee, honey=honey)
    assert_rows(
        ask.average_in_qualifying_years(tallies_df, "Coffee", "Honey", 5), [(30,)]
    )


def test_presence_matrix_counts_zero_and_withheld_but_not_blanks(spark):
    milk = [
        make_report(2022, "JAN", value, state=code)
        for code, value in ((1, "0"), (2, " (D)"), (3, None))
    ]
    matrix_df = ask.build_presence_matrix(
        create_tallies_df(spark, milk=milk), states(spark), ["Milk"], 2022
    )
    assert_rows(matrix_df.drop("state"), [("YES", 1), ("YES", 2), ("NO", 3), ("NO", 4)])


def test_count_views_can_be_queried_and_are_dropped_after_a_failure(spark):
    milk_df = create_tallies_df(
        spark,
        milk=[
            make_report(2022, "JAN", 1),
            make_report(2022, "FEB", 1),
            make_report(2022, "MAR", None),
        ],
    )
    with pytest.raises(InterruptedError), ask.state_count_views(
        milk_df, ["Milk", "Honey"], 2022
    ) as views:
        assert {table.name for table in spark.catalog.listTables()} == set(
            views.values()
        )
        assert_rows(
            spark.sql(f"SELECT state_ansi, year, entries FROM {views['Milk']}"),
            [(1, 2022, 2)],
        )
        raise InterruptedError
    assert spark.catalog.listTables() == []


def test_answer_all_questions_accepts_custom_year(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path,
        milk=[make_report(2030, "JAN", 7)],
        honey=[make_report(2029, "YEAR", 3)],
    )
    answers_df = (
        jobs.answer_all_questions(spark, data_dir, year=2030)
        .filter("number > 0")
        .select("question", "number")
    )
    assert_rows(answers_df, [("milk_year_total", 7), ("honey_year_average", 3)])


def test_answer_all_questions_saves_results_and_drops_temp_views(spark, data_root, out):
    answers_df = jobs.answer_all_questions(spark, str(data_root / "sf0.001"), out)
    assert collect_rows(Store(spark, out).read(jobs.ANSWERS)) == collect_rows(
        answers_df
    )
    assert spark.catalog.listTables() == []
