"""End-to-end tests on a small dataset with hand-calculated results, including row order."""

import pytest

from tests.support import to_money, observation, report, format_rows, make_source_df
from wagebasket.analysis import (
    gdp_effects,
    price_trends,
    price_wage_gaps,
    purchasing,
    wage_trends,
)
from wagebasket.marts import gdp, panels, wage_price
from wagebasket.storage.scratch import stage


@pytest.fixture(scope="module")
def wages(spark):
    wage_data = [
        (9999, "A", 2005),
        (10000, "A", 2005),
        (11000, "A", 2006),
        (11000, "A", 2007),
        (10450, "A", 2008),
        (20000, "B", 2005),
        (42000, "B", 2006),
        (None, "B", 2006),
        (20580, "B", 2007),
        (24000, "B", 2008),
        (12000, "C", 2005),
        (16000, "C", 2007),
        (15200, "C", 2008),
        (888, None, 2006),
    ]
    rows = [report(payroll_id, *fields) for payroll_id, fields in enumerate(wage_data)]
    payroll = make_source_df(
        spark, "payroll", [*rows, report(99, 777, "A", 2006, value_type_code=1)]
    )
    industries = make_source_df(
        spark, "industries", [("A", "Farming"), ("B", "Mining"), ("C", "Retail")]
    )
    return stage(panels.industry_wages(payroll, industries))


@pytest.fixture(scope="module")
def prices(spark):
    price_data = [
        (10.00, "2006-01-02", 1, "N"),
        (10.01, "2006-12-31", 1, "N"),
        (12.00, "2006-06-01", 1, "S"),
        (13.00, "2007-01-01", 1, "N"),
        (12.00, "2008-06-01", 1, "N"),
        (20.00, "2006-06-01", 2, "N"),
        (22.00, "2007-06-01", 2, "N"),
        (27.50, "2008-06-01", 2, "N"),
        (90.00, "2008-06-01", 3, "N"),
        (99.00, "2006-06-01", 1, None),
        (99.00, "2006-06-01", 1, "X"),
    ]
    regional_df = panels.regional_prices(
        make_source_df(
            spark,
            "price_obs",
            [observation(n, *row) for n, row in enumerate(price_data)],
        ),
        make_source_df(spark, "categories", [(1, "Milk"), (2, "Bread"), (3, "Wine")]),
        make_source_df(spark, "regions", [("N", "North"), ("S", "South")]),
    )
    return stage(panels.national_prices(regional_df))


@pytest.fixture(scope="module")
def sovereign(spark):
    alba_gdp = {
        1999: 800,
        2003: 900,
        2004: 1000,
        2005: 1060,
        2006: 1113,
        2007: 1224.30,
        2008: 1200,
    }
    economies = [
        ("Alba", year, to_money(amount), None, 100) for year, amount in alba_gdp.items()
    ]
    economies += [
        (name, 2005, to_money(10), None, 1) for name in ("Brix", "Cora", "Dorn", "Esta")
    ]
    economies += [
        ("Alba", 2009, None, None, 100),
        ("Esta", 2006, to_money(20), None, 1),
    ]
    countries = [
        ("Alba", "Europe", "Republic"),
        ("Brix", "Europe", "Dependent territory"),
        ("Cora", "Europe", "Soft monarchy"),
        ("Dorn", "Europe", None),
        ("Esta", "Asia", "Republic"),
    ]
    return gdp.sovereign_economies(
        make_source_df(spark, "economies", economies),
        make_source_df(spark, "countries", countries),
    )


@pytest.fixture(scope="module")
def booms(sovereign):
    return stage(gdp_effects.booms(gdp.gdp_growth(sovereign), country="alba"))


def test_average_wage_treats_null_as_zero_and_rounds_half_up(wages):
    assert {"Mining 2006 21000", "Farming 2005 10000"} < set(format_rows(wages))
    assert wages.count() == 11


def test_prices_are_rounded_per_region_and_again_nationally(prices):
    assert "Milk 2006 11.01" in format_rows(prices)
    assert prices.count() == 7


def test_year_without_prices_keeps_one_row_per_industry(wages, prices):
    counts_by_year = (
        wage_price.wage_price_mart(wages, prices).groupBy("payroll_year").count()
    )
    assert sorted(format_rows(counts_by_year)) == [
        "2005 3",
        "2006 4",
        "2007 6",
        "2008 9",
    ]


def test_dependency_terms_match_as_case_insensitive_substrings(sovereign):
    assert sorted(format_rows(sovereign.groupBy("country").count())) == [
        "Alba 6",
        "Esta 2",
    ]


def test_gdp_growth(sovereign):
    mart = gdp.gdp_growth(sovereign).orderBy("cur_year")
    assert format_rows(mart, "gdp_growth") == [
        "11.11",
        "6.00",
        "5.00",
        "10.00",
        "-1.98",
    ]


def test_overall_and_matched_growth_differ_when_industry_is_missing(wages):
    assert format_rows(wage_trends.overall_wage_growth(wages, years=3)) == [
        "2005 14000 2006 16000 14.29",
        "2006 16000 2007 15860 -0.88",
        "2007 15860 2008 16550 4.35",
    ]
    assert sorted(format_rows(wage_trends.matched_wage_growth(wages))) == [
        "2005 15000 2006 16000 6.67",
        "2006 16000 2007 15790 -1.31",
        "2007 15860 2008 16550 4.35",
    ]


def test_total_wage_growth(wages):
    growth = wage_trends.total_wage_growth(wages, span=3)
    assert format_rows(growth) == [
        "Retail 12000 15200 26.67",
        "Mining 20000 24000 20.00",
        "Farming 10000 10450 4.50",
    ]


def test_wage_trend_skips_year_after_gap(wages):
    assert format_rows(wage_trends.industry_wage_trend(wages)) == [
        "Farming 2005 10000 2006 11000 10.00 Increase",
        "Farming 2006 11000 2007 11000 0.00 No change",
        "Farming 2007 11000 2008 10450 -5.00 Decrease",
        "Mining 2005 20000 2006 21000 5.00 Increase",
        "Mining 2006 21000 2007 20580 -2.00 Decrease",
        "Mining 2007 20580 2008 24000 16.62 Increase",
        "Retail 2007 16000 2008 15200 -5.00 Decrease",
    ]


def test_wage_declines(wages):
    declines = wage_trends.wage_declines(wages)
    assert format_rows(declines, "branch", "cur_year") == [
        "Mining 2007",
        "Farming 2008",
        "Retail 2008",
    ]
    assert format_rows(wage_trends.ranked_wage_declines(declines)) == [
        "Farming 2008 -5.00",
        "Retail 2008 -5.00",
        "Mining 2007 -2.00",
    ]
    assert sorted(format_rows(wage_trends.declines_per_year(declines))) == [
        "2007 1",
        "2008 2",
    ]
    per_industry = wage_trends.declines_per_industry(declines)
    assert format_rows(per_industry) == ["Farming 1", "Mining 1", "Retail 1"]


def test_wage_recovery(wages):
    assert sorted(format_rows(wage_trends.compute_wage_recovery(wages))) == [
        "Farming 2008 11000 10450 2008 None None",
        "Mining 2007 21000 20580 2007 2008 1",
        "Retail 2008 16000 15200 2008 None None",
    ]


def test_purchasing_power_keeps_foods_without_prices(wages, prices):
    result_df = purchasing.purchasing_power(
        wages, prices, ["MILK", "Bread", "Tea"], [2006, 2008]
    )
    assert format_rows(result_df) == [
        "MILK 2006 1453",
        "MILK 2008 1379",
        "Bread 2006 800",
        "Bread 2008 602",
        "Tea 2006 None",
        "Tea 2008 None",
    ]


def test_price_growth(prices):
    pairs = price_trends.price_pairs(prices)
    assert format_rows(price_trends.lowest_price_growth(pairs)) == [
        "2007 2008 Milk 13.00 12.00 -7.69"
    ]
    assert format_rows(price_trends.total_price_growth(prices, span=2)) == [
        "Milk 11.01 12.00 8.99",
        "Bread 20.00 27.50 37.50",
    ]
    assert format_rows(price_trends.slowest_rising_foods(prices)) == [
        "Milk 2 5.19 -7.69 18.07 1",
        "Bread 2 17.50 10.00 25.00 2",
    ]


def test_price_wage_gap(wages, prices):
    gaps = price_wage_gaps.price_wage_gap(
        price_wage_gaps.yearly_wage_price(wages, prices)
    )
    assert format_rows(gaps, "foodstuff", "year", "raise_diff") == [
        "Milk 2007 18.95",
        "Bread 2007 10.88",
        "Bread 2008 20.65",
    ]


def test_gap_of_exactly_ten_points_is_excluded(wages, prices):
    gaps = price_wage_gaps.industry_price_wage_gap(
        wages, price_trends.price_pairs(prices)
    )
    assert format_rows(gaps, "branch", "payroll_year", "foodstuff", "diff") == [
        "Farming 2008 Bread 30.00",
        "Retail 2008 Bread 30.00",
        "Mining 2007 Milk 20.07",
        "Farming 2007 Milk 18.07",
        "Mining 2007 Bread 12.00",
    ]


def test_booms_exclude_growth_of_exactly_five_percent(booms):
    assert sorted(format_rows(booms, "gdp_year")) == ["2004", "2005", "2007"]


def test_wage_growth_vs_gdp_growth(wages, booms):
    assert format_rows(gdp_effects.gdp_wage_same_year(wages, booms)) == [
        "2007 15860 1224 -0.88 10.00 -10.88"
    ]
    assert sorted(format_rows(gdp_effects.gdp_wage_next_year(wages, booms))) == [
        "2005 14000 None 2004 1000 11.11 None",
        "2006 16000 14.29 2005 1060 6.00 8.29",
        "2008 16550 4.35 2007 1224 10.00 -5.65",
    ]


def test_price_growth_vs_gdp_growth(prices, booms):
    pairs = price_trends.price_pairs(prices)
    assert sorted(format_rows(gdp_effects.gdp_price_same_year(pairs, booms))) == [
        "2007 Bread 10.00 10.00 0.00",
        "2007 Milk 18.07 10.00 8.07",
    ]
    assert format_rows(gdp_effects.gdp_price_next_year(pairs, booms)) == [
        "2008 Bread 25.00 2007 10.00 15.00",
        "2008 Milk -7.69 2007 10.00 -17.69",
    ]
