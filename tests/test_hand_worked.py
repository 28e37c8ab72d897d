"""Test follow-up analyses and audits on small synthetic inputs against hand-calculated results."""

from datetime import datetime

import pytest

from tests.support import (
    to_money,
    observation,
    report,
    make_revision,
    collect_rows,
    write_sources,
)
from wagebasket.defaults import HEADCOUNT_TYPE, STAPLES
from wagebasket.plans.catalog import JOBS

CODE_LISTS = {
    "industries": [("A", "Farming"), ("B", "Mining")],
    "categories": [(1, "Oats"), (2, "Rye"), (3, STAPLES[0]), (4, STAPLES[1].upper())],
    "regions": [("N", "North"), ("S", "South"), ("W", "West")],
    "countries": [
        (name, "Europe", "Republic") for name in ("Czech Republic", "Alba", "Brix")
    ],
}


def reports(*rows: tuple) -> list[dict]:
    """Build payroll rows from (value, industry, year, quarter, employer) or a prefix of it."""
    return [report(report_id, *row) for report_id, row in enumerate(rows)]


def prices(*rows: tuple) -> list[dict]:
    """Build price rows from (value, year/month/day) plus optional category, region and outlet."""
    dated_rows = (
        (value, f"{period}-01-01"[:10], *rest) for value, period, *rest in rows
    )
    return [observation(obs_id, *row) for obs_id, row in enumerate(dated_rows)]


def make_economy_rows(
    country: str, first_year: int, *gdps: float, population: int = 1
) -> list[tuple]:
    yearly_gdps = enumerate(gdps, first_year)
    return [
        (country, year, to_money(gdp), None, population) for year, gdp in yearly_gdps
    ]


# Job name -> (source rows by table, expected output rows).
CASES = {
    # 100 / 10 and 100 / 10.4 both round to 10. Zero and missing prices both yield null.
    "purchasing_power_distinct": (
        {
            "payroll": reports((100, "A", 2006), (200, "A", 2018)),
            "price_obs": prices((10, 2006, 3), (10.4, 2006, 4), (0, 2018, 3)),
        },
        ["10", "None"],
    ),
    # Wage and price both double in 2011. 2013 has no prior-year data.
    "industry_purchasing_power": (
        {
            "payroll": reports(
                (100, "A", 2010), (200, "A", 2011), (300, "A", 2013), (0, "B", 2010)
            ),
            "price_obs": prices((8, 2010), (16, 2011), (7, 2013), (0, 2010, 2)),
        },
        [
            "Farming Oats 2010 13 None",
            "Farming Oats 2011 13 0.00",
            "Farming Oats 2013 43 None",
        ],
    ),
    # 100.5 / 3 = 33.5 and 201 / 4 = 50.25. 2009 has no wages, and rye has only one year.
    "comparable_period_purchasing_power": (
        {
            "payroll": reports(
                (100, "A", 2010), (101, "unlisted", 2010), (201, "A", 2013)
            ),
            "price_obs": prices((1, 2009), (3, 2010), (4, 2013), (5, 2010, 2)),
        },
        ["Oats 2010 2013 34 50 50.00"],
    ),
    "regional_purchasing_power": (
        {
            "payroll": reports((100, "A", 2010)),
            "price_obs": prices(
                (8, 2010), (8, 2010, 1, "S"), (14, 2010, 1, "W"), (5, 2011)
            ),
        },
        [
            "Oats 2010 North 8.00 13 -20.00 1",
            "Oats 2010 South 8.00 13 -20.00 1",
            "Oats 2010 West 14.00 7 40.00 3",
            "Oats 2011 North 5.00 None 0.00 1",
        ],
    ),
    # The 1st, 5th and 9th deciles of 100, 200 ... 1000 are 100, 500 and 900.
    "decile_purchasing_power": (
        {
            "payroll": reports(*((wage, "A", 2010) for wage in range(0, 1001, 100))),
            "price_obs": prices((8, 2010), (0, 2010, 2), (8, 2011)),
        },
        ["Oats 2010 13 63 113"],
    ),
    # The chain link is sqrt(1 x 4). The index ends at the 2008 gap, and mining has no base year.
    "real_wage_index": (
        {
            "payroll": reports(
                (100, "A", 2006), (300, "A", 2007), (80, "B", 2007), (9, "A", 2010)
            ),
            "price_obs": prices(
                (5, 2006), (5, 2007), (2, 2006, 2), (8, 2007, 2), (5, 2009), (5, 2010)
            ),
        },
        [
            "Farming 2006 100 100.0 100.0 100.0",
            "Farming 2007 300 200.0 150.0 150.0",
            "Mining 2007 80 200.0 40.0 None",
        ],
    ),
    # A gap of exactly 10 percentage points is not flagged. Rye leaves the basket in 2012.
    "basket_price_wage_gap": (
        {
            "payroll": reports((100, "A", 2010), (105, "A", 2011), (105, "A", 2012)),
            "price_obs": prices(
                (10, 2010), (16, 2011), (17.61, 2012), (30, 2010, 2), (30, 2011, 2)
            ),
        },
        [
            "2011 2 46.00 40.00 15.00 5.00 10.00 False",
            "2012 1 17.61 16.00 10.06 0.00 10.06 True",
        ],
    ),
    # The basket price rises from 30 to 34.
    "basket_contributions": (
        {
            "payroll": reports((100, "A", 2010), (100, "A", 2011)),
            "price_obs": prices(
                (10, 2010), (15, 2011), (20, 2010, 2), (19, 2011, 2), (7, 2011, 3)
            ),
        },
        ["2011 Oats 50.00 16.66666667", "2011 Rye -5.00 -3.33333333"],
    ),
    # The mean wage rises from 100.5 (rounded to 101) to 110; farming alone from 100 to 110.
    "yearly_growth_overview": (
        {
            "payroll": reports(
                (100, "A", 2010), (101, "B", 2010), (110, "A", 2011), (1, "A", 2013)
            ),
            "price_obs": prices((10, 2010), (12, 2011)),
            "economies": make_economy_rows("Czech Republic", 2010, 100, 103),
        },
        ["2011 9.45 8.91 10.00 20.00 3.00 None"],
    ),
    # GDP grows by exactly 5% (not classified as a boom), then by 20%. Wages grow by 10% and 50%.
    "boom_response": (
        {
            "payroll": reports((100, "A", 2010), (110, "A", 2011), (165, "A", 2012)),
            "economies": make_economy_rows("Czech Republic", 2010, 100, 105, 126),
        },
        ["wage Farming 0 1 1 50.00 10.00 40.00", "wage Farming 1 0 1 None 50.00 None"],
    ),
    # Alba has two rows for 2011, and the higher GDP ties with Brix per capita.
    "gdp_per_capita_ranks": (
        {
            "economies": make_economy_rows("Alba", 2010, 1, 100, population=3)
            + make_economy_rows("Alba", 2011, 50)
            + make_economy_rows("Brix", 2010, 1, 200, population=6)
            + make_economy_rows("Czech Republic", 2010, 1, 1, population=8),
        },
        [
            "Alba 2011 33.33 None 1",
            "Brix 2011 33.33 None 1",
            "Czech Republic 2011 0.13 None 3",
        ],
    ),
    "validate_sources": (
        {
            "payroll": reports((0, "a"), (5, None, None), (5, "A")) + reports((0, "a")),
            "price_obs": [observation(1, None, None, 9, " N"), observation(2, 0.01)],
            "industries": [
                ("A", "x" * 70),
                ("B", "x" * 71),
                ("C", "x" * 71),
                ("D", None),
            ],
            "economies": make_economy_rows("ALBA", 2010, 1)
            + make_economy_rows("Alba", 2010, None)
            + make_economy_rows("Q", 1, 1),
            "countries": [(name, None, None) for name in ("Alba", "alba", None, None)],
        },
        [
            *("payroll bad_value 4 2", "payroll no_period 4 1", "payroll repeated 4 1"),
            *(
                "payroll unknown_industry 4 3",
                "price_obs bad_value 2 1",
                "price_obs no_period 2 1",
            ),
            *("price_obs repeated 2 0", "price_obs unknown_category 2 1"),
            *(
                "price_obs unknown_region 2 1",
                "industries no_name 4 1",
                "industries long_name 4 2",
            ),
            *(
                "industries shared_name 4 2",
                "categories no_name 4 0",
                "categories shared_name 4 0",
            ),
            *("regions no_name 3 0", "regions shared_name 3 0", "economies no_gdp 3 1"),
            *(
                "economies unknown_country 3 1",
                "economies repeated 3 1",
                "countries repeated 4 1",
            ),
        ],
    ),
    "wage_revision_impact": (
        {
            "payroll": reports((100, "A", 2010), (110, "A", 2011), (70, "B", 2010)),
            "payroll_revisions": [
                make_revision(1, 1, day=9, value=90, year=2011),
                make_revision(2, 1, day=1, value=500, year=2011),
                make_revision(3, 2, day=1, change="delete"),
            ],
        },
        [
            "Farming 2010 100 100 0 None None False",
            "Farming 2011 110 90 -20 Increase Decrease True",
            "Mining 2010 70 None None None None False",
        ],
    ),
    # A null value counts as zero in the mean: 101 / 2 and 301 / 3.
    "wage_vintages": (
        {
            "payroll": [
                report(1, None, loaded_at=datetime(2010, 12, 31, 23, 59)),
                report(2, 101, loaded_at=datetime(2011, 1, 1)),
                report(3, 200, loaded_at=datetime(2014, 1, 1)),
            ]
        },
        [
            "Farming 2010 2010 1 None None",
            "Farming 2010 2011 2 51 None",
            "Farming 2010 2014 3 100 49",
        ],
    ),
    # Q1 ends on 31 March. The invalid quarter 5 has no end date, and duplicates count once.
    "reporting_delays": (
        {
            "payroll": [
                report(n, 1, loaded_at=datetime(2010, 4, n))
                for n in [*range(1, 11), 1, 1]
            ]
            + [report(99, 1, quarter=5)],
            "price_obs": [
                observation(1, 1, "2011-01-04", loaded_at=datetime(2011, 1, 1, 23))
            ],
        },
        ["payroll 2010 10 5 9 10 10", "price_obs 2011 1 -3 -3 -3 -3"],
    ),
    "economy_exclusions": (
        {
            "countries": [
                ("Alba", "EUROPE", "Republic"),
                ("Brix", "Europe", "Professional guild"),
                ("Cora", "Asia", "Republic"),
            ],
            "economies": make_economy_rows("ALBA", 1999, 1, 1, 1, 1, None, 1)
            + [
                row
                for name in ("Brix", "Cora", None)
                for row in make_economy_rows(name, 2010, 1)
            ],
        },
        [
            *(
                "ALBA outside_years 1",
                "ALBA no_previous_year 2",
                "ALBA in_mart 2",
                "ALBA no_gdp 1",
            ),
            *("Brix not_sovereign 1", "Cora not_europe 1", "None unknown_country 1"),
        ],
    ),
    "panel_gaps": (
        {
            "payroll": reports(
                (0, "A", 2008), (100, "A", 2010), (0, "A", 2011), (130, "A", 2013)
            ),
            "price_obs": prices(
                (1, 2009), (2, 2010), (None, 2011), (3, 2012), (-1, 2013)
            ),
        },
        ["wage Farming 2011 2012 100.00 130.00", "price Oats 2011 2011 2.00 3.00"],
    ),
    # North averages (10 + 10 + 0) / 3 = 6.67 and South 20, so the national price is 13.335.
    "price_mean_audit": (
        {
            "price_obs": prices(
                (10, 2010), (None, 2010), (20, 2010, 1, "S"), (99, 2010, 1, None)
            )
            + prices((10, 2010)),
        },
        ["Oats 2010 13.34 2 4 1 1 15.00 -11.07"],
    ),
    # A 0.004% decrease rounds to zero and is not a wage cut. The third employer changes industry.
    "employer_wage_cuts": (
        {
            "payroll": reports(
                *((100_000, "A", 2010, 1, employer) for employer in (1, 2, 3)),
                *(
                    (99_996, "A", 2011, 1, 1),
                    (99_995, "A", 2011, 1, 2),
                    (1, "B", 2011, 1, 3),
                ),
            )
        },
        ["A 2011 2 1 -0.005"],
    ),
    # The mean rises from 75 to 510 / 3 = 170, while the only continuing employer pays 10 more.
    "wage_growth_decomposition": (
        {
            "payroll": reports(
                *((100, "A", 2010, 1, 1), (50, "A", 2010, 1, 2)),
                *(
                    (110, "A", 2011, 1, 1),
                    (200, "A", 2011, 1, 3),
                    (200, "A", 2011, 1, 4),
                ),
            )
        },
        ["A 2011 1 2 1 95.00 10.00 85.00"],
    ),
    # (100 x 1 + 200 x 3) / 4 = 175. The third employer reports no headcount.
    "staff_weighted_wages": (
        {
            "payroll": reports(*((100 * n, "A", 2010, 1, n) for n in (1, 2, 3)))
            + [
                report(-n, 2 * n - 1, employer=n, value_type_code=HEADCOUNT_TYPE)
                for n in (1, 2)
            ],
        },
        ["Farming 2010 2 4.00 150 175 16.67"],
    ),
    # Two identical years produce a flat trend, defined from the third quarter to the sixth.
    "seasonally_adjusted_wages": (
        {
            "payroll": reports(
                *(
                    ([80, 90, 100, 130][n % 4], "A", 2010 + n // 4, n % 4 + 1)
                    for n in range(8)
                ),
                *((50, "B", 2010, 1), (50, "B", 2010, 5)),
            )
        },
        [
            *(
                "Farming 2010 1 80.0 None 0.8 100.0",
                "Farming 2010 2 90.0 None 0.9 100.0",
            ),
            *(
                "Farming 2010 3 100.0 100.0 1.0 100.0",
                "Farming 2010 4 130.0 100.0 1.3 100.0",
            ),
            *(
                "Farming 2011 1 80.0 100.0 0.8 100.0",
                "Farming 2011 2 90.0 100.0 0.9 100.0",
            ),
            *(
                "Farming 2011 3 100.0 None 1.0 100.0",
                "Farming 2011 4 130.0 None 1.3 100.0",
            ),
            "Mining 2010 1 50.0 None 1.0 50.0",
        ],
    ),
    # The median is 9, so 3 and 27 are the inclusive bounds. 2011 has too few observations to check.
    "price_outliers": (
        {
            "price_obs": prices(
                *((value, 2010) for value in (2.99, 3, 8, 10, 27, 27.01)),
                *((value, 2011) for value in (1, 1, 1, 99)),
            )
        },
        ["0 1 2010 2.99 9.000 low", "5 1 2010 27.01 9.000 high"],
    ),
    "monthly_price_inflation": (
        {
            "price_obs": prices(
                (9.99, "2010-01"), (10, "2010-01"), (11, "2010-02"), (12, "2011-01")
            )
        },
        [
            "1 2010-01-01 2 10.00 None None 10.00",
            "1 2010-02-01 1 11.00 10.00 None 10.50",
            "1 2011-01-01 1 12.00 None 20.00 11.50",
        ],
    ),
    # In two of three complete years, the price is 21 in December and 9 otherwise, averaging 10.
    "price_seasonality": (
        {
            "price_obs": prices(
                *(
                    (21 if month == 12 and year < 2012 else 9, f"{year}-{month:02}")
                    for year in (2010, 2011, 2012)
                    for month in range(1, 13)
                ),
                (99, "2013-12"),
            )
        },
        [f"1 {month} 3 0.9" for month in range(1, 12)] + ["1 12 3 2.1"],
    ),
    # The chain link is sqrt(1 x 4). The expensive new outlet and the March gap have no effect.
    "matched_outlet_price_index": (
        {
            "price_obs": prices(
                *((5, "2010-01"), (5, "2010-02"), (50, "2010-04")),
                *(
                    (2, "2010-01", 1, "N", 2),
                    (8, "2010-02", 1, "N", 2),
                    (99, "2010-02", 1, "N", 3),
                ),
            )
        },
        [
            "1 2010-01-01 0 1.0 100.0",
            "1 2010-02-01 2 2.0 200.0",
            "1 2010-04-01 0 1.0 200.0",
        ],
    ),
    # December's latest observation is used. A 0.001% increase still counts, and May follows a gap.
    "price_change_frequency": (
        {
            "price_obs": prices(
                *((1000, "2010-12-20"), (7, "2010-12-01"), (1000.01, "2011-01")),
                *((1000.01, "2011-02"), (500, "2011-03"), (900, "2011-05")),
            )
        },
        ["1 2011 3 1 1 66.67 0.00 -50.00"],
    ),
    "harmonise_food_names": (
        {
            "categories": list(
                enumerate(["Žito", "z\N{COMBINING CARON}ito ", "ŽITO", "Zito", None])
            ),
            "price_obs": prices((1, 2010, 0), (1, 2010, 2), (1, 2010, 9))
            + prices((1, 2010, 0)),
        },
        [
            *(
                "0 Žito ŽITO 3 1",
                "1 z\N{COMBINING CARON}ito  ŽITO 3 0",
                "2 ŽITO ŽITO 3 1",
            ),
            *("3 Zito Zito 1 0", "4 None None 0 0"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_job(name):
        source = write_sources(base_dir / name, **CODE_LISTS | CASES[name][0])
        return collect_rows(JOBS[name](spark, source))

    return run_ahead(test_job_gives_the_rows_worked_out_by_hand, run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_gives_the_rows_worked_out_by_hand(request, results, name):
    def format_value(value) -> str:
        return str(round(value, 9) if isinstance(value, float) else value)

    rows = [" ".join(map(format_value, row)) for row in results[request.node].result()]
    assert sorted(rows) == sorted(CASES[name][1])
