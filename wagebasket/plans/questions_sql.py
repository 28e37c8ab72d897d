"""DuckDB SQL equivalents of the jobs in :mod:`wagebasket.plans.questions`, ignoring row order."""

from wagebasket.functions.decimals_sql import mean, pct_change, safe_divide
from wagebasket.plans.marts_sql import (
    GDP_GROWTH,
    INDUSTRY_WAGES,
    NATIONAL_PRICES,
    WAGE_PRICE_MART,
)

WAGE_SERIES = f"SELECT * FROM ({INDUSTRY_WAGES}) AS s (entity, year, value)"

PRICE_SERIES = f"SELECT * FROM ({NATIONAL_PRICES}) AS s (entity, year, value)"

WAGE_YEAR_PRICE_SERIES = (
    f"{PRICE_SERIES} WHERE year IN (SELECT year FROM ({WAGE_SERIES}))"
)


def pairs(series: str, span: int = 1) -> str:
    """Build a self-join that computes growth over ``span`` years for (entity, year, value) rows."""
    return f"""
    WITH series AS ({series})
    SELECT entity, a.year AS old_year, a.value AS old_value, b.year, b.value,
           {pct_change("b.value", "a.value")} AS growth
    FROM series AS a JOIN series AS b USING (entity)
    WHERE b.year = a.year + {span}
    """


YEARLY_WAGES = f"""
SELECT year, sum(value) AS paid, count(value) AS branches, {mean("value", 0)} AS mean_wage
FROM ({WAGE_SERIES}) WHERE year IS NOT NULL GROUP BY year
"""

MEAN_WAGE_GROWTH = f"""
WITH years AS ({YEARLY_WAGES})
SELECT b.year, b.mean_wage, a.year AS old_year, a.mean_wage AS old_mean_wage,
       {pct_change("b.paid * a.branches", "a.paid * b.branches")} AS growth
FROM years AS b LEFT JOIN years AS a ON b.year = a.year + 1
"""

OVERALL_WAGE_GROWTH = f"""
WITH years AS ({YEARLY_WAGES})
SELECT a.year AS prev_year, a.mean_wage AS avg_salary_prev_year, a.year + 1 AS current_year,
       b.mean_wage AS avg_salary_current_year,
       {pct_change("b.mean_wage", "a.mean_wage")} AS salary_raise_pct
FROM years AS a ASOF LEFT JOIN years AS b ON a.year < b.year
QUALIFY row_number() OVER (ORDER BY a.year) <= 21
"""

MATCHED_WAGE_GROWTH = f"""
SELECT old_year AS prev_year, {mean("old_value", 0)} AS avg_salary_prev_year,
       year AS current_year, {mean("value", 0)} AS avg_salary_current_year,
       {pct_change("sum(value) * count(old_value)", "sum(old_value) * count(value)")} AS salary_raise_pct
FROM ({pairs(WAGE_SERIES)}) GROUP BY old_year, year
"""

TOTAL_WAGE_GROWTH = f"""
SELECT entity AS branch, old_value AS salary_start, value AS salary_end,
       growth AS total_salary_increase_pct
FROM ({pairs(WAGE_SERIES, 21)})
"""

TREND_LABEL = "['Decrease', 'No change', 'Increase'][sign(growth) + 2]"

INDUSTRY_WAGE_TREND = f"""
SELECT entity AS branch, old_year AS prev_year, old_value AS salary_prev_year, year AS cur_year,
       value AS salary_cur_year, growth AS salary_increase_pct,
       {TREND_LABEL} AS increase_decrease_of_salary
FROM ({pairs(WAGE_SERIES)})
"""

_FALLS = f"(SELECT * FROM ({pairs(WAGE_SERIES)}) WHERE growth < 0)"

WAGE_DECLINES = f"""
SELECT entity AS branch, year AS cur_year, value AS salary_cur_year, old_year AS prev_year,
       old_value AS salary_prev_year, growth AS salary_decrease_pct, 'Decrease' AS salary_decrease
FROM {_FALLS}
"""

RANKED_WAGE_DECLINES = (
    f"SELECT entity AS branch, year, growth AS salary_decrease_pct FROM {_FALLS}"
)

DECLINES_PER_YEAR = f"""
SELECT year, count(*) AS count_of_branches_with_salary_decrease FROM {_FALLS} GROUP BY ALL
"""

DECLINES_PER_INDUSTRY = f"""
SELECT entity AS branch, count(*) AS frequency_of_salary_decrease_in_branch
FROM {_FALLS} GROUP BY ALL
"""

PURCHASING_POWER = f"""
WITH asked AS (
    SELECT foodstuff, unnest([2006, 2018]) AS year
    FROM unnest(['Mléko polotučné pasterované', 'Chléb konzumní kmínový']) AS f (foodstuff)
), priced AS (
    SELECT foodstuff, asked.year, max(value) AS price
    FROM asked LEFT JOIN ({PRICE_SERIES}) AS p
        ON lower(entity) = lower(foodstuff) AND p.year = asked.year
    GROUP BY ALL
)
SELECT foodstuff, year AS payroll_year, {safe_divide("paid", "branches * price", 0)} AS quantity
FROM priced LEFT JOIN ({YEARLY_WAGES}) USING (year)
"""

PURCHASING_POWER_DISTINCT = f"SELECT DISTINCT quantity FROM ({PURCHASING_POWER})"

LOWEST_PRICE_GROWTH = f"""
SELECT old_year AS start_year, year AS end_year, entity AS foodstuff,
       old_value AS price_start_year, value AS price_end_year, growth AS price_decrease_pct
FROM ({pairs(WAGE_YEAR_PRICE_SERIES)})
WHERE growth IS NOT NULL ORDER BY growth, entity, year LIMIT 1
"""

TOTAL_PRICE_GROWTH = f"""
SELECT DISTINCT entity AS item, old_value AS price_start, value AS price_end,
       growth AS price_increase
FROM ({pairs(WAGE_YEAR_PRICE_SERIES, 12)}) WHERE value IS NOT NULL
"""

YEARLY_WAGE_PRICE = f"""
SELECT year, mean_wage AS avg_slr_year, entity AS foodstuff, value AS avg_price_per_year
FROM ({PRICE_SERIES}) JOIN ({YEARLY_WAGES}) USING (year) WHERE value IS NOT NULL
"""

PRICE_WAGE_GAP = f"""
SELECT entity AS foodstuff, value AS price, old_value AS prev_price, year, p.old_year AS previous,
       mean_wage AS salary, old_mean_wage AS prev_salary, p.growth AS price_raise_pct,
       {pct_change("mean_wage", "old_mean_wage")} AS salary_raise_pct,
       (price_raise_pct - salary_raise_pct)::DECIMAL(18, 2) AS raise_diff
FROM ({pairs(PRICE_SERIES)}) AS p JOIN ({MEAN_WAGE_GROWTH}) AS w USING (year)
WHERE raise_diff > 10
"""

INDUSTRY_PRICE_WAGE_GAP = f"""
SELECT w.entity AS branch, year AS payroll_year, w.value AS avg_wage_per_branch,
       p.entity AS foodstuff, p.growth AS price_raise, w.growth AS salary_raise,
       (p.growth - w.growth)::DECIMAL(18, 2) AS diff
FROM ({pairs(WAGE_SERIES)}) AS w JOIN ({pairs(PRICE_SERIES)}) AS p USING (year)
WHERE diff > 10
"""

_BOOMS = f"""(
    SELECT DISTINCT cur_year AS gdp_year, gdp, gdp_growth AS gdp_raise_pct
    FROM ({GDP_GROWTH}) WHERE lower(country) = 'czech republic' AND gdp_growth > 5
)"""

_AHEAD_OF_GDP = "(growth - gdp_raise_pct)::DECIMAL(18, 2)"

GDP_WAGE_SAME_YEAR = f"""
SELECT year, mean_wage AS avg_salary, gdp, growth AS salary_raise_pct, gdp_raise_pct,
       {_AHEAD_OF_GDP} AS diff
FROM ({MEAN_WAGE_GROWTH}) JOIN {_BOOMS} ON year = gdp_year WHERE old_year IS NOT NULL
"""

GDP_WAGE_NEXT_YEAR = f"""
SELECT year, mean_wage AS avg_salary_year, growth AS salary_raise_pct, gdp_year, gdp, gdp_raise_pct,
       {_AHEAD_OF_GDP} AS diff
FROM ({MEAN_WAGE_GROWTH}) JOIN {_BOOMS} ON year = gdp_year + 1
"""

GDP_PRICE_SAME_YEAR = f"""
SELECT DISTINCT year, entity AS foodstuff, growth AS price_raise_pct, gdp_raise_pct,
       {_AHEAD_OF_GDP} AS diff
FROM ({pairs(WAGE_YEAR_PRICE_SERIES)}) JOIN {_BOOMS} ON year = gdp_year
"""

GDP_PRICE_NEXT_YEAR = f"""
SELECT DISTINCT year AS price_year, entity AS foodstuff, growth AS price_raise_pct, gdp_year,
       gdp_raise_pct, {_AHEAD_OF_GDP} AS difference
FROM ({pairs(WAGE_YEAR_PRICE_SERIES)}) JOIN {_BOOMS} ON old_year = gdp_year
"""

# Maps each analysis name to (question number, SQL query, measure column to sum).
RESULTS = {
    "overall_wage_growth": (1, OVERALL_WAGE_GROWTH, "salary_raise_pct"),
    "matched_wage_growth": (1, MATCHED_WAGE_GROWTH, "salary_raise_pct"),
    "total_wage_growth": (1, TOTAL_WAGE_GROWTH, "total_salary_increase_pct"),
    "industry_wage_trend": (1, INDUSTRY_WAGE_TREND, "salary_increase_pct"),
    "wage_declines": (1, WAGE_DECLINES, "salary_decrease_pct"),
    "ranked_wage_declines": (1, RANKED_WAGE_DECLINES, "salary_decrease_pct"),
    "declines_per_year": (
        1,
        DECLINES_PER_YEAR,
        "count_of_branches_with_salary_decrease",
    ),
    "declines_per_industry": (
        1,
        DECLINES_PER_INDUSTRY,
        "frequency_of_salary_decrease_in_branch",
    ),
    "purchasing_power": (2, PURCHASING_POWER, "quantity"),
    "lowest_price_growth": (3, LOWEST_PRICE_GROWTH, "price_decrease_pct"),
    "total_price_growth": (3, TOTAL_PRICE_GROWTH, "price_increase"),
    "yearly_wage_price": (4, YEARLY_WAGE_PRICE, "avg_price_per_year"),
    "price_wage_gap": (4, PRICE_WAGE_GAP, "raise_diff"),
    "industry_price_wage_gap": (4, INDUSTRY_PRICE_WAGE_GAP, "diff"),
    "gdp_wage_same_year": (5, GDP_WAGE_SAME_YEAR, "diff"),
    "gdp_wage_next_year": (5, GDP_WAGE_NEXT_YEAR, "diff"),
    "gdp_price_same_year": (5, GDP_PRICE_SAME_YEAR, "diff"),
    "gdp_price_next_year": (5, GDP_PRICE_NEXT_YEAR, "difference"),
}

ANSWER_RESEARCH_QUESTIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS analysis, {question} AS question, count(*) AS row_count,
           sum({measure})::DECIMAL(38, 2) AS measure_total
    FROM ({sql})
    """ for name, (question, sql, measure) in RESULTS.items())

_ALL_RESULT_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT {question} AS question, '{name}' AS analysis, {measure} AS measure, * FROM ({sql})"
    for name, (question, sql, measure) in RESULTS.items()
)

ANSWER_ONE_QUESTION = f"""
SELECT question, analysis, branch, coalesce(foodstuff, item) AS foodstuff,
       greatest(year, payroll_year, prev_year, cur_year, current_year, start_year, end_year,
                previous, price_year, gdp_year) AS year,
       measure::DECIMAL(38, 2) AS measure
FROM ({_ALL_RESULT_ROWS})
"""

PUBLISH_CATALOG = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS object_name, '{object_type}' AS object_type, year, count(*) AS row_count,
           sum(wage)::DECIMAL(38, 0) AS wage_total, sum(measure)::DECIMAL(38, 2) AS measure_total
    FROM (SELECT {columns} FROM ({sql})) AS published (year, wage, measure) GROUP BY year
    """
    for name, object_type, sql, columns in [
        ("wage_price_mart", "table", WAGE_PRICE_MART, "* EXCLUDE (branch, foodstuff)"),
        ("gdp_growth", "table", GDP_GROWTH, "cur_year, NULL::INT, gdp_growth"),
        (
            "wage_declines",
            "view",
            WAGE_DECLINES,
            "cur_year, salary_cur_year, salary_decrease_pct",
        ),
        (
            "yearly_wage_price",
            "view",
            YEARLY_WAGE_PRICE,
            "year, avg_slr_year, avg_price_per_year",
        ),
    ]
)
