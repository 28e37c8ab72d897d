"""DuckDB SQL equivalents of the jobs in :mod:`wagebasket.plans.marts`."""

from wagebasket.functions.decimals_sql import pct_change, safe_divide


def wage_panel_sql(payroll: str) -> str:
    """Build the wage panel query, including report counts, for the given payroll relation."""
    return f"""
    SELECT i.name AS branch, p.payroll_year, count(*) AS reports,
           if(p.payroll_year IS NULL, NULL, {safe_divide("sum(p.value)", "count(*)", 0)})
               AS avg_wage_per_branch
    FROM {payroll} AS p LEFT JOIN industries AS i ON i.code = p.industry_branch_code
    WHERE p.value_type_code = 5958 AND p.industry_branch_code IS NOT NULL
    GROUP BY 1, 2
    """


def _regional_panel_sql(price_obs: str) -> str:
    return f"""
    SELECT food, year, region,
           if(year IS NULL, NULL, {safe_divide("sum(value)", "count(*)", 2)}) AS avg_price
    FROM (
        SELECT (SELECT name FROM categories WHERE code = category_code) AS food,
               (SELECT name FROM regions WHERE code = region_code) AS region,
               year(date_from)::INT AS year, value
        FROM {price_obs}
    )
    WHERE region IS NOT NULL
    GROUP BY 1, 2, 3
    """


def _national_panel_sql(price_obs: str) -> str:
    return f"""
    SELECT food AS foodstuff, year, {safe_divide("sum(avg_price)", "count(*)", 2)} AS avg_price_year
    FROM ({_regional_panel_sql(price_obs)})
    GROUP BY 1, 2
    """


def wage_price_mart_sql(payroll: str, price_obs: str) -> str:
    """Build the wage and price mart query for the given payroll and price relations."""
    return f"""
    SELECT * EXCLUDE (reports, year)
    FROM ({wage_panel_sql(payroll)}) LEFT JOIN ({_national_panel_sql(price_obs)}) ON payroll_year = year
    """


INDUSTRY_WAGES = f"SELECT * EXCLUDE (reports) FROM ({wage_panel_sql('payroll')})"

REGIONAL_PRICES = _regional_panel_sql("price_obs")

NATIONAL_PRICES = _national_panel_sql("price_obs")

WAGE_PRICE_MART = wage_price_mart_sql("payroll", "price_obs")

IS_SOVEREIGN = (
    "NOT regexp_matches(government_type, 'Territory|of|administrated|occupied', 'i')"
)

SOVEREIGN_ECONOMIES = f"""
SELECT e.country, year, gdp, gini, population, continent
FROM economies AS e JOIN countries AS c ON lower(e.country) = lower(c.country)
WHERE {IS_SOVEREIGN} AND gdp IS NOT NULL AND year BETWEEN 2000 AND 2021
"""

GDP_GROWTH = f"""
WITH sovereign AS ({SOVEREIGN_ECONOMIES})
SELECT later.country, round(later.gdp)::DECIMAL(18, 0) AS gdp, later.year AS cur_year,
       earlier.year AS year_prev, {pct_change("later.gdp", "earlier.gdp")} AS gdp_growth,
       later.population AS population_cur_y, later.gini
FROM sovereign AS later JOIN sovereign AS earlier USING (country)
WHERE later.year = earlier.year + 1 AND lower(later.continent) = 'europe'
"""

BUILD_MARTS = f"""
SELECT 'wage_price' AS mart, payroll_year AS year, count(*) AS row_count,
       sum(avg_wage_per_branch) AS wage_total, sum(avg_price_year) AS price_total
FROM ({WAGE_PRICE_MART}) GROUP BY payroll_year
UNION ALL BY NAME
SELECT 'gdp' AS mart, cur_year AS year, count(*) AS row_count,
       sum(gdp) AS gdp_total, sum(gdp_growth) AS growth_total
FROM ({GDP_GROWTH}) GROUP BY cur_year
"""

BRANCH_LOOKUP = f"""
SELECT * FROM ({WAGE_PRICE_MART})
WHERE lower(branch) IN ('building trades', 'schools and tutoring')
"""

_FIRST_LOAD = "(SELECT * FROM {} WHERE loaded_at < TIMESTAMP '2018-01-01')"

INCREMENTAL_MART_REFRESH = f"""
WITH first_mart AS (
    SELECT *, true AS found
    FROM ({wage_price_mart_sql(_FIRST_LOAD.format("payroll"), _FIRST_LOAD.format("price_obs"))})
)
SELECT m.*, CASE
    WHEN found IS NULL THEN 'inserted'
    WHEN m.avg_wage_per_branch IS DISTINCT FROM f.avg_wage_per_branch
        OR m.avg_price_year IS DISTINCT FROM f.avg_price_year THEN 'updated'
    ELSE 'unchanged' END AS change
FROM ({WAGE_PRICE_MART}) AS m LEFT JOIN first_mart AS f
    ON m.branch IS NOT DISTINCT FROM f.branch
    AND m.payroll_year IS NOT DISTINCT FROM f.payroll_year
    AND m.foodstuff IS NOT DISTINCT FROM f.foodstuff
"""
