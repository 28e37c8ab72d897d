"""DuckDB reference queries for :mod:`wagebasket.plans.follow_ups`."""

from wagebasket.functions.decimals_sql import mean, pct_change, safe_divide
from wagebasket.plans.details_sql import WAGE_INEQUALITY
from wagebasket.plans.marts_sql import GDP_GROWTH, REGIONAL_PRICES, WAGE_PRICE_MART
from wagebasket.plans.questions_sql import (
    MATCHED_WAGE_GROWTH,
    MEAN_WAGE_GROWTH,
    PRICE_SERIES,
    WAGE_DECLINES,
    WAGE_SERIES,
    WAGE_YEAR_PRICE_SERIES,
    YEARLY_WAGES,
    pairs,
)


def _positive_pairs_sql(series_sql: str) -> str:
    return f"(SELECT * FROM ({pairs(series_sql)}) WHERE value > 0 AND old_value > 0)"


WAGE_RECOVERY = f"""
WITH wages AS ({WAGE_SERIES}), declines AS (
    SELECT branch, cur_year AS decline_year, salary_prev_year AS wage_before, (
        SELECT min(year) FROM wages
        WHERE entity = branch AND year > cur_year AND value >= salary_prev_year
    ) AS recovery_year
    FROM ({WAGE_DECLINES})
)
SELECT branch, decline_year, wage_before, value AS lowest_wage, year AS lowest_year, recovery_year,
       recovery_year - decline_year AS years_to_recover
FROM declines JOIN wages ON entity = branch
WHERE year >= decline_year AND (recovery_year IS NULL OR year < recovery_year)
QUALIFY row_number() OVER (PARTITION BY branch, decline_year ORDER BY value NULLS LAST, year) = 1
"""

INDUSTRY_PURCHASING_POWER = f"""
WITH mart AS (
    SELECT branch, foodstuff, payroll_year, avg_wage_per_branch::DECIMAL(19, 0) AS wage,
           avg_price_year AS price
    FROM ({WAGE_PRICE_MART})
    WHERE branch IS NOT NULL AND foodstuff IS NOT NULL AND wage > 0 AND price > 0
)
SELECT b.branch, b.foodstuff, b.payroll_year, {safe_divide("b.wage", "b.price", 0)} AS quantity,
       {pct_change("b.wage * a.price", "a.wage * b.price")} AS change_pct
FROM mart AS b LEFT JOIN mart AS a
    ON a.branch = b.branch AND a.foodstuff = b.foodstuff AND a.payroll_year + 1 = b.payroll_year
"""

COMPARABLE_PERIOD_PURCHASING_POWER = f"""
WITH comparable AS (
    SELECT entity, year, paid, branches * value AS cost,
           min(year) OVER (PARTITION BY entity) AS first_year,
           max(year) OVER (PARTITION BY entity) AS last_year
    FROM ({PRICE_SERIES}) JOIN ({YEARLY_WAGES}) USING (year) WHERE value > 0 AND paid > 0
)
SELECT entity AS foodstuff, a.first_year, a.last_year,
       {safe_divide("a.paid", "a.cost", 0)} AS first_quantity,
       {safe_divide("b.paid", "b.cost", 0)} AS last_quantity,
       {pct_change("b.paid * a.cost", "a.paid * b.cost")} AS change_pct
FROM comparable AS a JOIN comparable AS b USING (entity)
WHERE a.year = a.first_year AND b.year = b.last_year AND a.year < b.year
"""

REGIONAL_PURCHASING_POWER = f"""
SELECT food, r.year, region, avg_price, {safe_divide("paid", "branches * avg_price", 0)} AS quantity,
       {pct_change("avg_price", "n.value")} AS premium_pct,
       rank() OVER (PARTITION BY food, r.year ORDER BY avg_price)::INT AS price_rank
FROM ({REGIONAL_PRICES}) AS r
JOIN ({PRICE_SERIES}) AS n ON n.entity = food AND n.year = r.year
LEFT JOIN ({YEARLY_WAGES}) AS w ON w.year = r.year
WHERE avg_price > 0
"""

DECILE_PURCHASING_POWER = f"""
SELECT entity AS foodstuff, year, {safe_divide("p10", "value", 0)} AS p10_quantity,
       {safe_divide("p50", "value", 0)} AS p50_quantity, {safe_divide("p90", "value", 0)} AS p90_quantity
FROM ({PRICE_SERIES}) JOIN ({WAGE_INEQUALITY}) ON year = payroll_year
WHERE entity IS NOT NULL AND value > 0
"""

REAL_WAGE_INDEX = f"""
WITH RECURSIVE links AS (
    SELECT year, geomean(value::DOUBLE / old_value::DOUBLE) AS link
    FROM {_positive_pairs_sql(PRICE_SERIES)} GROUP BY year
), chain (year, food_index) AS (
    SELECT 2006, 100::DOUBLE
    UNION ALL
    SELECT links.year, food_index * link FROM chain JOIN links ON links.year = chain.year + 1
), real_wages AS (
    SELECT entity AS branch, year AS payroll_year, value AS avg_wage_per_branch, food_index,
           value::DOUBLE * 100 / food_index AS real_wage
    FROM ({WAGE_SERIES}) JOIN chain USING (year) WHERE entity IS NOT NULL AND value > 0
)
SELECT w.*, 100 * w.real_wage / base.real_wage AS real_wage_index
FROM real_wages AS w
LEFT JOIN real_wages AS base ON base.branch = w.branch AND base.payroll_year = 2006
"""

SLOWEST_RISING_FOODS = f"""
SELECT *, rank() OVER (ORDER BY avg_growth_pct) AS growth_rank
FROM (
    SELECT entity AS foodstuff, count(*) AS year_pairs, {mean("growth", 2)} AS avg_growth_pct,
           min(growth) AS min_growth_pct, max(growth) AS max_growth_pct
    FROM {_positive_pairs_sql(WAGE_YEAR_PRICE_SERIES)} GROUP BY entity
)
"""

BASKET_PRICE_WAGE_GAP = f"""
WITH baskets AS (
    SELECT year, count(*) AS foods, sum(value) AS basket_cost, sum(old_value) AS prev_basket_cost
    FROM {_positive_pairs_sql(WAGE_YEAR_PRICE_SERIES)} GROUP BY year
)
SELECT baskets.*, {pct_change("basket_cost", "prev_basket_cost")} AS price_raise_pct,
       {pct_change("mean_wage", "old_mean_wage")} AS salary_raise_pct,
       (price_raise_pct - salary_raise_pct)::DECIMAL(18, 2) AS raise_diff,
       coalesce(raise_diff > 10, false) AS outgrew
FROM baskets JOIN ({MEAN_WAGE_GROWTH}) USING (year)
"""

BASKET_CONTRIBUTIONS = f"""
SELECT year, entity AS foodstuff, growth AS price_raise_pct,
       {safe_divide("100::HUGEINT * (value - old_value)", "sum(old_value) OVER basket", 8)}
           AS contribution_points
FROM {_positive_pairs_sql(WAGE_YEAR_PRICE_SERIES)} WINDOW basket AS (PARTITION BY year)
"""

DOMESTIC_GDP_GROWTH = f"""
SELECT cur_year AS year, max(gdp_growth) AS gdp_pct
FROM ({GDP_GROWTH}) WHERE lower(country) = 'czech republic' AND gdp_growth IS NOT NULL
GROUP BY cur_year
"""

YEARLY_GROWTH_OVERVIEW = f"""
WITH home AS ({DOMESTIC_GDP_GROWTH})
SELECT w.year, growth AS wage_pct, {pct_change("mean_wage", "old_mean_wage")} AS rounded_wage_pct,
       m.salary_raise_pct AS matched_wage_pct, b.price_raise_pct AS food_pct,
       (SELECT gdp_pct FROM home WHERE home.year = w.year) AS gdp_pct,
       (SELECT gdp_pct FROM home WHERE home.year = w.old_year) AS prev_gdp_pct
FROM ({MEAN_WAGE_GROWTH}) AS w
LEFT JOIN ({MATCHED_WAGE_GROWTH}) AS m ON m.current_year = w.year
LEFT JOIN ({BASKET_PRICE_WAGE_GAP}) AS b ON b.year = w.year
WHERE w.old_year IS NOT NULL
"""

SERIES_GROWTH = f"""
SELECT 'wage' AS panel, entity, year, growth FROM {_positive_pairs_sql(WAGE_SERIES)}
UNION ALL
SELECT 'price', entity, year, growth FROM {_positive_pairs_sql(PRICE_SERIES)}
"""

GROWTH_WITH_LAGGED_GDP = f"""
SELECT panel, entity, s.year - g.year AS lag_years, growth, gdp_pct
FROM ({SERIES_GROWTH}) AS s JOIN ({DOMESTIC_GDP_GROWTH}) AS g ON s.year - g.year IN (0, 1)
"""

BOOM_RESPONSE = f"""
SELECT panel, entity, lag_years,
       count(*) FILTER (gdp_pct > 5) AS boom_years, count(*) FILTER (gdp_pct <= 5) AS other_years,
       {mean("if(gdp_pct > 5, growth, NULL)", 2)} AS boom_growth_pct,
       {mean("if(gdp_pct > 5, NULL, growth)", 2)} AS other_growth_pct,
       (boom_growth_pct - other_growth_pct)::DECIMAL(18, 2) AS diff
FROM ({GROWTH_WITH_LAGGED_GDP}) GROUP BY panel, entity, lag_years
"""

GDP_PER_CAPITA_RANKS = f"""
SELECT *, rank() OVER (PARTITION BY cur_year ORDER BY gdp_per_capita DESC)::INT AS gdp_rank
FROM (
    SELECT country, cur_year, {safe_divide("gdp", "population_cur_y", 2)} AS gdp_per_capita, gini
    FROM ({GDP_GROWTH}) WHERE gdp > 0 AND population_cur_y > 0
    QUALIFY row_number() OVER (
        PARTITION BY country, cur_year
        ORDER BY gdp DESC, population_cur_y DESC, gini DESC NULLS LAST
    ) = 1
)
"""
