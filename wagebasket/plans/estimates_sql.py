"""DuckDB reference queries for the :mod:`wagebasket.plans.estimates` jobs expressible in SQL."""

from wagebasket.plans.details_sql import BRANCH_REPORTS
from wagebasket.plans.follow_ups_sql import GROWTH_WITH_LAGGED_GDP

GDP_LAG_CORRELATIONS = f"""
SELECT panel, entity, lag_years, count(*) AS matched_years,
       if(count(DISTINCT growth) > 1 AND count(DISTINCT gdp_pct) > 1, corr(growth, gdp_pct), NULL)
           AS correlation
FROM ({GROWTH_WITH_LAGGED_GDP}) GROUP BY ALL HAVING matched_years >= 3
"""

SEASONALLY_ADJUSTED_WAGES = f"""
WITH quarters AS (
    SELECT branch, payroll_year, payroll_quarter, avg(value) AS wage
    FROM {BRANCH_REPORTS} WHERE payroll_quarter BETWEEN 1 AND 4 GROUP BY ALL
), near AS (
    SELECT q.*, n.wage AS near_wage,
           abs(4 * (n.payroll_year - q.payroll_year) + n.payroll_quarter - q.payroll_quarter)
               AS apart
    FROM quarters AS q JOIN quarters AS n ON n.branch IS NOT DISTINCT FROM q.branch WHERE apart <= 2
), trends AS (
    SELECT branch, payroll_year, payroll_quarter, wage,
           if(count(*) = 5, sum(near_wage * if(apart = 2, 1, 2)) / 8, NULL) AS trend
    FROM near GROUP BY ALL
), factors AS (
    SELECT branch, payroll_quarter, avg(wage / trend) AS raw,
           if(count(raw) OVER four = 4, raw / avg(raw) OVER four, 1) AS seasonal_factor
    FROM trends GROUP BY 1, 2 WINDOW four AS (PARTITION BY branch)
)
SELECT t.*, seasonal_factor, wage / seasonal_factor AS adjusted_wage
FROM trends AS t JOIN factors AS f
    ON f.branch IS NOT DISTINCT FROM t.branch AND f.payroll_quarter = t.payroll_quarter
"""
