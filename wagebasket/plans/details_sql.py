"""DuckDB reference queries for the exact results of :mod:`wagebasket.plans.details`."""

from wagebasket.functions.decimals_sql import mean, pct_change, safe_divide

CLEAN_PRICES = """(
    SELECT DISTINCT *, year(date_from)::INT AS year,
           date_trunc('month', date_from)::DATE AS month_start
    FROM price_obs WHERE value > 0 AND category_code IS NOT NULL AND date_from IS NOT NULL
)"""

CLEAN_WAGES = """(
    SELECT DISTINCT * FROM payroll
    WHERE value_type_code = 5958 AND value > 0 AND payroll_year IS NOT NULL
)"""

BRANCH_REPORTS = f"""(
    SELECT name AS branch, payroll_year, payroll_quarter, value
    FROM {CLEAN_WAGES} LEFT JOIN industries ON code = industry_branch_code
    WHERE industry_branch_code IS NOT NULL
)"""

EMPLOYER_WAGES = f"""
SELECT employer_id, industry_branch_code, payroll_year, {mean("value", 0)} AS wage
FROM {CLEAN_WAGES} WHERE employer_id IS NOT NULL AND industry_branch_code IS NOT NULL
GROUP BY ALL
"""

_EMPLOYER_YEARS = f"""
WITH wages AS ({EMPLOYER_WAGES})
SELECT * FROM wages FULL JOIN (
    SELECT employer_id, industry_branch_code, payroll_year + 1 AS payroll_year, wage AS old_wage
    FROM wages
) USING (employer_id, industry_branch_code, payroll_year)
"""

EMPLOYER_PAIRS = f"""
SELECT *, {pct_change("wage", "old_wage")} AS growth FROM ({_EMPLOYER_YEARS}) WHERE growth IS NOT NULL
"""


def _median(expr: str) -> str:
    sorted_values = f"list({expr}::DECIMAL(30, 2) ORDER BY {expr})"
    middle_sum = (
        f"{sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]"
    )
    return f"(({middle_sum}) * 0.5)::DECIMAL(19, 3)"


EMPLOYER_WAGE_CUTS = f"""
SELECT industry_branch_code, payroll_year, count(*) AS employers,
       count(*) FILTER (growth < 0) AS employers_with_cut, {_median("growth")} AS median_growth_pct
FROM ({EMPLOYER_PAIRS}) GROUP BY ALL
"""

_CHANGE_OF_MEAN = safe_divide(
    "sum(wage) * count(old_wage) - sum(old_wage) * count(wage)",
    "count(wage) * count(old_wage)",
    2,
)

WAGE_GROWTH_DECOMPOSITION = f"""
SELECT industry_branch_code, payroll_year, count(wage - old_wage) AS continuing,
       count(*) FILTER (old_wage IS NULL) AS entering, count(*) FILTER (wage IS NULL) AS leaving,
       {_CHANGE_OF_MEAN} AS total_change, {mean("wage - old_wage", 2)} AS within_change,
       (total_change - within_change)::DECIMAL(18, 2) AS mix_change
FROM ({_EMPLOYER_YEARS}) GROUP BY 1, 2 HAVING continuing > 0
"""

STAFF_WEIGHTED_WAGES = f"""
WITH headcounts AS (
    SELECT employer_id, industry_branch_code, payroll_year, {mean("value", 2)} AS heads
    FROM (SELECT DISTINCT * FROM payroll WHERE value_type_code = 4120 AND value > 0) GROUP BY ALL
), totals AS (
    SELECT name AS branch, payroll_year, count(*) AS employers, sum(heads) AS staff,
           sum(wage) AS wages, sum(wage::DECIMAL(19, 0) * heads) AS bill
    FROM ({EMPLOYER_WAGES}) NATURAL JOIN headcounts
    LEFT JOIN industries ON code = industry_branch_code GROUP BY ALL
)
SELECT * EXCLUDE (wages, bill), {safe_divide("wages", "employers", 0)} AS wage_per_employer,
       {safe_divide("bill", "staff", 0)} AS wage_per_employee,
       {pct_change("bill * employers", "wages * staff")} AS size_premium_pct
FROM totals
"""

WAGE_INEQUALITY = f"""
SELECT payroll_year, n AS reports,
       max(value) FILTER (place = (n * 10 + 99) // 100) AS p10,
       max(value) FILTER (place = (n * 50 + 99) // 100) AS p50,
       max(value) FILTER (place = (n * 90 + 99) // 100) AS p90,
       100 * sum((2 * place - n - 1) * value)::DOUBLE / (n * sum(value)::DOUBLE) AS gini
FROM (
    SELECT payroll_year, value, count(*) OVER (PARTITION BY payroll_year) AS n,
           row_number() OVER (PARTITION BY payroll_year ORDER BY value) AS place
    FROM {CLEAN_WAGES}
)
GROUP BY payroll_year, n
"""

MONTHLY_PRICES = f"""
SELECT category_code, month_start, count(*) AS observations, {mean("value", 2)} AS avg_price
FROM {CLEAN_PRICES} GROUP BY ALL
"""

MONTHLY_PRICE_INFLATION = f"""
WITH months AS ({MONTHLY_PRICES}), past AS (
    SELECT b.*, a.avg_price AS old_price, datediff('month', a.month_start, b.month_start) AS age
    FROM months AS b JOIN months AS a USING (category_code) WHERE age BETWEEN 0 AND 12
)
SELECT category_code, month_start, observations, avg_price,
       {pct_change("avg_price", "max(old_price) FILTER (age = 1)")} AS mom_pct,
       {pct_change("avg_price", "max(old_price) FILTER (age = 12)")} AS yoy_pct,
       {mean("if(age < 12, old_price, NULL)", 2)} AS trailing_price
FROM past GROUP BY 1, 2, 3, 4
"""

PRICE_SEASONALITY = f"""
SELECT category_code, month(month_start)::INT AS month_of_year, count(*) AS complete_years,
       median(ratio) AS seasonal_factor
FROM (
    SELECT *, avg_price::DOUBLE / avg(avg_price) OVER same_year AS ratio
    FROM ({MONTHLY_PRICES})
    WINDOW same_year AS (PARTITION BY category_code, year(month_start))
    QUALIFY count(*) OVER same_year = 12
)
GROUP BY ALL HAVING complete_years >= 3
"""

MATCHED_OUTLET_PRICE_INDEX = f"""
WITH prices AS (
    SELECT category_code, outlet_id, month_start, avg(value) AS price
    FROM {CLEAN_PRICES} WHERE outlet_id IS NOT NULL GROUP BY ALL
), links AS (
    SELECT b.category_code, b.month_start, count(a.price) AS matched_outlets,
           coalesce(geomean(b.price / a.price), 1) AS link
    FROM prices AS b LEFT JOIN prices AS a ON a.category_code = b.category_code
        AND a.outlet_id = b.outlet_id AND a.month_start + INTERVAL 1 MONTH = b.month_start
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category_code ORDER BY month_start) AS price_index
FROM links
"""

PRICE_OUTLIERS = f"""
WITH prices AS {CLEAN_PRICES}, medians AS (
    SELECT category_code, year, {_median("value")} AS median_price
    FROM prices GROUP BY ALL HAVING count(*) >= 5
)
SELECT obs_id, category_code, year, value, median_price,
       if(value > median_price, 'high', 'low') AS direction
FROM prices JOIN medians USING (category_code, year)
WHERE value > 3 * median_price OR 3 * value < median_price
"""

PRICE_SPELLS = f"""
WITH visits AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY outlet_id, category_code ORDER BY date_from, obs_id
    ) AS changed
    FROM {CLEAN_PRICES} WHERE outlet_id IS NOT NULL
), numbered AS (
    SELECT *, sum(changed::INT) OVER (
        PARTITION BY outlet_id, category_code ORDER BY date_from, obs_id
    )::BIGINT AS spell_no
    FROM visits
), spells AS (
    SELECT outlet_id, category_code, spell_no, min(date_from) AS first_date,
           max(date_from) AS last_date, count(*) AS observations, value AS price
    FROM numbered GROUP BY ALL
)
SELECT *, {pct_change("price", "lag(price) OVER history")} AS change_pct
FROM spells WINDOW history AS (PARTITION BY outlet_id, category_code ORDER BY spell_no)
"""

PRICE_CHANGE_FREQUENCY = f"""
WITH months AS (
    SELECT DISTINCT ON (category_code, outlet_id, month_start) * FROM {CLEAN_PRICES}
    ORDER BY date_from DESC, obs_id DESC
), changes AS (
    SELECT category_code, a.year, sign(a.value - b.value) AS direction,
           {pct_change("a.value", "b.value")} AS change
    FROM months AS a JOIN months AS b USING (category_code, outlet_id)
    WHERE date_diff('month', b.month_start, a.month_start) = 1
)
SELECT category_code, year, count(*) AS pairs,
       count(*) FILTER (direction > 0) AS rises, count(*) FILTER (direction < 0) AS falls,
       {safe_divide("100 * (rises + falls)", "pairs", 2)} AS change_share_pct,
       {mean("if(direction > 0, change, NULL)", 2)} AS avg_rise_pct,
       {mean("if(direction < 0, change, NULL)", 2)} AS avg_fall_pct
FROM changes GROUP BY category_code, year
"""
