"""DuckDB SQL equivalents of the jobs in :mod:`wagebasket.plans.matching`."""

from wagebasket.functions.decimals_sql import mean, pct_change, safe_divide
from wagebasket.plans.details_sql import CLEAN_PRICES, CLEAN_WAGES, EMPLOYER_PAIRS

PRICES_KNOWN_AT_REPORT = f"""
WITH foods AS (
    SELECT unnest(['Mléko polotučné pasterované', 'Chléb konzumní kmínový']) AS foodstuff
), reports AS (
    SELECT DISTINCT payroll_id, foodstuff, name AS region, value AS wage, loaded_at
    FROM payroll LEFT JOIN employers USING (employer_id) LEFT JOIN regions ON code = region_code
    CROSS JOIN foods WHERE value_type_code = 5958 AND value > 0
), known AS (
    SELECT foodstuff, r.name AS region, loaded_at,
           max(struct_pack(date_from, obs_id, value))
               OVER (PARTITION BY foodstuff, r.name ORDER BY loaded_at) AS newest
    FROM {CLEAN_PRICES} JOIN regions AS r ON r.code = region_code
    JOIN categories AS c ON c.code = category_code JOIN foods ON lower(foodstuff) = lower(c.name)
)
SELECT payroll_id, foodstuff, region, wage, newest.obs_id, newest.date_from AS price_date,
       newest.value AS price, {safe_divide("wage", "price", 0)} AS quantity
FROM reports ASOF LEFT JOIN known USING (foodstuff, region, loaded_at)
"""

EMPLOYER_WAGE_BILLS = """
WITH reports AS (
    SELECT DISTINCT *, payroll_year::BIGINT * 4 + payroll_quarter AS period FROM payroll
    WHERE value > 0 AND employer_id IS NOT NULL AND payroll_year IS NOT NULL
        AND payroll_quarter BETWEEN 1 AND 4
)
SELECT w.payroll_id, w.employer_id, w.payroll_year, w.payroll_quarter, w.value AS wage,
       h.value AS staff, (h.period - w.period)::INT AS quarters_off,
       round(w.value::DECIMAL(19, 2) * h.value)::DECIMAL(38, 0) AS wage_bill
FROM reports AS w LEFT JOIN (FROM reports WHERE value_type_code = 4120) AS h
    ON h.employer_id = w.employer_id AND h.period BETWEEN w.period - 4 AND w.period + 4
WHERE w.value_type_code = 5958
QUALIFY row_number() OVER (
    PARTITION BY w.payroll_id ORDER BY abs(quarters_off), quarters_off, h.payroll_id DESC
) = 1
"""

_EFFECTIVE_PRICES = f"""(
    SELECT outlet_id, category_code, date_from, arg_max(value, obs_id) AS price,
           arg_max_null(region_code, obs_id) AS region_code,
           least(date_from + 90, lead(date_from) OVER shelf) AS date_until
    FROM {CLEAN_PRICES} WHERE outlet_id IS NOT NULL GROUP BY 1, 2, 3
    WINDOW shelf AS (PARTITION BY outlet_id, category_code ORDER BY date_from)
)"""

PAY_PERIOD_PRICES = f"""
WITH days AS (
    SELECT *, date_from + unnest(range(date_until - date_from))::INT AS day FROM {_EFFECTIVE_PRICES}
), periods AS (
    SELECT payroll_year, payroll_quarter, {mean("value", 0)} AS avg_wage
    FROM {CLEAN_WAGES} GROUP BY ALL
)
SELECT category_code, payroll_year, payroll_quarter,
       count(DISTINCT (outlet_id, date_from)) AS observations, count(*) AS outlet_days,
       {mean("price", 2)} AS avg_price, avg_wage, {safe_divide("avg_wage", "avg_price", 0)} AS quantity
FROM days JOIN periods ON payroll_year = year(day) AND payroll_quarter = quarter(day)
GROUP BY category_code, payroll_year, payroll_quarter, avg_wage
"""

OUTLET_BASKET_PRICES = f"""
WITH spans AS (FROM {_EFFECTIVE_PRICES} JOIN categories ON code = category_code)
SELECT outlet_id, a.code AS first_code, b.code AS second_code,
       greatest(a.date_from, b.date_from) AS first_date,
       least(a.date_until, b.date_until) - first_date AS days,
       (a.price::DECIMAL(20, 2) + b.price)::DECIMAL(19, 2) AS basket_price
FROM spans AS a JOIN spans AS b USING (outlet_id)
WHERE lower(a.name) = 'mléko polotučné pasterované' AND lower(b.name) = 'chléb konzumní kmínový'
    AND days > 0
"""

OUTLET_PRICE_PREMIUMS = f"""
WITH spans AS (FROM {_EFFECTIVE_PRICES}), pairs AS (
    SELECT a.*, b.price AS other_price,
           least(a.date_until, b.date_until) - greatest(a.date_from, b.date_from) AS shared
    FROM spans AS a JOIN spans AS b USING (category_code)
    WHERE a.outlet_id <> b.outlet_id AND a.date_from < b.date_until AND b.date_from < a.date_until
), compared AS (
    SELECT outlet_id, date_from, price, date_until - date_from AS held, count(*) AS rivals,
           {safe_divide("sum(other_price * shared)", "sum(shared)", 2)} AS rival_price
    FROM pairs GROUP BY outlet_id, category_code, date_from, date_until, price
)
SELECT outlet_id, year(date_from)::INT AS year, count(*) AS prices,
       sum(rivals)::BIGINT AS comparisons, sum(held)::BIGINT AS days,
       {pct_change("sum(price * held)", "sum(rival_price * held)")} AS premium_pct,
       {safe_divide("100 * sum(if(price > rival_price, held, 0))", "sum(held)", 2)} AS dearer_days_pct
FROM compared GROUP BY 1, 2
"""

REGIONAL_PRICE_GAPS = f"""
WITH priced AS (
    SELECT category_code, name AS region, price,
           date_from + unnest(range(date_until - date_from))::INT AS day
    FROM {_EFFECTIVE_PRICES} JOIN regions ON code = region_code WHERE name IS NOT NULL
), anywhere AS (
    SELECT category_code, day, sum(price) AS total, count(*) AS outlets FROM priced GROUP BY ALL
), lifetimes AS (
    SELECT category_code, region, min(day) AS opened, max(day) AS closed FROM priced GROUP BY ALL
), missed AS (
    SELECT *,
           day - (row_number() OVER (PARTITION BY category_code, region ORDER BY day))::INT AS run
    FROM lifetimes JOIN anywhere USING (category_code)
    ANTI JOIN priced USING (category_code, region, day) WHERE day BETWEEN opened AND closed
)
SELECT category_code, region, min(day) AS first_date, count(*)::INT AS days,
       {safe_divide("sum(total)", "sum(outlets)", 2)} AS price_elsewhere
FROM missed GROUP BY category_code, region, run
"""

EMPLOYER_PAY_OVERTAKES = f"""
WITH pairs AS ({EMPLOYER_PAIRS})
SELECT a.employer_id, industry_branch_code, payroll_year, a.old_wage AS prev_wage, a.wage,
       count(*) - 1 AS rivals,
       count(*) FILTER (b.old_wage > a.old_wage AND b.wage < a.wage) AS overtook,
       count(*) FILTER (b.old_wage < a.old_wage AND b.wage > a.wage) AS overtaken_by
FROM pairs AS a JOIN pairs AS b USING (industry_branch_code, payroll_year) GROUP BY ALL
"""
