"""DuckDB SQL equivalents of the final output of the jobs in :mod:`wagebasket.plans.streams`."""

from wagebasket.functions.decimals_sql import mean, pct_change
from wagebasket.plans.details_sql import CLEAN_PRICES, MONTHLY_PRICE_INFLATION
from wagebasket.plans.marts_sql import WAGE_PRICE_MART, wage_panel_sql
from wagebasket.plans.questions_sql import MATCHED_WAGE_GROWTH
from wagebasket.plans.upkeep_sql import MERGE_PAYROLL_REVISIONS

STREAM_INDUSTRY_WAGES = wage_panel_sql("payroll")

STREAM_WAGE_PRICE_MART = WAGE_PRICE_MART

STREAM_REVISED_WAGES = wage_panel_sql(f"({MERGE_PAYROLL_REVISIONS})")

STREAM_QUARTERLY_PRICES = f"""
SELECT category_code, date_trunc('quarter', date_from)::DATE AS quarter_start,
       count(on_time) AS observations, count(*) - count(on_time) AS late_observations,
       min(on_time) AS min_price, max(on_time) AS max_price, {mean("on_time", 2)} AS avg_price
FROM (SELECT *, if(loaded_at::DATE - date_from > 90, NULL, value) AS on_time FROM {CLEAN_PRICES})
GROUP BY ALL
"""

STREAM_LATEST_PRICES = f"""
SELECT outlet_id, category_code, dates[1] AS last_date, prices[1] AS price,
       dates[2] AS prev_date, prices[2] AS prev_price, {pct_change("prices[1]", "prices[2]")} AS change_pct
FROM (
    SELECT outlet_id, category_code,
           list(date_from ORDER BY date_from DESC, obs_id DESC) AS dates,
           list(value ORDER BY date_from DESC, obs_id DESC) AS prices
    FROM {CLEAN_PRICES} WHERE outlet_id IS NOT NULL GROUP BY ALL
)
"""

STREAM_PRICE_WAGE_ALERTS = f"""
SELECT category_code, month_start, avg_price, yoy_pct, salary_raise_pct,
       (yoy_pct - salary_raise_pct)::DECIMAL(18, 2) AS raise_diff
FROM ({MONTHLY_PRICE_INFLATION})
JOIN ({MATCHED_WAGE_GROWTH}) ON current_year + 1 = year(month_start)
WHERE raise_diff > 10
"""

STREAM_LOAD_VOLUMES = """
WITH arrivals AS (
    SELECT 'price_obs' AS source, obs_id AS id, loaded_at, date_from AS due FROM price_obs
    UNION ALL
    SELECT 'payroll', payroll_id, loaded_at,
           CASE WHEN payroll_year BETWEEN 1 AND 9999 AND payroll_quarter BETWEEN 1 AND 4
                THEN last_day(make_date(payroll_year, payroll_quarter * 3, 1)) END
    FROM payroll
)
SELECT source, date_trunc('week', loaded_at)::DATE - age AS window_start, count(*) AS row_count,
       count(*) - count(DISTINCT id) AS repeated_rows,
       count(DISTINCT id) FILTER (loaded_at::DATE - due > 90) AS late_rows
FROM arrivals, unnest([0, 7, 14, 21]) AS ages (age) GROUP BY ALL
"""

_DAY = "86400000000"

STREAM_SILENT_OUTLETS = f"""
WITH deliveries AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY outlet_id ORDER BY loaded_at) AS resumed,
           epoch_us(coalesce(resumed, max(loaded_at) OVER ())) - epoch_us(loaded_at) AS silence
    FROM (SELECT DISTINCT outlet_id, loaded_at FROM price_obs)
)
SELECT outlet_id, loaded_at::DATE AS last_seen_date, resumed::DATE AS resumed_date,
       if(resumed IS NULL, 'silent', 'resumed') AS status, (silence // {_DAY})::INT AS silent_days
FROM deliveries WHERE outlet_id IS NOT NULL AND silence > 60 * {_DAY}
"""

STREAM_REPORT_REVISIONS = f"""
SELECT coalesce(p.payroll_id, r.payroll_id) AS payroll_id, revision_id,
       CASE WHEN p.payroll_id IS NULL THEN 'revision_only'
            WHEN r.payroll_id IS NULL THEN 'report_only' ELSE 'matched' END AS status,
       change_type, p.value AS reported_value, r.value AS revised_value,
       ((epoch_us(revised_at) - epoch_us(loaded_at)) // {_DAY})::INT AS delay_days
FROM (SELECT DISTINCT * FROM payroll) AS p FULL JOIN (SELECT DISTINCT * FROM payroll_revisions) AS r
    ON p.payroll_id = r.payroll_id AND revised_at BETWEEN loaded_at AND loaded_at + INTERVAL 365 DAY
"""

STREAM_SURVEY_ROUNDS = """
WITH steps AS (
    SELECT *, date_from - lag(date_from) OVER (PARTITION BY outlet_id ORDER BY date_from) AS gap
    FROM (SELECT DISTINCT * FROM price_obs WHERE outlet_id IS NOT NULL AND date_from IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 35) OVER (PARTITION BY outlet_id ORDER BY date_from) AS breaks
    FROM steps
)
SELECT outlet_id, min(date_from) AS first_date, max(date_from) AS last_date,
       count(DISTINCT date_from) AS visits, count(*) AS observations,
       count(DISTINCT category_code) AS food_categories
FROM numbered GROUP BY outlet_id, breaks
"""
