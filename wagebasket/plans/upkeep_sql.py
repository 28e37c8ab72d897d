"""DuckDB SQL equivalents of the plans in :mod:`wagebasket.plans.upkeep`."""

from wagebasket.functions.decimals_sql import mean, pct_change, safe_divide
from wagebasket.plans.details_sql import PRICE_OUTLIERS
from wagebasket.plans.marts_sql import (
    IS_SOVEREIGN,
    NATIONAL_PRICES,
    SOVEREIGN_ECONOMIES,
    wage_price_mart_sql,
    wage_panel_sql,
)
from wagebasket.plans.questions_sql import (
    INDUSTRY_PRICE_WAGE_GAP,
    LOWEST_PRICE_GROWTH,
    PRICE_SERIES,
    PRICE_WAGE_GAP,
    TREND_LABEL,
    WAGE_DECLINES,
    WAGE_SERIES,
    pairs,
)


def _is_duplicate_sql(key: str) -> str:
    return f"row_number() OVER (PARTITION BY {key}) > 1"


def _is_unknown_code_sql(code: str, known_codes: str) -> str:
    return f"({code} IN (SELECT {known_codes})) IS NOT TRUE"


_BAD_VALUE = "value IS NULL OR value <= 0"
_DUPLICATE_NAME = "count(name) OVER (PARTITION BY name) > 1"

# Data quality rules as (source table, rule name, failure condition).
_RULES = [
    ("payroll", "bad_value", _BAD_VALUE),
    ("payroll", "no_period", "payroll_year IS NULL"),
    ("payroll", "repeated", _is_duplicate_sql("payroll_id")),
    (
        "payroll",
        "unknown_industry",
        _is_unknown_code_sql("industry_branch_code", "code FROM industries"),
    ),
    ("price_obs", "bad_value", _BAD_VALUE),
    ("price_obs", "no_period", "date_from IS NULL"),
    ("price_obs", "repeated", _is_duplicate_sql("obs_id")),
    (
        "price_obs",
        "unknown_category",
        _is_unknown_code_sql("category_code", "code FROM categories"),
    ),
    (
        "price_obs",
        "unknown_region",
        _is_unknown_code_sql("region_code", "code FROM regions"),
    ),
    ("industries", "no_name", "name IS NULL"),
    ("industries", "shared_name", _DUPLICATE_NAME),
    ("industries", "long_name", "length(name) > 70"),
    ("categories", "no_name", "name IS NULL"),
    ("categories", "shared_name", _DUPLICATE_NAME),
    ("regions", "no_name", "name IS NULL"),
    ("regions", "shared_name", _DUPLICATE_NAME),
    ("economies", "no_gdp", "gdp IS NULL"),
    (
        "economies",
        "unknown_country",
        _is_unknown_code_sql("lower(country)", "lower(country) FROM countries"),
    ),
    (
        "economies",
        "repeated",
        f"{_is_duplicate_sql('lower(country), year')} AND country || year NOTNULL",
    ),
    (
        "countries",
        "repeated",
        f"{_is_duplicate_sql('lower(country)')} AND country NOTNULL",
    ),
]

VALIDATE_SOURCES = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, '{rule}' AS rule, count(*) AS checked_rows,
           count(*) FILTER (broken) AS failed_rows
    FROM (SELECT {condition} AS broken FROM {source})
    """ for source, rule, condition in _RULES)

LOAD_PRICE_EXPORT = """
WITH fields AS (
    SELECT line_id, raw_line,
           [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ';')] AS f
    FROM price_export
), judged AS (
    SELECT line_id, CASE
        WHEN coalesce(trim(raw_line, ' '), '') = '' OR f[1] = 'value' THEN 'skipped'
        WHEN len(f) <> 5 THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[1], '-?[0-9]{1,16}([.,][0-9][0-9]?)?') THEN 'bad_value'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}')
            OR NOT regexp_full_match(f[5], '[0-9]{1,18}') THEN 'bad_id'
        WHEN f[4] IS NOT NULL AND (
            NOT regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR f[4] < '0001' OR try_cast(f[4] AS DATE) IS NULL
        ) THEN 'bad_date'
        ELSE 'loaded' END AS status,
        if(status = 'loaded', f, NULL) AS good
    FROM fields
)
SELECT line_id, status, replace(good[1], ',', '.')::DECIMAL(18, 2) AS value,
       good[2]::BIGINT AS category_code, good[3] AS region_code, good[4]::DATE AS date_from,
       good[5]::BIGINT AS outlet_id
FROM judged
"""

_NAMED_OBSERVATIONS = """
SELECT obs_id, c.name AS food, r.name AS region, year(date_from)::INT AS year, date_from,
       outlet_id, value
FROM price_obs
LEFT JOIN categories AS c ON c.code = category_code
LEFT JOIN regions AS r ON r.code = region_code
"""

LABELLED_PRICE_OBSERVATIONS = f"SELECT DISTINCT * FROM ({_NAMED_OBSERVATIONS})"

_REPORT_COLUMNS = """
payroll_id, value, value_type_code, industry_branch_code, payroll_year, payroll_quarter, employer_id
"""

MERGE_PAYROLL_REVISIONS = f"""
SELECT DISTINCT {_REPORT_COLUMNS}, 'original' AS origin
FROM payroll ANTI JOIN payroll_revisions USING (payroll_id)
UNION ALL
SELECT {_REPORT_COLUMNS}, if(payroll_id IN (SELECT payroll_id FROM payroll), 'updated', 'inserted')
FROM (
    SELECT DISTINCT ON (payroll_id) * FROM payroll_revisions
    ORDER BY revised_at DESC, revision_id DESC
)
WHERE change_type <> 'delete'
"""


def _wages_with_trend_sql(payroll: str) -> str:
    series = f"""
    SELECT branch AS entity, payroll_year AS year, avg_wage_per_branch AS value
    FROM ({wage_panel_sql(payroll)}) WHERE year IS NOT NULL
    """
    return f"""
    SELECT entity, year, s.value, {TREND_LABEL} AS trend
    FROM ({series}) AS s LEFT JOIN ({pairs(series)}) USING (entity, year)
    """


WAGE_REVISION_IMPACT = f"""
SELECT coalesce(a.entity, b.entity) AS branch, coalesce(a.year, b.year) AS payroll_year,
       a.value AS wage_before, b.value AS wage_after,
       (b.value - a.value)::DECIMAL(18, 0) AS wage_change,
       a.trend AS trend_before, b.trend AS trend_after,
       coalesce(a.trend <> b.trend, false) AS overturned
FROM ({_wages_with_trend_sql("(SELECT DISTINCT * FROM payroll)")}) AS a
FULL JOIN ({_wages_with_trend_sql(f"({MERGE_PAYROLL_REVISIONS})")}) AS b
    ON a.entity IS NOT DISTINCT FROM b.entity AND a.year = b.year
"""

WAGE_VINTAGES = f"""
WITH arrivals AS (
    SELECT name AS branch, payroll_year, year(loaded_at)::INT AS vintage_year, value
    FROM payroll LEFT JOIN industries ON code = industry_branch_code
    WHERE value_type_code = 5958 AND industry_branch_code IS NOT NULL
), vintages AS (
    SELECT v.*, count(*) AS reports, {safe_divide("sum(value)", "count(*)", 0)} AS avg_wage
    FROM (SELECT DISTINCT branch, payroll_year, vintage_year FROM arrivals) AS v
    JOIN arrivals AS a ON a.branch IS NOT DISTINCT FROM v.branch
        AND a.payroll_year = v.payroll_year AND a.vintage_year <= v.vintage_year
    GROUP BY ALL
)
SELECT *, (avg_wage - lag(avg_wage) OVER (PARTITION BY branch, payroll_year ORDER BY vintage_year))
    ::DECIMAL(18, 0) AS wage_change
FROM vintages
"""

REPORTING_DELAYS = """
WITH deliveries (source, id, due, loaded_at) AS (
    SELECT 'payroll', payroll_id,
           last_day(make_date(payroll_year, 3 * payroll_quarter, 1)), loaded_at
    FROM payroll WHERE payroll_year BETWEEN 1 AND 9999 AND payroll_quarter BETWEEN 1 AND 4
    UNION
    SELECT 'price_obs', obs_id, date_from, loaded_at FROM price_obs WHERE date_from IS NOT NULL
), years AS (
    SELECT source, year(due)::INT AS year, count(*) AS n,
           list_sort(list((loaded_at::DATE - due)::INT)) AS days
    FROM deliveries GROUP BY ALL
)
SELECT source, year, n AS row_count, days[(n * 50 + 99) // 100] AS p50_days,
       days[(n * 90 + 99) // 100] AS p90_days, days[(n * 99 + 99) // 100] AS p99_days,
       days[n] AS max_days
FROM years
"""

_COUNTRY_LOOKUP = (
    "SELECT 1 FROM countries AS c WHERE lower(c.country) = lower(figure.country)"
)

ECONOMY_EXCLUSIONS = f"""
WITH sovereign AS ({SOVEREIGN_ECONOMIES})
SELECT country, outcome, count(*) AS row_count
FROM (
    SELECT country, CASE
        WHEN NOT EXISTS ({_COUNTRY_LOOKUP}) THEN 'unknown_country'
        WHEN NOT EXISTS ({_COUNTRY_LOOKUP} AND {IS_SOVEREIGN}) THEN 'not_sovereign'
        WHEN gdp IS NULL THEN 'no_gdp'
        WHEN year IS NULL OR year NOT BETWEEN 2000 AND 2021 THEN 'outside_years'
        WHEN NOT EXISTS ({_COUNTRY_LOOKUP} AND {IS_SOVEREIGN} AND lower(continent) = 'europe')
            THEN 'not_europe'
        WHEN NOT EXISTS (
            SELECT 1 FROM sovereign AS s
            WHERE s.country = figure.country AND s.year + 1 = figure.year
        ) THEN 'no_previous_year'
        ELSE 'in_mart' END AS outcome
    FROM economies AS figure
)
GROUP BY ALL
"""

PANEL_GAPS = f"""
WITH usable AS (
    SELECT 'wage' AS panel, * FROM ({WAGE_SERIES}) WHERE value > 0
    UNION ALL
    SELECT 'price', * FROM ({PRICE_SERIES}) WHERE value > 0
)
SELECT a.panel, a.entity, a.year + 1 AS first_missing_year, b.year - 1 AS last_missing_year,
       a.value::DECIMAL(18, 2) AS value_before, b.value::DECIMAL(18, 2) AS value_after
FROM usable AS a ASOF JOIN usable AS b
    ON a.panel = b.panel AND a.entity = b.entity AND a.year < b.year
WHERE b.year > a.year + 1
"""

PRICE_MEAN_AUDIT = f"""
WITH behind AS (
    SELECT food, year, count(DISTINCT region) AS region_count, count(*) AS row_count,
           count(*) FILTER (is_repeat) AS repeated_rows,
           count(*) FILTER ({_BAD_VALUE}) AS unusable_rows,
           {mean("if(value > 0 AND NOT is_repeat, value, NULL)", 2)} AS pooled_price
    FROM (SELECT *, {_is_duplicate_sql("obs_id")} AS is_repeat FROM ({_NAMED_OBSERVATIONS}))
    WHERE region IS NOT NULL GROUP BY food, year
)
SELECT n.*, behind.* EXCLUDE (food, year), {pct_change("avg_price_year", "pooled_price")} AS bias_pct
FROM ({NATIONAL_PRICES}) AS n
JOIN behind ON food IS NOT DISTINCT FROM foodstuff AND behind.year = n.year
"""

_CORRECTED_OBSERVATIONS = f"""(
    SELECT DISTINCT * FROM price_obs
    UNION ALL BY NAME SELECT * FROM ({LOAD_PRICE_EXPORT}) WHERE status = 'loaded'
)"""

RESTATE_MART = f"""
WITH first_edition AS (
    SELECT *, true AS found FROM ({wage_price_mart_sql("payroll", "price_obs")})
), restated AS (
    SELECT *, true AS found
    FROM ({wage_price_mart_sql(f"({MERGE_PAYROLL_REVISIONS})", _CORRECTED_OBSERVATIONS)})
)
SELECT coalesce(a.branch, b.branch) AS branch,
       coalesce(a.payroll_year, b.payroll_year) AS payroll_year,
       coalesce(a.foodstuff, b.foodstuff) AS foodstuff,
       if(a.found, if(b.found, 'updated', 'deleted'), 'inserted') AS change,
       a.avg_wage_per_branch AS wage_before, b.avg_wage_per_branch AS wage_after,
       a.avg_price_year AS price_before, b.avg_price_year AS price_after
FROM first_edition AS a FULL JOIN restated AS b
    ON a.branch IS NOT DISTINCT FROM b.branch
    AND a.payroll_year IS NOT DISTINCT FROM b.payroll_year
    AND a.foodstuff IS NOT DISTINCT FROM b.foodstuff
WHERE change <> 'updated'
    OR wage_before IS DISTINCT FROM wage_after OR price_before IS DISTINCT FROM price_after
"""

HARMONISE_FOOD_NAMES = """
WITH codes AS (
    SELECT code, name, nfc_normalize(lower(trim(name, ' '))) AS food,
           (SELECT count(DISTINCT obs_id) FROM price_obs WHERE category_code = code) AS observations
    FROM categories
), foods AS (
    SELECT food, first(name ORDER BY total DESC, name) AS harmonised_name, count(*) AS names
    FROM (SELECT food, name, sum(observations) AS total FROM codes GROUP BY ALL) GROUP BY food
)
SELECT code, name, harmonised_name, coalesce(names, 0) AS spellings, observations
FROM codes LEFT JOIN foods USING (food)
"""

EXPORT_PRICE_FILES = r"""
SELECT if(
           category_code NOT BETWEEN 0 AND 999999999999999999
           OR outlet_id NOT BETWEEN 0 AND 999999999999999999
           OR year(date_from) NOT BETWEEN 1 AND 9999
           OR regexp_matches(region_code, '^$|^ | $|[;\r\n]'), 'rejected', 'exported'
       ) AS status,
       if(status = 'exported', concat(
           value, ';', category_code, ';', region_code, ';', date_from, ';', outlet_id
       ), NULL) AS raw_line,
       value, category_code, region_code, date_from, outlet_id
FROM (SELECT DISTINCT * FROM price_obs)
"""

TIDY_PRICE_EXPORT = rf"""
SELECT year(date_from)::INT AS year, count(*) AS lines, sum(value) AS value_total
FROM ({LOAD_PRICE_EXPORT})
WHERE status = 'loaded' AND regexp_matches(region_code, '[\r\n]') IS NOT TRUE GROUP BY ALL
"""

_FINDINGS = f"""
SELECT 'wage_declines' AS analysis, branch, NULL AS foodstuff, cur_year AS year,
       salary_decrease_pct AS measure
FROM ({WAGE_DECLINES})
UNION ALL
SELECT 'lowest_price_growth', NULL, foodstuff, end_year, price_decrease_pct
FROM ({LOWEST_PRICE_GROWTH})
UNION ALL
SELECT 'price_wage_gap', NULL, foodstuff, year, raise_diff FROM ({PRICE_WAGE_GAP})
UNION ALL
SELECT 'industry_price_wage_gap', branch, foodstuff, payroll_year, diff
FROM ({INDUSTRY_PRICE_WAGE_GAP})
"""

CLEAN_AND_RECHECK_FINDINGS = f"""
WITH clean_payroll AS MATERIALIZED (
    SELECT DISTINCT * FROM payroll WHERE value > 0 AND payroll_year IS NOT NULL
), clean_prices AS MATERIALIZED (
    SELECT DISTINCT * FROM price_obs ANTI JOIN ({PRICE_OUTLIERS}) USING (obs_id)
    WHERE value > 0 AND date_from IS NOT NULL
), raw AS (
    SELECT struct_pack(analysis, branch, foodstuff, year) AS finding, measure FROM ({_FINDINGS})
), clean AS (
    WITH payroll AS (FROM clean_payroll), price_obs AS (FROM clean_prices)
    SELECT struct_pack(analysis, branch, foodstuff, year) AS finding, measure FROM ({_FINDINGS})
)
SELECT unnest(finding), raw.measure AS raw_measure, clean.measure AS clean_measure,
       CASE WHEN raw.finding IS NULL THEN 'emerged'
            WHEN clean.finding IS NULL THEN 'vanished' ELSE 'confirmed' END AS verdict
FROM raw FULL JOIN clean USING (finding)
"""
