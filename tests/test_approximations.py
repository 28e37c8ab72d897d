"""Check that sketches and samples stay within their stated error bounds."""

import pytest

from tests.support import (
    ALL_KEYS_HOT_CONF,
    assert_same_rows,
    observation,
    collect_rows,
    run_sql,
    settings,
    make_source_df,
)
from wagebasket.analysis import shelf_prices, sketches
from wagebasket.functions.decimals_sql import safe_divide
from wagebasket.plans import details
from wagebasket.plans.details_sql import BRANCH_REPORTS, CLEAN_PRICES, CLEAN_WAGES
from wagebasket.plans.study import Study


@pytest.fixture(params=["awkward", "large"])
def source(request):
    return request.getfixturevalue(request.param)


def _get_sorted_values(source: str, group_keys: str, table: str) -> dict[tuple, list]:
    groups = run_sql(
        f"SELECT {group_keys}, list_sort(list(value)) FROM {table} GROUP BY ALL", source
    )
    return {tuple(key): values for *key, values in collect_rows(groups)}


def _is_within_rank_tolerance(estimate, values: list, percentile: int) -> bool:
    """Return whether the estimate's rank error is within 1% of the group size."""
    min_rank = max(1, (percentile - 1) * len(values) // 100)
    max_rank = min(len(values), -(-(percentile + 1) * len(values) // 100))
    return values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_wage_quantiles(spark, source):
    groups = _get_sorted_values(source, "branch, payroll_year", BRANCH_REPORTS)
    for branch, year, report_count, *estimates in collect_rows(
        details.approx_wage_quantiles(spark, source)
    ):
        values = groups.pop((branch, year))
        assert report_count == len(values) and estimates == sorted(estimates)
        assert all(
            _is_within_rank_tolerance(e, values, percentile)
            for e, percentile in zip(estimates, (10, 50, 90))
        )
    assert not groups


def test_median_purchasing_power(spark, source):
    prices = _get_sorted_values(source, "category_code, year", CLEAN_PRICES)
    wages = _get_sorted_values(source, "payroll_year", CLEAN_WAGES)
    result = details.approx_median_purchasing_power(spark, source)
    sql = f"SELECT *, {safe_divide('median_wage', 'median_price', 0)} FROM result"
    rows = collect_rows(run_sql(sql, source, result=result))
    for category, year, size, price, wage, quantity, expected_quantity in rows:
        values = prices.pop((category, year))
        assert (size, quantity) == (len(values), expected_quantity)
        assert _is_within_rank_tolerance(
            price, values, 50
        ) and _is_within_rank_tolerance(wage, wages[(year,)], 50)
    assert not [year for _, year in prices if (year,) in wages]


def test_outlet_coverage(spark, source):
    exact_sql = """
    SELECT name, year(date_from), count(*), count(DISTINCT outlet_id), count(DISTINCT category_code)
    FROM price_obs JOIN regions ON code = region_code
    WHERE name IS NOT NULL AND date_from IS NOT NULL GROUP BY CUBE (name, year(date_from))
    """
    exact_counts = {
        (region, year): counts
        for region, year, *counts in collect_rows(run_sql(exact_sql, source))
    }
    price_obs, regions = Study(spark, source).tables("price_obs", "regions")
    coverage = collect_rows(sketches.approx_outlet_coverage(price_obs, regions))
    for level, region, year, row_count, *estimates in coverage:
        exact_row_count, *distinct_counts = exact_counts.pop((region, year))
        group_keys = [
            name
            for name, key in [("region", region), ("year", year)]
            if key is not None
        ]
        assert (level, row_count) == ("_".join(group_keys) or "all", exact_row_count)
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(estimates, distinct_counts)
        )
    assert not exact_counts

    doubled_df = sketches.approx_outlet_coverage(
        price_obs.union(price_obs).repartition(5), regions
    )
    assert_same_rows(
        doubled_df.drop("row_count"), [row[:3] + row[4:] for row in coverage]
    )


def test_sample_covers_every_stratum_and_is_unchanged_by_skew_handling(spark, awkward):
    sample = details.stratified_price_sample(spark, awkward)
    actual_sql = """
    SELECT category_code, year, count(DISTINCT obs_id), count(*), max(stratum_size), sum(weight)
    FROM drawn NATURAL JOIN {} GROUP BY ALL
    """
    expected_sql = """
    SELECT category_code, year, least(count(*), 20), least(count(*), 20), count(*), count(*)::DOUBLE
    FROM {} GROUP BY ALL
    """
    assert_same_rows(
        run_sql(actual_sql.format(CLEAN_PRICES), awkward, drawn=sample),
        collect_rows(run_sql(expected_sql.format(CLEAN_PRICES), awkward)),
    )
    sample_rows = collect_rows(sample)
    with settings(spark, ALL_KEYS_HOT_CONF):
        assert_same_rows(details.stratified_price_sample(spark, awkward), sample_rows)


def test_sample_estimates_the_yearly_mean_price(spark, large):
    error_sql = f"""
    SELECT estimate / truth - 1
    FROM (SELECT year, sum(value * weight) / sum(weight) AS estimate FROM drawn GROUP BY year)
    JOIN (SELECT year, avg(value) AS truth FROM {CLEAN_PRICES} GROUP BY year HAVING count(*) > 9999)
    USING (year)
    """
    yearly_errors = collect_rows(
        run_sql(error_sql, large, drawn=details.stratified_price_sample(spark, large))
    )
    assert yearly_errors and all(abs(error) < 0.05 for (error,) in yearly_errors)


def test_sampling_is_uniform_within_strata(spark):
    rows = [observation(n, 1 + n % 10, category=n // 10) for n in range(20_000)]
    sample = shelf_prices.stratified_price_sample(
        make_source_df(spark, "price_obs", rows), 3
    )
    sample_counts = [
        count for _, count in collect_rows(sample.groupBy("value").count())
    ]
    assert sample_counts == pytest.approx([600] * 10, rel=0.12)
