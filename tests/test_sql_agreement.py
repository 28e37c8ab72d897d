"""Test that every job with an exact result matches its DuckDB reference query."""

from importlib import import_module

import pytest

from tests.support import ALL_KEYS_HOT_CONF, assert_matches_sql, settings
from wagebasket.operators import broadcasts
from wagebasket.plans.catalog import JOBS

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

DATASETS = ["small", "awkward", "empty"]

SKEW_AWARE_JOBS = [
    "employer_pay_overtakes",
    "employer_wage_bills",
    "employer_wage_cuts",
    "labelled_price_observations",
    "matched_outlet_price_index",
    "monthly_price_inflation",
    "outlet_price_premiums",
    "pay_period_prices",
    "price_mean_audit",
    "price_outliers",
    "price_seasonality",
    "price_spells",
    "prices_known_at_report",
    "regional_price_gaps",
    "slowest_rising_foods",
    "staff_weighted_wages",
    "wage_growth_decomposition",
]


@pytest.fixture(scope="module")
def results(spark, request, run_ahead):
    sources = {tables: request.getfixturevalue(tables) for tables in DATASETS}

    def run_with_isolated_temp_views(name, tables):
        return JOBS[name](spark.newSession(), sources[tables]).toArrow()

    return run_ahead(test_job_agrees_with_sql, run_with_isolated_temp_views)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("tables", DATASETS)
def test_job_agrees_with_sql(request, results, name, tables):
    assert_matches_sql(
        results[request.node].result(),
        SQL_BY_JOB[name],
        request.getfixturevalue(tables),
    )


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_job_agrees_with_sql_when_all_keys_are_hot(spark, awkward, name):
    with settings(
        spark, ALL_KEYS_HOT_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_matches_sql(JOBS[name](spark, awkward), SQL_BY_JOB[name], awkward)


@pytest.mark.parametrize(
    "name", ["wage_price_mart", "industry_price_wage_gap", "outlet_basket_prices"]
)
def test_job_agrees_with_sql_when_tables_exceed_broadcast_limit(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(JOBS[name](spark, awkward), SQL_BY_JOB[name], awkward)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
def test_job_without_reference_sql_returns_no_rows_for_empty_sources(
    spark, empty, name
):
    assert JOBS[name](spark, empty).collect() == []
