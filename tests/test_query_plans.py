"""Test properties of executed query plans that affect job scalability."""

import re
from collections import Counter
from unittest.mock import patch

import pytest

from tests.support import (
    ALL_KEYS_HOT_CONF,
    get_executed_operators,
    get_file_scans,
    settings,
)
from wagebasket.operators.skew import KeySplit
from wagebasket.plans.catalog import JOBS, writes_tables
from wagebasket.storage import scratch

LARGE_TABLES = ("payroll.parquet", "price_obs.parquet")
FORBIDDEN_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
MART_READER_JOBS = (
    "industry_price_wage_gap",
    "industry_purchasing_power",
    "gdp_price_same_year",
    "gdp_price_next_year",
)


def _get_scanned_table(scan) -> str:
    return scan.relation().location().rootPaths().head().getName()


def _count_max_large_column_scans(operators: list) -> int:
    scan_counts = Counter(
        (_get_scanned_table(node), column)
        for node in operators
        if "Scan parquet" in node.nodeName()
        and _get_scanned_table(node) in LARGE_TABLES
        for column in node.requiredSchema().fieldNames()
    )
    return max(scan_counts.values(), default=0)


@pytest.fixture(scope="module")
def plans(spark, small, run_ahead):
    return run_ahead(
        test_final_plan_reads_no_large_column_twice_and_has_no_slow_operator,
        lambda name: get_executed_operators(JOBS[name](spark, small)),
    )


@pytest.mark.parametrize("name", [name for name in JOBS if not writes_tables(name)])
def test_final_plan_reads_no_large_column_twice_and_has_no_slow_operator(
    request, plans, name
):
    operators = plans[request.node].result()
    assert not FORBIDDEN_OPERATORS & {node.nodeName() for node in operators}
    assert _count_max_large_column_scans(operators) <= 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    scans = get_file_scans(JOBS["industry_wages"](spark, small))
    [payroll_metadata] = [
        scan.metadata()
        for scan in scans
        if _get_scanned_table(scan) == "payroll.parquet"
    ]
    assert "EqualTo(value_type_code,5958)" in payroll_metadata.apply("PushedFilters")
    columns = re.findall(r"(\w+):", payroll_metadata.apply("ReadSchema"))
    assert columns == [
        "value",
        "value_type_code",
        "industry_branch_code",
        "payroll_year",
    ]


@pytest.mark.parametrize(
    "name", ["price_outliers", "stratified_price_sample", "employer_wage_cuts"]
)
def test_hot_keys_add_at_most_one_scan(spark, awkward, name):
    with settings(spark, ALL_KEYS_HOT_CONF):
        assert (
            _count_max_large_column_scans(
                get_executed_operators(JOBS[name](spark, awkward))
            )
            <= 2
        )


@pytest.mark.parametrize("name", ["price_spells", "price_trend_breaks"])
def test_non_skewed_keys_are_shuffled_once(spark, awkward, name):
    operators = get_executed_operators(JOBS[name](spark, awkward))
    assert [node.nodeName() for node in operators].count("Exchange") == 1


def test_monthly_price_inflation_scans_once_when_all_keys_are_hot(spark, awkward):
    with settings(spark, ALL_KEYS_HOT_CONF), patch.object(
        KeySplit, "__init__"
    ) as mock_init:
        assert len(get_file_scans(JOBS["monthly_price_inflation"](spark, awkward))) == 1
    mock_init.assert_not_called()


def test_purchasing_power_pushes_down_date_filters_for_both_years(spark, small):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        scans = get_file_scans(JOBS["purchasing_power"](spark, small))
    [price_metadata] = [
        scan.metadata()
        for scan in scans
        if _get_scanned_table(scan) == "price_obs.parquet"
    ]
    date_bounds = re.findall(
        r"date_from,([\d-]+)", price_metadata.apply("PushedFilters")
    )
    assert date_bounds == ["2006-01-01", "2006-12-31", "2018-01-01", "2018-12-31"]


def test_outlet_coverage_aggregates_sketches_before_rollup(spark, small):
    operators = get_executed_operators(JOBS["approx_outlet_coverage"](spark, small))
    operator_names = [node.nodeName() for node in operators]
    assert "ObjectHashAggregate" in operator_names[operator_names.index("Expand") :]


@pytest.mark.parametrize("name", MART_READER_JOBS)
def test_read_only_job_does_not_require_shared_scratch_dir(spark, awkward, name):
    with patch.object(scratch, "shared_folder", side_effect=AssertionError):
        JOBS[name](spark, awkward)


def test_hot_stratum_is_limited_before_shuffle(spark, awkward):
    with settings(spark, ALL_KEYS_HOT_CONF):
        operators = get_executed_operators(
            JOBS["stratified_price_sample"](spark, awkward)
        )
    limit_modes = [
        node.mode().toString()
        for node in operators
        if node.nodeName() == "WindowGroupLimit"
    ]
    assert "Partial" in limit_modes
