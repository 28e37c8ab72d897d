"""Tests that larger tables increase the task count rather than the rows per task."""

import pytest

from tests.support import (
    assert_same_rows,
    observation,
    report,
    collect_rows,
    settings,
    write_sources,
)
from wagebasket.defaults import HEADCOUNT_TYPE
from wagebasket.operators.skew import MIN_HOT_ROWS_SETTING, ROWS_PER_TASK_SETTING
from wagebasket.plans.catalog import JOBS

ROW_COUNT = 12_000
SMALL_TASKS_CONF = {
    ROWS_PER_TASK_SETTING: 500,
    MIN_HOT_ROWS_SETTING: 1000,
    "spark.sql.shuffle.partitions": 2,
}
SIZED_JOBS = [
    "price_trend_breaks",
    "matched_outlet_price_index",
    "stratified_price_sample",
    "labelled_price_observations",
    "price_outliers",
    "pay_period_prices",
    "price_mean_audit",
    "clean_and_recheck_findings",
    "monthly_price_inflation",
    "price_forecast",
    "price_seasonality",
    "employer_wage_bills",
]


def _source(folder) -> str:
    """Write skewed source data: half the observations share a category, and a few are outliers."""
    prices = [
        observation(
            n,
            10 + n % 7 + 100 * (n % 499 == 0),
            f"2017-{n // 1000 + 1:02}-01",
            category=n % 2 and n % 40,
            outlet=n % 1000,
        )
        for n in range(ROW_COUNT)
    ]
    payroll = [
        report(n, 100 + n % 9, year=2017, quarter=n % 4 + 1, employer=n // 5)
        | ({} if n % 5 else {"value_type_code": HEADCOUNT_TYPE})
        for n in range(ROW_COUNT)
    ]
    return write_sources(
        folder,
        price_obs=prices + prices[::101],
        payroll=payroll + payroll[::101],
        categories=[(code, f"food {code}") for code in range(40)],
        regions=[("N", "North")],
        industries=[("A", "Farming")],
    )


def _get_max_task_shuffle_rows(spark, job_group: str) -> int:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        context.statusStore().taskList(n, 0, 1000) for job in jobs for n in job.stageIds
    )
    metrics = (
        tasks.apply(n).taskMetrics() for tasks in stages for n in range(tasks.size())
    )
    return max(
        m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
    )


@pytest.mark.parametrize("name", SIZED_JOBS)
def test_task_sizing_bounds_shuffle_rows_without_changing_results(
    spark, tmp_path, name
):
    source = _source(tmp_path)
    context = spark.sparkContext
    expected = collect_rows(JOBS[name](spark, source))
    context.setLocalProperty("spark.jobGroup.id", source)
    try:
        with settings(spark, SMALL_TASKS_CONF):
            assert_same_rows(JOBS[name](spark, source), expected)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert _get_max_task_shuffle_rows(spark, source) < ROW_COUNT / 4
