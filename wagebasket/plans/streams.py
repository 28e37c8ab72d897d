"""Jobs that replay full source tables through the streaming jobs and return the stored result.

Each job needs its own ``target``. Rerunning with the same target resumes from the checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagebasket.concurrency import run_concurrently
from wagebasket.plans.study import Study, resolve_target_folder
from wagebasket.streaming.feeds import replay
from wagebasket.streaming.load_volumes import LoadVolumes
from wagebasket.streaming.prices import LatestPrices, PriceWageAlerts, QuarterlyPrices
from wagebasket.streaming.report_revisions import (
    ReportRevisions,
    find_skewed_report_ids,
)
from wagebasket.streaming.silent_outlets import SilentOutlets
from wagebasket.streaming.survey_rounds import SurveyRounds
from wagebasket.streaming.wages import IndustryWages, RevisedWages, WagePriceMart


def stream_industry_wages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update industry wages incrementally as payroll reports arrive."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    job = IndustryWages(spark, target, study["industries"])
    return job.catch_up(replay(spark, source, "payroll", target))


def stream_wage_price_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the wage and price mart incrementally as reports and observations arrive."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    streams = _replay_sources(spark, source, target, "payroll", "price_obs")
    return WagePriceMart(spark, target, *study.code_lists).catch_up(*streams)


def stream_revised_wages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update industry wages from payroll revisions, which may arrive out of order."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    job = RevisedWages(spark, target, study["industries"], study["payroll"])
    return job.catch_up(replay(spark, source, "payroll_revisions", target))


def stream_quarterly_prices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain deduplicated quarterly price aggregates, counting late rows separately."""
    target = resolve_target_folder(spark, target)
    return QuarterlyPrices(spark, target).catch_up(
        replay(spark, source, "price_obs", target)
    )


def stream_latest_prices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track the latest price and price change for each outlet and category."""
    target = resolve_target_folder(spark, target)
    return LatestPrices(spark, target).catch_up(
        replay(spark, source, "price_obs", target)
    )


def stream_price_wage_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain alerts for months in which a category's price growth far exceeds wage growth."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    job = PriceWageAlerts(spark, target, study.wages)
    return job.catch_up(replay(spark, source, "price_obs", target))


def stream_load_volumes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count total, duplicate and late rows for both feeds in four-week sliding windows."""
    target = resolve_target_folder(spark, target)
    streams = _replay_sources(spark, source, target, "payroll", "price_obs")
    return LoadVolumes(spark, target).catch_up(*streams)


def stream_silent_outlets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Raise an alert when an outlet is inactive for over 60 days; resolve it when data resumes."""
    target = resolve_target_folder(spark, target)
    return SilentOutlets(spark, target).catch_up(
        replay(spark, source, "price_obs", target)
    )


def stream_report_revisions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join reports to revisions made within a year, keeping unmatched rows from both sides."""
    target = resolve_target_folder(spark, target)
    streams = _replay_sources(spark, source, target, "payroll", "payroll_revisions")
    skewed_report_ids = find_skewed_report_ids(
        Study(spark, source)["payroll_revisions"]
    )
    return ReportRevisions(spark, target, hot_reports=skewed_report_ids).catch_up(
        *streams
    )


def stream_survey_rounds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sessionize each outlet's visits, extending or merging sessions as late rows arrive."""
    target = resolve_target_folder(spark, target)
    return SurveyRounds(spark, target).catch_up(
        replay(spark, source, "price_obs", target)
    )


def _replay_sources(
    spark: SparkSession, source: str, target: str, *names: str
) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(replay, spark, source, name, target) for name in names)
    )
