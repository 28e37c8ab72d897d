"""Tests for the cleaning job: quarantined rows, written output and preservation of the raw mart."""

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    observation,
    report,
    format_rows,
    make_source_df,
    stopping_at,
    write_sources,
)
from wagebasket.marts import quarantine, wage_price
from wagebasket.plans import marts, upkeep

CODE_LISTS = {
    "industries": [("A", "Farming"), ("L", "x" * 71)],
    "categories": [(1, "Milk")],
    "regions": [("N", "North")],
}


def test_every_rejected_row_has_a_reason(spark):
    values = [10, 10, 11, 12, 12, 99, 1, None, 0]
    rows = [*map(observation, range(9), values), observation(9, 10, None)]
    rows += [rows[0], rows[5]] * 2
    classified_df = quarantine.judged_prices(make_source_df(spark, "price_obs", rows))
    rejected = [(0, "repeated", 2), (5, "high_outlier", 3), (6, "low_outlier", 1)]
    rejected += [(7, "no_value", 1), (8, "value_not_positive", 1), (9, "no_period", 1)]
    clean = [(obs_id, None, 1) for obs_id in range(5)]
    assert_same_rows(
        classified_df.select("obs_id", "reason", "copies"), clean + rejected
    )


def test_reconciliation_fails_when_row_is_neither_clean_nor_quarantined(
    spark, tmp_path
):
    payroll = make_source_df(spark, "payroll", [report(1, 100), report(2, None)])
    incomplete_df = quarantine.judged_payroll(payroll).filter("reason IS NULL")
    with pytest.raises(quarantine.ReconciliationError, match="2 rows, but 1"):
        quarantine.write_by_outcome(payroll, incomplete_df, "payroll", str(tmp_path))


def test_cleaning_reports_changed_findings_and_preserves_raw_mart(spark, tmp_path):
    wages = [(2000, 100), (2001, 110), (2001, None), (2002, 99), (2003, 90)]
    payroll = [report(n, value, year=year) for n, (year, value) in enumerate(wages)]
    source = write_sources(tmp_path / "source", payroll=payroll, **CODE_LISTS)
    target = tmp_path / "target"
    marts.wage_price_mart(spark, source, str(target))
    raw_mart_files = list_data_files(target)
    with stopping_at(wage_price, "store_staged"):
        upkeep.clean_and_recheck_findings(spark, source, str(target))
    findings_df = upkeep.clean_and_recheck_findings(spark, source, str(target)).orderBy(
        "year"
    )
    assert format_rows(
        findings_df, "year", "raw_measure", "clean_measure", "verdict"
    ) == [
        "2001 -45.00 None vanished",
        "2002 None -10.00 emerged",
        "2003 -9.09 -9.09 confirmed",
    ]
    assert list_data_files(target / "wage_price") == raw_mart_files
    assert "Farming 2001 110 None None" in format_rows(
        wage_price.read(spark, f"{target}/cleaned")
    )
    quarantined_df = spark.read.parquet(f"{target}/cleaned/payroll/outcome=quarantined")
    assert format_rows(quarantined_df, "source", "payroll_id", "reason") == [
        "payroll 2 no_value"
    ]


def test_cleaning_fails_when_branch_exceeds_max_length(spark, tmp_path):
    source = write_sources(tmp_path, payroll=[report(1, 100, "L")], **CODE_LISTS)
    with pytest.raises(Exception, match="branch is longer than 70 characters"):
        upkeep.clean_and_recheck_findings(spark, source)
