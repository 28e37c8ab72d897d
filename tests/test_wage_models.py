"""Tests for wage models against brute-force references or held-out values."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    ALL_KEYS_HOT_CONF,
    assert_same_rows,
    reference_sigma_clip,
    report,
    round_half_up,
    collect_rows,
    run_sql,
    settings,
    make_source_df,
)
from wagebasket.models.cut_risk import wage_cut_risk
from wagebasket.models.imputation import impute_missing_wages
from wagebasket.plans import estimates
from wagebasket.plans.details_sql import (
    BRANCH_REPORTS,
    CLEAN_WAGES,
    EMPLOYER_PAIRS,
    EMPLOYER_WAGES,
)
from wagebasket.plans.study import Study
from wagebasket.sources.cleaning import filter_valid_wages


def _scale_values(df, condition: str):
    scaled = F.when(F.expr(condition), F.col("value") * 3).otherwise(F.col("value"))
    return df.withColumn("value", scaled.cast("decimal(18,2)"))


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_trimmed_wages_match_reference_sigma_clip(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected = []
    groups_sql = (
        f"SELECT branch, payroll_year, list(value) FROM {BRANCH_REPORTS} GROUP BY ALL"
    )
    for branch, year, values in collect_rows(run_sql(groups_sql, source)):
        inliers, iterations = reference_sigma_clip(values, sigmas=3)
        wage = round_half_up(Fraction(sum(inliers)) / len(inliers), 0)
        expected.append((branch, year, len(values), len(inliers), iterations, wage))
    assert_same_rows(estimates.trimmed_industry_wages(spark, source), expected)


def test_growth_intervals_include_groups_with_at_least_three_pairs(spark, awkward):
    expected_sql = f"""
    SELECT industry_branch_code, payroll_year, count(*), sum(wage) / sum(old_wage), true
    FROM ({EMPLOYER_PAIRS}) GROUP BY 1, 2 HAVING count(*) >= 3
    """
    intervals = estimates.wage_growth_intervals(spark, awkward)
    actual_df = intervals.select(
        *intervals.columns[:4], F.col("ratio_low") <= F.col("ratio_high")
    )
    assert_same_rows(actual_df, collect_rows(run_sql(expected_sql, awkward)))


def test_imputation_halves_error_of_industry_mean_baseline(spark, medium):
    errors_sql = f"""
    SELECT avg(abs(ln(predicted_wage / value))), avg(abs(ln(industry_mean / value)))
    FROM imputed JOIN (
        SELECT payroll_id,
               avg(value) OVER (PARTITION BY industry_branch_code, payroll_year) AS industry_mean
        FROM {CLEAN_WAGES}
    ) USING (payroll_id)
    """
    imputed = estimates.impute_missing_wages(spark, medium)
    [(model_error, baseline_error)] = collect_rows(
        run_sql(errors_sql, medium, imputed=imputed)
    )
    assert model_error <= 0.5 * baseline_error


def test_imputation_fills_only_null_and_non_positive_values(spark, awkward):
    expected_sql = """
    SELECT DISTINCT payroll_id, value, coalesce(value <= 0, true) FROM payroll
    WHERE value_type_code = 5958 AND industry_branch_code IS NOT NULL AND payroll_year IS NOT NULL
    """
    result = estimates.impute_missing_wages(spark, awkward).toArrow()
    assert_same_rows(
        result.select(range(3)), collect_rows(run_sql(expected_sql, awkward))
    )
    for _, value, is_imputed, predicted, filled in collect_rows(result):
        assert 0 < predicted < math.inf and filled == (
            predicted if is_imputed else float(value)
        )
    with settings(spark, ALL_KEYS_HOT_CONF | {"spark.sql.shuffle.partitions": 100}):
        assert_same_rows(
            estimates.impute_missing_wages(spark, awkward), collect_rows(result)
        )


@pytest.mark.parametrize("employer", ["IS NULL", "IS NOT NULL"])
def test_imputation_has_no_target_leakage(spark, awkward, employer):
    payroll = Study(spark, awkward)["payroll"]
    valid_df = filter_valid_wages(payroll, "industry_branch_code").where(
        f"employer_id {employer}"
    )
    target_id = valid_df.agg(F.min("payroll_id")).first()[0]
    before, after = (
        dict(
            collect_rows(
                impute_missing_wages(df).select("payroll_id", "predicted_wage")
            )
        )
        for df in (payroll, _scale_values(payroll, f"payroll_id = {target_id}"))
    )
    assert before[target_id] == after[target_id] and before != after


def test_prediction_is_null_only_when_no_other_valid_wage_exists(spark):
    rows = [report(1, 500), report(1, 500), report(2, -1, "Z", 1990, None, None)]
    result = impute_missing_wages(make_source_df(spark, "payroll", rows))
    predicted = dict(collect_rows(result.select("payroll_id", "predicted_wage")))
    assert predicted == {1: None, 2: pytest.approx(500, rel=1e-3)}


def test_cut_risk_auc_is_better_than_chance(spark, large):
    labelled_pdf = estimates.wage_cut_risk(spark, large).dropna().toPandas()
    was_cut = labelled_pdf.was_cut.to_numpy(dtype=bool)
    ranks = labelled_pdf.cut_probability.rank().to_numpy()
    roc_auc = (ranks[was_cut].mean() - (was_cut.sum() + 1) / 2) / np.sum(~was_cut)
    assert roc_auc >= 0.65


def test_cut_risk_scores_every_employer_from_previous_year(spark, awkward):
    expected_sql = f"""
    SELECT w.employer_id, w.industry_branch_code, w.payroll_year + 1, growth < 0, true
    FROM ({EMPLOYER_WAGES}) AS w LEFT JOIN ({EMPLOYER_PAIRS}) AS p
        ON (p.employer_id, p.industry_branch_code, p.payroll_year)
            = (w.employer_id, w.industry_branch_code, w.payroll_year + 1)
    WHERE w.payroll_year BETWEEN 2018 AND 2020
    """
    risk = estimates.wage_cut_risk(spark, awkward)
    actual_df = risk.withColumn(
        "cut_probability", F.col("cut_probability").between(0, 1)
    )
    assert_same_rows(actual_df, collect_rows(run_sql(expected_sql, awkward)))


@pytest.mark.parametrize("year", [2019, 2020])
def test_cut_risk_has_no_leakage_from_target_year_or_later(spark, awkward, year):
    payroll = Study(spark, awkward)["payroll"]
    perturbed_df = _scale_values(
        payroll, f"payroll_year >= {year} AND payroll_id % 2 = 0"
    )
    before, after = (
        wage_cut_risk(df).where(f"target_year <= {year}").drop("was_cut")
        for df in (payroll, perturbed_df.repartition(3))
    )
    assert_same_rows(after, collect_rows(before))


def test_cut_risk_defaults_to_fifty_percent_without_history(spark):
    payroll = make_source_df(spark, "payroll", [report(1, 100, year=2019)])
    assert collect_rows(wage_cut_risk(payroll)) == [(1, "A", 2020, None, 0.5)]
