"""Question 1: do wages rise in every industry, or do they fall in some?

``wages`` is the panel returned by :func:`wagebasket.marts.panels.industry_wages`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.defaults import WAGE_SPAN
from wagebasket.functions.decimals import (
    mean,
    pct_change,
    pct_change_of_ratios,
    trend_label,
)
from wagebasket.marts.panels import yearly_wages
from wagebasket.operators.periods import align_periods, with_lag


def _to_wage_series(wages: DataFrame) -> DataFrame:
    return wages.withColumnsRenamed(
        {"payroll_year": "year", "avg_wage_per_branch": "wage"}
    )


def build_wage_pairs(wages: DataFrame, span: int = 1) -> DataFrame:
    """Pair each non-null branch's ``wage`` with its ``prev_wage`` from ``span`` years earlier."""
    pairs = align_periods(_to_wage_series(wages), ["branch"], "year", ["wage"], span)
    return pairs.withColumn("wage_pct", pct_change("wage", "prev_wage"))


def overall_wage_growth(wages: DataFrame, years: int = WAGE_SPAN) -> DataFrame:
    """Compute rounded mean wage growth from each of the first ``years`` to the next available."""
    earliest_years = yearly_wages(wages).orderBy("year").limit(years + 1)
    next_wage = F.lead("mean_wage").over(Window.orderBy("year"))
    growth = earliest_years.select(
        F.col("year").alias("prev_year"),
        F.col("mean_wage").alias("avg_salary_prev_year"),
        (F.col("year") + 1).alias("current_year"),
        next_wage.alias("avg_salary_current_year"),
        pct_change(next_wage, "mean_wage").alias("salary_raise_pct"),
    )
    return growth.orderBy("prev_year").limit(years)


def matched_wage_growth(wages: DataFrame) -> DataFrame:
    """Compute yearly growth of the unrounded mean wage across industries present in both years."""
    growth = pct_change_of_ratios(
        new=(F.sum("wage"), F.count("wage")),
        old=(F.sum("prev_wage"), F.count("prev_wage")),
    )
    return (
        build_wage_pairs(wages)
        .groupBy("prev_year")
        .agg(
            mean("prev_wage", 0).alias("avg_salary_prev_year"),
            F.max("year").alias("current_year"),
            mean("wage", 0).alias("avg_salary_current_year"),
            growth.alias("salary_raise_pct"),
        )
    )


def total_wage_growth(wages: DataFrame, span: int = WAGE_SPAN) -> DataFrame:
    """Compute each industry's wage growth over every ``span``-year interval, highest first."""
    return (
        build_wage_pairs(wages, span)
        .orderBy(F.desc("wage_pct"), "branch", "year")
        .select(
            "branch",
            F.col("prev_wage").alias("salary_start"),
            F.col("wage").alias("salary_end"),
            F.col("wage_pct").alias("total_salary_increase_pct"),
        )
    )


def industry_wage_trend(wages: DataFrame) -> DataFrame:
    """Compute year-over-year growth per industry, labelled by the sign of the rounded rate."""
    trend = build_wage_pairs(wages).select(
        "branch",
        "prev_year",
        F.col("prev_wage").alias("salary_prev_year"),
        F.col("year").alias("cur_year"),
        F.col("wage").alias("salary_cur_year"),
        F.col("wage_pct").alias("salary_increase_pct"),
        trend_label("wage_pct").alias("increase_decrease_of_salary"),
    )
    return trend.orderBy("branch", "cur_year")


def wage_declines(wages: DataFrame) -> DataFrame:
    """Return industry-years with negative rounded growth, sorted by year, then largest decline."""
    declines = build_wage_pairs(wages).filter(F.col("wage_pct") < 0)
    return declines.select(
        "branch",
        F.col("year").alias("cur_year"),
        F.col("wage").alias("salary_cur_year"),
        "prev_year",
        F.col("prev_wage").alias("salary_prev_year"),
        F.col("wage_pct").alias("salary_decrease_pct"),
        trend_label("wage_pct").alias("salary_decrease"),
    ).orderBy("cur_year", "salary_decrease_pct", "branch")


def ranked_wage_declines(declines: DataFrame) -> DataFrame:
    """Sort the :func:`wage_declines` output with the largest percentage decline first."""
    projected = declines.select(
        "branch", F.col("cur_year").alias("year"), "salary_decrease_pct"
    )
    return projected.orderBy("salary_decrease_pct", "branch", "year")


def declines_per_year(declines: DataFrame) -> DataFrame:
    """Count :func:`wage_declines` per year, omitting years with none."""
    return declines.groupBy(F.col("cur_year").alias("year")).agg(
        F.count("*").alias("count_of_branches_with_salary_decrease")
    )


def declines_per_industry(declines: DataFrame) -> DataFrame:
    """Count :func:`wage_declines` per industry, highest first, omitting industries with none."""
    count_col = "frequency_of_salary_decrease_in_branch"
    counts = declines.groupBy("branch").agg(F.count("*").alias(count_col))
    return counts.orderBy(F.desc(count_col), "branch")


def compute_wage_recovery(wages: DataFrame) -> DataFrame:
    """Find each decline's lowest wage and the year the wage recovered to its pre-decline level.

    For each decline, this scans an array of the branch's subsequent wages, with one entry per year.
    """
    valid_wages = _to_wage_series(wages).dropna(subset=["branch", "year", "wage"])
    forward_window = (
        Window.partitionBy("branch")
        .orderBy("year")
        .rowsBetween(0, Window.unboundedFollowing)
    )
    declines = (
        with_lag(valid_wages, ["branch"], "year", ["wage"])
        .withColumn(
            "onward", F.collect_list(F.struct("wage", "year")).over(forward_window)
        )
        .filter(pct_change("wage", "prev_wage") < 0)
    )
    recovery_candidates = F.filter(
        "onward",
        lambda entry: (entry.year > F.col("year")) & (entry.wage >= F.col("prev_wage")),
    )
    recovery_year = F.col("recovery_year")
    trough = F.array_min(
        F.filter(
            "onward",
            lambda entry: recovery_year.isNull() | (entry.year < recovery_year),
        )
    )
    return declines.withColumn(
        "recovery_year", F.array_min(recovery_candidates.year)
    ).select(
        "branch",
        F.col("year").alias("decline_year"),
        F.col("prev_wage").alias("wage_before"),
        trough.wage.alias("lowest_wage"),
        trough.year.alias("lowest_year"),
        recovery_year,
        (recovery_year - F.col("year")).alias("years_to_recover"),
    )
