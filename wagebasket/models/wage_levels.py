"""Industry wage estimates with outlier removal, seasonal adjustment and bootstrap intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.employers import (
    INDUSTRY_YEAR_KEYS,
    compute_employer_wage_growth,
)
from wagebasket.analysis.sketches import get_branch_reports
from wagebasket.functions.dates import quarter_number
from wagebasket.functions.decimals import safe_divide
from wagebasket.marts import panels
from wagebasket.operators.bootstrap import ratio_intervals
from wagebasket.operators.clipping import sigma_clip
from wagebasket.operators.lookups import sum_by_key
from wagebasket.sources.cleaning import filter_valid_wages

QUARTERS = (1, 2, 3, 4)


def trimmed_industry_wages(
    payroll: DataFrame, industries: DataFrame, sigmas: int = 3
) -> DataFrame:
    """Compute mean wages per industry and year, sigma-clipped at ``sigmas`` standard deviations."""
    keys = ["branch", "payroll_year"]
    return sigma_clip(
        get_branch_reports(payroll, industries), keys, "value", sigmas
    ).select(
        *keys,
        F.col("size").alias("reports"),
        "kept",
        F.col("iterations").alias("rounds"),
        safe_divide("kept_total", "kept", 0).alias("trimmed_wage"),
    )


def seasonally_adjusted_wages(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Seasonally adjust quarterly industry wages by their ratio to a centred annual moving average."""
    keys = ["branch", "payroll_year", "payroll_quarter"]
    quarter = F.col("payroll_quarter")
    reports = filter_valid_wages(payroll, "industry_branch_code").filter(
        quarter.isin(*QUARTERS)
    )
    deduplicated = reports.drop("employer_id", "loaded_at").distinct()
    totals = panels.with_branch(
        panels.wage_totals(deduplicated, "payroll_quarter"), industries
    )
    wages = sum_by_key(totals, keys, panels.MEASURES).select(
        *keys, (F.col("total").cast("double") / F.col("row_count")).alias("wage")
    )

    branch_window = Window.partitionBy("branch")
    quarter_window = branch_window.orderBy(
        quarter_number("payroll_year", "payroll_quarter")
    )
    outer_window = quarter_window.rangeBetween(-2, 2)
    inner_window = quarter_window.rangeBetween(-1, 1)
    weighted_sum = F.sum("wage").over(outer_window) + F.sum("wage").over(inner_window)
    trend = F.when(F.count("*").over(outer_window) == 5, weighted_sum / 8)

    ratio = F.col("wage") / F.col("trend")
    raw_factors = [
        F.avg(F.when(quarter == q, ratio)).over(branch_window) for q in QUARTERS
    ]
    factor = F.element_at(F.array(*raw_factors), quarter) / (
        sum(raw_factors) / len(raw_factors)
    )
    return (
        wages.withColumn("trend", trend)
        .withColumn("seasonal_factor", F.coalesce(factor, F.lit(1.0)))
        .withColumn("adjusted_wage", F.col("wage") / F.col("seasonal_factor"))
    )


def wage_growth_intervals(payroll: DataFrame, min_employers: int = 3) -> DataFrame:
    """Compute continuing employers' wage growth per industry and year, with a 95% bootstrap CI."""
    wage_pairs = compute_employer_wage_growth(payroll)
    intervals = ratio_intervals(
        wage_pairs, INDUSTRY_YEAR_KEYS, "employer_id", "wage", "prev_wage"
    )
    renamed = intervals.withColumnsRenamed(
        {"size": "employers", "ratio": "growth_ratio"}
    )
    return renamed.filter(F.col("employers") >= min_employers)
