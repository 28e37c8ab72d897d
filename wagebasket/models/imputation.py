"""Imputation for wage reports with missing or invalid values.

A log wage is predicted as the baseline rate for its industry, year and quarter, plus the employer's
premium estimated from its other reports. No prediction depends on the report's own value, so the
error on known values is an out-of-sample estimate of the error on missing ones:

* Employers are hashed into folds, and baseline rates are computed out of fold.
* The employer premium is a leave-one-out mean. Log wages are stored as scaled integers, so
  subtracting a report from a sum is exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.employers import EMPLOYER_KEYS
from wagebasket.marts.panels import industry_reports
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.skew import skewed_lookup
from wagebasket.storage.scratch import stage

LOG_UNITS = 10_000
FOLDS = 8
RATE_KEYS = ("industry_branch_code", "payroll_year", "quarter", "fold")
EMPLOYER_YEAR = (*EMPLOYER_KEYS, "payroll_year")

# Values this far from the baseline rate are data entry errors, excluded from the employer premium.
OUTLIER_LOG_THRESHOLD = round(math.log(5) * LOG_UNITS)

# Shrinkage prior: pseudo-observations at the yearly mean added to each industry and quarter.
RATE_PRIOR_REPORTS = 5

# Additive weights for an employer's reports from the same year, within one year, and from any year.
SAME_YEAR_WEIGHT = 100
NEAR_YEAR_WEIGHT = 10
ANY_YEAR_WEIGHT = 1


def impute_missing_wages(payroll: DataFrame) -> DataFrame:
    """Deduplicate wage reports and impute null or non-positive values with ``predicted_wage``."""
    is_valid = F.coalesce(F.col("value") > 0, F.lit(False))
    quarter = F.col("payroll_quarter")
    reports = stage(
        industry_reports(payroll)
        .filter(F.col("payroll_year").isNotNull())
        .select("payroll_id", *EMPLOYER_YEAR, "payroll_quarter", "value")
        .distinct()
    ).withColumns(
        {
            "quarter": F.when(quarter.between(1, 4), quarter).otherwise(0),
            "fold": F.pmod(
                F.hash(F.coalesce("employer_id", "payroll_id")), F.lit(FOLDS)
            ),
            "log": F.rint(F.log("value") * LOG_UNITS).cast("long"),
        }
    )
    rates = stage(_out_of_fold_rates(reports))
    premium = F.col("log") - F.col("rate")
    with_rates = reports.join(broadcast_if_small(rates), list(RATE_KEYS)).withColumn(
        "premium", F.when(F.abs(premium) < OUTLIER_LOG_THRESHOLD, premium)
    )
    with_premiums = skewed_lookup(
        with_rates, _employer_premiums(with_rates), EMPLOYER_YEAR
    )

    row_weight = SAME_YEAR_WEIGHT + NEAR_YEAR_WEIGHT + ANY_YEAR_WEIGHT
    employer_premium = _leave_one_out_mean(
        "premium", F.col("premiums"), F.col("weights"), row_weight
    )
    log_sum, valid_count = rates.agg(F.sum("logs"), F.sum("known")).first()
    global_mean = _leave_one_out_mean(
        "log", F.lit(log_sum or 0), F.lit(valid_count or 0)
    )
    predicted_log = F.coalesce(F.col("rate") + employer_premium, "rate", global_mean)
    predicted_wage = F.exp(predicted_log / LOG_UNITS)
    return with_premiums.select(
        "payroll_id",
        "value",
        (~is_valid).alias("imputed"),
        predicted_wage.alias("predicted_wage"),
        F.when(is_valid, F.col("value").cast("double"))
        .otherwise(predicted_wage)
        .alias("filled_wage"),
    )


def _leave_one_out_mean(
    column: str, weighted_sum: Column, total_weight: Column, row_weight: int = 1
) -> Column:
    """Return the weighted mean of ``column`` excluding this row, or null if no values remain."""
    weight = F.when(F.col(column).isNotNull(), row_weight).otherwise(0)
    return F.try_divide(
        weighted_sum - weight * F.coalesce(column, F.lit(0)), total_weight - weight
    )


def _out_of_fold_rates(reports: DataFrame) -> DataFrame:
    """Compute the out-of-fold baseline log wage ``rate`` per industry, year, quarter and fold."""

    def out_of_fold_sum(measure: str, *group_keys: str) -> Column:
        keys = ["payroll_year", *group_keys]
        total = F.sum(measure).over(Window.partitionBy(*keys))
        return total - F.sum(measure).over(Window.partitionBy(*keys, "fold"))

    year_mean = F.try_divide(out_of_fold_sum("logs"), out_of_fold_sum("known"))

    def estimate_effect(key: str) -> Column:
        valid_count = out_of_fold_sum("known", key)
        return (out_of_fold_sum("logs", key) - valid_count * year_mean) / (
            valid_count + RATE_PRIOR_REPORTS
        )

    rate = (
        year_mean + estimate_effect("industry_branch_code") + estimate_effect("quarter")
    )
    return (
        reports.groupBy(*RATE_KEYS)
        .agg(
            F.coalesce(F.sum("log"), F.lit(0)).alias("logs"),
            F.count("log").alias("known"),
        )
        .repartition("payroll_year")
        .withColumn("rate", F.rint(rate).cast("long"))
    )


def _employer_premiums(reports: DataFrame) -> DataFrame:
    """Compute the weighted sum of ``premiums`` and the total ``weights`` per employer and year."""
    year_window = Window.partitionBy(*EMPLOYER_KEYS).orderBy(
        F.col("payroll_year").cast("long")
    )
    all_years_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def weighted_sum(measure: Column) -> Column:
        return (
            SAME_YEAR_WEIGHT * measure
            + NEAR_YEAR_WEIGHT * F.sum(measure).over(year_window.rangeBetween(-1, 1))
            + ANY_YEAR_WEIGHT * F.sum(measure).over(all_years_window)
        )

    return (
        reports.filter(F.col("employer_id").isNotNull())
        .groupBy(*EMPLOYER_YEAR)
        .agg(
            weighted_sum(F.coalesce(F.sum("premium"), F.lit(0))).alias("premiums"),
            weighted_sum(F.count("premium")).alias("weights"),
        )
    )
