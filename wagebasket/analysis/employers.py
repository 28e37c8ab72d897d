"""Employer-level wage analysis and inequality metrics for reported wages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.defaults import HEADCOUNT_TYPE, WAGE_TYPE
from wagebasket.functions.dates import quarter_number
from wagebasket.functions.decimals import (
    growth_gap,
    mean,
    pct_change,
    pct_change_of_ratios,
    safe_divide,
)
from wagebasket.marts.panels import with_branch
from wagebasket.operators import ranks
from wagebasket.operators.asof import asof_join
from wagebasket.operators.crossings import count_crossings
from wagebasket.operators.lookups import sum_by_key
from wagebasket.operators.periods import with_lag
from wagebasket.operators.skew import repartition_by_row_count, transform_per_key
from wagebasket.sources.cleaning import filter_valid_reports, filter_valid_wages
from wagebasket.storage.scratch import stage

EMPLOYER_KEYS = ("employer_id", "industry_branch_code")
INDUSTRY_YEAR_KEYS = ("industry_branch_code", "payroll_year")


def compute_employer_wages(payroll: DataFrame) -> DataFrame:
    """Return the rounded mean ``wage`` and ``prev_wage`` per employer, industry code and year."""

    def aggregate_by_year(reports: DataFrame) -> DataFrame:
        grouped = reports.distinct().groupBy(*EMPLOYER_KEYS, "payroll_year")
        wages = grouped.agg(mean("value", 0).alias("wage"))
        return with_lag(wages, EMPLOYER_KEYS, "payroll_year", ["wage"])

    columns = ["payroll_id", *EMPLOYER_KEYS, "payroll_year", "value"]
    return transform_per_key(
        filter_valid_wages(payroll, *EMPLOYER_KEYS).select(*columns),
        EMPLOYER_KEYS,
        aggregate_by_year,
    )


def compute_employer_wage_growth(payroll: DataFrame) -> DataFrame:
    """Return employer wages with year-over-year ``growth``, where ``prev_wage`` is positive."""
    pairs = compute_employer_wages(payroll).filter(F.col("prev_wage") > 0)
    return pairs.withColumn("growth", pct_change("wage", "prev_wage"))


def employer_wage_cuts(payroll: DataFrame) -> DataFrame:
    """Count employers with a wage cut and compute median wage growth per industry code and year."""
    ranked_growth = ranks.ranked_values(
        compute_employer_wage_growth(payroll), INDUSTRY_YEAR_KEYS, "growth"
    )
    return ranked_growth.groupBy(*INDUSTRY_YEAR_KEYS).agg(
        F.sum("ties").alias("employers"),
        F.sum(F.when(F.col("growth") < 0, F.col("ties")).otherwise(0)).alias(
            "employers_with_cut"
        ),
        ranks.median("growth").alias("median_growth_pct"),
    )


def employer_pay_overtakes(payroll: DataFrame) -> DataFrame:
    """Count the competitors each employer ``overtook`` in pay, or was ``overtaken_by``, per year.

    ``rivals`` counts the other employers in :func:`compute_employer_wage_growth` with the same
    industry code and year. An employer overtakes another if it paid strictly less in the previous
    year and pays strictly more in the current year.
    """
    columns = [*EMPLOYER_KEYS, "payroll_year", "prev_wage", "wage"]
    pairs = stage(compute_employer_wage_growth(payroll).select(*columns))
    column_mapping = {
        "others": "rivals",
        "passed": "overtook",
        "passed_by": "overtaken_by",
    }
    return count_crossings(
        pairs, INDUSTRY_YEAR_KEYS, "prev_wage", "wage"
    ).withColumnsRenamed(column_mapping)


def wage_growth_decomposition(payroll: DataFrame) -> DataFrame:
    """Split each industry's change in mean employer wage into pay changes and employer turnover.

    ``within_change`` is the change among employers present in both years; ``mix_change`` is the
    residual, caused by employers entering and leaving.
    """
    yearly_totals = (
        compute_employer_wages(payroll)
        .groupBy(*INDUSTRY_YEAR_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.sum("wage").alias("paid"),
            F.count("prev_wage").alias("continuing"),
            mean(F.col("wage") - F.col("prev_wage"), 2).alias("within_change"),
        )
    )
    employer_count = F.col("size")
    prev_employer_count = F.col("prev_size")
    mean_wage_change = safe_divide(
        F.col("paid") * prev_employer_count - F.col("prev_paid") * employer_count,
        employer_count.cast("decimal(19)") * prev_employer_count,
        places=2,
    )
    return (
        with_lag(
            yearly_totals, ["industry_branch_code"], "payroll_year", ["size", "paid"]
        )
        .filter(F.col("continuing") > 0)
        .select(
            *INDUSTRY_YEAR_KEYS,
            "continuing",
            (employer_count - F.col("continuing")).alias("entering"),
            (prev_employer_count - F.col("continuing")).alias("leaving"),
            mean_wage_change.alias("total_change"),
            "within_change",
        )
        .withColumn("mix_change", growth_gap("total_change", "within_change"))
    )


def staff_weighted_wages(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Compare the headcount-weighted and unweighted mean employer wage per industry and year.

    Both cover the employers that reported a wage and a headcount that year. A positive
    ``size_premium_pct`` means that large employers pay more, so the marts understate typical pay.
    """
    value_type = F.col("value_type_code")
    value = F.col("value")

    def aggregate_by_year(reports: DataFrame) -> DataFrame:
        grouped = reports.distinct().groupBy(*EMPLOYER_KEYS, "payroll_year")
        return grouped.agg(
            mean(F.when(value_type == WAGE_TYPE, value), 0).alias("wage"),
            mean(F.when(value_type == HEADCOUNT_TYPE, value), 2).alias("staff"),
        )

    reports = filter_valid_reports(payroll, *EMPLOYER_KEYS).drop(
        "payroll_quarter", "loaded_at"
    )
    measures = {
        "employers": F.count("*"),
        "staff": F.sum("staff"),
        "wages": F.sum("wage"),
        "wage_bill": F.sum(F.col("wage") * F.col("staff")),
    }
    totals_by_code = (
        transform_per_key(reports, EMPLOYER_KEYS, aggregate_by_year)
        .dropna(subset=["wage", "staff"])
        .groupBy(*INDUSTRY_YEAR_KEYS)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    per_employer = ("wages", "employers")
    per_employee = ("wage_bill", "staff")
    group_keys = ["branch", "payroll_year"]
    return sum_by_key(
        with_branch(totals_by_code, industries), group_keys, list(measures)
    ).select(
        *group_keys,
        "employers",
        "staff",
        safe_divide(*per_employer, 0).alias("wage_per_employer"),
        safe_divide(*per_employee, 0).alias("wage_per_employee"),
        pct_change_of_ratios(per_employee, per_employer).alias("size_premium_pct"),
    )


def employer_wage_bills(payroll: DataFrame, max_quarters: int = 4) -> DataFrame:
    """Join wage reports to the employer's nearest headcount and compute the monthly ``wage_bill``.

    Headcounts are reported less often than wages, so the as-of join has a tolerance of
    ``max_quarters`` in either direction. Ties go to the earlier quarter, then to the highest id.
    ``quarters_off`` is negative for an earlier headcount. If there is no match, ``staff``,
    ``quarters_off`` and ``wage_bill`` are null.
    """
    valid_reports = filter_valid_reports(payroll, "employer_id").filter(
        F.col("payroll_quarter").between(1, 4)
    )
    reports = stage(
        repartition_by_row_count(
            valid_reports.drop("industry_branch_code", "loaded_at"), ["payroll_id"]
        )
        .distinct()
        .withColumn("period", quarter_number("payroll_year", "payroll_quarter"))
    )
    value_type = F.col("value_type_code")
    report_columns = ["employer_id", "payroll_year", "payroll_quarter"]
    wages = reports.filter(value_type == WAGE_TYPE).select(
        "payroll_id", *report_columns, "period", "value"
    )
    headcounts = reports.filter(value_type == HEADCOUNT_TYPE).selectExpr(
        "employer_id",
        "period",
        "payroll_id AS count_id",
        "value AS staff",
        "period AS counted",
    )
    headcount_columns = ["count_id", "staff", "counted"]
    return asof_join(
        wages,
        headcounts,
        ["employer_id"],
        "period",
        headcount_columns,
        "nearest",
        tolerance=max_quarters,
    ).select(
        "payroll_id",
        *report_columns,
        F.col("value").alias("wage"),
        "staff",
        (F.col("counted") - F.col("period")).cast("int").alias("quarters_off"),
        (F.col("value") * F.col("staff")).cast("decimal(38,0)").alias("wage_bill"),
    )


def compute_wage_inequality(payroll: DataFrame) -> DataFrame:
    """Compute the exact p10, p50, p90 and Gini index of each year's reported wages."""
    reports = (
        filter_valid_wages(payroll)
        .select("payroll_id", "payroll_year", "value")
        .distinct()
    )
    return (
        ranks.ranked_values(reports, ["payroll_year"], "value")
        .groupBy("payroll_year")
        .agg(
            F.sum("ties").alias("reports"),
            *[
                ranks.percentile("value", percent).alias(f"p{percent}")
                for percent in (10, 50, 90)
            ],
            ranks.gini("value").alias("gini"),
        )
    )
