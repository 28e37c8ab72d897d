"""Nominal and price-adjusted wages by the region of the employer's registered office."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.functions.decimals import safe_divide
from wagebasket.marts.panels import join_named_regions
from wagebasket.operators.lookups import sum_by_key
from wagebasket.operators.periods import join_yearly
from wagebasket.sources.cleaning import filter_valid_wages


def compute_regional_wages(
    payroll: DataFrame, employers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the count of valid wage ``reports`` and their ``avg_wage`` per named region and year.

    Reports are pre-aggregated by employer and year to avoid skew in the join to ``employers``.
    """
    employer_totals = (
        filter_valid_wages(payroll, "employer_id")
        .select("payroll_id", "employer_id", "payroll_year", "value")
        .distinct()
        .groupBy("employer_id", "payroll_year")
        .agg(F.count("*").alias("reports"), F.sum("value").alias("total"))
    )
    totals_with_region = join_named_regions(
        employer_totals.join(employers, "employer_id"), regions
    )
    region_totals = sum_by_key(
        totals_with_region, ["region", "payroll_year"], ["reports", "total"]
    )
    return region_totals.withColumn(
        "avg_wage", safe_divide("total", "reports", 0)
    ).drop("total")


def compute_regional_real_wages(
    wages: DataFrame, price_levels: DataFrame, food_index: DataFrame
) -> DataFrame:
    """Adjust :func:`compute_regional_wages` output by regional price level, then by food index."""
    join_keys = ["region", "year"]
    wages_with_levels = wages.withColumn("year", F.col("payroll_year")).join(
        price_levels.select(*join_keys, "price_level"), join_keys, "left"
    )
    adjusted_wage = F.col("avg_wage").cast("double") * 100 / F.col("price_level")
    return join_yearly(wages_with_levels, food_index, "left").select(
        *wages.columns,
        "price_level",
        "food_index",
        adjusted_wage.alias("adjusted_wage"),
        (adjusted_wage * 100 / F.col("food_index")).alias("real_wage"),
    )
