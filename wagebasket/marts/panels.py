"""Yearly wage and price panels used by both marts and most analyses.

Raw rows are first aggregated by code. This is the only step that processes the full source data,
and map-side partial aggregation protects it from skewed keys. Names are joined to the totals
afterwards. Totals are additive across batches, which the incremental jobs rely on.

Panel means divide by the row count, so null values count as zero. The mean is null for groups
with a null year.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.defaults import WAGE_TYPE
from wagebasket.functions.decimals import safe_divide
from wagebasket.functions.text import isin_ignore_case
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.lookups import sum_by_key, with_name

WAGE_KEYS = ("industry_branch_code", "payroll_year")
PRICE_KEYS = ("category_code", "region_code", "year")
MEASURES = ("total", "row_count")


def _totals(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(value_col).alias("total"), F.count("*").alias("row_count")
    )


def row_mean(year_col: str, scale: int) -> Column:
    """Return a group's mean as ``total / row_count``, or null if its year is null."""
    return F.when(F.col(year_col).isNotNull(), safe_divide("total", "row_count", scale))


def industry_reports(payroll: DataFrame, wage_type: int = WAGE_TYPE) -> DataFrame:
    """Filter the payroll to wage reports with a non-null industry code."""
    is_wage = F.col("value_type_code") == wage_type
    return payroll.filter(is_wage & F.col("industry_branch_code").isNotNull())


def with_branch(df: DataFrame, industries: DataFrame) -> DataFrame:
    """Add the industry name as ``branch``; null for unknown and unnamed codes."""
    return with_name(
        df, "industry_branch_code", broadcast_if_small(industries), "branch"
    )


def wage_totals(
    payroll: DataFrame, *extra_keys: str, wage_type: int = WAGE_TYPE
) -> DataFrame:
    """Sum and count wage reports by industry code, year and ``extra_keys``."""
    return _totals(
        industry_reports(payroll, wage_type), "value", *WAGE_KEYS, *extra_keys
    )


def wages_from_totals(
    totals: DataFrame, industries: DataFrame, *extra_keys: str
) -> DataFrame:
    """Build the wage panel from totals, with each group's report count in ``reports``."""
    keys = ["branch", "payroll_year", *extra_keys]
    return sum_by_key(with_branch(totals, industries), keys, MEASURES).select(
        *keys,
        F.col("row_count").alias("reports"),
        row_mean("payroll_year", 0).alias("avg_wage_per_branch"),
    )


def industry_wages(
    payroll: DataFrame, industries: DataFrame, wage_type: int = WAGE_TYPE
) -> DataFrame:
    """Build the wage panel: mean wage per industry name and year, in whole currency units."""
    return wages_from_totals(
        wage_totals(payroll, wage_type=wage_type), industries
    ).drop("reports")


def yearly_wages(wages: DataFrame) -> DataFrame:
    """Aggregate the wage panel by year, taking the unweighted mean across industries.

    ``wage_total / wage_count`` is the exact mean and ``mean_wage`` the rounded one.
    """
    return (
        wages.filter(F.col("payroll_year").isNotNull())
        .groupBy(F.col("payroll_year").alias("year"))
        .agg(
            F.sum("avg_wage_per_branch").alias("wage_total"),
            F.count("avg_wage_per_branch").alias("wage_count"),
        )
        .withColumn("mean_wage", safe_divide("wage_total", "wage_count", 0))
    )


def with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the region name as ``region``; null for unknown and unnamed codes."""
    return with_name(df, "region_code", broadcast_if_small(regions), "region")


def join_named_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the region name as ``region`` and drop rows where it is null."""
    return with_region(df, regions).filter(F.col("region").isNotNull())


def with_food(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category name as ``food``; null for unknown and unnamed codes.

    The category lookup grows with the data, so this join may shuffle. The totals are already
    aggregated, so the join key is not skewed.
    """
    return with_name(totals, "category_code", categories, "food")


def filter_observations(
    price_obs: DataFrame,
    categories: DataFrame,
    foods: Sequence[str],
    years: Sequence[int],
) -> DataFrame:
    """Filter observations to the given ``foods`` (case-insensitive) and ``years``.

    Years are expressed as date ranges, which allow predicate pushdown, unlike ``year(date_from)``.
    """
    year_filters = (
        F.col("date_from").between(date(year, 1, 1), date(year, 12, 31))
        for year in years
    )
    codes = categories.filter(isin_ignore_case("name", *foods)).select(
        F.col("code").alias("category_code")
    )
    filtered_obs = price_obs.filter(reduce(or_, year_filters))
    return filtered_obs.join(broadcast_if_small(codes), "category_code", "left_semi")


def price_totals(price_obs: DataFrame) -> DataFrame:
    """Sum and count observations by category code, region code and year."""
    return _totals(
        price_obs.withColumn("year", F.year("date_from")), "value", *PRICE_KEYS
    )


def regional_from_totals(
    totals: DataFrame, categories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build the regional price panel from the output of :func:`price_totals`."""
    keys = ["food", "year", "region"]
    enriched = with_food(join_named_regions(totals, regions), categories)
    return sum_by_key(enriched, keys, MEASURES).select(
        *keys, row_mean("year", 2).alias("avg_price")
    )


def regional_prices(
    price_obs: DataFrame, categories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build the regional price panel: mean price per food name, year and region name."""
    return regional_from_totals(price_totals(price_obs), categories, regions)


def national_prices(regional_panel: DataFrame) -> DataFrame:
    """Build the price panel: unweighted mean of the rounded regional prices per food and year.

    A food has at most one row per region and year, so partitioning by food alone is safe, and it
    avoids a shuffle in downstream year-on-year comparisons.
    """
    return _totals(
        regional_panel.repartition("food"), "avg_price", "food", "year"
    ).select(
        F.col("food").alias("foodstuff"),
        "year",
        row_mean("year", 2).alias("avg_price_year"),
    )
