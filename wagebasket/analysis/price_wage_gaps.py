"""Question 4: did food prices ever grow much faster than wages?"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.analysis.wage_trends import build_wage_pairs
from wagebasket.defaults import GAP_POINTS
from wagebasket.functions.decimals import growth_gap, pct_change, safe_divide
from wagebasket.marts.panels import yearly_wages
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.periods import align_periods, join_yearly
from wagebasket.storage.scratch import stage


def yearly_wage_price(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each non-null yearly price to that year's rounded mean wage across industries."""
    non_null_prices = prices.filter(F.col("avg_price_year").isNotNull())
    return join_yearly(non_null_prices, yearly_wages(wages)).select(
        "year",
        F.col("mean_wage").alias("avg_slr_year"),
        "foodstuff",
        F.col("avg_price_year").alias("avg_price_per_year"),
    )


def _pair_consecutive_years(yearly: DataFrame) -> DataFrame:
    series = yearly.withColumnsRenamed(
        {"avg_price_per_year": "price", "avg_slr_year": "salary"}
    )
    return align_periods(series, ["foodstuff"], "year", ["price", "salary"])


def price_wage_gap(yearly: DataFrame, threshold: int = GAP_POINTS) -> DataFrame:
    """Find food-years where price growth exceeds mean wage growth by over ``threshold`` points."""
    growth = _pair_consecutive_years(yearly).select(
        "foodstuff",
        "price",
        "prev_price",
        "year",
        F.col("prev_year").alias("previous"),
        "salary",
        "prev_salary",
        pct_change("price", "prev_price").alias("price_raise_pct"),
        pct_change("salary", "prev_salary").alias("salary_raise_pct"),
    )
    return (
        growth.withColumn(
            "raise_diff", growth_gap("price_raise_pct", "salary_raise_pct")
        )
        .filter(F.col("raise_diff") > threshold)
        .orderBy("year", F.desc("raise_diff"), "foodstuff")
    )


def industry_price_wage_gap(
    wages: DataFrame, price_pairs: DataFrame, threshold: int = GAP_POINTS
) -> DataFrame:
    """Find price-wage growth gaps above ``threshold`` points per industry, year and food.

    ``price_pairs`` is the output of :func:`wagebasket.analysis.price_trends.price_pairs`. Growth is
    computed once on each panel before the join; only a subtraction runs per industry and food.
    """
    gaps = price_pairs.join(broadcast_if_small(build_wage_pairs(wages)), "year").select(
        "branch",
        F.col("year").alias("payroll_year"),
        F.col("wage").alias("avg_wage_per_branch"),
        "foodstuff",
        F.col("price_pct").alias("price_raise"),
        F.col("wage_pct").alias("salary_raise"),
        growth_gap("price_pct", "wage_pct").alias("diff"),
    )
    return gaps.filter(F.col("diff") > threshold).orderBy(
        F.desc("diff"), "payroll_year", "branch", "foodstuff"
    )


def _get_basket_food_pairs(yearly: DataFrame) -> DataFrame:
    return _pair_consecutive_years(yearly.filter(F.col("avg_price_per_year") > 0))


def basket_price_wage_gap(yearly: DataFrame, threshold: int = GAP_POINTS) -> DataFrame:
    """Flag years where basket cost growth exceeds mean wage growth by over ``threshold`` points.

    The basket contains one unit of every food priced in both the current and previous year.
    """
    baskets = (
        _get_basket_food_pairs(yearly)
        .groupBy("year")
        .agg(
            F.count("*").alias("foods"),
            F.sum("price").cast("decimal(38,2)").alias("basket_cost"),
            F.sum("prev_price").cast("decimal(38,2)").alias("prev_basket_cost"),
            pct_change(F.sum("price"), F.sum("prev_price")).alias("price_raise_pct"),
            pct_change(F.max("salary"), F.max("prev_salary")).alias("salary_raise_pct"),
        )
    )
    gap = growth_gap("price_raise_pct", "salary_raise_pct")
    return baskets.withColumns(
        {"raise_diff": gap, "outgrew": F.coalesce(gap > threshold, F.lit(False))}
    )


def basket_contributions(yearly: DataFrame) -> DataFrame:
    """Split yearly cost growth in :func:`basket_price_wage_gap` into percentage points per food."""
    food_pairs = stage(
        _get_basket_food_pairs(yearly).select(
            "year", "foodstuff", "price", "prev_price"
        )
    )
    baskets = food_pairs.groupBy("year").agg(
        F.sum("prev_price").alias("prev_basket_cost")
    )
    contribution = safe_divide(
        F.col("price") - F.col("prev_price"), "prev_basket_cost", 8, times=100
    )
    return join_yearly(food_pairs, baskets).select(
        "year",
        "foodstuff",
        pct_change("price", "prev_price").alias("price_raise_pct"),
        contribution.alias("contribution_points"),
    )
