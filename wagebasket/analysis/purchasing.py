"""Question 2: how much food does a wage buy?"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.price_trends import get_positive_price_pairs
from wagebasket.defaults import PRICE_YEARS, STAPLES
from wagebasket.functions.decimals import pct_change, pct_change_of_ratios, safe_divide
from wagebasket.functions.text import isin_ignore_case
from wagebasket.marts.panels import yearly_wages
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.periods import join_yearly, with_lag


def _purchasing_power_ratio(price_col: str) -> tuple[Column, Column]:
    """Return the ratio of the unrounded mean wage to ``price_col`` as (numerator, denominator)."""
    return F.col("wage_total"), F.col("wage_count") * F.col(price_col)


def purchasing_power(
    wages: DataFrame,
    prices: DataFrame,
    foods: Sequence[str] = STAPLES,
    years: Sequence[int] = PRICE_YEARS,
) -> DataFrame:
    """Compute the units of each of ``foods`` that the mean wage buys in each of ``years``.

    Names are matched case-insensitively; if several match, the highest price is used. The quantity
    is null when data is missing.
    """
    selected_prices = prices.filter(
        isin_ignore_case("foodstuff", *foods) & F.col("year").isin(*years)
    )

    def build_result_struct(food: str, year: int) -> Column:
        is_match = isin_ignore_case("foodstuff", food) & (F.col("year") == year)
        numerator, denominator = (
            F.max(F.when(is_match, term))
            for term in _purchasing_power_ratio("avg_price_year")
        )
        return F.struct(
            F.lit(food).alias("foodstuff"),
            F.lit(year).alias("payroll_year"),
            safe_divide(numerator, denominator, 0).alias("quantity"),
        )

    result_structs = F.array(
        *[build_result_struct(food, year) for food, year in product(foods, years)]
    )
    prices_with_wages = join_yearly(selected_prices, yearly_wages(wages))
    return prices_with_wages.agg(result_structs.alias("answers")).select(
        F.inline("answers")
    )


def industry_purchasing_power(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute purchasing power and its year-over-year change per industry and food.

    Lags are computed on each panel before the many-to-many join, so the large result is never
    sorted or shuffled.
    """
    wage_col = "avg_wage_per_branch"
    price_col = "avg_price_year"
    valid_wages = wages.filter(F.col("branch").isNotNull() & (F.col(wage_col) > 0))
    valid_prices = prices.filter(
        F.col("foodstuff").isNotNull() & (F.col(price_col) > 0)
    )
    joined = with_lag(valid_prices, ["foodstuff"], "year", [price_col]).join(
        broadcast_if_small(
            with_lag(valid_wages, ["branch"], "payroll_year", [wage_col])
        ),
        F.col("year") == F.col("payroll_year"),
    )
    change_pct = pct_change_of_ratios(
        new=(wage_col, price_col), old=(f"prev_{wage_col}", f"prev_{price_col}")
    )
    return joined.select(
        "branch",
        "foodstuff",
        "payroll_year",
        safe_divide(wage_col, price_col, 0).alias("quantity"),
        change_pct.alias("change_pct"),
    )


def comparable_period_purchasing_power(
    wages: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare purchasing power per food between the first and last year with wages and prices."""
    valid_prices = prices.filter(
        F.col("foodstuff").isNotNull() & (F.col("avg_price_year") > 0)
    )
    prices_with_wages = join_yearly(
        valid_prices, yearly_wages(wages).filter(F.col("wage_total") > 0)
    )
    first_ratio = tuple(
        F.min_by(term, "year") for term in _purchasing_power_ratio("avg_price_year")
    )
    last_ratio = tuple(
        F.max_by(term, "year") for term in _purchasing_power_ratio("avg_price_year")
    )
    return (
        prices_with_wages.groupBy("foodstuff")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            safe_divide(*first_ratio, 0).alias("first_quantity"),
            safe_divide(*last_ratio, 0).alias("last_quantity"),
            pct_change_of_ratios(last_ratio, first_ratio).alias("change_pct"),
        )
        .filter(F.col("first_year") < F.col("last_year"))
    )


def regional_purchasing_power(
    wages: DataFrame, regional_prices: DataFrame
) -> DataFrame:
    """Compute each region's purchasing power, premium over the national price, and price rank.

    Each window partition contains only one row per region.
    """
    food_year_window = Window.partitionBy("food", "year")
    national_price = safe_divide(
        F.sum("avg_price").over(food_year_window),
        F.count("*").over(food_year_window),
        2,
    )
    ranked_prices = (
        regional_prices.filter(F.col("food").isNotNull())
        .withColumn("national_price", national_price)
        .filter(F.col("avg_price") > 0)
        .withColumn("price_rank", F.rank().over(food_year_window.orderBy("avg_price")))
    )
    return join_yearly(ranked_prices, yearly_wages(wages), "left").select(
        "food",
        "year",
        "region",
        "avg_price",
        safe_divide(*_purchasing_power_ratio("avg_price"), 0).alias("quantity"),
        pct_change("avg_price", "national_price").alias("premium_pct"),
        "price_rank",
    )


def decile_purchasing_power(inequality: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the units of each food that the p10, p50 and p90 wages buy.

    ``inequality`` is the output of ``compute_wage_inequality``. High earners skew the mean wage
    upward, so the percentiles better reflect affordability for low earners.
    """
    valid_prices = prices.filter(
        F.col("foodstuff").isNotNull() & (F.col("avg_price_year") > 0)
    )
    deciles = inequality.withColumnRenamed("payroll_year", "year")
    return join_yearly(valid_prices, deciles).select(
        "foodstuff",
        "year",
        *[
            safe_divide(p, "avg_price_year", 0).alias(f"{p}_quantity")
            for p in ("p10", "p50", "p90")
        ],
    )


def food_index(prices: DataFrame, base_year: int = PRICE_YEARS[0]) -> DataFrame:
    """Compute a chained price index from the geometric mean of year-over-year price ratios.

    The index is 100 in ``base_year`` and ends at the first gap in the years.
    """
    log_ratio = F.log(
        F.col("price").cast("double") / F.col("prev_price").cast("double")
    )
    yearly_log_ratios = (
        get_positive_price_pairs(prices.filter(F.col("year") >= base_year))
        .groupBy("year")
        .agg(F.avg(log_ratio).alias("log_link"))
    )
    # The aggregation leaves one row per year, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("year")
    chained_index = yearly_log_ratios.select(
        "year",
        (100 * F.exp(F.sum("log_link").over(cumulative_window))).alias("food_index"),
        (F.col("year") - F.row_number().over(cumulative_window) == base_year).alias(
            "unbroken"
        ),
    )
    base_row = prices.sparkSession.range(1, numPartitions=1).select(
        F.lit(base_year), F.lit(100.0)
    )
    return chained_index.filter("unbroken").drop("unbroken").union(base_row)


def real_wage_index(
    wages: DataFrame, prices: DataFrame, base_year: int = PRICE_YEARS[0]
) -> DataFrame:
    """Deflate each industry's wage to ``base_year`` food prices and index it to that year."""
    valid_wages = wages.filter(
        F.col("branch").isNotNull() & (F.col("avg_wage_per_branch") > 0)
    )
    wages_with_index = join_yearly(
        valid_wages.withColumn("year", F.col("payroll_year")),
        food_index(prices, base_year),
    )
    real_wage = F.col("avg_wage_per_branch").cast("double") * 100 / F.col("food_index")
    base_wage = F.max(F.when(F.col("year") == base_year, real_wage))
    return wages_with_index.select(
        "branch",
        "payroll_year",
        "avg_wage_per_branch",
        "food_index",
        real_wage.alias("real_wage"),
        (100 * real_wage / base_wage.over(Window.partitionBy("branch"))).alias(
            "real_wage_index"
        ),
    )
