"""Question 3: which food has the slowest price growth?

``prices`` is the panel returned by :func:`wagebasket.marts.panels.national_prices`. The study only
uses prices from years with wage data, which :func:`filter_to_wage_years` selects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.defaults import PRICE_SPAN
from wagebasket.functions.decimals import mean, pct_change
from wagebasket.operators.periods import align_periods, join_yearly
from wagebasket.operators.ranks import ranked_values
from wagebasket.operators.skew import skewed_lookup
from wagebasket.storage.scratch import stage


def filter_to_wage_years(prices: DataFrame, wages: DataFrame) -> DataFrame:
    """Filter prices to the years present in the wage panel."""
    wage_years = wages.select(F.col("payroll_year").alias("year")).distinct()
    return join_yearly(prices, wage_years)


def price_pairs(prices: DataFrame, span: int = 1) -> DataFrame:
    """Pair each named food's ``price`` with its ``prev_price`` from ``span`` years earlier."""
    series = prices.withColumnRenamed("avg_price_year", "price")
    pairs = align_periods(series, ["foodstuff"], "year", ["price"], span)
    return pairs.withColumn("price_pct", pct_change("price", "prev_price"))


def get_positive_price_pairs(prices: DataFrame) -> DataFrame:
    """Return the year-over-year :func:`price_pairs` in which both prices are positive."""
    return price_pairs(prices.filter(F.col("avg_price_year") > 0))


def lowest_price_growth(pairs: DataFrame, limit: int = 1) -> DataFrame:
    """Return the ``limit`` lowest-growth :func:`price_pairs`, breaking ties by food and year."""
    growth = pairs.filter(F.col("price_pct").isNotNull()).select(
        F.col("prev_year").alias("start_year"),
        F.col("year").alias("end_year"),
        "foodstuff",
        F.col("prev_price").alias("price_start_year"),
        F.col("price").alias("price_end_year"),
        F.col("price_pct").alias("price_decrease_pct"),
    )
    return growth.orderBy("price_decrease_pct", "foodstuff", "end_year").limit(limit)


def total_price_growth(prices: DataFrame, span: int = PRICE_SPAN) -> DataFrame:
    """Return each food's price growth over every ``span``-year period, in ascending order."""
    pairs = price_pairs(prices, span).filter(F.col("price").isNotNull())
    growth = pairs.select(
        F.col("foodstuff").alias("item"),
        F.col("prev_price").alias("price_start"),
        F.col("price").alias("price_end"),
        F.col("price_pct").alias("price_increase"),
    )
    return growth.distinct().orderBy(
        "price_increase", "item", "price_start", "price_end"
    )


def slowest_rising_foods(prices: DataFrame) -> DataFrame:
    """Return each food's mean, min and max yearly price growth, ranked by ascending mean."""
    growth_stats = stage(
        get_positive_price_pairs(prices)
        .groupBy("foodstuff")
        .agg(
            F.count("*").alias("year_pairs"),
            mean("price_pct", 2).alias("avg_growth_pct"),
            F.min("price_pct").alias("min_growth_pct"),
            F.max("price_pct").alias("max_growth_pct"),
        )
    )
    ranks = ranked_values(growth_stats, [], "avg_growth_pct")
    ranked = skewed_lookup(growth_stats, ranks, ["avg_growth_pct"]).select(
        *growth_stats.columns, (F.col("below") + 1).alias("growth_rank")
    )
    return ranked.orderBy("growth_rank", "foodstuff")
