"""Question 5: is strong GDP growth reflected in wages or prices in the same or following year?

``price_pairs`` is the output of :func:`wagebasket.analysis.price_trends.price_pairs`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.price_wage_gaps import basket_price_wage_gap, yearly_wage_price
from wagebasket.analysis.series import compute_series_growth
from wagebasket.analysis.wage_trends import matched_wage_growth
from wagebasket.defaults import BOOM_GROWTH_PCT, HOME_COUNTRY
from wagebasket.functions.decimals import (
    growth_gap,
    mean,
    pct_change,
    pct_change_of_ratios,
    safe_divide,
)
from wagebasket.functions.text import isin_ignore_case
from wagebasket.marts.panels import yearly_wages
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.periods import join_yearly, with_lag


def booms(
    gdp_mart: DataFrame, country: str = HOME_COUNTRY, min_growth: int = BOOM_GROWTH_PCT
) -> DataFrame:
    """Return the country's distinct GDP records for years with growth above ``min_growth``."""
    boom_years = gdp_mart.filter(
        isin_ignore_case("country", country) & (F.col("gdp_growth") > min_growth)
    )
    return boom_years.select(
        F.col("cur_year").alias("gdp_year"),
        "gdp",
        F.col("gdp_growth").alias("gdp_raise_pct"),
    ).distinct()


def get_yearly_gdp_growth(
    gdp_mart: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return one row per year with the country's ``gdp_pct``, ``prev_gdp_pct``, or both.

    If a year has multiple records, the maximum growth is used.
    """
    lagged = gdp_mart.filter(isin_ignore_case("country", country)).withColumn(
        "lag", F.explode(F.lit([0, 1]))
    )
    return lagged.groupBy((F.col("cur_year") + F.col("lag")).alias("year")).agg(
        F.max(F.when(F.col("lag") == 0, F.col("gdp_growth"))).alias("gdp_pct"),
        F.max(F.when(F.col("lag") == 1, F.col("gdp_growth"))).alias("prev_gdp_pct"),
    )


def _join_lagged_booms(growth: DataFrame, boom_years: DataFrame, lag: int) -> DataFrame:
    """Inner join each row to the booms that occurred ``lag`` years earlier."""
    return growth.join(boom_years, F.col("year") == F.col("gdp_year") + lag)


def _compute_mean_wage_growth(wages: DataFrame) -> DataFrame:
    """Return one row per wage year with the growth of the unrounded mean wage across industries."""
    lagged = with_lag(
        yearly_wages(wages), [], "year", ["wage_total", "wage_count", "mean_wage"]
    )
    growth = pct_change_of_ratios(
        new=("wage_total", "wage_count"), old=("prev_wage_total", "prev_wage_count")
    )
    return lagged.withColumn("salary_raise_pct", growth)


def gdp_wage_same_year(wages: DataFrame, boom_years: DataFrame) -> DataFrame:
    """Compare wage growth with GDP growth in the :func:`booms` that have prior-year wage data."""
    growth = _compute_mean_wage_growth(wages).filter(F.col("prev_year").isNotNull())
    return _join_lagged_booms(growth, boom_years, lag=0).select(
        "year",
        F.col("mean_wage").alias("avg_salary"),
        "gdp",
        "salary_raise_pct",
        "gdp_raise_pct",
        growth_gap("salary_raise_pct", "gdp_raise_pct").alias("diff"),
    )


def gdp_wage_next_year(wages: DataFrame, boom_years: DataFrame) -> DataFrame:
    """Return wage growth in the year after each boom; null if the boom year has no wage data."""
    return _join_lagged_booms(
        _compute_mean_wage_growth(wages), boom_years, lag=1
    ).select(
        "year",
        F.col("mean_wage").alias("avg_salary_year"),
        "salary_raise_pct",
        "gdp_year",
        "gdp",
        "gdp_raise_pct",
        growth_gap("salary_raise_pct", "gdp_raise_pct").alias("diff"),
    )


def _compute_price_growth_after_booms(
    price_pairs: DataFrame, boom_years: DataFrame, lag: int
) -> DataFrame:
    gdp_growth_rates = broadcast_if_small(boom_years.drop("gdp").distinct())
    return _join_lagged_booms(price_pairs, gdp_growth_rates, lag)


def gdp_price_same_year(price_pairs: DataFrame, boom_years: DataFrame) -> DataFrame:
    """Compare each food's price growth with GDP growth in the :func:`booms`."""
    return _compute_price_growth_after_booms(price_pairs, boom_years, lag=0).select(
        "year",
        "foodstuff",
        F.col("price_pct").alias("price_raise_pct"),
        "gdp_raise_pct",
        growth_gap("price_pct", "gdp_raise_pct").alias("diff"),
    )


def gdp_price_next_year(price_pairs: DataFrame, boom_years: DataFrame) -> DataFrame:
    """Return each food's price growth in the year after each boom, sorted by food and year."""
    growth = _compute_price_growth_after_booms(price_pairs, boom_years, lag=1).select(
        F.col("year").alias("price_year"),
        "foodstuff",
        F.col("price_pct").alias("price_raise_pct"),
        "gdp_year",
        "gdp_raise_pct",
        growth_gap("price_pct", "gdp_raise_pct").alias("difference"),
    )
    return growth.orderBy("foodstuff", "price_year", "gdp_raise_pct")


def yearly_growth_overview(
    wages: DataFrame, prices: DataFrame, yearly_gdp: DataFrame
) -> DataFrame:
    """Summarize mean wage growth (three definitions), food price growth and GDP growth per year.

    ``wages`` is read three times, so pass a stored or staged panel.
    """
    overview = (
        _compute_mean_wage_growth(wages)
        .filter(F.col("prev_year").isNotNull())
        .select(
            "year",
            F.col("salary_raise_pct").alias("wage_pct"),
            pct_change("mean_wage", "prev_mean_wage").alias("rounded_wage_pct"),
        )
    )
    matched_growth = matched_wage_growth(wages).select(
        F.col("current_year").alias("year"),
        F.col("salary_raise_pct").alias("matched_wage_pct"),
    )
    food_price_growth = basket_price_wage_gap(yearly_wage_price(wages, prices)).select(
        "year", F.col("price_raise_pct").alias("food_pct")
    )
    for series in (matched_growth, food_price_growth, yearly_gdp):
        overview = join_yearly(overview, series, "left")
    return overview


def join_growth_with_gdp(
    wages: DataFrame, prices: DataFrame, yearly_gdp: DataFrame
) -> DataFrame:
    """Join each series' yearly ``growth`` to ``gdp_pct`` at ``lag_years`` of 0 and 1."""
    exploded_lags = F.posexplode(F.array("gdp_pct", "prev_gdp_pct")).alias(
        "lag_years", "gdp_pct"
    )
    return (
        join_yearly(compute_series_growth(wages, prices), yearly_gdp)
        .select("panel", "entity", "growth", exploded_lags)
        .filter(F.col("gdp_pct").isNotNull())
    )


def boom_response(
    wages: DataFrame,
    prices: DataFrame,
    yearly_gdp: DataFrame,
    min_growth: int = BOOM_GROWTH_PCT,
) -> DataFrame:
    """Compare each industry's and food's mean growth in or after booms with its other years."""
    is_boom = F.col("gdp_pct") > min_growth
    return (
        join_growth_with_gdp(wages, prices, yearly_gdp)
        .groupBy("panel", "entity", "lag_years")
        .agg(
            F.count_if(is_boom).alias("boom_years"),
            F.count_if(~is_boom).alias("other_years"),
            mean(F.when(is_boom, F.col("growth")), 2).alias("boom_growth_pct"),
            mean(F.when(~is_boom, F.col("growth")), 2).alias("other_growth_pct"),
        )
        .withColumn("diff", growth_gap("boom_growth_pct", "other_growth_pct"))
    )


def gdp_per_capita_ranks(gdp_mart: DataFrame) -> DataFrame:
    """Rank countries by GDP per capita within each year, using the highest GDP if restated.

    Each window partition holds one row per country.
    """
    max_gdp_record = F.max(F.struct("gdp", "population_cur_y", "gini"))
    countries = (
        gdp_mart.filter((F.col("gdp") > 0) & (F.col("population_cur_y") > 0))
        .groupBy("country", "cur_year")
        .agg(
            safe_divide(max_gdp_record.gdp, max_gdp_record.population_cur_y, 2).alias(
                "gdp_per_capita"
            ),
            max_gdp_record.gini.alias("gini"),
        )
    )
    rank_window = Window.partitionBy("cur_year").orderBy(F.desc("gdp_per_capita"))
    return countries.withColumn("gdp_rank", F.rank().over(rank_window))
