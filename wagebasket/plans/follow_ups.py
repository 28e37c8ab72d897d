"""Follow-up analyses for the five research questions, using the same yearly panels."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.analysis import (
    gdp_effects,
    price_trends,
    price_wage_gaps,
    purchasing,
    wage_trends,
)
from wagebasket.analysis.employers import compute_wage_inequality
from wagebasket.plans.study import Study
from wagebasket.storage.scratch import stage


def wage_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Find the lowest wage and the recovery year for each wage decline."""
    return wage_trends.compute_wage_recovery(Study(spark, source).wages)


def industry_purchasing_power(spark: SparkSession, source: str) -> DataFrame:
    """Compute purchasing power per industry and food, with its year-over-year change."""
    study = Study(spark, source)
    return purchasing.industry_purchasing_power(study.wages, study.prices)


def comparable_period_purchasing_power(spark: SparkSession, source: str) -> DataFrame:
    """Compare the mean wage's purchasing power in each food's first and last comparable year."""
    study = Study(spark, source)
    return purchasing.comparable_period_purchasing_power(study.wages, study.prices)


def regional_purchasing_power(spark: SparkSession, source: str) -> DataFrame:
    """Compute regional purchasing power of the national mean wage, with price ranks per food."""
    study = Study(spark, source)
    return purchasing.regional_purchasing_power(study.wages, study.regional)


def decile_purchasing_power(spark: SparkSession, source: str) -> DataFrame:
    """Compute the purchasing power of the p10, p50 and p90 wages per food and year."""
    study = Study(spark, source)
    return purchasing.decile_purchasing_power(
        compute_wage_inequality(study["payroll"]), study.prices
    )


def real_wage_index(spark: SparkSession, source: str) -> DataFrame:
    """Deflate industry wages by a chained food price index."""
    study = Study(spark, source)
    return purchasing.real_wage_index(study.wages, study.prices)


def slowest_rising_foods(spark: SparkSession, source: str) -> DataFrame:
    """Rank all foods by mean yearly price growth."""
    return price_trends.slowest_rising_foods(Study(spark, source).wage_year_prices)


def basket_price_wage_gap(spark: SparkSession, source: str) -> DataFrame:
    """Flag years when basket cost growth exceeded mean wage growth by over 10 percentage points."""
    return price_wage_gaps.basket_price_wage_gap(Study(spark, source).yearly)


def basket_contributions(spark: SparkSession, source: str) -> DataFrame:
    """Compute each food's contribution to the yearly basket cost change, in percentage points."""
    return price_wage_gaps.basket_contributions(Study(spark, source).yearly)


def yearly_growth_overview(spark: SparkSession, source: str) -> DataFrame:
    """Summarize wage, food price and GDP growth in one row per year."""
    study = Study(spark, source)
    return gdp_effects.yearly_growth_overview(
        stage(study.wages), study.prices, study.yearly_gdp
    )


def boom_response(spark: SparkSession, source: str) -> DataFrame:
    """Compare industry wage and food price growth during and after GDP booms with other years."""
    study = Study(spark, source)
    return gdp_effects.boom_response(study.wages, study.prices, study.yearly_gdp)


def gdp_per_capita_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank European countries by GDP per capita in each year."""
    return gdp_effects.gdp_per_capita_ranks(Study(spark, source).gdp_mart)
