"""Jobs that drill down from yearly averages to individual employers, outlets and months."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.analysis import employers, monthly_prices, shelf_prices, sketches
from wagebasket.plans.study import Study


def employer_wage_cuts(spark: SparkSession, source: str) -> DataFrame:
    """Count employers that cut wages and compute median wage growth, per industry and year."""
    return employers.employer_wage_cuts(Study(spark, source)["payroll"])


def wage_growth_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each industry's wage change into within-employer change and employer turnover."""
    return employers.wage_growth_decomposition(Study(spark, source)["payroll"])


def staff_weighted_wages(spark: SparkSession, source: str) -> DataFrame:
    """Compare headcount-weighted industry wages with the unweighted mean across employers."""
    return employers.staff_weighted_wages(
        *Study(spark, source).tables("payroll", "industries")
    )


def wage_inequality(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact deciles, median and Gini index of each year's reported wages."""
    return employers.compute_wage_inequality(Study(spark, source)["payroll"])


def monthly_price_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly prices per category, with MoM and YoY change and a trailing mean."""
    return monthly_prices.monthly_price_inflation(Study(spark, source)["price_obs"])


def price_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Compute seasonal price factors per category and calendar month."""
    return monthly_prices.price_seasonality(Study(spark, source)["price_obs"])


def matched_outlet_price_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute a monthly price index per category, controlling for outlet entry and exit."""
    return monthly_prices.matched_outlet_price_index(Study(spark, source)["price_obs"])


def price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find prices far enough from their category's yearly median to suggest data entry errors."""
    return shelf_prices.price_outliers(Study(spark, source)["price_obs"])


def price_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return periods of constant shelf price and the percentage change between them."""
    return shelf_prices.price_spells(Study(spark, source)["price_obs"])


def price_change_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Compute the frequency and size of price increases and decreases per category and year."""
    return shelf_prices.price_change_frequency(Study(spark, source)["price_obs"])


def stratified_price_sample(spark: SparkSession, source: str) -> DataFrame:
    """Draw a reproducible weighted sample of 20 observations per category and year."""
    return shelf_prices.stratified_price_sample(Study(spark, source)["price_obs"])


def approx_wage_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate lower, median and upper wage quantiles per industry and year."""
    study = Study(spark, source)
    return sketches.approx_wage_quantiles(*study.tables("payroll", "industries"))


def approx_median_purchasing_power(spark: SparkSession, source: str) -> DataFrame:
    """Estimate purchasing power per category from approximate median wages and prices."""
    study = Study(spark, source)
    return sketches.approx_median_purchasing_power(
        *study.tables("price_obs", "payroll")
    )


def approx_outlet_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct outlet and category counts per region and year, with totals."""
    study = Study(spark, source)
    return sketches.approx_outlet_coverage(*study.tables("price_obs", "regions"))
