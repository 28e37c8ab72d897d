"""Jobs that fit a statistical model."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.analysis import regional_wages
from wagebasket.analysis.monthly_prices import price_seasonality
from wagebasket.analysis.purchasing import food_index
from wagebasket.marts.panels import national_prices
from wagebasket.models import (
    cut_risk,
    forecasting,
    gdp_fits,
    imputation,
    price_clusters,
    region_levels,
    trend_breaks,
    wage_levels,
)
from wagebasket.plans.study import Study
from wagebasket.storage.scratch import stage


def trimmed_industry_wages(spark: SparkSession, source: str) -> DataFrame:
    """Compute industry wages after iteratively removing outliers until none remain."""
    study = Study(spark, source)
    return wage_levels.trimmed_industry_wages(*study.tables("payroll", "industries"))


def seasonally_adjusted_wages(spark: SparkSession, source: str) -> DataFrame:
    """Compute seasonally adjusted quarterly wages per industry."""
    study = Study(spark, source)
    return wage_levels.seasonally_adjusted_wages(*study.tables("payroll", "industries"))


def wage_growth_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each industry's yearly wage growth with a 95% bootstrap confidence interval."""
    return wage_levels.wage_growth_intervals(Study(spark, source)["payroll"])


def impute_missing_wages(spark: SparkSession, source: str) -> DataFrame:
    """Estimate a wage for every report, to impute withheld and invalid values."""
    return imputation.impute_missing_wages(Study(spark, source)["payroll"])


def wage_cut_risk(spark: SparkSession, source: str) -> DataFrame:
    """Predict each employer's probability of a wage cut in 2019, 2020 and 2021."""
    return cut_risk.wage_cut_risk(Study(spark, source)["payroll"])


def gdp_lag_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate industry wage and food price growth with same-year and prior-year GDP growth."""
    study = Study(spark, source)
    return gdp_fits.gdp_lag_correlations(study.wages, study.prices, study.yearly_gdp)


def gdp_growth_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress wage and price growth on GDP growth, in percentage points."""
    study = Study(spark, source)
    return gdp_fits.gdp_growth_regression(study.wages, study.prices, study.yearly_gdp)


def regional_price_levels(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each region's yearly price level, controlling for the foods observed there."""
    return region_levels.regional_price_levels(Study(spark, source).regional)


def regional_real_wages(spark: SparkSession, source: str) -> DataFrame:
    """Compute each region's wage adjusted for its price level, in constant food prices."""
    study = Study(spark, source)
    regional_prices = stage(study.regional)
    return regional_wages.compute_regional_real_wages(
        regional_wages.compute_regional_wages(
            *study.tables("payroll", "employers", "regions")
        ),
        region_levels.regional_price_levels(regional_prices),
        food_index(national_prices(regional_prices)),
    )


def price_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast monthly prices for 2018 from earlier years and return them with the actuals."""
    return forecasting.price_forecast(Study(spark, source)["price_obs"])


def food_price_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster categories into four groups by seasonal price pattern."""
    return price_clusters.food_price_clusters(
        price_seasonality(Study(spark, source)["price_obs"])
    )


def price_trend_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Detect months with a persistent slope change or level shift in a category's price trend."""
    return trend_breaks.price_trend_breaks(Study(spark, source)["price_obs"])
