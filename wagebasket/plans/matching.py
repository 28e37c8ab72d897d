"""Jobs that need non-equi matching: as-of joins, range joins and rank comparisons."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.analysis import employers, price_coverage, prices_in_time
from wagebasket.plans.study import Study


def prices_known_at_report(spark: SparkSession, source: str) -> DataFrame:
    """Return milk and bread prices in the employer's region as of each wage report's load time."""
    names = ("payroll", "employers", "regions", "price_obs", "categories")
    return prices_in_time.prices_known_at_report(*Study(spark, source).tables(*names))


def employer_wage_bills(spark: SparkSession, source: str) -> DataFrame:
    """Multiply each reported wage by the employer's nearest headcount within a year."""
    return employers.employer_wage_bills(Study(spark, source)["payroll"])


def pay_period_prices(spark: SparkSession, source: str) -> DataFrame:
    """Compute the day-weighted mean price and wage purchasing power per category and quarter."""
    return prices_in_time.pay_period_prices(
        *Study(spark, source).tables("price_obs", "payroll")
    )


def outlet_basket_prices(spark: SparkSession, source: str) -> DataFrame:
    """Sum each outlet's milk and bread prices wherever their validity intervals overlap."""
    study = Study(spark, source)
    return prices_in_time.outlet_basket_prices(*study.tables("price_obs", "categories"))


def outlet_price_premiums(spark: SparkSession, source: str) -> DataFrame:
    """Compute each outlet's price premium over other outlets for the same foods and days."""
    return prices_in_time.outlet_price_premiums(Study(spark, source)["price_obs"])


def regional_price_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find regional price coverage gaps, with the mean price in other regions during each gap."""
    return price_coverage.regional_price_gaps(
        *Study(spark, source).tables("price_obs", "regions")
    )


def employer_pay_overtakes(spark: SparkSession, source: str) -> DataFrame:
    """Count the industry peers each employer overtook or was overtaken by in pay, per year."""
    return employers.employer_pay_overtakes(Study(spark, source)["payroll"])
