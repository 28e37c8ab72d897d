"""Jobs that answer the five research questions."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wagebasket.analysis import (
    gdp_effects,
    price_trends,
    price_wage_gaps,
    purchasing,
    report,
    wage_trends,
)
from wagebasket.concurrency import run_concurrently
from wagebasket.defaults import PRICE_YEARS, STAPLES
from wagebasket.marts import panels, publishing
from wagebasket.marts.refresh import write_marts
from wagebasket.plans.study import Study, resolve_target_folder
from wagebasket.storage.tables import replace_view


def answer_research_questions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the marts, write all 18 analysis results, and return a total for each."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    write_marts(study.wages, study.prices, study.gdp_mart, target)
    return report.write_answers(spark, target, f"{target}/answers")


def answer_one_question(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the marts, answer each question in a separate run, and union the results."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    write_marts(study.wages, study.prices, study.gdp_mart, target)
    answer_question = partial(report.deliver_answer, spark, target, f"{target}/answers")
    tasks = (partial(answer_question, question) for question in report.QUESTIONS)
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def publish_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish both marts and both views to the catalog, and query totals from a new session.

    If ``database`` is omitted, a unique database name is generated.
    """
    study = Study(spark, source)
    if database is None:
        database = f"wagebasket_{uuid.uuid4().hex}"
        target = resolve_target_folder(spark, target)
    folder = target and f"{target}/{database}.db"
    publishing.publish(study.wages, study.prices, study.gdp_mart, database, folder)
    return publishing.published_totals(spark.newSession(), database)


def overall_wage_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean wage growth across industries from each year to the next available year."""
    return wage_trends.overall_wage_growth(Study(spark, source).wages)


def matched_wage_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute year-over-year mean wage growth, using only industries present in both years."""
    return wage_trends.matched_wage_growth(Study(spark, source).wages)


def total_wage_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each industry's wage growth over 21 years."""
    return wage_trends.total_wage_growth(Study(spark, source).wages)


def industry_wage_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute the direction and size of each industry's year-over-year wage change."""
    return wage_trends.industry_wage_trend(Study(spark, source).wages)


def wage_declines(spark: SparkSession, source: str) -> DataFrame:
    """Create the ``wage_declines`` view of the industries and years in which wages fell."""
    return replace_view(Study(spark, source).declines, "wage_declines")


def ranked_wage_declines(spark: SparkSession, source: str) -> DataFrame:
    """Return all wage declines, largest percentage decrease first."""
    return wage_trends.ranked_wage_declines(Study(spark, source).declines)


def declines_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Count the industries with a wage decline in each year."""
    return wage_trends.declines_per_year(Study(spark, source).declines)


def declines_per_industry(spark: SparkSession, source: str) -> DataFrame:
    """Count the years with a wage decline for each industry."""
    return wage_trends.declines_per_industry(Study(spark, source).declines)


def purchasing_power(spark: SparkSession, source: str) -> DataFrame:
    """Compute the litres of milk and kilograms of bread the mean wage bought in 2006 and 2018."""
    study = Study(spark, source)
    price_obs, categories, regions = study.tables("price_obs", "categories", "regions")
    staple_obs = panels.filter_observations(price_obs, categories, STAPLES, PRICE_YEARS)
    prices = panels.national_prices(
        panels.regional_prices(staple_obs, categories, regions)
    )
    return purchasing.purchasing_power(study.wages, prices)


def purchasing_power_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct ``quantity`` values from :func:`purchasing_power`."""
    return purchasing_power(spark, source).select("quantity").distinct()


def lowest_price_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return the single food and year with the lowest price growth."""
    price_pairs = price_trends.price_pairs(Study(spark, source).wage_year_prices)
    return price_trends.lowest_price_growth(price_pairs)


def total_price_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each food's price growth over 12 years."""
    return price_trends.total_price_growth(Study(spark, source).wage_year_prices)


def yearly_wage_price(spark: SparkSession, source: str) -> DataFrame:
    """Create the ``yearly_wage_price`` view, joining food prices to the mean wage by year."""
    return replace_view(Study(spark, source).yearly, "yearly_wage_price")


def price_wage_gap(spark: SparkSession, source: str) -> DataFrame:
    """Find foods and years where price growth exceeded mean wage growth by over 10 points."""
    return price_wage_gaps.price_wage_gap(Study(spark, source).yearly)


def industry_price_wage_gap(spark: SparkSession, source: str) -> DataFrame:
    """Find foods and years where price growth exceeded industry wage growth by over 10 points."""
    study = Study(spark, source)
    price_pairs = price_trends.price_pairs(study.prices)
    return price_wage_gaps.industry_price_wage_gap(study.wages, price_pairs)


def gdp_wage_same_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare GDP growth in boom years with wage growth in the same year."""
    study = Study(spark, source)
    return gdp_effects.gdp_wage_same_year(study.wages, study.booms)


def gdp_wage_next_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare GDP growth in boom years with wage growth in the following year."""
    study = Study(spark, source)
    return gdp_effects.gdp_wage_next_year(study.wages, study.booms)


def gdp_price_same_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare GDP growth in boom years with each food's price growth in the same year."""
    study = Study(spark, source)
    price_pairs = price_trends.price_pairs(study.wage_year_prices)
    return gdp_effects.gdp_price_same_year(price_pairs, study.booms)


def gdp_price_next_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare GDP growth in boom years with each food's price growth in the following year."""
    study = Study(spark, source)
    price_pairs = price_trends.price_pairs(study.wage_year_prices)
    return gdp_effects.gdp_price_next_year(price_pairs, study.booms)
