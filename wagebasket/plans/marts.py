"""Jobs that build the panels and the two data marts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wagebasket.marts import gdp, refresh, wage_price
from wagebasket.marts.incremental import IncrementalMart
from wagebasket.plans.study import Study, resolve_target_folder

LOOKED_UP_BRANCHES = ("Building trades", "Schools and tutoring")
LOAD_CUTOFFS = (datetime(2018, 1, 1), datetime(2019, 1, 1))


def industry_wages(spark: SparkSession, source: str) -> DataFrame:
    """Return the average wage per industry and year."""
    return Study(spark, source).wages


def regional_prices(spark: SparkSession, source: str) -> DataFrame:
    """Return the average price per food, year and region."""
    return Study(spark, source).regional


def national_prices(spark: SparkSession, source: str) -> DataFrame:
    """Return the national price per food and year, weighting all regions equally."""
    return Study(spark, source).prices


def sovereign_economies(spark: SparkSession, source: str) -> DataFrame:
    """Return the GDP, Gini index, population and continent of sovereign countries."""
    return Study(spark, source).sovereign


def wage_price_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the wage and price mart and read it back."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    wage_price.store(study.wages, study.prices, target)
    return wage_price.read(spark, target)


def gdp_growth(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the GDP mart and read it back."""
    target = resolve_target_folder(spark, target)
    gdp.write_mart(Study(spark, source).gdp_mart, target)
    return gdp.read(spark, target)


def build_marts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild both marts from the seven source tables and return their yearly control totals."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    refresh.write_marts(study.wages, study.prices, study.gdp_mart, target)
    return refresh.control_totals(spark, target)


def branch_lookup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    branches: Sequence[str] = LOOKED_UP_BRANCHES,
) -> DataFrame:
    """Write the wage and price mart, then look up the given industries without a full scan."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    wage_price.store(study.wages, study.prices, target)
    return wage_price.lookup(spark, target, branches)


def incremental_mart_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Build the mart from the rows loaded before the first cutoff, then merge the later loads.

    Returns the final mart, with each row's change status relative to the initial load. Rerunning
    on the same target ingests the rows loaded since the previous run.
    """
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    mart = IncrementalMart(spark, target, *study.code_lists)
    fact_tables = study.tables("payroll", "price_obs")
    mart.advance(*fact_tables, until=cutoffs[0])
    initial_panels = mart.snapshot("first")
    for cutoff in [*cutoffs[1:], datetime.max]:
        mart.advance(*fact_tables, until=cutoff)
    return wage_price.with_changes(mart.read(), *initial_panels)
