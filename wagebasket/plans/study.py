"""Lazy access to the source tables at one location and the panels derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wagebasket.analysis import gdp_effects, price_trends, price_wage_gaps, wage_trends
from wagebasket.concurrency import run_concurrently
from wagebasket.marts import gdp, panels
from wagebasket.sources.readers import read_source
from wagebasket.storage.scratch import create_scratch_folder


class Study:
    """Expose source tables by name (``study["payroll"]``) and lazy derived plans as properties."""

    def __init__(self, spark: SparkSession, source: str):
        self._spark, self._source = spark, source
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(self._spark, self._source, name)
        return self._tables[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Load source tables concurrently, since each schema check triggers a Spark job."""
        return run_concurrently(
            self._spark, *[lambda name=name: self[name] for name in names]
        )

    @property
    def code_lists(self) -> list[DataFrame]:
        """The industry, category and region lookup tables."""
        return self.tables("industries", "categories", "regions")

    @cached_property
    def wages(self) -> DataFrame:
        """The wage panel."""
        return panels.industry_wages(*self.tables("payroll", "industries"))

    @cached_property
    def regional(self) -> DataFrame:
        """The regional price panel."""
        return panels.regional_prices(
            *self.tables("price_obs", "categories", "regions")
        )

    @cached_property
    def prices(self) -> DataFrame:
        """The national price panel."""
        return panels.national_prices(self.regional)

    @cached_property
    def wage_year_prices(self) -> DataFrame:
        """The national price panel, filtered to years with wage data."""
        return price_trends.filter_to_wage_years(self.prices, self.wages)

    @cached_property
    def declines(self) -> DataFrame:
        """The industries and years in which wages fell."""
        return wage_trends.wage_declines(self.wages)

    @cached_property
    def yearly(self) -> DataFrame:
        """The national prices joined to the mean wage by year."""
        return price_wage_gaps.yearly_wage_price(self.wages, self.prices)

    @cached_property
    def sovereign(self) -> DataFrame:
        """The yearly economic indicators of sovereign countries."""
        return gdp.sovereign_economies(*self.tables("economies", "countries"))

    @cached_property
    def gdp_mart(self) -> DataFrame:
        """The GDP mart."""
        return gdp.gdp_growth(self.sovereign)

    @cached_property
    def booms(self) -> DataFrame:
        """The home country's years of strong GDP growth."""
        return gdp_effects.booms(self.gdp_mart)

    @cached_property
    def yearly_gdp(self) -> DataFrame:
        """The home country's GDP growth, one row per year."""
        return gdp_effects.get_yearly_gdp_growth(self.gdp_mart)


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return the job's output folder: ``target`` if given, otherwise a new scratch folder."""
    return target or create_scratch_folder(spark, "output").path
