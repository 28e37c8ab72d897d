"""GDP mart: year-on-year growth for the sovereign countries of one continent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.defaults import CONTINENT, DEPENDENCY_TERMS, GDP_YEARS
from wagebasket.functions.decimals import pct_change, round_decimal
from wagebasket.functions.text import contains_none, isin_ignore_case
from wagebasket.storage.tables import read_table, replace_table

SCHEMA = (
    "country string, gdp decimal(18,0), cur_year int, year_prev int, "
    "gdp_growth decimal(18,2), population_cur_y bigint, gini double"
)


def sovereign_economies(
    economies: DataFrame,
    countries: DataFrame,
    years: tuple[int, int] = GDP_YEARS,
    excluded_terms: Sequence[str] = DEPENDENCY_TERMS,
) -> DataFrame:
    """Return rows with a non-null GDP within ``years``, excluding dependent territories.

    The join on country name is case-insensitive. Duplicate names in ``countries`` produce duplicate
    output rows.
    """
    sovereign_states = countries.filter(
        contains_none("government_type", excluded_terms)
    ).select(F.lower("country").alias("state"), "continent")
    gdp_records = economies.filter(
        F.col("gdp").isNotNull() & F.col("year").between(*years)
    )
    return gdp_records.join(
        sovereign_states, F.lower("country") == F.col("state")
    ).select("country", "year", "gdp", "gini", "population", "continent")


def gdp_growth(economies: DataFrame, continent: str = CONTINENT) -> DataFrame:
    """Compute growth in unrounded GDP between consecutive years for each country in ``continent``.

    A country-year may have multiple rows, and each is compared with every row for the previous year.
    This requires a self-join, whereas the wage and price panels have unique keys and use a window.
    """
    previous_year = economies.select(
        "country", (F.col("year") + 1).alias("year"), F.col("gdp").alias("prev_gdp")
    )
    return (
        economies.filter(isin_ignore_case("continent", continent))
        .join(previous_year, ["country", "year"])
        .select(
            "country",
            round_decimal("gdp", 0).alias("gdp"),
            F.col("year").alias("cur_year"),
            (F.col("year") - 1).alias("year_prev"),
            pct_change("gdp", "prev_gdp").alias("gdp_growth"),
            F.col("population").alias("population_cur_y"),
            "gini",
        )
    )


def write_mart(mart: DataFrame, marts_dir: str) -> None:
    """Overwrite the GDP mart table."""
    replace_table(mart, f"{marts_dir}/gdp")


def read(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Read the GDP mart table."""
    return read_table(spark, f"{marts_dir}/gdp", SCHEMA)
