"""Deduplicated price observations, enriched with food and region names and partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.marts.panels import with_region
from wagebasket.operators.lookups import names_by_code
from wagebasket.operators.skew import skewed_lookup
from wagebasket.storage.tables import read_table, replace_table

COLUMNS = ("obs_id", "food", "region", "year", "date_from", "outlet_id", "value")
SCHEMA = (
    "obs_id bigint, food string, region string, year int, date_from date, outlet_id bigint, "
    "value decimal(18,2)"
)


def enrich_observations(
    price_obs: DataFrame, categories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Deduplicate redelivered rows and add ``food``, ``region`` and ``year``; keep all other rows.

    The category lookup grows with the data, and the observations are skewed toward a few foods.
    """
    food_names = names_by_code(categories, "category_code", "food")
    observations = price_obs.drop("loaded_at")
    deduplicated = skewed_lookup(
        observations, food_names, ["category_code"], DataFrame.distinct, ["obs_id"]
    )
    enriched = with_region(deduplicated, regions)
    return enriched.withColumn("year", F.year("date_from")).select(*COLUMNS)


def write_observations(observations: DataFrame, path: str) -> None:
    """Overwrite the observations, partitioned by year. Undated rows get their own partition."""
    replace_table(observations, path, "year")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored observations. Filtering on ``year`` enables partition pruning."""
    return read_table(spark, path, SCHEMA).select(*COLUMNS)
