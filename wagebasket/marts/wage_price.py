"""The wage and price mart: industry wages joined to food prices by year.

The mart has one row per industry, year and food, so it is many times larger than its two input
panels. Transformations run on the panels wherever possible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.concurrency import run_concurrently
from wagebasket.defaults import MAX_BRANCH_LENGTH
from wagebasket.functions.text import enforce_max_length, isin_ignore_case
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.periods import join_yearly
from wagebasket.operators.skew import repartition_by_keys, estimate_task_count
from wagebasket.storage.files import Folder
from wagebasket.storage.scratch import create_scratch_folder, stage
from wagebasket.storage.tables import (
    is_table_committed,
    read_table,
    replace_partitions,
    replace_table,
)

COLUMNS = (
    "branch",
    "payroll_year",
    "avg_wage_per_branch",
    "foodstuff",
    "avg_price_year",
)
WAGES_SCHEMA = "branch string, payroll_year int, avg_wage_per_branch decimal(18,0)"
STORED_SCHEMA = (
    f"{WAGES_SCHEMA}, foodstuff string, avg_price_year decimal(18,2), branch_bucket int"
)

# Stored marts must be rebuilt when this changes.
BRANCH_BUCKETS = 16


def _path(marts_dir: str) -> str:
    return f"{marts_dir}/wage_price"


def _wage_panel_path(marts_dir: str) -> str:
    """Return a hidden path inside the mart, so overwriting the mart also removes the panel."""
    return f"{_path(marts_dir)}/_panels/wages"


def _branch_bucket(branch: Column) -> Column:
    """Hash the branch to a bucket, ignoring case. Raw names are unsafe in partition paths."""
    return F.pmod(F.hash(F.lower(branch)), F.lit(BRANCH_BUCKETS))


def pad_price_years(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the dated prices, plus a null-price row for each wage year that has no prices."""
    dated_prices = prices.filter(F.col("year").isNotNull())
    wage_years = wages.select(F.col("payroll_year").alias("year")).distinct()
    missing_years = join_yearly(
        wage_years, dated_prices.select("year").distinct(), "left_anti"
    )
    return dated_prices.unionByName(missing_years, allowMissingColumns=True)


def wage_price_mart(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each wage to every price of its year, or to a single null price if there are none.

    A left join could only broadcast the prices, which grow with the data. Padding them first allows
    an inner join, which can broadcast the small wage panel instead.
    """
    same_year = F.col("year").eqNullSafe(F.col("payroll_year"))
    return (
        pad_price_years(wages, prices)
        .join(broadcast_if_small(wages), same_year)
        .select(*COLUMNS)
    )


def stage_panels(
    wages: DataFrame, prices: DataFrame, staging_dir: str
) -> list[DataFrame]:
    """Materialize both panels in ``staging_dir``, failing if a branch name is too long."""
    validated_wages = wages.withColumn(
        "branch", enforce_max_length("branch", MAX_BRANCH_LENGTH)
    )
    return run_concurrently(
        wages.sparkSession,
        lambda: stage(validated_wages, f"{staging_dir}/wages"),
        lambda: stage(prices, f"{staging_dir}/prices"),
    )


def store(wages: DataFrame, prices: DataFrame, marts_dir: str) -> None:
    """Overwrite the stored mart, partitioned by branch bucket.

    The panels are materialized and validated before the existing mart is modified.
    """
    with create_scratch_folder(wages.sparkSession, "panels") as staging_dir:
        store_staged(*stage_panels(wages, prices, staging_dir), marts_dir)


def store_staged(wages: DataFrame, prices: DataFrame, marts_dir: str) -> None:
    """Overwrite the mart like :func:`store`, using panels returned by :func:`stage_panels`."""
    # Size tasks by output rows: each task sorts what it writes, one row per price and branch.
    estimated_rows = prices.count() * wages.select("branch").distinct().count()
    if num_partitions := estimate_task_count(
        wages.sparkSession, estimated_rows, light=True
    ):
        prices = repartition_by_keys(prices, ["foodstuff", "year"], num_partitions)
    bucketed = wage_price_mart(wages, prices).withColumn(
        "branch_bucket", _branch_bucket(F.col("branch"))
    )
    replace_table(bucketed, _path(marts_dir), "branch_bucket")
    replace_table(wages, _wage_panel_path(marts_dir))


def store_years(
    wages: DataFrame, prices: DataFrame, marts_dir: str, overwrite_all: bool = False
) -> None:
    """Overwrite the year partitions present in ``wages``, or the entire mart if ``overwrite_all``.

    Files are sorted by branch bucket, so lookups can skip most data using column statistics.
    """
    with create_scratch_folder(wages.sparkSession, "panels") as staging_dir:
        mart = wage_price_mart(*stage_panels(wages, prices, staging_dir))
        bucketed = mart.withColumn("branch_bucket", _branch_bucket(F.col("branch")))
        sorted_mart = bucketed.sortWithinPartitions("payroll_year", "branch_bucket")
        write_fn = replace_table if overwrite_all else replace_partitions
        write_fn(sorted_mart, _path(marts_dir), "payroll_year")


def is_full_build(spark: SparkSession, marts_dir: str) -> bool:
    """Return whether the mart was written by :func:`store` rather than :func:`store_years`."""
    return Folder(spark, _path(marts_dir)).last_match("branch_bucket=*") is not None


def read(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Read the stored mart."""
    return read_table(spark, _path(marts_dir), STORED_SCHEMA).select(*COLUMNS)


def lookup(spark: SparkSession, marts_dir: str, branches: Sequence[str]) -> DataFrame:
    """Read the rows for the given branches (case-insensitive), scanning only their buckets."""
    in_bucket = F.col("branch_bucket").isin(
        [_branch_bucket(F.lit(name)) for name in branches]
    )
    stored = read_table(spark, _path(marts_dir), STORED_SCHEMA)
    return stored.filter(in_bucket & isin_ignore_case("branch", *branches)).select(
        *COLUMNS
    )


def read_wages(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Read the wage panel that the stored mart was built from.

    A full build stores a copy of the panel. Otherwise it is derived from the mart's wage columns.
    """
    if is_table_committed(spark, _wage_panel_path(marts_dir)):
        return read_table(spark, _wage_panel_path(marts_dir), WAGES_SCHEMA)
    return (
        read(spark, marts_dir)
        .select("branch", "payroll_year", "avg_wage_per_branch")
        .distinct()
    )


def read_prices(spark: SparkSession, marts_dir: str, wages: DataFrame) -> DataFrame:
    """Read the price panel from the stored mart, given its wage panel ``wages``.

    A year's prices are repeated for every branch. Selecting one representative branch per year
    limits the scan to those branches' buckets and avoids a shuffle.
    """
    representative = F.min(
        F.struct(_branch_bucket(F.col("branch")).alias("bucket"), "branch")
    ).alias("carrier")
    branch_by_year = wages.groupBy(F.col("payroll_year").alias("year")).agg(
        representative
    )
    buckets = branch_by_year.agg(F.collect_set("carrier.bucket")).first()[0]
    stored = read_table(spark, _path(marts_dir), STORED_SCHEMA)
    pruned = stored.filter(F.col("branch_bucket").isin(buckets))
    return (
        join_yearly(pruned.withColumnRenamed("payroll_year", "year"), branch_by_year)
        .filter(F.col("branch").eqNullSafe(F.col("carrier.branch")))
        .select("foodstuff", "year", "avg_price_year")
        .dropna(how="all", subset=["foodstuff", "avg_price_year"])
    )


def with_changes(
    mart: DataFrame, old_wages: DataFrame, old_prices: DataFrame
) -> DataFrame:
    """Label each row ``inserted``, ``updated`` or ``unchanged`` relative to the previous panels."""
    wage_lookup = old_wages.withColumn("found", F.lit(True)).alias("wage")
    price_lookup = (
        pad_price_years(old_wages, old_prices)
        .withColumn("found", F.lit(True))
        .alias("price")
    )

    def matches(new_col: str, old_col: str) -> Column:
        return F.col(f"new.{new_col}").eqNullSafe(F.col(old_col))

    same_wage_key = matches("branch", "wage.branch") & matches(
        "payroll_year", "wage.payroll_year"
    )
    same_price_key = matches("foodstuff", "price.foodstuff") & matches(
        "payroll_year", "price.year"
    )
    same_wage = matches("avg_wage_per_branch", "wage.avg_wage_per_branch")
    same_price = matches("avg_price_year", "price.avg_price_year")
    change_type = (
        F.when(F.col("wage.found").isNull() | F.col("price.found").isNull(), "inserted")
        .when(same_wage & same_price, "unchanged")
        .otherwise("updated")
    )
    return (
        mart.alias("new")
        .join(price_lookup, same_price_key, "left")
        .join(broadcast_if_small(wage_lookup), same_wage_key, "left")
        .select("new.*", change_type.alias("change"))
    )
