"""Publish the marts and their views to the catalog, for analysts in other sessions.

Permanent views must be defined in SQL, so both views are redefined here over the published mart.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.concurrency import run_concurrently
from wagebasket.marts import wage_price
from wagebasket.storage.scratch import create_scratch_folder

_WAGES = "SELECT DISTINCT branch, payroll_year, avg_wage_per_branch AS wage FROM {mart}"

# For exact rounding, integer division truncates quotients to multiples of half the rounding unit.
VIEWS = {
    "wage_declines": f"""
        WITH paired AS (
            SELECT branch, payroll_year AS cur_year, wage AS salary_cur_year,
                lag(payroll_year) OVER series AS prev_year,
                lag(wage) OVER series AS salary_prev_year
            FROM ({_WAGES}) WHERE branch IS NOT NULL
            WINDOW series AS (PARTITION BY branch ORDER BY payroll_year)
        ), growth AS (
            SELECT *, try_cast(
                (20000 * (salary_cur_year - salary_prev_year)) DIV nullif(salary_prev_year, 0)
                * 0.005 AS DECIMAL(18, 2)) AS salary_decrease_pct
            FROM paired WHERE cur_year = prev_year + 1L
        )
        SELECT *, 'Decrease' AS salary_decrease FROM growth WHERE salary_decrease_pct < 0
        ORDER BY cur_year, salary_decrease_pct, branch
    """,
    "yearly_wage_price": f"""
        WITH years AS (
            SELECT payroll_year AS year, min(branch) AS carrier,
                cast((2 * sum(wage)) DIV nullif(count(wage), 0) * 0.5 AS DECIMAL(18, 0)) AS mean
            FROM ({_WAGES}) GROUP BY payroll_year
        )
        SELECT /*+ BROADCAST(years) */
            year, mean AS avg_slr_year, foodstuff, avg_price_year AS avg_price_per_year
        FROM {{mart}} JOIN years ON payroll_year = year AND branch <=> carrier
        WHERE avg_price_year IS NOT NULL
    """,
}

# Maps each published object to its (year, optional wage, measure) columns.
CONTROL_TOTAL_COLUMNS = {
    "wage_price_mart": ("payroll_year", "avg_wage_per_branch", "avg_price_year"),
    "gdp_growth": ("cur_year", None, "gdp_growth"),
    "wage_declines": ("cur_year", "salary_cur_year", "salary_decrease_pct"),
    "yearly_wage_price": ("year", "avg_slr_year", "avg_price_per_year"),
}


def publish(
    wages: DataFrame,
    prices: DataFrame,
    gdp_mart: DataFrame,
    database: str,
    database_dir: str | None = None,
) -> None:
    """Replace the two tables and two views in ``database``, leaving other objects unchanged.

    A new database is created in ``database_dir``, or in the warehouse by default. The wage and
    price mart is bucketed by ``branch``. Sessions that read a table before it was replaced must
    refresh it.
    """
    spark = wages.sparkSession
    mart_table = _qualified_name(database, "wage_price_mart")
    location_clause = (
        " LOCATION '{}'".format(database_dir.replace("'", r"\'"))
        if database_dir
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_qualified_name(database)}{location_clause}"
    )
    options = {"format": "parquet", "mode": "overwrite"}
    with create_scratch_folder(spark, "panels") as staging_dir:
        mart = wage_price.wage_price_mart(
            *wage_price.stage_panels(wages, prices, staging_dir)
        )
        bucketed_writer = mart.write.bucketBy(
            wage_price.BRANCH_BUCKETS, "branch"
        ).sortBy("branch")
        run_concurrently(
            spark,
            lambda: bucketed_writer.saveAsTable(mart_table, **options),
            lambda: gdp_mart.write.saveAsTable(
                _qualified_name(database, "gdp_growth"), **options
            ),
        )
    for name, query in VIEWS.items():
        view = _qualified_name(database, name)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query.format(mart=mart_table)}")


def published_totals(spark: SparkSession, database: str) -> DataFrame:
    """Compute the row count, wage sum and measure sum per published object and year."""

    def compute_totals(
        name: str, year_col: str, wage_col: str | None, measure_col: str
    ) -> DataFrame:
        is_view = (
            spark.catalog.getTable(_qualified_name(database, name)).tableType == "VIEW"
        )
        by_year = spark.table(_qualified_name(database, name)).groupBy(
            F.lit(name).alias("object_name"),
            F.lit("view" if is_view else "table").alias("object_type"),
            F.col(year_col).alias("year"),
        )
        return by_year.agg(
            F.count("*").alias("row_count"),
            F.sum(wage_col or F.lit(None)).cast("decimal(38,0)").alias("wage_total"),
            F.sum(measure_col).cast("decimal(38,2)").alias("measure_total"),
        )

    object_totals = (
        compute_totals(name, *columns)
        for name, columns in CONTROL_TOTAL_COLUMNS.items()
    )
    return reduce(DataFrame.union, object_totals)


def _qualified_name(*identifiers: str) -> str:
    return ".".join(
        "`{}`".format(identifier.replace("`", "``")) for identifier in identifiers
    )
