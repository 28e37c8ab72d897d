"""Full refresh of both marts, with control totals to verify the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.concurrency import run_concurrently
from wagebasket.marts import gdp, wage_price


def write_marts(
    wages: DataFrame, prices: DataFrame, gdp_mart: DataFrame, marts_dir: str
) -> None:
    """Overwrite both marts. No previous output is read, so an interrupted run is safe to retry."""
    run_concurrently(
        wages.sparkSession,
        lambda: wage_price.store(wages, prices, marts_dir),
        lambda: gdp.write_mart(gdp_mart, marts_dir),
    )


def control_totals(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Compute the row count and the sums of both measures per stored mart and year."""

    def compute_totals(
        name: str, mart: DataFrame, year_col: str, **measures: tuple[str, int]
    ) -> DataFrame:
        return mart.groupBy(
            F.lit(name).alias("mart"), F.col(year_col).alias("year")
        ).agg(
            F.count("*").alias("row_count"),
            *[
                F.sum(measure_col).cast(f"decimal(38,{scale})").alias(total_col)
                for total_col, (measure_col, scale) in measures.items()
            ],
        )

    wage_price_totals = compute_totals(
        "wage_price",
        wage_price.read(spark, marts_dir),
        "payroll_year",
        wage_total=("avg_wage_per_branch", 0),
        price_total=("avg_price_year", 2),
    )
    gdp_totals = compute_totals(
        "gdp",
        gdp.read(spark, marts_dir),
        "cur_year",
        gdp_total=("gdp", 0),
        growth_total=("gdp_growth", 2),
    )
    all_totals = wage_price_totals.unionByName(gdp_totals, allowMissingColumns=True)
    return all_totals.orderBy("mart", "year")
