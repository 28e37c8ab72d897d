"""Compare the study's findings between the raw and cleaned versions of the data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.analysis import price_trends, price_wage_gaps, wage_trends

FINDING_KEYS = ("analysis", "branch", "foodstuff", "year")


def findings(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Union wage declines, lowest price growth and both price-wage gaps, with their ``measure``."""
    pairs = price_trends.price_pairs(price_trends.filter_to_wage_years(prices, wages))
    yearly = price_wage_gaps.yearly_wage_price(wages, prices)
    results = {
        "wage_declines": wage_trends.wage_declines(wages).selectExpr(
            "branch", "cur_year AS year", "salary_decrease_pct AS measure"
        ),
        "lowest_price_growth": price_trends.lowest_price_growth(pairs).selectExpr(
            "foodstuff", "end_year AS year", "price_decrease_pct AS measure"
        ),
        "price_wage_gap": price_wage_gaps.price_wage_gap(yearly).selectExpr(
            "foodstuff", "year", "raise_diff AS measure"
        ),
        "industry_price_wage_gap": price_wage_gaps.industry_price_wage_gap(
            wages, pairs
        ).selectExpr("branch", "foodstuff", "payroll_year AS year", "diff AS measure"),
    }
    labeled_results = (
        df.withColumn("analysis", F.lit(name)) for name, df in results.items()
    )
    return reduce(_union_by_name, labeled_results).select(*FINDING_KEYS, "measure")


def compare_findings(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Label the raw and clean :func:`findings` as ``confirmed``, ``vanished`` or ``emerged``."""
    datasets = {"raw_measure": raw, "clean_measure": clean}
    status = (
        F.when(F.col("clean_measure").isNull(), "vanished")
        .when(F.col("raw_measure").isNull(), "emerged")
        .otherwise("confirmed")
    )
    return (
        _union_by_name(
            *(df.withColumnRenamed("measure", name) for name, df in datasets.items())
        )
        .groupBy(*FINDING_KEYS)
        .agg(*(F.max(name).alias(name) for name in datasets))
        .withColumn("verdict", status)
    )


def _union_by_name(rows: DataFrame, more: DataFrame) -> DataFrame:
    return rows.unionByName(more, allowMissingColumns=True)
