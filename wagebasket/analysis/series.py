"""Wages and prices as yearly time series with a common schema, for analyses that apply to both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.functions.decimals import pct_change, round_decimal
from wagebasket.functions.nulls import not_null
from wagebasket.operators.periods import align_periods

SERIES_KEYS = ("panel", "entity")


def build_positive_series(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Union wages and prices into yearly series, keeping only positive values.

    Returns ``panel`` (wage or price), ``entity`` (industry or food name), ``year`` and ``value``.
    """

    def to_series(
        panel: str, df: DataFrame, entity_col: str, year_col: str, value_col: str
    ) -> DataFrame:
        projected = df.select(
            F.lit(panel), entity_col, year_col, round_decimal(value_col, 2)
        )
        return projected.toDF(*SERIES_KEYS, "year", "value")

    combined = to_series(
        "wage", wages, "branch", "payroll_year", "avg_wage_per_branch"
    ).union(to_series("price", prices, "foodstuff", "year", "avg_price_year"))
    return combined.filter(not_null("entity", "year") & (F.col("value") > 0))


def compute_series_growth(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute ``growth`` between consecutive years of each :func:`build_positive_series` series."""
    pairs = align_periods(
        build_positive_series(wages, prices), SERIES_KEYS, "year", ["value"]
    )
    return pairs.select(
        *SERIES_KEYS, "year", pct_change("value", "prev_value").alias("growth")
    )
