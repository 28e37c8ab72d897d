"""Filters that select valid source rows for the detailed analyses.

The marts use the sources as is. Row-level analyses of prices or reports first drop invalid values
and deduplicate redelivered rows. Rows that share an id are identical in all columns, so callers
deduplicate with ``distinct()`` after selecting their columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.defaults import WAGE_TYPE
from wagebasket.functions.nulls import not_null


def filter_valid_prices(price_obs: DataFrame, *required_cols: str) -> DataFrame:
    """Keep observations with a positive price and non-null category, date and ``required_cols``."""
    return _filter_valid_rows(price_obs, "category_code", "date_from", *required_cols)


def filter_valid_reports(payroll: DataFrame, *required_cols: str) -> DataFrame:
    """Keep reports of any type with a positive value and non-null year and ``required_cols``."""
    return _filter_valid_rows(payroll, "payroll_year", *required_cols)


def filter_valid_wages(payroll: DataFrame, *required_cols: str) -> DataFrame:
    """Keep wage reports that pass :func:`filter_valid_reports`."""
    return filter_valid_reports(
        payroll.filter(F.col("value_type_code") == WAGE_TYPE), *required_cols
    )


def _filter_valid_rows(df: DataFrame, *required_cols: str) -> DataFrame:
    return df.filter((F.col("value") > 0) & not_null(*required_cols))
