"""Correlations and regressions of industry wage and food price growth against GDP growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.gdp_effects import join_growth_with_gdp
from wagebasket.analysis.series import SERIES_KEYS, compute_series_growth
from wagebasket.operators.periods import join_yearly

REGRESSORS = ("gdp_pct", "prev_gdp_pct")


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def gdp_lag_correlations(
    wages: DataFrame, prices: DataFrame, yearly_gdp: DataFrame, min_years: int = 3
) -> DataFrame:
    """Return the Pearson correlation of each series' growth with GDP growth lagged 0 and 1 year."""
    stddev_product = F.stddev_pop("growth") * F.stddev_pop("gdp_pct")
    correlation = F.try_divide(F.covar_pop("growth", "gdp_pct"), stddev_product)
    return (
        join_growth_with_gdp(wages, prices, yearly_gdp)
        .groupBy(*SERIES_KEYS, "lag_years")
        .agg(
            F.count("*").alias("matched_years"),
            F.when(_varies("growth") & _varies("gdp_pct"), correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("matched_years") >= min_years)
    )


def gdp_growth_regression(
    wages: DataFrame, prices: DataFrame, yearly_gdp: DataFrame, min_years: int = 5
) -> DataFrame:
    """Fit an OLS regression of each series' growth on same-year and previous-year GDP growth.

    The two-regressor case has a closed-form solution, so all series are fitted in one aggregation.
    """
    joined = join_yearly(compute_series_growth(wages, prices), yearly_gdp.dropna())
    gdp, prev_gdp, growth = (
        F.col(name).cast("double") for name in (*REGRESSORS, "growth")
    )
    regressor_cov = F.covar_pop(gdp, prev_gdp)
    same_year_cov = F.covar_pop(growth, gdp)
    prev_year_cov = F.covar_pop(growth, prev_gdp)
    determinant = F.when(
        F.bool_or("off_line"), F.var_pop(gdp) * F.var_pop(prev_gdp) - regressor_cov**2
    )
    same_year_slope = F.try_divide(
        same_year_cov * F.var_pop(prev_gdp) - prev_year_cov * regressor_cov, determinant
    )
    prev_year_slope = F.try_divide(
        prev_year_cov * F.var_pop(gdp) - same_year_cov * regressor_cov, determinant
    )
    intercept = (
        F.avg(growth) - same_year_slope * F.avg(gdp) - prev_year_slope * F.avg(prev_gdp)
    )
    r_squared = F.try_divide(
        same_year_slope * same_year_cov + prev_year_slope * prev_year_cov,
        F.var_pop(growth),
    )
    return (
        joined.withColumn("off_line", _is_non_collinear(*REGRESSORS))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("fitted_years"),
            intercept.alias("intercept"),
            same_year_slope.alias("same_year_slope"),
            prev_year_slope.alias("prev_year_slope"),
            F.when(_varies("growth"), r_squared).alias("r_squared"),
        )
        .filter(F.col("fitted_years") >= min_years)
    )


def _is_non_collinear(x: str, y: str) -> Column:
    """Return whether a point lies off the line through the two extreme points of its series.

    The fit is unique if any point does. The check uses decimal arithmetic, because a floating-point
    determinant of collinear values is rarely exactly zero.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    first = F.min(F.struct(x, y)).over(series_window)
    last = F.max(F.struct(x, y)).over(series_window)
    dy, dx = last[y] - first[y], last[x] - first[x]
    return (F.col(x) - first[x]) * dy != (F.col(y) - first[y]) * dx
