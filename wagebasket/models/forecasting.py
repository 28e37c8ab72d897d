"""Twelve-month price forecasts for each food category.

A category's log price is modelled as a level, a linear drift and annual seasonality. Drift and
seasonality are estimated from month-over-month changes and shrunk towards zero for short histories.
The level is an exponentially weighted mean of the detrended, seasonally adjusted log prices. All
estimates are computed from sums over the category's own months.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.monthly_prices import (
    CATEGORY_KEYS,
    compute_monthly_category_prices,
)
from wagebasket.defaults import PRICE_YEARS
from wagebasket.operators.periods import with_lag

# A month whose log price is this far from both neighbours is treated as a data entry error.
OUTLIER_LOG_THRESHOLD = math.log(1.5)

# Monthly log changes are clipped to this magnitude before fitting.
MAX_LOG_CHANGE = 0.3

# Shrinkage priors: pseudo-observations of zero change for the drift and for each seasonal term.
DRIFT_PRIOR_MONTHS = 48
SEASONAL_PRIOR_MONTHS = 4

# The weight of a month in the level estimate, relative to the following month.
LEVEL_DECAY = 0.75


def _fourier_terms(month: Column) -> list[Column]:
    angle = month * (2 * math.pi / 12)
    return [F.sin(angle), F.cos(angle)]


def price_forecast(price_obs: DataFrame, year: int = PRICE_YEARS[1]) -> DataFrame:
    """Forecast each month of ``year`` for categories with prices in the previous year.

    The model is fitted only on observations before ``year``. ``last_price`` is the latest monthly
    price in that history, and ``actual_price`` is the price observed in the forecast month, if any.
    """
    filtered_obs = price_obs.filter(
        F.col("date_from") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    )
    return _forecast(compute_monthly_category_prices(filtered_obs), year)


def _forecast(monthly_prices: DataFrame, year: int) -> DataFrame:
    """Fit and forecast. ``step`` counts months from January of ``year``; history is negative."""
    step, log_price = F.col("step"), F.col("log")
    fitted = _with_coefficients(
        _with_past_log_price(
            monthly_prices.withColumn("step", F.col("month") - 12 * year)
        )
    )
    trend_and_season = sum(
        F.col("terms")[i] * feature
        for i, feature in enumerate([step, *_fourier_terms(step)])
    )
    weight = F.when(log_price.isNotNull(), F.pow(LEVEL_DECAY, -step))
    actuals = F.collect_list(F.when(step >= 0, F.struct("step", "avg_price")))
    models = (
        fitted.groupBy(*CATEGORY_KEYS, "terms")
        .agg(
            F.try_divide(
                F.sum(weight * (log_price - trend_and_season)), F.sum(weight)
            ).alias("level"),
            F.max(F.when(step < 0, F.struct("step", "avg_price"))).alias("last"),
            F.map_from_entries(actuals).alias("actuals"),
        )
        .filter(F.col("last.step") >= -12)
    )
    return models.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(11)))).select(
        *CATEGORY_KEYS,
        F.make_date(F.lit(year), step + 1, F.lit(1)).alias("month_start"),
        F.col("last.avg_price").alias("last_price"),
        F.col("actuals")[step].alias("actual_price"),
        F.coalesce(F.exp(F.col("level") + trend_and_season), "last.avg_price").alias(
            "forecast_price"
        ),
    )


def _with_past_log_price(monthly_prices: DataFrame) -> DataFrame:
    """Add the ``log`` price for historical months, nulling outliers far from both neighbours."""
    month_window = Window.partitionBy(*CATEGORY_KEYS).orderBy("month")
    log_price = F.when(F.col("step") < 0, F.log("avg_price"))
    min_distance = F.least(
        *[
            F.abs(log_price - shift(log_price).over(month_window))
            for shift in (F.lag, F.lead)
        ]
    )
    return monthly_prices.withColumn(
        "log",
        F.when(F.coalesce(min_distance, F.lit(0)) < OUTLIER_LOG_THRESHOLD, log_price),
    )


def _with_coefficients(monthly_prices: DataFrame) -> DataFrame:
    """Add ``terms``: the category's monthly drift and its two Fourier coefficients."""
    category_window = Window.partitionBy(*CATEGORY_KEYS)
    step = F.col("step")
    log_change = F.col("log") - F.col("prev_log")
    clipped_change = F.signum(log_change) * F.least(
        F.abs(log_change), F.lit(MAX_LOG_CHANGE)
    )
    change_count = F.count(clipped_change).over(category_window)
    drift = F.sum(clipped_change).over(category_window) / (
        change_count + DRIFT_PRIOR_MONTHS
    )
    sum_of_squares = (1 - math.cos(2 * math.pi / 12)) * (
        change_count + SEASONAL_PRIOR_MONTHS
    )
    seasonal_coefs = [
        F.sum(clipped_change * (term - prev_term)).over(category_window)
        / sum_of_squares
        for term, prev_term in zip(_fourier_terms(step), _fourier_terms(step - 1))
    ]
    coefs = F.array(
        *[F.coalesce(coef, F.lit(0.0)) for coef in (drift, *seasonal_coefs)]
    )
    return with_lag(monthly_prices, CATEGORY_KEYS, "month", ["log"]).withColumn(
        "terms", coefs
    )
