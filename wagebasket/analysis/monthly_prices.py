"""Monthly price metrics per food category.

Windows partitioned by category hold one row per month, so the number of months bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.dates import month_number
from wagebasket.functions.decimals import pct_change, safe_divide
from wagebasket.operators.lookups import sum_by_key
from wagebasket.operators.periods import with_lag
from wagebasket.operators.skew import (
    cluster_parallelism,
    repartition_by_keys,
    transform_per_key,
    estimate_task_count,
)
from wagebasket.sources.cleaning import filter_valid_prices

CATEGORY_KEYS = ("category_code",)
CATEGORY_MONTH_KEYS = ("category_code", "month_start")
MIN_COMPLETE_YEARS = 3


def get_monthly_observations(price_obs: DataFrame, *required_columns: str) -> DataFrame:
    """Return valid observations with their ``month_start``, without deduplicating."""
    month_start = F.trunc("date_from", "month").alias("month_start")
    observations = filter_valid_prices(price_obs, *required_columns)
    return observations.select(
        "obs_id", "category_code", *required_columns, month_start, "value"
    )


def compute_monthly_totals(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the ``total`` and number of ``observations`` per category, month and extra keys."""
    grouped = observations.groupBy(*CATEGORY_MONTH_KEYS, *extra_keys)
    return grouped.agg(
        F.count("*").alias("observations"), F.sum("value").alias("total")
    )


def with_monthly_price(totals: DataFrame) -> DataFrame:
    """Add the rounded ``avg_price`` and ``month`` number to :func:`compute_monthly_totals` rows."""
    return totals.withColumns(
        {
            "avg_price": safe_divide("total", "observations", 2),
            "month": month_number("month_start"),
        }
    )


def compute_monthly_category_prices(price_obs: DataFrame) -> DataFrame:
    """Compute monthly prices per category, partitioned by category, using a count and one scan.

    The category-month key is salted with a hash of ``obs_id``, which avoids skew and colocates
    duplicates. Only the partial aggregates are shuffled again.
    """
    spark = price_obs.sparkSession
    observations = get_monthly_observations(price_obs)
    row_count = price_obs.count()
    num_partitions = estimate_task_count(spark, row_count)
    salted = observations.withColumn(
        "slice",
        F.pmod(F.xxhash64("obs_id"), num_partitions or cluster_parallelism(spark)),
    )
    deduplicated = repartition_by_keys(
        salted, [*CATEGORY_MONTH_KEYS, "slice"], num_partitions
    ).distinct()
    totals = compute_monthly_totals(deduplicated, "slice").drop("slice")
    totals = repartition_by_keys(
        totals, CATEGORY_KEYS, estimate_task_count(spark, row_count, light=True)
    )
    return with_monthly_price(
        sum_by_key(totals, CATEGORY_MONTH_KEYS, ["observations", "total"])
    )


def with_yoy_pct(monthly_prices: DataFrame) -> DataFrame:
    """Add ``yoy_pct``, the growth of ``avg_price`` from exactly twelve months earlier."""
    lagged = with_lag(
        monthly_prices, CATEGORY_KEYS, "month", ["avg_price"], 12, "year_ago_"
    )
    return lagged.withColumn("yoy_pct", pct_change("avg_price", "year_ago_avg_price"))


def monthly_price_inflation(price_obs: DataFrame) -> DataFrame:
    """Return monthly prices with their 1- and 12-month changes and trailing 12-month mean."""
    monthly_prices = compute_monthly_category_prices(price_obs)
    trailing_window = (
        Window.partitionBy(*CATEGORY_KEYS).orderBy("month").rangeBetween(-11, 0)
    )
    trailing_mean = safe_divide(
        F.sum("avg_price").over(trailing_window), F.count("*").over(trailing_window), 2
    )
    return with_yoy_pct(
        with_lag(monthly_prices, CATEGORY_KEYS, "month", ["avg_price"])
    ).select(
        *CATEGORY_MONTH_KEYS,
        "observations",
        "avg_price",
        pct_change("avg_price", "prev_avg_price").alias("mom_pct"),
        "yoy_pct",
        trailing_mean.alias("trailing_price"),
    )


def price_seasonality(
    price_obs: DataFrame, min_years: int = MIN_COMPLETE_YEARS
) -> DataFrame:
    """Compute each calendar month's median ratio to the yearly mean price, over complete years."""
    year_window = Window.partitionBy(*CATEGORY_KEYS, F.year("month_start"))
    year_total = F.sum("avg_price").over(year_window)
    ratios = compute_monthly_category_prices(price_obs).select(
        *CATEGORY_KEYS,
        F.month("month_start").alias("month_of_year"),
        F.count("*").over(year_window).alias("months"),
        ((F.col("avg_price") * 12).cast("double") / year_total.cast("double")).alias(
            "ratio"
        ),
    )
    return (
        ratios.filter(F.col("months") == 12)
        .groupBy(*CATEGORY_KEYS, "month_of_year")
        .agg(
            F.count("*").alias("complete_years"),
            F.median("ratio").alias("seasonal_factor"),
        )
        .filter(F.col("complete_years") >= min_years)
    )


def matched_outlet_price_index(price_obs: DataFrame) -> DataFrame:
    """Compute a chained price index per category from outlets with prices in consecutive months."""
    category_outlet_keys = [*CATEGORY_KEYS, "outlet_id"]

    def build_monthly_pairs(observations: DataFrame) -> DataFrame:
        outlet_prices = (
            observations.distinct()
            .groupBy(*category_outlet_keys, "month_start")
            .agg(F.avg(F.col("value").cast("double")).alias("price"))
            .withColumn("month", month_number("month_start"))
        )
        return with_lag(outlet_prices, category_outlet_keys, "month", ["price"])

    def compute_chained_index(pairs: DataFrame) -> DataFrame:
        log_ratio = F.log(F.col("price") / F.col("prev_price"))
        links = pairs.groupBy(*CATEGORY_MONTH_KEYS).agg(
            F.count("prev_price").alias("matched_outlets"),
            F.coalesce(F.avg(log_ratio), F.lit(0.0)).alias("log_link"),
        )
        log_index = F.sum("log_link").over(
            Window.partitionBy(*CATEGORY_KEYS).orderBy("month_start")
        )
        return links.select(
            *CATEGORY_MONTH_KEYS,
            "matched_outlets",
            F.exp("log_link").alias("link"),
            (100 * F.exp(log_index)).alias("price_index"),
        )

    return transform_per_key(
        get_monthly_observations(price_obs, "outlet_id"),
        CATEGORY_KEYS,
        lambda df: compute_chained_index(build_monthly_pairs(df)),
        for_hot=lambda df: compute_chained_index(
            transform_per_key(df, category_outlet_keys, build_monthly_pairs)
        ),
    )
