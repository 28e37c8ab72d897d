"""Fast approximate aggregations using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.analysis.shelf_prices import CATEGORY_YEAR_KEYS, get_yearly_observations
from wagebasket.functions.decimals import safe_divide
from wagebasket.marts.panels import WAGE_KEYS, join_named_regions, with_branch
from wagebasket.operators.periods import join_yearly
from wagebasket.operators.skew import transform_per_key
from wagebasket.sources.cleaning import filter_valid_wages

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A sketch retains 2**SKETCH_BITS hashes: exact up to that cardinality, about 0.8% error above it.
SKETCH_BITS = 14


def get_branch_reports(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Return the ``branch``, ``payroll_year`` and ``value`` of valid, deduplicated wage reports."""
    reports = filter_valid_wages(payroll, "industry_branch_code")
    deduplicated = reports.select("payroll_id", *WAGE_KEYS, "value").distinct()
    return with_branch(deduplicated, industries).select(
        "branch", "payroll_year", "value"
    )


def approx_wage_quantiles(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of reported wages per industry and year."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_branch_reports(payroll, industries)
        .groupBy("branch", "payroll_year")
        .agg(
            F.count("*").alias("reports"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_median_purchasing_power(
    price_obs: DataFrame, payroll: DataFrame
) -> DataFrame:
    """Estimate the units that the median wage buys at the median price, per category and year."""
    median = F.percentile_approx("value", 0.5, QUANTILE_ACCURACY)

    def compute_median_prices(observations: DataFrame) -> DataFrame:
        grouped = observations.distinct().groupBy(*CATEGORY_YEAR_KEYS)
        return grouped.agg(
            F.count("*").alias("observations"), median.alias("median_price")
        )

    wages = (
        filter_valid_wages(payroll)
        .select("payroll_id", F.col("payroll_year").alias("year"), "value")
        .distinct()
        .groupBy("year")
        .agg(median.alias("median_wage"))
    )
    prices = transform_per_key(
        get_yearly_observations(price_obs),
        CATEGORY_YEAR_KEYS,
        compute_median_prices,
        hot_by=["obs_id"],
    )
    return join_yearly(prices, wages).select(
        *CATEGORY_YEAR_KEYS,
        "observations",
        "median_price",
        "median_wage",
        safe_divide("median_wage", "median_price", 0).alias("quantity"),
    )


def approx_outlet_coverage(price_obs: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimate distinct outlets and categories per region and year, with subtotals and a total.

    Observations are aggregated once into outlet and category sketches; only the sketches are joined
    to region names and rolled up. A theta sketch retains the smallest hashes, so its estimate is
    independent of row order and partitioning.
    """
    distinct_cols = {"outlets": "outlet_id", "food_categories": "category_code"}
    sketches = [
        F.theta_sketch_agg(id_col, SKETCH_BITS).alias(name)
        for name, id_col in distinct_cols.items()
    ]
    merged_sketches = {
        name: F.theta_union_agg(name, SKETCH_BITS) for name in distinct_cols
    }
    grouping_levels = F.lit(["region_year", "region", "year", "all"])
    region_sketches = (
        price_obs.filter(F.col("date_from").isNotNull())
        .groupBy("region_code", F.year("date_from").alias("year"))
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    return (
        join_named_regions(region_sketches, regions)
        .cube("region", "year")
        .agg(
            grouping_levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("row_count").alias("row_count"),
            *[
                F.theta_sketch_estimate(sketch).alias(name)
                for name, sketch in merged_sketches.items()
            ],
        )
        .select("level", "region", "year", "row_count", *distinct_cols)
    )
