"""Exact ranks and order statistics of groups that are too large for one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.nulls import not_null

# Each band has a relative width of about 0.4%, so all 18-digit decimals fit in 22,000 bands.
BANDS_PER_LOG_UNIT = 256


def band_of(value_col: str) -> Column:
    """Return the value's log-scale band index, which is monotonically non-decreasing."""
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row of rank statistics per group and distinct value.

    ``ties`` counts rows with that value, ``below`` counts rows with a smaller value and ``size`` is
    the group's row count. Rows with a null key or value are dropped. The cumulative count is
    computed in two levels, within each band and then over the band totals, so no task processes a
    whole group.
    """
    counts_df = (
        df.filter(not_null(*keys, value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", band_of(value_col))
    )
    window = Window.partitionBy(*keys)
    bands_df = (
        counts_df.groupBy(*keys, "band")
        .agg(F.sum("ties").alias("ties"))
        .select(
            *keys,
            "band",
            (F.sum("ties").over(window.orderBy("band")) - F.col("ties")).alias(
                "in_lower_bands"
            ),
            F.sum("ties").over(window).alias("size"),
        )
    )
    below_in_band = F.sum("ties").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    ) - F.col("ties")
    # An inner join would push a filter into only one use of the counts, and compute them twice.
    return counts_df.join(bands_df, [*keys, "band"], "left").select(
        *keys,
        value_col,
        "ties",
        (F.col("in_lower_bands") + below_in_band).alias("below"),
        "size",
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`ranked_values` to the lowest value with ``percent``% of rows at or below it."""
    meets_threshold = (F.col("below") + F.col("ties")) * 100 >= F.col("size") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate :func:`ranked_values` to the exact median of a decimal column with scale 2."""
    upper_median = F.max(F.when(F.col("below") * 2 <= F.col("size"), F.col(value_col)))
    return midpoint(percentile(value_col, 50), upper_median)


def midpoint(low: Column, high: Column) -> Column:
    """Return the exact mean of two decimals with scale 2."""
    return ((low + high) * Decimal("0.5")).cast("decimal(19,3)")


def gini(value_col: str) -> Column:
    """Aggregate :func:`ranked_values` to the Gini index of positive values, from 0 to 100.

    In the sum of pairwise differences, each value is added once per smaller row and subtracted
    once per larger row, so the pairs are never materialised.
    """
    amount = F.col(value_col) * F.col("ties")
    above = F.col("size") - F.col("below") - F.col("ties")
    pairwise_diff_sum = F.sum(amount * (F.col("below") - above)).cast("double")
    return 100 * pairwise_diff_sum / (F.sum(amount).cast("double") * F.max("size"))
