"""Single price observations: which look mistyped, how long prices hold, and samples to inspect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.dates import month_number
from wagebasket.functions.decimals import mean, pct_change, safe_divide
from wagebasket.operators import ranks
from wagebasket.operators.periods import align_periods
from wagebasket.operators.runs import equal_value_runs
from wagebasket.operators.skew import transform_per_key
from wagebasket.sources.cleaning import filter_valid_prices

CATEGORY_YEAR_KEYS = ("category_code", "year")
OUTLET_CATEGORY_KEYS = ("outlet_id", "category_code")


def get_yearly_observations(price_obs: DataFrame) -> DataFrame:
    """Usable observations, repeats included, dated by ``year``."""
    year = F.year("date_from").alias("year")
    return filter_valid_prices(price_obs).select(
        "obs_id", "category_code", year, "value"
    )


def price_outliers(
    price_obs: DataFrame, factor: int = 3, min_size: int = 5
) -> DataFrame:
    """Observations over ``factor`` times above or below their category's exact median of the year.

    Categories with fewer than ``min_size`` observations in a year are not judged.
    """

    def with_median(readings: DataFrame) -> DataFrame:
        ascending = Window.partitionBy(*CATEGORY_YEAR_KEYS).orderBy("value")
        group = ascending.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        placed = readings.distinct().withColumns(
            {"place": F.row_number().over(ascending), "size": F.count("*").over(group)}
        )
        off_centre = F.abs(F.col("size") + 1 - F.col("place") - F.col("place"))
        middle = F.when(off_centre <= 1, F.col("value"))
        median = ranks.midpoint(F.min(middle).over(group), F.max(middle).over(group))
        return placed.withColumn("median_price", median).drop("place")

    def with_hot_median(readings: DataFrame) -> DataFrame:
        once = readings.distinct()
        medians = (
            ranks.ranked_values(once, CATEGORY_YEAR_KEYS, "value")
            .groupBy(*CATEGORY_YEAR_KEYS)
            .agg(
                F.max("size").alias("size"), ranks.median("value").alias("median_price")
            )
        )
        # One row per hot group, and their number is bounded by the shuffle partitions.
        return once.join(F.broadcast(medians), list(CATEGORY_YEAR_KEYS))

    readings = get_yearly_observations(price_obs)
    readings = transform_per_key(
        readings, CATEGORY_YEAR_KEYS, with_median, with_hot_median, ["obs_id"]
    )
    high = F.col("value") > F.col("median_price") * factor
    low = F.col("value") * factor < F.col("median_price")
    return readings.filter((F.col("size") >= min_size) & (high | low)).select(
        "obs_id",
        *CATEGORY_YEAR_KEYS,
        "value",
        "median_price",
        F.when(high, "high").otherwise("low").alias("direction"),
    )


def price_spells(price_obs: DataFrame) -> DataFrame:
    """Each outlet's price history per category: one row for as long as a price held."""
    visits = filter_valid_prices(price_obs, "outlet_id")
    return equal_value_runs(
        visits, OUTLET_CATEGORY_KEYS, "date_from", "obs_id", "value"
    ).select(
        *OUTLET_CATEGORY_KEYS,
        F.col("run_no").alias("spell_no"),
        F.col("first_time").alias("first_date"),
        F.col("last_time").alias("last_date"),
        F.col("length").alias("observations"),
        F.col("value").alias("price"),
        pct_change("value", "prev_value").alias("change_pct"),
    )


def price_change_frequency(price_obs: DataFrame) -> DataFrame:
    """Per category and year, how often and how far outlets' prices moved from month to month.

    An outlet's price of a month is its last reading in it, so repeated deliveries don't matter.
    """

    def monthly_pairs(visits: DataFrame) -> DataFrame:
        last = F.max(F.struct("date_from", "obs_id", "value"))["value"].alias("price")
        months = visits.groupBy(
            *OUTLET_CATEGORY_KEYS, month_number("date_from").alias("month")
        ).agg(last)
        return align_periods(months, OUTLET_CATEGORY_KEYS, "month", ["price"])

    visits = filter_valid_prices(price_obs, "outlet_id").select(
        *OUTLET_CATEGORY_KEYS, "date_from", "obs_id", "value"
    )
    rose = F.col("price") > F.col("prev_price")
    fell = F.col("price") < F.col("prev_price")
    return (
        transform_per_key(visits, OUTLET_CATEGORY_KEYS, monthly_pairs)
        .withColumn("change", pct_change("price", "prev_price"))
        .groupBy(
            "category_code", F.floor(F.col("month") / 12).cast("int").alias("year")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(rose).alias("rises"),
            F.count_if(fell).alias("falls"),
            safe_divide(F.count_if(rose | fell), F.count("*"), 2, times=100).alias(
                "change_share_pct"
            ),
            mean(F.when(rose, F.col("change")), 2).alias("avg_rise_pct"),
            mean(F.when(fell, F.col("change")), 2).alias("avg_fall_pct"),
        )
    )


def stratified_price_sample(
    price_obs: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """A simple random sample of every category and year, with the weights that undo it.

    Observations are drawn in the order of a hash of their id, so a rerun draws the same ones
    however the data is laid out.
    """
    draw = Window.partitionBy(*CATEGORY_YEAR_KEYS).orderBy(
        F.xxhash64(F.lit(seed), "obs_id"), "obs_id"
    )

    def drawn(readings: DataFrame) -> DataFrame:
        numbered = readings.withColumn("draw", F.row_number().over(draw))
        return numbered.filter(F.col("draw") <= per_stratum)

    def sample(readings: DataFrame) -> DataFrame:
        stratum = draw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return drawn(
            readings.distinct().withColumn("count", F.count("*").over(stratum))
        )

    def sample_hot_strata(readings: DataFrame) -> DataFrame:
        # With nothing but a rank in the window, each task passes on only its own first draws.
        once = readings.distinct()
        return drawn(once).join(
            once.groupBy(*CATEGORY_YEAR_KEYS).count(), list(CATEGORY_YEAR_KEYS)
        )

    readings = get_yearly_observations(price_obs)
    return transform_per_key(
        readings, CATEGORY_YEAR_KEYS, sample, sample_hot_strata, ["obs_id"]
    ).select(
        "obs_id",
        *CATEGORY_YEAR_KEYS,
        "value",
        F.col("count").alias("stratum_size"),
        (F.col("count") / F.least("count", F.lit(per_stratum))).alias("weight"),
    )
