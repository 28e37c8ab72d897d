"""Structural break detection for food category price trends.

First, a cleaned price path is built per category. Rolling medians remove transient spikes (data
entry errors and promotions) from each outlet's prices. Only within-outlet changes are chained, so
changes in the outlet sample do not shift the path. The path is then seasonally adjusted by
subtracting each calendar month's typical change.

Next, a moving Chow test at each month compares separate linear fits for the preceding and following
years with a pooled fit. A break is reported where the improvement in fit is both large and a local
maximum, and the difference between the two fits is practically and statistically significant.

Shelf prices are sticky, so residuals are autocorrelated over many months and their variance is a
poor measure of uncertainty. Significance is therefore assessed against a random walk with the
category's own monthly noise, which is the worst case for such persistence.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagebasket.analysis.monthly_prices import CATEGORY_KEYS
from wagebasket.functions.dates import month_number
from wagebasket.operators.skew import transform_per_key
from wagebasket.sources.cleaning import filter_valid_prices

# Observed months used to fit the trend on each side of a break. Fewer are allowed near the ends of
# a series, but with less than nine months seasonality would be mistaken for a trend.
SIDE_MONTHS = 12
MIN_SIDE_MONTHS = 9

# Log distance from the rolling median that marks a data entry error (5 readings) or spike (3 months).
OUTLIER_LOG_THRESHOLD = math.log(3)
SPIKE_LOG_THRESHOLD = 0.05

# Floor on the residual and noise standard deviations, so scores stay finite on noise-free data.
MIN_NOISE_STDDEV = 0.002

# Minimum F statistic for the two-segment fit against the pooled fit.
MIN_GAIN = 25

# Level shifts weigh less than slope changes, because one outlet's repricing can cause a false one.
STEP_WEIGHT = 2 / 3

OUTLET_KEYS = (*CATEGORY_KEYS, "outlet_id")


def price_trend_breaks(
    price_obs: DataFrame, min_change_pct: float = 5.0, min_score: float = 18.0
) -> DataFrame:
    """Return a row with ``status`` "break" per category and ``break_month`` (start of a new trend).

    Every other category with a valid price gets one row with null metrics. Its status is "no break",
    or "too short" if outlet prices can't be tracked over twice :data:`MIN_SIDE_MONTHS` months.

    ``trend_before_pct`` and ``trend_after_pct`` are annual rates, and ``level_shift_pct`` is the
    jump between the two trends. The rate difference or level shift must reach ``min_change_pct``.
    ``score`` is a weighted sum of the squared z-scores of the slope change and the level shift. At
    the default ``min_score``, the false positive rate on ten-year series is below 5%. ``outlets``
    is the mean outlet count per month.
    """
    trend_change = F.abs(F.col("trend_after_pct") - F.col("trend_before_pct"))
    meets_min_change = (
        F.greatest(trend_change, F.abs("level_shift_pct")) >= min_change_pct
    )
    is_significant = (F.col("gain") >= MIN_GAIN) & (F.col("score") >= min_score)

    def detect_breaks(changes: DataFrame) -> DataFrame:
        break_stats = _with_break_statistics(
            _with_noise(_price_path(_category_changes(changes)))
        )
        return _select_breaks(break_stats, meets_min_change & is_significant)

    month = month_number("date_from").alias("month")
    log_price = F.log("value").alias("log")
    return transform_per_key(
        filter_valid_prices(price_obs).select(*OUTLET_KEYS, month, log_price),
        CATEGORY_KEYS,
        lambda readings: detect_breaks(_outlet_changes(readings)),
        for_hot=lambda readings: detect_breaks(
            transform_per_key(readings, OUTLET_KEYS, _outlet_changes)
        ),
    )


def _outlet_changes(readings: DataFrame) -> DataFrame:
    """Compute each outlet's log price ``change`` since its previous observed month, ``earlier``.

    Outliers and transient spikes are removed, and readings are deduplicated within each month.
    Readings without an outlet can't be tracked; one is kept per month so that their category still
    appears in the output.
    """
    log_price = F.col("log")
    reading_window = Window.partitionBy(*OUTLET_KEYS).orderBy("month", "log")
    month_window = Window.partitionBy(*OUTLET_KEYS).orderBy("month")
    window_values = F.array_sort(
        F.array(
            *(F.lead(log_price, offset).over(reading_window) for offset in range(-2, 3))
        )
    )
    non_null_count = F.size(F.array_compact("around"))
    median_low, median_high = (
        F.get("around", ((non_null_count - offset) / 2).cast("int"))
        for offset in (1, 0)
    )
    prev_log = F.lag(log_price).over(month_window)
    next_log = F.lead(log_price).over(month_window)
    clamped = _within(log_price, prev_log, next_log)
    # A jump at either end of a series becomes null, since there is no way to tell if it persists.
    despiked = F.when(F.abs(log_price - clamped) < SPIKE_LOG_THRESHOLD, log_price).when(
        (prev_log + next_log).isNotNull(), clamped
    )
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    last_known = F.last(
        F.when(log_price.isNotNull(), F.struct("month", log_price)), True
    ).over(preceding_window)
    return (
        readings.withColumn("log", F.when(F.col("outlet_id").isNotNull(), log_price))
        .distinct()
        .withColumn("around", window_values)
        .groupBy(*OUTLET_KEYS, "month")
        .agg(
            F.avg(
                F.when(
                    log_price.between(
                        median_low - OUTLIER_LOG_THRESHOLD,
                        median_high + OUTLIER_LOG_THRESHOLD,
                    ),
                    log_price,
                )
            ).alias("log")
        )
        .withColumn("log", F.when(log_price.isNotNull(), despiked))
        .withColumn("last", F.when(log_price.isNotNull(), last_known))
        .selectExpr(
            *CATEGORY_KEYS, "month", "last.month AS earlier", "log - last.log AS change"
        )
    )


def _category_changes(changes: DataFrame) -> DataFrame:
    """Compute the mean ``change`` since the category's previous month and its ``outlets`` count.

    Only outlets with the shortest gap between observations are used. If that gap starts before the
    category's previous month, the change is prorated.
    """
    by_gap = changes.groupBy(*CATEGORY_KEYS, "month", "earlier").agg(
        F.avg("change").alias("change"), F.count("change").alias("outlets")
    )
    month = F.col("month")
    gap_fraction = (month - F.lag(month).over(_category_month_window())) / (
        month - F.col("best.earlier")
    )
    return (
        by_gap.groupBy(*CATEGORY_KEYS, "month")
        .agg(F.max(F.struct("earlier", "change", "outlets")).alias("best"))
        .select(
            *CATEGORY_KEYS,
            "month",
            (F.col("best.change") * gap_fraction).alias("change"),
            "best.outlets",
        )
    )


def _price_path(changes: DataFrame) -> DataFrame:
    """Add the seasonally adjusted log price ``path``; null for months that cannot be chained.

    A calendar month's typical change is its median across years, which is robust to a single break.
    With two years of data, it is the category's median change clamped between the two values. A
    change observed only once is clamped to the range spanned by the adjacent months' changes and
    the change needed for the year to sum to zero.
    """
    category_window = Window.partitionBy(*CATEGORY_KEYS)
    month_of_year = F.pmod("month", 12)
    season_window = Window.partitionBy(*CATEGORY_KEYS, month_of_year)
    year_count = F.count("change").over(season_window)
    category_median = F.median("change").over(category_window)
    min_change = F.min("change").over(season_window)
    max_change = F.max("change").over(season_window)
    month_median = F.median("change").over(season_window)
    weight = F.col("weight")
    multi_year_estimate = F.when(year_count > 2, month_median).when(
        year_count == 2, _within(category_median, min_change, max_change)
    )
    balancing_change = -F.sum(weight * F.col("usual")).over(category_window)
    adjacent_changes = (
        F.lead("change", offset).over(_category_month_window()) for offset in (-1, 1)
    )
    single_year_estimate = F.when(
        F.col("change").isNotNull(),
        _within(F.col("change"), balancing_change, *adjacent_changes),
    )
    drift = F.sum(weight * F.col("usual")).over(category_window) / F.sum(weight).over(
        category_window
    )
    seasonal_component = F.sum(weight * F.col("seasonal")).over(
        category_window.orderBy(month_of_year)
    )
    cumulative_change = F.coalesce(
        F.sum("change").over(_category_month_window()), F.lit(0.0)
    )
    is_linked = F.coalesce(
        "change", F.lead("change").over(_category_month_window())
    ).isNotNull()
    return (
        changes.withColumns(
            {
                "usual": multi_year_estimate,
                "weight": 1 / F.count("*").over(season_window),
            }
        )
        .withColumn("single", single_year_estimate)
        .withColumn(
            "usual",
            F.coalesce("usual", F.max("single").over(season_window), category_median),
        )
        .withColumn("seasonal", F.col("usual") - drift)
        .withColumn("path", F.when(is_linked, cumulative_change - seasonal_component))
    )


def _fit_line(*segments: str) -> tuple[Column, Column, Column]:
    """Fit a least-squares line from the sufficient statistics in the ``segments`` columns.

    Returns the slope, the fitted value half a month before the current month, and the sum of
    squared errors.
    """
    n, x, y, xx, xy, yy = (
        sum(F.col(segment)[i] for segment in segments) for i in range(6)
    )
    slope = (xy - x * y / n) / (xx - x * x / n)
    sse = yy - y * y / n - slope * (xy - x * y / n)
    return slope, y / n + slope * (F.col("month") - 0.5 - x / n), sse


def _inverse_outlet_count() -> Column:
    return F.try_divide(F.lit(1), "outlets")


def _with_noise(paths: DataFrame) -> DataFrame:
    """Add ``noise``: the variance of one outlet's monthly change, excluding the current month.

    It is estimated from second differences, which are unaffected by a linear trend.
    """
    category_window = Window.partitionBy(*CATEGORY_KEYS)
    path, lag_1, lag_2 = (
        F.lag("path", offset).over(_category_month_window()) for offset in range(3)
    )
    variance_scale = _inverse_outlet_count() + F.lag(_inverse_outlet_count()).over(
        _category_month_window()
    )
    scaled_squared_diff = (path - 2 * lag_1 + lag_2) ** 2 / variance_scale
    excluded_window = _category_month_window().rowsBetween(0, 1)
    remaining_sum = F.sum("wobble").over(category_window) - F.coalesce(
        F.sum("wobble").over(excluded_window), F.lit(0.0)
    )
    remaining_count = F.count("wobble").over(category_window) - F.count("wobble").over(
        excluded_window
    )
    return paths.withColumn("wobble", scaled_squared_diff).withColumn(
        "noise", F.try_divide(remaining_sum, remaining_count)
    )


def _with_break_statistics(paths: DataFrame) -> DataFrame:
    """Compute break statistics for each month; null where either segment has too few months."""
    x = F.when(F.col("path").isNotNull(), F.col("month").cast("double"))
    y = F.col("path")

    def segment_sums(start: int, end: int) -> Column:
        segment_window = _category_month_window().rowsBetween(start, end)
        terms = (x, y, x * x, x * y, y * y, F.col("outlets"), _inverse_outlet_count())
        return F.array(
            F.count(y).over(segment_window),
            *(F.sum(term).over(segment_window) for term in terms),
        )

    def to_percent(log_change: Column) -> Column:
        return 100 * F.expm1(log_change)

    old, new = F.col("old"), F.col("new")
    old_slope, old_level, old_sse = _fit_line("old")
    new_slope, new_level, new_sse = _fit_line("new")
    num_points = old[0] + new[0]
    residual_variance = F.greatest(
        (old_sse + new_sse) / (num_points - 4), F.lit(MIN_NOISE_STDDEV**2)
    )
    f_statistic = (
        F.rint(
            50 * (_fit_line("old", "new")[2] - old_sse - new_sse) / residual_variance
        )
        / 100
    )
    # The denominators are the slope and endpoint variances of lines fitted to a random walk.
    slope_term = (new_slope - old_slope) ** 2 / (6 / 5 / old[0] + 6 / 5 / new[0])
    level_term = (new_level - old_level) ** 2 / (2 / 15 * num_points)
    noise_variance = F.greatest(
        F.col("noise") * (old[7] + new[7]) / num_points, F.lit(MIN_NOISE_STDDEV**2)
    )
    metrics = {
        "trend_before_pct": to_percent(12 * old_slope),
        "trend_after_pct": to_percent(12 * new_slope),
        "level_shift_pct": to_percent(new_level - old_level),
        "score": (slope_term + STEP_WEIGHT * level_term) / noise_variance,
        "outlets": (old[6] + new[6]) / num_points,
    }
    can_test = y.isNotNull() & (F.least(old[0], new[0]) >= MIN_SIDE_MONTHS)
    segments = {
        "old": segment_sums(-SIDE_MONTHS, -1),
        "new": segment_sums(0, SIDE_MONTHS - 1),
    }
    return paths.withColumns(segments).select(
        *CATEGORY_KEYS,
        "month",
        F.when(can_test, f_statistic).alias("gain"),
        F.expr("make_date(floor(month / 12), pmod(month, 12) + 1, 1)").alias(
            "break_month"
        ),
        *(
            F.when(can_test, F.rint(100 * metrics[name]) / 100).alias(name)
            for name in metrics
        ),
    )


def _select_breaks(break_stats: DataFrame, meets_thresholds: Column) -> DataFrame:
    """Select local ``gain`` maxima that meet the thresholds, or one placeholder row per category."""
    gain = F.col("gain")
    category_window = Window.partitionBy(*CATEGORY_KEYS)

    def max_gain(start: int, end: int) -> Column:
        return F.coalesce(
            F.max(gain).over(_category_month_window().rowsBetween(start, end)),
            F.lit(-1.0),
        )

    is_peak = (gain > max_gain(2 - SIDE_MONTHS, -1)) & (
        gain >= max_gain(1, SIDE_MONTHS - 2)
    )
    is_break = F.col("is_break")
    output_columns = break_stats.drop(*CATEGORY_KEYS, "month", "gain").columns
    is_placeholder = ~F.max(is_break).over(category_window) & (
        F.col("month") == F.min("month").over(category_window)
    )
    placeholder_status = F.when(
        F.count(gain).over(category_window) > 0, "no break"
    ).otherwise("too short")
    return (
        break_stats.withColumn(
            "is_break", F.coalesce(is_peak & meets_thresholds, F.lit(False))
        )
        .select(
            *CATEGORY_KEYS,
            F.when(is_break, "break")
            .when(is_placeholder, placeholder_status)
            .alias("status"),
            *(F.when(is_break, F.col(name)).alias(name) for name in output_columns),
        )
        .filter(F.col("status").isNotNull())
    )


def _within(value: Column, *bounds: Column) -> Column:
    return F.greatest(F.least(*bounds), F.least(F.greatest(*bounds), value))


def _category_month_window() -> WindowSpec:
    return Window.partitionBy(*CATEGORY_KEYS).orderBy("month")
