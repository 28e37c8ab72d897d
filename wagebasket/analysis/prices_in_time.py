"""Compare wages and prices at a finer grain than the year, using as-of and interval joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.shelf_prices import OUTLET_CATEGORY_KEYS
from wagebasket.defaults import STAPLES, WAGE_TYPE
from wagebasket.functions.dates import quarter_start
from wagebasket.functions.decimals import mean, pct_change, safe_divide
from wagebasket.functions.text import isin_ignore_case
from wagebasket.marts.panels import join_named_regions
from wagebasket.operators.asof import asof_join
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.intervals import overlap_join
from wagebasket.operators.overlap_totals import overlap_totals
from wagebasket.operators.skew import (
    repartition_by_row_count,
    transform_per_key,
    skewed_lookup,
)
from wagebasket.sources.cleaning import filter_valid_prices, filter_valid_wages
from wagebasket.storage.scratch import stage

# A price expires after this many days unless a later observation supersedes it first.
MAX_VALIDITY_DAYS = 90

PAY_PERIOD_KEYS = ("payroll_year", "payroll_quarter")
VALIDITY_COLUMNS = ("date_from", "date_until")


def prices_known_at_report(
    payroll: DataFrame,
    employers: DataFrame,
    regions: DataFrame,
    price_obs: DataFrame,
    categories: DataFrame,
    foods: Sequence[str] = STAPLES,
) -> DataFrame:
    """Join each wage report to each food's latest price in the employer's region as of load time.

    Only observations loaded by the report's ``loaded_at`` are used, so later loads never change a
    row. The latest is selected by date, then id. ``quantity`` is the number of units the wage buys.
    """
    wages = payroll.filter(
        (F.col("value_type_code") == WAGE_TYPE) & (F.col("value") > 0)
    )
    wages = wages.select(
        "payroll_id", "employer_id", F.col("value").alias("wage"), "loaded_at"
    )
    employer_regions = join_named_regions(employers, regions).select(
        "employer_id", "region"
    )
    reports = stage(
        skewed_lookup(wages, employer_regions, ["employer_id"], DataFrame.distinct)
    )
    report_foods = reports.withColumn("foodstuff", F.explode(F.lit(list(foods))))
    prices = join_named_regions(
        _filter_to_foods(filter_valid_prices(price_obs), categories, foods), regions
    )
    price_columns = ["date_from", "obs_id", "value"]
    joined = asof_join(
        report_foods,
        prices,
        ["region", "foodstuff"],
        "loaded_at",
        price_columns,
        pick="greatest",
    )
    return joined.select(
        *("payroll_id", "foodstuff", "region", "wage", "obs_id"),
        F.col("date_from").alias("price_date"),
        F.col("value").alias("price"),
        safe_divide("wage", "value", 0).alias("quantity"),
    )


def build_price_intervals(
    price_obs: DataFrame,
    max_days: int = MAX_VALIDITY_DAYS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build ``[date_from, date_until)`` price validity intervals per outlet and category.

    A price is valid until it is superseded or ``max_days`` have passed. Same-day observations are
    deduplicated by keeping the highest id, which also supplies the ``extra_columns``.
    """

    def build_intervals(observations: DataFrame) -> DataFrame:
        next_obs_date = F.lead("date_from").over(
            Window.partitionBy(*OUTLET_CATEGORY_KEYS).orderBy("date_from")
        )
        return (
            observations.groupBy(*OUTLET_CATEGORY_KEYS, "date_from")
            .agg(
                *(
                    F.max_by(name, "obs_id").alias(name)
                    for name in ("price", *extra_columns)
                )
            )
            .withColumn(
                "date_until", F.least(next_obs_date, F.date_add("date_from", max_days))
            )
        )

    observations = filter_valid_prices(price_obs, "outlet_id").withColumn(
        "price", F.col("value")
    )
    return transform_per_key(
        observations.select(
            *OUTLET_CATEGORY_KEYS, "date_from", "obs_id", "price", *extra_columns
        ),
        OUTLET_CATEGORY_KEYS,
        build_intervals,
    )


def build_pay_periods(payroll: DataFrame) -> DataFrame:
    """Return ``avg_wage``, ``period_from`` and ``period_until`` for each quarter with wage data."""
    period_start = quarter_start(*PAY_PERIOD_KEYS)
    wages = filter_valid_wages(payroll, "payroll_quarter").select(
        "payroll_id", *PAY_PERIOD_KEYS, "value"
    )
    return (
        repartition_by_row_count(wages, ["payroll_id"])
        .distinct()
        .groupBy(*PAY_PERIOD_KEYS)
        .agg(mean("value", 0).alias("avg_wage"))
        .withColumns(
            {"period_from": period_start, "period_until": F.add_months(period_start, 3)}
        )
        .filter(F.col("period_from").isNotNull())
    )


def pay_period_prices(
    price_obs: DataFrame, payroll: DataFrame, max_days: int = MAX_VALIDITY_DAYS
) -> DataFrame:
    """Compute the time-weighted mean price per category and pay period.

    Each price from :func:`build_price_intervals` is weighted by the days it overlaps the period.
    ``quantity`` is the number of units the period's mean wage buys at the mean price.
    """
    prices = build_price_intervals(price_obs, max_days)
    periods = stage(build_pay_periods(payroll))
    overlaps = overlap_join(
        prices, periods, [], VALIDITY_COLUMNS, ("period_from", "period_until"), max_days
    )
    outlet_days = F.sum("overlap")
    return (
        overlaps.groupBy("category_code", *PAY_PERIOD_KEYS)
        .agg(
            F.count("*").alias("observations"),
            outlet_days.alias("outlet_days"),
            safe_divide(F.sum(F.col("price") * F.col("overlap")), outlet_days, 2).alias(
                "avg_price"
            ),
            F.max("avg_wage").alias("avg_wage"),
        )
        .withColumn("quantity", safe_divide("avg_wage", "avg_price", 0))
    )


def outlet_basket_prices(
    price_obs: DataFrame,
    categories: DataFrame,
    foods: tuple[str, str] = STAPLES,
    max_days: int = MAX_VALIDITY_DAYS,
) -> DataFrame:
    """Sum the prices of two ``foods`` per outlet for every interval in which both are valid.

    A food that an outlet sells under several category codes produces one row per code.
    """
    food_codes = _get_food_codes(categories, foods)
    food_obs = price_obs.join(
        broadcast_if_small(food_codes), "category_code", "left_semi"
    )
    intervals = stage(
        _filter_to_foods(build_price_intervals(food_obs, max_days), categories, foods)
    )

    def select_food_intervals(food: str, prefix: str) -> DataFrame:
        food_intervals = intervals.filter(F.col("foodstuff") == food).select(
            *OUTLET_CATEGORY_KEYS, "price", *VALIDITY_COLUMNS
        )
        prefixed_columns = (
            f"{prefix}_{suffix}" for suffix in ("code", "price", "from", "until")
        )
        return food_intervals.toDF("outlet_id", *prefixed_columns)

    join_inputs = select_food_intervals(foods[0], "first"), select_food_intervals(
        foods[1], "second"
    )
    interval_columns = ("first_from", "first_until"), ("second_from", "second_until")
    return overlap_join(
        *join_inputs, ["outlet_id"], *interval_columns, max_days
    ).select(
        *("outlet_id", "first_code", "second_code"),
        F.greatest("first_from", "second_from").alias("first_date"),
        F.col("overlap").alias("days"),
        (F.col("first_price") + F.col("second_price")).alias("basket_price"),
    )


def compute_competitor_prices(
    price_obs: DataFrame, max_days: int = MAX_VALIDITY_DAYS
) -> DataFrame:
    """Return :func:`build_price_intervals` rows with their ``days`` and mean competitor price.

    ``rivals`` counts the other outlets' overlapping price intervals in the same category.
    ``rival_price`` is their mean price weighted by days of overlap, or null if there are none.
    """
    days = F.datediff("date_until", "date_from")
    prices = stage(build_price_intervals(price_obs, max_days).withColumn("days", days))
    market_totals = overlap_totals(
        prices, prices, ["category_code"], VALIDITY_COLUMNS, VALIDITY_COLUMNS, ["price"]
    )
    # Intervals for one outlet and category never overlap, so only the self-match is subtracted.
    competitor_total = F.col("price_total") - F.col("price") * F.col("days")
    return market_totals.select(
        *prices.columns,
        (F.col("overlapping") - 1).alias("rivals"),
        safe_divide(competitor_total, F.col("overlap") - F.col("days"), 2).alias(
            "rival_price"
        ),
    )


def outlet_price_premiums(
    price_obs: DataFrame, max_days: int = MAX_VALIDITY_DAYS
) -> DataFrame:
    """Compute each outlet's price premium over competitors for the same foods on the same days.

    Yearly means would make an outlet look expensive if it was surveyed late in an inflationary year
    or in a high-price season. A price counts toward the ``year`` it was observed in, provided it
    has competitors in :func:`compute_competitor_prices`. ``premium_pct`` compares the cost of one
    unit on each of the ``days``. ``dearer_days_pct``, the share of those days priced above the
    competitor mean, is robust to data entry errors.
    """
    days = F.col("days")
    price = F.col("price")
    competitor_price = F.col("rival_price")
    higher_price_days = F.sum(F.when(price > competitor_price, days).otherwise(0))
    return (
        compute_competitor_prices(price_obs, max_days)
        .filter(F.col("rivals") > 0)
        .groupBy("outlet_id", F.year("date_from").alias("year"))
        .agg(
            F.count("*").alias("prices"),
            F.sum("rivals").alias("comparisons"),
            F.sum(days).alias("days"),
            pct_change(F.sum(price * days), F.sum(competitor_price * days)).alias(
                "premium_pct"
            ),
            safe_divide(higher_price_days, F.sum(days), 2, times=100).alias(
                "dearer_days_pct"
            ),
        )
    )


def _get_food_codes(categories: DataFrame, foods: Sequence[str]) -> DataFrame:
    """Map category codes to ``foods`` by case-insensitive name, keeping the caller's spelling."""
    matched_foods = F.array_compact(
        F.array(*(F.when(isin_ignore_case("name", food), food) for food in foods))
    )
    matched_categories = categories.filter(isin_ignore_case("name", *foods))
    return matched_categories.select(
        F.col("code").alias("category_code"),
        F.explode(matched_foods).alias("foodstuff"),
    )


def _filter_to_foods(
    df: DataFrame, categories: DataFrame, foods: Sequence[str]
) -> DataFrame:
    return df.join(
        broadcast_if_small(_get_food_codes(categories, foods)), "category_code"
    )
