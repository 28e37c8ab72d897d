"""Data quality audits for the marts: exclusions, gaps, bias, reporting delays and revisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.series import SERIES_KEYS, build_positive_series
from wagebasket.defaults import CONTINENT, DEPENDENCY_TERMS, GDP_YEARS
from wagebasket.functions.decimals import (
    pct_change,
    safe_divide,
    round_decimal,
    trend_label,
)
from wagebasket.functions.text import contains_none, isin_ignore_case
from wagebasket.marts import panels
from wagebasket.marts.revisions import revised_versions
from wagebasket.operators import ranks
from wagebasket.operators.lookups import sum_by_key
from wagebasket.operators.periods import with_lag
from wagebasket.operators.skew import (
    repartition_by_keys,
    transform_per_key,
    estimate_task_count,
)


def economy_exclusions(
    economies: DataFrame,
    countries: DataFrame,
    years: tuple[int, int] = GDP_YEARS,
    excluded_terms: Sequence[str] = DEPENDENCY_TERMS,
    continent: str = CONTINENT,
) -> DataFrame:
    """Count each country's yearly rows by outcome: included in the GDP mart or first rule failed."""
    is_sovereign = contains_none("government_type", excluded_terms)
    country_flags = countries.groupBy(F.lower("country").alias("listed")).agg(
        F.bool_or(is_sovereign).alias("sovereign"),
        (F.count_if(is_sovereign & isin_ignore_case("continent", continent)) > 0).alias(
            "on_continent"
        ),
    )
    yearly_counts = economies.groupBy(
        "country", F.isnotnull("gdp").alias("has_gdp"), "year"
    ).count()
    outcome = (
        F.when(F.col("listed").isNull(), "unknown_country")
        .when(~F.col("sovereign"), "not_sovereign")
        .when(~F.col("has_gdp"), "no_gdp")
        .when(F.col("year").isNull() | ~F.col("year").between(*years), "outside_years")
        .when(~F.col("on_continent"), f"not_{continent.lower()}")
        .when(F.col("prev_year").between(*years), "in_mart")
        .otherwise("no_previous_year")
    )
    return (
        with_lag(yearly_counts, ["country", "has_gdp"], "year", [])
        .join(country_flags, F.lower("country") == F.col("listed"), "left")
        .groupBy("country", outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"))
    )


def panel_gaps(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ranges of missing years between consecutive positive values in each series."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    candidate_gaps = build_positive_series(wages, prices).select(
        *SERIES_KEYS,
        (F.lag("year").over(series_window) + 1).alias("first_missing_year"),
        (F.col("year") - 1).alias("last_missing_year"),
        F.lag("value").over(series_window).alias("value_before"),
        F.col("value").alias("value_after"),
    )
    return candidate_gaps.filter(
        F.col("first_missing_year") <= F.col("last_missing_year")
    )


def price_mean_audit(
    price_obs: DataFrame, categories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return each national price's row counts and bias against the pooled mean of clean values."""
    is_valid = F.col("value") > 0
    measures = {
        "row_count": F.sum("count"),
        "repeated_rows": F.sum(F.col("count") - 1),
        "unusable_rows": F.sum(F.when(is_valid, 0).otherwise(F.col("count"))),
        "clean_total": F.sum(F.when(is_valid, F.col("value"))),
        "clean_count": F.count_if(is_valid),
        "total": F.sum(F.col("value") * F.col("count")),
    }

    def aggregate_by_price_keys(df: DataFrame) -> DataFrame:
        occurrence_counts = df.groupBy(*df.columns).count()
        return occurrence_counts.groupBy(*panels.PRICE_KEYS).agg(
            *[measure.alias(name) for name, measure in measures.items()]
        )

    dated_df = price_obs.filter(F.col("date_from").isNotNull()).select(
        "obs_id",
        "category_code",
        "region_code",
        F.year("date_from").alias("year"),
        "value",
    )
    num_partitions = estimate_task_count(
        price_obs.sparkSession, dated_df.count(), light=True
    )
    totals = transform_per_key(
        dated_df, panels.PRICE_KEYS, aggregate_by_price_keys, hot_by=["obs_id"]
    )
    category_totals = repartition_by_keys(
        panels.join_named_regions(totals, regions), ["category_code"], num_partitions
    )
    food_totals = repartition_by_keys(
        panels.with_food(category_totals, categories), ["food", "year"], num_partitions
    )
    return (
        sum_by_key(food_totals, ["food", "year", "region"], list(measures))
        .groupBy(F.col("food").alias("foodstuff"), "year")
        .agg(
            safe_divide(F.sum(panels.row_mean("year", 2)), F.count("*"), 2).alias(
                "avg_price_year"
            ),
            F.count("*").alias("region_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("repeated_rows").alias("repeated_rows"),
            F.sum("unusable_rows").alias("unusable_rows"),
            safe_divide(F.sum("clean_total"), F.sum("clean_count"), 2).alias(
                "pooled_price"
            ),
        )
        .withColumn("bias_pct", pct_change("avg_price_year", "pooled_price"))
    )


def wage_vintages(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Return each industry's yearly wage as of the end of each year in which reports were loaded."""
    keys = ["branch", "payroll_year"]
    dated_df = payroll.filter(F.col("payroll_year").isNotNull())
    vintages = dated_df.withColumn("vintage_year", F.year("loaded_at"))
    totals = panels.with_branch(
        panels.wage_totals(vintages, "vintage_year"), industries
    )
    vintage_totals = sum_by_key(totals, [*keys, "vintage_year"], panels.MEASURES)
    cumulative_window = Window.partitionBy(*keys).orderBy("vintage_year")
    cumulative_count = F.sum("row_count").over(cumulative_window)
    return vintage_totals.select(
        *keys,
        "vintage_year",
        cumulative_count.alias("reports"),
        safe_divide(F.sum("total").over(cumulative_window), cumulative_count, 0).alias(
            "avg_wage"
        ),
    ).withColumn(
        "wage_change",
        round_decimal(F.col("avg_wage") - F.lag("avg_wage").over(cumulative_window), 0),
    )


def reporting_delays(payroll: DataFrame, price_obs: DataFrame) -> DataFrame:
    """Return exact percentiles and the maximum of the load delay in days, per source and year.

    Delay is measured from quarter end for payroll reports and from the observation date for
    prices. Use it to decide when a year's data is final and to set the late-arrival threshold.
    """
    year = F.col("payroll_year")
    quarter = F.col("payroll_quarter")
    is_valid_period = year.between(1, 9999) & quarter.between(1, 4)
    quarter_end = F.when(
        is_valid_period, F.last_day(F.make_date(year, quarter * 3, F.lit(1)))
    )

    def compute_delays(
        source: str, df: DataFrame, id_col: str, event_date: Column
    ) -> DataFrame:
        deduplicated_df = df.select(
            id_col, F.year(event_date), F.datediff("loaded_at", event_date)
        ).distinct()
        return deduplicated_df.toDF("id", "year", "days").withColumn(
            "source", F.lit(source)
        )

    delays = compute_delays("payroll", payroll, "payroll_id", quarter_end).union(
        compute_delays("price_obs", price_obs, "obs_id", F.col("date_from"))
    )
    return (
        ranks.ranked_values(delays, ["source", "year"], "days")
        .groupBy("source", "year")
        .agg(
            F.sum("ties").alias("row_count"),
            *[ranks.percentile("days", p).alias(f"p{p}_days") for p in (50, 90, 99)],
            F.max("days").alias("max_days"),
        )
    )


def wage_revision_impact(
    payroll: DataFrame, revisions: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compare each industry's wage and trend before and after revisions, flagging changed trends.

    Payroll is scanned once. Unrevised reports count toward both the before and after totals,
    originals of revised reports only toward before, and their latest revisions only toward after.
    """
    has_year = F.col("payroll_year").isNotNull()
    revised_ids = revisions.select(
        "payroll_id", F.lit("before").alias("side")
    ).distinct()
    originals = (
        panels.industry_reports(payroll.filter(has_year))
        .select("payroll_id", "value_type_code", "value", *panels.WAGE_KEYS)
        .distinct()
        .join(revised_ids, "payroll_id", "left")
    )
    latest_revisions = revised_versions(revisions).filter(has_year & ~F.col("deleted"))
    reports = originals.unionByName(
        latest_revisions.withColumn("side", F.lit("after")).select(*originals.columns)
    )
    sides = ("before", "after")
    applicable_sides = F.when(F.col("side").isNull(), F.lit(list(sides))).otherwise(
        F.array("side")
    )
    totals = panels.wage_totals(reports, "side").withColumn(
        "side", F.explode(applicable_sides)
    )
    wages = panels.wages_from_totals(totals, industries, "side")
    wage = F.col("avg_wage_per_branch")
    pivoted_df = wages.groupBy("branch", "payroll_year").agg(
        *[F.max(F.when(F.col("side") == side, wage)).alias(side) for side in sides]
    )
    trend_before, trend_after = (
        F.when(
            F.col("branch").isNotNull(), trend_label(pct_change(side, f"prev_{side}"))
        )
        for side in sides
    )
    return (
        with_lag(pivoted_df, ["branch"], "payroll_year", sides)
        .select(
            "branch",
            "payroll_year",
            F.col("before").alias("wage_before"),
            F.col("after").alias("wage_after"),
            round_decimal(F.col("after") - F.col("before"), 0).alias("wage_change"),
            trend_before.alias("trend_before"),
            trend_after.alias("trend_after"),
        )
        .withColumn(
            "overturned",
            F.coalesce(F.col("trend_before") != F.col("trend_after"), F.lit(False)),
        )
    )
