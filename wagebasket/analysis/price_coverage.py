"""Detect gaps in price survey coverage by food category and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.analysis.prices_in_time import (
    VALIDITY_COLUMNS,
    MAX_VALIDITY_DAYS,
    build_price_intervals,
)
from wagebasket.functions.decimals import safe_divide
from wagebasket.marts.panels import join_named_regions
from wagebasket.operators.intervals import overlap_join
from wagebasket.operators.overlap_totals import overlap_totals
from wagebasket.operators.span_sets import merge_spans, subtract_spans
from wagebasket.storage.scratch import create_scratch_folder, stage

SERIES_KEYS = ("category_code", "region")


def regional_price_gaps(
    price_obs: DataFrame, regions: DataFrame, max_days: int = MAX_VALIDITY_DAYS
) -> DataFrame:
    """Find the intervals in which a region had no price for a category but another region did.

    A region's yearly mean hides these gaps, and is biased low if one falls in a high-price season.
    ``price_elsewhere`` is the other regions' mean price during the gap, weighted by outlet-days.
    Days before a region's first price for the category or after its last do not count as gaps.
    Prices without a named region are excluded.
    """
    with create_scratch_folder(price_obs.sparkSession, "coverage") as scratch_dir:
        prices = join_named_regions(
            build_price_intervals(price_obs, max_days, ["region_code"]), regions
        )
        prices = stage(
            prices.select(*SERIES_KEYS, *VALIDITY_COLUMNS, "price"),
            f"{scratch_dir}/prices",
        )
        coverage = stage(
            merge_spans(prices, SERIES_KEYS, VALIDITY_COLUMNS), f"{scratch_dir}/covered"
        )
        gaps = subtract_spans(
            _get_expected_spans(coverage),
            coverage,
            SERIES_KEYS,
            VALIDITY_COLUMNS,
            VALIDITY_COLUMNS,
        )
        gaps = stage(gaps, f"{scratch_dir}/gaps")
        gap_totals = overlap_totals(
            gaps,
            prices,
            ["category_code"],
            VALIDITY_COLUMNS,
            VALIDITY_COLUMNS,
            ["price"],
        )
        gap_totals = stage(gap_totals)
    return gap_totals.select(
        *SERIES_KEYS,
        F.col("date_from").alias("first_date"),
        F.datediff("date_until", "date_from").alias("days"),
        safe_divide("price_total", "overlap", 2).alias("price_elsewhere"),
    )


def _get_expected_spans(coverage: DataFrame) -> DataFrame:
    """Return the intervals in each series' date range when any region priced its category."""
    series_bounds = coverage.groupBy(*SERIES_KEYS).agg(
        F.min("date_from").alias("opened"), F.max("date_until").alias("closed")
    )
    category_coverage = merge_spans(coverage, ["category_code"], VALIDITY_COLUMNS)
    join_inputs = stage(series_bounds), stage(category_coverage)
    return overlap_join(
        *join_inputs, ["category_code"], ("opened", "closed"), VALIDITY_COLUMNS
    ).select(
        *SERIES_KEYS,
        F.greatest("opened", "date_from").alias("date_from"),
        F.least("closed", "date_until").alias("date_until"),
    )
