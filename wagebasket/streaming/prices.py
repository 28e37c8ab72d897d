"""Streaming jobs over price observations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.analysis import monthly_prices
from wagebasket.analysis.shelf_prices import OUTLET_CATEGORY_KEYS
from wagebasket.analysis.wage_trends import matched_wage_growth
from wagebasket.concurrency import run_concurrently
from wagebasket.defaults import GAP_POINTS
from wagebasket.functions.decimals import growth_gap, pct_change, safe_divide
from wagebasket.operators.lookups import sum_by_key
from wagebasket.operators.periods import join_yearly
from wagebasket.operators.skew import transform_per_key
from wagebasket.sources.cleaning import filter_valid_prices
from wagebasket.storage.batch_table import BatchTable, bucket_by_id_range
from wagebasket.storage.scratch import stage
from wagebasket.storage.tables import replace_table
from wagebasket.streaming.first_deliveries import first_deliveries
from wagebasket.streaming.job import StreamJob

LATE_AFTER_DAYS = 90
OUTLETS_PER_RUN = 20_000
BATCHES_PER_COMPACTION = 48

QUARTER_KEYS = ("category_code", "quarter_start")
QUARTERS_SCHEMA = (
    "category_code bigint, quarter_start date, observations bigint, late_observations bigint, "
    "min_price decimal(18,2), max_price decimal(18,2), total decimal(38,2)"
)
MONTHS_SCHEMA = (
    "category_code bigint, month_start date, observations bigint, total decimal(38,2)"
)
ALERTS_SCHEMA = (
    "category_code bigint, month_start date, avg_price decimal(18,2), yoy_pct decimal(18,2), "
    "salary_raise_pct decimal(18,2), raise_diff decimal(18,2)"
)
SHELVES_SCHEMA = (
    "outlet_id bigint, category_code bigint, last_date date, last_id bigint, price decimal(18,2), "
    "prev_date date, prev_id bigint, prev_price decimal(18,2)"
)


class QuarterlyPrices(StreamJob):
    """Aggregate prices by category and quarter, counting and storing late observations separately.

    Lateness depends only on an observation's own dates, so arrival order never affects the result.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_days: int = LATE_AFTER_DAYS
    ):
        super().__init__(spark, folder)
        self._is_late = F.datediff("loaded_at", "date_from") > late_after_days
        year_partition = F.year("quarter_start")
        self._quarters = BatchTable(
            spark, f"{folder}/quarters", QUARTERS_SCHEMA, year_partition
        )

    def prepare(self, price_obs: DataFrame) -> DataFrame:
        return filter_valid_prices(price_obs)

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        with first_deliveries(batch, batch_id, f"{self.folder}/seen") as deduplicated:
            late_rows = deduplicated.filter(self._is_late)
            run_concurrently(
                self.spark,
                lambda: replace_table(
                    late_rows, f"{self.folder}/late/batch={batch_id}"
                ),
                lambda: self._count(deduplicated, batch_id),
            )

    def _count(self, observations: DataFrame, batch_id: int) -> None:
        on_time_price = F.when(~self._is_late, F.col("value"))
        metrics = observations.select(
            "category_code",
            F.trunc("date_from", "quarter").alias("quarter_start"),
            (~self._is_late).cast("long").alias("observations"),
            self._is_late.cast("long").alias("late_observations"),
            *[
                on_time_price.alias(name)
                for name in ("min_price", "max_price", "total")
            ],
        )
        self._quarters.merge(
            _aggregate_by_quarter(metrics),
            lambda existing, updates: _aggregate_by_quarter(
                existing.unionByName(updates)
            ),
            str(batch_id),
        )

    def result(self) -> DataFrame:
        avg_price = safe_divide("total", "observations", 2)
        return self._quarters.read().withColumn("avg_price", avg_price).drop("total")

    def late_observations(self) -> DataFrame:
        """Return the deduplicated late observations."""
        return self.spark.read.parquet(f"{self.folder}/late")


def _aggregate_by_quarter(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*QUARTER_KEYS).agg(
        F.sum("observations").alias("observations"),
        F.sum("late_observations").alias("late_observations"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("total").alias("total"),
    )


class LatestPrices(StreamJob):
    """Track the latest price per outlet and category, and its change since the prior observation.

    Only the two latest observations per key are stored. Duplicates of those have no effect and
    duplicates of older ones rank too low, so there is no need to track seen IDs.

    Each batch touches outlets across the whole table, so it is written to a staging table. The
    main table is only rewritten every :data:`BATCHES_PER_COMPACTION` batches and after catch-up.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        outlet_partition = bucket_by_id_range("outlet_id", OUTLETS_PER_RUN)
        self._shelves = BatchTable(
            spark, f"{folder}/shelves", SHELVES_SCHEMA, outlet_partition
        )
        recent_schema = f"{SHELVES_SCHEMA}, turn int"
        self._recent = BatchTable(
            spark, f"{folder}/recent", recent_schema, F.col("turn")
        )

    def prepare(self, price_obs: DataFrame) -> DataFrame:
        return filter_valid_prices(price_obs, "outlet_id").select(
            *OUTLET_CATEGORY_KEYS, "date_from", "obs_id", "value"
        )

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        batch_slot = batch_id % BATCHES_PER_COMPACTION
        self._recent.replace(
            transform_per_key(
                batch, OUTLET_CATEGORY_KEYS, _get_latest_two_observations
            ).withColumn("turn", F.lit(batch_slot))
        )
        if batch_slot == BATCHES_PER_COMPACTION - 1:
            self.compact()

    def compact(self) -> None:
        """Merge the recent batches into the main table. Safe to retry after an interruption."""
        recent = self._recent.read().drop("turn")
        if recent.inputFiles():
            partitions = self._shelves.parts_of(recent)
            self._shelves.replace(
                _merge_recent_batches(self._shelves.read(partitions), recent),
                partitions,
            )
            self._recent.clear()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        self.start(*streams).awaitTermination()
        self.compact()
        return self.result()

    def result(self) -> DataFrame:
        recent = self._recent.read().drop("turn")
        compacted = self._shelves.read()
        latest_prices = (
            _merge_recent_batches(compacted, recent)
            if recent.inputFiles()
            else compacted
        )
        change_pct = pct_change("price", "prev_price")
        return latest_prices.drop("last_id", "prev_id").withColumn(
            "change_pct", change_pct
        )


def _merge_recent_batches(compacted: DataFrame, recent: DataFrame) -> DataFrame:
    """Merge recent batches with compacted rows, keeping the latest two observations per key.

    A key has at most one row in the main table and one per recent batch, so there is no skew.
    """
    return _get_latest_two_observations(
        _unpack_observations(
            compacted.unionByName(recent).repartition(*OUTLET_CATEGORY_KEYS)
        )
    )


def _get_latest_two_observations(visits: DataFrame) -> DataFrame:
    """Return one row per outlet and category with its latest and previous observations.

    Spark also applies the rank limit before the shuffle, which mitigates skew from hot keys.
    """
    recency_window = Window.partitionBy(*OUTLET_CATEGORY_KEYS).orderBy(
        F.desc("date_from"), F.desc("obs_id")
    )
    return (
        visits.distinct()
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= 2)
        .select(
            *OUTLET_CATEGORY_KEYS,
            "recency",
            F.col("date_from").alias("last_date"),
            F.col("obs_id").alias("last_id"),
            F.col("value").alias("price"),
            F.lead("date_from").over(recency_window).alias("prev_date"),
            F.lead("obs_id").over(recency_window).alias("prev_id"),
            F.lead("value").over(recency_window).alias("prev_price"),
        )
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def _unpack_observations(latest_prices: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`_get_latest_two_observations` to one row per observation."""
    stack_columns = (
        "last_date",
        "last_id",
        "price",
        "prev_date",
        "prev_id",
        "prev_price",
    )
    observations = latest_prices.select(
        *OUTLET_CATEGORY_KEYS,
        F.stack(F.lit(2), *stack_columns).alias("date_from", "obs_id", "value"),
    )
    return observations.filter(F.col("obs_id").isNotNull())


class PriceWageAlerts(StreamJob):
    """Maintain alerts for months when a category's yearly price growth far exceeds wage growth.

    An observation can create, update or clear the alerts for its own month and the same month a
    year later, so each batch recomputes alerts for every affected year and the year after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wages: DataFrame,
        threshold: int = GAP_POINTS,
    ):
        super().__init__(spark, folder)
        self._threshold = threshold
        next_year = (F.col("current_year") + 1).alias("year")
        self._wage_growth = stage(
            matched_wage_growth(wages).select(next_year, "salary_raise_pct")
        )
        year_partition = F.year("month_start")
        self._months = BatchTable(
            spark, f"{folder}/months", MONTHS_SCHEMA, year_partition
        )
        self._alerts = BatchTable(
            spark, f"{folder}/alerts", ALERTS_SCHEMA, year_partition
        )

    def prepare(self, price_obs: DataFrame) -> DataFrame:
        return monthly_prices.get_monthly_observations(price_obs, "loaded_at")

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.unionByName(updates)
            return sum_by_key(
                combined, monthly_prices.CATEGORY_MONTH_KEYS, ["observations", "total"]
            )

        def update_alerts(changed_years: list[int]) -> None:
            years = {year + offset for year in changed_years for offset in (0, 1)}
            self._alerts.replace(self._alerts_of(years), years)

        with first_deliveries(batch, batch_id, f"{self.folder}/seen") as deduplicated:
            self._months.merge(
                monthly_prices.compute_monthly_totals(deduplicated),
                merge_totals,
                str(batch_id),
            )
        self._months.follow("alerts", update_alerts)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _alerts_of(self, years: set[int]) -> DataFrame:
        totals = self._months.read(years | {year - 1 for year in years})
        monthly_growth = monthly_prices.with_yoy_pct(
            monthly_prices.with_monthly_price(totals)
        )
        target_months = monthly_growth.withColumn("year", F.year("month_start")).filter(
            F.col("year").isin(years)
        )
        gap = growth_gap("yoy_pct", "salary_raise_pct")
        return (
            join_yearly(target_months, self._wage_growth)
            .select(
                *monthly_prices.CATEGORY_MONTH_KEYS,
                "avg_price",
                "yoy_pct",
                "salary_raise_pct",
            )
            .withColumn("raise_diff", gap)
            .filter(F.col("raise_diff") > self._threshold)
        )
