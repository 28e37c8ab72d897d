"""Total, duplicate and late row counts per source over four-week sliding windows."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.functions.dates import (
    MICROSECONDS_PER_DAY,
    quarter_start,
    micros_to_days,
)
from wagebasket.operators.lookups import sum_by_key
from wagebasket.storage.batch_table import BatchTable
from wagebasket.streaming.job import StreamJob
from wagebasket.streaming.prices import LATE_AFTER_DAYS
from wagebasket.streaming.watermarks import (
    Checkpoint,
    to_event_time,
    union_results_and_inputs,
)

WINDOW_WEEKS = 4
COUNTS = ("row_count", "repeated_rows", "late_rows")

_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNTS)
_WEEKS_SCHEMA = f"source string, week date, {_COUNTS_SCHEMA}"
_WINDOWS_SCHEMA = f"source string, window_start date, {_COUNTS_SCHEMA}"
_BITMAP_KEYS = ("source", "week", "word")
_BITMAPS_SCHEMA = (
    "source string, week date, word bigint, rows bigint, seen bigint, timely bigint"
)

# Spark aligns windows to the Unix epoch, a Thursday, so shift by four days to start on Monday.
_MONDAY_OFFSET = "4 days"


class LoadVolumes(StreamJob):
    """Count total, duplicate and late rows per window for payroll reports and price observations.

    A duplicate has the same ``loaded_at`` as the original, so IDs only need to be compared within
    a week. For each source, open week and range of 64 IDs (``word``), the state store holds a row
    count and two bitmaps: ``seen`` has a bit set for each ID received, and ``timely`` has a bit
    cleared for each late ID.

    ``patience`` is the watermark delay. Once both streams' watermarks pass the end of a week, its
    bitmaps are evicted from state and written to a table, where late-arriving rows are merged into
    them. Sliding windows are rolled up from weekly counts, so each row is aggregated once rather
    than four times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patience: timedelta = timedelta(days=1),
        late_after_days: int = LATE_AFTER_DAYS,
    ):
        super().__init__(spark, folder)
        self._patience = patience
        self._late_after_days = late_after_days
        self._progress = Checkpoint(spark, self.checkpoint)
        self._tallies = BatchTable(
            spark, f"{folder}/tallies", _BITMAPS_SCHEMA, F.year("week")
        )
        self._weeks = BatchTable(spark, f"{folder}/weeks", _WEEKS_SCHEMA, F.lit(0))
        self._windows = BatchTable(
            spark, f"{folder}/windows", _WINDOWS_SCHEMA, F.lit(0)
        )

    def prepare(self, payroll_df: DataFrame, price_obs_df: DataFrame) -> DataFrame:
        quarter_end = (
            F.add_months(quarter_start("payroll_year", "payroll_quarter"), 3) - 1
        )
        streams = [
            self._arrivals(payroll_df, "payroll", "payroll_id", quarter_end),
            self._arrivals(price_obs_df, "price_obs", "obs_id", F.col("date_from")),
        ]
        delay = f"{int(self._patience.total_seconds())} seconds"
        watermarked_df = DataFrame.union(
            *(df.withWatermark("time", delay) for df in streams)
        )
        week = F.window("time", "7 days", startTime=_MONDAY_OFFSET)
        finalized_df = _merged(watermarked_df.withColumn("week", week)).withColumn(
            "week", _window_start_date("week")
        )
        input_df = DataFrame.union(*streams).withColumn("week", week).drop("time")
        window_cols = {
            "late_from": F.col("week.end"),
            "week": _window_start_date("week"),
        }
        return union_results_and_inputs(finalized_df, input_df.withColumns(window_cols))

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        def refresh_weekly_counts(years: list[int]) -> None:
            unchanged_df = self._weeks.read().filter(~F.year("week").isin(years))
            self._weeks.replace(
                unchanged_df.union(_weeks(self._tallies.read(years))), [0]
            )

        with self._progress.results_and_late(batch, batch_id) as (
            finalized_df,
            late_df,
        ):
            if not (bitmaps_df := finalized_df.union(late_df)).isEmpty():
                self._tallies.merge(_merged(bitmaps_df), _merged, str(batch_id))
        self._tallies.follow("weeks", refresh_weekly_counts)
        watermark_day = micros_to_days(F.lit(self._progress.watermark(batch_id) * 1000))
        is_closed = F.unix_date("window_start") + 7 * WINDOW_WEEKS <= watermark_day
        self._windows.replace(_windows(self._weeks.read()).filter(is_closed), [0])

    def finished_windows(self) -> DataFrame:
        """Return the stored windows closed by the watermark. Late data can still update them."""
        return self._windows.read()

    def result(self) -> DataFrame:
        """Return all windows, reading the counts for open weeks from the state store."""
        weekly_df = self._weeks.read()
        if self._progress.last_batch() >= 0:
            state_df = self._progress.state("stateStoreSave").select("key.*", "value.*")
            renamed_df = state_df.toDF(*_BITMAP_KEYS, "rows", "seen", "timely")
            bitmaps_df = renamed_df.withColumn("week", _window_start_date("week"))
            weekly_df = weekly_df.union(
                _weeks(bitmaps_df).join(weekly_df, ["source", "week"], "left_anti")
            )
        return _windows(weekly_df)

    def _arrivals(
        self, df: DataFrame, source: str, id_col: str, due_date: Column
    ) -> DataFrame:
        """Convert each input row to a bitmap record with a row count of one."""
        bitmask = F.expr(f"shiftleft(1L, int({id_col} & 63))")
        is_late = F.datediff("loaded_at", due_date) > self._late_after_days
        return df.select(
            F.lit(source).alias("source"),
            to_event_time("loaded_at").alias("time"),
            F.shiftright(id_col, 6).alias("word"),
            F.lit(1).alias("rows"),
            bitmask.alias("seen"),
            F.bitwise_not(F.when(is_late, bitmask).otherwise(0)).alias("timely"),
        )


def _merged(*tallies: DataFrame) -> DataFrame:
    """Merge row counts and bitmaps by source, week and ID range.

    Each column must use a different aggregate function, because state store fields are named
    after their function and read by name.
    """
    bitmap_aggs = F.bit_or("seen").alias("seen"), F.bit_and("timely").alias("timely")
    grouped = reduce(DataFrame.union, tallies).groupBy(*_BITMAP_KEYS)
    return grouped.agg(F.sum("rows").alias("rows"), *bitmap_aggs)


def _weeks(tallies: DataFrame) -> DataFrame:
    count_exprs = (
        F.col("rows"),
        F.col("rows") - F.bit_count("seen"),
        64 - F.bit_count("timely"),
    )
    agg_exprs = (F.sum(expr).alias(name) for name, expr in zip(COUNTS, count_exprs))
    return tallies.groupBy("source", "week").agg(*agg_exprs)


def _windows(weekly_df: DataFrame) -> DataFrame:
    week_start = F.timestamp_micros(F.unix_date("week") * MICROSECONDS_PER_DAY)
    window = F.window(week_start, f"{7 * WINDOW_WEEKS} days", "7 days", _MONDAY_OFFSET)
    windowed_df = weekly_df.withColumn("window", window).withColumn(
        "window_start", _window_start_date("window")
    )
    return sum_by_key(windowed_df, ["source", "window_start"], COUNTS)


def _window_start_date(window_col: str) -> Column:
    return F.date_from_unix_date(micros_to_days(F.unix_micros(f"{window_col}.start")))
