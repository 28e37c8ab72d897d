"""Time-bounded stream-stream join of payroll reports and their revisions."""

from collections.abc import Collection
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.functions.dates import (
    MICROSECONDS_PER_DAY,
    microseconds,
    micros_to_days,
)
from wagebasket.operators.skew import KeySplit
from wagebasket.storage.batch_table import BatchTable, bucket_by_id_range
from wagebasket.storage.scratch import create_scratch_folder, stage
from wagebasket.storage.tables import is_table_committed, read_table, replace_partitions
from wagebasket.streaming.job import StreamJob
from wagebasket.streaming.watermarks import (
    Checkpoint,
    to_event_time,
    union_results_and_inputs,
)

MATCH_DAYS = 365
REPORT_ID_RANGE_SIZE = 1_000_000

# A pair holds a report, a revision, or both. ``loaded`` and ``revised`` are in microseconds.
_REPORT_COLUMNS = ("payroll_id", "loaded", "reported_value")
_REVISION_COLUMNS = (
    "payroll_id",
    "revision_id",
    "revised",
    "change_type",
    "revised_value",
)
_PAIR_COLUMNS = (*_REPORT_COLUMNS, *_REVISION_COLUMNS[1:])
_PAIRS_SCHEMA = (
    "payroll_id bigint, loaded bigint, reported_value decimal(18,2), revision_id bigint, "
    "revised bigint, change_type string, revised_value decimal(18,2)"
)


def find_skewed_report_ids(payroll_revisions: DataFrame) -> list[int]:
    """Return IDs of reports with too many revisions for one task (at most four per partition)."""
    key_split = KeySplit(payroll_revisions, ["payroll_id"])
    return [
        row.payroll_id
        for row in _distinct_report_ids(
            payroll_revisions.filter(key_split.is_hot)
        ).collect()
    ]


class ReportRevisions(StreamJob):
    """Join reports to revisions made up to ``match_days`` after loading, keeping unmatched rows.

    The stream-stream full outer join keeps a report in state only while a revision can still match
    it, and a revision only for the watermark delay, ``patience``. Unmatched rows are emitted when
    their state expires. The join output is written to an append-only log.

    When a row arrives behind the watermark, its report's rows are read from the log and rejoined.
    The result goes to a corrections table (``mended``) whose rows supersede those in the log.

    The join processes all revisions of a report in one task. To avoid skew, rows for
    ``hot_reports`` bypass it and are reconciled on arrival, distributed across all tasks. That
    list, for example from :func:`find_skewed_report_ids`, never affects the final result and may
    change between restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        match_days: int = MATCH_DAYS,
        patience: timedelta = timedelta(days=1),
        hot_reports: Collection[int] = (),
    ):
        super().__init__(spark, folder)
        self._match_days = match_days
        self._patience = patience
        self._hot_reports = list(hot_reports)
        self._is_hot = F.col("payroll_id").isin(self._hot_reports)
        self._progress = Checkpoint(spark, self.checkpoint)
        self._log = f"{folder}/log"
        self._part = bucket_by_id_range("payroll_id", REPORT_ID_RANGE_SIZE)
        self._mended = BatchTable(spark, f"{folder}/mended", _PAIRS_SCHEMA, self._part)

    def prepare(self, payroll: DataFrame, payroll_revisions: DataFrame) -> DataFrame:
        reports = payroll.select(
            "payroll_id", microseconds("loaded_at"), "value", to_event_time("loaded_at")
        ).toDF(*_REPORT_COLUMNS, "late_from")
        revisions = payroll_revisions.select(
            *(
                "payroll_id",
                "revision_id",
                microseconds("revised_at"),
                "change_type",
                "value",
            ),
            to_event_time("revised_at"),
        ).toDF(*_REVISION_COLUMNS, "late_from")

        def deduplicate_with_watermark(
            df: DataFrame, id_column: str, time_column: str
        ) -> DataFrame:
            watermark_delay = f"{int(self._patience.total_seconds())} seconds"
            non_skewed_rows = df.filter(~self._is_hot).withColumnRenamed(
                "late_from", time_column
            )
            return non_skewed_rows.withWatermark(
                time_column, watermark_delay
            ).dropDuplicates([id_column, time_column])

        # Spark adds days in the session time zone, so pad the range that bounds state by one day.
        max_revision_time = F.col("report_time") + F.lit(
            timedelta(days=self._match_days + 1)
        )
        in_range = F.col("revision_time").between(
            F.col("report_time"), max_revision_time
        )
        unique_reports = deduplicate_with_watermark(
            reports, "payroll_id", "report_time"
        )
        unique_revisions = deduplicate_with_watermark(
            revisions, "revision_id", "revision_time"
        )
        inputs = reports.unionByName(revisions, allowMissingColumns=True)
        epoch_if_skewed = F.when(self._is_hot, F.timestamp_millis(F.lit(0)))
        inputs = inputs.withColumn(
            "late_from", F.coalesce(epoch_if_skewed, "late_from")
        )
        return union_results_and_inputs(
            self._joined(unique_reports, unique_revisions, in_range), inputs
        )

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        with self._progress.results_and_late(batch, batch_id) as (pairs, late_rows):
            log_rows = pairs.withColumns({"part": self._part, "batch": F.lit(batch_id)})
            replace_partitions(
                log_rows.hint("rebalance", "part"), self._log, "part", "batch"
            )
            self._mend(late_rows, pairs)

    def close(self) -> None:
        """Flush the rows still buffered in join state, as if the streams had ended.

        The streams can still be resumed: a later match replaces the unmatched row.
        """
        if self._progress.last_batch() >= 0:
            reports, revisions = (
                self._progress.state("symmetricHashJoin", joinSide=side).select(
                    "value.*"
                )
                for side in ("left", "right")
            )
            revisions = revisions.withColumnRenamed("revised_id", "payroll_id")
            buffered_rows = reports.unionByName(
                revisions, allowMissingColumns=True
            ).select(*_PAIR_COLUMNS)
            with create_scratch_folder(self.spark, "waiting") as folder:
                buffered_rows = stage(buffered_rows, f"{folder}/rows")
                self._mend(buffered_rows, buffered_rows.limit(0))

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        self.start(*streams).awaitTermination()
        self.close()
        return self.result()

    def result(self) -> DataFrame:
        corrections = self._mended.read()
        status = (
            F.when(F.col("revision_id").isNull(), "report_only")
            .when(F.col("loaded").isNull(), "revision_only")
            .otherwise("matched")
        )
        pairs = (
            self._logged()
            .join(_distinct_report_ids(corrections), "payroll_id", "left_anti")
            .union(corrections)
        )
        return pairs.select(
            *("payroll_id", "revision_id", status.alias("status")),
            *("change_type", "reported_value", "revised_value"),
            micros_to_days(F.col("revised") - F.col("loaded")).alias("delay_days"),
        )

    def _mend(self, late_rows: DataFrame, new_pairs: DataFrame) -> None:
        """Reconcile the reports in ``late_rows`` and apply ``new_pairs`` to already corrected ones.

        This is idempotent because pairs are split into distinct reports and revisions first.
        """
        to_rejoin = []
        if partitions := self._mended.parts_of(late_rows):
            to_rejoin += [
                late_rows,
                _filter_by_report_ids(self._logged(partitions), late_rows),
            ]
        if self._mended.parts() and (partitions := self._mended.parts_of(new_pairs)):
            to_rejoin.append(
                _filter_by_report_ids(new_pairs, self._mended.read(partitions))
            )
        if to_rejoin:
            self._mended.merge(self._rematched(*to_rejoin), self._rematched)

    def _rematched(self, *pairs: DataFrame) -> DataFrame:
        combined = reduce(DataFrame.unionByName, pairs)
        reports = (
            combined.filter(F.col("loaded").isNotNull())
            .select(*_REPORT_COLUMNS)
            .distinct()
        )
        revisions = (
            combined.filter(F.col("revision_id").isNotNull())
            .select(*_REVISION_COLUMNS)
            .distinct()
        )
        non_skewed_pairs = self._joined(
            reports.filter(~self._is_hot), revisions.filter(~self._is_hot)
        )
        if not self._hot_reports:
            return non_skewed_pairs
        # Each report is one row, so the number of skewed reports bounds both broadcasts.
        skewed_reports = reports.filter(self._is_hot)
        skewed_pairs = self._joined(
            F.broadcast(skewed_reports), revisions.filter(self._is_hot), how="right"
        )
        matched_ids = F.broadcast(
            _distinct_report_ids(skewed_pairs.filter(F.col("loaded").isNotNull()))
        )
        unmatched_reports = skewed_reports.join(matched_ids, "payroll_id", "left_anti")
        return non_skewed_pairs.union(skewed_pairs).unionByName(
            unmatched_reports, allowMissingColumns=True
        )

    def _joined(
        self,
        reports: DataFrame,
        revisions: DataFrame,
        extra_condition: Column | bool = True,
        how: str = "full",
    ) -> DataFrame:
        delay = F.col("revised") - F.col("loaded")
        in_match_window = delay.between(0, self._match_days * MICROSECONDS_PER_DAY)
        join_condition = (
            (F.col("payroll_id") == F.col("revised_id"))
            & in_match_window
            & extra_condition
        )
        renamed_revisions = revisions.withColumnRenamed("payroll_id", "revised_id")
        pairs = reports.join(renamed_revisions, join_condition, how)
        return pairs.withColumn(
            "payroll_id", F.coalesce("payroll_id", "revised_id")
        ).select(*_PAIR_COLUMNS)

    def _logged(self, partitions: list[int] | None = None) -> DataFrame:
        if not is_table_committed(self.spark, self._log):
            return self._mended.read([])
        log_rows = read_table(
            self.spark, self._log, f"{_PAIRS_SCHEMA}, part int, batch bigint"
        )
        return log_rows.filter(
            F.lit(True) if partitions is None else F.col("part").isin(partitions)
        ).select(*_PAIR_COLUMNS)


def _distinct_report_ids(pairs: DataFrame) -> DataFrame:
    """Return distinct report IDs, so reports with many revisions don't skew downstream joins."""
    return pairs.select("payroll_id").distinct()


def _filter_by_report_ids(pairs: DataFrame, target_reports: DataFrame) -> DataFrame:
    return pairs.join(_distinct_report_ids(target_reports), "payroll_id", "left_semi")
