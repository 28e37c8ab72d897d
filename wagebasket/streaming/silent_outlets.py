"""Event-time inactivity alerts for outlets that stop reporting prices."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wagebasket.functions.dates import (
    MICROSECONDS_PER_DAY,
    microseconds,
    micros_to_days,
)
from wagebasket.storage.batch_table import BatchTable, bucket_by_id_range
from wagebasket.storage.scratch import create_scratch_folder, stage
from wagebasket.streaming.job import StreamJob
from wagebasket.streaming.watermarks import Checkpoint

MAX_SILENT_DAYS = 60
OUTLET_ID_RANGE_SIZE = 1_000_000

# Number of groups that outlets are hashed into. Changing it requires rebuilding the job's folder.
OUTLET_GROUPS = 1024

# Number of rows a task buffers before sessionizing them and emitting the sessions.
ROWS_PER_CHUNK = 2**20

# Times are in microseconds, except ``judged_ms``. A null ``last_seen`` clears the outlet's alerts.
_ALERTS_SCHEMA = "outlet_id bigint, last_seen bigint, resumed bigint"
_SESSIONS_SCHEMA = "outlet_id bigint, first bigint, last bigint, is_tick boolean"
_STATE_SCHEMA = (
    "outlets array<bigint>, firsts array<bigint>, lasts array<bigint>, judged_ms bigint"
)

# Group key for clock rows, which only carry the stream's latest event time.
_CLOCK_SENTINEL = -1


class SilentOutlets(StreamJob):
    """Emit one alert for each period in which an outlet sent no data for more than ``max_days``.

    An outlet's state holds its sessions: the start and end of each run of events without such a
    gap, at most six per year. Sessions can be merged in any order, so late data can shorten, split
    or retract an alert. Rows are sessionized before the shuffle, so no outlet becomes a hot key.

    An event-time timeout raises the alert for an outlet that sends no more data. Spark drops rows
    behind the watermark, so only heartbeat rows (ticks) carry an event time; session rows do not.

    A Python call costs far more than processing one outlet's sessions, so state is keyed by hashed
    ``groups`` of outlets. A group times out at the earliest deadline among its outlets.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_days: int = MAX_SILENT_DAYS,
        groups: int = OUTLET_GROUPS,
    ):
        super().__init__(spark, folder)
        self._gap = max_days * MICROSECONDS_PER_DAY
        self._groups = groups
        self._progress = Checkpoint(spark, self.checkpoint)
        outlet_partition = bucket_by_id_range("outlet_id", OUTLET_ID_RANGE_SIZE)
        self._alerts = BatchTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, outlet_partition
        )

    def prepare(self, price_obs: DataFrame) -> DataFrame:
        hash_bucket = F.pmod(F.xxhash64("outlet_id"), self._groups)
        return (
            price_obs.select("outlet_id", microseconds("loaded_at").alias("time"))
            .mapInArrow(
                partial(_build_sessions_and_ticks, gap=self._gap), _SESSIONS_SCHEMA
            )
            .withColumn("tick", F.when(F.col("is_tick"), F.timestamp_micros("last")))
            .withWatermark("tick", "0 seconds")
            .where(F.col("tick").isNull())
            .withColumn(
                "group",
                F.when(F.col("outlet_id").isNull(), _CLOCK_SENTINEL).otherwise(
                    hash_bucket
                ),
            )
            .withColumn("outlet_id", F.zeroifnull("outlet_id"))
            .groupBy("group")
            .applyInPandasWithState(
                _make_state_updater(self._gap),
                _ALERTS_SCHEMA,
                _STATE_SCHEMA,
                self.output_mode,
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        def upsert_by_outlet(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, "outlet_id", "left_anti").union(updates)

        with create_scratch_folder(self.spark, "batch") as folder:
            changes = stage(batch, f"{folder}/rows")
            clock_times = [
                row.last_seen for row in changes.where("outlet_id IS NULL").take(1)
            ]
            max_event_time = max(clock_times + self._now(), default="")
            alerts = changes.where("outlet_id IS NOT NULL")
            self._alerts.merge(
                alerts, upsert_by_outlet, str(batch_id), mark=str(max_event_time)
            )

    def alerts(self) -> DataFrame:
        """Return the stored alerts, measuring open ones up to the latest ``loaded_at`` seen."""
        return self._described(self._alerts.read())

    def result(self) -> DataFrame:
        """Return :meth:`alerts` plus overdue alerts whose timeout only fires in the next batch."""
        alerts = self._alerts.read()
        last_batch_id = self._progress.last_batch()
        if (
            last_batch_id >= 0
            and [self._progress.watermark(last_batch_id) * 1000 + 999] < self._now()
        ):
            state = self._progress.state("applyInPandasWithState")
            sessions = state.select("value.groupState.*")
            sessions = sessions.select(F.inline(F.arrays_zip("outlets", "lasts")))
            candidate_alerts = sessions.groupBy("outlets").agg(
                F.max("lasts"), F.lit(None)
            )
            grouped_alerts = alerts.union(candidate_alerts).groupBy(
                "outlet_id", "last_seen"
            )
            alerts = grouped_alerts.agg(F.max("resumed").alias("resumed"))
        return self._described(alerts)

    def _now(self) -> list[int]:
        return [int(max_event_time)] if (max_event_time := self._alerts.mark()) else []

    def _described(self, alerts: DataFrame) -> DataFrame:
        duration = F.coalesce("resumed", *map(F.lit, self._now())) - F.col("last_seen")
        return alerts.where(duration > self._gap).select(
            "outlet_id",
            F.date_from_unix_date(micros_to_days(F.col("last_seen"))).alias(
                "last_seen_date"
            ),
            F.date_from_unix_date(micros_to_days(F.col("resumed"))).alias(
                "resumed_date"
            ),
            F.when(F.col("resumed").isNull(), "silent")
            .otherwise("resumed")
            .alias("status"),
            micros_to_days(duration).alias("silent_days"),
        )


def merge_sessions(sessions: np.ndarray, gap: int) -> np.ndarray:
    """Merge each outlet's sessions that are within ``gap`` of each other and return them sorted.

    ``sessions`` has three rows: outlet IDs, start times and end times. With starts and ends sorted
    independently, a new session begins wherever a start is more than ``gap`` after the prior end.
    """
    outlet_ids, starts, ends = sessions
    start_order = np.lexsort((starts, outlet_ids))
    end_order = np.lexsort((ends, outlet_ids))
    outlet_ids = outlet_ids[start_order]
    starts = starts[start_order]
    ends = ends[end_order]
    is_start = np.ones(len(outlet_ids), bool)
    is_start[1:] = (outlet_ids[1:] != outlet_ids[:-1]) | (starts[1:] - ends[:-1] > gap)
    return np.array(
        [outlet_ids[is_start], starts[is_start], ends[np.roll(is_start, -1)]]
    )


def _build_sessions_and_ticks(
    batches: Iterator[pa.RecordBatch], gap: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's sessions, plus a tick and a clock row holding its latest event time."""
    for chunk in _coalesce_batches(batches):
        max_times = [pc.max(chunk["time"]).as_py()] * 2
        column_names = ["outlet_id", "first", "last", "is_tick"]
        yield pa.record_batch(
            [pa.nulls(2, pa.int64()), max_times, max_times, [True, False]], column_names
        )
        valid_rows = chunk.drop_null().sort_by(
            [("outlet_id", "ascending"), ("time", "ascending")]
        )
        outlet_ids, times = (column.to_numpy() for column in valid_rows.columns)
        is_start = np.ones(len(times), bool)
        is_start[1:] = (outlet_ids[1:] != outlet_ids[:-1]) | (np.diff(times) > gap)
        sessions = (
            outlet_ids[is_start],
            times[is_start],
            times[np.roll(is_start, -1)],
            ~is_start[is_start],
        )
        yield pa.record_batch(list(sessions), column_names)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        row_count = row_count + batch.num_rows
        if row_count >= ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _make_state_updater(gap: int):
    """Return a function that updates group state and emits all alerts for each changed outlet."""

    def evaluate_alerts(
        sessions: np.ndarray, watermark_ms: int
    ) -> tuple[set[tuple], np.ndarray]:
        """Return the alerts for merged ``sessions`` and the deadlines of still-active outlets."""
        outlet_ids, starts, ends = sessions
        is_latest = np.ones(len(outlet_ids), bool)
        is_latest[:-1] = outlet_ids[1:] != outlet_ids[:-1]
        deadlines_ms = (ends + gap) // 1000
        is_active = is_latest & (deadlines_ms > watermark_ms)
        resumed_at = np.where(is_latest, None, np.roll(starts, -1))
        columns = (
            column[~is_active].tolist() for column in (outlet_ids, ends, resumed_at)
        )
        return set(zip(*columns)), deadlines_ms[is_active]

    def build_alerts_pdf(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(
            rows, columns=["outlet_id", "last_seen", "resumed"], dtype=object
        )

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        if key[0] == _CLOCK_SENTINEL:
            yield build_alerts_pdf(
                [(None, max(int(pdf["last"].max()) for pdf in pdf_iter), None)]
            )
            return
        *stored_sessions, previous_watermark_ms = state.getOption or ([], [], [], 0)
        sessions = np.array(stored_sessions, np.int64)
        previous_alerts, _ = evaluate_alerts(sessions, previous_watermark_ms)
        for pdf in [] if state.hasTimedOut else pdf_iter:
            new_sessions = [
                pdf[name].to_numpy(np.int64) for name in ("outlet_id", "first", "last")
            ]
            sessions = merge_sessions(np.hstack([sessions, new_sessions]), gap)
        watermark_ms = max(state.getCurrentWatermarkMs(), 1)
        current_alerts, deadlines_ms = evaluate_alerts(sessions, watermark_ms)
        state.update((*sessions.tolist(), watermark_ms))
        if len(deadlines_ms):
            state.setTimeoutTimestamp(int(deadlines_ms.min()) - 1)
        if changed_outlets := {alert[0] for alert in previous_alerts ^ current_alerts}:
            alerts = [alert for alert in current_alerts if alert[0] in changed_outlets]
            cleared_outlets = changed_outlets - {alert[0] for alert in alerts}
            yield build_alerts_pdf(
                [*alerts, *((outlet_id, None, None) for outlet_id in cleared_outlets)]
            )

    return update_state
