"""Watermark utilities that bound Spark's state without losing late data.

A stateful operator evicts state behind its watermark and drops late rows. The streaming jobs route
a copy of every input row around the operator, keep only the copies of rows it dropped, and
reconcile those with their stored tables. Lateness therefore affects only processing cost, never
the result.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.functions.dates import microseconds
from wagebasket.storage.files import Folder
from wagebasket.storage.scratch import create_scratch_folder, stage


def to_event_time(timestamp_column: str) -> Column:
    """Convert TIMESTAMP_NTZ to a timestamp for watermarking, regardless of session time zone."""
    return F.timestamp_micros(microseconds(timestamp_column))


def union_results_and_inputs(results: DataFrame, inputs: DataFrame) -> DataFrame:
    """Union an operator's ``results`` and ``inputs`` for :meth:`Checkpoint.results_and_late`.

    ``inputs`` must include ``late_from``, the watermark at which the operator would drop the row.
    """
    return results.unionByName(inputs, allowMissingColumns=True)


class Checkpoint:
    """Read watermarks and operator state from a streaming query's checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def watermark(self, batch_id: int) -> int:
        """Return the batch's state eviction watermark in milliseconds, initially 0."""
        if batch_id < 0:
            return 0
        offset_log_entry = Folder(self._spark, self._path).read_text(
            f"offsets/{batch_id}"
        )
        _, metadata_json, *_ = offset_log_entry.splitlines()
        return json.loads(metadata_json)["batchWatermarkMs"]

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        committed_ids = Folder(self._spark, f"{self._path}/commits").matches("[0-9]*")
        return max(map(int, committed_ids), default=-1)

    @contextmanager
    def results_and_late(
        self, batch: DataFrame, batch_id: int
    ) -> Iterator[list[DataFrame]]:
        """Split a batch from :func:`union_results_and_inputs` into results and dropped late rows.

        Operators drop rows using the previous batch's watermark. The batch is evaluated only once.
        """
        is_result = F.col("late_from").isNull()
        is_late = F.col("late_from") <= F.timestamp_millis(
            F.lit(self.watermark(batch_id - 1))
        )
        with create_scratch_folder(self._spark, "batch") as folder:
            staged_rows = stage(batch.filter(is_result | is_late), f"{folder}/rows")
            yield [
                staged_rows.filter(condition).drop("late_from")
                for condition in (is_result, ~is_result)
            ]

    def state(self, operator_name: str, **options: str) -> DataFrame:
        """Read the named operator's state (``key`` and ``value``) as of :meth:`last_batch`."""
        state_metadata = self._spark.read.load(self._path, "state-metadata")
        operator_id = state_metadata.filter(
            F.col("operatorName") == operator_name
        ).first()["operatorId"]
        return self._spark.read.load(
            self._path, "statestore", operatorId=operator_id, **options
        )
