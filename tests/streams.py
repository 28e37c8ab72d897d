"""File sources and failure injection for testing streaming and incremental jobs."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import Stopped, make_arrow_table
from wagebasket.streaming.feeds import watch_folder


class FileStreamSource:
    """An input directory that tests write one source's files to, and the stream that reads it."""

    def __init__(self, spark, parent_dir: Path, name: str):
        self.name = name
        self._folder = parent_dir / f"{name}.parquet"
        self._numbers = count()
        self._folder.mkdir()
        self.stream = watch_folder(spark, str(self._folder), name, files_per_batch=1)

    def deliver(self, *rows: dict) -> None:
        staging_path = self._folder / "_draft"
        pq.write_table(make_arrow_table(self.name, rows), staging_path)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")


@contextmanager
def stopping_after_a_batch(job):
    """Fail after a micro-batch is fully written, but before Spark commits it to the checkpoint."""
    process_batch = job.take_in

    def process_batch_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise Stopped

    job.take_in = process_batch_and_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        yield job
