"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wagebasket.storage.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a directory in shared storage that is deleted on context or application exit."""
    return TemporaryFolder(spark, shared_folder(spark), f"wagebasket-{label}")


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` at a new ``path`` or in a scratch directory, and read them back.

    This truncates the lineage, avoiding recomputation on reuse or executor loss, and gives the
    query planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'stage').path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, without truncating the lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
