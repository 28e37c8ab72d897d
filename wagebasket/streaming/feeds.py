"""Streaming readers for source tables."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wagebasket.sources.ledger import FileLedger
from wagebasket.sources.readers import ANY_FILE_AGE, read_source, stream_source
from wagebasket.sources.schemas import SCHEMAS
from wagebasket.storage.files import Folder, NumberedTextStore

MIN_ROWS_PER_FILE = 40_000
MIN_FILES_FOR_DIRECT_READ = 24


def watch_folder(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the schema of source ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_FILE_AGE)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def replay(
    spark: SparkSession,
    location: str,
    name: str,
    work_dir: str,
    batches: int = 3,
    in_place: bool | None = None,
) -> DataFrame:
    """Replay a source table in roughly ``batches`` micro-batches to backfill a streaming job.

    The source must be append-only: adding files is allowed, but rewriting them raises an error.
    It is read directly if ``in_place`` is true, the default for sources with at least
    :data:`MIN_FILES_FOR_DIRECT_READ` files. Otherwise it is staged first, since a file cannot be
    split across micro-batches. The first call for a ``work_dir`` fixes the mode for later calls.
    """
    source_df = read_source(spark, location, name)
    marker_log = NumberedTextStore(spark, f"{work_dir}/marks/{name}")
    (num_runs, last_marker), num_files = marker_log.last(), len(source_df.inputFiles())
    if num_runs or Folder(spark, f"{work_dir}/intake").has(name):
        in_place = num_runs > 0
    if not (num_files >= MIN_FILES_FOR_DIRECT_READ if in_place is None else in_place):
        return _stream_via_staging(source_df, location, name, work_dir, batches)
    plan = FileLedger(spark, f"{work_dir}/ledger").plan(
        last_marker, {name: source_df}, datetime.max
    )
    if num_runs and plan.starts_over:
        raise ValueError(f"a file of source {name} was rewritten or removed")
    marker_log.add(num_runs + 1, plan.mark)
    return stream_source(
        spark, location, name, maxFilesPerTrigger=math.ceil(num_files / batches) or 1
    )


def _stream_via_staging(
    source_df: DataFrame, location: str, name: str, work_dir: str, batches: int
) -> DataFrame:
    """Stage new data exactly once and stream it, sizing files so a micro-batch uses every core."""
    spark = source_df.sparkSession
    staging_dir = f"{work_dir}/inbox/{name}"
    num_rows = source_df.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_files = batches * max(
        1, min(num_cores, num_rows // (batches * MIN_ROWS_PER_FILE))
    )
    (
        stream_source(spark, location, name)
        .writeStream.option("checkpointLocation", f"{work_dir}/intake/{name}")
        .option("maxRecordsPerFile", math.ceil(num_rows / num_files))
        .trigger(availableNow=True)
        .start(staging_dir, "parquet")
        .awaitTermination()
    )
    staged_df = spark.read.schema(SCHEMAS[name]).parquet(staging_dir)
    num_staged = staged_df.count()
    if (
        num_staged != num_rows
        and not num_rows < num_staged <= read_source(spark, location, name).count()
    ):
        raise ValueError(
            f"source {name} has {num_rows} rows but delivered {num_staged}; it was rewritten"
        )
    return watch_folder(
        spark, staging_dir, name, math.ceil(len(staged_df.inputFiles()) / batches) or 1
    )
