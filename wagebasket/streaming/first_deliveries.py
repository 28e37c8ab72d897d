"""Deduplication of observations across streaming micro-batches."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.operators.skew import repartition_by_keys, estimate_task_count
from wagebasket.storage.files import Folder
from wagebasket.storage.scratch import cached
from wagebasket.storage.tables import replace_partitions

SEEN_SCHEMA = "obs_id bigint, load_day date, period string, batch bigint"

# Partition by day, or by year if a batch covers more days than this (e.g. a backfill).
MAX_DAY_FOLDERS = 31


@contextmanager
def first_deliveries(batch: DataFrame, batch_id: int, path: str) -> Iterator[DataFrame]:
    """Yield the distinct rows whose ``obs_id`` did not appear in an earlier batch.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the state of a streaming
    ``dropDuplicates``. However, a duplicate always has the same ``loaded_at`` as the original.
    Seen IDs are therefore stored at ``path``, partitioned by load time, and each batch is
    anti-joined only against IDs from its own load dates. Retries are idempotent: a replayed batch
    yields the same rows and overwrites its own partitions.
    """
    spark = batch.sparkSession
    (num_rows, load_days), num_cores = (
        _get_row_count_and_load_days(batch),
        spark.sparkContext.defaultParallelism,
    )
    # A cached DataFrame keeps all its partitions, and each would write a file per output directory.
    deduped_df = repartition_by_keys(
        batch, ["obs_id"], estimate_task_count(spark, num_rows) or num_cores
    ).distinct()
    if partition_dirs := _find_folders_for_days(Folder(spark, path), load_days):
        reader = spark.read.schema(SEEN_SCHEMA).option("basePath", path)
        date_literals = ", ".join(f"DATE '{day}'" for day in load_days)
        seen_df = reader.parquet(
            *(f"{path}/{partition_dir}" for partition_dir in partition_dirs)
        )
        seen_df = seen_df.filter(
            f"batch < {batch_id} AND load_day IN ({date_literals})"
        )
        deduped_df = deduped_df.join(seen_df, "obs_id", "left_anti")
    with cached(deduped_df):
        yield deduped_df
        partition_by_year = (
            len(load_days) > MAX_DAY_FOLDERS
            and len(_get_row_count_and_load_days(deduped_df)[1]) > MAX_DAY_FOLDERS
        )
        period = F.year("load_day") if partition_by_year else F.col("load_day")
        partition_cols = {"period": period.cast("string"), "batch": F.lit(batch_id)}
        ids_df = deduped_df.select(
            "obs_id", F.to_date("loaded_at").alias("load_day")
        ).withColumns(partition_cols)
        replace_partitions(
            ids_df.coalesce(
                estimate_task_count(spark, num_rows, light=True) or num_cores
            ),
            path,
            *partition_cols,
        )


def _get_row_count_and_load_days(df: DataFrame) -> tuple[int, list[date]]:
    """Return the row count and distinct load dates, which are few enough to collect safely."""
    return tuple(df.agg(F.count("*"), F.collect_set(F.to_date("loaded_at"))).first())


def _find_folders_for_days(state_dir: Folder, load_days: list[date]) -> list[str]:
    """Return the existing partition directories that may contain IDs loaded on ``load_days``."""
    candidates = {f"period={period}" for day in load_days for period in (day, day.year)}
    if len(load_days) > MAX_DAY_FOLDERS:
        return [name for name in state_dir.matches("period=*") if name in candidates]
    return sorted(filter(state_dir.has, candidates))
