"""Run-length encoding of time series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.operators.skew import cluster_parallelism, transform_per_key
from wagebasket.storage.scratch import stage

# Blocks are hash-partitioned, so each partition needs several for the load to be balanced.
BLOCKS_PER_PARTITION = 8


def equal_value_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive equal values within each key.

    Rows are ordered by ``time_col`` and then ``id_col``. Duplicates count once, and no column may
    be null. Returns ``keys``, ``run_no`` (1-based), ``first_time``, ``last_time``, ``length``,
    ``value`` and ``prev_value``.
    """
    df = df.select(
        *keys,
        F.col(time_col).alias("time"),
        F.col(id_col).alias("id"),
        F.col(value_col).alias("value"),
    )
    return transform_per_key(
        df,
        keys,
        lambda regular_df: _find_runs(regular_df, keys),
        for_hot=lambda hot_df: _find_runs_across_blocks(hot_df.distinct(), keys),
    )


def _find_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the last row of each run and derive the run length from the previous run's end position."""
    window = Window.partitionBy(*keys).orderBy("time", "id")
    run_ends_df = df.withColumns(
        {
            "position": F.dense_rank().over(window).cast("long"),
            "series_start": F.first("time").over(window),
            "next_time": F.lead("time").over(window),
            "next_value": F.lead("value").over(window),
        }
    ).filter(~F.col("value").eqNullSafe(F.col("next_value")))
    return run_ends_df.select(
        *keys,
        F.row_number().over(window).cast("long").alias("run_no"),
        F.coalesce(F.lag("next_time").over(window), "series_start").alias("first_time"),
        F.col("time").alias("last_time"),
        (F.col("position") - F.lag("position", default=0).over(window)).alias("length"),
        "value",
        F.lag("value").over(window).alias("prev_value"),
    )


def _find_runs_across_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition long series into blocks, find runs per block and merge them across boundaries."""
    block_count = BLOCKS_PER_PARTITION * cluster_parallelism(df.sparkSession)
    blocks_df = df.repartitionByRange(block_count, *keys, "time", "id")
    # Range boundaries are sampled, so stage the partial runs to keep both reads consistent.
    partial_runs_df = stage(
        _find_runs(
            blocks_df.withColumn("block", F.spark_partition_id()), [*keys, "block"]
        )
    )

    window = Window.partitionBy(*keys).orderBy("block")
    continues_run = F.col("opening").eqNullSafe(F.col("value_before"))
    new_run_count = F.col("runs") - continues_run.cast("long")
    boundaries_df = (
        partial_runs_df.groupBy(*keys, "block")
        .agg(
            F.count("*").alias("runs"),
            F.min_by("value", "run_no").alias("opening"),
            F.max_by("value", "run_no").alias("closing"),
        )
        .withColumn("value_before", F.lag("closing").over(window))
        .select(
            *keys,
            "block",
            (F.sum(new_run_count).over(window) - F.col("runs")).alias("runs_before"),
            F.when(~continues_run, F.col("value_before")).alias("value_before"),
        )
    )
    # Safe to broadcast: at most one boundary row per hot key plus one per block.
    return (
        partial_runs_df.join(F.broadcast(boundaries_df), [*keys, "block"])
        .groupBy(*keys, (F.col("runs_before") + F.col("run_no")).alias("run_no"))
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("length").alias("length"),
            F.max("value").alias("value"),
            F.max(F.coalesce("prev_value", "value_before")).alias("prev_value"),
        )
    )
