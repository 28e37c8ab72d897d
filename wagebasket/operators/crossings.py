"""Per-row counts of rank inversions (crossings) between two rankings of a group.

This is equivalent to counting over a self-join on two inequalities, without materialising the
pairs. Each group is range-partitioned into *columns* by the first ranking and into *bands* by the
second. Inversions within a column are counted by sorting it in one task. The same is done per band,
with rows in other bands represented by two weights per column: the row counts below and above the
band. Each row is shuffled at most twice.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wagebasket.functions.nulls import not_null
from wagebasket.operators.blocks import Blocks, sorted_blocks
from wagebasket.operators.skew import cluster_parallelism, row_hash
from wagebasket.storage.scratch import stage

COUNTS = ("others", "passed", "passed_by")

# Each ranking uses the other as a tiebreaker, so a tie in either never counts as an inversion.
_FIRST_RANKING = ["before", "after", "spread"]
_SECOND_RANKING = ["after", "before", "spread"]


def count_crossings(
    df: DataFrame, keys: Sequence[str], before_col: str, after_col: str
) -> DataFrame:
    """Add the count of ``others`` with the same ``keys`` and the ``passed`` and ``passed_by`` counts.

    A row passed another if its ``before_col`` is strictly lower and its ``after_col`` strictly
    higher. Duplicates are counted separately. Rows with a null key or value are dropped. ``df`` is
    scanned twice, once for sampling.
    """
    group_cols = [f"key_{i}" for i in range(len(keys))]
    points_df = (
        df.where(not_null(*keys, before_col, after_col))
        .select(*keys, before_col, after_col, row_hash(df), F.struct("*"))
        .toDF(*group_cols, *_FIRST_RANKING, "row")
        .withColumns(
            {"weight": F.lit(1)} | dict.fromkeys(COUNTS, F.lit(0).cast("long"))
        )
    )
    columns, bands = sorted_blocks(
        points_df, group_cols, _FIRST_RANKING, _SECOND_RANKING
    )
    by_column_df = points_df.withColumn("column", columns.number)
    counts_df = _add_block_crossings(
        by_column_df, group_cols, "column", columns, _FIRST_RANKING, _SECOND_RANKING
    )
    if columns.count > 1:
        counts_df = stage(counts_df)
        split_df = counts_df.where(columns.is_cut).withColumns(
            {"band": bands.number, "edge": F.lit(0)}
        )
        by_band_df = split_df.unionByName(
            _cross_band_counts(split_df, group_cols, bands), allowMissingColumns=True
        )
        band_order = ["edge", *_SECOND_RANKING]
        band_counts_df = _add_block_crossings(
            by_band_df, group_cols, "band", bands, ["column", *band_order], band_order
        )
        unsplit_df = counts_df.where(~columns.is_cut)
        counts_df = unsplit_df.union(
            band_counts_df.where(F.col("edge") == 0).select(unsplit_df.columns)
        )
    return counts_df.select("row.*", *COUNTS)


def weight_of_earlier_lower_ranks(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each item of a permutation, sum the weights of earlier items with a lower rank.

    Uses a most-significant-bit radix sort: in each pass, an item with a 1 bit accumulates the
    weights of earlier items in its bucket with a 0 bit. Runs in O(n log n).
    """
    positions = order = np.arange(len(ranks))
    totals = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(len(ranks).bit_length())):
        is_set, bucket_start = ranks[order] >> bit & 1, positions >> bit + 1 << bit + 1
        zeros_weight, ones_before = (
            _exclusive_cumsum(x) for x in (weights[order] * (1 - is_set), is_set)
        )
        totals[order] += is_set * (zeros_weight - zeros_weight[bucket_start])
        ones_before -= ones_before[bucket_start]
        next_order = np.empty_like(order)
        next_order[
            np.where(
                is_set, bucket_start + (1 << bit) + ones_before, positions - ones_before
            )
        ] = order
        order = next_order
    return totals


def _add_block_crossings(
    points_df: DataFrame,
    group_cols: list[str],
    block_col: str,
    blocks: Blocks,
    first_order: list[str],
    second_order: list[str],
) -> DataFrame:
    """Add each block's inversions between ``first_order`` and ``second_order`` to the counts.

    Both sorts are prefixed with the group columns, so all groups in a block are counted in one pass.
    """

    def count_inversions(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in [*group_cols, *first_order]]
        )
        order = pc.sort_indices(
            table, [(name, "ascending") for name in [*group_cols, *second_order]]
        )
        ranks = np.argsort(order.to_numpy())
        weights = table["weight"].to_numpy()
        lower_in_both = weight_of_earlier_lower_ranks(ranks, weights)
        deltas = {
            "passed": _exclusive_cumsum(weights[order.to_numpy()])[ranks]
            - lower_in_both,
            "passed_by": _exclusive_cumsum(weights) - lower_in_both,
        }
        counts = {name: pc.add(table[name], delta) for name, delta in deltas.items()}
        counts["others"] = _group_weights(table.select(group_cols), weights) - 1
        columns = {name: counts.get(name, table[name]) for name in table.column_names}
        return pa.table(columns).cast(to_arrow_schema(schema))

    bucket = F.pmod(
        F.xxhash64(F.lit(1), *group_cols),
        -(-cluster_parallelism(points_df.sparkSession) // blocks.count),
    )
    bucketed_df = points_df.withColumn("lane", bucket)
    schema = bucketed_df.schema.toNullable()
    return bucketed_df.groupBy(block_col, "lane").applyInArrow(count_inversions, schema)


def _cross_band_counts(
    split_df: DataFrame, group_cols: list[str], bands: Blocks
) -> DataFrame:
    """Count each column's rows below (``edge`` = -1) and above (``edge`` = 1) each band."""
    cell_keys = [*group_cols, "column", "band"]
    counts_df = stage(split_df.groupBy(*cell_keys).count())
    all_bands = F.explode(F.sequence(bands.first, bands.last))
    zeros_df = (
        counts_df.select(*group_cols, "column")
        .distinct()
        .select("*", all_bands, F.lit(0))
    )
    window = Window.partitionBy(*group_cols, "column")
    running_count = F.sum("count").over(window.orderBy("band"))
    total = F.sum("count").over(window)
    return (
        counts_df.union(zeros_df)
        .groupBy(*cell_keys)
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {"below": running_count - F.col("count"), "above": total - running_count}
        )
        .selectExpr(*cell_keys, "stack(2, -1, below, 1, above) AS (edge, weight)")
        .where(F.col("weight") > 0)
    )


def _group_weights(sorted_keys: pa.Table, weights: np.ndarray) -> np.ndarray:
    is_group_start = np.arange(len(weights)) == 0
    for key in sorted_keys.columns:
        is_group_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy()
    return np.add.reduceat(weights, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values) - values
