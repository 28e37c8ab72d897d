"""Exact iterative sigma clipping in a few passes over the data, regardless of iteration count.

The values retained by clipping always form one contiguous range. Each group is therefore summarised
as histogram *cells*: narrow ranges with their count, sum and sum of squares. All iterations run on
that summary, and are exact as long as no clipping bound falls inside a cell. Cells that straddle a
bound are split into finer ones from the source data, and the group is clipped again.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.ranks import band_of
from wagebasket.storage.scratch import stage

# Sub-cells per split. Large enough to separate even 18-digit values in a few passes.
SPLIT_FACTOR = 512


class Cell(NamedTuple):
    """Summary statistics for a range of values, measured in hundredths."""

    low: int
    high: int
    size: int
    total: int
    squares: int


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int = 3
) -> DataFrame:
    """Iteratively drop values over ``sigmas`` population standard deviations from the group mean.

    ``value_col`` must be a non-null decimal with scale 2. Returns ``keys``, the group ``size``, the
    count and sum of retained values (``kept``, ``kept_total``) and the number of ``iterations``
    that removed outliers.
    """

    def clip_group(group: pa.Table) -> pa.Table:
        return _clip_group(group, sigmas)

    values_df = stage(
        df.select(
            *keys, band_of(value_col).alias("band"), F.col(value_col).alias("value")
        )
    )
    cells_df = _aggregate_cells(values_df, keys)
    schema = f"{cells_df.schema.toDDL()}, kept boolean, cut boolean, settled boolean, iterations int"
    converged_dfs = []
    while True:
        clipped_df = stage(cells_df.groupBy(*keys).applyInArrow(clip_group, schema))
        converged_dfs.append(clipped_df.filter("settled"))
        if clipped_df.filter("cut").count() == 0:
            break
        unsplit_df = clipped_df.filter("NOT settled AND NOT cut").select(
            *cells_df.columns
        )
        cells_df = unsplit_df.union(
            _split_cells(clipped_df.filter("cut"), values_df, keys)
        )
    return (
        reduce(DataFrame.union, converged_dfs)
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("size"),
            F.sum(F.when(F.col("kept"), F.col("size"))).alias("kept"),
            F.sum(F.when(F.col("kept"), F.col("total"))).alias("kept_total"),
            F.max("iterations").alias("iterations"),
        )
    )


def _aggregate_cells(
    values_df: DataFrame, keys: Sequence[str], *sub_band_cols: Column
) -> DataFrame:
    value = F.col("value")
    cells_df = values_df.groupBy(*keys, "band", *sub_band_cols).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("size"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )
    return cells_df.select(*keys, "band", *Cell._fields)


def _split_cells(
    cells_df: DataFrame, values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_key = F.struct(*keys, "band").alias("place")
    ranges_df = cells_df.select(
        join_key, F.col("low").alias("start"), F.col("high").alias("end")
    )
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    joined_df = values_df.select("*", join_key).join(
        broadcast_if_small(ranges_df), "place"
    )
    in_range_df = joined_df.filter(value.between(start, end))
    return _aggregate_cells(
        in_range_df,
        keys,
        start,
        F.floor((value - start) * SPLIT_FACTOR / (end - start)),
    )


def _clip_group(group: pa.Table, sigmas: int) -> pa.Table:
    group = group.sort_by("low")
    scales = Cell(low=100, high=100, size=1, total=100, squares=10_000)
    columns = [
        _to_scaled_ints(group[name], scale) for name, scale in scales._asdict().items()
    ]
    retained, to_split, iterations = clip_cells(list(map(Cell, *columns)), sigmas)
    indices = range(len(group))
    status_cols = {
        "kept": pa.array([i in retained for i in indices]),
        "cut": pa.array([i in to_split for i in indices]),
        "settled": pa.repeat(not to_split, len(group)),
        "iterations": pa.repeat(pa.scalar(iterations, pa.int32()), len(group)),
    }
    return pa.table({name: group[name] for name in group.column_names} | status_cols)


def _to_scaled_ints(values: pa.ChunkedArray, scale: int) -> list[int]:
    ratios = (value.as_integer_ratio() for value in values.to_pylist())
    return [numerator * scale // denominator for numerator, denominator in ratios]


def clip_cells(cells: Sequence[Cell], sigmas: int) -> tuple[range, set[int], int]:
    """Clip cells sorted ascending. Return the retained indices, those to split and the iteration count.

    A cell that straddles a clipping bound is retained or dropped based on its mean. The result is
    then approximate, but close enough that most cells straddling later bounds are found in the
    same pass.
    """
    size = sum(cell.size for cell in cells)
    total = sum(cell.total for cell in cells)
    sum_squares = sum(cell.squares for cell in cells)
    retained = range(len(cells))
    to_split = set()
    iterations = 0

    def is_outlier(value_sum: int, count: int = 1) -> bool:
        scaled_variance = size * sum_squares - total**2
        return (size * value_sum - count * total) ** 2 > (
            sigmas * count
        ) ** 2 * scaled_variance

    def find_first_inlier(indices: range) -> int:
        for i in indices:
            cell = cells[i]
            is_dropped = is_outlier(cell.total, cell.size)
            spans_mean = cell.low * size <= total <= cell.high * size
            if (
                not is_outlier(cell.low)
                == is_outlier(cell.high)
                == (is_dropped and not spans_mean)
            ):
                to_split.add(i)
            if not is_dropped:
                break
        return i

    while True:
        inliers = range(
            find_first_inlier(retained), find_first_inlier(retained[::-1]) + 1
        )
        if inliers == retained:
            return retained, to_split, iterations
        for cell in [
            *cells[retained.start : inliers.start],
            *cells[inliers.stop : retained.stop],
        ]:
            size, total, sum_squares = (
                size - cell.size,
                total - cell.total,
                sum_squares - cell.squares,
            )
        retained, iterations = inliers, iterations + 1
