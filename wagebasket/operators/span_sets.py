"""Union, intersection and difference of time intervals (spans), using a sweep-line algorithm.

A table's *depth* is its number of active spans: each adds one at its start and subtracts one at its
end. Running totals give the depths at every boundary, and a result span starts or ends wherever a
predicate on those depths changes value. Spans are never joined pairwise, and hot keys are
partitioned into time blocks.

Spans are half-open, ``[start, end)``, and bounds may be of any orderable type. Spans that are
empty, reversed, or have a null key or bound are ignored. Every result has the ``keys`` and the
first table's two bound columns. Result spans are maximal, so those of one key are neither
overlapping nor adjacent. Sampling requires an extra scan, so stage inputs that are expensive to
compute.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.nulls import not_null
from wagebasket.operators.asof import asof_join
from wagebasket.operators.overlap_totals import common_keys, running_totals
from wagebasket.operators.skew import transform_per_key
from wagebasket.storage.scratch import create_scratch_folder, stage

Bounds = tuple[str, str]


def merge_spans(
    spans: DataFrame, keys: Sequence[str], bounds: Bounds, min_depth: int = 1
) -> DataFrame:
    """Return the intervals covered by at least ``min_depth`` spans per key, counting duplicates."""
    if min_depth < 1:
        raise ValueError("the time that no span covers has no bounds")
    return _spans_where(lambda depth: depth >= min_depth, keys, (spans, bounds))


def intersect_spans(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Bounds,
    right_span: Bounds,
) -> DataFrame:
    """Return the intervals covered by both ``left`` and ``right`` for each key."""
    tables = (left, left_span), (right, right_span)
    return _spans_where(
        lambda l_depth, r_depth: (l_depth > 0) & (r_depth > 0), keys, *tables
    )


def subtract_spans(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Bounds,
    right_span: Bounds,
) -> DataFrame:
    """Return the intervals covered by ``left`` but not ``right`` for each key."""
    tables = (left, left_span), (right, right_span)
    return _spans_where(
        lambda l_depth, r_depth: (l_depth > 0) & (r_depth == 0), keys, *tables
    )


def _spans_where(
    predicate: Callable[..., Column],
    keys: Sequence[str],
    *tables: tuple[DataFrame, Bounds],
) -> DataFrame:
    """Return the spans where the tables' depths satisfy ``predicate``.

    The predicate must be false when all depths are 0.
    """
    depth_cols = [f"depth_{i}" for i in range(len(tables))]
    delta_cols = [f"change_{i}" for i in range(len(tables))]
    was_open = predicate(
        *(F.col(depth) - F.col(delta) for depth, delta in zip(depth_cols, delta_cols))
    )
    key_exprs = common_keys(keys, *(df for df, _ in tables))
    key_cols = list(key_exprs)

    def select_valid_spans(
        table_index: int, df: DataFrame, start: str, end: str
    ) -> DataFrame:
        spans = df.filter(not_null(*keys) & (F.col(start) < F.col(end)))
        spans = spans.select(*key_exprs.values(), start, end, F.lit(table_index))
        return spans.toDF(*key_cols, "start", "end", "table")

    def find_boundaries(running_depths: DataFrame) -> DataFrame:
        flagged = running_depths.withColumn("opens", predicate(*map(F.col, depth_cols)))
        return flagged.filter(F.col("opens") != was_open).select(
            *key_cols, "moment", "opens"
        )

    def sweep_with_window(spans: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key_cols).orderBy("moment")
        sums = {
            depth: F.sum(delta).over(window)
            for depth, delta in zip(depth_cols, delta_cols)
        }
        boundaries = find_boundaries(
            _steps(spans, key_cols, delta_cols).withColumns(sums)
        )
        return boundaries.withColumn("end", F.lead("moment").over(window)).filter(
            "opens"
        )

    def sweep_in_blocks(spans: DataFrame) -> DataFrame:
        with create_scratch_folder(spans.sparkSession, "spans") as folder:
            deltas = stage(_steps(spans, key_cols, delta_cols), f"{folder}/steps")
            deltas = deltas.withColumns(dict(zip(depth_cols, map(F.col, delta_cols))))
            boundaries = stage(
                find_boundaries(
                    running_totals(
                        deltas, key_cols, "moment", depth_cols, keep=delta_cols
                    )
                )
            )
        ends = boundaries.filter("NOT opens").withColumn("end", F.col("moment"))
        return asof_join(
            boundaries.filter("opens"), ends, key_cols, "moment", ["end"], "forward"
        )

    inputs = (
        select_valid_spans(i, df, *bounds) for i, (df, bounds) in enumerate(tables)
    )
    result = transform_per_key(
        reduce(DataFrame.union, inputs), key_cols, sweep_with_window, sweep_in_blocks
    )
    return result.select(*key_cols[: len(keys)], "moment", "end").toDF(
        *keys, *tables[0][1]
    )


def _steps(spans: DataFrame, key_cols: list[str], delta_cols: list[str]) -> DataFrame:
    """Return each table's net depth change per key and boundary. Adjacent spans cancel out."""
    signs = (
        F.expr(f"if(table = {i}, 1 - 2 * ends, 0)") for i in range(len(delta_cols))
    )
    return (
        spans.select(
            *key_cols,
            "table",
            F.posexplode(F.array("start", "end")).alias("ends", "moment"),
        )
        .groupBy(*key_cols, "moment")
        .agg(*(F.sum(sign).alias(name) for sign, name in zip(signs, delta_cols)))
        .filter(" OR ".join(f"{name} <> 0" for name in delta_cols))
    )
