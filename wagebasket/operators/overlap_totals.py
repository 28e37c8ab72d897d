"""Aggregation over overlapping spans when there are too many pairs to materialise.

Each right-side span becomes two steps of a step function: its weight is added at its start and
subtracted at its end. Running totals of the steps give the integral of all weights up to any tick,
and a left-side span's total is the integral at its end minus the integral at its start. Two sorted
sweeps evaluate these, so the cost scales with the number of spans even if they all overlap.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from wagebasket.functions.nulls import not_null
from wagebasket.operators.asof import asof_join
from wagebasket.operators.blocks import sorted_blocks
from wagebasket.operators.intervals import Span, span_bounds
from wagebasket.operators.skew import (
    KeySplit,
    repartition_by_keys,
    row_hash,
    estimate_task_count,
)
from wagebasket.storage.scratch import create_scratch_folder, stage

# Spark rounds products of high-precision decimals to this scale.
MAX_WEIGHT_PLACES = 6

# The span boundaries at which the running totals are evaluated.
_READINGS = ("first", "last")


def overlap_totals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    weight_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each row of ``left`` once, with totals over the rows of ``right`` that overlap it.

    ``overlapping`` counts the overlapping rows with equal ``keys``, ``overlap`` sums their overlap
    lengths, and ``<weight>_total`` sums each of ``weight_cols`` times the overlap length. Filtering
    on ``overlapping`` gives a semi or anti join, and dividing a total by ``overlap`` gives a
    time-weighted mean.

    Spans are defined as in :func:`wagebasket.operators.intervals.overlap_join`. Unmatched rows get
    zeros, and a null weight counts as 0. Weights must be integers or decimals: each total is a small
    difference of large sums, so floating point would suffer catastrophic cancellation.

    Both inputs are scanned several times, for samples and bounds. Stage them if they are expensive
    to compute.
    """
    total_cols = ["overlap", *(f"{name}_total" for name in weight_cols)]
    added_cols = {name.lower() for name in ["overlapping", *total_cols]}
    if conflicts := added_cols & {name.lower() for name in left.columns}:
        raise ValueError(f"the left table already has a column {min(conflicts)}")
    scales = [0, *(_places(right, name) for name in weight_cols)]
    key_exprs = common_keys(keys, left, right)
    key_cols = list(key_exprs)
    level_cols = [f"level_{i}" for i in range(len(scales))]

    start, end = span_bounds(left, left_span)
    ticks = F.when(start < end, start), F.when(start < end, end - 1)
    left_df = left.select(*key_exprs.values(), *ticks, row_hash(left), F.struct("*"))
    left_df = left_df.toDF(*key_cols, *_READINGS, "spread", "row")

    start, end = span_bounds(right, right_span)
    right_df = right.filter(not_null(*keys) & (start < end))
    right_df = right_df.select(*key_exprs.values(), start, end, F.lit(1), *weight_cols)
    right_df = right_df.toDF(*key_cols, "start", "end", *level_cols)
    use_long = _fits_long(right_df, level_cols, scales)
    heights = [
        _step_height(name, scale, use_long) for name, scale in zip(level_cols, scales)
    ]

    overlap_count = F.zeroifnull("last_opened") - F.zeroifnull("first_closed")
    total_exprs = (
        _total(i, scales[i], use_long).alias(name) for i, name in enumerate(total_cols)
    )
    boundary_totals_df = _with_boundary_totals(left_df, right_df, key_cols, heights)
    return boundary_totals_df.select(
        "row.*", overlap_count.alias("overlapping"), *total_exprs
    )


def common_keys(keys: Sequence[str], *dfs: DataFrame) -> dict[str, Column]:
    """Map ``key_<n>`` to each key cast to its common type across ``dfs``, or a constant if no keys."""
    common_schema = reduce(DataFrame.union, (df.select(*keys) for df in dfs)).schema
    cast_keys = [
        F.col(key).cast(field.dataType) for key, field in zip(keys, common_schema)
    ]
    return {f"key_{i}": column for i, column in enumerate(cast_keys or [F.lit(0)])}


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    sum_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``keys``, ``order`` and per-group cumulative sums of ``sum_cols``, including ties.

    Null keys form a group, and nulls sort first. A large group is split into blocks, each seeded
    with an extra row holding the total of the preceding blocks. ``rows`` is scanned up to three
    times. Tied rows stay in one block, so pre-aggregate them if there may be many. Columns in
    ``keep`` are passed through unchanged.
    """
    [blocks] = sorted_blocks(rows, keys, [order])
    block_exprs = (
        F.struct(F.lit(0), *keys),
        blocks.number,
        blocks.is_cut,
        F.col(order),
        F.lit(True),
    )
    amount_cols = [f"amount_{i}" for i in range(len(sum_cols))]
    passthrough_cols = [f"kept_{i}" for i in range(len(keep))]
    blocks_df = rows.select(*block_exprs, *sum_cols, *keep)
    blocks_df = blocks_df.toDF(
        "key", "block", "is_cut", "order", "is_own", *amount_cols, *passthrough_cols
    )
    if blocks.count > 1:
        preceding_window = Window.partitionBy("key").orderBy("block")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets_df = (
            blocks_df.filter("is_cut")
            .groupBy("key", "block")
            .agg(*(F.sum(name).alias(name) for name in amount_cols))
            .withColumns(
                {name: F.sum(name).over(preceding_window) for name in amount_cols}
            )
        )
        blocks_df = blocks_df.unionByName(offsets_df, allowMissingColumns=True)
    running_window = Window.partitionBy("key", "block").orderBy("order")
    return (
        blocks_df.withColumns(
            {name: F.sum(name).over(running_window) for name in amount_cols}
        )
        .filter("is_own")
        .select(
            *(F.col("key")[name] for name in keys),
            "order",
            *amount_cols,
            *passthrough_cols,
        )
        .toDF(*keys, order, *sum_cols, *keep)
    )


def _places(rows: DataFrame, weight: str) -> int:
    data_type = rows.schema[weight].dataType
    scale = getattr(data_type, "scale", 0)
    if (
        not isinstance(data_type, (IntegralType, DecimalType))
        or scale > MAX_WEIGHT_PLACES
    ):
        raise TypeError(
            f"weights in {data_type.simpleString()} can't be added up exactly"
        )
    return scale


def _fits_long(spans_df: DataFrame, level_cols: list[str], places: list[int]) -> bool:
    """Return whether all sums fit in unscaled 64-bit integers. Wide decimals are much slower."""

    def magnitude(name: str) -> Column:
        return F.abs(F.col(name).cast("double"))

    total_weight = sum(
        F.zeroifnull(F.sum(magnitude(name))) * 10**scale
        for name, scale in zip(level_cols, places)
    )
    tick_bound = F.max(F.greatest(magnitude("start"), magnitude("end"))) + 1
    return spans_df.agg(F.zeroifnull(total_weight * tick_bound)).first()[0] < 2**60


def _step_height(level_col: str, places: int, use_long: bool) -> Column:
    if not use_long:
        return F.col(level_col).cast(DecimalType(38, places))
    return (F.col(level_col) * 10**places).cast("long")


def _steps(spans_df: DataFrame, key: list[str], heights: list[Column]) -> DataFrame:
    """Count span starts and ends per key and ``tick``, and compute the net change in each height.

    ``level_<n>`` is the net change and ``moment_<n>`` is that change multiplied by its tick.
    """
    level_cols = [f"level_{i}" for i in range(len(heights))]
    sign = 1 - 2 * F.col("ends")
    return (
        spans_df.withColumns(dict(zip(level_cols, heights)))
        .select(
            *key,
            *level_cols,
            F.posexplode(F.array("start", "end")).alias("ends", "tick"),
        )
        .groupBy(*key, "tick")
        .agg(
            F.count_if(sign > 0).alias("opened"),
            F.count_if(sign < 0).alias("closed"),
            *(F.sum(sign * F.col(name)).alias(name) for name in level_cols),
        )
        .withColumns(
            {
                f"moment_{i}": F.col(name) * F.col("tick")
                for i, name in enumerate(level_cols)
            }
        )
    )


def _with_boundary_totals(
    spans_df: DataFrame, others: DataFrame, key: list[str], heights: list[Column]
) -> DataFrame:
    """Add the running step totals at each span's boundaries as ``first_<total>`` and ``last_<total>``.

    Many spans often share a few ticks, as with dates, so a key is only split into blocks if it is
    still hot after aggregation to steps.
    """
    span_skew = KeySplit(others, key)
    steps_df = _steps(span_skew.ordinary(), key, heights)
    if not span_skew.hot:
        return _totals_by_sweep(spans_df, steps_df, key, span_skew.total)
    hot_steps_df = stage(_steps(others.filter(span_skew.is_hot), key, heights))
    step_skew = KeySplit(hot_steps_df, key)
    if not step_skew.hot:
        return _totals_by_sweep(
            spans_df, steps_df.union(hot_steps_df), key, span_skew.total
        )
    is_hot = step_skew.is_hot
    unsplit_df = _totals_by_sweep(
        spans_df.filter(~is_hot),
        steps_df.union(hot_steps_df.filter(~is_hot)),
        key,
        span_skew.total,
    )
    return unsplit_df.unionByName(
        _totals_by_asof_join(spans_df.filter(is_hot), hot_steps_df.filter(is_hot), key)
    )


def _totals_by_sweep(
    spans_df: DataFrame, steps_df: DataFrame, key: list[str], step_count: float
) -> DataFrame:
    """Compute both boundary totals in one shuffle, salting hot keys and replicating their steps."""
    span_skew = KeySplit(spans_df, key)
    sum_cols = steps_df.drop(*key, "tick").columns
    salt_count = span_skew.salt_count()
    partition_cols = [*key, "salt"]
    salted_df = spans_df.withColumn(
        "salt", F.pmod("spread", salt_count).cast("int")
    ).drop("spread")
    replicated_df = steps_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    replicated_df = replicated_df.select(
        *partition_cols,
        *(F.col("tick").alias(boundary) for boundary in _READINGS),
        *sum_cols,
    )
    task_count = estimate_task_count(
        spans_df.sparkSession, max(span_skew.total, step_count)
    )
    merged_df = repartition_by_keys(
        salted_df.unionByName(replicated_df, allowMissingColumns=True),
        partition_cols,
        task_count,
    )
    boundary_totals = (
        F.sum(name)
        .over(Window.partitionBy(*partition_cols).orderBy(boundary))
        .alias(f"{boundary}_{name}")
        for boundary in _READINGS
        for name in sum_cols
    )
    return merged_df.select("row", *_READINGS, *boundary_totals).filter(
        F.col("row").isNotNull()
    )


def _totals_by_asof_join(
    spans_df: DataFrame, steps_df: DataFrame, key: list[str]
) -> DataFrame:
    """Look up each boundary's totals with an as-of join, which splits a key into time blocks."""
    sum_cols = steps_df.drop(*key, "tick").columns

    with create_scratch_folder(spans_df.sparkSession, "overlaps") as folder:
        cumulative_df = stage(
            running_totals(steps_df, key, "tick", sum_cols), f"{folder}/standing"
        )

        def join_totals(df: DataFrame, boundary: str) -> DataFrame:
            total_cols = [f"{boundary}_{name}" for name in sum_cols]
            return asof_join(
                df,
                cumulative_df.toDF(*key, boundary, *total_cols),
                key,
                boundary,
                total_cols,
            )

        joined_df = join_totals(stage(join_totals(spans_df, "first")), "last")
    return joined_df.drop(*key, "spread")


def _total(nth: int, places: int, use_long: bool) -> Column:
    """Integrate the ``nth`` step function over a span, summing each change times the elapsed time."""

    def integrate_to(boundary: str, tick: Column) -> Column:
        return F.zeroifnull(
            F.col(f"{boundary}_level_{nth}") * tick - F.col(f"{boundary}_moment_{nth}")
        )

    total = integrate_to("last", F.col("last") + 1) - integrate_to(
        "first", F.col("first")
    )
    if use_long and places:
        total *= Decimal(1).scaleb(-places)
    return total.cast(DecimalType(38, places))
