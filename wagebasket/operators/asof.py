"""As-of join: match each row to the previous, next or nearest row of another table.

To avoid a range join, both tables are unioned and ordered by time, and a running aggregate gives
each left row its matching right row. Skewed keys with too many rows for one task are split into
time blocks, and the match at the end of each block is carried over to subsequent blocks.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.nulls import not_null
from wagebasket.operators.blocks import Blocks, sorted_blocks
from wagebasket.operators.skew import repartition_by_keys, row_hash, estimate_task_count
from wagebasket.storage.scratch import stage


class _Sweep(NamedTuple):
    """A scan in one time direction. ``closest`` selects the best right row seen so far."""

    name: str
    step: int
    order: Callable[[str], Column]
    closest: Callable[[str], Column]


_BACKWARD_SWEEP = _Sweep("behind", 1, F.asc_nulls_first, F.max)
_FORWARD_SWEEP = _Sweep("ahead", -1, F.desc_nulls_first, F.min)
_SWEEPS = {
    "backward": [_BACKWARD_SWEEP],
    "forward": [_FORWARD_SWEEP],
    "nearest": [_BACKWARD_SWEEP, _FORWARD_SWEEP],
}


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Sequence[str],
    direction: Literal["backward", "forward", "nearest"] = "backward",
    inclusive: bool = True,
    tolerance: timedelta | float | None = None,
    pick: Literal["closest", "greatest"] = "closest",
) -> DataFrame:
    """Return each ``left`` row once, with the ``values`` of its matching ``right`` row or nulls.

    Both tables must have ``keys`` and ``time_col``. Candidates are right rows with equal join keys
    whose time is earlier (``backward``), later (``forward``) or either (``nearest``). Equal times
    also match if ``inclusive`` is set. Null keys and times never match.

    ``pick="closest"`` selects the candidate closest in time, provided it is within ``tolerance``.
    Ties are broken by earlier time, then by greater ``values``, compared in column order.
    ``pick="greatest"`` selects the greatest ``values`` regardless of distance. Use it when
    ``time_col`` is an arrival time and late-arriving stale records must not override newer ones.

    ``left`` is shuffled once and also scanned for a count and a sample. Stage it first if it is
    expensive to compute.
    """
    _validate_options(left, values, direction, inclusive, tolerance, pick)
    sweeps, key = _SWEEPS[direction], F.struct(F.lit(0), *keys).alias("key")
    if pick == "greatest":
        sweeps = [sweep._replace(closest=F.max) for sweep in sweeps]
    candidate = (
        F.struct("time", "values") if pick == "closest" else F.struct("values", "time")
    )
    right_rows = stage(
        right.filter(not_null(*keys, time_col))
        .groupBy(key, F.col(time_col).alias("time"))
        .agg(F.max(F.struct(*values)).alias("values"))
    ).select(
        "key",
        "time",
        F.lit(0).alias("side"),
        *(candidate.alias(sweep.name) for sweep in sweeps),
    )
    tie_breaker = 1 if inclusive == (direction != "forward") else -1
    left_rows = left.select(
        key,
        F.col(time_col).alias("time"),
        F.lit(tie_breaker).alias("side"),
        row_hash(left).alias("spread"),
        F.struct("*").alias("row"),
    )

    merged = left_rows.unionByName(right_rows, allowMissingColumns=True)
    num_tasks = estimate_task_count(left.sparkSession, merged.count())
    [blocks] = sorted_blocks(merged, ["key"], ["time", "side", "spread"])
    with_blocks = merged = merged.withColumn("block", blocks.number).drop("spread")
    for sweep in sweeps if blocks.count > 1 else ():
        merged = merged.unionByName(
            _carry_over_rows(with_blocks, blocks, sweep), allowMissingColumns=True
        )
    merged = repartition_by_keys(merged, ["key", "block"], num_tasks)
    with_matches = merged.withColumns(
        {sweep.name: _running_match(sweep) for sweep in sweeps}
    )
    return (
        with_matches.filter(F.col("row").isNotNull())
        .select("row", _closest_match(sweeps, tolerance)["values"].alias("values"))
        .select("row.*", "values.*")
    )


def _validate_options(
    left: DataFrame,
    values: Sequence[str],
    direction: str,
    inclusive: bool,
    tolerance: object,
    pick: str,
) -> None:
    if direction not in _SWEEPS or pick not in ("closest", "greatest"):
        raise ValueError(
            f"there is no as-of join that looks {direction} for the {pick} row"
        )
    if direction == "nearest" and not inclusive:
        raise ValueError("the nearest row is always sought at the same time too")
    if pick == "greatest" and (direction == "nearest" or tolerance is not None):
        raise ValueError(
            "the greatest row is sought in one direction, without a tolerance"
        )
    if duplicate_columns := {name.lower() for name in values} & {
        name.lower() for name in left.columns
    }:
        raise ValueError(f"both tables would give a column {min(duplicate_columns)}")


def _carry_over_rows(df: DataFrame, blocks: Blocks, sweep: _Sweep) -> DataFrame:
    """Build null-time rows that seed each block of a split key with the match from prior blocks.

    A block's result is propagated up to and including the next block that has its own right rows.
    """
    block_window = Window.partitionBy("key").orderBy(sweep.order("block"))
    final_block = blocks.last if sweep.step > 0 else blocks.first
    end_block = F.coalesce(F.lead("block").over(block_window), final_block)
    return (
        df.filter(F.col(sweep.name).isNotNull() & blocks.is_cut)
        .groupBy("key", "block")
        .agg(sweep.closest(sweep.name).alias(sweep.name))
        .withColumns(
            {sweep.name: sweep.closest(sweep.name).over(block_window), "end": end_block}
        )
        .filter(F.col("block") != F.col("end"))
        .withColumn("block", F.explode(F.sequence(F.col("block") + sweep.step, "end")))
        .drop("end")
    )


def _running_match(sweep: _Sweep) -> Column:
    time_window = Window.partitionBy("key", "block").orderBy(
        sweep.order("time"), sweep.order("side")
    )
    return sweep.closest(sweep.name).over(
        time_window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _closest_match(sweeps: list[_Sweep], tolerance: object) -> Column:
    """Return the closest candidate across sweeps, or null if it is outside ``tolerance``."""
    time = F.col("time")
    candidates = [F.col(sweep.name) for sweep in sweeps]

    def distance(candidate: Column) -> Column:
        return F.abs(time - candidate["time"])

    best_match = F.coalesce(*candidates)
    if len(candidates) > 1:
        best_match = F.when(
            distance(candidates[1]) < distance(candidates[0]), candidates[1]
        ).otherwise(best_match)
    within_tolerance = (
        time.isNotNull()
        if tolerance is None
        else distance(best_match) <= F.lit(tolerance)
    )
    return F.when(within_tolerance, best_match)
