"""Interval overlap joins and gap-based sessionisation.

Spark plans a pure inequality join as a nested loop. This module rewrites it as an equi-join on
*bins*. Bin sizes are powers of four, and each span is assigned the smallest size that covers its
length, so it touches at most two bins of that size or any larger one. Two spans are matched at the
larger of their bin sizes, in the bin where their overlap starts. Every pair is therefore emitted
exactly once, no bin width needs tuning, and day-long and century-long spans can be mixed.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from wagebasket.functions.dates import microseconds
from wagebasket.functions.nulls import not_null
from wagebasket.operators.broadcasts import MAX_BROADCAST_ROWS, broadcast_if_small
from wagebasket.operators.skew import row_hash, salted_join

# A span's start (inclusive) and end (exclusive) columns, or a single column for a point.
Span = tuple[str, str] | str

_TICK_CONVERTERS = {
    DateType: F.unix_date,
    TimestampType: F.unix_micros,
    TimestampNTZType: microseconds,
}
_MAX_BIN_BITS = 63


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    max_left_length: int | None = None,
) -> DataFrame:
    """Join rows with equal ``keys`` and overlapping spans, adding the ``overlap`` length.

    Spans are half-open: [start, end). Bounds are integers, dates or timestamps, with lengths in
    units, days or microseconds respectively. A row with a null key or bound, or with an empty or
    reversed span, matches nothing. Non-key column names must differ between the two sides.

    A small ``right`` is broadcast. Otherwise both sides are shuffled, and skewed bins are salted
    across several tasks. Each side needs an extra scan to find its span lengths. Passing
    ``max_left_length`` skips that scan for the left side; a longer span then fails the job.
    """
    reserved_names = {name.lower() for name in [*left.columns, "overlap"]}
    right_cols = right.drop(*keys).columns
    if conflicts := reserved_names & {name.lower() for name in right_cols}:
        raise ValueError(f"both tables would give a column {min(conflicts)}")
    left_df = _measured(left, keys, left_span)
    right_df = _measured(right, keys, right_span)
    left_sizes = _bin_sizes_up_to(
        1 if isinstance(left_span, str) else max_left_length
    ) or _count_by_bin_size(left_df)
    right_sizes = _count_by_bin_size(right_df)
    length_error = F.raise_error(
        F.lit(f"a span is longer than the stated {max_left_length}")
    )
    validated_bits = F.when(
        F.col("own").isin(list(left_sizes)), F.col("own")
    ).otherwise(length_error)
    left_df = _explode_bins(
        left_df.withColumn("own", validated_bits), right_sizes, "left"
    )
    right_df = _explode_bins(right_df, left_sizes, "right")

    join_keys = ["key", "bits", "bin"]
    max_right_rows = 2 * len(left_sizes) * sum(right_sizes.values())
    if (
        max_right_rows <= MAX_BROADCAST_ROWS
        and (hinted_df := broadcast_if_small(right_df)) is not right_df
    ):
        joined_df = left_df.join(hinted_df, join_keys)
    else:
        joined_df = salted_join(
            left_df, right_df, join_keys, F.col("left.spread"), F.col("right.spread")
        )

    start = F.greatest("left.start", "right.start")
    end = F.least("left.end", "right.end")
    is_pair_bin_size = F.col("bits") == F.greatest("left.own", "right.own")
    return joined_df.filter(
        is_pair_bin_size & (F.col("bin") == _bin_index(start)) & (start < end)
    ).select(
        "left.row.*",
        *(F.col("right.row")[name].alias(name) for name in right_cols),
        F.try_subtract(end, start).alias("overlap"),
    )


def with_sessions(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add ``session_first`` and ``session_last``, the bounds of each span's session.

    Both bounds are inclusive here. A span extends a session if it starts at most ``max_gap`` after
    the latest end of all earlier spans. Sessions are spans too, so stored sessions can be merged
    with new points. Each key is sorted in one task, so pre-aggregate to a calendar grain to bound
    its row count.
    """
    span_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    session_window = Window.partitionBy(*keys).orderBy("session_first")
    prev_max_end = F.max(_to_ticks(df, end_col)).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        _to_ticks(df, start_col) - prev_max_end <= max_gap, None
    ).otherwise(F.col(start_col))
    return (
        df.withColumn("session_first", session_start)
        .withColumn("session_first", F.max("session_first").over(span_window))
        .withColumn("session_last", F.max(end_col).over(session_window))
    )


def span_bounds(df: DataFrame, span: Span) -> tuple[Column, Column]:
    """Return a span's inclusive start and exclusive end as integers. A point has length 1."""
    if isinstance(span, str):
        return _to_ticks(df, span), _to_ticks(df, span) + 1
    return _to_ticks(df, span[0]), _to_ticks(df, span[1])


def _to_ticks(df: DataFrame, column: str) -> Column:
    data_type = df.schema[column].dataType
    if not isinstance(data_type, (IntegralType, *_TICK_CONVERTERS)):
        raise TypeError(f"a span can't be measured in {data_type.simpleString()}")
    return _TICK_CONVERTERS.get(type(data_type), F.col)(column).cast("long")


def _measured(df: DataFrame, keys: Sequence[str], span: Span) -> DataFrame:
    """Return the joinable rows with integer bounds and their bin size in bits (``own``)."""
    start, end = span_bounds(df, span)
    max_offset = F.try_subtract(F.col("end") - 1, F.col("start"))
    bits = F.least(F.ceil(F.length(F.bin(max_offset)) / 2) * 2, F.lit(_MAX_BIN_BITS))
    return (
        df.filter(not_null(*keys))
        .select(
            F.struct(F.lit(0), *keys).alias("key"),
            start.alias("start"),
            end.alias("end"),
            row_hash(df).alias("spread"),
            F.struct("*").alias("row"),
        )
        .filter(F.col("start") < F.col("end"))
        .withColumn("own", bits.cast("int"))
    )


def _count_by_bin_size(spans_df: DataFrame) -> dict[int, int]:
    """Count spans per bin size. There are at most 32 sizes to collect."""
    return dict(spans_df.groupBy("own").count().collect())


def _bin_sizes_up_to(length: int | None) -> list[int]:
    if length is None:
        return []
    max_bits = max(length - 1, 1).bit_length()
    return [min(bits, _MAX_BIN_BITS) for bits in range(2, max_bits + 2, 2)]


def _explode_bins(
    spans_df: DataFrame, other_sizes: Collection[int], struct_col: str
) -> DataFrame:
    """Emit each span, nested in ``struct_col``, once per bin where it could match the other side."""
    sizes = F.array(*(F.greatest("own", F.lit(bits)) for bits in other_sizes)).cast(
        "array<int>"
    )
    return (
        spans_df.withColumn("bits", F.explode(F.array_distinct(sizes)))
        .withColumn(
            "bin",
            F.explode(
                F.sequence(_bin_index(F.col("start")), _bin_index(F.col("end") - 1))
            ),
        )
        .select(
            "key",
            "bits",
            "bin",
            F.struct("start", "end", "own", "spread", "row").alias(struct_col),
        )
    )


def _bin_index(tick: Column) -> Column:
    return F.call_function("shiftright", tick, F.col("bits"))
