"""Period-based lags and joins for time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.nulls import not_null


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_cols: Sequence[str],
    offset: int = 1,
    prefix: str = "prev_",
) -> DataFrame:
    """Add prefixed ``period_col`` and ``value_cols`` from the row exactly ``offset`` periods earlier.

    The lagged columns are null if that row is missing; gaps are never filled. ``df`` must have one
    row per key and period, so a window never holds more rows than there are periods.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    lag_cols = [period_col, *value_cols]
    if offset == 1:
        is_consecutive = F.lag(period_col).over(window).cast("long") + 1 == F.col(
            period_col
        )
        lagged = [F.when(is_consecutive, F.lag(name).over(window)) for name in lag_cols]
    else:
        frame = window.rangeBetween(-offset, -offset)
        lagged = [
            F.when(F.col(period_col).isNotNull(), F.first(name).over(frame))
            for name in lag_cols
        ]
    return df.withColumns(
        {prefix + name: value for name, value in zip(lag_cols, lagged)}
    )


def align_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_cols: Sequence[str],
    offset: int = 1,
) -> DataFrame:
    """Return rows with a match exactly ``offset`` periods earlier, added as ``prev_`` columns.

    Equivalent to a self-join on the shifted period, where null keys never match, but scans ``df``
    only once.
    """
    lagged_df = with_lag(
        df.filter(not_null(*keys, period_col)), keys, period_col, value_cols, offset
    )
    return lagged_df.filter(not_null(f"prev_{period_col}"))


def join_yearly(df: DataFrame, yearly_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``year`` to a table that has at most one row per year.

    ``yearly_df`` is bounded by the number of years regardless of data volume, so it is broadcast.
    Shuffling ``df`` by year would concentrate all the work in a few tasks.
    """
    return df.join(F.broadcast(yearly_df), "year", how)
