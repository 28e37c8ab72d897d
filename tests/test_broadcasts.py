"""Tests for the size check that runs before a DataFrame is broadcast."""

import pytest

from tests.support import collect_rows
from wagebasket.operators import broadcasts
from wagebasket.operators.broadcasts import broadcast_if_small, probe_row_sizes


@pytest.fixture(autouse=True)
def overestimated(monkeypatch):
    monkeypatch.setattr(broadcasts, "is_small", lambda df: False)


@pytest.mark.parametrize(
    "wide",
    [
        "{}",
        "binary({})",
        "array(NULL, {})",
        "map(id, {})",
        "struct(id, array(struct({})))",
    ],
)
def test_wide_rows_are_not_broadcast_or_collected(spark, wide):
    df = spark.range(20).selectExpr(
        "id", wide.format("repeat('ž', 250000 + id)") + " AS wide"
    )
    assert probe_row_sizes(df).nbytes < 10_000
    assert broadcast_if_small(df) is df


@pytest.mark.parametrize("rows, width", [(0, 1), (5, 1), (5, 200)])
def test_small_table_is_broadcast_with_rows_unchanged(spark, rows, width):
    df = spark.range(rows).selectExpr(
        *("id AS bytes", f"nullif(repeat('x', id * {width}), '') AS row"),
        *("struct(id, 1.50 AS price) AS `odd.name`", "timestamp_ntz'2020-01-01' AS at"),
    )
    broadcast_df = broadcast_if_small(df)
    assert broadcast_df is not df and broadcast_df.dtypes == df.dtypes
    assert collect_rows(broadcast_df) == collect_rows(df)


def test_table_over_row_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_ROWS", 10)
    at_limit = spark.range(10)
    over_limit = spark.range(11)
    assert (
        broadcast_if_small(at_limit) is not at_limit
        and broadcast_if_small(over_limit) is over_limit
    )
