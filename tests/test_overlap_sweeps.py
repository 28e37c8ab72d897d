"""Tests that overlap totals are exact and use one sweep unless a key has many distinct endpoints."""

from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, settings
from wagebasket.operators import overlap_totals as totals
from wagebasket.operators.skew import MIN_HOT_ROWS_SETTING

SPAN_COLUMNS = ("start", "end")


def test_spans_with_few_distinct_endpoints_use_balanced_partitions_without_blocks(
    spark,
):
    df = spark.range(6000).selectExpr(
        "id", "7 AS key", "id % 3 AS start", "id % 3 + 2 AS end"
    )
    long_key_df = df.withColumn("key", F.col("key").cast("long"))
    skew_conf = {
        MIN_HOT_ROWS_SETTING: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, skew_conf), patch.object(
        totals, "asof_join", side_effect=AssertionError
    ):
        totals_df = totals.overlap_totals(
            df, long_key_df, ["key"], SPAN_COLUMNS, SPAN_COLUMNS
        )
        assert_same_rows(
            totals_df.groupBy("start", "overlapping", "overlap").count(),
            [(0, 4000, 6000, 2000), (1, 6000, 8000, 2000), (2, 4000, 6000, 2000)],
        )
        partition_sizes = (
            totals_df.filter("overlapping > 0").groupBy(F.spark_partition_id()).count()
        )
        assert max(size for _, size in collect_rows(partition_sizes)) < 2000


@pytest.mark.parametrize("start", [0, 2**46, 2**48, 2**62, -(2**62)])
def test_totals_are_exact_for_sums_within_and_beyond_int64_range(spark, start):
    rows = [
        (start, start + 3, Decimal("99.99")),
        (start + 1, start + 5, Decimal("-0.01")),
    ]
    df = spark.createDataFrame(rows, "start long, end long, price decimal(18,2)")
    totals_df = totals.overlap_totals(
        df, df, [], SPAN_COLUMNS, SPAN_COLUMNS, ["price"]
    ).drop(*df.columns)
    assert [dtype for _, dtype in totals_df.dtypes] == [
        "bigint",
        "decimal(38,0)",
        "decimal(38,2)",
    ]
    assert_same_rows(totals_df, [(2, 5, Decimal("299.95")), (2, 6, Decimal("199.94"))])
