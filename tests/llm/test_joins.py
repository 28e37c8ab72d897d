"""Tests for the helpers that keep skewed keys and long texts from overloading a task."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, settings
from wagebasket.llm import joins
from wagebasket.llm.batches import SLICE_BYTES, slice_batches
from wagebasket.operators import broadcasts


def test_large_table_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 997
    )
    df = spark.range(30_000, numPartitions=4).select(
        join_key.alias("key"), F.col("id").alias("salt")
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "2 * id AS found")
    conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf | {"spark.sql.shuffle.partitions": 16}):
        joined = joins.lookup(df, lookup_df, "key", F.col("salt"), "left")
        assert_same_rows(joined, collect_rows(df.join(lookup_df, "key", "left")))
        partition_sizes = (
            joined.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        assert max(size for _, size in collect_rows(partition_sizes)) < 30_000 / 8


def test_slices_preserve_rows_and_fit_byte_limit_unless_single_row():
    texts = ["x" * 1000] * 3000 + ["y" * 3 * SLICE_BYTES, None, ""]
    batch = pa.record_batch([texts], ["text"])
    parts = list(slice_batches([batch, batch.slice(0, 0)]))
    assert [text for part in parts for text in part["text"].to_pylist()] == texts
    assert all(part.num_rows == 1 or 0 < part.nbytes <= SLICE_BYTES for part in parts)
