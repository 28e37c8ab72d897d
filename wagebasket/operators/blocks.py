"""Split groups into contiguous blocks so ordered operations on large groups run in parallel.

Rows are ordered by key hash and then by their sort columns, with block boundaries estimated from a
sample. Small groups share a block, while large groups span as many as needed, however skewed their
times or values are. Unlike range partitioning, the boundaries are literals, so a row's block is a
deterministic expression that is consistent across tables and task retries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wagebasket.operators.skew import cluster_parallelism, min_hot_rows
from wagebasket.storage.scratch import cached

# Blocks are hash-partitioned, so each partition needs several to keep partition sizes balanced.
BLOCKS_PER_PARTITION = 4
SAMPLED_ROWS_PER_BLOCK = 32


class Blocks(NamedTuple):
    """A row's block ``number``, and the ``first`` and ``last`` blocks its group may span."""

    count: int
    number: Column
    first: Column
    last: Column

    @property
    def is_cut(self) -> Column:
        """Whether the row's group may span blocks. There are fewer such groups than blocks."""
        return self.first < self.last


def sorted_blocks(
    df: DataFrame, keys: Sequence[str], *sort_orders: Sequence[str]
) -> list[Blocks]:
    """Compute balanced blocks of ``df`` for each of ``sort_orders`` in one pass. Nulls sort first.

    Block numbers are non-decreasing within a group. Sampling affects only the balance.
    """
    spark = df.sparkSession
    group_hash = F.xxhash64(F.lit(0), *keys)
    sort_keys = [F.struct(group_hash.alias("group"), *order) for order in sort_orders]
    names = [f"position_{i}" for i in range(len(sort_orders))]
    fraction = min(1.0, SAMPLED_ROWS_PER_BLOCK / min_hot_rows(spark))
    with cached(df.select(*sort_keys).toDF(*names).sample(fraction, seed=1)) as sample:
        sample_size = sample.count()
        max_blocks = BLOCKS_PER_PARTITION * cluster_parallelism(spark)
        num_blocks = min(int(sample_size / fraction / min_hot_rows(spark)), max_blocks)
        if num_blocks < 2:
            return [Blocks(1, F.lit(0), F.lit(0), F.lit(0))] * len(sort_orders)
        subsample = sample.sample(
            min(1.0, num_blocks * SAMPLED_ROWS_PER_BLOCK / sample_size), seed=2
        )
        all_boundaries = [_cuts(subsample, name, num_blocks) for name in names]
    return [
        Blocks(
            num_blocks,
            _bisect(boundaries, num_blocks, lambda boundary: boundary <= sort_key),
            _bisect(
                boundaries["group"], num_blocks, lambda boundary: boundary < group_hash
            ),
            _bisect(
                boundaries["group"], num_blocks, lambda boundary: boundary <= group_hash
            ),
        )
        for boundaries, sort_key in zip(all_boundaries, sort_keys)
    ]


def _cuts(sample: DataFrame, sort_col: str, num_blocks: int) -> Column:
    """Return block start boundaries as a constant array. Parallelism bounds the sample size."""
    starts = (
        sample.withColumn("block", F.ntile(num_blocks).over(Window.orderBy(sort_col)))
        .filter(F.col("block") > 1)
        .groupBy("block")
        .agg(F.min(sort_col).alias("start"))
    )
    starts_json = starts.agg(F.to_json(F.collect_set("start"))).first()[0]
    return F.sort_array(
        F.from_json(F.lit(starts_json), ArrayType(sample.schema[sort_col].dataType))
    )


def _bisect(
    boundaries: Column, num_blocks: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading sorted ``boundaries`` that satisfy ``predicate``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(boundaries, index + step - 1)), index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range((num_blocks - 1).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
