"""Skew-aware grouping and joins, for data where a few keys may hold a large share of the rows.

Hot keys are detected by sampling. The sample only affects the execution strategy for each key:
every row is processed, and results are the same whichever keys are classified as hot.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting: a key with fewer rows than this is never treated as hot.
MIN_HOT_ROWS_SETTING = "spark.wagebasket.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# A key is hot when its row count exceeds this fraction of an average shuffle partition.
HOT_SHARE = 0.25

# Expected number of sampled rows for the smallest possible hot key. Sets the sampling fraction.
SAMPLED_ROWS_PER_HOT_KEY = 200

# Session setting: target rows per task. Hashing and sorting are much faster when the data fits in
# the CPU cache.
ROWS_PER_TASK_SETTING = "spark.wagebasket.rowsPerTask"
ROWS_PER_TASK = 200_000

# Rows-per-task multiplier for lightweight steps, such as writes or operations on aggregates.
LIGHT_TASK_FACTOR = 4

Transform = Callable[[DataFrame], DataFrame]


def cluster_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a group is worth splitting across tasks."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def estimate_task_count(
    spark: SparkSession, rows: float, light: bool = False
) -> int | None:
    """Return the task count that keeps rows per task constant as the row count ``rows`` grows.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which can leave a task with
    millions of narrow rows to hash or sort. Returns ``None`` to defer to AQE only when there are
    too few rows to use all cores.
    """
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    num_tasks = math.ceil(rows / rows_per_task / (LIGHT_TASK_FACTOR if light else 1))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Repartition by ``keys`` so aggregations and windows that include them need no new shuffle."""
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def repartition_by_row_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` for grouping by non-skewed ``keys``, such as an ID.

    Triggers a count to choose the number of partitions. Small inputs are returned unchanged,
    leaving the shuffle to the aggregation.
    """
    num_tasks = estimate_task_count(rows.sparkSession, rows.count())
    return repartition_by_keys(rows, keys, num_tasks) if num_tasks else rows


def row_hash(rows: DataFrame) -> Column:
    """Return a hash that distributes ``rows`` evenly and is deterministic across retries.

    Map and variant columns are skipped because they cannot be hashed.
    """
    hashable = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*(f"`{name.replace('`', '``')}`" for name in hashable))


class KeySplit:
    """Splits a DataFrame into rows with hot keys and rows with non-hot keys.

    Keys are identified by hash. There are at most four hot keys per shuffle partition, regardless
    of data size, so anything with one row per hot key can be collected or broadcast.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        min_rows = min_hot_rows(spark)
        max_hot_keys = int(cluster_parallelism(spark) / HOT_SHARE)

        key_hash = F.xxhash64(*keys)
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        sample = rows.select(key_hash.alias("key")).sample(fraction, seed=1)
        top_counts = (
            sample.rollup("key").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
        )
        estimated_counts = {key: count / fraction for key, count in top_counts}
        total_rows = estimated_counts.pop(None, 0)
        hot_threshold = max(min_rows, total_rows / max_hot_keys)

        self._rows, self._keys = rows, keys
        self.hot = [
            key for key, count in estimated_counts.items() if count >= hot_threshold
        ]
        self.salts = {
            key: math.ceil(estimated_counts[key] / hot_threshold) for key in self.hot
        }
        self.is_hot = key_hash.isin(self.hot)
        self.total = total_rows
        self._hot_total = sum(estimated_counts[key] for key in self.hot)

    def salt_count(self) -> Column:
        """Return the number of salt buckets needed for each row's key."""
        if not self.hot:
            return F.lit(1)
        entries = ", ".join(f"{key}L, {count}" for key, count in self.salts.items())
        return F.when(
            self.is_hot, F.expr(f"map({entries})")[F.xxhash64(*self._keys)]
        ).otherwise(1)

    def ordinary(self) -> DataFrame:
        """Return the rows with non-hot keys, partitioned by key."""
        rows = self._rows.filter(~self.is_hot) if self.hot else self._rows
        num_tasks = estimate_task_count(rows.sparkSession, self.total - self._hot_total)
        return repartition_by_keys(rows, self._keys, num_tasks)

    def apply(
        self, non_hot_fn: Transform, hot_fn: Transform, hot_by: Sequence[str] = ()
    ) -> DataFrame:
        """Transform non-hot and hot rows separately and union the results.

        Non-hot rows are partitioned by key. Hot rows are partitioned by ``hot_by`` if it is given
        and there are enough of them.
        """
        if not self.hot:
            return non_hot_fn(self.ordinary())
        hot_rows = self._rows.filter(self.is_hot)
        if hot_by and (
            num_tasks := estimate_task_count(hot_rows.sparkSession, self._hot_total)
        ):
            hot_rows = repartition_by_keys(hot_rows, hot_by, num_tasks)
        return non_hot_fn(self.ordinary()).unionByName(hot_fn(hot_rows))


def transform_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    for_hot: Transform | None = None,
    hot_by: Sequence[str] = (),
) -> DataFrame:
    """Apply a transform that processes each key independently, with as few shuffles as skew allows.

    Non-hot keys are shuffled once, by ``keys``; every aggregation or window in ``transform`` that
    includes ``keys`` reuses that partitioning. This suits transforms that start by deduplicating,
    which shuffles every row anyway. Hot keys are not co-located. They go through ``for_hot``
    (default: ``transform``), which must pre-aggregate them at a finer grain. If that grain includes
    the ``hot_by`` columns, such as an ID, the pre-aggregation also runs in fixed-size tasks.
    """
    return KeySplit(rows, keys).apply(transform, for_hot or transform, hot_by)


def skewed_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    preprocess: Transform = lambda rows: rows,
    hot_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join a lookup table that has one row per key and may be too large to broadcast.

    Only the lookup rows for hot keys are broadcast. Other keys use a shuffle join, and
    ``preprocess`` shares that shuffle as in :func:`transform_per_key`, which also documents
    ``hot_by``. ``keys`` must have the same types on both sides.
    """
    split = KeySplit(rows, keys)
    hot_lookup = F.broadcast(lookup.filter(split.is_hot))
    return split.apply(
        lambda non_hot_rows: preprocess(non_hot_rows).join(lookup, list(keys), "left"),
        lambda hot_rows: preprocess(hot_rows).join(hot_lookup, list(keys), "left"),
        hot_by,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_expr: Column,
    right_salt_expr: Column,
) -> DataFrame:
    """Inner-join two large tables whose join keys may be skewed on either or both sides.

    A hot key gets salt buckets in proportion to its row count. Its rows are assigned to buckets by
    that side's salt expression, and matching rows on the other side are replicated to each bucket.
    Sampling requires an extra scan of both tables.
    """
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in key_schema
    }
    left = left.withColumns(key_casts)
    right = right.withColumns(key_casts)
    left_salts = KeySplit(left, keys).salts
    right_salts = KeySplit(right, keys).salts
    if not left_salts and not right_salts:
        return left.join(right, list(keys))
    counts = [
        (key, left_salts.get(key, 1), right_salts.get(key, 1))
        for key in left_salts | right_salts
    ]
    salt_counts = left.sparkSession.createDataFrame(
        counts, "_key long, _left long, _right long"
    )

    def add_salts(
        rows: DataFrame, salt_expr: Column, own_col: str, other_col: str
    ) -> DataFrame:
        own_buckets, other_buckets = (
            F.coalesce(name, F.lit(1)) for name in (own_col, other_col)
        )
        return (
            rows.withColumn("_key", F.xxhash64(*keys))
            .join(F.broadcast(salt_counts), "_key", "left")
            .withColumn(own_col, F.pmod(salt_expr, own_buckets))
            .withColumn(other_col, F.explode(F.sequence(F.lit(0), other_buckets - 1)))
            .drop("_key")
        )

    salt_cols = ("_left", "_right")
    left = add_salts(left, left_salt_expr, *salt_cols)
    right = add_salts(right, right_salt_expr, *salt_cols[::-1])
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
