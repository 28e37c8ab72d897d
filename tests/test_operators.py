"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
import statistics
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    ALL_KEYS_HOT_CONF,
    assert_same_rows,
    reference_sigma_clip,
    to_money,
    collect_rows,
    settings,
)
from wagebasket.operators import kmeans, ranks
from wagebasket.operators.bootstrap import ratio_intervals
from wagebasket.operators.clipping import Cell, clip_cells, sigma_clip
from wagebasket.operators.periods import align_periods
from wagebasket.operators.runs import equal_value_runs
from wagebasket.operators.skew import MIN_HOT_ROWS_SETTING, KeySplit, skewed_lookup

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("offset", [1, 3])
def test_align_periods_matches_self_join(spark, offset):
    rng = random.Random(offset)
    key_years = [
        (key, year) for key in ("a", "b", None) for year in (None, *range(-3, 20))
    ]
    rows = [
        (*pair, rng.choice([None, 0, 1, 2])) for pair in key_years if rng.random() < 0.7
    ]
    expected = [
        (key, year, value, prev_year, prev_value)
        for key, year, value in rows
        for prev_key, prev_year, prev_value in rows
        if None not in (key, year, prev_year)
        and (key, year) == (prev_key, prev_year + offset)
    ]
    panel_df = spark.createDataFrame(rows, "key string, year int, value int")
    assert_same_rows(
        align_periods(panel_df, ["key"], "year", ["value"], offset), expected
    )


def test_hot_keys_must_meet_share_and_row_count_thresholds(spark):
    key = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 5000)
    df = spark.range(600_000).withColumn("key", key)
    split = KeySplit(df, ["key"])
    assert collect_rows(df.where(split.is_hot).select("key").distinct()) == [(None,)]
    assert KeySplit(df.where("id < 30000"), ["key"]).hot == []


def test_skewed_lookup_matches_left_join_with_balanced_partitions(spark):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 50 > 0, F.col("id") % 997
    )
    skewed_df = spark.range(30_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("found")
    )
    no_broadcast_conf = {
        MIN_HOT_ROWS_SETTING: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_broadcast_conf | NO_COALESCE_CONF):
        joined_df = skewed_lookup(skewed_df, lookup_df, ["key"])
        assert_same_rows(
            joined_df, collect_rows(skewed_df.join(lookup_df, "key", "left"))
        )
        partition_sizes_df = (
            joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        assert max(size for _, size in collect_rows(partition_sizes_df)) < 30_000 / 6


def _reference_gini(values: list) -> float:
    abs_diff_sum = sum(abs(a - b) for a in values for b in values)
    return float(100 * abs_diff_sum / (2 * len(values) * sum(values)))


def test_order_statistics(spark):
    rng = random.Random(0)
    groups = {
        "one": [to_money(5)],
        "equal": [to_money(7)] * 6,
        "close": [to_money(rng.randint(10**6, 10**6 + 50) / 100) for _ in range(200)],
        "wide": [to_money(10 ** rng.uniform(-2, 15)) for _ in range(101)],
        "signed": [to_money(rng.gauss(3, 9)) for _ in range(50)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value decimal(18,2)")
    ranked_df = ranks.ranked_values(df, ["name"], "value")
    assert_same_rows(
        ranked_df,
        [
            (
                name,
                value,
                values.count(value),
                sum(v < value for v in values),
                len(values),
            )
            for name, values in groups.items()
            for value in set(values)
        ],
    )
    agg_exprs = (
        ranks.percentile("value", 90),
        ranks.median("value"),
        ranks.gini("value"),
    )
    assert_same_rows(
        ranked_df.groupBy("name").agg(*agg_exprs),
        [
            (
                name,
                sorted(values)[-(-len(values) * 9 // 10) - 1],
                statistics.median(values),
                _reference_gini(values),
            )
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize("changes", [{}, ALL_KEYS_HOT_CONF | NO_COALESCE_CONF])
def test_equal_value_runs(spark, changes):
    rng, rows, expected = random.Random(0), [], []
    for key, change_rate in enumerate([0, 0.01, 0.3, 1]):
        value, series = 0, []
        for i in range(300):
            value = (value + (rng.random() < change_rate)) % 3
            series.append((key, i // 40, 1000 * key + i, value))
        prev_value = None
        for run_no, (value, run_rows) in enumerate(
            groupby(series, lambda row: row[3]), 1
        ):
            days = [day for _, day, *_ in run_rows]
            expected.append(
                (key, run_no, days[0], days[-1], len(days), value, prev_value)
            )
            prev_value = value
        rows += series + rng.choices(series, k=100)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, day int, number int, price int")
    with settings(spark, changes):
        assert_same_rows(
            equal_value_runs(df, ["key"], "day", "number", "price"), expected
        )


@given(
    st.lists(st.integers(0, 20) | st.integers(-2000, 2000), min_size=1),
    st.integers(1, 50),
)
def test_clip_cells_is_exact_when_no_cells_need_splitting(values, width):
    cell_values = [
        list(cell) for _, cell in groupby(sorted(values), lambda value: value // width)
    ]
    cells = [
        Cell(xs[0], xs[-1], len(xs), sum(xs), sum(x * x for x in xs))
        for xs in cell_values
    ]
    retained_indices, split_indices, iterations = clip_cells(cells, sigmas=2)
    assert all(cells[i].low < cells[i].high for i in split_indices)
    if not split_indices:
        inliers = [value for i in retained_indices for value in cell_values[i]]
        assert (inliers, iterations) == reference_sigma_clip(sorted(values), sigmas=2)


def test_sigma_clip_has_no_iteration_limit_and_splits_dense_cells(spark):
    rng = random.Random(0)
    groups = {
        None: [to_money(3)] * 20,
        "on the limit": [to_money(1)] * 9 + [to_money(11)],
        "past the limit": [to_money(1)] * 10 + [to_money(11)],
        "one by one": [to_money(1)] * 12
        + [to_money(2.2**power) for power in range(3, 43)],
        "crowded": [to_money(10**12 + rng.lognormvariate(0, 3)) for _ in range(3000)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, amount decimal(18,2)")
    expected = []
    for name, values in groups.items():
        inliers, iterations = reference_sigma_clip(values, sigmas=3)
        expected.append((name, len(values), len(inliers), sum(inliers), iterations))
    assert max(row[-1] for row in expected) > 30
    assert_same_rows(sigma_clip(df, ["name"], "amount"), expected)


def test_poisson_bootstrap_agrees_with_standard_bootstrap(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = {}
    for size in (30, 200, 5000):
        old = rng.integers(10_000, 40_000, size)
        new = (old * rng.lognormal(0.02, 0.05, size)).astype(int)
        new[::400] *= 4
        sample_indices = rng.integers(size, size=(4000, size))
        ratios = new[sample_indices].sum(axis=1) / old[sample_indices].sum(axis=1)
        expected[size] = new.sum() / old.sum(), np.quantile(
            ratios, [0.005, 0.06, 0.94, 0.995]
        )
        rows += [(size, unit, int(new[unit]), int(old[unit])) for unit in range(size)]
    df = spark.createDataFrame(rows, "name int, unit long, new long, old long")
    intervals = collect_rows(ratio_intervals(df, ["name"], "unit", "new", "old"))
    for name, size, ratio, low, high in intervals:
        expected_ratio, quantiles = expected[name]
        assert (size, ratio) == (name, pytest.approx(expected_ratio))
        assert (
            quantiles[0] <= low <= quantiles[1] and quantiles[2] <= high <= quantiles[3]
        )
    rerun_df = ratio_intervals(df.repartition(3), ["name"], "unit", "new", "old")
    assert_same_rows(rerun_df, intervals)


def _run_clustering(spark, points: np.ndarray, k: int, partitions: int = 2):
    df = spark.createDataFrame(
        enumerate(points.tolist()), "id int, place array<double>"
    )
    clustered_df = kmeans.kmeans(
        df.repartition(partitions).cache(), "place", points.shape[1], k
    )
    return clustered_df.orderBy("id").toPandas()


def test_kmeans_isolates_single_outlier(spark):
    rng = np.random.default_rng(0)
    blobs = [rng.normal(centre, 1, (3000, 2)) for centre in ([0, 0], [4, 0], [0, 5])]
    blobs.append(np.array([[900.0, 900.0]]))
    points = np.vstack(blobs)
    result = _run_clustering(spark, points, k=4)
    centroids = np.array(
        [points[result.cluster == label].mean(axis=0) for label in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[result.id, result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.999
    assert (result.distance**2).sum() <= sum(
        len(blob) * blob.var(axis=0).sum() for blob in blobs
    )
    assert _run_clustering(spark, points, k=4, partitions=5).cluster.equals(
        result.cluster
    )


def test_kmeans_reseeds_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_seeded", lambda *_: [[[0.0], [99.0], [999.0]]])
    result = _run_clustering(
        spark, np.array([[0.0], [1.0], [10.0], [11.0], [30.0]]), k=3
    )
    assert list(result.cluster) == [0, 0, 1, 1, 2]


def test_kmeans_caps_cluster_count_at_number_of_distinct_points(spark):
    result = _run_clustering(spark, np.array([[1.0, 1.0], [2.0, 2.0], [1.0, 1.0]]), k=4)
    assert list(result.cluster) == [0, 1, 0] and not result.distance.any()
