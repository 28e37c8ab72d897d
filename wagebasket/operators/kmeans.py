"""Deterministic k-means: the best of many restarts, each seeded, fitted and scored on all points.

Scans are shared across restarts. Each restart is initialised with k-means++ (Arthur and
Vassilvitskii, 2007) using hashes of the points as the source of randomness, so the result does not
depend on partitioning. Only the ``k`` centres per restart are collected to the driver.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

RESTARTS = 24

# A restart has converged when at most this fraction of points would be reassigned to another centre.
MISPLACED_SHARE = 0.001

Centres = list[list[float]]


def kmeans(
    rows: DataFrame, features_col: str, dimensions: int, k: int, seed: int = 0
) -> DataFrame:
    """Cluster on the array column ``features_col``, adding ``cluster`` and ``distance`` to its mean.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer. ``rows`` is
    scanned many times, so pass a stored or staged table.
    """
    points_df = rows.select(F.col(features_col).alias("point"))
    initial_centres = _seeded(points_df, dimensions, k, seed)
    if not initial_centres[0]:
        return rows.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    means, centres = zip(*sorted(zip(*_best_restart(points_df, initial_centres))))
    nearest = _nearest_cluster(
        _squared_distances(features_col, "_centres", len(centres), dimensions)
    )
    return (
        rows.withColumns(
            {"_centres": _array_literal(centres, 2), "_means": _array_literal(means, 2)}
        )
        .withColumn("cluster", nearest)
        .withColumn(
            "distance",
            F.sqrt(
                F.expr(
                    _squared_distance_sql(features_col, "_means[cluster]", dimensions)
                )
            ),
        )
        .drop("_centres", "_means")
    )


def _array_literal(values, depth: int) -> Column:
    return F.from_json(
        F.lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth
    )


def _squared_distance_sql(point_col: str, centre_expr: str, dimensions: int) -> str:
    diffs = (
        f"(get({point_col}, {axis}) - get({centre_expr}, {axis}))"
        for axis in range(dimensions)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _squared_distances(
    point_col: str, centres_col: str, k: int, dimensions: int
) -> Column:
    """Return an array of squared distances to the ``k`` centres in ``centres_col``."""
    return F.array(
        *(
            F.expr(_squared_distance_sql(point_col, f"{centres_col}[{i}]", dimensions))
            for i in range(k)
        )
    )


def _nearest_cluster(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _seeded(points_df: DataFrame, dimensions: int, k: int, seed: int) -> list[Centres]:
    """Choose the initial centres for each restart with k-means++.

    Centres are sampled one at a time, weighted by squared distance to the nearest chosen centre.
    Each point draws an exponential variate with its weight as the rate, and the minimum is selected.
    """
    counts_df = points_df.groupBy("point").count()
    initial_centres: list[Centres] = [[] for _ in range(RESTARTS)]
    for num_chosen in range(k):
        uniform = (
            F.pmod(F.xxhash64(F.lit([seed, num_chosen]), "restart", "point"), 2**40) + 1
        ) / 2**40
        weight = (
            F.array_min(_squared_distances("point", "centres", num_chosen, dimensions))
            if num_chosen
            else 1
        )
        sampled_df = (
            counts_df.select(
                "*",
                F.posexplode(_array_literal(initial_centres, 3)).alias(
                    "restart", "centres"
                ),
            )
            .withColumn("wait", F.try_divide(-F.log(uniform), F.col("count") * weight))
            .groupBy("restart")
            .agg(F.min_by("point", "wait"))
            .dropna()
        )
        for restart, centre in sampled_df.collect():
            initial_centres[restart].append(centre)
        if len(initial_centres[0]) == num_chosen:
            break
    return initial_centres


def _best_restart(
    points_df: DataFrame, initial_centres: list[Centres]
) -> tuple[Centres, Centres]:
    """Return the lowest-cost converged restart's cluster means and the centres used to assign points.

    The centre of an empty cluster is reinitialised to the point farthest from the other centres.
    """
    k = len(initial_centres[0])
    active = [(centres, None) for centres in initial_centres]
    converged = []
    while active:
        steps = zip(active, _lloyd_steps(points_df, active))
        active = []
        for (centres, prev_centres), clusters in steps:
            means = [cluster.mean for cluster in clusters]
            num_reassigned, num_points, cost = map(
                sum, zip(*((c.moved, c.size, c.cost) for c in clusters))
            )
            if len(means) < k:
                active.append(
                    (
                        means + [_farthest_point(points_df, means)] * (k - len(means)),
                        None,
                    )
                )
            elif prev_centres and num_reassigned <= MISPLACED_SHARE * num_points:
                converged.append((cost, centres, prev_centres))
            else:
                active.append((means, centres))
    return min(converged)[1:]


def _farthest_point(points_df: DataFrame, centres: Centres) -> list[float]:
    min_sq_distance = F.array_min(
        _squared_distances("point", "centres", len(centres), len(centres[0]))
    )
    with_centres_df = points_df.withColumn("centres", _array_literal(centres, 2))
    return with_centres_df.agg(
        F.max(F.struct(min_sq_distance, "point"))["point"]
    ).first()[0]


def _lloyd_steps(points_df: DataFrame, centre_pairs: list[tuple]) -> list[list[Row]]:
    """Run one Lloyd iteration per (current, previous) pair and summarise each non-empty cluster."""
    k = len(centre_pairs[0][0])
    dimensions = len(centre_pairs[0][0][0])
    distances, prev_distances = (
        _squared_distances("point", f"pair[{i}]", k, dimensions) for i in (0, 1)
    )
    summaries_df = (
        points_df.select(
            "point",
            F.posexplode(_array_literal(centre_pairs, 4)).alias("restart", "pair"),
        )
        .withColumns({"now": distances, "before": prev_distances})
        .groupBy("restart", _nearest_cluster(F.col("now")))
        .agg(
            F.array(*(F.avg(F.get("point", axis)) for axis in range(dimensions))).alias(
                "mean"
            ),
            F.count_if(
                _nearest_cluster(F.col("now")) != _nearest_cluster(F.col("before"))
            ).alias("moved"),
            F.count("*").alias("size"),
            F.sum(F.array_min("now")).alias("cost"),
        )
    )
    by_restart = defaultdict(list)
    for summary in sorted(summaries_df.collect()):
        by_restart[summary.restart].append(summary)
    return list(by_restart.values())
