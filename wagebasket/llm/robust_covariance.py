"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

The estimate is the mean and covariance of the half of a group with the smallest covariance
determinant, so up to half of the rows can be arbitrary outliers. It is fitted with concentration
steps (Rousseeuw and Van Driessen, 1999) from the coordinate-wise median, and then reweighted.

Each step is one scan. Rows are aggregated map-side into narrow distance bins, and the nearest half
is assembled from those bins, so no task has to hold all the rows of a group.
"""

import json
import math
from collections.abc import Callable
from itertools import count, product
from math import lgamma

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from wagebasket.llm.joins import lookup
from wagebasket.storage.scratch import create_scratch_folder, stage

BINS_PER_LOG_UNIT = 32
REWEIGHTING_QUANTILE = 0.975
NORMAL_IQR = 1.349

# Added to every variance solely to keep the covariance invertible when a coordinate is constant.
MIN_VARIANCE = 1e-8


def fit_mcd(
    points: DataFrame,
    dim: int,
    prior_weight: int = 0,
    tolerance: float = 0.01,
    max_steps: int = 30,
    reweightings: int = 2,
) -> DataFrame:
    """Fit an MCD model for each cohort.

    Returns a staged table of ``cohort``, ``centre``, ``precision`` (row-major) and ``log_det``.

    ``points`` has a non-null ``cohort`` and a ``vector`` of ``dim`` doubles. Points are
    deduplicated so that many identical rows can't be mistaken for the clean half. Covariance
    estimates from small cohorts are unreliable, so each is shrunk towards the pooled inlier
    covariance of all cohorts, weighted as ``prior_weight`` extra rows. Iteration stops when no
    cohort's log determinant decreases by more than ``tolerance``.

    With many outliers, the nearest half covers most of the clean points, so the first reweighted
    model overestimates the spread and accepts too many points. The second pass corrects this.
    """
    with create_scratch_folder(points.sparkSession, "mcd") as scratch_dir:
        paths = (f"{scratch_dir}/{index}" for index in count())
        points = stage(points.select("cohort", "vector").distinct(), next(paths))
        model = stage(_initial_estimate(points, dim), next(paths))
        for _ in range(max_steps):
            moments = _nearest_half_moments(_with_distance(points, model, dim), dim)
            convergence = Observation()
            gain = F.max(F.col("earlier_log_det") - F.col("log_det")).alias("gain")
            model = _estimate_model(moments, dim, 0.5, prior_weight, next(paths))
            model = stage(model.observe(convergence, gain), next(paths))
            if (convergence.get.get("gain") or 0) <= tolerance:
                break
        for _ in range(reweightings):
            inliers = _inlier_moments(_with_distance(points, model, dim), dim)
            model = _estimate_model(
                inliers, dim, REWEIGHTING_QUANTILE, prior_weight, next(paths)
            )
            model = stage(model, next(paths))
        return stage(model.drop("earlier_log_det"))


def squared_distance(
    vector_col: str, centre_col: str, precision_col: str, dim: int
) -> Column:
    """Compute the squared Mahalanobis distance, given the names of three array columns."""
    offset = [f"({vector_col}[{i}] - {centre_col}[{i}])" for i in range(dim)]
    terms = (
        f"{1 if i == j else 2} * {precision_col}[{i * dim + j}] * {offset[i]} * {offset[j]}"
        for i, j in _upper_triangle(dim)
    )
    return F.expr(" + ".join(terms))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series for the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance that encloses ``probability`` of a normal distribution."""
    return _invert_cdf(probability, lambda value: chi_square_cdf(value, dof), 256.0)


def student_quantile(probability: float, dim: int, dof: float) -> float:
    """Return the squared distance that encloses ``probability`` of a Student's t-distribution.

    The distribution has ``dim`` dimensions. The CDF is evaluated with the incomplete beta series.
    """
    a, b = dim / 2, dof / 2

    def beta_cdf(x: float) -> float:
        logs = (lgamma(a + b + k) - lgamma(b + k + 1) - lgamma(a) for k in range(999))
        return 1 - sum(
            math.exp(log) * x**a * (1 - x) ** (b + k) for k, log in enumerate(logs)
        )

    x = _invert_cdf(probability, beta_cdf, 1.0)
    return dof * x / (1 - x)


def _invert_cdf(
    probability: float, cdf: Callable[[float], float], high: float
) -> float:
    low = 0.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _upper_triangle(dim: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dim) for j in range(i, dim)]


def _moment_terms(dim: int) -> dict[str, str]:
    return {
        "n": "1D",
        **{f"s_{i}": f"vector[{i}]" for i in range(dim)},
        **{f"s_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in _upper_triangle(dim)},
    }


def _moment_aggregates(dim: int) -> list[Column]:
    sums = [
        F.expr(f"sum({term}) AS {name}") for name, term in _moment_terms(dim).items()
    ]
    return [*sums, F.max("log_det").alias("log_det")]


def _initial_estimate(points: DataFrame, dim: int) -> DataFrame:
    """Build the initial model from the medians and an IQR-based diagonal covariance."""
    axes = range(dim)
    quartiles = [
        F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000) for i in axes
    ]
    variances = [((q[2] - q[0]) / NORMAL_IQR) ** 2 + MIN_VARIANCE for q in quartiles]
    return points.groupBy("cohort").agg(
        F.array(*(q[1] for q in quartiles)).alias("centre"),
        F.array(*(int(i == j) / variances[i] for i in axes for j in axes)).alias(
            "precision"
        ),
        F.lit(math.inf).alias("log_det"),
    )


def _with_distance(points: DataFrame, model: DataFrame, dim: int) -> DataFrame:
    return lookup(points, model, "cohort", F.col("vector")).withColumn(
        "distance", squared_distance("vector", "centre", "precision", dim)
    )


def _nearest_half_moments(points: DataFrame, dim: int) -> DataFrame:
    """Compute moments of the nearest ``n div 2 + 1`` points, prorating the boundary bin."""
    distance_bin = F.floor(F.log1p(F.abs("distance")) * BINS_PER_LOG_UNIT).alias(
        "shell"
    )
    cohort_window = Window.partitionBy("cohort")
    support_size = F.floor(F.sum("n").over(cohort_window) / 2) + 1
    n_preceding = F.sum("n").over(cohort_window.orderBy("shell")) - F.col("n")
    sums = [F.expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(dim)]
    return (
        points.groupBy("cohort", distance_bin)
        .agg(*_moment_aggregates(dim))
        .withColumn(
            "weight", F.least((support_size - n_preceding) / F.col("n"), F.lit(1.0))
        )
        .filter(F.col("weight") > 0)
        .groupBy("cohort")
        .agg(*sums, F.max("log_det").alias("log_det"))
    )


def _inlier_moments(points: DataFrame, dim: int) -> DataFrame:
    """Compute moments of the points within the chi-square cutoff at ``REWEIGHTING_QUANTILE``."""
    is_inlier = F.col("distance") <= chi_square_quantile(REWEIGHTING_QUANTILE, dim)
    return points.filter(is_inlier).groupBy("cohort").agg(*_moment_aggregates(dim))


def _estimate_model(
    moments: DataFrame, dim: int, fraction: float, prior_weight: int, path: str
) -> DataFrame:
    """Estimate the model from the moments of the innermost ``fraction`` of each cohort.

    The moments are staged at ``path``.
    """
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, dim), dim + 2
    )
    scatter = [
        f"{consistency_factor}D * (s_{min(i, j)}_{max(i, j)} - s_{i} * s_{j} / n)"
        for i, j in product(range(dim), repeat=2)
    ]
    observation = Observation()
    pooled = (
        F.expr(f"coalesce(try_divide(sum({cell}), sum(n - 1)), 0)") for cell in scatter
    )
    moments = stage(
        moments.observe(observation, F.to_json(F.array(*pooled)).alias("cells")), path
    )
    pooled_covariance = json.loads(observation.get.get("cells") or "null") or [
        0.0
    ] * len(scatter)
    ridge_terms = ((i == j) * MIN_VARIANCE for i, j in product(range(dim), repeat=2))
    covariance = ", ".join(
        f"({cohort_cell} + {prior_weight * pooled_cell}D) / (n + {prior_weight}) + {ridge}D"
        for cohort_cell, pooled_cell, ridge in zip(
            scatter, pooled_covariance, ridge_terms
        )
    )
    centre = ", ".join(f"s_{i} / n" for i in range(dim))
    return moments.selectExpr(
        "cohort",
        f"array({centre}) AS centre",
        "log_det AS earlier_log_det",
        f"inline(array({_inverse_sql(f'array({covariance})', dim)}))",
    )


def _inverse_sql(matrix: str, dim: int) -> str:
    """Build SQL for a covariance matrix's ``precision`` and ``log_det`` via the sweep operator."""
    row = f"int(at DIV {dim})"
    column = f"at % {dim}"
    pivot = f"swept.cells[k * {dim + 1}]"
    return f"""
        aggregate(
            sequence(0, {dim - 1}),
            named_struct('cells', {matrix}, 'log_det', 0D),
            (swept, k) -> named_struct(
                'cells', transform(swept.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / cell
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - swept.cells[{row} * {dim} + k]
                        * swept.cells[k * {dim} + {column}] / {pivot}
                END),
                'log_det', swept.log_det + ln({pivot})),
            swept -> named_struct(
                'precision', transform(swept.cells, cell -> -cell), 'log_det', swept.log_det))
    """
