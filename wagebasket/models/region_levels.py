"""Regional price levels, adjusted for differences in which foods each region reports.

Each year is fitted by least squares as log price = food effect + region effect. Demeaning by food
eliminates the food fixed effects, of which there may be millions, leaving one equation per region.
Tasks compute partial sums of these normal equations, and each year's small system is then solved
directly.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EQUATIONS_SCHEMA = (
    "year int, region string, other string, weight double, excess double, foods bigint"
)
LEVELS_SCHEMA = "year int, region string, foods bigint, price_level double"


def regional_price_levels(regional: DataFrame) -> DataFrame:
    """Estimate ``price_level`` per region and year; connected regions have geometric mean 100."""
    prices_by_food = (
        regional.where(F.col("food").isNotNull() & (F.col("avg_price") > 0))
        .repartition("food", "year")
        .groupBy("food", "year")
        .agg(
            F.collect_list(F.struct("region", F.log("avg_price").alias("log"))).alias(
                "prices"
            )
        )
    )
    return (
        prices_by_food.select("year", "prices")
        .mapInArrow(_partial_equations, EQUATIONS_SCHEMA)
        .groupBy("year", "region", "other")
        .agg(*[F.sum(name).alias(name) for name in ("weight", "excess", "foods")])
        .groupBy("year")
        .applyInPandas(_solve_region_effects, LEVELS_SCHEMA)
    )


def _partial_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial normal equations per batch and year, with per-region sums on the diagonal."""
    for batch in batches:
        for year in batch["year"].unique():
            prices_by_food = batch["prices"].filter(pc.equal(batch["year"], year))
            regions = prices_by_food.flatten().field("region").dictionary_encode()
            indices = (
                prices_by_food.value_parent_indices().to_numpy(),
                regions.indices.to_numpy(),
            )
            has_price, log_prices = np.zeros(
                (2, len(prices_by_food), len(regions.dictionary))
            )
            has_price[indices], log_prices[indices] = (
                1,
                prices_by_food.flatten().field("log").to_numpy(),
            )

            mean_weights = has_price / has_price.sum(axis=1, keepdims=True)
            counts = np.diag(has_price.sum(axis=0))
            demeaned_sums = (
                log_prices - mean_weights * log_prices.sum(axis=1, keepdims=True)
            ).sum(axis=0)
            region_idx, other_idx = np.indices(counts.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "year": pa.repeat(year, counts.size),
                    "region": regions.dictionary.take(region_idx),
                    "other": regions.dictionary.take(other_idx),
                    "weight": (counts - mean_weights.T @ has_price).ravel(),
                    "excess": np.diag(demeaned_sums).ravel(),
                    "foods": counts.ravel().astype(np.int64),
                }
            )


def _solve_region_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve for one year's region effects, constrained to sum to zero per connected component."""
    regions = equations.groupby(["year", "region"], as_index=False)[
        ["foods", "excess"]
    ].sum()
    weights = (
        equations.pivot(index="region", columns="other", values="weight")
        .fillna(0)
        .to_numpy()
    )
    adjacency = (weights != 0) | np.eye(len(regions), dtype=bool)
    reachability = np.linalg.matrix_power(adjacency, len(regions))
    effects = np.linalg.solve(weights + reachability, regions.pop("excess"))
    return regions.assign(price_level=100 * np.exp(effects))
