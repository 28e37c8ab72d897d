"""Distributed Poisson bootstrap confidence intervals for a ratio of sums.

Each row is a resampling unit and gets an independent Poisson(1) weight in each resample (Hanley and
MacGibbon, 2006), so a group's rows need not be in the same partition. Tasks compute partial sums
for all resamples, and only those sums are shuffled.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 1000

# Rows weighted per chunk, sized so that the weight matrix fits in the CPU cache.
BATCH_ROWS = 128

# Inverse CDF lookup table mapping a random 16-bit value to a Poisson(1) count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def ratio_intervals(
    df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    numerator: str,
    denominator: str,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each group's ``size``, ``ratio`` of sums, and bounds ``ratio_low`` and ``ratio_high``.

    ``unit_col`` identifies a row within its group, and ``denominator`` must be positive. Resampling
    is seeded from hashes of the keys and the unit, so the intervals are reproducible.
    """
    units = df.select(
        F.struct(*keys).alias("keys"),
        F.xxhash64(F.to_json(F.struct(*keys))).alias("group"),
        F.xxhash64(F.lit(seed), *keys, unit_col).alias("seed"),
        F.col(numerator).cast("double").alias("top"),
        F.col(denominator).cast("double").alias("bottom"),
    )
    schema = (
        f"{units.select('keys', 'top', 'bottom').schema.toDDL()}, nth long, size long"
    )
    is_original = F.col("nth") == 0
    ratio = F.try_divide("top", "bottom")
    bounds = F.percentile(
        F.when(~is_original, ratio), [(1 - confidence) / 2, (1 + confidence) / 2]
    )
    return (
        units.sortWithinPartitions("group")
        .mapInArrow(_resampled_sums, schema)
        .groupBy(*(f"keys.{key}" for key in keys), "nth")
        .agg(*(F.sum(name).alias(name) for name in ("size", "top", "bottom")))
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            F.max(F.when(is_original, ratio)).alias("ratio"),
            bounds[0].alias("ratio_low"),
            bounds[1].alias("ratio_high"),
        )
    )


def _resampled_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the original (``nth`` 0) and resampled partial sums for each group in a sorted batch."""
    for batch in batches:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        values = np.array([batch["top"], batch["bottom"]])
        _, starts, sizes = np.unique(
            batch["group"], return_index=True, return_counts=True
        )
        for start, size in zip(starts, sizes):
            sums = np.zeros((2, RESAMPLES + 1))
            for offset in range(start, start + size, BATCH_ROWS):
                chunk = slice(offset, min(offset + BATCH_ROWS, start + size))
                sums[:, 0] += values[:, chunk].sum(axis=1)
                sums[:, 1:] += values[:, chunk] @ _poisson_weights(seeds[chunk])
            resample_ids = np.arange(RESAMPLES + 1)
            keys = batch["keys"].take(np.full_like(resample_ids, start))
            columns = [keys, *sums, resample_ids, np.full_like(resample_ids, size)]
            yield pa.record_batch(columns, ["keys", "top", "bottom", "nth", "size"])


def _poisson_weights(seeds: np.ndarray) -> np.ndarray:
    """Generate one row of Poisson(1) weights per seed using SplitMix64."""
    counters = np.arange(1, math.ceil(RESAMPLES / 4) + 1, dtype=np.uint64)
    bits = seeds[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return _POISSON_LOOKUP[bits.view(np.uint16)[:, :RESAMPLES]].astype(np.float64)
